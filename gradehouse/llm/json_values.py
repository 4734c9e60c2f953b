"""Strict parsing, canonical serialization and schema validation of JSON values in a message."""

import json
import math
import operator
import re
from collections.abc import Iterator, Mapping
from fractions import Fraction
from typing import Any

Schema = Mapping[str, Any] | bool

# Deeper nesting is rejected because validation and serialization are recursive.
MAX_DEPTH = 100

# Supported JSON Schema keywords: types, bounds, structure and annotations (not enforced).
_TYPES = {
    "null": (type(None),),
    "boolean": (bool,),
    "integer": (int,),
    "number": (int, float),
    "string": (str,),
    "array": (list,),
    "object": (dict,),
}
_BOUNDS = {
    "minimum": ("number", operator.ge),
    "maximum": ("number", operator.le),
    "exclusiveMinimum": ("number", operator.gt),
    "exclusiveMaximum": ("number", operator.lt),
    "multipleOf": (
        "number",
        lambda value, step: Fraction(str(value)) % Fraction(str(step)) == 0,
    ),
    "minLength": ("string", lambda text, limit: len(text) >= limit),
    "maxLength": ("string", lambda text, limit: len(text) <= limit),
    "pattern": ("string", lambda text, pattern: re.search(pattern, text)),
    "minItems": ("array", lambda items, limit: len(items) >= limit),
    "maxItems": ("array", lambda items, limit: len(items) <= limit),
    "uniqueItems": (
        "array",
        lambda items, required: not required or _are_distinct(items),
    ),
    "minProperties": ("object", lambda members, limit: len(members) >= limit),
    "maxProperties": ("object", lambda members, limit: len(members) <= limit),
}
_COMBINATORS = {"anyOf": any, "oneOf": lambda matches: sum(matches) == 1}
_DEFINITION_KEYWORDS = ("$defs", "definitions")
_STRUCTURAL_KEYWORDS = """
    $ref allOf not type enum const items prefixItems required properties additionalProperties
""".split()
_ANNOTATION_KEYWORDS = (
    "$schema $comment title description default examples format deprecated".split()
)


def parse(text: str) -> Any:
    """Parse strict JSON, converting whole numbers to ints. Raise ValueError on invalid input."""

    def parse_number(literal: str) -> int | float:
        if not math.isfinite(value := float(literal)):
            raise ValueError(f"{literal} is no JSON number")
        return int(value) if value.is_integer() and abs(value) <= 2**53 else value

    try:
        value = json.loads(text, parse_float=parse_number, parse_constant=parse_number)
        if _depth(value) > MAX_DEPTH:
            raise ValueError("The value is nested too deeply")
    except RecursionError as error:
        raise ValueError("The value is nested too deeply") from error
    # Reject lone surrogates, which parse but cannot be encoded as UTF-8.
    canonical(value).encode()
    return value


def canonical(value: Any) -> str:
    """Serialize a value as canonical JSON: sorted keys, no whitespace and minimal escaping."""
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def validate_schema(schema: Schema, root: Schema | None = None) -> None:
    """Raise ValueError for a keyword, type or reference that ``iter_violations`` cannot enforce.

    A ``$ref`` may point to the tool's root schema (``#``) or to one of its top-level definitions.
    """
    if isinstance(schema, bool):
        return
    root = root or schema
    unknown = set(schema) - {
        *_BOUNDS,
        *_COMBINATORS,
        *_DEFINITION_KEYWORDS,
        *_STRUCTURAL_KEYWORDS,
        *_ANNOTATION_KEYWORDS,
    }
    if unknown := unknown | set(_allowed_types(schema)) - set(_TYPES):
        raise ValueError(
            f"Not supported in a tool's schema: {', '.join(sorted(unknown))}"
        )
    _check_ref_cycles(schema, root)
    children = [
        schema.get(keyword, True) for keyword in ("items", "additionalProperties")
    ]
    for keyword in ("properties", *_DEFINITION_KEYWORDS):
        children += schema.get(keyword, {}).values()
    for subschema in [
        *children,
        *schema.get("prefixItems", ()),
        *_get_in_place_subschemas(schema),
    ]:
        validate_schema(subschema, root)


def iter_violations(
    value: Any, schema: Schema, path: str = "$", root: Schema | None = None
) -> Iterator[str]:
    """Yield the path and keyword of each schema violation in a parsed value."""
    if isinstance(schema, bool):
        yield from () if schema else [f"{path}: not allowed"]
        return
    root = root or schema

    def matches_schema(subschema: Schema) -> bool:
        return not any(iter_violations(value, subschema, path, root))

    if not any(type(value) in _TYPES[name] for name in _allowed_types(schema)):
        yield f"{path}: type"
    for keyword, (json_type, check) in _BOUNDS.items():
        if (
            keyword in schema
            and type(value) in _TYPES[json_type]
            and not check(value, schema[keyword])
        ):
            yield f"{path}: {keyword}"
    if "enum" in schema and not any(
        _json_equal(value, choice) for choice in schema["enum"]
    ):
        yield f"{path}: enum"
    if "const" in schema and not _json_equal(value, schema["const"]):
        yield f"{path}: const"
    for keyword, check in _COMBINATORS.items():
        if keyword in schema and not check(map(matches_schema, schema[keyword])):
            yield f"{path}: {keyword}"
    if "not" in schema and matches_schema(schema["not"]):
        yield f"{path}: not"
    if "$ref" in schema:
        yield from iter_violations(
            value, _resolve_ref(schema["$ref"], root), path, root
        )
    for subschema in schema.get("allOf", ()):
        yield from iter_violations(value, subschema, path, root)

    if isinstance(value, list):
        prefix_items = schema.get("prefixItems", ())
        for i, item in enumerate(value):
            subschema = (
                prefix_items[i] if i < len(prefix_items) else schema.get("items", True)
            )
            yield from iter_violations(item, subschema, f"{path}[{i}]", root)
    if isinstance(value, dict):
        missing = (name for name in schema.get("required", ()) if name not in value)
        yield from (f"{path}.{name}: required" for name in missing)
        properties = schema.get("properties", {})
        additional = schema.get("additionalProperties", True)
        for name in sorted(value):
            yield from iter_violations(
                value[name], properties.get(name, additional), f"{path}.{name}", root
            )


def _resolve_ref(reference: str, root: Mapping[str, Any]) -> Schema:
    match reference.split("/"):
        case ["#"]:
            return root
        case [
            "#",
            keyword,
            name,
        ] if keyword in _DEFINITION_KEYWORDS and name in root.get(keyword, {}):
            return root[keyword][name]
    raise ValueError(f"Not defined in the tool's schema: {reference}")


def _get_in_place_subschemas(schema: Mapping[str, Any]) -> list[Schema]:
    subschemas = (
        sub for keyword in ("allOf", *_COMBINATORS) for sub in schema.get(keyword, ())
    )
    return [*subschemas, schema.get("not", False)]


def _check_ref_cycles(schema: Schema, root: Mapping[str, Any], *visited: str) -> None:
    """Reject ``$ref`` cycles. Recursion through items or properties terminates, so is allowed."""
    if isinstance(schema, bool):
        return
    if "$ref" in schema:
        if (reference := schema["$ref"]) in visited:
            raise ValueError(
                f"A tool's schema refers to itself without end: {reference}"
            )
        _check_ref_cycles(_resolve_ref(reference, root), root, *visited, reference)
    for subschema in _get_in_place_subschemas(schema):
        _check_ref_cycles(subschema, root, *visited)


def _are_distinct(items: list) -> bool:
    return len(set(map(canonical, items))) == len(items)


def _allowed_types(schema: Mapping[str, Any]) -> list[str]:
    allowed = schema.get("type", _TYPES)
    return [allowed] if isinstance(allowed, str) else list(allowed)


def _json_equal(value: Any, expected: Any) -> bool:
    return canonical(value) == canonical(parse(json.dumps(expected)))


def _depth(value: Any) -> int:
    if not isinstance(value, list | dict):
        return 0
    return 1 + max(
        map(_depth, value.values() if isinstance(value, dict) else value), default=0
    )

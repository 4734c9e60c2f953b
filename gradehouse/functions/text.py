"""Unicode-aware text cleaning and comparison."""

import functools
import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# The ideographic space is the highest whitespace code point in Unicode.
WHITE_SPACE = "".join(
    filter(str.isspace, map(chr, range(ord("\N{IDEOGRAPHIC SPACE}") + 1)))
)

# Combining marks with these name prefixes are treated as accents. Vowel signs and tone marks in
# scripts such as Thai or Devanagari are part of the spelling and are preserved.
_ACCENT_NAMES = ("COMBINING ", "HEBREW ", "ARABIC ")

# A string literal or a string column.
Text = str | Column


def joined(*parts: Text) -> Column:
    """Concatenate the parts; null if any part is null."""
    return F.concat(*map(F.lit, parts))


def exceeds_length(text: Column | str, limit: int) -> Column:
    """Check whether text exceeds ``limit`` code points, using byte length to short-circuit."""
    return (F.octet_length(text) > limit) & (F.length(text) > limit)


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace; a plain ``trim`` removes only spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def clean_cell(cell: Column) -> Column:
    """Replace newlines in a table cell with spaces and strip it. Null becomes an empty string."""
    return strip(F.replace(F.coalesce(cell, F.lit("")), F.lit("\n"), F.lit(" ")))


def clean_cells(cells: Column) -> Column:
    """Clean every cell in a table row. A null row becomes an empty array."""
    return F.transform(F.coalesce(cells, F.array()), clean_cell)


def fold(text: Column | str) -> Column:
    """Normalize text to a case- and accent-insensitive comparison key.

    Unlike a collated string, the key is a plain string: it distinguishes whitespace characters and
    can be hashed, stored and used as streaming state.
    """
    return F.translate(text, *_build_translation_table())


@functools.cache
def _build_translation_table() -> tuple[str, str]:
    """Build the arguments for ``translate``, which deletes the trailing, unmapped accents."""
    printable_chars = list(filter(str.isprintable, map(chr, range(sys.maxunicode + 1))))
    marks = filter(unicodedata.combining, printable_chars)
    accents = "".join(
        mark for mark in marks if unicodedata.name(mark).startswith(_ACCENT_NAMES)
    )
    replacements = {}
    for character in printable_chars:
        base = unicodedata.normalize("NFD", character).rstrip(accents)
        if len(base) == 1 and (character.isalpha() or base == character):
            normalized = min(base.casefold(), base.lower(), key=len)
            if normalized != character:
                replacements[character] = normalized
    return "".join(replacements) + accents, "".join(replacements.values())

"""NumPy text processing within a Spark task: code points, tokens and token hashes.

Each task processes whole texts in chunks of a few hundred kilobytes, so memory usage scales with
the longest text rather than the batch size. Results do not depend on chunk boundaries.
"""

import unicodedata
from collections.abc import Callable, Iterator, Sequence
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

CHUNK_BYTES = 256 * 1024

SPACE, LETTER, DIGIT, SYMBOL = range(4)

# An odd multiplier (2**64 divided by the golden ratio) and its inverse modulo 2**64.
_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 2**64)


class Characters(NamedTuple):
    """Code points of newline-separated texts, with the start offset of each text."""

    codes: np.ndarray
    starts: np.ndarray
    alphabet: np.ndarray

    def map(self, func: Callable[[str], int], dtype: type) -> np.ndarray:
        """Map ``func`` over all characters, calling it once per distinct character."""
        lookup = np.zeros(self.alphabet[-1] + 1, dtype)
        lookup[self.alphabet] = [func(chr(code)) for code in self.alphabet.tolist()]
        return lookup.take(self.codes)


class Tokens(NamedTuple):
    """Letter runs, digit runs and single symbols, stored as offsets into ``Characters``."""

    start: np.ndarray
    end: np.ndarray
    kind: np.ndarray
    text_no: np.ndarray


def map_texts(
    text: Column,
    func: Callable[[list[bytes]], Any],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` to chunks of UTF-8 texts in an Arrow UDF, treating nulls as empty."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def compute_batch(texts: pa.Array) -> pa.Array:
        results = [
            pa.array(func(chunk), arrow_type)
            for chunk in iter_chunks(texts, chunk_bytes)
        ]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    # Mark as nondeterministic to block filter pushdown, which would send the texts to Python twice.
    return F.arrow_udf(compute_batch, spark_type).asNondeterministic()(text)


def iter_chunks(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[list[bytes]]:
    """Yield whole UTF-8 texts in chunks of about ``chunk_bytes``, treating nulls as empty."""
    texts = texts.cast(pa.large_binary())
    sizes = pc.binary_length(texts).fill_null(0).to_numpy() + 1
    _, chunk_starts = np.unique(
        (np.cumsum(sizes) - sizes) // chunk_bytes, return_index=True
    )
    for start, end in zip(chunk_starts, [*chunk_starts[1:], len(texts)]):
        yield [text or b"" for text in texts[start:end].to_pylist()]


def decode_texts(texts: Sequence[bytes], padding: int = 1) -> Characters:
    """Decode and concatenate texts, with ``padding`` newlines between them and at both ends."""
    decoded = [text.decode(errors="replace") for text in texts]
    joined = ("\n" * padding).join(["", *decoded, ""])
    codes = np.frombuffer(joined.encode("utf-32-le"), "<u4").astype(np.intp)
    sizes = np.array([len(text) + padding for text in decoded])
    return Characters(
        codes, np.cumsum(sizes) - sizes + padding, np.flatnonzero(np.bincount(codes))
    )


def character_kind(character: str) -> int:
    """Return ``SPACE``, ``LETTER``, ``DIGIT`` or ``SYMBOL``. Combining marks count as letters."""
    if character.isspace():
        return SPACE
    if character.isdecimal():
        return DIGIT
    return LETTER if unicodedata.category(character)[0] in "LM" else SYMBOL


def tokenize(chars: Characters) -> Tokens:
    """Split the texts into tokens, preserving order."""
    kinds = chars.map(character_kind, np.uint8)
    boundaries = np.flatnonzero((kinds[1:] != kinds[:-1]) | (kinds[1:] == SYMBOL)) + 1
    non_space = np.flatnonzero(kinds.take(boundaries))
    start = boundaries.take(non_space)
    token_counts = np.diff(np.searchsorted(start, chars.starts), append=len(start))
    text_no = np.repeat(np.arange(len(token_counts)), token_counts)
    return Tokens(start, boundaries.take(non_space + 1), kinds.take(start), text_no)


def find_repeated_words(tokens: Tokens, hashes: np.ndarray) -> np.ndarray:
    """Return token indices of words that repeat the previous word, ignoring non-letter tokens."""
    words = np.flatnonzero(tokens.kind == LETTER)
    return words[1:][
        (np.diff(hashes[words]) == 0) & (np.diff(tokens.text_no[words]) == 0)
    ]


def make_span_hasher(
    values: np.ndarray,
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Build a rolling hash function that hashes each ``values[start:end]`` in constant time."""
    powers = np.cumprod(np.full(len(values), _MULTIPLIER, np.uint64))
    inverses = np.cumprod(np.full(len(values), _INVERSE, np.uint64))
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values.astype(np.uint64) * powers, out=prefix_sums[1:])
    return lambda start, end: hash_combine(
        (prefix_sums.take(end) - prefix_sums.take(start)) * inverses.take(start)
    )


def hash_combine(*parts: np.ndarray | int) -> np.ndarray:
    """Combine unsigned values into a 64-bit hash. The first argument must be an array."""
    combined = np.uint64(0)
    for part in parts:
        combined = (combined + part) * np.uint64(_MULTIPLIER)
        combined ^= combined >> np.uint64(29)
    return combined

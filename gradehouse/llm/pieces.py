"""Encode texts as their N-best SentencePiece segmentations (Kudo, 2018), and decode them.

A segmentation's score is the sum of its pieces' log-probabilities. Unigram models store these
directly. BPE models store only merge ranks, which are converted to a Zipf distribution; the best
path is a valid encoding, but may differ from the one produced by applying the merges.
"""

import itertools
from collections.abc import Iterable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from gradehouse.llm.lattice import NO_ALTERNATIVE_MARGIN, Lattice, Vocabulary
from gradehouse.llm.texts import map_texts

SPACE_MARK = "▁"

# Scores are stored in millionths of a nat. An out-of-vocabulary character scores UNKNOWN_PENALTY
# nats lower than the rarest piece.
SCORE_UNIT = 1e-6
UNKNOWN_PENALTY = 10.0

# Each distinct word in a chunk is segmented once, so larger chunks reduce repeated work.
CHUNK_BYTES = 1024 * 1024

_CONTINUATION_BYTES = slice(0x80, 0xC0)

_EDITS = "array<struct<start: int, end: int, ids: array<int>>>"
_ALTERNATIVES = f"array<struct<score: double, edits: {_EDITS}>>"
_ENCODING = f"struct<ids: array<int>, score: double, alternatives: {_ALTERNATIVES}>"


@dataclass(frozen=True, eq=False)
class SentencePieceModel:
    """A SentencePiece model. ``normaliser`` is None if the model uses identity normalisation.

    ``is_seam`` is indexed by byte pair (``first << 8 | second``) and is true if no piece spans it.
    """

    vocabulary: Vocabulary
    surfaces: pa.LargeBinaryArray
    prefix: bytes
    is_seam: np.ndarray
    normaliser: SentencePieceProcessor | None

    def normalise(self, text: bytes) -> bytes:
        """Return the normalised text, with plain spaces in place of ``SPACE_MARK``."""
        if self.normaliser is None:
            return text and self.prefix + text
        return (
            self.normaliser.normalize(text.decode()).replace(SPACE_MARK, " ").encode()
        )


def load_piece_model(path: str | Path) -> SentencePieceModel:
    """Load a SentencePiece ``.model`` file. Only the driver needs access to it."""
    processor = SentencePieceProcessor(model_file=str(path))
    surfaces, normal_ids, byte_ids = [], [], {}
    for piece_id in range(len(processor)):
        piece = processor.id_to_piece(piece_id)
        if processor.is_byte(piece_id):
            surfaces.append(bytes.fromhex(piece[3:5]))
            byte_ids[surfaces[-1]] = piece_id
        elif processor.is_control(piece_id) or processor.is_unknown(piece_id):
            surfaces.append(processor.decode([piece_id]).encode())
        else:
            surfaces.append(piece.replace(SPACE_MARK, " ").encode())
            if not processor.is_unused(piece_id):
                normal_ids.append(piece_id)

    transitions, piece_id_by_state = {}, {}
    for piece_id in normal_ids:
        state = 0
        for byte in surfaces[piece_id]:
            state = transitions.setdefault(state << 8 | byte, len(transitions) + 1)
        piece_id_by_state[state] = piece_id

    log_probabilities = _log_probabilities(
        np.array([processor.get_score(i) for i in normal_ids])
    )
    scores = np.full(len(surfaces), log_probabilities.min() - UNKNOWN_PENALTY)
    scores[normal_ids] = log_probabilities
    vocabulary = Vocabulary(
        pd.Index(list(transitions)),
        np.array(
            [piece_id_by_state.get(state, -1) for state in transitions.values()],
            np.int32,
        ),
        np.round(scores / SCORE_UNIT).astype(np.int64),
        np.array([byte_ids[byte] for byte in sorted(byte_ids)], np.int32),
        processor.unk_id(),
    )

    prefix = " " if processor.normalize("a").startswith(SPACE_MARK) else ""
    probe = "  " + "".join(map(chr, range(1, 0xD800))) + "  "
    needs_normaliser = processor.normalize(probe) != (prefix + probe).replace(
        " ", SPACE_MARK
    )
    return SentencePieceModel(
        vocabulary,
        pa.array(surfaces, pa.large_binary()),
        prefix.encode(),
        _find_safe_boundaries(surfaces[piece_id] for piece_id in normal_ids),
        normaliser=processor if needs_normaliser else None,
    )


def encode(
    docs: DataFrame,
    model: SentencePieceModel,
    n_best: int = 4,
    *,
    text_col: str = "text",
) -> DataFrame:
    """Add the best segmentation of each full text as ``ids`` and ``score``, without a shuffle.

    ``alternatives`` holds up to ``n_best - 1`` next-best segmentations, each as a ``score`` and a
    short list of ``edits`` that ``apply_edits`` converts to ids. Ties are broken deterministically.

    A null or empty text has no ids, a score of 0 and no alternatives. Out-of-vocabulary characters
    use byte fallback if the model supports it, and the unknown id otherwise. All rows, including
    duplicates, and all columns are preserved, except that existing columns with these three names
    are overwritten. Empty input produces empty output.
    """
    if n_best < 1:
        raise ValueError("n_best must be at least 1")
    text = F.make_valid_utf8(text_col)
    encoding = map_texts(
        text, lambda texts: _encode(texts, model, n_best), _ENCODING, CHUNK_BYTES
    )
    fields = {name: F.col("ids")[name] for name in ("ids", "score", "alternatives")}
    return docs.withColumn("ids", encoding).withColumns(fields)


def apply_edits(ids: Column, edits: Column) -> Column:
    """Rebuild an alternative's ids by replacing ``ids[start:end]`` with each edit's ids."""

    def apply_edit(acc: Column, edit: Column) -> Column:
        suffix = F.slice(acc, edit["end"] + 1, F.size(acc))
        return F.concat(F.slice(acc, 1, edit["start"]), edit["ids"], suffix)

    return F.aggregate(F.reverse(edits), ids, apply_edit)


def decode(ids: Column, model: SentencePieceModel) -> Column:
    """Decode an array of ids to text, returning null for a null array or an invalid id.

    For a model with byte fallback and identity normalisation, this is the exact inverse of
    ``encode``. Control pieces decode to an empty string, and invalid UTF-8 bytes to U+FFFD.
    """
    surfaces, prefix = model.surfaces, model.prefix

    def decode_row(row: pa.ListScalar) -> str | None:
        if not row.is_valid or row.values.null_count:
            return None
        try:
            parts = surfaces.take(row.values)
        except pa.ArrowIndexError:
            return None
        joined = pc.binary_join(
            pa.ListArray.from_arrays([0, len(parts)], parts), separator
        )
        return joined[0].as_py().removeprefix(prefix).decode(errors="replace")

    def decode_batch(rows: pa.Array) -> pa.Array:
        return pa.array([decode_row(row) for row in rows], pa.string())

    separator = pa.scalar(b"", pa.large_binary())
    return F.arrow_udf(decode_batch, "string")(ids)


def _log_probabilities(scores: np.ndarray) -> np.ndarray:
    if (scores != np.round(scores)).any():
        return scores
    weights = 1 / pd.Series(scores).rank(method="max", ascending=False).to_numpy()
    return np.log(weights / weights.sum())


def _find_safe_boundaries(pieces: Iterable[bytes]) -> np.ndarray:
    """Flag byte pairs that every segmentation splits: character boundaries that no piece spans."""
    is_boundary = np.ones((256, 256), bool)
    is_boundary[:, _CONTINUATION_BYTES] = False
    for piece in pieces:
        for pair in itertools.pairwise(piece):
            is_boundary[pair] = False
    return is_boundary.ravel()


def _encode(
    texts: list[bytes], model: SentencePieceModel, n_best: int
) -> pa.StructArray:
    words, word_offsets = _split_words([model.normalise(text) for text in texts], model)
    lattice = Lattice(words.dictionary, model.vocabulary)
    word_ids = words.indices.to_numpy()
    pieces = lattice.pieces.take(word_ids)
    offsets = pieces.offsets.to_numpy()
    scores = np.diff(
        np.append(0, lattice.totals.take(word_ids).cumsum()).take(word_offsets)
    )

    alternatives = [
        _find_n_best_alternatives(
            lattice, word_ids[start:end], offsets[start : end + 1], score, n_best
        )
        for (start, end), score in zip(
            itertools.pairwise(word_offsets), scores.tolist(), strict=True
        )
    ]
    ids = pa.ListArray.from_arrays(offsets.take(word_offsets), pieces.values)
    columns = [ids, pa.array(scores * SCORE_UNIT), pa.array(alternatives)]
    return pa.StructArray.from_arrays(columns, ["ids", "score", "alternatives"])


def _split_words(
    texts: list[bytes], model: SentencePieceModel
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts at boundaries no piece spans. Return the words and each text's word offset."""
    joined = b"".join(texts)
    text_offsets = np.cumsum([0, *map(len, texts)])
    is_boundary = np.zeros(len(joined) + 1, bool)
    data = np.frombuffer(joined, np.uint8).astype(np.uint16)
    is_boundary[1:-1] = model.is_seam[data[:-1] << 8 | data[1:]]
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(joined)]
    words = pa.Array.from_buffers(pa.large_binary(), len(boundaries) - 1, buffers)
    return words.dictionary_encode(), np.searchsorted(boundaries, text_offsets)


def _find_n_best_alternatives(
    lattice: Lattice,
    word_ids: np.ndarray,
    offsets: np.ndarray,
    total_score: int,
    n_best: int,
) -> list[dict]:
    """Return the next-best segmentations of one text.

    A path that deviates from the best path within a word loses at least that word's margin. The
    N-best search therefore only needs to consider the N - 1 words with the smallest margins.
    """
    margins = lattice.margins.take(word_ids)
    if (
        n_best == 1
        or margins.min(initial=NO_ALTERNATIVE_MARGIN) == NO_ALTERNATIVE_MARGIN
    ):
        return []
    candidates = np.sort(
        np.argpartition(margins, min(n_best, len(word_ids)) - 1)[: n_best - 1]
    )
    starts, ends = (
        (offsets[candidates + shift] - offsets[0]).tolist() for shift in (0, 1)
    )
    (best_score, best_path), *alternatives = lattice.best_paths(
        word_ids[candidates], n_best
    )
    return [
        {
            "score": (total_score - best_score + score) * SCORE_UNIT,
            "edits": [
                {"start": start, "end": end, "ids": ids}
                for start, end, ids, best_ids in zip(
                    starts, ends, path, best_path, strict=True
                )
                if ids != best_ids
            ],
        }
        for score, path in alternatives
    ]

"""SentencePiece encoding (unigram Viterbi over a double-array trie) and decoding.

Each task processes a few megabytes of text at a time and segments every distinct pre-token once,
using vectorized operations. No shuffle is needed. The result is a column expression, so other
columns and duplicate rows are preserved, and empty input stays empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from staffcast.llm.double_array import DEAD, NO_VALUE, ROOT
from staffcast.llm.texts import (
    to_byte_strings,
    flatten_to_bytes,
    map_texts,
    split_by_bytes,
    prefix_sums,
)
from staffcast.llm.vocabulary import Vocabulary, last_argmax

_LATTICE_BYTES = 256 << 10
_DECODE_BATCH_ROWS = 1024


def encode(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Encode the full text as the token ids of its highest-scoring segmentation.

    Out-of-vocabulary characters fall back to byte pieces, and control piece names are treated as
    ordinary text. Returns null for null input and an empty array for an empty text.
    """
    return map_texts(partial(encode_texts, vocabulary), text, "array<int>")


def encode_and_verify(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Return a struct of `token_ids` and `round_trip`, true if decoding restores the text."""

    def round_trip_batch(texts: pa.Array) -> pa.Array:
        ids = encode_texts(vocabulary, texts)
        matches_input = pc.equal(decode_ids(vocabulary, ids), texts).fill_null(True)
        return pa.StructArray.from_arrays(
            [ids, matches_input], ["token_ids", "round_trip"]
        )

    return map_texts(
        round_trip_batch, text, "struct<token_ids: array<int>, round_trip: boolean>"
    )


def decode(token_ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode token ids to text, turning whitespace markers into spaces and dropping a leading one.

    Control pieces and null ids are skipped, and invalid UTF-8 is replaced with U+FFFD. A null array
    returns null. An out-of-vocabulary id raises an error.
    """

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), _DECODE_BATCH_ROWS):
                texts = decode_ids(
                    vocabulary, batch[start : start + _DECODE_BATCH_ROWS]
                ).to_pylist()
                yield pa.array(
                    [raw and raw.decode(errors="replace") for raw in texts], pa.string()
                )

    return F.arrow_udf(apply, "string")(token_ids)


def encode_texts(vocabulary: Vocabulary, texts: pa.Array) -> pa.Array:
    ids = [np.empty(0, np.int32)]
    offsets = np.zeros(len(texts) + 1, np.int64)
    for pretokens in vocabulary.pretokens(texts):
        short_ids = [
            _segment_pretokens(vocabulary, batch)
            for batch in split_by_bytes(pretokens.short, _LATTICE_BYTES)
        ]
        long_ids = pa.array(
            map(vocabulary.segment, pretokens.long), pa.list_(pa.int32())
        )
        occurrences = pa.concat_arrays([*short_ids, long_ids]).take(pretokens.numbers)
        ids.append(np.asarray(occurrences.values))
        offsets += np.asarray(occurrences.offsets)[pretokens.text_offsets]
    return pa.ListArray.from_arrays(offsets, np.concatenate(ids), mask=texts.is_null())


def decode_ids(vocabulary: Vocabulary, token_ids: pa.Array) -> pa.Array:
    data, piece_offsets = flatten_to_bytes(vocabulary.pieces.take(token_ids.flatten()))
    offsets = piece_offsets[
        prefix_sums(np.asarray(token_ids.value_lengths().fill_null(0)))
    ]
    decoded = pc.if_else(token_ids.is_valid(), to_byte_strings(data, offsets), None)
    without_prefix = pc.binary_replace_slice(decoded, 0, 1, b"")
    return pc.if_else(pc.starts_with(decoded, " "), without_prefix, decoded)


def _segment_pretokens(vocabulary: Vocabulary, pretokens: pa.Array) -> pa.Array:
    """Return the Viterbi segmentation of each pre-token, advancing all by one byte per step."""
    data, offsets = flatten_to_bytes(pretokens)
    lattice = _build_lattice(vocabulary, data, offsets)
    best_scores = np.zeros(len(data))
    last_piece = np.zeros(len(data), np.int32)

    pos, ends, depth = offsets[:-1], offsets[1:], 1
    while len(pos):
        pieces = lattice[pos, :depth]
        prefix_scores = best_scores[pos[:, None] - np.arange(1, pieces.shape[1] + 1)]
        prefix_scores[:, depth - 1 :] = 0
        path_scores = prefix_scores + vocabulary.scores[pieces]
        best_idx = np.arange(len(pos)), last_argmax(path_scores)
        best_scores[pos], last_piece[pos] = path_scores[best_idx], pieces[best_idx]
        active = pos + 1 < ends
        pos = pos[active] + 1
        ends = ends[active]
        depth = depth + 1

    is_piece_end = np.zeros(len(data), bool)
    pos, starts = offsets[1:] - 1, offsets[:-1]
    while len(pos):
        is_piece_end[pos] = True
        pos = pos - vocabulary.lengths[last_piece[pos]]
        pos, starts = pos[pos >= starts], starts[pos >= starts]
    return pa.ListArray.from_arrays(
        prefix_sums(is_piece_end)[offsets], last_piece[is_piece_end]
    )


def _build_lattice(
    vocabulary: Vocabulary, data: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Walk the trie from every byte. Entry [i, k] is the (k + 1)-byte piece ending at byte i."""
    has_next = np.ones(len(data), bool)
    has_next[offsets[1:] - 1] = False
    columns = []
    pos = np.arange(len(data))
    states = np.full(len(data), ROOT)
    while len(pos):
        states = vocabulary.trie.step(states, data[pos])
        columns.append(np.full(len(data), NO_VALUE, np.int32))
        columns[-1][pos] = vocabulary.trie.value[states]
        active = (states != DEAD) & has_next[pos]
        pos, states = pos[active] + 1, states[active]
    return np.column_stack(columns)

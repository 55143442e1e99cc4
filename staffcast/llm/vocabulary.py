"""A SentencePiece vocabulary as a byte-level unigram model.

The whitespace marker is stored as a plain space, and a space is prepended to each non-empty text.
Texts are not normalised, and a literal marker uses byte fallback, so encoding is lossless.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

from staffcast.llm.double_array import ROOT, DoubleArrayTrie
from staffcast.llm.texts import (
    TEXT_BATCH_BYTES,
    to_byte_strings,
    flatten_to_bytes,
    prefix_sums,
)

MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
DEFAULT_MODEL = "piece_bpe_32k.model"

# SentencePiece's text for the unknown piece, and its penalty relative to the lowest piece score.
UNKNOWN_TEXT = " \N{DOUBLE QUESTION MARK} "
UNKNOWN_PENALTY = 10.0

LONG_PRETOKEN_BYTES = 256
"""Longer pre-tokens are segmented individually, as vectorisation only helps across many of them."""

_WINDOW_BYTES = TEXT_BATCH_BYTES * 5 // 4


@dataclass(frozen=True)
class PreTokens:
    """A batch of dictionary-encoded pre-tokens. The dictionary is `short` followed by `long`."""

    short: pa.Array
    long: list[bytes]
    numbers: np.ndarray
    """The dictionary index of each occurrence, in order."""
    text_offsets: np.ndarray
    """The start offset of each text in `numbers`, followed by the end offset of the last text."""


class Vocabulary:
    """Pieces and their log scores. Ties between segmentations go to the longer last piece."""

    def __init__(
        self,
        pieces: Sequence[bytes],
        scores: Mapping[int, float],
        byte_ids: Sequence[int],
    ):
        """`pieces` holds the decoded bytes of each id, `scores` the log score of each matchable id,
        and `byte_ids` the 256 byte-fallback ids for out-of-vocabulary characters."""
        self.pieces = pa.array(pieces, pa.large_binary())
        self.lengths = np.array([len(piece) for piece in pieces])
        # The extra last score is for the trie's "no value" sentinel. UTF-8 continuation bytes
        # score 0, so the byte-fallback penalty applies once per character.
        self.scores = np.full(len(pieces) + 1, -np.inf)
        self.scores[list(scores)] = np.float32(list(scores.values()))
        self.scores[list(byte_ids)] = np.float32(min(scores.values()) - UNKNOWN_PENALTY)
        self.scores[list(byte_ids[0x80:0xC0])] = 0
        self.trie = DoubleArrayTrie.of({pieces[i]: i for i in (*byte_ids, *scores)})

        self._inseparable = np.zeros(1 << 16, bool)
        byte_pairs = {
            a << 8 | b for i in scores for a, b in zip(pieces[i], pieces[i][1:])
        }
        self._inseparable[list(byte_pairs)] = True

    def pretokens(self, texts: pa.Array) -> Iterator[PreTokens]:
        """Split texts into pre-tokens between any two bytes that are never adjacent in a piece.

        No piece spans such a boundary, so each pre-token can be segmented independently.
        """
        data, offsets = flatten_to_bytes(texts)
        is_nonempty = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][is_nonempty], ord(" "))
        offsets = offsets + prefix_sums(is_nonempty)

        last_split = 0
        for start in range(0, len(data), _WINDOW_BYTES):
            end = min(start + _WINDOW_BYTES, len(data))
            window = data[start : end + 1].astype(np.uint16)
            split_after = np.ones(end - start, bool)
            split_after[: len(window) - 1] = ~self._inseparable[
                window[:-1] << 8 | window[1:]
            ]
            split_after[offsets[(offsets > start) & (offsets <= end)] - start - 1] = (
                True
            )
            splits = np.concatenate(
                [[last_split], np.flatnonzero(split_after) + start + 1]
            )
            if len(splits) > 1:
                last_split = splits[-1]
                yield _deduplicate_pretokens(
                    to_byte_strings(data, splits), np.searchsorted(splits[:-1], offsets)
                )

    def segment(self, pretoken: bytes) -> np.ndarray:
        """Return the piece ids of the Viterbi segmentation of one pre-token of any length."""
        base, check, value = map(
            memoryview, (self.trie.base, self.trie.check, self.trie.value)
        )
        scores = memoryview(self.scores)
        lengths = memoryview(self.lengths)
        n = len(pretoken)
        best_score = array("d", [0]) + array("d", [-np.inf]) * n
        last_piece = array("i", [0]) * (n + 1)
        for start in range(n):
            state = ROOT
            end = start
            prefix_score = best_score[start]
            while end < n and check[next_state := base[state] + pretoken[end]] == state:
                state, end = next_state, end + 1
                if (total := prefix_score + scores[value[state]]) > best_score[end]:
                    best_score[end], last_piece[end] = total, value[state]
        reversed_ids = array("i")
        while n:
            reversed_ids.append(last_piece[n])
            n -= lengths[last_piece[n]]
        return np.array(reversed_ids[::-1], np.int32)


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Load a SentencePiece model with byte fallback, by default from $TOKENIZER_DIR.

    Unigram scores are log probabilities and are used as is. BPE scores are integers that only rank
    the pieces, so they are converted to log probabilities using Zipf's law.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces, scores, byte_ids = [], {}, {}
    for piece_id in range(len(model)):
        piece = model.id_to_piece(piece_id)
        if model.is_byte(piece_id):
            pieces.append(bytes.fromhex(piece[3:5]))
            byte_ids[pieces[-1]] = piece_id
        elif model.is_control(piece_id):
            pieces.append(b"")
        elif model.is_unknown(piece_id):
            pieces.append(UNKNOWN_TEXT.encode())
        else:
            pieces.append(piece.replace(MARKER, " ").encode())
            if not model.is_unused(piece_id):
                scores[piece_id] = model.get_score(piece_id)
    if len(byte_ids) != 256:
        raise ValueError(f"{path} has no byte fallback")
    if all(score.is_integer() for score in scores.values()):
        zipf_weights = 1 / np.arange(1, len(scores) + 1)
        ranked_ids = sorted(scores, key=scores.get, reverse=True)
        scores = dict(zip(ranked_ids, np.log(zipf_weights / zipf_weights.sum())))
    return Vocabulary(pieces, scores, [byte_ids[byte] for byte in sorted(byte_ids)])


def last_argmax(scores: np.ndarray) -> np.ndarray:
    """Return each row's argmax, breaking ties by the last column (the longest piece)."""
    return scores.shape[1] - 1 - scores[:, ::-1].argmax(axis=1)


def _deduplicate_pretokens(
    occurrences: pa.Array, text_offsets: np.ndarray
) -> PreTokens:
    encoded = occurrences.dictionary_encode()
    is_long = np.asarray(pc.binary_length(encoded.dictionary)) > LONG_PRETOKEN_BYTES
    short = encoded.dictionary.filter(~is_long)
    long = encoded.dictionary.filter(is_long)
    index_map = (
        np.where(is_long, len(short) + np.cumsum(is_long), np.cumsum(~is_long)) - 1
    )
    return PreTokens(
        short, long.to_pylist(), index_map[np.asarray(encoded.indices)], text_offsets
    )

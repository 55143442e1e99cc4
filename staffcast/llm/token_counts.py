"""Token counting without materializing tokens, using a unigram Viterbi forward pass.

Each task inserts the distinct pre-tokens from a few megabytes of text into a trie, so shared
prefixes are scored once. A node derives the best score of its prefix and the corresponding piece
count from its ancestors. Counts at terminal nodes are then summed per text. No shuffle is needed.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from staffcast.llm.double_array import DEAD, ROOT
from staffcast.llm.texts import flatten_to_bytes, map_texts, prefix_sums
from staffcast.llm.vocabulary import Vocabulary, last_argmax


def count_tokens(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Return a struct of `n_tokens` and `log_score` for the text's highest-scoring encoding.

    Null and empty texts return 0 for both, long texts are not truncated, and ties are broken as in
    `encode`. The result is a column expression, so other columns and duplicate rows are preserved,
    empty input stays empty, and the values can be summed by any key.
    """
    return_type = "struct<n_tokens: bigint, log_score: double>"
    return map_texts(partial(count_batch_tokens, vocabulary), text, return_type)


def count_batch_tokens(vocabulary: Vocabulary, texts: pa.Array) -> pa.Array:
    n_tokens = np.zeros(len(texts), np.int64)
    log_score = np.zeros(len(texts))
    for pretokens in vocabulary.pretokens(texts):
        counts, scores = _score_pretokens(vocabulary, pretokens.short)
        long_ids = [vocabulary.segment(pretoken) for pretoken in pretokens.long]
        counts = np.append(counts, np.int64([len(ids) for ids in long_ids]))
        scores = np.append(scores, [vocabulary.scores[ids].sum() for ids in long_ids])
        n_tokens += np.diff(
            prefix_sums(counts[pretokens.numbers])[pretokens.text_offsets]
        )
        log_score += np.diff(
            prefix_sums(scores[pretokens.numbers])[pretokens.text_offsets]
        )
    return pa.StructArray.from_arrays([n_tokens, log_score], ["n_tokens", "log_score"])


def _score_pretokens(
    vocabulary: Vocabulary, pretokens: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the token count and score of each pre-token, building the trie level by level.

    Each level has one row per node. Column k of `scores` and `counts` refers to the node's ancestor
    k levels up, and column k of `states` is the vocabulary trie state for its last k + 1 bytes.
    """
    data, offsets = flatten_to_bytes(pretokens)
    final_counts = np.zeros(len(pretokens), np.int64)
    final_scores = np.zeros(len(pretokens))
    scores = np.zeros((1, 1))
    counts = np.zeros((1, 1), np.int32)
    states = np.zeros((1, 0), np.int32)

    pending = np.arange(len(pretokens))
    pos = offsets[:-1]
    node = np.zeros(len(pretokens), int)
    while len(pending):
        edges, node = np.unique(node << 8 | data[pos], return_inverse=True)
        parent, byte = edges >> 8, edges.astype(np.uint8)
        states = vocabulary.trie.step(
            np.insert(states, 0, ROOT, axis=1)[parent], byte[:, None]
        )
        max_len = np.flatnonzero((states != DEAD).any(axis=0))[-1] + 1
        states = states[:, :max_len]
        scores = scores[parent, :max_len]
        counts = counts[parent, :max_len]

        path_scores = scores + vocabulary.scores[vocabulary.trie.value[states]]
        best_idx = np.arange(len(edges)), last_argmax(path_scores)
        scores = np.column_stack([path_scores[best_idx], scores])
        counts = np.column_stack([counts[best_idx] + 1, counts])

        is_terminal = pos + 1 == offsets[pending + 1]
        final_counts[pending[is_terminal]] = counts[node[is_terminal], 0]
        final_scores[pending[is_terminal]] = scores[node[is_terminal], 0]
        pending = pending[~is_terminal]
        pos = pos[~is_terminal] + 1
        node = node[~is_terminal]
    return final_counts, final_scores

"""Tests for PPM code lengths against a byte-by-byte reference, and for held-out accuracy."""

from __future__ import annotations

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from staffcast.llm import queries
from staffcast.llm.language_id import LanguageIdentifier
from staffcast.llm.ppm import code_lengths
from staffcast.sources.tables import literal_table
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    collect_multiset,
    read_sample_rows,
    make_documents_df,
    with_conflicting_columns,
)

TRAINING_TEXTS = {
    "de": ["der hund und die katze schlafen über dem ofen", "die sonne scheint"],
    "en": ["the dog and the cat sleep by the stove", "the sun is shining", "a"],
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (None, text, lang, None)
        for lang, texts in TRAINING_TEXTS.items()
        for text in 2 * texts
    ]
    rows += [(1, None, "fr", None), (2, "", "es", None), (3, "no label", None, None)]
    return LanguageIdentifier.fit(
        with_conflicting_columns(literal_table(spark, rows, DOCUMENTS_SCHEMA))
    )


def reference_surprisal(
    training_texts: list[str], text: bytes, order: int = 4
) -> float:
    context_counts = defaultdict(Counter)
    for sample in map(str.encode, training_texts):
        for pos, byte in enumerate(sample):
            for length in range(min(pos, order) + 1):
                context_counts[sample[pos - length : pos]][byte] += 1

    def probability(pos: int) -> float:
        escape_prob, excluded = 1.0, set()
        for length in range(min(pos, order), -1, -1):
            if counts := context_counts[text[pos - length : pos]]:
                total = len(counts) + sum(
                    n for byte, n in counts.items() if byte not in excluded
                )
                if text[pos] in counts:
                    return escape_prob * counts[text[pos]] / total
                escape_prob, excluded = escape_prob * len(
                    counts
                ) / total, excluded | set(counts)
        return escape_prob / (256 - len(excluded))

    return -sum(math.log2(probability(pos)) for pos in range(len(text)))


def test_code_lengths_match_reference(model):
    texts = [
        b"the sun",
        b"",
        b"t",
        b"th",
        "über 東京".encode(),
        b"\x00\xff the",
        b"die dog sleep",
    ]
    expected = [
        [reference_surprisal(TRAINING_TEXTS[lang], text) for lang in model.trees]
        for text in texts
    ]
    assert list(model.trees) == ["de", "en"]
    actual = code_lengths(list(model.trees.values()), pa.array(texts), 4)
    np.testing.assert_allclose(actual, expected, atol=1e-5)


@pytest.mark.parametrize("context", [b"", b"the ", b"xe s", b"qqqq"])
def test_next_byte_probabilities_sum_to_one(model, context):
    texts = pa.array([context, *(context + bytes([byte]) for byte in range(256))])
    bits = code_lengths([model.trees["en"]], texts, 4)[:, 0]
    assert np.exp2(bits[0] - bits[1:]).sum() == pytest.approx(1)


def test_long_text_is_not_truncated(model):
    phrase, n = b"the cat is shining ", 300_000
    bits = code_lengths(
        [model.trees["en"]], pa.array([phrase, phrase * n, phrase * 2]), 4
    )[:, 0]
    assert bits[1] == bits[0] + (n - 1) * (bits[2] - bits[0])


def test_held_out_accuracy(spark, medium):
    labels = {
        row["doc_id"]: row["lang"] for row in read_sample_rows(medium, "documents")
    }
    results = queries.language_id(spark, medium.path).collect()
    assert len(results) == len(labels) and all(0 <= row.score <= 1 for row in results)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in results
    )
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in results if row.held_out]
        )
        > 0.97
    )


def test_handles_edge_case_rows(spark, model):
    texts = [
        None,
        "",
        "12 + 34 !?",
        "東京は晴れです",
        "the dog is shining",
        "die katze scheint",
    ]
    documents_df = make_documents_df(spark, [*enumerate(texts), (5, texts[5])])
    predictions = dict(documents_df.select("doc_id", model.predict("text")).collect())
    assert [tuple(predictions[i]) for i in range(3)] == [("und", 0, None)] * 3
    assert [predictions[4].lang_pred, predictions[5].lang_pred] == ["en", "de"]
    assert predictions[3].lang_pred in TRAINING_TEXTS

    accepted_df = model.accepted(documents_df)
    assert accepted_df.columns == documents_df.columns
    assert sorted(row.doc_id for row in accepted_df.collect()) == [4, 5, 5]


def test_breaks_ties_alphabetically_and_limits_training_bytes(spark):
    rows = [(i, f"text {i:05}", lang, None) for i in range(2000) for lang in ("b", "a")]
    tied_model = LanguageIdentifier.fit(
        literal_table(spark, rows, DOCUMENTS_SCHEMA), 0, training_bytes=1000
    )
    assert [tree.counts.sum() for tree in tied_model.trees.values()] == [500, 500]
    (prediction,) = (
        make_documents_df(spark, [(1, "text")])
        .select(tied_model.predict("text"))
        .first()
    )
    assert (prediction.lang_pred, prediction.score) == ("a", 0.5)


def test_prunes_longest_contexts_when_max_grams_is_exceeded(spark):
    documents_df = literal_table(
        spark, [(1, "abcdefghij", "en", None)], DOCUMENTS_SCHEMA
    )
    pruned_model = LanguageIdentifier.fit(documents_df, max_grams=20)
    assert (pruned_model.order, len(pruned_model.trees["en"].grams)) == (1, 10 + 9)
    with pytest.raises(ValueError, match="too many values"):
        LanguageIdentifier.fit(documents_df, max_grams=9)


def test_model_fit_on_empty_table_predicts_undetermined(spark):
    empty_model = LanguageIdentifier.fit(literal_table(spark, [], DOCUMENTS_SCHEMA))
    documents_df = make_documents_df(spark, [(1, "words"), (2, "123")])
    assert collect_multiset(
        documents_df.select(empty_model.predict("text")["lang_pred"])
    ) == {("und",): 2}
    assert [row.doc_id for row in empty_model.accepted(documents_df).collect()] == [1]

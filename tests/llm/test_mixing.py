"""Tests for temperature mixing: entropy targets, epoch limits and token budgets."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from staffcast.llm import queries
from staffcast.llm.corpus import read_corpus_table
from staffcast.llm.mixing import TemperatureMix
from staffcast.sources.tables import literal_table
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    collect_multiset,
    uses_python_udf,
    read_sample_rows,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def skewed(spark):
    sources = ["hot"] * 700 + ["mid"] * 200 + [""] * 60 + [None] * 40
    rows = [
        (i, "word " * (1 + i % 9), None, source) for i, source in enumerate(sources)
    ]
    return with_conflicting_columns(literal_table(spark, rows, DOCUMENTS_SCHEMA))


def test_exponent_achieves_target_entropy(skewed):
    sources = TemperatureMix(target_entropy=1.8).weights(skewed).collect()
    assert {row.source for row in sources} == {"hot", "mid", "", None}
    assert -sum(row.weight * math.log2(row.weight) for row in sources) == pytest.approx(
        1.8
    )
    normalizer = sum(row.share**row.exponent for row in sources)
    assert all(
        row.weight == pytest.approx(row.share**row.exponent / normalizer)
        for row in sources
    )


def test_max_epochs_takes_precedence(skewed):
    sources = TemperatureMix(target_entropy=2, max_epochs=1.5).weights(skewed).collect()
    assert max(row.weight / row.share for row in sources) == pytest.approx(1.5)
    with pytest.raises(ValueError, match="max_epochs"):
        TemperatureMix(token_budget=10**6).weights(skewed)


def test_out_of_range_entropy_yields_original_corpus_or_uniform_mix(skewed):
    assert collect_multiset(
        TemperatureMix(target_entropy=0).sample(skewed)
    ) == collect_multiset(skewed)
    weights_df = TemperatureMix(target_entropy=9, max_epochs=99).weights(skewed)
    assert [row.weight for row in weights_df.collect()] == [0.25] * 4


def test_each_source_fills_its_quota_epoch_by_epoch(skewed, either_size):
    mix = TemperatureMix(token_budget=6000, block_tokens=100)
    schedule_df = mix.schedule(skewed)
    assert not uses_python_udf(schedule_df)
    scheduled_rows = schedule_df.orderBy("token_offset").collect()
    for source in mix.weights(skewed).collect():
        source_rows, tokens_used = [
            row for row in scheduled_rows if row.source == source.source
        ], 0
        for row in source_rows:
            assert (row.token_offset, row.epoch) == (
                tokens_used,
                tokens_used // source.source_tokens,
            )
            tokens_used += row.n_tokens
        assert source.quota - 9 < tokens_used <= source.quota
        assert len({(row.doc_id, row.epoch) for row in source_rows}) == len(source_rows)


def test_sample_matches_schedule_with_duplicate_rows(skewed, either_size):
    duplicated_df = skewed.union(skewed.filter("doc_id % 3 > 0"))
    mix = TemperatureMix(token_budget=9000, block_tokens=100)
    scheduled_rows = mix.schedule(duplicated_df).collect()
    assert collect_multiset(mix.sample(duplicated_df).select("doc_id")) == Counter(
        (row.doc_id,) for row in scheduled_rows
    )
    doc_epoch_counts = Counter((row.doc_id, row.epoch) for row in scheduled_rows)
    assert all(n == 1 + (doc_id % 3 > 0) for (doc_id, _), n in doc_epoch_counts.items())


def test_sampling_avoids_shuffling_documents(spark, medium):
    sampled_df = TemperatureMix().sample(
        read_corpus_table(spark, medium.path, "documents")
    )
    assert (
        "Exchange hashpartitioning"
        not in sampled_df._jdf.queryExecution().executedPlan().toString()
    )
    assert not uses_python_udf(sampled_df)


def test_schedule_depends_on_seed_but_not_partitioning(skewed):
    baseline = collect_multiset(TemperatureMix(block_tokens=100).schedule(skewed))
    assert baseline == collect_multiset(
        TemperatureMix(block_tokens=100).schedule(skewed.repartition(7))
    )
    assert baseline != collect_multiset(
        TemperatureMix(block_tokens=100, seed=1).schedule(skewed)
    )


def test_sampled_token_count_is_close_to_corpus_total(spark, medium):
    word_counts = {
        row["doc_id"]: len(row["text"].split())
        for row in read_sample_rows(medium, "documents")
    }
    sampled_rows = queries.temperature_mix(spark, medium.path).collect()
    assert all(row.n_tokens == word_counts[row.doc_id] for row in sampled_rows)
    assert (
        0.95
        < sum(row.n_tokens for row in sampled_rows) / sum(word_counts.values())
        <= 1
    )
    assert 0 < sampled_rows[0].exponent < 1


def test_handles_edge_case_rows(spark):
    blank_rows = [(1, None, None, "a"), (2, " \n", None, "blank only")]
    nonblank_rows = [(3, "twice", None, "a")] * 2 + [(None, "no id", None, "a")]
    nonblank_rows += [(4, "long " * 300_000, None, "a")]
    documents_df = with_conflicting_columns(
        literal_table(spark, blank_rows + nonblank_rows, DOCUMENTS_SCHEMA)
    )
    sampled_df = TemperatureMix().sample(documents_df)
    assert sampled_df.columns == documents_df.columns
    assert collect_multiset(
        sampled_df.select("doc_id", "text", "lang", "source")
    ) == Counter(nonblank_rows)
    for rows in ([], blank_rows):
        assert (
            TemperatureMix()
            .schedule(literal_table(spark, rows, DOCUMENTS_SCHEMA))
            .collect()
            == []
        )

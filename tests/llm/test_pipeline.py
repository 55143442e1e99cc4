"""Tests for each stage of the corpus pipeline."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from staffcast.llm.corpus import read_corpus_table
from staffcast.sources.tables import literal_table, write_table
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    collect_multiset,
    with_conflicting_columns,
)
from tests.llm.test_simhash import reference_fingerprint, reference_groups


def test_stage_outputs_on_sample_data(spark, medium, tmp_path):
    sample_df = read_corpus_table(spark, medium.path, "documents")
    # Add synthetic rows: near-duplicates with one extra word, and texts with no letters.
    near_duplicate_cols = {
        "doc_id": F.expr("doc_id + 1000000"),
        "text": F.expr("text || ' the'"),
    }
    digits_only_cols = {
        "doc_id": F.expr("doc_id + 2000000"),
        "text": F.expr("string(doc_id)"),
    }
    near_duplicates_df = sample_df.filter("doc_id < 50").withColumns(
        near_duplicate_cols
    )
    tables = [
        sample_df.union(near_duplicates_df).union(
            sample_df.filter("doc_id < 3").withColumns(digits_only_cols)
        )
    ]
    for name, stage in corpus_pipeline.STAGES:
        tables.append(
            write_table(stage(spark, tables[-1], medium.path), f"{tmp_path}/{name}")
        )
    assert all(table.dtypes == tables[0].dtypes for table in tables[:-1])
    raw, lang_filtered, exact_deduped, near_deduped, mixed, encoded = (
        t.sort("doc_id").collect() for t in tables
    )

    assert set(lang_filtered) <= set(raw) and len(lang_filtered) >= 0.99 * len(raw)
    normalized_texts = ["".join(row.text.split()) for row in exact_deduped]
    assert sorted(normalized_texts) == sorted(
        {"".join(row.text.split()) for row in lang_filtered}
    )
    groups = reference_groups(
        [reference_fingerprint(row.text) for row in exact_deduped]
    )
    assert near_deduped == [
        row for i, row in enumerate(exact_deduped) if i == min(groups[i])
    ]
    assert len(near_deduped) < len(exact_deduped) < len(lang_filtered) < len(raw)
    assert set(mixed) < set(near_deduped) and len(mixed) > len(set(mixed))
    assert [row.doc_id for row in encoded if row.round_trip] == [
        row.doc_id for row in mixed
    ]


def test_handles_edge_case_rows(spark, tmp_path):
    text = "the cat and the dog sleep by the stove"
    rows = [(1, None, "en", "a"), (2, "", None, None), (3, "123 456", "en", "a")]
    rows += [
        (4, text, "en", None),
        (4, text, "en", None),
        (5, text.capitalize(), None, None),
    ]
    rows += [(None, "the dog and the stove sleep " * 20_000, "en", None)]
    documents_df = with_conflicting_columns(
        literal_table(spark, rows, DOCUMENTS_SCHEMA)
    )
    documents_df.write.parquet(f"{tmp_path}/documents.parquet")
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert collect_multiset(result_df.select("doc_id", "round_trip")) == {
        (4, True): 1,
        (None, True): 1,
    }


def test_handles_empty_table(spark, tmp_path):
    literal_table(spark, [], DOCUMENTS_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []

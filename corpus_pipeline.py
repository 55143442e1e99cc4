"""Training corpus pipeline: language ID, exact and near deduplication, mixing and tokenization.

Each stage takes the session, the previous stage's output and the data directory. All stages but the
last return complete input rows, so extra columns pass through whatever their names. The first stage
drops null texts and the second drops duplicate rows. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staffcast.llm.corpus import read_corpus_table
from staffcast.llm.exact_dedup import ExactDedup
from staffcast.llm.mixing import TemperatureMix
from staffcast.llm.queries import encode_documents, fit_language_identifier
from staffcast.llm.simhash import SimHashDedup
from staffcast.sources.scratch import new_scratch_path
from staffcast.sources.tables import write_table


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are not confidently identified as one of the corpus languages."""
    return fit_language_identifier(docs).accepted(docs)


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that are identical apart from whitespace."""
    return ExactDedup().deduplicate(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per connected component of similar SimHash fingerprints."""
    return SimHashDedup().deduplicate(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones, preserving the total word count."""
    return TemperatureMix().sample(docs)


def tokenize_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as token ids and check that they decode to the original text."""
    return encode_documents(docs)


STAGES = [
    ("language_id", filter_by_language),
    ("exact_dedup", drop_exact_duplicates),
    ("simhash_near_dedup", drop_near_duplicates),
    ("temperature_mix", mix_sources),
    ("sentencepiece", tokenize_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, writing each output to shared scratch space."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    scratch_dir = new_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"{scratch_dir}/{name}")
    return docs

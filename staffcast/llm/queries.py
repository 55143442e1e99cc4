"""Queries that run each corpus operator with production settings on a full table in `data_dir`."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staffcast.llm.corpus import read_corpus_table
from staffcast.llm.embedding_dedup import EmbeddingDedup
from staffcast.llm.exact_dedup import ExactDedup
from staffcast.llm.language_id import LanguageIdentifier
from staffcast.llm.license_scan import LicenseScan
from staffcast.llm.mixing import TemperatureMix
from staffcast.llm.piece_codec import encode_and_verify
from staffcast.llm.salting import salted_lookup_join
from staffcast.llm.simhash import SimHashDedup
from staffcast.llm.token_counts import count_tokens
from staffcast.llm.url_filter import Rule, UrlFilter, url_path
from staffcast.llm.vocabulary import load_vocabulary
from staffcast.llm.warc import base32_sha1, read_warc, resolve_revisits, write_warc
from staffcast.sources.scratch import checkpoint, new_scratch_path

# Crawl policy: allow and block rules for hosts and paths, which override host reputation.
URL_RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and its component's minimum id (Hamming distance <= 3)."""
    groups = SimHashDedup().groups(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical one among its exact duplicates, normalizing whitespace."""
    return ExactDedup().groups(read_corpus_table(spark, data_dir, "documents"))


def temperature_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sampling schedule for a corpus-sized mix with more uniform source weights."""
    return TemperatureMix().schedule(read_corpus_table(spark, data_dir, "documents"))


def embedding_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link and group embeddings that share a label and have cosine similarity of at least 0.98."""
    return EmbeddingDedup().groups(read_corpus_table(spark, data_dir, "embeddings"))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding 25% out of training to measure accuracy."""
    documents = read_corpus_table(spark, data_dir, "documents")
    prediction = fit_language_identifier(documents).predict("text").alias("found")
    return documents.select("doc_id", _is_held_out(), prediction).select(
        "doc_id", "held_out", "found.*"
    )


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL by the crawl policy, falling back to host reputation.

    Pages are joined to labels on the document id at the end of the URL path. A page counts as bad
    if its document is labelled toxic or low quality.
    """
    pages = read_corpus_table(spark, data_dir, "pages")
    doc_id = F.regexp_extract(url_path("url"), r"/(\d+)(\.\w+|/)?\z", 1).try_cast(
        "bigint"
    )
    doc_labels = (
        read_corpus_table(spark, data_dir, "labels")
        .groupBy("doc_id")
        .agg(F.expr("max(greatest(quality = 0, toxic = 1)) AS is_bad"))
    )
    page_docs = pages.select("page_id", "url", doc_id.alias("doc_id"))
    policy = UrlFilter(URL_RULES)
    return policy.judge(
        pages, policy.reputation(salted_lookup_join(page_docs, doc_labels, "doc_id"))
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write pages to WARC (duplicate payloads as revisits), then read back and summarize each."""
    warc_dir = output_dir or new_scratch_path(spark, "warc")
    write_warc(read_corpus_table(spark, data_dir, "pages"), warc_dir)
    records = read_warc(spark, warc_dir).select(
        F.col("page_id").cast("bigint"),
        "record_id",
        "record_type",
        "refers_to",
        F.octet_length("payload").cast("bigint").alias("n_bytes"),
        base32_sha1("payload").alias("digest"),
    )
    return resolve_revisits(
        checkpoint(records), "page_id", "n_bytes", "digest"
    ).selectExpr(
        "page_id",
        "if(record_type = 'revisit', original_n_bytes, n_bytes) AS payload_bytes",
        "if(record_type = 'revisit', original_digest, digest) AS payload_digest",
        "record_type",
        "original_page_id AS refers_to",
    )


def sentencepiece_round_trip(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's token ids and whether decoding them restores the original text."""
    return encode_documents(read_corpus_table(spark, data_dir, "documents"), model_path)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find license notices in the documents and report their coverage of each template."""
    return LicenseScan().matches(read_corpus_table(spark, data_dir, "documents"))


def token_counts(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's token count and total log score."""
    token_stats = count_tokens("text", load_vocabulary(model_path)).alias("counted")
    documents = read_corpus_table(spark, data_dir, "documents")
    return documents.select("doc_id", token_stats).select("doc_id", "counted.*")


def fit_language_identifier(documents: DataFrame) -> LanguageIdentifier:
    """Fit a language identifier on the documents that are not held out."""
    return LanguageIdentifier.fit(documents.filter(~_is_held_out()))


def encode_documents(documents: DataFrame, model_path: str | None = None) -> DataFrame:
    """Return `doc_id`, `token_ids` (null for a null text), `n_tokens` and `round_trip` per row."""
    encoded = encode_and_verify("text", load_vocabulary(model_path)).alias("encoded")
    return documents.select("doc_id", encoded).selectExpr(
        "doc_id",
        "encoded.token_ids",
        "bigint(coalesce(array_size(encoded.token_ids), 0)) AS n_tokens",
        "encoded.round_trip",
    )


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2).alias("held_out")

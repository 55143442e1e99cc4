"""Language identification by selecting the PPM model that encodes a text in the fewest bits."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staffcast.llm.ppm import (
    LENGTH_SHIFT,
    MAX_ORDER,
    ContextTree,
    code_lengths,
    iter_ngram_windows,
    drop_oldest_byte,
)
from staffcast.llm.texts import flatten_to_bytes, map_texts
from staffcast.operators.joins import Lookup
from staffcast.sources.scratch import checkpoint

UNDETERMINED = "und"

_PREDICTION_SCHEMA = "struct<lang_pred: string, score: double, bits_per_byte: double>"


@dataclass(frozen=True)
class LanguageIdentifier:
    """Classifier with one frozen context tree per language. Predictions use only the text."""

    trees: Mapping[str, ContextTree]
    order: int

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        order: int = 4,
        training_bytes: int = 16 << 20,
        max_grams: int = 4_000_000,
        text_column: str = "text",
        lang_column: str = "lang",
    ) -> LanguageIdentifier:
        """Train on a sample of complete labelled texts, counting contexts of up to `order` bytes.

        `training_bytes` is split evenly across languages, and each may exceed its budget by one
        text. The model is sent to every task, so its size is checked before collecting it to the
        driver: the highest orders are pruned until at most `max_grams` n-gram counts remain. Rows
        with a null language or a null or empty text are skipped, and duplicate texts count once.
        """
        if not 0 <= order <= MAX_ORDER:
            raise ValueError(f"order must lie between 0 and {MAX_ORDER}")
        labelled = documents.select(
            F.col(lang_column).cast("string").alias("lang"),
            F.col(text_column).cast("binary").alias("text"),
        ).filter("lang IS NOT NULL AND octet_length(text) > 0")
        ngram_counts = checkpoint(
            _sample_training_texts(labelled, training_bytes)
            .mapInArrow(
                partial(_count_ngrams, order), "lang string, gram bigint, n bigint"
            )
            .groupBy("lang", "gram")
            .agg(F.sum("n").alias("n"))
            .withColumn("order", F.shiftright("gram", LENGTH_SHIFT) - 1)
        )
        size_by_order = dict(ngram_counts.groupBy("order").count().collect())
        while (
            sum(n for length, n in size_by_order.items() if length <= order) > max_grams
        ):
            order -= 1
        if order < 0:
            raise ValueError(
                f"{lang_column} has too many values for a model of {max_grams} counts"
            )
        counts = (
            ngram_counts.filter(F.col("order") <= order)
            .drop("order")
            .toArrow()
            .sort_by("gram")
        )
        trees = {}
        for lang in sorted(counts["lang"].unique().to_pylist()):
            lang_counts = counts.filter(pc.equal(counts["lang"], lang))
            trees[lang] = ContextTree(
                np.asarray(lang_counts["gram"]), np.asarray(lang_counts["n"])
            )
        return cls(trees, order)

    def predict(self, text: Column | str) -> Column:
        """Return a struct of `lang_pred`, `score` and `bits_per_byte` for the full text.

        `score` is the predicted language's posterior under a uniform prior. Ties are broken by
        language name. Returns (`und`, 0, null) if the text is null or has no letters, or if the
        model has no languages (e.g. it was fitted on an empty table). Other columns are ignored.
        """
        valid_text = F.when(_has_letter(text), _to_column(text))
        return map_texts(
            partial(_predict, self.trees, self.order), valid_text, _PREDICTION_SCHEMA
        )

    def accepted(
        self,
        documents: DataFrame,
        min_score: float = 0.65,
        max_bits_per_byte: float = 8.0,
        text_column: str = "text",
    ) -> DataFrame:
        """Filter to rows with a confident prediction, preserving all columns and duplicates.

        A text is dropped if it has no letters, scores below `min_score`, or exceeds
        `max_bits_per_byte` under the best model (e.g. an unknown script). If the model has no
        languages, only the letter check applies.
        """
        if not self.trees:
            return documents.filter(_has_letter(text_column))
        prediction = self.predict(text_column)
        is_confident = (prediction["score"] >= min_score) & (
            prediction["bits_per_byte"] <= max_bits_per_byte
        )
        return documents.filter(is_confident)


def _predict(trees: Mapping[str, ContextTree], order: int, texts: pa.Array) -> pa.Array:
    langs = np.full(len(texts), UNDETERMINED, object)
    scores = np.zeros(len(texts))
    bits_per_byte = np.full(len(texts), np.nan)
    if trees:
        valid = np.asarray(texts.is_valid())
        bits = code_lengths(list(trees.values()), texts, order)[valid]
        min_bits = bits.min(axis=1)
        langs[valid] = np.array(list(trees), object)[bits.argmin(axis=1)]
        scores[valid] = 1 / np.exp2(min_bits[:, None] - bits).sum(axis=1)
        bits_per_byte[valid] = min_bits / np.diff(flatten_to_bytes(texts)[1])[valid]
    fields = (
        pa.array(langs, pa.string()),
        pa.array(scores),
        pa.array(bits_per_byte, from_pandas=True),
    )
    return pa.StructArray.from_arrays(fields, ["lang_pred", "score", "bits_per_byte"])


def _to_column(text: Column | str) -> Column:
    return F.col(text) if isinstance(text, str) else text


def _has_letter(text: Column | str) -> Column:
    return _to_column(text).rlike(r"\p{L}")


def _sample_training_texts(labelled: DataFrame, training_bytes: int) -> DataFrame:
    """Sample distinct texts in hash order until each language reaches its byte budget."""
    hashed = labelled.withColumn(
        "lot", F.shiftrightunsigned(F.xxhash64("text"), 11) / 2**53
    )
    aggs = F.expr("sum(octet_length(text)) AS n_bytes"), F.expr("min(lot) AS first_lot")
    lang_stats = Lookup.of(hashed.groupBy("lang").agg(*aggs), ["lang"])
    byte_budget = max(1, training_bytes // max(1, lang_stats.n_rows))
    # Downsample to twice the budget first so window partitions stay small for any language size.
    in_sample = F.col("lot") <= F.greatest(
        2 * byte_budget / F.col("n_bytes"), "first_lot"
    )
    lang_window = Window.partitionBy("lang").orderBy("lot", "text")
    bytes_before = F.sum(F.octet_length("text")).over(lang_window) - F.octet_length(
        "text"
    )
    return (
        lang_stats.join(hashed, "inner")
        .filter(in_sample)
        .select("lang", "lot", "text")
        .distinct()
        .withColumn("bytes_before", bytes_before)
        .filter(F.col("bytes_before") < byte_budget)
        .select("lang", "text")
    )


def _count_ngrams(
    order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            for _, ngrams in iter_ngram_windows(*flatten_to_bytes(texts), order):
                ngrams, counts = np.unique(ngrams, return_counts=True)
                while len(ngrams):
                    langs = pa.repeat(lang, len(ngrams))
                    yield pa.record_batch({"lang": langs, "gram": ngrams, "n": counts})
                    ngrams, inverse = np.unique(
                        drop_oldest_byte(ngrams), return_inverse=True
                    )
                    counts = np.bincount(inverse, counts).astype(np.int64)
                    ngrams, counts = ngrams[ngrams > 0], counts[ngrams > 0]

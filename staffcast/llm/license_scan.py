"""License notice detection using only native DataFrame operations.

A notice is a small part of a document, so MinHash signatures are computed over sliding windows
rather than full texts. Templates are split into passages that fit in a window. A template becomes a
candidate for a document when a passage and a window collide in an LSH band. Candidates are verified
by exact containment: the fraction of the template's shingles found in a single document span.
Windows and bands exist only within the scan. A second scan joins texts to their candidates, using a
broadcast join when the candidate set is small.
"""

from __future__ import annotations

import math
import random
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staffcast.llm.corpus import document_key
from staffcast.llm.license_templates import TEMPLATES, Template
from staffcast.operators.joins import Lookup, lookup_join
from staffcast.sources.tables import literal_table

_LOW_32_BITS = 2**32 - 1


@dataclass(frozen=True)
class ShingleWindowing:
    """Sliding windows of `window` shingles; any run of `passage` shingles falls within one."""

    window: int = 8
    passage: int = 4
    rows_per_band: int = 1
    miss_probability: float = 1e-6
    seed: int = 42

    def __post_init__(self):
        if not 2 <= self.passage < self.window:
            raise ValueError(
                "a passage must have two shingles or more, and fewer than a window"
            )

    def n_bands(self, n_shingles: int, min_containment: float) -> int:
        """Return the band count that limits a passage's false negative rate to `miss_probability`.

        A notice containing a given fraction of a template contains at least that fraction of some
        passage. This gives a lower bound on the Jaccard similarity J between the passage and its
        enclosing window, and each band collides with probability J ** rows_per_band.
        """
        n_shared = math.ceil(min_containment * n_shingles - 1e-9)
        collision_prob = (
            n_shared / (self.window + n_shingles - n_shared)
        ) ** self.rows_per_band
        return math.ceil(math.log(self.miss_probability) / math.log1p(-collision_prob))

    def with_keys(
        self, windows: DataFrame, hashes: Sequence[Column], n_bands: int
    ) -> DataFrame:
        """Return one row per window and `band`, with a `key` built from the band's MinHash values.

        Multiplying by an odd factor permutes 32-bit values. Each band has its own factor, which is
        XORed with a mask for each additional row in the band.
        """
        rng = random.Random(self.seed)
        factors = ", ".join(f"{rng.getrandbits(31) | 1}L" for _ in range(n_bands))
        masks = [rng.getrandbits(30) << 1 for _ in range(1, self.rows_per_band)]
        hash_columns = {
            f"hash_{i}": column.bitwiseAND(_LOW_32_BITS)
            for i, column in enumerate(hashes)
        }
        first, *rest = (
            F.least(
                *(
                    F.expr(f"{name} * {factor} & {_LOW_32_BITS}")
                    for name in hash_columns
                )
            )
            for factor in ("factor", *(f"(factor ^ {mask})" for mask in masks))
        )
        band_hash = F.xxhash64(first, *rest) if rest else first
        return (
            windows.withColumns(hash_columns)
            .selectExpr("*", f"posexplode(array({factors})) AS (band, factor)")
            .withColumn("key", band_hash.bitwiseXOR(F.shiftleft("factor", 32)))
        )


@dataclass(frozen=True)
class LicenseScan:
    """Finds templates with at least `min_containment` of their shingles in one document span.

    Texts are lowercased and tokenised into runs of letters and digits. Texts that are null or
    shorter than a shingle never match, and long texts are not truncated. Duplicate rows are each
    reported, and ids may be null. Other columns are ignored, and empty input returns no rows.
    """

    templates: Sequence[Template] = TEMPLATES
    shingle_words: int = 3
    """Must not exceed the shortest template's length; "All rights reserved" has three words."""
    min_containment: float = 0.8
    max_stretch: float = 1.5
    """Maximum span length as a multiple of template length. Allows for inserted names while
    preventing shingles from separate notices from combining into a false match."""
    banding: ShingleWindowing = ShingleWindowing()
    id_column: str = "doc_id"
    text_column: str = "text"

    def matches(self, documents: DataFrame) -> DataFrame:
        """Return the id, `license`, `template` and `containment` for each document-template match.

        `is_closest` marks the best match in each template family, including ties. `first_word` and
        `last_word` are the 1-based bounds of the best span, with ties going to the earliest.
        """
        texts = documents.select(
            document_key(self.id_column, self.text_column),
            F.col(self.text_column).alias("text"),
        )
        templates = Lookup.of(self._template_table(documents.sparkSession), ["number"])
        # Duplicate texts share candidates, and the lookup join salts heavily duplicated texts.
        candidates = (
            self._retrieve(texts, templates.frame)
            .groupBy("text_hash")
            .agg(F.collect_set("number").alias("numbers"))
        )
        keyed = texts.withColumn("text_hash", F.col("identity.text_hash"))
        pairs = (
            lookup_join(keyed, candidates, ["text_hash"], "inner")
            .withColumn("words", _extract_words("text"))
            .withColumn("own_shingles", self._shingles())
            .select("identity", "own_shingles", F.explode("numbers").alias("number"))
        )
        template_size = F.array_size("shingles")
        intersection_size = F.array_size(F.array_intersect("own_shingles", "shingles"))
        hits = F.transform(
            "own_shingles", lambda shingle: F.array_position("shingles", shingle)
        )
        score = F.struct("containment", "n_shared")
        best_score = F.max(score).over(Window.partitionBy("identity", "family"))
        return (
            templates.join(pairs, "inner")
            .filter(intersection_size / template_size >= self.min_containment)
            .withColumn("hits", hits)
            # The generator blocks filter pushdown, which would inline `hits` into the span loop.
            .select(
                "*", F.inline(F.array(_find_best_span(F.col("hits"), F.col("reach"))))
            )
            .withColumn("containment", F.col("n_shared") / template_size)
            .filter(F.col("containment") >= self.min_containment)
            .withColumn("is_closest", score == best_score)
            .select(
                F.col("identity.id").alias(self.id_column),
                "license",
                "template",
                "containment",
                "is_closest",
                (F.col("first") + 1).alias("first_word"),
                (F.col("last") + self.shingle_words).alias("last_word"),
            )
        )

    def _template_table(self, spark: SparkSession) -> DataFrame:
        rows = [
            (
                template_id,
                template.name,
                template.license,
                template.family or template.name,
                template.text,
            )
            for template_id, template in enumerate(self.templates)
        ]
        schema = (
            "number int, template string, license string, family string, wording string"
        )
        table = literal_table(spark, rows, schema).withColumn(
            "words", _extract_words("wording")
        )
        max_span = F.ceil(F.array_size(self._shingles()) * self.max_stretch).cast("int")
        return table.withColumns(
            {"shingles": F.array_distinct(self._shingles()), "reach": max_span}
        )

    def _retrieve(self, texts: DataFrame, templates: DataFrame) -> DataFrame:
        """Return distinct (text_hash, number) candidates from window-passage band collisions."""
        banding = self.banding
        passage_size = self.banding.passage
        (min_shingles,) = templates.select(F.min(F.array_size("shingles"))).first()
        if not min_shingles:
            raise ValueError(
                f"Give templates of at least {self.shingle_words} words each"
            )
        sizes = range(1, passage_size + 1)
        bands_by_size = [
            banding.n_bands(n_shingles, self.min_containment) for n_shingles in sizes
        ]
        n_bands = max(bands_by_size[min(min_shingles, passage_size) - 1 :])

        passages = banding.with_keys(
            *self._windows(templates, passage_size, passage_size), n_bands
        )
        required_bands = F.element_at(
            F.lit(bands_by_size), F.least(F.array_size("shingles"), F.lit(passage_size))
        )
        index = passages.filter(F.col("band") < required_bands).groupBy("key")
        index = index.agg(F.collect_set("number").alias("numbers"))

        tokenised = texts.select(
            "identity.text_hash", _extract_words("text").alias("words")
        )
        stride = banding.window - passage_size + 1
        bands = banding.with_keys(
            *self._windows(tokenised, banding.window, stride), n_bands
        )
        # Safe to broadcast: at most `n_bands` keys per template word, regardless of corpus size.
        hits = bands.join(F.broadcast(index), "key")
        return hits.select("text_hash", F.explode("numbers").alias("number")).distinct()

    def _windows(
        self, df: DataFrame, size: int, stride: int
    ) -> tuple[DataFrame, list[Column]]:
        """Return one row per window over `words`, along with the shingle hash expressions.

        The last window is aligned to the end of the text. Texts shorter than a window are padded
        with their last shingle, which does not change their MinHash values.
        """
        starts = F.sequence(
            F.lit(0), F.expr(f"greatest(last - {size - stride}, 0)"), F.lit(stride)
        )
        windows = (
            df.withColumn("last", F.array_size("words") - self.shingle_words)
            .withColumn("start", F.explode(F.when(F.col("last") >= 0, starts)))
            .withColumn(
                "start", F.expr(f"least(start, greatest(last - {size - 1}, 0))")
            )
        )
        positions = (F.least(F.col("start") + offset, "last") for offset in range(size))
        return windows, [F.xxhash64(*self._shingle_at(pos)) for pos in positions]

    def _shingle_at(self, pos: Column) -> list[Column]:
        return [F.get("words", pos + offset) for offset in range(self.shingle_words)]

    def _shingles(self) -> Column:
        count = F.greatest(F.array_size("words") - self.shingle_words + 1, F.lit(0))
        start_words = F.slice("words", 1, count)
        return F.transform(
            start_words, lambda _, pos: F.concat_ws(" ", *self._shingle_at(pos))
        )


def _find_best_span(hits: Column, max_span: Column) -> Column:
    """Return `n_shared`, `first` and `last` for the span of up to `max_span` shingles with the most
    distinct template shingles. Ties are broken by earliest end, then shortest length.

    `hits` holds each text shingle's 1-based position in the template, or 0 if it is absent.
    """

    def score_span_at(hit: Column, first: Column) -> Column:
        def score_span(span: Column) -> Column:
            shared = F.array_remove(F.array_distinct(span), 0)
            last = first + F.array_position(span, F.element_at(shared, -1)) - 1
            return F.struct(
                F.array_size(shared).alias("n_shared"),
                (-last).alias("earliness"),
                first.cast("bigint").alias("first"),
                last.alias("last"),
            )

        positions = F.sequence(first, F.least(first + max_span, F.array_size(hits)) - 1)
        span = F.transform(positions, lambda pos: hits[pos])
        return F.when(hit > 0, F.transform(F.array(span), score_span)[0])

    return F.array_max(F.transform(hits, score_span_at))


def _extract_words(text: str) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), 0)

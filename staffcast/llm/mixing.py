"""Temperature-based source sampling, using only DataFrame operations.

A source with token share p gets a weight proportional to p^a. An exponent of 1 preserves the corpus
distribution, and 0 weights all sources equally. The exponent is found by bisection, and each source
then fills its quota of the token budget from seeded permutations of its documents.
"""

from __future__ import annotations

import bisect
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from staffcast.llm.corpus import WHITE_SPACE
from staffcast.operators.joins import lookup_join
from staffcast.sources.scratch import checkpoint

MAX_BLOCKS = 1 << 20
"""Maximum number of blocks per source, which bounds the rows a single task has to sort."""

_BISECTION_JOBS, _HALVINGS_PER_JOB = 3, 8
_BLOCK_KEYS = ["source", "block"]
_WORD = f"[^{WHITE_SPACE}]+"


@dataclass(frozen=True)
class TemperatureMix:
    """Builds a training mix by upsampling small sources and downsampling large ones.

    A null source is treated as its own source. Documents without tokens, such as null or blank
    texts, are never sampled, and a source with only such documents gets no weight. Ids may be null.
    Duplicate rows (same id and text) each count toward the quota and are sampled as a group: an
    epoch includes all of them or none. Documents are never truncated, so one that exceeds its
    source's quota is never sampled. Other columns pass through. Empty input gives an empty mix.
    """

    target_entropy: float | None = None
    """Target entropy of the weights, in bits. Defaults to 75% of the way from the corpus entropy to
    that of a uniform mix. If the target is unreachable, the exponent is clamped to [0, 1]."""
    max_epochs: float = 4.0
    """Maximum number of passes over any source. Takes precedence over `target_entropy`."""
    token_budget: int | None = None
    """Total number of tokens in the mix. Defaults to the corpus size."""
    block_tokens: int = 16_384
    """Approximate number of tokens per block for the largest source."""
    seed: int = 42
    id_column: str = "doc_id"
    text_column: str = "text"
    source_column: str = "source"
    tokens_column: str | None = None
    """Column of precomputed token counts. If unset, the word count of the text is used."""

    def weights(self, documents: DataFrame) -> DataFrame:
        """Return `source_tokens`, `share`, `exponent`, `weight` and token `quota` per source."""
        sources, _ = self._weigh(self._keyed(documents))
        source_name = F.when(F.col("source") != "", F.expr("substring(source, 2)"))
        return sources.withColumn("source", source_name)

    def sample(self, documents: DataFrame) -> DataFrame:
        """Return the sampled documents with all columns, once per epoch that selects them.

        Each row computes its own sort key per epoch and only looks up the cutoff at which its
        source's quota is exhausted, which avoids shuffling the texts.
        """
        doc_sizes = checkpoint(self._keyed(documents))
        blocks, block_id = self._permuted_blocks(doc_sizes)
        last_blocks = blocks.filter("block_offset + block_size > quota")
        boundary_rows = lookup_join(
            doc_sizes.withColumn("block", block_id), last_blocks, _BLOCK_KEYS, "inner"
        )
        sort_key = F.struct("epoch", self._block_rank(), "block", _row_rank())
        cutoffs = (
            _assign_token_offsets(boundary_rows)
            .filter("NOT fits")
            .groupBy("source")
            .agg(F.min(sort_key).alias("cut"))
        )

        rows = self._keyed(
            documents.filter(self._has_tokens()), F.struct("*").alias("row")
        )
        return (
            lookup_join(
                rows.withColumn("block", block_id), cutoffs, ["source"], "inner"
            )
            .withColumn("epoch", F.expr("explode(sequence(0, cut.epoch))"))
            .filter(sort_key < F.col("cut"))
            .select("row.*")
        )

    def schedule(self, documents: DataFrame) -> DataFrame:
        """Return one row per sample: id, source, `epoch`, `n_tokens`, `token_offset`, `position`,
        `weight` and `exponent`.

        `token_offset` is the number of preceding tokens from the same source. Sorting by `position`
        (0 to 1) interleaves the sources in proportion to their weights. No source exceeds its
        quota, and any shortfall is smaller than its largest document or group of duplicates.
        """
        identifiers = F.struct(self.id_column, self.source_column).alias("row")
        rows = checkpoint(self._keyed(documents, identifiers))
        blocks, block_id = self._permuted_blocks(rows)
        candidates = _assign_token_offsets(
            rows.withColumn("block", block_id).join(blocks, _BLOCK_KEYS)
        )
        return candidates.filter("fits AND n_tokens > 0").selectExpr(
            "row.*",
            "epoch",
            "n_tokens",
            "token_offset",
            "token_offset / quota AS position",
            "weight",
            "exponent",
        )

    def _keyed(self, documents: DataFrame, *extra_columns: Column) -> DataFrame:
        word_count = F.regexp_count(self.text_column, F.lit(_WORD))
        token_count = F.col(self.tokens_column) if self.tokens_column else word_count
        # A non-null key lets the sampling join and window share a single shuffle.
        source_key = F.coalesce(F.concat(F.lit("="), self.source_column), F.lit(""))
        return documents.select(
            source_key.alias("source"),
            F.greatest(token_count.cast("bigint"), F.lit(0)).alias("n_tokens"),
            F.xxhash64(F.lit(self.seed), self.id_column, self.text_column).alias("lot"),
            *extra_columns,
        )

    def _has_tokens(self) -> Column:
        if self.tokens_column:
            return F.col(self.tokens_column).cast("bigint") > 0
        return F.col(self.text_column).rlike(_WORD)

    def _weigh(self, doc_sizes: DataFrame) -> tuple[DataFrame, int]:
        """Return the per-source weights and quotas, and the token count of the largest source."""
        sources = doc_sizes.groupBy("source").agg(
            F.sum("n_tokens").alias("source_tokens")
        )
        sources = checkpoint(sources.filter("source_tokens > 0"))
        total, max_tokens = sources.agg(
            F.sum("source_tokens"), F.max("source_tokens")
        ).first()
        budget = (total or 0) if self.token_budget is None else self.token_budget
        sources = sources.withColumn("share", F.col("source_tokens") / (total or 1))
        mix = (
            self._solve(sources, budget / total)
            if total
            else Row(exponent=1.0, scale=1.0)
        )
        weight = F.pow("share", mix.exponent) / mix.scale
        quota = F.round(weight * budget).cast("bigint")
        columns = {"exponent": F.lit(mix.exponent), "weight": weight, "quota": quota}
        return sources.withColumns(columns), max_tokens or 1

    def _solve(self, sources: DataFrame, corpus_epochs: float) -> Row:
        """Find the most uniform mix that exceeds neither the target entropy nor `max_epochs`."""
        if corpus_epochs > self.max_epochs:
            raise ValueError(
                f"The budget takes {corpus_epochs:.3g} epochs, more than max_epochs"
            )
        target = self.target_entropy
        if target is None:
            uniform, natural = _evaluate_exponents(sources, [0.0, 1.0])
            target = 0.75 * uniform.entropy + 0.25 * natural.entropy
        max_boost = self.max_epochs / corpus_epochs if corpus_epochs else math.inf
        return _bisect_exponent(
            sources, lambda mix: mix.entropy <= target and mix.boost <= max_boost
        )

    def _permuted_blocks(self, doc_sizes: DataFrame) -> tuple[DataFrame, Column]:
        """Permute each source's blocks per epoch, through the first block that exceeds its quota.

        Returns those blocks with their `block_offset`, and the expression for a row's block id.
        """
        sources, max_tokens = self._weigh(doc_sizes)
        block_id = F.pmod(
            "lot", F.lit(min(math.ceil(max_tokens / self.block_tokens), MAX_BLOCKS))
        )
        blocks = doc_sizes.groupBy("source", block_id.alias("block")).agg(
            F.sum("n_tokens").alias("block_size")
        )
        epoch_window = Window.partitionBy("source", "epoch").orderBy(
            self._block_rank(), "block"
        )
        block_offset = F.expr("epoch * source_tokens") + _exclusive_prefix_sum(
            "block_size", epoch_window
        )
        scheduled_blocks = (
            lookup_join(blocks, sources, ["source"], "inner")
            .withColumn(
                "epoch", F.expr("explode(sequence(0, int(quota div source_tokens)))")
            )
            .withColumn("block_offset", block_offset)
            .filter("block_offset <= quota")
        )
        return scheduled_blocks, block_id

    def _block_rank(self) -> Column:
        return F.xxhash64(F.lit(self.seed), "source", "epoch", "block")


def _row_rank() -> Column:
    return F.xxhash64("epoch", "lot")


def _assign_token_offsets(candidates: DataFrame) -> DataFrame:
    """Add `token_offset`, and `fits`: whether a row and its duplicates are within the quota."""
    block_window = Window.partitionBy(*_BLOCK_KEYS, "epoch")
    preceding_tokens = _exclusive_prefix_sum(
        "n_tokens", block_window.orderBy("rank", "n_tokens")
    )
    cumulative_tokens = F.sum("n_tokens").over(block_window.orderBy("rank"))
    return (
        candidates.withColumn("rank", _row_rank())
        .withColumn("token_offset", F.col("block_offset") + preceding_tokens)
        .withColumn("fits", F.col("block_offset") + cumulative_tokens <= F.col("quota"))
    )


def _exclusive_prefix_sum(column: str, window: WindowSpec) -> Column:
    return F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, 0)) - F.col(
        column
    )


def _bisect_exponent(sources: DataFrame, predicate: Callable[[Row], bool]) -> Row:
    """Bisect for the mix with the smallest exponent satisfying `predicate`, falling back to 1.

    Each Spark job evaluates every midpoint that the next few bisection steps could need.
    """
    low, high, n_steps = 0.0, 1.0, 2**_HALVINGS_PER_JOB
    for _ in range(_BISECTION_JOBS):
        mixes = _evaluate_exponents(
            sources, [low + (high - low) * i / n_steps for i in range(n_steps + 1)]
        )
        index = bisect.bisect_left(mixes, True, hi=n_steps, key=predicate)
        if index == 0:
            break
        low, high = mixes[index - 1].exponent, mixes[index].exponent
    return mixes[index]


def _evaluate_exponents(sources: DataFrame, exponents: Sequence[float]) -> list[Row]:
    """Compute the normalizing constant, entropy and maximum weight-to-share ratio per exponent."""
    exponents_sql = ", ".join(f"{exponent!r}D" for exponent in exponents)
    mixes = (
        sources.selectExpr("share", f"explode(array({exponents_sql})) AS exponent")
        .withColumn("power", F.pow("share", "exponent"))
        .groupBy("exponent")
        .agg(
            F.expr("sum(power) AS scale"),
            F.expr(
                "log2(sum(power)) - sum(power * log2(power)) / sum(power) AS entropy"
            ),
            F.expr("max(power / share) / sum(power) AS boost"),
        )
    )
    return sorted(mixes.collect())

"""Near-duplicate embeddings: cross-polytope buckets propose pairs, and their cosine decides.

Identical vectors are searched once, as one node with a number of copies, and the links inside a
large group of nearly equal ones are counted in bulk. Bucket entries travel without their vectors,
which are fetched only where an entry has company.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staffcast.llm.components import EDGES_PER_TASK, add_component_leaders
from staffcast.llm.cosines import LINKS_SCHEMA, CosineMatcher, to_scaled_matrix
from staffcast.llm.cross_polytope import CrossPolytopeLSH
from staffcast.llm.crowds import (
    find_dense_clusters,
    find_intra_cluster_links,
    mark_largest_clusters,
)
from staffcast.llm.salting import salted_lookup_join
from staffcast.llm.tiles import CHUNK_ROWS, Pairs, compare_in_tiles, replicate_to_tiles
from staffcast.operators.joins import lookup_join
from staffcast.sources.scratch import checkpoint

_BUCKET_KEYS = ["code", "table", "label", "n_dimensions"]
_HASH_BATCH_ROWS = 2048

# NaN is the largest double, so the extremes of a vector show every non-finite component.
_VALID_VECTOR_FILTER = """
    label IS NOT NULL AND array_size(array_compact(vector)) = array_size(vector)
    AND greatest(array_max(vector), -array_min(vector)) > 0
    AND greatest(array_max(vector), -array_min(vector)) < double('infinity')"""


@dataclass(frozen=True)
class EmbeddingDedup:
    """Links vectors of one label and length whose cosine, in doubles, reaches `min_cosine`.

    No pair below the threshold is linked. At 0.98, the default index misses fewer than one in
    10,000 of the pairs that lie right on the threshold, and fewer still of the closer ones.

    Rows with a null label link with nothing, and neither do vectors that are null, empty or zero or
    hold a null or non-finite component. Repeated rows are copies that link with each other. A null
    id names no component. Other columns are ignored; with `label_column=None`, labels are too. An
    empty table gives no rows.

    `chunk_rows` and `task_edges` bound the memory of a task and do not affect the result.
    """

    min_cosine: float = 0.98
    index: CrossPolytopeLSH = CrossPolytopeLSH()
    id_column: str = "vec_id"
    vector_column: str = "embedding"
    label_column: str | None = "label"
    chunk_rows: int = CHUNK_ROWS
    task_edges: int = EDGES_PER_TASK

    def groups(self, embeddings: DataFrame) -> DataFrame:
        """Per row: its id, `n_links`, `component_id` (the smallest id reachable) and `kept`."""
        rows = self._digested(embeddings)
        nodes = self._nodes(rows)
        found = checkpoint(self._search(nodes))

        degrees = found.groupBy("node").agg(F.sum("n_links").alias("n_links"))
        counted = nodes.join(degrees, "node", "left").selectExpr(
            "node", "digest", "first", "coalesce(n_links, 0) + copies - 1 AS n_links"
        )
        led = add_component_leaders(
            counted, found.filter("node != other"), self.task_edges
        )
        component = F.coalesce("leader", "id")
        return salted_lookup_join(
            checkpoint(rows.select("id", "digest")), led, "digest"
        ).select(
            F.col("id").alias(self.id_column),
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            component.alias("component_id"),
            component.eqNullSafe(F.col("id")).alias("kept"),
        )

    def _digested(self, embeddings: DataFrame) -> DataFrame:
        """The rows with a digest of label and vector, which is null if they cannot be compared."""
        rows = embeddings.select(
            F.col(self.id_column).alias("id"),
            (F.col(self.label_column) if self.label_column else F.lit(0)).alias(
                "label"
            ),
            F.col(self.vector_column).alias("vector"),
        )
        digest = F.unhex(F.sha2(F.to_json(F.struct("label", "vector")), 256))
        return rows.withColumn("digest", F.when(F.expr(_VALID_VECTOR_FILTER), digest))

    def _nodes(self, rows: DataFrame) -> DataFrame:
        """The distinct vectors with their bucket codes. Storing them fixes their numbers."""
        index = self.index

        def probes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                for first in range(0, len(batch), _HASH_BATCH_ROWS):
                    yield _compute_probe_lists(
                        index, batch[first : first + _HASH_BATCH_ROWS]
                    )

        distinct = (
            rows.filter(_VALID_VECTOR_FILTER)
            .groupBy("digest")
            .agg(
                F.min("id").alias("first"),
                F.count("*").alias("copies"),
                F.first("label").alias("label"),
                F.first("vector").alias("vector"),
            )
        )
        hashed = distinct.withColumn(
            "probes", F.arrow_udf(probes, "array<bigint>")("vector")
        )
        added = {
            "node": F.monotonically_increasing_id(),
            "n_dimensions": F.array_size("vector"),
        }
        return checkpoint(hashed.withColumns(added))

    def _entries(self, nodes: DataFrame, *carried: str) -> DataFrame:
        """A row for each bucket that a node probes."""
        n_probes = self.index.n_probes
        return nodes.select(
            "*", F.posexplode("probes").alias("pos", "code")
        ).selectExpr(
            *("node", "code", "label", "n_dimensions", *carried),
            f"int(pos DIV {n_probes}) AS table",
            f"pos % {n_probes} = 0 AS at_home",
        )

    def _search(self, nodes: DataFrame) -> DataFrame:
        members = find_dense_clusters(
            nodes, self._entries(nodes), _BUCKET_KEYS, self.min_cosine
        )
        nodes = lookup_join(nodes, members.select("node", "crowd"), ["node"])
        entries = mark_largest_clusters(
            self._entries(members, "crowd"), _BUCKET_KEYS
        ).unionByName(
            self._entries(nodes.filter("crowd IS NULL")), allowMissingColumns=True
        )
        # Pairs within a crowd are dealt with apart. Any other node is a party of its own.
        party = F.expr("coalesce(-1 - crowd, node)")
        tile = Window.partitionBy(*_BUCKET_KEYS, "tile")
        is_mixed = F.min(party).over(tile) < F.max(party).over(tile)
        tiled = (
            replicate_to_tiles(entries, _BUCKET_KEYS, self.chunk_rows)
            .withColumn("has_company", is_mixed & F.bool_or("at_home").over(tile))
            .filter("has_company")
            .drop("crowd", "has_company")
            .join(
                nodes.select(
                    "node", "copies", "vector", "probes", party.alias("party")
                ),
                "node",
            )
        )
        verify = partial(_verify_candidate_pairs, self.index.n_tables, self.min_cosine)
        between = compare_in_tiles(tiled, _BUCKET_KEYS, verify, LINKS_SCHEMA)
        return between.union(
            find_intra_cluster_links(members, self.min_cosine, self.chunk_rows)
        )


def _compute_probe_lists(index: CrossPolytopeLSH, vectors: pa.Array) -> pa.Array:
    """Each length is hashed on its own, so that a vector's codes do not depend on its batch."""
    lengths = np.asarray(vectors.value_lengths())
    codes = np.empty((len(vectors), index.n_tables, index.n_probes), np.int64)
    for length in np.unique(lengths):
        codes[lengths == length] = index.probes(
            to_scaled_matrix(vectors.filter(lengths == length))
        )
    return pa.ListArray.from_arrays(
        np.arange(len(codes) + 1) * codes[0].size, codes.ravel()
    )


def _verify_candidate_pairs(
    n_tables: int, min_cosine: float, rows: pa.RecordBatch, pairs: Pairs
) -> pa.RecordBatch:
    """Check the pairs that meet in these tiles for the first time."""
    nodes, party, table, code, at_home = (
        np.asarray(rows[name]) for name in ("node", "party", "table", "code", "at_home")
    )
    probes = np.asarray(rows["probes"].flatten()).reshape(len(rows), n_tables, -1)
    links = CosineMatcher(rows, min_cosine)
    for left, right in pairs:
        ordered = np.where(nodes[left] < nodes[right], [left, right], [right, left])
        low, high = ordered[
            :, (at_home[left] | at_home[right]) & (party[left] != party[right])
        ]
        first_table, first_code = _find_first_collision(probes[low], probes[high])
        ours = (first_table == table[low]) & (first_code == code[low])
        links.check_pairs(low[ours], high[ours])
    return links.found()


def _find_first_collision(
    low: np.ndarray, high: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The first table and bucket in which one of a pair probes the other's home.

    A close pair meets in many buckets. Only this one verifies it, so its link counts once.
    """
    visits_high = (low == high[:, :, :1]).any(2)
    visits_low = (high == low[:, :, :1]).any(2)
    pair = np.arange(len(low))
    table = (visits_high | visits_low).argmax(axis=1)
    return table, np.where(
        visits_high[pair, table], high[pair, table, 0], low[pair, table, 0]
    )

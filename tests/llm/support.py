"""Small corpora and brute-force helpers. All texts and URLs in these tests are synthetic."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffcast.sources.tables import literal_table, table_path

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    "identity",
    "row",
    "node",
    "key",
    "salt",
    "_salt",
    "content",
    "value",
    "kept",
    "component_id",
    "fingerprint",
    "n_tokens",
    "block",
    "epoch",
    "weight",
    "score",
    "found",
    "host",
    "path",
    "rule",
    "verdict",
    "words",
    "license",
    "payload",
    "digest",
    "vector",
    "id",
    "a.b",
)


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a multi-partition DataFrame of (doc_id, text) rows plus the conflicting columns."""
    return with_conflicting_columns(
        literal_table(spark, rows, "doc_id bigint, text string")
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.repartition(3).withColumns(
        {name: F.lit("other") for name in CONFLICTING_COLUMNS}
    )


def read_sample_rows(dataset, name: str) -> list[dict]:
    return pq.read_table(table_path(dataset.path, name)).to_pylist()


def collect_multiset(df: DataFrame) -> Counter:
    return Counter(map(tuple, df.collect()))


def reference_components(
    n_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[set[int]]:
    """Return the connected component of each node, indexed by node id."""
    components = [{node} for node in range(n_nodes)]
    for left, right in edges:
        if components[left] is not components[right]:
            smaller, larger = sorted((components[left], components[right]), key=len)
            larger |= smaller
            for node in smaller:
                components[node] = larger
    return components


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(operator in plan for operator in ("EvalPython", "InPandas", "InArrow"))

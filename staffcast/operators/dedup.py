"""Deduplication operators."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest `order_by` per key. Partial aggregation handles hot keys."""
    latest_record = F.max_by(F.struct(*df.columns), F.struct(*order_by))
    return df.groupBy(*keys).agg(latest_record.alias("_row")).select("_row.*")


def drop_duplicates_within_batches(df: DataFrame) -> DataFrame:
    """Deduplicate rows within each Arrow batch, without a shuffle or state.

    Streaming `dropDuplicates` does not pre-aggregate. Unless this step runs first, all copies of
    a heavily duplicated row are shuffled to a single task.
    """

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return df.mapInArrow(deduplicate, df.schema)

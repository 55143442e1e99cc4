"""A Parquet table that supports atomic upserts."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from staffcast.operators.dedup import get_latest_records
from staffcast.sources.folders import list_folder, is_committed, get_size_bytes

_CHANGES = "changes"
_MERGED = "merged"
_SNAPSHOT = "snapshot"


@dataclass(frozen=True)
class KeyedTable:
    """A single-writer, merge-on-read table with one row per key, stored as versioned folders.

    An upsert writes only its own rows, to a new folder that readers ignore until Spark has
    committed it. An interrupted upsert therefore leaves the table unchanged, and upserts are
    idempotent. To limit reads to `most_folders` folders, an upsert periodically compacts all
    changes since the last snapshot. The full table is rewritten as a new snapshot only once those
    changes reach half the snapshot's size. Folders superseded by compaction may be archived.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: tuple[str, ...]
    precedence: tuple[str, ...] = ()
    """Ordering columns: each key keeps the row with the highest values, regardless of write order."""
    most_folders: int = 16

    def exists(self) -> bool:
        return bool(self._current_folders())

    def read(self) -> DataFrame:
        folders = self._current_folders()
        df = self._stored_rows(folders)
        return (self._merge(df) if len(folders) > 1 else df).drop("_version")

    def upsert(self, df: DataFrame) -> None:
        """Insert or replace rows by key. Keys must be unique within `df`."""
        active_folders = self._current_folders()
        version = self._next_version()
        changes = self._stamped(df, version)
        if len(active_folders) < self.most_folders:
            self._write(changes, version, _CHANGES if active_folders else _SNAPSHOT)
            return
        *delta_sizes, base_size = (
            get_size_bytes(self.spark, f"{self.path}/{folder}")
            for folder in active_folders
        )
        keep_snapshot = (
            active_folders[-1].endswith(_SNAPSHOT) and 2 * sum(delta_sizes) < base_size
        )
        to_compact, kind = (
            (active_folders[:-1], _MERGED)
            if keep_snapshot
            else (active_folders, _SNAPSHOT)
        )
        self._write(
            self._merge(self._stored_rows(to_compact).unionByName(changes)),
            version,
            kind,
        )

    def _stamped(self, df: DataFrame, version: int) -> DataFrame:
        return df.to(StructType.fromDDL(self.schema)).withColumn(
            "_version", F.lit(version)
        )

    def _write(self, df: DataFrame, version: int, kind: str) -> None:
        df.write.parquet(f"{self.path}/{version:010d}-{kind}")

    def _merge(self, df: DataFrame) -> DataFrame:
        # Versions of a key are in different files, so partial aggregation would not help.
        return get_latest_records(
            df.repartition(*self.keys), self.keys, [*self.precedence, "_version"]
        )

    def _stored_rows(self, folders: list[str]) -> DataFrame:
        paths = [f"{self.path}/{folder}" for folder in folders]
        return self.spark.read.schema(f"{self.schema}, _version int").parquet(*paths)

    def _all_folders(self) -> list[str]:
        names = list_folder(self.spark, self.path)
        return [name for name in names if name.endswith((_CHANGES, _MERGED, _SNAPSHOT))]

    def _next_version(self) -> int:
        return (
            max(
                (int(name.partition("-")[0]) for name in self._all_folders()), default=0
            )
            + 1
        )

    def _current_folders(self) -> list[str]:
        """Return the committed folders not superseded by a later compaction, newest first."""
        active_folders = []
        for folder in reversed(self._all_folders()):
            is_superseded = (
                active_folders
                and active_folders[-1].endswith(_MERGED)
                and not folder.endswith(_SNAPSHOT)
            )
            if not is_superseded and is_committed(self.spark, f"{self.path}/{folder}"):
                active_folders.append(folder)
                if folder.endswith(_SNAPSHOT):
                    break
        return active_folders

"""Intermediate data in the shared folder that `spark.checkpoint.dir` names.

Whatever is stored there outlives the executor that computed it, so a lost executor costs only its
running tasks.
"""

from __future__ import annotations

import atexit
import functools
import shutil
import tempfile
import threading
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_setup_lock = threading.Lock()


def get_scratch_dir(spark: SparkSession) -> str:
    """Return the shared scratch directory. Only local sessions fall back to a temp directory."""
    configured_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach."
        )
    return _create_temp_dir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path inside the scratch directory."""
    return f"{get_scratch_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Materialize the DataFrame as a reliable checkpoint, truncating its lineage."""
    spark = frame.sparkSession
    with _setup_lock:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(get_scratch_dir(spark))
    return frame.checkpoint()


def checkpoint_and_count(frame: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint the DataFrame and count its rows in the same pass."""
    observation = Observation()
    checkpointed_df = checkpoint(
        frame.observe(observation, F.expr("count(*) AS n_rows"))
    )
    return checkpointed_df, observation.get["n_rows"]


@functools.cache
def _create_temp_dir() -> str:
    temp_dir = tempfile.mkdtemp(prefix="staffcast-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir

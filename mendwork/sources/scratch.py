"""Checkpoint intermediate results to shared storage so they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from mendwork.operators.columns import alias_columns
from mendwork.sources.files import TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def create_scratch_folder(spark: SparkSession) -> str:
    """Make a new folder under `spark.checkpoint.dir` that lasts until the application ends."""
    return TemporaryFolder(spark, _checkpoint_root(spark)).path


def _checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    # In local mode all tasks run on this machine, so the local temp directory is safe to use.
    return f"file:{Path(tempfile.gettempdir()).resolve()}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write the rows and read them back to truncate lineage and get accurate size statistics."""
    return _write_and_read_back(
        rows.sparkSession, rows, create_scratch_folder(rows.sparkSession)
    )


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like `materialize`, but also return aggregate metrics observed during the write."""
    observation = Observation()
    return (
        materialize(rows.observe(observation, *alias_columns(metrics))),
        observation.get,
    )


@contextmanager
def temporary_copy(spark: SparkSession, rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize rows and delete the copy on context exit, for use in long-running jobs."""
    folder = TemporaryFolder(spark, _checkpoint_root(spark))
    try:
        yield _write_and_read_back(spark, rows, folder.path)
    finally:
        folder.remove()


class IterationCheckpoint:
    """Checkpoint storage for a loop where each iteration depends only on the previous one."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folder: TemporaryFolder | None = None

    def write(self, rows: DataFrame) -> DataFrame:
        """Materialize the rows, then delete the previous iteration's checkpoint."""
        folder = TemporaryFolder(self._spark, _checkpoint_root(self._spark))
        materialized_df = _write_and_read_back(self._spark, rows, folder.path)
        if self._folder is not None:
            self._folder.remove()
        self._folder = folder
        return materialized_df


def _write_and_read_back(
    spark: SparkSession, rows: DataFrame, folder: str
) -> DataFrame:
    rows.write.parquet(f"{folder}/rows")
    return spark.read.schema(rows.schema).parquet(f"{folder}/rows")

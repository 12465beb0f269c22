"""Recovery drills: inject failures at a load's two commit points and resume from persisted state.

Drills read real data but write only to scratch storage. Use them before adopting a new filesystem
to verify that an interrupted load causes no data loss or duplicates.
"""

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mendwork.functions.numbers import or_zero
from mendwork.functions.times import time_literal
from mendwork.loads.control import CONTROL_TABLE, ControlTable
from mendwork.loads.definitions import EQUIPMENT, HISTORY, Load
from mendwork.loads.runner import run_load
from mendwork.operators.joins import union_all
from mendwork.sources.parquet import ParquetStore, ParquetTable, open_store


class PlannedOutageError(RuntimeError):
    """A failure injected by a drill to interrupt a load."""


class _FailingTable(ParquetTable):
    """A table whose writes fail before publishing, leaving uncommitted files behind."""

    def publish(self, path: str) -> None:
        raise PlannedOutageError(f"stopped before publishing {path}")


@dataclass(frozen=True)
class _FailingStore(ParquetStore):
    affected: tuple[str, ...]

    def table(self, name: str) -> ParquetTable:
        table = super().table(name)
        if name in self.affected:
            return _FailingTable(self.spark, table.folder, table.base)
        return table


def run_failure_drill(
    load: Load, store: ParquetStore, complete_runs: int = 1
) -> Iterator[PlannedOutageError | None]:
    """Run a load with a failing target write, then a failing watermark write, then no failures.

    Each attempt reopens the store, so it sees only persisted state. Yields each attempt's error,
    or None on success. An attempt with nothing to write does not fail.
    """
    for failing_tables in [
        (load.target, CONTROL_TABLE),
        (CONTROL_TABLE,),
        *[()] * complete_runs,
    ]:
        attempt_store = _FailingStore(
            store.spark, store.data_dir, store.output_dir, failing_tables
        )
        try:
            run_load(load, attempt_store, attempt_store)
        except PlannedOutageError as error:
            yield error
        else:
            yield None


def restart_equipment_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the equipment target and watermark after two interrupted runs and a successful one."""
    store = open_store(spark, data_dir)
    list(run_failure_drill(EQUIPMENT, store))
    watermark = ControlTable(store).mark(EQUIPMENT.name)
    return (
        store.table(EQUIPMENT.target)
        .read()
        .withColumn("stored_mark", time_literal(watermark))
    )


def restart_history_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the history load with two interrupted attempts followed by two successful ones.

    Returns the target's total and distinct row counts and the watermark after each attempt.
    """
    store = open_store(spark, data_dir)
    summaries = []
    for attempt, _ in enumerate(
        run_failure_drill(HISTORY, store, complete_runs=2), start=1
    ):
        target_df = store.table(HISTORY.target).read()
        summaries.append(
            target_df.groupBy(*target_df.columns)
            .count()
            .agg(
                F.lit(attempt).alias("attempt"),
                or_zero(F.sum("count")).alias("target_rows"),
                F.count("*").alias("distinct_rows"),
                time_literal(ControlTable(store).mark(HISTORY.name)).alias("mark"),
            )
        )
    return union_all(summaries)

"""Milestones and deadline alerts, updated incrementally as status changes arrive.

The state store holds four timestamps per object. Each batch emits only the objects it updated.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from mendwork.functions.times import time_literal
from mendwork.plans.history import status_milestones
from mendwork.plans.tasks import reported_tasks, with_deadlines
from mendwork.settings import AS_OF
from mendwork.sources.parquet import ParquetStore
from mendwork.streaming.base import LatestByKeyTable, StreamJob, with_materialized_batch


class MilestoneStream(StreamJob):
    """Maintain the four milestone timestamps for each object."""

    name = "live_milestones"
    inputs = ("status_history",)

    def __init__(self, store: ParquetStore) -> None:
        super().__init__(store)
        self._milestones = LatestByKeyTable(store.table(self.name), ["object_key"])

    def writer(self, history_df: DataFrame) -> DataStreamWriter:
        stream_writer = status_milestones(history_df).writeStream.outputMode("update")
        return stream_writer.foreachBatch(self._milestones.put)

    def result(self) -> DataFrame:
        return self._milestones.read()


class DeadlineAlertStream(StreamJob):
    """Track tasks that were not closed by their deadline."""

    name = "deadline_alerts"
    inputs = ("status_history",)

    def __init__(self, store: ParquetStore) -> None:
        super().__init__(store)
        self._alerts = LatestByKeyTable(store.table(self.name), ["numero_objeto"])

    def writer(self, history_df: DataFrame) -> DataStreamWriter:
        stream_writer = status_milestones(history_df).writeStream.outputMode("update")
        return stream_writer.foreachBatch(
            with_materialized_batch(self.store.spark, self._revise)
        )

    def result(self, as_of: date = AS_OF) -> DataFrame:
        """Return alerts as of a date. Filters on read, as deadlines can pass without new events."""
        is_due = F.col("due_at") < time_literal(as_of)
        return (
            self._alerts.read().filter(~F.col("withdrawn") & is_due).drop("withdrawn")
        )

    def _revise(self, milestones_df: DataFrame, batch_id: int) -> None:
        tasks_df = self._task_scope(reported_tasks, "codigo_code_medida")
        due_at = F.col("due_at")
        closed_at = F.col("closed_at")
        is_withdrawn = F.coalesce(closed_at <= due_at, due_at.isNull())
        updates_df = with_deadlines(tasks_df, milestones_df, "inner").select(
            "numero_objeto", due_at, closed_at, is_withdrawn.alias("withdrawn")
        )
        self._alerts.put(updates_df, batch_id)

"""Incrementally refresh the stored task report by rebuilding only changed notifications.

Changes are detected by change timestamp. Deleting a row, or detaching it from its notification or
task, leaves no timestamp to detect, so those corrections require a full rebuild.
"""

from collections.abc import Callable
from datetime import datetime
from functools import partial
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mendwork.operators.changes import (
    INSERT,
    KEEP,
    UPDATE,
    changed_after,
    changed_before,
)
from mendwork.operators.columns import find_change_time_column, project
from mendwork.operators.joins import lookup_join, union_all, semi_join, anti_join
from mendwork.plans.history import status_milestones
from mendwork.plans.views import DETAIL_TASK_COLUMNS, task_detail, task_report
from mendwork.settings import REFRESH_CUTOFF
from mendwork.sources.parquet import open_store
from mendwork.sources.scratch import temporary_copy
from mendwork.sources.tables import Table

REPORT_TABLE = "task_report"


class ReportSources(NamedTuple):
    """The four source tables of the task report."""

    notifications: DataFrame
    tasks: DataFrame
    task_text: DataFrame
    status_history: DataFrame

    def report(self) -> DataFrame:
        """Build the task report from these sources."""
        milestones = status_milestones(self.status_history)
        return task_report(
            task_detail(self.notifications, self.tasks, self.task_text, milestones)
        )

    def before(self, cutoff: datetime) -> Self:
        """Filter each source to rows whose change timestamp is null or before the cutoff."""
        return self._filtered(partial(changed_before, mark=cutoff))

    def since(self, cutoff: datetime) -> Self:
        """Filter each source to rows changed at or after the cutoff."""
        return self._filtered(partial(changed_after, mark=cutoff, inclusive=True))

    def _filtered(self, filter_fn: Callable[[DataFrame, str], DataFrame]) -> Self:
        return self._make(filter_fn(df, find_change_time_column(df)) for df in self)


def find_changed_notifications(sources: ReportSources, cutoff: datetime) -> DataFrame:
    """Return each distinct `nota` whose own row, tasks, text or history changed since the cutoff.

    `refresh_action` is 'insert' if the notification's own row changed, otherwise 'update'. All
    types are included so that stored rows are removed for notifications no longer reported by task.
    """
    changes = sources.since(cutoff)
    changed_object_keys = union_all(
        [
            project(changes.task_text, object_key=F.rtrim("telo_cd_objeto")),
            project(changes.status_history, object_key=F.rtrim("hiso_cd_objeto")),
        ]
    )
    task_keys = project(
        sources.tasks, nota="numero_nota", object_key=F.rtrim("numero_objeto")
    )
    notification_changes = union_all(
        [
            project(changes.notifications, nota="nota", itself=F.lit(True)),
            project(changes.tasks, nota="numero_nota"),
            semi_join(task_keys, changed_object_keys, ["object_key"]).select("nota"),
        ]
    )
    action = F.when(F.some("itself"), INSERT).otherwise(UPDATE)
    return notification_changes.groupBy("nota").agg(action.alias("refresh_action"))


def refresh_report(
    report_table: Table, sources: ReportSources, cutoff: datetime
) -> None:
    """Replace the stored rows of changed notifications and mark all other rows as 'keep'.

    All four sources are filtered to those notifications before being joined. The refresh is
    idempotent, and readers see the previous report until the new one is fully published.
    """
    spark = sources.tasks.sparkSession
    all_tasks = sources.tasks.select(
        *DETAIL_TASK_COLUMNS, F.col("numero_nota").alias("nota")
    )
    with (
        temporary_copy(
            spark, find_changed_notifications(sources, cutoff)
        ) as changed_notifications,
        temporary_copy(
            spark, semi_join(all_tasks, changed_notifications, ["nota"])
        ) as tasks,
    ):
        rebuilt_rows = ReportSources(
            semi_join(sources.notifications, changed_notifications, ["nota"]),
            tasks,
            _filter_by_tasks(sources.task_text, "telo_cd_objeto", tasks),
            _filter_by_tasks(sources.status_history, "hiso_cd_objeto", tasks),
        ).report()
        actions = changed_notifications.withColumnRenamed("nota", "nota_zr")
        unchanged_rows = anti_join(report_table.read(), actions, ["nota_zr"])
        report_table.replace(
            unchanged_rows.withColumn("refresh_action", F.lit(KEEP)).unionByName(
                lookup_join(rebuilt_rows, actions, ["nota_zr"])
            )
        )


def refresh_task_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = REFRESH_CUTOFF,
) -> DataFrame:
    """Refresh the stored task report with changes made at or after the cutoff.

    The first run builds the report from rows before the cutoff and then refreshes it. On later
    runs, the cutoff must be no later than the earliest change missing from the stored report.
    """
    store = open_store(spark, data_dir, output_dir)
    sources = ReportSources(
        *(store.table(name).read() for name in ReportSources._fields)
    )
    report_table = store.table(REPORT_TABLE)
    if not report_table.exists():
        report_table.replace(sources.before(cutoff).report())
    refresh_report(report_table, sources, cutoff)
    return report_table.read()


def _filter_by_tasks(df: DataFrame, key_column: str, tasks: DataFrame) -> DataFrame:
    task_keys = project(tasks, object_key=F.rtrim("numero_objeto"))
    return semi_join(
        df.withColumn("object_key", F.rtrim(key_column)), task_keys, ["object_key"]
    )

"""Join tasks to their notifications, long text and milestones."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mendwork.functions.paths import at_sites, site_code
from mendwork.functions.text import null_to_empty, strip_spaces
from mendwork.operators.changes import latest_per_key
from mendwork.operators.columns import project
from mendwork.rules.notifications import is_reported_by_task
from mendwork.rules.tasks import task_closed_at, task_due_date


def distinct_tasks(tasks: DataFrame, *columns: str) -> DataFrame:
    """Return one row per task, with `numero_objeto` and the given columns.

    Rows with the same object key are duplicates, so only the selected columns need comparing.
    """
    return tasks.select("numero_objeto", *columns).distinct()


def report_join_key(task_key: str) -> Column:
    """Build a task's report join key. Null becomes a space, which matches no trimmed key."""
    return F.coalesce(F.rtrim(task_key), F.lit(" "))


def with_location(tasks: DataFrame, notifications: DataFrame) -> DataFrame:
    """Inner join tasks to the given notifications to add `local_instalacao`."""
    locations = project(
        notifications, numero_nota="nota", local_instalacao="local_instalacao"
    )
    return tasks.join(locations, "numero_nota")


def reported_tasks(
    tasks: DataFrame, notifications: DataFrame, *columns: str
) -> DataFrame:
    """Return the distinct tasks covered by task reports, with the given columns and location."""
    return with_location(
        distinct_tasks(tasks, "numero_nota", *columns),
        notifications.filter(is_reported_by_task()),
    )


def tasks_in_scope(
    tasks: DataFrame, notifications: DataFrame, sites: Sequence[str]
) -> DataFrame:
    """Return `object_key` (spaces removed) and `site` for tasks whose history and text are loaded.

    Duplicate task rows are preserved, so rows joined to them are loaded once per duplicate.
    """
    in_scope = notifications.filter(
        is_reported_by_task() & at_sites("local_instalacao", sites)
    )
    return project(
        with_location(tasks, in_scope),
        object_key=strip_spaces("numero_objeto"),
        site=site_code("local_instalacao"),
    )


def with_deadlines(
    tasks: DataFrame, milestones: DataFrame, how: str = "left"
) -> DataFrame:
    """Add milestones, `due_at` and `closed_at` to distinct tasks that include the priority code.

    The join ignores trailing spaces in object keys. Unlike in the loads, inner spaces must match.
    """
    return (
        tasks.join(milestones, F.rtrim("numero_objeto") == F.col("object_key"), how)
        .drop("object_key")
        .withColumns({"due_at": task_due_date("ph"), "closed_at": task_closed_at()})
    )


def with_due_dates(
    tasks: DataFrame, milestones: DataFrame, *extra_columns: str
) -> DataFrame:
    """Apply `with_deadlines` and select the task report's key and dates, plus `extra_columns`."""
    return project(
        with_deadlines(tasks, milestones),
        numero_objeto="numero_objeto",
        dt_ph="ph",
        dt_msuc="msuc",
        dt_elim="elim",
        dt_canc="canc",
        dt_venc="due_at",
        dt_encerramento="closed_at",
        **{name: name for name in extra_columns},
    )


def text_lines(text: DataFrame) -> DataFrame:
    """Return all line versions: `object_key` (no spaces), `line_number`, `changed_at`, `line`."""
    return project(
        text.filter(
            F.col("telo_cd_objeto").isNotNull() & F.col("telo_qn_linha").isNotNull()
        ),
        object_key=strip_spaces("telo_cd_objeto"),
        line_number="telo_qn_linha",
        changed_at="telo_df_atualizacao_ods",
        line=null_to_empty("telo_tx_linha"),
    )


def latest_lines(lines: DataFrame) -> DataFrame:
    """Return the latest version of each line from `text_lines`, breaking ties by greatest text."""
    return latest_per_key(lines, ["object_key", "line_number"], "changed_at")

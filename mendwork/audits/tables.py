"""Table profiling and referential integrity audits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from mendwork import schemas
from mendwork.functions.numbers import or_zero
from mendwork.functions.text import is_non_blank, null_to_empty, strip_spaces
from mendwork.loads.definitions import LOADS
from mendwork.operators.columns import (
    alias_columns,
    columns_of_type,
    create_literal_df,
    project,
)
from mendwork.operators.joins import union_all
from mendwork.plans.tasks import reported_tasks
from mendwork.sources.parquet import read_table

# Maps each foreign key name to its (child column, parent column).
FOREIGN_KEYS = {
    "task_notification": ("tasks.numero_nota", "notifications.nota"),
    "history_task": ("status_history.hiso_cd_objeto", "tasks.numero_objeto"),
    "text_task": ("task_text.telo_cd_objeto", "tasks.numero_objeto"),
    "task_order": ("tasks.numero_ordem_manuntecao", "work_orders.ordem"),
    "notification_order": ("notifications.ordem", "work_orders.ordem"),
    "operation_order": ("order_operations.ordem", "work_orders.ordem"),
    "notification_equipment": (
        "notifications.equipamento",
        "equipment_source.equi_cd_equipamento",
    ),
    "equipment_location": (
        "equipment_source.loin_nm_local_instalacao",
        "location_source.loin_nm_local_instalacao",
    ),
}


def orphan_reference_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count blank and orphaned references for each foreign key."""
    table_names = {
        ref.partition(".")[0] for refs in FOREIGN_KEYS.values() for ref in refs
    }
    tables = {name: read_table(spark, data_dir, name) for name in table_names}
    key_dfs = []
    for fk_name, (child, parent) in FOREIGN_KEYS.items():
        for ref, is_child in ((child, True), (parent, False)):
            table, _, column = ref.partition(".")
            key = null_to_empty(strip_spaces(column))
            key_dfs.append(
                project(
                    tables[table],
                    link=F.lit(fk_name),
                    key=key,
                    is_child=F.lit(is_child),
                )
            )
    # A placeholder row keeps each foreign key in the result even if both its tables are empty.
    placeholder_df = create_literal_df(
        spark,
        ([fk_name] for fk_name in FOREIGN_KEYS),
        schemas.build_schema(link=schemas.TEXT),
    )

    is_blank = F.col("key") == ""
    is_orphan = ~is_blank & F.col("only_children")
    return (
        union_all([*key_dfs, placeholder_df])
        .groupBy("link", "key")
        .agg(
            F.count_if("is_child").alias("rows"),
            F.every("is_child").alias("only_children"),
        )
        .groupBy("link")
        .agg(
            F.sum("rows").alias("child_rows"),
            or_zero(F.sum(F.when(is_blank, F.col("rows")))).alias("blank_rows"),
            or_zero(F.sum(F.when(is_orphan, F.col("rows")))).alias("orphan_rows"),
            F.count_if(is_orphan).alias("orphan_keys"),
        )
    )


def object_key_space_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tasks whose history or text is loaded but not reported due to spaces in the join key.

    Loads ignore embedded spaces in a task's key, while reports ignore only trailing spaces.
    """
    key_variants_df = (
        union_all(
            project(
                read_table(spark, data_dir, table),
                key=F.rtrim(column),
                is_text=F.lit(is_text),
            )
            for table, column, is_text in (
                ("status_history", "hiso_cd_objeto", False),
                ("task_text", "telo_cd_objeto", True),
            )
        )
        .groupBy("key")
        .agg(
            F.count_if(~F.col("is_text")).alias("history"),
            F.count_if("is_text").alias("text"),
        )
    )
    tasks_df = reported_tasks(
        read_table(spark, data_dir, "tasks"),
        read_table(spark, data_dir, "notifications"),
    )
    key = F.col("key")
    normalized_task_key = strip_spaces("numero_objeto")
    is_reported = key == F.rtrim("numero_objeto")
    counts = {
        "history_loaded": F.when(key == normalized_task_key, F.col("history")),
        "history_reported": F.when(is_reported, F.col("history")),
        "text_loaded": F.col("text"),
        "text_reported": F.when(is_reported, F.col("text")),
    }
    return (
        tasks_df.join(key_variants_df, normalized_task_key == strip_spaces(key))
        .groupBy("numero_objeto")
        .agg(
            *(
                or_zero(F.sum(row_count)).alias(name)
                for name, row_count in counts.items()
            )
        )
        .filter(
            (F.col("history_loaded") > F.col("history_reported"))
            | (F.col("text_loaded") > F.col("text_reported"))
        )
    )


def profile_text_columns(df: DataFrame, null_marker: str = "Null") -> DataFrame:
    """Count nulls, blanks, null markers and padded values per string column in a single scan."""
    profiles = []
    for name in columns_of_type(df, StringType):
        value = F.col(name)
        metrics = {
            "column_name": F.lit(name),
            "row_count": F.count("*"),
            "null_rows": F.count_if(value.isNull()),
            "blank_rows": F.count_if(~is_non_blank(value)),
            "marker_rows": F.count_if(value == null_marker),
            "padded_rows": F.count_if(is_non_blank(value) & (F.trim(value) != value)),
            "max_length": F.max(F.length(value)),
        }
        profiles.append(F.struct(*alias_columns(metrics)))
    return df.agg(F.array(*profiles).alias("profiles")).select(F.inline("profiles"))


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing-value representations in every string column of the four source tables."""
    return union_all(
        profile_text_columns(read_table(spark, data_dir, load.source)).select(
            F.lit(load.source).alias("table_name"), "*"
        )
        for load in LOADS
    )

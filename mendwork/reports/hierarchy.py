"""Rollups over the location tree and the equipment hierarchy."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mendwork.functions.logic import first_match
from mendwork.functions.numbers import or_zero
from mendwork.functions.paths import path_prefixes
from mendwork.operators.changes import latest_per_key
from mendwork.operators.columns import project
from mendwork.operators.graphs import descendant_totals, find_roots
from mendwork.operators.joins import union_all
from mendwork.sources.parquet import read_table


def location_tree_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count notifications and equipment under each location tree node, from the site down."""
    notifications = project(
        read_table(spark, data_dir, "notifications"),
        path="local_instalacao",
        is_open=F.col("data_encerramento").isNull(),
    )
    equipment = project(
        read_table(spark, data_dir, "equipment_target"),
        path="loin_nm_local_instalacao",
        code="equi_cd_equipamento",
    ).filter(F.col("code").isNotNull())
    return (
        union_all([notifications, equipment])
        .select(
            "is_open",
            "code",
            F.posexplode(path_prefixes("path")).alias("level", "node"),
        )
        .groupBy("node", (F.col("level") + 1).alias("depth"))
        .agg(
            F.count("is_open").alias("notification_count"),
            F.count_if("is_open").alias("open_count"),
            F.count_distinct("code").alias("equipment_count"),
        )
    )


def _read_parent_links(spark: SparkSession, data_dir: str) -> DataFrame:
    versions = project(
        read_table(spark, data_dir, "equipment_source"),
        node="equi_cd_equipamento",
        changed_at="equi_df_atualizacao_ods",
        parent="equi_cd_superior",
    ).filter(F.col("node").isNotNull())
    return latest_per_key(versions, ["node"], "changed_at").drop("changed_at")


def equipment_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each equipment node's root assembly and depth, flagging unknown parents and cycles."""
    link_state = first_match(
        [(F.col("root").isNull(), "loop"), (F.col("root_parent").isNull(), "ok")],
        "unknown_parent",
    )
    return project(
        find_roots(_read_parent_links(spark, data_dir)),
        equi_cd_equipamento="node",
        root_code="root",
        depth=F.col("depth").cast("int"),
        link_state=link_state,
    )


def assembly_notification_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up notification counts so each assembly's total includes its descendants."""
    direct_counts = (
        read_table(spark, data_dir, "notifications")
        .groupBy(F.col("equipamento").alias("node"))
        .agg(F.count("*").alias("notifications"))
    )
    nodes = (
        _read_parent_links(spark, data_dir)
        .join(direct_counts, "node", "left")
        .withColumns(
            {
                "members": F.lit(1).cast("long"),
                "notifications": or_zero("notifications"),
            }
        )
    )
    return project(
        descendant_totals(nodes, ["members", "notifications"]),
        equi_cd_equipamento="node",
        members="members",
        own_notifications="own.notifications",
        assembly_notifications="notifications",
    )

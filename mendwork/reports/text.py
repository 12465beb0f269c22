"""Reassemble and search the long text of tasks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mendwork.functions.text import fold_case_and_accents, strip_spaces, words
from mendwork.operators.columns import project
from mendwork.operators.hot_keys import apply_with_hot_key_isolation
from mendwork.operators.joins import lookup_join
from mendwork.plans.tasks import latest_lines, text_lines
from mendwork.sources.parquet import read_table

# Portuguese for corrosion, crack and leak.
DAMAGE_TERMS = ("corrosao", "trinca", "vazamento")

LINES_PER_PAGE = 1024


def task_full_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reassemble each task's long text from the latest version of every line.

    Lines are concatenated into pages first, so sorting a very long text is distributed across
    Spark tasks and the final aggregation only has to combine complete pages.
    """
    versions = text_lines(read_table(spark, data_dir, "task_text"))
    return apply_with_hot_key_isolation(
        versions, ["object_key"], lambda df, _: _assemble_full_texts(df)
    )


def _assemble_full_texts(versions: DataFrame) -> DataFrame:
    lines = project(
        latest_lines(versions),
        object_key="object_key",
        page=F.floor(F.col("line_number") / LINES_PER_PAGE),
        line_number="line_number",
        line_count=F.lit(1),
        full_text="line",
        last_change="changed_at",
    )
    pages = _concat_text_parts(lines, ["object_key", "page"], "line_number")
    return _concat_text_parts(pages, ["object_key"], "page")


def _concat_text_parts(
    parts: DataFrame, keys: Sequence[str], sort_column: str
) -> DataFrame:
    sorted_texts = F.sort_array(F.collect_list(F.struct(sort_column, "full_text")))[
        "full_text"
    ]
    return parts.groupBy(*keys).agg(
        F.sum("line_count").alias("line_count"),
        F.array_join(sorted_texts, "\n").alias("full_text"),
        F.max("last_change").alias("last_change"),
    )


def search_task_text(
    spark: SparkSession, data_dir: str, terms: Sequence[str] = DAMAGE_TERMS
) -> DataFrame:
    """Search tasks' short and long text for whole-word matches, ignoring case and accents."""

    def explode_matching_terms(text_column: str) -> Column:
        normalized_terms = F.array(
            *(fold_case_and_accents(F.lit(term)) for term in terms)
        )
        return F.explode_outer(
            F.array_intersect(normalized_terms, words(text_column))
        ).alias("term")

    tasks = read_table(spark, data_dir, "tasks")
    short_text_matches = tasks.select(
        "numero_objeto",
        explode_matching_terms("texto_breve_medida"),
        F.lit(True).alias("in_short_text"),
        F.lit(0).alias("matching_lines"),
    ).dropna(subset="term")
    line_counts = (
        read_table(spark, data_dir, "task_text")
        .select(
            "telo_cd_objeto", "telo_qn_linha", explode_matching_terms("telo_tx_linha")
        )
        .dropna(subset="term")
        .groupBy(strip_spaces("telo_cd_objeto").alias("object_key"), "term")
        # Wrap the line number in a struct so that null counts as one distinct value.
        .agg(F.count_distinct(F.struct("telo_qn_linha")).alias("matching_lines"))
    )
    task_keys = tasks.select(
        "numero_objeto", strip_spaces("numero_objeto").alias("object_key")
    )
    long_text_matches = lookup_join(
        task_keys, line_counts, ["object_key"], "inner"
    ).select(
        "numero_objeto", "term", F.lit(False).alias("in_short_text"), "matching_lines"
    )
    return (
        short_text_matches.unionByName(long_text_matches)
        .groupBy("numero_objeto", "term")
        .agg(
            F.max("in_short_text").alias("in_short_text"),
            F.max("matching_lines").alias("matching_lines"),
        )
    )

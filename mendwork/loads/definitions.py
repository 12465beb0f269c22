"""Upsert and append load strategies, and the four table loads that use them."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from mendwork import schemas
from mendwork.functions.numbers import or_zero
from mendwork.functions.paths import at_sites, site_code
from mendwork.functions.text import null_to_empty, strip_spaces
from mendwork.operators.changes import (
    ACTION_COLUMN,
    ALREADY_STORED_COLUMN,
    INSERT,
    REJECTED,
    UPDATE,
    changed_after,
    classify_changes,
    flag_stored_rows,
    latest_per_key,
)
from mendwork.operators.columns import (
    SchemaMismatchError,
    cast_to_schema,
    missing_to_null,
    nulls_to_blank,
    require_columns,
)
from mendwork.operators.joins import hint_shuffle_hash_if_fits
from mendwork.plans.tasks import tasks_in_scope
from mendwork.rules.notifications import TASK_TYPE
from mendwork.sources.jdbc import Database
from mendwork.sources.scratch import materialize_with_metrics
from mendwork.sources.tables import Store, Table


@dataclass(frozen=True)
class LoadResult:
    """Metrics for one run of a load.

    `extracted` counts source rows read, `inserted` rows added to the target, `updated` keys already
    in the target, `overwritten` target rows replaced by those updates, and `rejected` rows with a
    missing key. `newest_change` is the latest change time among extracted, non-rejected rows.
    """

    extracted: int
    inserted: int
    newest_change: datetime | None
    updated: int = 0
    overwritten: int = 0
    rejected: int = 0


def merge_into(
    target: Table,
    df: DataFrame,
    keys: Sequence[str],
    change_time: str,
    keep_later: bool = False,
) -> LoadResult:
    """Upsert the latest version of each key, creating the target if it does not exist.

    The source is materialized once to scratch storage so that the metrics, the write and the next
    watermark reflect the same snapshot, even if the source changes concurrently. With `keep_later`,
    target rows newer than the incoming version are not overwritten.
    """
    target_exists = target.exists()
    target_df = target.read() if target_exists else df.limit(0)
    require_columns(target_df, df.columns, "the target")
    df = cast_to_schema(df, target_df.select(*df.columns).schema)

    action = F.col(ACTION_COLUMN)
    latest_df = latest_per_key(df, keys, change_time, _versions=F.count("*"))
    changes, metrics = materialize_with_metrics(
        classify_changes(latest_df, target_df, keys),
        extracted=or_zero(F.sum("_versions")),
        inserted=F.count_if(action == INSERT),
        updated=F.count_if(action == UPDATE),
        rejected=or_zero(F.sum(F.when(action == REJECTED, F.col("_versions")))),
        newest_change=F.max(F.when(action != REJECTED, F.col(change_time))),
    )
    result = LoadResult(**metrics)
    updates, inserts = (
        changes.filter(action == a).select(*df.columns) for a in (UPDATE, INSERT)
    )
    if not target_exists:
        target.create(inserts, keys)
    elif result.updated:
        overwritten = target.merge(
            keys, updates, inserts, change_time if keep_later else None
        )
        result = replace(result, overwritten=overwritten)
    elif result.inserted:
        target.append(inserts)
    return result


@dataclass(frozen=True)
class Load(ABC):
    """An incremental load from `source` to `target`, with its watermark stored under `name`."""

    name: str
    source: str
    target: str
    change_time: str

    @abstractmethod
    def copy(
        self, source: Store, target: Store, mark: datetime | None, sites: Sequence[str]
    ) -> LoadResult:
        """Apply source changes to the target. Reruns from the same watermark are idempotent."""


@dataclass(frozen=True)
class UpsertLoad(Load):
    """A load that upserts the current version of each `key`, using the source's columns.

    Keys are matched across the whole target, so a row that changes site is not duplicated.
    `by_position` requires the source and target to have the same columns in the same order.
    `keep_later` preserves target rows that are newer than the incoming version.
    """

    key: str
    path: str
    by_position: bool = False
    keep_later: bool = False

    def extract(
        self, source: Store, mark: datetime | None, sites: Sequence[str]
    ) -> DataFrame:
        """Return all source row versions for `sites` that changed after the watermark."""
        df = source.table(self.source).read_sites(self.path, sites, spread_from=mark)
        return missing_to_null(changed_after(df, self.change_time, mark))

    def copy(
        self, source: Store, target: Store, mark: datetime | None, sites: Sequence[str]
    ) -> LoadResult:
        source_df = self.extract(source, mark, sites)
        table = target.table(self.target)
        if (
            self.by_position
            and table.exists()
            and source_df.columns != table.read().columns
        ):
            raise SchemaMismatchError(
                f"the columns of {self.source} do not line up with those of {self.target}"
            )
        return merge_into(
            table, source_df, [self.key], self.change_time, self.keep_later
        )


@dataclass(frozen=True)
class AppendLoad(Load):
    """A load that appends changed rows for in-scope tasks. Source updates become new rows.

    `clean_key` normalizes the `key` column to a task's object key, without spaces. Null strings
    are stored as '', except in `keep_null` columns. `inclusive` also loads rows at the watermark.
    """

    schema: StructType
    key: str
    clean_key: Callable[[str], Column]
    inclusive: bool = False
    keep_null: tuple[str, ...] = ()

    def of_tasks(self, df: DataFrame, tasks: DataFrame) -> DataFrame:
        """Join batch or streaming rows to `tasks`, returning one row per match in target format."""
        return self._as_stored(
            df.join(tasks, self.clean_key(self.key) == F.col("object_key"))
        )

    def extract(
        self, source: Store, mark: datetime | None, sites: Sequence[str]
    ) -> DataFrame:
        """Return rows changed since the watermark in target format, plus a `site` column."""
        if isinstance(source, Database) and source.scope_at_source:
            return self._extract_scoped(source, mark, sites)
        df = self._since(source.table(self.source), mark)
        task_count = source.table("tasks").read().count()
        return self.of_tasks(
            df, hint_shuffle_hash_if_fits(read_scoped_tasks(source, sites), task_count)
        )

    def copy(
        self, source: Store, target: Store, mark: datetime | None, sites: Sequence[str]
    ) -> LoadResult:
        source_df = self.extract(source, mark, sites).drop("site")
        table = target.table(self.target)
        # An interrupted run can only have written rows since the watermark, so skip older ones.
        target_df = self._since(table, mark) if table.exists() else source_df.limit(0)
        observation = Observation()
        new_rows = (
            flag_stored_rows(source_df, target_df)
            .observe(
                observation,
                F.count("*").alias("extracted"),
                F.max(self.change_time).alias("newest_change"),
            )
            .filter(~F.col(ALREADY_STORED_COLUMN))
            .drop(ALREADY_STORED_COLUMN)
        )
        return LoadResult(inserted=table.append(new_rows), **observation.get)

    def _extract_scoped(
        self, source: Database, mark: datetime | None, sites: Sequence[str]
    ) -> DataFrame:
        """Push down the join, then drop rows matched only by database case and padding rules."""
        joined_df = source.table(self.source).read_with_tasks(
            self.key, TASK_TYPE, sites, mark
        )
        # Avoid comparing bare columns to literals, which Spark would push down to the database.
        exact_matches = joined_df.filter(
            (self.clean_key(self.key) == strip_spaces("scope_numero_objeto"))
            & (F.col("scope_numero_nota") == F.col("scope_nota"))
            & (null_to_empty("scope_tipo_nota") == TASK_TYPE)
            & at_sites(null_to_empty("scope_local_instalacao"), sites)
        ).withColumn("site", site_code("scope_local_instalacao"))
        df = cast_to_schema(
            exact_matches, StructType(list(self.schema)).add("site", schemas.TEXT)
        )
        return self._as_stored(
            changed_after(df, self.change_time, mark, self.inclusive)
        )

    def _as_stored(self, df: DataFrame) -> DataFrame:
        return nulls_to_blank(df, self.keep_null).select(*self.schema.names, "site")

    def _since(self, table: Table, mark: datetime | None) -> DataFrame:
        df = cast_to_schema(table.read(spread_from=mark), self.schema)
        return changed_after(df, self.change_time, mark, self.inclusive)


def read_scoped_tasks(source: Store, sites: Sequence[str]) -> DataFrame:
    """Read the tasks that are in scope for the history and text loads."""
    return tasks_in_scope(
        source.table("tasks").read(), source.table("notifications").read(), sites
    )


EQUIPMENT = UpsertLoad(
    name="EQUIPAMENTO",
    source="equipment_source",
    target="equipment_target",
    change_time="equi_df_atualizacao_ods",
    key="equi_cd_equipamento",
    path="loin_nm_local_instalacao",
    by_position=True,
)
LOCATIONS = UpsertLoad(
    name="LOCAL_INSTALACAO",
    source="location_source",
    target="location_target",
    change_time="loin_df_atualizacao_ods",
    key="loin_nm_local_instalacao",
    path="loin_nm_local_instalacao",
)
HISTORY = AppendLoad(
    name="HISTORICO_STATUS_MEDIDA",
    source="status_history",
    target="history_target",
    change_time="hiso_df_atualizacao_ods",
    schema=schemas.STATUS_HISTORY,
    key="hiso_cd_objeto",
    clean_key=F.rtrim,
    inclusive=True,
    # Only a null flag yields a milestone, so it must not become ''.
    keep_null=("hiso_in_status_inativo",),
)
TEXT = AppendLoad(
    name="TEXTO_LONGO_MEDIDA",
    source="task_text",
    target="text_target",
    change_time="telo_df_atualizacao_ods",
    schema=schemas.TASK_TEXT,
    key="telo_cd_objeto",
    clean_key=strip_spaces,
)
LOADS = (EQUIPMENT, LOCATIONS, HISTORY, TEXT)

"""Streaming versions of the four loads. The checkpoint replaces the high-water mark."""

import logging
from collections.abc import Sequence
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from mendwork.functions.paths import at_sites
from mendwork.loads.definitions import (
    EQUIPMENT,
    HISTORY,
    LOCATIONS,
    TEXT,
    AppendLoad,
    UpsertLoad,
)
from mendwork.operators.changes import latest_per_key
from mendwork.operators.columns import missing_to_null, require_columns
from mendwork.plans.tasks import tasks_in_scope
from mendwork.settings import SITES
from mendwork.sources.parquet import ParquetStore
from mendwork.streaming.base import COMPACT_EVERY, StreamJob, batch_label

logger = logging.getLogger(__name__)


class UpsertStream(StreamJob):
    """Upserts each micro-batch into the load's target table.

    A batch writes only its own latest version of each key. Versions are merged on read, and the
    target is compacted after `compact_every` such writes. An older version never replaces a newer
    one, so arrival order and replays do not affect the result.

    `rejected_rows` maps each batch ID processed in this run to its number of rows with a null key.
    """

    load: ClassVar[UpsertLoad]

    def __init__(
        self,
        store: ParquetStore,
        sites: Sequence[str] = SITES,
        compact_every: int = COMPACT_EVERY,
    ) -> None:
        super().__init__(store)
        self.sites = sites
        self.compact_every = compact_every
        self.rejected_rows: dict[int, int] = {}

    def writer(self, changes_df: DataFrame) -> DataStreamWriter:
        scoped_df = missing_to_null(
            changes_df.filter(at_sites(self.load.path, self.sites))
        )
        return scoped_df.writeStream.foreachBatch(self._merge)

    def result(self) -> DataFrame:
        return self.store.table(self.load.target).read()

    def _merge(self, batch_df: DataFrame, batch_id: int) -> None:
        table = self.store.table(self.load.target)
        total, valid = batch_df.agg(F.count("*"), F.count(self.load.key)).first()
        keys = [self.load.key]
        change_time = self.load.change_time
        latest_df = latest_per_key(batch_df.dropna(subset=keys), keys, change_time)
        if not table.exists():
            table.create(latest_df, keys)
        elif valid:
            require_columns(table.read(), batch_df.columns, self.load.target)
            table.add_versions(latest_df, keys, change_time)
        if len(table.unmerged_paths()) >= self.compact_every:
            table.compact()
        self.rejected_rows[batch_id] = total - valid
        logger.info(
            "%s batch %d: %d rows, %d rejected",
            self.name,
            batch_id,
            total,
            total - valid,
        )


class AppendStream(StreamJob):
    """Appends rows for in-scope tasks to the load's target table, exactly once per batch.

    The scope is based on the tasks and notifications in the store when the batch is processed.
    """

    load: ClassVar[AppendLoad]

    def __init__(self, store: ParquetStore, sites: Sequence[str] = SITES) -> None:
        super().__init__(store)
        self.sites = sites

    def writer(self, df: DataFrame) -> DataStreamWriter:
        return df.writeStream.foreachBatch(self._append)

    def result(self) -> DataFrame:
        return self.store.table(self.load.target).read()

    def _append(self, batch_df: DataFrame, batch_id: int) -> None:
        tasks_df = self._task_scope(tasks_in_scope, sorted(self.sites))
        scoped_df = self.load.of_tasks(batch_df, tasks_df).drop("site")
        self.store.table(self.load.target).append(
            scoped_df, batch_label(batch_df, batch_id)
        )


class EquipmentStream(UpsertStream):
    """Upsert a stream of equipment changes into the target table."""

    name = "streamed_equipment"
    inputs = (EQUIPMENT.source,)
    load = EQUIPMENT


class LocationStream(UpsertStream):
    """Upsert a stream of location changes, preserving the target table's remarks."""

    name = "streamed_locations"
    inputs = (LOCATIONS.source,)
    load = LOCATIONS


class HistoryStream(AppendStream):
    """Append status changes for in-scope tasks as they arrive."""

    name = "streamed_history"
    inputs = (HISTORY.source,)
    load = HISTORY


class TextStream(AppendStream):
    """Append long-text lines for in-scope tasks as they arrive."""

    name = "streamed_text"
    inputs = (TEXT.source,)
    load = TEXT

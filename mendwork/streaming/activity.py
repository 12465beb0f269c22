"""Streaming activity reports: daily status counts, status flapping and prompt work order starts."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from mendwork.functions.numbers import or_zero
from mendwork.functions.paths import site_code
from mendwork.functions.text import is_non_blank, strip_spaces
from mendwork.functions.times import day_of, elapsed_hours, time_bucket
from mendwork.operators.changes import ALREADY_STORED_COLUMN, flag_stored_rows
from mendwork.operators.columns import project
from mendwork.plans.history import status_changes
from mendwork.plans.tasks import with_location
from mendwork.sources.parquet import ParquetStore
from mendwork.streaming.base import (
    BATCH_ID,
    COMPACT_EVERY,
    LatestByKeyTable,
    StreamJob,
    batch_label,
    deduplicate_stream,
    with_materialized_batch,
)


def _build_object_site_lookup(tasks: DataFrame, notifications: DataFrame) -> DataFrame:
    object_sites_df = project(
        with_location(tasks, notifications),
        object_key=strip_spaces("numero_objeto"),
        cod_plat=site_code("local_instalacao"),
    )
    return object_sites_df.dropna().distinct()


class DailyStatusCountStream(StreamJob):
    """Count deduplicated status changes by site, day and status code."""

    name = "daily_status_counts"
    inputs = ("status_history",)

    _KEYS = ("cod_plat", "change_day", "code")
    _COUNTS = ("set_count", "cleared_count")

    def writer(self, history: DataFrame) -> DataStreamWriter:
        stream_writer = deduplicate_stream(
            status_changes(history)
        ).writeStream.outputMode("update")
        return stream_writer.foreachBatch(
            with_materialized_batch(self.store.spark, self._add)
        )

    def result(self) -> DataFrame:
        return self.store.table(self.name).read().drop(BATCH_ID)

    def _add(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch into the running totals for each site, day and status code.

        The totals store the last applied batch ID, which makes replaying a batch idempotent.
        """
        table = self.store.table(self.name)
        current_batch_id = F.lit(batch_id).cast("long")
        batch_counts_df = self._count(batch_df)
        if not table.exists():
            table.replace(batch_counts_df.withColumn(BATCH_ID, current_batch_id))
            return
        batch_counts_df = batch_counts_df.select(
            *self._KEYS, F.struct(*self._COUNTS).alias("added")
        )
        is_new_batch = ~F.col(BATCH_ID).eqNullSafe(current_batch_id)
        totals = {
            name: or_zero(name) + or_zero(F.when(is_new_batch, F.col("added")[name]))
            for name in self._COUNTS
        }
        merged_df = table.read().join(batch_counts_df, list(self._KEYS), "full")
        table.replace(
            merged_df.withColumns({**totals, BATCH_ID: current_batch_id}).drop("added")
        )

    def _count(self, changes_df: DataFrame) -> DataFrame:
        return (
            changes_df.join(self._task_scope(_build_object_site_lookup), "object_key")
            .groupBy("cod_plat", day_of("changed_at").alias("change_day"), "code")
            .agg(
                F.count_if("sets").alias("set_count"),
                F.count_if(~F.col("sets")).alias("cleared_count"),
            )
        )


class StatusBurstStream(StreamJob):
    """Detect status flapping by sessionizing each object's changes into bursts.

    A session window would require a watermark and send each hot key to a single task. Instead,
    changes are pre-aggregated by object and time bucket. Buckets are `max_gap` wide, so all changes
    in one belong to the same burst. Buckets are sessionized on read, so late rows can merge bursts.
    """

    name = "status_bursts"
    inputs = ("status_history",)

    def __init__(
        self, store: ParquetStore, max_gap: timedelta = timedelta(hours=6)
    ) -> None:
        super().__init__(store)
        self.max_gap = max_gap
        self._slots = LatestByKeyTable(store.table(self.name), ["object_key", "slot"])

    def writer(self, history: DataFrame) -> DataStreamWriter:
        changed_at = F.col("hiso_dt_modificacao_status")
        buckets_df = (
            history.filter(F.col("hiso_cd_objeto").isNotNull() & changed_at.isNotNull())
            .groupBy(
                F.rtrim("hiso_cd_objeto").alias("object_key"),
                time_bucket(changed_at, self.max_gap).alias("slot"),
            )
            .agg(
                F.min(changed_at).alias("first_change"),
                F.max(changed_at).alias("last_change"),
                F.count("*").alias("row_count"),
            )
        )
        return buckets_df.writeStream.outputMode("update").foreachBatch(self._slots.put)

    def result(self, min_rows: int = 6) -> DataFrame:
        """Return bursts with at least `min_rows` changes, including ongoing bursts."""
        # With one row per bucket, window size is bounded by the time range, not the event volume.
        window = Window.partitionBy("object_key").orderBy("slot")
        gap = F.col("first_change") - F.lag("last_change").over(window)
        return (
            self._slots.read()
            .withColumn("follows_gap", gap > self.max_gap)
            .withColumn("burst", F.count_if("follows_gap").over(window))
            .groupBy("object_key", "burst")
            .agg(
                F.min("first_change").alias("first_change"),
                F.max("last_change").alias("last_change"),
                F.sum("row_count").alias("row_count"),
            )
            .filter(F.col("row_count") >= min_rows)
            .drop("burst")
        )


def match_order_starts(
    requests: DataFrame, starts: DataFrame, within: timedelta
) -> DataFrame:
    """Join requests (`nota`, `ordem`, `time`) to their order's starts at most `within` later.

    The range join runs as an equi-join on the same or next time bucket, which AQE can split on skew.
    """
    created_at = F.col("raised")
    started_at = F.col("data_inicio_real")
    bucket = time_bucket("time", within)
    bucketed_requests_df = project(
        requests,
        nota="nota",
        ordem="ordem",
        raised="time",
        period=F.explode(F.array(bucket, bucket + 1)),
    )
    bucketed_starts_df = project(
        starts, ordem="ordem", data_inicio_real="time", period=bucket
    )
    return (
        bucketed_requests_df.join(bucketed_starts_df, ["ordem", "period"])
        .filter(started_at.between(created_at, created_at + within))
        .select(
            "nota",
            started_at,
            "ordem",
            elapsed_hours(created_at, started_at).alias("hours_to_start"),
        )
    )


class OrderStartStream(StreamJob):
    """Join the notification and work order streams to find work that started promptly.

    A stream-stream join cannot split a skewed order key at runtime. Requests and starts are instead
    deduplicated into a narrow state table, and each micro-batch joins its new events to that table.
    """

    name = "order_starts"
    inputs = ("notifications", "work_orders")

    def __init__(
        self, store: ParquetStore, within: timedelta = timedelta(days=30)
    ) -> None:
        super().__init__(store)
        self.within = within
        self._seen = store.table(f"{self.name}_seen")

    def writer(
        self, notifications: DataFrame, work_orders: DataFrame
    ) -> DataStreamWriter:
        requests = project(
            notifications,
            is_start=F.lit(False),
            ordem="ordem",
            time="data_criacao",
            nota="nota",
        )
        starts = project(
            work_orders, is_start=F.lit(True), ordem="ordem", time="data_inicio_real"
        )
        events = requests.unionByName(starts, allowMissingColumns=True)
        valid_df = events.filter(is_non_blank("ordem") & F.col("time").isNotNull())
        return valid_df.writeStream.foreachBatch(self._match)

    def result(self) -> DataFrame:
        return self.store.table(self.name).read()

    def _match(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append new events and their matches. The batch label makes both writes idempotent."""
        label = batch_label(batch_df, batch_id)
        new_df = batch_df.distinct()
        if self._seen.exists():
            new_df = flag_stored_rows(new_df, self._seen.read()).filter(
                ~F.col(ALREADY_STORED_COLUMN)
            )
        self._seen.append(
            new_df.select(*batch_df.columns, F.lit(label).alias("batch")), label
        )

        seen_df = self._seen.read()
        is_new = F.col("batch") == label
        requests = seen_df.filter(~F.col("is_start"))
        starts = seen_df.filter("is_start")
        new_request_matches = match_order_starts(
            requests.filter(is_new), starts, self.within
        )
        new_start_matches = match_order_starts(
            requests.filter(~is_new), starts.filter(is_new), self.within
        )
        self.store.table(self.name).append(
            new_request_matches.unionByName(new_start_matches), label
        )
        if len(self._seen.paths()) >= COMPACT_EVERY:
            self._seen.compact()

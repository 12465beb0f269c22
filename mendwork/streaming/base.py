"""Shared source, checkpoint and result storage utilities for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from hashlib import sha256
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from mendwork import schemas
from mendwork.operators.changes import latest_per_key
from mendwork.sources.parquet import ParquetStore, ParquetTable
from mendwork.sources.scratch import temporary_copy

BatchHandler = Callable[[DataFrame, int], None]

BATCH_ID = "batch_id"
MAX_BATCH_BYTES = 64 << 30
COMPACT_EVERY = 32


def read_stream(
    spark: SparkSession, path: str, table: str, max_batch_bytes: int = MAX_BATCH_BYTES
) -> DataFrame:
    """Read a directory of Parquet files as a stream, using the table's declared schema."""
    reader = spark.readStream.schema(schemas.TABLES[table])
    return reader.option("maxBytesPerTrigger", max_batch_bytes).parquet(path)


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the batch where it first arrives. Requires update mode.

    Unlike `dropDuplicates`, an aggregation combines duplicates before the shuffle. A row is new
    as long as all its duplicates have the same batch timestamp, which is preserved on replay.
    """
    return (
        stream.withColumn("_batch_time", F.current_timestamp())
        .groupBy(*stream.columns)
        .agg((F.min("_batch_time") == F.max("_batch_time")).alias("_is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )


def with_materialized_batch(spark: SparkSession, handler: BatchHandler) -> BatchHandler:
    """Materialize each micro-batch of a stateful query so that `handler` can safely join it.

    Spark plans these batches without adaptive query execution, so skewed keys are not split. It
    also commits state only if the whole batch is consumed, which a join does not guarantee.
    """

    def wrapper(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_copy(spark, batch_df) as materialized_df:
            handler(materialized_df, batch_id)

    return wrapper


def batch_label(batch_df: DataFrame, batch_id: int) -> str:
    """Return the batch's idempotency key, stable across replays but unique to the checkpoint."""
    query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
        "sql.streaming.queryId"
    )
    return f"{query_id}-{batch_id}"


class StreamJob(ABC):
    """A streaming job that writes its result and checkpoint to a store's output directory.

    `inputs` names the tables that arrive as streams; any others are read from the store.
    """

    name: ClassVar[str]
    inputs: ClassVar[tuple[str, ...]]

    def __init__(self, store: ParquetStore) -> None:
        self.store = store

    @abstractmethod
    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Build the query and sink for the input streams. The sink must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output of the batches processed so far."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Process the available data and stop, or trigger at an interval such as '5 minutes'."""
        checkpoint = f"{self.store.output_dir}/{self.name}.checkpoint"
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = self.writer(*streams).option("checkpointLocation", checkpoint)
        return writer.trigger(**trigger).start()

    def follow(self, landing_dir: str, every: str | None = None) -> StreamingQuery:
        """Start streaming from `landing_dir`, which has one subdirectory per input table."""
        spark = self.store.spark
        streams = (
            read_stream(spark, f"{landing_dir}/{table}", table) for table in self.inputs
        )
        return self.start(*streams, every=every)

    def _task_scope(
        self, build: Callable[..., DataFrame], *settings: object
    ) -> DataFrame:
        """Return `build(tasks, notifications, *settings)`, cached on disk until inputs change."""
        sources = [self.store.table(name) for name in ("tasks", "notifications")]
        input_state = repr([*(table.state() for table in sources), *settings])
        cache_key = sha256(input_state.encode()).hexdigest()[:32]
        scope = self.store.table(f"{self.name}_scope")
        if scope.labels()[-1:] != [cache_key]:
            scope.replace(
                build(*(table.read() for table in sources), *settings), cache_key
            )
        return scope.read()


class LatestByKeyTable:
    """A merge-on-read table that exposes the latest row per key.

    Each batch appends only its changed rows, so write cost does not grow with the table. Superseded
    rows are filtered on read and removed by periodic compaction. Replaying a batch is idempotent.
    """

    def __init__(
        self,
        table: ParquetTable,
        keys: Sequence[str],
        compact_every: int = COMPACT_EVERY,
    ) -> None:
        self._table = table
        self._keys = keys
        self._compact_every = compact_every

    def put(self, df: DataFrame, batch_id: int) -> None:
        """Upsert the rows by key."""
        self._table.append(df.withColumn(BATCH_ID, F.lit(batch_id).cast("long")))
        if (batch_id + 1) % self._compact_every == 0:
            self._table.replace(self._current())

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._current().drop(BATCH_ID)

    def _current(self) -> DataFrame:
        return latest_per_key(self._table.read(), self._keys, BATCH_ID)

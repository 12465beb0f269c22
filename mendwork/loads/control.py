"""The control table, which tracks each load's watermark: the latest source change time loaded."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mendwork import schemas
from mendwork.functions.times import time_literal
from mendwork.operators.columns import cast_to_schema, create_literal_df
from mendwork.operators.joins import union_all
from mendwork.sources.tables import Store

CONTROL_TABLE = "sync_control"


def get_latest_watermarks(control_df: DataFrame) -> DataFrame:
    """Return the row count (`control_rows`) and latest watermark (`mark`) per `nome_tabela`."""
    return control_df.groupBy("nome_tabela").agg(
        F.count("*").alias("control_rows"), F.max("ultima_atualizacao").alias("mark")
    )


def with_audit_columns(
    df: DataFrame, timestamp: datetime | None = None, user: str | None = None
) -> DataFrame:
    """Set the timestamp and user on control rows, defaulting to the current time and user."""
    return df.withColumns(
        {
            "ultima_atualizacao": (
                F.localtimestamp() if timestamp is None else time_literal(timestamp)
            ),
            "usuario": F.current_user() if user is None else F.lit(user),
        }
    )


class ControlTable:
    """A store's watermark table. It holds a few rows per load, regardless of data volume."""

    def __init__(self, store: Store) -> None:
        self._spark = store.spark
        self._table = store.table(CONTROL_TABLE)

    def marks(self) -> dict[str, datetime | None]:
        """Return the watermark of every load that has a control row."""
        if not self._table.exists():
            return {}
        # The table is tiny, so coalesce to one partition to aggregate without a shuffle.
        control_df = cast_to_schema(self._table.read(), schemas.SYNC_CONTROL).coalesce(
            1
        )
        return {
            row.nome_tabela: row.mark
            for row in get_latest_watermarks(control_df).collect()
        }

    def mark(self, load_name: str) -> datetime | None:
        """Return a load's watermark. None (missing row or null timestamp) triggers a full load."""
        return self.marks().get(load_name)

    def advance(
        self, watermarks: Mapping[str, datetime | None], user: str | None = None
    ) -> None:
        """Upsert the watermarks of the given loads.

        Watermarks never move backward, and rows for other loads are left unchanged.
        """
        current = self.marks()
        changes = [
            with_audit_columns(self._row_for(name), watermark, user)
            for name, watermark in watermarks.items()
            if watermark is not None and watermark > (current.get(name) or datetime.min)
        ]
        if not changes:
            return
        df = union_all(changes).coalesce(1)
        if current:
            is_update = F.col("nome_tabela").isin(
                [name for name in watermarks if name in current]
            )
            self._table.merge(
                ["nome_tabela"], df.filter(is_update), df.filter(~is_update)
            )
        else:
            self._table.create(df, ["nome_tabela"])

    def _row_for(self, load_name: str) -> DataFrame:
        return create_literal_df(
            self._spark, [[load_name]], schemas.build_schema(nome_tabela=schemas.TEXT)
        )

"""Deploy the reports to a catalog database as persistent views over the loaded tables."""

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from mendwork import schemas
from mendwork.loads.control import CONTROL_TABLE
from mendwork.loads.definitions import HISTORY, LOADS, TEXT
from mendwork.loads.runner import run_loads
from mendwork.operators.columns import create_empty_df
from mendwork.plans.stored_views import create_views
from mendwork.settings import CATALOG_DATABASE, SITES
from mendwork.sources.files import Folder
from mendwork.sources.metastore import CatalogDatabase, quote_identifier
from mendwork.sources.parquet import ParquetStore, open_folder_store
from mendwork.sources.scratch import create_scratch_folder

_SOURCE_TABLES = ("notifications", "tasks", "work_orders", "order_operations")
_EMPTY_TABLE_SCHEMAS = {
    HISTORY.target: HISTORY.schema,
    TEXT.target: TEXT.schema,
    CONTROL_TABLE: schemas.SYNC_CONTROL,
}


def deploy_views(
    store: ParquetStore, database: str, database_dir: str
) -> CatalogDatabase:
    """Set up a catalog database with the five views, and return it as a target for the loads.

    Existing tables are unchanged, so redeploying only replaces the view definitions. Missing
    source tables are linked to their source files. Missing target and control tables are copied
    from `store` into `database_dir`, after which the views reflect loads into the catalog.
    """
    catalog = CatalogDatabase(store.spark, database)
    catalog.create(Folder(store.spark, database_dir).uri())
    for name in _SOURCE_TABLES:
        if not catalog.table(name).exists():
            catalog.table(name).link(_source_table_uri(store, name))
    # Copy watermarks last so an interrupted deployment never leaves a watermark without its rows.
    for name in [*(load.target for load in LOADS), CONTROL_TABLE]:
        if catalog.table(name).exists():
            continue
        if store.table(name).exists():
            catalog.table(name).replace(store.table(name).read())
        elif name in _EMPTY_TABLE_SCHEMAS:
            catalog.table(name).replace(
                create_empty_df(store.spark, _EMPTY_TABLE_SCHEMAS[name])
            )
    create_views(catalog, TEXT.target, HISTORY.target)
    return catalog


def deploy_catalog_views(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
    sites: Sequence[str] = SITES,
) -> DataFrame:
    """Deploy the views, load history and text, and read the task report from a new session.

    Without `output_dir`, run a trial on scratch storage, by default in a uniquely named database.
    """
    database = database or CATALOG_DATABASE + (
        "" if output_dir else f"_trial_{uuid4().hex}"
    )
    store = open_folder_store(spark, data_dir)
    catalog = deploy_views(store, database, output_dir or create_scratch_folder(spark))
    run_loads([HISTORY, TEXT], store, catalog, sites)
    return spark.newSession().table(quote_identifier(database, "view_tasks"))


def _source_table_uri(store: ParquetStore, name: str) -> str:
    table = store.table(name)
    if table.paths() != [table.base]:
        raise ValueError(
            f"{name} must lie in {table.base} alone, or be in the catalog already"
        )
    return Folder(store.spark, table.base).uri()

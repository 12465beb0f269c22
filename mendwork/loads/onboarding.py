"""Onboard new sites into target tables that are already loaded incrementally.

The regular loads cannot backfill new sites, because their watermarks are past those sites' history.
The same loads therefore run under separate control rows: a full load first, then incrementally.
"""

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from mendwork import schemas
from mendwork.loads.control import ControlTable
from mendwork.loads.definitions import EQUIPMENT, HISTORY, LOCATIONS, TEXT, Load
from mendwork.loads.jobs import with_target_row_counts
from mendwork.loads.runner import run_loads
from mendwork.operators.columns import create_literal_df
from mendwork.settings import NEW_SITES, NEW_SITES_SUFFIX
from mendwork.sources.parquet import open_store
from mendwork.sources.tables import Store

# Equipment moves between sites, so its last version at a new site may be older than the stored one.
_LOADS = (replace(EQUIPMENT, keep_later=True), LOCATIONS, HISTORY, TEXT)

_SUMMARY_SCHEMA = schemas.build_schema(
    nome_tabela=schemas.TEXT,
    full_load=schemas.BOOLEAN,
    rows_added=schemas.LONG,
    rows_updated=schemas.LONG,
    new_mark=schemas.TIME,
    regular_mark=schemas.TIME,
)


def onboard_sites(
    source: Store,
    target: Store,
    sites: Sequence[str],
    control_names: Mapping[str, str] | None = None,
) -> DataFrame:
    """Run all four loads for the given sites and return a post-load summary row for each.

    `control_names` maps a load's regular name to its onboarding name; the default adds a suffix.
    `full_load` is true if no watermark existed under that name. `rows_updated` counts overwritten
    target rows, whether or not their values changed. Stored equipment records that are newer than
    the incoming version are preserved.
    """
    loads = _rename_loads(control_names or {})
    control = ControlTable(target)
    old_watermarks = control.marks()
    results = run_loads(list(loads.values()), source, target, sites)
    new_watermarks = control.marks()
    rows = [
        (
            load.name,
            old_watermarks.get(load.name) is None,
            results[load.name].inserted,
            results[load.name].overwritten,
            new_watermarks.get(load.name),
            new_watermarks.get(regular_name),
        )
        for regular_name, load in loads.items()
    ]
    summary_df = create_literal_df(target.spark, rows, _SUMMARY_SCHEMA)
    *result_cols, new_watermark_col, regular_watermark_col = summary_df.columns
    result_df = with_target_row_counts(summary_df, list(loads.values()), target)
    return result_df.select(
        *result_cols, "target_rows", new_watermark_col, regular_watermark_col
    )


def onboard_new_sites(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    sites: Sequence[str] = NEW_SITES,
    control_names: Mapping[str, str] | None = None,
) -> DataFrame:
    """Backfill new sites into the four target tables without changing the regular watermarks."""
    store = open_store(spark, data_dir, output_dir)
    return onboard_sites(store, store, sites, control_names)


def _rename_loads(control_names: Mapping[str, str]) -> dict[str, Load]:
    """Return the loads renamed to use separate control rows, keyed by their regular names."""
    defaults = {load.name: load.name + NEW_SITES_SUFFIX for load in _LOADS}
    if unknown := control_names.keys() - defaults.keys():
        raise ValueError(f"there is no load named {', '.join(sorted(unknown))}")
    names = {**defaults, **control_names}
    if len({*names, *names.values()}) < 2 * len(names):
        raise ValueError(
            f"each load needs a control row that no other load uses: {names}"
        )
    return {load.name: replace(load, name=names[load.name]) for load in _LOADS}

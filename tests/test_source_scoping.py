"""Tests for loads that push the join of history and text to tasks down to the source database."""

from uuid import uuid4

import pytest

from mendwork.loads.definitions import HISTORY, TEXT
from mendwork.settings import SITES
from mendwork.sources.jdbc import Database
from mendwork.sources.parquet import open_folder_store
from tests.support import day, collect_sorted, write_tables

COMPARED_COLUMNS = {
    "notifications": ["nota", "tipo_nota", "local_instalacao"],
    "tasks": ["numero_objeto", "numero_nota"],
    HISTORY.source: [HISTORY.key],
    TEXT.source: [TEXT.key],
}

# Unlike most database servers, Derby has no built-in REPLACE function.
REPLACE_FUNCTION = """
CREATE FUNCTION REPLACE(whole VARCHAR(900), old_part VARCHAR(9), new_part VARCHAR(9))
RETURNS VARCHAR(900) LANGUAGE JAVA PARAMETER STYLE JAVA NO SQL DETERMINISTIC
EXTERNAL NAME 'org.apache.commons.lang3.StringUtils.replace'
"""


def new_database(spark, **settings):
    return Database(spark, f"jdbc:derby:memory:{uuid4().hex};create=true", **settings)


@pytest.fixture(scope="module")
def files(spark, tmp_path_factory):
    """Return a Parquet store where some values match only if trailing spaces are ignored, as in SQL."""
    notifications = [
        ("N1", "ZR", "900000.1"),
        ("N2", "ZR ", "900000.1"),
        ("N3", "ZR", "111111.1"),
    ]
    tasks = [("N1", "T 1"), ("N1", "T 1"), ("N1 ", "T2"), ("N2", "T3"), ("N3", "T4")]
    changes = [
        (key, day(n))
        for key in ("T1", "T1 ", " T1", "T2", "T3", "T4")
        for n in (1, 2, 3)
    ]
    folder = write_tables(
        tmp_path_factory.mktemp("scoped"),
        notifications=[
            dict(zip(COMPARED_COLUMNS["notifications"], row)) for row in notifications
        ],
        tasks=[
            {"numero_nota": notification_id, "numero_objeto": key}
            for notification_id, key in tasks
        ],
        **{
            load.source: [
                {load.key: key, load.change_time: changed_at}
                for key, changed_at in changes
            ]
            for load in (HISTORY, TEXT)
        },
    )
    return open_folder_store(spark, folder)


@pytest.fixture(scope="module")
def source(spark, files):
    database = new_database(spark, scope_at_source=True)
    database.execute(REPLACE_FUNCTION)
    for name, keys in COMPARED_COLUMNS.items():
        database.write(files.table(name).read(), name, "errorifexists", keys)
    return database


@pytest.mark.parametrize(
    ("load", "mark", "count"),
    [(HISTORY, None, 12), (HISTORY, day(2), 8), (TEXT, day(2), 6)],
)
def test_pushdown_extract_matches_spark_extract(files, source, load, mark, count):
    extracted_rows = collect_sorted(load.extract(source, mark, SITES))
    assert (
        extracted_rows == collect_sorted(load.extract(files, mark, SITES))
        and len(extracted_rows) == count
    )


def test_scope_and_watermark_filters_are_pushed_down_to_database(source):
    plan = HISTORY.extract(source, day(2), SITES)._jdf.queryExecution().executedPlan()
    assert plan.collectLeaves().size() == 1
    pushed_filters = plan.collectLeaves().head().handledFilters().toString()
    assert f"GreaterThanOrEqual({HISTORY.change_time}" in pushed_filters
    assert "EqualTo" not in pushed_filters and "StartsWith" not in pushed_filters
    scoped_df = source.table(HISTORY.source).read_with_tasks(HISTORY.key, "ZR", SITES)
    assert ("T4",) not in collect_sorted(scoped_df, HISTORY.key)

"""Spark SQL definitions of the five reporting views, since a catalog stores views only as SQL.

Only the joins and filters are handwritten. Spark generates the column expressions from the
DataFrame reports, so every stage, flag and deadline is still defined once, in `mendwork.rules`.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from mendwork.operators.columns import create_empty_df, require_columns
from mendwork.plans import views
from mendwork.plans.history import MILESTONES
from mendwork.rules.notifications import TASK_TYPE
from mendwork.sources.metastore import CatalogDatabase, quote_identifier, quote_literal

# As in `views.task_detail`, use inner joins and add unmatched parents separately, because AQE
# cannot split a left join when one parent has most of the children. Each `CASE` is a no-op on the
# key: as in `lookup_join`, it gives the join its own stage, which skew splitting also requires.
TASK_DETAIL_SQL = """
WITH parents AS (SELECT {parent_columns} FROM {notifications} WHERE tipo_nota = {task_type}),
steps AS (
    SELECT {step_columns}, numero_nota AS nota_nota,
        coalesce(rtrim(numero_objeto), ' ') AS object_key
    FROM {tasks}
),
lines AS (SELECT {line_columns}, rtrim(telo_cd_objeto) AS object_key FROM {task_text}),
reached AS (
    SELECT rtrim(hiso_cd_objeto) AS status_hiso_cd_objeto, {milestone_columns}
    FROM {status_history}
    WHERE hiso_in_status_inativo IS NULL AND rtrim(hiso_tx_breve_status) IN ({milestone_codes})
    GROUP BY rtrim(hiso_cd_objeto)
),
padded_lines AS (
    SELECT * FROM lines
    UNION ALL
    SELECT {no_line}, object_key
    FROM (
        SELECT object_key, false AS is_line FROM steps UNION ALL SELECT object_key, true FROM lines
    )
    GROUP BY object_key
    HAVING NOT max(is_line)
),
by_key AS (
    SELECT * EXCEPT (object_key), CASE WHEN object_key IS NOT NULL THEN object_key END AS object_key
    FROM padded_lines
    LEFT JOIN reached
        ON object_key = CASE WHEN status_hiso_cd_objeto IS NOT NULL THEN status_hiso_cd_objeto END
)
SELECT parents.*, steps.* EXCEPT (nota_nota, object_key), by_key.* EXCEPT (object_key)
FROM steps
JOIN parents ON parents.nota_nota = steps.nota_nota
JOIN by_key ON by_key.object_key = steps.object_key
UNION ALL
SELECT parents.*, {no_task}
FROM parents
LEFT ANTI JOIN (SELECT DISTINCT medida_numero_nota FROM steps)
    ON nota_nota = CASE WHEN medida_numero_nota IS NOT NULL THEN medida_numero_nota END
"""


def create_views(
    database: CatalogDatabase, text_table: str, history_table: str
) -> list[str]:
    """Create or replace the five views over the database's tables and return their names.

    No data is read or written. If any table is missing a required column, the call fails
    before any view is modified.
    """
    tables = {name: name for name in views.NEEDED_COLUMNS}
    tables |= {"task_text": text_table, "status_history": history_table}
    for name, required in views.NEEDED_COLUMNS.items():
        require_columns(database.table(tables[name]).read(), required, tables[name])

    qualified = {
        name: quote_identifier(database.name, table) for name, table in tables.items()
    }
    database.define_view("view_task_detail", _build_task_detail_sql(**qualified))
    non_task_filter = f"WHERE tipo_nota != {quote_literal(TASK_TYPE)}"
    reports = {
        "view_tasks": (views.task_report, "view_task_detail", ""),
        "view_notifications": (
            views.notification_report,
            "notifications",
            non_task_filter,
        ),
        "view_work_orders": (views.work_order_report, "work_orders", ""),
        "view_operations": (views.operation_report, "order_operations", ""),
    }
    for name, (build_report, source, where_clause) in reports.items():
        empty_df = create_empty_df(database.spark, database.table(source).read().schema)
        columns = _select_list(build_report(empty_df))
        relation = quote_identifier(database.name, source)
        database.define_view(name, f"SELECT {columns}\nFROM {relation} {where_clause}")
    return ["view_task_detail", *reports]


def _select_list(report: DataFrame) -> str:
    """Return the report's final projection as a SQL select list."""
    columns = report._jdf.queryExecution().analyzed().projectList()
    return ",\n".join(columns.apply(i).sql() for i in range(columns.size()))


def _build_task_detail_sql(**tables: str) -> str:
    def alias_with_prefix(prefix: str, names: Iterable[str]) -> str:
        return ", ".join(f"{name} AS {prefix}{name}" for name in names)

    def null_placeholders(names: Iterable[str]) -> str:
        return ", ".join("NULL" for _ in names)

    def latest_sql(code: str) -> str:
        return f"max(if(rtrim(hiso_tx_breve_status) = {code}, hiso_dt_modificacao_status, NULL))"

    codes = {name: quote_literal(code) for name, code in MILESTONES.items()}
    task_cols = [
        *views.DETAIL_TASK_COLUMNS,
        *views.DETAIL_TEXT_COLUMNS,
        "hiso_cd_objeto",
        *codes,
    ]
    return TASK_DETAIL_SQL.format(
        **tables,
        task_type=quote_literal(TASK_TYPE),
        parent_columns=alias_with_prefix("nota_", views.DETAIL_NOTIFICATION_COLUMNS),
        step_columns=alias_with_prefix("medida_", views.DETAIL_TASK_COLUMNS),
        line_columns=alias_with_prefix("txt_longo_", views.DETAIL_TEXT_COLUMNS),
        milestone_columns=", ".join(
            f"{latest_sql(codes[name])} AS status_{name}" for name in codes
        ),
        milestone_codes=", ".join(codes.values()),
        no_line=null_placeholders(views.DETAIL_TEXT_COLUMNS),
        no_task=null_placeholders(task_cols),
    )

"""Load, report on and audit maintenance records."""

import argparse
import inspect
import logging
import tomllib
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from mendwork.catalog import JOBS, LOADS, STREAMS
from mendwork.loads.jobs import load_and_summarize
from mendwork.reports.deployment import deploy_views
from mendwork.reports.views import register_store_views
from mendwork.session import build_session
from mendwork.settings import CATALOG_DATABASE, SITES
from mendwork.sources.jdbc import Database
from mendwork.sources.metastore import CatalogDatabase
from mendwork.sources.parquet import ParquetStore, open_folder_store
from mendwork.sources.tables import Store

PREVIEW_ROWS = 20
CATALOG_PREFIX = "catalog:"
STORE_HELP = (
    f"a folder, a .toml file naming a JDBC database, or {CATALOG_PREFIX}DATABASE"
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. Exceptions propagate, so failures exit with a non-zero status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("mendwork").setLevel(logging.INFO)
    options.command(options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="mendwork", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler: Callable[..., None]) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    add_command("list", _list)

    load = add_command("load", _load)
    load.add_argument("--only", nargs="+", choices=LOADS, help="default: all four")
    for name, definition in LOADS.items():
        load.add_argument(
            f"--{name}-mark", default=definition.name, help="name of its control row"
        )
    for flag in ("--source", "--target"):
        load.add_argument(flag, required=True, help=STORE_HELP)

    run = add_command("run", _run)
    run.add_argument("job", choices=JOBS, metavar="job", help="see the list command")
    run.add_argument(
        "--store", help="where a job keeps what it changes; default: a trial run"
    )
    run.add_argument(
        "--as-of", type=date.fromisoformat, help="the day a report describes"
    )
    run.add_argument("--database", help="the catalog database for lasting views")
    run.add_argument(
        "--cutoff", type=datetime.fromisoformat, help="refresh changes from then on"
    )
    run.add_argument(
        "--control-name",
        nargs=2,
        action="append",
        metavar=("REGULAR", "OWN"),
        help="the control row that new sites use in place of a load's regular one",
    )

    sql = add_command("sql", _sql)
    sql.add_argument("statement")
    sql.add_argument("--data", required=True, help=STORE_HELP)
    sql.add_argument(
        "--on-copies", action="store_true", help="use the loaded history and text"
    )
    sql.add_argument(
        "--blank-is-active", action="store_true", help="read a blank flag as null"
    )
    sql.add_argument(
        "--ignore-case", action="store_true", help="match codes in any case"
    )

    deploy = add_command("deploy", _deploy)
    deploy.add_argument(
        "--database", default=CATALOG_DATABASE, help="its name in the catalog"
    )
    deploy.add_argument(
        "--store", required=True, help="where its copies and marks are kept"
    )

    compact = add_command("compact", _compact)
    compact.add_argument("table")

    stream = add_command("stream", _stream)
    stream.add_argument(
        "job", choices=STREAMS, metavar="job", help="see the list command"
    )
    stream.add_argument(
        "--landing", required=True, help="has a folder of files per input table"
    )
    stream.add_argument(
        "--store", required=True, help="where results and checkpoints are kept"
    )
    stream.add_argument(
        "--every", help="such as '5 minutes'; default: catch up and stop"
    )

    for subparser in (run, stream, deploy, compact):
        subparser.add_argument(
            "--data", required=True, help="the folder with the tables"
        )
    for subparser in (run, sql):
        subparser.add_argument(
            "--save", help="a new folder for the result; default: show some rows"
        )
    for subparser in (load, run, stream):
        subparser.add_argument("--sites", nargs="+", help="the sites to load")
    return parser


def _list(options: argparse.Namespace) -> None:
    """List the available jobs and streams."""
    for command, registry in (("run", JOBS), ("stream", STREAMS)):
        for name, job in registry.items():
            print(f"{command} {name}\n    {inspect.getdoc(job).splitlines()[0]}")


def _load(options: argparse.Namespace) -> None:
    """Incrementally load changes since the last run from a source to a target."""
    spark = build_session()
    loads = [
        replace(load, name=getattr(options, f"{name}_mark"))
        for name, load in LOADS.items()
        if name in (options.only or LOADS)
    ]
    source = _open_store(spark, options.source)
    target = _open_store(spark, options.target)
    load_and_summarize(loads, source, target, options.sites or SITES).show(
        truncate=False
    )


def _run(options: argparse.Namespace) -> None:
    """Run a report, audit, model or table maintenance job."""
    job = JOBS[options.job]
    job_kwargs = _validate_job_options(
        job,
        output_dir=options.store,
        as_of=options.as_of,
        sites=options.sites,
        database=options.database,
        cutoff=options.cutoff,
        control_names=options.control_name and dict(options.control_name),
    )
    _show_or_write(job(build_session(), options.data, **job_kwargs), options.save)


def _sql(options: argparse.Namespace) -> None:
    """Query the five reporting views."""
    spark = build_session()
    store = _open_store(spark, options.data)
    register_store_views(
        store, options.on_copies, options.blank_is_active, options.ignore_case
    )
    _show_or_write(spark.sql(options.statement), options.save)


def _deploy(options: argparse.Namespace) -> None:
    """Deploy the five reporting views to a catalog database, backed by incremental load targets."""
    deploy_views(
        open_folder_store(build_session(), options.data),
        options.database,
        options.store,
    )


def _compact(options: argparse.Namespace) -> None:
    """Compact a Parquet table into fewer files and print its obsolete directories."""
    table = open_folder_store(build_session(), options.data).table(options.table)
    table.compact()
    print(*table.obsolete_paths(), sep="\n")


def _stream(options: argparse.Namespace) -> None:
    """Run a streaming job on files arriving in a landing directory."""
    job_class = STREAMS[options.job]
    job_kwargs = _validate_job_options(job_class, sites=options.sites)
    job = job_class(
        ParquetStore(build_session(), options.data, options.store), **job_kwargs
    )
    job.follow(options.landing, options.every).awaitTermination()
    job.result().show(PREVIEW_ROWS)


def _validate_job_options(job: Callable[..., object], **options: Any) -> dict[str, Any]:
    """Return the options that were provided, exiting if the job does not accept one of them."""
    provided = {name: value for name, value in options.items() if value is not None}
    if unsupported := provided.keys() - inspect.signature(job).parameters.keys():
        raise SystemExit(
            f"{job.__name__} has no setting {', '.join(sorted(unsupported))}"
        )
    return provided


def _open_store(spark: SparkSession, location: str) -> Store:
    if location.startswith(CATALOG_PREFIX):
        return CatalogDatabase(spark, location.removeprefix(CATALOG_PREFIX))
    if location.endswith(".toml"):
        return Database(
            spark, **tomllib.loads(Path(location).read_text(encoding="utf-8"))
        )
    return open_folder_store(spark, location)


def _show_or_write(df: DataFrame, output_dir: str | None) -> None:
    if output_dir is None:
        df.show(PREVIEW_ROWS)
    else:
        df.write.parquet(output_dir)

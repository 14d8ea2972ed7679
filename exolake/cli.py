"""Command-line interface. Run with `python -m exolake <command>` or through spark-submit."""

import argparse
import importlib
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from exolake.analytics.sql import install_functions, install_views
from exolake.enrichment.fetching import PageFetcher
from exolake.enrichment.recovery import evict_failed_entries
from exolake.enrichment.type_cache import TypeCache
from exolake.plans.metrics import count_stage_rows
from exolake.plans.refresh import RefreshSources, refresh_catalog
from exolake.session import build_session
from exolake.sources.archive import PUBLIC_ARCHIVE_URL, TapService
from exolake.sources.sites import PUBLIC_SITE_URL, LiveSite
from exolake.warehouse.database import (
    DEFAULT_BATCH_SIZE,
    Database,
    export_catalog,
    log_export,
)
from exolake.warehouse.publishing import PublishOutcome, Warehouse


def main(argv: Sequence[str] | None = None) -> int:
    """Run the requested command and return its exit code."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("exolake").setLevel(logging.INFO)
    return options.command(build_session(options.master), options)


def _handle_refresh(spark: SparkSession, options: argparse.Namespace) -> int:
    if options.data_dir:
        sources = RefreshSources.from_folder(
            spark, options.data_dir, options.supplement, options.cache
        )
    else:
        archive = TapService(options.archive_url)
        site = LiveSite(options.site_url)
        sources = RefreshSources.from_services(
            spark, archive, site, options.supplement, options.cache, options.limit
        )
    if options.refetch_failed:
        cache = TypeCache(spark, options.warehouse, sources.cache_seed)
        evict_failed_entries(cache, PageFetcher(sources.site, options.warehouse))
    report = refresh_catalog(sources, options.warehouse, options.limit)
    publish_result = report.publication
    print(f"{publish_result.outcome}: {publish_result.row_counts}")
    if publish_result.violations is not None:
        publish_result.violations.show(truncate=False)
    if options.metrics and report.stages:
        count_stage_rows(report.stages).show(truncate=False)
    return 0 if publish_result.outcome is PublishOutcome.PUBLISHED else 1


def _handle_export(spark: SparkSession, options: argparse.Namespace) -> int:
    database = (
        Database(options.jdbc_url) if options.jdbc_url else Database.from_environment()
    )
    warehouse = Warehouse(spark, options.warehouse)
    if not warehouse.folder.versions():
        print(
            f"Nothing is published in {options.warehouse}; the database keeps its tables"
        )
        return 1
    log_export(export_catalog(warehouse.read(), database, options.batch_size))
    return 0


def _handle_sql(spark: SparkSession, options: argparse.Namespace) -> int:
    catalog = Warehouse(spark, options.warehouse).read()
    install_views(catalog)
    install_functions(catalog.planets)
    return _output_result(spark.sql(options.query), options)


def _handle_run(spark: SparkSession, options: argparse.Namespace) -> int:
    module_name, _, function_name = options.job.rpartition(".")
    job = getattr(importlib.import_module(f"exolake.{module_name}"), function_name)
    if options.output_dir is None:
        return _output_result(job(spark, options.data_dir), options)
    if "output_dir" not in inspect.signature(job).parameters:
        print(f"{options.job} keeps no tables; use --save to write its result")
        return 2
    return _output_result(
        job(spark, options.data_dir, output_dir=options.output_dir), options
    )


def _output_result(result: DataFrame, options: argparse.Namespace) -> int:
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show(options.rows, truncate=False)
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="exolake", description="Exoplanet catalogue jobs"
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit sets one")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    refresh = subparsers.add_parser(
        "refresh", help="rebuild the warehouse from the sources"
    )
    refresh.set_defaults(command=_handle_refresh)
    refresh.add_argument(
        "warehouse", help="folder of the warehouse, the type cache and the pages"
    )
    refresh.add_argument(
        "--data-dir", help="read saved tables instead of the live services"
    )
    refresh.add_argument("--archive-url", default=PUBLIC_ARCHIVE_URL)
    refresh.add_argument("--site-url", default=PUBLIC_SITE_URL)
    refresh.add_argument("--supplement", help="the habitability CSV file")
    refresh.add_argument("--cache", help="a type cache CSV file to start from")
    refresh.add_argument("--limit", type=int, help="extract only this many planet rows")
    refresh.add_argument(
        "--refetch-failed", action="store_true", help="ask for failed pages again"
    )
    refresh.add_argument(
        "--metrics", action="store_true", help="count the rows of every stage"
    )

    export = subparsers.add_parser(
        "export", help="copy the warehouse into a relational database"
    )
    export.set_defaults(command=_handle_export)
    export.add_argument("warehouse")
    export.add_argument(
        "--jdbc-url", help="by default, PostgreSQL as the DB_* variables name it"
    )
    export.add_argument("--batch-size", type=int, default=DEFAULT_BATCH_SIZE)

    sql = subparsers.add_parser(
        "sql", help="query the warehouse's tables, views and functions"
    )
    sql.set_defaults(command=_handle_sql)
    sql.add_argument("warehouse")
    sql.add_argument("query")

    run = subparsers.add_parser("run", help="run any job on a data folder")
    run.set_defaults(command=_handle_run)
    run.add_argument(
        "job", help="module and function, such as analytics.views.planet_details"
    )
    run.add_argument("data_dir")
    run.add_argument("--output-dir", help="where a job that writes tables keeps them")

    for subparser in (sql, run):
        subparser.add_argument(
            "--save", help="write the result as Parquet to this new folder"
        )
        subparser.add_argument(
            "--rows", type=int, default=20, help="how many rows to show otherwise"
        )
    return parser

"""The command line, with one subcommand per job. See ``python -m starload --help``."""

from __future__ import annotations

import inspect
import logging
import os
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from functools import partial
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from starload import Database, Extracts, Snapshot, Warehouse, build_session
from starload.analytics.measures import sum_columns
from starload.audits.facts import reconcile
from starload.errors import LoadError
from starload.model import (
    ARTICLE,
    CUSTOMER,
    MASTER_FEED,
    DIMENSION_SPECS,
    SALE_FEED,
    STAGE_SALE,
    STAR_TABLES,
)
from starload.plans import (
    bootstrap,
    facts,
    generator,
    history,
    metadata,
    nightly,
    staging,
    star,
)
from starload.plans.calendars import DEFAULT_DATE_RANGE
from starload.plans.loading import summarize_run
from starload.queries import all_queries
from starload.session import union_all
from starload.sources.catalog import describe_columns, import_external_tables
from starload.sources.extracts import Source
from starload.streaming import intake, totals, upserts

_MAX_DISPLAY_ROWS = 50

# Each stream, and the extracts that it reads.
_STREAMS = {
    "stage_sale": (upserts.stream_stage_sale, [SALE_FEED]),
    "dim_customer": (partial(upserts.stream_dimension, CUSTOMER), [MASTER_FEED]),
    "dim_article": (partial(upserts.stream_dimension, ARTICLE), [MASTER_FEED]),
    "fact_sale": (upserts.stream_fact_sale, [STAGE_SALE]),
    "feed_intake": (intake.stream_feed_intake, [SALE_FEED]),
    "early_sales": (intake.stream_early_sales, [SALE_FEED, MASTER_FEED]),
    "quarter_hour_sales": (totals.stream_quarter_hour_sales, [STAGE_SALE]),
    "net_store_totals": (totals.stream_net_store_totals, [SALE_FEED]),
    "customer_visits": (totals.stream_customer_visits, [STAGE_SALE]),
}


def run_bootstrap(spark: SparkSession, args: Namespace) -> DataFrame:
    """Fill a new warehouse's staging and metadata from a source, and declare its tables in the catalog."""
    return bootstrap.bootstrap_warehouse(
        _source(spark, args),
        _create_warehouse(spark, args),
        args.prefix,
        tuple(args.span),
    )


def run_import(spark: SparkSession, args: Namespace) -> DataFrame:
    """Store some extracts in the catalog under local names, without copying their rows."""
    names = import_external_tables(
        Extracts(spark, args.source), args.tables, args.namespace, args.source_prefix
    )
    return union_all(describe_columns(spark, name) for name in names)


def run_stage(spark: SparkSession, args: Namespace) -> DataFrame:
    """Upsert the master feed and the sale feed into staging."""
    return staging.load_stage(
        Extracts(spark, args.feeds),
        _create_warehouse(spark, args),
        args.load_time,
        args.run_id,
    )


def run_star(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load or reload the three dimensions and the sales fact."""
    warehouse = _create_warehouse(spark, args)
    source = _source(spark, args) if args.source else warehouse
    star.load_sale_star(
        source,
        warehouse,
        args.load_time,
        args.zone,
        args.match_on,
        args.strict,
        args.run_id,
    )
    return summarize_run(warehouse, STAR_TABLES, args.load_time)


def run_nightly(spark: SparkSession, args: Namespace) -> DataFrame:
    """Take what the feeds have received since the last night through staging into the star."""
    journal = nightly.run_night(
        Extracts(spark, args.feeds),
        _create_warehouse(spark, args),
        args.load_time,
        args.zone,
    )
    return journal.filter(journal["load_time"] == args.load_time)


def run_history(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load the star that keeps every version of its members, from staging extracts and the feeds."""
    warehouse = _create_warehouse(spark, args)
    history.load_star_history(
        Extracts(spark, args.source), warehouse, args.load_time, args.run_id
    )
    return summarize_run(
        warehouse,
        (*map(history.versioned_dimension, DIMENSION_SPECS), history.SALE_HISTORY),
        args.load_time,
    )


def run_retire(spark: SparkSession, args: Namespace) -> DataFrame:
    """Move the facts that no staged sale stands for any more into quarantine."""
    warehouse = _create_warehouse(spark, args)
    if not warehouse.table(STAGE_SALE).exists:
        raise LoadError(
            "this warehouse has no staged sales, so every fact would count as stale"
        )
    id_maps = star.build_dimension_id_maps(warehouse, warehouse, args.match_on)
    retired = facts.retire_stale_facts(
        warehouse, warehouse, id_maps, args.load_time, args.zone
    )
    return retired.selectExpr("count(*) AS retired", "sum(value) AS value")


def run_reconcile(spark: SparkSession, args: Namespace) -> DataFrame:
    """Account for every staged sale, and fail if the fact table holds anything else than a first load would."""
    warehouse = _create_warehouse(spark, args)
    return (
        reconcile(warehouse, warehouse, args.zone)
        .groupBy("outcome")
        .agg(*sum_columns("sale_count", "amount", "value"))
    )


def run_metadata(spark: SparkSession, args: Namespace) -> DataFrame:
    """Upsert templates, dags, tasks, schedules, links and dependencies from the master feed."""
    feeds = Extracts(spark, args.feeds)
    return metadata.load_all_metadata(
        feeds, _create_warehouse(spark, args), args.load_time, args.run_id
    )


def run_generate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write a definition file for every scheduled, active dag, replacing earlier ones."""
    dags = generator.generate_dag_files(
        _create_warehouse(spark, args),
        args.folder,
        args.suffix,
        not args.all_dependencies,
    )
    return dags.groupBy("status").count()


def run_stream(spark: SparkSession, args: Namespace) -> None:
    """Run a continuous load until it has caught up or, with an interval, for good."""
    start, inputs = _STREAMS[args.name]
    source = Extracts(spark, args.source)
    streams = (source.stream(spec, args.files_per_batch) for spec in inputs)
    start(
        *streams, _create_warehouse(spark, args), interval=args.interval
    ).awaitTermination()


def run_publish(spark: SparkSession, args: Namespace) -> None:
    """Put every table into the catalog, where it follows all later loads."""
    bootstrap.publish_warehouse(
        _create_warehouse(spark, args), args.prefix, tuple(args.span)
    )


def run_unused(spark: SparkSession, args: Namespace) -> None:
    """List the folders and version files that no table or published name needs. Nothing is deleted."""
    for path in _create_warehouse(spark, args).unused_paths():
        print(path)


def run_query(spark: SparkSession, args: Namespace) -> DataFrame | None:
    """Run a report, a check or a trial of a job on a folder of extracts."""
    result = all_queries()[args.name](spark, args.source)
    return result.write.parquet(args.output) if args.output else result


def build_parser() -> ArgumentParser:
    stored = ArgumentParser(add_help=False)
    stored.add_argument("--warehouse", required=True, help="folder of the warehouse")
    stored.add_argument(
        "--buckets",
        type=int,
        help="files per sales table, if it is written for the first time",
    )
    timed = ArgumentParser(add_help=False)
    timed.add_argument(
        "--load-time",
        type=_instant,
        default=datetime.now(UTC),
        help="ISO 8601, by default now",
    )
    resumable = ArgumentParser(add_help=False, parents=[timed])
    resumable.add_argument(
        "--run-id", help="repeat it to resume a stopped run; by default the load time"
    )
    fed = ArgumentParser(add_help=False)
    fed.add_argument(
        "--feeds",
        required=True,
        help="folder of master_feed.parquet and sale_feed.parquet",
    )
    zoned = ArgumentParser(add_help=False)
    zoned.add_argument(
        "--zone", default="UTC", help="time zone of the date and time keys"
    )
    matched = ArgumentParser(add_help=False)
    matched.add_argument(
        "--match-on",
        choices=get_args(star.MatchOn),
        default="number",
        help="how sales find their dimension rows",
    )
    remote = ArgumentParser(add_help=False)
    remote.add_argument(
        "--table",
        nargs=2,
        action="append",
        metavar=("NAME", "REMOTE"),
        help="what a source database calls a table",
    )
    published = ArgumentParser(add_help=False)
    published.add_argument(
        "--prefix", default="", help="put before the names of the catalog namespaces"
    )
    published.add_argument(
        "--span",
        nargs=2,
        type=date.fromisoformat,
        default=DEFAULT_DATE_RANGE,
        metavar="DAY",
        help="ends of dim_date",
    )

    parser = ArgumentParser(
        prog="starload", description="Loads, checks and reports for a retail warehouse."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(job: Callable, *shared: ArgumentParser) -> ArgumentParser:
        summary = inspect.getdoc(job)
        added = commands.add_parser(
            job.__name__.removeprefix("run_"), parents=shared, help=summary
        )
        added.set_defaults(job=job)
        return added

    options = command(run_bootstrap, stored, remote, published)
    options.add_argument(
        "--source", required=True, help="folder of extracts, or a JDBC address"
    )

    options = command(run_import)
    options.add_argument(
        "tables", nargs="+", help="such as: customer article store sale"
    )
    options.add_argument("--source", required=True, help="folder of extracts")
    options.add_argument(
        "--source-prefix", default="stage_", help="what the extracts' names begin with"
    )
    options.add_argument("--namespace", default="stage_fdw")

    command(run_stage, fed, stored, resumable)

    options = command(run_star, stored, remote, resumable, zoned, matched)
    options.add_argument(
        "--source",
        help="extracts or a JDBC address, instead of the warehouse's own staging",
    )
    options.add_argument(
        "--strict", action="store_true", help="fail on undated or colliding sales"
    )

    options = command(run_history, stored, resumable)
    options.add_argument(
        "--source", required=True, help="folder of the staging extracts and the feeds"
    )

    command(run_nightly, fed, stored, timed, zoned)
    command(run_retire, stored, timed, zoned, matched)
    command(run_reconcile, stored, zoned)
    command(run_metadata, fed, stored, resumable)

    options = command(run_generate, stored)
    options.add_argument("--folder", required=True)
    options.add_argument("--suffix", default=".py")
    options.add_argument(
        "--all-dependencies",
        action="store_true",
        help="also those that the anchor does not reach",
    )

    options = command(run_stream, stored)
    options.add_argument("name", choices=_STREAMS)
    options.add_argument(
        "--source",
        required=True,
        help="folder of extracts, to which files keep being added",
    )
    options.add_argument("--interval", help="such as '5 minutes'")
    options.add_argument("--files-per-batch", type=int)

    command(run_publish, stored, published)
    command(run_unused, stored)

    options = command(run_query)
    options.add_argument(
        "name",
        choices=sorted(all_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    options.add_argument("--source", required=True, help="folder of extracts")
    options.add_argument(
        "--output",
        help="new folder for the whole result; without it the first rows are shown",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job. Returns 1, with the reason on standard error, if the job refuses its input."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("starload").setLevel(logging.INFO)
    try:
        report = args.job(SparkSession.getActiveSession() or build_session(), args)
    except LoadError as error:
        print(f"starload: {error}", file=sys.stderr)
        return 1
    if report is not None:
        report.show(_MAX_DISPLAY_ROWS, truncate=False)
    return 0


def _instant(text: str) -> datetime:
    instant = datetime.fromisoformat(text)
    return instant if instant.tzinfo else instant.replace(tzinfo=UTC)


def _create_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return Warehouse(spark, args.warehouse, sale_buckets=args.buckets)


def _source(spark: SparkSession, args: Namespace) -> Source:
    """A database's credentials come from the environment, where no process list shows them."""
    if not args.source.startswith("jdbc:"):
        return Extracts(spark, args.source)
    variables = {"user": "STARLOAD_DB_USER", "password": "STARLOAD_DB_PASSWORD"}
    credentials = {
        name: os.environ[variable]
        for name, variable in variables.items()
        if variable in os.environ
    }
    return Snapshot(
        Database(spark, args.source, credentials, tables=dict(args.table or ()))
    )

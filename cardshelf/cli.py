"""The command line: refresh, republish or search the catalog, follow arriving files, or run a ready-made query."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from dataclasses import asdict
from datetime import UTC, date, datetime
from pathlib import Path

from pyspark.sql import DataFrame

from cardshelf.jobs.download import live_source, resumable_source
from cardshelf.jobs.refresh import (
    NotLandedError,
    Outcome,
    RunReport,
    daily_refresh,
    republish,
)
from cardshelf.operators.search import search
from cardshelf.plans.registry import QUERIES
from cardshelf.schemas import SERVED_LANGUAGE
from cardshelf.session import build_session
from cardshelf.sources.jdbc import ServingTable, jdbc_scan
from cardshelf.sources.paged import PagedService
from cardshelf.sources.response_log import ResponseLog
from cardshelf.sources.storage import AlreadyRunningError
from cardshelf.sources.tables import TABLE_SCHEMAS
from cardshelf.streaming.catalog import ImageUpsert, LocalizedCatalog, PageIngest
from cardshelf.streaming.inbox import start_inbox_stream
from cardshelf.streaming.searches import SearchMisses, SearchTraffic, SearchVisits
from cardshelf.workspace import job_folder

logger = logging.getLogger("cardshelf")

_MAX_DISPLAY_ROWS = 50
# Optional parameters that only some of the built-in queries accept.
_QUERY_OPTIONS = ("root", "day", "language", "term")
_STREAMING_JOBS = {
    "page_ingest": PageIngest,
    "localized_catalog": LocalizedCatalog,
    "image_upsert": ImageUpsert,
    "search_traffic": SearchTraffic,
    "search_visits": SearchVisits,
    "search_misses": SearchMisses,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    try:
        return options.command(options)
    except (AlreadyRunningError, NotLandedError) as error:
        logger.error("%s", error)
        return 1


def _run_refresh(options: argparse.Namespace) -> int:
    spark = build_session(options.master)
    service = PagedService(
        options.url_template,
        options.first_page,
        options.last_page,
        options.page_size,
        concurrency=options.concurrency,
    )
    if options.response_log:
        source = resumable_source(service, ResponseLog(spark, options.response_log))
    else:
        source = live_source(spark, service)
    report = daily_refresh(
        spark,
        source,
        options.root,
        options.date,
        _build_serving_table(options),
        options.language,
    )
    return _print_report(report)


def _run_republish(options: argparse.Namespace) -> int:
    spark = build_session(options.master)
    return _print_report(
        republish(
            spark,
            options.root,
            options.date,
            _build_serving_table(options),
            options.language,
        )
    )


def _search(options: argparse.Namespace) -> int:
    serving_df = jdbc_scan(build_session(options.master), _build_serving_table(options))
    return _output_result(search(serving_df, options.term).distinct(), options.output)


def _run(options: argparse.Namespace) -> int:
    query = QUERIES[options.query]
    kwargs = {
        name: getattr(options, name)
        for name in _QUERY_OPTIONS
        if getattr(options, name) is not None
    }
    if unsupported := kwargs.keys() - inspect.signature(query).parameters.keys():
        raise SystemExit(
            f"{options.query} does not take --{', --'.join(sorted(unsupported))}"
        )
    return _output_result(
        query(build_session(options.master), options.data_dir, **kwargs), options.output
    )


def _run_stream(options: argparse.Namespace) -> int:
    spark = build_session(options.master)
    job_class = _STREAMING_JOBS[options.job]
    lookups = [
        spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{options.inbox}/{name}")
        for name in job_class.LOOKUPS
    ]
    job = job_class(
        spark,
        job_folder(spark, options.root, options.job),
        *lookups,
        interval=options.interval,
    )
    start_inbox_stream(job, options.inbox).awaitTermination()
    return _output_result(job.result(), options.output)


def _run_list(_options: argparse.Namespace) -> int:
    for name, query in QUERIES.items():
        summary = inspect.getdoc(query).splitlines()[0].replace("``", "")
        print(f"{name:28}{summary}")
    return 0


def _print_report(report: RunReport) -> int:
    print(json.dumps(asdict(report), default=str))
    return 0 if report.outcome == Outcome.PUBLISHED else 1


def _output_result(result_df: DataFrame, output_path: str | None) -> int:
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(_MAX_DISPLAY_ROWS, truncate=False)
    return 0


def _build_serving_table(options: argparse.Namespace) -> ServingTable:
    properties = (
        json.loads(options.jdbc_properties.read_text())
        if options.jdbc_properties
        else {}
    )
    return ServingTable(
        options.jdbc_url,
        options.database,
        options.table,
        properties,
        name_splits=options.name_splits,
    )


def _build_parser() -> argparse.ArgumentParser:
    db_parser = argparse.ArgumentParser(add_help=False)
    db_parser.add_argument(
        "--jdbc-url", required=True, help="address of the serving database"
    )
    db_parser.add_argument(
        "--jdbc-properties",
        type=Path,
        help="JSON file with the user, the password and the like",
    )
    db_parser.add_argument("--database", default=ServingTable.database)
    db_parser.add_argument("--table", default=ServingTable.name)
    db_parser.add_argument(
        "--name-splits",
        type=lambda text: text.split(","),
        default=(),
        help="read names in ranges cut at, say, D,M,S",
    )

    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--output",
        help=f"new folder for the whole result; without it, {_MAX_DISPLAY_ROWS} rows are shown",
    )

    parser = argparse.ArgumentParser(prog="cardshelf", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    refresh_parser = commands.add_parser(
        "refresh", parents=[db_parser], help="fetch, land, reduce and publish one day"
    )
    refresh_parser.set_defaults(command=_run_refresh)
    refresh_parser.add_argument(
        "--url-template", required=True, help="page address with {page} and {page_size}"
    )
    refresh_parser.add_argument(
        "--root", required=True, help="folder for the landed files and the run log"
    )
    refresh_parser.add_argument(
        "--response-log",
        help="folder of kept responses; with it, a rerun fetches only missing pages",
    )
    refresh_parser.add_argument(
        "--date", type=date.fromisoformat, default=datetime.now(UTC).date()
    )
    refresh_parser.add_argument("--language", default=SERVED_LANGUAGE)
    refresh_parser.add_argument(
        "--first-page", type=int, default=PagedService.first_page
    )
    refresh_parser.add_argument(
        "--last-page",
        type=int,
        help="without it, pages are fetched until they are empty",
    )
    refresh_parser.add_argument("--page-size", type=int, default=PagedService.page_size)
    refresh_parser.add_argument(
        "--concurrency", type=int, default=PagedService.concurrency
    )

    republish_parser = commands.add_parser(
        "republish",
        parents=[db_parser],
        help="publish a landed day again, without fetching",
    )
    republish_parser.set_defaults(command=_run_republish)
    republish_parser.add_argument(
        "--root", required=True, help="the folder into which the day was refreshed"
    )
    republish_parser.add_argument("--date", type=date.fromisoformat, required=True)
    republish_parser.add_argument("--language", default=SERVED_LANGUAGE)

    search_parser = commands.add_parser(
        "search", parents=[db_parser, output_parser], help="search the serving table"
    )
    search_parser.set_defaults(command=_search)
    search_parser.add_argument(
        "term", help="the start of a name or of a catalog number"
    )

    run_parser = commands.add_parser(
        "run", parents=[output_parser], help="run a ready-made query"
    )
    run_parser.set_defaults(command=_run)
    run_parser.add_argument("query", choices=QUERIES, metavar="QUERY")
    run_parser.add_argument(
        "--data-dir", required=True, help="folder of the input tables"
    )
    run_parser.add_argument(
        "--root",
        help="folder below which to keep the query's table or model for the next run",
    )
    run_parser.add_argument(
        "--day",
        type=date.fromisoformat,
        help="the snapshot to use in place of the newest",
    )
    run_parser.add_argument(
        "--language", help=f"the language to use in place of {SERVED_LANGUAGE}"
    )
    run_parser.add_argument("--term", help="what to search for")

    stream_parser = commands.add_parser(
        "stream",
        parents=[output_parser],
        help="keep a table up to date as files arrive",
    )
    stream_parser.set_defaults(command=_run_stream)
    stream_parser.add_argument("job", choices=_STREAMING_JOBS)
    stream_parser.add_argument(
        "--inbox",
        required=True,
        help="holds one folder of Parquet files per input table",
    )
    stream_parser.add_argument(
        "--root",
        required=True,
        help="folder below which to keep the job's tables and checkpoint",
    )
    stream_parser.add_argument(
        "--interval",
        help='such as "1 minute"; without it, the job stops once it has caught up',
    )

    commands.add_parser("list", help="list the ready-made queries").set_defaults(
        command=_run_list
    )
    return parser

"""Command-line interface. Run ``python -m trackmill``, or ``spark-submit trackmill/__main__.py`` on a cluster."""

import inspect
import json
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, fields

from pyspark.sql import DataFrame, SparkSession

from trackmill.functions.dates import ISO_DATE
from trackmill.jobs import refresh, reports
from trackmill.jobs.answers import QUESTIONS, answer
from trackmill.jobs.dashboard import DashboardOptions, write_dashboard_report
from trackmill.operators.cleaning import nan_as_null
from trackmill.plans.cleaning import INFER_FORMAT
from trackmill.queries import all_queries
from trackmill.schema import AUDIO_FEATURES
from trackmill.session import get_session
from trackmill.sources.csv_files import parse_raw_csv, read_csv_with_inferred_schema
from trackmill.sources.deliveries import read_delivered_files
from trackmill.sources.tables import read_catalogue
from trackmill.sources.warehouse import Snapshot

MAX_DISPLAY_ROWS = 50

LOAD_FORMATS = ("csv", "parquet", "deliveries", "delivery-table", "partner-loads")

_RANGE = {"type": int, "nargs": 2, "metavar": ("FROM", "TO")}
_QUESTION_OPTIONS = {
    "n": {"type": int, "help": "length of a ranking"},
    "min_tracks": {"type": int, "help": "tracks that an artist needs to be ranked"},
    "genre": {"help": "the genre to profile"},
    "text": {"help": "a piece of an artist's name"},
    "years": {**_RANGE, "help": "release years"},
}


def run_refresh(spark: SparkSession, args: Namespace) -> None:
    """Clean the input data, export it as CSV and publish the tracks, artists and genres tables."""
    print(json.dumps(asdict(_refresh(spark, args)), indent=2))


def run_profile(spark: SparkSession, args: Namespace) -> None:
    """Profile any table: data types, null counts, distinct and frequent values, duplicate rows."""
    df = (
        read_csv_with_inferred_schema(spark, args.input)
        if args.format == "csv"
        else nan_as_null(spark.read.parquet(args.input))
    )
    _show(
        reports.write_profile_report(df, args.output)
        .read("profile")
        .orderBy("column_no")
    )


def run_explore(spark: SparkSession, args: Namespace) -> None:
    """Write the data for each chart, from a published snapshot or a directory of input tables."""
    snapshot = Snapshot(spark, args.input)
    tracks = (
        snapshot.read("tracks")
        if "tracks" in snapshot
        else read_catalogue(spark, args.input)
    )
    _show(reports.write_exploration_report(tracks, args.output))


def run_insights(spark: SparkSession, args: Namespace) -> None:
    """Refresh the catalogue from the input data, then report five business insights."""
    _refresh(spark, args)
    _show(reports.write_insights(spark, args.output).read("insights"))


def run_dashboard(spark: SparkSession, args: Namespace) -> None:
    """Write the tables for the four dashboard pages from a cleaned CSV export."""
    options = DashboardOptions(
        **_get_provided_options(
            args, [field.name for field in fields(DashboardOptions)]
        )
    )
    _show(
        write_dashboard_report(spark, args.input, args.output, options).read(
            "dashboard_overview"
        )
    )


def run_ask(spark: SparkSession, args: Namespace) -> None:
    """Run one of the ten predefined queries on the tables published by a refresh."""
    _write_or_show(
        answer(
            Snapshot(spark, args.location),
            args.name,
            **_get_provided_options(args, _QUESTION_OPTIONS),
        ),
        args.save,
    )


def run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query on a directory of input tables."""
    options = {"output_dir": args.output} if args.output else {}
    _write_or_show(all_queries()[args.name](spark, args.data_dir, **options), args.save)


def run_sql(spark: SparkSession, args: Namespace) -> None:
    """Run Spark SQL on the tables published at a location."""
    Snapshot(spark, args.location).create_views()
    _write_or_show(spark.sql(args.statement), args.save)


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="trackmill",
        description="Load, clean, publish and analyse a music catalogue.",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable[[SparkSession, Namespace], None]
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    def add_job(
        name: str,
        handler: Callable[[SparkSession, Namespace], None],
        formats: Sequence[str] = (),
    ) -> ArgumentParser:
        subparser = add_command(name, handler)
        subparser.add_argument("input", help="file or folder to read")
        subparser.add_argument("output", help="location to publish to")
        if formats:
            subparser.add_argument(
                "--format",
                choices=formats,
                default="csv",
                help="of the input (default: csv)",
            )
        return subparser

    for subparser in (
        add_job("refresh", run_refresh, LOAD_FORMATS),
        add_job("insights", run_insights, LOAD_FORMATS),
    ):
        subparser.add_argument(
            "--date-format",
            help=f"such as dd/MM/yyyy, or '{INFER_FORMAT}' (default: {ISO_DATE}; for partner loads, {INFER_FORMAT})",
        )
    add_job("profile", run_profile, ["csv", "parquet"])
    add_job("explore", run_explore)

    add_dashboard_option = (
        add_job("dashboard", run_dashboard).add_argument_group("choices").add_argument
    )
    add_dashboard_option("--first-artist", required=True, help="whose page to build")
    add_dashboard_option("--second-artist", help="whom to compare with")
    add_dashboard_option(
        "--genres", nargs="+", help="the explorer's genres (default: all)"
    )
    add_dashboard_option("--years", **_RANGE, help="the explorer's release years")
    add_dashboard_option("--popularity", **_RANGE, help="the explorer's popularity")
    add_dashboard_option(
        "--axes", nargs=2, choices=AUDIO_FEATURES, help="of the scatter chart"
    )
    add_dashboard_option(
        "--trend-years", **_RANGE, help="the trend page's release years"
    )

    ask_parser = add_command("ask", run_ask)
    ask_parser.add_argument("location")
    ask_parser.add_argument("name", choices=QUESTIONS)
    for name, option in _QUESTION_OPTIONS.items():
        ask_parser.add_argument(f"--{name.replace('_', '-')}", **option)
    query_parser = add_command("query", run_query)
    query_parser.add_argument("name", help="one of the names that `list` prints")
    query_parser.add_argument("data_dir", help="folder of the input tables")
    query_parser.add_argument(
        "--output", help="location at which a query that writes tables keeps them"
    )
    sql_parser = add_command("sql", run_sql)
    sql_parser.add_argument("location")
    sql_parser.add_argument("statement")
    for subparser in (ask_parser, query_parser, sql_parser):
        subparser.add_argument(
            "--save",
            help="new folder for the whole result as Parquet, instead of printing it",
        )
    subparsers.add_parser("list", help="List the named queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, query in sorted(all_queries().items()):
            print(f"{name:32}{query.__doc__}")
        return
    if args.command == "query":
        query = all_queries().get(args.name)
        if query is None:
            parser.error(f"there is no query {args.name!r}; see `trackmill list`")
        if args.output and "output_dir" not in inspect.signature(query).parameters:
            parser.error(f"{args.name} writes no tables; use --save to keep its result")
    if args.command == "ask":
        try:
            inspect.signature(QUESTIONS[args.name]).bind(
                None, **_get_provided_options(args, _QUESTION_OPTIONS)
            )
        except TypeError as error:
            parser.error(f"{args.name}: {error}")
    args.run(get_session(f"trackmill {args.command}"), args)


def _refresh(spark: SparkSession, args: Namespace) -> refresh.RefreshReport:
    reader, refresh_job = {
        "csv": (parse_raw_csv, refresh.refresh_from_records),
        "parquet": (_read_parquet, refresh.refresh),
        "deliveries": (read_delivered_files, refresh.refresh_from_files),
        "delivery-table": (_read_parquet, refresh.refresh_from_files),
        "partner-loads": (_read_parquet, refresh.refresh_from_loads),
    }[args.format]
    return refresh_job(
        reader(spark, args.input),
        args.output,
        **_get_provided_options(args, ["date_format"]),
    )


def _read_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def _get_provided_options(args: Namespace, names: Iterable[str]) -> dict:
    """Return only the options the caller set, so the rest fall back to the library defaults."""
    return {
        name: getattr(args, name) for name in names if getattr(args, name) is not None
    }


def _write_or_show(df: DataFrame, folder: str | None) -> None:
    if folder:
        df.write.parquet(folder)
    else:
        _show(df)


def _show(df: DataFrame) -> None:
    df.show(MAX_DISPLAY_ROWS, truncate=40)

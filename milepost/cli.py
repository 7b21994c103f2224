"""Command-line interface with one subcommand per job, so that any scheduler can run them as steps."""

import argparse
import datetime
import inspect
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from milepost import schemas
from milepost.catalog import get_named_queries
from milepost.errors import LakeError, MissingInputError
from milepost.maintenance.compaction import compact
from milepost.maintenance.daily_merge import (
    merge_deliveries,
    merged_snapshot,
    withdraw_period,
)
from milepost.maintenance.dimensions import backfill_cities, upsert_cities
from milepost.maintenance.ledger import merged_deliveries_table
from milepost.models.predictors import PREDICTORS
from milepost.plans import build, landing
from milepost.plans.export import export_for_warehouse
from milepost.plans.fact import filter_to_census_cities
from milepost.plans.locations import write_locations
from milepost.quality import chunks, gates
from milepost.quality.integrity import integrity_report
from milepost.quality.validation import write_clean_and_quarantined
from milepost.session import build_session
from milepost.sources import raw_files, raw_text
from milepost.sources.file_streams import stream_parquet
from milepost.sources.lake import Lake
from milepost.sources.scratch import materialize
from milepost.sources.storage import Location
from milepost.streaming import cities, outages, versions
from milepost.streaming.fact import start_fact_append
from milepost.streaming.runner import await_streams

log = logging.getLogger(__name__)

Command = Callable[[Namespace], None]

MAX_DISPLAY_ROWS = 50

# Required path options; each is converted to a Location before the command runs.
_PATH_ARGUMENT_HELP = {
    "--accidents": "the accident CSV file, or a pattern that matches several",
    "--census": "the census JSON file, or a pattern that matches several",
    "--source": "a file, or a folder of files",
    "--deliveries": "the folder of Parquet files with the providers' deliveries",
    "--raw": "the raw lake, with accidents/*.csv and demographics/*.json",
    "--lake": "the analytics lake",
    "--table": "a folder of Parquet files",
    "--tables": "the folder of source tables",
    "--model": "the folder of the saved model",
    "--out": "the folder to write to",
}

_DATETIME_ARGUMENT = {
    "type": datetime.datetime.fromisoformat,
    "required": True,
    "metavar": "YYYY-MM-DDTHH:MM",
}

_ARGUMENTS = {
    **{
        flag: {"required": True, "metavar": "PATH", "help": help_text}
        for flag, help_text in _PATH_ARGUMENT_HELP.items()
    },
    "--chunksize": {
        "type": int,
        "default": landing.CHUNK_ROWS,
        "help": "rows per chunk (default: %(default)s)",
    },
    "--pretty-printed": {
        "action": "store_true",
        "help": "a census file is one JSON value on many lines",
    },
    "--typed": {"action": "store_true", "help": "also write typed_accidents"},
    "--run-id": {"help": "a name for this run; repeating it resumes after a stop"},
    "--tolerant": {
        "action": "store_true",
        "help": "quarantine unreadable input instead of failing",
    },
    "--min-count": {
        "type": int,
        "default": 1,
        "help": "the least number of rows (default: %(default)s)",
    },
    "--prefix": {
        "default": "",
        "help": "the text that the files' paths in the raw lake start with",
    },
    "--expected": {"type": int, "required": True, "help": "the number of files"},
    "--run-date": {
        "type": datetime.date.fromisoformat,
        "required": True,
        "metavar": "YYYY-MM-DD",
    },
    "--since": {**_DATETIME_ARGUMENT, "help": "the start of the period, in UTC"},
    "--until": {**_DATETIME_ARGUMENT, "help": "the first moment after it"},
    "--merged-from": {
        "metavar": "PATH",
        "help": "the folder of deliveries, if any were merged since the last build",
    },
    "--every": {
        "metavar": "INTERVAL",
        "help": 'keep polling, e.g. "5 minutes"; without it, catch up and end',
    },
    "--save": {
        "metavar": "PATH",
        "help": "write the whole result to this new Parquet folder",
    },
    "statement": {"help": "the Spark SQL query"},
    "name": {
        "choices": list(get_named_queries()),
        "metavar": "NAME",
        "help": "a name that the command queries lists",
    },
    "predictor": {"choices": list(PREDICTORS)},
}

_COMMANDS: dict[str, tuple[Command, tuple[str, ...]]] = {}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Return 1 if an input is missing or a quality gate fails."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("milepost").setLevel(logging.INFO)

    handler, arguments = _COMMANDS[args.command]
    if path_args := [
        flag.removeprefix("--") for flag in arguments if flag in _PATH_ARGUMENT_HELP
    ]:
        args.spark = build_session(f"milepost {args.command}", dict(args.conf))
        vars(args).update(
            {name: Location(args.spark, getattr(args, name)) for name in path_args}
        )
    try:
        handler(args)
    except LakeError as error:
        log.error("%s", error)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="milepost", description="Build and run a road-accident data lake on Spark."
    )
    parser.add_argument(
        "--conf",
        type=_parse_setting,
        action="append",
        default=[],
        metavar="K=V",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=inspect.getdoc(handler), description=inspect.getdoc(handler)
        )
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def _parse_setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text} is not of the form KEY=VALUE")
    return key, value


def _register_command(name: str, *arguments: str) -> Callable[[Command], Command]:
    """Register the decorated function as a subcommand that takes the given arguments from `_ARGUMENTS`."""

    def register(handler: Command) -> Command:
        _COMMANDS[name] = handler, arguments
        return handler

    return register


@_register_command("split", "--accidents", "--out", "--chunksize")
def _cmd_split(args: Namespace) -> None:
    """Cut the accident source into CSV chunks, in file order."""
    accidents = landing.chunks_in_file_order(args.accidents, args.chunksize)
    landing.write_chunks(accidents, args.out)
    log.info("Wrote %d chunks to %s", accidents.count, args.out.path)


@_register_command(
    "land", "--accidents", "--census", "--raw", "--chunksize", "--pretty-printed"
)
def _cmd_land(args: Namespace) -> None:
    """Land both sources in the raw lake and check its file counts."""
    census = raw_text.read_census_text(args.census, args.pretty_printed)
    accidents = landing.chunks_in_file_order(args.accidents, args.chunksize)
    landing.land_raw_lake(accidents, census, args.raw)
    log.info("Landed %d chunks and the census in %s", accidents.count, args.raw.path)


@_register_command("land-files", "--source", "--prefix", "--raw", "--save")
def _cmd_land_files(args: Namespace) -> None:
    """Store files byte for byte under a prefix of the raw lake, and list their sizes and digests."""
    if not args.prefix.strip("/"):
        raise MissingInputError(
            "Name the dataset's folder with --prefix, such as accidents"
        )
    _show_or_save(
        landing.land_raw_files(args.source, args.raw, args.prefix.strip("/")), args.save
    )


@_register_command("cities", "--raw", "--lake")
def _cmd_cities(args: Namespace) -> None:
    """Build the cities dimension."""
    build.write_cities(_read_raw_census(args), Lake(args.lake))


@_register_command("accidents", "--raw", "--lake", "--typed")
def _cmd_accidents(args: Namespace) -> None:
    """Build the weather dimension and the fact; the cities must have been built."""
    lake = Lake(args.lake)
    accidents = _read_raw_accidents(args)
    lake.cities.require()
    build.write_weather(accidents, lake)
    build.write_fact(accidents, lake)
    if args.typed:
        build.write_typed_fact(accidents, lake)


@_register_command("build", "--raw", "--lake", "--run-id", "--tolerant")
def _cmd_build(args: Namespace) -> None:
    """Build and check the whole star schema."""
    if args.tolerant:
        records = raw_text.read_csv_records(args.raw)
        lines = raw_text.read_json_lines(args.raw)
        build.build_with_quarantine(records, lines, Lake(args.lake), args.run_id)
    else:
        build.build_from_raw_lake(args.raw, Lake(args.lake), args.run_id)


@_register_command("locations", "--raw", "--lake")
def _cmd_locations(args: Namespace) -> None:
    """Add the address dimension and the table that links accidents to it."""
    write_locations(
        filter_to_census_cities(_read_raw_accidents(args), _read_raw_census(args)),
        Lake(args.lake),
    )


@_register_command("check-rows", "--table", "--min-count")
def _cmd_check_rows(args: Namespace) -> None:
    """Show a table's schema and first rows, and fail if it has too few."""
    row_count = gates.require_rows(
        args.table.name, gates.read_parquet_or_empty(args.table), args.min_count
    )
    log.info("Table %s has %d rows", args.table.name, row_count)


@_register_command("check-files", "--raw", "--prefix", "--expected")
def _cmd_check_files(args: Namespace) -> None:
    """Fail unless a prefix of the raw lake has exactly the expected number of files."""
    log.info(
        "Prefix %s has %d files",
        args.prefix,
        gates.require_file_count(args.raw, args.prefix, args.expected),
    )


@_register_command("audit-raw", "--raw", "--save")
def _cmd_audit_raw(args: Namespace) -> None:
    """List the raw lake's files with an unusual header, and its missing, overlapping or incomplete chunks."""
    records = raw_text.read_csv_records(args.raw)
    # Both reports need the header text, but only check the other records for presence.
    records = materialize(
        records.withColumn(
            "record_text", when(col("record_no") == 0, col("record_text"))
        )
    )
    findings = {
        "headers": chunks.header_report(records).filter("status <> 'standard'"),
        "chunks": chunks.coverage_report(records).filter("NOT ok"),
    }
    for name, df in findings.items():
        df = materialize(df)
        print(f"Faulty {name}: {df.count()}")
        _show_or_save(df, args.save and f"{args.save}/{name}")


@_register_command("audit-lake", "--lake")
def _cmd_audit_lake(args: Namespace) -> None:
    """Count repeated keys, broken links and unused dimension rows."""
    _show(integrity_report(Lake(args.lake)))


@_register_command("validate", "--raw", "--out")
def _cmd_validate(args: Namespace) -> None:
    """Sort the raw accidents into a clean table and a quarantine for those with faulty values."""
    for table in write_clean_and_quarantined(_read_raw_accidents(args), args.out):
        log.info("Wrote %d accidents to %s", table.read().count(), table.folder.path)


@_register_command("merge", "--deliveries", "--lake", "--run-date")
def _cmd_merge(args: Namespace) -> None:
    """Merge into the fact the deliveries that came in before 07:00 on the run date."""
    log.info(
        "Merged %d deliveries",
        merge_deliveries(
            _read_deliveries(args.deliveries), Lake(args.lake), args.run_date
        ),
    )


@_register_command("withdraw", "--deliveries", "--raw", "--lake", "--since", "--until")
def _cmd_withdraw(args: Namespace) -> None:
    """Take the deliveries of a period back out of the fact, restoring the versions before them."""
    sources = _read_raw_accidents(args), _read_deliveries(args.deliveries)
    affected = withdraw_period(*sources, Lake(args.lake), args.since, args.until)
    log.info("%d accidents have lost their latest version", affected.count())


@_register_command(
    "refresh-cities", "--census", "--raw", "--lake", "--merged-from", "--pretty-printed"
)
def _cmd_refresh_cities(args: Namespace) -> None:
    """Merge a census release into the cities, and recover the new cities' accidents from the raw lake."""
    lake = Lake(args.lake)
    accidents = _read_raw_accidents(args)
    if args.merged_from:
        accidents = merged_snapshot(
            accidents, _read_deliveries(Location(args.spark, args.merged_from)), lake
        )
    elif merged_deliveries_table(lake).exists():
        raise MissingInputError(
            "Deliveries have been merged, so the raw lake alone is out of date: give --merged-from"
        )
    releases = raw_files.read_census_json(args.census, args.pretty_printed)
    upsert_cities(releases, lake)
    backfill_cities(accidents, releases, lake)


@_register_command("compact", "--lake")
def _cmd_compact(args: Namespace) -> None:
    """Rewrite the fact's months that have more files than they need."""
    log.info("Compacted %d months", len(compact(Lake(args.lake).accidents)))


@_register_command("export", "--lake", "--out")
def _cmd_export(args: Namespace) -> None:
    """Export the star schema as one wide, typed table."""
    log.info("Wrote %s", export_for_warehouse(Lake(args.lake), args.out).folder.path)


@_register_command("watch-raw", "--raw", "--lake", "--every")
def _cmd_watch_raw(args: Namespace) -> None:
    """Stream newly landed accident files into the fact and the city episodes."""
    accidents = raw_files.stream_accident_csv(
        args.raw.require() / raw_files.ACCIDENT_FILES
    )
    await_streams(
        start_fact_append(accidents, Lake(args.lake), args.every),
        cities.start_city_episodes(accidents, args.lake, args.every),
    )


@_register_command("watch-deliveries", "--deliveries", "--raw", "--out", "--every")
def _cmd_watch_deliveries(args: Namespace) -> None:
    """Stream deliveries into the tables of current versions, daily counts, alerts and outages."""
    deliveries = stream_parquet(args.deliveries.require(), schemas.DELIVERIES)
    census = _read_raw_census(args)
    await_streams(
        versions.start_current_accidents(deliveries, args.out, args.every),
        versions.start_daily_state_counts(deliveries, census, args.out, args.every),
        cities.start_city_alerts(deliveries, args.out, args.every),
        outages.start_provider_outages(deliveries, args.out, args.every),
    )


@_register_command("train", "predictor", "--accidents", "--model")
def _cmd_train(args: Namespace) -> None:
    """Train a predictor of severity or duration on past accidents, and save it."""
    PREDICTORS[args.predictor].train(_read_source_accidents(args), args.model)


@_register_command("score", "predictor", "--accidents", "--model", "--save")
def _cmd_score(args: Namespace) -> None:
    """Score accidents with a saved predictor."""
    model = PipelineModel.load(args.model.require().path)
    _show_or_save(
        PREDICTORS[args.predictor].score(model, _read_source_accidents(args)), args.save
    )


@_register_command("sql", "statement", "--lake", "--save")
def _cmd_sql(args: Namespace) -> None:
    """Run a Spark SQL query on the views accidents, cities and weather_conditions."""
    Lake(args.lake).register_views()
    _show_or_save(args.spark.sql(args.statement), args.save)


@_register_command("query", "name", "--tables", "--save")
def _cmd_query(args: Namespace) -> None:
    """Run a named query on a folder of source tables."""
    _show_or_save(
        get_named_queries()[args.name](args.spark, args.tables.path), args.save
    )


@_register_command("queries")
def _cmd_queries(args: Namespace) -> None:
    """List the named queries and what each is for."""
    for name, query in get_named_queries().items():
        print(f"{name}: {inspect.getdoc(query)}")


def _read_source_accidents(args: Namespace) -> DataFrame:
    accidents, _ = raw_text.read_accident_source(args.accidents)
    return accidents


def _read_raw_accidents(args: Namespace) -> DataFrame:
    return raw_files.read_accident_csv(args.raw / raw_files.ACCIDENT_FILES)


def _read_raw_census(args: Namespace) -> DataFrame:
    return raw_files.read_census_json(args.raw / raw_files.CENSUS_FILES)


def _read_deliveries(folder: Location) -> DataFrame:
    return folder.spark.read.schema(schemas.DELIVERIES).parquet(folder.require().path)


def _show(df: DataFrame) -> None:
    df.show(MAX_DISPLAY_ROWS, truncate=False)


def _show_or_save(df: DataFrame, path: str | None) -> None:
    if path is None:
        _show(df)
    else:
        df.write.parquet(path)

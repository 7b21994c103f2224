"""Build the star schema: write the dimensions, then the fact table, then run row count checks."""

import logging
from collections.abc import Callable
from functools import partial
from typing import TypeVar
from urllib.parse import quote

from pyspark.sql import DataFrame

from milepost.errors import LakeError
from milepost.plans.dimensions import cities_dimension, weather_dimension
from milepost.plans.fact import accidents_fact, typed_accidents_fact
from milepost.quality.gates import require_rows
from milepost.quality.quarantine import quarantine_csv, quarantine_json
from milepost.session import run_concurrently
from milepost.sources.csv_records import parse_records, valid_accidents
from milepost.sources.json_lines import parse_lines, extract_valid_census_records
from milepost.sources.lake import Lake
from milepost.sources.raw_files import (
    ACCIDENT_FILES,
    CENSUS_FILES,
    read_accident_csv,
    read_census_json,
)
from milepost.sources.scratch import materialize, scratch_scope
from milepost.sources.storage import Location
from milepost.sources.table import Table

log = logging.getLogger(__name__)

T = TypeVar("T")


def write_cities(census: DataFrame, lake: Lake) -> None:
    """Overwrite the cities dimension."""
    with scratch_scope(lake.root.spark):
        _replace_dimension(lake, lake.cities, cities_dimension(census))


def write_weather(accidents: DataFrame, lake: Lake) -> None:
    """Overwrite the weather dimension using all accidents, including those excluded from the fact table."""
    with scratch_scope(lake.root.spark):
        _replace_dimension(lake, lake.weather_conditions, weather_dimension(accidents))


def build_fact_from_dimensions(accidents: DataFrame, lake: Lake) -> DataFrame:
    """Build fact rows against the persisted dimensions so that readers can resolve the foreign keys."""
    return accidents_fact(
        accidents,
        lake.cities.read_for_lookup(),
        lake.weather_conditions.read_for_lookup(),
    )


def write_fact(accidents: DataFrame, lake: Lake) -> None:
    """Overwrite the fact table. Both dimensions must already be written."""
    lake.accidents.overwrite(build_fact_from_dimensions(accidents, lake))


def write_typed_fact(accidents: DataFrame, lake: Lake) -> None:
    """Overwrite the typed fact table. Both dimensions must already be written."""
    cities = lake.cities.read_for_lookup()
    weather = lake.weather_conditions.read_for_lookup()
    lake.typed_accidents.overwrite(typed_accidents_fact(accidents, cities, weather))


def write_dimensions(
    accidents: DataFrame, census: DataFrame, lake: Lake, run_id: str | None = None
) -> None:
    """Overwrite both dimensions concurrently, skipping any already completed for `run_id`.

    Both are computed before either is written, so an unreadable source leaves the existing lake usable.
    """
    spark = lake.root.spark
    steps = [
        (lake.cities, partial(cities_dimension, census)),
        (lake.weather_conditions, partial(weather_dimension, accidents)),
    ]
    steps = [
        (table, compute) for table, compute in steps if not _has_finished(table, run_id)
    ]
    with scratch_scope(spark):
        computed_dfs = run_concurrently(
            spark, *(partial(_retry_once, *step) for step in steps)
        )
        writes = [
            (table, partial(_replace_dimension, lake, table, df))
            for (table, _), df in zip(steps, computed_dfs)
        ]
        run_concurrently(
            spark,
            *(
                partial(_write_and_mark_finished, table, write, run_id)
                for table, write in writes
            ),
        )


def write_star(
    accidents: DataFrame, census: DataFrame, lake: Lake, run_id: str | None = None
) -> None:
    """Overwrite all three tables, retrying each failed step once.

    With a `run_id`, such as the month being loaded, each written table gets a completion marker. A rerun with
    the same id skips completed dimensions, preserving their keys, and skips the fact table if all three are complete.
    The marker is stored in the table's directory, so overwriting the table also removes it.
    """
    if all(_has_finished(table, run_id) for table in lake.tables):
        log.info("Run %s has finished all tables", run_id)
        return
    write_dimensions(accidents, census, lake, run_id)
    _write_and_mark_finished(
        lake.accidents, partial(write_fact, accidents, lake), run_id
    )


def build_lake(
    accidents: DataFrame, census: DataFrame, lake: Lake, run_id: str | None = None
) -> None:
    """Write the star schema with `write_star` and fail if any table is empty."""
    write_star(accidents, census, lake, run_id)
    run_concurrently(
        lake.root.spark,
        *(partial(require_rows, table.name, table.read()) for table in lake.tables),
    )


def build_from_raw_lake(
    raw_lake: Location, lake: Lake, run_id: str | None = None
) -> None:
    """Build from the raw lake's files, failing on CSV header drift or malformed JSON."""
    build_lake(
        read_accident_csv(raw_lake / ACCIDENT_FILES),
        read_census_json(raw_lake / CENSUS_FILES),
        lake,
        run_id,
    )


def build_with_quarantine(
    csv_records: DataFrame, json_lines: DataFrame, lake: Lake, run_id: str | None = None
) -> None:
    """Build from the valid records and write invalid ones to the lake's ``quarantine`` directory."""
    quarantine_dir = lake.root / "quarantine"

    def read_accidents() -> DataFrame:
        # Parsing is expensive, so materialize once for the quarantine, weather dimension and fact table.
        parsed = materialize(parse_records(csv_records))
        quarantine_csv(parsed, quarantine_dir)
        return valid_accidents(parsed)

    def read_census() -> DataFrame:
        parsed = materialize(parse_lines(json_lines))
        quarantine_json(parsed, quarantine_dir)
        return extract_valid_census_records(parsed)

    with scratch_scope(lake.root.spark):
        accidents, census = run_concurrently(
            lake.root.spark, read_accidents, read_census
        )
        build_lake(accidents, census, lake, run_id)


def _replace_dimension(lake: Lake, dimension: Table, rows: DataFrame) -> None:
    """Overwrite a dimension, first marking the fact tables outdated because its surrogate keys may change."""
    lake.accidents.mark_outdated()
    lake.typed_accidents.mark_outdated()
    dimension.overwrite(rows)


def _retry_once(table: Table, step: Callable[[], T]) -> T:
    try:
        return step()
    except LakeError:
        raise
    except Exception:
        log.warning("Building %s failed; trying once more", table.name, exc_info=True)
        return step()


def _write_and_mark_finished(
    table: Table, write: Callable[[], None], run_id: str | None
) -> None:
    _retry_once(table, write)
    log.info("Wrote %s", table.folder.path)
    if run_id is not None:
        _completion_marker(table, run_id).touch()


def _has_finished(table: Table, run_id: str | None) -> bool:
    return run_id is not None and _completion_marker(table, run_id).exists()


def _completion_marker(table: Table, run_id: str) -> Location:
    return table.folder / f"_FINISHED_{quote(run_id, safe='')}"

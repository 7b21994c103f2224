"""Incremental loads for the dimension tables. Surrogate keys are stable, and new keys are greater than existing ones."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from milepost.functions.clock import descending_time_key
from milepost.operators.frames import null_safe_join
from milepost.operators.numbering import with_surrogate_key
from milepost.operators.ranking import first_per_key
from milepost.plans.build import build_fact_from_dimensions
from milepost.plans.dimensions import city_records, weather_combinations
from milepost.plans.fact import select_required_columns
from milepost.schemas import CITY_ATTRIBUTES, CITY_KEY, WEATHER_KEY
from milepost.sources.lake import Lake
from milepost.sources.scratch import materialize, scratch_scope
from milepost.sources.storage import Location
from milepost.sources.table import Table


def append_new_weather_conditions(accidents: DataFrame, lake: Lake) -> None:
    """Append the weather combinations in `accidents` that are missing from the dimension."""
    _append_missing(
        lake.weather_conditions, weather_combinations(accidents), WEATHER_KEY
    )


def latest_city_attributes(releases: DataFrame) -> DataFrame:
    """Return each city's attributes from its latest record, breaking ties by the lowest recordid."""
    latest = first_per_key(
        city_records(releases),
        CITY_KEY,
        [descending_time_key("record_timestamp"), "recordid"],
    )
    return latest.select(*CITY_KEY, *CITY_ATTRIBUTES)


def upsert_cities(releases: DataFrame, lake: Lake) -> None:
    """Upsert the cities in `releases` (SCD type 1). Incoming nulls also overwrite existing values.

    Call `backfill_cities` afterwards to load the new cities' historical accidents into the fact table.
    """
    if lake.accidents.exists():
        _get_or_init_city_watermark(lake)
    lake.cities.recover()
    existing = lake.cities.read()
    latest = latest_city_attributes(releases)
    unchanged = null_safe_join(existing, latest, CITY_KEY, "left_anti")
    updates = null_safe_join(latest, existing.select("city_id", *CITY_KEY), CITY_KEY)
    with scratch_scope(lake.root.spark):
        inserts = _new_rows_with_keys(lake.cities, latest, CITY_KEY)
        lake.cities.replace(unchanged.unionByName(updates).unionByName(inserts))


def backfill_cities(accidents: DataFrame, releases: DataFrame, lake: Lake) -> int:
    """Insert new cities from `releases` and backfill their previously dropped fact rows from the raw accidents.

    Existing rows are not modified. Cities added by an earlier upsert or an interrupted backfill are
    included. Once deliveries have been merged, pass the result of `merged_snapshot` as `accidents`.
    Returns the previous watermark: this run backfilled the cities with a greater city_id.
    """
    lake.accidents.require()
    watermark = _get_or_init_city_watermark(lake)
    _append_missing(
        lake.cities,
        latest_city_attributes(releases).dropna(subset=list(CITY_KEY)),
        CITY_KEY,
    )
    max_city_id = _max_surrogate_key(lake.cities)
    if max_city_id > watermark:
        is_new = col("city_id") > watermark
        new_cities = (
            lake.cities.read_for_lookup()
            .filter(is_new)
            .select(*CITY_KEY)
            .toDF("city", "state")
        )
        candidates = select_required_columns(accidents).join(
            new_cities, ["city", "state"], "left_semi"
        )
        lake.accidents.recover()
        with scratch_scope(lake.root.spark):
            existing_ids = materialize(
                lake.accidents.read()
                .filter(is_new)
                .select("accident_id")
                .distinct()
                .toDF("id")
            )
            missing_accidents = materialize(
                candidates.join(existing_ids, "id", "left_anti")
            )
            append_new_weather_conditions(missing_accidents, lake)
            lake.accidents.append(build_fact_from_dimensions(missing_accidents, lake))
        (_backfill_markers_dir(lake) / str(max_city_id)).touch()
    return watermark


def with_previous_row(
    after: DataFrame, before: DataFrame, natural_key: Sequence[str]
) -> DataFrame:
    """Add a ``previous`` struct holding each dimension row's values before a load, or null for new rows."""
    return null_safe_join(
        after,
        before.select(*natural_key, struct("*").alias("previous")),
        natural_key,
        "left",
    )


def _append_missing(
    dimension: Table, df: DataFrame, natural_key: Sequence[str]
) -> None:
    dimension.recover()
    with scratch_scope(dimension.root.spark):
        new_rows = _new_rows_with_keys(dimension, df, natural_key)
        if not new_rows.isEmpty():
            dimension.append(new_rows)


def _new_rows_with_keys(
    dimension: Table, df: DataFrame, natural_key: Sequence[str]
) -> DataFrame:
    new_rows = null_safe_join(
        df, dimension.read().select(*natural_key), natural_key, "left_anti"
    )
    return with_surrogate_key(
        new_rows,
        natural_key,
        dimension.schema.names[0],
        after=_max_surrogate_key(dimension),
    )


def _max_surrogate_key(dimension: Table) -> int:
    return dimension.read().agg(F.max(dimension.schema.names[0])).first()[0] or 0


def _backfill_markers_dir(lake: Lake) -> Location:
    """Return the marker directory, which is under the fact table's directory so that a rebuild resets the markers."""
    return lake.accidents.folder / "_cities_covered"


def _get_or_init_city_watermark(lake: Lake) -> int:
    """Return the city_id up to which the fact table is complete, persisting it on the first call after a build."""
    markers_dir = _backfill_markers_dir(lake)
    if not (markers_dir.exists() and markers_dir.children()):
        (markers_dir / str(_max_surrogate_key(lake.cities))).touch()
    return max(map(int, markers_dir.children()))

"""Census attribute history and point-in-time joins. The cities dimension stores only current values."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    date_add,
    expr,
    isnull,
    lag,
    lead,
    row_number,
    struct,
)

from milepost.functions.clock import descending_time_key
from milepost.functions.parsing import parse_date
from milepost.operators.frames import deduplicate_by_id, alias_columns
from milepost.operators.ranking import first_per_key
from milepost.plans.dimensions import city_records
from milepost.plans.fact import filter_to_census_cities
from milepost.schemas import CITY_ATTRIBUTES, CITY_KEY
from milepost.sources.lookups import broadcast_if_small


def build_city_history(releases: DataFrame) -> DataFrame:
    """Build an SCD type 2 history with one row per period in which a city's published attributes were unchanged.

    ``valid_to`` is the next version's ``valid_from``, or null for the current version. Records are
    deduplicated to one row per publication before the window functions run.
    """
    records = (
        city_records(releases)
        .dropna(subset=list(CITY_KEY))
        .withColumnRenamed("record_timestamp", "valid_from")
    )
    publications = first_per_key(records, [*CITY_KEY, "valid_from"], ["recordid"])
    city_window = Window.partitionBy(*CITY_KEY).orderBy("valid_from")
    attributes = struct(*CITY_ATTRIBUTES)
    changes = publications.withColumn(
        "differs", ~attributes.eqNullSafe(lag(attributes).over(city_window))
    ).filter("differs")
    return changes.select(
        *CITY_KEY,
        row_number().over(city_window).alias("version_no"),
        *CITY_ATTRIBUTES,
        "valid_from",
        lead("valid_from").over(city_window).alias("valid_to"),
    )


def join_census_as_of(accidents: DataFrame, releases: DataFrame) -> DataFrame:
    """Join each accident in a census city to the latest attributes published as of the start of its day.

    Publications are converted to date ranges, so the join does not need to sort the accidents by city.
    """
    published_at = col("record_timestamp")
    first_day = date_add(
        (published_at - expr("INTERVAL 1 MICROSECOND")).cast("date"), 1
    )
    records = city_records(releases).withColumn("first_day", first_day)
    latest_per_day = first_per_key(
        records,
        [*CITY_KEY, "first_day"],
        [descending_time_key(published_at), "recordid"],
    )
    city_window = Window.partitionBy(*CITY_KEY).orderBy("first_day")
    periods = latest_per_day.withColumn("end_day", lead("first_day").over(city_window))

    deduplicated = deduplicate_by_id(
        filter_to_census_cities(accidents, releases),
        "city",
        "state",
        start_date=(parse_date, "start_time"),
    )
    start_date = col("start_date")
    same_city = (col("city") == col("city_name")) & (col("state") == col("state_code"))
    in_period = (start_date >= col("first_day")) & (
        isnull("end_day") | (start_date < col("end_day"))
    )
    return deduplicated.join(
        broadcast_if_small(periods.drop("state")), same_city & in_period, "left"
    ).select(
        *alias_columns(
            accident_id=col("id"), start_date=start_date, published_at=published_at
        ),
        "total_population",
        "median_age",
    )

"""Build the accidents fact table by filtering raw rows and joining them to the dimensions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, month, when, year

from milepost.functions.parsing import (
    parse_date,
    parse_double,
    parse_severity,
    parse_timestamp_ntz,
)
from milepost.schemas import (
    ACCIDENTS,
    CITY_KEY,
    MEASURES,
    REQUIRED_COLUMNS,
    TYPED_ACCIDENTS,
    WEATHER_KEY,
)
from milepost.sources.lookups import broadcast_if_small

_RAW_TO_LAKE_NAMES = {
    "id": "accident_id",
    "city": "city_name",
    "state": "state_code",
    "weather_condition": "condition",
}


def census_city_lookup(census: DataFrame) -> DataFrame:
    """Return the ``city`` and ``state`` lookup that accidents must match exactly to be included in the fact table."""
    return broadcast_if_small(
        census.select("fields.city", "fields.state_code").toDF("city", "state").dropna()
    )


def filter_to_census_cities(accidents: DataFrame, census: DataFrame) -> DataFrame:
    """Filter to accidents in census cities. The census lists only large cities, so small towns are excluded."""
    return accidents.join(census_city_lookup(census), ["city", "state"], "left_semi")


def has_weather_key() -> Column:
    """Check that all three columns of a raw row's weather join key are non-null."""
    return (
        isnotnull("weather_condition")
        & isnotnull("wind_direction")
        & isnotnull("airport_code")
    )


def select_required_columns(accidents: DataFrame) -> DataFrame:
    """Select the required columns. Street-level details and extra provider columns remain in the raw lake."""
    return accidents.select(*REQUIRED_COLUMNS)


def with_lake_names(accidents: DataFrame) -> DataFrame:
    """Rename raw columns to their star schema names."""
    return accidents.withColumnsRenamed(_RAW_TO_LAKE_NAMES)


def with_date_parts(accidents: DataFrame) -> DataFrame:
    """Parse ``start_time`` as a date and add ``year`` and ``month``. Rows with invalid dates are kept with nulls."""
    parsed = accidents.withColumn("start_time", parse_date("start_time"))
    return parsed.withColumns(
        {"year": year("start_time"), "month": month("start_time")}
    )


def with_city_id(accidents: DataFrame, cities: DataFrame) -> DataFrame:
    """Inner join raw rows to the cities dimension, dropping unmatched rows."""
    return with_lake_names(accidents).join(
        cities.select("city_id", *CITY_KEY), list(CITY_KEY)
    )


def with_weather_id(accidents: DataFrame, weather: DataFrame) -> DataFrame:
    """Left join raw rows to the weather dimension. The id is null if any join key column is null."""
    return with_lake_names(accidents).join(weather, list(WEATHER_KEY), "left")


def accidents_fact(
    accidents: DataFrame, cities: DataFrame, weather: DataFrame
) -> DataFrame:
    """Build one fact row per raw row with a matching city, keeping duplicates and leaving measures as raw strings."""
    joined = with_weather_id(
        with_city_id(select_required_columns(accidents), cities), weather
    )
    return with_date_parts(joined).select(*ACCIDENTS.names)


def typed_accidents_fact(
    accidents: DataFrame, cities: DataFrame, weather: DataFrame
) -> DataFrame:
    """Build fact rows with a start timestamp, integer severity and numeric measures. Invalid values become null."""
    joined = with_weather_id(
        with_city_id(select_required_columns(accidents), cities), weather
    )
    typed_columns = {
        "datetime": parse_timestamp_ntz("start_time"),
        "severity": parse_severity(),
    }
    typed_columns |= {name: parse_double(name) for name in MEASURES}
    return with_date_parts(joined.withColumns(typed_columns)).select(
        *TYPED_ACCIDENTS.names
    )


def star_rows(accidents: DataFrame, census: DataFrame) -> DataFrame:
    """Compute the `Lake.star` rows, excluding surrogate keys and census attributes, without writing a lake.

    Reports that take a joined star schema accept either form.
    """
    weather_key_columns = ("weather_condition", "wind_direction", "airport_code")
    df = filter_to_census_cities(select_required_columns(accidents), census)
    df = df.withColumns(
        {name: when(has_weather_key(), col(name)) for name in weather_key_columns}
    )
    fact_columns = [
        name
        for name in ACCIDENTS.names
        if name not in ("city_id", "weather_condition_id")
    ]
    return with_date_parts(with_lake_names(df)).select(
        *fact_columns, *CITY_KEY, *WEATHER_KEY
    )

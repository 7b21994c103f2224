"""Builders for small test inputs. All accidents, locations and values are synthetic."""

import csv
import datetime
import io
from collections.abc import Callable, Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from milepost import schemas

_DEFAULT_ACCIDENT = {
    "provider": "Roadwatch",
    "severity": "2",
    "start_time": "2019-02-08 05:46:00",
    "end_time": "2019-02-08 06:16:00",
    "start_lat": "39.78000",
    "start_lng": "-84.19000",
    "distance": "0.010",
    "description": "Right lane blocked.",
    "street": "Mill Rd",
    "side": "R",
    "city": "Ashford",
    "county": "Alder",
    "state": "OH",
    "zipcode": "04510-1234",
    "timezone": "US/Eastern",
    "airport_code": "KASH",
    "weather_timestamp": "2019-02-08 05:00:00",
    "temperature": "36.9",
    "humidity": "91",
    "pressure": "29.68",
    "visibility": "10.0",
    "wind_direction": "SW",
    "wind_speed": "3.5",
    "precipitation": "0.02",
    "weather_condition": "Light Rain",
    "crossing": "False",
    "junction": "False",
    "traffic_signal": "True",
    "sunrise_sunset": "Night",
}

_DEFAULT_CENSUS_FIELDS = {
    "state": "Ohio",
    "total_population": 100_000,
    "number_of_veterans": 5_000,
    "average_household_size": 2.5,
    "median_age": 35.0,
    "race": "Group A",
    "count": 40_000,
}


def make_accident(accident_id: str, **changes: str | None) -> dict:
    """Build a valid accident record for Ashford, OH, with ``changes`` overriding the defaults."""
    return {"id": accident_id, **_DEFAULT_ACCIDENT, **changes}


def make_delivery(
    update_id: int, received_at: str, accident_id: str, **changes: str | None
) -> dict:
    received_ts = datetime.datetime.fromisoformat(received_at)
    return {
        "update_id": update_id,
        "received_at": received_ts,
        **make_accident(accident_id, **changes),
    }


def make_census_record(
    record_id: str, published_at: str = "2016-01-01", **changes: object
) -> dict:
    """Build a census record for Ashford, OH, with ``changes`` overriding the defaults."""
    fields = {
        "city": "Ashford",
        "state_code": "OH",
        **_DEFAULT_CENSUS_FIELDS,
        **changes,
    }
    return {
        "recordid": record_id,
        "record_timestamp": datetime.datetime.fromisoformat(published_at),
        "fields": fields,
    }


def make_df(rows: Iterable[dict | tuple], schema: StructType | str) -> DataFrame:
    """Create a DataFrame from the rows using the active SparkSession."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return SparkSession.active().createDataFrame(_to_arrow_table(rows, schema), schema)


def make_accidents_df(*rows: dict) -> DataFrame:
    return make_df(rows, schemas.RAW_ACCIDENTS)


def make_deliveries_df(*rows: dict) -> DataFrame:
    return make_df(rows, schemas.DELIVERIES)


def make_census_df(*rows: dict) -> DataFrame:
    return make_df(rows, schemas.CENSUS_RECORDS)


def evaluate_expression(
    expr_fn: Callable[[str], Column], values: Iterable, dtype: str = "string"
) -> dict:
    """Evaluate a column expression on each value and return a mapping from input to result."""
    return dict(
        make_df(((value,) for value in values), f"value {dtype}")
        .select("value", expr_fn("value"))
        .collect()
    )


def collect_sorted_values(df: DataFrame, column: str) -> list:
    """Collect a column's values in ascending order."""
    return sorted(value for (value,) in df.select(column).collect())


def format_csv_record(fields: Iterable[str | None]) -> str:
    """Format the fields as one RFC 4180 record without a line terminator."""
    buffer = io.StringIO()
    csv.writer(buffer).writerow(fields)
    return buffer.getvalue().removesuffix("\r\n")


def csv_records(
    accidents: Iterable[dict], columns: Sequence[str] = tuple(schemas.ACCIDENT_HEADERS)
) -> list[str]:
    """Return a CSV header followed by one record per accident."""
    header = format_csv_record(
        schemas.ACCIDENT_HEADERS.get(name, name) for name in columns
    )
    return [
        header,
        *(format_csv_record(row.get(name) for name in columns) for row in accidents),
    ]


def write_lines(path: Path, lines: Iterable[str], line_terminator: str = "\n") -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(
        "".join(line + line_terminator for line in lines), encoding="utf-8", newline=""
    )


def write_parquet(path: Path, rows: Iterable[dict | tuple], schema: StructType) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(rows, schema), path)


def _to_arrow_table(rows: Iterable[dict | tuple], schema: StructType) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))

"""Validate raw accidents against the documented types and ranges."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    isnotnull,
    isnull,
    lit,
    size,
    struct,
    when,
)

from milepost.functions.parsing import (
    is_plain_decimal,
    parse_double_in_range,
    parse_severity,
    parse_timestamp_ntz,
)
from milepost.operators.frames import alias_columns, with_columns_evaluated_once
from milepost.session import run_concurrently
from milepost.sources.storage import Location
from milepost.sources.table import Table, save_table

# Allowed (min, max) per measure; None means no upper bound. Temperature may be any number.
MEASURE_RANGES = {
    "distance": (0, None),
    "humidity": (0, 100),
    "pressure": (0, None),
    "visibility": (0, None),
    "wind_speed": (0, None),
    "precipitation": (0, None),
}


def with_validation_failures(accidents: DataFrame) -> DataFrame:
    """Add a ``failures`` array with a (column_name, raw_value) struct for each failed validation rule.

    Severity, start time and end time are required and must be well formed, and the end must not precede the start.
    Measures are nullable, but non-null values must be plain decimals within the allowed range.
    """
    with_timestamps = with_columns_evaluated_once(
        accidents,
        _start=parse_timestamp_ntz("start_time"),
        _end=parse_timestamp_ntz("end_time"),
    )
    failure_conditions: dict[str, Column] = {
        "severity": parse_severity().isNull(),
        "start_time": isnull("_start"),
        "end_time": isnull("_end") | (col("_end") < col("_start")),
        "temperature": ~is_plain_decimal("temperature"),
    }
    for name, bounds in MEASURE_RANGES.items():
        failure_conditions[name] = (
            isnotnull(name) & parse_double_in_range(name, *bounds).isNull()
        )
    failures = (
        when(
            is_invalid,
            array(struct(*alias_columns(column_name=lit(name), raw_value=col(name)))),
        ).otherwise(array())
        for name, is_invalid in failure_conditions.items()
    )
    return with_columns_evaluated_once(
        with_timestamps, failures=concat(*failures)
    ).drop("_start", "_end")


def write_clean_and_quarantined(
    accidents: DataFrame, folder: Location
) -> tuple[Table, Table]:
    """Write valid accidents to ``clean_accidents`` and invalid ones, with their failures, to ``quarantined_accidents``.

    Rows are deduplicated after validation, so each is shuffled and written only once.
    """
    validated = with_validation_failures(accidents)
    is_clean = size("failures") == 0
    clean_table, quarantine_table = run_concurrently(
        folder.spark,
        lambda: save_table(
            validated.filter(is_clean).drop("failures").distinct(),
            folder,
            "clean_accidents",
        ),
        lambda: save_table(
            validated.filter(~is_clean).distinct(), folder, "quarantined_accidents"
        ),
    )
    return clean_table, quarantine_table

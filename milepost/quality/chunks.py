"""Audit the raw lake's CSV files for header and row coverage problems that a file count cannot detect."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    col,
    count_if,
    greatest,
    lit,
    regexp_extract,
    when,
)

from milepost.operators.frames import with_columns_evaluated_once
from milepost.operators.numbering import (
    aggregate_preceding_ranges,
    range_partition_id,
    with_sort_key,
)
from milepost.schemas import ACCIDENT_HEADERS, REQUIRED_HEADERS
from milepost.sources.csv_records import parse_headers, filter_to_accident_files

_CHUNK_NAME_PATTERN = r"\Aaccidents/accidents_([0-9]{1,18})_to_([0-9]{1,18})\.csv\z"


def header_report(records: DataFrame) -> DataFrame:
    """Validate each accident file's header to catch misaligned columns before a build.

    ``status`` is no_header (missing or incorrectly quoted), unusable (a required column is missing or duplicated),
    standard, or drifted (usable, but with reordered or different columns).
    """
    expected_headers = list(ACCIDENT_HEADERS.values())
    headers = col("names")
    status = (
        when(headers.isNull(), "no_header")
        .when(~col("usable"), "unusable")
        .when(headers == lit(expected_headers), "standard")
        .otherwise("drifted")
    )
    return (
        _record_counts(filter_to_accident_files(records))
        .join(parse_headers(records), "file_name", "left")
        .select(
            "file_name",
            status.alias("status"),
            array_size(headers).alias("n_columns"),
            array_size(
                F.filter(headers, lambda name: ~name.isin(expected_headers))
            ).alias("n_unknown"),
            array_join(array_except(lit(REQUIRED_HEADERS), headers), ",").alias(
                "missing_required"
            ),
            "n_records",
        )
    )


def coverage_report(records: DataFrame) -> DataFrame:
    """Validate each chunk against the row range in its file name.

    ``shortfall`` is the number of missing rows. ``gap_before`` is positive for a gap before the chunk
    and negative for an overlap with earlier chunks. Only the last chunk can be partial and still be ``ok``.
    """

    def extract_bound(group: int) -> Column:
        return regexp_extract("file_name", _CHUNK_NAME_PATTERN, group).try_cast(
            "bigint"
        )

    files = with_columns_evaluated_once(
        _record_counts(records), row_from=extract_bound(1), row_to=extract_bound(2)
    )
    files = with_sort_key(
        files.filter(col("row_from") < col("row_to")),
        ["row_from", "row_to", "file_name"],
        "turn",
    )
    is_last = col("turn") == files.agg(F.max("turn")).scalar()
    preceding_window = (
        Window.partitionBy(range_partition_id("turn"))
        .orderBy("turn")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    max_prev_end = greatest(
        F.max("row_to").over(preceding_window),
        aggregate_preceding_ranges(files, "turn", F.max("row_to"), max),
    )

    shortfall = col("row_to") - col("row_from") - col("n_records")
    gap_before = col("row_from") - max_prev_end
    is_valid = (gap_before == 0) & ((shortfall == 0) | (is_last & (shortfall > 0)))
    check_columns = [
        shortfall.alias("shortfall"),
        gap_before.alias("gap_before"),
        is_valid.alias("ok"),
    ]
    return files.select("file_name", "row_from", "row_to", "n_records", *check_columns)


def _record_counts(records: DataFrame) -> DataFrame:
    return records.groupBy("file_name").agg(
        count_if(col("record_no") != 0).alias("n_records")
    )

"""Permissive accident CSV parsing: each file is parsed against its own header, and malformed records are quarantined.

The input has one row per record: ``file_name``, ``record_no`` (0 is the header) and ``record_text``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    get,
    isnotnull,
    isnull,
    lit,
    size,
    sort_array,
    transform,
    when,
)

from milepost.functions.csv_text import parse_field, split_fields, unquote
from milepost.operators.frames import alias_columns, with_columns_evaluated_once
from milepost.schemas import REQUIRED_COLUMNS, REQUIRED_HEADERS
from milepost.sources.lookups import broadcast_if_small
from milepost.sources.scratch import materialize


def filter_to_accident_files(records: DataFrame) -> DataFrame:
    """Keep records from ``accidents/*.csv``, excluding subfolders and incomplete uploads."""
    return records.filter(col("file_name").rlike(r"\Aaccidents/[^/]*\.csv\z"))


def parse_headers(records: DataFrame) -> DataFrame:
    """Return ``file_name``, the column ``names`` and a ``usable`` flag for each correctly quoted header.

    A header is usable if it contains every required column exactly once.
    """
    header_records = filter_to_accident_files(records.filter(col("record_no") == 0))
    parsed_df = with_columns_evaluated_once(
        header_records, names=transform(split_fields("record_text"), unquote)
    )
    required_names = F.filter("names", lambda name: name.isin(REQUIRED_HEADERS))
    is_usable = sort_array(required_names) == lit(sorted(REQUIRED_HEADERS))
    return parsed_df.filter(col("names").isNotNull()).select(
        "file_name", "names", is_usable.alias("usable")
    )


def parse_records(records: DataFrame) -> DataFrame:
    """Parse data records into the required columns. Invalid records get a rejection ``reason`` and their raw text instead."""
    data_df = (
        filter_to_accident_files(records)
        .filter(col("record_no") != 0)
        .join(_required_column_positions(records), "file_name", "left")
    )
    reason = (
        when(col("width").isNull(), "bad_header")
        .when(col("fields").isNull(), "bad_quoting")
        .when(size("fields") < col("width"), "too_few_fields")
        .when(size("fields") > col("width"), "too_many_fields")
    )
    validated_df = with_columns_evaluated_once(
        data_df, fields=split_fields("record_text")
    ).withColumn("reason", reason)
    values = when(
        isnull("reason"),
        transform("positions", lambda position: parse_field(get("fields", position))),
    )
    return validated_df.withColumn("values", values).select(
        "file_name",
        "record_no",
        "reason",
        when(isnotnull("reason"), col("record_text")).alias("record_text"),
        *(get("values", i).alias(name) for i, name in enumerate(REQUIRED_COLUMNS)),
    )


def valid_accidents(parsed_df: DataFrame) -> DataFrame:
    """Return ``file_name`` and the required columns of valid records as raw strings; empty fields are null."""
    return parsed_df.filter(isnull("reason")).select("file_name", *REQUIRED_COLUMNS)


def rejected_records(parsed_df: DataFrame) -> DataFrame:
    """Return the records excluded by `valid_accidents`, each with the first applicable rejection ``reason``."""
    return parsed_df.filter(isnotnull("reason")).drop(*REQUIRED_COLUMNS)


def _required_column_positions(records: DataFrame) -> DataFrame:
    """Return the required columns' positions per usable file, materialized so the broadcast check knows their size."""
    positions = transform(
        lit(REQUIRED_HEADERS),
        lambda name: array_position("names", name).cast("int") - 1,
    )
    layouts = (
        parse_headers(records)
        .filter("usable")
        .select("file_name", *alias_columns(width=size("names"), positions=positions))
    )
    return broadcast_if_small(materialize(layouts))

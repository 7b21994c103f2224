"""Read raw files of any size as text rows for landing, permissive parsing and file audits."""

from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    count,
    is_valid_utf8,
    lit,
    monotonically_increasing_id,
    nullif,
    regexp_extract,
    replace,
    substring_index,
    transform,
    translate,
    url_decode,
    when,
    zeroifnull,
)

from milepost.errors import MissingInputError, QualityError
from milepost.functions import ColumnOrName
from milepost.functions.csv_text import parse_field, split_fields, unquote
from milepost.operators.frames import alias_columns, with_columns_evaluated_once
from milepost.operators.numbering import (
    aggregate_preceding_ranges,
    range_partition_id,
    with_sort_key,
)
from milepost.operators.running import with_running_aggregate
from milepost.schemas import CSV_RECORDS, JSON_LINES
from milepost.sources.csv_blocks import read_records
from milepost.sources.lookups import broadcast_if_small
from milepost.sources.raw_files import (
    ACCIDENT_FILES,
    CENSUS_FILES,
    read_matching_files,
    standardize_column_names,
)
from milepost.sources.scratch import materialize
from milepost.sources.storage import Location


def read_csv_records(raw_lake: Location) -> DataFrame:
    """Read the accident files as ``file_name``, ``record_no`` and ``record_text``; record 0 is the header."""
    file_name = concat(lit("accidents/"), extract_landed_file_name("file"))
    return (
        read_records(raw_lake / ACCIDENT_FILES)
        .withColumn("file", file_name)
        .toDF(*CSV_RECORDS.names)
    )


def read_json_lines(raw_lake: Location) -> DataFrame:
    """Read the census files as ``file_name``, ``line_no`` (1-based) and ``line_text``."""
    columns = alias_columns(
        file_name=concat(lit("demographics/"), extract_landed_file_name()),
        block=col("_metadata.file_block_start"),
        line_id=monotonically_increasing_id(),
        one=lit(1),
        line_text=col("value"),
    )
    lines = read_matching_files(raw_lake / CENSUS_FILES, "text").select(*columns)
    return with_running_aggregate(
        lines, "line_no", F.sum, "one", ["file_name"], "block", ["line_id"]
    ).select(*JSON_LINES.names)


def read_census_text(files: Location, pretty_printed: bool = False) -> DataFrame:
    """Read raw census JSON text, one ``value`` per line. If `pretty_printed`, collapse each file into a single line."""
    text_df = read_matching_files(files, "text", wholetext=pretty_printed)
    return (
        text_df.select(translate("value", "\r\n", "  ").alias("value"))
        if pretty_printed
        else text_df
    )


def read_accident_source(files: Location) -> tuple[DataFrame, int]:
    """Read accident CSV files of any size and return the records and their count.

    ``_position`` is a global row index, ordered by file name and record number. The files are fully validated first:
    they must share one header with the required columns, and every record must be valid UTF-8, be correctly quoted
    and match the header's field count. Trailing blank lines are ignored.
    """
    records = with_columns_evaluated_once(
        read_records(files).filter("record_text <> ''"),
        fields=split_fields("record_text"),
    )
    profile_df = materialize(_profile_csv_records(records))
    header = _get_validated_header(profile_df)

    record_counts = with_sort_key(
        profile_df.filter("first > 0").select("file", "n"), ["file"], "turn"
    )
    offset_in_range = F.sum("n").over(
        Window.partitionBy(range_partition_id("turn")).orderBy("turn")
    ) - col("n")
    offsets = record_counts.select(
        "file",
        (
            aggregate_preceding_ranges(record_counts, "turn", F.sum("n"), add)
            + offset_in_range
        ).alias("n_before"),
    )
    data_df = records.filter("record_no > 0").join(broadcast_if_small(offsets), "file")
    values = (
        parse_field(col("fields")[i]).alias(name) for i, name in enumerate(header)
    )
    accidents = data_df.select(
        *values, (col("n_before") + col("record_no") - 1).alias("_position")
    )
    return (
        standardize_column_names(accidents, files),
        record_counts.agg(zeroifnull(F.sum("n"))).first()[0],
    )


def extract_landed_file_name(path: ColumnOrName = "_metadata.file_path") -> Column:
    """Extract the file name from a URI, or the chunk name if the file is in a ``chunk=`` partition folder."""
    chunk = regexp_extract(path, r"/chunk=([^/]+)/[^/]+\z", 1)
    name = coalesce(nullif(chunk, lit("")), substring_index(path, "/", -1))
    return url_decode(replace(name, lit("+"), lit("%2B")))


def _profile_csv_records(records: DataFrame) -> DataFrame:
    """Summarize each ``file``: one row for its ``header``, and a record count ``n`` per ``width`` (null if malformed)."""
    record_no = col("record_no")
    field_count = when(is_valid_utf8("record_text"), array_size("fields"))
    header = when(record_no == 0, transform("fields", unquote))
    grouped_records = records.groupBy(
        "file", *alias_columns(header=header, width=field_count)
    )
    return grouped_records.agg(
        *alias_columns(first=F.min(record_no), last=F.max(record_no), n=count("*"))
    )


def _get_validated_header(profile_df: DataFrame) -> list[str]:
    headers = [
        header
        for (header,) in profile_df.groupBy("file")
        .agg(F.max("header"))
        .drop("file")
        .distinct()
        .take(2)
    ]
    if len(headers) != 1 or not headers[0]:
        raise MissingInputError(
            "The accident files must begin with one and the same header"
        )
    expected_width = len(headers[0])
    if (
        invalid_group := profile_df.filter(~col("width").eqNullSafe(expected_width))
        .sort("file", "first")
        .first()
    ):
        reason = (
            f"has {invalid_group.width} fields instead of {expected_width}"
            if invalid_group.width
            else "is badly quoted or encoded"
        )
        raise QualityError(
            f"Record {invalid_group.first} of {invalid_group.file} {reason}"
        )
    if group_with_gaps := profile_df.filter("first > 0 AND n <> last").first():
        raise QualityError(
            f"{group_with_gaps.file} has blank lines between its records"
        )
    return headers[0]

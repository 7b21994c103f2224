"""Permissive census JSON parsing: invalid fields become null, and malformed lines are quarantined.

The input has one row per line: ``file_name``, ``line_no`` and ``line_text``.
"""

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, isnotnull, isnull
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import ArrayType, StructField, StructType

from milepost.schemas import BIGINT, CENSUS_FIELDS, TEXT, struct_of
from milepost.sources.json_values import (
    parse_json_records,
    get_typed_member,
    iter_paths_and_types,
)
from milepost.sources.scratch import materialize

_RECORDS_SCHEMA = ArrayType(struct_of(recordid=TEXT, fields=CENSUS_FIELDS))
_TYPE_COUNTS_SCHEMA = struct_of(
    path=TEXT, json_type=TEXT, n_values=BIGINT, n_records=BIGINT
)


def parse_lines(lines: DataFrame) -> DataFrame:
    """The lines of ``demographics/*.json`` that are not blank, with their ``records``, or null if malformed."""
    field_types = {field.name: field.dataType.simpleString() for field in CENSUS_FIELDS}
    arrow_type = to_arrow_type(_RECORDS_SCHEMA)

    def to_typed_record(record: dict) -> tuple:
        fields = tuple(
            get_typed_member(record.get("fields"), name, data_type)
            for name, data_type in field_types.items()
        )
        return get_typed_member(record, "recordid", "string"), fields

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parsed_lines = map(
                parse_json_records, batch["line_text"].cast(pa.binary()).to_pylist()
            )
            yield batch.append_column(
                "records",
                pa.array(
                    [
                        records and list(map(to_typed_record, records))
                        for records in parsed_lines
                    ],
                    arrow_type,
                ),
            )

    return _filter_census_lines(lines).mapInArrow(
        parse_partition,
        StructType([*lines.schema, StructField("records", _RECORDS_SCHEMA)]),
    )


def extract_valid_census_records(parsed_df: DataFrame) -> DataFrame:
    """Explode parsed lines into ``recordid`` and typed ``fields``; a line holds one record or an array of records."""
    return parsed_df.select(inline("records"))


def get_malformed_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the lines that `extract_valid_census_records` skips because they failed to parse."""
    return parsed_df.where(isnull("records")).drop("records")


def profile_json_schema(lines: DataFrame) -> DataFrame:
    """Profile every ``path`` and ``json_type`` at any nesting depth, including fields that the build does not read.

    ``n_values`` counts occurrences, ``n_records`` counts records with at least one, and ``record_share`` is their
    fraction of all records.
    """
    arrow_type = pa.struct(to_arrow_schema(_TYPE_COUNTS_SCHEMA))

    def count_path_types(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_values, n_records = Counter(), Counter()
            for line in batch["line_text"].cast(pa.binary()).to_pylist():
                for record in parse_json_records(line) or []:
                    # Count the record itself under a null path to get the total record count.
                    path_types = [(None, None), *iter_paths_and_types(record)]
                    n_values.update(path_types)
                    n_records.update(set(path_types))
            rows = [(*key, n, n_records[key]) for key, n in n_values.items()]
            yield pa.RecordBatch.from_struct_array(pa.array(rows, arrow_type))

    grouped_counts = (
        _filter_census_lines(lines)
        .select("line_text")
        .mapInArrow(count_path_types, _TYPE_COUNTS_SCHEMA)
        .groupBy("path", "json_type")
    )
    totals = materialize(
        grouped_counts.agg(
            *(F.sum(name).alias(name) for name in ("n_values", "n_records"))
        )
    )
    total_records = totals.where(isnull("path")).select("n_records").scalar()
    return totals.where(isnotnull("path")).withColumn(
        "record_share", col("n_records") / total_records
    )


def _filter_census_lines(lines: DataFrame) -> DataFrame:
    in_census_folder = col("file_name").rlike(r"\Ademographics/[^/]*\.json\z")
    return lines.where(in_census_folder & col("line_text").rlike(r"\S"))

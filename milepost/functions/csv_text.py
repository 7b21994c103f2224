"""Parsing of RFC 4180 CSV records stored in a string column.

``from_csv`` maps fields by position and silently repairs invalid quoting; these expressions let a job map
fields by each file's header and detect malformed records. The patterns use possessive quantifiers, so
they run in linear time and constant stack space on fields of any length.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    when,
)

from milepost.functions import ColumnOrName, as_column

_QUOTED_FIELD = r'"(?:[^"]++|"")*+"'
_FIELD = rf'(?>{_QUOTED_FIELD}|[^",]*+)'


def has_valid_quoting(record: Column) -> Column:
    """Check whether a record follows the quoting rules."""
    return record.rlike(rf"\A{_FIELD}(?:,{_FIELD})*+\z")


def ends_in_open_quote(line: Column) -> Column:
    """Check whether a line is a valid record prefix that ends inside a quoted field."""
    return line.rlike(rf'\A(?:{_FIELD},)*+"(?:[^"]++|"")*+\z')


def split_fields(record: ColumnOrName) -> Column:
    """Split a record into fields, preserving quotes. Return null if the quoting is invalid."""
    record = as_column(record)
    quoted_split = regexp_extract_all(concat(record, lit(",")), lit(rf"({_FIELD}),"), 1)
    return when(~record.contains('"'), split(record, ",")).when(
        has_valid_quoting(record), quoted_split
    )


def unquote(field: Column) -> Column:
    """Strip enclosing quotes and unescape doubled quotes in a field from `split_fields`."""
    inner = field.substr(lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def parse_field(field: Column) -> Column:
    """Apply `unquote`, returning null for an empty field, quoted or not."""
    return when(~field.isin("", '""'), unquote(field))

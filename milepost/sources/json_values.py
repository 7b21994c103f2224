"""Executor-side parsing of a single JSON line without loss of numeric precision.

Spark's built-in parsers reject duplicate keys or convert long numbers to doubles, and lose a number's original notation.
"""

import json
import sys
from collections.abc import Iterator
from decimal import Decimal, InvalidOperation

from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class _Integer(str):
    """The raw text of a JSON number with no decimal point or exponent."""


class _Float(str):
    """The raw text of a JSON number with a decimal point or exponent."""


_TYPE_NAMES = {
    dict: "object",
    list: "array",
    str: "string",
    bool: "boolean",
    _Integer: "integer",
    _Float: "float",
}


def parse_json_records(line: bytes) -> list[dict] | None:
    """Parse an object or array of objects into records, or return None for other input. Duplicate keys keep the last value."""
    try:
        value = json.loads(
            line.decode(),
            parse_int=_Integer,
            parse_float=_Float,
            parse_constant=_reject_constant,
        )
    except (ValueError, RecursionError):
        return None
    records = value if isinstance(value, list) else [value]
    return records if all(isinstance(record, dict) for record in records) else None


def get_typed_member(
    obj: object, name: str, data_type: str
) -> str | int | float | None:
    """Return an object's member as a "string", "bigint" or "double", or None if it is missing or has another type.

    A bigint is validated by its exact value: ``70123.0`` and ``7e2`` are accepted, but fractional and out-of-range
    values are not.
    """
    value = obj.get(name) if isinstance(obj, dict) else None
    if not isinstance(value, (_Integer, _Float)):
        return (
            _replace_lone_surrogates(value)
            if data_type == "string" and isinstance(value, str)
            else None
        )
    return {"bigint": _parse_bigint, "double": float, "string": lambda _: None}[
        data_type
    ](value)


def iter_paths_and_types(record: dict) -> Iterator[tuple[str, str]]:
    """Yield the path, such as ``fields.tags[]``, and JSON type name of every value in a record."""
    stack = list(record.items())
    while stack:
        path, value = stack.pop()
        yield _replace_lone_surrogates(path), _TYPE_NAMES.get(type(value), "null")
        if isinstance(value, dict):
            stack += [(f"{path}.{name}", child) for name, child in value.items()]
        elif isinstance(value, list):
            stack += [(f"{path}[]", child) for child in value]


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def _parse_bigint(text: str) -> int | None:
    try:
        number = Decimal(text)
    except InvalidOperation:
        return None
    return (
        int(number)
        if -(2**63) <= number < 2**63 and number == number.to_integral_value()
        else None
    )


def _replace_lone_surrogates(text: str) -> str:
    """Replace unpaired surrogates with question marks; JSON can escape them, but UTF-8 cannot encode them."""
    return text.encode(errors="replace").decode()

"""Small DataFrame helpers for unions, projections, deduplication and joins."""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, struct


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def alias_columns(**columns: Column) -> list[Column]:
    """Alias each column to its keyword name, for use in ``select``, ``agg`` and ``struct``."""
    return [column.alias(name) for name, column in columns.items()]


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace expensive columns so that each is evaluated once per row.

    Catalyst inlines a regular column's expression into every filter on it. It does not push these
    predicates through a generator, so filters on these columns reuse the computed value.
    """
    passthrough_columns = [name for name in rows.columns if name not in columns]
    return rows.select(
        *passthrough_columns, inline(array(struct(*alias_columns(**columns))))
    )


def deduplicate_by_id(
    accidents: DataFrame, *columns: str, **parsers: tuple[Callable[[str], Column], str]
) -> DataFrame:
    """Return one row per ``id``, with `columns` and the parsed columns given as ``name=(parser, raw column)``.

    Rows that share an id are exact duplicates, so a hash aggregation over the projected columns removes them,
    and each task shuffles one copy however often a row was uploaded. Parsing runs afterwards, once per accident.
    """
    deduplicated = accidents.select(
        *dict.fromkeys(["id", *columns, *(raw for _, raw in parsers.values())])
    ).distinct()
    if parsers:
        deduplicated = with_columns_evaluated_once(
            deduplicated, **{name: parse(raw) for name, (parse, raw) in parsers.items()}
        )
    return deduplicated.select("id", *columns, *parsers)


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on same-named keys using null-safe equality. Supports inner, left, semi and anti joins."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = reduce(
        and_,
        (col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()),
    )
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )

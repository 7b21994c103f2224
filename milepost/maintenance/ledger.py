"""Ledger that tracks a lake's merged provider deliveries and withdrawn periods."""

import datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from milepost.errors import LakeError
from milepost.functions.clock import trunc_to_week
from milepost.schemas import BIGINT, DATE, TEXT, TIMESTAMP_NTZ, struct_of
from milepost.sources.lake import Lake
from milepost.sources.storage import Location
from milepost.sources.table import Table


def merged_deliveries_table(lake: Lake) -> Table:
    """Return the table of merged deliveries, partitioned by week received.

    It is stored under the fact table's directory, so a rebuild resets it.
    """
    schema = struct_of(update_id=BIGINT, received_at=TIMESTAMP_NTZ, id=TEXT, week=DATE)
    return Table(
        lake.accidents.folder / "_merged",
        "deliveries",
        schema,
        ["week"],
        cluster_by="id",
    )


def find_unmerged_deliveries(deliveries: DataFrame, ledger_table: Table) -> DataFrame:
    """Return ledger entries for deliveries not yet merged, pruning partitions before the earliest delivery's week."""
    entries = deliveries.withColumn("week", trunc_to_week("received_at")).select(
        *ledger_table.schema.names
    )
    if ledger_table.is_blank():
        return entries.distinct()
    merged_entries = ledger_table.read().filter(
        col("week") >= entries.agg(F.min("week")).scalar()
    )
    return entries.distinct().join(merged_entries, "update_id", "left_anti")


def get_active_deliveries(lake: Lake, of: DataFrame | None = None) -> DataFrame:
    """Return merged deliveries that are not withdrawn, optionally limited to the materialized accident ids in `of`."""
    ledger_table = merged_deliveries_table(lake)
    return (
        ledger_table.read() if of is None else ledger_table.find(of.distinct())
    ).filter(~is_withdrawn(lake))


def received_between(since: datetime.datetime, until: datetime.datetime) -> Column:
    """Return a predicate for deliveries received in [`since`, `until`), with both bounds in UTC."""
    start, end = (
        lit(bound.isoformat()).cast(TIMESTAMP_NTZ) for bound in (since, until)
    )
    return (col("received_at") >= start) & (col("received_at") < end)


def record_withdrawal(
    lake: Lake, since: datetime.datetime, until: datetime.datetime
) -> None:
    """Record a withdrawn period as a marker file that persists across rebuilds."""
    if since.tzinfo or until.tzinfo or since >= until:
        raise LakeError(f"{since} to {until} is no period in UTC without a zone")
    (
        _withdrawals_dir(lake)
        / f"{since.isoformat()}_{until.isoformat()}".replace(":", "")
    ).touch()


def is_withdrawn(lake: Lake) -> Column:
    """Return a predicate for deliveries received during any withdrawn period."""
    markers = (
        _withdrawals_dir(lake).children() if _withdrawals_dir(lake).exists() else []
    )
    predicates = (
        received_between(*map(datetime.datetime.fromisoformat, marker.split("_")))
        for marker in markers
    )
    return reduce(or_, predicates, lit(False))


def _withdrawals_dir(lake: Lake) -> Location:
    return lake.root / "_withdrawn"

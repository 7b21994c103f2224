"""Daily incremental load: upsert new, late and corrected accidents into the fact table, and roll back bad deliveries."""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from milepost.functions.clock import from_epoch_micros, to_epoch_micros
from milepost.maintenance import ledger
from milepost.maintenance.dimensions import append_new_weather_conditions
from milepost.maintenance.versions import latest_versions, build_next_snapshot
from milepost.operators.frames import union_all
from milepost.plans.build import build_fact_from_dimensions
from milepost.plans.fact import select_required_columns
from milepost.quality.deliveries import run_time
from milepost.session import run_concurrently
from milepost.sources.lake import Lake
from milepost.sources.lookups import broadcast_if_small, is_small
from milepost.sources.scratch import (
    materialize,
    materialize_with_metrics,
    scratch_scope,
)


def merge_deliveries(deliveries: DataFrame, lake: Lake, day: datetime.date) -> int:
    """Merge deliveries received before 07:00 on `day`, skipping merged and withdrawn ones; return the number merged.

    An accident's latest version replaces its row, which may move it to another month or delete it from the
    fact table. Only files containing replaced or deleted rows are rewritten. The ledger is updated last and
    all earlier steps are idempotent, so an interrupted run can safely be retried.
    """
    lake.accidents.require()
    ledger_table = ledger.merged_deliveries_table(lake).create_if_missing()
    ledger_table.recover()

    received_at = col("received_at")
    eligible = deliveries.filter(
        (received_at < run_time(day)) & ~ledger.is_withdrawn(lake)
    )
    with scratch_scope(lake.root.spark):
        metrics = F.count("*"), F.min(to_epoch_micros(received_at))
        unmerged, (count, earliest_micros) = materialize_with_metrics(
            ledger.find_unmerged_deliveries(eligible, ledger_table), *metrics
        )
        if count:
            # Both time bounds are pushed down to the scan, skipping the wide rows of days with no new deliveries.
            recent = eligible.filter(
                received_at >= from_epoch_micros(lit(earliest_micros))
            )
            ledger_table.append_after(
                lambda: _apply_deliveries(recent, unmerged, lake), unmerged
            )
    return count


def withdraw_period(
    accidents: DataFrame,
    deliveries: DataFrame,
    lake: Lake,
    since: datetime.datetime,
    until: datetime.datetime,
) -> DataFrame:
    """Roll back deliveries received in [`since`, `until`) from the fact table and exclude them from future merges.

    An accident whose latest delivery is withdrawn reverts to its latest remaining delivery, or else to its row in
    the raw `accidents`. If neither exists, it is deleted. Returns the ``accident_id`` of each affected accident;
    other rows are unchanged. The withdrawal is recorded first and the remaining steps derive from the ledger,
    so an interrupted or completed withdrawal can safely be rerun.
    """
    lake.accidents.require()
    ledger_table = ledger.merged_deliveries_table(lake).create_if_missing()
    ledger.record_withdrawal(lake, since, until)
    in_period = ledger.received_between(since, until)
    ids_in_period = materialize(
        ledger_table.read().filter(in_period).select("id").distinct()
    )
    latest = latest_versions(
        ledger_table.find(ids_in_period).filter(in_period | ~ledger.is_withdrawn(lake))
    )
    affected_ids = materialize(latest.filter(in_period).select("id"))

    with scratch_scope(lake.root.spark):
        lookup_ids = broadcast_if_small(affected_ids)
        affected_accidents, affected_deliveries = (
            df.join(lookup_ids, "id", "left_semi") for df in (accidents, deliveries)
        )
        reverted = materialize(
            select_required_columns(
                merged_snapshot(affected_accidents, affected_deliveries, lake)
            ).distinct()
        )
        append_new_weather_conditions(reverted, lake)
        lake.accidents.merge(
            build_fact_from_dimensions(reverted, lake),
            retire=affected_ids.toDF("accident_id"),
        )
    return affected_ids.toDF("accident_id")


def merged_snapshot(
    accidents: DataFrame, deliveries: DataFrame, lake: Lake
) -> DataFrame:
    """Return the raw snapshot that matches the current fact table, applying only active deliveries."""
    if not ledger.merged_deliveries_table(lake).exists():
        return accidents
    return build_next_snapshot(
        accidents,
        deliveries.join(ledger.get_active_deliveries(lake), "update_id", "left_semi"),
    )


def exclude_superseded(accidents: DataFrame, lake: Lake, key: str = "id") -> DataFrame:
    """Filter out accidents superseded by an active delivery. `key` names the accident id column."""
    if not ledger.merged_deliveries_table(lake).exists():
        return accidents
    # Looking up more ids than can be broadcast would shuffle the whole ledger anyway.
    active_deliveries = ledger.get_active_deliveries(
        lake, of=accidents.select(key).toDF("id") if is_small(accidents) else None
    )
    return accidents.join(
        materialize(active_deliveries.select("id").distinct().toDF(key)),
        key,
        "left_anti",
    )


def _apply_deliveries(deliveries: DataFrame, unmerged: DataFrame, lake: Lake) -> None:
    """Upsert the deliveries listed in `unmerged` into the lake, resolving the latest versions from their keys alone."""

    def plan_merge() -> tuple[DataFrame, DataFrame, dict[str, str]]:
        latest_keys = _select_deliveries_to_apply(unmerged, lake)
        superseded_ids = latest_keys.select(col("id").alias("accident_id"))
        return latest_keys, superseded_ids, lake.accidents.files_with(superseded_ids)

    (latest_keys, superseded_ids, files), _ = run_concurrently(
        lake.root.spark,
        plan_merge,
        lambda: append_new_weather_conditions(deliveries, lake),
    )
    fact_rows = build_fact_from_dimensions(
        deliveries.join(latest_keys, "update_id", "left_semi"), lake
    ).distinct()
    lake.accidents.merge(fact_rows, superseded_ids, files=files)


def _select_deliveries_to_apply(unmerged: DataFrame, lake: Lake) -> DataFrame:
    """Return the keys of each accident's latest unmerged delivery, unless a newer delivery is already active."""
    candidates = union_all(
        [
            unmerged.withColumn("is_fresh", lit(True)),
            ledger.get_active_deliveries(lake, of=unmerged.select("id")),
        ]
    )
    return materialize(
        latest_versions(candidates).filter("is_fresh").select("id", "update_id")
    )

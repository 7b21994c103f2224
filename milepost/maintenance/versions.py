"""Version resolution and change data capture. Each provider delivery is a complete new version of one accident."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, max_by, struct, when

from milepost.operators.frames import alias_columns, union_all
from milepost.plans.fact import star_rows
from milepost.schemas import CITY_KEY, MEASURES, REQUIRED_COLUMNS, WEATHER_KEY
from milepost.sources.scratch import materialize

# Sort key for an accident's versions; greater values are newer.
VERSION_ORDER = ("received_at", "update_id")


def latest_versions(
    deliveries: DataFrame, key: str = "id", **aggregates: Column
) -> DataFrame:
    """Return the latest delivery for each accident, plus any named `aggregates` computed over all of its versions.

    Uses a single aggregation, so it also supports streaming, with one version per accident held in state.
    """
    value_cols = [
        name for name in deliveries.columns if name != key and name not in aggregates
    ]
    latest = max_by(struct(*value_cols), struct(*VERSION_ORDER))
    per_accident = deliveries.groupBy(key).agg(
        *alias_columns(latest=latest, **aggregates)
    )
    return per_accident.select(key, "latest.*", *aggregates)


def build_next_snapshot(accidents: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Build the next full snapshot by upserting each accident's latest delivery, leaving other rows unchanged."""
    latest = materialize(latest_versions(deliveries).drop(*VERSION_ORDER))
    return union_all([accidents.join(latest, "id", "left_anti"), latest])


def fact_changes(
    accidents: DataFrame, deliveries: DataFrame, census: DataFrame
) -> DataFrame:
    """Return the fact table inserts, updates and deletes caused by the deliveries, for downstream replication.

    A correction that moves an accident into or out of the census cities is an insert or a delete. No-op
    corrections are omitted. Only ids in `deliveries` are compared, since no other rows can change.
    """
    attributes = {
        name: col(name)
        for name in (*MEASURES, "description", "severity", "start_time", "timezone")
    }
    attributes |= {"city": struct(*CITY_KEY), "weather": struct(*WEATHER_KEY)}

    def build_row_image(df: DataFrame, name: str) -> DataFrame:
        return star_rows(df, census).select(
            struct("accident_id", *alias_columns(**attributes)).alias(name)
        )

    latest = materialize(
        latest_versions(deliveries.select(*VERSION_ORDER, *REQUIRED_COLUMNS))
    )
    preimage = build_row_image(
        accidents.join(latest, "id", "left_semi"), "before"
    ).distinct()
    before, after = col("before"), col("after")
    joined = preimage.join(
        build_row_image(latest, "after"),
        before["accident_id"] == after["accident_id"],
        "full",
    )
    change_type = (
        when(before.isNull(), "insert")
        .when(after.isNull(), "delete")
        .otherwise("update")
    )
    changed_cols = concat_ws(
        ",",
        *(
            when(~before[name].eqNullSafe(after[name]), name)
            for name in sorted(attributes)
        ),
    )
    return joined.filter(~before.eqNullSafe(after)).select(
        coalesce(before, after)["accident_id"].alias("accident_id"),
        *alias_columns(
            change=change_type,
            changed_columns=when(change_type == "update", changed_cols),
        ),
    )

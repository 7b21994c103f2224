"""Incremental loading of the star schema as raw accident files arrive."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from milepost.maintenance.daily_merge import exclude_superseded
from milepost.maintenance.dimensions import append_new_weather_conditions
from milepost.plans.build import build_fact_from_dimensions
from milepost.plans.fact import select_required_columns
from milepost.sources.lake import Lake
from milepost.streaming.runner import start_stream


def start_fact_append(
    accidents_df: DataFrame, lake: Lake, trigger_interval: str | None = None
) -> StreamingQuery:
    """Append each accident id to the fact table once, first adding new weather conditions to their dimension.

    Requires the lake's cities table. Ids are deduplicated against the fact table itself, so the stream has no
    unbounded state and can take over a lake populated by a batch build and daily merges.
    """
    lake.cities.require()
    lake.weather_conditions.create_if_missing()
    fact_table = lake.accidents.create_if_missing()
    drop_superseded = partial(exclude_superseded, lake=lake, key="accident_id")

    def append_batch(batch_df: DataFrame, change_id: str) -> None:
        if fact_table.has_applied(change_id):
            return
        append_new_weather_conditions(batch_df, lake)
        fact_table.append(
            fact_table.without_stored(
                build_fact_from_dimensions(batch_df, lake),
                "accident_id",
                drop_superseded,
            ),
            change_id,
        )

    return start_stream(
        "fact_append",
        select_required_columns(accidents_df),
        append_batch,
        lake.root,
        trigger_interval,
    )

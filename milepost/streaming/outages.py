"""Detection of provider outages from gaps in the delivery feed."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lag, lit, sequence
from pyspark.sql.streaming import StreamingQuery

from milepost.functions.clock import (
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    from_epoch_micros,
    slot,
    to_epoch_micros,
)
from milepost.operators.frames import alias_columns, union_all
from milepost.operators.intervals import merge_intervals
from milepost.schemas import BIGINT, TEXT, TIMESTAMP_NTZ, struct_of
from milepost.sources.scratch import materialize
from milepost.sources.storage import Location
from milepost.sources.table import Table
from milepost.streaming.runner import deduplicate_stream, start_stream

OUTAGE_THRESHOLD_MICROS = 3 * HOUR * MICROS_PER_SECOND
CATCH_UP_WINDOW_MICROS = 15 * MINUTE * MICROS_PER_SECOND


def provider_outages_table(root: Location) -> Table:
    """Return the outages table: one row per provider and outage."""
    schema = struct_of(
        provider=TEXT,
        silent_from=TIMESTAMP_NTZ,
        resumed_at=TIMESTAMP_NTZ,
        n_catch_up=BIGINT,
    )
    return Table(root, "provider_outages", schema)


def start_provider_outages(
    deliveries_df: DataFrame, root: Location, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain `provider_outages`: gaps of over three hours, with the delivery count for the 15 minutes after each.

    A late delivery can shorten, split or remove an outage, but the feed's full history is not retained. Activity
    sessions only ever grow, so it is enough to store the sessions and the deliveries in their catch-up windows.
    """
    outages_table = provider_outages_table(root).create_if_missing()
    schema = struct_of(provider=TEXT, spell=BIGINT, start=BIGINT, end=BIGINT, n=BIGINT)
    activity_table = Table(root, "provider_activity", schema).create_if_missing()

    def update_outages(batch_df: DataFrame, change_id: str) -> None:
        if not activity_table.has_applied(change_id):
            received_micros = to_epoch_micros("received_at")
            new_df = batch_df.select(
                "provider",
                *alias_columns(start=received_micros, end=received_micros, n=lit(1)),
            )
            activity_table.replace(
                _compact_activity(
                    union_all([activity_table.read().drop("spell"), new_df])
                ),
                change_id=change_id,
            )
        outages_table.replace(
            _find_activity_gaps(activity_table.read()), change_id=change_id
        )

    deduplicated_df = deduplicate_stream(
        deliveries_df.select("update_id", "provider", "received_at").dropna()
    )
    return start_stream(
        "provider_outages", deduplicated_df, update_outages, root, trigger_interval
    )


def _compact_activity(activity_df: DataFrame) -> DataFrame:
    """Return one row per session (``spell``), with a null ``n``, plus one per delivery time in its catch-up window."""
    bucketed_df = activity_df.withColumn("slot", slot("start", CATCH_UP_WINDOW_MICROS))
    intervals_df = bucketed_df.groupBy("provider", "slot").agg(
        *alias_columns(start=F.min("start"), end=F.max("end"))
    )
    sessions_df = materialize(
        merge_intervals(
            intervals_df,
            ["provider"],
            gap=OUTAGE_THRESHOLD_MICROS,
            slab_width=10_000 * CATCH_UP_WINDOW_MICROS,
        )
    )
    sessions_df = sessions_df.withColumn("spell", col("start"))

    catch_up_slot = explode(
        sequence(
            slot("spell", CATCH_UP_WINDOW_MICROS),
            slot(col("spell") + CATCH_UP_WINDOW_MICROS, CATCH_UP_WINDOW_MICROS),
        )
    )
    catch_up_df = (
        bucketed_df.dropna(subset=["n"])
        .join(
            sessions_df.select("provider", "spell", catch_up_slot.alias("slot")),
            ["provider", "slot"],
        )
        .filter((col("start") - col("spell")).between(0, CATCH_UP_WINDOW_MICROS - 1))
        .groupBy("provider", "spell", "start", "end")
        .agg(F.sum("n").alias("n"))
    )
    return union_all([sessions_df, catch_up_df])


def _find_activity_gaps(activity_df: DataFrame) -> DataFrame:
    """Return the gaps between each provider's sessions. A provider has at most eight sessions per day."""
    sessions_df = activity_df.groupBy("provider", "spell").agg(
        *alias_columns(end=F.max("end"), n_catch_up=F.sum("n"))
    )
    previous_end = lag("end").over(Window.partitionBy("provider").orderBy("spell"))
    bounds = alias_columns(
        silent_from=from_epoch_micros(previous_end),
        resumed_at=from_epoch_micros("spell"),
    )
    return sessions_df.select("provider", *bounds, "n_catch_up").dropna(
        subset=["silent_from"]
    )

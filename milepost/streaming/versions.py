"""Streaming jobs that track the latest version of each accident in the delivery feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from milepost.functions.clock import trunc_to_month, trunc_to_week
from milepost.functions.parsing import parse_date, is_severe
from milepost.maintenance.versions import VERSION_ORDER, latest_versions
from milepost.operators.frames import alias_columns, union_all
from milepost.plans.fact import filter_to_census_cities
from milepost.schemas import BIGINT, DATE, TEXT, TIMESTAMP_NTZ, struct_of
from milepost.sources.scratch import materialize
from milepost.sources.storage import Location
from milepost.sources.table import Table
from milepost.streaming.runner import start_stream
from milepost.streaming.tallies import COUNT_COLUMNS, apply_count_deltas

_CURRENT_COLUMNS = (
    "severity",
    "start_time",
    "end_time",
    "city",
    "state",
    "description",
)


def current_accidents_table(root: Location) -> Table:
    """Return the table of latest versions: one row per accident, partitioned by week received and clustered by id."""
    schema = struct_of(
        accident_id=TEXT,
        update_id=BIGINT,
        received_at=TIMESTAMP_NTZ,
        **dict.fromkeys(_CURRENT_COLUMNS, TEXT),
        n_versions=BIGINT,
        first_received_at=TIMESTAMP_NTZ,
        week=DATE,
    )
    return Table(root, "current_accidents", schema, ["week"], cluster_by="accident_id")


def daily_state_counts_table(root: Location) -> Table:
    """Return the daily counts table: one row per state and day with accidents, partitioned by month."""
    schema = struct_of(state_code=TEXT, start_date=DATE, **COUNT_COLUMNS, month=DATE)
    return Table(root, "daily_state_counts", schema, ["month"])


def start_current_accidents(
    deliveries_df: DataFrame, root: Location, trigger_interval: str | None = None
) -> StreamingQuery:
    """Upsert each id's latest version into `current_accidents`; a late older version is counted but never replaces it.

    `seen_deliveries` tracks processed deliveries, so the payloads of old versions need not be kept in streaming state.
    """
    table = current_accidents_table(root).create_if_missing()
    seen_table = Table(
        root, "seen_deliveries", struct_of(update_id=BIGINT, week=DATE), ["week"]
    ).create_if_missing()

    def upsert_batch(batch_df: DataFrame, change_id: str) -> None:
        if seen_table.has_applied(change_id):
            return
        unseen_df = materialize(
            seen_table.without_stored(
                batch_df.withColumn("week", trunc_to_week("received_at")), "update_id"
            )
        )
        new_df = unseen_df.withColumns(
            {"n_versions": lit(1), "first_received_at": col("received_at")}
        )
        # Merge first: after a crash between the two writes, the replay skips the merge and still finds `unseen_df`.
        if not table.has_applied(change_id):
            existing_df = materialize(
                table.find(new_df.select("accident_id").distinct())
            )
            history_aggs = {
                "n_versions": F.sum("n_versions"),
                "first_received_at": F.min("first_received_at"),
            }
            latest_df = latest_versions(
                union_all([existing_df, new_df]), "accident_id", **history_aggs
            )
            table.merge(latest_df, existing_df.select("accident_id"), change_id)
        seen_table.append(unseen_df, change_id)

    versions_df = deliveries_df.select(
        col("id").alias("accident_id"), *VERSION_ORDER, *_CURRENT_COLUMNS
    )
    return start_stream(
        "current_accidents", versions_df, upsert_batch, root, trigger_interval
    )


def start_daily_state_counts(
    deliveries_df: DataFrame,
    census_df: DataFrame,
    root: Location,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain `daily_state_counts` for accidents in census cities, counting only the latest version of each.

    The streaming state holds one version per id. `counted_accidents` records each accident's contribution
    to the counts, so that a correction can retract it.
    """
    counts_table = daily_state_counts_table(root).create_if_missing()
    schema = struct_of(
        accident_id=TEXT, state_code=TEXT, start_date=DATE, **COUNT_COLUMNS, week=DATE
    )
    contributions_table = Table(
        root, "counted_accidents", schema, ["week"], cluster_by="accident_id"
    ).create_if_missing()

    def update_counts(batch_df: DataFrame, change_id: str) -> None:
        if contributions_table.has_applied(change_id):
            return
        new_df = filter_to_census_cities(
            batch_df.dropna(subset=["start_date"]), census_df
        ).select(
            "accident_id",
            "start_date",
            *alias_columns(state_code=col("state"), week=trunc_to_week("received_at")),
            *alias_columns(n_accidents=lit(1), n_severe=col("severe").cast("int")),
        )
        existing_df = materialize(
            contributions_table.find(batch_df.select("accident_id"))
        )
        retractions_df = existing_df.withColumns(
            {name: -col(name) for name in COUNT_COLUMNS}
        )
        # Write the counts first: after a crash between the writes, the replay skips them and still finds `existing_df`.
        apply_count_deltas(
            counts_table,
            union_all([new_df, retractions_df]).withColumn(
                "month", trunc_to_month("start_date")
            ),
            change_id,
        )
        contributions_table.merge(new_df, existing_df.select("accident_id"), change_id)

    parsed_columns = alias_columns(
        accident_id=col("id"), start_date=parse_date("start_time"), severe=is_severe()
    )
    latest_df = latest_versions(
        deliveries_df.select(*VERSION_ORDER, "city", "state", *parsed_columns),
        "accident_id",
    )
    return start_stream(
        "daily_state_counts", latest_df, update_counts, root, trigger_interval
    )

"""Streaming jobs that detect bursts of accidents per city, using sliding windows and sessionization."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    exists,
    explode,
    lit,
    sequence,
    unix_date,
)
from pyspark.sql.streaming import StreamingQuery

from milepost.functions.clock import (
    HOUR,
    WEEK,
    from_epoch_seconds,
    trunc_to_month,
    slot,
    to_epoch_seconds,
)
from milepost.functions.parsing import parse_epoch_seconds, is_severe
from milepost.operators.frames import (
    alias_columns,
    union_all,
    with_columns_evaluated_once,
)
from milepost.operators.intervals import merge_intervals
from milepost.schemas import BIGINT, DATE, INT, TEXT, TIMESTAMP_NTZ, struct_of
from milepost.sources.scratch import materialize
from milepost.sources.storage import Location
from milepost.sources.table import Table
from milepost.streaming.runner import deduplicate_stream, start_stream
from milepost.streaming.tallies import COUNT_COLUMNS, apply_count_deltas

ALERT_WINDOW_HOURS = 3
ALERT_MIN_ACCIDENTS = 2
EPISODE_GAP = HOUR

_CITY_KEY = ("city", "state")


def city_alerts_table(root: Location) -> Table:
    """Return the alerts table: one row per city and alert window, partitioned by the window's start month."""
    schema = struct_of(
        city=TEXT, state=TEXT, window_start=TIMESTAMP_NTZ, **COUNT_COLUMNS, month=DATE
    )
    return Table(root, "city_alerts", schema, ["month"])


def city_episodes_table(root: Location) -> Table:
    """Return the episodes table: one row per city and episode, partitioned by the episode's start and end months."""
    time_columns = dict.fromkeys(("episode_start", "episode_end"), TIMESTAMP_NTZ)
    schema = struct_of(
        city=TEXT,
        state=TEXT,
        **time_columns,
        **COUNT_COLUMNS,
        month=DATE,
        last_month=DATE
    )
    return Table(root, "city_episodes", schema, ["month", "last_month"])


def start_city_alerts(
    deliveries_df: DataFrame, root: Location, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain `city_alerts`: three-hour windows, sliding hourly, where several accidents start, at least one severe.

    Every version of an accident counts at its reported city and time, so an alert is never retracted.
    `city_windows` holds the counts for all windows, including those below the threshold. `counted_hours` tracks
    the hours in which each id has been counted, so the stream itself is stateless.
    """
    alerts_table = city_alerts_table(root).create_if_missing()
    windows_table = Table(
        root, "city_windows", alerts_table.schema, alerts_table.partition_by
    ).create_if_missing()
    schema = struct_of(id=TEXT, city=TEXT, state=TEXT, hour=BIGINT, n_severe=INT)
    counted_table = Table(
        root, "counted_hours", schema, cluster_by="id"
    ).create_if_missing()

    def update_alerts(batch_df: DataFrame, change_id: str) -> None:
        if counted_table.has_applied(change_id):
            return
        existing_df = materialize(counted_table.find(batch_df.select("id").distinct()))
        new_df = (
            _explode_to_windows(batch_df)
            .distinct()
            .subtract(_explode_to_windows(existing_df))
        )
        deltas_df = new_df.withColumns(
            {
                "n_accidents": 1 - col("n_severe"),
                "month": trunc_to_month("window_start"),
            }
        )
        # Write `counted_hours` last, so that a replay after a crash computes the same deltas.
        partitions = apply_count_deltas(
            windows_table, materialize(deltas_df), change_id
        )
        is_alert = (col("n_accidents") >= ALERT_MIN_ACCIDENTS) & (col("n_severe") > 0)
        alerts_table.replace(
            windows_table.read_partitions(partitions).filter(is_alert),
            partitions,
            change_id,
        )
        counted_table.append(batch_df.subtract(existing_df), change_id)

    hours_df = (
        _select_valid_city_events(deliveries_df)
        .withColumn("hour", slot("start", HOUR))
        .select(*schema.names)
    )
    return start_stream("city_alerts", hours_df, update_alerts, root, trigger_interval)


def start_city_episodes(
    accidents_df: DataFrame, root: Location, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain `city_episodes`: per-city sessions in which consecutive accidents start at most an hour apart.

    Spark's session windows require a watermark and process each city in a single task. Instead, each micro-batch
    is merged with the existing episodes close to it in time, so a late accident can still extend one or merge two.
    """
    table = city_episodes_table(root).create_if_missing()

    def merge_episodes(batch_df: DataFrame, change_id: str) -> None:
        if table.has_applied(change_id):
            return
        candidates_df = materialize(_find_candidate_episodes(table.read(), batch_df))
        new_df = batch_df.withColumns({"end": col("start"), "n_accidents": lit(1)})
        episodes_df = (
            merge_intervals(
                union_all([candidates_df, new_df]),
                _CITY_KEY,
                list(COUNT_COLUMNS),
                EPISODE_GAP,
            )
            .withColumns(
                {
                    "episode_start": from_epoch_seconds("start"),
                    "episode_end": from_epoch_seconds("end"),
                }
            )
            .withColumns(
                {
                    "month": trunc_to_month("episode_start"),
                    "last_month": trunc_to_month("episode_end"),
                }
            )
        )
        table.merge(
            episodes_df,
            candidates_df.select(*_CITY_KEY, "episode_start", *table.partition_by),
            change_id,
        )

    return start_stream(
        "city_episodes",
        deduplicate_stream(_select_valid_city_events(accidents_df)),
        merge_episodes,
        root,
        trigger_interval,
    )


def _select_valid_city_events(accidents_df: DataFrame) -> DataFrame:
    parsed_df = with_columns_evaluated_once(
        accidents_df,
        start=parse_epoch_seconds("start_time"),
        n_severe=is_severe().cast("int"),
    )
    return parsed_df.select("id", *_CITY_KEY, "start", "n_severe").dropna()


def _explode_to_windows(hours_df: DataFrame) -> DataFrame:
    """Emit one row per sliding window containing the accident's hour, plus a second row per window if it is severe."""
    hour = col("hour")
    return (
        hours_df.withColumn(
            "first_hour", explode(sequence(hour - (ALERT_WINDOW_HOURS - 1), hour))
        )
        .withColumn("n_severe", explode(sequence(lit(0), "n_severe")))
        .select(
            "id",
            *_CITY_KEY,
            from_epoch_seconds(col("first_hour") * HOUR).alias("window_start"),
            "n_severe"
        )
    )


def _find_candidate_episodes(
    episodes_df: DataFrame, accidents_df: DataFrame
) -> DataFrame:
    """Return the episodes that overlap the new accidents' time range per city and week, padded by `EPISODE_GAP`.

    Only partitions whose month range covers one of the accidents' padded months are read.
    """
    months = array(
        *(
            trunc_to_month(from_epoch_seconds(col("start") + offset))
            for offset in (-EPISODE_GAP, EPISODE_GAP)
        )
    )
    (epoch_days,) = (
        accidents_df.select(explode(months).alias("month"))
        .agg(collect_set(unix_date("month")))
        .first()
    )
    first_month = unix_date("month")
    last_month = unix_date("last_month")
    episodes_df = episodes_df.filter(
        exists(
            lit(epoch_days).cast("array<int>"),
            lambda day: day.between(first_month, last_month),
        )
    )
    bounds_df = accidents_df.groupBy(*_CITY_KEY, slot("start", WEEK)).agg(
        *alias_columns(
            since=F.min("start") - EPISODE_GAP, until=F.max("start") + EPISODE_GAP
        )
    )
    intervals_df = episodes_df.withColumns(
        {
            "start": to_epoch_seconds("episode_start"),
            "end": to_epoch_seconds("episode_end"),
        }
    )
    same_city = [intervals_df[name] == bounds_df[name] for name in _CITY_KEY]
    overlap = [
        intervals_df["end"] >= bounds_df["since"],
        intervals_df["start"] <= bounds_df["until"],
    ]
    return intervals_df.join(bounds_df, same_city + overlap, "left_semi")

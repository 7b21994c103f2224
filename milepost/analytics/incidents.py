"""Linking of related accidents: duplicate reports, secondary accidents and cascades."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    isnotnull,
    least,
    lit,
    sequence,
    struct,
    zeroifnull,
)

from milepost.functions.clock import HOUR, MINUTE, WEEK, slot
from milepost.functions.geo import COORDINATE_PARSERS
from milepost.functions.parsing import parse_epoch_seconds
from milepost.operators.frames import deduplicate_by_id, alias_columns
from milepost.operators.graphs import find_roots
from milepost.operators.intervals import lookup_as_of, min_over_covering_intervals
from milepost.operators.proximity import count_followers, cross_source_groups
from milepost.schemas import STREET_KEY
from milepost.sources.lookups import broadcast_if_small
from milepost.sources.scratch import materialize, materialize_job


def find_secondary_accidents(
    accidents: DataFrame, radius_km: float = 1.5, window_seconds: int = 2 * HOUR
) -> DataFrame:
    """Find accidents during which others started nearby, with the count and earliest of those secondary accidents."""
    time_parsers = {
        "second": (parse_epoch_seconds, "start_time"),
        "until": (parse_epoch_seconds, "end_time"),
    }
    points = deduplicate_by_id(accidents, **COORDINATE_PARSERS, **time_parsers).dropna(
        subset=["lat", "lng", "second"]
    )
    secondary_counts = count_followers(points, radius_km, window_seconds)
    return secondary_counts.toDF(
        "accident_id", "n_secondary", "first_secondary_id", "first_gap_seconds"
    )


def assign_incident_ids(
    accidents: DataFrame, radius_km: float = 0.25, window_seconds: int = 10 * MINUTE
) -> DataFrame:
    """Assign an incident id to every report, so a crash reported by several providers is counted once.

    Reports from different providers are linked when close in space and time. An incident is a connected
    component of these links, identified by its smallest report id.
    """
    return materialize_job(
        accidents.sparkSession,
        lambda: _assign_incident_ids(accidents, radius_km, window_seconds),
    )


def _assign_incident_ids(
    accidents: DataFrame, radius_km: float, window_seconds: int
) -> DataFrame:
    reports = materialize(
        deduplicate_by_id(
            accidents,
            "provider",
            **COORDINATE_PARSERS,
            second=(parse_epoch_seconds, "start_time"),
        )
    )
    points = reports.dropna().withColumnRenamed("provider", "source")
    components = materialize(cross_source_groups(points, radius_km, window_seconds))
    incidents = components.groupBy("component").agg(
        *alias_columns(
            incident_id=F.min("id"),
            n_reports=count("*"),
            n_providers=count_distinct("source"),
        )
    )
    assignments = components.join(
        broadcast_if_small(materialize(incidents)), "component"
    )
    return reports.join(assignments, "id", "left").select(
        col("id").alias("accident_id"),
        coalesce("incident_id", "id").alias("incident_id"),
        coalesce("n_reports", lit(1)).alias("n_reports"),
        coalesce("n_providers", isnotnull("provider").cast("bigint")).alias(
            "n_providers"
        ),
    )


def find_cascades(accidents: DataFrame, window_seconds: int = 2 * HOUR) -> DataFrame:
    """Trace each accident to its root through earlier, overlapping accidents on the same street.

    The parent is the latest still-active accident that started up to `window_seconds` earlier, with ties
    broken by smallest id. Returns each accident's parent, root, depth and cascade size.
    """
    return materialize_job(
        accidents.sparkSession, lambda: _find_cascades(accidents, window_seconds)
    )


def _find_cascades(accidents: DataFrame, window_seconds: int) -> DataFrame:
    time_parsers = {
        "moment": (parse_epoch_seconds, "start_time"),
        "end": (parse_epoch_seconds, "end_time"),
    }
    valid_accidents = materialize(
        deduplicate_by_id(accidents, *STREET_KEY, **time_parsers).dropna(
            subset=[*STREET_KEY, "moment"]
        )
    )
    edges = valid_accidents.join(
        _find_parents_by_start_time(valid_accidents, window_seconds),
        [*STREET_KEY, "moment"],
    )
    # Partition by street and week so most chains resolve within one task. Oversized partitions may be split.
    partitioned = edges.withColumn("week", slot("moment", WEEK)).hint(
        "rebalance", *STREET_KEY, "week"
    )
    paths = find_roots(
        partitioned.sortWithinPartitions("moment").withColumnRenamed("id", "node")
    )
    descendant_counts = materialize(
        paths.groupBy(col("root").alias("root_id")).agg(count("*").alias("descendants"))
    )
    return (
        valid_accidents.select(col("id").alias("node"))
        .join(paths, "node", "left")
        .withColumn("root_id", coalesce("root", "node"))
        .join(broadcast_if_small(descendant_counts), "root_id", "left")
        .select(
            *alias_columns(
                accident_id=col("node"), parent_id=col("parent"), root_id=col("root_id")
            ),
            *alias_columns(
                depth=zeroifnull("depth"), cascade_size=zeroifnull("descendants") + 1
            ),
        )
    )


def _find_parents_by_start_time(
    valid_accidents: DataFrame, window_seconds: int
) -> DataFrame:
    """Find the ``parent`` accident for each street and start time (``moment``).

    An as-of lookup resolves most rows: the preceding accident is either absent or still active. Earlier
    accidents are searched only when it has already ended.
    """
    start_time = col("moment")
    intervals = valid_accidents.filter(col("end") > start_time).select(
        *STREET_KEY,
        "id",
        *alias_columns(
            start=start_time + 1, end=least("end", start_time + window_seconds)
        ),
    )
    min_by_id = F.min(struct("id", "end")).alias("before")
    predecessors = intervals.groupBy(*STREET_KEY, col("start").alias("moment")).agg(
        min_by_id
    )
    matched = materialize(
        lookup_as_of(
            valid_accidents, predecessors, STREET_KEY, ["before"], window_seconds - 1
        ).dropna(subset=["before"])
    )
    is_active = col("before.value.end") >= start_time
    resolved = matched.filter(is_active).select(
        *STREET_KEY, "moment", col("before.value.id").alias("parent")
    )

    unresolved = matched.filter(~is_active).select(*STREET_KEY, "moment")
    time_bucket = explode(
        sequence(
            slot(start_time - window_seconds, window_seconds),
            slot(start_time, window_seconds),
        )
    ).alias("stretch")
    search_buckets = materialize(unresolved.select(*STREET_KEY, time_bucket).distinct())
    candidates = intervals.withColumn("stretch", slot("start", window_seconds)).join(
        search_buckets, search_buckets.columns, "left_semi"
    )
    sort_key = struct((-col("start")).alias("age"), "id")
    fallback_parents = min_over_covering_intervals(
        unresolved, candidates.withColumn("value", sort_key), STREET_KEY, window_seconds
    )
    return resolved.unionByName(
        fallback_parents.select(*STREET_KEY, "moment", col("value.id").alias("parent"))
    )

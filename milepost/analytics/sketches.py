"""Approximate aggregations with known error bounds, using bounded-size sketches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    grouping_id,
    lit,
    map_from_arrays,
    percentile_approx,
    pmod,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    xxhash64,
    year,
)

from milepost.functions.parsing import parse_date, parse_double
from milepost.operators.frames import alias_columns, with_columns_evaluated_once
from milepost.schemas import MEASURES, STREET_KEY
from milepost.sources.scratch import materialize

# 2**13 hashes of 8 bytes per sketch give a standard error of 1.1%.
_SKETCH_BITS = 13
# Reciprocal of the maximum relative rank error.
_QUANTILE_ACCURACY = 2000
_STREET_COUNTERS = 1 << 16


def build_street_sketches(accidents: DataFrame) -> DataFrame:
    """Compute the row count and a theta sketch of streets with accidents for each state and year.

    Unlike HyperLogLog, a theta sketch's estimate depends only on the set of streets and not on
    row order, so dashboard values are stable across reloads.
    """
    with_year = with_columns_evaluated_once(
        accidents.dropna(subset=list(STREET_KEY)), year=year(parse_date("start_time"))
    )
    street_sketch = theta_sketch_agg(xxhash64(*STREET_KEY), _SKETCH_BITS)
    return (
        with_year.dropna(subset=["year"])
        .groupBy("state", "year")
        .agg(*alias_columns(n_rows=count("*"), streets=street_sketch))
    )


def estimate_distinct_streets(sketches: DataFrame) -> DataFrame:
    """Merge stored `build_street_sketches` output into estimates per state and year, state, year and overall."""
    grain = lit(["state_year", "state", "year", "all"])[grouping_id().cast("int")]
    estimate = theta_sketch_estimate(theta_union_agg("streets", _SKETCH_BITS))
    totals = sketches.cube("state", "year").agg(
        *alias_columns(grain=grain, n_rows=F.sum("n_rows"), approx_streets=estimate)
    )
    return totals.select("grain", "state", "year", "n_rows", "approx_streets")


def estimate_measure_quantiles(
    star: DataFrame, percentiles: Sequence[int] = (5, 25, 50, 75, 95, 99)
) -> DataFrame:
    """Estimate the quantiles of each measure per state, with a rank error of at most 0.05%."""

    def summarize_measure(name: str) -> Column:
        quantiles = percentile_approx(
            name, [pct / 100 for pct in percentiles], _QUANTILE_ACCURACY
        )
        return struct(*alias_columns(n=count(name), quantiles=quantiles)).alias(name)

    parsed = with_columns_evaluated_once(
        star, **{name: parse_double(name) for name in MEASURES}
    )
    summaries = parsed.groupBy("state_code").agg(*map(summarize_measure, MEASURES))
    unpivoted = summaries.unpivot(
        "state_code", list(MEASURES), "measure", "summary"
    ).filter(col("summary.n") > 0)
    estimates = explode(
        map_from_arrays(lit(list(percentiles)), "summary.quantiles")
    ).alias("pct", "estimate")
    exploded = unpivoted.select(
        "state_code", "measure", col("summary.n").alias("n_values"), estimates
    )
    return exploded.select("state_code", "measure", "pct", "n_values", "estimate")


def find_frequent_streets(
    accidents: DataFrame, one_in: int = 1000, counters: int = _STREET_COUNTERS
) -> DataFrame:
    """Find streets with at least 1 / `one_in` of all reports (heavy hitters), without shuffling the long tail.

    The first pass counts reports in `counters` hash buckets. A frequent street always falls in a frequent
    bucket, and at most `one_in` buckets can be frequent. The second pass counts only the streets in those
    buckets, so there are no false negatives and the reported counts are exact.
    """
    reports = (
        accidents.select(*STREET_KEY)
        .dropna()
        .withColumn("counter", pmod(xxhash64(*STREET_KEY), counters))
    )
    bucket_counts = materialize(reports.groupBy("counter").count())
    total = bucket_counts.agg(F.sum("count")).scalar()
    frequent_buckets = bucket_counts.filter(col("count") * one_in >= total)
    candidates = reports.join(
        broadcast(frequent_buckets), "counter", "left_semi"
    ).groupBy(*STREET_KEY)
    street_counts = candidates.agg(count("*").alias("approx_rows")).withColumn(
        "n_total", total
    )
    return street_counts.filter(col("approx_rows") * one_in >= col("n_total"))

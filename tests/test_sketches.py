"""Tests that sketch estimates match exact results within their stated error bounds."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql.functions import col, lit

from milepost.analytics import queries, sketches
from milepost.schemas import MEASURES
from milepost.sources.source_tables import SourceTables
from milepost.sql_definitions import load_sql_definition
from tests.support.comparison import assert_matches_sql, fetch_sql_rows

DISTINCT_STREETS_SQL = """
SELECT ['state_year', 'state', 'year', 'all'][grouping(state, year(start_date)) + 1], state, year(start_date),
       count(*), count(DISTINCT (state, city, street))
FROM accident_rows
WHERE start_date IS NOT NULL AND state || city || street IS NOT NULL
GROUP BY CUBE (state, year(start_date))
"""

SORTED_MEASURES_SQL = " UNION ALL ".join(
    f"SELECT state_code, '{name}', list_sort(list({name}_number)) FROM fact WHERE {name}_number IS NOT NULL GROUP BY 1"
    for name in MEASURES
)


def test_distinct_street_estimates_are_within_ten_percent_at_every_grain(
    spark, tables_dir
):
    exact = {
        row[:4]: row[4] for row in fetch_sql_rows(DISTINCT_STREETS_SQL, tables_dir)
    }
    estimated = {
        row[:4]: row[4]
        for row in queries.approx_distinct_streets(spark, tables_dir).collect()
    }
    assert estimated == pytest.approx(exact, rel=0.1, abs=2)


def test_street_sketch_has_bounded_size_and_ignores_duplicates(spark):
    def compute_estimate_and_size(n_rows: int) -> tuple[int, int]:
        address_columns = {
            "state": lit("OH"),
            "city": lit("Ashford"),
            "street": (col("id") % 200_000).cast("string"),
        }
        sketches_df = sketches.build_street_sketches(
            spark.range(n_rows).withColumns(
                {**address_columns, "start_time": lit("2019-01-01")}
            )
        )
        return sketches.estimate_distinct_streets(
            sketches_df
        ).first().approx_streets, len(sketches_df.first().streets)

    (estimate, size_bytes), (estimate_with_duplicates, _) = compute_estimate_and_size(
        200_000
    ), compute_estimate_and_size(500_000)

    assert estimate == estimate_with_duplicates == pytest.approx(200_000, rel=0.05)
    assert size_bytes < 150_000


def test_quantile_rank_error_is_within_half_a_percent(spark, tables_dir):
    values_by_key = {
        (state, measure): values
        for state, measure, values in fetch_sql_rows(SORTED_MEASURES_SQL, tables_dir)
    }

    quantiles = queries.approx_measure_quantiles(spark, tables_dir).collect()

    expected_keys = [
        (*key, percentile)
        for key in values_by_key
        for percentile in (5, 25, 50, 75, 95, 99)
    ]
    assert sorted(row[:3] for row in quantiles) == sorted(expected_keys)
    for state, measure, percentile, count, estimate in quantiles:
        values = values_by_key[state, measure]
        assert count == len(values) and values[0] <= estimate <= values[-1]
        assert bisect_left(values, estimate) <= (percentile + 0.5) / 100 * count + 1
        assert bisect_right(values, estimate) >= (percentile - 0.5) / 100 * count - 1


def test_frequent_streets_are_exact_despite_counter_collisions(spark, sample_tables):
    result_df = sketches.find_frequent_streets(
        SourceTables(spark, sample_tables).accidents, counters=3
    )
    assert_matches_sql(
        result_df,
        load_sql_definition("analytics", "approx_frequent_streets"),
        sample_tables,
    )

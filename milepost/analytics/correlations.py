"""Correlations between accident, weather and demographic measures."""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    covar_pop,
    inline,
    isnotnull,
    lit,
    regr_count,
    stddev_pop,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from milepost.functions.parsing import is_severe, parse_double
from milepost.operators.frames import alias_columns, with_columns_evaluated_once
from milepost.schemas import CITY_KEY, MEASURES


def compute_measure_correlations(star: DataFrame) -> DataFrame:
    """Compute pairwise Pearson correlations among severity and the measures, using rows where both are numeric."""
    columns = sorted([*MEASURES, "severity"])
    parsed = with_columns_evaluated_once(
        star, **{name: parse_double(name) for name in columns}
    )
    return (
        _fit_linear_regressions(parsed, list(combinations(columns, 2)))
        .drop("slope")
        .toDF("measure_a", "measure_b", "n_rows", "correlation")
    )


def compute_city_correlations(star: DataFrame, cities: DataFrame) -> DataFrame:
    """Correlate city accident rate and severe share with population, median age, household size and veteran share.

    All cities with a positive population are weighted equally.
    """
    counts = star.groupBy(*CITY_KEY).agg(
        *alias_columns(n=count("*"), n_severe=count_if(is_severe()))
    )
    population = col("total_population")
    city_stats = (
        cities.dropna(subset=list(CITY_KEY))
        .filter(population > 0)
        .join(counts, list(CITY_KEY), "left")
    )
    outcomes = {
        "per_100k": zeroifnull("n") * 100_000 / population,
        "severe_share": col("n_severe") / col("n"),
    }
    factors = {
        name: col(name)
        for name in ("total_population", "median_age", "average_household_size")
    }
    factors["veteran_share"] = col("number_of_veterans") / population
    metrics = city_stats.select(
        *(
            _finite_or_null(value).alias(name)
            for name, value in (outcomes | factors).items()
        )
    )
    regressions = _fit_linear_regressions(
        metrics, [(outcome, factor) for outcome in outcomes for factor in factors]
    )
    return regressions.toDF("outcome", "factor", "n_cities", "correlation", "slope")


def _finite_or_null(value: Column) -> Column:
    value = value.cast("double")
    return when(F.abs(value) < float("inf"), value)


def _fit_linear_regressions(df: DataFrame, pairs: list[tuple[str, str]]) -> DataFrame:
    """Return the non-null pair count, correlation and least-squares slope of y on x for each (y, x) column pair."""

    def paired_stddev(column: str, other_column: str) -> Column:
        # Detect constants with min/max, since merging partial variances can leave a small floating-point error.
        paired = when(isnotnull(other_column), col(column))
        return when(F.min(paired) < F.max(paired), stddev_pop(paired))

    def regression_struct(y: str, x: str) -> Column:
        covariance = covar_pop(x, y)
        stats = alias_columns(
            n=regr_count(y, x),
            correlation=try_divide(
                covariance, paired_stddev(x, y) * paired_stddev(y, x)
            ),
            slope=try_divide(covariance, F.pow(paired_stddev(x, y), 2)),
        )
        return struct(*alias_columns(y=lit(y), x=lit(x)), *stats)

    return df.agg(
        array(*(regression_struct(*pair) for pair in pairs)).alias("lines")
    ).select(inline("lines"))

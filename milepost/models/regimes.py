"""Cluster accidents into weather regimes using the numeric measures rather than the condition text."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, lit, stddev_pop, when

from milepost.functions.parsing import parse_double_in_range
from milepost.operators.frames import deduplicate_by_id
from milepost.sources.scratch import materialize

# Measures used as clustering features, with their valid (min, max) ranges.
REGIME_MEASURE_RANGES = {
    "temperature": (-60, 140),
    "humidity": (0, 100),
    "visibility": (0, 100),
    "wind_speed": (0, 200),
}


def cluster_weather_regimes(
    accidents: DataFrame, num_clusters: int = 6, seed: int = 7
) -> DataFrame:
    """Cluster accidents with valid weather readings using k-means on the standardised measures.

    Returns each accident's ``regime`` and that regime's centroid in the original units.
    """
    measure_cols = list(REGIME_MEASURE_RANGES)
    output_cols = [
        "accident_id",
        "regime",
        *(f"centre_{name}" for name in measure_cols),
    ]
    parsers = {
        name: (partial(parse_double_in_range, low=low, high=high), name)
        for name, (low, high) in REGIME_MEASURE_RANGES.items()
    }
    valid_readings = materialize(deduplicate_by_id(accidents, **parsers).dropna())
    scale_exprs = (
        when(F.min(name) < F.max(name), stddev_pop(name)).otherwise(1.0)
        for name in measure_cols
    )
    row_count, means, scales = valid_readings.agg(
        count("*"), array(*map(avg, measure_cols)), array(*scale_exprs)
    ).first()
    if row_count == 0:
        return valid_readings.select("id", lit(0), *measure_cols).toDF(*output_cols)

    standardised = [
        (col(name) - mean) / scale
        for name, mean, scale in zip(measure_cols, means, scales)
    ]
    features = array_to_vector(array(*standardised)).alias("features")
    # The block solver fails if there are fewer distinct points than clusters.
    kmeans = KMeans(
        k=num_clusters,
        seed=seed,
        maxIter=100,
        tol=0.02,
        solver="row",
        weightCol="weight",
    )
    # Aggregate identical readings into one weighted point, which yields the same centroids.
    model = kmeans.fit(
        materialize(
            valid_readings.groupBy(*measure_cols).agg(count("*").alias("weight"))
        ).select(features, "weight")
    )
    centroids_by_measure = zip(
        *((centroid * scales + means).tolist() for centroid in model.clusterCenters())
    )
    centroid_cols = (
        lit(list(values))[col("prediction")] for values in centroids_by_measure
    )
    return (
        model.transform(valid_readings.select("id", features))
        .select("id", "prediction", *centroid_cols)
        .toDF(*output_cols)
    )

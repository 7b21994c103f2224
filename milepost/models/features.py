"""Feature extraction for the accident models.

Features are categorical, with numeric measures binned, and are hashed into a fixed-size vector.
Missing, outlier and unseen values therefore need no imputation, and no vocabulary has to be collected.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, hour, lit, lower, trim, weekday

from milepost.functions.parsing import parse_double, parse_timestamp_ntz
from milepost.functions.text import extract_words
from milepost.operators.frames import deduplicate_by_id

CATEGORICAL_FEATURES = (
    "provider",
    "state",
    "side",
    "crossing",
    "junction",
    "traffic_signal",
    "sunrise_sunset",
)
# Inclusive lower bounds of each measure's bins.
WEATHER_BIN_EDGES = {
    "visibility": (1, 2, 5, 10),
    "temperature": (20, 32, 50, 85),
    "wind_speed": (15, 25),
    "precipitation": (0.01, 0.1),
}
DISTANCE_BIN_EDGES = {"distance": (0.01, 0.5, 2, 5)}


def extract_start_features(accidents: DataFrame, *beside: str) -> DataFrame:
    """Return one row per id with ``tokens`` for provider, time, location, road and weather.

    Uses only information available when the accident starts, to avoid target leakage.
    """
    return _build_feature_tokens(
        accidents, CATEGORICAL_FEATURES, WEATHER_BIN_EDGES, beside
    )


def extract_first_report_features(accidents: DataFrame, *beside: str) -> DataFrame:
    """Return the features of `extract_start_features`, plus the first report's severity and affected road length."""
    return _build_feature_tokens(
        accidents,
        (*CATEGORICAL_FEATURES, "severity"),
        WEATHER_BIN_EDGES | DISTANCE_BIN_EDGES,
        beside,
    )


def wording(accidents: DataFrame, *beside: str) -> DataFrame:
    """Return one row per id with the full description split into word ``tokens``."""
    return deduplicate_by_id(accidents, *beside, tokens=(extract_words, "description"))


def _build_feature_tokens(
    accidents: DataFrame,
    categorical_cols: tuple[str, ...],
    bin_edges: dict[str, tuple[float, ...]],
    beside: tuple[str, ...],
) -> DataFrame:
    parsers = {"start": (parse_timestamp_ntz, "start_time")} | {
        name: (parse_double, name) for name in bin_edges
    }
    deduplicated = deduplicate_by_id(
        accidents,
        *dict.fromkeys([*categorical_cols, "street", "weather_condition", *beside]),
        **parsers
    )
    features = {
        "hour": hour("start"),
        "weekend": weekday("start") >= 5,
        "numbered_road": col("street").rlike("[0-9]"),
        "condition": lower(trim("weather_condition")),
        **{name: col(name) for name in categorical_cols},
        **{
            name: sum((col(name) >= edge).cast("int") for edge in edges)
            for name, edges in bin_edges.items()
        },
    }
    tokens = array(*(F.hash(lit(name), value) for name, value in features.items()))
    return deduplicated.select("id", *beside, tokens.alias("tokens"))

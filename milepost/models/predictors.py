"""Supervised models of accident severity and duration."""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml import Estimator, Model, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    exp,
    floor,
    greatest,
    lit,
    ln,
    nullifzero,
)

from milepost.errors import LakeError
from milepost.functions.clock import MINUTE
from milepost.functions.parsing import parse_epoch_seconds, parse_severity
from milepost.models import features
from milepost.operators.frames import alias_columns, with_columns_evaluated_once
from milepost.sources.scratch import materialize, scratch_scope
from milepost.sources.storage import Location

log = logging.getLogger(__name__)

# Training stops once the loss changes by less than the tolerance. Hitting the iteration limit logs a warning.
TOLERANCE = 1e-4
MAX_ITERATIONS = 500

_DUMMY_EXAMPLE_WEIGHT = 0.001


@dataclass(frozen=True)
class Predictor:
    """A linear model over hashed tokens, defined by its tokenizer, label, estimator and score expression."""

    tokenize: Callable[..., DataFrame]
    outcome_columns: tuple[str, ...]
    label: Callable[[], Column]
    estimator: Callable[[], Estimator]
    output: Callable[[], Column]
    dimensions: int = 1 << 16

    def train(self, accidents: DataFrame, model_dir: Location) -> PipelineModel:
        """Fit on deduplicated, labelled accidents and save the model to a new directory for `PipelineModel.load`."""
        if model_dir.exists():
            raise LakeError(
                f"{model_dir.path} exists already; name a new folder for the model"
            )
        examples = with_columns_evaluated_once(
            self.tokenize(accidents, *self.outcome_columns),
            label=self.label().cast("double"),
        )
        hashing_tf = HashingTF(
            inputCol="tokens",
            outputCol="features",
            numFeatures=self.dimensions,
            binary=True,
        )
        pipeline = Pipeline(
            stages=[hashing_tf, self.estimator().setWeightCol("weight")]
        )
        with scratch_scope(model_dir.spark):
            model = pipeline.fit(materialize(_aggregate_weighted_examples(examples)))
        _warn_if_not_converged(model.stages[-1])
        model.save(model_dir.path)
        # Reload the model to drop its training summary. The summary references the SparkSession, which
        # cannot be serialized to tasks once it has observed metrics.
        return PipelineModel.load(model_dir.path)

    def score(
        self, model: PipelineModel, accidents: DataFrame, **actuals: Column
    ) -> DataFrame:
        """Return one row per accident with ``accident_id``, any ground-truth columns in `actuals`, and the score."""
        scored = model.transform(self.tokenize(accidents, *self.outcome_columns))
        return scored.select(
            *alias_columns(accident_id=col("id"), **actuals), self.output()
        )


def severe_label() -> Column:
    """Return whether the severity is at least 3, or null if it is missing or invalid."""
    return parse_severity() >= 3


def duration_minutes() -> Column:
    """Return the duration in minutes, or null if either timestamp is invalid or the duration is not positive."""
    seconds = parse_epoch_seconds("end_time") - parse_epoch_seconds("start_time")
    return nullifzero(greatest(seconds, lit(0))) / MINUTE


def _aggregate_weighted_examples(examples: DataFrame) -> DataFrame:
    """Aggregate examples with the same tokens and label bin into one weighted example, which fits the same model.

    Two low-weight dummy examples with no tokens keep the fit well defined for empty or single-label input.
    """
    labelled = examples.dropna(subset=["label"]).select(
        "tokens", "label", lit(1.0).alias("weight")
    )
    dummy_cols = alias_columns(
        tokens=array(), label=col("id"), weight=lit(_DUMMY_EXAMPLE_WEIGHT)
    )
    combined = labelled.unionByName(
        examples.sparkSession.range(2, numPartitions=1).select(*dummy_cols)
    )
    grouped = combined.groupBy("tokens", floor("label").alias("band"))
    return grouped.agg(*alias_columns(label=avg("label"), weight=F.sum("weight"))).drop(
        "band"
    )


def _warn_if_not_converged(model: Model) -> None:
    if model.hasParam("maxIter") and model.summary.totalIterations >= MAX_ITERATIONS:
        log.warning("The model has not converged in %d iterations", MAX_ITERATIONS)


def _severe_probability() -> Column:
    return vector_to_array(col("probability"))[1].alias("p_severe")


SEVERITY_FROM_CIRCUMSTANCES = Predictor(
    tokenize=features.extract_start_features,
    outcome_columns=("severity",),
    label=severe_label,
    estimator=lambda: LogisticRegression(
        regParam=0.02, maxIter=MAX_ITERATIONS, tol=TOLERANCE, family="binomial"
    ),
    output=_severe_probability,
)

# Naive Bayes trains in a single pass. Its scores rank accidents well, but are not calibrated probabilities.
SEVERITY_FROM_DESCRIPTION = Predictor(
    tokenize=features.wording,
    outcome_columns=("severity",),
    label=severe_label,
    estimator=NaiveBayes,
    output=_severe_probability,
)

# Log-transform the label because durations are skewed and relative error is what matters.
DURATION = Predictor(
    tokenize=features.extract_first_report_features,
    outcome_columns=("start_time", "end_time"),
    label=lambda: ln(duration_minutes()),
    estimator=lambda: LinearRegression(
        regParam=0.01, maxIter=MAX_ITERATIONS, tol=TOLERANCE, solver="l-bfgs"
    ),
    output=lambda: exp("prediction").alias("predicted_minutes"),
)

PREDICTORS = {
    "severity": SEVERITY_FROM_CIRCUMSTANCES,
    "severity-from-text": SEVERITY_FROM_DESCRIPTION,
    "duration": DURATION,
}

"""Decision lists learned by sequential covering. Uses only built-in Spark functions.

Each rule is grown on two thirds of the examples, adding one threshold at a time by FOIL information gain, and pruned
on the other third. The examples it covers are then removed, and the next rule is learned from the rest (Fürnkranz
and Widmer, "Incremental reduced error pruning", 1994). Each step is one aggregation over all remaining examples;
only histograms and counts are collected to the driver.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby, pairwise
from operator import and_

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    floor,
    isnan,
    lit,
    log2,
    nanvl,
    pmod,
    posexplode,
    signum,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from milepost.operators.frames import alias_columns
from milepost.sources.scratch import materialize, scratch_scope

# Candidate thresholds lie between log-scale buckets, which bounds the histogram size for any range of values.
_BUCKETS_PER_DOUBLING = 16


@dataclass(frozen=True)
class Condition:
    """A predicate ``feature > threshold`` or ``feature <= threshold``. Both are false for null and NaN."""

    feature: str
    above: bool
    threshold: float

    def holds(self, value: Column) -> Column:
        is_met = value > self.threshold if self.above else value <= self.threshold
        return value.isNotNull() & ~isnan(value) & is_met

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions and the label predicted for rows that satisfy it."""

    conditions: tuple[Condition, ...]
    verdict: bool

    def __str__(self) -> str:
        return " and ".join(map(str, self.conditions))


@dataclass(frozen=True)
class DecisionList:
    """An ordered list of rules. The first matching rule gives the prediction, or `default` if none matches."""

    rules: tuple[Rule, ...]
    default: bool

    def verdict(self, features: Mapping[str, Column]) -> Column:
        """Return the prediction as a single ``CASE`` expression over the named features."""
        return self._first_match(
            features, [rule.verdict for rule in self.rules], lit(self.default)
        )

    def reason(self, features: Mapping[str, Column]) -> Column:
        """Return the first matching rule as a string, or null if none matches."""
        return self._first_match(
            features, list(map(str, self.rules)), lit(None).cast("string")
        )

    def _first_match(
        self, features: Mapping[str, Column], outcomes: Sequence, otherwise: Column
    ) -> Column:
        case_expr = when(lit(False), otherwise)
        for rule, outcome in zip(self.rules, outcomes):
            case_expr = case_expr.when(
                _combine_conditions(rule.conditions, features), outcome
            )
        return case_expr.otherwise(otherwise)


def learn_decision_list(
    examples: DataFrame,
    features: Mapping[str, Column],
    label: Column,
    default: bool = True,
    max_rules: int = 12,
    max_conditions: int = 3,
) -> DecisionList:
    """Learn rules over named numeric features to identify examples whose boolean `label` differs from `default`.

    Training stops at the first rule whose true positives do not outnumber its false positives on the pruning set.
    `max_rules` and `max_conditions` keep the list readable. Examples with a null label are ignored, and if no
    examples remain the list has no rules. Duplicate examples are all counted but land on the same side of the
    grow/prune split. Ties in gain are broken by feature order.
    """
    feature_cols = {name: col("values")[idx] for idx, name in enumerate(features)}
    vector = array(*(feature.cast("double") for feature in features.values()))
    labelled = examples.select(
        *alias_columns(values=vector, is_target=label != default)
    ).filter(col("is_target").isNotNull())
    in_pruning_set = pmod(xxhash64("values"), lit(3)) == 0

    rules = []
    with scratch_scope(examples.sparkSession):
        remaining = materialize(labelled.hint("rebalance"))
        while len(rules) < max_rules:
            unpruned = _grow_rule(
                remaining.filter(~in_pruning_set), feature_cols, max_conditions
            )
            conditions = unpruned and _prune_rule(
                remaining.filter(in_pruning_set), feature_cols, unpruned
            )
            if not conditions:
                break
            rules.append(Rule(tuple(conditions), not default))
            remaining = remaining.filter(~_combine_conditions(conditions, feature_cols))
    return DecisionList(tuple(rules), default)


def _combine_conditions(
    conditions: Sequence[Condition], features: Mapping[str, Column]
) -> Column:
    return reduce(
        and_,
        (condition.holds(features[condition.feature]) for condition in conditions),
        lit(True),
    )


def _grow_rule(
    examples: DataFrame, features: Mapping[str, Column], max_conditions: int
) -> list[Condition]:
    """Greedily add the highest-gain condition until the rule covers no negatives or no split has positive gain."""
    conditions = []
    while len(conditions) < max_conditions:
        buckets = _compute_histograms(
            examples.filter(_combine_conditions(conditions, features))
        )
        splits = (
            split
            for feature_idx, feature_buckets in groupby(
                buckets, key=lambda bucket: bucket.feature
            )
            for split in _iter_candidate_splits(
                list(features)[feature_idx], list(feature_buckets)
            )
        )
        gain, false_pos, condition = max(
            splits, key=lambda split: split[0], default=(0, 0, None)
        )
        if gain > 0:
            conditions.append(condition)
        if gain <= 0 or not false_pos:
            break
    return conditions


def _compute_histograms(examples: DataFrame) -> list[Row]:
    """Collect sorted buckets per ``feature``, with range (``low``, ``high``) and counts (``targets``, ``others``)."""
    exploded = examples.select(
        "is_target", posexplode("values").alias("feature", "value")
    )
    value = nanvl("value", lit(None))
    bucket = struct(signum(value), floor(log2(F.abs(value)) * _BUCKETS_PER_DOUBLING))
    counts = alias_columns(
        targets=count_if("is_target"), others=count_if(~col("is_target"))
    )
    buckets = exploded.groupBy("feature", bucket).agg(
        *alias_columns(low=F.min(value), high=F.max(value)), *counts
    )
    return sorted(
        buckets.collect(), key=lambda row: (row.feature, row.low is None, row.low)
    )


def _iter_candidate_splits(
    feature: str, buckets: Sequence[Row]
) -> Iterator[tuple[float, int, Condition]]:
    """Yield (FOIL gain, false positive count, condition) for both sides of each split between adjacent buckets."""
    base_rate = sum(row.targets for row in buckets) / sum(
        row.targets + row.others for row in buckets
    )
    non_null_buckets = [row for row in buckets if row.low is not None]
    total_pos = sum(row.targets for row in non_null_buckets)
    total_neg = sum(row.others for row in non_null_buckets)
    left_pos = left_neg = 0
    for lower, upper in pairwise(non_null_buckets):
        left_pos = left_pos + lower.targets
        left_neg = left_neg + lower.others
        threshold = _choose_rounded_threshold(lower.high, upper.low)
        for above, true_pos, false_pos in (
            (False, left_pos, left_neg),
            (True, total_pos - left_pos, total_neg - left_neg),
        ):
            if true_pos:
                gain = true_pos * math.log2(
                    true_pos / (true_pos + false_pos) / base_rate
                )
                yield gain, false_pos, Condition(feature, above, threshold)


def _choose_rounded_threshold(low: float, high: float) -> float:
    """Return the number with the fewest significant digits in the middle half of the interval, or else `low`."""
    midpoint = low / 2 + high / 2
    tolerance = high / 4 - low / 4
    candidates = (float(f"{midpoint:.{digits}g}") for digits in range(1, 18))
    return next(
        (
            number
            for number in candidates
            if abs(number - midpoint) <= tolerance and number < high
        ),
        low,
    )


def _prune_rule(
    examples: DataFrame, features: Mapping[str, Column], conditions: Sequence[Condition]
) -> Sequence[Condition]:
    """Return the shortest rule prefix that maximizes true minus false positives, or [] if none scores above zero."""
    row_score = when(col("is_target"), 1).otherwise(-1)
    prefixes = [conditions[:length] for length in range(1, len(conditions) + 1)]
    scores = examples.agg(
        *(
            zeroifnull(F.sum(when(_combine_conditions(prefix, features), row_score)))
            for prefix in prefixes
        )
    ).first()
    return prefixes[scores.index(max(scores))] if max(scores) > 0 else []

"""A naive Bayes classifier that stores its model as a DataFrame, so it scales to any number of features and labels.

``examples`` have key columns, a nullable ``label``, an array of distinct ``features`` and a ``fold``. Because the model
is based only on counts, all cross-validation models are trained in a single pass over the examples.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from portalyard.functions.sql import to_columns
from portalyard.operators.joins import join_lookup
from portalyard.sources.scratch import materialize

N_FOLDS = 5

# The fold for examples outside the training set. Its model is trained on all labelled examples.
INFERENCE_FOLD = N_FOLDS

# A bias feature added to every example. Its small weight favours frequent labels when no other feature is informative.
_PRIOR_FEATURE = "''"
_PRIOR_WEIGHT = 0.05

# Weights are stored as integer multiples of this unit, so sums do not depend on the order of addition.
_WEIGHT_PRECISION = 1e-6


def assign_fold(group: str) -> str:
    """Return a SQL expression that hashes ``group`` to a fold, so a group's examples are held out together."""
    return f"int(pmod(xxhash64({group}), {N_FOLDS}))"


def train(examples: DataFrame, smoothing: float) -> DataFrame:
    """Return ``(fold, feature, label, weight)``, where each fold's model is trained with that fold held out.

    Each feature gets ``smoothing`` pseudo-counts, distributed by label prior. Features are weighted by information
    gain (Lee, Gutierrez and Dou, 2011) so that the many common words do not outweigh the few informative ones.
    """
    out_of_fold_counts = ", ".join(
        f"count_if(fold != {fold})" for fold in range(N_FOLDS)
    )
    counts = materialize(
        examples.filter("label IS NOT NULL")
        .selectExpr(
            "fold",
            "label",
            f"explode(array_append(features, {_PRIOR_FEATURE})) AS feature",
        )
        .groupBy("feature", "label")
        .agg(*to_columns(f"array({out_of_fold_counts}, count(*)) AS counts"))
        .selectExpr("feature", "label", "posexplode_outer(counts) AS (fold, n)")
        .filter("n > 0")
    )
    totals = counts.groupBy("fold", "label").agg(*to_columns("sum(n) AS total"))
    priors = totals.selectExpr(
        "fold", "label", "total / sum(total) OVER (PARTITION BY fold) AS share"
    )

    feature_window = "OVER (PARTITION BY fold, feature)"
    # Evidence is relative to a label never seen with the feature, so zero counts need no row and the model is sparse.
    smoothed = join_lookup(
        counts, priors, ["fold", "label"], spread_by=["feature"]
    ).selectExpr(
        "*",
        f"log1p(n / ({smoothing} * share)) AS evidence",
        f"sum(n) {feature_window} + {smoothing}D AS sightings",
    )
    expected_evidence = f"bigint((n + {smoothing} * share) / sightings * evidence / {_WEIGHT_PRECISION})"
    information_gain = f"sum({expected_evidence}) {feature_window} * {_WEIGHT_PRECISION} + ln({smoothing} / sightings)"
    weight_expr = f"IF(feature = {_PRIOR_FEATURE}, {_PRIOR_WEIGHT} * ln(share), ({information_gain}) * evidence)"
    return smoothed.selectExpr(
        "fold",
        "feature",
        "label",
        f"bigint({weight_expr} / {_WEIGHT_PRECISION}) AS weight",
    )


def predict(examples: DataFrame, key: Sequence[str], model: DataFrame) -> DataFrame:
    """Return ``(key..., predicted, confidence)`` using the model for each example's fold.

    ``model`` should be materialized. Examples whose fold has an empty model are omitted.
    """
    features = examples.selectExpr(
        *key, "fold", f"explode(array_append(features, {_PRIOR_FEATURE})) AS feature"
    )
    scores = (
        join_lookup(features, model, ["fold", "feature"], spread_by=key)
        .groupBy(*key, "label")
        .agg(*to_columns("sum(weight) AS score"))
    )
    top_label = "min_by(label, struct(-score, label))"
    sorted_scores = "sort_array(collect_list(score), false)"
    ranked = scores.groupBy(*key).agg(
        *to_columns(f"{top_label} AS predicted", f"{sorted_scores} AS scores")
    )
    softmax_denominator = f"aggregate(scores, 0D, (total, score) -> total + exp((score - scores[0]) * {_WEIGHT_PRECISION}))"
    return ranked.selectExpr(
        *key, "predicted", f"1 / {softmax_denominator} AS confidence"
    )


def accuracy(predictions: DataFrame) -> DataFrame:
    """Return one row with the number of labelled examples, the accuracy and the majority-class baseline."""
    labelled = predictions.filter("label IS NOT NULL")
    per_label = labelled.groupBy("label").agg(
        *to_columns("count(*) AS n", "count_if(predicted = label) AS n_right")
    )
    return per_label.selectExpr(
        "coalesce(sum(n), 0) AS n_held_out",
        "sum(n_right) / sum(n) AS accuracy",
        "max(n) / sum(n) AS commonest_share",
    )

"""Train the category and column type classifiers, and score new data with the saved models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from portalyard.operators.learning import bayes
from portalyard.operators.learning.features import (
    category_examples,
    column_type_examples,
)
from portalyard.sources.inputs import INPUT_SCHEMAS
from portalyard.sources.scratch import materialize
from portalyard.sources.store import Store

_RESOURCE_KEY = ("resource_id",)
_COLUMN_KEY = ("path", "cid")


def _train(
    examples: DataFrame, key: Sequence[str], out: str, smoothing: float
) -> Store:
    store = Store(examples.sparkSession, out)
    examples = materialize(examples)
    model = store.replace("model", bayes.train(examples, smoothing))
    held_out_predictions = examples.select(*key, "label").join(
        bayes.predict(examples, key, model), list(key), "left"
    )
    store.write(
        "accuracy", bayes.accuracy(store.replace("suggestions", held_out_predictions))
    )
    store.commit()
    return store


def _score(store: Store, examples: DataFrame, key: Sequence[str]) -> DataFrame:
    unlabeled = examples.selectExpr(*key, "features", f"{bayes.INFERENCE_FOLD} AS fold")
    return bayes.predict(
        unlabeled, key, store.read("model").filter(f"fold = {bayes.INFERENCE_FOLD}")
    )


def train_categories(resources: DataFrame, out: str) -> Store:
    """Train a category classifier on the labeled resources.

    Writes the ``model``; ``suggestions`` for every resource, each predicted with that resource's own label held out;
    and the ``accuracy`` of those suggestions.
    """
    return _train(category_examples(resources), _RESOURCE_KEY, out, smoothing=10)


def suggest_categories(store: Store, resources: DataFrame) -> DataFrame:
    """Return ``(resource_id, predicted, confidence)`` for new resources, using the :func:`train_categories` model."""
    return _score(store, category_examples(resources), _RESOURCE_KEY)


def train_column_types(records: DataFrame, resources: DataFrame, out: str) -> Store:
    """Train a catalog type classifier on declared columns' names and values. Outputs match :func:`train_categories`."""
    return _train(
        column_type_examples(records, resources), _COLUMN_KEY, out, smoothing=1
    )


def suggest_column_types(store: Store, records: DataFrame) -> DataFrame:
    """Return ``(path, cid, predicted, confidence)`` for new datasets, using the :func:`train_column_types` model."""
    empty_resources = store.spark.createDataFrame([], INPUT_SCHEMAS["stored_resources"])
    return _score(store, column_type_examples(records, empty_resources), _COLUMN_KEY)

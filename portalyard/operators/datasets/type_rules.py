"""Association rules between a dataset's cell classes, such as one column being null whenever another holds text."""

from __future__ import annotations

from pyspark.sql import DataFrame

from portalyard.functions.cells import CELL_CLASSES, cell_class
from portalyard.functions.sql import literal, literals
from portalyard.operators.associations import (
    BLOCK_BASKETS,
    RuleThresholds,
    association_rules,
)
from portalyard.operators.datasets.records import data_rows
from portalyard.sources.scratch import materialize

_N_CLASSES = len(CELL_CLASSES)
_CLASS_INITIALS = literal("".join(name[0] for name in CELL_CLASSES))


def _cid(item: str) -> str:
    return f"int({item} DIV {_N_CLASSES})"


def _decode_cell_class(item: str) -> str:
    return f"array({literals(CELL_CLASSES)})[int({item} % {_N_CLASSES})]"


def cell_type_rules(
    records: DataFrame,
    thresholds: RuleThresholds = RuleThresholds(),
    block_baskets: int = BLOCK_BASKETS,
) -> DataFrame:
    """Mine rules that predict a cell's class from the classes of one or two other cells in its row, over all columns.

    Rows with the same class signature are pre-aggregated into one weighted basket. ``support`` is the fraction of all
    data rows that satisfy both sides, and ``confidence`` is the same fraction among rows that satisfy the condition.
    """
    signature = f"array_join(transform(cells, cell -> left({cell_class('cell')}, 1)), '') AS signature"
    signature_counts = (
        data_rows(records)
        .selectExpr("path", signature)
        .groupBy("path", "signature")
        .count()
    )
    items = f"transform(split(signature, ''), (initial, cid) -> {_N_CLASSES} * cid + instr({_CLASS_INITIALS}, initial) - 1)"
    baskets = materialize(
        signature_counts.selectExpr(
            "path AS group", f"{items} AS items", "count AS weight"
        )
    )
    return association_rules(baskets, thresholds, block_baskets).selectExpr(
        "group AS path",
        f"transform(condition, fact -> {_cid('fact')}) AS condition_cids",
        f"transform(condition, fact -> {_decode_cell_class('fact')}) AS condition_classes",
        f"{_cid('conclusion')} AS cid",
        f"{_decode_cell_class('conclusion')} AS cell_class",
        "n_condition",
        "n_both",
        "n_baskets AS n_rows",
        "n_both / n_baskets AS support",
        "n_both / n_condition AS confidence",
    )

"""Association rule mining with one- or two-item antecedents, over many groups of baskets at once.

Itemsets are grown level by level from frequent ones only (Apriori; Agrawal and Srikant, 1994). Each group's baskets are
hash-partitioned into blocks of bounded size. A block is encoded as a binary matrix, so one matrix product counts all
pairs, or all triples containing a given item. Spark sums the per-block counts, so a group may have any number of baskets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portalyard.functions.sql import to_columns
from portalyard.operators.joins import join_lookup
from portalyard.session import register_pickle_by_value
from portalyard.sources.scratch import materialize

register_pickle_by_value(__name__)

BLOCK_BASKETS = 2048


@dataclass(frozen=True)
class RuleThresholds:
    """Support and confidence thresholds for reporting a rule.

    At least ``min_count`` baskets must contain both sides, and they must make up at least ``confidence_percent`` of the
    baskets containing the antecedent. The consequent must occur in fewer than ``trivial_percent`` of all baskets.
    """

    min_count: int = 5
    confidence_percent: int = 95
    trivial_percent: int = 90

    def holds(self, n_both, n_condition):
        """Check the counts against the support and confidence thresholds. Accepts numbers, arrays or columns."""
        return (n_both >= self.min_count) & (
            100 * n_both >= self.confidence_percent * n_condition
        )


def association_rules(
    baskets: DataFrame,
    bounds: RuleThresholds = RuleThresholds(),
    block_baskets: int = BLOCK_BASKETS,
) -> DataFrame:
    """Mine association rules from materialized ``(group, items, weight)`` baskets.

    Returns ``(group, condition, conclusion, n_condition, n_both, n_baskets)``. Items are integers and must be unique
    within a basket. The antecedent, ``condition``, has one or two items in ascending order. A two-item rule is omitted
    as redundant if it holds with either item alone.
    """
    group_sizes = baskets.groupBy("group").agg(
        *to_columns(
            "sum(weight) AS n_baskets", f"ceil(count(*) / {block_baskets:d}) AS n"
        )
    )
    baskets_with_sizes = join_lookup(
        baskets, materialize(group_sizes), ["group"], spread_by=["items"]
    )
    by_block = baskets_with_sizes.groupBy(
        *to_columns("group", "n_baskets", "pmod(xxhash64(items), n) AS block")
    )
    blocks = materialize(
        by_block.agg(F.collect_list(F.struct("items", "weight")).alias("baskets"))
    )

    frequent_pairs = materialize(
        _sum_block_counts(blocks, _pair_counts, ["first", "second"]).filter(
            F.col("n") >= bounds.min_count
        )
    )
    pairs_by_group = frequent_pairs.groupBy("group").agg(
        F.collect_list(F.struct("first", "second", "n")).alias("pairs")
    )
    blocks_with_pairs = join_lookup(
        blocks,
        materialize(pairs_by_group),
        ["group"],
        spread_by=["block"],
        rows_per_salt=16,
    )
    rule_counts = _sum_block_counts(
        blocks_with_pairs,
        partial(_rule_counts, bounds),
        ["first", "second", "conclusion", "n_condition"],
    )
    return rule_counts.filter(
        bounds.holds(F.col("n"), F.col("n_condition"))
    ).selectExpr(
        "group",
        "array_distinct(array(first, second)) AS condition",
        "conclusion",
        "n_condition",
        "n AS n_both",
        "n_baskets",
    )


def _sum_block_counts(
    blocks: DataFrame,
    count_fn: Callable[[pa.StructScalar], Iterator[tuple]],
    key: list[str],
) -> DataFrame:
    """Sum per-block counts by group and ``key``. ``count_fn`` yields one array per key column, then one of counts."""
    passthrough = blocks.select("group", "n_baskets")
    schema = passthrough.selectExpr(
        "*", *(f"0L AS {name}" for name in (*key, "n"))
    ).schema.toNullable()

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (block for batch in batches for block in batch.to_struct_array()):
            if columns := [
                np.concatenate(parts).astype(np.int64)
                for parts in zip(*count_fn(block))
            ]:
                group_columns = [
                    pa.repeat(block[name], len(columns[0])) for name in schema.names[:2]
                ]
                yield pa.record_batch(group_columns + columns, schema.names)

    return (
        blocks.mapInArrow(count_partition, schema)
        .groupBy(*schema.names[:-1])
        .agg(F.sum("n").alias("n"))
    )


def _to_basket_matrix(
    block: pa.StructScalar, items: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted ``items`` (default: all in the block), the binary basket-item matrix and the basket weights."""
    baskets = block["baskets"].values
    flat_items = baskets.field("items").flatten().to_numpy()
    basket_sizes = baskets.field("items").value_lengths().to_numpy()
    items = np.unique(flat_items) if items is None else items
    matrix = np.zeros((len(baskets), len(items)))
    is_selected = np.isin(flat_items, items)
    matrix[
        np.repeat(np.arange(len(baskets)), basket_sizes)[is_selected],
        items.searchsorted(flat_items[is_selected]),
    ] = 1
    return items, matrix, baskets.field("weight").to_numpy()


def _pair_counts(block: pa.StructScalar) -> Iterator[tuple]:
    """Yield the weighted co-occurrence count of each item pair. An item paired with itself gives its own support."""
    items, matrix, weights = _to_basket_matrix(block)
    counts = np.triu((matrix.T * weights) @ matrix)
    first, second = np.nonzero(counts)
    yield items[first], items[second], counts[first, second]


def _rule_counts(bounds: RuleThresholds, block: pa.StructScalar) -> Iterator[tuple]:
    """Yield the block's support for each candidate rule not pruned by the frequent pairs or by the block itself.

    Pruning per block is safe: a pruned rule loses that block's count, so its total falls further below the thresholds.
    """
    left_items, right_items, counts = (
        column.to_numpy() for column in block["pairs"].values.flatten()
    )
    items, matrix, weights = _to_basket_matrix(block, np.unique(left_items))
    pair_support = np.zeros((len(items), len(items)), np.int64)
    pair_indices = items.searchsorted(left_items), items.searchsorted(right_items)
    pair_support[pair_indices] = pair_support[pair_indices[::-1]] = counts
    item_support = pair_support.diagonal()
    single_rule_holds = bounds.holds(pair_support, item_support[:, None])
    is_candidate = (pair_support > 0) & (
        100 * item_support < bounds.trivial_percent * block["n_baskets"].as_py()
    )
    np.fill_diagonal(is_candidate, False)

    for first in np.flatnonzero(is_candidate.any(axis=1)):
        # A repeated item encodes a single-item antecedent. A real pair must have lower support than either item.
        reduces_support = (0 < pair_support[first]) & (
            pair_support[first] < np.minimum(item_support, item_support[first])
        )
        second_items = np.append(first, first + np.flatnonzero(reduces_support[first:]))
        consequents = np.flatnonzero(is_candidate[first])
        has_first = matrix[:, first] > 0
        antecedent_weights = (
            matrix[np.ix_(has_first, second_items)].T * weights[has_first]
        )
        n_both = antecedent_weights @ matrix[np.ix_(has_first, consequents)]
        n_condition = pair_support[first, second_items, None]
        n_violations = antecedent_weights.sum(axis=1, keepdims=True) - n_both
        max_support = np.minimum(
            n_condition - n_violations, pair_support[np.ix_(second_items, consequents)]
        )
        is_viable = (n_both > 0) & bounds.holds(max_support, n_condition)
        is_viable[1:] &= (
            ~single_rule_holds[first, consequents]
            & ~single_rule_holds[np.ix_(second_items[1:], consequents)]
        )
        second, consequent = np.nonzero(is_viable)
        rule_items = (
            items[np.full(len(second), first)],
            items[second_items[second]],
            items[consequents[consequent]],
        )
        yield *rule_items, n_condition[second, 0], n_both[is_viable]

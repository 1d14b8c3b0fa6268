"""First and last rows per key, ranking and running totals, without sorting an entire group in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portalyard.functions.sql import to_columns, identifier
from portalyard.sources.scratch import materialize


def _one_per_key(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[str], agg_function: str
) -> DataFrame:
    value_columns = ", ".join(
        identifier(name) for name in rows.columns if name not in key
    )
    row_expr = f"{agg_function}(struct({value_columns}), struct({', '.join(order_by)})) AS _row"
    return rows.groupBy(*key).agg(F.expr(row_expr)).selectExpr(*key, "_row.*")


def first_per_key(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key, in ascending order of the ``order_by`` expressions. Aggregates map-side."""
    return _one_per_key(rows, key, order_by, "min_by")


def last_per_key(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key, in ascending order of the ``order_by`` expressions. Aggregates map-side."""
    return _one_per_key(rows, key, order_by, "max_by")


def top_per_key(
    rows: DataFrame, key: Sequence[str], order_by: str, n: int
) -> DataFrame:
    """Return the top ``n`` rows per key with a 1-based ``rank``. Spark applies the limit per task before the shuffle."""
    rank = (
        f"row_number() OVER (PARTITION BY {', '.join(key)} ORDER BY {order_by}) AS rank"
    )
    return rows.selectExpr("*", rank).filter(f"rank <= {n:d}")


def with_running_totals(
    rows: DataFrame, order_by: Sequence[str], within: Sequence[str] = (), **amounts: str
) -> DataFrame:
    """Add a column for each named amount, holding its sum over the preceding rows of the same ``within`` group.

    The rows are range-partitioned evenly. Each partition sums its own rows and adds an offset for the group's earlier
    partitions, so a large group is distributed across many tasks. ``order_by`` must be unique within a group.
    """
    partitioned = materialize(
        rows.repartitionByRange(*within, *order_by).selectExpr(
            "*", "spark_partition_id() AS _range"
        )
    )

    def sum_preceding(
        amount: str, partition_cols: Sequence[str], order_cols: Sequence[str]
    ) -> str:
        window = f"PARTITION BY {', '.join(partition_cols) or 0} ORDER BY {', '.join(map(identifier, order_cols))}"
        return f"sum({amount}) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"

    segment_key = [*map(identifier, within), "_range"]
    # Only a partition's first group can start in an earlier one, so there is at most one offset per shuffle partition.
    offsets = (
        partitioned.groupBy(*segment_key)
        .agg(
            *to_columns(
                *(
                    f"coalesce(sum({amount}), 0) AS _own_{name}"
                    for name, amount in amounts.items()
                )
            )
        )
        .selectExpr(
            f"struct({', '.join(segment_key)}) AS _piece",
            *(
                f"{sum_preceding(f'_own_{name}', segment_key[:-1], ['_range'])} AS _carry_{name}"
                for name in amounts
            ),
        )
        .dropna()
    )
    totals = (
        f"coalesce({sum_preceding(amount, segment_key, order_by)}, 0) + coalesce(_carry_{name}, 0) AS {name}"
        for name, amount in amounts.items()
    )
    with_offsets = partitioned.join(
        F.broadcast(offsets),
        F.expr(f"struct({', '.join(segment_key)}) = _piece"),
        "left",
    )
    return with_offsets.selectExpr(*map(identifier, rows.columns), *totals)


def number_rows(
    rows: DataFrame, order_by: Sequence[str], within: Sequence[str] = ()
) -> DataFrame:
    """Add ``i``, a consecutive 0-based row number in the given order, either globally or per ``within`` group."""
    return with_running_totals(rows, order_by, within, i="1")


def integer_range(spark: SparkSession, n: int) -> DataFrame:
    """Return a DataFrame with an integer column ``i`` from 0 to ``n - 1``."""
    return spark.range(n).selectExpr("int(id) AS i")


def preview(rows: DataFrame, n: int, order_by: Sequence[str] = ()) -> DataFrame:
    """Return the first ``n`` rows in the given order, or ``n`` arbitrary rows if no order is given."""
    return (rows.orderBy(*order_by) if order_by else rows).limit(n)

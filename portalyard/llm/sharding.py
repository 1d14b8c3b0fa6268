"""Range-partition rows into shards of roughly equal size using sampled splitters.

Rows are ordered by a key. Quantiles of a size-weighted key sample split the key space into many small ranges. Range
sizes are computed exactly, and oversized ranges are resampled and split again. Each shard is a sequence of consecutive
ranges, and rows are numbered per range, so no single task has to sort a whole shard.
Only a bounded sample and a few statistics per range are collected to the driver.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Sequence
from itertools import accumulate, groupby

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from portalyard.llm.batches import unique_column_name
from portalyard.sources.scratch import materialize

RANGES_PER_SHARD = 64
MAX_RANGE_SIZE = 1 << 30
MAX_SAMPLE = 100_000

_SAMPLES_PER_RANGE = 24
_SAMPLING_RESOLUTION = 1 << 52

# A row's position is its hex-encoded key, a dot, and tie-breaker digits. The slash sorts between the dot and all
# digits, so appending it to a key or position gives a tight exclusive upper bound.
_KEY_END, _JUST_ABOVE = ".", "/"


def text_size() -> Column:
    """Return a document's size: the UTF-8 byte length of ``text`` (0 if null), plus one for a separator."""
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint") + 1


def text_key() -> Column:
    """Return a hash key that distributes documents evenly and keeps identical texts adjacent. Null is treated as empty."""
    return F.unhex(F.lpad(F.hex(F.xxhash64(F.coalesce("text", F.lit("")))), 16, "0"))


def assign_shards(
    rows: DataFrame,
    n_shards: int,
    key: Column | None = None,
    size: Column | None = None,
    tolerance: float = 0.04,
    ranges_per_shard: int = RANGES_PER_SHARD,
    range_size: int = MAX_RANGE_SIZE,
) -> DataFrame:
    """Add ``shard``, from 0 to ``n_shards - 1``, and ``slot``, a consecutive zero-based row number within each shard.

    Shards and slots are ordered by ``key``, a string or binary column that defaults to :func:`text_key`. Ties are
    broken by a hash of ``doc_id``, and duplicate rows get distinct slots. A null key is treated as empty.
    ``size`` defaults to :func:`text_size`; values that are null or below 1 count as 1.

    Each shard is within ``tolerance`` of the mean size, unless individual rows are too large. Rows with the same key
    stay together where the tolerance allows, and an oversized key is split across adjacent shards. With fewer rows
    than shards, some shards are empty. Without duplicate rows, the result is independent of the input partitioning.

    Each shard has ``ranges_per_shard`` ranges, or more if they would exceed ``range_size``. Regardless of input size,
    no task sorts more than twice ``range_size`` for a single range.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard.")
    temp_col = unique_column_name(rows, "placement")
    key = F.coalesce(
        F.hex((text_key() if key is None else key).cast("binary")), F.lit("")
    )
    size = F.greatest((text_size() if size is None else size).cast("bigint"), F.lit(1))
    tie_breakers = (
        F.lpad(F.hex(col), 16, "0")
        for col in (F.xxhash64("doc_id"), F.monotonically_increasing_id())
    )
    placement = F.struct(
        F.concat(key, F.lit(_KEY_END), *tie_breakers).alias("position"),
        size.alias("size"),
    )
    with_placement = materialize(rows.withColumn(temp_col, placement))

    splitters, ranges = _compute_range_bounds(
        with_placement.select(f"{temp_col}.*"), n_shards * ranges_per_shard, range_size
    )
    shard_ids = [0] * len(splitters)
    slot_offsets = [0] * len(splitters)
    boundaries = _shard_boundaries(ranges, n_shards, tolerance)
    for shard, (start, end) in enumerate(zip(boundaries, boundaries[1:])):
        for stats, slot in zip(
            ranges[start:end],
            accumulate((r.n_rows for r in ranges[start:end]), initial=0),
        ):
            shard_ids[stats.range], slot_offsets[stats.range] = shard, slot

    position = F.col(temp_col)["position"]
    range_id = F.col(temp_col)["range"]
    with_range = with_placement.withColumn(
        temp_col, F.col(temp_col).withField("range", range_index(position, splitters))
    )
    n_partitions = sum(r.size for r in ranges) // range_size
    if n_partitions > int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        with_range = with_range.repartition(n_partitions, range_id)
    index_in_range = (
        F.row_number().over(Window.partitionBy(range_id).orderBy(position)) - 1
    )
    slot = F.get(array_literal(slot_offsets, "bigint"), range_id) + index_in_range
    return with_range.withColumns(
        {"shard": F.get(array_literal(shard_ids, "int"), range_id), "slot": slot}
    ).drop(temp_col)


def write_shards(rows: DataFrame, folder: str, n_shards: int, **options) -> None:
    """Write Parquet partitioned by ``shard`` to a new ``folder``. Many tasks write each shard; ``slot`` gives the row order."""
    assign_shards(rows, n_shards, **options).write.partitionBy("shard").parquet(folder)


def array_literal(values: Sequence, element_type: str) -> Column:
    """Build a constant array column from a single Spark literal."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast(
        f"array<{element_type}>"
    )


def range_index(
    position: Column, splitters: Sequence, splitter_type: str = "string"
) -> Column:
    """Return the index of the last splitter less than or equal to ``position``, using binary search."""
    bounds = array_literal(splitters, splitter_type)
    steps = array_literal(
        [1 << bit for bit in reversed(range(len(splitters).bit_length()))], "int"
    )
    return F.aggregate(
        steps,
        F.lit(0),
        lambda low, step: F.when(
            F.get(bounds, low + step) <= position, low + step
        ).otherwise(low),
    )


def _compute_range_bounds(
    placements: DataFrame, n_ranges: int, range_size: int
) -> tuple[list[str], list[Row]]:
    """Refine splitters until no multi-row range is oversized. Return them with statistics for each non-empty range."""
    splitters, is_stalled = [""], False
    while True:
        with_range = placements.select(
            "*", range_index(F.col("position"), splitters).alias("range")
        )
        keyed = with_range.withColumn("key", F.substring_index("position", _KEY_END, 1))
        agg_exprs = [
            "sum(size) AS size",
            "count(*) AS n_rows",
            "min(key) AS first_key",
            "max(key) AS last_key",
        ]
        ranges = sorted(keyed.groupBy("range").agg(*map(F.expr, agg_exprs)).collect())
        target_size = min(sum(r.size for r in ranges) / n_ranges, range_size)
        oversized = {
            r.range: r for r in ranges if r.size > 2 * target_size and r.n_rows > 1
        }
        if not oversized:
            return splitters, ranges
        sample_interval = max(
            target_size / _SAMPLES_PER_RANGE,
            sum(r.size for r in oversized.values()) / MAX_SAMPLE,
        )
        sample = _weighted_sample(
            keyed.filter(F.col("range").isin(*oversized)),
            sample_interval,
            tell_repeats_apart=is_stalled,
        )
        new_splitters = set()
        for range_id, range_samples in groupby(sample, lambda item: item[0].range):
            # Split on key boundaries unless the range contains only one key.
            split_col = (
                "position"
                if oversized[range_id].first_key == oversized[range_id].last_key
                else "key"
            )
            for row in _weighted_quantiles(
                list(range_samples), round(oversized[range_id].size / target_size)
            ):
                new_splitters |= {row[split_col], row[split_col] + _JUST_ABOVE}
        splitters, is_stalled = sorted(
            new_splitters.union(splitters)
        ), new_splitters.issubset(splitters)


def _weighted_sample(
    keyed: DataFrame, sample_interval: float, tell_repeats_apart: bool
) -> list[tuple[Row, float]]:
    """Sample about one row per ``sample_interval`` of size. Return sorted rows, each with the size it represents.

    The monotonically increasing ID at the end of a position depends on the partitioning. It is included in the sampling
    hash only when duplicate rows must be distinguished; otherwise either all of them are sampled or none are.
    """
    sample_key = (
        "position" if tell_repeats_apart else "left(position, length(position) - 16)"
    )
    sampled_df = keyed.filter(
        f"pmod(xxhash64({sample_key}), {_SAMPLING_RESOLUTION}) < size / {sample_interval!r}D * {_SAMPLING_RESOLUTION}"
    )
    sample = sampled_df.orderBy(F.xxhash64("position")).limit(2 * MAX_SAMPLE).collect()
    return [(row, max(row.size, sample_interval)) for row in sorted(sample)]


def _weighted_quantiles(samples: list[tuple[Row, float]], n_parts: int) -> list[Row]:
    """Return the rows that split sorted, weighted ``samples`` into ``n_parts`` parts of equal weight."""
    cum_weights = list(accumulate(weight for _, weight in samples))
    return [
        samples[bisect_left(cum_weights, cum_weights[-1] * part / n_parts)][0]
        for part in range(1, n_parts)
    ]


def _shard_boundaries(ranges: list[Row], n_shards: int, tolerance: float) -> list[int]:
    """Return the index in ``ranges`` at which each shard starts, followed by ``len(ranges)``."""
    cum_sizes = list(accumulate((r.size for r in ranges), initial=0))
    key_changes = (
        i
        for i in range(1, len(ranges))
        if ranges[i - 1].last_key != ranges[i].first_key
    )
    key_boundaries = [0, *key_changes, len(ranges)]
    all_boundaries = range(len(ranges) + 1)
    mean_size = cum_sizes[-1] / n_shards

    def find_nearest(boundaries: list[int] | range, target: float) -> int:
        upper = bisect_left(boundaries, target, key=cum_sizes.__getitem__)
        return min(
            boundaries[max(0, upper - 1) : upper + 1],
            key=lambda i: abs(cum_sizes[i] - target),
        )

    def choose_boundary(target: float) -> int:
        boundary = find_nearest(key_boundaries, target)
        return (
            boundary
            if abs(cum_sizes[boundary] - target) <= tolerance * mean_size / 2
            else find_nearest(all_boundaries, target)
        )

    return sorted(
        [
            0,
            *(choose_boundary(shard * mean_size) for shard in range(1, n_shards)),
            len(ranges),
        ]
    )

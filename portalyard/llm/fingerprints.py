"""Bottom-k document sketches: the ``k`` smallest word shingle hashes (Broder, 1997; Cohen and Kaplan, 2007).

A sketch is a sorted ``array<bigint>``. A sketch with fewer than ``k`` hashes contains the full shingle set, so
estimates from such sketches are exact. Sketches can only be compared or merged if they were built with the same ``k``
and width. A null sketch yields a null estimate and contributes no hashes to a merge.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portalyard.llm.batches import slice_by_bytes, sanitize_text, with_struct_fields
from portalyard.llm.hashing import to_list_array, shingle_sets
from portalyard.operators.ordering import top_per_key

SKETCH_SIZE = 128
SHINGLE_WORDS = 5

# Truncate hashes to this many bits so that they are non-negative and fit in 15 hex digits.
_HASH_BITS = 60


def sketch(
    text: Column | str = "text", k: int = SKETCH_SIZE, width: int = SHINGLE_WORDS
) -> Column:
    """Compute the bottom-k sketch of a text's ``width``-word shingles, after ASCII lowercasing.

    A text with fewer than ``width`` words has a single shingle. A null text or one with no words has an empty sketch.
    """

    def bottom_k_hashes(texts: pa.Array) -> pa.Array:
        hash_sets = (
            hashes
            for rows in slice_by_bytes(texts)
            for hashes in shingle_sets(texts[rows], width)
        )
        return to_list_array(
            [hashes[:k] >> np.uint64(64 - _HASH_BITS) for hashes in hash_sets]
        )

    # Unlike iterator UDFs, multiple scalar UDFs can share one Python worker.
    return F.arrow_udf(bottom_k_hashes, "array<bigint>")(sanitize_text(text))


def with_fingerprints(
    documents: DataFrame, k: int = SKETCH_SIZE, width: int = SHINGLE_WORDS
) -> DataFrame:
    """Add each text's :func:`sketch`, its hex-encoded :func:`fingerprint` and the estimated ``n_shingles``."""
    df = with_struct_fields(
        documents, F.struct(sketch("text", k, width).alias("sketch"))
    )
    sketch_col = F.col("sketch")
    return df.withColumns(
        {
            "fingerprint": fingerprint(sketch_col),
            "n_shingles": estimate_distinct_shingles(sketch_col, k),
        }
    )


def fingerprint(sketch_col: Column) -> Column:
    """Encode a sketch as a string of concatenated fixed-width hex hashes."""
    return F.array_join(
        F.transform(
            sketch_col, lambda value: F.lpad(F.hex(value), _HASH_BITS // 4, "0")
        ),
        "",
    )


def merge(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Merge two sketches into the sketch of the union of their shingle sets.

    Merging the sketches of two chunks that overlap by ``width - 1`` words gives the sketch of the full text.
    """
    return F.slice(F.sort_array(F.array_union(left, right)), 1, k)


def merge_sketches_by_key(
    sketches: DataFrame, key: Sequence[str], k: int = SKETCH_SIZE
) -> DataFrame:
    """Group by ``key`` (for example, the source) and merge the ``sketch`` values of each group.

    Each task emits at most ``k`` hashes per key, so skewed keys are safe.
    """
    hashes_df = sketches.select(
        F.struct(*key).alias("key"), F.explode_outer("sketch").alias("hash")
    ).distinct()
    bottom_k_df = top_per_key(hashes_df, ["key"], "hash NULLS LAST", k)
    return (
        bottom_k_df.groupBy("key")
        .agg(F.sort_array(F.collect_list("hash")).alias("sketch"))
        .select("key.*", "sketch")
    )


def estimate_distinct_shingles(hashes: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the cardinality of a sketch's shingle set, with a relative error of about ``1 / sqrt(k)``."""
    return F.when(
        F.size(hashes) >= k, (k - 1) * 2.0**_HASH_BITS / (F.get(hashes, k - 1) + 1)
    ).otherwise(F.array_size(hashes))


def _count_comparable_hashes(hashes: Column, other: Column, k: int) -> Column:
    """Count the ``hashes`` at or below the k-th hash of ``other``, or all of them if ``other`` is not full."""
    return F.array_size(
        F.filter(hashes, lambda value: value <= F.coalesce(F.get(other, k - 1), value))
    )


def estimate_jaccard(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the Jaccard similarity of two shingle sets. Identical sketches, including empty ones, return 1."""
    n_common = F.array_size(F.array_intersect(left, right))
    n_union = (
        _count_comparable_hashes(left, right, k)
        + _count_comparable_hashes(right, left, k)
        - n_common
    )
    return (
        F.when(left == right, 1.0)
        .when(n_common == 0, 0.0)
        .otherwise(F.try_divide(n_common, n_union))
    )


def estimate_containment(part: Column, whole: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the fraction of the shingles in ``part`` that also occur in ``whole``. An empty ``part`` returns 1.

    Only hashes of ``part`` within the range covered by the ``whole`` sketch are used. The estimate loses precision as
    ``whole`` approaches ``k`` times the size of ``part``, and is null if no hash is in range.
    """
    n_common = F.array_size(F.array_intersect(part, whole))
    return F.when(F.array_size(part) + n_common == 0, 1.0).otherwise(
        F.try_divide(n_common, _count_comparable_hashes(part, whole, k))
    )

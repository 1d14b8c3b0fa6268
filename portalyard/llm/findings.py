"""Utilities for joining per-document findings back to the source rows.

The join key is ``doc_id`` plus a hash of the text, so rows with a null or duplicate ID still match their own findings.
Unlike joining on the text alone, this avoids skew when a large share of the corpus has identical text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portalyard.llm.batches import (
    arrow_type,
    slice_by_bytes,
    unique_column_name,
    sanitize_text,
    with_struct_fields,
)
from portalyard.operators.joins import split_by_bloom_filter
from portalyard.sources.scratch import materialize_and_release

Span = tuple[int, int]
Units = TypeVar("Units", bound=Sequence)

# Placeholder for null IDs, chosen so that they sort last.
MAX_ID = 2**63 - 1
DOCUMENT_KEY = ["doc_id", "text_hash"]


def numeric_doc_id(ordered: bool = False) -> Column:
    """Return ``doc_id`` as a non-null bigint.

    Non-numeric IDs are hashed. Set ``ordered`` when ID order matters; a non-numeric ID then fails the job instead.
    """
    error = F.raise_error(
        F.concat(
            F.lit("doc_id must be a number here, not: "), F.col("doc_id").cast("string")
        )
    )
    fallback = error.cast("bigint") if ordered else F.xxhash64("doc_id")
    doc_id = F.coalesce(
        F.col("doc_id").try_cast("bigint"),
        F.when(F.isnull("doc_id"), MAX_ID).otherwise(fallback),
    )
    return doc_id.alias("doc_id")


def document_key(ordered: bool = False) -> list[Column]:
    """Return non-null column expressions for :data:`DOCUMENT_KEY`."""
    return [numeric_doc_id(ordered), F.xxhash64(sanitize_text()).alias("text_hash")]


def split_by_findings(
    documents: DataFrame, findings: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split documents into Bloom filter matches, left-joined to ``findings``, and the rest, which skip the shuffle.

    Both DataFrames have the :data:`DOCUMENT_KEY` columns, the original row as ``document``, and the matching
    ``findings`` row (or null) as ``found``.
    """
    keyed_df = documents.select(*document_key(), F.struct("*").alias("document"))
    candidates_df, unmatched_df = split_by_bloom_filter(keyed_df, findings, "text_hash")
    joined_df = candidates_df.join(
        findings.select(*DOCUMENT_KEY, F.struct("*").alias("found")),
        DOCUMENT_KEY,
        "left",
    )
    return joined_df, unmatched_df.withColumn("found", F.lit(None))


def with_spans_applied(
    documents: DataFrame,
    findings: DataFrame,
    span_fn: Callable[[bytes, list[Span]], tuple],
    schema: str,
) -> DataFrame:
    """Apply ``span_fn`` to each text and its merged spans, adding the ``schema`` columns and ``removed_spans``.

    ``findings`` must have a ``spans`` column and at most one row per :data:`DOCUMENT_KEY`. Any extra columns in it are
    also added to the output.
    """
    result_schema = f"{schema}, removed_spans array<struct<start: bigint, end: bigint>>"
    result_type = arrow_type(result_schema)

    def apply_spans(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, span_lists in batches:
            for rows in slice_by_bytes(texts):
                merged = (
                    merge_spans(tuple(s.values()) for s in spans or ())
                    for spans in span_lists[rows].to_pylist()
                )
                results = [
                    (*span_fn(text, spans), spans)
                    for text, spans in zip(texts[rows].to_pylist(), merged)
                ]
                yield pa.array(results, result_type)

    temp_col = unique_column_name(documents, "found")
    candidates_df, unmatched_df = split_by_findings(
        documents, materialize_and_release(findings)
    )
    df = candidates_df.union(unmatched_df).select(
        "document.*", F.col("found").alias(temp_col)
    )
    found = F.col(temp_col)
    result_df = with_struct_fields(
        df,
        F.arrow_udf(apply_spans, result_schema)(
            sanitize_text().cast("binary"), found["spans"]
        ),
    )
    extra_cols = [
        column for column in findings.columns if column not in [*DOCUMENT_KEY, "spans"]
    ]
    return result_df.withColumns({column: found[column] for column in extra_cols}).drop(
        temp_col
    )


def merge_spans(spans: Iterable[Span]) -> list[Span]:
    """Merge overlapping or adjacent half-open ``spans`` and return them in sorted order."""
    merged: list[Span] = []
    for start, end in sorted(spans):
        if not merged or start > merged[-1][1]:
            merged.append((start, end))
        elif end > merged[-1][1]:
            merged[-1] = (merged[-1][0], end)
    return merged


def uncovered_segments(units: Units, spans: Sequence[Span]) -> list[Units]:
    """Return the slices of ``units`` before, between and after the sorted ``spans``."""
    starts = [0, *(end for _, end in spans)]
    ends = [*(start for start, _ in spans), len(units)]
    return [units[start:end] for start, end in zip(starts, ends)]

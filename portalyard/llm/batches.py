"""Helpers for passing texts to Python workers in size-bounded Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Small enough that arrays derived from one slice fit in the CPU cache.
SLICE_BYTES = 1 << 19

BATCH_BYTES = 2 << 20


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python workers to :data:`BATCH_BYTES` for the rest of the session.

    Several copies of each batch are held off-heap, and allocators retain their peak allocation. With Spark's default
    of 64 MB, this adds up on executors that run many kinds of stages.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def sanitize_text(text: Column | str = "text") -> Column:
    """Return a text column as valid UTF-8, replacing null with an empty string."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def arrow_type(ddl: str) -> pa.DataType:
    """Convert a Spark DDL type string to an Arrow type."""
    return to_arrow_type(DataType.fromDDL(ddl))


def slice_by_bytes(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of ``texts`` of at most ``max_bytes`` each. An oversized text gets its own slice."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).to_numpy(), dtype=np.int64
    ) + np.arange(1, len(texts) + 1)
    start, byte_offset = 0, 0
    while start < len(texts):
        stop = max(
            start + 1,
            int(np.searchsorted(end_offsets, byte_offset + max_bytes, side="right")),
        )
        yield slice(start, stop)
        start, byte_offset = stop, end_offsets[stop - 1]


def slice_batches(
    batches: Iterable[pa.RecordBatch],
    text_column: str = "text",
    max_bytes: int = SLICE_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Split each batch into smaller batches by applying :func:`slice_by_bytes` to ``text_column``."""
    for batch in batches:
        for row_slice in slice_by_bytes(batch[text_column], max_bytes):
            yield batch[row_slice]


def map_texts(
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    text: Column | str = "text",
    max_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to a text column as an Arrow UDF that returns one value per text.

    The texts are cleaned by :func:`sanitize_text` and passed to ``func`` in slices from :func:`slice_by_bytes`.
    """

    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in slice_by_bytes(texts, max_bytes):
                yield func(texts[row_slice])

    return F.arrow_udf(apply_to_slices, result_type)(sanitize_text(text))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it no longer collides with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of an expensive ``struct`` expression as columns, overwriting columns of the same name.

    The struct goes through ``explode``, so a later filter on one of its fields cannot make Spark evaluate it twice.
    """
    temp_column = unique_column_name(df, "fields")
    with_struct = df.select("*", F.explode(F.array(struct)).alias(temp_column))
    fields = with_struct.schema[temp_column].dataType.names
    return with_struct.withColumns(
        {field: F.col(temp_column)[field] for field in fields}
    ).drop(temp_column)


def to_record_batch(rows: Sequence[tuple], schema: pa.Schema) -> pa.RecordBatch:
    """Convert row tuples to an Arrow record batch."""
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(schema)))


def to_row_tuples(batch: pa.RecordBatch) -> Iterator[tuple]:
    """Iterate over an Arrow record batch as row tuples."""
    return zip(*(column.to_pylist() for column in batch.columns))

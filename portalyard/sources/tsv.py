"""Read and write tables as tab-separated files with a header row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_TSV_OPTIONS = {
    "sep": "\t",
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# The CSV reader parses a quoted empty field as null unless nullValue is set to some other string.
_UNUSED_NULL_MARKER = "\uffff\ufffe"


def write_tsv(df: DataFrame, folder: str) -> None:
    """Write a new folder of TSV files. Empty strings and values with tabs, quotes or line breaks are quoted."""
    df.write.options(**_TSV_OPTIONS).csv(folder)


def read_tsv(spark: SparkSession, folder: str, schema: StructType | str) -> DataFrame:
    """Read files written by :func:`write_tsv`, keeping nulls and empty strings distinct."""
    return (
        spark.read.schema(schema)
        .options(**_TSV_OPTIONS, multiLine=True, nullValue=_UNUSED_NULL_MARKER)
        .csv(folder)
    )

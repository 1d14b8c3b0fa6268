"""Fingerprint-based comparison of each document with the next document and with an edited version of itself."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from portalyard.llm import fingerprints
from portalyard.llm.batches import sanitize_text, with_struct_fields
from portalyard.llm.findings import numeric_doc_id
from portalyard.llm.sharding import array_literal, range_index


def with_next_text(documents: DataFrame) -> DataFrame:
    """Return ``(doc_id, text, next_text)``, where next means by descending id, wrapping around from last to first.

    Texts are shuffled once, into id range partitions. Each partition also gets a copy of the previous one's highest
    document. Null ids are treated as the largest, ties are ordered by descending text, and a single row is paired with
    itself.
    """
    sort_key = numeric_doc_id(ordered=True).alias("place")
    texts = documents.select("doc_id", sort_key, sanitize_text().alias("text"))
    n_ranges = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    by_partition = (
        texts.select("place")
        .repartitionByRange(n_ranges, "place")
        .groupBy(F.spark_partition_id())
    )
    bounds = sorted(
        by_partition.agg(F.min("place").alias("low"), F.max("place").alias("high"))
        .select("low", "high")
        .collect()
    )
    lower_bounds, upper_bounds = zip(*bounds or [(0, 0)])

    with_range = texts.withColumn(
        "range", range_index(F.col("place"), lower_bounds, "bigint")
    )
    is_upper_bound = F.col("place") == F.get(
        array_literal(upper_bounds, "bigint"), F.col("range")
    )
    replicated = with_range.withColumn(
        "copy", F.explode(F.sequence(F.lit(0), is_upper_bound.cast("int")))
    )
    reassigned = replicated.withColumn(
        "range", (F.col("range") + F.col("copy")) % len(lower_bounds)
    )
    window = Window.partitionBy("range").orderBy(F.desc("copy"), "place", "text")
    paired = reassigned.repartitionById(len(lower_bounds), "range").withColumn(
        "next_text", F.lag("text").over(window)
    )
    return paired.filter("copy = 0").select("doc_id", "text", "next_text")


def fingerprint_report(revisions: DataFrame) -> DataFrame:
    """Report the fingerprint similarity of ``text`` to the other texts in ``(doc_id, text, edited_text, next_text)``.

    A good fingerprint gives a high ``near_edited`` for a light edit, and a low ``near_next``. Null texts are treated as
    empty, and other columns are ignored.
    """
    text_columns = {"own": "text", "edited": "edited_text", "next": "next_text"}
    sanitized = revisions.select(
        "doc_id",
        *(sanitize_text(column).alias(column) for column in text_columns.values()),
    )
    sketches = with_struct_fields(
        sanitized,
        F.struct(
            *(
                fingerprints.sketch(column).alias(name)
                for name, column in text_columns.items()
            )
        ),
    )
    text_sketch = F.col("own")
    return sketches.select(
        "doc_id",
        F.length("text").cast("bigint").alias("n_chars"),
        F.sha2("edited_text", 256).alias("edited_sha256"),
        fingerprints.fingerprint(text_sketch).alias("fingerprint"),
        fingerprints.fingerprint(F.col("edited")).alias("edited_fingerprint"),
        fingerprints.estimate_jaccard(text_sketch, F.col("edited")).alias(
            "near_edited"
        ),
        fingerprints.estimate_jaccard(text_sketch, F.col("next")).alias("near_next"),
        fingerprints.estimate_containment(text_sketch, F.col("edited")).alias(
            "within_edited"
        ),
        fingerprints.estimate_distinct_shingles(text_sketch).alias("n_shingles"),
    )

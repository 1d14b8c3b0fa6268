"""Predefined corpus reports. Each takes ``(spark, data_dir)``; most return one row per row of ``documents``.

Large outputs, such as deduplicated text and token ids, are reported as SHA-256 digests so that runs are cheap to
compare. Call the operators directly to get the full outputs.
"""

from __future__ import annotations

import os
from importlib.resources import files
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from portalyard.llm import bpe, neighbours, pii, sharding
from portalyard.llm.batches import use_small_batches
from portalyard.llm.collocations import find_collocations
from portalyard.llm.decontamination import decontaminate
from portalyard.llm.fill_in_middle import restored, with_fill_in_middle
from portalyard.llm.jaccard import jaccard_groups
from portalyard.llm.relative_lz import remove_earlier_passages
from portalyard.llm.suffix_dedup import remove_repeated_bytes
from portalyard.llm.token_counts import WordPieceCounter, with_token_counts
from portalyard.llm.toxicity import fit_toxicity, with_toxicity
from portalyard.sources.inputs import input_path, repartition_small_scan

BYTE_RANKS_FILE = "byte_bpe_50k.tiktoken"
WORD_PIECES_FILE = "piece_bpe_32k.model"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table: ``documents``, ``labels``, ``benchmark`` or ``embeddings``."""
    return spark.read.parquet(input_path(data_dir, name))


def tokenizer_file(name: str, folder: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


def duckdb_sql(report: str) -> str:
    """Return a report's reference DuckDB query over the ``documents`` view. Tests compare the report against it."""
    return (
        files(__package__).joinpath("sql", f"{report}.sql").read_text(encoding="utf-8")
    )


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% holdout split used for evaluation. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels that are not in the holdout split."""
    return read_table(spark, data_dir, "labels").filter(~is_held_out())


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def earlier_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 50-word passages found in an earlier document, and hash the remaining text."""
    deduped_df = remove_earlier_passages(_read_texts(spark, data_dir), window=50)
    return deduped_df.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(kept_text, 256) AS kept_sha256"
    )


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's byte-level BPE token count, with digests of the token ids and the decoded bytes."""
    codec = bpe.BytePairCodec.from_file(tokenizer_file(BYTE_RANKS_FILE))
    return bpe.with_round_trip(
        repartition_small_scan(_read_texts(spark, data_dir)), codec
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded_bytes", 256).alias("decoded_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using 4-word shingles and a Jaccard similarity threshold of 0.85."""
    return jaccard_groups(_read_texts(spark, data_dir), width=4, threshold=0.85)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 10-grams shared with a benchmark item, and summarize the matching items."""
    overlap_df = decontaminate(
        _read_texts(spark, data_dir),
        read_table(spark, data_dir, "benchmark"),
        min_words=10,
    )
    item_exprs = [
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
    ]
    return overlap_df.selectExpr(
        "doc_id", "n_words", "n_hit", *item_exprs, "contaminated"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the labels of ``held_out`` documents."""
    texts_df = _read_texts(spark, data_dir)
    scored_df = with_toxicity(
        repartition_small_scan(texts_df),
        fit_toxicity(texts_df, training_labels(spark, data_dir)),
    )
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def word_piece_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words, greedily matched word pieces, and words that the vocabulary cannot encode."""
    counter = WordPieceCounter.from_sentencepiece(tokenizer_file(WORD_PIECES_FILE))
    return with_token_counts(
        repartition_small_scan(_read_texts(spark, data_dir)), counter
    ).drop("text")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII: counts and a digest of the rule-based spans, plus a list of all spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return pii.with_pii_redaction(
        repartition_small_scan(_read_texts(spark, data_dir)), pii.fit_detector()
    ).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in pii.RULE_BASED_KINDS
        ),
        F.sha2(serialize_spans(filter_spans(*pii.RULE_BASED_KINDS)), 256).alias(
            "base_sha256"
        ),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards of roughly equal byte size. Adding shards requires a full reshard."""
    sized_df = _read_texts(spark, data_dir).select(
        "doc_id",
        sharding.text_size().alias("size"),
        F.expr("crc32(coalesce(text, '')) AS text_crc32"),
        sharding.text_key().alias("key"),
    )
    sharded_df = sharding.assign_shards(
        sized_df, 8, key=F.col("key"), size=F.col("size")
    )
    shard_exprs = ["'bytes' AS law", "shard", "slot", "int(NULL) AS grown_shard"]
    return sharded_df.selectExpr("doc_id", "size", "text_crc32", *shard_exprs)


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in 200-byte substrings that repeat in the corpus, and hash the remaining bytes."""
    deduped_df = remove_repeated_bytes(_read_texts(spark, data_dir), window=200)
    summary_exprs = [
        "bigint(size(removed_spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    ]
    return deduped_df.selectExpr("doc_id", "n_bytes", "n_removed", *summary_exprs)


def fill_in_middle_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each document to a fill-in-the-middle (FIM) sample, and hash the sample and the text restored from it.

    Sets the session's Arrow batch size to 2 MB and does not reset it.
    """
    use_small_batches(spark)
    samples_df = with_fill_in_middle(
        repartition_small_scan(_read_texts(spark, data_dir)),
        seed=1,
        percent=90,
        suffix_first_percent=20,
    )
    return samples_df.select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("sample", 256).alias("output_sha256"),
        F.sha2(restored(F.col("sample"), F.col("form")), 256).alias("restored_sha256"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours in ``embeddings`` for each vector whose id is divisible by 100."""
    embeddings_df = read_table(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(
        neighbours.build_index(embeddings_df),
        embeddings_df.filter("vec_id % 100 = 0"),
        k=10,
    )


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 collocations per language, among phrases of two to five words seen at least 100 times."""
    ranked_df = find_collocations(
        read_table(spark, data_dir, "documents"), min_count=100, max_words=5, top=2000
    )
    return ranked_df.withColumnsRenamed(
        {"count": "a", "left_count": "l", "right_count": "r", "n_words": "n"}
    )

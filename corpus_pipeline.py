"""Convert raw documents to token IDs: filter toxicity, remove near duplicates, decontaminate, redact PII, tokenize.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``labels`` and ``benchmark`` tables. All but
the last preserve the schema of ``docs``. Documents that a stage does not affect pass through unchanged, even if their
text is null or empty. When a stage modifies the text, it also updates ``n_chars`` if that column exists.

The following applies to every stage:

* Text is never truncated, and empty input produces empty output.
* Duplicate rows are treated identically, except in near-duplicate removal, which keeps at most one of them. Rows with
  a shared or null ID are each evaluated on their own text.
* Only near-duplicate removal requires IDs to be numbers or numeric strings.
* Extra columns pass through regardless of name. Only ``token_ids`` and ``n_tokens`` are overwritten, by the last stage.
* The session's Arrow batch size is set to 2 MB and not restored, because stage results are evaluated lazily.
"""

from __future__ import annotations

import argparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from portalyard.llm.batches import use_small_batches
from portalyard.llm.bpe import BytePairCodec, with_token_ids
from portalyard.llm.decontamination import decontaminate
from portalyard.llm.jaccard import drop_near_duplicates
from portalyard.llm.pii import fit_detector, with_pii_redaction
from portalyard.llm.queries import (
    BYTE_RANKS_FILE,
    read_table,
    tokenizer_file,
    training_labels,
)
from portalyard.llm.toxicity import fit_toxicity, with_toxicity
from portalyard.session import build_session
from portalyard.sources.inputs import repartition_small_scan
from portalyard.sources.scratch import materialize_and_release

# Drop a document entirely if more than this fraction of its words overlaps with benchmarks.
MAX_BENCHMARK_SHARE = 0.5


def _wrap_documents(docs: DataFrame) -> DataFrame:
    """Select the operator inputs and nest the full row in ``document`` to avoid collisions with added columns."""
    return docs.select("doc_id", "text", F.struct("*").alias("document"))


def _unwrap_with_updated_text(
    wrapped_df: DataFrame, is_changed: Column, text: str
) -> DataFrame:
    """Flatten the ``document`` struct, taking its text from the column named by ``text`` where ``is_changed``."""
    document = F.col("document")
    schema = wrapped_df.schema["document"].dataType
    for name, value in (("text", F.col(text)), ("n_chars", F.length(text))):
        if name in schema.names:
            updated = F.when(is_changed, value.cast(schema[name].dataType)).otherwise(
                F.col("document")[name]
            )
            document = document.withField(name, updated)
    return wrapped_df.select(document.alias("document")).select("document.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the documents and the training labels, then drop the documents predicted to be toxic."""
    use_small_batches(spark)
    model = fit_toxicity(docs, training_labels(spark, sf_dir))
    return (
        with_toxicity(repartition_small_scan(_wrap_documents(docs)), model)
        .filter("predicted = 0")
        .select("document.*")
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (Jaccard threshold of 0.8 on 5-word shingles)."""
    use_small_batches(spark)
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def cut_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that overlap with benchmark items, and drop documents that are mostly contaminated."""
    use_small_batches(spark)
    decontaminated_df = decontaminate(
        _wrap_documents(docs), read_table(spark, sf_dir, "benchmark")
    )
    filtered_df = decontaminated_df.filter(
        F.col("n_hit") <= MAX_BENCHMARK_SHARE * F.col("n_words")
    )
    return _unwrap_with_updated_text(filtered_df, F.col("contaminated"), "clean_text")


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders such as ``[EMAIL]``."""
    use_small_batches(spark)
    redacted_df = with_pii_redaction(
        repartition_small_scan(_wrap_documents(docs)), fit_detector()
    )
    return _unwrap_with_updated_text(redacted_df, F.size("spans") > 0, "redacted_text")


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or overwrite ``token_ids`` and ``n_tokens``. The token IDs decode losslessly to the text."""
    use_small_batches(spark)
    return with_token_ids(
        repartition_small_scan(docs),
        BytePairCodec.from_file(tokenizer_file(BYTE_RANKS_FILE)),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", cut_benchmark_passages),
    ("personal_data", redact_personal_data),
    ("byte_pair_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all :data:`STAGES` to the ``documents`` table, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_and_release(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables",
        help="the folder that holds documents, labels and benchmark as Parquet",
    )
    parser.add_argument("out", help="a new folder for the encoded documents")
    args = parser.parse_args()
    run(build_session(), args.tables).write.parquet(args.out)


if __name__ == "__main__":
    main()

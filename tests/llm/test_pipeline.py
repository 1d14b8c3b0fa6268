"""Tests for the corpus pipeline, validating each stage's output against its own input."""

import pyarrow as pa

import corpus_pipeline
from tests.llm import brute_force


def test_each_stage_produces_expected_output_and_preserves_clean_documents(
    spark, corpus, codec, monkeypatch
):
    stage_dfs = []
    materialize = corpus_pipeline.materialize_and_release

    def materialize_spy(df):
        stage_dfs.append(materialize(df))
        return stage_dfs[-1]

    monkeypatch.setattr(corpus_pipeline, "materialize_and_release", materialize_spy)
    encoded = corpus_pipeline.run(spark, corpus.folder).collect()
    assert all(
        df.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        for df in stage_dfs[:-1]
    )
    non_toxic, deduped, decontaminated, redacted = (
        dict(df.select("doc_id", "text").collect()) for df in stage_dfs[:-1]
    )

    labels = corpus.rows("labels", "doc_id", "toxic")
    assert sum((doc_id in non_toxic) != toxic for doc_id, toxic in labels) > 0.97 * len(
        labels
    )

    canonical_ids = {
        first_id
        for _, _, first_id, _ in brute_force.jaccard_groups(
            list(non_toxic.items()), 5, 80
        )
    }
    assert deduped == {doc_id: non_toxic[doc_id] for doc_id in canonical_ids}

    items = corpus.rows("benchmark", "item_id", "text")
    clean_ids = {
        doc_id
        for doc_id, _, n_hit, _ in brute_force.benchmark_overlap(deduped.items(), items)
        if not n_hit
    }
    assert clean_ids < deduped.keys() and all(
        decontaminated[doc_id] == deduped[doc_id] for doc_id in clean_ids
    )
    assert not any(
        n_hit
        for _, _, n_hit, _ in brute_force.benchmark_overlap(
            decontaminated.items(), items
        )
    )

    assert redacted.keys() == decontaminated.keys() and redacted != decontaminated
    assert not any(map(brute_force.standard_personal_data, redacted.values()))
    assert all(
        redacted[doc_id] == text
        for doc_id, text in decontaminated.items()
        if not any(map(str.isdigit, text))
    )

    decoded = codec.decode(pa.array([row.token_ids for row in encoded])).to_pylist()
    assert {
        row.doc_id: text.decode() for row, text in zip(encoded, decoded)
    } == redacted
    assert all(row.n_chars == len(row.text) for row in encoded)

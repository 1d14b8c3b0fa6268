"""Detect and redact personally identifiable information (PII).

Values in a standard format that pass validation are always redacted. For everything else, high-recall patterns generate
overlapping candidate spans, boosted trees score each on its format and context, and a calibrated threshold per PII kind
decides which to accept.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from itertools import batched, compress, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from portalyard.llm.batches import arrow_type, map_texts, with_struct_fields
from portalyard.llm.findings import merge_spans
from portalyard.llm.logistic import sigmoid
from portalyard.llm.pii.boosting import (
    BoostedTrees,
    fit_calibration,
    fit_trees,
    threshold_for_precision,
)
from portalyard.llm.pii.candidates import (
    PREFILTER_PATTERN,
    RULE_BASED_KINDS,
    CANDIDATE_GENERATORS,
    LEARNED_KINDS,
    Span,
    find_rule_based_spans,
    generate_candidates,
)
from portalyard.llm.pii.examples import generate_synthetic_examples

PII_KINDS = (*RULE_BASED_KINDS, *LEARNED_KINDS)
MAX_EXAMPLES = 9_000

_HOLDOUT_INTERVAL = 4
_SCORING_BATCH_SIZE = 10_000
_SPANS_TYPE = "array<struct<kind: string, start: int, end: int>>"


@dataclass(frozen=True)
class PiiDetector:
    """Boosted trees, their Platt scaling coefficients, and the redaction threshold for each learned PII kind."""

    trees: BoostedTrees
    calibration: np.ndarray
    thresholds: Mapping[str, float]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return, for each feature row, the calibrated probability that its span is PII."""
        return sigmoid(np.polyval(self.calibration, self.trees.margins(features)))

    def find(self, texts: pa.Array) -> list[list[Span]]:
        """Return each text's spans, sorted by start and then :data:`PII_KINDS`. Only rule-based spans can overlap."""
        matched_indices = pc.indices_nonzero(
            pc.match_substring_regex(texts, PREFILTER_PATTERN)
        )
        matched_texts = dict(
            zip(matched_indices.to_pylist(), texts.take(matched_indices).to_pylist())
        )
        generator_masks = zip(
            *(
                pc.match_substring_regex(
                    texts.take(matched_indices), generator.sign
                ).to_pylist()
                for generator in CANDIDATE_GENERATORS
            )
        )
        candidates = (
            (text_index, *candidate)
            for (text_index, text), generator_mask in zip(
                matched_texts.items(), generator_masks
            )
            for candidate in generate_candidates(
                text, list(compress(CANDIDATE_GENERATORS, generator_mask))
            )
        )
        accepted: dict[int, list[tuple[float, Span]]] = {
            text_index: [] for text_index in matched_texts
        }
        for batch in batched(candidates, _SCORING_BATCH_SIZE):
            probabilities = self.probabilities(
                np.array([features for _, _, features in batch], float)
            )
            for (text_index, span, _), probability in zip(batch, probabilities):
                if probability >= self.thresholds[span.kind]:
                    accepted[text_index].append((probability, span))
        spans_by_text = {
            text_index: _resolve_overlaps(
                find_rule_based_spans(text), accepted[text_index]
            )
            for text_index, text in matched_texts.items()
        }
        return [spans_by_text.get(text_index, []) for text_index in range(len(texts))]


def _resolve_overlaps(
    rule_based_spans: list[Span], scored_spans: list[tuple[float, Span]]
) -> list[Span]:
    """Keep all rule-based spans, then greedily add the most probable scored spans that overlap none already kept."""
    spans = list(rule_based_spans)
    covered_ranges = merge_spans((span.start, span.end) for span in rule_based_spans)
    for _, span in sorted(
        scored_spans,
        key=lambda scored: (-round(scored[0], 1), scored[1].start - scored[1].end),
    ):
        position = bisect_left(covered_ranges, (span.end,))
        if not position or covered_ranges[position - 1][1] <= span.start:
            insort(covered_ranges, (span.start, span.end))
            spans.append(span)
    return sorted(spans, key=lambda span: (span.start, PII_KINDS.index(span.kind)))


def fit_detector(
    examples: Iterable[tuple[str, list[Span]]] | None = None,
    precision: float = 0.98,
    max_examples: int = MAX_EXAMPLES,
) -> PiiDetector:
    """Train a detector on up to ``max_examples`` texts with labelled spans, using synthetic examples by default.

    Every fourth text is held out to calibrate the scores and to pick, for each kind, the lowest threshold that
    reaches ``precision``. A kind that never reaches it is not redacted.
    """
    labelled_texts = (
        generate_synthetic_examples(max_examples)
        if examples is None
        else islice(examples, max_examples)
    )
    candidates = [
        (features, span in true_spans, span.kind, text_index % _HOLDOUT_INTERVAL == 0)
        for text_index, (text, true_spans) in enumerate(labelled_texts)
        for span, features in generate_candidates(text)
    ]
    if len({is_holdout for *_, is_holdout in candidates}) < 2:
        raise ValueError(
            "The examples have too few candidate spans to train and calibrate on."
        )
    features, labels, kinds, is_holdout = map(np.array, zip(*candidates))
    trees = fit_trees(features[~is_holdout], labels[~is_holdout])
    margins, labels, kinds = (
        trees.margins(features[is_holdout]),
        labels[is_holdout],
        kinds[is_holdout],
    )
    calibration = fit_calibration(margins, labels)
    scores = sigmoid(np.polyval(calibration, margins))
    thresholds = {
        kind: threshold_for_precision(
            scores[kinds == kind], labels[kinds == kind], precision
        )
        for kind in LEARNED_KINDS
    }
    return PiiDetector(trees, calibration, thresholds)


def redact(text: str, spans: Iterable[Span]) -> str:
    """Replace sorted spans with placeholders such as ``[EMAIL]``. Overlapping spans share the first's placeholder."""
    parts, cursor = [], 0
    for kind, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def with_pii_redaction(documents_df: DataFrame, detector: PiiDetector) -> DataFrame:
    """Add a ``spans`` column of ``(kind, start, end)``, with offsets in code points, and a ``redacted_text`` column.

    A null or empty text yields no spans and an empty redacted text. No shuffle is required.
    """
    result_schema = f"spans {_SPANS_TYPE}, redacted_text string"
    result_type = arrow_type(result_schema)

    def redact_batch(texts: pa.Array) -> pa.Array:
        texts_with_spans = zip(texts.to_pylist(), detector.find(texts))
        return pa.array(
            [(spans, redact(text, spans)) for text, spans in texts_with_spans],
            result_type,
        )

    return with_struct_fields(documents_df, map_texts(redact_batch, result_schema))

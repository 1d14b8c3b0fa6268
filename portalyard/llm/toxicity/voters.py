"""Labeling functions for weak supervision: noisy word lists and regex patterns that flag texts as toxic."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from portalyard.llm.toxicity.terms import (
    TermFeatures,
    is_whole_word,
    with_count_features,
)

# Common abusive English words, by category.
LEXICONS = {
    "insults": "idiot idiots moron morons imbecile cretin loser losers jerk clown fool dumbass bastard asshole",
    "slights": "stupid dumb idiotic pathetic worthless useless disgusting ugly brainless vile",
    "dehumanising": "scum trash garbage filth vermin parasite parasites subhuman",
    "profanity": "fuck fucking fucker motherfucker shit bullshit bitch cunt whore slut",
}

# Common abusive phrases, in RE2 syntax.
PATTERNS = {
    "name_calling": r"(?i)\byou(?:'re| are)? (?:such )?(?:an? )?(?:idiot|moron|loser|fool|stupid|pathetic|worthless)",
    "threat": r"(?i)\b(?:i(?:'ll| will)|gonna|going to) (?:kill|hurt|beat|destroy) you\b",
    "ill_wish": r"(?i)\b(?:kill yourself|go die|go to hell|drop dead|hope you die)\b",
    "dismissal": r"(?i)\b(?:shut up|get lost|screw you|nobody (?:likes|wants) you)\b",
    "masked_word": r"(?i)\b(?:f[*#@]+c?k|sh[*#!1]t|b[*#!1]tch|a[*$]{2}hole)",
}

_HIT_THRESHOLDS = (1, 2, 3)

# Minimum gain for a mined feature: the toxic texts it newly covers minus the clean texts it matches.
_MIN_GAIN = 2

# Minimum ratio of toxic to clean texts for a word to count as a toxicity indicator.
_MIN_TOXIC_ODDS = 5


class LabelingFunctions:
    """A set of labeling functions: three per lexicon (at least one, two and three hits) and one per pattern."""

    def __init__(
        self, lexicons: Mapping[str, np.ndarray], patterns: Mapping[str, str]
    ) -> None:
        self._lexicons = dict(lexicons)
        self._patterns = dict(patterns)
        self.cues = np.unique(
            np.concatenate([np.zeros(0, np.uint64), *lexicons.values()])
        )
        self.names = [
            *(
                f"{name}:{threshold}"
                for name in lexicons
                for threshold in _HIT_THRESHOLDS
            ),
            *patterns,
        ]

    def vote(self, texts: pa.Array, term_features: TermFeatures) -> np.ndarray:
        """Return the vote matrix, with one row per text and columns in the order of ``names``."""
        votes = []
        for lexicon in self._lexicons.values():
            hits = np.bincount(term_features.numbered(lexicon)[0], minlength=len(texts))
            votes += [hits >= threshold for threshold in _HIT_THRESHOLDS]
        for pattern in self._patterns.values():
            votes.append(
                pc.match_substring_regex(texts, pattern).to_numpy(zero_copy_only=False)
            )
        return np.column_stack(votes)


def mine_lexicons(
    term_features: TermFeatures,
    candidates: np.ndarray,
    is_toxic: np.ndarray,
    n_folds: int,
) -> list[np.ndarray]:
    """Mine lexicons of ``candidates`` that separate toxic from clean texts, so every labelled language is covered.

    The first lexicon lists all whole words with high toxic odds. Each of the other ``n_folds`` is a greedy set cover of
    the toxic texts with one fold held out, which decorrelates their errors.
    """
    text_ids, feature_ids = term_features.numbered(candidates)
    n_toxic, n_clean = (
        np.bincount(feature_ids[is_toxic[text_ids] == label], minlength=len(candidates))
        for label in (True, False)
    )
    lexicons = [
        with_count_features(
            candidates[
                is_whole_word(candidates) & (n_toxic >= _MIN_TOXIC_ODDS * (n_clean + 1))
            ]
        )
    ]
    for fold in range(n_folds):
        is_train = text_ids % n_folds != fold
        cost = np.bincount(
            feature_ids[is_train & ~is_toxic[text_ids]], minlength=len(candidates)
        )
        uncovered_texts = text_ids[is_train & is_toxic[text_ids]]
        uncovered_features = feature_ids[is_train & is_toxic[text_ids]]
        selected = []
        while len(uncovered_features):
            gain = np.bincount(uncovered_features, minlength=len(candidates)) - cost
            if gain.max() < _MIN_GAIN:
                break
            selected.append(gain.argmax())
            is_uncovered = ~np.isin(
                uncovered_texts, uncovered_texts[uncovered_features == selected[-1]]
            )
            uncovered_texts = uncovered_texts[is_uncovered]
            uncovered_features = uncovered_features[is_uncovered]
        lexicons.append(with_count_features(candidates[np.array(selected, np.int64)]))
    return lexicons

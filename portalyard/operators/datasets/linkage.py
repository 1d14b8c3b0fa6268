"""Record linkage of firms and addresses across datasets that have no common join key.

Names are first normalized for case, accents, punctuation, abbreviations, word order and legal forms. Normalized forms
that are one typo apart are found by blocking on their single-character deletions, which avoids an all-pairs comparison.
If the typo could also be a different name, or the names differ by several typos or a missing word, the rows' other
fields must corroborate the match: a value that co-occurs with few names serves as a blocking key for those names.
Linkage is scoped to a portal, because street and trading names recur across towns.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from portalyard.functions.spelling import (
    deletion_hashes,
    is_transposition,
    typo_distance,
)
from portalyard.functions.sql import (
    to_columns,
    let,
    literal,
    literals,
    matches,
    map_lookup,
    with_column_evaluated_once,
)
from portalyard.functions.text import normalize_words, tokens
from portalyard.operators.datasets.records import (
    body_records,
    explode_columns,
    discover_datasets,
    explode_field_values,
    value_rows,
    with_fields,
)
from portalyard.operators.graph import find_component_roots
from portalyard.operators.joins import join_lookup, join_salted, apply_bloom_filter
from portalyard.operators.ordering import first_per_key, number_rows
from portalyard.session import register_pickle_by_value
from portalyard.sources.inputs import repartition_small_scan
from portalyard.sources.scratch import materialize

register_pickle_by_value(__name__)

# Patterns matched against normalized column names to identify each component of a mention.
COLUMN_NAME_PATTERNS = {
    "firm": "(?:.* )?(?:firm|company|business|(?:sub)?contractor|vendor|supplier|licensee|employer|organi[sz]ation)"
    "(?: name)?|(?:trading|legal) name",
    "house": "(?:.* )?(?:house|door|street) (?:number|no|num)",
    "street": "(?:.* )?street(?: name)?|str name|road name",
    "address": "(?!(?:.* )?(?:e ?mail|ip|web) )(?:.* )?address",
}

# Street name abbreviations and their expansions.
ABBREVIATIONS = {
    "av": "avenue",
    "ave": "avenue",
    "blvd": "boulevard",
    "ln": "lane",
    "rd": "road",
    "sq": "square",
    "st": "street",
    "str": "strasse",
}

# Optional legal forms in firm names, and street name suffixes.
LEGAL_FORMS = (
    "co company corp corporation gmbh inc incorporated limited llc llp ltd plc".split()
)
STREET_WORDS = "avenue ave boulevard blvd gasse lane platz road rd square st strasse straße street way weg".split()

# Minimum fraction of matching characters for two forms that are one typo apart to be a confident match.
MIN_SIMILARITY = 0.85

# A substitution or a different first letter often yields another real name, so it is a confident typo only if the
# form is this many times rarer.
_TYPO_FREQUENCY_RATIO = 20

# Another field's value is a selective blocking key if it co-occurs with at most this many unrelated names.
_MAX_NAMES_PER_BLOCKING_KEY = 4

# Names that share a selective blocking key may differ by one typo, or by one edit per this many characters.
_CHARS_PER_EDIT = 6

_BLOCKING_KEYS_PER_BATCH = 1 << 20

_SCOPE_KEY = ["portal", "kind"]
_ROW_KEY = ["path", "record_no"]
_VALUE_PATTERNS = {
    "firm": rf"(?i)[ ,](?:{'|'.join(LEGAL_FORMS)})\.?\z",
    "street": rf"(?iu)(?: (?:{'|'.join(STREET_WORDS)})|stra(?:ss|ß)e)\.?(?: \d+\w?)?\z",
}
_NUMBER_FIRST = r"(?s)\A([0-9][^ ]*+) ++(.+)"
_NUMBER_LAST = r"(?s)\A(.*[^ ]) ++([0-9][^ ]*+)\z"


def _detect_entity_columns(records: DataFrame) -> DataFrame:
    """Return the datasets with firm or address columns, detected by column name or else by a majority of values."""
    values = explode_field_values(
        with_fields(repartition_small_scan(body_records(records), "path", "record_no"))
    )
    suffixes = values.selectExpr("path", "cid", "right(value, 24) AS ending")
    value_cases = (
        f"WHEN 2 * count_if(ending RLIKE {literal(pattern)}) > count(ending) THEN '{role}'"
        for role, pattern in _VALUE_PATTERNS.items()
    )
    inferred_roles = suffixes.groupBy("path", "cid").agg(
        *to_columns(f"CASE {' '.join(value_cases)} END AS look")
    )
    name_cases = (
        f"WHEN {matches('words', f'(?:{pattern})(?: [0-9]+)?')} THEN '{role}'"
        for role, pattern in COLUMN_NAME_PATTERNS.items()
    )
    datasets = discover_datasets(records).selectExpr("*", "labels[0] AS first_label")
    columns = with_column_evaluated_once(
        explode_columns(datasets), "words", normalize_words("name")
    ).join(inferred_roles, ["path", "cid"], "left")
    roles = (
        columns.selectExpr("*", f"CASE {' '.join(name_cases)} ELSE look END AS role")
        .filter("role IS NOT NULL")
        .groupBy("path", "portal", "n_columns", "first_label")
        .agg(*to_columns("collect_list(struct(cid, role)) AS roles"))
    )
    house_distances = "transform(filter(roles, one -> one.role = 'house'), one -> struct(abs(one.cid - own.cid), one.cid))"
    columns_expr = f"""transform(filter(roles, own -> own.role != 'house'), own -> struct(
        own.cid,
        IF(own.role = 'firm', 'firm', 'address') AS kind,
        IF(own.role = 'street', array_min({house_distances}).cid, NULL) AS house_cid)) AS columns"""
    return roles.selectExpr(
        "path", "portal", "n_columns", "first_label", columns_expr
    ).filter("size(columns) > 0")


def extract_mentions(records: DataFrame) -> DataFrame:
    """Return ``(portal, kind, path, record_no, cid, mention, house_number, name, clues)`` for each firm and address.

    The house number may be in a separate column or at either end of the street. ``clues`` holds the blocking keys:
    hashes of the row's other values, excluding very short ones.
    """
    rows = value_rows(records, materialize(_detect_entity_columns(records))).filter(
        "NOT lower(row_values[0]) <=> first_label"
    )
    exploded = rows.selectExpr("*", "inline(columns)")
    cells = exploded.selectExpr(
        "*", "row_values[cid] AS text", "row_values[house_cid] AS house"
    )

    def build_split_case(pattern: str, number_group: int, name_group: int) -> str:
        groups = (
            f"regexp_extract(text, {literal(pattern)}, {group})"
            for group in (number_group, name_group)
        )
        return f"WHEN text RLIKE {literal(pattern)} THEN array({', '.join(groups)})"

    split_expr = f"""CASE
        WHEN kind = 'firm' OR house IS NOT NULL THEN array(coalesce(house, ''), text)
        {build_split_case(_NUMBER_FIRST, 1, 2)} {build_split_case(_NUMBER_LAST, 2, 1)}
        ELSE array('', text)
    END"""
    other_values = "filter(row_values, (value, at) -> at != cid AND NOT at <=> house_cid AND length(value) > 3)"
    return with_column_evaluated_once(
        cells.filter("text IS NOT NULL"), "parts", split_expr
    ).selectExpr(
        *_SCOPE_KEY,
        "path",
        "record_no",
        "cid",
        "concat_ws(' ', house, text) AS mention",
        "parts[0] AS house_number",
        "parts[1] AS name",
        f"array_distinct(transform({other_values}, value -> xxhash64(portal, kind, lower(value)))) AS clues",
    )


def _count_spellings(mentions: DataFrame) -> DataFrame:
    """Return each distinct ``name`` with its count ``n``, normalized ``words`` and normalized ``form`` ID."""
    expanded_word = f"coalesce(nullif({map_lookup('_word', ABBREVIATIONS, '')}, ''), replace(_word, 'ß', 'ss'))"
    all_words = f"""transform({tokens("replace(name, '&', ' and ')")}, _word -> {expanded_word})"""
    significant_words = f"filter(_all, _word -> kind != 'firm' OR _word NOT IN ({literals(LEGAL_FORMS)}))"
    words = let(
        "_all",
        all_words,
        f"filter(array({significant_words}, _all, array(name)), _some -> size(_some) > 0)[0]",
    )
    name_counts = with_column_evaluated_once(
        mentions.groupBy(*_SCOPE_KEY, "name").agg(*to_columns("count(*) AS n")),
        "words",
        words,
    )
    return name_counts.selectExpr(
        "*", "md5(to_json(concat(array(portal, kind), sort_array(words)))) AS form"
    )


def _aggregate_normalized_forms(spellings: DataFrame) -> DataFrame:
    """Return each ``form`` with its mention count ``n`` and its ``words`` in their most frequent order."""
    return spellings.groupBy("form", *_SCOPE_KEY).agg(
        *to_columns("sum(n) AS n", "max_by(words, struct(n, words)) AS words")
    )


def _find_confident_typos(forms: DataFrame) -> DataFrame:
    """Return ``(form, intended, n_intended)`` wherever a form is a confident typo of a more frequent one."""
    other_words_hash = "xxhash64(portal, kind, sort_array(filter(words, (other, place) -> place != at)))"
    word_keys = f"transform(words, (word, at) -> struct(word, {other_words_hash} AS rest, {deletion_hashes('word')} AS hashes))"
    joined_words = "array_join(words, '')"
    unspaced_key = f"struct({joined_words} AS word, xxhash64(portal, kind) AS rest, array(xxhash64({joined_words})) AS hashes)"
    blocks = forms.selectExpr(
        "*", f"inline(array_append({word_keys}, {unspaced_key}))"
    ).selectExpr(
        f"struct(n, length({joined_words}) AS length, form, word) AS own",
        "rest",
        "explode(hashes) AS hash",
    )
    # Block size is bounded: a block only holds forms within one inserted character of its key text.
    joined = blocks.join(blocks.withColumnRenamed("own", "other"), ["rest", "hash"])
    pairs = (
        joined.filter("own < other AND own.form != other.form")
        .select("own", "other")
        .distinct()
    )
    same_digits = "regexp_replace(own.word, '[^0-9]', '') = regexp_replace(other.word, '[^0-9]', '')"
    is_low_risk_edit = """own.word = other.word
        OR length(own.word) != length(other.word) AND left(own.word, 1) = left(other.word, 1)"""
    is_confident = f"""1 - 1 / greatest(own.length, other.length) >= {MIN_SIMILARITY}
        AND ({is_low_risk_edit} OR {is_transposition('own.word', 'other.word')} OR other.n >= {_TYPO_FREQUENCY_RATIO} * own.n)"""
    typos = pairs.filter(
        f"{same_digits} AND {typo_distance('own.word', 'other.word')} IS NOT NULL AND {is_confident}"
    )
    return typos.selectExpr(
        "own.form", "other.form AS intended", "other.n AS n_intended"
    )


def _is_fuzzy_match(left: str, right: str) -> str:
    """Build a predicate: two word arrays have the same digits and differ by a few typos or one missing word."""

    def is_within_edit_distance(first: str, second: str) -> str:
        max_edits = (
            f"int(least(length({first}), length({second})) DIV {_CHARS_PER_EDIT})"
        )
        return f"{typo_distance(first, second)} IS NOT NULL OR levenshtein({first}, {second}, {max_edits}) >= 0"

    def is_missing_one_word(shorter: str, longer: str) -> str:
        has_match = f"exists({longer}, _other -> {typo_distance('_word', '_other')} IS NOT NULL)"
        is_distinctive = f"(size({shorter}) > 1 OR {shorter}[0] = {longer}[0])"
        return f"size({shorter}) + 1 = size({longer}) AND {is_distinctive} AND forall({shorter}, _word -> {has_match})"

    unsorted_texts = [f"array_join({words}, '')" for words in (left, right)]
    sorted_texts = [f"array_join(sort_array({words}), '')" for words in (left, right)]
    conditions = (
        is_within_edit_distance(*unsorted_texts),
        is_within_edit_distance(*sorted_texts),
        is_missing_one_word(left, right),
        is_missing_one_word(right, left),
    )
    same_digits = " = ".join(
        f"regexp_replace({text}, '[^0-9]', '')" for text in sorted_texts
    )
    return f"{same_digits} AND ({' OR '.join(conditions)})"


def _top_ranks_per_blocking_key(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate ``(rank, clues)`` mentions to the top few distinct ranks per blocking key before the shuffle."""

    def select_top_ranks(buffer: list[np.ndarray]) -> pa.RecordBatch:
        keys, ranks = np.concatenate(buffer, axis=1)
        order = np.lexsort((-ranks, keys))
        keys, ranks = keys[order], ranks[order]
        is_new = np.append(True, (keys[1:] != keys[:-1]) | (ranks[1:] != ranks[:-1]))
        keys, ranks = keys[is_new], ranks[is_new]
        is_top_rank = (
            np.arange(len(keys)) - keys.searchsorted(keys)
            <= _MAX_NAMES_PER_BLOCKING_KEY
        )
        return pa.record_batch({"clue": keys[is_top_rank], "rank": ranks[is_top_rank]})

    buffer, n_buffered = [], 0
    for batch in batches:
        ranks = np.repeat(
            batch["rank"].to_numpy(), batch["clues"].value_lengths().to_numpy()
        )
        buffer.append(np.stack([batch["clues"].flatten().to_numpy(), ranks]))
        n_buffered += len(ranks)
        if n_buffered >= _BLOCKING_KEYS_PER_BATCH:
            yield select_top_ranks(buffer)
            buffer, n_buffered = [], 0
    if n_buffered:
        yield select_top_ranks(buffer)


def _join_name_attributes(
    mentions: DataFrame, name_attributes: DataFrame, spellings: DataFrame
) -> DataFrame:
    """Join mentions to per-name attributes with a salted join, since that table grows with the mentions."""
    join_keys = [*_SCOPE_KEY, "name"]
    counts = spellings.withColumnRenamed("n", "count")
    return join_salted(
        mentions, name_attributes, join_keys, spread_by=_ROW_KEY, key_counts=counts
    )


def _select_blocking_keys(
    mentions: DataFrame, spellings: DataFrame, forms: DataFrame
) -> DataFrame:
    """Return each blocking key (``clue``) that has a fuzzy match among its most frequent forms.

    Only the top ``_MAX_NAMES_PER_BLOCKING_KEY + 1`` forms are compared. A key without a match among them either
    co-occurs with too many unrelated names or has no names to link.
    """
    forms_with_length = forms.selectExpr("*", "length(array_join(words, '')) AS length")
    numbered = number_rows(forms_with_length, [*_SCOPE_KEY, "n", "length", "form"])
    ranks = materialize(numbered.selectExpr("form", "i AS rank", "words"))
    name_ranks = join_lookup(
        spellings.select(*_SCOPE_KEY, "name", "form"),
        ranks.drop("words"),
        ["form"],
        spread_by=["name"],
    )
    ranked_mentions = _join_name_attributes(mentions, name_ranks, spellings).select(
        "rank", "clues"
    )
    key_ranks = ranked_mentions.mapInArrow(
        _top_ranks_per_blocking_key, "clue bigint, rank bigint"
    ).repartition("clue")
    top_ranks_expr = f"slice(sort_array(collect_set(rank), false), 1, {_MAX_NAMES_PER_BLOCKING_KEY + 1}) AS ranks"
    top_ranks = materialize(
        key_ranks.groupBy("clue")
        .agg(*to_columns(top_ranks_expr))
        .filter("size(ranks) > 1")
    )

    exploded_ranks = top_ranks.selectExpr("*", "posexplode(ranks) AS (place, own)")
    pairs = exploded_ranks.selectExpr(
        "clue", "own", "explode(slice(ranks, 1, place)) AS other"
    )
    candidate_pairs = materialize(pairs.drop("clue").distinct())
    for side in ("other", "own"):
        words = ranks.selectExpr(f"rank AS {side}", f"words AS {side}_words")
        candidate_pairs = join_lookup(
            candidate_pairs, words, [side], spread_by=["own", "other"]
        )
    matched_pairs = materialize(
        candidate_pairs.filter(_is_fuzzy_match("own_words", "other_words")).select(
            "own", "other"
        )
    )
    return materialize(
        apply_bloom_filter(pairs, matched_pairs, "xxhash64(own, other)")
        .select("clue")
        .distinct()
    )


def _find_corroborated_matches(
    forms: DataFrame, mentions: DataFrame, spellings: DataFrame
) -> DataFrame:
    """Find fuzzy matches where at least half of a form's rows share a selective blocking key with the other form.

    The output schema is that of :func:`_find_confident_typos`. Each block is clustered greedily: its most frequent form
    absorbs all its fuzzy matches, then the most frequent remaining form does, and so on. Each form is thus compared
    with only a few others, regardless of block size. A key is selective if a few such rounds exhaust its block.
    """
    mention_keys = mentions.selectExpr(
        *_SCOPE_KEY,
        "name",
        "xxhash64(path, record_no) AS row",
        "explode(clues) AS clue",
    )
    candidates = materialize(
        apply_bloom_filter(
            mention_keys, _select_blocking_keys(mentions, spellings, forms), "clue"
        )
    )
    candidate_forms = join_lookup(
        candidates,
        spellings.select(*_SCOPE_KEY, "name", "form"),
        [*_SCOPE_KEY, "name"],
        spread_by=["row"],
    )
    cooccurrences = materialize(
        candidate_forms.groupBy("clue", "form").agg(
            *to_columns("count(*) AS n_shared", "min(row) AS row")
        )
    )
    form_struct = (
        "struct(n, length(array_join(words, '')) AS length, form, words, row) AS own"
    )
    remaining = join_lookup(
        cooccurrences, forms, ["form"], spread_by=["clue"]
    ).selectExpr("clue", "n_shared", form_struct)
    matches_by_round = []
    for _ in range(_MAX_NAMES_PER_BLOCKING_KEY):
        most_frequent = remaining.groupBy("clue").agg(
            *to_columns("max(own) AS other", "count(*) AS count")
        )
        representatives = materialize(most_frequent.filter("count > 1"))
        joined = join_salted(
            remaining,
            representatives,
            ["clue"],
            spread_by=["own.form"],
            key_counts=representatives,
        ).filter("own != other")
        compared = materialize(
            joined.selectExpr(
                "*", f"{_is_fuzzy_match('own.words', 'other.words')} AS resembles"
            )
        )
        matches_by_round.append(compared.filter("resembles"))
        remaining = compared.filter("NOT resembles").select(*remaining.columns)
    # Two names in the same row trivially share all its values, which is no evidence of a match.
    cross_row_matches = reduce(DataFrame.union, matches_by_round).filter(
        "own.row != other.row"
    )
    selective_matches = join_salted(
        cross_row_matches,
        remaining.select("clue").distinct(),
        ["clue"],
        "anti",
        spread_by=["own.form"],
    )
    pairs = selective_matches.groupBy(
        *to_columns(
            "own.form AS form", "other.form AS intended", "other.n AS n_intended"
        )
    )
    return (
        pairs.agg(*to_columns("2 * sum(n_shared) >= max(own.n) AS suffices"))
        .filter("suffices")
        .drop("suffices")
    )


def _resolve_canonical_names(spellings: DataFrame, mentions: DataFrame) -> DataFrame:
    """Return ``(form, usual_name, usual_form)``, mapping each form to the most frequent spelling in its cluster."""
    forms = materialize(_aggregate_normalized_forms(spellings))
    accepted_matches = _find_confident_typos(forms).unionByName(
        _find_corroborated_matches(forms, mentions, spellings)
    )
    best_matches = first_per_key(
        accepted_matches, ["form"], ["-n_intended", "intended"]
    )
    clusters = find_component_roots(best_matches.select("form", "intended")).toDF(
        "form", "cluster"
    )
    joined = spellings.join(clusters, "form", "left")
    clustered = materialize(
        joined.selectExpr("form", "name", "n", "coalesce(cluster, form) AS cluster")
    )
    top_spellings = first_per_key(
        clustered, ["cluster"], ["-n", "-length(name)", "name"]
    )
    canonical_names = top_spellings.selectExpr(
        "cluster", "name AS usual_name", "form AS usual_form"
    )
    members = clustered.select("form", "cluster").distinct()
    return join_salted(members, canonical_names, ["cluster"], spread_by=["form"]).drop(
        "cluster"
    )


def link_records(records: DataFrame) -> DataFrame:
    """Assign each firm or address mention an ``entity_id`` shared by all mentions of the same entity.

    ``match`` says whether the mention has the canonical name (``exact``) or differs in ``format`` or ``spelling``.
    ``n_rows`` and ``n_datasets`` count the entity's mentions and the datasets they occur in.
    """
    mentions = materialize(extract_mentions(records))
    spellings = materialize(_count_spellings(mentions))
    canonical_names = materialize(_resolve_canonical_names(spellings, mentions))
    name_mapping = join_lookup(
        spellings.select(*_SCOPE_KEY, "name", "form"),
        canonical_names,
        ["form"],
        spread_by=["name"],
    )
    resolved = _join_name_attributes(mentions, name_mapping, spellings)
    normalized_number = "regexp_replace(lower(house_number), '^0+|[ .,]', '')"
    linked = resolved.selectExpr(
        "kind",
        "path",
        "record_no",
        "cid",
        "mention",
        f"md5(concat(usual_form, {normalized_number})) AS entity_id",
        f"ltrim(concat(upper({normalized_number}), ' ', usual_name)) AS entity_name",
        "CASE WHEN name = usual_name THEN 'exact' WHEN form = usual_form THEN 'format' ELSE 'spelling' END AS match",
    )
    linked = materialize(linked)
    entity_counts = linked.groupBy("entity_id").agg(
        *to_columns("count(*) AS n_rows", "count(DISTINCT path) AS n_datasets")
    )
    return join_salted(linked, entity_counts, ["entity_id"], spread_by=_ROW_KEY).select(
        *linked.columns, "n_rows", "n_datasets"
    )

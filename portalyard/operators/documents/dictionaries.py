"""Extract the field, type and meaning of each entry in PDF data dictionaries.

No fixed layout is assumed. Each text box's role is inferred from the available cues: a caption in or before it
(``Type: Text``), the pattern ``field (Type): meaning``, or its table column. Table columns are defined by the left
edges of the most recent complete row, so headings need not be aligned with them. Without recognized headings, a row's
field is the box that matches a catalog column name or is next to a type name. An entry extends from one field to the
next and may span lines and pages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from portalyard.functions.sql import (
    to_columns,
    let,
    literal,
    matches,
    with_column_evaluated_once,
)
from portalyard.functions.text import normalize_words
from portalyard.operators.catalog.columns import COLUMN_KEY, catalog_columns
from portalyard.operators.catalog.envelopes import COLUMN_ARRAYS
from portalyard.operators.documents.layouts import (
    assign_line_numbers,
    described_resources,
    parse_layouts,
)
from portalyard.operators.ordering import first_per_key
from portalyard.sources.scratch import materialize

# English, German, French and Spanish keywords that identify each role in a caption or column heading.
CAPTION_PATTERNS = {
    "field": "(?:field|column|variable|attribute)(?: name)?|name|feld(?:name)?|spalte(?:nname)?|champ|campo",
    "type": "(?:data |field |column )?type|kind|format|(?:daten|feld)?typ|tipo",
    "meaning": "(?:field |column )?description|meaning|definition|explanation|beschreibung|bedeutung|descripción",
}

# Catalog column types, their common synonyms, and SQL types, with an optional length or precision.
TYPE_NAME_PATTERN = (
    "(?:bigint|boolean|calendar[ _]date|char|checkbox|date|datetime|decimal|double|float|int|integer|line|location"
    "|money|multiline|multipoint|multipolygon|number|numeric|percent|plain text|point|polygon|real|smallint|string"
    r"|text|timestamp|url|n?varchar)(?: ?\([0-9, ]+\))?"
)

_PAGE_NUMBER_PATTERN = r"(?i:page \d+(?: of \d+)?|-? ?\d+ ?-?)"
_CAPTIONED_TEXT_PATTERN = r"(?s)\A([^:]*+):\s*+(.*)"
_ONE_LINE_ENTRY_PATTERN = (
    rf"(?is)\A([^(:]+?) \(({TYPE_NAME_PATTERN})\)\s*+(?:\z|[:–—-]\s*+)(.*)"
)

# Maximum distance between the left edges of boxes in the same column.
_ALIGNMENT_TOLERANCE = 8

_ORDERED_LINE_WINDOW = (
    "OVER (PARTITION BY doc_id, page_pos, line_no ORDER BY `left`, box_no)"
)
_FULL_LINE_WINDOW = "OVER (PARTITION BY doc_id, page_pos, line_no)"
_DOCUMENT_WINDOW = "OVER (PARTITION BY doc_id ORDER BY place)"
_ENTRY_WINDOW = "OVER (PARTITION BY doc_id, entry_no ORDER BY place)"


def _role_from_caption(text: str) -> str:
    cases = (
        f"WHEN {matches(text, f'(?i:{pattern}):?')} THEN '{role}'"
        for role, pattern in CAPTION_PATTERNS.items()
    )
    return f"CASE {' '.join(cases)} END"


def _infer_box_roles() -> str:
    """Build SQL for the role of each box in ``line``; null if the line has no catalog column name or type name."""

    def best_index(condition: str, sort_key: str) -> str:
        candidates = f"transform(line, (_box, _at) -> IF({condition}, struct({sort_key} AS merit, _at AS place), NULL))"
        return f"array_min({candidates}).place"

    field_name_index = best_index("_box.is_field_name", "_box.is_type_name")
    type_name_index = best_index("_box.is_type_name AND NOT _at <=> _named", "_at != 1")
    field_index = "coalesce(_named, IF(_typed = 0, 1, 0))"
    type_index = f"coalesce(_typed, {best_index('_at != _named', '_box.length')})"
    meaning_index = best_index(f"_at NOT IN ({field_index}, _type)", "-_box.length")
    roles = f"""transform(line, (_own, _place) ->
        CASE _place WHEN {field_index} THEN 'field' WHEN _type THEN 'type' WHEN _meaning THEN 'meaning' END)"""
    roles_or_null = f"IF(_named IS NULL AND _typed IS NULL, NULL, {let('_type', type_index, let('_meaning', meaning_index, roles))})"
    return let(
        "_named", field_name_index, let("_typed", type_name_index, roles_or_null)
    )


def _with_line_context(boxes: DataFrame) -> DataFrame:
    """Add line-level context and the enclosing table's ``columns`` to each box, and drop page numbers and headings."""
    annotated = boxes.selectExpr(
        "* EXCEPT (aliases)",
        "struct(page_pos, line_no, `left`, box_no) AS place",
        f"{_role_from_caption('text')} AS caption",
        f"{matches('text', f'(?i:{TYPE_NAME_PATTERN})')} AS is_type_name",
        f"array_contains(aliases, nullif({normalize_words('text')}, '')) <=> true AS is_field_name",
    )
    box_struct = "struct(`left`, box_no, caption, is_type_name, is_field_name, length(text) AS length)"
    captions = "array_compact(line.caption)"
    is_heading = f"""array_contains({captions}, 'field')
        AND size(array_distinct({captions})) >= 2 AND 2 * size({captions}) > size(line)"""
    with_lines = annotated.selectExpr(
        "*",
        f"sort_array(collect_list({box_struct}) {_FULL_LINE_WINDOW}) AS line",
        f"lag(IF(endswith(text, ':'), caption, NULL)) {_ORDERED_LINE_WINDOW} AS caption_before",
        f"lead(is_type_name) {_ORDERED_LINE_WINDOW} AS type_follows",
    ).selectExpr("*", "size(line) AS n_in_line", f"{is_heading} AS is_heading")
    with_headings = with_lines.selectExpr(
        "*",
        f"last(IF(is_heading, line.caption, NULL), true) {_DOCUMENT_WINDOW} AS headings",
    )
    roles = f"""CASE
        WHEN n_in_line = size(headings) THEN headings
        WHEN headings IS NULL AND n_in_line > 2 THEN {_infer_box_roles()}
    END"""
    line_columns = f"zip_with(line.`left`, {roles}, (edge, role) -> struct(edge, role))"
    table_columns = f"last({line_columns}, true) {_DOCUMENT_WINDOW} AS columns"
    is_page_number = f"n_in_line = 1 AND {matches('text', _PAGE_NUMBER_PATTERN)}"
    return with_headings.selectExpr("*", table_columns).filter(
        f"NOT is_heading AND NOT ({is_page_number})"
    )


def _split_into_segments(boxes: DataFrame) -> DataFrame:
    """Split each box into ``(role, content)`` segments. Free text has a null role."""

    def build_segment(role: str, content: str) -> str:
        return f"named_struct('role', {role}, 'content', {content})"

    def extract_group(pattern: str, group: int) -> str:
        return f"regexp_extract(text, {literal(pattern)}, {group})"

    caption_role = _role_from_caption(extract_group(_CAPTIONED_TEXT_PATTERN, 1))
    after_caption = extract_group(_CAPTIONED_TEXT_PATTERN, 2)
    captioned_content = f"IF(own_caption = 'field' AND contains({after_caption}, bold), bold, {after_caption})"
    one_line_segments = (
        build_segment(f"'{role}'", extract_group(_ONE_LINE_ENTRY_PATTERN, group))
        for group, role in enumerate(CAPTION_PATTERNS, 1)
    )
    role_by_column = f"get(filter(columns, column -> abs(column.edge - `left`) <= {_ALIGNMENT_TOLERANCE}), 0).role"
    role_by_type_name = (
        "CASE WHEN type_follows THEN 'field' WHEN is_type_name THEN 'type' END"
    )
    is_one_line = f"""text RLIKE {literal(_ONE_LINE_ENTRY_PATTERN)}
        AND (columns IS NULL OR n_in_line = 1 AND NOT endswith(text, ')'))"""
    segments = f"""CASE
        WHEN own_caption IS NOT NULL THEN array({build_segment('own_caption', captioned_content)})
        WHEN {is_one_line} THEN array({', '.join(one_line_segments)})
        ELSE array({build_segment(f'coalesce(caption_before, nvl2(columns, {role_by_column}, {role_by_type_name}))', 'text')})
    END"""
    with_caption = with_column_evaluated_once(
        boxes, "own_caption", f"IF(contains(text, ':'), {caption_role}, NULL)"
    )
    return with_caption.selectExpr(
        "doc_id", "place", "`left`", "n_in_line", f"inline({segments})"
    ).filter("content != ''")


def extract_dictionary_entries(parsed: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return ``(doc_id, entry_no, page_pos, field, data_type, meaning)`` for each field that has a type or a meaning.

    ``catalog`` maps a ``doc_id`` to its ``aliases``: the normalized column names of the document's resource.
    """
    boxes = _with_line_context(
        assign_line_numbers(parsed).join(
            catalog.select("doc_id", "aliases"), "doc_id", "left"
        )
    )
    # Assign the whole line to its field's entry, including any boxes to the left of the field.
    entry_no = "count_if(role = 'field') OVER (PARTITION BY doc_id ORDER BY place.page_pos, place.line_no) AS entry_no"
    segments = _split_into_segments(boxes).selectExpr("*", entry_no)
    is_meaning = "(role <=> 'meaning' OR role IS NULL AND n_in_line = 1)"
    with_entry_stats = segments.filter("entry_no > 0").selectExpr(
        "*",
        f"first(IF({is_meaning}, `left`, NULL), true) {_ENTRY_WINDOW} AS meaning_left",
        f"first(`left`) {_ENTRY_WINDOW} AS field_left",
        f"count_if(role = 'type') {_ENTRY_WINDOW} AS n_types",
    )
    # An entry ends at a second type, or at free text that starts at the margin or is not aligned with the meaning.
    is_entry_boundary = f"""n_types > 1 OR role IS NULL
        AND IF(n_in_line = 1, abs(`left` - meaning_left) > {_ALIGNMENT_TOLERANCE}, `left` <= field_left + {_ALIGNMENT_TOLERANCE})"""
    entry_segments = with_entry_stats.selectExpr(
        "*", f"any({is_entry_boundary}) {_ENTRY_WINDOW} AS is_over"
    ).filter("NOT is_over")
    entries = entry_segments.groupBy("doc_id", "entry_no").agg(
        *to_columns(
            "min(place.page_pos) AS page_pos",
            "max(IF(role = 'field', content, NULL)) AS field",
            "max(IF(role = 'type', content, NULL)) AS data_type",
            f"""array_join(sort_array(collect_list(struct(place, content)) FILTER (WHERE {is_meaning})).content, ' ')
                AS meaning""",
        )
    )
    # A numeric field name with a meaning but no type is a code list line, not a dictionary entry.
    return entries.filter(
        f"data_type IS NOT NULL OR meaning != '' AND NOT {matches('field', '[0-9]+')}"
    ).selectExpr(
        "doc_id",
        "row_number() OVER (PARTITION BY doc_id ORDER BY entry_no) - 1 AS entry_no",
        "page_pos",
        "field",
        "data_type",
        "nullif(meaning, '') AS meaning",
    )


def _build_catalog_lookup(documents: DataFrame, resources: DataFrame) -> DataFrame:
    """Return ``(doc_id, aliases, columns_description)``, with two aliases per column: its name and its field name."""
    aliases = f"""flatten(transform(columns_name, (name, index) ->
        array({normalize_words('name')}, {normalize_words('get(columns_field_name, index)')})))"""
    document_resources = described_resources(documents, resources, *COLUMN_ARRAYS)
    return materialize(
        document_resources.selectExpr(
            "doc_id", f"{aliases} AS aliases", "columns_description"
        )
    )


def unreadable_documents(documents: DataFrame, resources: DataFrame) -> DataFrame:
    """Return ``(doc_id, resource_id, reason)`` for documents that yield no entries.

    ``reason`` is ``malformed``, ``no_text`` or ``unknown_layout``.
    """
    parsed = materialize(parse_layouts(documents))
    reason = """CASE
        WHEN pages IS NULL THEN 'malformed'
        WHEN exists(flatten(pages.boxes), box -> trim(box.payload) != '') THEN 'unknown_layout'
        ELSE 'no_text'
    END AS reason"""
    entries = extract_dictionary_entries(
        parsed, _build_catalog_lookup(documents, resources)
    )
    return parsed.selectExpr("doc_id", "resource_id", reason).join(
        entries, "doc_id", "anti"
    )


def dictionary_tables(documents: DataFrame, resources: DataFrame) -> DataFrame:
    """Return :func:`extract_dictionary_entries` output with the matching catalog column's ``field_number``, if any.

    ``fills_gap`` flags entries that provide a meaning for a column whose catalog description is empty. Documents that
    yield no entries are reported by :func:`unreadable_documents`.
    """
    catalog = _build_catalog_lookup(documents, resources)
    alias_position = f"array_position(aliases, nullif({normalize_words('field')}, ''))"
    extracted = extract_dictionary_entries(parse_layouts(documents), catalog)
    entries = extracted.join(documents.select("doc_id", "resource_id"), "doc_id")
    field_number = let(
        "_hit", alias_position, "IF(_hit > 0, int((_hit + 1) DIV 2), NULL)"
    )
    matched = with_column_evaluated_once(
        entries.join(catalog, "doc_id", "left"), "field_number", field_number
    )
    return matched.selectExpr(
        "*", "get(columns_description, field_number - 1) AS catalog_description"
    ).selectExpr(
        "doc_id",
        "entry_no",
        "resource_id",
        "page_pos",
        "field",
        "data_type",
        "meaning",
        "field_number",
        "catalog_description",
        """field_number IS NOT NULL AND meaning IS NOT NULL AND coalesce(trim(catalog_description), '') = ''
            AS fills_gap""",
    )


def fill_descriptions(resources: DataFrame, entries: DataFrame) -> DataFrame:
    """Backfill empty catalog column descriptions from :func:`dictionary_tables`, adding the source ``doc_id``."""
    candidates = entries.filter("fills_gap").select(
        *COLUMN_KEY, "doc_id", "entry_no", "meaning"
    )
    first_candidates = first_per_key(candidates, COLUMN_KEY, ["doc_id", "entry_no"])
    return (
        catalog_columns(resources)
        .join(first_candidates, list(COLUMN_KEY), "left")
        .selectExpr(
            *COLUMN_KEY,
            "field_name",
            "data_type",
            "name",
            "coalesce(meaning, description) AS description",
            "doc_id",
        )
    )

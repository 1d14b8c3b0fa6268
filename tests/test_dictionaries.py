"""Tests for extracting data dictionary entries from different document layouts."""

import json

import pytest

from portalyard.jobs.layouts import extract_layouts
from portalyard.operators.documents.dictionaries import (
    dictionary_tables,
    fill_descriptions,
    unreadable_documents,
)
from portalyard.plans.documents import filled_column_descriptions, pdf_dictionary_tables
from portalyard.sources.inputs import read_input
from tests.brute_force import catalog, documents
from tests.comparing import assert_rows, rows_of
from tests.odd_rows import envelope, rows

ENTRIES = [
    ("Lot Area", "Number", "Size of the lot in sqft."),
    ("Date", "Calendar date", "Day of sale."),
]
CODE_LIST = [{50: "001", 120: "Shop"}, {50: "002", 120: "Barn"}]

# A document is a list of pages, a page is a list of lines, and a line maps left offsets to text.
LAYOUTS = {
    "table across pages": [
        [
            {50: "A guide"},
            {50: "Column", 200: "Type", 300: "Description"},
            {50: "Lot Area", 200: "Number", 300: "Size of the"},
            {400: "Page 1"},
        ],
        [
            {300: "lot in sqft."},
            {50: "<b>Date</b>", 201: "Calendar date", 300: "Day of sale."},
            *CODE_LIST,
            {50: "003"},
            {120: "Mill"},
        ],
    ],
    "other column order": [
        [
            {50: "Field name", 150: "Definition", 400: "Data type", 500: "Required"},
            {50: "Lot Area", 150: "Size of the", 400: "Number", 500: "yes"},
            {150: "lot in sqft."},
            {50: "Date", 150: "Day of sale.", 400: "Calendar date", 500: "no"},
        ]
    ],
    "table without headings": [
        [
            {50: "Lot Area", 200: "Number", 300: "Size of the"},
            {300: "lot in sqft."},
            {50: "Date", 200: "Calendar date", 300: "Day of sale."},
        ]
    ],
    "headings off their columns": [
        [
            {110: "Column", 215: "Type", 345: "Description"},
            {50: "Lot Area", 200: "Number", 300: "Size of the"},
            {300: "lot in sqft."},
            {50: "Date", 200: "Calendar date", 300: "Day of sale."},
            *CODE_LIST,
        ]
    ],
    "German headings with the type first": [
        [
            {50: "Datentyp", 200: "Feldname", 300: "Beschreibung"},
            {50: "Number", 200: "Lot Area", 300: "Size of the lot in sqft."},
            {50: "Calendar date", 200: "Date", 300: "Day of sale."},
        ]
    ],
    "name and type above the meaning": [
        [{50: "<b>Lot Area</b> (Number)"}, {80: "Size of the lot in sqft."}],
        [{50: "Date (Calendar date)"}, {80: "Day of sale."}],
    ],
    "paragraphs": [
        [
            {50: "Field: <b>Lot Area</b> and its use"},
            {50: "Kind:", 120: "Number"},
            {120: "Size of the"},
            {120: "lot in sqft."},
            {50: "Variable: Date"},
            {50: "Type: Calendar date"},
            {50: "Description: Day of sale."},
            *CODE_LIST,
        ]
    ],
    "one line each": [
        [
            {50: "Lot Area (Number): Size of the"},
            {50: "lot in sqft."},
            {50: "Date (Calendar date) - Day of sale."},
        ]
    ],
}


def layout_xml(pages):
    def render_page(lines):
        boxes = (
            f'<text top="{20 * n}" left="{left}">{text}</text>'
            for n, line in enumerate(lines)
            for left, text in line.items()
        )
        return f"<page>{''.join(reversed(list(boxes)))}</page>"

    return f"<pdf2xml>{''.join(map(render_page, pages))}</pdf2xml>"


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_entries_from_each_layout(table, layout):
    docs_df = table(
        "layout_docs", rows("layout_docs", (1, None, layout_xml(LAYOUTS[layout])))
    )
    entries_df = dictionary_tables(docs_df, table("stored_resources", []))
    assert_rows(entries_df.select("field", "data_type", "meaning"), ENTRIES)


def test_parses_headerless_tables_by_sql_type_or_catalog_name_and_reports_unreadable_documents(
    table,
):
    resource = envelope("aaaa-0001", columns=[("Lot Area", "Number", "")])
    resources_df = table(
        "stored_resources",
        rows("stored_resources", ("aaaa-0001", "a", json.dumps(resource))),
    )
    sql_type_line, unknown_type_line = (
        {50: "lot_area", 200: name, 300: "Size of the lot."}
        for name in ("varchar(40)", "heltal")
    )
    doc_specs = [
        (None, [[sql_type_line]]),
        ("aaaa-0001", [[unknown_type_line]]),
        (None, [[unknown_type_line]]),
        (None, [[]]),
    ]
    doc_rows = [
        (n, resource_id, layout_xml(pages))
        for n, (resource_id, pages) in enumerate(doc_specs)
    ]
    docs_df = table(
        "layout_docs", rows("layout_docs", *doc_rows, (4, None, "<pdf2xml>"))
    )
    entries_df = dictionary_tables(docs_df, resources_df).select(
        "doc_id", "field", "data_type", "meaning"
    )
    assert_rows(
        entries_df, [(0, *sql_type_line.values()), (1, *unknown_type_line.values())]
    )
    expected_reasons = [(2, "unknown_layout"), (3, "no_text"), (4, "malformed")]
    assert_rows(
        unreadable_documents(docs_df, resources_df).drop("resource_id"),
        expected_reasons,
    )


def test_parses_nearly_all_codebooks_regardless_of_layout(spark, large_sample):
    inputs = [
        read_input(spark, large_sample.folder, name)
        for name in ("codebook_docs", "stored_resources")
    ]
    assert (
        unreadable_documents(*inputs).filter("reason = 'unknown_layout'").count()
        <= 0.01 * inputs[0].count()
    )
    entries = dictionary_tables(*inputs).collect()
    assert sum(
        bool(e.data_type and e.meaning and e.meaning.endswith(".")) for e in entries
    ) >= 0.97 * len(entries)


def test_fills_only_empty_descriptions(table):
    resource = envelope(
        "aaaa-0001",
        columns=[
            ("DATE", "Date", "Kept"),
            ("lot-area", "Number", " "),
            ("Other", "Text", None),
        ],
    )
    resources_df = table(
        "stored_resources",
        rows("stored_resources", ("aaaa-0001", "a", json.dumps(resource))),
    )
    docs_df = table(
        "layout_docs",
        rows(
            "layout_docs",
            *((n, "aaaa-0001", layout_xml(LAYOUTS["paragraphs"])) for n in (7, 8)),
        ),
    )
    filled_df = fill_descriptions(
        resources_df, dictionary_tables(docs_df, resources_df)
    )
    expected = [(1, "Kept", None), (2, ENTRIES[0][2], 7), (3, None, None)]
    assert_rows(filled_df.select("field_number", "description", "doc_id"), expected)


def test_nearly_all_sample_entries_are_fully_extracted(spark, sample):
    """Check field/type pairing against the catalog's declared types, which the extraction never sees."""
    declared_types = {row[:2]: row[3] for row in catalog.catalog_columns(sample.tables)}
    n_type_boxes = sum(
        box[-1] in declared_types.values()
        for box in documents.pdf_text_boxes(sample.tables)
    )
    entries = pdf_dictionary_tables(spark, sample.folder).collect()
    complete_entries = [
        e for e in entries if e.data_type and e.meaning and e.meaning.endswith(".")
    ]
    assert len(complete_entries) >= 0.98 * max(n_type_boxes, len(entries))
    type_pairs = [
        (e.data_type, declared_types[e.resource_id, e.field_number])
        for e in entries
        if e.field_number
    ]
    assert (
        sum(actual == expected for actual, expected in type_pairs)
        >= 0.95 * len(type_pairs)
        > 0
    )


@pytest.mark.parametrize("name", ["odd", "empty"])
def test_filling_descriptions_preserves_all_catalog_columns(spark, request, name):
    data = request.getfixturevalue(name)
    filled_rows = rows_of(filled_column_descriptions(spark, data.folder))
    assert [row[:2] for row in filled_rows] == [
        row[:2] for row in catalog.catalog_columns(data.tables)
    ]


def test_extract_layouts_writes_all_tables_and_quarantines_malformed_documents(
    table, tmp_path
):
    valid_xml = layout_xml(LAYOUTS["one line each"])
    store = extract_layouts(
        table(
            "layout_docs",
            rows(
                "layout_docs",
                (1, "a", valid_xml),
                (2, "b", valid_xml[:-4]),
                (3, None, None),
            ),
        ),
        str(tmp_path),
    )
    row_counts = {name: store.read(name).count() for name in store.names}
    assert row_counts == {"pages": 1, "fonts": 0, "boxes": 3, "quarantine": 2}

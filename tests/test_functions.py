"""Tests for scalar functions, using fixed examples and generated text checked against brute-force references."""

from datetime import UTC, datetime
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from portalyard.functions import cells, delimited, json, paths, text, times
from portalyard.functions.sql import identifier, literal
from tests.brute_force import terms
from tests.odd_rows import CELL_VALUES, WORDS

batch_test_settings = settings(
    max_examples=8, deadline=None, derandomize=True, database=None
)


def evaluate(spark, expression, values, value_type="string"):
    """Evaluate a SQL expression with each value as column ``x`` and return the results in input order."""
    df = spark.createDataFrame(
        list(enumerate(values)), f"i int, x {value_type}"
    ).coalesce(1)
    return (
        df.selectExpr("i", f"{expression} AS y").toArrow().sort_by("i")["y"].to_pylist()
    )


def assert_evaluates_to(spark, expression, examples):
    assert dict(zip(examples, evaluate(spark, expression, examples))) == examples


def generate_all_strings(alphabet, max_length):
    return [
        "".join(letters)
        for length in range(max_length + 1)
        for letters in product(alphabet, repeat=length)
    ]


def test_literals_and_identifiers_escape_special_characters(spark):
    for value in (
        "it's",
        "back\\slash\\",
        "${env:HOME}",
        "a`b",
        "line\nbreak",
        "100%_",
    ):
        assert spark.sql(f"SELECT {literal(value)}").first()[0] == value
    assert spark.sql(f"SELECT 1 AS {identifier('a`b.c')}").columns == ["a`b.c"]


@pytest.mark.parametrize("delimiter", [",", "\t", "|"])
def test_split_fields_matches_reference_on_all_short_records(spark, delimiter):
    records = generate_all_strings(f'a"\n{delimiter}', 6)
    expected = [terms.split(record, delimiter) for record in records]
    assert evaluate(spark, delimited.split_fields("x", delimiter), records) == expected
    assert evaluate(spark, delimited.is_well_formed("x", delimiter), records) == [
        bool(fields) for fields in expected
    ]


def test_split_fields_handles_very_long_records(spark):
    records = [
        '"' + 'a""' * 100_000 + '"',
        ",".join(['"a"'] * 50_000),
        '"' + "a" * 300_000,
    ]
    assert evaluate(
        spark, f"array_size({delimited.split_fields('x', ',')})", records
    ) == [1, 50_000, None]


@batch_test_settings
@given(
    st.lists(
        st.lists(st.none() | st.text('a"\t\r\n \\é'), min_size=1, max_size=5),
        min_size=40,
    )
)
def test_tsv_lines_round_trip(spark, rows):
    assert (
        evaluate(
            spark,
            delimited.split_fields(delimited.tsv_line("x"), "\t"),
            rows,
            "array<string>",
        )
        == rows
    )


def test_cell_classification(spark):
    examples = {
        None: "null",
        **dict.fromkeys(
            ["12", "-3", "007", "1.0", "1e3", " +8 ", "-9223372036854775808"], "integer"
        ),
        **dict.fromkeys(["1.5", ".5", "9" * 20, "9223372036854775808"], "real"),
        **dict.fromkeys(
            ["", " ", "12-14", "1d", "NaN", "2020-01-01", "1,200", "12\n"], "text"
        ),
    }
    assert_evaluates_to(spark, cells.cell_class("x"), examples)


def test_numeric_parsing_matches_reference_on_all_short_strings(spark):
    values = [*generate_all_strings("019.e-", 5), *CELL_VALUES]
    assert evaluate(spark, cells.cell_class("x"), values) == list(
        map(terms.cell_class, values)
    )
    assert evaluate(spark, cells.as_integer("x"), values) == list(
        map(terms.as_integer, values)
    )


def test_extreme_exponents_are_classified_as_real(spark):
    extreme_values = ["1e999999999", "1e-999999999", "1e99999999999999999999"]
    assert_evaluates_to(
        spark, cells.cell_class("x"), dict.fromkeys(extreme_values, "real")
    )


def test_tokenization(spark):
    examples = {
        "Lot_SqFt, 100sqft": ["lot", "sqft", "100sqft"],
        "Été İz Straße Ø": ["ete", "iz", "straße", "ø"],
        "ЙОД-水道 m²🚰x": ["йод", "水道", "m²", "x"],
        "?!": [],
        None: [],
    }
    assert_evaluates_to(spark, text.tokens("x"), examples)


@batch_test_settings
@given(st.lists(st.text("aZ9_ .ÉéǾßİΣάЙ水²🚰́"), min_size=60))
def test_tokens_match_reference_and_search_terms(spark, texts):
    token_lists = evaluate(spark, text.tokens("x"), texts)
    assert token_lists == list(map(terms.tokens, texts))
    assert [list(dict.fromkeys(tokens)) for tokens in token_lists] == list(
        map(text.search_terms, texts)
    )


def test_highlighting(spark):
    examples = {
        "Area (SqFt), in sqft.": "Area (<b>SqFt</b>), in <b>sqft</b>.",
        "lot_sqft 100sqft Été": "lot_<b>sqft</b> 100sqft <b>Été</b>",
        "": "",
        None: None,
    }
    assert_evaluates_to(spark, text.highlight("x", ["sqft", "ete"]), examples)


def test_removing_highlight_markers_restores_original_text(spark):
    highlighted = evaluate(
        spark, text.highlight("x", ["water", "a"], "«$1", "\\»"), WORDS
    )
    assert highlighted != WORDS
    assert [word.replace("«$1", "").replace("\\»", "") for word in highlighted] == WORDS


def test_is_json_requires_exactly_one_complete_value(spark):
    valid = ["{}", " [1, null] ", "7", "null", '{"a": 1, "a": 2}']
    invalid = [
        None,
        "",
        "{",
        "{} {}",
        "{}}",
        "1, 2",
        "[1,]",
        "{'a': 1}",
        "[NaN]",
        "[01]",
        '"a\tb"',
        '{}, "a": 1',
    ]
    invalid += [
        '{"results":[{}]}],"x":[1',
        '{"results":[{}]}],"closed":true} junk',
        '1],"value":[2',
        '1]},"x":{"y":[2',
    ]
    assert_evaluates_to(
        spark,
        json.is_json("x"),
        dict.fromkeys(valid, True) | dict.fromkeys(invalid, False),
    )


def test_parse_json_nulls_only_fields_with_type_mismatch(spark):
    parse_expr = json.parse_json("x", "struct<a:bigint,b:array<string>,c:string>")
    assert_evaluates_to(
        spark,
        parse_expr,
        {'{"a": "x", "b": {"c": 1}, "c": "kept"}': {"a": None, "b": None, "c": "kept"}},
    )


def test_parse_iso_timestamp(spark):
    examples = {
        "2021-12-01T10:11:12.789+02:00": datetime(2021, 12, 1, 8, 11, 12, 789_000, UTC),
        "2021-12-01T10:11Z": datetime(2021, 12, 1, 10, 11, tzinfo=UTC),
        "2021-12-01": datetime(2021, 12, 1, tzinfo=UTC),
        **dict.fromkeys(["2021", "2021-02-30", "now", "10:11:12", " 2021-12-01"]),
    }
    assert_evaluates_to(spark, times.parse_iso_timestamp("x"), examples)


def test_is_catalog_path(spark):
    catalog_paths = ["a/a.json", "a b.JSON", "ABCD-1234.json", "xabcd-1234.json"]
    other_paths = [
        "a/abcd-1234.json",
        "abcd-1234.Json",
        "MetaData/a.json",
        "a.json.part",
        "a.json\n",
    ]
    assert_evaluates_to(
        spark,
        paths.is_catalog_path("x"),
        dict.fromkeys(catalog_paths, True) | dict.fromkeys(other_paths, False),
    )

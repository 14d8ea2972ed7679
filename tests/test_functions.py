"""Edge case tests for the column expressions and their equivalent SQL functions."""

import csv
import io
import random

import pytest
from pyspark.sql import functions as F
from exolake.functions import cells, csv_text, labels, names, physics
from exolake.schemas import INT, PLANETS
from tests.support import approx_row, table

NAN = float("nan")


def evaluate_expression(spark, schema, expression, inputs):
    """Call `expression` with the schema's columns and return its value for each input, in order."""
    df = table(
        spark, schema, *(row if isinstance(row, tuple) else (row,) for row in inputs)
    )
    return [
        value for (value,) in df.select(expression(*map(F.col, df.columns))).collect()
    ]


def assert_expression_results(spark, schema, expression, cases):
    results = evaluate_expression(spark, schema, expression, cases)
    assert dict(zip(cases, results, strict=True)) == dict(
        zip(cases, approx_row(*cases.values()))
    )


def test_number_value_parses_only_decimal_literals(spark):
    valid_cases = {"1": 1.0, " -2.5 ": -2.5, "+.5": 0.5, "5.": 5.0, "1E-2": 0.01}
    invalid_inputs = [
        "",
        ".",
        "1,25",
        "<0.5",
        "1d",
        "inf",
        "NaN",
        "0x10",
        "1e",
        "1\n",
        "\t1",
        "\u0661",
        None,
    ]
    assert_expression_results(
        spark,
        "cell string",
        cells.number_value,
        valid_cases | dict.fromkeys(invalid_inputs),
    )


def test_int_cast_returns_null_for_fractions_and_overflow(spark):
    cases = {
        "2020": 2020,
        "2020.0": 2020,
        "2.02e3": 2020,
        "2020.5": None,
        "3e9": None,
        "1e999": None,
    }
    assert_expression_results(
        spark, "cell string", lambda cell: cells.cast_cell(cell, INT), cases
    )


def test_only_exact_missing_markers_become_null(spark):
    unchanged_cases = {text: text for text in (" NA", "na", "NONE", " ", "Nancy")}
    assert_expression_results(
        spark,
        "cell string",
        cells.text_value,
        unchanged_cases | dict.fromkeys(cells.MISSING_MARKERS),
    )


def test_csv_fields_round_trip(spark):
    rng = random.Random(1)
    records = [
        ["".join(rng.choices('a ,"é\\', k=rng.randrange(5))) for _ in range(num_fields)]
        for num_fields in rng.choices(range(2, 6), k=300)
    ] + [["x" * 200_000, '",' * 50_000]]
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)

    lines = buffer.getvalue().splitlines()
    for parse_fields in (csv_text.line_fields, csv_text.leading_fields):
        assert evaluate_expression(spark, "line string", parse_fields, lines) == records


def test_only_leading_quote_starts_quoted_field(spark):
    cases = {
        'a,"b': True,
        '"a""': True,
        '"a,b': True,
        'a"b,c': False,
        '"a"b",c': False,
        '""': False,
    }
    assert_expression_results(spark, "line string", csv_text.has_unclosed_quote, cases)


def test_match_key_ignores_only_case_whitespace_and_hyphens(spark):
    cases = {
        "Kepler-22 b": "kepler22b",
        "KEPLER\u00a022\t-\u2009B": "kepler22b",
        "ÉZ+1.5–b": "éz+1.5–b",
        None: None,
    }
    assert_expression_results(spark, "name string", names.match_key, cases)


def test_urls_are_derived_from_planet_name(spark):
    assert_expression_results(
        spark,
        "name string",
        lambda name: names.page_url(name, "x/"),
        {"Ξ A+1  b": "x/ξ-a+1--b/"},
    )
    expected_url = "https://eyes.nasa.gov/apps/exo/#/planet/Ξ_A+1_b"
    assert_expression_results(
        spark, "name string", names.visualization_url, {"Ξ A+1 b": expected_url}
    )


def test_type_keywords_match_by_priority_not_position(spark):
    cases = {
        "a gas giant or Neptune-like": "Neptune-like",
        "super earth, EXTRATERRESTRIAL": "terrestrial",
        "a super-Earth": "Unknown",
        None: "Unknown",
    }
    assert_expression_results(spark, "text string", labels.type_from_description, cases)


def test_similarity_index(spark):
    def compute_index(*parameters):
        return physics.similarity_index(physics.similarity_terms(*parameters))

    cases = {
        (1.0, 1.0, 255.0): 1.0,
        (1.0, 1.0, 765.0): 0.5 ** (5.58 / 4),
        (1.0, 1.0, 0.0): None,
    }
    assert_expression_results(
        spark, "radius float, mass float, temperature float", compute_index, cases
    )

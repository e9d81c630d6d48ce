"""Tests for column expressions against hand-computed values and Python's arithmetic and parsers."""

import csv
import io
import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr

from riskloom.functions.arithmetic import mean, ratio, total
from riskloom.functions.columns import column, array_literal, sql_text
from riskloom.functions.flags import future_end_flag, open_flag
from riskloom.functions.formatting import format_six_decimals
from riskloom.functions.missing import to_category_string, token_to_null
from riskloom.functions.parsing import parse_csv_fields, parse_double, parse_long
from riskloom.runtime import create_small_dataframe

INF, NAN = math.inf, math.nan


def evaluate_expression(spark, expression, values, dtype):
    df = create_small_dataframe(spark, [(value,) for value in values], f"x {dtype}")
    return [row[0] for row in df.select(expression).collect()]


def test_ratio_preserves_infinity_and_never_returns_nan(spark):
    cases = [
        (6.0, 3.0, 2.0),
        (1.0, 0.0, INF),
        (-1.0, 0.0, -INF),
        (1.0, -0.0, INF),
        (0.0, 0.0, None),
        (None, 0.0, None),
        (1.0, None, None),
        (NAN, 0.0, None),
        (1.0, NAN, None),
        (INF, INF, None),
    ]
    df = create_small_dataframe(spark, cases, "a double, b double, expected double")
    for row in df.select(
        "*", ratio("a", "b"), ratio("a", "b", infinite=False)
    ).collect():
        assert row[3] == row.expected
        assert row[4] == (None if row.b == 0 else row.expected)


def test_opposite_infinities_aggregate_to_null(spark):
    assert evaluate_expression(spark, mean("x"), [INF, -INF], "double") == [None]
    assert evaluate_expression(spark, total("x"), [INF, -INF], "double") == [None]
    assert evaluate_expression(spark, total("x"), [None], "double") == [0.0]


def test_open_flag_is_zero_only_for_exact_closed_status(spark):
    statuses = ["Closed", "closed", "Closed ", "Active", None]
    assert evaluate_expression(spark, open_flag("x"), statuses, "string") == [
        0,
        1,
        1,
        1,
        1,
    ]


def test_future_end_flag_with_default_and_custom_options(spark):
    days = [0.5, 0.0, -1.0, None, NAN]
    assert evaluate_expression(spark, future_end_flag("x"), days, "double") == [
        1,
        0,
        0,
        0,
        0,
    ]
    inclusive_flag = future_end_flag("x", include_today=True, missing=None)
    assert evaluate_expression(spark, inclusive_flag, days, "double") == [
        1,
        1,
        0,
        None,
        None,
    ]


def test_missing_tokens_map_to_null_and_null_maps_to_nan_category(spark):
    tokens = ["", "NA", "N/A", "NaN", "nan", "NULL", "null", "XNA", " NA", "Null"]
    assert (
        evaluate_expression(spark, token_to_null("x"), tokens, "string")
        == [None] * 7 + tokens[7:]
    )
    assert evaluate_expression(spark, to_category_string("x"), [3, None], "long") == [
        "3",
        "nan",
    ]


def test_escapes_special_characters_in_column_names_and_literals(spark):
    text = "a.b `c` 'd' \"e\" \\n ${spark.master} \U0001f600"
    df = spark.range(1).toDF(text)
    actual_df = df.select(
        column(text), expr(sql_text(text)), array_literal([text], "string")
    )
    assert tuple(actual_df.first()) == (0, text, [text])


def test_numeric_parsing_is_strict(spark):
    tokens = ["+5", "-007", str(2**63 - 1), str(2**63), "5.", ".5", "1E-2"]
    assert (
        evaluate_expression(spark, parse_long("x"), tokens, "string")
        == [5, -7, 2**63 - 1] + [None] * 4
    )
    assert evaluate_expression(spark, parse_double("x"), tokens, "string") == [
        float(token) for token in tokens
    ]
    # Synthetic malformed numbers.
    malformed = [
        "",
        " 1",
        "1 ",
        "1\n",
        "1d",
        "0x1",
        ".",
        "e3",
        "1e",
        "NaN",
        "inf",
        "٣",
        "1_0",
    ]
    for parse in (parse_long, parse_double):
        assert evaluate_expression(spark, parse("x"), malformed, "string") == [
            None
        ] * len(malformed)


# Synthetic CSV lines with malformed quoting.
@pytest.mark.parametrize("line", ['"open', 'a"b,c', '"a"b,c', 'a, "b"', '"a""', '"'])
def test_parse_csv_fields_returns_null_for_malformed_quoting(spark, line):
    assert evaluate_expression(spark, parse_csv_fields("x"), [line], "string") == [None]


@settings(max_examples=15, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text('ab ,"\\é\U0001f600'), min_size=2, max_size=6), min_size=20
    )
)
def test_parse_csv_fields_round_trips_csv_writer_output(spark, records):
    records = [*records, ["x", '",' * 40_000]]
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    assert (
        evaluate_expression(
            spark, parse_csv_fields("x"), buffer.getvalue().splitlines(), "string"
        )
        == records
    )


def test_format_six_decimals_matches_printf_on_ties_and_across_magnitudes(spark):
    rng = np.random.default_rng(0)
    steps = np.arange(1, 4000)
    values = np.concatenate(
        [
            steps / 640,
            steps * -5e-7,
            1e9 + steps / 128,
            rng.normal(size=5000) * 10.0 ** rng.integers(-9, 25, 5000),
            np.frombuffer(rng.bytes(8 * 200)),
            [
                0.0,
                0.9999995,
                0.99999951,
                2.0**62,
                2.0**63,
                1e23,
                5e-324,
                np.finfo(float).max,
            ],
            [INF, -INF, NAN],
        ]
    ).tolist()
    assert evaluate_expression(spark, format_six_decimals("x"), values, "double") == [
        f"{v:f}" for v in values
    ]

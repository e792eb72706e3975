"""Test text, number and payload functions against Python equivalents on fixed and generated input."""

import csv
import json
import math
import random
import statistics
from datetime import UTC, date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sproutline.functions import numbers, payloads, text
from sproutline.operators.wide_tables import make_unique_names
from sproutline.sources.tables import create_small_df
from tests.odd_tables import NO_BREAK_SPACE, SMILE, WIDE_SPACE


def apply_column_function(spark, column_fn, values, data_type="string"):
    df = create_small_df(spark, enumerate(values), f"place int, value {data_type}")
    return [
        row[1]
        for row in sorted(df.select("place", column_fn(F.col("value"))).collect())
    ]


def assert_maps_to_expected(spark, column_fn, cases, data_type="string"):
    assert (
        dict(zip(cases, apply_column_function(spark, column_fn, cases, data_type)))
        == cases
    )


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def either_mode(spark, request):
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield spark
    spark.conf.unset("spark.sql.ansi.enabled")


def test_trim_removes_only_leading_and_trailing_unicode_whitespace(spark):
    zero_width_space = chr(0x200B)
    cases = {
        f"{NO_BREAK_SPACE}\t a b\r\n{WIDE_SPACE}": "a b",
        zero_width_space: zero_width_space,
        " ": "",
    }
    assert_maps_to_expected(spark, text.trim, cases | {None: None})


@settings(max_examples=15, deadline=None, database=None)
@given(st.lists(st.text(f"abZéÉñÖİσΣя '-3_\n{SMILE}"), min_size=30, max_size=60))
def test_title_case_matches_python(spark, texts):
    assert apply_column_function(spark, text.title_case, texts) == [
        value.title() for value in texts
    ]


def test_title_case_adds_no_word_boundary_for_dotted_capital_i_near_sigma(spark):
    texts = ["İSΣ", "AİΣ", "AΣİ", f"{SMILE}İS AΣ'B AΣ"]
    assert apply_column_function(spark, text.title_case, texts) == [
        value.title() for value in texts
    ]


def test_clean_label_and_zero_pad(spark):
    assert_maps_to_expected(
        spark, text.clean_label, {"_new_HAVEN ": "New Haven", "": "", None: None}
    )
    assert_maps_to_expected(
        spark,
        lambda code: text.zero_pad(code, 3),
        {"7": "007", "1234": "1234", None: None},
    )


def test_number_parsing(either_mode):
    valid_cases = {
        "12": 12.0,
        f" -1.5e2{NO_BREAK_SPACE}": -150.0,
        ".5": 0.5,
        "5.": 5.0,
        "+0\n": 0.0,
    }
    invalid_inputs = (
        "1,234",
        "",
        None,
        "NaN",
        "Infinity",
        "1e999",
        "12d",
        "0x10",
        "1 2",
        ".",
        "\N{ARABIC-INDIC DIGIT ONE}",
    )
    assert_maps_to_expected(
        either_mode, text.to_number, valid_cases | dict.fromkeys(invalid_inputs)
    )
    assert_maps_to_expected(
        either_mode, text.to_money, {"$1,234.50": 1234.5, "-$5": -5.0, "$": None}
    )
    integer_cases = {
        " +007 ": 7,
        "-999999999": -999999999,
        "1000000000": None,
        "1.0": None,
        "1e2": None,
    }
    assert_maps_to_expected(either_mode, text.to_whole_number, integer_cases)


def test_date_parsing(either_mode):
    valid_cases = {
        "2/29/2016": date(2016, 2, 29),
        " 03/04/2015 ": date(2015, 3, 4),
        "2015-12-31": date(2015, 12, 31),
    }
    invalid_inputs = (
        "2/29/2015",
        "13/1/2015",
        "1/1/15",
        "2015-1-1",
        "2015",
        "0",
        "#VALUE!",
        "1/1/0000",
        None,
    )
    assert_maps_to_expected(
        either_mode, text.to_typed_date, valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_rounding_and_missing_estimates(either_mode):
    assert_maps_to_expected(
        either_mode, numbers.truncate, {2.9: 2.0, -2.9: -2.0, 1e300: 1e300}, "double"
    )
    assert_maps_to_expected(
        either_mode, numbers.ceiling, {2.1: 3.0, -2.9: -2.0, 1e300: 1e300}, "double"
    )
    estimates = [0.0, -666666666.0, math.nan, None]
    cleaned_estimates = apply_column_function(
        either_mode, numbers.known_estimate, estimates, "double"
    )
    assert cleaned_estimates == [0.0, None, None, None]


def test_utc_date_ignores_the_session_time_zone(spark):
    timestamps = [
        datetime(2021, 3, 7, 23, 59, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 59, tzinfo=UTC),
    ]
    assert apply_column_function(spark, numbers.utc_date, timestamps, "timestamp") == [
        ts.date() for ts in timestamps
    ]


def test_seeded_normal_is_standard_normal_and_independent_across_seeds(spark):
    samples_df = spark.range(40_000).select(
        numbers.seeded_normal(1, "id"), numbers.seeded_normal(2, "id")
    )
    seed1_samples, seed2_samples = zip(*samples_df.collect())
    assert statistics.fmean(seed1_samples) == pytest.approx(0, abs=0.02)
    assert statistics.pstdev(seed1_samples) == pytest.approx(1, abs=0.02)
    assert statistics.fmean(
        abs(sample) > 1.96 for sample in seed1_samples
    ) == pytest.approx(0.05, abs=0.005)
    assert statistics.correlation(seed1_samples, seed2_samples) == pytest.approx(
        0, abs=0.02
    )


def test_csv_fields_matches_python_including_malformed_quoting(spark):
    rng = random.Random(1)
    lines = [
        "".join(rng.choices('a ,,""\\é', k=rng.randint(1, 12))) for _ in range(3000)
    ]
    lines += ['"two\nlines",x', '"' + 'a""' * 50_000 + '",end']
    csv.field_size_limit(10**6)
    expected = [[field or None for field in next(csv.reader([line]))] for line in lines]
    assert apply_column_function(spark, payloads.csv_fields, [*lines, "", None]) == [
        *expected,
        [None],
        None,
    ]


def test_json_validation_matches_python(spark):
    valid_json = '{"a": [1, 2.5e3, null, {"b": "x\\"y"}], "a": true}'
    documents = [valid_json[:end] for end in range(len(valid_json) + 1)]
    documents += [
        "null",
        " 12 ",
        '"text"',
        "{'a': 1}",
        '{"a": 1} x',
        '{"a": 1}]',
        "1,2",
        "[1,]",
        "01",
        "<p>",
    ]

    def is_valid_json(document):
        try:
            json.loads(document)
        except ValueError:
            return False
        return True

    assert apply_column_function(spark, payloads.is_json, [*documents, None]) == [
        *map(is_valid_json, documents),
        False,
    ]
    assert_maps_to_expected(
        spark,
        payloads.is_json_object,
        {" {}": True, "[]": False, "null": False, '"{"': False},
    )


def test_make_unique_names_is_case_insensitive():
    assert make_unique_names(["town", "Town", "x", "town"]) == [
        "town",
        "Town (2)",
        "x",
        "town (3)",
    ]

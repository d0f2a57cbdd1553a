"""Tests for coercing string columns to typed values and formatting them back as strings."""

import math
from decimal import Decimal
from random import Random

import pytest
from pyspark.sql import functions as F

from fleet_alarms.operators.coercion import as_text, coerce
from fleet_alarms.sources.tables import create_local_df
from tests.compare import assert_same_rows, collect_sorted_rows

NUMBER_TYPES = ("int", "long", "double", "decimal")

# Input string, expected value for each of the `NUMBER_TYPES`, and how many of those fall back to a default.
NUMBER_CASES = [
    ("12", 12, 12, 12.0, 12, 0),
    ("+007", 7, 7, 7.0, 7, 0),
    (" 12 ", 0, 0, 12.0, 12, 2),
    ("12\n", 0, 0, 12.0, 12, 2),
    ("1.5d", 0, 0, 1.5, Decimal("1.5"), 2),
    ("-.5E1", 0, 0, -5.0, -5, 2),
    ("5e-19", 0, 0, 5e-19, Decimal("1e-18"), 2),
    ("2147483648", 0, 2**31, 2.0**31, 2**31, 1),
    ("9007199254740993", 0, 2**53 + 1, 2.0**53, 2**53, 1),
    (
        "282879384806159000",
        0,
        282879384806159000,
        2.82879384806159e17,
        282879384806159000,
        1,
    ),
    ("1e20", 0, 0, 1e20, 0, 3),
    ("NaN", 0, 0, math.nan, 0, 3),
    ("-Infinity", 0, 0, -math.inf, 0, 3),
    *(
        (text, 0, 0, 0.0, 0, 4)
        for text in ("", "nan", "inf", "1,5", "12 km", "0x10", "١٢")
    ),
    (None, None, None, None, None, 0),
]

TIME_CASES = {
    "2019-01-17T12:25:50Z": 1547727950000,
    "2019-01-17T12:25:50": 1547727950000,
    "2019-01-17T20:25:50.123999999+08:00": 1547727950123,
    "2019-01-17 12:25:50": 1547727950000,
    "2019-01-17 12:25:50 123": 1547727950123,
    "2019-01-17": 1547683200000,
    "1969-12-31T23:59:59.9995Z": -1,
    **dict.fromkeys(
        [
            "2019-01-17 12:25:50.123",
            " 2019-01-17",
            "12:25:50",
            "2019-02-29",
            "2019-01-17T24:00:00",
            "",
        ],
        0,
    ),
    None: None,
}


def test_coerces_numeric_strings(spark):
    text_df = create_local_df(spark, [row[:1] for row in NUMBER_CASES], "text STRING")
    typed_df = coerce(
        text_df.withColumns(dict.fromkeys(NUMBER_TYPES, F.col("text"))),
        {dtype: dtype for dtype in NUMBER_TYPES},
    )
    assert_same_rows(collect_sorted_rows(typed_df), NUMBER_CASES, rel_tol=0)


def test_coerces_timestamp_strings(spark):
    text_df = create_local_df(
        spark, [(text, text) for text in TIME_CASES], "text STRING, time STRING"
    )
    assert (
        dict(
            coerce(text_df, {"time": "instant"})
            .select("text", F.unix_millis("time"))
            .collect()
        )
        == TIME_CASES
    )


def test_unknown_type_is_rejected(spark):
    with pytest.raises(ValueError, match="float"):
        coerce(create_local_df(spark, [], "x STRING"), {"x": "float"})


def test_doubles_are_formatted_with_shortest_representation(spark):
    text_by_value = {
        float(text): text
        for text in ("12.0", "0.001", "1.0E-4", "1.0E7", "4.25E8", "2.0E23", "-1.0E23")
    }
    doubles_df = create_local_df(
        spark, [(value, value) for value in text_by_value], "value DOUBLE, text DOUBLE"
    )
    assert dict(as_text(doubles_df, ["text"]).collect()) == text_by_value


def test_typed_columns_round_trip_through_strings(spark):
    rng = Random(3)
    rows = [
        (
            rng.randint(-(2**31), 2**31 - 1),
            rng.randint(-(2**63), 2**63 - 1),
            rng.uniform(-1, 1) * 10.0 ** rng.randint(-300, 300),
            Decimal(rng.randint(-(10**12), 10**12)) / 1000,
            rng.randint(-(10**12), 10**13),
        )
        for _ in range(300)
    ]
    schema = (
        "int INT, long BIGINT, double DOUBLE, decimal DECIMAL(38,18), instant BIGINT"
    )
    typed_df = create_local_df(spark, [*rows, [None] * 5], schema).withColumn(
        "instant", F.timestamp_millis("instant")
    )
    text_df = as_text(typed_df, typed_df.columns)

    assert {dtype for _, dtype in text_df.dtypes} == {"string"}
    assert collect_sorted_rows(
        coerce(text_df, {dtype: dtype for dtype in typed_df.columns}), *typed_df.columns
    ) == collect_sorted_rows(typed_df)

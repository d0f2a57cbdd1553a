"""Tests for decoding raw lines. All input lines, including the malformed ones, are synthetic."""

import pytest

from fleet_alarms.operators.decode import decode_alarm_lines, decode_lines
from fleet_alarms.operators.records import extract_alarms
from tests.builders import T0, A, B, make_lines_df
from tests.compare import collect_sorted_rows

MALFORMED_LINES = [
    "",
    "   ",
    "KEEPALIVE",
    "null",
    "7",
    '[{"vin":"a"}]',
    '{"vin":"a"',
    '{"vin":"a",}',
    '{"vin":"a"}{"vin":"b"}',
    '{"vin":"a"},{"vin":"b"}',
    '{"vin":"a"} x',
    '{"vin":"a"}]',
    '{"vin":"a"},{"vin":"0"}]}',
    '{"vin":"a\\q,"ts":1}',
    '{"vin":"a","ts":NaN}',
    '{vin:"a"}',
    '{"vin":1,2:3}',
    '{"vin":01}',
]

# For each field, a mapping from raw JSON text to the expected decoded value.
FIELD_FORMAT_CASES = {
    "vin": {
        '" a "': " a ",
        "''": "",
        "'it\\'s \"x\"'": 'it\'s "x"',
        '"\\u0051EV"': "QEV",
        '"a:1e3,"': "a:1e3,",
        "null": None,
        **{text: text for text in ("12", "1.50", "1e3", "-0", "true", '{"vin":7}')},
    },
    "ts": {
        "12": 12,
        '"12"': 12,
        "-12.9": -12,
        "1741564800000.9": 1741564800000,
        "1741564800000.9999": 1741564800000,
        "1.7415648000009999e12": 1741564800000,
        "1e3": 1000,
        "-0.0120E+4": -120,
        "0e99999999999": 0,
        "5e-99999999999": 0,
        "9223372036854775807": 2**63 - 1,
        "9223372036854775808": None,
        "1e19": None,
        "1e2000000000": None,
        "true": None,
        '"no fix"': None,
        "[1]": None,
    },
    "veh_odo": {
        **{"3": 3.0, '"-2.5"': -2.5, "4.2e8": 4.2e8, "0." + "5" * 1200: 5 / 9},
        **dict.fromkeys(['""', '"NaN"', "1e999", "{}", "9" * 1200]),
    },
    A: {
        "1": 1,
        '"1"': 1,
        "true": 1,
        " 1.5 ": 1,
        "0.1e1": 1,
        '"\\u0031"': 1,
        "false": 0,
        "-0.9": 0,
        "0.99999999999999999": 0,
        '"1.99999999999999999"': 1,
        "255": 255,
        "2147483647": 2**31 - 1,
        "2147483648": None,
        '"n/a"': None,
    },
}


def test_malformed_lines_are_preserved_in_corrupt_record(spark):
    decoded_rows = (
        decode_lines(make_lines_df(spark, *MALFORMED_LINES)).orderBy("seq").collect()
    )
    assert [(row.corrupt_record, row.vin, row.ts) for row in decoded_rows] == [
        (line, None, None) for line in MALFORMED_LINES
    ]


@pytest.mark.parametrize("field", FIELD_FORMAT_CASES)
def test_fields_are_decoded_independently(spark, field):
    raw_lines = [
        f"{{\"{field}\":{text},'{B}':1}}" for text in FIELD_FORMAT_CASES[field]
    ]
    decoded_rows = (
        decode_lines(make_lines_df(spark, *raw_lines)).orderBy("seq").collect()
    )
    assert [row[field] for row in decoded_rows] == list(
        FIELD_FORMAT_CASES[field].values()
    )
    assert {(row[B], row.corrupt_record) for row in decoded_rows} == {(1, None)}


def test_uses_last_top_level_field_with_exact_name(spark):
    padding = "x" * 70_000
    line = f' {{"ts":1,"VIN":"a","relay":{{"vin":"b"}},"note":"\\"vin\\":\\"{padding}\\"","error":"e","ts":2}}\t'
    assert collect_sorted_rows(
        decode_lines(make_lines_df(spark, line)), "vin", "ts", "corrupt_record"
    ) == [(None, 2, None)]


def test_prefilter_skips_only_alarm_free_lines(spark):
    key_variants = (f'"{A}"', f"'{A}' ", f'"\\u0061{A[1:]}"')
    lines_df = make_lines_df(
        spark,
        *(
            f'{{"vin":"a","ts":{T0},{key}:{text}}}'
            for key in key_variants
            for text in FIELD_FORMAT_CASES[A]
        ),
    )
    assert collect_sorted_rows(
        extract_alarms(decode_alarm_lines(lines_df)), "seq"
    ) == collect_sorted_rows(extract_alarms(decode_lines(lines_df)), "seq")
    assert decode_alarm_lines(
        make_lines_df(spark, f'{{"{A}":0,"ts":{T0},"{B}":false}}')
    ).isEmpty()


def test_unknown_field_names_have_no_length_limit(spark):
    raw_lines = [
        f'{{"vin":"{"v" * 60_000}","{"n" * length}" :1,"ts":2}}'
        for length in (50_000, 50_001, 60_000)
    ]
    assert (
        collect_sorted_rows(
            decode_lines(make_lines_df(spark, *raw_lines)),
            "vin",
            "ts",
            "corrupt_record",
        )
        == [("v" * 60_000, 2, None)] * 3
    )

"""Parse the fields of a JSON object as strings, then cast each field independently."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleet_alarms.functions.parse import DECIMAL_NUMBER, matches

_OPTIONS = {
    "allowSingleQuotes": "true",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}

STRING = r"""(?:"(?:[^"\\]++|\\.)*+"|'(?:[^'\\]++|\\.)*+')"""
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"

# Spark's parser re-serializes unquoted numbers via a double. This can alter numbers with many digits or an
# exponent, and any numeric VIN. A Unicode escape could also hide the `vin` field name.
_LONG_NUMBER = r":\s*+-?\d(?:[\d.]{15}|[\d.]*+[eE])"
_NUMERIC_VIN = r"""(?:vin|VIN)['"]\s*+:\s*+[\d-]"""

# Maximum field name length accepted by Spark's parser.
_MAX_NAME = 50_000


def parse_line(line: Column, object_type: str) -> Column:
    """Parse a JSON line for `extract_object`, which references the result twice.

    `from_json` stops after the first value, so it would read two concatenated records as just the first. To
    detect this, the line is wrapped in an array, followed by a sentinel that the line itself cannot contain.
    """
    wrapped = F.concat(
        F.lit('{"values":['),
        _sanitize_line(line),
        F.lit(',{"vin":"'),
        _line_sentinel(line),
        F.lit('"}]}'),
    )
    return F.from_json(wrapped, f"values ARRAY<{object_type}>, error STRING", _OPTIONS)


def extract_object(parsed: Column, line: Column) -> Column:
    """Return the parsed struct or map, or null if parsing failed or the sentinel is not the second element."""
    values = parsed["values"]
    return F.when(
        parsed["error"].isNull() & (F.get(values, 1)["vin"] == _line_sentinel(line)),
        F.get(values, 0),
    )


def is_object(text: Column) -> Column:
    """Check whether a string is exactly one JSON object."""
    parsed_array = F.array(parse_line(text, "STRUCT<vin: STRING>"))
    return F.exists(
        parsed_array, lambda parsed: extract_object(parsed, text).isNotNull()
    )


def vin_text(text: Column, line: Column) -> Column:
    """Return the VIN string, or the JSON text of a non-string VIN. Arrays and objects get no added quotes."""
    raw_vin = F.from_json(line, "vin STRING", _OPTIONS)["vin"]
    return F.coalesce(
        F.when(text.startswith("[") | text.startswith("{"), raw_vin), text
    )


def finite_number(text: Column) -> Column:
    """Parse a finite decimal number as a double, returning null for any other input."""
    value = text.try_cast("double")
    return F.when(matches(text, DECIMAL_NUMBER) & (F.abs(value) < float("inf")), value)


def whole_number(text: Column) -> Column:
    """Truncate a number toward zero to a long, using string operations because a double would round."""
    mantissa = F.regexp_extract(text, r"[\d.]+", 0)
    digits = F.regexp_replace(mantissa, r"^[0.]+|\.", "")
    exponent = F.coalesce(
        F.regexp_extract(text, r"[eE](.+)", 1).try_cast("double"), F.lit(0.0)
    )
    n_int_digits = (
        F.length(digits)
        - F.length(F.regexp_extract(mantissa, r"\.(\d*)", 1))
        + exponent
    )
    int_part = F.concat(
        F.regexp_extract(text, "^-?", 0),
        F.rpad(digits, n_int_digits.try_cast("int"), F.lit("0")),
    )
    return (
        F.when(matches(text, r"[+-]?\d++(\.\d*+)?"), F.substring_index(text, ".", 1))
        .when(text.isNull() | ~matches(text, DECIMAL_NUMBER), None)
        .when((digits == "") | (n_int_digits <= 0), "0")
        .when(n_int_digits <= 19, int_part)
        .try_cast("bigint")
    )


def flag_value(text: Column) -> Column:
    """Parse a flag from a boolean, or from a number that fits in an int when truncated toward zero."""
    int_value = F.when(text.isNotNull(), whole_number(text).try_cast("int"))
    return (
        F.when(text.isin("0", "false", "0.0"), 0)
        .when(text.isin("1", "true"), 1)
        .otherwise(int_value)
    )


def _line_sentinel(line: Column) -> Column:
    return F.xxhash64(line).cast("string")


def _sanitize_line(line: Column) -> Column:
    """Quote numbers and replace oversized field names in the rare lines Spark's parser would alter or reject."""
    long_name_regex = rf"(?s)(?=.{{{_MAX_NAME}}})(['\"])(?:(?!\2)[^\\]|\\.){{{_MAX_NAME},}}+\2(?=\s*:)"
    shortened = F.regexp_replace(
        line, rf"""\G((?:[^"']++|(?!{long_name_regex}){STRING})*+){STRING}""", '$1"..."'
    )
    cleaned = F.when(F.octet_length(line) > _MAX_NAME, shortened).otherwise(line)
    quoted = F.regexp_replace(
        cleaned,
        rf"""\G((?:[^"'\d-]++|{STRING})*+)({_NUMBER})(?=\s*+[,}}\]])""",
        '$1"$2"',
    )
    return F.when(
        line.rlike(_LONG_NUMBER) | line.rlike(_NUMERIC_VIN) | line.contains("\\u"),
        quoted,
    ).otherwise(cleaned)

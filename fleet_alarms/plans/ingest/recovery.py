"""Recover records from rejected feed lines."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleet_alarms.functions.alarms import flag_mask
from fleet_alarms.functions.evaluation import prevent_inlining
from fleet_alarms.functions.json_text import STRING, is_object
from fleet_alarms.functions.validity import is_plausible_time
from fleet_alarms.model import DEFAULT_RULES, TrackingRules
from fleet_alarms.operators.decode import (
    KNOWN_FIELDS,
    decode_lines,
    last_field,
    with_json_object,
)
from fleet_alarms.sources.stored import overwrite_table
from fleet_alarms.sources.tables import read_lines
from fleet_alarms.sources.workspace import materialize, new_folder


def repair_lines(
    rejected: DataFrame, rules: TrackingRules = DEFAULT_RULES
) -> DataFrame:
    """Repair each line and add its decoded fields, the repairs applied (`mends`) and a `recovered` flag.

    A line that is not a JSON object is replaced by its longest suffix that is one (`spliced`), or else by its longest
    prefix before a comma that forms one with a closing brace (`cut`). A missing `vin` then falls back to `VIN`
    (`renamed`), and an out-of-range timestamp is reinterpreted as `seconds` or `micros` if that brings it in range.
    """
    line, ts = F.col("raw_line"), F.col("ts")
    needs_prefix_repair = ~F.col("is_object") & F.col("ending").isNull()
    json_lines = (
        rejected.withColumn("is_object", prevent_inlining(is_object(line)))
        .withColumn(
            "ending",
            prevent_inlining(F.when(~F.col("is_object"), _longest_json_suffix(line))),
        )
        .withColumn(
            "beginning",
            prevent_inlining(F.when(needs_prefix_repair, _longest_json_prefix(line))),
        )
        .withColumns(
            {"received_line": line, "raw_line": F.coalesce("ending", "beginning", line)}
        )
    )
    decoded = with_json_object(decode_lines(json_lines), "MAP<STRING, STRING>")
    ts_conversions = {
        "seconds": F.try_multiply(ts, F.lit(1000)),
        "micros": F.expr("ts DIV 1000"),
    }
    rescaled = {
        label: F.when(
            ~is_plausible_time(rules) & is_plausible_time(rules, value), value
        )
        for label, value in ts_conversions.items()
    }
    fallback_vin = F.when(F.col("vin").isNull(), last_field("VIN"))
    repairs = {
        "spliced": F.col("ending"),
        "cut": F.col("beginning"),
        "renamed": fallback_vin,
        **rescaled,
    }
    repaired = decoded.withColumns(
        {
            "mends": F.concat_ws(
                ",",
                *(F.when(value.isNotNull(), label) for label, value in repairs.items()),
            ),
            "vin": F.coalesce("vin", fallback_vin),
            "ts": F.coalesce(*rescaled.values(), ts),
            "raw_line": F.col("received_line"),
        }
    )
    return repaired.select(
        *rejected.columns,
        _is_valid_record(rules).alias("recovered"),
        "mends",
        *KNOWN_FIELDS,
    )


def quarantine_recovery(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: TrackingRules = DEFAULT_RULES,
) -> DataFrame:
    """Write repaired feed lines to the `recovered` table and unrecoverable ones to `quarantine`."""
    output_dir = output_dir or new_folder(spark, "recovery")
    lines = read_lines(spark, data_dir)
    repaired = materialize(
        repair_lines(
            decode_lines(lines).filter(~_is_valid_record(rules)).select(lines.columns),
            rules,
        )
    )
    recovered = overwrite_table(
        repaired.filter("recovered").drop("raw_line", "recovered"),
        f"{output_dir}/recovered",
    )
    quarantine = overwrite_table(
        repaired.filter("NOT recovered").select(lines.columns),
        f"{output_dir}/quarantine",
    )
    n_alarms = F.bit_count(flag_mask()).alias("n_alarms")
    recovered_summary = recovered.select(
        "seq", F.lit(True).alias("recovered"), "mends", "vin", "ts", "veh_odo", n_alarms
    )
    return recovered_summary.unionByName(
        quarantine.selectExpr("seq", "false AS recovered"), allowMissingColumns=True
    )


def _is_valid_record(rules: TrackingRules) -> Column:
    return F.col("vin").isNotNull() & F.col("ts").isNotNull() & is_plausible_time(rules)


def _longest_json_suffix(line: Column) -> Column:
    def build_suffix(n_braces: Column) -> Column:
        return F.concat(
            F.lit("{"), F.call_function("substring_index", line, F.lit("{"), -n_braces)
        )

    return F.when(
        line.rlike(r"\}\s*+\z"),
        _longest_json_object(F.regexp_count(line, F.lit(r"\{")), build_suffix),
    )


def _longest_json_prefix(line: Column) -> Column:
    def build_prefix(n_commas: Column) -> Column:
        return F.concat(
            F.call_function("substring_index", line, F.lit(","), n_commas), F.lit("}")
        )

    # Skip commas inside a string left unterminated by truncation; they cannot yield a valid object.
    complete_tokens = F.regexp_extract(
        line, rf"""(?s)\A\s*+\{{(?:[^"']++|{STRING})*+""", 0
    )
    return _longest_json_object(
        F.regexp_count(complete_tokens, F.lit(",")), build_prefix
    )


def _longest_json_object(
    n_candidates: Column, build_candidate: Callable[[Column], Column]
) -> Column:
    """Return the first JSON object among candidates `n_candidates` down to 1, without parsing the rest."""

    def try_candidate(acc: Column, index: Column) -> Column:
        return F.coalesce(
            acc,
            F.when(
                index > 0,
                F.get(F.filter(F.array(build_candidate(index)), is_object), 0),
            ),
        )

    return F.aggregate(
        F.sequence(n_candidates, F.lit(0), F.lit(-1)),
        F.lit(None).cast("string"),
        try_candidate,
    )

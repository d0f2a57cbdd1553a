"""Helpers for order-insensitive result comparison and query plan inspection."""

import io
import math
from collections.abc import Callable, Iterable, Sequence
from contextlib import redirect_stdout
from datetime import datetime
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from fleet_alarms.plain_sql import with_shared_ctes


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a self-contained query in DuckDB, with the input tables registered as views."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')"
            )
        return connection.sql(query).to_arrow_table()


def query_rows(query: str, data_dir: str) -> list[tuple]:
    """Run a query that uses the shared CTEs and return its rows."""
    return _arrow_to_rows(run_sql(with_shared_ctes(query), data_dir))


def collect_sorted_rows(result: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows in a deterministic order, optionally selecting only the given columns."""
    return _sort_rows(
        tuple(row) for row in result.select(*(columns or result.columns)).collect()
    )


def assert_same_rows(
    actual: Iterable[Sequence], expected: Iterable[Sequence], rel_tol: float = 1e-9
) -> None:
    """Assert that the rows match in any order, counting duplicates. Floats are compared with a tolerance."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for row, expected_row in zip(actual, expected, strict=False):
        assert row == expected_row or all(
            _values_equal(*pair, rel_tol)
            for pair in zip(row, expected_row, strict=True)
        ), f"got {row}, expected {expected_row} ({len(actual)} and {len(expected)} rows)"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(result: DataFrame, query: str, data_dir: str) -> None:
    """Assert that the result has the same columns and rows as the SQL query."""
    expected = run_sql(query, data_dir)
    assert result.columns == expected.column_names
    assert_same_rows(_arrow_to_rows(result.toArrow()), _arrow_to_rows(expected))


def plan_of(result: DataFrame) -> str:
    """Return the formatted physical plan, which only covers the lineage since the last checkpoint."""
    with redirect_stdout(io.StringIO()) as buffer:
        result.explain("formatted")
    return buffer.getvalue()


def capture_physical_plans(job: Callable, spark: SparkSession, data_dir: str) -> str:
    """Run a job and return the physical plans of its result and of every DataFrame it checkpoints."""
    df_class = type(spark.range(0))
    with patch.object(
        df_class, "checkpoint", autospec=True, side_effect=df_class.checkpoint
    ) as checkpoint_spy:
        result = job(spark, data_dir)
    return "".join(
        map(
            plan_of, [result, *(call.args[0] for call in checkpoint_spy.call_args_list)]
        )
    )


def _arrow_to_rows(table: pa.Table) -> list[tuple]:
    def strip_tz(value: object) -> object:
        return value.replace(tzinfo=None) if isinstance(value, datetime) else value

    return list(
        zip(
            *(
                [strip_tz(value) for value in column.to_pylist()]
                for column in table.columns
            ),
            strict=True,
        )
    )


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        exact = [
            (value is not None, value)
            for value in row
            if not isinstance(value, float | None)
        ]
        return (
            [value is None for value in row],
            exact,
            [f"{value:.6e}" for value in row if isinstance(value, float)],
        )

    return sorted(map(tuple, rows), key=sort_key)


def _values_equal(actual: object, expected: object, rel_tol: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=rel_tol, abs_tol=1e-12) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return actual == expected

"""Reference implementations of the jobs in plain DuckDB SQL, not designed to scale.

The queries serve as executable documentation, and the tests validate the Spark jobs against them. They
reference the input tables by name, and may use the CTEs defined in `shared_terms.sql`.
"""

import inspect
from collections.abc import Callable
from pathlib import Path

_SHARED_CTES_PATH = Path(__file__).with_name("shared_terms.sql")


def load_job_sql(job: Callable) -> str | None:
    """Load the query from `<job name>.sql` in the job's directory, or return None if there is no such file."""
    sql_path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return with_shared_ctes(sql_path.read_text()) if sql_path.exists() else None


def with_shared_ctes(query: str) -> str:
    """Prepend the shared CTEs to a query.

    A query that defines its own `telemetry` uses the `$shared_terms` placeholder to mark where the CTEs
    should be redefined on top of it.
    """
    return f"$shared_terms\nSELECT * FROM (\n{query}\n)".replace(
        "$shared_terms", _SHARED_CTES_PATH.read_text()
    )

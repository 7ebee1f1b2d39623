"""Brute-force reference implementations of the jobs in plain DuckDB SQL, used as test oracles."""

from collections.abc import Callable
from importlib.resources import files


def load_plain_sql(job: Callable) -> str | None:
    """Load a job's reference query for its default settings, or None if it has no unique result.

    The query is stored in `sql/` next to the job's module, and may use the definitions in
    `plans/sql/shared_terms.sql`. The input tables must be registered under their own names.
    """
    query_path = (
        files(job.__module__.rpartition(".")[0]) / "sql" / f"{job.__name__}.sql"
    )
    if not query_path.is_file():
        return None
    shared_path = files("steadyfit.plans") / "sql" / "shared_terms.sql"
    return f"{shared_path.read_text()}SELECT * FROM (\n{query_path.read_text()})"

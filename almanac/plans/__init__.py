"""Runnable jobs: each function takes (spark, tables_dir), reads the stored tables it
needs, runs the operators and, for jobs that store results, writes them under the
session's checkpoint folder before returning the result as a DataFrame."""

from pathlib import Path

_HERE = Path(__file__).resolve().parent


def reference_sql(name: str) -> str | None:
    """DuckDB SQL stating the result of job ``name`` over the raw tables, when one exists.

    These files are the independent statement of each result that the tests check
    the Spark jobs against.
    """
    path = _HERE / f"{name}.sql"
    return path.read_text() if path.exists() else None


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))

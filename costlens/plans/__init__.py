"""Runnable jobs: each is ``job(spark, base_dir, ...)`` over the raw tables in ``base_dir``."""

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    """Reference SQL (DuckDB dialect) stating what each job returns, keyed by job name.

    The statements read the raw tables as views named after them. They are
    used by the test-suite to check the Spark jobs on small data.
    """
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}

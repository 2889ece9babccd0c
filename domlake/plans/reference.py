"""Reference SQL (DuckDB dialect) stating what each exactly-defined job returns.

Each ``sql/<job>.sql`` is a query over the tables registered as views under
their own names (house_snapshots, house_archives, house_mart).  They share
the CTEs of ``sql/cleaned_rows.sql`` (latest loads, cleaning, fitting),
written independently of the Spark code: the year rules as leftmost
regular-expression alternations rather than digit windows.  Tests run the
jobs and these queries on the same tables and compare the results.
"""

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
SHARED = "cleaned_rows"


def reference_names():
    """Jobs that have reference SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem != SHARED)


def _strip_comments(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))


def reference_sql(name: str) -> str:
    """The full DuckDB query for job ``name``."""
    shared = _strip_comments((SQL_DIR / f"{SHARED}.sql").read_text())
    body = (SQL_DIR / f"{name}.sql").read_text().strip().rstrip(";")
    return f"WITH {shared}\nSELECT * FROM (\n{body}\n) AS result"

"""Reference SQL (DuckDB dialect) that states the result of some jobs by brute force.

The statements read tables registered under their own names and serve as an
independent statement of what a job returns; the test suite compares the jobs with them.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")
# Statements that others embed as sub-queries.
FRAGMENTS = ("title_tokens", "cleaned_marketplace", "cleaned_search", "build_market_catalog")


def load_sql(name: str) -> str:
    """The statement ``sql/<name>.sql`` with shared fragments substituted."""
    text = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    for fragment in FRAGMENTS:
        marker = "{" + fragment + "}"
        if marker in text:
            text = text.replace(marker, _strip_comments(load_sql(fragment)))
    return text


def _strip_comments(sql: str) -> str:
    return "\n".join(line for line in sql.splitlines() if not line.lstrip().startswith("--"))


def available() -> list[str]:
    return sorted(p.stem for p in _SQL_DIR.glob("*.sql") if p.stem != "title_tokens")

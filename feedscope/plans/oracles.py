"""Reference SQL (DuckDB dialect) for the queries whose result SQL can state exactly.

Each ``<query>.sql`` file beside the plans computes that query from the raw
tables registered as views under their table names. Queries that depend on
strict JSON validation or HTML5 character references have no entry: DuckDB's
JSON reader is lenient and SQL has no reference table for HTML5 entities;
those are checked against plain-Python versions in the tests instead.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    out = {}
    for entry in resources.files("feedscope.plans").iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))

"""Reference SQL (DuckDB dialect) stating what some reports return.

Each ``<name>.sql`` file beside the plans states one report in plain SQL
over the landing tables, registered as views under their own names. Files
that begin with a comma continue the silver prelude
(``silver_current_rows.sql``), which defines the silver tables as CTEs.
Tests run these statements and compare them with the Spark plans.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent
PRELUDE = "silver_current_rows"


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.stem != PRELUDE)


def statement(name: str) -> str:
    """The complete SQL statement for ``name``."""
    body = (_HERE / f"{name}.sql").read_text()
    code = "\n".join(line for line in body.splitlines() if not line.lstrip().startswith("--"))
    if code.lstrip().startswith(","):
        return (_HERE / f"{PRELUDE}.sql").read_text() + "\n" + body
    return body

"""Reference SQL for queries whose result SQL can state exactly.

Each ``sql/<query>.sql`` file is DuckDB SQL over the input tables, registered
as views under their own names (``loan_records``, ``member_exclusions``,
``score_policies``, ``loan_file_lines``). The SQL is written from the rules
the queries implement, independently of the Spark code, so the two can be
compared row for row.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
RULE = re.compile(r"\{\{(\w+)\|([^}]*)\}\}")


def expand_rules(sql: str) -> str:
    """``sql`` with each ``{{rule|first|second}}`` replaced by the file of that name in
    ``sql/rules``, its ``$1``, ``$2`` and so on standing for the given expressions."""

    def text(match: re.Match) -> str:
        values = match[2].split("|")
        rule = (SQL_DIR / "rules" / f"{match[1]}.sql").read_text().strip()
        return re.sub(r"\$(\d+)", lambda m: values[int(m[1]) - 1], rule)

    return RULE.sub(text, sql)


def reference_sql() -> dict[str, str]:
    """Query name -> DuckDB SQL, for every query with a reference file."""
    return {path.stem: expand_rules(path.read_text()) for path in sorted(SQL_DIR.glob("*.sql"))}

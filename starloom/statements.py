"""Reference SQL, in DuckDB's dialect, that defines each query's expected result. Tests validate the queries against it.

A package's ``sql/NAME.sql`` corresponds to its query ``NAME``. Files whose names start with an underscore are shared
subqueries, which statements reference with a ``{_name}`` placeholder.
"""

from __future__ import annotations

import re
from pathlib import Path


def get_statements() -> dict[str, str]:
    """Return the reference SQL statements by query name, with shared subqueries expanded."""
    sql = {
        file.stem: file.read_text("utf-8").strip()
        for file in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }

    def expand_subqueries(template: str) -> str:
        return re.sub(
            r"\{(_\w+)\}",
            lambda match: f"({expand_subqueries(sql[match[1]])})",
            template,
        )

    return {
        name: expand_subqueries(template)
        for name, template in sql.items()
        if not name.startswith("_")
    }

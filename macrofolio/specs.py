"""Reference SQL queries for validating job output with DuckDB.

Each ``.sql`` file is stored next to the code it describes and is named after its result. The
directive ``-- uses: a, b as c`` exposes ``a.sql`` as the CTE ``a`` and ``b.sql`` as the CTE ``c``,
both to the file itself and to later entries in the list.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def spec_files() -> dict[str, Path]:
    """Return the path of every SQL file in the package, keyed by file stem."""
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def spec_sql(name: str) -> str:
    """Build a self-contained query over the input tables, inlining dependencies as CTEs."""
    query = spec_files()[name].read_text(encoding="utf-8")
    deps = [
        entry.split()
        for line in _USES_PATTERN.findall(query)
        for entry in line.split(",")
    ]
    if not deps:
        return query
    ctes = ",\n".join(f"{tokens[-1]} AS (\n{spec_sql(tokens[0])})" for tokens in deps)
    return f"WITH {ctes}\nSELECT * FROM (\n{query})\n"

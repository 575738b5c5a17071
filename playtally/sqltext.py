"""Reference DuckDB SQL that the tests compare query results against.

Each statement is a file in the ``sql`` directory of the package that defines the query. A
``-- uses: a, b`` line includes the statements ``a`` and ``b`` as CTEs.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def sql_files() -> dict[str, Path]:
    """Return the paths of all SQL files, keyed by statement name."""
    return {path.stem: path for path in _PACKAGE_DIR.glob("*/sql/*.sql")}


def duckdb_sql(name: str) -> str:
    """Return the named statement over the snapshot's tables, with dependencies inlined as CTEs."""
    sql = sql_files()[name].read_text(encoding="utf-8")
    uses_match = _USES_PATTERN.search(sql)
    if not uses_match:
        return sql
    ctes = ",\n".join(
        f"{dep} AS (\n{duckdb_sql(dep)})" for dep in uses_match[1].split(", ")
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})\n"

"""Reference SQL definitions for validating the Spark jobs' results with DuckDB.

Each package keeps its definitions in ``sql/``, one SELECT over an archive's tables per file, written
for clarity rather than speed. A file's ``-- uses:`` line lists its dependencies.
The entry ``X over Y`` provides ``X_over_Y``: definition X, reading the definitions ``Y_events``,
``Y_media`` and so on in place of the raw tables.
"""

import re
from functools import cache
from pathlib import Path

# Parsing macros that definitions may call on a column name, and the DuckDB expressions they expand to.
_PARSERS = {
    "parse_instant": (
        r"(try_cast(regexp_extract({0}, '^\d\d\d\d-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)$')"
        " AS TIMESTAMPTZ) AT TIME ZONE 'UTC')"
    ),
    "parse_date": r"try_cast(regexp_extract({0}, '^\d\d\d\d-\d\d-\d\d$') AS DATE)",
    "parse_count": "try_cast(trunc(try_cast({0} AS DECIMAL(38, 18))) AS BIGINT)",
    "parse_number": "try_cast({0} AS DOUBLE)",
}


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text()
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }


def _resolve_dependencies(entries: list[str]) -> dict[str, str]:
    """Return the SQL for the given definitions and their transitive dependencies, in topological order."""
    ctes = {}
    for entry in entries:
        name, _, prefix = entry.partition(" over ")
        if prefix:
            query = get_definition_sql(name).replace("raw_", f"{prefix}_")
            ctes |= _resolve_dependencies(re.findall(rf"\b{prefix}_\w+", query)) | {
                f"{name}_over_{prefix}": query
            }
        else:
            ctes |= _resolve_dependencies(_uses(_load_sql_files()[name])) | {
                name: _load_sql_files()[name]
            }
    return ctes


def _uses(query: str) -> list[str]:
    return [
        entry
        for line in re.findall(r"^-- uses: (.+)$", query, re.MULTILINE)
        for entry in line.split(", ")
    ]


def build_standalone_query(query: str) -> str:
    """Build a single statement from a SELECT, inlining its dependencies as CTEs and expanding parsing macros."""
    ctes = _resolve_dependencies(_uses(query)) | {"result": query}
    statement = (
        "WITH "
        + ",\n".join(f"{name} AS (\n{sql})" for name, sql in ctes.items())
        + "\nSELECT * FROM result\n"
    )
    return re.sub(
        r"(parse_\w+)\(([\w.]+)\)",
        lambda match: _PARSERS[match[1]].format(match[2]),
        statement,
    )


def get_definition_sql(name: str) -> str:
    """Return the standalone SQL statement for the named definition."""
    return build_standalone_query(_load_sql_files()[name])


def is_defined(name: str) -> bool:
    return name in _load_sql_files()

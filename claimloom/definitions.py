"""Reference DuckDB SQL definitions of the queries, used to independently verify the Spark plans.

Each definition lives in ``sql/<name>.sql`` next to the code it describes, and can select from the
extract tables and other definitions. A ``-- with <table>: <select>`` comment overrides a table or
definition for the whole query, e.g. to use a different end date. A definition name in braces expands to
a subquery with that definition's own overrides. Files in ``functions/sql`` are expression macros, where
``$1`` is the placeholder for the column argument.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_MACRO_PATHS = {path.stem: path for path in _PACKAGE_DIR.glob("functions/sql/*.sql")}
DEFINITION_PATHS = {
    path.stem: path
    for path in _PACKAGE_DIR.glob("**/sql/*.sql")
    if path.stem not in _MACRO_PATHS
}


def build_definition_sql(name: str) -> str:
    """Build a self-contained SQL statement for the definition ``name``."""
    overrides = re.findall(
        r"(?m)^-- with (\w+): (.*)", DEFINITION_PATHS[name].read_text(encoding="utf-8")
    )
    return prepend_definitions(f"SELECT * FROM {name}", **dict(overrides))


def prepend_definitions(select_sql: str, **overrides: str) -> str:
    """Prepend a CTE for each definition or ``overrides`` table that ``select_sql`` depends on."""
    ctes: dict[str, str] = {}

    def collect_dependencies(statement: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", statement):
            if name not in ctes and (name in overrides or name in DEFINITION_PATHS):
                body = overrides.get(name) or _read(DEFINITION_PATHS[name])
                collect_dependencies(body)
                ctes[name] = body

    collect_dependencies(select_sql)
    cte_sql = ",\n".join(
        f"{name} AS MATERIALIZED (\n{body}\n)" for name, body in ctes.items()
    )
    statement = _expand_macros(
        f"WITH {cte_sql}\nSELECT * FROM (\n{select_sql}\n)" if cte_sql else select_sql
    )
    return re.sub(
        r"(?<=FROM )\{(\w+)\}",
        lambda match: f"(\n{build_definition_sql(match[1])}\n)",
        statement,
    )


def _read(path: Path) -> str:
    return re.sub(r"(?m)^--.*\n", "", path.read_text(encoding="utf-8")).strip()


def _expand_macros(statement: str) -> str:
    def expand_call(match: re.Match) -> str:
        return _expand_macros(
            f"({_read(_MACRO_PATHS[match[1]]).replace('$1', match[2])})"
        )

    return re.sub(
        rf"\b({'|'.join(_MACRO_PATHS)})\(([\w.\[\]']+)\)", expand_call, statement
    )

"""SQL literals, membership tests and conditional expressions."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import date


def literal(value: str | int | date | None) -> str:
    """Convert a Python value to a SQL literal."""
    if value is None:
        return "NULL"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, int):
        return str(value)
    # Escape the brace to prevent Spark's variable substitution on '${...}'.
    escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
    return f"'{escaped}'"


def null_safe_isin(value: str, choices: Iterable[str]) -> str:
    """Check whether ``value`` is in ``choices``. Never returns null, so a negated filter keeps null values."""
    in_list = ", ".join(map(literal, choices))
    return f"({value} IS NOT NULL AND {value} IN ({in_list}))" if in_list else "false"


def case_when(
    rules: Iterable[tuple[str, str | int | None]], otherwise: str = "NULL"
) -> str:
    """Return the label of the first matching ``(condition, label)`` rule, or else the ``otherwise`` expression."""
    branches = " ".join(
        f"WHEN {condition} THEN {literal(label)}" for condition, label in rules
    )
    return f"CASE {branches} ELSE {otherwise} END" if branches else otherwise


def recode(
    value: str, mapping: Mapping[str, str | int | None], otherwise: str | None = None
) -> str:
    """Recode ``value`` using ``mapping``. Unmapped values are unchanged unless ``otherwise`` is given."""
    rules = [(f"{value} = {literal(old)}", new) for old, new in mapping.items()]
    return case_when(rules, otherwise or value)


def let_expr(name: str, value: str, body: str) -> str:
    """Evaluate ``value`` once and bind it to ``name`` within ``body``.

    Spark interprets the lambda and compiles the rest of the projection into small methods. If codegen fuses a
    projection with several dates into one method, it exceeds the JVM's JIT size limit and runs at half the speed.
    """
    return f"transform(array({value}), {name} -> {body})[0]"


def coalesce_by_priority(
    sources: Sequence[str], columns: Iterable[str]
) -> dict[str, str]:
    """Coalesce each column across ``sources`` in priority order, using the ``from_source`` column names."""
    return {
        column: f"coalesce({', '.join(from_source(source, column) for source in sources)})"
        for column in columns
    }


def from_source(source: str, column: str) -> str:
    """Prefix ``column`` with ``source`` to distinguish it from the same column in other sources."""
    return f"{source}__{column}"

"""Monetary arithmetic, aggregates with explicit null handling, and numeric parsing."""

MONEY_TYPE = "decimal(18,2)"


def money(amount: str) -> str:
    """Cast ``amount`` to ``MONEY_TYPE`` (dollars and cents)."""
    return f"CAST({amount} AS {MONEY_TYPE})"


def sum_amounts(*amounts: str) -> str:
    """Sum ``amounts`` row-wise as ``MONEY_TYPE``, treating null as 0."""
    return money(" + ".join(f"coalesce({amount}, 0)" for amount in amounts))


def total(amount: str) -> str:
    """Sum ``amount`` over a group as ``MONEY_TYPE``, treating null as 0."""
    return sum_amounts(f"sum({amount})")


def aggregate_or_null(agg_func: str, value: str) -> str:
    """Aggregate ``value`` with ``agg_func``; return null if any input is null, since the result is then unknown."""
    return f"CASE WHEN count({value}) = count(*) THEN {agg_func}({value}) END"


def _when_numeric(text: str, result: str) -> str:
    return rf"CASE WHEN {text} RLIKE r'^-?\d{{1,15}}(?:\.\d+)?\z' THEN {result} END"


def read_amount(text: str) -> str:
    """Parse a plain decimal as ``MONEY_TYPE``, rounding half away from zero; '$1,250' and '1e3' return null."""
    return _when_numeric(text, f"try_cast({text} AS {MONEY_TYPE})")


def read_integer(text: str) -> str:
    """Parse a plain decimal and truncate it to an integer; return null on 32-bit overflow."""
    return _when_numeric(text, f"try_cast(substring_index({text}, '.', 1) AS int)")


def whole_number_text(text: str) -> str:
    """Normalize a numeric ID by stripping spreadsheet padding and decimals: ' 0012.7' becomes '12'."""
    digits = rf"nullif(regexp_extract({text}, r'^ *+(?>0*(?=\d))(\d++)(?:\.\d+)? *\z', 1), '')"
    return rf"if({text} RLIKE r'^[1-9]\d*\z', {text}, {digits})"

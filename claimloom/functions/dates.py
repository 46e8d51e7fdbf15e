"""Date parsing for the extracts, and date arithmetic that returns null for invalid dates."""

from datetime import date

from claimloom.functions.logic import let_expr, literal, null_safe_isin, recode

MONTH_NAMES = (
    "january",
    "february",
    "march",
    "april",
    "may",
    "june",
    "july",
    "august",
    "september",
    "october",
    "november",
    "december",
)

# Day 0 for Excel serial dates.
EXCEL_EPOCH = date(1899, 12, 30)

# Waiting period units. Any other unit is treated as days.
DAYS_PER_UNIT = {"Week": 7, "Weeks": 7}
MONTHS_PER_UNIT = {"Month": 1, "Months": 1, "Year": 12, "Years": 12}

# Accepted month formats in groups of twelve, so the month number can be derived from the list position.
_MONTH_SPELLINGS = ",".join(
    [
        *(f"{number}" for number in range(1, 13)),
        *(f"{number:02}" for number in range(1, 13)),
        *(name[:3] for name in MONTH_NAMES),
        *MONTH_NAMES,
    ]
)
_SEPARATOR_PATTERN = "[-/. ]"
_DAY_FIRST_PATTERN = rf"^ *\d\d?{_SEPARATOR_PATTERN}(?:\d\d?|[A-Za-z]+){_SEPARATOR_PATTERN}(?!0000)\d\d(?:\d\d)? *\z"
_COMMON_DAY_FIRST_PATTERN = r"^\d\d?/\d\d/[12]\d\d\d\z"
_ISO_DATE_PATTERN = r"^ *(?!0000)\d{4}-\d\d?-\d\d? *\z"


def day_first(text: str) -> str:
    """Parse a day-first date, such as '7/06/2019', '07-06-19' or '7 June 2019'.

    The separator is a single '/', '-', '.' or space; leading and trailing spaces are ignored. The month
    may be a full or three-letter English name. Years 69 to 99 map to 19xx, and 00 to 68 map to 20xx.
    Other formats and invalid dates return null.

    Nearly all dates look like '7/06/2019', so a fast path slices those by position at a third of the cost.
    They are ASCII, so they are sliced as bytes to avoid counting characters.
    """
    substrings = (
        f"substr(binary({text}), {substr_args})"
        for substr_args in ("-4", "-7, 2", f"1, octet_length({text}) - 8")
    )
    fast_path = "string(concat({}, binary('-'), {}, binary('-'), {}))".format(
        *substrings
    )
    month = f"(find_in_set(lower(part[1]), '{_MONTH_SPELLINGS}') - 1) % 12 + 1"
    year = "lpad(part[2], 4, if(part[2] >= '69', '19', '20'))"
    fallback = let_expr(
        "part",
        f"split(trim({text}), '{_SEPARATOR_PATTERN}')",
        f"concat_ws('-', {year}, string({month}), part[0])",
    )
    # Failed casts are slow, so strings that match neither pattern become null before the cast.
    branches = f"WHEN {text} RLIKE r'{_COMMON_DAY_FIRST_PATTERN}' THEN {fast_path} WHEN {text} RLIKE r'{_DAY_FIRST_PATTERN}' THEN {fallback}"
    return f"try_cast(CASE {branches} END AS date)"


def parse_day_first_columns(*columns: str) -> dict[str, str]:
    """Map each column name to its ``day_first`` expression."""
    return {column: day_first(column) for column in columns}


def iso_date(text: str) -> str:
    """Parse a date like '2019-06-07' or '2019-6-7', ignoring surrounding spaces; return null otherwise."""
    return f"CASE WHEN {text} RLIKE r'{_ISO_DATE_PATTERN}' THEN try_cast({text} AS date) END"


def sheet_date(text: str) -> str:
    """Parse a spreadsheet cell as an Excel serial date if it is all digits, otherwise as a day-first date."""
    serial_date = try_add_days(literal(EXCEL_EPOCH), f"try_cast({text} AS int)")
    return rf"if({text} RLIKE r'^ *\d+ *\z', {serial_date}, {day_first(text)})"


def try_add_days(start: str, days: str) -> str:
    """Add ``days`` to ``start``; return null if the result is outside years 1 to 9999."""
    ordinal = f"datediff({start}, {literal(date.min)}) + bigint({days})"
    shifted_date = f"date_add({start}, try_cast({days} AS int))"
    return f"CASE WHEN {ordinal} BETWEEN 0 AND {(date.max - date.min).days} THEN {shifted_date} END"


def try_add_months(start: str, months: str) -> str:
    """Add ``months`` to ``start``; return null if the target month lacks that day or is outside years 1 to 9999."""
    ordinal = f"(year({start}) - 1) * 12 + month({start}) + bigint({months})"
    shifted_date = f"add_months({start}, try_cast({months} AS int))"
    valid_date = let_expr(
        "moved", shifted_date, f"if(day(moved) = day({start}), moved, NULL)"
    )
    return (
        f"CASE WHEN {ordinal} BETWEEN 1 AND {date.max.year * 12} THEN {valid_date} END"
    )


def try_add_period(start: str, count: str, unit: str) -> str:
    """Add ``count`` days, weeks, months or years to ``start``, depending on ``unit``."""
    plus_months = try_add_months(
        start, f"bigint({count}) * {recode(unit, MONTHS_PER_UNIT, '0')}"
    )
    plus_days = try_add_days(
        start, f"bigint({count}) * {recode(unit, DAYS_PER_UNIT, '1')}"
    )
    return f"if({null_safe_isin(unit, MONTHS_PER_UNIT)}, {plus_months}, {plus_days})"


def whole_months_between(start: str, end: str) -> str:
    """Count the months that can be added to ``start`` without exceeding ``end``, clamping to month end."""
    month_diff = f"(year({end}) - year({start})) * 12 + month({end}) - month({start})"
    return (
        f"({month_diff} - int(least(day({start}), day(last_day({end}))) > day({end})))"
    )


def days_between_inclusive(start: str, end: str) -> str:
    """Count the days from ``start`` to ``end``, inclusive."""
    return f"(datediff({end}, {start}) + 1)"

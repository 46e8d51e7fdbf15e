"""Fuzz the date parser and CSV field splitter with malformed input, comparing against Python reference implementations."""

import calendar
import re
from datetime import date
from random import Random

from claimloom.functions.dates import day_first
from claimloom.sources.deliveries import split_fields
from tests.helpers import assert_rows_equal, make_df


def random_text(rng, tokens, max_tokens):
    return "".join(rng.choices(tokens, k=rng.randrange(max_tokens + 1)))


def parse_day_first(text):
    months = {
        name.lower(): number
        for names in (calendar.month_name, calendar.month_abbr)
        for number, name in enumerate(names)
    }
    try:
        day, month, year = re.split("[-/. ]", text.strip(" "))
        month = str(months.get(month.lower(), month))
        digits = day + month + year
        if not (
            digits.isascii()
            and digits.isdigit()
            and len(day) <= 2
            and len(month) <= 2
            and len(year) in (2, 4)
        ):
            return None
        century = 0 if len(year) == 4 else 1900 if int(year) >= 69 else 2000
        return date(century + int(year), int(month), int(day))
    except ValueError:
        return None


def test_day_first_matches_python_reference(spark):
    rng = Random(0)
    padding = ["", "", "", "", " ", "  ", "\t", "\n"]
    separators = ["/", "/", "/", "/", "-", ".", " ", "", "//", ","]
    days = ["0", "00", "1", "01", "9", "28", "29", "30", "31", "32", "001", "+1", ""]
    months = [
        "0",
        "00",
        "1",
        "02",
        "02",
        "2",
        "04",
        "12",
        "13",
        "012",
        "feb",
        "FEBRUARY",
        "May",
        "sept",
        "j",
        "1,2",
    ]
    years = [
        "00",
        "0000",
        "0001",
        "68",
        "69",
        "99",
        "1900",
        "2000",
        "2019",
        "2020",
        "9999",
        "019",
        "20190",
        "9",
    ]
    token_choices = (padding, days, separators, months, separators, years, padding)
    texts = {
        "".join(rng.choice(tokens) for tokens in token_choices) for _ in range(60_000)
    }
    actual_df = make_df(spark, "text string", zip(texts)).selectExpr(
        "text", day_first("text")
    )
    assert_rows_equal(actual_df, [(text, parse_day_first(text)) for text in texts])


def parse_fields(line):
    fields, buffer = [], None
    for token in line.split(","):
        buffer = token if buffer is None else f"{buffer},{token}"
        if buffer.count('"') % 2 == 0:
            fields.append(buffer)
            buffer = None
    quoted = [field for field in fields if '"' in field]
    if buffer is not None or any(
        f[0] != '"' or f[-1] != '"' or '"' in f[1:-1].replace('""', "") for f in quoted
    ):
        return None
    return "|".join(field[1:-1] if '"' in field else field for field in fields)


def test_split_fields_matches_python_reference(spark):
    rng = Random(1)
    lines = {
        random_text(rng, ['"', '"', ",", ",", "a", " ", "\r", "😀"], 9)
        for _ in range(60_000)
    }
    lines |= {'"' + 'a"",' * 100_000 + '",b', '"a",' * 100_000, '"' * 100_001}
    actual_df = make_df(spark, "line string", zip(lines)).selectExpr(
        "line", f"array_join({split_fields('line')}, '|')"
    )
    assert_rows_equal(actual_df, [(line, parse_fields(line)) for line in lines])

"""Test the SQL expression builders against hand-computed values and Python's calendar."""

from calendar import monthrange
from datetime import date, timedelta
from decimal import Decimal

import pytest

from claimloom.functions import dates, logic, numbers, text
from tests.helpers import make_df

SAMPLE_DATE = date(2019, 6, 7)


def evaluate(spark, expression, schema, rows):
    return (
        make_df(spark, schema, rows)
        .selectExpr(expression)
        .toArrow()
        .column(0)
        .to_pylist()
    )


def assert_parses(spark, build_expr, expected):
    actual = evaluate(
        spark, build_expr("value"), "value string", [(value,) for value in expected]
    )
    assert dict(zip(expected, actual)) == expected


def test_day_first_parses_all_supported_formats(spark):
    date_strings = [
        "7/06/2019",
        "07-06-2019",
        "7.6.19",
        "7 Jun 2019",
        "7-JUNE-19",
        "  7/6/2019 ",
        "7/jun.2019",
    ]
    assert_parses(spark, dates.day_first, dict.fromkeys(date_strings, SAMPLE_DATE))


def test_two_digit_years_map_to_1969_through_2068(spark):
    assert_parses(
        spark, dates.day_first, {"1/1/69": date(1969, 1, 1), "1/1/68": date(2068, 1, 1)}
    )
    assert_parses(
        spark,
        dates.day_first,
        {"29/2/00": date(2000, 2, 29), "1/1/0068": date(68, 1, 1)},
    )


def test_day_first_returns_null_for_invalid_input(spark):
    cases = [
        None,
        "",
        "2019-06-07",
        "29/02/2019",
        "0/01/2019",
        "1/13/2019",
        "1/01/0000",
        "7/6/019",
        "7 Sept 2019",
        "7//6/2019",
        "7/06/2019\n",
        "\t7/06/2019",
        "7/06/2019 9:00",
        "43623",
    ]
    assert_parses(spark, dates.day_first, dict.fromkeys(cases))


def test_day_first_parses_every_day_of_a_leap_year(spark):
    days = [date(2020, 1, 1) + timedelta(offset) for offset in range(366)]
    formats = ("%d/%m/%Y", "%d-%b-%y", "%d %B %Y")
    assert_parses(
        spark,
        dates.day_first,
        {day.strftime(fmt): day for day in days for fmt in formats},
    )


def test_iso_date(spark):
    invalid = dict.fromkeys(
        ["2019", "2019-06", "2019-06-07T00", "0000-01-01", "2019-02-30", "7/06/2019"]
    )
    assert_parses(
        spark,
        dates.iso_date,
        {"2019-06-07": SAMPLE_DATE, " 2019-6-7 ": SAMPLE_DATE, **invalid},
    )


def test_sheet_date(spark):
    valid = {
        "43623": SAMPLE_DATE,
        " 043623 ": SAMPLE_DATE,
        "7/6/19": SAMPLE_DATE,
        "0": date(1899, 12, 30),
        "2958465": date.max,
    }
    assert_parses(
        spark,
        dates.sheet_date,
        {**valid, **dict.fromkeys([None, "2958466", "9" * 30, "43623.0", "-1"])},
    )


def test_try_add_period_returns_null_for_nonexistent_dates(spark):
    expected = {
        (date(2019, 1, 31), 1, "Month"): None,
        (date(2019, 1, 31), 2, "Months"): date(2019, 3, 31),
        (date(2016, 2, 29), 1, "Year"): None,
        (date(2016, 2, 29), -4, "Years"): date(2012, 2, 29),
        (SAMPLE_DATE, 2, "Weeks"): date(2019, 6, 21),
        (SAMPLE_DATE, 2, "weeks"): date(2019, 6, 9),
        (SAMPLE_DATE, 2, None): date(2019, 6, 9),
        (SAMPLE_DATE, None, "Days"): None,
        (date.max, 1, "Days"): None,
        **{
            (SAMPLE_DATE, 2**31 - 1, unit): None
            for unit in ("Days", "Weeks", "Months", "Years")
        },
    }
    actual = evaluate(
        spark,
        dates.try_add_period("day", "count", "unit"),
        "day date, count int, unit string",
        expected,
    )
    assert dict(zip(expected, actual)) == expected


def test_whole_months_between_returns_largest_offset_not_after_end_date(spark):
    def add_months(start, months):
        year, month = divmod(start.year * 12 + start.month - 1 + months, 12)
        return date(year, month + 1, min(start.day, monthrange(year, month + 1)[1]))

    days = [
        date(2020, month, 1) - timedelta(offset)
        for month in (1, 2, 3, 5)
        for offset in range(4)
    ]
    pairs = [(start, end) for start in days for end in days]
    expected = [
        max(months for months in range(-9, 9) if add_months(start, months) <= end)
        for start, end in pairs
    ]
    assert (
        evaluate(
            spark,
            dates.whole_months_between("since", "until"),
            "since date, until date",
            pairs,
        )
        == expected
    )


def test_read_amount_requires_plain_numbers_and_rounds_half_away_from_zero(spark):
    valid = {"12": "12", "1.005": "1.01", "-1.005": "-1.01", "0." + "4" * 50: "0.44"}
    assert_parses(
        spark,
        numbers.read_amount,
        {value: Decimal(amount) for value, amount in valid.items()},
    )
    assert_parses(
        spark,
        numbers.read_amount,
        dict.fromkeys(["$1", "1,250", "1.", ".5", "1e3", "1" * 16]),
    )


def test_read_integer_truncates_fractional_part(spark):
    assert_parses(
        spark,
        numbers.read_integer,
        {"12.7": 12, "-12.7": -12, "2147483648": None, "x": None},
    )


def test_whole_number_text(spark):
    valid = {" 0012.7 ": "12", "000": "0", "100": "100", "9" * 30: "9" * 30}
    assert_parses(
        spark,
        numbers.whole_number_text,
        {**valid, **dict.fromkeys(["", "12.", "-1", "1 2", "twelve"])},
    )


@pytest.mark.parametrize(
    ("values", "strict", "total"),
    [([1, 2], 3, 3), ([1, None], None, 1), ([None], None, 0)],
)
def test_aggregate_null_handling(spark, values, strict, total):
    df = make_df(spark, "value int", [(value,) for value in values])
    assert df.selectExpr(
        numbers.aggregate_or_null("sum", "value"), numbers.total("value")
    ).first() == (strict, total)


def test_isin_and_contains_predicates_never_return_null(spark):
    assert_parses(
        spark,
        lambda value: f"NOT {logic.null_safe_isin(value, ['a'])}",
        {None: True, "a": False, "A": True},
    )
    assert_parses(
        spark, lambda value: logic.null_safe_isin(value, []), {None: False, "a": False}
    )
    assert_parses(
        spark,
        lambda value: text.contains_any(value, "(b"),
        {None: False, "a(b": True, "A(B": False},
    )
    assert_parses(
        spark,
        lambda value: text.contains_any_ignore_case(value, "x", "É"),
        {None: False, "café": True, "cafe": False},
    )


def test_recode_preserves_unmapped_values_and_can_map_to_null(spark):
    assert_parses(
        spark,
        lambda value: logic.recode(value, {"M": "Male", "U": None}),
        {"M": "Male", "U": None, "m": "m"},
    )


def test_text_normalisation(spark):
    assert_parses(
        spark, text.without_white_space, {" B\t1\r\n\u00a0\u20032 ": "B12", None: None}
    )
    assert_parses(
        spark, text.missing_as_null, {"": None, "NA": None, " NA": " NA", "na": "na"}
    )


def test_sql_literals_round_trip_special_characters(spark):
    texts = [
        "it's",
        "back\\slash\\",
        "${spark.app.name}",
        "two\nlines",
        "100%_",
        '"é😀"',
    ]
    assert (
        list(spark.sql(f"SELECT {', '.join(map(logic.literal, texts))}").first())
        == texts
    )

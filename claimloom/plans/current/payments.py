"""Payments on current benefits, from the system itself, manually entered sheets and an external system."""

from collections.abc import Collection

from pyspark.sql import DataFrame

from claimloom.functions.dates import day_first, parse_day_first_columns, sheet_date
from claimloom.functions.logic import case_when, literal, null_safe_isin
from claimloom.functions.numbers import sum_amounts, money, aggregate_or_null, total
from claimloom.functions.text import without_white_space
from claimloom.operators.columns import (
    aggregate,
    extend,
    with_column_no_pushdown,
    project,
    union_by_name,
)
from claimloom.options import DEFAULT_RULES, RuleSettings
from claimloom.periods import ReportingDates
from claimloom.plans.current.benefits import IS_GROUP

# Status of a completed payment in the external system.
EXTERNAL_PAID_STATUS = "PAID"

# Placeholder ids that finance enters on a sheet when a payment has no benefit.
MISSING_BENEFIT_IDS = ("N/A", "NA")

SHEET_LINE_COLUMNS = (
    "row_no",
    "sheet_name",
    "benefit_id",
    "start_date",
    "end_date",
    "amount",
)


def join_payment_headers(
    lines: DataFrame, headers: DataFrame, rules: RuleSettings = DEFAULT_RULES
) -> DataFrame:
    """Join system payment lines to their headers, filling missing dates from the header.

    The first non-null date string is used, even if it cannot be parsed. ``dated`` is true if the line or its
    header has a processed date. ``valid`` depends on the header status and is null if there is no header.
    """
    header_fields = headers.selectExpr(
        "payment_name",
        f"{null_safe_isin('status', rules.valid_payment_statuses)} AS valid",
        "processed_date AS header_date",
        "from_date",
        "to_date",
    )
    joined = project(
        lines.filter("source = 'system'").join(header_fields, "payment_name", "left"),
        [
            "row_no",
            "benefit_id",
            "amount",
            "valid",
            "dated",
            "start_date",
            "end_date",
            "processed_date",
        ],
        dated="coalesce(processed_date, header_date) IS NOT NULL",
        start_date=day_first("coalesce(start_date, from_date)"),
        end_date=day_first("coalesce(end_date, to_date)"),
        processed_date="coalesce(processed_date, header_date)",
    )
    return with_column_no_pushdown(
        joined, "processed_date", day_first("processed_date")
    )


def _with_benefit(df: DataFrame, benefits: DataFrame) -> DataFrame:
    """Fill ``processed_date`` on undated rows from their benefit and add ``is_group`` (null if unmatched)."""
    benefit_fields = benefits.selectExpr(
        "benefit_id",
        f"({IS_GROUP}) IS TRUE AS is_group",
        "coalesce(decision_date, notified_date) AS benefit_date",
    )
    date_expr = f"if(dated, processed_date, {day_first('benefit_date')})"
    return with_column_no_pushdown(
        df.join(benefit_fields, "benefit_id", "left"), "processed_date", date_expr
    )


def _in_period(dates: ReportingDates) -> str:
    return f"processed_date BETWEEN {literal(dates.cutover)} AND {literal(dates.end)}"


def filter_reportable_lines(
    lines: DataFrame, benefits: DataFrame, dates: ReportingDates
) -> DataFrame:
    """Filter ``join_payment_headers`` output to valid lines processed between the cut-over and end dates."""
    return _with_benefit(_candidates(lines, dates), benefits).filter(_in_period(dates))


def _candidates(lines: DataFrame, dates: ReportingDates) -> DataFrame:
    return lines.filter(f"valid AND (NOT dated OR {_in_period(dates)})")


def add_totals(totals: DataFrame, *more_keys: str) -> DataFrame:
    """Combine partial totals per benefit. The amount is null if any partial amount is null."""
    return aggregate(
        totals,
        ["benefit_id", *more_keys],
        lines="sum(lines)",
        amount_paid=money(aggregate_or_null("sum", "amount_paid")),
        first_paid="min(first_paid)",
        last_paid="max(last_paid)",
        processed_date="max(processed_date)",
    )


def system_totals(
    lines: DataFrame, benefits: DataFrame, dates: ReportingDates
) -> DataFrame:
    """Total the lines that ``filter_reportable_lines`` keeps per benefit id, including unknown and null ids.

    A benefit's undated lines are either all included or all excluded, so lines are pre-aggregated before the
    join to benefits. This leaves at most two rows per join key, regardless of the number of lines.
    """
    total_exprs = {
        "lines": "1L",
        "amount_paid": "amount",
        "first_paid": "start_date",
        "last_paid": "end_date",
    }
    partial_totals = add_totals(
        extend(_candidates(lines, dates), **total_exprs), "dated"
    )
    return add_totals(_with_benefit(partial_totals, benefits).filter(_in_period(dates)))


def summarise_line_dispositions(
    lines: DataFrame, benefits: DataFrame, dates: ReportingDates
) -> DataFrame:
    """Count and total ``join_payment_headers`` lines by disposition: counted, or the reason for exclusion."""
    header_checks = [("valid IS NULL", "no_header"), ("NOT valid", "bad_status")]
    date_checks = [
        ("processed_date IS NULL", "no_date"),
        (f"processed_date < {literal(dates.cutover)}", "before_cutover"),
        (f"processed_date > {literal(dates.end)}", "after_end"),
    ]
    benefit_checks = [("is_group IS NULL", "no_benefit"), ("NOT is_group", "not_group")]
    # Pre-aggregate on the checks that need no benefit data, which leaves only a few rows per benefit.
    grouped = aggregate(
        extend(
            lines,
            disposition=case_when([*header_checks, ("NOT dated", None), *date_checks]),
        ),
        ["benefit_id", "dated", "disposition"],
        lines="count(*)",
        amounts="count(amount)",
        amount="sum(amount)",
        processed_date="max(processed_date)",
    )
    classified = extend(
        _with_benefit(grouped, benefits),
        disposition=f"coalesce(disposition, {case_when([*date_checks, *benefit_checks])})",
    )
    has_null_total = "bool_or(disposition IS NULL AND amounts < lines) OVER (PARTITION BY benefit_id)"
    resolved = extend(
        classified,
        disposition=f"coalesce(disposition, if({has_null_total}, 'null_total', 'counted'))",
    )
    return aggregate(
        resolved, ["disposition"], lines="sum(lines)", amount=total("amount")
    )


def clean_sheet_lines(lines: DataFrame, strip_ids: bool = False) -> DataFrame:
    """Select the manually entered sheet payments, removing all whitespace from ids if ``strip_ids`` is set."""
    benefit_id = without_white_space("benefit_id") if strip_ids else "benefit_id"
    return project(
        lines.filter("source = 'sheet'"), SHEET_LINE_COLUMNS, benefit_id=benefit_id
    )


def aggregate_sheet_payments(sheet_lines: DataFrame) -> DataFrame:
    """Aggregate ``clean_sheet_lines`` output to a total and paid period per sheet and benefit id."""
    return aggregate(
        _parse_sheet_dates(sheet_lines),
        ["sheet_name", "benefit_id"],
        amount_paid=total("sheet_paid"),
        first_paid="min(first_paid)",
        last_paid="max(last_paid)",
    )


def _parse_sheet_dates(sheet_lines: DataFrame) -> DataFrame:
    return sheet_lines.selectExpr(
        "sheet_name",
        "benefit_id",
        "amount AS sheet_paid",
        f"{sheet_date('start_date')} AS first_paid",
        f"{sheet_date('end_date')} AS last_paid",
    )


def find_unmatched_sheet_lines(lines: DataFrame, benefits: DataFrame) -> DataFrame:
    """Return sheet payments whose id matches no Group benefit, even after removing whitespace."""
    sheet_lines = clean_sheet_lines(lines, strip_ids=True)
    with_ids = sheet_lines.filter(
        f"benefit_id IS NOT NULL AND NOT {null_safe_isin('benefit_id', MISSING_BENEFIT_IDS)}"
    )
    known_ids = benefits.filter(IS_GROUP).selectExpr("benefit_id")
    return with_ids.join(known_ids, "benefit_id", "left_anti").selectExpr(
        *SHEET_LINE_COLUMNS
    )


def find_uncounted_sheet_totals(lines: DataFrame, benefits: DataFrame) -> DataFrame:
    """Total, per Group benefit, the sheet payments whose id matches only after removing whitespace.

    These payments are not reported as unmatched, but by default they are excluded from all benefit totals.
    """
    stripped = extend(
        clean_sheet_lines(lines),
        benefit_id=without_white_space("benefit_id"),
        typed_id="benefit_id",
    )
    mistyped = stripped.filter("benefit_id != typed_id")
    totals = aggregate(
        mistyped, ["benefit_id"], lines="count(*)", amount=total("amount")
    )
    return totals.join(
        benefits.filter(IS_GROUP).selectExpr("benefit_id", "case_number"), "benefit_id"
    )


def paid_totals(totals: DataFrame, sheet_lines: DataFrame) -> DataFrame:
    """Combine ``system_totals`` and ``clean_sheet_lines`` into amounts by source and one paid period per benefit id."""
    return aggregate(
        union_by_name([totals, _parse_sheet_dates(sheet_lines)]),
        ["benefit_id"],
        system_paid="sum(amount_paid)",
        sheet_paid="sum(sheet_paid)",
        first_paid="min(first_paid)",
        last_paid="max(last_paid)",
        processed_date="max(processed_date)",
    )


def with_paid_to_date(benefits: DataFrame, payment_totals: DataFrame) -> DataFrame:
    """Add each benefit's ``paid_totals`` and their sum, ``amount_paid``. Missing and null amounts default to 0."""
    return extend(
        benefits.join(payment_totals, "benefit_id", "left"),
        system_paid=sum_amounts("system_paid"),
        sheet_paid=sum_amounts("sheet_paid"),
        amount_paid=sum_amounts("system_paid", "sheet_paid"),
    )


def find_paid_descoped_benefits(
    paid_benefits: DataFrame,
    excluded_statuses: Collection[str] = (),
    rules: RuleSettings = DEFAULT_RULES,
) -> DataFrame:
    """Return descoped benefits with a positive amount paid, evaluated before any decision is rolled back."""
    is_descoped = f"{null_safe_isin('closed_reason', rules.descoped_reasons)} OR {null_safe_isin('status', excluded_statuses)}"
    return paid_benefits.filter(f"amount_paid > 0 AND ({is_descoped})").selectExpr(
        "case_number",
        "benefit_id",
        "benefit_name",
        "amount_paid",
        "status",
        "closed_reason",
    )


def external_totals(lines: DataFrame, dates: ReportingDates) -> DataFrame:
    """Total the external system's payments up to the end date, gross of tax, per external claim number."""
    paid_lines = lines.filter(
        f"source = 'external' AND status = {literal(EXTERNAL_PAID_STATUS)} AND external_claim IS NOT NULL"
    )
    parsed = with_column_no_pushdown(
        paid_lines, "processed_date", day_first("processed_date")
    )
    in_period = parsed.filter(f"processed_date <= {literal(dates.end)}")
    return aggregate(
        extend(in_period, **parse_day_first_columns("start_date", "end_date")),
        ["external_claim"],
        amount_paid=sum_amounts("sum(amount)", "sum(tax)"),
        first_paid="min(start_date)",
        last_paid="max(end_date)",
        processed_date="max(processed_date)",
    )

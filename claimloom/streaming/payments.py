"""Streaming jobs that incrementally update payment totals."""

from pyspark.sql import DataFrame

from claimloom.functions.dates import day_first
from claimloom.functions.logic import case_when
from claimloom.functions.numbers import total
from claimloom.operators.columns import (
    aggregate,
    extend,
    with_column_no_pushdown,
    union_by_name,
)
from claimloom.operators.joins import semi_join_batch
from claimloom.options import DEFAULT_RULES, RuleSettings
from claimloom.periods import DEFAULT_DATES, ReportingDates
from claimloom.plans.current.payments import (
    add_totals,
    join_payment_headers,
    system_totals,
)
from claimloom.sources.batches import BatchLog, UpsertTable
from claimloom.sources.schemas import BIGINT, DATE, MONEY, TEXT, make_schema
from claimloom.sources.storage import materialize
from claimloom.streaming.runner import StreamJob, upserting

BENEFIT_TOTALS = make_schema(
    benefit_id=TEXT,
    lines=BIGINT,
    amount_paid=MONEY,
    first_paid=DATE,
    last_paid=DATE,
    processed_date=DATE,
)
MONTHLY_TOTALS = make_schema(
    scheme_number=TEXT, month_start=DATE, payments=BIGINT, amount_paid=MONEY
)
_MONTH_KEYS = ["scheme_number", "month_start"]


def benefit_payments(
    lines: DataFrame,
    headers: DataFrame,
    benefits: DataFrame,
    output: str,
    dates: ReportingDates = DEFAULT_DATES,
    rules: RuleSettings = DEFAULT_RULES,
) -> StreamJob:
    """Maintain ``benefit_totals`` from a stream of ``lines``: the period's valid system payments per benefit."""
    totals = UpsertTable(
        lines.sparkSession, f"{output}/benefit_totals", BENEFIT_TOTALS, ["benefit_id"]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        totals.merge(
            batch_id,
            compute_batch_totals(
                materialize(batch_df), headers, benefits, dates, rules
            ),
            add_totals,
        )

    return StreamJob(
        lines.filter("source = 'system'"), "append", process_batch, totals.read, output
    )


def compute_batch_totals(
    lines: DataFrame,
    headers: DataFrame,
    benefits: DataFrame,
    dates: ReportingDates,
    rules: RuleSettings = DEFAULT_RULES,
) -> DataFrame:
    """Compute totals for a materialized micro-batch of ``lines``, first filtering the static tables to its keys."""
    joined_df = join_payment_headers(
        lines, semi_join_batch(headers, lines, ["payment_name"]), rules
    )
    return system_totals(
        joined_df, semi_join_batch(benefits, lines, ["benefit_id"]), dates
    )


def _sum_monthly_totals(totals: DataFrame) -> DataFrame:
    return aggregate(
        totals, _MONTH_KEYS, payments="sum(payments)", amount_paid=total("amount_paid")
    )


def monthly_payments(legacy_payments: DataFrame, output: str) -> StreamJob:
    """Maintain ``monthly_totals`` per scheme and processing month, deduplicating redelivered rows.

    Each micro-batch appends its previously unseen rows to the ``payments`` table, and those rows are aggregated.
    The streaming query itself is stateless.
    """
    spark = legacy_payments.sparkSession
    payments_df = with_column_no_pushdown(
        legacy_payments.drop("row_no"),
        "month_start",
        f"trunc({day_first('processed_date')}, 'month')",
    )
    dedup_keys = list(dict.fromkeys(["month_start", *payments_df.columns]))
    payment_log = BatchLog(spark, f"{output}/payments", payments_df.schema)
    totals = UpsertTable(spark, f"{output}/monthly_totals", MONTHLY_TOTALS, _MONTH_KEYS)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_df = payment_log.append_unseen(batch_id, batch_df.distinct(), dedup_keys)
        totals.merge(
            batch_id,
            _sum_monthly_totals(
                extend(new_df, payments="1L", amount_paid="gross_amount")
            ),
            _sum_monthly_totals,
        )

    return StreamJob(
        payments_df.filter("month_start IS NOT NULL"),
        "append",
        process_batch,
        totals.read,
        output,
    )


def payment_matching(headers: DataFrame, lines: DataFrame, output: str) -> StreamJob:
    """Maintain ``payment_matches``, which tracks whether each payment's header and lines have both arrived.

    The two streams are unioned and aggregated, which keeps one small state row per payment. A stream-stream
    join would have to buffer every line for as long as its header might still arrive.
    """
    system_lines_df = lines.filter("source = 'system' AND payment_name IS NOT NULL")
    combined_df = union_by_name(
        [
            headers.selectExpr("payment_name", "status", "false AS is_line"),
            system_lines_df.selectExpr("payment_name", "amount", "true AS is_line"),
        ]
    )
    state_cases = [("bool_and(is_line)", "no_header"), ("bool_or(is_line)", "matched")]
    payments_df = aggregate(
        combined_df,
        ["payment_name"],
        state=case_when(state_cases, "'no_lines'"),
        status="max(status)",
        lines="count_if(is_line)",
        amount=total("amount"),
    )
    return upserting(payments_df, ["payment_name"], output, "payment_matches")

"""Reports that claims staff use to review rolled-up benefits."""

from pyspark.sql import DataFrame

from claimloom.functions.numbers import sum_amounts
from claimloom.operators.columns import project

ROLLUP_TARGET_COLUMNS = (
    "benefit_id",
    "additional_id",
    "case_number",
    "category",
    "event_date",
    "benefit_name",
    "core_amount",
    "additional_amount",
    "total_amount",
    "status",
    "closed_reason",
    "outcome",
    "rollup_notes",
)

# Suffix used for each amount's breakdown columns.
AMOUNT_ALIASES = {
    "benefit_amount": "amount",
    "sum_insured": "insured",
    "amount_paid": "paid",
}


def find_rollup_targets(rolled_up: DataFrame) -> DataFrame:
    """Return core benefits that include a rolled-up additional amount, ordered by case."""
    targets = project(
        rolled_up.filter("additional_benefit_amount > 0"),
        ROLLUP_TARGET_COLUMNS,
        core_amount="own_benefit_amount",
        additional_amount="additional_benefit_amount",
        total_amount="benefit_amount",
    )
    return targets.orderBy(
        "case_number", "category", "event_date", "benefit_id", "additional_id"
    )


def break_down_amounts(rolled_up: DataFrame, duplicate_flags: DataFrame) -> DataFrame:
    """Break each rolled-up amount into own, contribution and additional components, and add the duplicate flag."""
    columns = [
        "benefit_id",
        "additional_id",
        "case_number",
        "outcome",
        "possible_duplicate",
        "rollup_notes",
    ]
    for amount, alias in AMOUNT_ALIASES.items():
        columns += [
            f"own_{amount} AS own_{alias}",
            f"{sum_amounts(amount, f'-own_{amount}', f'-additional_{amount}')} AS contribution_{alias}",
            f"{sum_amounts(f'additional_{amount}')} AS additional_{alias}",
            amount,
        ]
    return rolled_up.join(
        duplicate_flags.select("benefit_id", "possible_duplicate"), "benefit_id"
    ).selectExpr(*columns)

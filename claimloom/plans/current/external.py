"""Enrich claims with amounts from the external payment system and member details from fund membership."""

from pyspark.sql import DataFrame

from claimloom.functions.logic import case_when
from claimloom.functions.numbers import sum_amounts, total
from claimloom.operators.columns import aggregate, prefix_columns, extend, project
from claimloom.operators.joins import null_safe_join
from claimloom.operators.ordering import concat_ordered
from claimloom.plans.current.rollups import split_by_added_payment
from claimloom.sources.storage import materialize

EXTERNAL_CLAIM_KEY = ["external_claim"]

_EXTERNALLY_PAID = sum_amounts("external__amount_paid", "sheet_paid")


def _join_unambiguous_totals(
    claims: DataFrame, totals: DataFrame, row_count_sql: str
) -> DataFrame:
    """Join only the totals whose claim number matches exactly one row, to avoid double counting."""
    unique_keys = aggregate(
        claims, EXTERNAL_CLAIM_KEY, candidates=f"sum({row_count_sql})"
    ).filter("candidates = 1")
    linked_totals = prefix_columns(
        totals.join(unique_keys, EXTERNAL_CLAIM_KEY, "left_semi"),
        "external",
        EXTERNAL_CLAIM_KEY,
    )
    return null_safe_join(claims, linked_totals, EXTERNAL_CLAIM_KEY)


def with_external_payments(claims: DataFrame, totals: DataFrame) -> DataFrame:
    """Replace each claim's ``amount_paid`` with its manual payments plus any uniquely matched external total."""
    return project(
        _join_unambiguous_totals(claims, totals, "1"),
        claims.columns,
        amount_paid=_EXTERNALLY_PAID,
        first_paid="least(first_paid, external__first_paid)",
        last_paid="greatest(last_paid, external__last_paid)",
        processed_date="greatest(processed_date, external__processed_date)",
    )


def reconcile_external_payments(
    row_counts: DataFrame, members: DataFrame, totals: DataFrame
) -> DataFrame:
    """Summarise claims and amounts paid before and after ``with_external_payments``, by claim type and ``change``.

    Avoids expanding the claim rows: ``row_counts`` has one row per reported benefit in the rollup ``members``, with
    its number of ``rows``. A row's amount decreases if the rollup added more than it gains from external payments.
    """
    restated = extend(
        _join_unambiguous_totals(materialize(row_counts), totals, "rows"),
        paid_after=_EXTERNALLY_PAID,
    )
    classified = extend(
        split_by_added_payment(restated, members, "paid_after - amount_paid"),
        change=case_when([("side = 0", "same"), ("side < 0", "higher")], "'lower'"),
        repeats="rows div greatest(takes, 1)",
    )
    return aggregate(
        classified,
        ["claim_type", "change"],
        claims="sum(repeats * folds)",
        paid_before=total(
            f"repeats * {sum_amounts('folds * amount_paid', 'added_paid')}"
        ),
        paid_after=total("repeats * folds * paid_after"),
    )


def with_membership(claims: DataFrame, memberships: DataFrame) -> DataFrame:
    """Override joined date, birth date and gender with non-null membership values, and add ``occupation_class``."""
    join_keys = ["policy_number"]
    return project(
        null_safe_join(
            claims, prefix_columns(memberships, "fund", join_keys), join_keys
        ),
        [*claims.columns, "occupation_class"],
        occupation_class="fund__occupation_class",
        **{
            name: f"coalesce(fund__{name}, {name})"
            for name in ("joined_date", "birth_date", "gender")
        },
    )


def classify_external_links(row_counts: DataFrame, totals: DataFrame) -> DataFrame:
    """Return each external total's candidate claims and ``link_state``, based on each benefit's number of ``rows``."""
    matched = materialize(row_counts.join(totals, EXTERNAL_CLAIM_KEY, "left_semi"))
    benefit_ids = concat_ordered(
        matched, EXTERNAL_CLAIM_KEY, "benefit_id", "benefit_id", "benefit_ids"
    )
    candidates = aggregate(matched, EXTERNAL_CLAIM_KEY, candidates="sum(rows)").join(
        benefit_ids, EXTERNAL_CLAIM_KEY
    )
    with_candidates = extend(
        totals.join(candidates, EXTERNAL_CLAIM_KEY, "left"),
        candidates="coalesce(candidates, 0)",
    )
    return project(
        with_candidates,
        ["external_claim", "amount_paid", "candidates", "link_state", "benefit_ids"],
        link_state=case_when(
            [("candidates = 0", "unmatched"), ("candidates = 1", "linked")],
            "'ambiguous'",
        ),
        benefit_ids="coalesce(benefit_ids, '')",
    )

"""Roll up a case's pension contributions and additional benefits into its core benefits.

The legacy system stored one claim where the current system stores several benefits. The rollup makes the two
comparable. It has known failure modes, which ``with_rollup_notes`` flags.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from claimloom.functions.logic import from_source, literal, null_safe_isin
from claimloom.functions.numbers import sum_amounts, money, total
from claimloom.operators.columns import (
    aggregate,
    prefix_columns,
    extend,
    project,
    union_by_name,
)
from claimloom.operators.groups import with_group_aggregates
from claimloom.operators.joins import skew_join, null_safe_join
from claimloom.operators.ordering import with_running_aggregate
from claimloom.options import DEFAULT_RULES, RuleSettings
from claimloom.plans.current.benefits import ADDITIONAL, CONTRIBUTION
from claimloom.plans.current.cases import CASE_KEY
from claimloom.sources.statistics import materialize_with_statistics
from claimloom.sources.storage import materialize

AMOUNT_COLUMNS = ("benefit_amount", "sum_insured", "amount_paid")

# The two kinds of contribution a case can have, mapped to their benefit name prefix.
CONTRIBUTION_KINDS = {
    "contribution": CONTRIBUTION,
    "additional_contribution": f"{ADDITIONAL} {CONTRIBUTION}",
}

# The category of income benefits, whose contributions must have a matching benefit.
INCOME_CATEGORY = "Group GSC"

# Note text for each flag, in output order.
ROLLUP_NOTES = {
    "misaligned": "SC DoE misaligned with Core/Additional Benefit - ",
    "same_amount": "Multiple BCs with the same Benefit Amount in the same Case - ",
    "dollar_pair": "<Additional Benefit, Core Benefit> pair with $1 Sum Insured - ",
}

# Columns from ``with_case_aggregates`` that ``with_rollup_notes`` requires.
NOTE_INPUT_COLUMNS = (
    "contribution",
    "category",
    "like_benefits",
    "equal_amounts",
    "has_dollar",
    "has_real_amount",
)

# Keys that match, within a case, a contribution to a benefit and an additional benefit to a core benefit. The latter
# starts with the event date so that it shares a sort with the grouping by event date alone.
_COVER_KEY = ("category", "event_date", "additional")
_DECISION_KEY = ("event_date", "category", "outcome", "decision_date")
_IS_CORE = "NOT additional AND NOT contribution"

_NOTE_GROUPINGS = {
    _COVER_KEY: {"like_benefits": "count(*)"},
    ("benefit_amount",): {"equal_amounts": "count(*)"},
    ("event_date",): {
        "has_dollar": "bool_or(NOT contribution AND benefit_amount = 1)",
        "has_real_amount": "bool_or(NOT contribution AND benefit_amount != 1)",
    },
}

# Join key between core benefits and the additional benefits rolled up into them.
ROLLUP_GROUP_KEY = [*CASE_KEY, "category", "event_date", "outcome"]
_ROLLUP_KEY = [*ROLLUP_GROUP_KEY, "additional"]

# A bucket of this width holds at most 100,000 distinct amounts, few enough to sort in a single task.
_DOLLARS_PER_BUCKET = 1000


def _is_rollup_eligible(rules: RuleSettings) -> str:
    return f"additional AND NOT contribution AND {null_safe_isin('outcome', rules.folded_outcomes)}"


def with_case_aggregates(
    benefits: DataFrame,
    rules: RuleSettings = DEFAULT_RULES,
    origin: DataFrame | None = None,
) -> DataFrame:
    """Add the per-case aggregates required by the rollup and its notes.

    An additional benefit is flagged as ``folded`` if it was decided together with a core benefit.
    ``origin`` is passed through to ``with_group_aggregates``.
    """
    contribution_struct = (
        f"struct(benefit_id, {', '.join([*_COVER_KEY, *AMOUNT_COLUMNS])})"
    )
    contribution_aggs = {
        f"offered_{kind}": f"min_by({contribution_struct}, if(startswith(benefit_name, {literal(prefix)}), row_no, NULL))"
        for kind, prefix in CONTRIBUTION_KINDS.items()
    }
    rollup_groupings = {
        (): contribution_aggs,
        _DECISION_KEY: {"has_core": f"bool_or({_IS_CORE})"},
    }
    enriched = with_group_aggregates(
        benefits, CASE_KEY, {**rollup_groupings, **_NOTE_GROUPINGS}, origin
    )
    return extend(enriched, folded=f"{_is_rollup_eligible(rules)} AND has_core")


def with_note_aggregates(benefits: DataFrame) -> DataFrame:
    """Add the subset of ``with_case_aggregates`` used by the notes, which requires no payment data."""
    return with_group_aggregates(benefits, CASE_KEY, _NOTE_GROUPINGS)


def with_rollup_notes(benefits: DataFrame, fan_out_cases: DataFrame) -> DataFrame:
    """Add three warning flags, their ``rollup_notes`` and the case's fan-out factor, ``copies``.

    ``misaligned`` marks a contribution with no benefit on the same event date. ``same_amount`` suggests a
    duplicate, and ``dollar_pair`` a $1 placeholder whose details would override the real benefit's.
    Copies of a benefit caused by duplicate claimant or policy rows count as other benefits in the same case.
    """
    flagged = extend(
        null_safe_join(benefits, fan_out_cases, CASE_KEY),
        copies="coalesce(copies, 1)",
        misaligned=(
            f"contribution AND {null_safe_isin('category', [INCOME_CATEGORY])} AND like_benefits = 1 AND copies IS NULL"
        ),
        same_amount="equal_amounts > 1 OR copies IS NOT NULL",
        dollar_pair="has_dollar AND has_real_amount",
    )
    note_exprs = (
        f"if({flag}, {literal(note)}, '')" for flag, note in ROLLUP_NOTES.items()
    )
    return extend(flagged, rollup_notes=f"concat({', '.join(note_exprs)})")


def roll_up_contributions(benefits: DataFrame) -> DataFrame:
    """Drop the contribution rows from ``with_case_aggregates`` output and add their amounts to matching benefits.

    Only the first contribution of each kind in a case is used; the rest are discarded. It is added to every
    benefit with the same category, event date and ``additional`` flag. The original amounts are kept as
    ``own_<amount>``.
    """
    return _add_contribution_amounts(benefits).filter("NOT contribution")


def _add_contribution_amounts(benefits: DataFrame) -> DataFrame:
    def get_if_matched(kind: str, column: str) -> str:
        is_match = " AND ".join(
            f"offered_{kind}.{name} <=> {name}" for name in _COVER_KEY
        )
        return f"if({is_match}, offered_{kind}.{column}, NULL)"

    return extend(
        benefits,
        **{
            f"{kind}_id": get_if_matched(kind, "benefit_id")
            for kind in CONTRIBUTION_KINDS
        },
        **{f"own_{amount}": amount for amount in AMOUNT_COLUMNS},
        **{
            amount: sum_amounts(
                amount, *(get_if_matched(kind, amount) for kind in CONTRIBUTION_KINDS)
            )
            for amount in AMOUNT_COLUMNS
        },
    )


def roll_up_additional_benefits(
    benefits: DataFrame, extra_columns: Iterable[str] = ()
) -> DataFrame:
    """Drop the ``folded`` benefits from ``roll_up_contributions`` output and add their amounts to the core benefits.

    A core benefit gets one row per ``folded`` benefit with the same category, event date and outcome. Each row
    identifies that benefit in ``additional_id`` and adds its own amounts, also kept as ``additional_<amount>``.
    ``extra_columns`` lists further columns to keep.
    """
    own_columns = [f"own_{amount}" for amount in AMOUNT_COLUMNS]
    members, stats = materialize_with_statistics(
        _members(
            benefits, ["benefit_id", *AMOUNT_COLUMNS, *own_columns, *extra_columns]
        ),
        CASE_KEY,
    )
    # Set ``additional`` to false in the join key so that these rows match only core benefits.
    additions = project(
        members.filter("folded"),
        [*_ROLLUP_KEY, "benefit_id", *own_columns],
        additional="false",
    )
    joined = skew_join(
        members.filter("NOT folded"),
        prefix_columns(additions, "added", _ROLLUP_KEY),
        _ROLLUP_KEY,
        stats,
    )
    return extend(
        joined,
        additional_id="added__benefit_id",
        **{
            f"additional_{amount}": from_source("added", f"own_{amount}")
            for amount in AMOUNT_COLUMNS
        },
        **{
            amount: sum_amounts(amount, from_source("added", f"own_{amount}"))
            for amount in AMOUNT_COLUMNS
        },
    )


def fold_members(benefits: DataFrame, extra_columns: Iterable[str]) -> DataFrame:
    """Materialize the rollup key, ``folded`` flag and ``extra_columns`` from ``roll_up_contributions`` output."""
    return materialize(_members(benefits, extra_columns))


def _members(benefits: DataFrame, extra_columns: Iterable[str]) -> DataFrame:
    return benefits.selectExpr(*dict.fromkeys([*_ROLLUP_KEY, "folded", *extra_columns]))


def with_match_counts(members: DataFrame) -> DataFrame:
    """Return each ``fold_members`` row that the rollup retains, with its number of ``folded`` matches as ``takes``."""
    match_counts = aggregate(
        members.filter("folded"), ROLLUP_GROUP_KEY, takes="count(*)"
    )
    retained = null_safe_join(
        members.filter("NOT folded"), match_counts, ROLLUP_GROUP_KEY
    )
    return extend(retained, takes="if(additional, 0, coalesce(takes, 0))")


def split_by_added_payment(
    retained: DataFrame, members: DataFrame, threshold: str
) -> DataFrame:
    """Group each retained benefit's rollup rows by whether the added payment is below, at or above ``threshold``.

    ``retained`` comes from ``with_match_counts``. Each benefit gets one row per non-empty ``side`` (-1, 0 or 1), with
    the row count in ``folds`` and the total in ``added_paid``. An unmatched benefit counts as one row that adds 0.
    Thresholds are looked up in running totals of the group's sorted payments, so the rollup rows are never built.
    """
    amount_key = [*ROLLUP_GROUP_KEY, "amount"]
    thresholds = materialize(extend(retained, amount=threshold))
    additions = members.filter("folded").selectExpr(
        *ROLLUP_GROUP_KEY, "own_amount_paid AS amount", "true AS offered"
    )
    amount_counts = aggregate(
        union_by_name([additions, thresholds.filter("takes > 0").select(*amount_key)]),
        amount_key,
        equal="count(offered)",
    )
    sum_exprs = {"up_to": "equal", "paid": money("equal * amount")}
    running_totals = with_running_aggregate(
        amount_counts,
        ROLLUP_GROUP_KEY,
        "amount",
        _DOLLARS_PER_BUCKET,
        "sum",
        **sum_exprs,
    )
    group_totals = aggregate(additions, ROLLUP_GROUP_KEY, all_paid="sum(amount)")
    joined = null_safe_join(
        null_safe_join(thresholds.filter("takes > 0"), running_totals, amount_key),
        group_totals,
        ROLLUP_GROUP_KEY,
    )
    paid_below, paid_at, paid_above = map(
        money, ("paid - equal * amount", "equal * amount", "all_paid - paid")
    )
    stack_args = f"-1, up_to - equal, {paid_below}, 0, equal, {paid_at}, 1, takes - up_to, {paid_above}"
    matched = joined.selectExpr(
        *retained.columns, f"stack(3, {stack_args}) AS (side, folds, added_paid)"
    ).filter("folds > 0")
    unmatched = thresholds.filter("takes = 0").selectExpr(
        *retained.columns, "-int(sign(amount)) AS side", "1L AS folds"
    )
    return extend(
        union_by_name([matched, unmatched]), added_paid=sum_amounts("added_paid")
    )


def roll_up_losslessly(
    benefits: DataFrame, rules: RuleSettings = DEFAULT_RULES
) -> DataFrame:
    """Roll up on the same keys as the standard rollup, but count each benefit in exactly one row.

    Each contribution is added to its first matching benefit. Each additional benefit, including its contributions,
    is then added to the first core benefit decided together with it. Unmatched benefits keep their own rows.
    """
    target_groupings = {
        _COVER_KEY: {
            "first_benefit": "min_by(benefit_id, if(contribution, NULL, row_no))"
        },
        _DECISION_KEY: {
            "first_core": f"min_by(benefit_id, if({_IS_CORE}, row_no, NULL))"
        },
    }
    with_targets = extend(
        with_group_aggregates(benefits, CASE_KEY, target_groupings),
        benefit_id="coalesce(if(contribution, first_benefit, NULL), benefit_id)",
        core_id=f"if({_is_rollup_eligible(rules)}, first_core, NULL)",
    )
    keys = ["benefit_id", *CASE_KEY]
    sum_exprs = {amount: total(amount) for amount in AMOUNT_COLUMNS}
    with_contributions = aggregate(
        with_targets, keys, core_id="max(core_id)", benefits="count(*)", **sum_exprs
    )
    rekeyed = extend(with_contributions, benefit_id="coalesce(core_id, benefit_id)")
    return aggregate(rekeyed, keys, benefits="sum(benefits)", **sum_exprs)


def reconcile_rollup_amounts(benefits: DataFrame) -> DataFrame:
    """Return cases from ``with_case_aggregates`` whose total paid or benefit amount differs after both rollups.

    The rollup rows are not built. Within a group, each core benefit is counted once per ``folded`` benefit (or once
    if there are none), and each ``folded`` benefit once per core benefit.
    """
    # A benefit's value for each measure: before the rollup, in its own row, and when added to a core benefit's row.
    measures = {
        "rows": ("1", "1", "0"),
        "paid": ("own_amount_paid", "amount_paid", "own_amount_paid"),
        "amount": ("own_benefit_amount", "benefit_amount", "own_benefit_amount"),
    }
    sum_exprs = {}
    for name, (before_expr, own_row_expr, added_expr) in measures.items():
        sum_exprs[f"{name}_before"] = f"sum({before_expr})"
        sum_exprs[f"{name}_after"] = (
            f"sum(if({_IS_CORE}, {own_row_expr}, 0)) * greatest(count_if(folded), 1)"
            f" + sum(if(folded, {added_expr}, 0)) * count_if({_IS_CORE})"
            f" + sum(if(additional AND NOT contribution AND NOT folded, {own_row_expr}, 0))"
        )
    group_totals = aggregate(
        _add_contribution_amounts(benefits), ROLLUP_GROUP_KEY, **sum_exprs
    )
    case_aggs = {
        name: f"sum({name})" if name.startswith("rows") else total(name)
        for name in sum_exprs
    }
    return aggregate(group_totals, CASE_KEY, **case_aggs).filter(
        "paid_before != paid_after OR amount_before != amount_after"
    )

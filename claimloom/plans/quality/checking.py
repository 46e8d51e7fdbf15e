"""Apply data quality rules to claims. All rules are row-level, so they need no shuffle and support streaming."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from claimloom.functions.logic import literal
from claimloom.operators.columns import extend, project
from claimloom.plans.quality.benefit_period import with_benefit_period
from claimloom.plans.quality.rules import ALL_RULES, Rule
from claimloom.sources.schemas import (
    COMBINED_CLAIMS,
    MONEY,
    make_schema,
    get_column_types,
)
from claimloom.sources.tables import require_columns

# Delimiter appended to every message in an exception list, including the last.
SEPARATOR = " - "

# Required for tenders but absent from both source systems. Their rules fire until the columns are supplied.
TENDER_EXTRA_COLUMNS = ("state_of_residence", "member_category", "salary")

RULE_INPUTS = (
    "member_number",
    "benefit_id",
    "gender",
    "birth_date",
    "claim_type",
    "event_date",
    "notified_date",
    "decision_date",
    "waiting_period",
    "waiting_units",
    "benefit_amount",
    "outcome",
    "cause",
    "benefit_period",
    "joined_date",
    "amount_paid",
    "first_paid",
    "last_paid",
    "rollup_notes",
)


def _prepare_claims(claims: DataFrame) -> DataFrame:
    """Add the derived and optional columns the rules use; raise ``InputError`` if a required column is missing."""
    actual_types = get_column_types(claims.schema)
    expected_types = get_column_types(COMBINED_CLAIMS)
    if actual_types.get("benefit_amount") == MONEY:
        expected_types["benefit_amount"] = MONEY
    require_columns(
        "claims to check",
        claims.schema,
        make_schema(**{name: expected_types[name] for name in RULE_INPUTS}),
    )
    return with_benefit_period(
        extend(
            claims,
            **{
                name: "string(NULL)"
                for name in TENDER_EXTRA_COLUMNS
                if name not in actual_types
            },
        )
    )


def add_exception_columns(
    claims: DataFrame, rules: Sequence[Rule] = ALL_RULES
) -> DataFrame:
    """Add ``tender_exceptions`` and ``claims_exceptions``: the row's notes, then its violations in rule order."""
    sorted_rules = sorted(rules, key=lambda rule: rule.number)

    def build_exceptions_expr(conditions: list[str]) -> str:
        message_exprs = (
            f"if({condition}, {literal(rule.message + SEPARATOR)}, '')"
            for rule, condition in zip(sorted_rules, conditions)
        )
        return f"concat_ws('', rollup_notes, {', '.join(message_exprs)})"

    return project(
        _prepare_claims(claims),
        dict.fromkeys([*claims.columns, "tender_exceptions", "claims_exceptions"]),
        tender_exceptions=build_exceptions_expr(
            [rule.condition for rule in sorted_rules]
        ),
        claims_exceptions=build_exceptions_expr(
            [f"({rule.condition}) AND ({rule.in_claims_list})" for rule in sorted_rules]
        ),
    )


def find_rule_violations(register: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return one row for each register row and each rule it violates."""
    stack_args = ", ".join(
        f"{rule.number}, {literal(rule.message)}, ({rule.in_claims_list}) IS TRUE, {rule.condition}"
        for rule in rules
    )
    rule_results = _prepare_claims(register).selectExpr(
        "row_no",
        f"stack({len(rules)}, {stack_args}) AS (rule_no, message, in_claims_list, fires)",
    )
    return rule_results.filter("fires").drop("fires")


def messages(exceptions_col: str = "claims_exceptions") -> str:
    """Return a SQL expression that splits an exception list into an array of messages, including sender notes."""
    trimmed = rf"regexp_replace({exceptions_col}, r'{SEPARATOR}\z', '')"
    return f"if({exceptions_col} = '', array(), array_remove(split({trimmed}, '{SEPARATOR}'), ''))"

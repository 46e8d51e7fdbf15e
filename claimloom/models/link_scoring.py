"""Record linkage from open legacy claims to benefits, trained on the existing links in the key map.

A pair's score depends only on which fields match, and an additional match never lowers it. A claim's top
``k`` benefits are therefore always among the first ``k`` that match it on some subset of fields. Blocking
on every subset gives the exact top ``k`` without comparing all pairs, no matter how many people share a
name or a placeholder date.

All tables here grow with the input, so broadcast joins are avoided. Spark would otherwise choose them: it estimates
size from compressed files and does not account for each profile exploding into up to 31 rows, one per field subset.
"""

from itertools import combinations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.linalg import Matrices
from pyspark.sql import DataFrame

from claimloom.functions.logic import recode
from claimloom.functions.numbers import MONEY_TYPE
from claimloom.models.training import ScoringResult, fit_and_save, with_probability
from claimloom.operators.columns import aggregate, extend, project, union_by_name
from claimloom.operators.joins import skew_join, semi_join, with_match_flag
from claimloom.operators.picking import first_per_key, top_n_per_key
from claimloom.plans.current.cases import CASE_KEY, get_claimants, get_policies
from claimloom.plans.linking.key_map import LINK_KEY, filter_complete_links
from claimloom.plans.vocabulary import CLAIM_KEY
from claimloom.sources.storage import materialize

COMPARISON_FIELDS = ("claim_number", "name", "birth_date", "event_date", "amount")

# Maps legacy claim types to their names in the current system, where these differ.
LEGACY_TYPES = {"Death with TI": "Death", "TI": "Death", "Trauma": "Critical Illness"}

# Every non-empty subset of fields on which a pair can match, keyed by a bitmask with one bit per field.
AGREEMENT_PATTERNS = {
    sum(1 << COMPARISON_FIELDS.index(field) for field in fields): fields
    for size in range(1, len(COMPARISON_FIELDS) + 1)
    for fields in combinations(COMPARISON_FIELDS, size)
}

# Known links are the positive examples. Negatives come from a claim's first N benefits per field subset.
TRAINING_NEGATIVES = 3

FEATURES = {
    **{
        f"same_{field}": f"double(getbit(agreement, {index}))"
        for index, field in enumerate(COMPARISON_FIELDS)
    },
    "is_core": "double(core)",
}

# Break ties in favour of a case's core benefit.
_TIEBREAK_ORDER = "core DESC, benefit_id"
_BENEFIT_COLUMNS = ("benefit_id", "case_number", "core")
_BLOCKING_KEY = ("agreement", "shared")
_NAME = "trim(first_name || ' ' || last_name) AS name"
_IS_HELD_OUT = f"pmod(xxhash64({', '.join(CLAIM_KEY)}), 5) = 0"


def _force_sort_merge_join(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for the next join of ``df``, so that neither side is broadcast via the driver."""
    return df.hint("merge")


def _build_profiles(
    df: DataFrame, id_columns: tuple[str, ...], amount_column: str
) -> DataFrame:
    """Select ``id_columns`` and cast the comparison fields to strings. Empty strings and zero amounts never match.

    Amounts only match within the same cover type, since a case often has several with the same sum insured.
    """
    field_exprs = {
        **{field: field for field in COMPARISON_FIELDS},
        "claim_number": "case_number",
        "amount": f"{recode('claim_type', LEGACY_TYPES)} || ' ' || nullif(try_cast({amount_column} AS {MONEY_TYPE}), 0)",
    }
    string_exprs = {
        field: f"nullif(string({sql}), '')" for field, sql in field_exprs.items()
    }
    return project(df, [*id_columns, *COMPARISON_FIELDS], **string_exprs)


def build_claim_profiles(open_claims: DataFrame, records: DataFrame) -> DataFrame:
    """Build profiles from the distinct open claim records that have a member number and a claim type.

    A claim's ``claim_number`` is resolved to the case whose policy rows reference it, while a benefit uses its own
    case number. This avoids the fan-out of joining a case's policy rows to its claimant rows.
    """
    case_lookup = get_policies(records).filter("legacy_claim_number != ''")
    case_lookup = case_lookup.selectExpr(
        "legacy_claim_number AS member_number", *CASE_KEY
    ).distinct()
    valid_claims = open_claims.dropna(subset=CLAIM_KEY)
    distinct_claims = valid_claims.selectExpr(
        *CLAIM_KEY, _NAME, "birth_date", "event_date", "sum_insured"
    ).distinct()
    return _build_profiles(
        skew_join(
            _force_sort_merge_join(distinct_claims), case_lookup, ["member_number"]
        ),
        CLAIM_KEY,
        "sum_insured",
    )


def build_benefit_profiles(
    benefits: DataFrame, records: DataFrame, claims: DataFrame
) -> DataFrame:
    """Build a profile for each combination of a Group benefit and a claimant on its case.

    Names and birth dates absent from the ``claims`` profiles are nulled first, so a case with many claimant
    rows deduplicates to those that affect matching. Unmatched claim numbers are nulled too, which halves the
    number of blocking keys for the benefit.
    """
    claimants = get_claimants(records).selectExpr(
        *CASE_KEY, _NAME, "string(birth_date) AS birth_date"
    )
    for field in ("name", "birth_date"):
        claimants = _blank_unmatched_values(claimants, claims, field)
    joined_df = skew_join(
        _force_sort_merge_join(benefits), materialize(claimants.distinct()), CASE_KEY
    )
    profiles = _build_profiles(
        extend(joined_df, core="NOT additional AND NOT contribution"),
        _BENEFIT_COLUMNS,
        "benefit_amount",
    )
    return materialize(_blank_unmatched_values(profiles, claims, "claim_number"))


def _blank_unmatched_values(df: DataFrame, claims: DataFrame, field: str) -> DataFrame:
    """Set ``field`` to null where its value does not occur in ``claims``."""
    flagged_df = with_match_flag(df, _force_sort_merge_join(claims), [field], "sought")
    return extend(flagged_df, **{field: f"if(sought, {field}, NULL)"}).drop("sought")


def _explode_blocking_keys(profiles: DataFrame, *id_columns: str) -> DataFrame:
    """Return one row per profile and subset of its non-null fields, with the values concatenated in ``shared``."""
    # Length-prefix each value so that different values cannot concatenate to the same key.
    prefixed_df = extend(
        profiles,
        **{
            f"_{field}": f"length({field}) || ':' || {field}"
            for field in COMPARISON_FIELDS
        },
    )
    stack_args = ", ".join(
        f"{bitmask}, concat(_{', _'.join(fields)})"
        for bitmask, fields in AGREEMENT_PATTERNS.items()
    )
    stacked_df = prefixed_df.selectExpr(
        *id_columns,
        f"stack({len(AGREEMENT_PATTERNS)}, {stack_args}) AS (agreement, shared)",
    )
    return stacked_df.filter("shared IS NOT NULL")


def rank_candidate_links(
    claims: DataFrame,
    benefits: DataFrame,
    links: DataFrame,
    model_path: str,
    best: int = 3,
) -> ScoringResult:
    """Rank up to ``best`` candidate benefits for each unlinked claim, given claim and benefit profiles.

    Candidates must match on at least one field. A fifth of the linked claims is held out. The quality metrics are
    top-1 and top-``best`` accuracy over all held-out claims. ``best`` does not affect training.
    """
    known_links = _force_sort_merge_join(filter_complete_links(links))
    claims = materialize(with_match_flag(claims, known_links, CLAIM_KEY, "has_link"))
    claim_blocks = _force_sort_merge_join(
        _explode_blocking_keys(claims, *CLAIM_KEY, "has_link")
    )
    benefit_blocks = _force_sort_merge_join(
        materialize(
            semi_join(
                _explode_blocking_keys(benefits, *_BENEFIT_COLUMNS),
                claim_blocks,
                _BLOCKING_KEY,
            ).distinct()
        )
    )
    top_benefits = top_n_per_key(
        benefit_blocks,
        _BLOCKING_KEY,
        _TIEBREAK_ORDER,
        max(best, TRAINING_NEGATIVES),
        "place",
    )
    pairs = materialize(
        with_match_flag(
            claim_blocks.join(top_benefits, list(_BLOCKING_KEY)).drop("shared"),
            known_links,
            LINK_KEY,
            "is_link",
        )
    )

    train_links = _force_sort_merge_join(
        semi_join(known_links, claims, CLAIM_KEY).filter(f"NOT {_IS_HELD_OUT}")
    )
    examples = [
        train_links.join(benefits, "benefit_id").selectExpr(
            *LINK_KEY, "core", "0 AS agreement", "true AS is_link"
        ),
        extend(
            train_links.join(claim_blocks, list(CLAIM_KEY)).join(
                benefit_blocks, ["benefit_id", *_BLOCKING_KEY]
            ),
            is_link="true",
        ),
        pairs.filter(
            f"has_link AND NOT {_IS_HELD_OUT} AND NOT is_link AND place <= {TRAINING_NEGATIVES}"
        ),
    ]
    train_df = first_per_key(
        union_by_name(examples), LINK_KEY, "bit_count(agreement) DESC, agreement"
    )
    scored_pairs = _fit_and_score_pairs(
        train_df,
        pairs.filter(f"(NOT has_link OR {_IS_HELD_OUT}) AND place <= {best}"),
        model_path,
    )
    distinct_pairs = first_per_key(
        scored_pairs, LINK_KEY, "probability DESC, agreement DESC"
    )
    ranked_pairs = top_n_per_key(
        distinct_pairs, CLAIM_KEY, f"probability DESC, {_TIEBREAK_ORDER}", best, "rank"
    )
    ranked_pairs = materialize(
        ranked_pairs.selectExpr(*pairs.columns, "probability", "rank")
    )

    test_claims = claims.filter(f"has_link AND {_IS_HELD_OUT}").selectExpr(*CLAIM_KEY)
    test_ranks = aggregate(
        union_by_name([test_claims, ranked_pairs.filter("is_link")]),
        CLAIM_KEY,
        found_at="min(rank)",
    )
    metrics_df = test_ranks.selectExpr(
        "count(*) AS test_claims",
        "try_divide(count_if(found_at = 1), count(*)) AS ranked_first",
        "try_divide(count(found_at), count(*)) AS ranked_at_all",
    )
    matched_fields_sql = ", ".join(
        f"if(getbit(agreement, {index}) = 1, '{field}', NULL)"
        for index, field in enumerate(COMPARISON_FIELDS)
    )
    proposed_links = ranked_pairs.filter("NOT has_link").selectExpr(
        *CLAIM_KEY,
        "rank",
        "benefit_id",
        "case_number",
        "probability",
        f"concat_ws(',', {matched_fields_sql}) AS agrees_on",
    )
    return ScoringResult(proposed_links, metrics_df)


def _fit_and_score_pairs(
    train_df: DataFrame, pairs: DataFrame, model_path: str
) -> DataFrame:
    """Fit a model on ``train_df`` and add the link ``probability`` to each pair.

    There are few distinct agreement patterns, so the model is fitted on patterns weighted by count. If the key
    map does not yield both classes, no model is saved and the score falls back to the fraction of matching fields.
    """
    labelled_df = extend(train_df, **FEATURES, label="double(is_link)")
    patterns = materialize(
        aggregate(labelled_df, [*FEATURES, "label"], pairs="count(*)")
    )
    class_count, train_count = patterns.selectExpr(
        "count(DISTINCT label)", "sum(pairs)"
    ).first()
    if class_count < 2:
        return extend(
            pairs, probability=f"bit_count(agreement) / {len(COMPARISON_FIELDS)}"
        )
    estimator = LogisticRegression(
        weightCol="pairs",
        regParam=1 / train_count,
        standardization=False,
        lowerBoundsOnCoefficients=Matrices.dense(
            1, len(FEATURES), [0.0] * len(FEATURES)
        ),
        tol=1e-4,
    )
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    return with_probability(
        fit_and_save([assembler, estimator], patterns, model_path),
        extend(pairs, **FEATURES),
    )

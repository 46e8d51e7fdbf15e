"""Multivariate anomaly detection on claim amounts, dates and durations that may each pass the validation rules."""

import json

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.functions.dates import days_between_inclusive
from claimloom.functions.logic import literal, null_safe_isin
from claimloom.operators.columns import aggregate, extend, project
from claimloom.operators.ordering import with_global_row_number
from claimloom.plans.quality.checking import add_exception_columns
from claimloom.plans.vocabulary import INCOME
from claimloom.sources.storage import materialize

# Each of these claim types is its own peer group; all other types share a single group.
PEER_TYPES = (INCOME, "TPD", "Death with TI", "TI", "Trauma")

_PAID_DAYS = days_between_inclusive("first_paid", "last_paid")
_BENEFITS_DUE = f"if(claim_type = {literal(INCOME)}, {_PAID_DAYS} / 30.44D, 1)"

# asinh acts as a log transform that also handles zero and negative values.
MEASURES = {
    "sum_insured": "asinh(benefit_amount)",
    "total_paid": "asinh(nullif(amount_paid, 0))",
    "paid_against_due": f"ln(try_divide(double(amount_paid), benefit_amount * {_BENEFITS_DUE}))",
    "age": "datediff(event_date, birth_date) / 365.25D",
    "membership": "asinh(datediff(event_date, joined_date))",
    "notice_delay": "asinh(datediff(notified_date, event_date))",
    "decision_delay": "asinh(datediff(decision_date, notified_date))",
    "payment_delay": "asinh(datediff(first_paid, event_date))",
    "paid_period": f"asinh({_PAID_DAYS})",
}

# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349
# Lower bounds on a measure's scale and on the variance in any direction, to keep scores finite.
_MIN_SCALE = 0.05
_MIN_VARIANCE = 0.02
# Z-scores beyond roughly this threshold are damped, so that a single large data entry error, which the rules
# already catch, does not outrank an unusual combination. Claims above it are excluded from the correlation estimate.
_INLIER_THRESHOLD = 3

_ID_COLUMNS = ("row_no", "member_number", "benefit_id", "claim_type")


def score_anomalies(register: DataFrame) -> DataFrame:
    """Return an anomaly ``score`` and ``rank`` for every row, where rank 1 is the most anomalous.

    The score is the claim's Mahalanobis distance from its peer group, using robust estimates of location,
    scale and correlation. A large total paid over a short period scores high even if neither is rare alone.
    Missing measures are imputed with the median. ``main_measure`` is the largest contributor to the score,
    and ``passes_rules`` flags claims with no claims-list exception.

    Only one row of statistics per peer group is collected to the driver.
    """
    measures_df = materialize(
        project(
            add_exception_columns(register),
            [*_ID_COLUMNS, "passes_rules", "peers", *MEASURES],
            passes_rules="claims_exceptions = ''",
            peers=f"if({null_safe_isin('claim_type', PEER_TYPES)}, claim_type, 'other')",
            **MEASURES,
        )
    )
    z_scores = _robust_z_scores(measures_df)
    vectors = extend(
        z_scores,
        _vector=f"array({', '.join(MEASURES)})",
        _weights=_peer_matrix_sql(_inverse_correlations(z_scores)),
    )
    dot_product_sql = "aggregate(zip_with(weights, _vector, (weight, other) -> weight * other), 0D, (sum, term) -> sum + term)"
    names_sql = f"array({', '.join(map(literal, MEASURES))})"
    scored_df = project(
        extend(
            vectors,
            _shares=f"zip_with(_vector, _weights, (deviation, weights) -> deviation * {dot_product_sql})",
        ),
        [*_ID_COLUMNS, "score", "main_measure", "passes_rules"],
        score="sqrt(greatest(0D, aggregate(_shares, 0D, (sum, share) -> sum + share)))",
        main_measure=f"if(array_max(_shares) > 0, {names_sql}[int(array_position(_shares, array_max(_shares))) - 1], NULL)",
    )
    return with_global_row_number(scored_df, [F.desc("score"), "row_no"], "rank")


def _peer_matrix_sql(matrices: dict[str, np.ndarray]) -> str:
    """Build a SQL expression that looks up the matrix for a row's peer group."""
    matrices_json = json.dumps(
        {peer_group: matrix.tolist() for peer_group, matrix in matrices.items()}
    )
    return f"from_json({literal(matrices_json)}, 'map<string, array<array<double>>>')[peers]"


def _robust_z_scores(measures_df: DataFrame) -> DataFrame:
    """Replace each measure with a damped robust z-score based on the peer group's median and IQR."""
    quartile_exprs = {
        name: f"percentile_approx({name}, array(0.25, 0.5, 0.75))" for name in MEASURES
    }
    scales = {}
    for peer_group, *quartiles in aggregate(
        measures_df, ["peers"], **quartile_exprs
    ).collect():
        q1, median, q3 = np.array([values or [0.0, 0.0, 0.0] for values in quartiles]).T
        scales[peer_group] = np.column_stack(
            [median, np.maximum((q3 - q1) / _NORMAL_IQR, _MIN_SCALE)]
        )
    scaled_exprs = {}
    for index, name in enumerate(MEASURES):
        z_score_sql = (
            f"coalesce(({name} - _scale[{index}][0]) / _scale[{index}][1], 0D)"
        )
        scaled_exprs[name] = (
            f"{_INLIER_THRESHOLD} * asinh({z_score_sql} / {_INLIER_THRESHOLD})"
        )
    return extend(extend(measures_df, _scale=_peer_matrix_sql(scales)), **scaled_exprs)


def _inverse_correlations(z_scores: DataFrame) -> dict[str, np.ndarray]:
    """Return each peer group's inverse correlation matrix, estimated from the z-scores of its inliers."""
    names = list(MEASURES)
    upper_indices = np.triu_indices(len(names))
    is_inlier = f"greatest({', '.join(f'abs({name})' for name in names)}) <= {_INLIER_THRESHOLD}"
    moment_exprs = {
        f"moment_{row}_{column}": f"coalesce(avg({names[row]} * {names[column]}) FILTER (WHERE _usual), 0D)"
        for row, column in zip(*upper_indices)
    }
    inverses = {}
    for peer_group, *moments in aggregate(
        extend(z_scores, _usual=is_inlier), ["peers"], **moment_exprs
    ).collect():
        covariance = np.zeros((len(names), len(names)))
        covariance[upper_indices] = covariance.T[upper_indices] = moments
        stddev = np.sqrt(np.maximum(covariance.diagonal(), _MIN_VARIANCE))
        correlation = covariance / np.outer(stddev, stddev)
        np.fill_diagonal(correlation, 1 + _MIN_VARIANCE)
        inverses[peer_group] = np.linalg.inv(correlation)
    return inverses

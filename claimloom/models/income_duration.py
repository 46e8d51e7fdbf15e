"""Predict the payment duration, in days, of admitted income claims."""

from pyspark.ml import PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from claimloom.functions.dates import (
    DAYS_PER_UNIT,
    MONTHS_PER_UNIT,
    days_between_inclusive,
)
from claimloom.functions.logic import case_when, recode
from claimloom.models.training import (
    SCALED_AGE,
    ScoringResult,
    fit_and_save,
    build_feature_hasher,
    within,
)
from claimloom.operators.columns import extend
from claimloom.plans.quality.rules import IS_INCOME
from claimloom.sources.storage import materialize

_UNIT_DAYS = {
    **DAYS_PER_UNIT,
    **{unit: 30 * months for unit, months in MONTHS_PER_UNIT.items()},
}
_WAITING_DAYS = f"bigint(waiting_period) * {recode('waiting_units', _UNIT_DAYS, '1')}"

# The year incurred is deliberately excluded because of right censoring. Among recent claims only the short
# ones have closed, so the model would learn that open claims are about to end.
FEATURES = {
    "cause_feature": "lower(cause)",
    "gender_feature": "gender",
    "period_feature": "lower(benefit_period)",
    "age": SCALED_AGE,
    "waiting": f"ln(({within(_WAITING_DAYS, 0, 3650)} + 1) / 60)",
    "monthly_amount": f"ln({within('benefit_amount', 100, 100_000)} / 4000)",
}

# L2 regularization strength: the prior shrinks each coefficient with the weight of about this many claims.
PRIOR_CLAIMS = 2.0

MAX_DURATION_DAYS = 36_525


def predict_days(claims: DataFrame, model: PipelineModel) -> DataFrame:
    """Add ``predicted_days`` to income claims, using a model saved by ``income_duration``."""
    days_sql = (
        f"greatest(1D, least({MAX_DURATION_DAYS}D, exp(prediction))) AS predicted_days"
    )
    return model.transform(extend(claims, **FEATURES)).selectExpr(
        *claims.columns, days_sql
    )


def income_duration(register: DataFrame, model_path: str) -> ScoringResult:
    """Fit a regression of log days paid using closed income claims, and predict durations for all admitted ones.

    Claims first paid on a day of the month divisible by 5 form the test set. The quality metric is the mean
    absolute log error on that set, reported alongside a median baseline. If the training set is empty, no
    model is saved and every prediction is 1 day.
    """
    duration_sql = days_between_inclusive("first_paid", "last_paid")
    df = extend(
        register.filter(f"{IS_INCOME} AND outcome = 'Admit'"),
        paid_days=f"if(closed_date IS NOT NULL AND {duration_sql} > 0, {duration_sql}, NULL)",
    )
    split_sql = case_when(
        [("paid_days IS NULL", "score"), ("day(first_paid) % 5 = 0", "test")], "'train'"
    )
    df = extend(df, split=split_sql, label="ln(paid_days)")
    train_df = df.filter("split = 'train'")
    train_count, median = train_df.selectExpr(
        "count(*)", "coalesce(percentile_approx(paid_days, 0.5), 1)"
    ).first()
    if train_count:
        estimator = LinearRegression(
            regParam=PRIOR_CLAIMS / train_count, standardization=False, tol=1e-4
        )
        model = fit_and_save(
            [build_feature_hasher(FEATURES), estimator],
            extend(train_df, **FEATURES),
            model_path,
        )
        df = predict_days(df, model)
    else:
        df = extend(df, predicted_days="1D")
    scored_df = materialize(
        df.selectExpr("row_no", "split", "paid_days", "predicted_days")
    )
    metrics_df = scored_df.filter("split = 'test'").selectExpr(
        f"{train_count}L AS train_rows",
        "count(*) AS test_rows",
        "avg(abs(ln(predicted_days / paid_days))) AS error",
        f"avg(abs(ln({median} / paid_days))) AS error_of_median",
    )
    return ScoringResult(scored_df, metrics_df)

"""Predict the probability that a claim is declined, using features available at notification."""

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame

from claimloom.functions.logic import case_when, literal, recode
from claimloom.models.training import (
    SCALED_AGE,
    ScoringResult,
    fit_and_save,
    build_feature_hasher,
    with_probability,
    within,
)
from claimloom.operators.columns import extend
from claimloom.sources.storage import materialize

LABELS = {"Admit": 0, "Decline": 1}

# Use a time-based train/test split, since in production the model scores claims newer than its training data.
TEST_FROM = date(2018, 1, 1)

# Numeric features are centred on a typical value, so nulls are effectively imputed with that value.
FEATURES = {
    "type_feature": "claim_type",
    "cause_feature": "lower(cause)",
    "gender_feature": "gender",
    "age": SCALED_AGE,
    "late_notice": f"ln(({within('datediff(notified_date, event_date)', 0, 3650)} + 1) / 45)",
    "new_member": f"exp(-{within('datediff(event_date, joined_date)', 0, 25_000)} / 365)",
    "amount_digits": f"string(floor(log10({within('benefit_amount', 1, 1_000_000_000)})))",
}

# Precision of the Gaussian prior on each coefficient: smaller training sets get stronger regularization.
PRIOR_PRECISION = 1.0


def score_claims(claims: DataFrame, model: PipelineModel) -> DataFrame:
    """Add the decline ``probability`` to ``claims``, using a model saved by ``decline_risk``."""
    return with_probability(model, extend(claims, **FEATURES)).selectExpr(
        *claims.columns, "probability"
    )


def decline_risk(
    register: DataFrame, model_path: str, test_from: date = TEST_FROM
) -> ScoringResult:
    """Train on admitted and declined claims notified before ``test_from``, and score every row.

    The quality metric is the area under the ROC curve on the remaining decided claims. If the training set
    lacks either class, no model is saved and every row scores 0.5.
    """
    split_rules = [
        ("label IS NULL", "score"),
        (f"notified_date < {literal(test_from)}", "train"),
    ]
    df = extend(register, label=recode("outcome", LABELS, "NULL"))
    df = extend(df, split=case_when(split_rules, "'test'"))
    counts = {
        (split, label): count
        for split, label, count in df.groupBy("split", "label").count().collect()
    }
    train_counts, test_counts = (
        [counts.get((split, label), 0) for label in LABELS.values()]
        for split in ("train", "test")
    )
    if all(train_counts):
        estimator = LogisticRegression(
            regParam=PRIOR_PRECISION / sum(train_counts),
            standardization=False,
            tol=1e-4,
        )
        train_df = extend(df.filter("split = 'train'"), **FEATURES)
        df = score_claims(
            df,
            fit_and_save(
                [build_feature_hasher(FEATURES), estimator], train_df, model_path
            ),
        )
    else:
        df = extend(df, probability="0.5D")
    scored_df = materialize(df.selectExpr("row_no", "split", "label", "probability"))
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability")
    auc = (
        evaluator.evaluate(scored_df.filter("split = 'test'"))
        if all(test_counts)
        else None
    )
    metrics_sql = "SELECT bigint(?) AS train_rows, bigint(?) AS test_rows, double(?) AS area_under_roc"
    return ScoringResult(
        scored_df,
        register.sparkSession.sql(
            metrics_sql, args=[sum(train_counts), sum(test_counts), auc]
        ),
    )

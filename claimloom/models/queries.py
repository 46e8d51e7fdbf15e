"""Model query entry points. Models are trained on a folder of extracts and saved to scratch with their metrics."""

from pyspark.sql import DataFrame, SparkSession

from claimloom.models.anomalies import score_anomalies
from claimloom.models.jobs import (
    run_decline_risk,
    run_income_duration,
    run_link_scoring,
)
from claimloom.sources.extracts import Extracts
from claimloom.sources.storage import create_scratch_folder


def decline_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each register row's decline probability with a model trained on earlier decided claims."""
    return run_decline_risk(
        Extracts(spark, folder), create_scratch_folder(spark, "model")
    )


def income_duration_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the days paid for each admitted income claim with a model trained on closed claims."""
    return run_income_duration(
        Extracts(spark, folder), create_scratch_folder(spark, "model")
    )


def link_scoring_model(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top three candidate benefits for each open legacy claim missing from the key map."""
    return run_link_scoring(
        Extracts(spark, folder), create_scratch_folder(spark, "model")
    )


def claim_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Rank register rows by a multivariate anomaly score over their amounts, dates and durations."""
    return score_anomalies(Extracts(spark, folder)["claim_register"])

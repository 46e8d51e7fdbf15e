"""Shared helpers for the supervised models: feature hashing and model persistence."""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

# Size of the hashed feature space. Hashing avoids collecting a vocabulary and tolerates unseen categories.
NUM_HASHED_FEATURES = 1 << 13


class ScoringResult(NamedTuple):
    """A model's scored ``rows`` and a single row of ``quality`` metrics computed on held-out data."""

    rows: DataFrame
    quality: DataFrame


def build_feature_hasher(features: Iterable[str]) -> FeatureHasher:
    """Build a stage that hashes numeric and categorical string columns into a vector. Nulls are ignored."""
    return FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=NUM_HASHED_FEATURES
    )


def fit_and_save(
    stages: list[Estimator | Transformer], train_df: DataFrame, model_path: str
) -> PipelineModel:
    """Fit a pipeline of ``stages``, save it to ``model_path``, which must not exist, and return the reloaded model."""
    Pipeline(stages=stages).fit(train_df).save(model_path)
    return PipelineModel.load(model_path)


def with_probability(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Apply a binary classifier and add the positive class ``probability`` to each row."""
    return model.transform(df).withColumn(
        "probability", vector_to_array("probability")[1]
    )


def within(value: str, low: float, high: float) -> str:
    """Build SQL that nulls ``value`` outside ``[low, high]``, so that data entry errors cannot distort a model."""
    return f"if({value} BETWEEN {low} AND {high}, double({value}), NULL)"


# Age when the claim was incurred, in decades above or below 45.
SCALED_AGE = (
    f"({within('datediff(event_date, birth_date) / 365.25D', 15, 90)} - 45) / 10"
)

"""Score document quality with a small neural network over pooled word vectors.

The network has one hidden layer. Its logits are calibrated by temperature scaling on a held-out set
(Guo, Pleiss, Sun and Weinberger, "On calibration of modern neural networks", 2017).
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.llm.tasks import sanitize_text, with_computed_columns
from claimloom.llm.training import MAX_TRAINING_ROWS, sample_labelled_docs, sigmoid
from claimloom.llm.word_vectors import (
    DIMENSIONS,
    POOLED_SIZE,
    fit_word_vectors,
    pool_word_vectors,
)

HIDDEN_UNITS = 32

# Hold out every nth example of each class for temperature calibration.
CALIBRATION_STRIDE = 6

_TRAINING_STEPS = 1500
_BATCH_SIZE = 256
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 1e-3


@dataclass(frozen=True)
class Network:
    """A two-layer network with a ReLU activation and standardised inputs.

    The last feature, text length, is clipped to the training maximum (``longest``) to avoid extrapolation.
    """

    mean: np.ndarray
    scale: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0
    longest: float = np.inf

    def logits(self, inputs: np.ndarray) -> np.ndarray:
        """Return the calibrated log odds of label 1."""
        inputs = np.column_stack(
            [inputs[:, :-1], np.minimum(inputs[:, -1], self.longest)]
        )
        hidden = np.maximum(
            (inputs - self.mean) / self.scale @ self.hidden_weights + self.hidden_bias,
            0,
        )
        return (hidden @ self.output_weights + self.output_bias) / self.temperature


@dataclass(frozen=True)
class QualityModel:
    """Word vectors and the network that takes the pooled vectors as input."""

    word_vectors: np.ndarray
    network: Network


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> QualityModel:
    """Fit count-based word vectors on all ``docs`` and train the network on up to ``max_training_rows`` of them.

    If either class is missing, the model predicts the smoothed prior of label 1, which is 0.5 with no labels.
    """
    word_vectors = fit_word_vectors(docs)
    broadcast_vectors = docs.sparkSession.sparkContext.broadcast(word_vectors)

    def pool_batch(texts):
        return [
            pa.ListArray.from_arrays(
                np.arange(len(texts) + 1) * POOLED_SIZE,
                pool_word_vectors(texts, broadcast_vectors.value).ravel(),
            )
        ]

    sample_df = sample_labelled_docs(docs, labels, label_col, max_training_rows)
    examples = (
        with_computed_columns(
            sample_df, pool_batch, "inputs array<float>", F.col("text")
        )
        .drop("text")
        .toArrow()
    )
    broadcast_vectors.destroy()
    examples = examples.sort_by([("label", "ascending"), ("draw", "ascending")])
    inputs = (
        examples["inputs"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, POOLED_SIZE)
        .astype(float)
    )
    return QualityModel(word_vectors, fit_network(inputs, examples["label"].to_numpy()))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``quality``, the probability that the text has label 1.

    Each text is pooled in full and is not penalised for being longer than every labelled text. Identical texts
    get the same score, as do all texts with no words, including nulls.

    Returns one row per input row, including duplicates and null ids, so empty input gives an empty result.
    Other columns are preserved unless an added column has the same name.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_batch(texts):
        return [
            sigmoid(
                broadcast_model.value.network.logits(
                    pool_word_vectors(texts, broadcast_model.value.word_vectors)
                )
            )
        ]

    return with_computed_columns(docs, score_batch, "quality double", sanitize_text())


def fit_network(inputs: np.ndarray, labels: np.ndarray) -> Network:
    """Train the network and calibrate it on a held-out split. The result is deterministic."""
    n_positive = int(labels.sum())
    if n_positive in (0, len(labels)):
        prior_logit = np.log([(n_positive + 1) / (len(labels) - n_positive + 1)])
        return Network(
            np.zeros(1),
            np.ones(1),
            np.zeros((inputs.shape[1], 1)),
            np.zeros(1),
            np.zeros(1),
            prior_logit,
        )
    holdout_mask = (
        np.where(labels == 1, np.cumsum(labels), np.cumsum(1 - labels))
        % CALIBRATION_STRIDE
        == 0
    )
    network = replace(
        _train_network(inputs[~holdout_mask], labels[~holdout_mask]),
        longest=inputs[:, -1].max(),
    )
    return replace(
        network,
        temperature=fit_temperature(
            network.logits(inputs[holdout_mask]), labels[holdout_mask]
        ),
    )


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimises log loss, or 1 if either class is missing.

    Platt's label smoothing keeps perfectly classified examples from driving the temperature to zero.
    """
    n_positive = labels.sum()
    if n_positive in (0, len(labels)):
        return 1.0
    targets = np.where(
        labels == 1,
        (n_positive + 1) / (n_positive + 2),
        1 / (len(labels) - n_positive + 2),
    )
    candidates = np.geomspace(0.1, 10, 201)
    scaled_logits = logits / candidates[:, None]
    return float(
        candidates[
            (np.logaddexp(0, scaled_logits) - targets * scaled_logits)
            .sum(axis=1)
            .argmin()
        ]
    )


def _train_network(inputs: np.ndarray, labels: np.ndarray) -> Network:
    """Minimise the log loss with Adam on mini-batches."""
    rng = np.random.default_rng(0)
    mean = inputs.mean(axis=0)
    scale = inputs.std(axis=0) + 1e-3
    # Scale the mean word vector as a whole so that its many dimensions do not dominate the other features.
    scale[:DIMENSIONS] = np.linalg.norm(scale[:DIMENSIONS])
    standardised = (inputs - mean) / scale
    weights = [
        rng.normal(0, 0.1 / np.sqrt(inputs.shape[1]), (inputs.shape[1], HIDDEN_UNITS)),
        np.zeros(HIDDEN_UNITS),
        rng.normal(0, 1 / np.sqrt(HIDDEN_UNITS), HIDDEN_UNITS),
        np.zeros(1),
    ]
    hidden_weights, hidden_bias, output_weights, output_bias = weights
    moments = [(np.zeros_like(weight), np.zeros_like(weight)) for weight in weights]
    for step in range(1, _TRAINING_STEPS + 1):
        batch_idx = rng.integers(len(labels), size=_BATCH_SIZE)
        batch = standardised[batch_idx]
        hidden = np.maximum(batch @ hidden_weights + hidden_bias, 0)
        error = (
            sigmoid(hidden @ output_weights + output_bias) - labels[batch_idx]
        ) / _BATCH_SIZE
        hidden_error = np.outer(error, output_weights) * (hidden > 0)
        gradients = [
            batch.T @ hidden_error + _WEIGHT_DECAY * hidden_weights,
            hidden_error.sum(axis=0),
            hidden.T @ error + _WEIGHT_DECAY * output_weights,
            error.sum(keepdims=True),
        ]
        step_size = (
            _LEARNING_RATE
            * (1 - step / _TRAINING_STEPS)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for weight, gradient, (first_moment, second_moment) in zip(
            weights, gradients, moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            weight -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return Network(mean, scale, *weights)

"""Toxicity scoring for documents, applied after deobfuscation.

The model is a sparse logistic regression on words and word stems. Weights are non-negative, so adding a word
cannot cancel out an insult. Only text length lowers the score, because longer texts have more chance matches.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.llm.arrays import (
    LOW_BYTE_MASKS,
    uint64_windows,
    hash_spans,
    word_char_mask,
    lowercase_utf8,
    mix64,
    mask_to_spans,
    texts_to_buffer,
)
from claimloom.llm.deobfuscation import fit_character_model, restore, with_restored_text
from claimloom.llm.hash_table import HashTable
from claimloom.llm.tasks import map_slices, stored, sanitize_text, with_computed_columns
from claimloom.llm.training import MAX_TRAINING_ROWS, sample_labelled_docs, sigmoid
from claimloom.operators.columns import aggregate

# Word prefixes are also features, so the model generalises to word forms not seen in training.
STEM_BYTES = (4, 5, 6, 7)
MAX_SUFFIX_LENGTH = 6

# Per-document feature counts are clipped to this value.
MAX_COUNT = 4

# Maximum number of candidate features, and the minimum ratio of their frequency in toxic versus clean texts.
MAX_FEATURES = 4096
MIN_LIFT = 3

# L1 keeps the model sparse. L2 spreads weight across insults that only occur together.
L1_PENALTY = 0.3
L2_PENALTY = 0.3

_TYPICAL_TEXT_BYTES = 3000
_SWEEPS = 40
_NEW_FEATURES_PER_SWEEP = 32


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier: character model, 1-based feature index, length and feature weights, and bias."""

    character_model: np.ndarray
    features: HashTable
    weights: np.ndarray
    bias: float


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> ToxicityModel:
    """Fit the character model on all ``docs`` and the weights on at most ``max_training_rows`` of them.

    If there are no toxic examples, the model scores every text as 0.
    """
    character_model = fit_character_model(docs)
    sample_df = with_restored_text(
        sample_labelled_docs(docs, labels, label_col, max_training_rows),
        character_model,
    )
    sample_df = stored(sample_df.selectExpr("draw", "label", "restored_text AS text"))
    feature_hashes = _select_features(sample_df)
    features = HashTable.of(
        feature_hashes,
        np.arange(1, len(feature_hashes) + 1, dtype=np.int32),
        16 * MAX_FEATURES,
    )

    def vectorise(texts):
        row, column, value = _build_feature_matrix(texts, features)
        offsets = np.searchsorted(row, np.arange(len(texts) + 1))
        return pa.ListArray.from_arrays(offsets, column), pa.ListArray.from_arrays(
            offsets, value
        )

    features_df = with_computed_columns(
        sample_df, vectorise, "columns array<int>, values array<float>", F.col("text")
    )
    weights, bias = _fit_weights(
        features_df.drop("text").toArrow().sort_by("draw"), len(feature_hashes) + 1
    )
    return ToxicityModel(character_model, features, weights, bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``toxicity``, the probability that the deobfuscated text is toxic.

    Texts are scored whole, using about 35 times their size in memory. Null or empty texts are scored on bias alone.
    Deobfuscation breaks ties deterministically, so identical texts get identical scores.
    Returns one row per input row, including duplicates and null ids, so empty input gives an empty result.
    Other columns are preserved, but an existing ``toxicity`` column is overwritten.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_batch(texts):
        local_model = broadcast_model.value
        row, column, value = _build_feature_matrix(
            restore(texts, local_model.character_model), local_model.features
        )
        return [
            sigmoid(
                local_model.bias
                + np.bincount(row, local_model.weights[column] * value, len(texts))
            )
        ]

    return with_computed_columns(docs, score_batch, "toxicity double", sanitize_text())


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of every word and stem occurrence."""
    data, offsets = texts_to_buffer(texts)
    data = lowercase_utf8(data)
    words = mask_to_spans(word_char_mask(data), offsets)
    row = words.rows()
    length = words.end - words.start
    prefix = uint64_windows(data)[words.start]
    rows = [row]
    hashes = [hash_spans(data, words.start, words.end)]
    for size in STEM_BYTES:
        stemmable = np.flatnonzero(
            (length > size) & (length <= size + MAX_SUFFIX_LENGTH)
        )
        rows.append(row[stemmable])
        hashes.append(mix64(prefix[stemmable] & LOW_BYTE_MASKS[size]))
    return np.concatenate(rows), np.concatenate(hashes)


def _build_feature_matrix(
    texts: pa.Array, features: HashTable
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return known features as COO (row, column, value) arrays, sorted by row. Column 0 decreases with text length."""
    row, hashes = _extract_features(texts)
    feature_ids = features.find(hashes)
    n_columns = MAX_FEATURES + 1
    hits = np.flatnonzero(feature_ids)
    flat_indices = np.concatenate(
        [np.arange(len(texts)) * n_columns, row[hits] * n_columns + feature_ids[hits]]
    )
    flat_indices, counts = np.unique(flat_indices, return_counts=True)
    row, column = np.divmod(flat_indices, n_columns)
    log_length = np.log1p(pc.binary_length(texts).to_numpy() / _TYPICAL_TEXT_BYTES)
    return (
        row,
        column,
        np.where(column > 0, np.minimum(counts, MAX_COUNT), -log_length[row]),
    )


def _select_features(sample_df: DataFrame) -> np.ndarray:
    """Return the hashes of the features most predictive of toxicity, based on document frequency and lift."""

    def count_documents(batches):
        for batch in batches:
            row, hashes = _extract_features(batch["text"])
            _, first_idx = np.unique(hashes + row.view(np.uint64), return_index=True)
            unique_hashes, inverse = np.unique(hashes[first_idx], return_inverse=True)
            toxic_counts = np.bincount(
                inverse, batch["label"].to_numpy()[row[first_idx]]
            ).astype(np.int64)
            yield unique_hashes.view(np.int64), toxic_counts, np.bincount(
                inverse
            ) - toxic_counts

    n_toxic, n_clean = sample_df.selectExpr(
        "count_if(label = 1) + 1", "count_if(label = 0) + 1"
    ).first()
    counts_df = map_slices(
        sample_df, count_documents, "feature long, toxic long, clean long"
    )
    totals_df = aggregate(
        counts_df, ["feature"], toxic="sum(toxic)", clean="sum(clean)"
    )
    lift = f"toxic / {n_toxic} / ((clean + 0.5) / {n_clean})"
    candidates_df = totals_df.filter(f"toxic > 1 AND {lift} >= {MIN_LIFT}")
    top_features_df = candidates_df.orderBy(
        F.expr(f"-toxic * ln({lift})"), "feature"
    ).limit(MAX_FEATURES)
    return top_features_df.toArrow()["feature"].to_numpy().view(np.uint64)


def _fit_weights(examples: pa.Table, n_features: int) -> tuple[np.ndarray, float]:
    """Fit an elastic-net logistic regression with non-negative weights using greedy coordinate descent."""
    label = examples["label"].to_numpy()
    weights = np.zeros(n_features)
    if not label.any():
        return weights, -np.inf
    column_lists = examples["columns"].combine_chunks()
    column_order = np.argsort(column_lists.flatten().to_numpy(), kind="stable")
    coo_arrays = (
        column_lists.value_parent_indices(),
        column_lists.flatten(),
        examples["values"].combine_chunks().flatten(),
    )
    row, column, value = (array.to_numpy()[column_order] for array in coo_arrays)
    offsets = np.searchsorted(column, np.arange(n_features + 1))
    bias, scores = np.log(label.sum() / (len(label) - label.sum() + 1)), np.zeros(
        len(label)
    )

    def newton_step(rows, values, penalty_gradient):
        probabilities = sigmoid(bias + scores[rows])
        gradient = (values * (label[rows] - probabilities)).sum() - penalty_gradient
        return np.clip(
            gradient
            / ((values**2 * probabilities * (1 - probabilities)).sum() + L2_PENALTY),
            -2,
            2,
        )

    for _ in range(_SWEEPS):
        gradients = np.bincount(
            column, value * (label - sigmoid(bias + scores))[row], n_features
        )
        new_features = np.argsort(-gradients * (weights == 0), kind="stable")[
            :_NEW_FEATURES_PER_SWEEP
        ]
        for feature in [*np.flatnonzero(weights), *new_features]:
            feature_slice = slice(offsets[feature], offsets[feature + 1])
            penalty_gradient = L1_PENALTY + L2_PENALTY * weights[feature]
            step = max(
                newton_step(row[feature_slice], value[feature_slice], penalty_gradient),
                -weights[feature],
            )
            weights[feature] += step
            scores[row[feature_slice]] += step * value[feature_slice]
        bias += newton_step(slice(None), 1.0, 0.0)
    return weights, float(bias)

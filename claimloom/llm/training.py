"""Shared classifier utilities: bounded sampling of labelled texts and fold assignment."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.llm.tasks import sanitize_text
from claimloom.operators.columns import aggregate

MAX_TRAINING_ROWS = 20_000


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` documents by id hash, returning ``draw`` (the hash), ``label`` and ``text``.

    ``labels`` must contain ``doc_id`` and the column named by ``label_col``. Labels other than 0 and 1, and ids with
    conflicting labels, are dropped. Duplicate ids are resolved by keeping the text that sorts last.
    """
    valid_df = labels.selectExpr("doc_id", f"int({label_col}) AS label").filter(
        "doc_id IS NOT NULL AND label IN (0, 1)"
    )
    consistent_df = aggregate(
        valid_df, ["doc_id"], label="min(label)", highest="max(label)"
    ).filter("label = highest")
    sample_df = (
        consistent_df.selectExpr("doc_id", "label", "xxhash64(doc_id) AS draw")
        .orderBy("draw")
        .limit(max_rows)
    )
    texts_df = docs.select("doc_id", sanitize_text()).join(
        F.broadcast(sample_df), "doc_id"
    )
    return aggregate(texts_df, ["draw", "label"], text="max(text)")


def in_fold(fold: int, n_folds: int) -> str:
    """Return a SQL predicate for whether ``doc_id`` hashes to ``fold`` of ``n_folds``. Null ids match no fold."""
    return f"crc32(CAST(doc_id AS string)) % {n_folds} <=> {fold}"


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits of any magnitude to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)

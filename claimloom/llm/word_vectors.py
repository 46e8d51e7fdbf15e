"""Word vectors trained with random indexing, and document embeddings pooled from them.

Each word has a sparse random *index vector* derived from its hash. A word's vector is the sum of its
neighbours' index vectors across the corpus, with left and right neighbours mapped to different positions
(Sahlgren, Holst and Kanerva, "Permutations as a means to encode order in word space", 2008). Training takes
a single counting pass and needs no vocabulary: words are hashed into the rows of a fixed-size table.
"""

from string import ascii_uppercase, digits, punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from claimloom.llm.arrays import (
    build_byte_lookup,
    value_change_mask,
    hash_spans,
    non_whitespace_mask,
    sizes_to_offsets,
    texts_to_buffer,
)
from claimloom.llm.tasks import aggregate_corpus_counts

DIMENSIONS = 64

# Number of non-zero index vector entries per context side (left or right).
_INDEX_NONZEROS = 2

# Rows reserved for each token kind: ordinary words, and those ending in an uppercase letter, a digit or a
# symbol. A rare word can therefore only collide with tokens of the same kind.
_ROWS_BY_KIND = np.array([24576, 4096, 2048, 2048])
_ROW_OFFSETS = sizes_to_offsets(_ROWS_BY_KIND)
ROWS = int(_ROW_OFFSETS[-1])

_SYMBOL_MASK = build_byte_lookup(punctuation)
_KIND_BY_BYTE = (
    build_byte_lookup(ascii_uppercase)
    + 2 * build_byte_lookup(digits)
    + 3 * _SYMBOL_MASK
)

# Pooling is smoothed with a prior of this many average words, so that short documents are not outliers.
_PRIOR_WORDS = 16
_WORDS_PER_STEP = 8192

# Pooled features: the mean vector, the mean similarity of words at lags 1 and 2, and the log word count.
POOLED_SIZE = DIMENSIONS + 3


def fit_word_vectors(docs: DataFrame) -> np.ndarray:
    """Fit a table of unit-length word vectors, centred on the corpus mean."""
    sums = (
        aggregate_corpus_counts(
            docs, _accumulate_context_vectors, ROWS * (DIMENSIONS + 1)
        )
        .reshape(ROWS, -1)
        .astype(np.float32)
    )
    context = sums[:, :DIMENSIONS]
    counts = sums[:, DIMENSIONS:]
    # Subtract the context expected from frequency alone, which carries no information about the word.
    context -= counts * (context.sum(axis=0) / max(counts.sum(), 1))
    return context / np.maximum(np.linalg.norm(context, axis=1, keepdims=True), 1e-6)


def pool_word_vectors(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Return one row of ``POOLED_SIZE`` features per text, all zeros if the text has no words."""
    _, row_indices, doc_offsets = _words(texts)
    pooled = np.zeros((len(texts), POOLED_SIZE), np.float32)
    for total, doc_start, doc_end in zip(
        pooled, doc_offsets.tolist(), doc_offsets[1:].tolist()
    ):
        for start in range(doc_start, doc_end, _WORDS_PER_STEP):
            window = vectors.take(
                row_indices[start : min(start + _WORDS_PER_STEP + 2, doc_end)], axis=0
            )
            chunk = window[:_WORDS_PER_STEP]
            total[:DIMENSIONS] += np.ones(len(chunk), np.float32) @ chunk
            for lag in (1, 2):
                shifted = window[lag : _WORDS_PER_STEP + lag]
                total[DIMENSIONS + lag - 1] += np.vdot(window[: len(shifted)], shifted)
    n_words = np.diff(doc_offsets)
    pooled /= n_words[:, None] + _PRIOR_WORDS
    pooled[:, -1] = np.log1p(n_words)
    return pooled


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokenize ``texts`` into word hashes, table row indices and document offsets. A run of symbols is one word."""
    data, offsets = texts_to_buffer(texts)
    char_classes = non_whitespace_mask(data).view(np.uint8) + _SYMBOL_MASK.take(data)
    boundaries = np.flatnonzero(value_change_mask(char_classes))
    token_runs = np.flatnonzero(char_classes[boundaries])
    start = boundaries[token_runs]
    end = boundaries[token_runs + 1]
    hashes = hash_spans(data, start, end)
    kind = _KIND_BY_BYTE.take(data[end - 1])
    row_indices = _ROW_OFFSETS.take(kind) + (
        (hashes >> np.uint64(32)).view(np.int64) * _ROWS_BY_KIND.take(kind) >> 32
    )
    return hashes, row_indices, np.searchsorted(start, offsets)


def _accumulate_context_vectors(sums: np.ndarray, texts: pa.Array) -> None:
    """Add the neighbours' index vectors to each word's row of ``sums`` and increment the count in its last column."""
    hashes, row_indices, doc_offsets = _words(texts)
    row_starts = row_indices * (DIMENSIONS + 1)
    hash_bits = hashes.view(np.int64)
    np.add.at(sums, row_starts + DIMENSIONS, 1)
    same_doc_mask = np.ones(len(row_indices) + 1, np.int64)
    same_doc_mask[doc_offsets] = 0
    for target_starts, neighbour_bits in (
        (row_starts[1:], hash_bits[:-1]),
        (row_starts[:-1], hash_bits[1:] >> 8 * _INDEX_NONZEROS),
    ):
        for entry in range(_INDEX_NONZEROS):
            entry_bits = neighbour_bits >> 8 * entry
            np.add.at(
                sums,
                target_starts + (entry_bits >> 1 & DIMENSIONS - 1),
                (2 * (entry_bits & 1) - 1) * same_doc_mask[1:-1],
            )

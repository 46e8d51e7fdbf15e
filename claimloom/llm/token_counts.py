"""Exact token counts using a two-tier cache within each task, without shuffling pre-tokens.

The first tier is a broadcast table of token counts for the most frequent pre-tokens. Misses fall back to a
worker-local cache, and only pre-tokens missing from both are encoded. Both tiers are keyed by the pre-token's
64-bit hash. They affect performance only, not the resulting counts.
"""

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from claimloom.llm.arrays import decode_spans, hash_spans, sizes_to_offsets
from claimloom.llm.hash_table import HashTable
from claimloom.llm.pre_tokens import TokenizerFile, encoder_for
from claimloom.llm.tasks import map_slices, sanitize_text, with_computed_columns

# Each entry takes 18 bytes in the broadcast table and 24 bytes in the worker cache.
FREQUENT_PRE_TOKENS = 1 << 17
CACHED_PRE_TOKENS = 1 << 21

# Approximate sample size and number of tasks used to estimate pre-token frequencies.
SAMPLE_DOCUMENTS = 8000
_SAMPLE_TASKS = 4


def build_token_count_cache(
    docs: DataFrame,
    tokenizer_path: str,
    entries: int = FREQUENT_PRE_TOKENS,
    sample_documents: int = SAMPLE_DOCUMENTS,
) -> HashTable:
    """Build a token count lookup table for up to ``entries`` pre-tokens that recur in a sample of ``docs``."""
    tokenizer = TokenizerFile.read(tokenizer_path)
    empty_cache = HashTable(0)

    def count_top_pre_tokens(batches):
        stats = np.zeros((3, 0), np.int64)
        for batch in batches:
            keys, lengths, _ = _pre_token_lengths(batch["text"], tokenizer, empty_cache)
            batch_stats = np.stack(
                [keys.view(np.int64), lengths, np.ones_like(lengths)]
            )
            stats = _merge_top_counts(np.hstack([stats, batch_stats]), entries)
        yield stats

    texts_df = docs.select(sanitize_text())
    sample_df = texts_df.sample(
        min(1.0, sample_documents / max(texts_df.count(), 1)), seed=0
    ).repartition(_SAMPLE_TASKS)
    partial_stats = map_slices(
        sample_df, count_top_pre_tokens, "key long, length long, times long"
    ).toArrow()
    keys, lengths, frequencies = _merge_top_counts(
        np.stack([column.to_numpy() for column in partial_stats.columns]), entries
    )
    should_cache = (frequencies > 1) & (lengths < 255)
    return HashTable.of(
        keys[should_cache].view(np.uint64), (lengths[should_cache] + 1).astype(np.uint8)
    )


def count_tokens(
    docs: DataFrame, tokenizer_path: str, shared_cache: HashTable | None = None
) -> DataFrame:
    """Add ``n_tokens``, the number of tokens in the full text, without adding special tokens.

    ``shared_cache`` must come from ``build_token_count_cache`` with the same tokenizer. By default it is built
    from ``docs``. Null or empty texts have 0 tokens.
    Returns one row per input row, including duplicates and null ids, so empty input gives an empty result.
    Other columns are preserved, but an existing ``n_tokens`` column is overwritten.
    """
    tokenizer = TokenizerFile.read(tokenizer_path)
    broadcast_cache = docs.sparkSession.sparkContext.broadcast(
        shared_cache or build_token_count_cache(docs, tokenizer_path)
    )

    def count_batch(texts):
        _, lengths, offsets = _pre_token_lengths(
            texts, tokenizer, broadcast_cache.value
        )
        return [np.diff(sizes_to_offsets(lengths)[offsets])]

    return with_computed_columns(docs, count_batch, "n_tokens long", sanitize_text())


@lru_cache(maxsize=1)
def _get_worker_cache(tokenizer: TokenizerFile) -> HashTable:
    return HashTable(CACHED_PRE_TOKENS)


def _pre_token_lengths(
    texts: pa.Array, tokenizer: TokenizerFile, shared_cache: HashTable
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each pre-token's hash and token count, and the text offsets. Caches store count + 1, as 0 is a miss."""
    encoder = encoder_for(tokenizer)
    worker_cache = _get_worker_cache(tokenizer)
    data, spans = encoder.pre_tokens(texts)
    keys = hash_spans(data, spans.start, spans.end)
    values = shared_cache.find(keys).astype(np.int64)
    shared_misses = np.flatnonzero(values == 0)
    values[shared_misses] = worker_cache.find(keys[shared_misses])
    misses = shared_misses[values[shared_misses] == 0]
    if len(misses):
        new_keys, first_idx, inverse = np.unique(
            keys[misses], return_index=True, return_inverse=True
        )
        _, lengths = encoder.encode(
            decode_spans(
                data, spans.start[misses[first_idx]], spans.end[misses[first_idx]]
            )
        )
        values[misses] = lengths[inverse] + 1
        if worker_cache.size + len(new_keys) <= worker_cache.capacity:
            worker_cache.add(new_keys, lengths + 1)
        else:
            _get_worker_cache.cache_clear()
    return keys, values - 1, spans.bounds


def _merge_top_counts(stats: np.ndarray, entries: int) -> np.ndarray:
    """Merge the (key, length, frequency) columns of ``stats`` by key and keep the ``entries`` most frequent."""
    keys, first_idx, inverse = np.unique(
        stats[0], return_index=True, return_inverse=True
    )
    frequencies = np.bincount(inverse, stats[2], len(keys)).astype(np.int64)
    return np.stack([keys, stats[1, first_idx], frequencies])[
        :, np.argsort(-frequencies, kind="stable")[:entries]
    ]

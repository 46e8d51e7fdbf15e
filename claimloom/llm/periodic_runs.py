"""Detect and collapse consecutively repeated word sequences.

A *run* is a maximal sequence of words that repeats at a fixed distance, its *period*. Short periods are found
by comparing the text with itself at each lag. Longer periods are searched one scale at a time, where a scale
covers the periods from P to 1.5 P:

1. Hash every n-gram of 1.5 P words. The smallest hash in each window of P / 2 + 1 n-grams is a *minimizer*.
2. A window spans 2 P words, so a run of three periods contains the same window twice, with equal minimizers one
   period apart. An n-gram covers a full period, so no equal n-gram lies between them and only consecutive
   occurrences of a minimizer need to be paired.
3. Each pair seeds an exact comparison at its lag, extended by one window on either side.

No run is missed, and a text of n words takes about log n passes. No shuffle is required.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from claimloom.llm.arrays import (
    build_binary_array,
    value_change_mask,
    mix64,
    non_whitespace_mask,
    sizes_to_offsets,
    ranges,
    sliding_window_reduce,
    mask_to_spans,
    texts_to_buffer,
    find_true_runs,
)
from claimloom.llm.tasks import Columns, sanitize_text, with_computed_columns

MIN_RUN_WORDS = 24
MIN_REPEATS = 3

# Below this period, windows are so narrow that most n-grams would be minimizers.
INITIAL_SCALE = 12

_POSITION_MASK = np.uint64((1 << 32) - 1)
_RUNS_SCHEMA = "periodic_runs array<struct<start: long, length: long, period: long>>"


def collapse_periodic_runs(
    docs: DataFrame, min_words: int = MIN_RUN_WORDS, min_repeats: int = MIN_REPEATS
) -> DataFrame:
    """Add ``periodic_runs``, sorted by ``start`` and then minimal ``period``, and ``collapsed_text``.

    Words are split on ASCII whitespace, indexed from 0 and compared exactly. A run is reported if its ``length``
    is at least ``min_words`` words and ``min_repeats`` periods. Runs may overlap. The collapsed text drops every
    word after the first period of any run and joins the remaining words with single spaces.

    Each text is processed in full, using about 25 times its size in memory. Null or empty text has no runs and
    collapses to an empty string.

    Returns one row per input row, including duplicates and null ids, so empty input gives an empty result.
    Other columns are preserved unless an added column has the same name.
    """
    if min_repeats < 3:
        raise ValueError("min_repeats must be at least 3")
    collapse = partial(collapse_batch, min_words=min_words, min_repeats=min_repeats)
    return with_computed_columns(
        docs, collapse, f"{_RUNS_SCHEMA}, collapsed_text string", sanitize_text()
    )


def summarise_runs(collapsed_df: DataFrame) -> DataFrame:
    """Summarise each ``collapse_periodic_runs`` row: ``n_runs``, the most repetitive run, and run and text hashes.

    The most repetitive run spans the most periods, reported in thousandths as ``exponent_milli``. Ties are broken
    by lowest start, then lowest period. Its four columns are null if the row has no runs.
    """
    is_better_expr = (
        "best IS NULL OR run.length * best.period > best.length * run.period"
    )
    best_run_expr = f"aggregate(periodic_runs, get(periodic_runs, 0), (best, run) -> if({is_better_expr}, run, best))"
    run_lines_expr = r"transform(periodic_runs, run -> concat_ws(',', run.start, run.length, run.period) || '\n')"
    return collapsed_df.selectExpr(
        "doc_id", "periodic_runs", "collapsed_text", f"{best_run_expr} AS best"
    ).selectExpr(
        "doc_id",
        "bigint(size(periodic_runs)) AS n_runs",
        "best.*",
        "1000 * best.length div best.period AS exponent_milli",
        f"sha2(array_join({run_lines_expr}, ''), 256) AS runs_sha256",
        "sha2(collapsed_text, 256) AS collapsed_sha256",
    )


def collapse_batch(texts: pa.Array, min_words: int, min_repeats: int) -> Columns:
    """Return the periodic runs and collapsed text for each text in the batch."""
    data, offsets = texts_to_buffer(texts)
    is_word_byte = non_whitespace_mask(data)
    spans = mask_to_spans(is_word_byte, offsets)
    words = build_binary_array(
        data[is_word_byte], sizes_to_offsets(spans.end - spans.start)
    )
    # Terminate each text with a unique sentinel so that runs cannot cross text boundaries.
    sentinels = len(words) + np.arange(len(texts))
    symbols = np.insert(
        words.dictionary_encode().indices.to_numpy(), spans.bounds[1:], sentinels
    )
    bounds = spans.bounds + np.arange(len(texts) + 1)

    candidates = np.hstack(
        [
            *_find_short_period_runs(symbols),
            *_find_seeded_runs(symbols, bounds, min_repeats),
        ]
    )
    candidates = candidates[
        :,
        candidates[1] - candidates[0]
        >= np.maximum(min_words, min_repeats * candidates[2]),
    ]
    # Multiples of a period match the same span, so deduplicate on (start, end) and keep the smallest period.
    candidates = candidates[:, np.lexsort(candidates[::-1])]
    candidates = candidates[
        :, value_change_mask(candidates[0]) | value_change_mask(candidates[1])
    ]
    start, end, period = candidates[:, np.lexsort((candidates[2], candidates[0]))]

    row = np.searchsorted(bounds, start, "right") - 1
    runs = pa.StructArray.from_arrays(
        [start - bounds[row], end - start, period], ["start", "length", "period"]
    )
    start_counts, end_counts = (
        np.bincount(positions - row, minlength=len(words) + 1)
        for positions in (start + period, end)
    )
    keep_mask = np.cumsum(start_counts - end_counts)[:-1] == 0
    collapsed = pc.binary_join(
        pa.ListArray.from_arrays(
            sizes_to_offsets(keep_mask)[spans.bounds], words.filter(keep_mask)
        ),
        b" ",
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(start, bounds), runs
    ), collapsed.cast(pa.string())


def _find_short_period_runs(symbols: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the start, end and period of candidate runs with a period below ``INITIAL_SCALE``."""
    for lag in range(1, INITIAL_SCALE):
        start, end = find_true_runs(symbols[lag:] == symbols[:-lag])
        yield np.stack([start, end + lag, np.full_like(start, lag)])


def _find_seeded_runs(
    symbols: np.ndarray, bounds: np.ndarray, min_repeats: int
) -> Iterator[np.ndarray]:
    """Yield the start, end and period of candidate runs around each scale's seeds, skipping texts too short for it."""
    positions = np.arange(len(symbols))
    text_sizes = np.repeat(np.diff(bounds), np.diff(bounds))
    hashes = mix64(symbols.astype(np.uint64) + 1)
    ngram_size = 1
    min_period = INITIAL_SCALE
    while len(
        active_idx := np.flatnonzero(
            text_sizes[: len(hashes)] > min_repeats * min_period
        )
    ):
        max_period = min_period + min_period // 2
        window_size = min_period // 2 + 1
        # N-grams that extend past their text include its unique sentinel, so their other content is irrelevant.
        padded = np.append(
            hashes[active_idx], np.zeros(max_period - ngram_size, np.uint64)
        )
        hashes = sliding_window_reduce(
            lambda left, right: mix64(mix64(left) + right),
            padded,
            ngram_size,
            max_period,
        )
        positions = positions[active_idx]
        text_sizes = text_sizes[active_idx]
        ngram_size = max_period
        window_minima = sliding_window_reduce(
            np.minimum,
            hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64),
            1,
            window_size,
        )
        minimizers = (
            window_minima[value_change_mask(window_minima)] & _POSITION_MASK
        ).view(np.int64)
        minimizers = minimizers[np.argsort(hashes[minimizers], kind="stable")]
        repeat_idx = np.flatnonzero(~value_change_mask(hashes[minimizers]))
        seed = positions[minimizers[repeat_idx - 1]]
        period = positions[minimizers[repeat_idx]] - seed
        in_scale = (period >= min_period) & (period <= max_period)
        yield _extend_seeds(
            symbols, seed[in_scale], period[in_scale], ngram_size, window_size
        )
        min_period = max_period + 1


def _extend_seeds(
    symbols: np.ndarray,
    seed: np.ndarray,
    period: np.ndarray,
    ngram_size: int,
    window_size: int,
) -> np.ndarray:
    """Extend seeds into runs. Same-period seeds with adjacent or overlapping n-grams are chained and compared once."""
    order = np.lexsort((seed, period))
    seed, period = seed[order], period[order]
    is_chain_start = value_change_mask(period) | (np.diff(seed, prepend=0) > ngram_size)
    period = period[is_chain_start]
    range_starts = np.maximum(seed[is_chain_start] - window_size, 0)
    sizes = (
        np.minimum(
            seed[np.roll(is_chain_start, -1)] + ngram_size + window_size,
            len(symbols) - period,
        )
        - range_starts
    )
    positions = ranges(range_starts, sizes)
    lag = np.repeat(period, sizes)
    is_match = symbols[positions] == symbols[positions + lag]
    is_match[sizes_to_offsets(sizes)[1:] - 1] = False
    start, end = find_true_runs(is_match)
    return np.stack([positions[start], positions[end - 1] + 1 + lag[start], lag[start]])

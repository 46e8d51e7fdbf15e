"""Find repeated substrings in a block of bytes using the Burrows-Wheeler transform (BWT).

Longest common prefix (LCP) lengths come from the breadth-first backward search of Beller, Gog, Ohlebusch and
Schnattinger, "Computing the longest common prefix array based on the Burrows-Wheeler transform" (2013).
The search finds them in increasing order, so it can stop at the minimum repeat length.
"""

import numpy as np

from claimloom.llm.arrays import value_change_mask, sizes_to_offsets, ranges


def build_cyclic_suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Build the cyclic suffix array of ``data``, sorted by at least the first ``depth`` bytes."""
    rank, width = data.astype(np.int64), 1
    while True:
        rank_bits = max(int(rank.max()).bit_length(), 1)
        sort_key = rank
        for i in range(1, 63 // rank_bits):
            sort_key = sort_key << rank_bits | np.roll(rank, -i * width)
        width *= 63 // rank_bits
        suffix_array = np.argsort(sort_key)
        if width >= depth:
            return suffix_array
        rank = np.empty_like(rank)
        rank[suffix_array] = np.cumsum(value_change_mask(sort_key[suffix_array])) - 1


def build_bounded_lcp_array(bwt: np.ndarray, max_lcp: int) -> np.ndarray:
    """Return each sorted suffix's LCP length with its predecessor, capped at ``max_lcp``. The first entry is 0.

    Iteration n holds intervals of suffixes that share an n-byte prefix. Each interval is extended backward
    by every byte that precedes it. If a new interval ends at an unvisited boundary, the suffixes on either
    side share exactly n bytes, and only those intervals are kept for the next iteration. The BWT is traversed
    by runs of equal bytes, since repetitive text produces few runs.
    """
    run_start = np.flatnonzero(value_change_mask(bwt))
    run_end = np.append(run_start[1:], len(bwt))
    position_to_run = np.repeat(np.arange(len(run_start)), run_end - run_start)
    run_order = np.argsort(bwt[run_start], kind="stable")
    # Backward extension (LF mapping) shifts every suffix in a run by the same offset.
    lf_shift = np.empty_like(run_start)
    lf_shift[run_order] = (
        sizes_to_offsets((run_end - run_start)[run_order])[:-1] - run_start[run_order]
    )
    repeat_idx = np.flatnonzero(~value_change_mask(bwt[run_start[run_order]]))
    prev_same = np.full_like(run_start, -1)
    next_same = np.full_like(run_start, len(run_start))
    prev_same[run_order[repeat_idx]], next_same[run_order[repeat_idx - 1]] = (
        run_order[repeat_idx - 1],
        run_order[repeat_idx],
    )

    lcp = np.full(len(bwt) + 1, max_lcp, np.int32)
    lcp[[0, -1]] = 0
    low, high = np.array([0]), np.array([len(bwt)])
    for length in range(max_lcp):
        first = position_to_run[low]
        last = position_to_run[high - 1]
        run = ranges(first, last - first + 1)
        interval = np.repeat(np.arange(len(low)), last - first + 1)
        shift = lf_shift[run]
        # Intervals within an iteration are disjoint, so sorting starts and ends separately pairs them correctly.
        low = np.sort(
            (np.maximum(run_start[run], low[interval]) + shift)[
                prev_same[run] < first[interval]
            ]
        )
        high = np.sort(
            (np.minimum(run_end[run], high[interval]) + shift)[
                next_same[run] > last[interval]
            ]
        )
        unvisited = lcp[high] == max_lcp
        low, high = low[unvisited], high[unvisited]
        lcp[high] = length
        if not len(low):
            break
    return lcp[:-1]


def repeated_substring_mask(
    data: np.ndarray, weights: np.ndarray, length: int
) -> np.ndarray:
    """Return a mask of positions whose substring of ``length`` bytes occurs at least twice.

    ``weights`` is the number of occurrences each position represents, or 0 if its substring overruns its text.
    """
    suffix_array = build_cyclic_suffix_array(data, length)
    is_group_start = build_bounded_lcp_array(data[suffix_array - 1], length) < length
    occurrences = np.add.reduceat(
        weights[suffix_array], np.flatnonzero(is_group_start), dtype=np.int64
    )
    is_repeated = np.empty(len(data), bool)
    is_repeated[suffix_array] = (occurrences > 1)[np.cumsum(is_group_start) - 1]
    return is_repeated & (weights > 0)

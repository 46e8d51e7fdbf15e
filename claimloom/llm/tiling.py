"""Task-local greedy string tiling of benchmark items against documents.

Tiling covers an item with the longest passages it shares with a document, using each word of either at most once
(Wise, "String similarity via greedy string tiling and running Karp-Rabin matching", 1993). A *seed* is a word
n-gram of the minimum tile length. Only pairs whose shared seeds could reach the coverage threshold are tiled, and
only within the spans those seeds cover.
"""

import heapq
from collections import defaultdict
from collections.abc import Iterable
from functools import cache, partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from claimloom.llm.arrays import (
    value_change_mask,
    hash_spans,
    word_char_mask,
    lowercase_utf8,
    ranges,
    texts_to_buffer,
    find_true_runs,
)
from claimloom.llm.hash_table import HashTable

# Seeds with more occurrences across items than this (e.g. instruction boilerplate) are indexed only when necessary.
COMMON_SEED = 32

# Unicode ranges of scripts written without spaces: Thai and Lao, Myanmar, Khmer, then kana and Han.
UNSPACED_BLOCKS = (
    (0x0E00, 0x0F00),
    (0x1000, 0x10A0),
    (0x1780, 0x1800),
    (0x3040, 0xA000),
    (0xF900, 0xFB00),
)
# CJK punctuation and the full-width forms of ASCII punctuation.
WIDE_PUNCTUATION = ((0x3000, 0x3040), (0xFF00, 0xFF10), (0xFF1A, 0xFF21))

# Separates the spans of an excerpt so that no tile crosses a span boundary.
_SENTINEL_HASH = 0

_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 1 << 64)


class MatchThresholds(NamedTuple):
    """Thresholds for deciding whether a document contains an item.

    Attributes:
        tile_words: minimum tile length in words. Shorter items must match as a single tile.
        coverage: minimum fraction of the item that tiles must cover.
        covered_words: additional minimum on covered words, since half of a short item may be just a common phrase.
        short_coverage: fraction of the item that is sufficient even if ``covered_words`` is not reached.
    """

    tile_words: int = 4
    coverage: float = 0.5
    covered_words: int = 10
    short_coverage: float = 0.9

    def widths(self, sizes: np.ndarray) -> np.ndarray:
        """Return the seed width for items with ``sizes`` words."""
        return sizes.clip(1, self.tile_words)

    def needed(self, sizes: np.ndarray) -> np.ndarray:
        """Return the number of covered words required to match items with ``sizes`` words."""
        short_threshold = np.minimum(self.short_coverage * sizes, self.covered_words)
        return np.ceil(
            np.maximum(self.coverage * sizes, short_threshold).round(9)
        ).astype(np.int64)


class SeedIndex:
    """Word hashes of a set of benchmark items, with an inverted index from each seed to its start positions."""

    def __init__(self, items: pa.Table, thresholds: MatchThresholds):
        self._ids = items["item_id"].to_pylist()
        self._words, self._bounds = hash_words(items["text"].combine_chunks())
        sizes = np.diff(self._bounds)
        self._needed = thresholds.needed(sizes)
        self._widths = thresholds.widths(sizes)
        self._all_widths = {thresholds.tile_words, *self._widths[sizes > 0].tolist()}
        positions, item, seeds = extract_item_seeds(
            self._words, self._bounds, thresholds
        )
        _, inverse, counts = np.unique(seeds, return_inverse=True, return_counts=True)
        is_common = counts[inverse] > COMMON_SEED
        # If an item's common seeds can't reach the threshold alone, skip indexing them and assume they always match.
        covered = np.bincount(
            item[is_common],
            _incremental_coverage(positions[is_common], self._widths[item[is_common]]),
            len(sizes),
        )
        self._credit = np.where(covered < self._needed, covered, 0)
        indexed = np.flatnonzero(~is_common | (self._credit[item] == 0))
        indexed = indexed[np.argsort(seeds[indexed])]
        starts = np.flatnonzero(value_change_mask(seeds[indexed]))
        self._table = HashTable.of(
            seeds[indexed[starts]],
            np.arange(1, len(starts) + 1, dtype=np.int32),
            1 << 16,
        )
        self._places = positions[indexed]
        self._seed_bounds = np.append(starts, len(indexed))

    def matches(self, texts: pa.Array) -> list[list[tuple]]:
        """Return, for each text, the (id, coverage, tiles) of every item that meets the coverage threshold."""
        words, offsets = hash_words(texts)
        results = [[] for _ in range(len(texts))]
        for row, pairs in groupby(self._candidates(words, offsets), itemgetter(0)):
            get_indexed_doc = cache(
                partial(IndexedDocument, words[offsets[row] : offsets[row + 1]])
            )
            for _, item in pairs:
                item_words = self._words[self._bounds[item] : self._bounds[item + 1]]
                tiles = get_indexed_doc(int(self._widths[item])).tiles(item_words)
                if (covered := sum(length for _, _, length in tiles)) >= self._needed[
                    item
                ]:
                    results[row].append(
                        (self._ids[item], covered / len(item_words), tiles)
                    )
        return results

    def _candidates(
        self, words: np.ndarray, offsets: np.ndarray
    ) -> list[tuple[int, int]]:
        """Return (text, item) pairs whose seed coverage, an upper bound on tile coverage, meets the threshold."""
        _, row, seeds = extract_text_seeds(words, offsets, self._all_widths)
        seed_ids = self._table.find(seeds)
        hits = np.flatnonzero(seed_ids)
        if not len(hits):
            return []
        row, seed = np.divmod(
            np.unique(row[hits] * self._table.size + seed_ids[hits] - 1),
            self._table.size,
        )
        counts = self._seed_bounds[seed + 1] - self._seed_bounds[seed]
        hit_keys = np.sort(
            np.repeat(row, counts) * len(self._words)
            + self._places[ranges(self._seed_bounds[seed], counts)]
        )
        row, positions = np.divmod(hit_keys, len(self._words))
        item = np.searchsorted(self._bounds, positions, "right") - 1
        pair_starts = np.flatnonzero(value_change_mask(row) | value_change_mask(item))
        covered = np.add.reduceat(
            _incremental_coverage(hit_keys, self._widths[item]), pair_starts
        )
        candidates = pair_starts[
            covered + self._credit[item[pair_starts]] >= self._needed[item[pair_starts]]
        ]
        return list(zip(row[candidates].tolist(), item[candidates].tolist()))


class IndexedDocument:
    """A document's word hashes with a sorted seed index, to avoid rescanning the document for every item."""

    def __init__(self, words: np.ndarray, min_tile_words: int):
        seeds = _rolling_hashes(words, min_tile_words)
        self._words = words
        self._width = min_tile_words
        self._places = np.argsort(seeds)
        self._seeds = seeds[self._places]

    def tiles(self, item: np.ndarray) -> list[tuple[int, int, int]]:
        """Tile ``item`` against the document with ``find_greedy_tiles``. Only words in a shared seed can be tiled."""
        item_seeds = np.unique(_rolling_hashes(item, self._width))
        start, end = (
            np.searchsorted(self._seeds, item_seeds, side) for side in ("left", "right")
        )
        shared_positions = np.sort(self._places[ranges(start, end - start)])
        increments = _incremental_coverage(shared_positions, self._width)
        covered = ranges(shared_positions + self._width - increments, increments)
        gaps = np.flatnonzero(np.diff(covered) > 1) + 1
        excerpt = np.insert(self._words[covered], gaps, _SENTINEL_HASH)
        doc_positions = np.insert(covered, gaps, -1)
        return [
            (item_pos, int(doc_positions[excerpt_pos]), length)
            for item_pos, excerpt_pos, length in find_greedy_tiles(
                item, excerpt, self._width
            )
        ]


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of the lowercased words and each text's offset into them.

    A word is a run of letters and digits, or a single character of a script written without spaces.
    """
    data, offsets = texts_to_buffer(texts)
    in_word = word_char_mask(data)
    lead_positions = np.flatnonzero(data >> 4 == 0xE)
    byte_indices = lead_positions[:, None] + np.arange(3)
    code_points = (data[byte_indices] & [0xF, 0x3F, 0x3F]) @ [1 << 12, 1 << 6, 1]

    def in_blocks(blocks: tuple) -> np.ndarray:
        return np.searchsorted(np.ravel(blocks), code_points, "right") % 2 == 1

    in_word[byte_indices[in_blocks(WIDE_PUNCTUATION)]] = False
    is_boundary = value_change_mask(in_word)
    unspaced_starts = lead_positions[in_blocks(UNSPACED_BLOCKS)]
    is_boundary[unspaced_starts] = is_boundary[unspaced_starts + 3] = True
    boundaries = np.flatnonzero(is_boundary)
    start_idx = np.flatnonzero(in_word[boundaries])
    start = boundaries[start_idx]
    end = boundaries[start_idx + 1]
    return hash_spans(lowercase_utf8(data), start, end), np.searchsorted(start, offsets)


def extract_text_seeds(
    words: np.ndarray, offsets: np.ndarray, widths: Iterable[int]
) -> tuple[np.ndarray, ...]:
    """Return the position, text index and hash of every word n-gram within a text, for each n in ``widths``."""
    results = []
    for width in widths:
        counts = np.maximum(np.diff(offsets) - width + 1, 0)
        positions = ranges(offsets[:-1], counts)
        results.append(
            (
                positions,
                np.repeat(np.arange(len(counts)), counts),
                _rolling_hashes(words, width)[positions],
            )
        )
    return tuple(map(np.concatenate, zip(*results)))


def extract_item_seeds(
    words: np.ndarray, offsets: np.ndarray, thresholds: MatchThresholds
) -> tuple[np.ndarray, ...]:
    """Like ``extract_text_seeds``, but use each item's own seed width and return seeds in position order."""
    widths = thresholds.widths(np.diff(offsets))
    counts = np.diff(offsets) - widths + 1
    positions = ranges(offsets[:-1], counts)
    item = np.repeat(np.arange(len(counts)), counts)
    seeds = np.zeros(len(positions), np.uint64)
    for width in np.unique(widths).tolist():
        has_width = widths[item] == width
        seeds[has_width] = _rolling_hashes(words, width)[positions[has_width]]
    return positions, item, seeds


def _incremental_coverage(positions: np.ndarray, width: int | np.ndarray) -> np.ndarray:
    """Count the words each seed covers that earlier seeds do not. ``positions`` must be in ascending order."""
    return np.minimum(np.diff(positions + width, prepend=0), width)


def _rolling_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Compute the Karp-Rabin hash of every n-gram of ``width`` words as a difference of prefix sums."""
    powers, inverses = (
        np.cumprod(np.full(len(words), factor, np.uint64))
        for factor in (_HASH_BASE, _HASH_BASE_INVERSE)
    )
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * powers)])
    n_windows = max(len(words) - width + 1, 0)
    return (prefix_sums[width:] - prefix_sums[:n_windows]) * inverses[:n_windows]


def find_greedy_tiles(
    item: np.ndarray, doc: np.ndarray, min_words: int
) -> list[tuple[int, int, int]]:
    """Return the tiles of two word-hash arrays as (position in ``item``, position in ``doc``, length), longest first.

    Each scan looks for unmarked matches of at least the search length, which starts at the length of the shorter
    array and is then halved. If a longer tile partly covers a match, its unmarked remainder is requeued.
    """
    item_unmarked = np.ones(len(item), bool)
    doc_unmarked = np.ones(len(doc), bool)
    tiles = []
    search_length = 2 * min(len(item), len(doc))
    while search_length > min_words and item_unmarked.sum() >= min_words:
        search_length = max(search_length // 2, min_words)
        queue = _find_maximal_matches(
            item, item_unmarked, doc, doc_unmarked, search_length
        )
        heapq.heapify(queue)
        while queue:
            neg_length, item_pos, doc_pos = heapq.heappop(queue)
            item_span = slice(item_pos, item_pos - neg_length)
            doc_span = slice(doc_pos, doc_pos - neg_length)
            if np.count_nonzero(item_unmarked[item_span]) < search_length:
                continue
            is_match = (
                item_unmarked[item_span]
                & doc_unmarked[doc_span]
                & (item[item_span] == doc[doc_span])
            )
            if is_match.all():
                item_unmarked[item_span] = doc_unmarked[doc_span] = False
                tiles.append((item_pos, doc_pos, -neg_length))
                continue
            for start, end in zip(
                *(boundaries.tolist() for boundaries in find_true_runs(is_match))
            ):
                if end - start >= search_length:
                    heapq.heappush(
                        queue, (start - end, item_pos + start, doc_pos + start)
                    )
    return tiles


def _find_maximal_matches(
    item: np.ndarray,
    item_unmarked: np.ndarray,
    doc: np.ndarray,
    doc_unmarked: np.ndarray,
    search_length: int,
) -> list[tuple[int, int, int]]:
    """Return (-length, item position, doc position) of unmarked hash matches of at least ``search_length`` words."""
    item_positions, item_hashes = _hash_unmarked_ngrams(
        item, item_unmarked, search_length
    )
    doc_positions, doc_hashes = _hash_unmarked_ngrams(doc, doc_unmarked, search_length)
    is_shared = np.isin(doc_hashes, item_hashes)
    item_hash_by_pos = dict(zip(item_positions.tolist(), item_hashes.tolist()))
    doc_hash_by_pos = dict(
        zip(doc_positions[is_shared].tolist(), doc_hashes[is_shared].tolist())
    )
    positions_by_hash = defaultdict(list)
    for item_pos, ngram_hash in item_hash_by_pos.items():
        positions_by_hash[ngram_hash].append(item_pos)
    matches = []
    for doc_pos, ngram_hash in doc_hash_by_pos.items():
        for item_pos in positions_by_hash.get(ngram_hash, ()):
            if item_hash_by_pos.get(item_pos - 1, -1) != doc_hash_by_pos.get(
                doc_pos - 1
            ):
                run_length = 1
                while item_hash_by_pos.get(
                    item_pos + run_length, -1
                ) == doc_hash_by_pos.get(doc_pos + run_length):
                    run_length += 1
                matches.append((1 - run_length - search_length, item_pos, doc_pos))
    return matches


def _hash_unmarked_ngrams(
    words: np.ndarray, unmarked: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the position and hash of each n-gram of ``width`` unmarked words."""
    start, end = find_true_runs(unmarked)
    positions = ranges(start, np.maximum(end - start - width + 1, 0))
    return positions, _rolling_hashes(words, width)[positions]

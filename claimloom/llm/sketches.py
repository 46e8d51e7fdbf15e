"""Word shingling and similarity sketches, vectorised over batches of texts."""

import numpy as np
import pyarrow as pa

from claimloom.llm.arrays import (
    value_change_mask,
    hash_spans,
    lowercase_ascii,
    mix64,
    non_whitespace_mask,
    sizes_to_offsets,
    ranges,
    mask_to_spans,
    texts_to_buffer,
)

_EMPTY_SENTINEL = np.iinfo(np.uint64).max


def build_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order, and the offsets that delimit the sets.

    Words are delimited by ASCII whitespace, and A-Z is lowercased. A text shorter than one shingle produces
    a single shingle of all its words, and a text with no words produces none.
    """
    data, offsets = texts_to_buffer(texts)
    words = mask_to_spans(non_whitespace_mask(data), offsets)
    hashes = hash_spans(lowercase_ascii(data), words.start, words.end)
    n_words = np.diff(words.bounds)
    counts = np.maximum(n_words - shingle_words + 1, n_words > 0)
    first_word = ranges(words.bounds[:-1], counts)
    available_words = np.repeat(n_words, counts)
    shingles = np.zeros(len(first_word), np.uint64)
    for position in range(shingle_words):
        shingles = mix64(
            shingles
            + hashes.take(first_word + position, mode="clip")
            * (position < available_words)
        )
    bounds = sizes_to_offsets(counts)
    for start, end in zip(bounds.tolist(), bounds[1:].tolist()):
        shingles[start:end].sort()
    distinct_mask = value_change_mask(shingles)
    distinct_mask[bounds[:-1][counts > 0]] = True
    return shingles[distinct_mask], sizes_to_offsets(distinct_mask)[bounds]


def compute_similarity_sketches(
    elements: np.ndarray, bounds: np.ndarray, n_bins: int
) -> np.ndarray:
    """Compute a sketch of ``n_bins`` values for each set.

    Two sketches match at a given position with probability equal to the Jaccard similarity of their sets.
    Implements Dahlgaard, Knudsen and Thorup, "Fast similarity sketching" (2017). Each round hashes every
    element to one bin, and a bin keeps the minimum value from the earliest round that hit it. A set is done
    once all its bins are filled, which takes one round for a large set. After ``n_bins`` rounds, bins are
    assigned round-robin instead of by hash, so even a single element fills them all.
    """
    set_sizes = np.diff(bounds)
    sketches = np.full((len(set_sizes), n_bins), _EMPTY_SENTINEL)
    unfilled = np.flatnonzero(set_sizes)
    rounds_done = 0
    while len(unfilled):
        # Extra rounds do not change the result, so batch them for the small sets that need many.
        rounds = np.arange(
            rounds_done,
            min(rounds_done + rounds_done // 2 + 1, 2 * n_bins),
            dtype=np.uint64,
        )[:, None]
        hashes = mix64(
            elements[ranges(bounds[unfilled], set_sizes[unfilled])] ^ mix64(rounds + 1)
        )
        bins = np.where(
            rounds < n_bins, (hashes >> 32) * n_bins >> 32, rounds % n_bins
        ).view(np.int64)
        flat_indices = np.repeat(unfilled * n_bins, set_sizes[unfilled]) + bins
        np.minimum.at(
            sketches.ravel(),
            flat_indices.ravel(),
            (rounds << 48 | hashes & (1 << 48) - 1).ravel(),
        )
        unfilled = unfilled[(sketches[unfilled] == _EMPTY_SENTINEL).any(axis=1)]
        rounds_done = rounds_done + len(rounds)
    return sketches


def compute_band_keys(sketches: np.ndarray, n_bands: int) -> np.ndarray:
    """Compute one LSH key per sketch and band. Keys match when all values in the band match."""
    keys = mix64(np.arange(1, n_bands + 1, dtype=np.uint64))
    for values in np.split(sketches, sketches.shape[1] // n_bands, axis=1):
        keys = mix64(keys + values)
    return keys

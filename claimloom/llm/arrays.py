"""Vectorised byte-level operations on batches of text: ragged arrays, word boundaries and hashing."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# LOW_BYTE_MASKS[n] selects the first n bytes of a little-endian 64-bit integer.
LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

_BYTE_VALUES = np.arange(256, dtype=np.uint8)
_IS_WORD_BYTE = np.array(
    [byte >= 0x80 or chr(byte).isalnum() or chr(byte) == "_" for byte in range(256)]
)


class Spans(NamedTuple):
    """Ordered ``start:end`` byte ranges in a batch. Spans ``bounds[i]:bounds[i + 1]`` belong to text i."""

    start: np.ndarray
    end: np.ndarray
    bounds: np.ndarray

    def rows(self) -> np.ndarray:
        """Return the index of the text containing each span."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def texts_to_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a byte buffer of non-null ``texts``, each terminated by a newline, and their boundary offsets."""
    terminated = pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b"\n")
    offsets = np.frombuffer(
        terminated.buffers()[1], np.int32, len(terminated) + 1
    ).astype(np.int64)
    return np.frombuffer(terminated.buffers()[2], np.uint8, offsets[-1]), offsets


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments with the given ``sizes``, plus the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def ranges(start: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start[i], start[i] + sizes[i])`` for every i."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(start - offsets[:-1], sizes) + np.arange(offsets[-1])


def value_change_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask of values that differ from their predecessor. The first element is always true."""
    changed = np.ones(len(values), bool)
    changed[1:] = values[1:] != values[:-1]
    return changed


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of the maximal runs of true values in ``mask``."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2].copy(), edges[1::2].copy()


def mask_to_spans(mask: np.ndarray, offsets: np.ndarray) -> Spans:
    """Convert runs of true values to spans. ``mask`` must be false at the newlines between texts."""
    start, end = find_true_runs(mask)
    return Spans(start, end, np.searchsorted(start, offsets))


def build_byte_lookup(characters: str) -> np.ndarray:
    """Build a boolean lookup table, indexed by byte value, that is true for the given ASCII ``characters``."""
    return np.isin(_BYTE_VALUES, list(characters.encode("ascii")))


def non_whitespace_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of bytes that are not ASCII whitespace (space, or tab through carriage return)."""
    return (data != 0x20) & (data - np.uint8(0x09) > 4)


def word_char_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of bytes that belong to a letter, digit or underscore.

    All non-ASCII characters match, except U+0080 to U+00BF (Latin-1 symbols) and U+2000 to U+2FFF (punctuation, symbols).
    """
    is_word_byte = _IS_WORD_BYTE.take(data)
    for lead_byte, length in ((0xC2, 2), (0xE2, 3)):
        is_word_byte[np.flatnonzero(data == lead_byte)[:, None] + np.arange(length)] = (
            False
        )
    return is_word_byte


def lowercase_ascii(data: np.ndarray) -> np.ndarray:
    """Lowercase A-Z, leaving all other bytes unchanged."""
    return data + (data - np.uint8(ord("A")) < 26) * np.uint8(0x20)


def _build_two_byte_lowercase_table() -> np.ndarray:
    table = np.zeros((0x800, 2), np.uint8)
    for code_point in range(0x80, 0x800):
        lowered = chr(code_point).lower().encode()
        table[code_point] = list(
            lowered if len(lowered) == 2 else chr(code_point).encode()
        )
    return table


_TWO_BYTE_LOWERCASE_TABLE = _build_two_byte_lowercase_table()


def lowercase_utf8(data: np.ndarray) -> np.ndarray:
    """Lowercase the Latin, Greek and Cyrillic letters below U+0800 in UTF-8 data, preserving byte offsets."""
    lowered = lowercase_ascii(data)
    lead_idx = np.flatnonzero(data - np.uint8(0xC2) < 0xE0 - 0xC2)
    code_points = (data[lead_idx] & 0x1F).astype(np.intp) << 6 | data[
        lead_idx + 1
    ] & 0x3F
    lowered[lead_idx], lowered[lead_idx + 1] = _TWO_BYTE_LOWERCASE_TABLE.take(
        code_points, axis=0
    ).T
    return lowered


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit integers."""
    mixed = values ^ values >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the 8-byte window at each position as a little-endian uint64, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each span ``data[start:end]``, processed in 8-byte chunks."""
    windows = uint64_windows(data)
    lengths = end - start
    hashes = mix64(
        windows[start] & LOW_BYTE_MASKS.take(lengths, mode="clip")
    ) + lengths.view(np.uint64)
    long_spans = np.flatnonzero(lengths > 8)
    extra_chunk_counts = (lengths[long_spans] - 1) // 8
    chunk_idx = ranges(np.ones_like(long_spans), extra_chunk_counts)
    span_idx = np.repeat(long_spans, extra_chunk_counts)
    chunks = windows[start[span_idx] + 8 * chunk_idx] & LOW_BYTE_MASKS.take(
        lengths[span_idx] - 8 * chunk_idx, mode="clip"
    )
    np.add.at(hashes, span_idx, mix64(chunks + mix64(chunk_idx.view(np.uint64))))
    return mix64(hashes)


def decode_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> list[str]:
    """Decode each span ``data[start:end]`` as a UTF-8 string."""
    raw = data.tobytes()
    return [
        raw[span_start:span_end].decode()
        for span_start, span_end in zip(start.tolist(), end.tolist())
    ]


def unpack_binary_array(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes of non-null ``values``, and their boundary offsets."""
    _, offsets, data = (values := values.cast(pa.binary())).buffers()
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(
        offsets, np.int32, len(values) + 1, 4 * values.offset
    ).astype(np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def build_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the slices of ``data`` between consecutive ``offsets``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def sliding_window_reduce(
    combine: Callable, values: np.ndarray, width: int, target_width: int
) -> np.ndarray:
    """Combine aggregates over windows of size ``width`` into windows of size ``target_width`` by repeated doubling."""
    while width < target_width:
        step = min(width, target_width - width)
        values = combine(values[:-step], values[step:])
        width = width + step
    return values

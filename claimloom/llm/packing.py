"""Pack tokenized documents into fixed-length sequences with little padding and few splits.

Each task packs its own documents one by one, so no shuffle is needed. Packing uses the Sum-of-Squares rule
of Csirik, Johnson, Kenyon, Orlin, Shor and Weber, "On the Sum-of-Squares algorithm for bin packing" (2006):
count the open windows (bins) at each fill level, and place each document to minimize the sum of the squared
counts. This keeps many gap sizes available, so most windows are completed by a document that fits exactly.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.llm.arrays import decode_spans, hash_spans, sizes_to_offsets, ranges
from claimloom.llm.hash_table import HashTable
from claimloom.llm.pre_tokens import TokenizerFile, encoder_for
from claimloom.llm.tasks import map_slices, sanitize_text

SEQUENCE_TOKENS = 4096
MAX_PADDING_RATIO = 0.001

# Maximum total token capacity of a task's open windows (64 MB).
OPEN_TOKENS = 1 << 24

# Per-worker cache limits: the number of pre-tokens, and the total number of token ids stored for them.
CACHED_PRE_TOKENS = 1 << 21
CACHED_IDS = 1 << 24

_SEQUENCES_PER_TASK = 1 << 32


class DocumentChunk(NamedTuple):
    """A slice of token ``ids`` at offset ``start`` in a document of ``doc_tokens`` tokens."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    eos_token_id: int,
    sequence_tokens: int = SEQUENCE_TOKENS,
    max_padding: float = MAX_PADDING_RATIO,
) -> DataFrame:
    """Tokenize documents, append ``eos_token_id`` to each and pack them, returning one row per document chunk.

    The columns are ``doc_id``, ``doc_tokens``, ``start`` (the chunk's token offset in the document), ``length``,
    ``ids`` (little-endian uint32 values), ``sequence_id`` and ``offset`` within that sequence.
    Sequence ids are unique but not consecutive. Documents are sorted by id within each partition,
    so a task retried after executor loss produces the same layout.

    Documents longer than a sequence are split. Others are split only when a window must close before it is full,
    and only until the padding ratio is at most ``max_padding``, or padding is less than one sequence per task.
    This applies to a task's final windows, and to its fullest one whenever open capacity exceeds ``OPEN_TOKENS``.
    Ties go to the fullest window. A null or empty text produces one chunk containing only ``eos_token_id``.
    Duplicate rows and null ids are packed normally. Other columns are ignored, and empty input gives empty output.
    """
    tokenizer = TokenizerFile.read(tokenizer_path)

    def iter_completed_windows(batches):
        packer = SumOfSquaresPacker(sequence_tokens, max_padding)
        for batch in batches:
            token_ids = _get_worker_cache(tokenizer).encode(batch["text"], eos_token_id)
            documents = zip(batch["doc_id"].to_pylist(), token_ids)
            yield [
                window
                for doc_id, ids in documents
                for window in packer.add(doc_id, ids)
            ]
        yield packer.close()

    def pack_partition(batches):
        if (first_batch := next(batches, None)) is None:
            return
        sequence_id = first_batch["partition"][0].as_py() * _SEQUENCES_PER_TASK
        for windows in filter(
            None, iter_completed_windows(chain([first_batch], batches))
        ):
            rows = []
            for window in windows:
                offset = 0
                for doc_id, doc_tokens, start, ids in window:
                    rows.append(
                        (
                            doc_id,
                            doc_tokens,
                            start,
                            len(ids),
                            ids.astype("<u4").tobytes(),
                            sequence_id,
                            offset,
                        )
                    )
                    offset += len(ids)
                sequence_id += 1
            yield list(zip(*rows))

    sorted_docs = docs.select(
        F.col("doc_id").cast("long"), sanitize_text()
    ).sortWithinPartitions("doc_id", "text")
    return map_slices(
        sorted_docs.withColumn("partition", F.spark_partition_id()),
        pack_partition,
        "doc_id long, doc_tokens long, start long, length long, ids binary, sequence_id long, offset long",
    )


class SumOfSquaresPacker:
    """Online bin packer that tracks one task's open windows by fill level."""

    _IMPOSSIBLE = 1 << 29

    def __init__(self, size: int, max_padding: float):
        self._size, self._max_padding = size, max_padding
        self._start_over()

    def _start_over(self) -> None:
        self._windows: dict[int, list[list[DocumentChunk]]] = defaultdict(list)
        self._open = self._tokens = self._padding = 0
        # Change in the sum of squares when a window is added to or removed from each fill level.
        # Empty and full windows are not counted.
        self._arriving = np.ones(self._size + 1, np.int32)
        self._leaving = np.full(self._size + 1, self._IMPOSSIBLE, np.int32)
        self._arriving[self._size] = self._leaving[0] = 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> Iterator[list[DocumentChunk]]:
        """Pack a document and yield any windows completed as a result."""
        for start in range(0, len(ids), self._size):
            chunk = DocumentChunk(
                doc_id, len(ids), start, ids[start : start + self._size].copy()
            )
            level = self.best_level(len(chunk.ids))
            window = [*self._take(level), chunk] if level else [chunk]
            if level + len(chunk.ids) == self._size:
                yield window
            else:
                self._put(level + len(chunk.ids), window)
        self._tokens += len(ids)
        while self._open > max(OPEN_TOKENS // self._size, 1):
            yield self._close_fullest()

    def best_level(self, length: int) -> int:
        """Return the fill level where adding ``length`` tokens minimizes the sum of squares. Ties go to the highest."""
        max_level = self._size - length
        cost_delta = self._leaving[: max_level + 1] + self._arriving[length:]
        return max_level - int(cost_delta[::-1].argmin())

    def close(self) -> list[list[DocumentChunk]]:
        """Flush all open windows, splitting and redistributing chunks from the emptiest to fill the largest gaps."""
        windows = [
            (level, window)
            for level in sorted(self._windows)
            for window in self._windows[level]
        ]
        padding, n_redistributed = sum(self._size - level for level, _ in windows), 0
        while (
            padding >= self._size
            and self._padding + padding > self._max_padding * self._tokens
        ):
            padding, n_redistributed = padding - self._size, n_redistributed + 1
        pending_chunks = [
            chunk for _, window in windows[:n_redistributed] for chunk in window
        ]
        for level, window in windows[n_redistributed:]:
            _move_tokens(pending_chunks, window, self._size - level)
        self._start_over()
        return [window for _, window in windows[n_redistributed:]]

    def _close_fullest(self) -> list[DocumentChunk]:
        """Close the fullest window, filling it from the emptiest ones if padding would exceed the budget."""
        level = max(self._windows)
        window = self._take(level)
        free_space = self._size - level
        while (
            free_space
            and self._open
            and self._padding + free_space > self._max_padding * self._tokens
        ):
            min_level = min(self._windows)
            source_window = self._take(min_level)
            n_moved = _move_tokens(source_window, window, free_space)
            free_space -= n_moved
            if source_window:
                self._put(min_level - n_moved, source_window)
        self._padding += free_space
        return window

    def _take(self, level: int) -> list[DocumentChunk]:
        window = self._windows[level].pop()
        self._open -= 1
        self._recount(level)
        return window

    def _put(self, level: int, window: list[DocumentChunk]) -> None:
        self._windows[level].append(window)
        self._open += 1
        self._recount(level)

    def _recount(self, level: int) -> None:
        count = len(self._windows[level])
        if not count:
            del self._windows[level]
        self._arriving[level] = 2 * count + 1
        self._leaving[level] = 1 - 2 * count if count else self._IMPOSSIBLE


def _move_tokens(
    loose: list[DocumentChunk], window: list[DocumentChunk], max_tokens: int
) -> int:
    """Move up to ``max_tokens`` from the end of ``loose`` to ``window``, splitting at most once; return the count."""
    n_moved = 0
    while loose and n_moved < max_tokens:
        chunk = loose.pop()
        remaining = max_tokens - n_moved
        if len(chunk.ids) > remaining:
            loose.append(
                chunk._replace(start=chunk.start + remaining, ids=chunk.ids[remaining:])
            )
        window.append(chunk._replace(ids=chunk.ids[:remaining]))
        n_moved += len(window[-1].ids)
    return n_moved


class _TokenIdCache:
    """Per-worker cache from pre-tokens to their token ids, which are stored in one contiguous buffer."""

    def __init__(self, tokenizer: TokenizerFile):
        self._encoder = encoder_for(tokenizer)
        self._empty(0)

    def _empty(self, entries: int) -> None:
        self._table = HashTable(max(entries, CACHED_PRE_TOKENS))
        self._bounds = np.zeros(self._table.capacity + 1, np.int64)
        self._pool = np.empty(CACHED_IDS, np.uint32)

    def encode(self, texts: pa.Array, eos_token_id: int) -> list[np.ndarray]:
        """Return the token ids of each text, followed by ``eos_token_id``."""
        data, spans = self._encoder.pre_tokens(texts)
        keys = hash_spans(data, spans.start, spans.end)
        if (
            self._table.size + len(keys) > self._table.capacity
            or self._bounds[self._table.size] >= CACHED_IDS
        ):
            self._empty(len(keys))
        entries = self._table.find(keys)
        misses = np.flatnonzero(entries == 0)
        if len(misses):
            new_keys, first_indices, inverse = np.unique(
                keys[misses], return_index=True, return_inverse=True
            )
            pre_tokens = decode_spans(
                data,
                spans.start[misses[first_indices]],
                spans.end[misses[first_indices]],
            )
            entries[misses] = self._remember(
                new_keys, *self._encoder.encode(pre_tokens)
            )[inverse]
        starts = self._bounds.take(entries - 1)
        lengths = self._bounds.take(entries) - starts
        text_ends = sizes_to_offsets(lengths)[spans.bounds[1:]]
        ids = np.insert(
            self._pool.take(ranges(starts, lengths)), text_ends, eos_token_id
        )
        return np.split(ids, (text_ends + np.arange(1, len(text_ends) + 1))[:-1])

    def _remember(
        self, keys: np.ndarray, ids: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        pool_offset = self._bounds[self._table.size]
        entries = self._table.size + np.arange(1, len(keys) + 1)
        if pool_offset + len(ids) > len(self._pool):
            self._pool = np.resize(self._pool, pool_offset + len(ids))
        self._pool[pool_offset : pool_offset + len(ids)] = ids
        self._bounds[entries] = pool_offset + np.cumsum(lengths)
        self._table.add(keys, entries)
        return entries


@lru_cache(maxsize=1)
def _get_worker_cache(tokenizer: TokenizerFile) -> _TokenIdCache:
    return _TokenIdCache(tokenizer)

"""A minimal acyclic finite-state transducer from words to token ids, stored in flat, memory-mappable arrays.

Each id is emitted on the earliest arc that determines it. States that map the same suffixes to the same remaining
ids are merged, so words share both prefixes and suffixes. The resulting automaton is minimal
(Mihov and Maurel, "Direct construction of minimal acyclic subsequential transducers", 2001).
"""

from collections.abc import Mapping, Sequence
from itertools import groupby
from os.path import commonprefix
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from claimloom.llm.arrays import unpack_binary_array, sizes_to_offsets, ranges

# Terminates every word. This byte never occurs in valid UTF-8.
_END_MARKER = b"\xff"


class Transducer(NamedTuple):
    """An array-backed transducer. The start state is stored last, and arcs are ordered by state, then input byte.

    Attributes:
        labels: a 256-bit bitmap per state (four uint64 chunks) marking the bytes that have an outgoing arc.
        first_arc: for each bitmap chunk, the arc index of its lowest set bit.
        target: the destination state of each arc.
        output: each arc's start offset into ``ids``. Its output ends at the next arc's offset.
        ids: the token ids emitted by the arcs.
    """

    labels: np.ndarray
    first_arc: np.ndarray
    target: np.ndarray
    output: np.ndarray
    ids: np.ndarray

    @classmethod
    def compile(cls, entries: Mapping[bytes, Sequence[int]]) -> "Transducer":
        """Build a transducer that maps exactly the words in ``entries`` to their token ids."""
        states = {(): 0}

        def build_state(
            prefix_entries: list[tuple[bytes, tuple]], depth: int, n_emitted: int
        ) -> int:
            arcs = []
            for byte, group in groupby(prefix_entries, lambda entry: entry[0][depth]):
                branch = list(group)
                output_prefix = (
                    commonprefix([ids for _, ids in branch])
                    if len(branch) > 1
                    else branch[0][1]
                )
                target = (
                    0
                    if byte == _END_MARKER[0]
                    else build_state(branch, depth + 1, len(output_prefix))
                )
                arcs.append((byte, target, output_prefix[n_emitted:]))
            return states.setdefault(tuple(arcs), len(states))

        build_state(
            sorted((word + _END_MARKER, tuple(ids)) for word, ids in entries.items()),
            0,
            0,
        )
        arcs = [arc for state in states for arc in state]
        bitmaps = b"".join(
            sum(1 << byte for byte, _, _ in state).to_bytes(32, "little")
            for state in states
        )
        labels = np.frombuffer(bitmaps, "<u8")
        return cls(
            labels,
            sizes_to_offsets(np.bitwise_count(labels)).astype(np.int32),
            np.array([target for _, target, _ in arcs], np.int32),
            sizes_to_offsets([len(ids) for _, _, ids in arcs]).astype(np.int32),
            np.array([token_id for _, _, ids in arcs for token_id in ids], np.uint32),
        )

    def to_bytes(self) -> bytes:
        """Serialise the arrays as a single-row Arrow IPC file."""
        batch = pa.record_batch(
            [pa.ListArray.from_arrays([0, len(array)], array) for array in self],
            self._fields,
        )
        sink = pa.BufferOutputStream()
        with pa.ipc.new_file(sink, batch.schema) as writer:
            writer.write_batch(batch)
        return sink.getvalue().to_pybytes()

    @classmethod
    def mapped(cls, path: str) -> "Transducer":
        """Memory-map a file produced by ``to_bytes``. Loading is zero-copy, so processes on a host share the data."""
        batch = pa.ipc.open_file(pa.memory_map(path)).get_batch(0)
        return cls(*(column.values.to_numpy() for column in batch.columns))

    @property
    def n_states(self) -> int:
        """The number of states, including the final state."""
        return len(self.labels) // 4

    def look_up(self, words: pa.Array) -> pa.ListArray:
        """Return each word's token ids, or null if unknown. Traversal is vectorised across words, one byte per step."""
        data, offsets = unpack_binary_array(
            pc.binary_join_element_wise(words, b"", _END_MARKER)
        )
        word_idx = np.arange(len(words))
        pos = offsets[:-1]
        state = np.full(len(words), self.n_states - 1)
        path = np.zeros(len(data), np.int32)
        is_accepted = np.zeros(len(words), bool)
        while len(word_idx):
            byte = data[pos]
            chunk_idx = 4 * state + (byte >> 6)
            bit = np.uint64(1) << (byte & 63)
            labels = self.labels[chunk_idx]
            path[pos] = arc = self.first_arc[chunk_idx] + np.bitwise_count(
                labels & bit - 1
            )
            has_arc = labels & bit > 0
            is_accepted[word_idx[has_arc & (byte == _END_MARKER[0])]] = True
            active = np.flatnonzero(has_arc & (byte != _END_MARKER[0]))
            word_idx = word_idx[active]
            pos = pos[active] + 1
            state = self.target[arc[active]]
        path_lengths = np.diff(offsets) * is_accepted
        visited_arcs = path[ranges(offsets[:-1], path_lengths)]
        sizes = self.output[visited_arcs + 1] - self.output[visited_arcs]
        ids = self.ids[ranges(self.output[visited_arcs], sizes)]
        return pa.ListArray.from_arrays(
            sizes_to_offsets(sizes)[sizes_to_offsets(path_lengths)],
            ids,
            mask=pa.array(~is_accepted),
        )

"""Vectorized byte-level BPE: pre-tokenization, merging and decoding for batches of texts."""

import heapq
import json
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers.pre_tokenizers import ByteLevel

from claimloom.llm.arrays import (
    build_binary_array,
    unpack_binary_array,
    value_change_mask,
    mix64,
    sizes_to_offsets,
    ranges,
    texts_to_buffer,
)
from claimloom.llm.hash_table import HashTable

# Suffixes that the byte-level pre-tokenizer splits into separate words.
CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")

# Words up to this length are merged as a batch, one merge per iteration. Longer words use a priority queue.
SHORT_WORD_BYTES = 48

_UNKNOWN, _LETTER, _NUMBER, _SIGN, _SPACE = range(5)
_CHAR_CLASS_CACHE = np.zeros(0x110000, np.uint8)


class ByteBpe:
    """Tokenizer built from a ``tokenizers`` file. Raises ``ValueError`` unless it is plain byte-level BPE."""

    def __init__(self, content: bytes):
        config = json.loads(content)
        _validate_byte_level_bpe(config)
        vocabulary = config["model"]["vocab"]
        alphabet = _build_byte_alphabet()
        self._added = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        self._byte_ids = np.array(
            [vocabulary[character] for character in alphabet], np.uint32
        )

        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        ]
        merges = [
            (vocabulary[left], vocabulary[right], vocabulary[left + right])
            for left, right in reversed(pairs)
        ]
        left, right, merged = np.array(merges, np.uint32).reshape(-1, 3).T
        # The first merge rule has the highest priority. Pairs without a rule have priority 0.
        keys, merge_idx = np.unique(_hash_pairs(left, right), return_index=True)
        self._priorities = HashTable.of(
            keys, (merge_idx + 1).astype(np.int32), 2 * len(keys)
        )
        self._merged = np.insert(merged, 0, 0)

        char_to_byte = {ord(character): byte for byte, character in enumerate(alphabet)}
        tokens = {
            token_id: token.translate(char_to_byte).encode("latin-1", "ignore")
            for token, token_id in vocabulary.items()
        }
        tokens |= {token_id: token for token, token_id in self._added.items()}
        self._tokens = pa.array(
            [tokens.get(token_id, b"") for token_id in range(max(tokens) + 2)],
            pa.binary(),
        )

    def words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split ``texts`` losslessly into words, and return the words with each text's offset into them.

        A word is an added token, a contraction, a run of whitespace, or a run of letters, numbers or other
        symbols including its leading space. Merges never cross word boundaries.
        """
        data, offsets = texts_to_buffer(texts)
        raw = data.tobytes()
        char_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
        pattern = (
            b"|".join(map(re.escape, sorted(self._added, key=len, reverse=True)))
            or b"(?!)"
        )
        added_spans = np.searchsorted(
            char_offsets, [match.span() for match in re.finditer(pattern, raw)]
        ).reshape(-1, 2)
        text_starts = np.searchsorted(char_offsets, offsets)
        is_boundary = np.zeros(len(char_offsets) + 2, bool)
        is_boundary[text_starts] = is_boundary[text_starts[1:] - 1] = is_boundary[
            added_spans
        ] = True
        is_start = _word_start_mask(
            np.frombuffer(raw.decode().encode("utf-32-le"), np.uint32), is_boundary
        )
        is_start[
            ranges(added_spans[:, 0] + 1, added_spans[:, 1] - added_spans[:, 0] - 1)
        ] = is_start[text_starts[1:] - 1] = False
        word_starts = char_offsets[:-1][is_start]
        text_offsets = np.searchsorted(word_starts, offsets)
        word_bytes = np.delete(data, offsets[1:] - 1)
        word_starts -= np.repeat(np.arange(len(texts)), np.diff(text_offsets))
        return (
            build_binary_array(word_bytes, np.append(word_starts, len(word_bytes))),
            text_offsets,
        )

    def merge(self, words: pa.Array) -> pa.ListArray:
        """Return each word's token ids by repeatedly merging its highest-priority pair, leftmost first on ties."""
        data, offsets = unpack_binary_array(words)
        sizes = np.diff(offsets)
        added_tokens = pa.array(list(self._added), pa.binary())
        needs_fallback = (sizes > SHORT_WORD_BYTES) | pc.is_in(
            words, added_tokens
        ).to_numpy(zero_copy_only=False)
        batch_idx = np.flatnonzero(~needs_fallback)
        fallback_idx = np.flatnonzero(needs_fallback)
        batch_tokens = self._merge_together(
            self._byte_ids[data[ranges(offsets[batch_idx], sizes[batch_idx])]],
            sizes[batch_idx],
        )
        fallback_tokens = pa.array(
            map(self._merge_one, words.take(fallback_idx).to_pylist()),
            batch_tokens.type,
        )
        return pa.concat_arrays([batch_tokens, fallback_tokens]).take(
            np.argsort(np.concatenate([batch_idx, fallback_idx]), kind="stable")
        )

    def decode(self, encoded: pa.Array) -> list[str]:
        """Decode packed 32-bit token ids to text. Unknown ids are skipped, and invalid UTF-8 becomes U+FFFD."""
        data, offsets = unpack_binary_array(encoded)
        if (offsets % 4).any():
            raise ValueError("ids must be whole 32-bit numbers")
        token_bytes, token_offsets = unpack_binary_array(
            self._tokens.take(np.minimum(data.view("<u4"), len(self._tokens) - 1))
        )
        return [
            text.decode(errors="replace")
            for text in build_binary_array(
                token_bytes, token_offsets[offsets // 4]
            ).to_pylist()
        ]

    def _priority(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._priorities.find(_hash_pairs(left, right))

    def _merge_together(self, ids: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
        """Apply one merge per unfinished word in each iteration. ``positions`` tracks each token's first byte."""
        result = ids.copy()
        is_final = np.zeros(len(ids), bool)
        positions = np.arange(len(ids), dtype=np.int32)
        word_idx = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
        priority = self._priority(ids, np.roll(ids, -1)) * ~np.roll(
            value_change_mask(word_idx), -1
        )
        while len(ids):
            word_starts = np.flatnonzero(value_change_mask(word_idx))
            max_priority = np.repeat(
                np.maximum.reduceat(priority, word_starts),
                np.diff(word_starts, append=len(ids)),
            )
            active = max_priority > 0
            done = np.flatnonzero(max_priority == 0)
            result[positions[done]], is_final[positions[done]] = ids[done], True
            merge_idx = np.flatnonzero(active & (priority == max_priority))
            merge_idx = merge_idx[value_change_mask(word_idx[merge_idx])]
            ids[merge_idx], active[merge_idx + 1] = (
                self._merged[priority[merge_idx]],
                False,
            )
            for left, right in ((merge_idx - 1, merge_idx), (merge_idx, merge_idx + 2)):
                same_word = (
                    (left >= 0)
                    & (right < len(ids))
                    & (word_idx[left] == word_idx.take(right, mode="clip"))
                )
                priority[left] = (
                    self._priority(ids[left], ids.take(right, mode="clip")) * same_word
                )
            active = np.flatnonzero(active)
            ids = ids[active]
            positions = positions[active]
            word_idx = word_idx[active]
            priority = priority[active]
        return pa.ListArray.from_arrays(
            sizes_to_offsets(is_final)[sizes_to_offsets(sizes)], result[is_final]
        )

    def _merge_one(self, word: bytes) -> list[int]:
        if word in self._added:
            return [self._added[word]]
        ids = self._byte_ids[np.frombuffer(word, np.uint8)].tolist()
        queue = []
        priority_cache = {}
        prev_idx = list(range(-1, len(ids)))
        next_idx = list(range(1, len(ids) + 1))

        def get_priority(left: int) -> int:
            if left < 0 or ids[left] is None or next_idx[left] == len(ids):
                return 0
            if (pair := (ids[left], ids[next_idx[left]])) not in priority_cache:
                priority_cache[pair] = int(self._priority(*np.array(pair)[:, None])[0])
            return priority_cache[pair]

        def enqueue_pairs(positions) -> None:
            for left in positions:
                if priority := get_priority(left):
                    heapq.heappush(queue, (-priority, left))

        enqueue_pairs(range(len(ids)))
        while queue:
            rank, left = heapq.heappop(queue)
            if get_priority(left) == -rank:
                right = next_idx[left]
                ids[left], ids[right] = int(self._merged[-rank]), None
                next_idx[left], prev_idx[next_idx[right]] = next_idx[right], left
                enqueue_pairs((prev_idx[left], left))
        return [token_id for token_id in ids if token_id is not None]


def _word_start_mask(code_points: np.ndarray, is_boundary: np.ndarray) -> np.ndarray:
    """Return a mask of the code points that start a word. No rule looks across a position in ``is_boundary``."""
    char_classes = _get_char_classes(code_points)
    is_interior = ~is_boundary[: len(code_points)]
    is_start = value_change_mask(char_classes) | ~is_interior
    # Split off the last whitespace character before a word, and attach it to the word if it is a plain space.
    last_spaces = np.flatnonzero(
        (char_classes[:-1] == _SPACE) & (char_classes[1:] != _SPACE) & is_interior[1:]
    )
    is_start[last_spaces], is_start[last_spaces + 1] = True, code_points[
        last_spaces
    ] != ord(" ")
    apostrophes = np.flatnonzero(is_start & (code_points == ord("'")))
    for contraction in CONTRACTIONS:
        matches = apostrophes
        for step, letter in enumerate(contraction[1:], 1):
            matches = matches[
                (code_points.take(matches + step, mode="clip") == ord(letter))
                & ~is_boundary[matches + step]
            ]
        is_start[matches + 1], is_start[matches + len(contraction)] = False, True
    return is_start


def _get_char_classes(code_points: np.ndarray) -> np.ndarray:
    """Classify code points with ``tokenizers``, as Python's Unicode version may differ. Cached per worker."""
    char_classes = _CHAR_CLASS_CACHE.take(code_points)
    if char_classes.all():
        return char_classes
    split = ByteLevel(add_prefix_space=False).pre_tokenize_str
    examples = {_LETTER: "a", _NUMBER: "1", _SIGN: "!"}
    for code_point in np.unique(code_points[char_classes == _UNKNOWN]).tolist():
        _CHAR_CLASS_CACHE[code_point] = next(
            (
                char_class
                for char_class, example in examples.items()
                if len(split(example + chr(code_point))) == 1
            ),
            _SPACE,
        )
    return _CHAR_CLASS_CACHE.take(code_points)


def _hash_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return mix64(left.astype(np.uint64) << 32 | right.astype(np.uint64))


def _build_byte_alphabet() -> list[str]:
    """Return each byte's vocabulary character. Visible bytes map to themselves, the rest to U+0100 onwards."""
    invisible_bytes = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    return [
        chr(256 + invisible_bytes.index(byte) if byte in invisible_bytes else byte)
        for byte in range(256)
    ]


def _validate_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[option]
            for token in config["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError("the tokenizer is not plain byte-level BPE")

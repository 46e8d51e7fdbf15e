"""Build the mention graph used to label names, usernames and secrets.

Nodes are candidate tokens: those containing an uppercase letter or a digit, those introduced by a cue word,
and those matching an introduced token in the same text. All other tokens are treated as non-entities. Chain edges
connect adjacent tokens, and skip edges connect mentions of the same word at any distance.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa

from claimloom.llm.arrays import (
    LOW_BYTE_MASKS,
    Spans,
    build_byte_lookup,
    value_change_mask,
    uint64_windows,
    hash_spans,
    word_char_mask,
    lowercase_utf8,
    mix64,
    sizes_to_offsets,
    mask_to_spans,
    texts_to_buffer,
)
from claimloom.llm.hash_table import HashTable

# Cue words that signal a following entity, in English, German, French and Spanish.
CUES = {
    "title": "mr mrs ms miss dr prof herr frau monsieur madame mme mlle señor señora sr sra".split(),
    "greeting": "dear hello regards sincerely signed hallo bonjour hola".split(),
    "naming": "name surname author claimant contact patient nachname nom nombre".split(),
    "account": "user username login handle benutzer utilisateur usuario".split(),
    "secret": "password passwd pwd passphrase secret token apikey api_key access_key passwort contraseña".split(),
    "link": "is was ist est es".split(),
}

# API key prefixes of some widely used services.
API_KEY_PREFIXES = ("AKIA", "AIza", "ghp_", "gho_", "sk_l")

# Edge types: between adjacent tokens, between successive mentions, and from an introduced mention to all others.
CHAIN, SKIP, INTRODUCED = range(3)

_LINK_CUE = len(CUES)
_EMAIL, _AT_SIGN = _LINK_CUE + 1, _LINK_CUE + 2
_N_CONTEXTS = _AT_SIGN + 1

# Bit flags for a token's shape and for the characters in the gap before it.
_SMALL = 1
_CAPITAL = 2
_DIGIT = 4
_CAPITAL_FIRST = 8
_KEY_LIKE = 16
_STOP, _ASSIGNS, _LINE_END, _OTHER = 1, 2, 4, 8
_SHAPES, _GAPS = _KEY_LIKE + 1, 16
_LENGTH_BIN_EDGES = np.array([2, 4, 8, 16])

_BYTE_FLAGS = np.full(256, _OTHER, np.uint8)
for _characters, _bit in (
    (ascii_lowercase, _SMALL),
    (ascii_uppercase, _CAPITAL),
    (digits, _DIGIT),
    ("_ \t-'\"", 0),
    (".", _STOP),
    (":=", _ASSIGNS),
    ("\r\n", _LINE_END),
):
    _BYTE_FLAGS[build_byte_lookup(_characters)] = _bit
_BYTE_FLAGS[0x80:0xC0], _BYTE_FLAGS[0xC0:] = _SMALL, 0

# Cardinality of each feature, in the order used by ``_build_feature_indices``.
_FEATURE_SIZES = [
    _SHAPES * (len(_LENGTH_BIN_EDGES) + 1),
    _SHAPES * _GAPS,
    _N_CONTEXTS * _GAPS,
    _N_CONTEXTS * _SHAPES,
    _N_CONTEXTS * _GAPS * _SHAPES,
    _N_CONTEXTS * 2 * _SHAPES,
    2 * _SHAPES,
    _N_CONTEXTS * _GAPS * 2,
    _N_CONTEXTS * 2 * 2,
]
_FEATURE_OFFSETS = sizes_to_offsets(np.array(_FEATURE_SIZES))
N_FEATURES = int(_FEATURE_OFFSETS[-1])


@dataclass(frozen=True)
class MentionGraph:
    """Node arrays (text ``row``, ``start`` and ``end`` in code points, ``features``) followed by edge arrays."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    features: np.ndarray
    source: np.ndarray
    target: np.ndarray
    kind: np.ndarray

    def within(self, node_mask: np.ndarray) -> "MentionGraph":
        """Return the subgraph selected by ``node_mask``, which must select all or none of each text's nodes."""
        new_index = np.cumsum(node_mask) - 1
        edge_mask = node_mask[self.source]
        node_arrays = (
            self.row[node_mask],
            self.start[node_mask],
            self.end[node_mask],
            self.features[node_mask],
        )
        return MentionGraph(
            *node_arrays,
            new_index[self.source[edge_mask]],
            new_index[self.target[edge_mask]],
            self.kind[edge_mask]
        )


def build_word_table(
    words: Sequence[str], values: Sequence[int] | int = 1
) -> HashTable:
    """Build a lookup table from the hashes of distinct lowercase ``words`` to their ``values``."""
    data, offsets = texts_to_buffer(pa.array(words, pa.string()))
    return HashTable.of(
        hash_spans(data, offsets[:-1], offsets[1:] - 1),
        np.full(len(words), values, np.uint8),
        4096,
    )


def build_mention_graph(texts: pa.Array, common_words: HashTable) -> MentionGraph:
    """Build the graph for a batch of texts, given ``common_words`` from ``build_word_table``. Edges never cross texts."""
    data, offsets = texts_to_buffer(texts)
    lowered = lowercase_utf8(data)
    tokens = mask_to_spans(word_char_mask(data), offsets)
    row = tokens.rows()
    shape, gap = _compute_shape_and_gap_flags(data, lowered, tokens)
    hashes = hash_spans(lowered, tokens.start, tokens.end)
    direct_context, indirect_context = _compute_token_contexts(
        data, tokens, _CUE_TABLE.find(hashes), shape, gap
    )
    unstemmed_hashes = hashes.copy()

    # Mentions match if they differ only in case and trailing digits.
    alphanumeric = np.flatnonzero(
        (shape & _DIGIT > 0) & (shape & (_SMALL | _CAPITAL) > 0)
    )
    non_digits = (
        np.flatnonzero(data - np.uint8(ord("0")) > 9)
        if len(alphanumeric)
        else alphanumeric
    )
    stem_end = non_digits[np.searchsorted(non_digits, tokens.end[alphanumeric]) - 1] + 1
    hashes[alphanumeric] = hash_spans(lowered, tokens.start[alphanumeric], stem_end)
    word_keys = hashes + mix64(np.arange(len(texts), dtype=np.uint64)).take(row)

    has_cue = (direct_context > 0) | (indirect_context > 0)
    cued_keys = np.unique(word_keys[has_cue])
    matches_cued_word = (
        HashTable.of(cued_keys, np.ones(len(cued_keys), np.uint8), 4096).find(word_keys)
        > 0
    )
    nodes = np.flatnonzero(matches_cued_word | (shape > _SMALL))
    continuation_offsets = np.flatnonzero(data & 0xC0 == 0x80)

    def to_code_point_offsets(byte_offsets: np.ndarray) -> np.ndarray:
        return byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)

    text_start = to_code_point_offsets(offsets)[row[nodes]]
    start = to_code_point_offsets(tokens.start[nodes]) - text_start
    end = to_code_point_offsets(tokens.end[nodes]) - text_start
    is_common = common_words.find(unstemmed_hashes[nodes])
    features = _build_feature_indices(
        shape[nodes],
        gap[nodes],
        direct_context[nodes],
        indirect_context[nodes],
        end - start,
        is_common,
    )
    is_adjacent = (np.diff(nodes) == 1) & (gap[nodes[1:]] == 0)
    # If a word is introduced more than once, prefer the mention directly after a cue word.
    cue_rank = np.select(
        [
            (direct_context[nodes] > 0) & (direct_context[nodes] < _LINK_CUE),
            has_cue[nodes],
        ],
        [0, 1],
        2,
    )
    return MentionGraph(
        row[nodes],
        start,
        end,
        features,
        *_build_edges(word_keys[nodes], cue_rank, is_adjacent)
    )


def _compute_shape_and_gap_flags(
    data: np.ndarray, lowered: np.ndarray, tokens: Spans
) -> tuple[np.ndarray, np.ndarray]:
    """Return bit flags for each token and its preceding gap. The start of a text counts as a line break."""
    flags = _BYTE_FLAGS.take(data)
    uppercase_offsets = np.flatnonzero(lowered != data)
    flags[uppercase_offsets] = _CAPITAL
    interleaved_flags = np.bitwise_or.reduceat(
        flags, np.stack([tokens.start, tokens.end], axis=1).ravel()
    )
    shape = interleaved_flags[::2].copy()
    gap = np.roll(interleaved_flags[1::2], 1)
    gap[tokens.bounds[:-1][np.diff(tokens.bounds) > 0]] = _LINE_END
    candidates = np.flatnonzero(shape > _SMALL)
    start = tokens.start[candidates]
    is_capitalized = (flags[start] == _CAPITAL) | (data[start] >= 0xC0) & (
        flags[start + 1] == _CAPITAL
    )
    shape[candidates[is_capitalized]] |= _CAPITAL_FIRST
    long_tokens = candidates[tokens.end[candidates] - start >= 20]
    shape[
        long_tokens[
            np.isin(
                uint64_windows(data)[tokens.start[long_tokens]] & LOW_BYTE_MASKS[4],
                _API_KEY_PREFIX_CODES,
            )
        ]
    ] = _KEY_LIKE
    return shape, gap


def _compute_token_contexts(
    data: np.ndarray,
    tokens: Spans,
    cue_ids: np.ndarray,
    shape: np.ndarray,
    gap: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's direct context (what immediately precedes it) and indirect context (an earlier cue).

    Both name parts of an email address such as 'ada.king@', and the handle in '@ada', get dedicated contexts.
    Cues propagate across a linking word ('name is Ada') and across capitalized words ('Dr Ada King'). The indirect
    context is encoded as twice the cue id, plus 1 in the latter case.
    """
    is_first_token = np.zeros(len(cue_ids) + 1, bool)
    is_first_token[tokens.bounds] = True

    def lag(values: np.ndarray) -> np.ndarray:
        return np.roll(values, 1) * ~is_first_token[:-1]

    direct_context = lag(cue_ids * (cue_ids != _LINK_CUE))
    cue_via_link = lag(direct_context * ((cue_ids == _LINK_CUE) & (gap == 0)))
    continues_name = (
        lag(shape == _SMALL | _CAPITAL | _CAPITAL_FIRST)
        & (gap == 0)
        & (shape >= _CAPITAL_FIRST)
    )
    second_word_cue = lag(np.maximum(direct_context, cue_via_link)) * continues_name
    cue_via_name = np.maximum(second_word_cue, lag(second_word_cue) * continues_name)

    after_at_sign = np.flatnonzero(data[tokens.start - 1] == ord("@"))
    is_email = tokens.end[after_at_sign - 1] == tokens.start[after_at_sign] - 1
    direct_context[after_at_sign[~is_email]] = _AT_SIGN
    local_part = after_at_sign[is_email] - 1
    is_dotted = (tokens.end[local_part - 1] == tokens.start[local_part] - 1) & (
        gap[local_part] == _STOP
    )
    full_name = local_part[
        is_dotted & ((shape[local_part] | shape[local_part - 1]) & _DIGIT == 0)
    ]
    direct_context[full_name] = direct_context[full_name - 1] = _EMAIL
    return direct_context, np.where(
        cue_via_link > 0,
        2 * cue_via_link,
        np.where(cue_via_name > 0, 2 * cue_via_name + 1, 0),
    )


def _build_feature_indices(*columns: np.ndarray) -> np.ndarray:
    shape, gap, direct_context, indirect_context, length, is_common = (
        column.astype(np.int64) for column in columns
    )
    values = [
        np.searchsorted(_LENGTH_BIN_EDGES, length, "right") * _SHAPES + shape,
        gap * _SHAPES + shape,
        direct_context * _GAPS + gap,
        direct_context * _SHAPES + shape,
        (direct_context * _GAPS + gap) * _SHAPES + shape,
        indirect_context * _SHAPES + shape,
        is_common * _SHAPES + shape,
        (direct_context * _GAPS + gap) * 2 + is_common,
        indirect_context * 2 + is_common,
    ]
    return np.stack(values, axis=1) + _FEATURE_OFFSETS[:-1]


def _build_edges(
    word_keys: np.ndarray, cue_rank: np.ndarray, is_adjacent: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return edge sources, targets and types. A word with n mentions gets fewer than 2n edges, not all pairs."""
    position_order = np.argsort(word_keys, kind="stable")
    is_group_start = value_change_mask(word_keys[position_order])
    repeats = np.flatnonzero(~is_group_start)
    group_ids = np.cumsum(is_group_start) - 1
    rank_order = position_order[
        np.argsort(3 * group_ids + cue_rank[position_order], kind="stable")
    ]
    best_mentions = rank_order[is_group_start][group_ids[repeats]]
    has_cue = cue_rank[best_mentions] < 2
    chain_sources = np.flatnonzero(is_adjacent)
    sources = chain_sources, position_order[repeats - 1], best_mentions[has_cue]
    targets = chain_sources + 1, position_order[repeats], rank_order[repeats[has_cue]]
    kinds = np.repeat([CHAIN, SKIP, INTRODUCED], [len(part) for part in sources])
    return np.concatenate(sources), np.concatenate(targets), kinds


_CUE_TABLE = build_word_table(
    *zip(
        *(
            (word, cue_id)
            for cue_id, words in enumerate(CUES.values(), 1)
            for word in words
        )
    )
)
_API_KEY_PREFIX_CODES = np.array(
    [int.from_bytes(prefix.encode(), "little") for prefix in API_KEY_PREFIXES],
    np.uint64,
)

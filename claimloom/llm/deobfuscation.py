"""Deobfuscate words with a noisy channel model: '1d10t', 'i. d. i. o. t', 'id iot' and 'idiooot' all become 'idiot'.

The channel may replace a letter with a homoglyph, repeat a character, or insert separators into a word. The
candidate source texts form a lattice. The Viterbi algorithm finds the most likely path through it under the
channel model and a character 4-gram language model fitted on the whole corpus. Letters include all
alphabets below U+0800, so accented Latin, Greek and Cyrillic words are restored as well.
"""

from array import array
from string import ascii_letters, ascii_lowercase, digits, punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from claimloom.llm.arrays import (
    LOW_BYTE_MASKS,
    build_byte_lookup,
    value_change_mask,
    uint64_windows,
    lowercase_ascii,
    sizes_to_offsets,
    ranges,
    texts_to_buffer,
    find_true_runs,
)
from claimloom.llm.tasks import (
    aggregate_corpus_counts,
    sanitize_text,
    with_computed_columns,
)

# Leetspeak: the letters that each character may stand for.
HOMOGLYPHS = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "g",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "i",
    "$": "s",
    "+": "t",
    "@": "a",
    "|": "il",
}

# Invisible separators: soft hyphen, zero-width space, non-joiner and joiner, word joiner, byte order mark.
INVISIBLE_CHARS = "\u00ad\u200b\u200c\u200d\u2060\ufeff"

# Channel costs, as negative log probabilities. Double letters are often legitimate, but triple letters rarely are.
HOMOGLYPH_COST = 2.0
FIRST_REPEAT_COST = 8.0
EXTRA_REPEAT_COST = 2.0
SEPARATOR_COST = 1.0
EXTRA_SEPARATOR_COST = 0.25
SPLIT_COST = 3.0

# The model uses one symbol for all word delimiters. This is the cost of a delimiter that is not whitespace.
PUNCTUATION_COST = 4.0

# This many consecutive isolated characters form a spaced-out word, whose uniform gaps are treated as separators.
MIN_SPACED_RUN_LENGTH = 4

# Spans up to this length are decoded in batches. Longer spans would stall a batch, so they are decoded individually.
SHORT_STRETCH = 256

# Approximate number of characters per batch of spans, which bounds the trellis size.
TRELLIS_CHARACTERS = 1 << 16

# The model has 32 symbols: 0 for word delimiters, a-z, one for digits and four for non-ASCII characters.
ORDER = 4
_BITS_PER_SYMBOL = 5
_N_SYMBOLS = 1 << _BITS_PER_SYMBOL
_N_CONTEXTS = _N_SYMBOLS ** (ORDER - 1)
_BYTE_TO_SYMBOL = np.zeros(256, np.uint8)
_BYTE_TO_SYMBOL[list(ascii_letters.encode())] = np.tile(
    np.arange(1, len(ascii_lowercase) + 1), 2
)
_BYTE_TO_SYMBOL[list(digits.encode())] = 27
_BYTE_TO_SYMBOL[0x80:] = 28 + np.arange(0x80) % 4
_BYTE_TO_SYMBOL_LIST = _BYTE_TO_SYMBOL.tolist()

_IS_LETTER = build_byte_lookup(ascii_letters)
_IS_LETTER[0x80:0xC0] = True
_IS_HOMOGLYPH = build_byte_lookup("".join(HOMOGLYPHS))
_IS_SEPARATOR = build_byte_lookup(" *-._")
_IS_PUNCTUATION = build_byte_lookup(punctuation)
_IS_SPACING = (_IS_PUNCTUATION | build_byte_lookup(" \t")) & ~_IS_HOMOGLYPH
_INVISIBLE_UTF8_CODES = np.array(
    [int.from_bytes(character.encode(), "little") for character in INVISIBLE_CHARS],
    np.uint64,
)

# Candidate decodings for each character: itself, a deletion, or up to two letters.
_DROPPED = -1
_DECODE_CANDIDATES = np.array(
    [
        [byte, _DROPPED, *HOMOGLYPHS.get(chr(byte), "").ljust(2, "\0").encode()]
        for byte in range(256)
    ],
    np.int16,
)


def fit_character_model(docs: DataFrame) -> np.ndarray:
    """Fit a 4-gram model on all texts and return the cost, in nats, of each symbol given the previous three.

    Witten-Bell smoothing interpolates each context with the next shorter one. An empty corpus gives uniform costs.
    """
    counts = aggregate_corpus_counts(docs, _count_ngrams, _N_SYMBOLS**ORDER).reshape(
        (_N_SYMBOLS,) * ORDER
    )
    probs = np.full(_N_SYMBOLS, 1 / _N_SYMBOLS)
    for n_marginalized in reversed(range(ORDER)):
        ngram_counts = counts.sum(axis=tuple(range(n_marginalized)))
        n_distinct = np.maximum((ngram_counts > 0).sum(axis=-1, keepdims=True), 1)
        probs = (ngram_counts + n_distinct * probs) / (
            ngram_counts.sum(axis=-1, keepdims=True) + n_distinct
        )
    return -np.log(probs).astype(np.float32).ravel()


def with_restored_text(docs: DataFrame, character_model: np.ndarray) -> DataFrame:
    """Add ``restored_text``, the most likely original of each text. Retained characters keep their case."""
    broadcast_model = docs.sparkSession.sparkContext.broadcast(character_model)
    return with_computed_columns(
        docs,
        lambda texts: [restore(texts, broadcast_model.value)],
        "restored_text string",
        sanitize_text(),
    )


def restore(texts: pa.Array, character_model: np.ndarray) -> pa.Array:
    """Deobfuscate a batch of texts.

    All paths converge to one state three characters after the last branch, so the ambiguous spans of the
    lattice are independent. They are decoded in batches, and the text between them has only one path.
    """
    data, char_offsets, codes, offsets = _encode_characters(texts)
    symbols = _BYTE_TO_SYMBOL.take(codes)
    in_spaced_run = _find_spaced_letter_runs(codes)
    spacing_idx = np.flatnonzero(in_spaced_run & _IS_SPACING.take(codes))
    codes[spacing_idx] = ord("*")
    is_obfuscated = _find_obfuscated_letters(
        codes
    ) | in_spaced_run & _IS_HOMOGLYPH.take(codes)
    deletion_costs = _compute_deletion_costs(
        codes,
        symbols,
        is_obfuscated,
        _find_suspect_spaces(codes, symbols, offsets, character_model),
    )
    deletion_costs[spacing_idx] = np.where(
        codes[spacing_idx - 1] == ord("*"), EXTRA_SEPARATOR_COST, SEPARATOR_COST
    )
    is_ambiguous = is_obfuscated | (deletion_costs > 0)
    for _ in range(ORDER - 1):
        is_ambiguous[1:] |= is_ambiguous[:-1].copy()
    decoded = codes.astype(np.int16)
    for start, end in _batch_ambiguous_spans(is_ambiguous, offsets):
        positions = ranges(start, end - start)
        lattice = _build_lattice_arcs(
            codes[positions], is_obfuscated[positions], deletion_costs[positions]
        )
        decode = (
            _viterbi_decode_batch
            if end[0] - start[0] <= SHORT_STRETCH
            else _viterbi_decode
        )
        decoded[positions] = decode(
            *lattice,
            end - start,
            _get_preceding_states(start, symbols, offsets),
            character_model
        )
    decoded[offsets[1:] - 1] = _DROPPED

    restored = data.copy()
    replaced_idx = np.flatnonzero(is_obfuscated & (decoded != _DROPPED))
    restored[char_offsets[replaced_idx]] = decoded[replaced_idx]
    dropped_idx = np.flatnonzero(decoded == _DROPPED)
    dropped_byte_idx = ranges(
        char_offsets[dropped_idx],
        char_offsets[dropped_idx + 1] - char_offsets[dropped_idx],
    )
    output_offsets = (
        char_offsets[offsets] - np.searchsorted(dropped_byte_idx, char_offsets[offsets])
    ).astype(np.int32)
    return pa.StringArray.from_buffers(
        len(texts),
        pa.py_buffer(output_offsets),
        pa.py_buffer(np.delete(restored, dropped_byte_idx)),
    )


def _encode_characters(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the byte buffer, each character's byte offset and one-byte code, and each text's character offset.

    ASCII characters map to themselves, and invisible separators map to '*'. Any other character keeps its lowest
    six bits, combined with 0x80 for letters and 0xC0 otherwise.
    """
    data, offsets = texts_to_buffer(texts)
    char_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    codes = data[char_offsets[:-1]]
    multibyte_idx = np.flatnonzero(codes >= 0x80)
    start = char_offsets[multibyte_idx]
    end = char_offsets[multibyte_idx + 1]
    is_letter = (end - start == 2) & (codes[multibyte_idx] > 0xC2)
    codes[multibyte_idx] = np.where(is_letter, data[end - 1], data[end - 1] | 0xC0)
    codes[
        multibyte_idx[
            np.isin(
                uint64_windows(data)[start] & LOW_BYTE_MASKS[end - start],
                _INVISIBLE_UTF8_CODES,
            )
        ]
    ] = ord("*")
    return data, char_offsets, codes, np.searchsorted(char_offsets, offsets)


def _count_ngrams(counts: np.ndarray, texts: pa.Array) -> None:
    _, _, codes, offsets = _encode_characters(texts)
    symbols = _BYTE_TO_SYMBOL.take(codes).astype(np.int32)
    ngrams = symbols.copy()
    for lag in range(1, ORDER):
        ngrams[lag:] |= symbols[:-lag] << _BITS_PER_SYMBOL * lag
    # Reset the context at the start of each text so it does not leak from the previous text in the batch.
    for position in range(ORDER - 1):
        ngrams[offsets[:-1][np.diff(offsets) > position] + position] &= (
            _N_SYMBOLS ** (position + 1) - 1
        )
    np.add.at(counts, ngrams, 1)


def _isolated_mask(mask: np.ndarray) -> np.ndarray:
    return mask & ~np.roll(mask, 1) & ~np.roll(mask, -1)


def _find_spaced_letter_runs(codes: np.ndarray) -> np.ndarray:
    """Return a mask of long, uniformly spaced runs of isolated letters and homoglyphs with at least one letter.

    A gap is uniform if it is one character wide or as wide as an adjacent gap. Any other gap is a word boundary.
    """
    is_letter = _IS_LETTER.take(codes)
    isolated_idx = np.flatnonzero(_isolated_mask(is_letter | _IS_HOMOGLYPH.take(codes)))
    only_spacing = (
        np.add.reduceat(~_IS_SPACING.take(codes), isolated_idx, dtype=np.int32)[:-1]
        == 1
    )
    gap = (np.diff(isolated_idx) - 1) * only_spacing
    first, last = find_true_runs(
        (gap == 1)
        | only_spacing & ~(value_change_mask(gap) & value_change_mask(gap[::-1])[::-1])
    )
    letter_cumsum = sizes_to_offsets(is_letter[isolated_idx])
    is_valid_run = (last - first + 1 >= MIN_SPACED_RUN_LENGTH) & (
        letter_cumsum[first] < letter_cumsum[last + 1]
    )
    start = isolated_idx[first[is_valid_run]]
    end = isolated_idx[last[is_valid_run]] + 1
    in_spaced_run = np.zeros(len(codes), bool)
    in_spaced_run[ranges(start, end - start)] = True
    return in_spaced_run


def _find_suspect_spaces(
    codes: np.ndarray,
    symbols: np.ndarray,
    offsets: np.ndarray,
    character_model: np.ndarray,
) -> np.ndarray:
    """Return positions of spaces between letters whose removal gains more log-likelihood than ``SPLIT_COST``.

    Adding a deletion arc for every space would make nearly the whole lattice branch.
    """
    is_letter = _IS_LETTER.take(codes)
    space_idx = (
        np.flatnonzero((codes[1:-1] == ord(" ")) & is_letter[:-2] & is_letter[2:]) + 1
    )
    joined_state, text_end = (
        _get_preceding_states(space_idx, symbols, offsets),
        offsets[np.searchsorted(offsets, space_idx, "right")],
    )
    split_state = joined_state << _BITS_PER_SYMBOL
    gain = character_model.take(split_state)
    for step in range(1, ORDER):
        next_symbol = symbols.take(space_idx + step, mode="clip")
        joined_state, split_state = (
            (state & _N_CONTEXTS - 1) << _BITS_PER_SYMBOL | next_symbol
            for state in (joined_state, split_state)
        )
        gain += (
            character_model.take(split_state) - character_model.take(joined_state)
        ) * (space_idx + step < text_end)
    return space_idx[gain > SPLIT_COST]


def _find_obfuscated_letters(codes: np.ndarray) -> np.ndarray:
    """Flag homoglyphs in a run adjacent to a letter, or spaced out next to an isolated letter. Numbers are excluded."""
    is_letter = _IS_LETTER.take(codes)
    is_homoglyph = _IS_HOMOGLYPH.take(codes)
    start, end = find_true_runs(is_homoglyph)
    near_letter = is_letter[start - 1] | is_letter[end]
    is_isolated = _isolated_mask(is_letter | is_homoglyph)
    for gap, neighbor in ((start - 1, start - 2), (end, end + 1)):
        near_isolated_letter = (
            _IS_SEPARATOR[codes[gap]]
            & is_isolated.take(neighbor, mode="wrap")
            & is_letter.take(neighbor, mode="wrap")
        )
        near_letter |= is_isolated[start] & near_isolated_letter
    is_obfuscated = np.zeros(len(codes), bool)
    is_obfuscated[ranges(start[near_letter], (end - start)[near_letter])] = True
    # Exclamation marks that end a word are punctuation.
    start, end = find_true_runs(codes == ord("!"))
    is_trailing = ~is_letter[end] & ~is_homoglyph[end]
    is_obfuscated[ranges(start[is_trailing], (end - start)[is_trailing])] = False
    return is_obfuscated


def _compute_deletion_costs(
    codes: np.ndarray,
    symbols: np.ndarray,
    is_obfuscated: np.ndarray,
    split_idx: np.ndarray,
) -> np.ndarray:
    """Return the cost of deleting each character as channel noise, or 0 where deletion is not allowed."""
    costs = np.zeros(len(codes), np.float32)
    costs[split_idx] = SPLIT_COST
    is_letter = _IS_LETTER.take(codes) | is_obfuscated
    lowered = lowercase_ascii(codes)
    repeat_idx = np.flatnonzero(is_letter & (lowered == np.roll(lowered, 1)))
    in_long_run = (lowered[repeat_idx] == lowered[repeat_idx - 2]) | (
        lowered[repeat_idx] == lowered[repeat_idx + 1]
    )
    costs[repeat_idx] = np.where(in_long_run, EXTRA_REPEAT_COST, FIRST_REPEAT_COST)
    is_separator = (
        np.roll(is_letter, 1) & np.roll(is_letter, -1) & _IS_SEPARATOR.take(codes)
    )
    # Treat a space between two isolated characters like any other separator.
    is_isolated = _isolated_mask((symbols > 0) | is_obfuscated)
    costs[
        is_separator
        & ((codes != ord(" ")) | np.roll(is_isolated, 1) & np.roll(is_isolated, -1))
    ] = SEPARATOR_COST
    return costs


def _batch_ambiguous_spans(
    is_ambiguous: np.ndarray, offsets: np.ndarray
) -> list[np.ndarray]:
    """Batch the starts and ends of ambiguous spans, split at text boundaries. Each long span gets its own batch."""
    start, end = find_true_runs(is_ambiguous)
    boundaries = offsets[1:-1]
    split_points = boundaries[is_ambiguous[boundaries] & is_ambiguous[boundaries - 1]]
    spans = np.sort(
        [np.concatenate([start, split_points]), np.concatenate([end, split_points])]
    )
    is_short = spans[1] - spans[0] <= SHORT_STRETCH
    short_spans = spans[:, is_short]
    batch_ids = (
        sizes_to_offsets(short_spans[1] - short_spans[0])[:-1] // TRELLIS_CHARACTERS
    )
    return [
        *np.split(short_spans, np.flatnonzero(value_change_mask(batch_ids)), axis=1)[
            1:
        ],
        *spans.T[~is_short, :, None],
    ]


def _build_lattice_arcs(
    codes: np.ndarray, is_obfuscated: np.ndarray, deletion_costs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each character's candidate decodings and their channel costs. Disallowed candidates cost infinity."""
    readings = _DECODE_CANDIDATES.take(codes, axis=0)
    channel = np.full(readings.shape, np.inf, np.float32)
    channel[:, 0] = PUNCTUATION_COST * _IS_PUNCTUATION.take(codes)
    channel[deletion_costs > 0, 1] = deletion_costs[deletion_costs > 0]
    channel[:, 2:][is_obfuscated[:, None] & (readings[:, 2:] > 0)] = HOMOGLYPH_COST
    return readings, channel


def _get_preceding_states(
    positions: np.ndarray, symbols: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the state encoding the three input symbols before each position within its text."""
    state = np.zeros(len(positions), np.int64)
    text_start = offsets[np.searchsorted(offsets, positions, "right") - 1]
    for lag in range(ORDER - 1, 0, -1):
        state = state << _BITS_PER_SYMBOL | symbols.take(
            positions - lag, mode="clip"
        ) * (positions - lag >= text_start)
    return state


def _viterbi_decode(
    readings: np.ndarray,
    channel: np.ndarray,
    length: np.ndarray,
    context: np.ndarray,
    character_model: np.ndarray,
) -> np.ndarray:
    """Decode one span of any length like ``_viterbi_decode_batch``, using four trellis bytes per surviving state."""
    language_cost, survivors = memoryview(character_model), [(int(context[0]), 0.0)]
    backpointers = array("H")
    outputs = array("h")
    step_offsets = array("q")
    for chunk_start in range(0, length[0], TRELLIS_CHARACTERS):
        for arcs in map(
            zip,
            *(
                part[chunk_start : chunk_start + TRELLIS_CHARACTERS].tolist()
                for part in (readings, channel)
            )
        ):
            arcs, best = [
                (output, _BYTE_TO_SYMBOL_LIST[output], arc_cost)
                for output, arc_cost in arcs
                if arc_cost < np.inf
            ], {}
            for parent, (state, cost) in enumerate(survivors):
                for output, symbol, arc_cost in arcs:
                    next_state, total_cost = state, cost + arc_cost
                    if output != _DROPPED:
                        ngram = state << _BITS_PER_SYMBOL | symbol
                        next_state = ngram % _N_CONTEXTS
                        total_cost = total_cost + language_cost[ngram]
                    if next_state not in best or total_cost < best[next_state][0]:
                        best[next_state] = total_cost, parent, output
            step_offsets.append(len(backpointers))
            survivors = []
            for state, (cost, parent, output) in sorted(best.items()):
                survivors.append((state, cost))
                backpointers.append(parent)
                outputs.append(output)
    decoded = array("h")
    path = min(range(len(survivors)), key=lambda i: survivors[i][1])
    for offset in reversed(step_offsets):
        decoded.append(outputs[offset + path])
        path = backpointers[offset + path]
    return np.array(decoded)[::-1]


def _viterbi_decode_batch(
    readings: np.ndarray,
    channel: np.ndarray,
    length: np.ndarray,
    context: np.ndarray,
    character_model: np.ndarray,
) -> np.ndarray:
    """Return the decoded characters on each span's minimum-cost path. A state encodes the last three symbols."""
    span_idx = np.arange(len(length))
    state = context
    cost = np.zeros(len(length))
    active = np.arange(len(length))
    span_offsets = sizes_to_offsets(length)
    trellis = []
    while len(active):
        positions = span_offsets[span_idx[active]] + len(trellis)
        source, arc = np.nonzero(channel.take(positions, axis=0) < np.inf)
        parent = active[source]
        output = readings[positions[source], arc]
        ngram = state[parent] << _BITS_PER_SYMBOL | _BYTE_TO_SYMBOL.take(output)
        emits = output != _DROPPED
        cost = (
            cost[parent]
            + channel[positions[source], arc]
            + emits * character_model.take(ngram)
        )
        span_idx = span_idx[parent]
        state = np.where(emits, ngram % _N_CONTEXTS, state[parent])
        is_final = length[span_idx] == len(trellis) + 1
        best = _argmin_by_key(span_idx * _N_CONTEXTS + state * ~is_final, cost)
        span_idx = span_idx[best]
        state = state[best]
        cost = cost[best]
        trellis.append(
            (
                span_offsets[span_idx] + len(trellis),
                output[best],
                parent[best],
                np.flatnonzero(is_final[best]),
            )
        )
        active = np.flatnonzero(~is_final[best])
    decoded = np.empty(span_offsets[-1], np.int16)
    path = active
    for positions, output, parent, final_idx in reversed(trellis):
        path = np.concatenate([path, final_idx])
        decoded[positions[path]] = output[path]
        path = parent[path]
    return decoded


def _argmin_by_key(keys: np.ndarray, costs: np.ndarray) -> np.ndarray:
    """Return the index of the minimum cost for each distinct key, taking the first on ties."""
    order = np.argsort(keys, kind="stable")
    is_group_start = value_change_mask(keys[order])
    group_ids = np.cumsum(is_group_start) - 1
    sorted_costs = costs[order]
    min_idx = np.flatnonzero(
        sorted_costs
        == np.minimum.reduceat(sorted_costs, np.flatnonzero(is_group_start))[group_ids]
    )
    return order[min_idx[value_change_mask(group_ids[min_idx])]]

"""Exact substring deduplication: remove every long passage that occurs more than once in a corpus.

A *window* is a substring of the minimum length. A large corpus does not fit in one suffix array, so windows are
partitioned across many small ones such that equal windows are always co-located:

1. A window's *anchor* (minimizer) is the minimum hash of its shorter substrings. Equal windows have equal anchors,
   and adjacent windows usually share one, so a single row represents a *run* of windows. Runs whose anchor occurs
   only once are pruned.
2. All runs of an anchor are assigned the same *home* bucket, derived from the position of one of them. A duplicated
   passage therefore keeps one home across many anchors, and is extracted from its text as a single *segment*.
3. Identical segments are counted and indexed once. The segments of a few homes form a block, whose
   Burrows-Wheeler transform is searched for repeated windows.

An anchor with too many bytes for one home is *skewed* (the ``crowded`` column). Its distinct runs go through the same
steps with longer anchors, and finally with the whole window as the anchor. At that point no home can be skewed,
because all its segments are parts of one short text. The final pass also indexes each text on its own, so it only
needs to emit a window once per text, however often a periodic text repeats it.

Word-level windows are found the same way, after encoding each word as a fixed-width code.

The corpus is shuffled once, into bucketed storage. Segment routes and removal spans are both shuffled to those buckets.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.functions.logic import let_expr
from claimloom.llm.arrays import (
    build_binary_array,
    value_change_mask,
    uint64_windows,
    hash_spans,
    mix64,
    non_whitespace_mask,
    sizes_to_offsets,
    sliding_window_reduce,
    mask_to_spans,
    texts_to_buffer,
    find_true_runs,
)
from claimloom.llm.burrows_wheeler import repeated_substring_mask
from claimloom.llm.tasks import (
    Columns,
    map_slices,
    stored,
    store_bucketed,
    build_and_store,
)
from claimloom.operators.columns import aggregate, extend
from claimloom.operators.joins import null_safe_join
from claimloom.session import enable_skew_join_optimization

MIN_LENGTH = 400

# Each word is encoded as a hash of this many bytes. Two distinct words collide with odds of about one in four billion.
_CODE_BYTES = 4

# Anchor length for each pass, as a fraction of the window length. The middle value balances the row counts of
# the last two passes, which minimises their total.
ANCHOR_LENGTH_RATIOS = (0.32, 0.94, 1.0)

# A home bucket groups the anchors from this many bytes of one text, each with at most SKEW_THRESHOLD_BYTES of runs.
BUCKET_BYTES = 4096
SKEW_THRESHOLD_BYTES = 128 * 1024

# Home buckets are batched for indexing until the block reaches this size.
BLOCK_BYTES = 384 * 1024

_WINDOWS_PER_STEP = 1 << 16
_SEGMENT_CACHE_SIZE = 1 << 18

# 128-bit key that identifies a document or a distinct segment.
_KEY_COLUMNS = ["key_high", "key_low"]


def remove_repeated_passages(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    crowded_bytes: int = SKEW_THRESHOLD_BYTES,
    min_words: int | None = None,
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_length`` UTF-8 bytes that also occurs at another position.

    Adds ``removed_spans``, the maximal removed ranges as end-exclusive byte offsets, and ``kept_bytes``.
    The latter is binary because a span boundary may split a character. All occurrences are removed, including
    the first. They may overlap or be in the same document, but never cross document boundaries. Duplicate rows
    count as copies of each other, and null text is treated as empty. ``crowded_bytes`` is the skew threshold,
    which affects performance but not the result.
    Returns one row per input row, including duplicate rows and null ids, so empty input gives an empty result.
    Other columns pass through unless their names collide with an added column.

    The byte-level search misses a repeated passage if its words are short or its whitespace varies. With
    ``min_words``, a second search adds ``repeated_word_spans``: the maximal word ranges (zero-based, end-exclusive)
    covered by that many consecutive words that also occur at another position. Words are delimited by ASCII
    whitespace. These spans are also computed on the input text, and do not affect what is removed.
    """
    if min_length < 2:
        raise ValueError("min_length must be at least 2")
    if min_words is not None and min_words < 1:
        raise ValueError("min_words must be at least 1")
    enable_skew_join_optimization(docs.sparkSession)
    text_expr = "CAST(coalesce(string(row.text), '') AS binary)"
    wrapped = docs.selectExpr("struct(*) AS row")
    keyed = extend(
        wrapped,
        key=f"struct(xxhash64(row.doc_id) AS key_high, xxhash64({text_expr}) AS key_low)",
    )
    bucketed = store_bucketed(keyed, "key").selectExpr(
        "*", "key.*", f"{text_expr} AS text", "1 AS copies"
    )

    def compute_spans(
        find_spans: Callable[[DataFrame, int, int], DataFrame], window_size: int
    ) -> DataFrame:
        return build_and_store(
            docs.sparkSession,
            lambda: find_spans(bucketed.drop("row"), window_size, crowded_bytes),
        )

    with_spans = _join_on_key(
        bucketed, compute_spans(_find_repeated_byte_spans, min_length), "left"
    )
    row = F.col("row").withField(
        "removed_spans", F.expr("coalesce(removed_spans, array())")
    )
    if min_words:
        with_spans = _join_on_key(
            with_spans, compute_spans(_find_repeated_word_spans, min_words), "left"
        )
        row = row.withField(
            "repeated_word_spans", F.expr("coalesce(repeated_word_spans, array())")
        )
    deduplicated = extend(with_spans, kept_bytes=_retained_bytes_expr(text_expr))
    return deduplicated.select(
        row.withField("kept_bytes", F.col("kept_bytes")).alias("row")
    ).select("row.*")


def _find_repeated_byte_spans(
    texts: DataFrame, length: int, crowded_bytes: int
) -> DataFrame:
    runs = _find_repeated_runs(texts, length, _anchor_lengths(length), crowded_bytes)
    return _merge_runs_into_spans(runs, length, "removed_spans")


def _find_repeated_word_spans(
    texts: DataFrame, words: int, crowded_bytes: int
) -> DataFrame:
    """Find repeated word spans. Only windows aligned to a word code boundary represent whole words."""
    length = words * _CODE_BYTES
    runs = _find_repeated_runs(
        texts, length, _anchor_lengths(length), crowded_bytes, _encode_words
    )
    word_runs = runs.selectExpr(
        *_KEY_COLUMNS,
        f"ceil(first / {_CODE_BYTES}) AS first",
        f"last div {_CODE_BYTES} AS last",
    )
    return _merge_runs_into_spans(
        word_runs.filter("first <= last"), words, "repeated_word_spans"
    )


def _encode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = texts_to_buffer(batch["text"])
        start, end, bounds = mask_to_spans(non_whitespace_mask(data), offsets)
        codes = hash_spans(data, start, end).astype(f"<u{_CODE_BYTES}").view(np.uint8)
        yield batch.drop_columns("text").append_column(
            "text", build_binary_array(codes, bounds * _CODE_BYTES)
        )


def _anchor_lengths(length: int) -> list[int]:
    return sorted({max(1, round(ratio * length)) for ratio in ANCHOR_LENGTH_RATIOS})


def _with_key(df: DataFrame) -> DataFrame:
    return extend(df, key=f"struct({', '.join(_KEY_COLUMNS)})")


def _join_on_key(texts: DataFrame, right: DataFrame, how: str) -> DataFrame:
    """Join on ``key``, the corpus's single bucketing column, so that only ``right`` is shuffled."""
    return texts.join(_with_key(right).drop(*_KEY_COLUMNS).hint("merge"), "key", how)


def _find_repeated_runs(
    texts: DataFrame,
    length: int,
    anchor_lengths: Sequence[int],
    crowded_bytes: int,
    preprocess: Callable = iter,
) -> DataFrame:
    """Return the ``first`` and ``last`` start offset of each run of repeated windows in ``texts``.

    Each text represents ``copies`` occurrences. ``preprocess`` transforms a task's batches as they are read,
    which avoids storing or shuffling a second corpus.
    """
    anchor_length, *remaining_lengths = anchor_lengths
    runs = stored(
        map_slices(
            texts,
            lambda batches: _find_anchor_runs(
                length, anchor_length, preprocess(batches)
            ),
            "key_high long, key_low long, first int, last int, anchor long, repeats boolean",
        )
    )
    anchors = aggregate(
        runs,
        ["anchor"],
        shared="count(*) > 1 OR bool_or(repeats)",
        crowded=(
            f"sum(last - first + {length}) > {crowded_bytes}"
            if remaining_lengths
            else "false"
        ),
        home=f"min(shiftleft(xxhash64(key_high, key_low), 20) + first div {BUCKET_BYTES})",
    )
    routes = aggregate(
        null_safe_join(runs, anchors.filter("shared"), ["anchor"], "inner"),
        _KEY_COLUMNS,
        routes="sort_array(collect_set(struct(first, last, if(crowded, anchor, home) AS home, crowded)))",
    )
    segments = stored(
        map_slices(
            _join_on_key(texts, routes, "inner"),
            lambda batches: _extract_segments(length, preprocess(batches)),
            "owner_high long, owner_low long, copies int, offset int, home long, crowded boolean, "
            "key_high long, key_low long, text binary",
        )
    )

    def deduplicate(df: DataFrame) -> DataFrame:
        return aggregate(
            df,
            [*_KEY_COLUMNS, "home"],
            copies="int(least(sum(copies), 2))",
            text="any_value(text, true)",
        )

    def search(sorted_by_home: DataFrame) -> DataFrame:
        return map_slices(
            sorted_by_home,
            partial(_search_blocks, length),
            "key_high long, key_low long, first int, last int",
        )

    segment_runs = search(
        deduplicate(segments.filter("NOT crowded"))
        .repartition("home")
        .sortWithinPartitions("home")
    )
    if remaining_lengths and not (skewed := segments.filter("crowded")).isEmpty():
        next_pass_texts = _with_key(stored(deduplicate(skewed).drop("home")))
        segment_runs = segment_runs.union(
            _find_repeated_runs(
                next_pass_texts, length, remaining_lengths, crowded_bytes
            )
        )
    text_runs = segments.join(segment_runs, _KEY_COLUMNS).selectExpr(
        "owner_high AS key_high",
        "owner_low AS key_low",
        "offset + first AS first",
        "offset + last AS last",
    )
    return (
        text_runs
        if remaining_lengths
        else text_runs.union(search(extend(texts, home="key_high")))
    )


def _find_anchor_runs(
    length: int, anchor_length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Yield runs of windows that share an anchor. ``repeats`` flags runs that may contain a repeat on their own."""
    for batch in batches:
        data, offsets = texts_to_buffer(batch["text"])
        has_copies = batch["copies"].to_numpy() > 1
        for chunk_start in range(0, len(data) - length, _WINDOWS_PER_STEP):
            hashes = _hash_substrings(
                data[chunk_start : chunk_start + _WINDOWS_PER_STEP + length - 1],
                anchor_length,
            )
            anchor = sliding_window_reduce(
                np.minimum, hashes, 1, length - anchor_length + 1
            )
            is_run_start = value_change_mask(anchor) | (anchor_length == length)
            # If the anchor slides out of the window and the minimum is unchanged, it occurs there a second time.
            anchor_recurs = (hashes[: len(anchor)] == anchor) & ~np.roll(
                is_run_start, -1
            )
            text_boundaries = np.concatenate([offsets, offsets - length]) - chunk_start
            is_run_start[
                text_boundaries[
                    (text_boundaries >= 0) & (text_boundaries < len(anchor))
                ]
            ] = True
            first = np.flatnonzero(is_run_start)
            last = np.append(first[1:], len(anchor)) - 1
            row = np.searchsorted(offsets, chunk_start + first, "right") - 1
            repeats = np.logical_or.reduceat(anchor_recurs, first) | has_copies[row]
            selected = np.flatnonzero(chunk_start + last + length < offsets[row + 1])
            if anchor_length == length:
                selected = selected[
                    np.unique(
                        anchor[first[selected]] + row[selected], return_index=True
                    )[1]
                ]
            row, first, last = row[selected], first[selected], last[selected]
            shift = chunk_start - offsets[row]
            yield *(
                batch[key].take(row) for key in _KEY_COLUMNS
            ), first + shift, last + shift, anchor[first], repeats[selected]


def _hash_substrings(data: np.ndarray, length: int) -> np.ndarray:
    values, width = (
        (uint64_windows(data)[:-7].copy(), 8)
        if length >= 8
        else (data.astype(np.uint64), 1)
    )
    return mix64(
        sliding_window_reduce(
            lambda left, right: mix64(left) + right, values, width, length
        )
    ).view(np.int64)


def _extract_segments(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Extract segments, merging adjacent runs that share a home bucket.

    Skewed runs are extracted individually so that more of them can be deduplicated. A segment's bytes are
    omitted if this task has already emitted them.
    """
    seen_digests = set()
    for batch in batches:
        row = batch["routes"].value_parent_indices().to_numpy()
        first, last, home, is_skewed = (
            np.asarray(field) for field in batch["routes"].flatten().flatten()
        )
        segment_starts = np.flatnonzero(
            value_change_mask(row)
            | value_change_mask(home)
            | is_skewed
            | (first != np.roll(last, 1) + 1)
        )
        row, first, last = (
            row[segment_starts],
            first[segment_starts],
            np.maximum.reduceat(last, segment_starts),
        )
        texts = batch["text"].to_pylist()
        digests = []
        payloads = []
        for text_index, start, end in zip(
            row.tolist(), first.tolist(), (last + length).tolist()
        ):
            segment = texts[text_index][start:end]
            digests.append(xxhash.xxh3_128_digest(segment))
            payloads.append(None if digests[-1] in seen_digests else segment)
            seen_digests.add(digests[-1])
        keys = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2).T
        owner_columns = (batch[name].take(row) for name in [*_KEY_COLUMNS, "copies"])
        yield *owner_columns, first, home[segment_starts], is_skewed[
            segment_starts
        ], *keys, payloads
        if len(seen_digests) > _SEGMENT_CACHE_SIZE:
            seen_digests.clear()


def _search_blocks(length: int, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Search segments for repeated windows in blocks of whole home buckets. Input must be sorted by ``home``."""
    block, block_bytes = [], 0
    for _, segments in groupby(
        (segment for batch in batches for segment in batch.to_pylist()),
        itemgetter("home"),
    ):
        for segment in segments:
            block.append(segment)
            block_bytes += len(segment["text"])
        if block_bytes >= BLOCK_BYTES:
            yield _search_block(length, block)
            block, block_bytes = [], 0
    if block:
        yield _search_block(length, block)


def _search_block(length: int, segments: list[dict]) -> Columns:
    offsets = sizes_to_offsets(np.array([len(segment["text"]) for segment in segments]))
    copies = np.zeros(offsets[-1], np.int8)
    for segment, start, end in zip(segments, offsets, offsets[1:]):
        copies[start : end - length + 1] = segment["copies"]
    data = np.frombuffer(b"".join(segment["text"] for segment in segments), np.uint8)
    start, end = find_true_runs(repeated_substring_mask(data, copies, length))
    segment_indices = np.searchsorted(offsets, start, "right") - 1
    keys = ([segments[index][key] for index in segment_indices] for key in _KEY_COLUMNS)
    return *keys, start - offsets[segment_indices], end - 1 - offsets[segment_indices]


def _merge_runs_into_spans(
    runs: DataFrame, length: int, output_column: str
) -> DataFrame:
    """Merge each text's ``runs`` of repeated windows into maximal spans, returned in ``output_column``.

    Starts and ends are sorted independently. A span ends wherever the next start is greater than the preceding end.
    """
    starts, ends = (
        f"sort_array(collect_list(bigint({position})))"
        for position in ("first", f"last + {length}")
    )
    span_starts = (
        "filter(starts, (start, at) -> (start <= get(ends, at - 1)) IS NOT TRUE)"
    )
    span_ends = "filter(ends, (end, at) -> (get(starts, at + 1) <= end) IS NOT TRUE)"
    spans = f"zip_with({span_starts}, {span_ends}, (start, end) -> named_struct('start', start, 'end', end))"
    return aggregate(runs, _KEY_COLUMNS, starts=starts, ends=ends).selectExpr(
        *_KEY_COLUMNS, f"{spans} AS {output_column}"
    )


def _retained_bytes_expr(text_expr: str) -> str:
    """Build SQL for the bytes of ``text_expr`` outside ``removed_spans``. Casting to string and back is lossless."""
    gap_start = "coalesce(get(removed_spans, at - 1).end, 0)"
    gaps = f"transform(removed_spans, (span, at) -> string(substring(whole, {gap_start} + 1, span.start - {gap_start})))"
    concatenated = f"binary(array_join({gaps}, '')) || substring(whole, element_at(removed_spans, -1).end + 1)"
    return f"if(removed_spans IS NULL, {text_expr}, {let_expr('whole', text_expr, concatenated)})"

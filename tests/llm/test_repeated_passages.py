"""Tests for repeated passage removal against a brute-force sliding window reference."""

from collections import Counter
from hashlib import sha256
from itertools import groupby
from os.path import commonprefix
from random import Random

import numpy as np
import pytest

from claimloom.llm.burrows_wheeler import (
    build_bounded_lcp_array,
    build_cyclic_suffix_array,
)
from claimloom.llm.queries import repeated_passage_removal
from claimloom.llm.repeated_passages import (
    SKEW_THRESHOLD_BYTES,
    remove_repeated_passages,
)
from tests.helpers import assert_rows_equal, make_df, get_shuffled_columns
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    prose,
    read_texts,
    write_corpus,
)


def brute_force(texts, length):
    """Yield a per-byte removal mask and the remaining bytes for each text."""
    encoded = [(text or "").encode() for text in texts]
    window_counts = Counter(
        hash(data[i : i + length])
        for data in encoded
        for i in range(len(data) - length + 1)
    )
    for data in encoded:
        mask, span_end = [], 0
        for i in range(len(data)):
            if (
                i + length <= len(data)
                and window_counts[hash(data[i : i + length])] > 1
            ):
                span_end = i + length
            mask.append(i < span_end)
        yield mask, bytes(byte for byte, removed in zip(data, mask) if not removed)


def brute_force_words(texts, length):
    """For each text, yield the indices of the words covered by a repeated window of ``length`` words."""
    word_lists = [(text or "").encode().split() for text in texts]
    windows_by_doc = [
        [b" ".join(words[i : i + length]) for i in range(len(words) - length + 1)]
        for words in word_lists
    ]
    counts = Counter(window for windows in windows_by_doc for window in windows)
    for windows in windows_by_doc:
        yield sorted(
            {
                i + j
                for i, window in enumerate(windows)
                if counts[window] > 1
                for j in range(length)
            }
        )


@pytest.mark.parametrize("seed", range(30))
def test_bounded_lcp_array_matches_brute_force(seed):
    rng = Random(seed)
    data = bytes(
        rng.choices(b"\x00ab\xff"[: rng.randint(1, 4)], k=rng.randint(1, 40))
    ) * rng.randint(1, 3)
    limit = rng.randint(1, 90)
    array = np.frombuffer(data, np.uint8)
    suffix_array = build_cyclic_suffix_array(array, limit)
    suffixes = [(data * (limit + 1))[start : start + limit] for start in suffix_array]
    assert suffixes == sorted(suffixes)
    expected = [0] + [len(commonprefix(pair)) for pair in zip(suffixes, suffixes[1:])]
    assert build_bounded_lcp_array(array[suffix_array - 1], limit).tolist() == expected


@pytest.mark.parametrize(
    ("length", "crowded_bytes"), [(40, SKEW_THRESHOLD_BYTES), (40, 300), (7, 100)]
)
def test_removal_matches_brute_force_across_skew_thresholds(
    spark, length, crowded_bytes
):
    rng = Random(length)
    passages = [prose(seed, 25) for seed in range(6)]

    def make_fragment():
        passage = rng.choice(passages)
        start = rng.randint(0, 60)
        return rng.choice(
            [
                passage,
                passage[start : start + rng.randint(30, 50)],
                prose(rng.random(), 9),
            ]
        )

    texts = [
        *EDGE_CASE_TEXTS,
        *(
            "".join(make_fragment() for _ in range(rng.randint(1, 4)))
            for _ in range(60)
        ),
    ]
    texts += [prose(50)] * 12 + [
        prose(51, 12_000) + passages[0],
        "xy" * 21,
        "q" * length,
        "r" * (length + 1),
    ]
    result = remove_repeated_passages(
        make_documents_df(spark, texts, 3), length, crowded_bytes
    )
    assert collect_by_id(result, "kept_bytes") == [
        kept_bytes for _, kept_bytes in brute_force(texts, length)
    ]


def test_matches_respect_min_length_and_document_boundaries(spark):
    rows = [
        (1, "xxabcdeyy"),
        (2, "abcde"),
        (3, "0fghi1fghi"),
        (4, "klm"),
        (5, "no"),
        (6, "klmno"),
        (7, "uvwxyz"),
    ]
    docs = make_df(spark, "doc_id long, text string", [*rows, rows[-1]]).coalesce(1)
    result = remove_repeated_passages(docs, 5).selectExpr(
        "doc_id", "to_json(removed_spans)", "string(kept_bytes)"
    )
    changed = [(1, '[{"start":2,"end":7}]', "xxyy"), (2, '[{"start":0,"end":5}]', "")]
    duplicates = [(7, '[{"start":0,"end":6}]', "")] * 2
    assert_rows_equal(
        result,
        [*changed, *((doc_id, "[]", text) for doc_id, text in rows[2:6]), *duplicates],
    )


@pytest.mark.parametrize(
    ("length", "crowded_bytes"), [(12, SKEW_THRESHOLD_BYTES), (12, 100)]
)
def test_repeated_word_spans_match_brute_force_across_skew_thresholds(
    spark, length, crowded_bytes
):
    rng = Random(length)

    def make_fragment():
        start = rng.randint(0, 40)
        separator = rng.choice([" ", "\n", " \t"])
        return separator.join(
            prose(rng.randrange(30)).split()[start : start + rng.randint(8, 30)]
        )

    texts = [
        *EDGE_CASE_TEXTS,
        *(
            " ".join(make_fragment() for _ in range(rng.randint(1, 4)))
            for _ in range(60)
        ),
    ]
    texts += [prose(50)] * 12 + [
        f"{prose(51, 20_000)} {prose(0)}",
        "q " * length,
        "r " * (length + 1),
    ]
    result = remove_repeated_passages(
        make_documents_df(spark, texts, 3),
        crowded_bytes=crowded_bytes,
        min_words=length,
    )
    spans_by_doc = collect_by_id(result, "repeated_word_spans")
    word_indices = [
        [i for span in spans for i in range(span["start"], span["end"])]
        for spans in spans_by_doc
    ]
    assert word_indices == list(brute_force_words(texts, length))


def test_repeats_over_fifty_words_are_reported_even_when_not_removed(spark, tmp_path):
    over_limit, at_limit = (
        " ".join(f"{letter}{i}" for i in range(count))
        for letter, count in (("a", 51), ("b", 50))
    )
    words = prose(1, 90).split()
    texts = [
        f"one {over_limit} two",
        over_limit,
        f"three {at_limit} four",
        at_limit,
        " ".join(words),
        "\n".join(words),
        prose(2),
        "",
    ]
    result = repeated_passage_removal(spark, write_corpus(tmp_path, texts))
    counts = [51, 51, 0, 0, 90, 90, 0, 0]
    assert collect_by_id(result, "has_repeats") == [count > 0 for count in counts]
    expected = [(text, 0, count) for text, count in zip(texts, counts)]
    assert_rows_equal(
        result.select("kept_text", "n_removed", "n_repeated_words"), expected
    )


def test_query_matches_brute_force(spark, sample):
    repeated_words = list(brute_force_words(read_texts(sample), 51))
    expected = [
        (
            doc_id,
            len(mask),
            sum(mask),
            sum(removed for removed, _ in groupby(mask)),
            sha256(kept_bytes).hexdigest(),
        )
        + (
            any(mask) or bool(repeated_words[doc_id]),
            kept_bytes.decode(errors="replace"),
            len(repeated_words[doc_id]),
        )
        for doc_id, (mask, kept_bytes) in enumerate(
            brute_force(read_texts(sample), 400)
        )
    ]
    assert any(0 < row[2] < row[1] for row in expected)
    assert_rows_equal(repeated_passage_removal(spark, sample), expected)


def test_join_shuffles_spans_but_not_corpus(spark):
    result = remove_repeated_passages(
        make_documents_df(spark, ["the same", "the same"]), 5
    )
    assert get_shuffled_columns(result) == [{"key_high", "key_low", "removed_spans"}]

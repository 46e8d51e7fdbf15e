"""Test the vectorised helpers against plain Python results."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from claimloom.llm import tasks
from claimloom.llm.arrays import (
    decode_spans,
    hash_spans,
    word_char_mask,
    lowercase_utf8,
    ranges,
    mask_to_spans,
    texts_to_buffer,
)
from claimloom.llm.hash_table import HashTable
from tests.llm.corpus import collect_by_id, make_documents_df


def test_ranges_are_concatenated():
    assert ranges(np.array([5, 0, 9]), np.array([2, 0, 3])).tolist() == [
        5,
        6,
        9,
        10,
        11,
    ]


def test_hashes_match_only_for_equal_strings():
    strings = [
        "",
        "\0",
        "\0\0",
        "a",
        "a\0",
        "abcdefgh",
        "abcdefghi",
        "12345678abcdefgh",
        "abcdefgh12345678",
    ]
    strings += ["x" * 100 + suffix for suffix in ("", "a", "b")]
    data, offsets = texts_to_buffer(pa.array(strings * 2))
    hashes = hash_spans(data, offsets[:-1], offsets[1:] - 1).tolist()
    assert hashes[: len(strings)] == hashes[len(strings) :] and len(set(hashes)) == len(
        strings
    )


def test_words_are_lowercased_and_split_on_unicode_punctuation():
    data, offsets = texts_to_buffer(
        pa.array(["skipped", "«Émile’s» ДОМ—x_1", "", "İz"])[1:]
    )
    spans = mask_to_spans(word_char_mask(data), offsets)
    assert decode_spans(lowercase_utf8(data), spans.start, spans.end) == [
        "émile",
        "s",
        "дом",
        "x_1",
        "İz",
    ]
    assert spans.rows().tolist() == [0, 0, 0, 0, 2]


def test_full_hash_table_finds_all_colliding_keys():
    keys = np.iinfo(np.uint64).max - np.arange(64, dtype=np.uint64)
    table = HashTable(64)
    table.add(keys[:40], np.arange(1, 41))
    table.add(keys[40:], np.arange(41, 65))
    assert table.find(np.append(keys, np.zeros(1, np.uint64))).tolist() == [
        *range(1, 65),
        0,
    ]
    with pytest.raises(ValueError, match="at most 64"):
        table.add(np.ones(1, np.uint64), np.ones(1, int))


def test_counts_are_aggregated_across_tasks_and_blocks(spark):
    def count_lengths(counts, texts):
        np.add.at(counts, [len(text) for text in texts.to_pylist()], 1)

    counts = tasks.aggregate_corpus_counts(
        make_documents_df(spark, [None, "", "ab", "cd", "x" * 9000], 3),
        count_lengths,
        10_000,
    )
    assert {int(length): int(counts[length]) for length in np.flatnonzero(counts)} == {
        0: 2,
        2: 2,
        9000: 1,
    }


def test_preserves_row_order_across_slices_and_sanitizes_invalid_utf8(spark):
    sizes = [tasks.SLICE_BYTES * 2, 0, 5, tasks.SLICE_BYTES - 3, 7]
    invalid_utf8_df = spark.sql("SELECT 5L, CAST(X'61E2' AS string)")
    docs_df = make_documents_df(spark, ["x" * size for size in sizes], 1).union(
        invalid_utf8_df
    )
    lengths_df = tasks.with_computed_columns(
        docs_df, lambda texts: [pc.utf8_length(texts)], "n long", tasks.sanitize_text()
    )
    assert collect_by_id(lengths_df, "n") == [*sizes, 2]

"""Test greedy string tiling against a brute-force search over all pairs of start positions."""

import re
import time
from itertools import product
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from claimloom.llm.arrays import mix64
from claimloom.llm.decontamination import BLOCK_BYTES, mark_contamination
from claimloom.llm.queries import benchmark_contamination
from claimloom.llm.tiling import (
    COMMON_SEED,
    IndexedDocument,
    SeedIndex,
    MatchThresholds,
    find_greedy_tiles,
)
from tests.helpers import assert_rows_equal, make_df
from tests.llm.corpus import collect_by_id, make_documents_df, prose, read_texts, words


def brute_force_tiles(item, doc, min_words):
    item = [*item, "end"]
    doc = [*doc, None]
    tiles = []
    while True:
        longest_tile = (0, 0, 0)
        for item_start, doc_start in product(range(len(item)), range(len(doc))):
            length = 0
            while item[item_start + length] == doc[doc_start + length]:
                length += 1
            longest_tile = (
                (item_start, doc_start, length)
                if length > longest_tile[2]
                else longest_tile
            )
        item_start, doc_start, length = longest_tile
        if length < min_words:
            return tiles
        item[item_start : item_start + length], doc[doc_start : doc_start + length] = [
            "end"
        ] * length, [None] * length
        tiles.append(longest_tile)


def test_tiles_match_brute_force_on_repetitive_sequences():
    rng = Random(0)
    for _ in range(400):
        item, doc = (
            rng.choices(range(1, rng.randint(2, 4)), k=rng.randint(0, 30))
            for _ in range(2)
        )
        min_words = rng.randint(1, 4)
        hashes = [mix64(np.array(sequence, np.uint64)) for sequence in (item, doc)]
        assert find_greedy_tiles(*hashes, min_words) == brute_force_tiles(
            item, doc, min_words
        )


def test_indexed_document_tiles_match_brute_force_on_full_document():
    rng = Random(2)
    for _ in range(400):
        item = rng.choices(range(1, 4), k=rng.randint(0, 15))
        doc = rng.choices(range(1, rng.randint(4, 6)), k=rng.randint(0, 60))
        min_words = rng.randint(1, 4)
        indexed_doc = IndexedDocument(mix64(np.array(doc, np.uint64)), min_words)
        assert indexed_doc.tiles(mix64(np.array(item, np.uint64))) == brute_force_tiles(
            item, doc, min_words
        )


def test_document_containing_entire_benchmark_is_not_rescanned_per_item():
    items = [" ".join(words(seed, 40)) for seed in range(5000)]
    index = SeedIndex(
        pa.table({"item_id": range(len(items)), "text": items}), MatchThresholds()
    )
    start_time = time.process_time()
    (matches,) = index.matches(pa.array(["\n".join(items)]))
    assert time.process_time() - start_time < 15
    assert matches == [
        (item_id, 1.0, [(0, 40 * item_id, 40)]) for item_id in range(len(items))
    ]


def brute_force_matches(items, doc):
    """Yield the index and coverage ratio of each item that matches ``doc`` under the default thresholds."""
    for item_index, item in enumerate(items):
        n_covered = (
            sum(
                length
                for _, _, length in brute_force_tiles(item, doc, min(4, len(item)))
            )
            if item
            else 0
        )
        if (
            n_covered
            and 2 * n_covered >= len(item)
            and (n_covered >= 10 or 10 * n_covered >= 9 * len(item))
        ):
            yield item_index, n_covered / len(item)


@pytest.mark.parametrize(
    "block_bytes", [BLOCK_BYTES, 1000], ids=["broadcast", "joined"]
)
def test_finds_all_matches_when_items_share_instruction_prefix(spark, block_bytes):
    rng = Random(1)
    prefix = "pick the one right answer from the four that stand below".split()
    items = [
        *(prefix + words(seed, rng.randint(0, 24)) for seed in range(COMMON_SEED + 8)),
        words(-5, 2),
        [],
    ]
    docs = [
        prefix[: doc_id % 12]
        + words(-doc_id, 3)
        + rng.choice(items)[rng.randint(3, 16) :]
        for doc_id in range(60)
    ]
    benchmark_df = make_df(
        spark, "item_id long, text string", enumerate(map(" ".join, items))
    ).coalesce(1)
    result_df = mark_contamination(
        make_documents_df(spark, map(" ".join, docs)),
        benchmark_df,
        block_bytes=block_bytes,
    )
    actual = [
        [(match["item_id"], match["coverage"]) for match in doc_matches]
        for doc_matches in collect_by_id(result_df, "benchmark_matches")
    ]
    assert actual == [list(brute_force_matches(items, doc)) for doc in docs]
    assert any(actual) and not all(actual)


def test_matches_short_and_unsegmented_items_but_not_common_phrases():
    items = [
        "Which of the following is a mammal?",
        "Define entropy.",
        "下列哪一种动物属于哺乳动物，为什么？",
        "ปลาอะไร",
    ]
    expected_by_text = {
        "Tell us which of the following plans you prefer.": [],
        "Q: which of the following is a mammal": [0],
        "We define entropy as usual": [1],
        "Entropy: define it": [],
        "第3题。下列哪一种动物属于哺乳动物?为什么!鲸": [2],
        "下列哪一种颜色最好看？": [],
        "ถามว่าปลาอะไรเอ่ย": [3],
    }
    index = SeedIndex(
        pa.table({"item_id": range(len(items)), "text": items}), MatchThresholds()
    )
    actual = index.matches(pa.array(list(expected_by_text)))
    assert [[match[0] for match in doc_matches] for doc_matches in actual] == list(
        expected_by_text.values()
    )


@pytest.mark.parametrize("block_bytes", [BLOCK_BYTES, 100])
def test_detects_reordered_and_edited_items(spark, block_bytes):
    item, other_item = words(1, 20), words(2, 16)
    texts = [
        f"{prose(3)} {', '.join(item).upper()}! {prose(4)}",
        " ".join(item[14:] + ["then"] + item[7:14] + item[:7] + other_item),
        " ".join(item[:9] + ["changed"] + item[10:]),
        " ".join(item[:10]),
        " ".join(item[:9] * 5),
        " ".join(reversed(item)),
        "two words",
    ]
    benchmark_df = make_df(
        spark,
        "item_id long, text string",
        [(7, " ".join(item)), (3, " ".join(other_item)), (9, "two words")],
    )
    result_df = mark_contamination(
        make_documents_df(spark, texts), benchmark_df, block_bytes=block_bytes
    )
    matches = collect_by_id(result_df, "benchmark_matches")
    coverage = [
        [(match["item_id"], match["coverage"]) for match in doc_matches]
        for doc_matches in matches
    ]
    assert coverage == [
        [(7, 1.0)],
        [(3, 1.0), (7, 1.0)],
        [(7, 0.95)],
        [(7, 0.5)],
        [],
        [],
        [(9, 1.0)],
    ]
    assert [tuple(tile.values()) for tile in matches[1][1]["tiles"]] == [
        (0, 14, 7),
        (7, 7, 7),
        (14, 0, 6),
    ]


def test_benchmark_contamination_query_matches_brute_force(spark, sample):
    def tokenize(text):
        return re.findall(r"\w+", text.lower())

    def get_four_grams(tokens):
        return set(zip(tokens, tokens[1:], tokens[2:], tokens[3:]))

    benchmark = (
        pq.read_table(f"{sample}/benchmark.parquet").sort_by("item_id").to_pydict()
    )
    items = [(item, get_four_grams(item)) for item in map(tokenize, benchmark["text"])]
    expected = []
    for doc_id, doc in enumerate(map(tokenize, read_texts(sample))):
        doc_ngrams = get_four_grams(doc)
        coverage_by_item = dict(
            brute_force_matches(
                [
                    item if item_ngrams & doc_ngrams or not item_ngrams else []
                    for item, item_ngrams in items
                ],
                doc,
            )
        )
        matched_ids = ",".join(
            str(benchmark["item_id"][item_index]) for item_index in coverage_by_item
        )
        expected.append(
            (
                doc_id,
                bool(coverage_by_item),
                max(coverage_by_item.values(), default=0.0),
                matched_ids,
            )
        )
    assert any(row[1] for row in expected)
    assert_rows_equal(benchmark_contamination(spark, sample), expected)

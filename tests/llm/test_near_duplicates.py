"""Tests for near-duplicate grouping, checked against brute-force pairwise comparison."""

from random import Random

import numpy as np
import pytest

from claimloom.llm import near_duplicates
from claimloom.llm.arrays import mix64, sizes_to_offsets
from claimloom.llm.definitions import NEAR_DUPLICATE_COMPONENTS_SQL
from claimloom.llm.near_duplicates import (
    BLOCK_SHINGLES,
    _find_non_pivot_edges,
    find_near_duplicate_groups,
)
from claimloom.llm.queries import near_duplicate_components, read_corpus_table
from claimloom.llm.sketches import compute_similarity_sketches
from tests.helpers import assert_rows_equal, make_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    run_sql,
    words,
    write_corpus,
)


def build_sketches(sets, size):
    elements = mix64(np.concatenate(sets).astype(np.uint64))
    return compute_similarity_sketches(
        elements, sizes_to_offsets(np.array([len(members) for members in sets])), size
    )


@pytest.mark.parametrize("count", [1, 3, 40, 500])
def test_sketch_matches_minimum_hash_over_all_rounds(count):
    size, expected = 16, {}
    for round_idx in range(2 * size):
        for hashed in mix64(
            mix64(np.arange(count, dtype=np.uint64))
            ^ mix64(np.array([round_idx + 1], np.uint64))
        ).tolist():
            bucket = (
                (hashed >> 32) * size >> 32 if round_idx < size else round_idx - size
            )
            expected[bucket] = min(
                expected.get(bucket, 1 << 64), round_idx << 48 | hashed % (1 << 48)
            )
    assert build_sketches([np.arange(9000), np.arange(count)], size)[1].tolist() == [
        expected[i] for i in range(size)
    ]


@pytest.mark.parametrize("union", [8, 80, 4000])
def test_sketch_match_rate_estimates_jaccard_similarity(union):
    pairs = [
        np.arange(union * 7 // 8) + trial * union + shift
        for trial in range(200)
        for shift in (0, union // 8)
    ]
    sketches = build_sketches(pairs, 192)
    match_rates = (sketches[::2] == sketches[1::2]).mean(axis=1)
    assert (
        match_rates.mean() == pytest.approx(0.75, abs=0.01)
        and match_rates.std() < 1.15 * (0.75 * 0.25 / 192) ** 0.5
    )


@pytest.mark.parametrize("block_shingles", [BLOCK_SHINGLES, 4000])
def test_sparsely_connected_groups_match_brute_force(spark, tmp_path, block_shingles):
    rng = Random(0)

    def apply_random_edits(original, num_edits):
        edited = list(original)
        for position in rng.sample(range(2, len(original), 9), num_edits):
            edited[position] = "edit"
        return " ".join(edited)

    chain_words = words(1, 400)
    boundary_words = words(2, 20)
    texts = [
        apply_random_edits(words(3, 100), rng.choice([2, 3, 4, 5])) for _ in range(120)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)]
    texts += [" ".join(words(4, 70) + words(100 + i, 20)) for i in range(60)]
    texts += [
        " ".join(boundary_words),
        " ".join(boundary_words[:16]),
        " ".join(boundary_words[:12]),
        *EDGE_CASE_TEXTS * 2,
        "ONE",
        "É a",
        "é a",
        "é\tA",
    ]
    rng.shuffle(texts)
    corpus_dir = write_corpus(tmp_path, texts)
    groups_df = find_near_duplicate_groups(
        read_corpus_table(spark, corpus_dir, "documents"), block_shingles=block_shingles
    )
    assert_rows_equal(groups_df, run_sql(corpus_dir, NEAR_DUPLICATE_COMPONENTS_SQL))


@pytest.mark.parametrize("block_shingles", [BLOCK_SHINGLES, 1200])
def test_finds_edges_between_members_not_linked_by_pivot(spark, block_shingles):
    doc_ids = range(1, 21)
    sets = [
        (
            doc_id,
            [*range(5), *range(100 * (doc_id % 10) + 10, 100 * (doc_id % 10) + 20)],
        )
        for doc_id in doc_ids
    ]
    pivot_checks = [(doc_id, 0, 1, doc_id == 20) for doc_id in doc_ids]
    edges_df = _find_non_pivot_edges(
        make_df(
            spark, "doc_id long, pivot long, company long, linked boolean", pivot_checks
        ),
        make_df(spark, "doc_id long, shingles array<long>", sets),
        75,
        block_shingles,
    )
    assert {frozenset(edge) for edge in edges_df.collect()} == {
        frozenset((i, i + 10)) for i in range(1, 11)
    }


def test_groups_templated_pages_without_exhaustive_tiling(spark, monkeypatch):
    """Two pages are near duplicates if and only if at least five of their ten template slots match."""
    slots = np.random.default_rng(0).integers(6, size=(900, 10))
    slots[:8] += 6 * np.arange(1, 9)[:, None] * (np.arange(10) < 4)
    texts = [
        " ".join(f"w{i}={row[i // 20]}" if i % 20 == 9 else f"w{i}" for i in range(200))
        for row in slots
    ]
    adjacency = (slots[:, None] == slots).sum(axis=2) >= 5
    expected = np.arange(len(slots))
    while (
        expected
        != (min_labels := np.where(adjacency, expected, len(slots)).min(axis=1))
    ).any():
        expected = min_labels

    tiles_per_member = []
    all_tiles = near_duplicates._all_tiles

    def spy_all_tiles(members, blocks):
        tiles_per_member.append(
            all_tiles(members, blocks).selectExpr("sum(size(tiles))").first()[0]
            / members.count()
        )
        return all_tiles(members, blocks)

    monkeypatch.setattr(near_duplicates, "_all_tiles", spy_all_tiles)
    groups_df = find_near_duplicate_groups(
        make_documents_df(spark, texts), block_shingles=40_000
    )
    assert collect_by_id(groups_df, "component_id") == list(expected)
    assert len(set(expected)) > 1 and tiles_per_member[0] < 2


def test_rows_with_same_id_are_treated_as_one_document(spark):
    rows = [(1, "first"), (2, "second"), (3, "first"), (3, "second"), (None, "first")]
    assert_rows_equal(
        find_near_duplicate_groups(make_df(spark, "doc_id long, text string", rows)),
        [
            (1, 1, 1, True),
            (2, 1, 1, False),
            (3, 1, 1, False),
            (3, 1, 1, False),
            (None, 1, None, True),
        ],
    )


def test_query_matches_reference_sql(spark, sample):
    assert_rows_equal(
        near_duplicate_components(spark, sample),
        run_sql(sample, NEAR_DUPLICATE_COMPONENTS_SQL),
    )

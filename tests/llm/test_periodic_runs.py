"""Tests for periodic run detection, checked against a brute-force search over all periods and word positions."""

import re
from fractions import Fraction
from hashlib import sha256
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from claimloom.llm import periodic_runs
from claimloom.llm.periodic_runs import (
    collapse_batch,
    collapse_periodic_runs,
    summarise_runs,
)
from claimloom.llm.queries import periodic_run_summaries
from tests.helpers import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, read_texts


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def brute_force(words, min_words=24, min_repeats=3):
    """Find runs by exhaustive search and return their (start, length, period) tuples and the collapsed text."""
    vocab = {}
    word_ids = np.array([vocab.setdefault(word, len(vocab)) for word in words])
    min_periods = {}
    for period in range(1, len(words) // min_repeats + 1):
        boundaries = np.r_[
            -1,
            np.flatnonzero(word_ids[period:] != word_ids[:-period]),
            len(words) - period,
        ]
        lengths = np.diff(boundaries) - 1 + period
        for i in np.flatnonzero(lengths >= max(min_words, min_repeats * period)):
            min_periods.setdefault((int(boundaries[i]) + 1, int(lengths[i])), period)
    runs = sorted(
        ((*span, period) for span, period in min_periods.items()),
        key=lambda run: (run[0], run[2]),
    )
    dropped_positions = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return runs, " ".join(
        word for i, word in enumerate(words) if i not in dropped_positions
    )


def brute_force_summary(words):
    runs, collapsed = brute_force(words)
    best_run = max(
        runs, key=lambda run: (Fraction(run[1], run[2]), -run[0], -run[2]), default=None
    )
    serialized = "".join(
        f"{start},{length},{period}\n" for start, length, period in runs
    )
    best_run_stats = (
        (*best_run, 1000 * best_run[1] // best_run[2]) if best_run else (None,) * 4
    )
    return (
        len(runs),
        *best_run_stats,
        sha256(serialized.encode()).hexdigest(),
        sha256(collapsed.encode()).hexdigest(),
    )


def detect_and_collapse_runs(texts, min_words=24, min_repeats=3):
    runs, collapsed = collapse_batch(pa.array(texts), min_words, min_repeats)
    return [
        ([tuple(run.values()) for run in doc_runs], text)
        for doc_runs, text in zip(runs.to_pylist(), collapsed.to_pylist())
    ]


def nested_repeats(rng, depth):
    """Generate words with nested repeats, many at or just below the minimum run length."""
    if not depth:
        return rng.choices("abcdefgh"[: rng.randint(1, 8)], k=rng.randint(1, 30))
    unit = [
        word
        for _ in range(rng.randint(1, 2))
        for word in nested_repeats(rng, rng.randrange(depth))
    ]
    length = rng.choice(
        [3 * len(unit) - 1, 3 * len(unit), rng.randint(len(unit), 5 * len(unit))]
    )
    return (unit * 5)[:length] + nested_repeats(rng, 0)[: rng.randint(0, 3)]


@pytest.mark.parametrize(("min_words", "min_repeats"), [(24, 3), (1, 3), (40, 4)])
@pytest.mark.parametrize("seed", range(4))
def test_nested_and_overlapping_runs_match_brute_force(seed, min_words, min_repeats):
    rng = Random(seed)
    texts = [
        nested_repeats(rng, rng.randint(0, 1)) + nested_repeats(rng, i % 4)
        for i in range(250)
    ]
    expected = [brute_force(words, min_words, min_repeats) for words in texts]
    assert (
        detect_and_collapse_runs(
            [" ".join(words) for words in texts], min_words, min_repeats
        )
        == expected
    )


def test_detection_threshold_is_three_full_repeats_for_every_period():
    units = {period: [f"w{i}" for i in range(period)] for period in range(8, 420)}
    results = detect_and_collapse_runs(
        [" ".join(["x"] * (period % 3) + unit * 3) for period, unit in units.items()]
    )
    assert [runs for runs, _ in results] == [
        [(period % 3, 3 * period, period)] for period in units
    ]
    assert not any(
        runs
        for runs, _ in detect_and_collapse_runs(
            [" ".join((unit * 3)[1:]) for unit in units.values()]
        )
    )


def test_self_similar_texts_match_brute_force():
    previous, fibonacci = "a", "ab"
    while len(fibonacci) < 6000:
        previous, fibonacci = fibonacci, fibonacci + previous
    texts = [
        fibonacci,
        "".join("ab"[i.bit_count() % 2] for i in range(2048)) * 3,
        ("a" * 40 + "b") * 30,
    ]
    assert detect_and_collapse_runs([" ".join(text) for text in texts]) == [
        brute_force(list(text)) for text in texts
    ]


def test_runs_do_not_cross_document_boundaries():
    texts = ["a b " * 11] * 5 + [" ".join(map(str, range(20)))] * 9
    assert detect_and_collapse_runs(texts) == [([], text.strip()) for text in texts]


def test_single_run_is_not_rescanned_for_each_seed(monkeypatch):
    scan_sizes, ranges = [], periodic_runs.ranges
    monkeypatch.setattr(
        periodic_runs,
        "ranges",
        lambda starts, sizes: scan_sizes.append(sizes.sum()) or ranges(starts, sizes),
    )
    unit = " ".join(map(str, range(50)))
    assert detect_and_collapse_runs([f"{unit} " * 10_000, "a " * 500_000]) == [
        ([(0, 500_000, 50)], unit),
        ([(0, 500_000, 1)], "a"),
    ]
    assert 0 < sum(scan_sizes) < 510_000


def test_summary_breaks_ties_by_first_run_and_handles_edge_cases(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b " * 24 + "c " * 24,
        "c " * 24 + "a b " * 24,
        "c " * 24 + "a b " * 24 + "a",
    ]
    summaries_df = summarise_runs(
        collapse_periodic_runs(make_documents_df(spark, texts))
    )
    assert_rows_equal(
        summaries_df,
        [(i, *brute_force_summary(split_words(text))) for i, text in enumerate(texts)],
    )
    tied_df = summaries_df.filter(f"doc_id >= {len(EDGE_CASE_TEXTS)}").select(
        "start", "period", "exponent_milli"
    )
    assert_rows_equal(tied_df, [(0, 2, 24_000), (0, 1, 24_000), (24, 2, 24_500)])


def test_rejects_min_repeats_below_three(spark):
    with pytest.raises(ValueError, match="at least 3"):
        collapse_periodic_runs(make_documents_df(spark, []), min_repeats=2)


def test_query_matches_brute_force(spark, sample):
    expected = [
        (doc_id, *brute_force_summary(split_words(text)))
        for doc_id, text in enumerate(read_texts(sample))
    ]
    assert_rows_equal(periodic_run_summaries(spark, sample), expected)

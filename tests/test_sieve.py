"""Tests for filtering rows by ID with a bounded bitmap, using set membership as the reference."""

from random import Random

import pytest

from claimloom.operators import sieve
from claimloom.operators.sieve import BITMAP_WORDS, filter_by_ids, exclude_ids
from tests.helpers import assert_rows_equal, make_df


@pytest.mark.parametrize(
    "words", [BITMAP_WORDS, 3, 1], ids=["roomy", "nearly full", "too small"]
)
def test_id_filters_match_set_membership(spark, words):
    rng = Random(0)
    keys = [
        None,
        -(2**63),
        2**63 - 1,
        *range(-100, 200),
        *(rng.getrandbits(63) for _ in range(200)),
    ]
    target_ids = [None, -(2**63), 7, 7, *rng.sample(keys, 140)]
    rows = [(str(key), key, 1, 2) for key in keys + keys[:150]]
    df = make_df(spark, "text string, id long, _sieve_word long, _wanted long", rows)
    ids_df = make_df(spark, "id long", [(key,) for key in target_ids])
    non_null_ids = set(target_ids) - {None}
    assert_rows_equal(
        filter_by_ids(df, ids_df, "id", words),
        [row for row in rows if row[1] in non_null_ids],
    )
    assert_rows_equal(
        exclude_ids(df, ids_df, "id", words),
        [row for row in rows if row[1] not in non_null_ids],
    )


def test_empty_id_set_matches_no_rows(spark):
    df = spark.range(5)
    assert filter_by_ids(df, df.filter("id > 9"), "id").isEmpty()
    assert exclude_ids(df, df.filter("id > 9"), "id").count() == 5


@pytest.mark.parametrize("step", [1, 1 << 33], ids=["dense", "far apart"])
def test_bitmap_prefilter_has_few_false_positives(spark, monkeypatch, step):
    monkeypatch.setattr(
        sieve, "_matched", lambda candidates_df, *join_args: candidates_df
    )
    df = spark.range(0, 20_000 * step, step)
    ids_df = spark.range(0, 20_000 * step, 10 * step)
    assert 2000 <= filter_by_ids(df, ids_df, "id", words=4096).count() < 2400
    assert sieve._build_bitmap(ids_df, "id", 64).count() <= 64

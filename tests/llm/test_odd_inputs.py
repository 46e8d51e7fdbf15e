"""Tests for every operator on nulls, empty and very long texts, duplicate rows, column collisions and empty tables."""

import pytest
from pyspark.sql import functions as F

from claimloom.llm.decontamination import mark_contamination
from claimloom.llm.encoding import encode_texts
from claimloom.llm.main_text import extract_main_text
from claimloom.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from claimloom.llm.packing import pack_documents
from claimloom.llm.periodic_runs import collapse_periodic_runs
from claimloom.llm.personal_data import redact_personal_data
from claimloom.llm.quality_classifier import fit_quality_model, score_quality
from claimloom.llm.quality_rules import apply_quality_rules
from claimloom.llm.queries import (
    COUNTING_TOKENIZER,
    ENCODING_TOKENIZER,
    PACKING_TOKENIZER,
)
from claimloom.llm.repeated_passages import remove_repeated_passages
from claimloom.llm.token_counts import count_tokens
from claimloom.llm.toxicity import fit_toxicity, score_toxicity
from tests.helpers import assert_rows_equal, make_df
from tests.llm.corpus import EDGE_CASE_TEXTS, prose

# These names collide with the operators' intermediate columns.
EXTRA_COLUMNS = [
    "row",
    "words",
    "lines",
    "runs",
    "key_high",
    "key",
    "label",
    "draw",
    "pivot",
    "matches",
    "verdict",
    "a.b",
]
DUPLICATE_ID = 100
ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (DUPLICATE_ID, prose(1)),
    (DUPLICATE_ID, prose(1)),
    (None, prose(2)),
    (101, prose(3, 120_000)),
]


def labels(docs):
    rows = [
        (0, 1),
        (1, 0),
        (2, None),
        (None, 1),
        (4, 0),
        (4, 1),
        (DUPLICATE_ID, 1),
        (DUPLICATE_ID, 1),
        (101, 0),
        (999, 1),
        (5, 7),
    ]
    return make_df(docs.sparkSession, "doc_id long, mark int", rows)


def make_benchmark_df(docs):
    items = [
        (1, prose(1, 20)),
        (1, prose(1, 20)),
        (2, None),
        (3, ""),
        (None, prose(2, 20)),
    ]
    return make_df(docs.sparkSession, "item_id long, text string", items)


# Operators that add columns, as {output column: (operator, expected value for empty text)}.
OPERATORS = {
    "toxicity": (
        lambda docs: score_toxicity(docs, fit_toxicity(docs, labels(docs), "mark")),
        None,
    ),
    "redacted_text": (redact_personal_data, ""),
    "kept_bytes": (remove_repeated_passages, b""),
    "contaminated": (
        lambda docs: mark_contamination(docs, make_benchmark_df(docs)),
        False,
    ),
    "benchmark_matches": (
        lambda docs: mark_contamination(docs, make_benchmark_df(docs), block_bytes=120),
        [],
    ),
    "n_tokens": (lambda docs: count_tokens(docs, COUNTING_TOKENIZER), 0),
    "quality": (
        lambda docs: score_quality(docs, fit_quality_model(docs, labels(docs), "mark")),
        None,
    ),
    "ids": (lambda docs: encode_texts(docs, ENCODING_TOKENIZER), b""),
    "collapsed_text": (collapse_periodic_runs, ""),
    "kept": (apply_quality_rules, False),
}


@pytest.fixture(scope="module")
def odd(spark):
    df = make_df(spark, "doc_id long, text string", ROWS).coalesce(2)
    return df.select("*", *(F.lit(name).alias(name) for name in EXTRA_COLUMNS))


@pytest.mark.parametrize("added", OPERATORS)
def test_preserves_input_rows_and_columns(odd, added):
    operator, expected_empty = OPERATORS[added]
    result = operator(odd.withColumn(added, F.lit("stale"))).toArrow()
    assert_rows_equal(
        result.select(odd.columns), [(*row, *EXTRA_COLUMNS) for row in ROWS]
    )
    assert result.column_names.count(added) == 1
    values = list(zip(result["doc_id"].to_pylist(), result[added].to_pylist()))
    assert all(value not in (None, "stale") for _, value in values)
    first, second = (value for doc_id, value in values if doc_id == DUPLICATE_ID)
    null_output, empty_output = (value for doc_id, value in values if doc_id in (0, 1))
    assert first == second and null_output == empty_output
    assert (
        0 <= empty_output <= 1
        if expected_empty is None
        else empty_output == expected_empty
    )


@pytest.mark.parametrize("added", OPERATORS)
def test_empty_input_returns_empty_result(odd, added):
    result = OPERATORS[added][0](odd.filter("doc_id < 0")).toArrow()
    assert result.num_rows == 0 and added in result.column_names


def test_main_text_overwrites_existing_text_column(odd):
    pages_df = odd.withColumnRenamed("text", "html").withColumn("text", F.lit(7))
    result = extract_main_text(pages_df).toArrow()
    assert_rows_equal(
        result.select(["doc_id", "html", *EXTRA_COLUMNS]),
        [(*row, *EXTRA_COLUMNS) for row in ROWS],
    )
    texts = dict(zip(result["doc_id"].to_pylist(), result["text"].to_pylist()))
    assert [texts[doc_id] for doc_id in range(5)] == ["", "", "", "", "one"]
    assert texts[101] == " ".join(ROWS[-1][1].split())
    assert extract_main_text(pages_df.filter("doc_id < 0")).isEmpty()


def test_near_deduplication_preserves_duplicate_ids_blank_texts_and_null_ids(odd):
    assert_rows_equal(
        drop_near_duplicates(odd), [(*row, *EXTRA_COLUMNS) for row in ROWS]
    )
    assert find_near_duplicate_groups(odd.filter("doc_id < 0")).isEmpty()


def test_packing_includes_every_row(odd):
    packed_df = pack_documents(odd, PACKING_TOKENIZER, 2)
    assert_rows_equal(
        packed_df.filter("start = 0").select("doc_id"), [row[:1] for row in ROWS]
    )
    assert_rows_equal(
        packed_df.filter("doc_id < 2").select("doc_tokens", "ids"),
        [(1, b"\2\0\0\0")] * 2,
    )
    assert pack_documents(odd.filter("doc_id < 0"), PACKING_TOKENIZER, 2).isEmpty()

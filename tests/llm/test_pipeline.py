"""Tests for the pipeline from documents to training sequences. The email address and junk texts are synthetic."""

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from claimloom.llm.queries import PACKING_TOKENIZER, read_corpus_table
from claimloom.llm.tasks import prepare_workers, stored
from claimloom.sources import storage
from tests.helpers import assert_rows_equal, make_df
from tests.llm.corpus import prose, words, write_corpus
from tests.llm.test_tokens import encode_with_library

CLEAN = [prose(seed, 60 + seed) for seed in range(60)]
JUNK = [" ".join(f"{word}$$$" for word in words(seed, 70)) for seed in range(100, 121)]
ITEM = prose(200, 25)
PLANTED = [
    CLEAN[3],
    f"{CLEAN[4]} more",
    f"{prose(201)} {ITEM}",
    f"{prose(202)} ada@mail.example",
]
TEXTS = [*CLEAN, *JUNK, *PLANTED, None]
COPY, NEAR_COPY, LEAK, PRIVATE, NULL = range(81, 86)
LABELS = [(doc_id, int(doc_id < 60), 0) for doc_id in range(5, 80)] + [(NULL, 1, 0)]


def test_each_stage_drops_or_updates_only_expected_rows(spark, tmp_path):
    corpus_dir = write_corpus(tmp_path, TEXTS, LABELS, [ITEM])
    colliding_columns = {
        name: F.lit(name)
        for name in ("quality", "row", "kept", "contaminated", "redacted_text")
    }
    docs = read_corpus_table(spark, corpus_dir, "documents").withColumns(
        colliding_columns
    )
    expected = {row["doc_id"]: row for row in docs.toArrow().to_pylist()}
    dropped_ids = {
        "quality_classifier": range(60, 81),
        "near_duplicates": [COPY, NEAR_COPY],
        "decontamination": [LEAK],
    }
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = stored(stage(spark, docs, corpus_dir))
        assert output_df.dtypes == docs.dtypes
        for doc_id in dropped_ids.get(name, ()):
            del expected[doc_id]
        if name == "personal_data":
            expected[PRIVATE] |= {
                "text": f"{prose(202)} [EMAIL]",
                "n_chars": len(prose(202)) + 8,
            }
        assert output_df.toArrow().sort_by("doc_id").to_pylist() == list(
            expected.values()
        ), name
        docs = output_df


def test_empty_long_duplicate_and_null_id_rows_pass_all_stages(spark, tmp_path):
    corpus_dir = write_corpus(tmp_path, TEXTS, LABELS, [ITEM])
    long_text = " ".join(prose(seed, 90) for seed in range(1000, 2000))
    edge_cases = [
        (900, ""),
        (901, long_text),
        (902, prose(300)),
        (902, prose(300)),
        (None, CLEAN[9]),
    ]
    docs = make_df(
        spark,
        "doc_id long, text string",
        [*enumerate(TEXTS), *edge_cases, (903, f"{long_text} more")],
    ).coalesce(2)
    for _, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, corpus_dir))
    token_counts = (
        len(ids) + 1
        for ids in encode_with_library(
            PACKING_TOKENIZER, [text for _, text in edge_cases]
        )
    )
    first_chunks_df = docs.filter(
        "start = 0 AND (doc_id IS NULL OR doc_id >= 900)"
    ).select("doc_id", "doc_tokens")
    assert_rows_equal(
        first_chunks_df,
        [(doc_id, count) for (doc_id, _), count in zip(edge_cases, token_counts)],
    )


def test_run_packs_filtered_redacted_texts_and_removes_intermediate_tables(
    spark, tmp_path, monkeypatch
):
    prepare_workers(spark)
    monkeypatch.setattr(storage, "_shared_root", lambda spark: f"{tmp_path}/scratch")
    chunks = (
        corpus_pipeline.run(spark, write_corpus(tmp_path, TEXTS, LABELS, [ITEM]))
        .toArrow()
        .sort_by("start")
    )
    assert len(list((tmp_path / "scratch").iterdir())) == 1
    tokens_by_doc = {}
    for chunk in chunks.to_pylist():
        tokens_by_doc.setdefault(chunk["doc_id"], []).extend(
            np.frombuffer(chunk["ids"], "<u4").tolist()
        )
    expected = {**dict(enumerate(CLEAN)), PRIVATE: f"{prose(202)} [EMAIL]", NULL: ""}
    assert tokens_by_doc == {
        doc_id: [*ids, 2]
        for doc_id, ids in zip(
            expected, encode_with_library(PACKING_TOKENIZER, expected.values())
        )
    }


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).isEmpty()

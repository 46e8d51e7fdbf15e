"""Tests for the quality classifier and the rule cascade. The low-quality texts are synthetic."""

import re
from collections import Counter
from random import Random
from string import ascii_uppercase, digits, punctuation
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from claimloom.llm import word_vectors
from claimloom.llm.arrays import hash_spans
from claimloom.llm.definitions import QUALITY_RULE_VERDICTS_SQL
from claimloom.llm.quality_classifier import (
    fit_network,
    fit_quality_model,
    fit_temperature,
    score_quality,
)
from claimloom.llm.quality_rules import (
    METRIC_COLUMNS,
    RULES,
    apply_quality_rules,
    plan_cascade,
)
from claimloom.llm.queries import (
    quality_rule_verdicts,
    quality_scores,
    read_corpus_table,
)
from claimloom.llm.training import sample_labelled_docs, sigmoid
from claimloom.llm.word_vectors import (
    DIMENSIONS,
    POOLED_SIZE,
    fit_word_vectors,
    pool_word_vectors,
)
from tests.helpers import assert_rows_equal, make_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    prose,
    run_sql,
    words,
    write_corpus,
)

WORDS = words(5, 90)
BREAKS_ONE_RULE = {
    "symbols": " ".join(f"{word}#" for word in WORDS),
    "duplicate_lines": "".join(f"{word}\nsame\n" for word in WORDS) + "same\n" * 3,
    "word_length": " ".join(word * 9 for word in WORDS),
    "capitals": " ".join(WORDS).upper(),
    "digits": " ".join(f"{word}2024" for word in WORDS),
    "few_real_words": " - ".join(WORDS),
    "small_vocabulary": " ".join(Random(1).choices(WORDS[:12], k=90)),
    "bullet_lines": "".join(
        f"- {first} {second}\n" for first, second in zip(WORDS[::2], WORDS[1::2])
    ),
    "trailing_ellipses": "...\n".join(WORDS),
}


def test_word_vectors_capture_context_similarity_regardless_of_partitioning(spark):
    texts = [
        f"{prefix} {animal} sleeps"
        for prefix in ("my", "our")
        for animal in ("cat", "dog")
    ]
    texts += [f"sleeps {word} my" for word in ("under", "beside")] + [
        prose(seed) for seed in range(20)
    ]
    vectors = fit_word_vectors(make_documents_df(spark, texts, 1))
    assert np.array_equal(
        vectors, fit_word_vectors(make_documents_df(spark, texts[::-1], 3))
    )
    similarity = np.corrcoef(
        pool_word_vectors(pa.array(["cat", "dog", "under"]), vectors)[:, :DIMENSIONS]
    )
    assert similarity[0, 1] > 0.95 and similarity[0, 2] < 0.5


def reference_word_vectors(text):
    """Yield each word's embedding table row and the index vectors it contributes to the next and previous words."""
    punct = re.escape(punctuation)
    for word in re.findall(rf"[{punct}]+|[^{punct}\x20\x09-\x0D]+", text or ""):
        data = np.frombuffer(word.encode(), np.uint8)
        word_hash = int(hash_spans(data, np.array([0]), np.array([len(data)]))[0])
        char_class = sum(
            i
            for i, chars in enumerate([ascii_uppercase, digits, punctuation], 1)
            if word[-1] in chars
        )
        sizes = [24576, 4096, 2048, 2048]
        index_vectors = np.zeros((2, DIMENSIONS))
        for i, byte in enumerate(word_hash.to_bytes(8, "little")[:4]):
            index_vectors[i // 2, byte // 2 % DIMENSIONS] += 1 if byte % 2 else -1
        yield sum(sizes[:char_class]) + (word_hash >> 32) * sizes[
            char_class
        ] // 2**32, *index_vectors


def test_vectors_pooling_and_scores_match_reference_implementation(spark):
    texts = [*EDGE_CASE_TEXTS, *BREAKS_ONE_RULE.values(), *map(prose, range(20))]
    tokenized_docs = [list(reference_word_vectors(text)) for text in texts]
    sums = np.zeros((word_vectors.ROWS, DIMENSIONS))
    counts = np.zeros((word_vectors.ROWS, 1))
    for tokens in tokenized_docs:
        np.add.at(counts, [row for row, _, _ in tokens], 1)
        for (left, forward, _), (right, _, backward) in zip(tokens, tokens[1:]):
            sums[right] += forward
            sums[left] += backward
    centred = sums - counts * sums.sum(axis=0) / counts.sum()
    vectors = centred / np.maximum(np.linalg.norm(centred, axis=1, keepdims=True), 1e-6)

    docs = make_documents_df(spark, texts)
    model = fit_quality_model(
        docs, docs.selectExpr("doc_id", f"int(doc_id >= {len(texts) - 20}) AS quality")
    )
    np.testing.assert_allclose(model.word_vectors, vectors, atol=1e-5)
    net, expected = model.network, []
    for vecs in (vectors[[row for row, _, _ in tokens]] for tokens in tokenized_docs):
        totals = np.r_[
            vecs.sum(axis=0), (vecs[1:] * vecs[:-1]).sum(), (vecs[2:] * vecs[:-2]).sum()
        ]
        inputs = (
            np.r_[totals / (len(vecs) + 16), np.log(1 + len(vecs))] - net.mean
        ) / net.scale
        hidden = [
            max(inputs @ weights + bias, 0)
            for weights, bias in zip(net.hidden_weights.T, net.hidden_bias)
        ]
        expected.append(
            1
            / (
                1
                + np.exp(
                    -(hidden @ net.output_weights + net.output_bias.item())
                    / net.temperature
                )
            )
        )
    assert collect_by_id(score_quality(docs, model), "quality") == pytest.approx(
        expected, abs=1e-4
    )


def test_chunked_pooling_matches_unchunked_pooling(monkeypatch):
    vectors = (
        np.random.default_rng(0)
        .normal(size=(word_vectors.ROWS, DIMENSIONS))
        .astype(np.float32)
    )
    texts = pa.array([prose(1, 100), "", "one", prose(2, 15)])
    unchunked = pool_word_vectors(texts, vectors)
    monkeypatch.setattr(word_vectors, "_WORDS_PER_STEP", 7)
    assert (
        pool_word_vectors(texts, vectors) == pytest.approx(unchunked, abs=1e-4)
        and not unchunked[1].any()
    )


def test_network_learns_nonlinear_decision_boundary():
    inputs = np.zeros((1200, POOLED_SIZE))
    inputs[:, -2:] = np.random.default_rng(0).normal(size=(1200, 2))
    labels = (inputs[:, -1] * inputs[:, -2] > 0).astype(int)
    assert (
        (fit_network(inputs[:900], labels[:900]).logits(inputs[900:]) > 0)
        == labels[900:]
    ).mean() > 0.95


@pytest.mark.parametrize(
    ("label", "score"), [([], 0.5), ([1, 1], 0.75), ([0, 0], 0.25)]
)
def test_network_predicts_smoothed_prior_with_fewer_than_two_classes(label, score):
    network = fit_network(np.ones((len(label), POOLED_SIZE)), np.array(label, int))
    assert sigmoid(network.logits(np.eye(POOLED_SIZE))) == pytest.approx(score)


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    assert fit_temperature(
        3 * logits, (rng.random(20_000) < sigmoid(logits)).astype(int)
    ) == pytest.approx(3, 0.1)


def test_training_sample_is_bounded_and_excludes_invalid_or_conflicting_labels(spark):
    docs = make_df(
        spark,
        "doc_id long, text string",
        [(1, "a"), (1, "b"), (2, None), (3, "c"), (4, "d"), (5, "e")],
    )
    labels = make_df(
        spark,
        "doc_id long, mark int",
        [(1, 1), (1, 1), (2, 0), (3, 0), (3, 1), (4, None), (5, 2)],
    )
    assert_rows_equal(
        sample_labelled_docs(docs, labels, "mark", 10).drop("draw"), [(1, "b"), (0, "")]
    )
    assert sample_labelled_docs(docs, labels, "mark", 1).count() == 1


def test_classifier_has_low_error_on_held_out_documents(spark, large_sample):
    scored_df = quality_scores(spark, large_sample).join(
        read_corpus_table(spark, large_sample, "labels"), "doc_id"
    )
    rows = scored_df.toArrow().to_pylist()
    assert all(
        row["held_out"] == (crc32(str(row["doc_id"]).encode()) % 5 == 0) for row in rows
    )
    confusion = Counter(
        (row["quality"], row["predicted"]) for row in rows if row["held_out"]
    )
    assert (
        confusion[1, 0] < 0.005 * confusion[1, 1]
        and confusion[0, 1] < 0.03 * confusion[0, 0]
    )
    assert (
        np.mean(
            [(row["score"] - row["quality"]) ** 2 for row in rows if row["held_out"]]
        )
        < 0.01
    )


def reference_metrics(text):
    tokens = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    frequencies = Counter(trigrams)
    n_repeated = len(
        {
            i + j
            for i, trigram in enumerate(trigrams)
            if frequencies[trigram] > 1
            for j in range(3)
        }
    )
    counts = (
        len(tokens),
        len("".join(tokens)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
    )
    return *counts, n_repeated, len(tokens) < 50 or 2 * n_repeated > len(tokens)


def test_base_metrics_match_reference_implementation(spark):
    parts = ["a", "b", "ab", "é#", "😀", " ", " ", " ", "\n", "\n", "\r", "\t", "\xa0"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(Random(seed).choices(parts, k=seed)) for seed in range(400)),
    ]
    expected = [
        (doc_id, *reference_metrics(text or "")) for doc_id, text in enumerate(texts)
    ]
    assert_rows_equal(
        apply_quality_rules(make_documents_df(spark, texts)).select(
            "doc_id", *METRIC_COLUMNS
        ),
        expected,
    )


def test_each_rule_rejects_text_that_violates_it(spark):
    verdicts = apply_quality_rules(
        make_documents_df(
            spark, [*BREAKS_ONE_RULE.values(), prose(1, 49), prose(1, 50)]
        )
    )
    assert collect_by_id(verdicts, "rejected_by") == [*RULES, "base", None]


def test_rules_are_ordered_by_marginal_rejection_rate_per_cost(spark):
    rules = {
        "never": "n_words < 0",
        "dear": "n_words < 95 AND length(sha2(repeat(text, 2000), 512)) > 0",
        "narrow": "n_words < 55 AND length(sha2(text, 512)) > 0",
        "wide": "n_words < 80",
    }
    steps = plan_cascade(
        make_documents_df(spark, [prose(count, count) for count in range(50, 100)]),
        rules,
    )
    assert [(step.rule, step.selectivity) for step in steps[:2]] == [
        ("wide", 0.6),
        ("dear", 0.75),
    ]
    assert steps[1].cost > 10 * steps[0].cost and [
        step.selectivity for step in steps[2:]
    ] == [0, 0]


def test_cascade_short_circuits_after_first_rejection(spark):
    rules = {
        "unknown": "CAST(NULL AS boolean)",
        "all": "n_words > 0",
        "explodes": "isnull(raise_error(text))",
    }
    verdicts = apply_quality_rules(
        make_documents_df(spark, [prose(1), "short"]), rules, sample_documents=0
    )
    assert collect_by_id(verdicts.filter("NOT kept"), "rejected_by") == ["all", "base"]


def test_rule_query_matches_sql_without_python_udfs_or_shuffles(
    spark, sample, tmp_path
):
    for corpus_dir in (
        sample,
        write_corpus(tmp_path, [*EDGE_CASE_TEXTS, *BREAKS_ONE_RULE.values()]),
    ):
        verdicts = quality_rule_verdicts(spark, corpus_dir)
        assert_rows_equal(verdicts, run_sql(corpus_dir, QUALITY_RULE_VERDICTS_SQL))
    assert not re.search(
        "Python|Arrow|Exchange",
        verdicts._jdf.queryExecution().executedPlan().toString(),
    )


def test_repeated_word_count_is_exact_despite_hash_collisions(spark):
    rng = Random(2)
    word_lists = [rng.choices("abcdef", k=count) for count in range(40)]
    word_lists.append([f"w{rng.randrange(400)}" for _ in range(300_000)])

    def count_repeated_words(tokens):
        trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
        frequencies = Counter(trigrams)
        return len(
            {
                i + j
                for i, trigram in enumerate(trigrams)
                if frequencies[trigram] > 1
                for j in range(3)
            }
        )

    verdicts = apply_quality_rules(
        make_documents_df(spark, map(" ".join, word_lists)), sample_documents=0
    )
    assert collect_by_id(verdicts, "n_repeat_words") == list(
        map(count_repeated_words, word_lists)
    )


def test_repetitive_prefix_does_not_trigger_small_vocabulary_rule(spark):
    text = " ".join(Random(3).choices(WORDS[:12], k=90) + words(6, 300))
    assert collect_by_id(
        apply_quality_rules(make_documents_df(spark, [text]), sample_documents=0),
        "kept",
    ) == [True]

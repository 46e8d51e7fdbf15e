"""Tests for text deobfuscation and toxicity scoring. The toxic and obfuscated texts are synthetic."""

import re
from collections import Counter
from itertools import product
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from claimloom.llm import deobfuscation
from claimloom.llm.deobfuscation import restore
from claimloom.llm.queries import (
    DECISION_THRESHOLD,
    TOXICITY_HELD_OUT,
    read_corpus_table,
    toxicity_scores,
)
from claimloom.llm.toxicity import fit_toxicity, score_toxicity
from tests.helpers import assert_rows_equal, make_df
from tests.llm.corpus import collect_by_id, make_documents_df, prose, write_corpus

INSULTS = ["idiot", "stupid", "loser", "clown"]
TEXTS = [
    f"{prose(doc_id, 30)} {' '.join(Random(doc_id).sample(INSULTS, 2)) if doc_id % 5 == 0 else ''} {prose(-doc_id, 30)}"
    for doc_id in range(300)
]

LEETSPEAK = str.maketrans("oieast", "013457")
OBFUSCATIONS = {
    "leetspeak": lambda word: word.translate(LEETSPEAK),
    "spaces": " ".join,
    "dots": ".".join,
    "two spaces": "  ".join,
    "dots and spaces": ". ".join,
    "slashes": "/".join,
    "zero-width spaces": "\u200b".join,
    "repetition": lambda word: word[:2] + word[1] * 3 + word[2:],
    "spaced leetspeak": lambda word: " ".join(word.translate(LEETSPEAK)),
}


@pytest.fixture(scope="module")
def model(spark):
    labels = make_df(
        spark,
        "doc_id long, toxic int",
        [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(len(TEXTS))],
    )
    return fit_toxicity(make_documents_df(spark, TEXTS), labels)


@pytest.mark.parametrize(
    ("disguised", "meant"),
    [
        ("1d10t", "idiot"),
        ("ko $tup!d l0s3r!!", "ko stupid loser!!"),
        ("mun i d i o t sha", "mun idiot sha"),
        ("c.l.o.w.n, s-t-u-p-i-d", "clown, stupid"),
        ("stuuuuupid clowwwn", "stupid clown"),
        ("l 0 s 3 r", "loser"),
        (
            "i. d. i. o. t, mun c  l  o  w  n sha l/o/s/e/r",
            "idiot, mun clown sha loser",
        ),
        ("s t u p i d  c l o w n", "stupid  clown"),
        ("mun id iot stu pid sha", "mun idiot stupid sha"),
        ("mun 1 d 1 0 7 sha", "mun idiot sha"),
        ("stuUuUpid", "stupid"),
        ("id\u200biot clo\u00adwn", "idiot clown"),
        ("mun 1 2 3 4 5 sha 中中中 😀😀😀", "mun 1 2 3 4 5 sha 中中中 😀😀😀"),
        ("Tel ko 2019, 3.14 and 100$ éñu.", "Tel ko 2019, 3.14 and 100$ éñu."),
        ("", ""),
    ],
)
def test_restores_obfuscated_text_and_preserves_plain_text(model, disguised, meant):
    assert restore(pa.array([disguised]), model.character_model).to_pylist() == [meant]


@pytest.mark.parametrize("disguise", OBFUSCATIONS)
def test_restores_non_ascii_words(spark, disguise):
    words = ["crétin", "blödmann", "дурак"]
    character_model = deobfuscation.fit_character_model(
        make_documents_df(spark, [*TEXTS, *words * 40])
    )
    assert (
        restore(
            pa.array(map(OBFUSCATIONS[disguise], words)), character_model
        ).to_pylist()
        == words
    )


def test_decoder_finds_minimum_cost_path():
    rng = np.random.default_rng(0)
    costs = rng.uniform(0, 12, 32**4).astype(np.float32)

    def encode_character(character):
        return (
            27
            if character.isdigit()
            else ord(character) - 96 if character.isalpha() else 0
        )

    def compute_language_model_cost(text):
        symbols = [0, 0, 0, *map(encode_character, text), 0]
        return sum(
            costs[np.ravel_multi_index(symbols[i : i + 4], (32,) * 4)]
            for i in range(len(symbols) - 3)
        )

    def iter_candidates(text, i):
        if not text[i].isalnum():
            yield text[i], deobfuscation.PUNCTUATION_COST
            yield "", (
                deobfuscation.SEPARATOR_COST
                if text[i - 1].isalnum()
                else deobfuscation.EXTRA_SEPARATOR_COST
            )
            return
        yield text[i], 0.0
        yield from (
            (letter, deobfuscation.HOMOGLYPH_COST)
            for letter in deobfuscation.HOMOGLYPHS.get(text[i], "")
        )
        if i and text[i] == text[i - 1]:
            is_long_run = text[i] * 3 in text[max(i - 2, 0) : i + 2]
            yield "", (
                deobfuscation.EXTRA_REPEAT_COST
                if is_long_run
                else deobfuscation.FIRST_REPEAT_COST
            )

    def decode_brute_force(text):
        paths = (
            list(zip(*path))
            for path in product(*(iter_candidates(text, i) for i in range(len(text))))
        )
        return "".join(
            min(
                paths,
                key=lambda path: sum(path[1])
                + compute_language_model_cost("".join(path[0])),
            )[0]
        )

    texts = ["x" + "".join(rng.choice(list("abcc013"), 7)) for _ in range(60)]
    texts += [
        separator.join(text[:4])
        for text in texts[:8]
        for separator in (" ", "/", ". ", "  ")
    ]
    assert restore(pa.array(texts), costs).to_pylist() == list(
        map(decode_brute_force, texts)
    )


def test_deobfuscation_is_independent_of_batching_and_text_length(model):
    texts = ["cl0wn", "1", "d", "i d", "iii", "l0s3r " * 400, "o" * 500]
    restored = restore(pa.array(texts), model.character_model).to_pylist()
    assert restored == [
        restore(pa.array([text]), model.character_model)[0].as_py() for text in texts
    ]
    assert restored[5] == "loser " * 400


def assert_matches_unchunked_decoding(texts, character_model, monkeypatch):
    monkeypatch.setattr(deobfuscation, "TRELLIS_CHARACTERS", 500)
    chunked = restore(texts, character_model)
    for limit_name in ("SHORT_STRETCH", "TRELLIS_CHARACTERS"):
        monkeypatch.setattr(deobfuscation, limit_name, 1 << 30)
    assert chunked.to_pylist() == restore(texts, character_model).to_pylist()


@pytest.mark.parametrize("disguise", OBFUSCATIONS)
def test_chunked_decoding_matches_unchunked_for_fully_obfuscated_text(
    model, monkeypatch, disguise
):
    texts = pa.array(
        [
            re.sub(r"\w{2,}", lambda match: OBFUSCATIONS[disguise](match[0]), text)
            for text in TEXTS[:40]
        ]
    )
    assert_matches_unchunked_decoding(texts, model.character_model, monkeypatch)


def test_chunked_decoding_matches_unchunked_for_long_character_runs(model, monkeypatch):
    rng, texts = Random(0), []
    for word in TEXTS[0].split() * 5:
        i = rng.randrange(len(word))
        texts.append(f"mun {word[:i]}{word[i] * rng.randint(300, 700)}{word[i:]} sha")
    assert_matches_unchunked_decoding(
        pa.array(texts), model.character_model, monkeypatch
    )


def test_obfuscated_and_plain_insults_score_equally_at_end_of_long_text(spark, model):
    long_text = prose(1000, 30_000)
    texts = [
        f"{long_text} idiot clown",
        f"{long_text} 1d10t, c l o w n",
        long_text,
        prose(1001),
        "",
    ]
    plain, obfuscated, *clean = collect_by_id(
        score_toxicity(make_documents_df(spark, texts), model), "toxicity"
    )
    assert (
        obfuscated == pytest.approx(plain, abs=1e-4)
        and plain > 0.9
        and max(clean) < 0.1
    )


def test_scores_are_zero_without_toxic_training_examples(spark):
    docs = make_documents_df(spark, TEXTS[:2])
    model = fit_toxicity(docs, make_df(spark, "doc_id long, toxic int", [(1, 0)]))
    assert collect_by_id(score_toxicity(docs, model), "toxicity") == [0, 0]


def test_precision_and_recall_are_high_on_held_out_documents(spark, large_sample):
    scored_df = toxicity_scores(spark, large_sample).join(
        read_corpus_table(spark, large_sample, "labels"), "doc_id"
    )
    # Some low-quality sample texts are labelled toxic but no longer contain an insult, so `recall` excludes low quality.
    metrics = (
        "avg(toxic) FILTER (WHERE predicted = 1)",
        "avg(predicted) FILTER (WHERE toxic = 1 AND quality = 1)",
    )
    metrics += ("sum(predicted * toxic) / sum(toxic)",)
    precision, recall, overall_recall = (
        scored_df.filter("held_out").selectExpr(*metrics).first()
    )
    assert precision > 0.97 and recall > 0.97 and overall_recall > 0.93


def test_held_out_recall_is_robust_to_obfuscation(spark, large_sample):
    docs, labels = (
        read_corpus_table(spark, large_sample, name) for name in ("documents", "labels")
    )
    fitted_model = fit_toxicity(docs, labels.filter(f"NOT {TOXICITY_HELD_OUT}"))
    quality_rows = (
        docs.join(labels, "doc_id")
        .filter("quality = 1")
        .selectExpr("text", "toxic", TOXICITY_HELD_OUT)
        .collect()
    )
    doc_frequencies = [Counter(), Counter()]
    for text, toxic, _ in quality_rows:
        doc_frequencies[toxic].update(set(re.findall(r"\w{4,}", text)))
    insults = {
        word
        for word, count in doc_frequencies[1].items()
        if count > 1 + 2 * doc_frequencies[0][word]
    }
    obfuscations = {**OBFUSCATIONS, "one space": lambda word: f"{word[:2]} {word[2:]}"}
    texts = [
        re.sub(
            r"\w+",
            lambda match: obfuscate(match[0]) if match[0] in insults else match[0],
            text,
        )
        for obfuscate in obfuscations.values()
        for text, toxic, held_out in quality_rows
        if toxic and held_out
    ]
    scores = np.reshape(
        collect_by_id(
            score_toxicity(make_documents_df(spark, texts), fitted_model), "toxicity"
        ),
        (len(obfuscations), -1),
    )
    recall = dict(zip(obfuscations, (scores >= DECISION_THRESHOLD).mean(axis=1)))
    assert min(recall.values()) > 0.9, recall


def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path_factory):
    labels = [(doc_id, 1, int(doc_id % 5 == 0)) for doc_id in range(60)]
    baseline = toxicity_scores(
        spark, write_corpus(tmp_path_factory.mktemp("true"), TEXTS[:60], labels)
    ).toArrow()
    held_out_ids = {row["doc_id"] for row in baseline.to_pylist() if row["held_out"]}
    flipped = [
        (doc_id, 1, 1 - toxic if doc_id in held_out_ids else toxic)
        for doc_id, _, toxic in labels
    ]
    assert held_out_ids
    assert_rows_equal(
        toxicity_scores(
            spark, write_corpus(tmp_path_factory.mktemp("flipped"), TEXTS[:60], flipped)
        ),
        baseline,
    )

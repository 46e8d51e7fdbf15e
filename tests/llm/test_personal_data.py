"""Tests for PII detection and redaction. All names, addresses, numbers and passwords are synthetic."""

import re
from collections import Counter
from dataclasses import replace
from hashlib import sha256
from itertools import product
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from claimloom.llm.mentions import CHAIN, SKIP, MentionGraph, build_mention_graph
from claimloom.llm.personal_data import (
    default_tagger,
    fit_tagger,
    find_pii_spans,
    redact_personal_data,
)
from claimloom.llm.personal_patterns import PATTERN_KINDS, find_pattern_spans
from claimloom.llm.planted_examples import generate_synthetic_examples
from claimloom.llm.queries import personal_data_spans
from claimloom.llm.skip_chain import BeliefPropagation, SkipChainModel
from tests.helpers import make_df
from tests.llm.corpus import collect_by_id, make_documents_df, read_texts

# Hand-written evaluation examples, unlike the tagger's generated training data. Brackets mark the PII spans.
HAND_WRITTEN = [
    "Dear [Priya],\nthanks for the Quarterly Report. I told Finance that [Priya] signed it.\nRegards,\n[Tomasz]",
    "Dear Valued Customer, your Order has shipped. Contact Sales or visit the Help Centre.",
    "Prof. [Ingrid Halvorsen] leads the Ocean Lab. Before Oslo, [Halvorsen] taught in Lima, where [Ingrid] grew up.",
    "Patient: [Mateo Quispe]. [Quispe] reports back pain. Physiotherapy was advised and [Mateo] agreed.",
    "Hello Team, the Release Notes are ready. Hello Everyone! Team leads meet on Monday.",
    "login: [kwatanabe]\npassword: [Tr0ub4dor]\nIf [kwatanabe] is locked out, [Tr0ub4dor] no longer works.",
    "Returns the sum. @param first The First Value. @return The Total. @deprecated since Version 2.",
    "Thanks @[zoltan_k] for the fix! As [zoltan_k] said, the Build Server was down.",
    "Mrs [Baker] runs the Corner Shop. Everyone likes [Baker], who opens at six.",
    "The claimant [Oluwaseun] called twice. The Claims Team rang [Oluwaseun] back on Friday.",
    "My name is [Yusuf Demir] and I write for the Evening Post. Ask for [Demir] at the desk.",
    "The author is unknown. The token is valid for an hour. Each user signed the Terms of Service.",
    "Sehr geehrte Frau [Lindqvist], wie besprochen erhält [Lindqvist] den Bescheid im März.",
    "[Nakamura] and [Ortega] met in Lisbon, and nobody introduced them.",
    "Please contact Human Resources. Dear Sir or Madam, the Board has met. Sincerely, Management",
    "api_key=[9fK2mQ7xLp41] was pasted into the chat, so [9fK2mQ7xLp41] must be replaced.",
]


def reference_matches(text):
    def to_digits(match):
        return [int(character) for character in match if character.isdigit()]

    def passes_luhn(digits):
        return (
            sum(digits[-1::-2])
            + sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
        ) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda match: 16 <= len(to_digits(match)) <= 19
            and passes_luhn(to_digits(match)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 8 <= len(to_digits(match)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def detect_entities(text, tagger=None):
    spans = find_pii_spans(
        pa.array(["Dr. Neighbour", text, "Okafor"]), tagger or default_tagger()
    )[1]
    return [(kind, text[start:end]) for kind, start, end in spans]


def test_optimized_patterns_match_reference_regexes():
    rng = Random(0)
    parts = [
        "a",
        "_",
        "@",
        "@b.c",
        ".",
        ".1",
        ".0255",
        ".256",
        "7",
        " ",
        "-",
        "+1",
        "(555)",
        "é",
    ]
    parts.append("4111 1111 1111 1111")
    seen_kinds = set()
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 14)))
        assert find_pattern_spans(text) == reference_matches(text), text
        seen_kinds.update(kind for kind, _, _ in find_pattern_spans(text))
    assert seen_kinds == set(PATTERN_KINDS)


def test_patterns_avoid_quadratic_time_on_long_runs():
    assert (
        find_pattern_spans(
            "a" * 10**6
            + "@ "
            + "9" * 10**6
            + ".1.1.1 "
            + "@" * 10**5
            + "+1"
            + " " * 10**6
        )
        == []
    )


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (
            "😀 Dr. Ada Okafor came. The Board thanked OKAFOR.",
            [("name", "Ada Okafor"), ("name", "OKAFOR")],
        ),
        ("Okafor came. The Board met in Lisbon.", []),
        (
            "Ask jane.doe@mail.example. Jane knows.",
            [("email", "jane.doe@mail.example"), ("name", "Jane")],
        ),
        ("My name is Émile Roux.", [("name", "Émile Roux")]),
        ("I typed hunter2, as my password is hunter2.", [("secret", "hunter2")] * 2),
        (
            "pwd=p@ss-w0rd! username: bob_77",
            [("account", "bob_77"), ("secret", "p@ss-w0rd!")],
        ),
        ("Hello World. World peace is the aim of the World Bank.", []),
        ("Dear Customer, please contact Support. @param x", []),
        ("Dr Green is in. Ask for Green.", [("name", "Green")] * 2),
        (
            "The password is wrong. Contact us. See the User Guide, commit 9f8d3be313175c3a.",
            [],
        ),
    ],
)
def test_detects_entities_from_context_cues_and_distant_mentions(text, expected):
    assert detect_entities(text) == expected


def score_hand_written(tagger):
    """Return span-level precision and recall on ``HAND_WRITTEN``."""
    expected, predicted = Counter(), Counter()
    for annotated in HAND_WRITTEN:
        expected.update(
            (annotated, text) for text in re.findall(r"\[(.*?)\]", annotated)
        )
        predicted.update(
            (annotated, text)
            for _, text in detect_entities(re.sub(r"[][]", "", annotated), tagger)
        )
    return (expected & predicted).total() / predicted.total(), (
        expected & predicted
    ).total() / expected.total()


def test_tagger_meets_score_thresholds_and_loses_recall_without_skip_edges():
    precision, recall = score_hand_written(default_tagger())
    chain_only_weights = (
        default_tagger().edge_weights * (np.arange(3) == CHAIN)[:, None, None]
    )
    assert precision >= 0.9 and recall >= 0.8
    assert (
        score_hand_written(replace(default_tagger(), edge_weights=chain_only_weights))[
            1
        ]
        < recall - 0.25
    )


def test_tied_label_scores_default_to_non_pii():
    zero_weight_tagger = SkipChainModel(
        0 * default_tagger().feature_weights, 0 * default_tagger().edge_weights
    )
    assert detect_entities(
        "Dr. Okafor met Okafor at a@b.example", zero_weight_tagger
    ) == [("email", "a@b.example")]


def test_skip_edges_propagate_label_to_all_mentions():
    text = "Dear Maria, thanks. " + "Then Maria left. " * 300
    assert detect_entities(text) == [("name", "Maria")] * 301
    tagger_without_edges = replace(
        default_tagger(), edge_weights=0 * default_tagger().edge_weights
    )
    assert len(detect_entities(text, tagger_without_edges)) <= 1
    graph = build_mention_graph(pa.array([text]), default_tagger().ordinary_words)
    assert len(graph.kind) < 3 * len(graph.row)


@pytest.mark.parametrize(("edges", "tolerance"), [(3, 1e-6), (4, 0.02)])
def test_marginals_are_exact_on_chain_and_approximate_on_cycle(edges, tolerance):
    rng = np.random.default_rng(1)
    nodes = np.arange(4)
    source = nodes[:edges]
    target = np.roll(nodes, -1)[:edges]
    kind = np.array([CHAIN, CHAIN, CHAIN, SKIP][:edges])
    model = SkipChainModel(rng.normal(size=(4, 4)), rng.normal(0, 0.5, (3, 4, 4)))
    exact_nodes = np.zeros((4, 4))
    exact_edges = np.zeros((3, 4, 4))
    for labels in map(np.array, product(range(4), repeat=4)):
        edge_score = model.edge_weights[kind, labels[source], labels[target]].sum()
        weight = np.exp(model.feature_weights[nodes, labels].sum() + edge_score)
        exact_nodes[labels, nodes] += weight
        np.add.at(exact_edges, (kind, labels[source], labels[target]), weight)
    graph = MentionGraph(
        0 * nodes, nodes, nodes + 1, nodes[:, None], source, target, kind
    )
    node_marginals, edge_marginals = BeliefPropagation(graph).run(model, 40)
    assert node_marginals == pytest.approx(
        exact_nodes / exact_nodes.sum(axis=0), abs=tolerance
    )
    assert edge_marginals == pytest.approx(
        exact_edges / exact_nodes[:, 0].sum(), abs=tolerance
    )


def test_tagger_fitted_on_dataframe_generalizes_to_unseen_examples(spark):
    schema = "text string, personal_spans array<struct<kind: string, start: long, end: long>>"
    tagger = fit_tagger(
        make_df(spark, schema, [*generate_synthetic_examples(), (None, None)])
    )
    texts, annotations = zip(*generate_synthetic_examples(200, seed=9))
    tp = fp = fn = 0
    for text, spans, true_spans in zip(
        texts, find_pii_spans(pa.array(texts), tagger), annotations
    ):
        predicted = {span for span in spans if span[0] not in PATTERN_KINDS}
        expected = {span for span in true_spans if text[span[2]] != "@"}
        tp = tp + len(predicted & expected)
        fp = fp + len(predicted - expected)
        fn = fn + len(expected - predicted)
    assert tp > 19 * fp and tp > 19 * fn


def test_redaction_replaces_overlapping_spans_once(spark):
    texts = [
        "Mr Okafor: +1 10.20.30.40 or ö a@b.example, Okafor said.",
        "Nothing here.",
    ]
    assert collect_by_id(
        redact_personal_data(make_documents_df(spark, texts)), "redacted_text"
    ) == [
        "Mr [NAME]: [PHONE] or ö [EMAIL], [NAME] said.",
        "Nothing here.",
    ]


def test_query_reports_all_matches_without_flagging_clean_documents(spark, sample):
    rows = personal_data_spans(spark, sample).toArrow().sort_by("doc_id").to_pylist()
    for row, text in zip(rows, read_texts(sample), strict=True):
        matches = reference_matches(text)
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in matches)
        assert row["base_sha256"] == sha256(serialized.encode()).hexdigest() and row[
            "spans"
        ].startswith(serialized)
        assert [row[f"n_{kind}"] for kind in PATTERN_KINDS] == [
            serialized.count(kind) for kind in PATTERN_KINDS
        ]
        assert row["spans"] == serialized or re.search(
            "password|token|AKIA", text, re.IGNORECASE
        )

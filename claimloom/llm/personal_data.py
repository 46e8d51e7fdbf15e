"""Detect and redact personally identifiable information (PII).

Regular expressions detect PII with a fixed format. A skip-chain conditional random field (CRF) also tags names,
account names and secrets, and propagates their labels to every other mention in the same document. Each
document is labelled within a single task, so no shuffle is required.
"""

import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Sequence
from functools import cache, partial
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.llm.ordinary_words import ordinary_words
from claimloom.llm.personal_patterns import PATTERN_KINDS, Span, find_pattern_spans
from claimloom.llm.planted_examples import generate_synthetic_examples
from claimloom.llm.skip_chain import LEARNED_KINDS, SkipChainModel, fit_skip_chain
from claimloom.llm.tasks import Columns, sanitize_text, with_computed_columns

PII_KINDS = (*PATTERN_KINDS, *LEARNED_KINDS)
MAX_TRAINING_TEXTS = 2000

_SPANS_SCHEMA = "personal_spans array<struct<kind: string, start: long, end: long>>"
# A secret may contain symbols. It ends at whitespace, a quote or clause-ending punctuation.
_SECRET_SUFFIX_PATTERN = re.compile(r"""(?:[^\s"',;]*[^\s"',;.)])?""")


def fit_tagger(
    annotated_df: DataFrame,
    max_training_texts: int = MAX_TRAINING_TEXTS,
    common_words: Sequence[str] | None = None,
) -> SkipChainModel:
    """Train the tagger on up to ``max_training_texts`` rows of ``text`` and ``personal_spans``, sampled by text hash.

    ``common_words`` lists words that are rarely names. It defaults to the English ``ordinary_words``.
    """
    sample_df = (
        annotated_df.select(sanitize_text(), "personal_spans")
        .orderBy(F.xxhash64("text"))
        .limit(max_training_texts)
    )
    examples = [
        (text, [span for span in spans or () if span.kind in LEARNED_KINDS])
        for text, spans in sample_df.collect()
    ]
    return fit_skip_chain(
        examples, ordinary_words() if common_words is None else common_words
    )


@cache
def default_tagger() -> SkipChainModel:
    """Return a tagger trained on synthetic examples."""
    return fit_skip_chain(generate_synthetic_examples(), ordinary_words())


def find_personal_data(
    docs: DataFrame, tagger: SkipChainModel | None = None
) -> DataFrame:
    """Add ``personal_spans``, sorted by ``PII_KINDS`` order and then by start.

    Each span has a ``kind``, a ``start`` and an exclusive ``end``, with offsets in code points. Every pattern match
    is reported, so spans from different patterns may overlap. The tagger skips tokens contained in a pattern match
    and tokens whose most likely labels tie with the non-PII label. Each text is processed in full, using about
    25 times its size in memory. Null or empty text gives an empty list.

    Returns one row per input row, including duplicates and null ids, so empty input gives an empty result.
    Other columns are preserved unless an added column has the same name.
    """
    model = tagger or default_tagger()
    return with_computed_columns(
        docs,
        lambda texts: [find_pii_spans(texts, model)],
        _SPANS_SCHEMA,
        sanitize_text(),
    )


def redact_personal_data(
    docs: DataFrame, tagger: SkipChainModel | None = None
) -> DataFrame:
    """Add ``personal_spans`` and ``redacted_text``, which replaces each span with a placeholder such as '[EMAIL]'.

    Overlapping spans share one placeholder, taken from the earliest span or, on a tie, the longest.
    Null text becomes an empty string. Otherwise behaves like ``find_personal_data``.
    """
    redact = partial(_redact, tagger or default_tagger())
    return with_computed_columns(
        docs, redact, f"{_SPANS_SCHEMA}, redacted_text string", sanitize_text()
    )


def find_pii_spans(texts: pa.Array, tagger: SkipChainModel) -> list[list[Span]]:
    """Return the PII spans for each text in the batch."""
    spans = [[] for _ in range(len(texts))]
    for row in pc.indices_nonzero(
        pc.match_substring_regex(texts, "[0-9@]")
    ).to_pylist():
        spans[row] = find_pattern_spans(texts[row].as_py())
    tokens_by_row = defaultdict(list)
    for row, token in tagger.tokens(texts):
        tokens_by_row[row].append(token)
    for row, tokens in tokens_by_row.items():
        spans[row] += _merge_entity_tokens(
            texts[row].as_py(), _filter_uncovered_tokens(tokens, spans[row])
        )
    return spans


def _filter_uncovered_tokens(tokens: list[Span], spans: list[Span]) -> list[Span]:
    sorted_spans = sorted((start, end) for _, start, end in spans)
    starts = [start for start, _ in sorted_spans]
    running_max_end = list(accumulate((end for _, end in sorted_spans), max, initial=0))
    return [
        (kind, start, end)
        for kind, start, end in tokens
        if running_max_end[bisect_right(starts, start)] < end
    ]


def _merge_entity_tokens(text: str, tokens: list[Span]) -> list[Span]:
    """Merge adjacent name tokens and extend each secret span to cover its full value."""
    entities = []
    for kind, start, end in tokens:
        last_kind, last_start, last_end = entities[-1] if entities else (None, 0, 0)
        if start < last_end:
            continue
        if (
            kind == last_kind == "name"
            and start == last_end + 1
            and text[last_end] in " -'"
        ):
            entities[-1] = kind, last_start, end
        else:
            entities.append(
                (
                    kind,
                    start,
                    (
                        _SECRET_SUFFIX_PATTERN.match(text, end).end()
                        if kind == "secret"
                        else end
                    ),
                )
            )
    return sorted(entities, key=lambda entity: PII_KINDS.index(entity[0]))


def _redact(tagger: SkipChainModel, texts: pa.Array) -> Columns:
    spans = find_pii_spans(texts, tagger)
    redacted = []
    for text, text_spans in zip(texts.to_pylist(), spans):
        parts, cursor = [], 0
        for kind, start, end in sorted(
            text_spans, key=lambda span: (span[1], -span[2])
        ):
            if start >= cursor:
                parts += text[cursor:start], f"[{kind.upper()}]"
            cursor = max(cursor, end)
        redacted.append("".join([*parts, text[cursor:]]))
    return spans, redacted

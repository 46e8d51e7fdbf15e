"""Heuristic quality rules evaluated as a short-circuit cascade in pure Spark SQL.

Base metrics are computed for every document. The rules then run as a single CASE expression that stops at the
first rejection. They are ordered by documents rejected per unit of time, measured on a sample. The order affects
the evaluation cost and the reported rejection reason, but never whether a document is kept.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.functions.logic import literal
from claimloom.operators.columns import extend, with_column_no_pushdown

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SAMPLE_DOCUMENTS = 2000

_NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]"
_NON_ALPHA_WORD_COUNT_EXPR = (
    r"regexp_count(' ' || array_join(words, ' '), r' [^ \p{L}]++(?![^ ])')"
)

# If a text has too few distinct words, so does its prefix. The prefix check is far cheaper and almost always false.
_LOW_DIVERSITY_TEMPLATE = "pow(size(array_distinct({})), 2) < 4 * n_words".format
_LEADING_WORDS_EXPR = "slice(words, 1, int(4 * sqrt(n_words)))"

# SQL rejection predicates over ``text``, ``words``, ``lines`` (non-blank only) and the base metrics.
RULES = {
    "symbols": "4 * n_symbols > n_words",
    "duplicate_lines": "n_dup_lines > 2 AND 2 * n_dup_lines > size(lines)",
    "word_length": "word_chars NOT BETWEEN 2 * n_words AND 12 * n_words",
    "capitals": r"2L * regexp_count(text, r'\p{Lu}') > word_chars",
    "digits": "3L * regexp_count(text, '[0-9]') > word_chars",
    "few_real_words": f"5L * {_NON_ALPHA_WORD_COUNT_EXPR} > 2 * n_words",
    "small_vocabulary": f"{_LOW_DIVERSITY_TEMPLATE(_LEADING_WORDS_EXPR)} AND {_LOW_DIVERSITY_TEMPLATE('words')}",
    "bullet_lines": r"size(lines) > 4 AND 10L * regexp_count(text, r'(?m)^[ \t]*+[-*•] ') > 9L * size(lines)",
    "trailing_ellipses": (
        "size(lines) > 4 AND (contains(text, '...') OR contains(text, '…')) "
        r"AND 3L * regexp_count(text, r'(?m)(?:\.\.\.|…)[ \t]*+$') > size(lines)"
    ),
}

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)

_NANO_TIME_EXPR = "bigint(reflect('java.lang.System', 'nanoTime'))"


class CascadeStep(NamedTuple):
    """A rule's median cost in nanoseconds per document, and its rejection rate on the sample rows that reach it."""

    rule: str
    cost: float
    selectivity: float


def plan_cascade(
    docs: DataFrame,
    rules: Mapping[str, str] = RULES,
    sample_documents: int = SAMPLE_DOCUMENTS,
) -> list[CascadeStep]:
    """Order ``rules`` by profiling each of them on about ``sample_documents`` documents.

    Greedily picks the rule with the most rejections per unit cost among the remaining documents, so a rule gets
    no credit for documents an earlier rule rejected. Ties are broken by lower cost, then by input order.
    """
    sample = docs.sample(min(1.0, sample_documents / max(docs.count(), 1)), seed=0)
    # Array elements are evaluated in order, so the clock is read before and after each rule.
    trial_expr = ", ".join(
        [
            _NANO_TIME_EXPR,
            *(
                f"bigint(({predicate}) IS TRUE), {_NANO_TIME_EXPR}"
                for predicate in rules.values()
            ),
        ]
    )
    profiled = with_column_no_pushdown(
        _with_metrics(sample), "trial", f"if(base_failed, NULL, array({trial_expr}))"
    ).filter("trial IS NOT NULL")
    verdict_indices = range(1, 2 * len(rules), 2)
    outcomes = extend(
        profiled,
        verdicts=f"array({', '.join(f'trial[{index}]' for index in verdict_indices)})",
    )
    cost_columns = [
        F.expr(f"percentile_approx(trial[{index + 1}] - trial[{index - 1}], 0.5)")
        for index in verdict_indices
    ]
    summary = (
        outcomes.rollup("verdicts").agg(F.count("*"), F.array(*cost_columns)).collect()
    )

    overall_medians = next(
        (medians for verdicts, _, medians in summary if verdicts is None),
        [1] * len(rules),
    )
    costs = {rule: max(median, 1) for rule, median in zip(rules, overall_medians)}
    remaining = [
        (dict(zip(rules, verdicts)), count)
        for verdicts, count, _ in summary
        if verdicts is not None
    ]
    steps = []
    while costs:
        rejections = {
            rule: sum(count for verdicts, count in remaining if verdicts[rule])
            for rule in costs
        }
        best_rule = max(
            costs, key=lambda rule: (rejections[rule] / costs[rule], -costs[rule])
        )
        steps.append(
            CascadeStep(
                best_rule,
                costs.pop(best_rule),
                rejections[best_rule] / max(sum(count for _, count in remaining), 1),
            )
        )
        remaining = [
            (verdicts, count)
            for verdicts, count in remaining
            if not verdicts[best_rule]
        ]
    return steps


def apply_quality_rules(
    docs: DataFrame,
    rules: Mapping[str, str] = RULES,
    sample_documents: int = SAMPLE_DOCUMENTS,
) -> DataFrame:
    """Add the ``METRIC_COLUMNS``, ``rejected_by`` (null, 'base' or the first rejecting rule) and ``kept``.

    Words are delimited by ASCII whitespace. ``word_chars`` counts their code points, ``n_symbols`` the
    characters ``#*$%&|<>``, ``n_dup_lines`` the non-blank lines that duplicate an earlier line, and
    ``n_repeat_words`` the words covered by a repeated trigram. ``base_failed`` flags texts that are too short
    (including null and empty ones) or consist mostly of such repeats. A rule that evaluates to null does not reject.
    Returns one row per input row, including duplicate rows and null ids, so empty input gives an empty result.
    Other columns pass through unless their names collide with an added column.
    """
    steps = plan_cascade(docs, rules, sample_documents)
    when_clauses = " ".join(
        f"WHEN {rules[step.rule]} THEN {literal(step.rule)}" for step in steps
    )
    verdict_expr = f"struct({', '.join(METRIC_COLUMNS)}, CASE WHEN base_failed THEN 'base' {when_clauses} END AS rejected_by)"
    evaluated = with_column_no_pushdown(_with_metrics(docs), "verdict", verdict_expr)
    added_columns = [*METRIC_COLUMNS, "rejected_by", "kept"]
    passthrough_columns = [
        F.col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() not in added_columns
    ]
    return evaluated.select(
        *passthrough_columns, "verdict.*", F.expr("verdict.rejected_by IS NULL AS kept")
    )


def _with_metrics(docs: DataFrame) -> DataFrame:
    """Wrap each input row in a ``row`` struct and add the columns that rules can reference."""
    texts = docs.selectExpr("struct(*) AS row", "coalesce(string(text), '') AS text")
    tokenized = extend(
        texts,
        words=f"regexp_extract_all(text, r'{_NON_WHITESPACE_PATTERN}+', 0)",
        lines=rf"filter(split(text, '\n'), line -> line RLIKE r'{_NON_WHITESPACE_PATTERN}')",
    )
    coverage_increments = (
        "transform(starts, (at, i) -> least(at - get(starts, i - 1), 3))"
    )
    metrics = extend(
        _with_repeat_starts(tokenized),
        n_words="bigint(size(words))",
        word_chars="bigint(length(array_join(words, '')))",
        n_symbols="bigint(regexp_count(text, '[#*$%&|<>]'))",
        n_dup_lines="bigint(size(lines) - size(array_distinct(lines)))",
        n_repeat_words=f"aggregate({coverage_increments}, 0L, (total, more) -> total + more)",
    )
    too_repetitive = f"100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    return extend(metrics, base_failed=f"n_words < {MIN_WORDS} OR {too_repetitive}")


def _with_repeat_starts(df: DataFrame) -> DataFrame:
    """Add ``starts``, the sorted start positions of the trigrams that occur more than once in ``words``.

    Sorting integers is far cheaper than sorting strings, so each trigram is packed into a long, with its hash in
    the high 32 bits and its position in the low 32. Only trigrams with a duplicate hash are compared as strings.
    Spark interprets lambdas node by node, so the two that run on every trigram are kept small: adjacent longs are
    combined into one that holds both positions if the hashes match, and 0 otherwise. The last two trigrams are
    incomplete and cannot equal any other.
    """
    trigram_words = "words[at], get(words, at + 1), get(words, at + 2)"
    packed_trigram = (
        "shiftleft(xxhash64(word, get(words, at + 1), get(words, at + 2)), 32) | at"
    )
    hashed = extend(
        df, numbers=f"sort_array(transform(words, (word, at) -> {packed_trigram}))"
    )
    packed_positions = "shiftleft(run, 32) | (numbers[i + 1] & 2147483647)"
    pairs = f"transform(numbers, (run, i) -> if(shiftright(run ^ get(numbers, i + 1), 32) = 0, {packed_positions}, 0L))"
    unpacked_positions = "array(int(shiftright(pair, 32)), int(pair & 2147483647))"
    candidates = f"array_distinct(flatten(transform(array_remove({pairs}, 0L), pair -> {unpacked_positions})))"
    trigram_struct = f"struct(concat_ws(' ', {trigram_words}) AS spelling, at)"
    with_candidates = extend(
        hashed, runs=f"sort_array(transform({candidates}, at -> {trigram_struct}))"
    )
    is_repeated = "run.spelling = get(runs, i + 1).spelling OR run.spelling = get(runs, i - 1).spelling"
    return extend(
        with_candidates,
        starts=f"sort_array(filter(runs, (run, i) -> {is_repeated}).at)",
    )

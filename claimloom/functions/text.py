"""String predicates and cleaning expressions."""

from claimloom.functions.logic import literal

# Placeholders for missing values in spreadsheets and CSV files.
NULL_STRINGS = ("", "NA")


def is_null_or_empty(text: str) -> str:
    """Check whether ``text`` is null or empty. Whitespace-only strings do not count as empty."""
    return f"(coalesce({text}, '') = '')"


def contains_any(text: str, *phrases: str) -> str:
    """Check whether ``text`` contains any of ``phrases`` (case-sensitive); false for null."""
    condition = " OR ".join(
        f"contains({text}, {literal(phrase)})" for phrase in phrases
    )
    return f"coalesce({condition}, false)"


def contains_any_ignore_case(text: str, *phrases: str) -> str:
    """Check whether ``text`` contains any of ``phrases`` (case-insensitive); false for null."""
    return contains_any(f"lower({text})", *(phrase.lower() for phrase in phrases))


def missing_as_null(text: str) -> str:
    """Convert missing-value placeholders (``NULL_STRINGS``) to null."""
    return f"CASE WHEN {text} NOT IN ({', '.join(map(literal, NULL_STRINGS))}) THEN {text} END"


def without_white_space(text: str) -> str:
    """Remove all Unicode whitespace from ``text``, including tabs, line breaks and non-breaking spaces."""
    return rf"regexp_replace({text}, r'\p{{IsWhite_Space}}+', '')"

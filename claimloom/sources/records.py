"""Parse text files of any size into CSV records, splitting each file across tasks.

A task that starts mid-file cannot tell whether it is inside a quoted field. However, each line is a state transition
that preserves, sets or toggles the quote state, and so is each chunk of lines. A prefix scan composes the transitions,
first within each chunk and then over one row per chunk. The scan reads only line numbers and flags, so a record is
known to be well-formed before its text is aggregated, regardless of how many lines it spans.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from claimloom.functions.logic import literal
from claimloom.operators.columns import aggregate, extend
from claimloom.sources.storage import materialize

LINES_PER_STRETCH = 100_000

# A field either has no double quotes or is fully quoted, with inner quotes doubled. The quantifiers are
# possessive so that a line of any length is matched in one pass and without recursion.
_QUOTED = r'(?:[^"]++|"")*+'
_FIELD = rf'(?>"{_QUOTED}"|[^",]*+)'
_WELL_FORMED = rf"^{_FIELD}(?:,{_FIELD})*+\z"
_FIELD_CONTENT = rf'"?+((?<="){_QUOTED}|[^",]*+)"?+,'

# Flags for whether a line can be the first, a continuation or the last line of a multiline record.
_ENDS_IN_OPEN_QUOTE = rf'(?:{_FIELD},)*+"{_QUOTED}'
_LINE_FLAGS = {
    "opens": rf"""contains(value, '"') AND value RLIKE r'^{_ENDS_IN_OPEN_QUOTE}\z'""",
    "continues": rf"""NOT contains(value, '"') OR value RLIKE r'^{_QUOTED}(?:",{_ENDS_IN_OPEN_QUOTE})?+\z'""",
    "closes": rf"""contains(value, '"') AND value RLIKE r'^{_QUOTED}"(?:,{_FIELD})*+\r?\z'""",
}
_LINE_WITHOUT_CR = r"if(endswith(line, '\r'), left(line, length(line) - 1), line)"

_LINE_KEYS = ["file_name", "line_no"]
_CHUNK_KEYS = ["file_name", "stretch"]


def split_fields(line: str) -> str:
    """Return SQL that splits a line into an array of still-escaped fields, or yields null if it is malformed."""
    return f"""CASE
        WHEN NOT contains({line}, '"') THEN split({line}, ',', -1)
        WHEN {line} RLIKE r'{_WELL_FORMED}' THEN regexp_extract_all({line} || ',', r'{_FIELD_CONTENT}', 1)
        END"""


def unescape_field(field: str) -> str:
    """Return SQL that unescapes the doubled quotes in a field from ``split_fields``."""
    return f"""replace({field}, '""', '"')"""


def read_lines(
    spark: SparkSession,
    location: str,
    folder: str,
    line_end: str | None = None,
    **facts: str,
) -> DataFrame:
    """Read the text file at ``location``, or all files directly in it, as ``file_name``, ``line_no`` and ``line``.

    File names are prefixed with ``folder``. Files in partition directories such as ``scheme=7`` are also read, and
    their names include those directories. ``facts`` maps extra columns to SQL expressions over each line's ``value``.
    Lines are numbered within each file split, then offset by a running total of the splits' line counts.
    """
    split_keys = ["file_name", "_split"]
    text_df = spark.read.text(location, lineSep=line_end)
    relative_path_expr = (
        f"substring_index(_metadata.file_path, '/', -{len(text_df.columns)})"
    )
    lines_df = materialize(
        text_df.selectExpr(
            f"{literal(folder + '/')} || url_decode(replace({relative_path_expr}, '+', '%2B')) AS file_name",
            "_metadata.file_block_start AS _split",
            "monotonically_increasing_id() AS _serial",
            "value AS line",
            *(f"{expr} AS {column}" for column, expr in facts.items()),
        )
    )
    split_sizes_df = aggregate(
        lines_df, split_keys, _lines="count(*)", _last="max(_serial)"
    )
    last_line_expr = "sum(_lines) OVER (PARTITION BY file_name ORDER BY _split)"
    offsets_df = materialize(
        split_sizes_df.selectExpr(*split_keys, f"{last_line_expr} - _last AS _shift")
    )
    return lines_df.join(offsets_df, split_keys).selectExpr(
        "file_name", "_serial + _shift AS line_no", "line", *facts
    )


def read_records(
    spark: SparkSession, location: str, folder: str, preamble: int = 0
) -> DataFrame:
    """Read like ``read_lines``, but merge each multiline record verbatim into one row, numbered by its first line.

    Line endings may be LF or CRLF. The first ``preamble`` lines, and lines that don't combine into a well-formed
    record, are left unmerged, so an unbalanced quote corrupts only its own line.
    """
    flagged_df = read_lines(spark, location, folder, "\n", **_LINE_FLAGS)
    df = flagged_df.select(*_LINE_KEYS, "line")
    boundaries_df = flagged_df.filter(f"line_no > {preamble} AND NOT continues")
    if not boundaries_df.filter("closes").isEmpty():
        span_lines_df = materialize(
            find_record_spans(boundaries_df).selectExpr(
                "*", "explode(sequence(first, last)) AS line_no"
            )
        )
        record_expr = (
            r"array_join(sort_array(collect_list(struct(line_no, line))).line, '\n')"
        )
        records_df = aggregate(
            df.join(span_lines_df, _LINE_KEYS), ["file_name", "first"], line=record_expr
        )
        df = df.join(span_lines_df, _LINE_KEYS, "left_anti").union(records_df)
    return extend(df, line=_LINE_WITHOUT_CR)


def find_record_spans(boundaries_df: DataFrame) -> DataFrame:
    """Return the ``first`` and ``last`` line of each multiline record, given the lines that cannot be continuations.

    Such a line ends a record if it ``closes`` a field that the previous one left open. Otherwise it leaves a field open
    if and only if it ``opens`` one. A line with both flags therefore toggles the quote state, and any other sets it.
    """
    transitions_df = boundaries_df.selectExpr(
        *_LINE_KEYS,
        f"line_no div {LINES_PER_STRETCH} AS stretch",
        "closes",
        "opens AND closes AS flips",
        "if(opens AND closes, NULL, opens) AS sets",
    )
    line_scan_df = extend(
        _accumulate_transitions(transitions_df, _CHUNK_KEYS),
        ends=f"lead(line_no) OVER ({_line_window_spec(_CHUNK_KEYS)}) IS NULL",
    )
    line_scan_df = materialize(line_scan_df.filter("closes OR ends"))
    chunk_scan_df = _accumulate_transitions(
        line_scan_df.filter("ends"), ["file_name"]
    ).selectExpr(*_CHUNK_KEYS, "before AS entering")
    open_at_chunk_start = "coalesce(entering.sets, entering.flips, false)"
    open_at_line_start = (
        f"coalesce(before.sets, {open_at_chunk_start} != (before.flips IS TRUE))"
    )
    closing_df = (
        line_scan_df.filter("closes")
        .join(chunk_scan_df, _CHUNK_KEYS)
        .filter(open_at_line_start)
    )
    return closing_df.selectExpr(
        "file_name",
        "coalesce(before.line_no, entering.line_no) AS first",
        "line_no AS last",
    )


def _accumulate_transitions(
    transitions_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compose the transitions cumulatively per key, and add the previous row's result as ``before``.

    A transition assigns ``sets`` to the quote state or, if that is null, toggles the state when ``flips`` is true.
    """
    running_window = f"OVER ({_line_window_spec(keys)} ROWS UNBOUNDED PRECEDING)"
    parity_df = extend(
        transitions_df, flips=f"count_if(flips) {running_window} % 2 = 1"
    )
    composed_df = extend(
        parity_df, sets=f"last(sets != flips, true) {running_window} != flips"
    )
    return extend(
        composed_df,
        before=f"lag(struct(line_no, sets, flips)) OVER ({_line_window_spec(keys)})",
    )


def _line_window_spec(keys: Sequence[str]) -> str:
    return f"PARTITION BY {', '.join(keys)} ORDER BY line_no"

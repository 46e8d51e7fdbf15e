"""Edit-distance similarity join that avoids comparing all pairs.

Candidates come from the partition scheme of Li, Deng, Wang and Feng, "PASS-JOIN" (VLDB 2012): if a string is split
into k + 1 segments, any string within k edits of it contains one of them unchanged, near the same position.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame


def find_similar_texts(
    probes: DataFrame, targets: DataFrame, keys: Sequence[str], max_edits: int
) -> DataFrame:
    """Find distinct probe and target ``text`` pairs that have equal ``keys`` and are within ``max_edits`` edits.

    Returns ``keys``, ``probe_text``, ``target_text`` and their Levenshtein ``distance``.
    Nulls never match. Probes are replicated more than targets, so they should be the
    smaller side.
    """
    num_segments = max_edits + 1
    target_specs = [(0, segment_index, 0) for segment_index in range(num_segments)]
    # Segment p only needs to be probed with at most p edits before it and the remaining edits after it.
    probe_specs = [
        (length_diff, segment_index, shift)
        for length_diff in range(-max_edits, num_segments)
        for segment_index in range(num_segments)
        for shift in range(-segment_index, segment_index + 1)
        if abs(length_diff + shift) <= max_edits - segment_index
    ]
    probe_segments = _hash_segments(
        probes, keys, "probe_text", probe_specs, num_segments
    )
    target_segments = _hash_segments(
        targets, keys, "target_text", target_specs, num_segments
    )
    distance_sql = f"levenshtein(probe_text, target_text, {max_edits}) AS distance"
    pairs = probe_segments.join(target_segments, [*keys, "_segment"]).selectExpr(
        *keys, "probe_text", "target_text", distance_sql
    )
    return pairs.filter("distance >= 0").distinct()


def _hash_segments(
    df: DataFrame,
    keys: Sequence[str],
    text_alias: str,
    specs: Sequence[tuple[int, int, int]],
    num_segments: int,
) -> DataFrame:
    """Return one ``_segment`` hash per distinct text and spec: (target length - text length, segment index, shift)."""
    specs_sql = ", ".join(
        f"struct({length_diff}, {segment_index}, {shift})"
        for length_diff, segment_index, shift in specs
    )
    target_length = "(length(text) + _longer_by)"
    start = f"int(_part * {target_length} div {num_segments})"
    stop = f"int((_part + 1) * {target_length} div {num_segments})"
    segment_hash = f"xxhash64({target_length}, _part, substr(text, {start} + _shift + 1, {stop} - {start}))"
    return (
        df.selectExpr(*keys, "text")
        .dropna()
        .distinct()
        .selectExpr("*", f"inline(array({specs_sql})) AS (_longer_by, _part, _shift)")
        .selectExpr(*keys, f"text AS {text_alias}", f"{segment_hash} AS _segment")
    )

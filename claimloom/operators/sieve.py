"""Filter wide tables by id, using a bitmap prefilter to reduce the shuffle.

A semi or anti join shuffles the whole table when there are too many ids to broadcast. Here the ids are first hashed
into a bounded-size bitmap, which is broadcast to the scan. A row whose bit is not set cannot match, so only the other
rows go through the exact join. The bitmap affects how much data is shuffled, never which rows are returned.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.operators.columns import quote_identifier

# Maximum number of 64-bit words in the bitmap. Each word is stored as a 16-byte row.
BITMAP_WORDS = 1 << 20


def filter_by_ids(
    rows: DataFrame, ids: DataFrame, key: str, words: int = BITMAP_WORDS
) -> DataFrame:
    """Return the ``rows`` whose integer ``key`` occurs in the stored table ``ids``. Null keys never match."""
    bitmap = _build_bitmap(ids, key, words)
    candidates = (
        rows if bitmap is None else _join_bitmap(rows, bitmap, key, words, "left_semi")
    )
    return _matched(candidates, ids, key, "left_semi")


def exclude_ids(
    rows: DataFrame, ids: DataFrame, key: str, words: int = BITMAP_WORDS
) -> DataFrame:
    """Return the complement of ``filter_by_ids``. Scans ``rows`` twice, which is cheaper than shuffling them."""
    bitmap = _build_bitmap(ids, key, words)
    if bitmap is None:
        return _matched(rows, ids, key, "left_anti")
    non_matches, candidates = (
        _join_bitmap(rows, bitmap, key, words, how)
        for how in ("left_anti", "left_semi")
    )
    return non_matches.union(_matched(candidates, ids, key, "left_anti"))


def _build_bitmap(ids: DataFrame, key: str, words: int) -> DataFrame | None:
    """Return the non-zero bitmap words, or None if ids outnumber bits, since most rows would then pass the filter."""
    if ids.count() > 64 * words:
        return None
    word_index, bit_mask = _word_and_bit(key, words)
    return ids.groupBy(F.expr(f"{word_index} AS _sieve_word")).agg(
        F.expr(f"bit_or({bit_mask}) AS _sieve_bits")
    )


def _word_and_bit(key: str, words: int) -> tuple[str, str]:
    """Return SQL for an id's word index and bit mask.

    Each block of 64 consecutive ids maps to distinct bits of one word, so dense ids need few words.
    """
    block_hash = f"xxhash64(shiftright(bigint({quote_identifier(key)}), 6))"
    return (
        f"pmod({block_hash}, {words})",
        f"shiftleft(1L, int((bigint({quote_identifier(key)}) ^ shiftright({block_hash}, 58)) & 63))",
    )


def _join_bitmap(
    rows: DataFrame, bitmap: DataFrame, key: str, words: int, how: str
) -> DataFrame:
    word_index, bit_mask = _word_and_bit(key, words)
    is_set = F.expr(
        f"{word_index} = sieve._sieve_word AND ({bit_mask} & sieve._sieve_bits) != 0"
    )
    return rows.join(F.broadcast(bitmap).alias("sieve"), is_set, how)


def _matched(rows: DataFrame, ids: DataFrame, key: str, how: str) -> DataFrame:
    lookup_ids = ids.selectExpr(f"{quote_identifier(key)} AS _wanted").hint("merge")
    return rows.join(
        lookup_ids, F.col(quote_identifier(key)) == lookup_ids["_wanted"], how
    )

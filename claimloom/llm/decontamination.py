"""Detect documents that contain benchmark items, even when reordered or lightly edited.

Seeds are extracted from the corpus once and joined with the benchmark's seeds. A benchmark that passes a size
check is broadcast as an index, which avoids a shuffle. For a larger one, only a fixed-size Bloom filter is
broadcast. Seeds that pass the filter go through a shuffle join, and only the candidate documents are tiled.
"""

from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.llm.arrays import mix64
from claimloom.llm.tasks import (
    Columns,
    map_slices,
    stored,
    build_and_store,
    sanitize_text,
    with_computed_columns,
)
from claimloom.llm.tiling import (
    COMMON_SEED,
    SeedIndex,
    MatchThresholds,
    extract_item_seeds,
    extract_text_seeds,
    hash_words,
)
from claimloom.operators.columns import aggregate, extend
from claimloom.operators.joins import null_safe_join
from claimloom.session import enable_skew_join_optimization

DEFAULT_THRESHOLDS = MatchThresholds()

# Approximate limit on the benchmark text per index, whether broadcast or built within a task.
BLOCK_BYTES = 16 * 1024 * 1024

# Number of 64-bit cells (16 MB). False positives increase as the filter fills, but there are no false negatives.
BLOOM_FILTER_CELLS = 1 << 21

_MATCHES_TYPE = "array<struct<item_id: long, coverage: double, tiles: array<struct<item: int, doc: int, words: int>>>>"
_DOCUMENT_KEY_EXPR = "struct(xxhash64(doc_id) AS id, xxhash64(text) AS content)"


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    thresholds: MatchThresholds = DEFAULT_THRESHOLDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add ``benchmark_matches``, the items whose tile coverage meets the threshold, and a ``contaminated`` flag.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Words are lowercased runs of letters and digits, or
    single characters in scripts without spaces. Each match holds the item's id, its coverage ratio, and its tiles
    as word positions in the item and document plus a length. Ties between equally long tiles are broken by earliest
    position in the item, then in the document. Items that are null or have no words never match, and items are
    deduplicated. Documents are searched in full, and null or empty ones are not contaminated.
    ``block_bytes`` affects the execution plan but not the result.
    Returns one row per input row, including duplicates and null ids, so empty input gives empty output.
    Other columns are preserved unless an added column has the same name.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("long"), sanitize_text()).distinct()
    n_blocks = ceil(
        (items.selectExpr("sum(octet_length(text) + 8)").first()[0] or 1) / block_bytes
    )
    if n_blocks == 1:
        index = spark.sparkContext.broadcast(SeedIndex(items.toArrow(), thresholds))
        result_df = with_computed_columns(
            docs,
            partial(_match_by_broadcast, index),
            f"benchmark_matches {_MATCHES_TYPE}",
            sanitize_text(),
        )
    else:
        enable_skew_join_optimization(spark)
        texts = docs.select(
            F.expr(_DOCUMENT_KEY_EXPR).alias("document"), sanitize_text()
        )
        matches_df = build_and_store(
            spark, lambda: _match_by_join(texts, items, thresholds, n_blocks)
        )
        joined_df = docs.join(
            matches_df, F.expr(_DOCUMENT_KEY_EXPR) == matches_df["document"], "left"
        )
        result_df = joined_df.withColumn(
            "benchmark_matches",
            F.coalesce(matches_df["matches"], F.array().cast(_MATCHES_TYPE)),
        )
        result_df = result_df.drop(matches_df["document"], matches_df["matches"])
    return extend(
        result_df,
        benchmark_matches="sort_array(benchmark_matches)",
        contaminated="size(benchmark_matches) > 0",
    )


def _match_by_broadcast(index: Broadcast, texts: pa.Array) -> Columns:
    return [index.value.matches(texts)]


def _match_by_join(
    texts: DataFrame, items: DataFrame, thresholds: MatchThresholds, n_blocks: int
) -> DataFrame:
    """Return the ``matches`` of each ``document`` that has any, checking its candidates in one batch per item block."""
    items = stored(extend(items, item="monotonically_increasing_id()"))
    candidates_df = null_safe_join(
        _candidates(texts, items, thresholds), items, ["item"], "inner"
    )
    bucketed_df = extend(candidates_df, block=f"pmod(xxhash64(item), {n_blocks})")
    batches_df = aggregate(
        bucketed_df, ["document", "block"], pack="collect_list(struct(item_id, text))"
    )

    def match_candidates(doc_texts: pa.Array, item_batches: pa.Array) -> Columns:
        indexes = (
            SeedIndex(pa.Table.from_struct_array(batch.values), thresholds)
            for batch in item_batches
        )
        return [
            [
                index.matches(doc_texts[row : row + 1])[0]
                for row, index in enumerate(indexes)
            ]
        ]

    joined_df = texts.join(stored(batches_df), "document")
    matches_df = with_computed_columns(
        joined_df,
        match_candidates,
        f"found {_MATCHES_TYPE}",
        F.col("text"),
        F.col("pack"),
    )
    return aggregate(
        extend(matches_df, found="explode(found)"),
        ["document"],
        matches="collect_set(found)",
    )


def _candidates(
    texts: DataFrame, items: DataFrame, thresholds: MatchThresholds
) -> DataFrame:
    """Return (``document``, ``item``) pairs whose shared seeds meet the coverage threshold, assuming no overlap."""
    index_df = _build_seed_index(items, thresholds)
    widths = {
        thresholds.tile_words,
        *index_df.selectExpr("collect_set(width)").first()[0],
    }
    populated_cells = aggregate(index_df, ["cell"], bits="bit_or(bits)").toArrow()
    bloom_filter = np.zeros(BLOOM_FILTER_CELLS, np.int64)
    bloom_filter[populated_cells["cell"].to_numpy()] = populated_cells[
        "bits"
    ].to_numpy()
    broadcast_filter = texts.sparkSession.sparkContext.broadcast(bloom_filter)

    def filter_seeds(batches):
        for batch in batches:
            _, row_idx, seeds = extract_text_seeds(*hash_words(batch["text"]), widths)
            cell_idx, bits = _bloom_filter_positions(seeds)
            hits = np.flatnonzero(broadcast_filter.value[cell_idx] & bits == bits)
            row_idx, seeds = np.unique(
                [row_idx[hits], seeds[hits].view(np.int64)], axis=1
            )
            yield batch["document"].take(row_idx), seeds

    doc_seeds_df = map_slices(
        texts, filter_seeds, "document struct<id: long, content: long>, seed long"
    )
    shared_seeds_df = null_safe_join(doc_seeds_df, index_df, ["seed"], "inner")
    pairs_df = aggregate(
        shared_seeds_df, ["document", "item", "needed"], covered="sum(width)"
    )
    return pairs_df.filter("covered >= needed").select("document", "item")


def _build_seed_index(items: DataFrame, thresholds: MatchThresholds) -> DataFrame:
    """Return each item's seeds and the number of words still ``needed`` after counting common seeds as matched."""

    def extract_seeds(batches):
        for batch in batches:
            words, offsets = hash_words(batch["text"])
            positions, row_idx, seeds = extract_item_seeds(words, offsets, thresholds)
            threshold_columns = (
                rule(np.diff(offsets))[row_idx]
                for rule in (thresholds.widths, thresholds.needed)
            )
            yield batch["item"].take(
                row_idx
            ), *threshold_columns, positions, seeds.view(
                np.int64
            ), *_bloom_filter_positions(
                seeds
            )

    schema = (
        "item long, width int, needed int, place long, seed long, cell int, bits long"
    )
    seeds_df = stored(map_slices(items, extract_seeds, schema))
    flagged_df = null_safe_join(
        seeds_df,
        aggregate(seeds_df, ["seed"], common=f"count(*) > {COMMON_SEED}"),
        ["seed"],
        "inner",
    )
    common_words_df = flagged_df.filter("common").selectExpr(
        "item", "needed", "explode(sequence(place, place + width - 1)) AS word"
    )
    credits_df = aggregate(
        common_words_df, ["item", "needed"], credit="count(DISTINCT word)"
    ).filter("credit < needed")
    pruned_df = null_safe_join(flagged_df, credits_df.drop("needed"), ["item"]).filter(
        "credit IS NULL OR NOT common"
    )
    return stored(extend(pruned_df, needed="needed - coalesce(credit, 0)"))


def _bloom_filter_positions(seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each seed's Bloom filter cell index and the mask of its three bits in that cell."""
    hashes = mix64(seeds).view(np.int64)
    return (hashes >> 18) % BLOOM_FILTER_CELLS, 1 << (hashes & 63) | 1 << (
        hashes >> 6 & 63
    ) | 1 << (hashes >> 12 & 63)

"""Cluster near-duplicate documents by the Jaccard similarity of their word shingles.

1. Sketch every document in one pass. Documents with identical sets link to the lowest id, their representative.
2. Bucket representatives by LSH band. Compare each one's full shingle set with that of the bucket's most
   central member, its *pivot*. This resolves a group of near duplicates of any size.
   The table is rescanned and filtered to the candidates, so other texts are not shuffled.
3. Members that do not match their pivot may still match each other. Counting shared shingles prunes nearly
   all of them. If many remain, as with templated pages, assign each document to one random block and compare
   within blocks; a few such rounds merge nearly all components that can be merged.
4. Compare only the members outside their pivot's largest component against all its other members, exactly,
   in tiles of bounded size.
5. Compute connected components over the verified edges.
"""

from functools import partial
from itertools import count
from math import inf

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.llm.sketches import (
    compute_band_keys,
    build_shingle_sets,
    compute_similarity_sketches,
)
from claimloom.llm.tasks import (
    Columns,
    map_groups,
    stored,
    build_and_store,
    sanitize_text,
    with_computed_columns,
)
from claimloom.operators.columns import aggregate, extend, union_by_name
from claimloom.operators.graph import build_star_edges, with_cluster_id
from claimloom.operators.joins import null_safe_join
from claimloom.operators.sieve import filter_by_ids, exclude_ids
from claimloom.session import enable_skew_join_optimization

# With 48 bands of 4 rows, a pair at 75% similarity is missed about once in 80 million, and closer pairs far less often.
N_BANDS = 48
ROWS_PER_BAND = 4

# A tile has two blocks of about this many shingles. An overhead of 500 per document also bounds the document count.
BLOCK_SHINGLES = 250_000
_SHINGLES_PER_DOCUMENT = 500
_COLUMNS_PER_PRODUCT = 4096

# Repeat random blocking while tiling would exceed this replication factor and the last round made enough progress.
_MAX_REPLICATION_FACTOR = 2
_MIN_PROGRESS = 0.1

_EDGE_SCHEMA = "node long, parent long"


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 75,
    bands: int = N_BANDS,
    band_values: int = ROWS_PER_BAND,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the component's lowest id) and ``kept`` for each row.

    Two documents match if the Jaccard similarity of their shingle sets is at least ``min_percent``. The lowest
    id in each component is kept. Texts are not truncated and need about 12 times their size in memory; null texts
    and texts without words match nothing. Rows that share an id form one document with the matches of all its texts.
    A row with a null id matches nothing, has no component and is kept. Other columns are ignored, and empty input
    gives empty output.
    ``block_shingles`` affects performance but not the result.
    """
    enable_skew_join_optimization(docs.sparkSession)
    parameters = shingle_words, min_percent, bands, band_values, block_shingles
    return build_and_store(
        docs.sparkSession, partial(_compute_groups, docs, *parameters)
    )


def drop_near_duplicates(docs: DataFrame, **options: int) -> DataFrame:
    """Return the rows of ``docs`` that ``find_near_duplicate_groups`` keeps, with all their columns."""
    return exclude_ids(
        docs, find_near_duplicate_groups(docs, **options).filter("NOT kept"), "doc_id"
    )


def _compute_groups(
    docs: DataFrame,
    shingle_words: int,
    min_percent: int,
    bands: int,
    band_values: int,
    block_shingles: int,
) -> DataFrame:
    texts = docs.select(F.col("doc_id").cast("long"), sanitize_text())
    sketch_fn = partial(_sketch_batch, shingle_words, bands, band_values)
    sketches = with_computed_columns(
        texts,
        sketch_fn,
        "n_shingles long, digest binary, buckets array<long>",
        F.col("text"),
    )
    sketches = stored(sketches.drop("text"))
    valid_sketches = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    pairs = _build_pivot_pairs(
        aggregate(
            valid_sketches,
            ["digest"],
            doc_id="min(doc_id)",
            buckets="any_value(buckets)",
        )
    )

    candidate_ids = stored(
        pairs.selectExpr("explode(array(doc_id, pivot)) AS doc_id").distinct()
    )
    sets = filter_by_ids(texts, candidate_ids, "doc_id").distinct()
    sets = with_computed_columns(
        sets,
        partial(_build_shingle_lists, shingle_words),
        "shingles array<long>",
        F.col("text"),
    )
    sets = stored(sets.drop("text"))
    checked_pairs = stored(_verify_candidate_pairs(pairs, sets, min_percent))
    edge_dfs = [
        build_star_edges(
            valid_sketches.select("doc_id", "digest"), "doc_id", ["digest"]
        ),
        checked_pairs.filter("linked").selectExpr("doc_id AS node", "pivot AS parent"),
        _find_non_pivot_edges(checked_pairs, sets, min_percent, block_shingles),
    ]
    clustered = with_cluster_id(
        sketches.select("doc_id", "n_shingles"),
        "doc_id",
        stored(union_by_name(edge_dfs)),
    )
    return clustered.selectExpr(
        "doc_id",
        "n_shingles",
        "cluster_id AS component_id",
        "doc_id <=> cluster_id AS kept",
    )


def _shuffle_join(
    rows: DataFrame, other_rows: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Sort-merge join without broadcasting, as both sides grow with the corpus. Each is shuffled, with skewed keys split."""
    return null_safe_join(rows, other_rows.hint("merge"), [key], how)


def _sketch_batch(
    shingle_words: int, bands: int, band_values: int, texts: pa.Array
) -> Columns:
    shingles, offsets = build_shingle_sets(texts, shingle_words)
    digests = [
        xxhash.xxh3_128_digest(shingles[start:end].tobytes())
        for start, end in zip(offsets, offsets[1:])
    ]
    band_keys = compute_band_keys(
        compute_similarity_sketches(shingles, offsets, bands * band_values), bands
    )
    buckets = pa.ListArray.from_arrays(
        np.arange(len(offsets)) * bands, band_keys.view(np.int64).ravel()
    )
    return np.diff(offsets), digests, buckets


def _build_shingle_lists(shingle_words: int, texts: pa.Array) -> Columns:
    shingles, offsets = build_shingle_sets(texts, shingle_words)
    return [pa.ListArray.from_arrays(offsets, shingles.view(np.int64))]


def _build_pivot_pairs(representatives: DataFrame) -> DataFrame:
    """Pair each ``doc_id`` with the ``pivot`` of every bucket it shares, and that pivot's ``company`` score.

    The pivot is the member with the highest ``company``, the total size of its shared buckets. Among edited copies
    this is the one closest to the original, which matches far more of them than an arbitrary member would.
    """
    bucket_entries = stored(representatives.select("doc_id", "buckets")).selectExpr(
        "doc_id", "explode(buckets) AS bucket"
    )
    bucket_sizes = aggregate(bucket_entries, ["bucket"], members="count(*)").filter(
        "members > 1"
    )
    collisions = _shuffle_join(bucket_entries, bucket_sizes, "bucket")
    doc_scores = aggregate(
        collisions, ["doc_id"], company="sum(members)", shared="collect_set(bucket)"
    )
    members = stored(doc_scores).selectExpr(
        "doc_id", "company", "explode(shared) AS bucket"
    )
    pivots = aggregate(members, ["bucket"], best="max(struct(company, doc_id))")
    pairs = _shuffle_join(members, pivots, "bucket").selectExpr(
        "doc_id", "best.doc_id AS pivot", "best.company"
    )
    return stored(pairs.filter("doc_id != pivot").distinct())


def _verify_candidate_pairs(
    pairs: DataFrame, sets: DataFrame, min_percent: int
) -> DataFrame:
    """Add a ``linked`` column to ``pairs`` that is true if their exact Jaccard similarity meets the threshold."""
    joined = _shuffle_join(
        _shuffle_join(pairs, sets, "doc_id"),
        sets.selectExpr("doc_id AS pivot", "shingles AS theirs"),
        "pivot",
    )
    match_expr = _jaccard_threshold_expr(
        "size(array_intersect(shingles, theirs))",
        "size(shingles)",
        "size(theirs)",
        min_percent,
    )
    return joined.selectExpr(*pairs.columns, f"{match_expr} AS linked")


def _jaccard_threshold_expr(
    overlap: str, left_size: str, right_size: str, min_percent: int
) -> str:
    return f"{100 + min_percent}L * {overlap} >= {min_percent}L * ({left_size} + {right_size})"


def _find_non_pivot_edges(
    checked_pairs: DataFrame, sets: DataFrame, min_percent: int, block_shingles: int
) -> DataFrame:
    """Return edges connecting all similar documents that share a pivot but are not both linked to it.

    A document's ``family`` is its highest-scoring linked pivot. Edges within a family are redundant, so only
    shingles shared across families matter, and documents with too few of those are pruned.
    """
    unresolved_pivots = aggregate(
        checked_pairs, ["pivot"], unsettled="count(*) > 1 AND NOT bool_and(linked)"
    ).filter("unsettled")
    members = _shuffle_join(checked_pairs, unresolved_pivots, "pivot", "left_semi")
    best_pivot_expr = "max(if(linked, struct(company, pivot), NULL)).pivot"
    families = aggregate(
        checked_pairs, ["doc_id"], family=f"coalesce({best_pivot_expr}, doc_id)"
    )
    families = families.join(members.select("doc_id"), "doc_id", "left_semi")
    annotated_sets = stored(
        extend(
            _shuffle_join(sets, families, "doc_id"),
            size="size(shingles)",
            version="hash(shingles)",
        )
    )
    doc_shingles = annotated_sets.selectExpr(
        "doc_id", "family", "size", "version", "explode(shingles) AS shingle"
    )
    shared_shingles = aggregate(
        doc_shingles, ["shingle"], across="min(family) < max(family)"
    ).filter("across")
    shared_sets = aggregate(
        _shuffle_join(doc_shingles, shared_shingles, "shingle", "left_semi"),
        ["doc_id", "size", "version"],
        shingles="collect_set(shingle)",
    )
    candidate_sets = stored(
        extend(shared_sets, common="size(shingles)").filter(
            f"100L * common >= {min_percent}L * size"
        )
    )
    candidates = members.join(candidate_sets.drop("shingles"), "doc_id")
    candidates = _shuffle_join(
        candidates, aggregate(candidates, ["pivot"], smallest="min(size)"), "pivot"
    )
    candidates = candidates.filter(
        _jaccard_threshold_expr("common", "size", "smallest", min_percent)
    )
    weighted_candidates = extend(
        candidates, weight=f"common + {_SHINGLES_PER_DOCUMENT}L", cluster_id="doc_id"
    )
    members = stored(weighted_candidates.drop("common", "size", "smallest"))

    def find_edges_in_tiles(assignments: DataFrame) -> DataFrame:
        assigned_sets = null_safe_join(
            assignments, candidate_sets.hint("merge"), ["doc_id", "version"], "inner"
        )
        tiles = assigned_sets.selectExpr(
            "explode(tiles) AS tile", "doc_id", "size", "shingles"
        )
        return map_groups(
            tiles, ["tile"], partial(_find_tile_edges, min_percent), _EDGE_SCHEMA
        )

    pivot_edges = members.filter("linked").selectExpr(
        "doc_id AS node", "pivot AS parent"
    )
    edge_dfs, prev_unmerged = [], inf
    for attempt in count():
        blocks = _count_blocks(members, block_shingles)
        replication, n_unmerged = blocks.selectExpr(
            "sum(rows * loose + unlinked * tied) / sum(rows)", "sum(apart)"
        ).first()
        if (
            not replication
            or replication <= _MAX_REPLICATION_FACTOR
            or n_unmerged > (1 - _MIN_PROGRESS) * prev_unmerged
        ):
            return union_by_name(
                [*edge_dfs, find_edges_in_tiles(_all_tiles(members, blocks))]
            )
        large_group_members = _shuffle_join(
            members, blocks.filter("loose > 1"), "pivot", "left_semi"
        )
        edge_dfs.append(
            stored(
                find_edges_in_tiles(
                    _assign_random_blocks(large_group_members, block_shingles, attempt)
                )
            )
        )
        members = stored(
            _with_components(members, union_by_name([pivot_edges, *edge_dfs]))
        )
        prev_unmerged = n_unmerged


def _count_blocks(members: DataFrame, block_shingles: int) -> DataFrame:
    """Count unlinked (``loose``) and linked (``tied``) blocks, and unmerged components (``apart``), per unresolved pivot."""

    def block_count_expr(condition: str) -> str:
        return f"ceil(sum(if({condition}, weight, 0)) / {block_shingles})"

    count_exprs = dict(
        rows="count(*)",
        unlinked="count_if(NOT linked)",
        apart="count(DISTINCT if(linked, NULL, cluster_id))",
    )
    counts = aggregate(
        members,
        ["pivot"],
        loose=block_count_expr("NOT linked"),
        tied=block_count_expr("linked"),
        **count_exprs,
    )
    return counts.filter("loose > 0 AND rows > 1")


def _assign_random_blocks(
    members: DataFrame, block_shingles: int, attempt: int
) -> DataFrame:
    """Assign each document to one random tile, shared with documents that have the same highest-scoring pivot."""
    best_pivots = aggregate(
        members,
        ["doc_id", "version", "weight"],
        pivot="max(struct(company, pivot)).pivot",
    )
    block_counts = aggregate(
        best_pivots, ["pivot"], blocks=f"ceil(sum(weight) / {2 * block_shingles})"
    )
    tile = f"xxhash64(pivot, pmod(xxhash64(doc_id, {attempt}), blocks))"
    return _shuffle_join(best_pivots, block_counts, "pivot").selectExpr(
        "doc_id", "version", f"array({tile}) AS tiles"
    )


def _with_components(members: DataFrame, edges: DataFrame) -> DataFrame:
    """Recompute ``cluster_id`` and mark the members of each pivot's largest component as ``linked``."""
    clustered = with_cluster_id(members.drop("cluster_id"), "doc_id", edges)
    cluster_sizes = aggregate(clustered, ["pivot", "cluster_id"], rows="count(*)")
    largest_clusters = aggregate(
        cluster_sizes, ["pivot"], largest="max(struct(rows, cluster_id)).cluster_id"
    )
    return extend(
        _shuffle_join(clustered, largest_clusters, "pivot"),
        linked="cluster_id = largest",
    ).drop("largest")


def _all_tiles(members: DataFrame, blocks: DataFrame) -> DataFrame:
    """Hash-partition each pivot's members into blocks, and pair each unlinked block with every block in a tile."""
    block_expr = "if(linked, loose + pmod(xxhash64(doc_id), tied), pmod(xxhash64(doc_id), loose))"
    other_blocks_expr = "sequence(0, if(linked, loose, loose + tied) - 1)"
    tiles_expr = f"transform({other_blocks_expr}, other -> xxhash64(pivot, least(block, other), greatest(block, other)))"
    return extend(_shuffle_join(members, blocks, "pivot"), block=block_expr).selectExpr(
        "doc_id", "version", f"{tiles_expr} AS tiles"
    )


def _find_tile_edges(min_percent: int, tile: pa.Table) -> Columns:
    """Return edges that connect all similar documents in the tile, with at most one edge per document."""
    doc_ids = tile["doc_id"].to_numpy()
    sizes = tile["size"].to_numpy()
    shingle_lists = tile["shingles"].combine_chunks()
    row_indices = shingle_lists.value_parent_indices().to_numpy()
    unique_shingles, col_indices = np.unique(
        shingle_lists.flatten().to_numpy(), return_inverse=True
    )
    overlap = np.zeros((len(doc_ids), len(doc_ids)), np.int64)
    for col_start in range(0, len(unique_shingles), _COLUMNS_PER_PRODUCT):
        incidence = np.zeros(
            (len(doc_ids), min(_COLUMNS_PER_PRODUCT, len(unique_shingles) - col_start)),
            np.float32,
        )
        in_slice = (col_indices >= col_start) & (
            col_indices < col_start + _COLUMNS_PER_PRODUCT
        )
        incidence[row_indices[in_slice], col_indices[in_slice] - col_start] = 1
        overlap += (incidence @ incidence.T).astype(np.int64)
    is_similar = (100 + min_percent) * overlap >= min_percent * np.add.outer(
        sizes, sizes, dtype=np.int64
    )
    root = np.arange(len(doc_ids))
    while (
        root != (min_root := np.where(is_similar, root, root[:, None]).min(axis=1))
    ).any():
        root = min_root[min_root]
    is_child = doc_ids != doc_ids[root]
    return doc_ids[is_child], doc_ids[root][is_child]

"""Order-dependent operations that avoid a single-partition sort."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame

from claimloom.functions.logic import literal
from claimloom.operators.columns import aggregate, extend, union_by_name
from claimloom.operators.joins import null_safe_join
from claimloom.operators.skew import find_skewed_keys, get_skew_threshold
from claimloom.sources.storage import materialize

# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
_ROWS_PER_PARTITION = 1 << 33


def with_global_row_number(
    rows: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a global 1-based row number, ordered by ``order_by``, as the bigint column ``output_col``.

    Each range partition numbers its own rows. Only the per-partition row counts are collected
    to the driver, to compute each partition's offset.
    """
    sorted_df = materialize(
        rows.orderBy(*order_by).selectExpr(
            "*", "monotonically_increasing_id() AS _serial"
        )
    )
    partitioned = sorted_df.selectExpr(
        "*", f"int(_serial div {_ROWS_PER_PARTITION}) AS _range"
    )
    sizes = dict(partitioned.groupBy("_range").count().collect())
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=0
    )
    row_number_sql = f"array({', '.join(map(str, offsets))})[_range] + _serial % {_ROWS_PER_PARTITION} + 1"
    return partitioned.selectExpr(*rows.columns, f"{row_number_sql} AS {output_col}")


def with_running_aggregate(
    rows: DataFrame,
    keys: Sequence[str],
    order_col: str,
    bucket_width: int,
    agg_func: str,
    /,
    **values: str,
) -> DataFrame:
    """Add the running ``agg_func`` ('sum' or 'max') of ``values`` per key, by the unique, non-null ``order_col``.

    Each key is bucketed into ``order_col`` ranges of ``bucket_width``. Each bucket is its own window partition, and
    only one row per bucket goes through the window that accumulates across buckets.
    """
    partition_by = ", ".join([*keys, "_stretch"])
    bucketed = materialize(
        extend(rows, _stretch=f"floor({order_col} / {bucket_width})", **values)
    )
    bucket_totals = aggregate(
        bucketed,
        [*keys, "_stretch"],
        **{name: f"{agg_func}({name})" for name in values},
    )
    preceding_window = f"PARTITION BY {', '.join(keys)} ORDER BY _stretch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    preceding_totals = extend(
        bucket_totals,
        **{name: f"{agg_func}({name}) OVER ({preceding_window})" for name in values},
    )
    # Seed each bucket with the aggregate of earlier buckets, as a row whose null order column sorts first.
    running_window = f"PARTITION BY {partition_by} ORDER BY {order_col} NULLS FIRST ROWS UNBOUNDED PRECEDING"
    running = extend(
        union_by_name([bucketed, preceding_totals]),
        **{name: f"{agg_func}({name}) OVER ({running_window})" for name in values},
    )
    return running.filter(f"{order_col} IS NOT NULL").drop("_stretch")


def concat_ordered(
    rows: DataFrame,
    keys: Sequence[str],
    value_col: str,
    order_col: str,
    output_col: str,
    separator: str = ",",
) -> DataFrame:
    """Concatenate ``value_col`` into one row per key, in ascending order of the unique ``order_col``.

    Rows are range-partitioned so that large groups are sorted and concatenated in separate tasks. The final
    aggregation reads one partial string per partition, so it holds only the text that it has to return.
    """
    partitioned = rows.repartitionByRange(*keys, order_col).selectExpr(
        "*", "spark_partition_id() AS _range"
    )
    array_join_sql = "array_join({}, {})".format
    chunk_sql = array_join_sql(
        _ordered_list_sql(value_col, order_col), literal(separator)
    )
    chunks = aggregate(
        partitioned, [*keys, "_range"], _first=f"min({order_col})", _piece=chunk_sql
    )
    return aggregate(
        chunks,
        keys,
        **{
            output_col: array_join_sql(
                _ordered_list_sql("_piece", "_first"), literal(separator)
            )
        },
    )


def collect_ordered_chunks(
    rows: DataFrame,
    keys: Sequence[str],
    value_col: str,
    order_col: str,
    chunk_size: int,
) -> DataFrame:
    """Collect each key's non-null ``value_col`` into chunks, in ascending order of the unique integer ``order_col``.

    Each output row has up to ``chunk_size`` values in the array ``listed``, a 1-based chunk number in ``piece``, and
    the key's overall counts in ``values`` and ``distinct_values``. Skewed keys are numbered bucket by bucket, so no
    task holds more than one bucket or chunk of a key, regardless of group size.
    """
    skewed_keys = find_skewed_keys(rows, keys)
    rows = rows.select(*keys, value_col, order_col)
    unskewed_df = (
        rows
        if skewed_keys is None
        else null_safe_join(rows, skewed_keys, keys, "left_anti")
    )
    chunks_sql = f"transform(sequence(1, size(whole), {chunk_size}), first -> slice(whole, first, {chunk_size}))"
    counts = {
        "values": "bigint(size(whole))",
        "distinct_values": "bigint(size(array_distinct(whole)))",
    }
    lists = extend(
        aggregate(unskewed_df, keys, whole=_ordered_list_sql(value_col, order_col)),
        **counts,
    )
    chunks = lists.selectExpr(
        *keys, *counts, f"posexplode({chunks_sql}) AS (piece, listed)"
    )
    if skewed_keys is not None:
        skewed_df = null_safe_join(rows, skewed_keys, keys, "left_semi")
        numbered = with_running_aggregate(
            skewed_df,
            keys,
            order_col,
            get_skew_threshold(rows.sparkSession),
            "sum",
            _place="1",
        )
        with_chunk_index = extend(numbered, piece=f"(_place - 1) div {chunk_size}")
        totals = aggregate(
            skewed_df,
            keys,
            values="count(*)",
            distinct_values=f"count(DISTINCT {value_col})",
        )
        skewed_chunks = aggregate(
            with_chunk_index,
            [*keys, "piece"],
            listed=_ordered_list_sql(value_col, order_col),
        )
        chunks = union_by_name([chunks, null_safe_join(skewed_chunks, totals, keys)])
    return extend(chunks, piece="piece + 1L")


def _ordered_list_sql(value_col: str, order_col: str) -> str:
    return f"sort_array(collect_list(struct({order_col} AS position, {value_col} AS value))).value"

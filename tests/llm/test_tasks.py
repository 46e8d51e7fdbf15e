"""Tests that Arrow batches sent to Python workers are size-limited and that the limit does not affect results."""

import pyarrow.compute as pc

from claimloom.llm.tasks import (
    BATCH_BYTES,
    map_groups,
    map_slices,
    sanitize_text,
    with_computed_columns,
)
from tests.helpers import assert_rows_equal, settings

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_batches_of_long_texts_stay_near_size_limit(spark):
    def get_batch_sizes(batches):
        return ([[batch.get_total_buffer_size()]] for batch in batches)

    texts_df = spark.range(300, numPartitions=1).selectExpr(
        "repeat('x', 100000) AS text"
    )
    assert (
        map_slices(texts_df, get_batch_sizes, "held long").groupBy().max().first()[0]
        < 2 * BATCH_BYTES
    )


def test_text_larger_than_batch_limit_is_not_split(spark):
    texts_df = spark.range(3, numPartitions=1).selectExpr(
        f"repeat('x', int(id) * {BATCH_BYTES}) AS text"
    )
    sizes_df = with_computed_columns(
        texts_df, lambda texts: [pc.binary_length(texts)], "size int", sanitize_text()
    )
    assert_rows_equal(
        sizes_df.select("size"), [(0,), (BATCH_BYTES,), (2 * BATCH_BYTES,)]
    )


def test_map_groups_passes_complete_groups_and_preserves_session_batch_limit(spark):
    def sum_ids(group):
        return [[pc.sum(group["id"]).as_py()]]

    with settings(spark, {BATCH_BYTES_SETTING: 1000}):
        totals_df = map_groups(
            spark.range(2000).selectExpr("id", "id % 2 AS odd"),
            ["odd"],
            sum_ids,
            "total long",
        )
        assert_rows_equal(totals_df, [(999_000,), (1_000_000,)])
        assert spark.conf.get(BATCH_BYTES_SETTING) == "1000"

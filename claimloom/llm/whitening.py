"""PCA whitening: project embeddings onto their leading principal components and scale each to unit variance.

The covariance matrix is never built. Vectors are stored once as dense blocks, and each step of a Chebyshev-filtered
subspace iteration is a single pass in which every task centres its blocks X and sums X.T @ (X @ Q). Only that
product, which has the same shape as the basis Q, is shuffled and collected.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.llm.arrays import sizes_to_offsets
from claimloom.llm.subspace import EIGEN_TOLERANCE, compute_top_eigenpairs
from claimloom.llm.tasks import map_batches, prepare_workers, stored
from claimloom.operators.columns import aggregate
from claimloom.sources.storage import scratch_scope

COMPONENTS = 32

# Larger values could overflow the sums of squares computed during fitting.
MAX_ABS_ENTRY = 1e50

_ENTRIES_PER_BLOCK = 1 << 16


@dataclass(frozen=True)
class WhiteningModel:
    """A fitted whitening transform, based on the population covariance (divisor ``rows``).

    Attributes:
        rows: the number of training vectors.
        sums: the per-dimension sums of the training vectors.
        components: unit eigenvectors of the covariance, as columns. Each one's largest-magnitude entry is positive.
        variances: the eigenvalues, in descending order.
        total_variance: the trace of the covariance.
        identity_error: the maximum absolute difference between the whitened covariance and the identity matrix.
        passes: the number of covariance products needed to confirm convergence.
    """

    rows: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float
    passes: int

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance


def fit_whitening(
    df: DataFrame,
    vector_col: str = "embedding",
    components: int = COMPONENTS,
    tolerance: float = EIGEN_TOLERANCE,
) -> WhiteningModel:
    """Fit up to ``components`` components on all valid vectors in array column ``vector_col``, including duplicates.

    A vector is valid if it has the most common length (ties go to the longest) and every entry is a number of magnitude
    at most ``MAX_ABS_ENTRY``. Null and empty vectors are invalid. Zero-variance directions are dropped, so fewer than
    two distinct vectors give no components. Repeated eigenvalues get an arbitrary orthonormal basis of their eigenspace.
    """
    if components < 1:
        raise ValueError("components must be at least 1")
    with scratch_scope():
        blocks_df = stored(
            map_batches(
                df.select(_as_double_array(vector_col)),
                _as_blocks,
                "width int, rows int, entries binary",
            )
        )
        most_common = (
            aggregate(blocks_df, ["width"], rows="sum(rows)")
            .selectExpr("max(struct(rows, width))")
            .first()[0]
        )
        if most_common is None:
            return WhiteningModel(
                0, np.zeros(0), np.zeros((0, 0)), np.zeros(0), 0.0, 0.0, 0
            )
        (count, width), blocks_df = most_common, blocks_df.filter(
            f"width = {most_common.width}"
        ).select("rows", "entries")
        sums = _sum_over_blocks(
            blocks_df, np.zeros(width), lambda block: block.sum(axis=0)
        )

        def average(func: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
            return _sum_over_blocks(blocks_df, sums / count, func) / count

        def apply_covariance(basis: np.ndarray) -> np.ndarray:
            return average(lambda centred: centred.T @ (centred @ basis)).reshape(
                basis.shape
            )

        eigenpairs = compute_top_eigenpairs(
            apply_covariance, width, min(components, width), tolerance
        )
        # Rounding error in the mean can give even identical vectors this much variance.
        noise_floor = np.square(tolerance * sums / count).sum()
        is_significant = eigenpairs.values > max(
            10 * tolerance * eigenpairs.values[0], noise_floor
        )
        variances, vectors = (
            eigenpairs.values[is_significant],
            eigenpairs.vectors[:, is_significant],
        )
        vectors = vectors * np.sign(
            vectors[np.abs(vectors).argmax(axis=0), np.arange(len(variances))]
        )

        def compute_moments(centred: np.ndarray) -> np.ndarray:
            whitened = centred @ vectors / np.sqrt(variances)
            return np.append(whitened.T @ whitened, np.vdot(centred, centred))

        *covariance, total_variance = average(compute_moments)
    identity_error = np.abs(covariance - np.eye(len(variances)).ravel()).max(initial=0)
    return WhiteningModel(
        count,
        sums,
        vectors,
        variances,
        float(total_variance),
        float(identity_error),
        eigenpairs.products,
    )


def whiten(
    df: DataFrame, model: WhiteningModel, vector_col: str = "embedding"
) -> DataFrame:
    """Add ``whitened``, the centred vector projected onto each component and divided by its standard deviation.

    The result is null for invalid vectors (see ``fit_whitening``).
    Returns one row per input row, including duplicates and null ids, so empty input gives an empty result.
    Other columns are preserved, but an existing ``whitened`` column is overwritten.
    """
    prepare_workers(df.sparkSession)
    mean = model.sums / max(model.rows, 1)
    projection = model.components / np.sqrt(model.variances)

    def project(vectors: pa.Array) -> pa.Array:
        is_valid, matrix = _filter_valid_vectors(vectors, len(mean))
        offsets = sizes_to_offsets(is_valid * projection.shape[1])
        return pa.ListArray.from_arrays(
            offsets, ((matrix - mean) @ projection).ravel(), mask=pa.array(~is_valid)
        )

    return df.withColumn(
        "whitened",
        F.arrow_udf(project, "array<double>").asNondeterministic()(
            _as_double_array(vector_col)
        ),
    )


def explode_components(
    whitened_df: DataFrame, model: WhiteningModel, *passthrough_cols: str
) -> DataFrame:
    """Return one row per ``whitened`` vector and 1-based ``component``, with ``passthrough_cols`` and fit metrics."""
    exploded_df = whitened_df.selectExpr(
        *passthrough_cols, "posexplode(whitened) AS (component, whitened)"
    )
    return exploded_df.select(
        *passthrough_cols,
        (F.col("component") + 1).alias("component"),
        "whitened",
        F.lit(model.explained)[F.col("component")].alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
    )


def _as_double_array(vector_col: str) -> Column:
    return F.col(vector_col).cast("array<double>").alias("vector")


def _filter_valid_vectors(
    vectors: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the valid ``vectors`` of length ``width``, and a matrix with those vectors as rows."""
    is_valid = (pc.list_value_length(vectors).fill_null(0).to_numpy() == width) & (
        width > 0
    )
    matrix = (
        vectors.filter(is_valid)
        .flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(is_valid.sum(), width)
    )
    in_range = (np.abs(matrix) <= MAX_ABS_ENTRY).all(axis=1)
    is_valid[is_valid] = in_range
    return is_valid, matrix[in_range]


def _as_blocks(batches):
    """Pack vectors of equal length into dense blocks, downcasting to float32 when lossless."""
    for batch in batches:
        for width in filter(
            None, pc.list_value_length(batch["vector"]).unique().to_pylist()
        ):
            matrix, block_rows = _filter_valid_vectors(batch["vector"], width)[1], max(
                _ENTRIES_PER_BLOCK // width, 1
            )
            for block in (
                matrix[start : start + block_rows]
                for start in range(0, len(matrix), block_rows)
            ):
                with np.errstate(over="ignore"):
                    block_f32 = block.astype(np.float32)
                yield [width], [len(block)], [
                    (block_f32 if (block_f32 == block).all() else block).tobytes()
                ]


def _sum_over_blocks(
    blocks_df: DataFrame, mean: np.ndarray, func: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Subtract ``mean`` from each block, apply ``func`` and return the flattened sum of the results."""

    def centre_block(n_rows: int, buffer: pa.Buffer) -> np.ndarray:
        return (
            np.frombuffer(buffer, f"f{buffer.size // n_rows // len(mean)}").reshape(
                n_rows, -1
            )
            - mean
        )

    def sum_partition(batches):
        stored_blocks = (
            block
            for batch in batches
            for block in zip(batch["rows"].to_pylist(), batch["entries"])
        )
        total = sum(
            func(centre_block(n_rows, entries.as_buffer()))
            for n_rows, entries in stored_blocks
        )
        yield np.arange(np.size(total)), np.ravel(total)

    totals_df = aggregate(
        map_batches(blocks_df, sum_partition, "cell int, value double"),
        ["cell"],
        value="sum(value)",
    )
    return totals_df.toArrow().sort_by("cell")["value"].to_numpy()

"""Whitened principal components of embeddings by shifted CholeskyQR.

Entries are put on a grid of 1/1024, so that counts and sums are exact whole
numbers whatever the order of the tasks.  Each pass over the vectors centres
them, solves the triangular factors found so far out of the rows and adds up
their Gram matrix.  Its Cholesky factor, shifted so that it exists for any
input, makes the rows more nearly orthonormal in the next pass.  The product of
the factors is the R of the centred vectors; its singular values and right
singular vectors give the components, without ever squaring the condition of
the data in one step.

Only sums of at most one number per pair of dimensions reach the driver.  Rows
are dropped if the vector is NULL, shorter than the longest, or holds a NULL,
a non-finite or an immense entry (beyond 2^40 steps of the grid).  Ids may be
NULL or repeated; other columns are ignored.  No rows are left of an empty
table.  Components in which the vectors do not vary have NULL coordinates.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from urbanflow.llm.batches import BLOCK_BYTES
from urbanflow.sources.tables import read_table

# Steps of the grid in one unit, and the largest entry in steps.
GRID = 1024
LARGEST = 1 << 40

# Passes that make the rows orthonormal: one for conditions up to 1e8, the others for the rest and for rounding.
PASSES = 3

# Components with a smaller share of the largest singular value hold rounding only.
NO_VARIANCE = 1e-12


@dataclass
class Centre:
    """Number of vectors and the exact sum of every dimension."""
    n: int
    sums: np.ndarray

    def deviations(self, vectors: np.ndarray) -> np.ndarray:
        """n times each vector, less the sums: the exact distance from the mean in n-ths of a step."""
        return self.n * vectors - self.sums


def grid_vectors(batches: Iterable[pa.RecordBatch], dimensions: int) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Ids and grid positions of the usable vectors, in bounded blocks."""
    step = max(1, BLOCK_BYTES // (8 * dimensions))
    for batch in batches:
        for start in range(0, len(batch), step):
            ids, lists = batch.slice(start, step).columns
            whole = pc.fill_null(pc.equal(pc.list_value_length(lists), dimensions), False)
            ids, lists = ids.filter(whole), lists.filter(whole)
            entries = pc.fill_null(lists.flatten().cast(pa.float64()), np.nan).to_numpy(zero_copy_only=False)
            entries = np.floor(entries.reshape(-1, dimensions) * GRID)
            usable = (np.abs(entries) < LARGEST).all(axis=1)  # false for NaN
            yield ids.filter(pa.array(usable)), entries[usable].astype(np.int64)


def solve_out(rows: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """``rows`` times the inverse of the upper triangular ``factor``, by substitution."""
    out = np.empty_like(rows)
    for j in range(rows.shape[1]):
        out[:, j] = (rows[:, j] - out[:, :j] @ factor[:j, j]) / factor[j, j]
    return out


def add_up(vectors: DataFrame, dimensions: int, totals: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all blocks of vectors of the array that ``totals`` makes of each."""

    def partial(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = sum(totals(block) for _, block in grid_vectors(batches, dimensions))
        if isinstance(held, np.ndarray):
            cells = np.flatnonzero(held)
            yield pa.record_batch({"cell": cells, "value": held.ravel()[cells]})

    sums = vectors.mapInArrow(partial, f"cell long, value {kind}").groupBy("cell").agg(F.sum("value").alias("value")).collect()
    out = np.zeros_like(totals(np.zeros((0, dimensions), np.int64)))
    for r in sums:
        out.flat[r["cell"]] = r["value"]
    return out


def orthogonal_factor(vectors: DataFrame, centre: Centre) -> np.ndarray:
    """R of the centred vectors A = QR, up to a rotation of its rows, from ``PASSES`` sums of Gram matrices."""
    d = len(centre.sums)
    factors: list[np.ndarray] = []
    composed = np.eye(d)
    for i in range(PASSES):

        def gram(block: np.ndarray, factors: list[np.ndarray] = list(factors)) -> np.ndarray:
            rows = centre.deviations(block) / centre.n
            for factor in factors:
                rows = solve_out(rows, factor)
            return rows.T @ rows

        total = add_up(vectors, d, gram, "double")
        if i == PASSES - 1 or not total.any():
            # The rows are orthonormal but for rounding; a symmetric root also serves dimensions that depend on others.
            values, axes = np.linalg.eigh(total)
            return (np.sqrt(np.maximum(values, 0))[:, None] * axes.T) @ composed
        shift = 11 * (centre.n * d + d * (d + 1)) * 2.0 ** -53 * np.linalg.norm(total, 2)
        factors.append(np.linalg.cholesky(total + shift * np.eye(d)).T)
        composed = factors[-1] @ composed
    raise AssertionError("at least one pass is needed")


def whole_squares(deviations: np.ndarray) -> list[int | None]:
    """Exact sums of squares, None where a 64-bit integer cannot hold one."""
    near = (deviations.astype(float) ** 2).sum(axis=1)
    exact = (deviations * deviations).sum(axis=1).tolist()
    for i in np.flatnonzero(near >= 2.0 ** 62):
        square = sum(v * v for v in deviations[i].tolist())
        exact[i] = square if square < 1 << 63 else None
    return exact


def whiten(vectors: DataFrame, components: int = 8, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Every vector's coordinates on the leading components, scaled to unit variance.

    One row per usable vector and component (numbered from 1 by falling
    variance): ``n`` vectors in all; ``deviation``, the vector's squared
    distance from the mean in (grid steps / n)^2, exact, NULL beyond 64 bits;
    ``whitened``, its coordinate; ``explained``, the component's share of the
    variance; ``identity_error``, by how much the covariance of all
    coordinates departs from the identity.
    """
    vectors = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    schema = T.StructType([T.StructField(id_col, vectors.schema["id"].dataType), T.StructField("component", T.IntegerType()),
                           T.StructField("n", T.LongType()), T.StructField("deviation", T.LongType()),
                           *[T.StructField(c, T.DoubleType()) for c in ("whitened", "explained", "identity_error")]])
    d = vectors.agg(F.max(F.size("vector"))).first()[0] or 0
    totals = add_up(vectors, d, lambda v: np.append(v.sum(axis=0), len(v)), "long") if d > 0 else np.zeros(1, np.int64)
    if not totals[-1]:
        return vectors.sparkSession.createDataFrame([], schema)
    centre = Centre(int(totals[-1]), totals[:-1])

    _, scales, axes = np.linalg.svd(orthogonal_factor(vectors, centre))
    k = min(components, d)
    varies = int((scales[:k] > NO_VARIANCE * scales[0]).sum())
    explained = [float(s) for s in scales[:k] ** 2 / (scales ** 2).sum()] if varies else [None] * k
    onto = axes[:varies].T / scales[:varies] * np.sqrt(centre.n)

    def coordinates(deviations: np.ndarray) -> np.ndarray:
        return deviations / centre.n @ onto

    def products(block: np.ndarray) -> np.ndarray:
        rows = coordinates(centre.deviations(block))
        return rows.T @ rows

    error = float(np.abs(add_up(vectors, d, products, "double") / centre.n - np.eye(varies)).max()) if varies else None

    def output(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, block in grid_vectors(batches, d):
            deviations = centre.deviations(block)
            whitened = np.full((len(block), k), np.nan)
            whitened[:, :varies] = coordinates(deviations)
            each = np.repeat(np.arange(len(block)), k)
            yield pa.record_batch([
                ids.take(pa.array(each)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(block))),
                pa.array([centre.n] * len(each), pa.int64()), pa.array(whole_squares(deviations), pa.int64()).take(pa.array(each)),
                pa.array(whitened.ravel(), from_pandas=True), pa.array(explained * len(block), pa.float64()),
                pa.array([error] * len(each), pa.float64())], schema.names)

    return vectors.mapInArrow(output, schema)


def run_whitening(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight leading whitened components of all embeddings."""
    return whiten(read_table(spark, data_dir, "embeddings"))

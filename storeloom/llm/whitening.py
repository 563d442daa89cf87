"""Whitening of embeddings: uncorrelated components of unit variance, found by shifted CholeskyQR.

With the centred rows as a matrix A, the eigenvectors of their covariance are A's right singular
vectors.  Squaring A into one Gram matrix would lose half of the digits, so A is orthogonalised
in passes instead.  Each pass sums the Gram matrix of the rows as they stand, factors it into a triangle R
and solves the rows by it; the first adds a small shift, without which the factor need not exist.  The
rows end orthonormal, the product of all R has the singular values and vectors of A, and it is as small as the
vectors are long.

Rows never leave their tasks: a pass returns one small matrix per task, and these are added up in
a few tasks before the driver sees them.
"""

from __future__ import annotations

from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import work_dir

PASSES = 3  # the shifted one and two more, after which rows are orthonormal to double precision
ADDERS = 16  # tasks that add up the tasks' matrices
EPS = np.finfo(float).eps
USABLE = "{0} is not null and size({0}) > 0 and forall({0}, c -> coalesce(abs(cast(c as double)) < double('infinity'), false))"


def vectors_of(batch, dims: int) -> np.ndarray:
    """The ``x`` column as a matrix of whole numbers."""
    return batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)


def solve(rows: np.ndarray, triangle: np.ndarray) -> np.ndarray:
    """``rows`` times the inverse of an upper triangle, column by column."""
    out = np.empty_like(rows)
    for j in range(rows.shape[1]):
        out[:, j] = (rows[:, j] - out[:, :j] @ triangle[:j, j]) / triangle[j, j]
    return out


def summed(fit: DataFrame, part, shape: tuple[int, ...]) -> np.ndarray:
    """Sum of ``part(batch)``, an array of ``shape``, over all batches of ``fit``."""
    def add(values):
        total = np.zeros(shape)
        for value in values:
            total += value
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], names=["part"])

    stored = lambda batches: (np.frombuffer(v, float).reshape(shape) for b in batches for v in b.column("part").to_pylist())
    parts = fit.mapInArrow(lambda batches: add(part(b) for b in batches if b.num_rows), "part binary")
    parts = parts.repartition(ADDERS).mapInArrow(lambda batches: add(stored(batches)), "part binary")
    return sum(np.frombuffer(bytes(r["part"]), float).reshape(shape) for r in parts.collect())


def factor(gram: np.ndarray, rows: int, shifted: bool) -> np.ndarray:
    """Upper triangle R with R'R = ``gram``, plus a shift of the size of rounding errors if asked or needed."""
    dims = len(gram)
    shift = 11 * (rows * dims + dims * (dims + 1)) * EPS * np.linalg.norm(gram, 2)
    shift = min(shift, 1e-6 * np.trace(gram) / dims)  # for very many rows the bound is far above the errors
    try:
        return np.linalg.cholesky(gram + shifted * shift * np.eye(dims)).T
    except np.linalg.LinAlgError:  # some direction has no variance
        return np.linalg.cholesky(gram + max(shift, EPS) * np.eye(dims)).T


def components(fit: DataFrame, n: int, mean: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray, float]:
    """Eigenvectors (columns) and eigenvalues of the covariance of ``fit``, the ``most`` largest, and its trace."""
    dims, triangles = len(mean), []

    def gram(batch):
        rows = vectors_of(batch, dims) - mean
        for triangle in triangles:
            rows = solve(rows, triangle)
        return rows.T @ rows

    for k in range(PASSES):
        found = summed(fit, gram, (dims, dims))
        if not found.any():
            break
        triangles.append(factor(found, n, shifted=k == 0))
    if not triangles:
        return np.zeros((dims, 0)), np.zeros(0), 0.0
    whole = np.eye(dims)
    for triangle in triangles:
        whole = triangle @ whole
    _, sizes, axes = np.linalg.svd(whole)
    values = sizes ** 2 / n
    real = int(np.sum(sizes > sizes[0] * 1e-11))  # what lies below is rounding
    return axes[:min(real, most)].T, values[:min(real, most)], float(values.sum())


def deviations(x: np.ndarray, n: int, sums: list[int]) -> list[int]:
    """Sum over dimensions of (n x - sum)^2 for every row, exactly."""
    if float(np.abs(x).max(initial=0)) * max(max(map(abs, sums)), float(np.abs(x).max(initial=0))) * x.shape[1] >= 2.0 ** 62:
        x = x.astype(object)
    total = np.array(sums, dtype=x.dtype)
    square = sum(s * s for s in sums)
    return [n * (n * int(a) - 2 * int(b)) + square for a, b in zip((x * x).sum(axis=1), (x * total).sum(axis=1))]


def whiten(embeddings: DataFrame, most: int = 4, steps: int = 256, id_col: str = "vec_id",
           vector_col: str = "embedding") -> DataFrame:
    """Coordinates of every vector along the ``most`` strongest components, scaled to unit variance.

    Entries are first rounded down to ``steps`` steps per unit, which makes sums exact in any order.  The
    covariance counts each distinct vector once, so a text that was copied many times doesn't bend the axes.

    Returns for each vector and component, numbered from 1 by falling variance: ``vec_id, component, n``
    (distinct vectors), ``deviation`` (exact squared distance from the mean, times n squared, as a decimal), ``whitened``,
    ``explained`` (share of all variance) and ``identity_error``, how far the distinct vectors' whitened covariance is
    from the identity at most.

    Left out are vectors that are null, empty or hold a null or non-finite entry, those of another length than
    most, and components without variance: equal vectors only, or none, give no rows.  Repeated
    rows and ids each get their own result; other columns are ignored.
    """
    spark = embeddings.sparkSession
    rows = embeddings.filter(USABLE.format(f"`{vector_col}`")).select(
        F.col(id_col).alias("vec_id"), F.expr(f"transform(`{vector_col}`, c -> floor({steps} * cast(c as double)))").alias("x"))
    path = f"{work_dir(spark, 'whitening')}/distinct"
    rows.select("x").distinct().write.parquet(path)
    fit = spark.read.schema("x array<bigint>").parquet(path)
    lengths = fit.groupBy(F.size("x").alias("dims")).count().orderBy(F.desc("count"), F.desc("dims")).first()
    schema = f"vec_id {rows.schema['vec_id'].dataType.simpleString()}, component int, n long, deviation decimal(38,0), " \
             "whitened double, explained double, identity_error double"
    if lengths is None:
        return spark.createDataFrame([], schema)
    dims, n = lengths
    fit, rows = (df.filter(F.size("x") == dims) for df in (fit, rows))
    sums = fit.agg(*[F.sum(F.col("x")[i].cast("decimal(38,0)")) for i in range(dims)]).first()
    sums = [int(s) for s in sums]
    mean = np.array([s / n for s in sums])
    axes, values, trace = components(fit, n, mean, most)
    count = len(values)
    project = lambda x: (x - mean) @ axes / np.sqrt(values)

    def square(batch):
        found = project(vectors_of(batch, dims))
        return found.T @ found

    error = float(np.abs(summed(fit, square, (count, count)) / n - np.eye(count)).max(initial=0))

    def result(batches):
        for batch in batches:
            x, size = vectors_of(batch, dims), batch.num_rows
            exact = pa.array([Decimal(d) for d in deviations(x, n, sums)], pa.decimal128(38, 0))
            each = np.repeat(np.arange(size), count)
            yield pa.RecordBatch.from_arrays([
                batch.column("vec_id").take(pa.array(each)), pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), size)),
                pa.array(np.full(size * count, n)), exact.take(pa.array(each)), pa.array(project(x).ravel()),
                pa.array(np.tile(values / trace, size)), pa.array(np.full(size * count, error))],
                names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(result, schema) if count else spark.createDataFrame([], schema)

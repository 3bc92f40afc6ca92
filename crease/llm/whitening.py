"""Whiten embeddings: give their strongest components the same spread and no correlation.

Entries are rounded down to multiples of 1/256, so that the sums over all
vectors, and the covariance made of them, are exact whatever the order in which
tasks add them up. The components are the eigenvectors of that exact matrix.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from crease.config import checkpoint_root
from crease.llm.arrays import finite_vectors
from crease.llm.exact_eigen import characteristic_polynomial, greatest_roots, null_vectors

COMPONENTS = 4
STEPS = 256
# Greater whole numbers would leave the range of exact sums.
GREATEST = 10**12


def whole_numbers(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and whole-number vectors of the usable rows of a list column."""
    for rows, vectors in finite_vectors(column):
        if vectors.shape[1] == size:
            steps = np.floor(STEPS * vectors)
            good = (np.abs(steps) <= GREATEST).all(1)
            return rows[good], steps[good].astype(np.int64)
    return np.zeros(0, np.int64), np.zeros((0, size), np.int64)


def _packed(numbers: np.ndarray) -> list[bytes]:
    small = np.abs(numbers).max(1) < 2**15
    return [row.astype("<i2" if s else "<i8").tobytes() for row, s in zip(numbers, small)]


def _unpacked(column: pa.Array, size: int) -> np.ndarray:
    rows = column.to_pylist()
    return np.array([np.frombuffer(r, "<i2" if len(r) == 2 * size else "<i8") for r in rows], np.int64).reshape(-1, size)


def exact_products(numbers: np.ndarray) -> np.ndarray:
    """Sums over all rows of the products of each two columns, as Python integers."""
    most = int(np.abs(numbers).max(initial=0))
    if most * most * len(numbers) < 2**53:
        # Doubles hold every sum exactly.
        found = numbers.astype(float)
        return (found.T @ found).astype(np.int64).astype(object)
    found = numbers.astype(object)
    return found.T @ found


def _summed(fit: DataFrame, size: int, of: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """Add up what ``of`` returns for slices of the fit list; each task sends one row for each entry."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                now = of(_unpacked(batch.column(0), size)).ravel()
                total = now if total is None else total + now
        if total is not None:
            values = pa.array(total) if kind == "double" else pa.array([Decimal(int(x)) for x in total], pa.decimal128(38, 0))
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), values], ["place", "value"])

    sums = fit.mapInArrow(run, f"place long, value {kind}").groupBy("place").agg(F.sum("value").alias("value"))
    found = sums.orderBy("place").collect()
    return np.array([r.value if kind == "double" else int(r.value) for r in found], float if kind == "double" else object)


def whiten(
    rows: DataFrame, components: int = COMPONENTS, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """Each vector's place along the strongest components of all, in standard deviations.

    Returns one row per usable input row and component:

    - ``id_col``, ``component`` (from 1, strongest first)
    - ``n``: number of distinct vectors that the components are fitted to
    - ``deviation``: squared distance of the whole-number vector from their mean, times the square of ``n``
      (null if it doesn't fit into a long)
    - ``whitened``: the place
    - ``explained``: share of the total variance that the component has
    - ``identity_error``: largest difference between the covariance of the fitted places and the identity

    Left out are null and empty vectors, those with a null or non-finite entry or one beyond a few
    thousand million, and those of another length than most. A repeated vector counts once in the fit
    but every row is returned, also those without an id. There are fewer components where
    the vectors vary in fewer directions, and no rows where all are equal.
    """
    spark = rows.sparkSession
    checkpoint_root(spark)
    rows = rows.select(F.col(id_col), F.col(vector_col).alias("_vector"))
    fields = [StructField(id_col, rows.schema[id_col].dataType)]
    schema = StructType(fields + StructType.fromDDL(
        "component int, n long, deviation long, whitened double, explained double, identity_error double").fields)
    common = rows.where("size(_vector) > 0").groupBy(F.size("_vector").alias("size")).count().orderBy(
        F.desc("count"), "size").first()
    if common is None:
        return spark.createDataFrame([], schema)
    size = common["size"]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, numbers = whole_numbers(batch.column(0), size)
            yield pa.RecordBatch.from_arrays([pa.array(_packed(numbers), pa.binary())], ["numbers"])

    fit = rows.select("_vector").mapInArrow(pack, "numbers binary").distinct().checkpoint()
    n = fit.count()
    if n == 0:
        return spark.createDataFrame([], schema)
    sums = _summed(fit, size, lambda x: np.append(exact_products(x), x.sum(0).astype(object)), "decimal(38,0)")
    total = sums[size * size:]
    # The covariance times the square of n, a matrix of whole numbers.
    scatter = n * sums[: size * size].reshape(size, size) - np.outer(total, total)
    if not scatter.trace():
        return spark.createDataFrame([], schema)
    roots = greatest_roots(characteristic_polynomial(spark, scatter), components)
    axes = null_vectors(scatter, roots)
    scale = np.sqrt(np.array([float(r) for r in roots]))
    explained = [float(r / Decimal(int(scatter.trace()))) for r in roots]

    def places(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        most = n * int(np.abs(numbers).max(initial=0)) + max(abs(int(t)) for t in total)
        deviations = n * numbers - total.astype(np.int64) if most < 2**62 else n * numbers.astype(object) - total
        return deviations, deviations.astype(float) @ axes.T / scale

    def products(numbers: np.ndarray) -> np.ndarray:
        found = places(numbers)[1]
        return np.append(found.T @ found, found.sum(0))

    k = len(roots)
    spread = _summed(fit, size, products, "double") / n
    centred = spread[: k * k].reshape(k, k) - np.outer(spread[k * k:], spread[k * k:])
    error = float(np.abs(centred - np.eye(k)).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            index, numbers = whole_numbers(batch.column(1), size)
            if not len(index):
                continue
            deviations, found = places(numbers)
            if size * int(np.abs(deviations).max()) ** 2 < 2**63:
                squares = pa.array((deviations * deviations).sum(1).astype(np.int64))
            else:
                exact = (deviations.astype(object) ** 2).sum(1)
                squares = pa.array([int(x) if x < 2**63 else None for x in exact], pa.int64())
            each = pa.array(np.repeat(np.arange(len(index)), k))
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(index)).take(each), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(index))),
                pa.array(np.full(len(each), n)), squares.take(each), pa.array(found.ravel()),
                pa.array(np.tile(explained, len(index))), pa.array(np.full(len(each), error)),
            ], schema.fieldNames())

    return rows.mapInArrow(project, schema)


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every embedding along the four strongest components."""
    return whiten(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))

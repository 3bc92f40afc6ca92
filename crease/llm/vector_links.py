"""Find near copies among embedding vectors with the same label.

1. Each vector gets two binary codes: the signs of its coordinates after random
   rotations, with a correction factor that makes the inner product of one
   vector's first code and another's second an unbiased estimate of their cosine.
2. It is dealt to the cells of the random directions nearest to it. How many
   follows from the wanted recall at the threshold. Only codes are shuffled.
3. Within a cell, pairs whose confidence interval reaches the threshold make a
   graph of candidates, whose components are the groups to look at.
4. Within a group every pair's cosine is computed again from the vectors
   themselves, in double precision. Large cells and groups are cut into blocks
   that are compared pair by pair, and no pair of vectors ever becomes a row.

Equal vectors are one class from the start and compared once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.config import checkpoint_root
from crease.llm.arrays import finite_vectors, sorted_groups
from crease.llm.components import connected_components
from crease.llm.pairs import compare_blocks
from crease.llm.skew import in_blocks, join_hot

THRESHOLD = 0.93
RECALL = 0.995
# Least number of bits of a code. Short vectors are rotated several times.
CODE_BITS = 128
# Half the width of the confidence interval, in standard deviations.
DEVIATIONS = 4.0
# Cells are two for each square root of the vectors: finding a cell and comparing within it then cost alike.
CELLS = 2.0
# Vectors of a cell or group that one task compares with as many others.
BLOCK_VECTORS = 16_384
STRIP = 512


@lru_cache
def rotations(size: int) -> np.ndarray:
    """Two stacks of random rotations for vectors of this size, one for each code."""
    numbers = np.random.default_rng(7_001)
    turns = -(-CODE_BITS // size)
    return np.stack([
        np.concatenate([np.linalg.qr(numbers.normal(size=(size, size)))[0] for _ in range(turns)]) for _ in range(2)
    ]).astype(np.float32)


@lru_cache
def directions(size: int, cells: int) -> np.ndarray:
    """One random unit vector for each cell."""
    found = np.random.default_rng(7_002).normal(size=(cells, size)).astype(np.float32)
    return found / np.linalg.norm(found, axis=1, keepdims=True)


def nearest_cells(vectors: np.ndarray, cells: int, count: int) -> np.ndarray:
    """The ``count`` cells nearest to each vector, nearest first."""
    out = []
    for at in range(0, len(vectors), STRIP):
        near = vectors[at:at + STRIP].astype(np.float32) @ directions(vectors.shape[1], cells).T
        best = np.argpartition(-near, min(count, cells) - 1, axis=1)[:, :count]
        out.append(np.take_along_axis(best, np.argsort(-np.take_along_axis(near, best, 1), axis=1), 1))
    return np.concatenate(out)


@lru_cache
def cells_for_recall(size: int, cells: int, threshold: float, recall: float) -> int:
    """In how many nearest cells a vector must be so that pairs at the threshold share one with chance ``recall``.

    Measured on random pairs of vectors with exactly this cosine.
    """
    if size == 1 or cells == 1:
        return 1
    numbers = np.random.default_rng(7_003)
    left, side = numbers.normal(size=(2, 2000, size))
    left /= np.linalg.norm(left, axis=1, keepdims=True)
    side -= (side * left).sum(1, keepdims=True) * left
    side /= np.linalg.norm(side, axis=1, keepdims=True)
    most = min(cells, 32)
    a = nearest_cells(left, cells, most)
    b = nearest_cells(threshold * left + np.sqrt(1 - threshold**2) * side, cells, most)
    shared = a[:, :, None] == b[:, None, :]
    for count in range(1, most):
        if shared[:, :count, :count].any((1, 2)).mean() >= recall:
            return count
    return most


def encode(vectors: np.ndarray) -> list[bytes]:
    """For each unit vector two correction factors and two codes."""
    packed = []
    for turned in rotations(vectors.shape[1]):
        signs = np.where(vectors @ turned.T >= 0, np.float32(1), np.float32(-1))
        factors = 1 / ((signs @ turned) * vectors).sum(1)
        packed.append((factors.astype(np.float32)[:, None].view(np.uint8), np.packbits(signs > 0, axis=1)))
    (f, a), (g, b) = packed
    return [row.tobytes() for row in np.concatenate([f, g, a, b], axis=1)]


def decode(codes: list[bytes], size: int) -> np.ndarray:
    """The two approximate vectors that each code stands for, as an array of (2, codes, size)."""
    rows = np.frombuffer(b"".join(codes), np.uint8).reshape(len(codes), -1)
    factors = rows[:, :8].copy().view(np.float32)
    turns = rotations(size)
    bits = np.unpackbits(rows[:, 8:].reshape(len(codes), 2, -1), axis=2, count=turns.shape[1])
    return np.stack([(bits[:, i] * np.float32(2) - 1) @ turns[i] * factors[:, i: i + 1] for i in range(2)])


def possible_links(left: np.ndarray, right: np.ndarray, threshold: float) -> np.ndarray:
    """Which pairs may have a cosine of at least ``threshold``, by the interval around its estimate."""
    estimate = (left[0] @ right[1].T + left[1] @ right[0].T) / 2

    def variance(decoded: np.ndarray) -> np.ndarray:
        # What the code adds to the vector is at right angles to it.
        error = np.maximum((decoded**2).sum(2) - 1, 0)
        return (error * (1 - threshold**2) + error**2 / 2).sum(0) / (4 * max(1, decoded.shape[2] - 1))

    short = np.maximum(threshold - estimate, 0)
    return short * short <= DEVIATIONS**2 * (variance(left)[:, None] + variance(right)[None])


def _candidates(threshold: float):
    """Edges between the vectors of a cell that may be near copies."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (_, size, _, low, high), rows in sorted_groups(batches, 5):
            if rows.num_rows == 1:
                continue
            codes = decode(rows["code"].to_pylist(), size)
            groups, _ = compare_blocks(rows["block"].to_numpy(), low, high, np.ones(rows.num_rows),
                                       lambda i, j: possible_links(codes[:, i], codes[:, j], threshold))
            nodes, joined = rows["node"].to_numpy(), np.flatnonzero(groups != np.arange(len(groups)))
            yield pa.RecordBatch.from_arrays([pa.array(nodes[joined]), pa.array(nodes[groups[joined]])], ["a", "b"])

    return run


def _verified(threshold: float):
    """Links between the vectors of a group by their cosine: how many each has, and one vector it is joined to."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (_, low, high), rows in sorted_groups(batches, 3):
            vectors = next(vectors for _, vectors in finite_vectors(rows["vector"].combine_chunks()))
            vectors = _unit(vectors)
            groups, links = compare_blocks(rows["block"].to_numpy(), low, high, rows["copies"].to_numpy().astype(float),
                                           lambda i, j: vectors[i] @ vectors[j].T >= threshold)
            nodes = rows["node"].to_numpy()
            yield pa.RecordBatch.from_arrays(
                [pa.array(nodes), pa.array(links), pa.array(nodes[groups])], ["node", "links", "peer"])

    return run


def _unit(vectors: np.ndarray) -> np.ndarray:
    # Scaled first, so that squares of very large or small entries stay in range.
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _encoded(rows: DataFrame, threshold: float, recall: float, cells: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index, vectors in finite_vectors(batch.column("vector")):
                some = vectors.any(1)
                index, vectors = index[some], _unit(vectors[some])
                if not len(index):
                    continue
                size = vectors.shape[1]
                near = nearest_cells(vectors, cells, cells_for_recall(size, cells, threshold, recall))
                yield pa.RecordBatch.from_arrays([
                    *batch.select(["node", "id"]).take(pa.array(index)).columns,
                    pa.array(np.full(len(index), size, np.int32)), pa.array(encode(vectors.astype(np.float32)), pa.binary()),
                    pa.array(near.astype(np.int32).tolist(), pa.list_(pa.int32())),
                ], ["node", "id", "size", "code", "cells"])

    return rows.select("node", "id", "vector").mapInArrow(
        run, f"node long, id {rows.schema['id'].dataType.simpleString()}, size int, code binary, cells array<int>")


def near_vectors(
    rows: DataFrame,
    threshold: float = THRESHOLD,
    recall: float = RECALL,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """Groups of near copies among vectors with equal labels.

    Returns one row per input row:

    - ``id_col``
    - ``n_links``: number of other rows with the same label and a cosine of at least ``threshold``
    - ``component_id``: least id reachable by links, the row's own included
    - ``kept``: whether that is its own id

    Every link counted is verified; about ``recall`` of those right at the threshold are found, and more of
    closer pairs. Rows without a label, and vectors that are null, empty or zero or hold a null or non-finite
    entry, link with nothing, nor do vectors of different lengths. Rows with equal ids count as separate
    vectors. A row without an id has links, but is never kept and gives no component its id.
    """
    spark = rows.sparkSession
    checkpoint_root(spark)
    rows = rows.select(
        F.xxhash64(F.col(label_col), F.col(vector_col)).alias("node"), F.col(id_col).alias("id"),
        F.col(vector_col).alias("vector"), F.col(label_col).alias("label"))
    labelled = rows.where("label is not null and vector is not null")
    cells = max(1, int(CELLS * labelled.count() ** 0.5))
    encoded = _encoded(labelled, threshold, recall, cells).checkpoint()
    labels = labelled.groupBy("node").agg(F.first("label").alias("label"))
    classes = encoded.groupBy("node").agg(
        F.count("*").alias("copies"), F.min("id").alias("least_id"), F.first("size").alias("size"),
        F.first("code").alias("code"), F.first("cells").alias("cells"),
    ).join(labels, "node").checkpoint()

    placed = classes.select("label", "size", F.explode("cells").alias("cell"), "node", "code")
    order = ["label", "size", "cell", "low", "high"]
    candidates = (
        in_blocks(placed, ["label", "size", "cell"], "node", BLOCK_VECTORS)
        .select(*order, "block", "node", "code")
        .repartition(*order).sortWithinPartitions(*order)
        .mapInArrow(_candidates(threshold), "a long, b long")
    )
    members = connected_components(candidates).join(classes.select("node", "copies"), "node")
    order = ["component", "low", "high"]
    links = (
        in_blocks(
            join_hot(labelled.select("node", "id", "vector"), members, "node", "copies", "id")
            .groupBy("node", "component", "copies").agg(F.first("vector").alias("vector")),
            ["component"], "node", BLOCK_VECTORS)
        .select(*order, "block", "node", "copies", "vector")
        .repartition(*order).sortWithinPartitions(*order)
        .mapInArrow(_verified(threshold), "node long, links long, peer long")
        .checkpoint()
    )
    groups = connected_components(links.select(F.col("node").alias("a"), F.col("peer").alias("b"))).join(
        classes.select("node", "least_id"), "node")
    least = groups.groupBy("component").agg(F.min("least_id").alias("component_id"), F.count("*").alias("members"))
    named = join_hot(groups, least, "component", "members", "node").select("node", "component_id")
    counted = links.groupBy("node").agg(F.sum("links").alias("links"))
    found = (
        classes.select("node", "copies", "least_id").join(named, "node", "left").join(counted, "node", "left")
        .select("node", "copies", F.coalesce("component_id", "least_id").alias("component_id"),
                (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    )
    linked = join_hot(encoded.select("node", "id"), found, "node", "copies", "id").select("id", "n_links", "component_id")
    return linked.unionByName(_without_links(rows)).select(
        F.col("id").alias(id_col), "n_links", "component_id", F.coalesce(F.col("id") == F.col("component_id"), F.lit(False)).alias("kept"))


def _without_links(rows: DataFrame) -> DataFrame:
    """Rows that can't link with any other."""
    kind = rows.schema["vector"].dataType.elementType.typeName()
    bad = F.exists("vector", lambda x: x.isNull() | (F.isnan(x) | (F.abs(x) == float("inf")) if kind in ("float", "double") else F.lit(False)))
    usable = F.col("label").isNotNull() & F.col("vector").isNotNull() & ~bad & F.exists("vector", lambda x: x != 0)
    return rows.where(~F.coalesce(usable, F.lit(False))).select(
        "id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))


def linked_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every embedding with its number of links and its group of near copies."""
    return near_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))

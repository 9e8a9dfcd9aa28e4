"""Approximate nearest neighbours by stable random projections and kd-trees.

A few Gaussian projections map every unit vector to a low-dimensional point. The
squared distance of two points over that of their vectors follows a chi-square
distribution with one degree of freedom per projection. So points are visited in
order of projected distance, their vectors are compared exactly, and the search
ends once a nearer vector would, with the wanted confidence, have shown up already.

Equal vectors are one point that keeps its smallest ids, so a vector that a third of
all rows share costs no more than another. Points are spread over tasks, each of
which indexes a bounded number at a time; queries come in blocks of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from heapq import heappop, heappush
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabforge.session import materialize

PROJECTIONS = 8
CONFIDENCE = 0.95  # that a neighbour nearer than those found would have been visited
LEAF_ROWS, TREE_ROWS = 256, 1 << 15
QUERY_BYTES = 16 << 20  # query vectors that one pass over the points looks for


def chi_square_limit(dims: int, confidence: float) -> float:
    """Value below which a chi-square variable with an even number of degrees of freedom lies with ``confidence``."""
    low, high = 0.0, 100.0 * dims
    for _ in range(100):
        x = (low + high) / 2
        above = math.exp(-x / 2) * sum((x / 2) ** k / math.factorial(k) for k in range(dims // 2))
        low, high = (x, high) if 1 - above < confidence else (low, x)
    return high


def projections(dims: int) -> np.ndarray:
    return np.random.default_rng(11).normal(size=(dims, PROJECTIONS))


class Tree(NamedTuple):
    """A kd-tree over projected points: an inner node is (axis, split, left, right), a leaf (-1, 0, begin, end)."""

    nodes: list[tuple[int, float, int, int]]
    order: np.ndarray


def build_tree(points: np.ndarray) -> Tree:
    """Halve the points at the median of their widest axis until at most :data:`LEAF_ROWS` are left."""
    order, nodes = np.arange(len(points)), [(-1, 0.0, 0, len(points))]
    todo = [0]
    while todo:
        node = todo.pop()
        _, _, begin, end = nodes[node]
        if end - begin <= LEAF_ROWS:
            continue
        own = points[order[begin:end]]
        axis, half = int(np.ptp(own, axis=0).argmax()), (end - begin) // 2
        ranks = np.argpartition(own[:, axis], half)
        order[begin:end] = order[begin:end][ranks]
        nodes[node] = (axis, float(own[ranks[half], axis]), len(nodes), len(nodes) + 1)
        todo += [len(nodes), len(nodes) + 1]
        nodes += [(-1, 0.0, begin, begin + half), (-1, 0.0, begin + half, end)]
    return Tree(nodes, order)


def leaves_by_distance(tree: Tree, point: list[float]) -> Iterator[tuple[float, np.ndarray]]:
    """Leaves in order of the least squared distance that one of their points can have."""
    heap: list[tuple[float, int, list[float]]] = [(0.0, 0, [0.0] * len(point))]
    while heap:
        bound, node, offsets = heappop(heap)
        axis, split, left, right = tree.nodes[node]
        if axis < 0:
            yield bound, tree.order[left:right]
            continue
        gap = point[axis] - split
        near, far = (left, right) if gap < 0 else (right, left)
        beyond = offsets.copy()
        beyond[axis] = gap
        heappush(heap, (bound, near, offsets))
        heappush(heap, (max(bound, bound - offsets[axis] ** 2 + gap * gap), far, beyond))


def cosines(vectors: np.ndarray, norms: np.ndarray, query: np.ndarray, norm: float) -> np.ndarray:
    """Cosines in double precision; equal vectors get equal values wherever they stand."""
    return (vectors * query).sum(axis=1) / (norms * norm)


def search(vectors: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(query, vector, cosine)`` of the ``k`` nearest vectors found for each query."""
    limit, directions = chi_square_limit(PROJECTIONS, CONFIDENCE), projections(vectors.shape[1])
    norms, query_norms = np.sqrt((vectors * vectors).sum(axis=1)), np.sqrt((queries * queries).sum(axis=1))
    tree = build_tree(vectors / norms[:, None] @ directions)
    targets = (queries / query_norms[:, None] @ directions).tolist()
    found = []
    for i, target in enumerate(targets):
        rows, scores = np.zeros(0, np.int64), np.zeros(0)
        for bound, leaf in leaves_by_distance(tree, target):
            # Unit vectors of cosine c are 2 - 2c apart, squared.
            if len(scores) == k and bound > limit * max(0.0, 2 - 2 * scores[-1]):
                break
            rows = np.concatenate([rows, leaf])
            scores = np.concatenate([scores, cosines(vectors[leaf], norms[leaf], queries[i], query_norms[i])])
            best = np.argsort(-scores, kind="stable")[:k]
            rows, scores = rows[best], scores[best]
        found.append((np.full(len(rows), i), rows, scores))
    return tuple(np.concatenate(part) for part in zip(*found))


def matrix(column: pa.Array, dims: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dims)


def tree_search(keys: list, queries: np.ndarray, k: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The nearest points of each query among every :data:`TREE_ROWS` points of a task."""

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def results() -> pa.RecordBatch:
            points = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
            query, row, score = search(matrix(points["vector"], queries.shape[1]), queries, k)
            return pa.RecordBatch.from_arrays([pa.array(keys).take(pa.array(query)), points["ids"].take(pa.array(row)), pa.array(score)], ["key", "ids", "score"])

        for batch in batches:
            for begin in range(0, batch.num_rows, TREE_ROWS):
                held.append(batch.slice(begin, TREE_ROWS))
                if sum(b.num_rows for b in held) >= TREE_ROWS:
                    yield results()
                    held.clear()
        if held:
            yield results()

    return find


def usable(vector: Column) -> Column:
    """Whether a vector has finite components only, and one that isn't zero."""
    number = vector.cast("array<double>")
    odd = F.exists(number, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return ~F.coalesce(odd, F.lit(True)) & F.exists(number, lambda x: x != 0)


def nearest_vectors(table: DataFrame, is_query: Column, k: int = 5, query_bytes: int = QUERY_BYTES) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each query the ``k`` rows of largest cosine found, ties by smaller id.

    ``table`` has vec_id and embedding; ``is_query`` picks the queries by vec_id, and each is compared with all rows but
    its own. Vectors that are NULL, zero or have NULL or non-finite components take no part, nor do those of another
    length than most. Repeated rows count once; other columns are ignored.
    """
    rows = table.filter("vec_id is not null").filter(usable(F.col("embedding")))
    length = rows.groupBy(F.size("embedding").alias("dims")).count().orderBy(F.desc("count"), "dims").first()
    dims = length["dims"] if length else 0
    rows = rows.filter(F.size("embedding") == dims).groupBy("vec_id").agg(F.min("embedding").alias("vector"))
    # Of equal vectors, the k + 1 smallest ids are all that any query can need.
    smallest = rows.withColumn("place", F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))).filter(F.col("place") <= k + 1)
    points = materialize(smallest.groupBy("vector").agg(F.array_sort(F.collect_list("vec_id")).alias("ids")))
    queries = rows.filter(is_query)
    asked = points.join(queries.select("vector").distinct(), "vector", "left_semi").select(F.get("ids", F.lit(0)).alias("key"), "vector")
    blocks = max(1, math.ceil(asked.count() * dims * 8 / query_bytes))
    kind = table.schema["vec_id"].dataType.simpleString()
    nearest = Window.partitionBy("key").orderBy(F.desc("score"), F.get("ids", F.lit(0)))
    found = None
    for block in range(blocks):  # each block's result is written before the next one's vectors are collected
        own = asked.filter(F.pmod(F.xxhash64("key"), F.lit(blocks)) == block).collect()
        vectors = np.array([r["vector"] for r in own], np.float64).reshape(len(own), dims)
        part = points if own else points.limit(0)
        part = part.mapInArrow(tree_search([r["key"] for r in own], vectors, k + 1), f"key {kind}, ids array<{kind}>, score double")
        part = materialize(part.withColumn("place", F.row_number().over(nearest)).filter(F.col("place") <= k + 1).drop("place"))
        found = part if found is None else found.union(part)
    found = found.select("key", "score", F.explode("ids").alias("near"))
    keyed = queries.join(points.select("vector", F.get("ids", F.lit(0)).alias("key")), "vector").select(F.col("vec_id").alias("query_id"), "key")
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "near")
    pairs = keyed.join(found, "key").filter(F.col("near") != F.col("query_id"))
    return pairs.withColumn("rank", F.row_number().over(ranked)).filter(F.col("rank") <= k).select("query_id", "rank", F.col("near").alias("vec_id"), "score")

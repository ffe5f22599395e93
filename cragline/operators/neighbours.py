"""Nearest neighbours among many vectors, by a forest of random splits.

Each tree cuts the vectors in two again and again, at the median along the
line between two random vectors, so near ones mostly stay together. The upper
cuts are learnt from a bounded sample and deal all vectors out to groups of
about ``GROUP`` rows; a task cuts its group further, in several ways, and
compares the vectors of each small block with one another. What one cut
separates another keeps together, and the best neighbours over all are returned.

Only the upper cuts move vectors. A task keeps the best of all its own cuts, so
further ones find more neighbours without sending more.

Cuts go by the median and equal vectors are dealt to both sides, so no group
outgrows the others however the vectors cluster.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Ways to deal the vectors out to groups, and to cut each group into blocks.
TREES = 3
CUTS = 4
#: Ways to cut vectors that fit into one group; each is a task of its own.
SINGLE_CUTS = 8
GROUP = 40_000
BLOCK = 500
#: Vectors from which the upper cuts are learnt, whatever the input.
SAMPLE = 50_000


def _cut(vectors: np.ndarray, random: np.random.Generator) -> tuple[np.ndarray, float]:
    """A direction and the median of the vectors along it."""
    a, b = vectors[random.integers(0, len(vectors), 2)]
    direction = a - b
    if not direction.any():
        direction = random.normal(size=vectors.shape[1])
    return direction, float(np.median(vectors @ direction))


def _upper_cuts(sample: np.ndarray, depth: int, random: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Directions and medians of a full tree; the children of node ``i`` are
    ``2 * i + 1`` and ``2 * i + 2``."""
    nodes = (1 << depth) - 1
    directions, medians = np.zeros((nodes, sample.shape[1])), np.zeros(nodes)
    parts = [sample]
    for i in range(nodes):
        part = parts[i]
        if len(part):
            directions[i], medians[i] = _cut(part, random)
        right = part @ directions[i] > medians[i]
        parts += [part[~right], part[right]]
        parts[i] = sample[:0]
    return directions, medians


def _matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1).astype(np.float64)


def _blocks(vectors: np.ndarray, size: int, random: np.random.Generator) -> Iterator[np.ndarray]:
    waiting = [np.arange(len(vectors))]
    while waiting:
        rows = waiting.pop()
        if len(rows) <= size:
            yield rows
            continue
        direction, _ = _cut(vectors[rows], random)
        order = np.argsort(vectors[rows] @ direction, kind="stable")
        waiting += [rows[order[: len(rows) // 2]], rows[order[len(rows) // 2 :]]]


def nearest_in_block(vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """For each vector the places of its ``k`` nearest others, and their
    squared distances."""
    k = min(k, len(vectors) - 1)
    squares = (vectors**2).sum(axis=1)
    distance = squares[:, None] + squares[None] - 2 * vectors @ vectors.T
    np.fill_diagonal(distance, np.inf)
    near = np.argpartition(distance, k - 1, axis=1)[:, :k] if k > 0 else np.zeros((len(vectors), 0), np.int64)
    # Taken from the differences, a distance is the same in every tree.
    return near, ((vectors[:, None] - vectors[near]) ** 2).sum(axis=2)


def _best(near: np.ndarray, distance: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """In each row the ``k`` nearest different neighbours, the missing last."""
    order = np.lexsort((near, distance), axis=1)
    near, distance = np.take_along_axis(near, order, 1), np.take_along_axis(distance, order, 1)
    # A neighbour found again has the same distance, so it comes next.
    distance[:, 1:][near[:, 1:] == near[:, :-1]] = np.inf
    order = np.argsort(distance, axis=1, kind="stable")[:, :k]
    return np.take_along_axis(near, order, 1), np.take_along_axis(distance, order, 1)


def nearest_neighbours(
    points: DataFrame,
    k: int,
    trees: int = TREES,
    cuts: int = CUTS,
    single_cuts: int = SINGLE_CUTS,
    group: int = GROUP,
    block: int = BLOCK,
    sample: int = SAMPLE,
) -> DataFrame:
    """``points(id bigint, vector array<double>)`` -> ``id``, ``place`` (from
    1), ``neighbour`` and ``distance`` for the ``k`` nearest others found.

    The result is approximate: more ``trees``, ``cuts`` or larger blocks find
    more of the true neighbours. Ids must be unique, vectors of one length and
    finite.
    """
    drawn = [row.vector for row in points.orderBy(F.xxhash64("id"), "id").limit(sample).select("vector").collect()]
    depth = max(0, (points.count() - 1) // group).bit_length()
    # Enough sampled vectors on either side of the lowest cuts.
    depth = min(depth, max(0, (len(drawn) // 16).bit_length() - 1))
    if depth == 0:
        trees, cuts = single_cuts, 1
    random = np.random.default_rng(1)
    drawn = np.array(drawn or [[0.0]], np.float64)
    forest = [_upper_cuts(drawn, depth, random) for _ in range(trees)]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _matrix(batch.column(1))
            coin = batch.column(2).to_numpy()
            for tree, (directions, medians) in enumerate(forest):
                node = np.zeros(len(vectors), np.int64)
                for level in range(depth):
                    along = np.einsum("ij,ij->i", vectors, directions[node]) - medians[node]
                    right = np.where(along == 0, coin >> (tree + level) & 1, along > 0)
                    node = 2 * node + 1 + right
                columns = [pa.array(np.full(len(node), tree)), pa.array(node), *batch.columns[:2]]
                yield pa.RecordBatch.from_arrays(columns, names=["tree", "node", "id", "vector"])

    def search(rows: pa.Table) -> pa.Table:
        vectors, ids = _matrix(rows["vector"]), rows["id"].to_numpy()
        order = np.argsort(ids)
        vectors, ids = vectors[order], ids[order]
        near, distance = np.full((len(ids), cuts * k), -1), np.full((len(ids), cuts * k), np.inf)
        for cut in range(cuts):
            for part in _blocks(vectors, block, np.random.default_rng(rows["tree"][0].as_py() * cuts + cut)):
                places, apart = nearest_in_block(vectors[part], k)
                columns = slice(cut * k, cut * k + places.shape[1])
                near[part, columns], distance[part, columns] = part[places], apart
        near, distance = _best(near, distance, k)
        found = np.isfinite(distance)
        ends = np.concatenate([[0], found.sum(axis=1).cumsum()]).astype(np.int32)
        lists = [pa.ListArray.from_arrays(ends, pa.array(values)) for values in (distance[found], ids[near[found]])]
        return pa.Table.from_arrays([pa.array(ids), *lists], names=["id", "distance", "neighbour"])

    coins = points.select("id", "vector", F.xxhash64("id", F.lit(2)).alias("coin"))
    dealt = coins.mapInArrow(deal, "tree bigint, node bigint, id bigint, vector array<double>")
    found = dealt.groupBy("tree", "node").applyInArrow(search, "id bigint, distance array<double>, neighbour array<bigint>")
    lists = found.groupBy("id").agg(F.collect_list(F.struct("distance", "neighbour")).alias("lists"))
    near = F.flatten(F.transform("lists", lambda l: F.arrays_zip(l.distance.alias("distance"), l.neighbour.alias("neighbour"))))
    best = lists.select("id", F.slice(F.array_sort(F.array_distinct(near)), 1, k).alias("best"))
    placed = best.select("id", F.posexplode("best").alias("at", "near"))
    return placed.select("id", (F.col("at") + 1).alias("place"), "near.neighbour", F.sqrt("near.distance").alias("distance"))

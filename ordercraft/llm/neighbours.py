"""Nearest vectors by cosine, found through a few stable projections.

Unit vectors are projected on a few random Gaussian directions.  The squared projected
distance of two vectors, divided by their squared distance, then follows a chi-square
distribution.  Each block of vectors keeps its projections in a kd-tree.  A query visits
the tree's leaves from the nearest on and compares the original vectors there, until a
vector closer than its best few so far would lie beyond the next leaf with high
probability.  Queries meet every block, in blocks of their own.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordercraft.sources.tables import read_table

from .numbering import stored

PROJECTIONS = 8
LEAF = 64


def chi_square_limit(confidence: float, degrees: int = PROJECTIONS) -> float:
    """The value that an even-degree chi-square variable stays below with ``confidence``."""
    low, high = 0.0, 1000.0
    for _ in range(60):
        middle = (low + high) / 2
        beyond = math.exp(-middle / 2) * sum((middle / 2) ** i / math.factorial(i)
                                             for i in range(degrees // 2))
        low, high = (middle, high) if beyond > 1 - confidence else (low, middle)
    return high


def directions(size: int) -> np.ndarray:
    """The projection directions for vectors of ``size`` components."""
    return np.random.RandomState(11).normal(size=(size, PROJECTIONS))


def build_leaves(points: np.ndarray) -> list[np.ndarray]:
    """Split points in halves along the widest side until at most ``LEAF`` are together."""
    leaves, todo = [], [np.arange(len(points))]
    while todo:
        rows = todo.pop()
        if len(rows) <= LEAF:
            leaves.append(rows)
            continue
        side = int(np.argmax(np.ptp(points[rows], axis=0)))
        order = rows[np.argsort(points[rows, side], kind="stable")]
        todo += [order[:len(order) // 2], order[len(order) // 2:]]
    return leaves


def search_block(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
                 k: int, limit: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query position, vector position and cosine of each query's ``k`` best in one block."""
    unit = vectors / np.sqrt(np.square(vectors).sum(1))[:, None]
    asked = queries / np.sqrt(np.square(queries).sum(1))[:, None]
    project = directions(vectors.shape[1])
    points, spots = unit @ project, asked @ project
    leaves = build_leaves(points)
    low = np.array([points[rows].min(0) for rows in leaves])
    high = np.array([points[rows].max(0) for rows in leaves])
    padded = np.full((len(leaves), LEAF), -1)
    for i, rows in enumerate(leaves):
        padded[i, :len(rows)] = rows
    found = []
    for first in range(0, len(queries), 256):
        at = np.arange(first, min(first + 256, len(queries)))
        gaps = np.square(np.maximum(np.maximum(low - spots[at, None], spots[at, None] - high), 0)).sum(2)
        nearest = np.argsort(gaps, axis=1, kind="stable")
        best = np.full((len(at), k), -2.0)
        best_rows = np.full((len(at), k), -1)
        active = np.arange(len(at))
        for step in range(len(leaves)):
            leaf = nearest[active, step]
            farthest = np.maximum(2 - 2 * best[active, -1], 0)
            active = active[gaps[active, leaf] <= limit * farthest]
            if not len(active):
                break
            rows = padded[nearest[active, step]]
            scores = (unit[rows] * asked[at[active], None]).sum(2)
            scores[(rows < 0) | (ids[rows] == query_ids[at[active], None])] = -2
            scores = np.concatenate([best[active], scores], 1)
            rows = np.concatenate([best_rows[active], rows], 1)
            order = np.lexsort((ids[rows], -scores), axis=1)[:, :k]
            best[active] = np.take_along_axis(scores, order, 1)
            best_rows[active] = np.take_along_axis(rows, order, 1)
        query, place = np.nonzero(best > -2)
        found.append((at[query], best_rows[query, place], best[query, place]))
    return tuple(np.concatenate(part) for part in zip(*found))


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    lists = column.combine_chunks()
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1).astype(np.float64)


def _search(left: pa.Table, right: pa.Table, k: int, limit: float) -> pa.Table:
    names = ["query_id", "vec_id", "score"]
    kinds = [pa.int64(), pa.int64(), pa.float64()]
    if not (left.num_rows and right.num_rows):
        return pa.table([pa.array([], t) for t in kinds], names)
    query_ids, ids = left.column("vec_id").to_numpy(), right.column("vec_id").to_numpy()
    query, row, score = search_block(_matrix(left.column("embedding")), query_ids,
                                     _matrix(right.column("embedding")), ids, k, limit)
    return pa.table([pa.array(c, t) for c, t in zip((query_ids[query], ids[row], score), kinds)], names)


def nearest_vectors(vectors: DataFrame, is_query: F.Column, k: int = 5, confidence: float = 0.99,
                    block_rows: int = 4096, query_rows: int = 2048) -> DataFrame:
    """The ``k`` vectors with the largest cosine to each query, among all other rows.

    ``vectors`` needs vec_id and embedding; ``is_query`` marks the query rows.  Null and
    zero vectors, and those that hold nulls or non-finite values, take no part; vectors
    of other lengths than the query's are not compared with it.  Equal scores rank by
    vec_id.  A table without usable vectors gives no rows.

    A true neighbour is missed with a chance of at most 1 - ``confidence``.  A task holds
    ``block_rows`` vectors and ``query_rows`` queries on average, whatever their values.
    Returns query_id, rank (from 1), vec_id and score.
    """
    values = F.col("embedding")
    finite = F.forall(values, lambda v: F.coalesce(F.abs(v.cast("double")) < float("inf"), F.lit(False)))
    usable = stored(
        vectors.select(F.col("vec_id").cast("long"), values.cast("array<double>").alias("embedding"),
                       is_query.alias("is_query"))
        .where(finite & F.exists(values, lambda v: v != 0)).withColumn("size", F.size("embedding")), "vectors")
    counts = usable.agg(F.count(F.lit(1)), F.count_if("is_query")).first()
    blocks, query_blocks = -(-counts[0] // block_rows) or 1, -(-counts[1] // query_rows) or 1
    own = F.xxhash64("vec_id")

    def dealt(rows: DataFrame, mine: str, count: int, other: str, others: int) -> DataFrame:
        return (rows.select("size", F.pmod(own, F.lit(count)).cast("int").alias(mine), "vec_id", "embedding")
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)))))

    keys = ["size", "block", "query_block"]
    asked = dealt(usable.where("is_query"), "query_block", query_blocks, "block", blocks).groupBy(*keys)
    held = dealt(usable, "block", blocks, "query_block", query_blocks).groupBy(*keys)
    found = asked.cogroup(held).applyInArrow(
        partial(_search, k=k, limit=chi_square_limit(confidence)), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def run_nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Search the whole ``embeddings`` table for every fiftieth vector."""
    return nearest_vectors(read_table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0)

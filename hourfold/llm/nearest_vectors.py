"""Exact top-k search by inner product with one KD-tree per shard.

Vectors are dealt into shards by a hash of their id.  Each shard's tree
splits at the median of its widest component and keeps a tight box around
every node.  A search goes to the node with the best bound first and stops
when no bound reaches the k-th score found so far.  Every block of queries
searches one shard first; the k-th scores from there spare it most of the
others.
"""

from __future__ import annotations

import heapq
import math
import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourfold.llm.tables import stored

SHARD_ROWS = 20_000
QUERY_ROWS = 2_000
LEAF_ROWS = 1024


class KdTree:
    """Vectors of whole numbers, searched for the largest inner products.

    Scores are exact while they stay below 2**53.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        order = np.arange(len(ids))
        self.spans: list[tuple[int, int]] = []
        self.children: list[tuple[int, int] | None] = []
        lows, highs = [], []
        waiting = [(0, len(ids), -1, 0)]
        while waiting:
            start, end, parent, side = waiting.pop()
            node = len(self.spans)
            own = vectors[order[start:end]]
            low, high = own.min(axis=0), own.max(axis=0)
            self.spans.append((start, end))
            self.children.append(None)
            lows.append(low)
            highs.append(high)
            if parent >= 0:
                left, right = self.children[parent] or (node, node)
                self.children[parent] = (node, right) if side == 0 else (left, node)
            if end - start > LEAF_ROWS and (high > low).any():
                middle = (end - start) // 2
                split = np.argpartition(own[:, np.argmax(high - low)], middle)
                order[start:end] = order[start:end][split]
                waiting += [(start + middle, end, node, 1), (start, start + middle, node, 0)]
        self.lows, self.highs = np.array(lows), np.array(highs)
        self.ids, self.vectors = ids[order], vectors[order]

    def search(self, ids: np.ndarray, queries: np.ndarray, k: int, floors: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Ids and scores of each query's ``k`` best rows other than itself that reach its floor; ties go to smaller ids."""
        bounds = np.maximum(queries, 0) @ self.highs.T + np.minimum(queries, 0) @ self.lows.T
        for own, query, bound, floor in zip(ids, queries, bounds, floors):
            best_ids, best = np.zeros(0, np.int64), np.zeros(0)
            waiting = [(-bound[0], 0)]
            while waiting and -waiting[0][0] >= floor:
                _, node = heapq.heappop(waiting)
                if self.children[node]:
                    for child in self.children[node]:
                        if bound[child] >= floor:
                            heapq.heappush(waiting, (-bound[child], child))
                    continue
                start, end = self.spans[node]
                scores = self.vectors[start:end] @ query
                good = np.flatnonzero(scores >= floor)
                good = good[self.ids[start:end][good] != own]
                if len(good) == 0:
                    continue
                best_ids = np.append(best_ids, self.ids[start:end][good])
                best = np.append(best, scores[good])
                order = np.lexsort((best_ids, -best))[:k]
                best_ids, best = best_ids[order], best[order]
                if len(best) == k:
                    floor = max(floor, best[-1])
            yield best_ids, best


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().astype(np.float64).reshape(len(column), -1)


def _pack_trees(table: pa.Table) -> pa.Table:
    table = table.combine_chunks()
    tree = KdTree(table["vec_id"].to_numpy(), _matrix(table["vector"].combine_chunks()))
    return pa.table({"shard": table["shard"][:1], "tree": pa.array([pickle.dumps(tree)], pa.binary())})


def _pack_queries(table: pa.Table) -> pa.Table:
    table = table.combine_chunks()
    block = (table["vec_id"].to_numpy(), _matrix(table["vector"].combine_chunks()), table["floor"].to_numpy())
    return pa.table({"block": table["block"][:1], "queries": pa.array([pickle.dumps(block)], pa.binary())})


def _searcher(k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tree, block in zip(batch.column("tree"), batch.column("queries")):
                tree, (ids, queries, floors) = pickle.loads(tree.as_py()), pickle.loads(block.as_py())
                found = list(tree.search(ids, queries, k, floors))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.repeat(ids, [len(f[0]) for f in found])),
                        pa.array(np.concatenate([f[0] for f in found])),
                        pa.array(np.concatenate([f[1] for f in found]).astype(np.int64)),
                    ],
                    ["query_id", "vec_id", "score"],
                )

    return search


def whole_vectors(vectors: DataFrame, scale: int = 64) -> DataFrame:
    """Components as floor(``scale`` * x); vectors that are null or hold a null or non-finite component are left out."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(finite & (F.size("embedding") > 0)).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector")
    )


def top_k(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The ``k`` vectors (``vec_id``, ``vector``) with the highest inner product for every row that ``is_query`` marks.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``.  A row
    is never its own neighbour; ties go to the smaller vec_id; a query with
    fewer than ``k`` others gets all.  Vectors of another length than the
    most frequent one take no part.  Rows that repeat a query ask once; as
    neighbours, repeated rows count each.  An empty table gives an empty result.
    """
    vectors = vectors.select("vec_id", "vector")
    sizes = vectors.groupBy(F.size("vector").alias("size")).agg(F.count("*").alias("n"), F.count_if(is_query).alias("q"))
    common = sizes.orderBy(F.desc("n"), "size").first()
    size, rows, queries = (common["size"], common["n"], common["q"]) if common else (0, 0, 0)
    shards, blocks = math.ceil(rows / SHARD_ROWS) or 1, math.ceil(queries / QUERY_ROWS) or 1
    vectors = vectors.where(F.size("vector") == size)
    trees = stored(
        vectors.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int"))
        .groupBy("shard").applyInArrow(_pack_trees, "shard int, tree binary"),
        "trees",
    )
    # A repeated query is searched once, or its neighbours would fill the ranks twice.
    asked = vectors.where(is_query).dropDuplicates().withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
    home = F.col("block") % shards
    first = _search(trees, asked.withColumn("floor", F.lit(float("-inf"))), home == F.col("shard"), shards, k)
    if shards == 1:
        return _ranked(first, k)
    first = stored(first, "first-shard")
    floors = first.groupBy(F.col("query_id").alias("vec_id")).agg(F.min("score").alias("least"), F.count("*").alias("n"))
    floor = F.when(F.col("n") >= k, F.col("least").cast("double")).otherwise(float("-inf"))
    bounded = asked.join(floors, "vec_id", "left").select("vec_id", "vector", "block", F.coalesce(floor, F.lit(float("-inf"))).alias("floor"))
    return _ranked(first.union(_search(trees, bounded, home != F.col("shard"), shards, k)), k)


def _search(trees: DataFrame, asked: DataFrame, where: Column, shards: int, k: int) -> DataFrame:
    """Search every block of queries in the shards that ``where`` selects for it."""
    blocks = asked.groupBy("block").applyInArrow(_pack_queries, "block int, queries binary")
    tasks = blocks.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))).where(where)
    return tasks.join(trees, "shard").select("tree", "queries").mapInArrow(_searcher(k), "query_id long, vec_id long, score long")


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

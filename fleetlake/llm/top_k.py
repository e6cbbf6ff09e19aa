"""Exact search for the largest inner products, with a KD-tree per shard."""

from __future__ import annotations

from heapq import heappop, heappush, heapreplace
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARD_ROWS = 8192
LEAF_ROWS = 128
#: Queries that a shard's tree takes at a time.
QUERY_ROWS = 1024
SCALE = 1024


def whole_vector(vector: Column, scale: int = SCALE) -> Column:
    """floor(scale * x) of each component; NULL for a vector with a missing or non-finite one."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


class KdTree:
    """Points split at the median of their widest side until few are left, with tight boxes."""

    def __init__(self, points: np.ndarray) -> None:
        self.points, self.order = points, np.arange(len(points))
        self.nodes: list[tuple[int, int, int]] = []  # start, end, place of the first child (0: a leaf)
        low, high, open_ = [], [], [(0, len(points))]
        for start, end in open_:
            rows = self.order[start:end]
            low.append(points[rows].min(axis=0))
            high.append(points[rows].max(axis=0))
            if end - start <= LEAF_ROWS:
                self.nodes.append((start, end, 0))
                continue
            side, middle = int(np.argmax(high[-1] - low[-1])), (end - start) // 2
            self.order[start:end] = rows[np.argpartition(points[rows, side], middle)]
            self.nodes.append((start, end, len(open_)))
            open_ += [(start, start + middle), (start + middle, end)]
        self.low, self.high = np.array(low), np.array(high)

    def search(self, queries: np.ndarray, own: np.ndarray, ids: np.ndarray, k: int,
               known: np.ndarray) -> list[list[tuple[float, int]]]:
        """For each query the best (score, -id) of the points, at most ``k``, leaving out its own id.

        Nodes are opened by the most that any point of their box can score. The search ends
        where that is below the k-th score found, here or before (``known``).
        """
        most = np.maximum(queries, 0) @ self.high.T + np.minimum(queries, 0) @ self.low.T
        found = []
        for q, bounds, me, floor in zip(queries, most, own.tolist(), known.tolist(), strict=True):
            best: list[tuple[float, int]] = []
            heap = [(-bounds[0], 0)]
            while heap and -heap[0][0] >= floor:
                start, end, child = self.nodes[heappop(heap)[1]]
                if child:
                    for c in (child, child + 1):
                        heappush(heap, (-bounds[c], c))
                    continue
                rows = self.order[start:end]
                scores = self.points[rows] @ q
                near = scores >= floor
                for score, i in zip(scores[near].tolist(), ids[rows[near]].tolist(), strict=True):
                    if i == me:
                        continue
                    if len(best) < k:
                        heappush(best, (score, -i))
                    elif (score, -i) > best[0]:
                        heapreplace(best, (score, -i))
                if len(best) == k:
                    floor = max(floor, best[0][0])
            found.append(best)
        return found


def _matrix(column: pa.ChunkedArray, rows: int) -> np.ndarray:
    """Doubles where they hold every inner product exactly, else whole numbers."""
    flat = column.combine_chunks().flatten().to_numpy().reshape(rows, -1)
    most = float(np.abs(flat.astype(float)).max(initial=0))
    return flat.astype(np.float64) if most ** 2 * flat.shape[1] < 2 ** 52 else flat


FOUND = "query_id bigint, vec_id bigint, score bigint"


def top_inner_products(points: DataFrame, is_query: Column, k: int, *, vec_id: str = "vec_id",
                       vector: str = "vector") -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` best other points of each point that is a query.

    ``vector`` holds whole numbers. Points are dealt to shards, each with its own tree. A query
    first searches its own shard; the k-th score found there then bounds its search in the others.
    Ties go to the lesser id. Ids are taken as unique: a repeated row counts once, and of several
    vectors under one id the greatest stands. Points without an id or vector take no part. Only
    vectors of equal length are compared.
    """
    slim = (points.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(vector).alias("vector"), is_query.alias("asks"))
            .where("vec_id is not null and size(vector) > 0")
            .groupBy("vec_id").agg(F.max("vector").alias("vector"), F.max("asks").alias("asks")))
    shards = ceil(slim.count() / SHARD_ROWS) or 1
    length = F.size("vector")
    dealt = slim.withColumns({"length": length, "shard": F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int")})

    def own_shard(rows: pa.Table) -> pa.Table:
        queries = rows.filter(rows["asks"])
        floors = np.full(len(queries), -np.inf)
        if len(queries):
            found = KdTree(_matrix(rows["vector"], len(rows))).search(
                _matrix(queries["vector"], len(queries)), queries["vec_id"].to_numpy(), rows["vec_id"].to_numpy(),
                k, floors)
            floors = np.array([min(f)[0] if len(f) == k else -np.inf for f in found])
        return queries.select(["vec_id", "vector", "length"]).append_column("floor", pa.array(floors, pa.float64()))

    def all_shards(rows: pa.Table, queries: pa.Table) -> pa.Table:
        out: list[tuple[int, int, int]] = []
        if len(rows) and len(queries):
            ids, tree = rows["vec_id"].to_numpy(), KdTree(_matrix(rows["vector"], len(rows)))
            for at in range(0, len(queries), QUERY_ROWS):
                part = queries.slice(at, QUERY_ROWS)
                own = part["vec_id"].to_numpy()
                found = tree.search(_matrix(part["vector"], len(part)), own, ids, k, part["floor"].to_numpy())
                out += [(q, -i, int(s)) for q, best in zip(own.tolist(), found, strict=True) for s, i in best]
        columns = zip(*out, strict=True) if out else ([], [], [])
        return pa.table({n: pa.array(c, pa.int64()) for n, c in zip(("query_id", "vec_id", "score"), columns, strict=True)})

    asked = dealt.groupBy("length", "shard").applyInArrow(
        own_shard, "vec_id bigint, vector array<bigint>, length int, floor double")
    everywhere = asked.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    found = (dealt.groupBy("length", "shard").cogroup(everywhere.groupBy("length", "shard"))
             .applyInArrow(all_shards, FOUND))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))

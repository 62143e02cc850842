"""Nearest vectors by an inverted multi-index.

Vectors are cut in two halves, and each half is quantised by its own few centroids. A pair of
centroids is a cell. For a query, cells are visited by the sum of both halves' distances, taken
from a heap, until they hold enough vectors; those are then ranked by their true distance."""

from __future__ import annotations

import heapq
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightwx.llm.common import read_table, stored
from flightwx.sources.tables import prepare_session

#: Vectors that the centroids are fitted to, at most; all vectors are indexed.
SAMPLE = 20_000
#: Centroids of each half, at most, and the share of all vectors that is ranked for each query.
#: The share suits vectors without clusters; clustered ones need far less for the same recall.
#: Small tables have at least LEAST vectors ranked.
CENTROIDS, SHARE, LEAST = 128, 0.35, 5000
#: Vectors of neighbouring cells that are ranked together, about.
BLOCK = 4096


def fit_centroids(points: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """k-means from ``k`` of the points."""
    centres = points[np.linspace(0, len(points) - 1, k).astype(int)].copy()
    for _ in range(rounds):
        near = nearest_order(points, centres)[0]
        total = np.zeros_like(centres)
        np.add.at(total, near, points)
        n = np.bincount(near, minlength=k)
        centres[n > 0] = total[n > 0] / n[n > 0, None]
    return centres


def nearest_order(points: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centre of each point, and all squared distances."""
    d = (points**2).sum(1)[:, None] + (centres**2).sum(1) - 2 * points @ centres.T
    return d.argmin(1), d


def visit(first: np.ndarray, second: np.ndarray, counts: np.ndarray, reach: int) -> list[int]:
    """Cells by the sum of their distances until they hold ``reach`` vectors. first, second: a
    query's distances to the centroids of each half; counts: vectors of each cell."""
    a, b = np.argsort(first, kind="stable"), np.argsort(second, kind="stable")
    near, far = first[a].tolist(), second[b].tolist()
    cells = a[:, None] * len(b) + b
    held, cells = counts[cells].tolist(), cells.tolist()
    heap, out, total = [(near[0] + far[0], 0, 0)], [], 0
    while heap and total < reach:
        _, i, j = heapq.heappop(heap)
        if held[i][j]:
            out.append(cells[i][j])
            total += held[i][j]
        if j + 1 < len(far):
            heapq.heappush(heap, (near[i] + far[j + 1], i, j + 1))
        if not j and i + 1 < len(near):  # each centroid of the first half enters with its best partner
            heapq.heappush(heap, (near[i + 1] + far[0], i + 1, 0))
    return out


def matrix(column: pa.Array) -> np.ndarray:
    return np.array(column.to_pylist(), float)


def usable(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """Distinct (``id``, ``v``) rows whose vector is neither null nor zero, has only finite
    components, and has the most common length."""
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("v")).where(
        F.col("id").isNotNull() & F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0))
    common = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    return rows.where(F.size("v") == (common["n"] if common else 0)).distinct()


def nearest(vectors: DataFrame, is_query, k: int = 10, id_column: str = "vec_id", vector_column: str = "embedding", share: float = SHARE) -> DataFrame:
    """The ``k`` nearest rows found for each row where ``is_query`` (on column ``id``) holds:
    ``query_id``, ``rank`` from 1, ``id`` and ``score``, the Euclidean distance. Ties go to the
    smaller id. Every usable row is indexed; repeated rows count once, and rows with the query's id
    aren't its neighbours. If an id has several vectors, the smallest is the query. No usable row: no result.

    Equal vectors count as one in a cell, and only the ``k + 1`` smallest of their ids are kept
    there, since no query can have more of them among its ``k`` nearest."""
    spark = vectors.sparkSession
    rows = usable(vectors, id_column, vector_column)
    queries = rows.where(is_query).groupBy("id").agg(F.min("v").alias("v"))
    rows = stored(rows.withColumn("place", F.row_number().over(Window.partitionBy("v").orderBy("id"))).where(F.col("place") <= k + 1), "vectors")
    n = rows.where("place = 1").count()
    if not n:
        return spark.createDataFrame([], "query_id long, rank int, id long, score double")
    sample = np.array([r["v"] for r in rows.where("place = 1").orderBy(F.xxhash64("v"), "v").limit(SAMPLE).select("v").collect()], float)
    half = sample.shape[1] // 2
    size = min(math.isqrt(n), len(sample), CENTROIDS)
    centres = [fit_centroids(x, size) for x in (sample[:, :half], sample[:, half:])]

    @F.arrow_udf("int")
    def cell_of(v: pa.Array) -> pa.Array:
        x = matrix(v)
        return pa.array((nearest_order(x[:, :half], centres[0])[0] * size + nearest_order(x[:, half:], centres[1])[0]).astype(np.int32))

    indexed = stored(rows.withColumn("cell", cell_of("v")), "multi-index")
    counts = np.zeros(size * size, np.int64)
    for cell, held in indexed.where("place = 1").groupBy("cell").count().collect():  # at most CENTROIDS**2 cells
        counts[cell] = held
    # Cells in a row make up a block; a cell that is larger takes several, and its queries go to each.
    ends = np.cumsum(counts)
    first, last = (ends - counts) // BLOCK, np.maximum(ends - 1, ends - counts) // BLOCK

    @F.arrow_udf("int")
    def block_of(cell: pa.Array, pick: pa.Array) -> pa.Array:
        c = cell.to_numpy()
        return pa.array((first[c] + pick.to_numpy() % (last[c] - first[c] + 1)).astype(np.int32))

    @F.arrow_udf("array<struct<block:int,cells:array<int>>>")
    def cells_for(v: pa.Array) -> pa.Array:
        x, out = matrix(v), []
        for a, b in zip(nearest_order(x[:, :half], centres[0])[1], nearest_order(x[:, half:], centres[1])[1], strict=True):
            cells = np.array(visit(a, b, counts, max(LEAST, math.ceil(share * n))))
            times = last[cells] - first[cells] + 1
            blocks = np.repeat(first[cells] - np.cumsum(times) + times, times) + np.arange(times.sum())
            cells = np.repeat(cells, times)
            out.append([{"block": int(i), "cells": cells[blocks == i]} for i in np.unique(blocks)])
        return pa.array(out, pa.list_(pa.struct([("block", pa.int32()), ("cells", pa.list_(pa.int32()))])))

    def rank(left: pa.Table, right: pa.Table) -> pa.Table:
        out = {"query_id": [], "id": [], "score": []}
        if left.num_rows and right.num_rows:
            ids, cells, x = right.column("id").to_numpy(), right.column("cell").to_numpy(), matrix(right.column("v"))
            for query, q, asked in zip(left.column("id").to_numpy(), matrix(left.column("v")), left.column("cells"), strict=True):
                own = np.flatnonzero(np.isin(cells, asked.values.to_numpy()) & (ids != query))
                score = np.sqrt(((x[own] - q) ** 2).sum(1))
                best = np.lexsort((ids[own], score))[:k]
                out["query_id"] += [query] * len(best)
                out["id"] += ids[own][best].tolist()
                out["score"] += score[best].tolist()
        return pa.table({"query_id": pa.array(out["query_id"], pa.int64()), "id": pa.array(out["id"], pa.int64()), "score": pa.array(out["score"], pa.float64())})

    held = indexed.select(block_of("cell", F.pmod(F.xxhash64("v"), F.lit(1 << 20))).alias("block"), "cell", "id", "v")
    asked = queries.select("id", "v", F.inline(cells_for("v")))
    near = asked.groupBy("block").cogroup(held.groupBy("block")).applyInArrow(rank, "query_id long, id long, score double")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "id"))
    best = near.groupBy("query_id", "id").agg(F.min("score").alias("score"))
    return best.select("query_id", place.alias("rank"), "id", "score").where(F.col("rank") <= k)


def embedding_neighbours(spark, root):
    """For every hundredth vector, its ten nearest others."""
    found = nearest(read_table(prepare_session(spark), root, "embeddings"), F.col("id") % 100 == 0)
    return found.withColumnRenamed("id", "vec_id")

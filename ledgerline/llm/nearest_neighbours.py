"""Exact nearest neighbours by cosine, from blocks of the query-by-candidate matrix.

Candidates and queries are dealt into blocks of bounded size, and each pair of
blocks is one task's work.  There, vectors are rounded to 8-bit integers,
whose product gives every cosine up to a known error.  Only pairs that may
still be among the nearest are computed again in double precision.  Heaps
merge the best of each block pair.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

CANDIDATES_IN_BLOCK = 16_384
QUERIES_IN_BLOCK = 4_096
TILE = 4_096  # candidates multiplied at once


def _usable(vector: Column) -> Column:
    """True for vectors without null or non-finite parts that are not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _rounded(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit parts, their scales, and the length of what rounding changed, of vectors of length 1."""
    scale = np.abs(unit).max(1, keepdims=True) / 127
    parts = np.rint(unit / scale).astype(np.int8)
    return parts, scale[:, 0], np.linalg.norm(unit - parts * scale, axis=1)


def _distinct(vectors: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Different vectors, and the sorted ids that share each."""
    order = np.argsort(ids, kind="stable")
    rows = np.ascontiguousarray(vectors[order]).view([("", vectors.dtype)] * vectors.shape[1])[:, 0]
    _, first, group = np.unique(rows, return_index=True, return_inverse=True)
    by_group = np.argsort(group, kind="stable")
    return vectors[order][first], np.split(ids[order][by_group], np.cumsum(np.bincount(group))[:-1])


def nearest_in_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> Iterator[tuple[int, int, float]]:
    """(query, candidate, cosine) of the k nearest of each query, ties to smaller ids; a query's own id is none."""
    queries, asking = _distinct(queries, query_ids)
    vectors, owners = _distinct(vectors, ids)
    # Of candidates with one vector, only the smallest ids can be returned, and one of them may be the query's own.
    owners = [np.unique(o)[: k + 1] for o in owners]
    many = np.array([len(o) for o in owners])
    query_norms, norms = np.linalg.norm(queries, axis=1), np.linalg.norm(vectors, axis=1)
    q, q_scale, q_lost = _rounded(queries / query_norms[:, None])
    exact_in = np.float32 if 127 * 127 * queries.shape[1] < 2**24 else np.float64  # integer products stay exact
    heaps: list[list[tuple[float, int]]] = [[] for _ in queries]
    for at in range(0, len(vectors), TILE):
        tile = vectors[at : at + TILE]
        v, v_scale, v_lost = _rounded(tile / norms[at : at + TILE, None])
        near = (q.astype(exact_in) @ v.astype(exact_in).T) * q_scale[:, None] * v_scale
        error = q_lost[:, None] * (1 + v_lost) + v_lost + 1e-6
        # The own id may take one place, so k + 1 others must be surely nearer to rule a candidate out.
        sure, wanted = near - error, min(k + 1, len(tile))
        least = np.partition(sure, len(tile) - wanted, axis=1)[:, len(tile) - wanted] if wanted == k + 1 else np.full(len(q), -2.0)
        held = np.array([h[0][0] if len(h) == k + 1 else -2.0 for h in heaps])
        rows, columns = np.nonzero(near + error >= np.maximum(least, held - 1e-12)[:, None])
        cosines = np.empty(len(rows))
        for part in range(0, len(rows), 100_000):
            r, c = rows[part : part + 100_000], columns[part : part + 100_000]
            cosines[part : part + 100_000] = (queries[r] * tile[c]).sum(1) / (query_norms[r] * norms[at + c])
        for r, c, cosine in zip(rows.tolist(), columns.tolist(), cosines.tolist()):
            for owner in owners[at + c][: many[at + c]].tolist():
                item = (cosine, -owner)
                if len(heaps[r]) <= k:
                    heapq.heappush(heaps[r], item)
                elif item > heaps[r][0]:
                    heapq.heapreplace(heaps[r], item)
                else:
                    break
    for heap, askers in zip(heaps, asking):
        best = sorted(heap, reverse=True)
        for query in np.unique(askers).tolist():
            yield from ((query, -owner, cosine) for cosine, owner in [x for x in best if -x[1] != query][:k])


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest rows of every query row by cosine: query_id, rank, vec_id, score.

    All rows are candidates, except those with the query's own id.  Vectors
    that are null, zero or hold null or non-finite parts take no part, nor do
    rows without an id; vectors of different lengths are never compared.
    Repeated rows count once; ties go to the smaller id.
    """
    usable = vectors.select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"), is_query.alias("asks")
    ).filter(F.col("id").isNotNull() & _usable(F.col("vector")))
    usable = usable.withColumn("size", F.size("vector"))
    total, asking = usable.agg(F.count("*"), F.count(F.when(F.col("asks"), 1))).first()
    blocks, query_blocks = max(1, math.ceil(total / CANDIDATES_IN_BLOCK)), max(1, math.ceil(asking / QUERIES_IN_BLOCK))

    dealt = F.xxhash64("id", "vector")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    candidates = usable.select("size", F.pmod(dealt, F.lit(blocks)).cast("int").alias("block"), every(query_blocks).alias("query_block"), "id", "vector")
    queries = usable.filter("asks").select("size", every(blocks).alias("block"), F.pmod(dealt, F.lit(query_blocks)).cast("int").alias("query_block"), "id", "vector")

    def both(left: pa.Table, right: pa.Table) -> pa.Table:
        arrays = []
        if left.num_rows and right.num_rows:
            for side in (left, right):
                flat = side.column("vector").combine_chunks().flatten().to_numpy()
                arrays += [side.column("id").to_numpy(), flat.reshape(side.num_rows, -1)]
        found = list(nearest_in_block(*arrays, k)) if arrays else []
        columns = list(zip(*found)) or [[], [], []]
        return pa.table({"query_id": pa.array(columns[0], pa.int64()), "vec_id": pa.array(columns[1], pa.int64()), "score": pa.array(columns[2], pa.float64())})

    keys = ["size", "block", "query_block"]
    found = queries.groupBy(keys).cogroup(candidates.groupBy(keys)).applyInArrow(both, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    # rows that repeat an id with another vector may bring it twice
    best = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    return best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

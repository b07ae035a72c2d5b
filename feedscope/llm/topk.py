"""Exact top-k search by inner product over an impact-ordered index.

A vector's components are postings: dimension, row and impact (the integer component).
An index block holds the postings of a few thousand vectors, sorted by falling
absolute impact. A search adds the strongest segment of the block to the scores of all
queries, then the next one. What is still to come is bounded for each row by the norm
of its unprocessed components, so a query stops as soon as this bound proves that few
rows can still be among its best. These are scored exactly from their postings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedscope.session import checkpoint_root

BLOCK_ROWS = 4096
#: Rows of the index and queries that one task compares at a time.
SHARD_ROWS, LANE_ROWS = 16_384, 1024
#: A query leaves the scan when at most this share of a block's rows can still be among its best.
FEW = 0.01


def quantised(vectors: DataFrame, id_col: str, vector_col: str, scale: int = 256) -> DataFrame:
    """``vec_id`` and ``impacts``: floor(scale * x) for each component, computed in double.

    Vectors that are null, or hold a null, infinite or not-a-number component, are left out.
    """
    x = F.col(vector_col).cast("array<double>")
    bad = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    return vectors.where(F.col(vector_col).isNotNull() & ~bad) \
        .select(F.col(id_col).alias("vec_id"), F.transform(x, lambda v: F.floor(v * scale).cast("long")).alias("impacts"))


def _matrix(rows: list) -> np.ndarray:
    """Vectors as rows of one matrix; shorter ones end in zeros."""
    out = np.zeros((len(rows), max((len(r) for r in rows), default=0)), np.int64)
    for k, r in enumerate(rows):
        out[k, :len(r)] = r
    return out


def build_index(vectors: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Index blocks of ``vec_id``, ``impacts`` rows: ids, and the postings by falling absolute impact.

    Blocks are cut within each input part, so building needs no shuffle.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, block_rows):
                part = batch.slice(at, block_rows)
                x = _matrix(part.column(1).to_pylist())
                row, dim = np.nonzero(x)
                impact = x[row, dim]
                order = np.argsort(-np.abs(impact), kind="stable")
                columns = [part.column(0).to_numpy(zero_copy_only=False).astype(np.int64), row[order].astype(np.int32),
                           dim[order].astype(np.int32), impact[order]]
                yield pa.RecordBatch.from_arrays([pa.array([c.tobytes()], pa.binary()) for c in columns],
                                                 ["ids", "rows", "dims", "impacts"])

    return vectors.where("vec_id is not null").mapInArrow(run, "ids binary, rows binary, dims binary, impacts binary")


def search_block(queries: np.ndarray, query_ids: np.ndarray, ids: np.ndarray, rows: np.ndarray, dims: np.ndarray,
                 impacts: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The best ``k`` rows of a block for each query: query numbers, ids and exact scores.

    Equal scores go to the smaller id. A query is never its own match.
    """
    width = max(queries.shape[1], int(dims.max()) + 1 if len(dims) else 0)
    q = np.zeros((len(queries), width))
    q[:, :queries.shape[1]] = queries
    exact = np.zeros((len(ids), width), np.int64)
    exact[rows, dims] = impacts
    norms = np.sqrt((q ** 2).sum(1))
    left = np.bincount(rows, impacts.astype(float) ** 2, len(ids))
    scores = np.zeros((len(q), len(ids)))
    own = query_ids[:, None] == ids[None, :]
    scores[own] = -np.inf
    active = np.arange(len(q))
    found = []
    strength = np.abs(impacts)
    at = 0
    while len(active):
        if at < len(impacts):  # the next segment: impacts down to half of the strongest one left
            to = int(np.searchsorted(-strength, -(strength[at] // 2), "right"))
            segment = np.zeros((width, len(ids)))
            segment[dims[at:to], rows[at:to]] = impacts[at:to]
            left -= np.bincount(rows[at:to], impacts[at:to].astype(float) ** 2, len(ids))
            scores[active] += q[active] @ segment
            at = to
        rest = np.sqrt(np.maximum(left, 0)) * (1 + 1e-9) if at < len(impacts) else np.zeros(len(ids))
        now, slack = scores[active], norms[active, None] * rest[None, :] + 0.5
        if len(ids) > k:
            proven = np.partition(now - slack, len(ids) - k, axis=1)[:, len(ids) - k]
            possible = now + slack >= proven[:, None]
        else:
            possible = np.isfinite(now)
        possible &= np.isfinite(now)
        stop = (possible.sum(1) <= max(4 * k, FEW * len(ids))) | (at >= len(impacts))
        query, row = np.nonzero(possible[stop])
        query = active[stop][query]
        found.append((query, row, np.einsum("ij,ij->i", q[query].astype(np.int64), exact[row])))
        active = active[~stop]
    query, row, score = (np.concatenate(c) for c in zip(*found))
    order = np.lexsort((ids[row], -score, query))
    query, row, score = query[order], row[order], score[order]
    rank = np.arange(len(query)) - np.searchsorted(query, query)
    return query[rank < k], ids[row[rank < k]], score[rank < k]


def search(index: DataFrame, queries: DataFrame, k: int = 5, shard_rows: int = SHARD_ROWS,
           lane_rows: int = LANE_ROWS) -> DataFrame:
    """The ``k`` rows of the index with the highest inner product for each query.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id``, ``score``. Equal scores go to
    the smaller id; a row with the query's own id is no match. Queries and index meet
    in groups of bounded size: each index block once with each lane of queries.
    """
    checkpoint_root(index.sparkSession)
    index = index.checkpoint()
    rows = index.agg(F.sum(F.length("ids") / 8)).first()[0] or 0
    shards, lanes = int(rows // shard_rows) + 1, queries.count() // lane_rows + 1
    left = queries.select("vec_id", "impacts", F.pmod(F.xxhash64("vec_id"), F.lit(lanes)).alias("lane"),
                          F.explode(F.expr(f"sequence(0L, {shards - 1}L)")).alias("shard"))
    right = index.withColumn("shard", F.pmod(F.xxhash64("ids"), F.lit(shards))) \
        .withColumn("lane", F.explode(F.expr(f"sequence(0L, {lanes - 1}L)")))

    def run(asked: pd.DataFrame, blocks: pd.DataFrame) -> pd.DataFrame:
        out = [pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")]
        if len(asked):
            x, names = _matrix(asked["impacts"].tolist()), asked["vec_id"].to_numpy()
            for b in blocks.itertuples():
                kinds = ((b.ids, np.int64), (b.rows, np.int32), (b.dims, np.int32), (b.impacts, np.int64))
                query, ids, score = search_block(x, names, *(np.frombuffer(c, t) for c, t in kinds), k)
                out.append(pd.DataFrame({"query_id": names[query], "vec_id": ids, "score": score}))
        best = pd.concat(out).sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
        return best.groupby("query_id").head(k)

    found = left.groupBy("lane", "shard").cogroup(right.groupBy("lane", "shard")) \
        .applyInPandas(run, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")

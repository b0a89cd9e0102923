"""Exact top-k search by inner product with MaxScore.

Every vector component is a query term with a posting list, and each list
has a bound for what it can add to a score.  Terms whose bounds together
cannot lift a vector into the top k are non-essential: their lists are only
probed for vectors that the essential lists leave competitive.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickguard.session import ship_package

#: Vectors of one shard and queries of one block; both meet in one task.
SHARD_ROWS = 8192
BLOCK_QUERIES = 512


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Rows of an integer list column, shorter ones filled up with zeros."""
    rows = column.combine_chunks()
    size = rows.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(rows), size.max(initial=0)), np.int64)
    out[np.arange(out.shape[1]) < size[:, None]] = rows.flatten().to_numpy(zero_copy_only=False)
    return out


def top_of_shard(query: np.ndarray, own_id: int, ids: np.ndarray, postings: np.ndarray, k: int) -> tuple:
    """Ids and scores of the ``k`` best vectors but the query's own, ties to the smaller id.

    ``postings`` has one row per term.
    """
    ends = np.stack([postings.min(1), postings.max(1)]) * query
    low, high = ends.min(0), ends.max(0)
    first = np.flatnonzero(ids[:8 * k] != own_id)
    known = query @ postings[:, first]
    least = np.partition(known, -k)[-k] if len(known) >= k else low.sum()

    terms = np.argsort(low - high, kind="stable")  # widest range first
    # What a vector can reach that has the least value in the first terms, for any number of them.
    reach = high.sum() - np.concatenate([[0], np.cumsum((high - low)[terms])])
    n_essential = int(np.argmax(reach < least)) if reach[-1] < least else len(terms)
    rest = np.concatenate([np.cumsum(high[terms][::-1])[::-1], [0]])  # most that the terms from here on add
    scores = np.zeros(len(ids), postings.dtype)
    for term in terms[:n_essential]:
        scores += query[term] * postings[term]
    left = np.flatnonzero((scores + rest[n_essential] >= least) & (ids != own_id))
    scores = scores[left]
    for n, term in enumerate(terms[n_essential:], n_essential + 1):
        scores = scores + query[term] * postings[term, left]
        competes = scores + rest[n] >= least
        left, scores = left[competes], scores[competes]
    best = np.lexsort((ids[left], -scores))[:k]
    return ids[left[best]], scores[best]


def search_top_k(queries: DataFrame, vectors: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` best vectors for each query: (query_id, rank, vec_id, score), rank from 1.

    Both tables have ``vec_id`` and ``terms``, an array of integers; rows
    with null ``terms`` take no part.  A vector with the query's own id is
    no candidate.  Equal scores rank by ``vec_id``.  Scores are exact within
    64 bits.
    """
    ship_package(vectors.sparkSession)
    vectors, queries = (t.select("vec_id", "terms").where("terms is not null") for t in (vectors, queries))
    n_shards, n_blocks = -(-vectors.count() // SHARD_ROWS), -(-queries.count() // BLOCK_QUERIES)

    def dealt(rows, own, n_own, other, n_other):
        """Each row once for every part of the other table."""
        others = F.sequence(F.lit(0), F.lit(max(0, n_other - 1)))
        return rows.select("*", F.pmod(F.xxhash64("vec_id"), F.lit(max(1, n_own))).cast("int").alias(own),
                           F.explode(others).alias(other)).groupBy("shard", "block")

    def search(some: pa.Table, shard: pa.Table) -> pa.Table:
        found = {"query_id": [], "vec_id": [], "score": []}
        if some.num_rows and shard.num_rows:
            ids, x, q = shard["vec_id"].to_numpy(), matrix(shard["terms"]), matrix(some["terms"])
            width = max(x.shape[1], q.shape[1])
            x, q = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (x, q))
            if width and float(np.abs(x).max()) * float(np.abs(q).max()) * width < 2 ** 52:
                x, q = x.astype(np.float64), q.astype(np.float64)  # exact in this range, and faster
            postings = np.ascontiguousarray(x.T)
            for query_id, query in zip(some["vec_id"].to_pylist(), q, strict=True):
                best, scores = top_of_shard(query, query_id, ids, postings, k)
                found["query_id"].append(np.full(len(best), query_id))
                found["vec_id"].append(best)
                found["score"].append(scores.astype(np.int64))
        return pa.table({c: pa.array(np.concatenate(v) if v else [], pa.int64()) for c, v in found.items()})

    merged = dealt(queries, "block", n_blocks, "shard", n_shards).cogroup(
        dealt(vectors, "shard", n_shards, "block", n_blocks)).applyInArrow(
        search, "query_id bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return merged.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")

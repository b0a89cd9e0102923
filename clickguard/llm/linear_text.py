"""Shared parts of the linear text classifiers: bounded samples, sparse rows, one training task."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickguard.llm.words import slices
from clickguard.session import ship_package

#: Word hashes fall into 2 to this power buckets, each with one weight.
BUCKET_BITS = 18
N_BUCKETS = 1 << BUCKET_BITS


class SparseRows(NamedTuple):
    """Buckets and values of all rows, one after another; ``first`` has each row's start and an end mark."""

    bucket: np.ndarray
    value: np.ndarray
    first: np.ndarray

    def take(self, rows: np.ndarray) -> SparseRows:
        n = self.first[rows + 1] - self.first[rows]
        first = np.concatenate([[0], np.cumsum(n)])
        at = np.repeat(self.first[rows] - first[:-1], n) + np.arange(first[-1])
        return SparseRows(self.bucket[at], self.value[at], first)


def buckets(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def count_by_row(row: np.ndarray, bucket: np.ndarray, n_rows: int) -> SparseRows:
    """One entry for each distinct bucket of a row; its value is how often the row has it."""
    key, count = np.unique(row << BUCKET_BITS | bucket, return_counts=True)
    first = np.searchsorted(key, np.arange(n_rows + 1) << BUCKET_BITS)
    return SparseRows(key & (N_BUCKETS - 1), count.astype(np.float64), first)


def rows_in_slices(texts: pa.Array, make: Callable[[pa.Array], SparseRows]) -> SparseRows:
    """Sparse rows of all texts, made slice by slice and held in half the space."""
    parts = [make(part) for part in slices(texts)]
    return SparseRows(np.concatenate([p.bucket.astype(np.int32) for p in parts]),
                      np.concatenate([p.value.astype(np.float32) for p in parts]),
                      np.concatenate([[0], np.cumsum(np.concatenate([np.diff(p.first) for p in parts]))]))


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def spread_sample(rows: DataFrame, max_rows: int) -> DataFrame:
    """At most ``max_rows`` rows, picked by the hash of ``doc_id`` and so the same in every run."""
    return rows.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)


def with_texts(documents: DataFrame, picked: DataFrame) -> DataFrame:
    """Texts of the picked rows, a bounded sample and so small enough to broadcast."""
    return documents.select("doc_id", "text").join(F.broadcast(picked), "doc_id")


def fit_in_one_task(examples: DataFrame, train: Callable[[pa.Array, np.ndarray], np.ndarray]) -> np.ndarray:
    """Train on a bounded table of (doc_id, text, label) inside one task and return the weights.

    The rows are put in order of the hash of ``doc_id`` first, so a repeated
    task gives the same weights.  Without any row the result is empty.
    """
    ship_package(examples.sparkSession)

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [batch for batch in batches if batch.num_rows]
        if parts:
            table = pa.Table.from_batches(parts).sort_by([("place", "ascending"), ("label", "ascending")])
            text = table["text"].cast(pa.large_string()).combine_chunks()
            weights = train(text, table["label"].to_numpy())
            yield pa.record_batch({"weights": pa.array([weights.astype(np.float32).tobytes()], pa.binary())})

    rows = examples.select(F.xxhash64("doc_id").alias("place"), "text", F.col("label").cast("int").alias("label"))
    found = rows.repartition(1).mapInArrow(fit, "weights binary").collect()
    return np.frombuffer(found[0].weights, np.float32) if found else np.zeros(0, np.float32)


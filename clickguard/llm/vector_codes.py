"""Compressing vectors to short codes: one codebook entry for each part of a vector.

Codebooks are fitted by rounds of assigning parts to their nearest entry and
moving entries to their parts' mean.  Most assignments are settled without
computing distances (Drake and Hamerly's adaptive bounds): a part carries its
``b`` closest entries with lower bounds of their distances, and one outer
bound for all other entries.  When entries move, bounds shrink by as much as
they moved.  Only parts whose bounds no longer prove the assignment have
distances computed, in whole numbers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickguard.session import ship_package

#: Close entries that a part carries at first and at least.
MOST_CLOSE, LEAST_CLOSE = 32, 4

#: Share of the parts that find their entry among the close ones in the next round.
SETTLED_SHARE = 0.99

#: Room for rounding in the bounds, relative to a distance.
_SLACK = 1e-9

#: Parts whose distances to all entries are held in memory at a time.
_PARTS_AT_ONCE = 4096


@dataclass(frozen=True)
class Codebooks:
    """Entries by part as whole numbers (parts, entries, width), and how far each moved last."""

    entries: np.ndarray
    moved: np.ndarray
    close: int

    def digest(self) -> str:
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def _squares(x: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances between rows and all entries."""
    size = max(np.abs(x).max(initial=0), np.abs(entries).max(initial=0))
    if float(size) ** 2 * x.shape[1] * 4 < 2 ** 52:  # exact as floating-point numbers too, and faster
        a, b = x.astype(np.float64), entries.astype(np.float64)
        return ((a * a).sum(1)[:, None] - 2 * (a @ b.T) + (b * b).sum(1)).astype(np.int64)
    return np.stack([((x - entry) ** 2).sum(1) for entry in entries], axis=1)


def nearest_first(squares: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` nearest entries of every row, ties to the lower number."""
    if n >= squares.shape[1]:
        return np.argsort(squares, axis=1, kind="stable")
    # The n-th least distance bounds the candidates; sorting by (distance, number) settles ties exactly.
    some = np.argpartition(squares, n - 1, axis=1)[:, :n]
    order = np.lexsort((some, np.take_along_axis(squares, some, 1)), axis=1)
    some = np.take_along_axis(some, order, 1)
    some[:, 0] = squares.argmin(1)  # the lowest number of a tie, even if the cut left it out
    return some


def assign_part(x: np.ndarray, entries: np.ndarray, moved: np.ndarray, close: np.ndarray, bounds: np.ndarray,
                outer: np.ndarray, keep: int) -> tuple:
    """Assign the parts ``x`` of one position: (close entries, bounds, outer bound, squared distance, place found).

    ``close`` holds entry numbers, the assigned one first; ``bounds`` has a lower
    bound for each.  ``place`` is the number of close entries that had to be
    looked at; 1 means that the old assignment was proven by the bounds.
    """
    bounds = bounds * (1 - _SLACK) - moved[close]
    outer = outer * (1 - _SLACK) - moved.max(initial=0)
    own = ((x - entries[close[:, 0]]) ** 2).sum(1)
    reach = np.sqrt(own.astype(np.float64)) * (1 + _SLACK) + _SLACK
    place = np.ones(len(x), np.int64)
    rivals = bounds[:, 1:] <= reach[:, None]
    inside = reach < outer
    # Some close entry may be nearer: compare whole distances among the close ones.
    look = np.flatnonzero(rivals.any(1) & inside)
    if len(look):
        near = close[look]
        exact = ((x[look, None, :] - entries[near]) ** 2).sum(2)
        order = np.lexsort((near, exact), axis=1)
        close[look], exact = np.take_along_axis(near, order, 1), np.take_along_axis(exact, order, 1)
        bounds[look], own[look] = np.sqrt(exact.astype(np.float64)), exact[:, 0]
        place[look] = 1 + rivals.shape[1] - rivals[look, ::-1].argmax(1)
    # An entry outside may be nearer: compare with all of them and choose the close ones anew.
    far = np.flatnonzero(~inside)
    for at in range(0, len(far), _PARTS_AT_ONCE):
        some = far[at:at + _PARTS_AT_ONCE]
        squares = _squares(x[some], entries)
        near = nearest_first(squares, min(close.shape[1] + 1, len(entries)))
        exact = np.take_along_axis(squares, near, 1)
        distance = np.sqrt(exact.astype(np.float64))
        close[some], bounds[some] = near[:, :close.shape[1]], distance[:, :close.shape[1]]
        outer[some] = distance[:, close.shape[1]] if near.shape[1] > close.shape[1] else np.inf
        own[some], place[some] = exact[:, 0], close.shape[1]
    settled = np.setdiff1d(np.arange(len(x)), np.concatenate([look, far]))
    bounds[settled, 0] = np.sqrt(own[settled].astype(np.float64))
    order = np.argsort(bounds[:, 1:], axis=1, kind="stable") + 1
    close[:, 1:], bounds[:, 1:] = np.take_along_axis(close, order, 1), np.take_along_axis(bounds, order, 1)
    if keep < close.shape[1]:  # what is dropped counts as outside from now on
        outer = np.minimum(outer, bounds[:, keep])
        close, bounds = close[:, :keep], bounds[:, :keep]
    return close, bounds, outer, own, place


def _matrix(column: pa.Array, n: int, kind: type) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(n, -1).astype(kind)


def _list(rows: np.ndarray, kind: pa.DataType) -> pa.Array:
    flat = rows.reshape(len(rows), -1)
    return pa.ListArray.from_arrays(pa.array(np.arange(len(flat) + 1) * flat.shape[1], pa.int32()),
                                    pa.array(flat.ravel(), kind))


_STATE = "x array<bigint>, close array<smallint>, bounds array<double>, outer array<double>, squares array<bigint>, " \
         "places array<smallint>"
_NAMES = ["x", "close", "bounds", "outer", "squares", "places"]


def _assign(handle, first: bool):
    """The mapInArrow function that assigns all parts of a batch; other columns pass through."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books: Codebooks = handle.value
        parts, n_entries, _ = books.entries.shape
        for batch in batches:
            n = batch.num_rows
            if not n:
                continue
            x = _matrix(batch["x"], n, np.int64).reshape(n, parts, -1)
            if first:  # nothing is known yet, so no bound proves anything
                width = min(MOST_CLOSE, n_entries)
                close = np.zeros((n, parts, width), np.int64)
                bounds, outer = np.zeros((n, parts, width)), np.full((n, parts), -np.inf)
            else:
                close = _matrix(batch["close"], n, np.int64).reshape(n, parts, -1)
                bounds, outer = _matrix(batch["bounds"], n, np.float64).reshape(close.shape), _matrix(
                    batch["outer"], n, np.float64)
            done = [assign_part(x[:, p], books.entries[p], books.moved[p], close[:, p].copy(), bounds[:, p],
                                outer[:, p], books.close) for p in range(parts)]
            close, bounds, outer, squares, places = (np.stack(column, axis=1) for column in zip(*done))
            columns = [batch["x"], _list(close, pa.int16()), _list(bounds, pa.float64()), _list(outer, pa.float64()),
                       _list(squares, pa.int64()), _list(places, pa.int16())]
            others = [name for name in batch.schema.names if name not in _NAMES]
            yield pa.RecordBatch.from_arrays([batch[name] for name in others] + columns, names=others + _NAMES)

    return run


def _sums(parts: int, n_entries: int):
    """Each task's sums and counts by part and entry, and how often a place among the close entries was needed."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, places = None, np.zeros(MOST_CLOSE + 1, np.int64)
        for batch in batches:
            n = batch.num_rows
            if not n:
                continue
            x = _matrix(batch["x"], n, np.int64).reshape(n, parts, -1)
            code = _matrix(batch["code"], n, np.int64)
            if total is None:
                total = np.zeros((parts, n_entries, x.shape[2] + 1), np.int64)
            for p in range(parts):
                np.add.at(total[p, :, :-1], code[:, p], x[:, p])
                total[p, :, -1] += np.bincount(code[:, p], minlength=n_entries)
            places += np.bincount(_matrix(batch["places"], n, np.int64).ravel(), minlength=len(places))
        if total is not None:
            flat = np.concatenate([total.ravel(), places])
            used = np.flatnonzero(flat)
            yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(flat[used], pa.int64())],
                                             names=["at", "n"])

    return run


def encode_vectors(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4) -> tuple[DataFrame, Codebooks]:
    """Fit codebooks and code every vector: the rows with ``code`` and ``error``, and the codebooks.

    ``vectors`` has ``vec_id`` and ``x``, an array of whole numbers below 2^29 in
    size; all arrays have the same length, a multiple of ``parts``.  Rows with a
    null ``x`` are left out.  The codebooks start with the vectors of the
    smallest ids, equal ids in the order of ``x``; fewer vectors make smaller
    codebooks.  ``code`` lists each part's entry number; ``error`` is the squared
    distance between a vector and its entries.  An entry without parts stays as
    it is.  An empty table gives an empty one.  Columns named like those that
    are added are replaced; all others stay.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    clashing = [c for c in vectors.columns if c in (*_NAMES[1:], "code", "error")]
    rows = vectors.drop(*clashing).where("x is not null")
    start = rows.select("vec_id", "x").orderBy(F.asc_nulls_last("vec_id"), "x").limit(entries).collect()
    if not start:
        return rows.drop("x").withColumns({"code": F.lit(None).cast("array<smallint>"),
                                           "error": F.lit(None).cast("bigint")}), Codebooks(
            np.zeros((parts, 0, 0), np.int64), np.zeros((parts, 0)), LEAST_CLOSE)
    first = np.array([r.x for r in start], np.int64)
    if first.shape[1] % parts:
        raise ValueError(f"vectors of {first.shape[1]} numbers cannot be cut into {parts} equal parts")
    books = Codebooks(first.reshape(len(first), parts, -1).transpose(1, 0, 2).copy(), np.zeros((parts, len(first))),
                      min(MOST_CLOSE, len(first)))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.drop("x").schema) + ", " + _STATE
    state = before = rows
    for number in range(rounds + 1):
        state = state.mapInArrow(_assign(spark.sparkContext.broadcast(books), number == 0), schema)
        if number == rounds:
            break
        # The bounds of one round are the start of the next; a lost part is computed again from the round before.
        state = state.persist(StorageLevel.MEMORY_AND_DISK)
        own = F.transform(F.sequence(F.lit(0), F.lit(parts - 1)), lambda p: F.get("close", p * F.lit(books.close)))
        totals = state.select("x", own.alias("code"), "places").mapInArrow(
            _sums(parts, len(first)), "at bigint, n bigint").groupBy("at").agg(F.sum("n").alias("n"))
        flat = np.zeros(books.entries.size + parts * len(first) + MOST_CLOSE + 1, np.int64)
        for at, n in totals.collect():  # one number for each of the codebooks' and counts'
            flat[at] = n
        if before is not rows:
            before.unpersist()
        before = state
        sums, places = flat[:-MOST_CLOSE - 1].reshape(parts, len(first), -1), flat[-MOST_CLOSE - 1:]
        count = sums[:, :, -1:]
        moved_to = np.where(count > 0, sums[:, :, :-1] // np.maximum(count, 1), books.entries)
        moved = np.sqrt(((moved_to - books.entries) ** 2).sum(2).astype(np.float64)) * (1 + _SLACK)
        enough = int(np.searchsorted(np.cumsum(places), SETTLED_SHARE * places.sum())) + 1
        books = Codebooks(moved_to, moved, min(books.close, max(LEAST_CLOSE, enough)))
    code = F.transform(F.sequence(F.lit(0), F.lit(parts - 1)), lambda p: F.get("close", p * F.lit(books.close)))
    coded = state.select(*rows.drop("x").columns, code.alias("code"), F.aggregate(
        "squares", F.lit(0).cast("bigint"), lambda a, b: a + b).alias("error"))
    return coded, books

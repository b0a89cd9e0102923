"""Removal of passages that repeat an earlier passage, in the same or another document.

Seed and extend: documents meet on winnowed anchors, short word runs of which
every passage of the minimum length holds one at a place that its words alone
decide.  An anchor together with all passages that chose it forms a block.
Blocks that occur again are repeats as a whole; where an anchor stands in
different blocks, the match is extended to both sides passage by passage.
No pairs of occurrences are formed: each occurrence is compared with the
first one of the same words only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickguard.llm.words import Words, hash_words, in_slices, mix, row_of, slices, window_hashes
from clickguard.session import new_work_path, ship_package

ANCHOR_WORDS = 6


def anchored_blocks(words: Words, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First passage, number of passages, anchor hash and block hash of every block of consecutive passages.

    A passage is a run of ``min_words`` words of one row, named by its first
    word.  Its anchor is the leftmost word run with the smallest hash in it.
    """
    seeds = window_hashes(words.hash, ANCHOR_WORDS)
    row_end = np.repeat(words.first[1:], np.diff(words.first))
    passage = np.flatnonzero(np.arange(len(row_end)) + min_words <= row_end)
    if not len(passage):
        return passage, passage, seeds[:0], seeds[:0]
    anchor, lowest = passage.copy(), seeds[passage]
    for k in range(1, min_words - ANCHOR_WORDS + 1):
        seed = seeds[passage + k]
        better = seed < lowest
        anchor[better] = passage[better] + k
        lowest[better] = seed[better]
    begin = np.flatnonzero(np.diff(anchor, prepend=-1))
    count = np.diff(begin, append=len(passage))
    start = passage[begin]
    halves = passage_hashes(words.hash, min_words)[1]
    # The first passage, the last one and their distance hold all words of the block.
    block = mix(halves[start] * np.uint64(31) + halves[start + count - 1] + count.astype(np.uint64))
    return start, count, lowest[begin], block


def passage_hashes(hashes: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Two independent hashes of every run of ``min_words`` words."""
    return window_hashes(hashes, min_words), window_hashes(mix(hashes), min_words)


def _blocks(documents: DataFrame, min_words: int) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            words = hash_words(batch["text"])
            start, count, anchor, block = anchored_blocks(words, min_words)
            row = row_of(words.first)[start]
            yield pa.record_batch({
                "anchor": pa.array(anchor.view(np.int64)), "block": pa.array(block.view(np.int64)),
                "id": batch["id"].take(pa.array(row)), "start": pa.array((start - words.first[row]).astype(np.int32)),
                "count": pa.array(count.astype(np.int32))})

    id_type = documents.schema["id"].dataType.simpleString()
    return documents.mapInArrow(find, f"anchor bigint, block bigint, id {id_type}, start int, count int")


def _firsts(found: DataFrame, *keys: str) -> DataFrame:
    """First place ``at`` (id, start, count) of each combination of keys."""
    return found.groupBy(*keys).agg(F.min(F.struct("id", "start", "count")).alias("at"))


def _later(found: DataFrame, firsts: DataFrame, *keys: str) -> DataFrame:
    """Rows of ``found`` that are not the first of their keys: (id, start, count)."""
    return found.join(firsts, [*keys]).where("id <> at.id or start <> at.start").select("id", "start", "count")


def repeated_passages(documents: DataFrame, min_words: int = 20) -> DataFrame:
    """Runs of passages that occur earlier: (id, start, count), one row per run.

    ``documents`` has ``text`` and an ``id`` of its own for each text.  ``count`` passages of
    ``min_words`` words begin at word ``start`` and the words after it.
    Earlier means in a smaller id, or further ahead in the same document.
    """
    blocks = _blocks(documents, min_words)
    repeated = blocks.groupBy("anchor").count().where("count > 1").select("anchor")
    # As a table this takes a third of what a checkpoint would.
    found = new_work_path(documents.sparkSession, "repeats")
    blocks.join(repeated, "anchor").write.parquet(found)
    blocks = documents.sparkSession.read.parquet(found)

    firsts = _firsts(blocks, "anchor", "block")
    # Anchors that stand in several blocks. Asking for the places lets this share the shuffle above.
    contested = firsts.groupBy("anchor").agg(F.min("at").alias("low"), F.max("at").alias("high")).where(
        "low < high").select("anchor")
    extend = firsts.join(contested, "anchor").groupBy("at.id").agg(
        F.collect_list(F.struct("at.start", "at.count")).alias("runs"))

    @F.arrow_udf("array<struct<start: int, one: bigint, two: int>>")
    @in_slices
    def passages(texts: pa.Array, runs: pa.Array) -> pa.Array:
        words = hash_words(texts)
        one, two = passage_hashes(words.hash, min_words)
        run = runs.flatten()
        start, count = (run.field(k).to_numpy(zero_copy_only=False).astype(np.int64) for k in (0, 1))
        row = np.repeat(np.arange(len(runs)), runs.value_lengths().to_numpy(zero_copy_only=False))
        row, start = np.repeat(row, count), np.repeat(start - np.cumsum(count) + count, count) + np.arange(count.sum())
        at = words.first[row] + start
        return pa.ListArray.from_arrays(
            np.searchsorted(row, np.arange(len(runs) + 1)).astype(np.int32),
            pa.StructArray.from_arrays([pa.array(start.astype(np.int32)), pa.array(one[at].view(np.int64)),
                                        pa.array(two[at].astype(np.uint32).view(np.int32))], ["start", "one", "two"]))

    single = documents.join(extend, "id").select("id", F.explode(passages("text", "runs")).alias("p")).select(
        "id", "p.start", F.lit(1).alias("count"), "p.one", "p.two")
    return _later(blocks, firsts, "anchor", "block").unionByName(
        _later(single, _firsts(single, "one", "two"), "one", "two"))


def drop_repeated_passages(documents: DataFrame, min_words: int = 20) -> DataFrame:
    """Remove every word that a repeated passage of ``min_words`` words covers.

    Adds ``kept`` (the remaining words joined by one space), ``n_words`` and
    ``n_removed``; columns of these names are replaced.  Words stand between
    ASCII white space.  Null and empty texts have no words and an empty
    ``kept``.  Passages are judged on the input, not on what is left of it.
    ``doc_id`` names a document: rows that repeat it and its text are one.
    Different texts that share a doc_id, or have none, are documents of their
    own, in an order that their contents decide; those without one come first.
    """
    ship_package(documents.sparkSession)
    # With a key that is never null, and no other column to carry, all joins below read one shuffle of the texts.
    no_id = F.lit(-(1 << 63))
    rest = [c for c in documents.columns if c not in ("doc_id", "kept", "n_words", "n_removed")]
    number, doc_id = F.coalesce("doc_id", no_id).alias("doc_id"), F.col("_document")
    key = number
    if not documents.groupBy(number).count().where("count > 1").isEmpty():
        key, doc_id = F.struct(number, F.xxhash64("text").alias("text_hash")), F.col("_document.doc_id")
    keyed = documents.select(key.alias("_document"), *rest)
    runs = repeated_passages(keyed.select(F.col("_document").alias("id"), "text"), min_words).groupBy("id").agg(
        F.collect_list(F.struct("start", "count")).alias("runs"))

    @F.arrow_udf("struct<kept: string, n_words: bigint, n_removed: bigint>")
    @in_slices
    def keep(texts: pa.Array, runs: pa.Array) -> pa.Array:
        kept, n_words, n_removed = [], [], []
        for text, found in zip(texts, runs, strict=True):
            words = text.as_buffer().to_pybytes().split() if text.is_valid else []
            if found.is_valid:
                run = found.values
                start, count = (run.field(k).to_numpy(zero_copy_only=False) for k in (0, 1))
                change = np.bincount(start, minlength=len(words) + 1) - np.bincount(
                    start + count - 1 + min_words, minlength=len(words) + 1)
                stay = np.flatnonzero(np.cumsum(change)[:len(words)] == 0)
                n_removed.append(len(words) - len(stay))
                kept.append(b" ".join([words[k] for k in stay]))
            else:
                n_removed.append(0)
                kept.append(b" ".join(words))
            n_words.append(len(words))
        return pa.StructArray.from_arrays(
            [pa.array(kept, pa.binary()).cast(pa.string()), pa.array(n_words, pa.int64()),
             pa.array(n_removed, pa.int64())], ["kept", "n_words", "n_removed"])

    found = keyed.join(runs.withColumnRenamed("id", "_document"), "_document", "left")
    return found.withColumn("_kept", keep("text", "runs")).select(
        F.nullif(doc_id, no_id).alias("doc_id"), *rest, "_kept.*")

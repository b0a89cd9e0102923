"""Near-duplicate documents by SimHash fingerprints, linked through BK-trees.

Fingerprints that differ in at most r bits agree on all but r of a set of
bit blocks.  Each choice of agreeing blocks deals the distinct fingerprints
into shards; a shard holds at most 2^16 of them, whatever the data.  In
every shard a BK-tree, whose children are keyed by their distance to the
parent, finds the links by following only edges within the radius.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickguard.llm.components import connected_components
from clickguard.session import reusable, ship_package

_SHINGLES_AT_ONCE = 1 << 14


def fingerprint(text: bytes, shingle_words: int) -> int:
    """64-bit SimHash of the lower-cased (A-Z) text's word shingles, repeats included.

    A text with fewer words is one shingle; one without words has fingerprint 0.
    """
    words = text.lower().split()
    n = max(1, len(words) - shingle_words + 1)
    if not words:
        return 0
    ones = np.zeros(64, np.int64)
    for at in range(0, n, _SHINGLES_AT_ONCE):
        some = words[at:min(n, at + _SHINGLES_AT_ONCE) + shingle_words - 1]
        shingles = zip(*(some[k:] for k in range(shingle_words)), strict=False) if len(some) >= shingle_words \
            else [some]
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def with_fingerprint(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Add ``fingerprint``, a signed 64-bit integer; null texts count as empty."""
    ship_package(documents.sparkSession)

    @F.arrow_udf("bigint")
    def of_texts(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t.as_buffer().to_pybytes() if t.is_valid else b"", shingle_words)
                         for t in texts], pa.int64())

    return documents.withColumn("fingerprint", of_texts("text"))


class BKTree:
    """Distinct 64-bit numbers, searchable by Hamming distance."""

    def __init__(self):
        self.children: dict[int, dict[int, int]] = {}
        self.root = None

    def add(self, value: int) -> None:
        if self.root is None:
            self.root = value
            self.children[value] = {}
        node = self.root
        while node != value:
            edges, distance = self.children[node], (node ^ value).bit_count()
            if distance not in edges:
                self.children[value] = {}
            node = edges.setdefault(distance, value)

    def within(self, value: int, radius: int) -> list[int]:
        found, ahead = [], [] if self.root is None else [self.root]
        while ahead:
            node = ahead.pop()
            distance = (node ^ value).bit_count()
            if distance <= radius:
                found.append(node)
            edges = self.children[node]
            if len(edges) > 2 * radius + 1:
                ahead += [edges[d] for d in range(distance - radius, distance + radius + 1) if d in edges]
            else:
                ahead += [child for d, child in edges.items() if abs(d - distance) <= radius]
        return found


def spanning_links(values: list[int], radius: int) -> list[tuple[int, int]]:
    """Fewest pairs within the radius that connect all values which chains of such pairs connect."""
    tree, parent = BKTree(), {}

    def top(x):
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    links = []
    for value in values:
        parent[value] = value
        for near in tree.within(value, radius):
            if (a := top(near)) != (b := top(value)):
                parent[b] = a
                links.append((near, value))
        tree.add(value)
    return links


def block_masks(radius: int) -> list[int]:
    """Masks of which two fingerprints within the radius agree on one at least; each leaves about 16 bits free."""
    n = 4 * max(1, radius)
    edges = [round(64 * k / n) for k in range(n + 1)]
    masks = [sum((1 << edges[k + 1]) - (1 << edges[k]) for k in range(n) if k not in free)
             for free in combinations(range(n), radius)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _signed(value: int) -> int:
    return value - (value >> 63 << 64)


def _grouped(documents: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """(doc_id, text_hash, fingerprint, root, component_id); ``root`` is the fingerprint that stands for a group."""
    prints = reusable(with_fingerprint(documents.select(
        "doc_id", "text", F.xxhash64("text").alias("text_hash")), shingle_words).drop("text"))
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))

    @F.arrow_udf("array<struct<a: bigint, b: bigint>>")
    def links(shards: pa.Array) -> pa.Array:
        return pa.array([[{"a": _signed(a), "b": _signed(b)} for a, b in spanning_links(
            [value & (1 << 64) - 1 for value in shard], max_bits)] for shard in shards.to_pylist()],
            pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())])))

    masks = F.array(*[F.struct(F.lit(k).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("kept"))
                      for k, m in enumerate(block_masks(max_bits))])
    shards = (distinct.select("fingerprint", F.explode(masks).alias("shard")).groupBy("shard.choice", "shard.kept")
              .agg(F.collect_list("fingerprint").alias("members")).where(F.size("members") > 1))
    edges = shards.select(F.explode(links("members")).alias("e")).select("e.a", "e.b")
    # Fingerprints are the nodes, so that missing and repeated ids neither lose nor link anything.
    groups = connected_components(edges)
    rooted = distinct.join(groups, distinct.fingerprint == groups.node, "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("root"))
    lowest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return prints.join(rooted.join(lowest, "root").drop("first_id"), "fingerprint")


def near_duplicate_groups(documents: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Group documents whose fingerprints are linked: (doc_id, fingerprint, component_id), one row per document.

    Fingerprints differing in at most ``max_bits`` bits are linked;
    ``component_id`` is the smallest doc_id reachable over links, null where none
    of them has one.  Equal fingerprints are collapsed first, so copies cost
    nothing further on.
    """
    return _grouped(documents, shingle_words, max_bits).select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(documents: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Keep one document of each group with all its columns, that with the smallest doc_id.

    Documents without a doc_id come last in their group; of several with the
    same one, any stays.  Different texts stay even if they share a doc_id.
    """
    grouped = _grouped(documents, shingle_words, max_bits).where(F.col("doc_id").eqNullSafe(F.col("component_id")))
    kept = grouped.groupBy("root").agg(F.min(F.struct("doc_id", "text_hash")).alias("kept")).select(
        F.col("kept.doc_id").alias("_kept_id"), F.col("kept.text_hash").alias("_kept_hash"))
    rows = documents.withColumn("_text_hash", F.xxhash64("text"))
    return rows.join(kept, F.col("doc_id").eqNullSafe(F.col("_kept_id")) & (F.col("_text_hash") == F.col("_kept_hash")),
                     "left_semi").dropDuplicates(["doc_id", "_text_hash"]).drop("_text_hash")

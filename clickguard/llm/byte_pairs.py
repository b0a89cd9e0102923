"""Byte-level byte-pair encoding and decoding with Spark's higher-order functions.

A text is split into words by the tokenizer's pattern.  Each distinct word is
encoded by a fold over its bytes: every step joins the two neighbouring pieces
whose joint rank is lowest, until no pair has a rank.  Ranks come from a
literal map, and so do the ids of the most frequent words, so that texts need
neither a join nor a shuffle.  Decoding looks up the bytes of every id and
concatenates them.
"""

from __future__ import annotations

from collections.abc import Callable
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: The split pattern of byte-level vocabularies, with white space as in Unicode.
WORD_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{IsWhite_Space}\p{L}\p{N}]+"
                r"|\p{IsWhite_Space}+(?!\P{IsWhite_Space})|\p{IsWhite_Space}+")

#: Words whose ids travel to the tasks, each of WORD_BYTES at most: some 30 MB.  Others are encoded where they stand.
FREQUENT_WORDS = 1 << 19
WORD_BYTES = 64

#: A pair's rank and place are packed in one number, so that the least one is the leftmost of the lowest rank.
_PLACES = 1 << 32
_NO_RANK = ((1 << 31) - 1) * _PLACES


def words(text: Column) -> Column:
    """The words of a text, in order and without gaps; null counts as empty."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), F.lit(0))


class LiteralMap:
    """A map that expressions hold as a literal, with its entries spread over buckets by hash.

    Spark looks a key up by comparing it with every key of a map; here a
    bucket has a handful of them.  The map is built by Spark and kept in the
    session variable ``name``; building it again doesn't change plans that use it.
    """

    def __init__(self, entries: DataFrame, name: str, buckets: int):
        """``entries`` has the columns ``key`` (never null, no repeats) and ``value``."""
        spark, self.buckets = entries.sparkSession, buckets
        filled = entries.groupBy(self._bucket(F.col("key")).alias("bucket")).agg(
            F.collect_list(F.struct("key", "value")).alias("entries"))
        numbers = spark.range(buckets).select(F.col("id").cast("int").alias("bucket"))
        maps = numbers.join(filled, "bucket", "left").agg(F.transform(
            F.array_sort(F.collect_list(F.struct("bucket", "entries"))),
            lambda b: F.map_from_entries(b["entries"])).alias("maps"))
        spark.sql(f"DECLARE OR REPLACE VARIABLE {name} {maps.schema['maps'].dataType.simpleString()}")
        spark.sql(f"SET VARIABLE {name} = (SELECT maps FROM {{maps}})", maps=maps)
        self.maps = F.expr(f"session.{name}")

    def _bucket(self, key: Column) -> Column:
        return F.xxhash64(key).bitwiseAND(F.lit(self.buckets - 1)).cast("int")

    def __getitem__(self, key: Column) -> Column:
        return F.get(self.maps, self._bucket(key))[key]


def _bound(value: Column, function: Callable[[Column], Column]) -> Column:
    """``function`` of a value that is evaluated once."""
    return F.get(F.transform(F.array(value), function), F.lit(0))


def encode_word(word: Column, ranks: LiteralMap) -> Column:
    """Ids of one word: the ranks of the pieces that are left when no two neighbours have a joint rank."""
    text, size = word.cast("binary"), F.octet_length(word).cast("long")

    def bytes_between(start: Column, end: Column) -> Column:
        return F.substring(text, (start + 1).cast("int"), (end - start).cast("int"))

    def pair(start: Column, cut: Column, end: Column) -> Column:
        """The number for joining what lies on both sides of a cut."""
        return F.coalesce(ranks[bytes_between(start, end)].cast("long") * _PLACES, F.lit(_NO_RANK)) + cut

    def place(cuts: Column, k: Column) -> Column:
        return F.get(cuts, k) % _PLACES

    # A word of n bytes starts with the cuts 0 to n; both ends stay.
    cuts = F.transform(F.sequence(F.lit(0).cast("long"), size), lambda at: F.when(
        (at > 0) & (at < size), pair(at - 1, at, at + 1)).otherwise(F.lit(_NO_RANK) + at))

    def merge(cuts: Column, _: Column) -> Column:
        least = F.array_min(cuts)

        def without(k: Column) -> Column:
            """Remove the cut at place k, counted from 1, and rank the pairs beside it anew."""
            return F.transform(F.array_remove(cuts, least), lambda cut, i: F.when(
                (i == k - 2) & (k > 2), pair(place(cuts, k - 3), cut % _PLACES, place(cuts, k))).when(
                (i == k - 1) & (k < F.size(cuts) - 1), pair(place(cuts, k - 2), cut % _PLACES, place(cuts, k + 1)))
                .otherwise(cut))

        return F.when(least < _NO_RANK, _bound(F.array_position(cuts, least).cast("int"), without)).otherwise(cuts)

    def ids(cuts: Column) -> Column:
        return F.transform(F.slice(cuts, 2, F.size(cuts) - 1),
                           lambda cut, i: ranks[bytes_between(place(cuts, i), cut % _PLACES)])

    steps = F.sequence(F.lit(2).cast("long"), F.greatest(size, F.lit(2)))
    return F.coalesce(F.transform(F.array(ranks[text]), lambda whole: F.when(whole.isNotNull(), F.array(whole)))[0],
                      F.aggregate(steps, cuts, merge, ids))


class BytePairCodec:
    """Encodes and decodes with a file of ranks: base64 pieces, each followed by its rank, which is its id.

    Every single byte must have a rank.
    """

    def __init__(self, spark: SparkSession, path: str):
        lines = [line.split() for line in Path(path).read_text("ascii").splitlines() if line]
        self.pieces = spark.createDataFrame([(piece, int(rank)) for piece, rank in lines], "piece string, id int").select(
            F.unbase64("piece").alias("piece"), "id")
        self.ranks = LiteralMap(self.pieces.select(F.col("piece").alias("key"), F.col("id").alias("value")),
                                "byte_pair_ranks", 1 << 16)

    def encode(self, documents: DataFrame) -> DataFrame:
        """Add ``token_ids``, an array of integers; null and empty texts have none.

        The most frequent words are encoded once for all texts.  Which ones
        these are changes nothing in the result.
        """
        counted = documents.select(F.explode(words(F.col("text"))).alias("key")).groupBy("key").count()
        frequent = counted.where((F.octet_length("key") <= WORD_BYTES) & (F.col("count") > 1)).orderBy(
            F.desc("count")).limit(FREQUENT_WORDS)
        # By number, as they are few megabytes but much work.
        frequent = frequent.repartition(4 * documents.sparkSession.sparkContext.defaultParallelism)
        known = LiteralMap(frequent.select("key", encode_word(F.col("key"), self.ranks).alias("value")),
                           "byte_pair_words", 1 << 18)
        return documents.withColumn("token_ids", F.flatten(F.transform(
            words(F.col("text")), lambda word: F.coalesce(known[word], encode_word(word, self.ranks)))))

    def decode(self, ids: Column) -> Column:
        """The bytes that a column of ids stands for."""
        # Strings may hold any bytes here, and joining them takes one pass.
        by_id = F.transform(F.array_sort(F.collect_list(F.struct("id", "piece"))), lambda p: p["piece"].cast("string"))
        spark = self.pieces.sparkSession
        spark.sql("DECLARE OR REPLACE VARIABLE byte_pair_pieces array<string>")
        spark.sql("SET VARIABLE byte_pair_pieces = (SELECT pieces FROM {all})", all=self.pieces.agg(by_id.alias("pieces")))
        pieces = F.expr("session.byte_pair_pieces")
        return F.array_join(F.transform(ids, lambda k: F.get(pieces, k)), "").cast("binary")

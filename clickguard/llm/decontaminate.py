"""Benchmark items inside training documents, found by spaced seeds.

A seed is the hash of some words of a window; a fixed mask says which ones
count and which are ignored.  The masks of a window cover every way in which
its words may differ: cut into blocks, a window with t changed words has all
but t blocks intact, and there is a mask for each choice of intact blocks.
Seeds of items and documents are joined, and around each hit the whole item is
compared with the document word by word.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickguard.session import reusable

#: Share of an item's words that a document has to contain, in order and in place.
LEAST_OVERLAP = 0.8

#: Items of at most so many words must stand in a document unchanged.
UNCHANGED_WORDS = 8

#: A passage of so many words of an item counts as a leak by itself, whatever share of the item it is.
PASSAGE_WORDS = 30

#: Seeds broadcast at once, about 64 MB; larger benchmarks are matched block by block.
SEEDS_PER_BLOCK = 1_000_000


def masks(block: int, blocks: int, intact: int) -> list[tuple[int, ...]]:
    """Every choice of ``intact`` among ``blocks`` blocks, as the first words of the chosen ones."""
    return [tuple(k * block for k in chosen) for chosen in combinations(range(blocks), intact)]


# Kinds of windows: words in a block and masks.  A kind of ten words stands two changes, one of fifteen three.
_SHORT = {n: (n, masks(n, 1, 1)) for n in range(2, UNCHANGED_WORDS + 1)}
_NINE, _TEN, _FIFTEEN = (3, masks(3, 3, 2)), (2, masks(2, 5, 3)), (3, masks(3, 5, 2))


def windows(n: int) -> tuple[tuple[int, list], range]:
    """Kind and first words of the windows of an item with ``n`` words.

    However a fifth of the words are changed, one of the windows has no more
    changes than its kind stands: with g windows of ten words there are at most
    2g + 1 changes, so for g > 1 one has two at most.  The passages of a long item may
    begin anywhere, and so do its windows.
    """
    if n <= UNCHANGED_WORDS:
        return _SHORT[n], range(1)
    if n == 9:
        return _NINE, range(1)
    if 15 <= n < 20:
        return _FIFTEEN, range(1)
    return _TEN, range(0, n - 9, 10 if n <= PASSAGE_WORDS else 1)


def word_hashes(text: str) -> Column:
    """Hashes of the lower-cased letter and digit runs of a text column."""
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+")
    return F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w))


def _with_seeds(rows: DataFrame, kinds: list[tuple[int, list]]) -> DataFrame:
    """One row per seed: the columns of ``rows`` but ``words``, the first word ``at`` and the ``seed``.

    Blocks are hashed first, so that a seed takes one step per block.  Words are
    exploded before the seeds are made, which lets these run in generated code.
    The outer form keeps the optimizer from testing the array's size in a filter
    below, which would hash every text anew for each of its words.
    """
    columns = [c for c in rows.columns if c != "words"]
    sizes = sorted({block for block, _ in kinds})

    def block_hashes(n: int) -> Column:
        return F.transform("words", lambda word, i: F.xxhash64(word, *[F.get("words", i + k) for k in range(1, n)]))

    hashed = [block_hashes(n).alias(f"_of_{n}") for n in sizes]
    places = rows.select(*columns, *hashed).select("*", F.posexplode_outer(f"_of_{sizes[0]}").alias("at", "_first")).where(
        "at is not null")
    seeds = [F.xxhash64(F.lit(f"{block} {mask}"), *[F.get(f"_of_{block}", F.col("at") + k) for k in mask])
             for block, chosen in kinds for mask in chosen]
    return places.select(*columns, "at", F.explode(F.array(*seeds)).alias("seed"))


def _slide(n: Column, change: Column) -> Column:
    now = n["now"] + change
    return F.struct(now.alias("now"), F.greatest(n["most"], now).alias("most"))


def find_benchmark_items(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark items that documents contain: (doc_id, item_id, first_word, item_words, overlap).

    One row for each document and item, with the best overlap: the share of
    the item's words that stand in the document in the same order without
    gaps.  An item counts as contained if LEAST_OVERLAP of it stand there,
    or of any PASSAGE_WORDS consecutive words of it; the overlap of a long item
    can thus be lower.  Case and punctuation don't count.  Items of up to
    UNCHANGED_WORDS words must stand there unchanged.  Single words are too common to prove
    anything and match nothing, like empty and null texts.
    """
    items = reusable(benchmark.select("item_id", word_hashes("text").alias("words")).where(F.size("words") > 1))
    by_kind: dict[str, tuple] = {}
    # Sorted, so that one benchmark always gives the same plan, in whatever order its rows arrive.
    for (n,) in sorted(items.select(F.size("words")).distinct().collect()):
        kind, starts = windows(n)
        by_kind.setdefault(str(kind), (kind, []))[1].append((n, starts.step))
    kinds = [kind for kind, _ in by_kind.values()] or [_TEN]
    seeds = items.select("item_id", F.lit(0).alias("at"), F.lit(0).cast("bigint").alias("seed")).limit(0)
    for kind, lengths in by_kind.values():
        for step in {step for _, step in lengths}:
            some = items.where(F.size("words").isin([n for n, s in lengths if s == step]))
            span = kind[0] * (max(max(mask) for mask in kind[1]) // kind[0] + 1)
            seeds = seeds.union(_with_seeds(some.select("item_id", F.size("words").alias("n"), "words"), [kind]).where(
                (F.col("at") % step == 0) & (F.col("at") <= F.col("n") - span) & ((F.col("at") == 0) | (F.col("n") >= 20))
            ).select("item_id", "at", "seed"))
    seeds = reusable(seeds.withColumnRenamed("at", "item_at"))
    blocks = max(1, -(-seeds.count() // SEEDS_PER_BLOCK))
    texts = _with_seeds(documents.select("doc_id", word_hashes("text").alias("words")), kinds)
    hits = None
    for block in range(blocks):
        part = seeds.where(F.pmod(F.hash("seed"), F.lit(blocks)) == block) if blocks > 1 else seeds
        some = texts.join(F.broadcast(part), "seed").select("doc_id", "item_id", (F.col("at") - F.col("item_at")).alias("shift"))
        hits = some if hits is None else hits.union(some)
    # All hits of one copy agree on the shift between document and item.
    places = reusable(hits.distinct())

    missing, item_words = F.greatest(-F.col("shift"), F.lit(0)), F.size("item")

    def same(k: Column) -> Column:
        return F.when(F.get("passage", k - missing) == F.get("item", k), 1).otherwise(0)

    positions = F.sequence(F.lit(0), item_words - 1)
    overlap = F.aggregate(positions, F.lit(0), lambda n, k: n + same(k)) / item_words
    # Same words among the last PASSAGE_WORDS, and the most so far.
    most = F.aggregate(positions, F.struct(F.lit(0).alias("now"), F.lit(0).alias("most")), lambda n, k: _slide(
        n, same(k) - F.when(k >= PASSAGE_WORDS, same(k - PASSAGE_WORDS)).otherwise(0)), lambda n: n["most"])
    unchanged = (item_words <= UNCHANGED_WORDS) & (F.col("overlap") == 1)
    leaked = unchanged | ((item_words > UNCHANGED_WORDS) & (F.col("overlap") >= LEAST_OVERLAP)) | (
        (item_words > PASSAGE_WORDS) & (F.col("most") / PASSAGE_WORDS >= LEAST_OVERLAP))
    # A generator, unlike a plain column, is evaluated once, not for every word that is compared.
    compared = (documents.select("doc_id", "text").join(places, "doc_id")
                .join(items.withColumnRenamed("words", "item"), "item_id")
                .select("doc_id", "item_id", "shift", "item", F.explode(F.array(F.slice(
                    word_hashes("text"), F.greatest("shift", F.lit(0)) + 1, item_words))).alias("passage"))
                .select("doc_id", "item_id", "shift", "item", F.inline(F.array(F.struct(
                    overlap.alias("overlap"), most.alias("most"))))))
    best = F.max(F.struct("overlap", (-F.col("shift")).alias("back"), item_words.alias("item_words")))
    return compared.where(leaked).groupBy("doc_id", "item_id").agg(best.alias("best")).select(
        "doc_id", "item_id", (-F.col("best.back")).alias("first_word"), "best.item_words", "best.overlap")


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Keep the documents that contain no benchmark item or long passage of one, rows without ``doc_id`` among them."""
    return documents.join(find_benchmark_items(documents, benchmark), "doc_id", "left_anti")

"""Shards by a consistent-hash ring with virtual nodes and bounded loads.

Every shard owns many points of a ring.  A document goes to the owner of the
next point clockwise from its own place; where that shard is full, it goes
on to the next one that has room.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: The ring has this many places; counts of documents by place are all that the plan needs.
RING_BITS = 12
POINTS_PER_SHARD = 64

_PIECES = "array<struct<place: int, low: bigint, high: bigint, shard: int, base: bigint>>"


def ring_owners(n_shards: int) -> list[int]:
    """Shard that owns each place of the ring.

    A shard's points depend on its own number only, so one more shard takes
    places over and moves none between the others.
    """
    points = {}
    for shard in range(n_shards):
        for k in range(POINTS_PER_SHARD):
            points.setdefault(zlib.crc32(f"{shard}/{k}".encode()) >> 32 - RING_BITS, shard)
    owners, owner = [0] * (1 << RING_BITS), points[min(points)]
    for place in reversed(range(1 << RING_BITS)):
        owners[place] = owner = points.get(place, owner)
    return owners


def place_loads(loads: Sequence[int], owners: Sequence[int], capacity: Sequence[int]) -> list[dict]:
    """Deal the documents of each place: first to the owner, what is left over clockwise to shards with room.

    Returns pieces: documents ``low`` to ``high`` of a place go to ``shard``,
    where they take the slots from ``base`` on.
    """
    used, placed, pieces = [0] * len(capacity), [0] * len(loads), []

    def put(place, shard):
        n = min(loads[place] - placed[place], capacity[shard] - used[shard])
        if n > 0:
            pieces.append({"place": place, "low": placed[place], "high": placed[place] + n, "shard": shard,
                           "base": used[shard]})
            placed[place] += n
            used[shard] += n

    for place, owner in enumerate(owners):
        put(place, owner)
    waiting: list[int] = []
    for lap in range(2):
        for place, owner in enumerate(owners):
            if not lap and placed[place] < loads[place]:
                waiting.append(place)
            while waiting and used[owner] < capacity[owner]:
                put(waiting[0], owner)
                if placed[waiting[0]] == loads[waiting[0]]:
                    waiting.pop(0)
    return pieces


def assign_shards(documents: DataFrame, n_shards: int) -> DataFrame:
    """Add ``shard`` and ``slot`` (from 0 without gaps in each shard); columns of these names are replaced.

    Loads are bounded by the mean: the numbers of documents in any two
    shards differ by one at most.  The place on the ring is a hash of
    ``doc_id``; rows without one share a place.  Only the document counts of
    the ring's places reach the driver.
    """
    place = F.shiftrightunsigned(F.xxhash64("doc_id"), 64 - RING_BITS).cast("int")
    loads = [0] * (1 << RING_BITS)
    for row in documents.groupBy(place.alias("place")).count().collect():
        loads[row.place] = row["count"]
    each, more = divmod(sum(loads), n_shards)
    pieces = place_loads(loads, ring_owners(n_shards), [each + (s < more) for s in range(n_shards)])
    plan = documents.sparkSession.range(1).select(F.inline(F.from_json(F.lit(json.dumps(pieces)), _PIECES)))
    rest = [c for c in documents.columns if c not in ("shard", "slot")]
    in_place = Window.partitionBy("place").orderBy(F.xxhash64("doc_id"), "doc_id")
    ranked = documents.select(*rest, place.alias("place")).withColumn("_rank", F.row_number().over(in_place) - 1)
    return ranked.join(F.broadcast(plan), "place").where("_rank >= low and _rank < high").select(
        *rest, "shard", (F.col("base") + F.col("_rank") - F.col("low")).alias("slot"))

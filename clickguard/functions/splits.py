"""Reproducible train / validation / test assignment from the row id.

The split is a pure function of ``uuid``: the first eight hex digits of
``md5('<seed>:' || uuid)`` read as an integer.  Rows sharing an id share a
split, and the result does not depend on order or partitioning, so no
shuffle or sample is needed to split a table of any size.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickguard.config import SPLIT_SEED, TEST_BOUND, VALIDATION_BOUND


def split_hash(uuid: Column, seed: int = SPLIT_SEED) -> Column:
    """Integer value of the first 8 hex digits of md5('<seed>:' || uuid)."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), uuid))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def split_name(h: Column) -> Column:
    """'test' below the first bound, 'validation' below the second, else 'train'."""
    return (F.when(h < TEST_BOUND, F.lit("test"))
            .when(h < VALIDATION_BOUND, F.lit("validation"))
            .otherwise(F.lit("train")))


def assign_split(uuid: Column, seed: int = SPLIT_SEED) -> Column:
    return split_name(split_hash(uuid, seed))

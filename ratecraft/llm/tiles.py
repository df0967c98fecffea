"""Comparing the members of groups of any size without giving one task a whole group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def deal_tiles(members: DataFrame, keys: list[str], member: Column, size: str, tile: int) -> DataFrame:
    """Copy each member to the tiles (ti, tj), ti <= tj, that compare its chunk with every chunk of its group.

    A group of ``size`` members is cut into ceil(size / tile) chunks by a hash of ``member``. Tile (i, j) gets the
    chunks i and j, so every pair of members meets in exactly one tile and a tile holds about two chunks at most.
    The result is dealt out by key and tile and sorted, ready for ``whole_groups``.
    """
    chunks = F.ceil(F.col(size) / F.lit(tile)).cast("int")
    dealt = (
        members.withColumn("chunks", chunks)
        .withColumn("chunk", F.pmod(F.xxhash64(member, F.lit(11)), F.col("chunks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
        .withColumn("ti", F.least("chunk", "other"))
        .withColumn("tj", F.greatest("chunk", "other"))
        .drop("chunks", "other", size)
    )
    return dealt.repartition(*keys, "ti", "tj").sortWithinPartitions(*keys, "ti", "tj")

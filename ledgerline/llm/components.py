"""Connected components of a graph that is stored as a table of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.tables import stored


def block_pairs(members: DataFrame, group: str, member: str, block: int, largest: int, blocks: int = 32) -> DataFrame:
    """Deal the rows of each group into blocks, and repeat them for every pair of blocks.

    Comparing the rows that share ``group``, ``one`` and ``two`` compares all rows of the group,
    with bounded rows at a time: about ``block`` a block, more in groups of over ``blocks``
    blocks, and ``largest`` at most.  ``mine`` is the block that the row itself is in.
    """
    size = F.col("group_size")
    count = F.greatest(F.least(F.ceil(size / block), F.lit(blocks)), F.ceil(size / largest)).cast("int")
    sizes = members.groupBy(F.col(group).alias("sized")).agg(F.count("*").alias("group_size"))
    dealt = members.join(sizes, F.col(group) == F.col("sized")).withColumn("group_blocks", count)
    mine = F.pmod(F.xxhash64(member), F.col("group_blocks")).cast("int")
    return (
        dealt.withColumn("mine", mine)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("group_blocks") - 1)))
        .withColumn("one", F.least("mine", "other"))
        .withColumn("two", F.greatest("mine", "other"))
        .drop("sized", "group_size", "group_blocks", "other")
        .repartition(group, "one", "two")  # else all pairs of a group may stay in one task
    )


def smallest_reached(ids: np.ndarray, linked: np.ndarray) -> np.ndarray:
    """For each of a few members, the smallest id that it reaches in the matrix ``linked``."""
    low = ids.astype(np.int64)
    while True:
        lower = np.minimum(low, np.where(linked, low[None, :], np.iinfo(np.int64).max).min(1))
        if (lower == low).all():
            return low
        low = lower


def _state(pairs: DataFrame) -> tuple:
    return tuple(pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v")), F.sum(F.hash("v", "u"))).first())


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that it reaches, for every linked node.

    ``links`` has two columns of integers; direction, repeats and links from a node to itself
    do not matter.  Alternates two steps until nothing changes: every node ties its larger
    neighbours to the smallest one, then its smaller ones.  Each step takes one minimum per
    node and one join, so a node with very many links needs no task of its own, and a chain of
    length n is done after about log n rounds.
    """
    a, b = links.columns
    pairs = stored(
        links.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
        .distinct(),
        "links",
    )
    state = _state(pairs)
    while True:
        both = pairs.unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("low"))
        large = (
            both.join(lowest, "u")
            .where(F.col("v") > F.col("u"))
            .select(F.col("v").alias("u"), F.least("u", "low").alias("v"))
            .distinct()
        )
        lowest = large.groupBy("u").agg(F.min("v").alias("low"))
        ties = F.explode(F.array(F.struct(F.col("u").alias("u"), "low"), F.struct(F.col("v").alias("u"), "low")))
        small = large.join(lowest, "u").select(ties.alias("tie"))
        small = small.select(F.col("tie.u").alias("u"), F.col("tie.low").alias("v")).where("u != v").distinct()
        pairs = stored(small, "links")
        before, state = state, _state(pairs)
        if state == before:
            break
    roots = pairs.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return pairs.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)

"""Sets of integer ids that are small enough to send to every task: one bit per id.

Ids that a system hands out lie close together, so a set of many millions takes a few megabytes, and rows can be
checked against it where they are, without a shuffle. Ids that are scattered too far have no such set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.tables import staged

# A block holds 64 words of 64 bits for 4,096 neighbouring ids; so many blocks take about 60 MB.
MOST_BLOCKS = 100_000


def id_set(ids: DataFrame, key: str) -> DataFrame | None:
    """``(_block, _words)``: the ids in the bigint column ``key``, or ``None`` if they need too many blocks."""
    words = ids.where(F.col(key).isNotNull()).groupBy(
        F.shiftright(key, 12).alias("_block"), F.shiftright(key, 6).bitwiseAND(F.lit(63)).cast("int").alias("_place")
    ).agg(F.expr(f"bit_or(shiftleft(1L, cast({key} & 63 as int)))").alias("_word"))
    words = staged(words)
    if words.select("_block").distinct().count() > MOST_BLOCKS:
        return None
    return words.groupBy("_block").agg(
        F.map_from_entries(F.collect_list(F.struct("_place", "_word"))).alias("_found")).select(
        "_block", F.expr("transform(sequence(0, 63), i -> coalesce(try_element_at(_found, i), 0L))").alias("_words"))


def with_membership(rows: DataFrame, key: str, ids: DataFrame, name: str) -> DataFrame:
    """``rows`` with the boolean column ``name``: whether ``key`` is in the set ``ids``; false for a null."""
    bit = F.expr(f"shiftright(_words[cast(shiftright({key}, 6) & 63 as int)], cast({key} & 63 as int)) & 1 = 1")
    return (rows.join(F.broadcast(ids), F.shiftright(key, 12) == F.col("_block"), "left")
            .withColumn(name, F.coalesce(bit, F.lit(False))).drop("_block", "_words"))


def marked(rows: DataFrame, key: str, ids: DataFrame, name: str) -> DataFrame:
    """``rows`` with the boolean column ``name``: whether ``key`` is among those of ``ids``, however far they are scattered."""
    found = id_set(ids, key)
    if found is not None:
        return with_membership(rows, key, found, name)
    return (rows.join(ids.select(key, F.lit(True).alias(name)).distinct(), key, "left")
            .withColumn(name, F.coalesce(name, F.lit(False))))

"""Joins that stay balanced when one key holds a large share of the rows.

A shuffle join sends every row of a key to one task. When a single key
(a very active client, say) holds a third of the fact rows, that task does a
third of the work. :func:`salted_join` splits such *hot* keys: their rows on
the large side are spread over sub-keys, and the matching rows of the other
side are copied once per sub-key. Other keys join as usual.

A key is hot when it fills more than a fair partition, and it is split into
as many parts as it would fill, so the splitting follows the cluster's number
of shuffle partitions. :func:`hot_keys` estimates this from a seeded sample
and writes the keys down once; both sides of the join read that one small
table, which keeps the join exact whatever the sample says.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.tables import staged

SALT = "_salt"


def shuffle_partitions(df: DataFrame) -> int:
    """The session's number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def hot_keys(df: DataFrame, key: str, fraction: float = 0.02, seed: int = 7) -> DataFrame:
    """Keys that fill more than one fair shuffle partition: ``_hot`` and ``_parts``.

    Shares add up to one, so there are fewer such keys than partitions (up to the
    sample's error), and the result is small enough to broadcast. Nulls are never hot.
    """
    fair = max(df.count() * fraction / shuffle_partitions(df), 1.0)
    counts = (df.sample(fraction=fraction, seed=seed).where(F.col(key).isNotNull())
              .groupBy(F.col(key).alias("_hot")).agg(F.count(F.lit(1)).alias("c")))
    return staged(counts.where(F.col("c") > fair)
                  .select("_hot", F.ceil(F.col("c") / F.lit(fair)).cast("int").alias("_parts")))


def salted_join(big: DataFrame, small: DataFrame, key: str, how: str, hot: DataFrame,
                spread: Column) -> DataFrame:
    """``big.join(small, key, how)`` with the keys of ``hot`` split into their parts.

    ``spread`` is a deterministic per-row column of ``big`` (a row id), so a
    recomputed task lands every row in the same sub-key again. ``how`` is
    ``inner``, ``left``, ``left_semi`` or ``left_anti`` (``big`` is the left).
    Rows with a null key match nothing and are spread over all partitions.
    """
    parts = F.broadcast(hot.withColumnRenamed("_hot", key))
    rows = big.join(parts, key, "left")
    n = F.when(F.col(key).isNull(), F.lit(shuffle_partitions(big))) \
        .otherwise(F.coalesce("_parts", F.lit(1)))
    rows = rows.withColumn(SALT, F.pmod(F.xxhash64(spread), n).cast("int")).drop("_parts")
    copies = F.sequence(F.lit(0), F.coalesce("_parts", F.lit(1)) - 1)
    matches = small.join(parts, key, "left").withColumn(SALT, F.explode(copies)).drop("_parts")
    return rows.join(matches, [key, SALT], how).drop(SALT)

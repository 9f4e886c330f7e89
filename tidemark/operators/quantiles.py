"""Exact and approximate quantiles, and the interquartile outlier fence.

Exact quantiles without a single-task merge
-------------------------------------------
Spark's ``percentile`` keeps a count per distinct value and merges all of
them in one task. :func:`exact_quantiles` instead:

1. counts rows per distinct value (partial aggregation before the shuffle,
   so a value held by a third of the rows costs one row per map task);
2. assigns each distinct value to an order-preserving bucket
   (``floor(ln|x| * K)`` with the sign folded in), a deterministic function,
   so every evaluation agrees on the buckets;
3. sums counts per bucket (a table of at most a few thousand rows whose size
   depends on the value range, not on the data volume) and turns them into
   rank offsets with a window over that small table;
4. ranks values inside their bucket with a window partitioned by bucket;
5. keeps only the distinct values whose rank range covers a target rank.

The result is exact (linear interpolation between closest ranks, as in
``numpy.quantile``).

The distinct values are staged as Parquet first, because two steps read them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.tables import staged

# Buckets per unit of natural log; each bucket spans a factor e^(1/64) ~ 1.6%.
LOG_BUCKETS = 64
# Keeps every bucket key of a finite positive double above zero.
_LOG_SHIFT = 60_000


def _bucket(v: Column, per_log: int) -> Column:
    """Order-preserving bucket of a finite double."""
    inf = float("inf")
    pos = F.when(F.abs(v) == F.lit(inf), F.lit(2 ** 40)).otherwise(
        F.floor(F.ln(F.abs(v)) * per_log) + _LOG_SHIFT + 1)
    return (F.when(v > 0, pos).when(v < 0, -pos).otherwise(F.lit(0))).cast("long")


def count_values(df: DataFrame, col: str) -> DataFrame:
    """``(v, c)``: how often each value occurs, without nulls and NaN. Counts of several tables add up."""
    v = F.col(col).cast("double")
    vals = df.select(v.alias("v")).where(F.col("v").isNotNull() & ~F.isnan("v"))
    return vals.groupBy("v").agg(F.count(F.lit(1)).alias("c"))


def exact_quantiles(df: DataFrame, col: str, probs: Sequence[float],
                    per_log: int = LOG_BUCKETS) -> DataFrame:
    """One row: ``n`` and ``q0, q1, ...`` for ``probs``, linearly interpolated.

    Nulls and NaN are ignored. With no values, every quantile is null.
    """
    return counted_quantiles(staged(count_values(df, col)), probs, per_log)


def counted_quantiles(counts: DataFrame, probs: Sequence[float], per_log: int = LOG_BUCKETS) -> DataFrame:
    """:func:`exact_quantiles` of values that :func:`count_values` has counted."""
    dist = counts.withColumn("b", _bucket(F.col("v"), per_log))

    per_bucket = dist.groupBy("b").agg(F.sum("c").alias("bc"))
    # Rank offsets per bucket: a window over the small bucket table only.
    offsets = per_bucket.select(
        "b",
        (F.sum("bc").over(Window.orderBy("b").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("off"),
        F.sum("bc").over(Window.partitionBy(F.lit(1))).alias("n"),
    ).fillna(0, subset=["off"])

    in_bucket = Window.partitionBy("b").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = (dist.withColumn("cum", F.sum("c").over(in_bucket))
              .join(F.broadcast(offsets), "b")
              .select("v", "n",
                      (F.col("off") + F.col("cum") - F.col("c") + 1).alias("first_rank"),
                      (F.col("off") + F.col("cum")).alias("last_rank")))

    # Target 1-based ranks: floor(h)+1 and floor(h)+2 with h = (n-1)p.
    targets = []
    for i, p in enumerate(probs):
        h = (F.col("n") - 1) * F.lit(float(p))
        lo = F.floor(h).cast("long")
        frac = h - lo
        targets.append((i, lo + 1, F.least(lo + 2, F.col("n")), frac))

    picks = [F.coalesce(F.max("n"), F.lit(0)).cast("long").alias("n")]
    for i, r_lo, r_hi, frac in targets:
        in_lo = (F.col("first_rank") <= r_lo) & (r_lo <= F.col("last_rank"))
        in_hi = (F.col("first_rank") <= r_hi) & (r_hi <= F.col("last_rank"))
        picks += [
            F.max(F.when(in_lo, F.col("v"))).alias(f"lo{i}"),
            F.max(F.when(in_hi, F.col("v"))).alias(f"hi{i}"),
            F.max(frac).alias(f"f{i}"),
        ]
    # One global aggregate over the distinct values; the partial aggregation
    # runs per partition, so only one small row per task reaches the merge.
    agg = ranked.agg(*picks)
    qs = [
        (F.col(f"lo{i}") + F.col(f"f{i}") * (F.col(f"hi{i}") - F.col(f"lo{i}"))).alias(f"q{i}")
        for i in range(len(probs))
    ]
    return agg.select("n", *qs)


def approx_quantiles(df: DataFrame, col: str, probs: Sequence[float],
                     accuracy: int = 10_000) -> DataFrame:
    """One row: ``n`` and ``q0, q1, ...`` from Spark's quantile sketch.

    Each quantile is an input value whose rank is within ``n / accuracy`` of
    the exact one (the default gives 0.01% rank error).
    """
    v = F.col(col).cast("double")
    vals = df.select(v.alias("v")).where(F.col("v").isNotNull() & ~F.isnan("v"))
    arr = F.percentile_approx("v", [float(p) for p in probs], accuracy)
    out = vals.agg(F.count(F.lit(1)).alias("n"), arr.alias("qs"))
    return out.select("n", *[F.col("qs")[i].alias(f"q{i}") for i in range(len(probs))])


def iqr_fence(quartiles: DataFrame, k: float = 3.0) -> DataFrame:
    """From a row with ``n, q0, q1`` (Q1, Q3): ``n, q1, q3, iqr, lower, upper``."""
    q1, q3 = F.col("q0"), F.col("q1")
    iqr = q3 - q1
    return quartiles.select(
        F.col("n").cast("long").alias("n"), q1.alias("q1"), q3.alias("q3"), iqr.alias("iqr"),
        (q1 - F.lit(k) * iqr).alias("lower"), (q3 + F.lit(k) * iqr).alias("upper"))


def exact_fence(df: DataFrame, col: str, k: float = 3.0) -> DataFrame:
    """Interquartile fence ``[Q1 - k*IQR, Q3 + k*IQR]`` from exact quartiles."""
    return iqr_fence(exact_quantiles(df, col, (0.25, 0.75)), k)


def counted_fence(counts: DataFrame, k: float = 3.0) -> DataFrame:
    """The same fence from the counts of :func:`count_values`."""
    return iqr_fence(counted_quantiles(counts, (0.25, 0.75)), k)


def approx_fence(df: DataFrame, col: str, k: float = 3.0, accuracy: int = 10_000) -> DataFrame:
    """The same fence from sketch quartiles (rank error ``n / accuracy``)."""
    return iqr_fence(approx_quantiles(df, col, (0.25, 0.75), accuracy), k)

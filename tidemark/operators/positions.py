"""1-based positions over a whole ordered table, without a one-task window.

``row_number()`` over a window with no partition moves every row into one
task. :func:`with_positions` instead

1. sorts the table (range partitioning, so every task sorts a slice);
2. writes the sorted table to the shared checkpoint folder, which fixes
   the slices: a task recomputed after an executor loss reads the same rows
   in the same order, and the sort's sampling never runs twice;
3. counts rows per slice (one number per partition, collected: the list is
   as long as the number of partitions) and turns the counts into offsets;
4. numbers rows inside each slice with ``monotonically_increasing_id``,
   whose low bits are the row index within the partition.

For small results (top-n lists, bounded tables) a plain window is cheaper and
the callers use one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.tables import checkpointed

_LOW_BITS = 33  # monotonically_increasing_id = (partition index << 33) + row index


def with_positions(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """``df`` ordered by ``order`` with a 1-based ``name`` column, fully distributed."""
    ordered = checkpointed(df.orderBy(*order))
    tagged = ordered.select("*", F.spark_partition_id().alias("_pid"),
                            F.monotonically_increasing_id().alias("_mid"))
    counts = dict(tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("c")).collect())
    offsets, run = [], 0
    for pid in range(max(counts, default=-1) + 1):
        offsets.append(run)
        run += counts.get(pid, 0)
    if not offsets:
        return tagged.select(F.lit(None).cast("long").alias(name), *df.columns).where(F.lit(False))
    offset = F.element_at(F.array(*[F.lit(o).cast("long") for o in offsets]), F.col("_pid") + 1)
    index = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), _LOW_BITS)
    return tagged.select((offset + index + 1).alias(name), *df.columns)

"""Connected components of a link table by alternating star contractions.

Each pass points every node's neighbours at the smallest node it knows. The
number of links never grows, and the number of passes grows with the logarithm of
the longest chain. Nodes and links stay on the executors; only one count per pass
comes back to tell when every component is a star around its smallest node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.tables import staged


def _star(links: DataFrame, large: bool) -> DataFrame:
    """One contraction: ``(node, to)`` links rewired to each centre's smallest neighbour."""
    back = links.select(F.col("to").alias("node"), F.col("node").alias("to"))
    # Large: a centre's greater neighbours move. Small: its smaller ones and itself.
    around = links.unionByName(back) if large else links
    least = staged(around.groupBy("node").agg(F.min("to").alias("least"))
                   .withColumn("least", F.least("least", "node")))
    moved = around.join(least, "node")
    if large:
        out = moved.where("to > node").select(F.col("to").alias("node"), F.col("least").alias("to"))
    else:
        out = (moved.select(F.col("to").alias("node"), F.col("least").alias("to"))
               .unionByName(least.select("node", F.col("least").alias("to"))))
    return out.where("node <> to")


def _unsettled(links: DataFrame) -> int:
    """How many nodes still have several links, or one although others point at them."""
    ends = links.select(F.explode(F.array(
        F.struct(F.col("node").alias("id"), F.lit(1).alias("leaves"), F.lit(0).alias("enters")),
        F.struct(F.col("to").alias("id"), F.lit(0).alias("leaves"), F.lit(1).alias("enters")),
    )).alias("end")).select("end.*")
    return (ends.groupBy("id").agg(F.sum("leaves").alias("leaves"), F.max("enters").alias("enters"))
            .where("leaves > 1 or (leaves = 1 and enters = 1)").count())


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links`` (two long columns, any direction).

    ``component`` is the smallest node reached. Nulls, loops and repeated links
    are ignored. A table without links gives no rows.
    """
    a, b = links.columns
    now = staged(links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to"))
                 .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
                 .distinct())

    while _unsettled(now):
        now = staged(_star(staged(_star(now, large=True)), large=False).distinct())
    roots = now.groupBy("to").agg(F.lit(1).alias("_")).select(F.col("to").alias("node"),
                                                              F.col("to").alias("component"))
    return now.select("node", F.col("to").alias("component")).unionByName(roots)

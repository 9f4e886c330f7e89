"""Shuffle a table of any size uniformly and deal it into shards of equal length.

The shuffle takes two passes. The first scatters the records into buckets by a seeded hash, so that each
bucket fits in memory. The second loads one bucket per task, puts it in a random order with the Fisher-Yates
shuffle and writes it. The buckets one after another are a uniform order of all records, and
shards are equal lengths of it. No record moves again for that, so a shard lies in
consecutive files.

The hash covers a record's place in the stored table, not its contents. Copies and repeated keys
spread like all other records. The same files, read in the same splits, and the same seed give the same order,
also when a lost task runs again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.tables import read_table, staged

BUCKET_BYTES = 64 << 20
SLICE_ROWS = 1000


def _shuffle(seed: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (batches := list(batches)):
            return
        bucket = pa.Table.from_batches(batches)
        number = TaskContext.get().partitionId()
        # Batches arrive in any order, so the shuffle starts from the order of the stored table.
        order = np.argsort(bucket["place"].to_numpy())
        order = order[np.random.default_rng([seed, number]).permutation(len(order))]
        for start in range(0, len(order), SLICE_ROWS):
            part = bucket.select(["record"]).take(order[start:start + SLICE_ROWS]).combine_chunks()
            rows = len(part)
            yield from (part.append_column("bucket", pa.array(np.full(rows, number, np.int32)))
                        .append_column("place", pa.array(np.arange(start, start + rows))).to_batches())
    return run


def shuffled(records: DataFrame, size: Column, seed: int = 0, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """``(record, position)``: every record as a struct, at its place from 0 in a uniform random order.

    ``size`` is the bytes that a record takes; the buckets hold about ``bucket_bytes`` of them. ``records`` must
    be a stored table: it is read twice, and a lost task has to find its rows in the same order.
    """
    total = records.agg(F.sum(size.cast("long"))).first()[0] or 0
    buckets = max(1, -(-total // bucket_bytes))
    placed = records.select(F.struct("*").alias("record"), F.monotonically_increasing_id().alias("place"))
    schema = T.StructType([placed.schema["record"], T.StructField("bucket", T.IntegerType()),
                           T.StructField("place", T.LongType())])
    written = staged(placed.repartition(buckets, F.xxhash64(F.lit(seed), "place"))
                     .mapInArrow(_shuffle(seed), schema))
    # One small row per bucket.
    rows = written.groupBy("bucket").agg(F.count(F.lit(1)).alias("rows"))
    before = rows.select("bucket", (F.sum("rows").over(Window.orderBy("bucket")) - F.col("rows")).alias("before"))
    return written.join(F.broadcast(before), "bucket").select(
        "record", (F.col("before") + F.col("place")).alias("position"))


def shards(records: DataFrame, size: Column, count: int = 16, seed: int = 0,
           bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """``(record, shard, slot)``: ``records`` shuffled into ``count`` shards whose lengths differ by one at most.

    Slots count from 0 without gaps in every shard. Nulls, repeated records and columns of any name are
    kept as they are. An empty table gives no rows, and fewer records than shards leave some shards empty.
    """
    order = shuffled(records, size, seed, bucket_bytes)
    total = records.count()
    shard = F.expr(f"position * {count} div {max(total, 1)}")
    first = F.expr(f"(shard * {total} + {count - 1}) div {count}")  # the smallest position of the shard
    return (order.withColumn("shard", shard)
            .select("record", F.col("shard").cast("int").alias("shard"), (F.col("position") - first).alias("slot")))


def write_shards(dealt: DataFrame, path: str) -> None:
    """Write the shards as Parquet folders ``shard=0``, ``shard=1`` and so on under ``path``, which must be new.

    Nothing is shuffled. Files hold their ``slot``, which gives the order to read them in.
    """
    dealt.write.partitionBy("shard").parquet(path)


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Shard and slot of every document in 16 shards of equally many, with size and checksum of its text."""
    docs = read_table(spark, root, "documents")
    text = F.coalesce("record.text", F.lit(""))
    return shards(docs, F.coalesce(F.octet_length("text"), F.lit(0)) + 1).select(
        "record.doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))

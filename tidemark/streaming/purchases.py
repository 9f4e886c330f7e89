"""Continuous landing and cleaning of purchase files with Structured Streaming.

Landed purchase files (Parquet, one row per landed line with the landing columns) are read as a file stream. A
line is parsed and checked against the clients once, in the micro-batch that it lands in. The two other rules look at
all lines so far: a new line can move the outlier fence or arrive before the line that held its purchase id. Running
state keeps their cost near that of the batch:

* ``amounts`` counts the lines of every distinct amount. The counts of a batch are added to it, and the fence
  follows from it alone.
* ``candidates`` holds the lines that may be kept now or later. Of the lines of a batch with the same purchase id
  and amount only the first can be. Every file of them is sorted by id, so a look-up skips most of what lies outside
  the ids asked for.
* Only the ids of new lines, and of lines with an amount that the fence has just moved over, can change their
  purchase. ``changes`` lists the purchases that these ids lose (``sign`` -1) and gain (+1).
* Most ids have a single line ever. Such a line is compared with no other, so it is neither sorted nor shuffled.

Silver purchases, monthly sales, the client summary and the cleaning counters are sums over these changes. Progress
(which files were processed) lives in the stream's checkpoint, and what a batch wrote in its
:class:`~tidemark.streaming.batches.BatchLog`, so a stopped stream restarts where it left off.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions.money import as_money, mean_half_up, round_money
from tidemark.functions.text import month_key
from tidemark.operators import marts
from tidemark.operators.cleaning import (
    BATCH,
    PURCHASE_COLUMNS,
    PURCHASE_REASONS,
    ROW_KEY,
    named_counters,
    tag_through_client_check,
)
from tidemark.operators.id_sets import marked
from tidemark.operators.quantiles import count_values, counted_fence
from tidemark.streaming.batches import BatchLog
from tidemark.tables import ARRIVAL, DEFAULT_AS_OF, PURCHASE_FIELDS, staged, stored

LANDED_PURCHASE_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in PURCHASE_FIELDS]
    + [T.StructField("src_file", T.StringType()), T.StructField("src_line", T.LongType()),
       T.StructField("landed_at", T.TimestampNTZType())])

_LINE = (*ARRIVAL, *ROW_KEY, "client_id", "date_purchase", "product")


def _inside(fence: Row | None) -> Column:
    """Whether an amount lies within the fence; without amounts there is no fence."""
    if fence is None or fence.lower is None:
        return F.lit(True)
    return F.col("amount").between(fence.lower, fence.upper)


def _moved_over(before: Row, after: Row, amount: str) -> Column:
    """Amounts between the old and the new place of either end of the fence."""
    if before.lower is None:
        return F.lit(False)
    a = F.col(amount)
    return (((a >= min(before.lower, after.lower)) & (a < max(before.lower, after.lower)))
            | ((a > min(before.upper, after.upper)) & (a <= max(before.upper, after.upper))))


def _candidates(passing: DataFrame, repeated: DataFrame) -> DataFrame:
    """The first line of every purchase id and amount; ids outside ``repeated`` have one line."""
    columns = ("purchase_id", "amount", *_LINE)
    lines = marked(passing, "purchase_id", repeated, "_repeated")
    first = (lines.where("_repeated").groupBy("purchase_id", "amount").agg(F.min(F.struct(*_LINE)).alias("line"))
             .select("purchase_id", "amount", "line.*"))
    return lines.where("not _repeated").select(*columns).unionByName(first).sortWithinPartitions("purchase_id")


def _changes(log: BatchLog, folder: str, batch_id: int, repeated: DataFrame, before: Row | None, after: Row) -> DataFrame:
    """Purchases that a batch takes out (``sign`` -1) and puts in (+1)."""
    new = log.spark.read.parquet(f"{folder}/candidates")
    # Ids whose lines must be compared: those with several lines, and those that the fence has moved over.
    ids = repeated
    if before is not None:
        low, high = new.agg(F.min("purchase_id"), F.max("purchase_id")).first()
        earlier = log.every("candidates")
        ids = ids.unionByName(marked(earlier.where(F.col("purchase_id").between(low, high)).select("purchase_id"),
                                     "purchase_id", new, "_new").where("_new").select("purchase_id"))
        # Most moves of the fence pass over no amount at all, which the small table of amounts tells.
        if not log.latest("amounts").where(_moved_over(before, after, "v")).isEmpty():
            ids = ids.unionByName(earlier.where(_moved_over(before, after, "amount")).select("purchase_id"))
    ids = staged(ids.distinct())
    low, high = ids.agg(F.min("purchase_id"), F.max("purchase_id")).first()
    single = (marked(new, "purchase_id", ids, "_compared").where(~F.col("_compared") & _inside(after))
              .select(F.lit(1).alias("sign"), *PURCHASE_COLUMNS))
    line = F.struct(*_LINE, "amount")
    compared = log.every("candidates", folder).where(F.col("purchase_id").between(low, high))
    found = (marked(compared, "purchase_id", ids, "_compared").where("_compared")
             .groupBy("purchase_id").agg(
                 F.min(F.when(_inside(before) & (F.col(BATCH) != batch_id), line)).alias("old"),
                 F.min(F.when(_inside(after), line)).alias("new"))
             .where(~F.col("old").eqNullSafe(F.col("new"))))
    signed = F.array(F.struct(F.lit(-1).alias("sign"), F.col("old").alias("line")),
                     F.struct(F.lit(1).alias("sign"), F.col("new").alias("line")))
    return (found.select("purchase_id", F.explode(signed).alias("c")).where("c.line is not null")
            .select("purchase_id", "c.sign", "c.line.*").select("sign", *PURCHASE_COLUMNS).unionByName(single))


def process_batch(work: str, clean_clients: DataFrame, as_of: _dt.datetime):
    """What to do with each micro-batch: land its lines, tag them, and note what they change."""
    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        log = BatchLog(spark, work)

        def write(folder: str) -> None:
            def kept(df: DataFrame, table: str) -> DataFrame:
                return stored(df, f"{folder}/{table}")

            started = bool(log.folders())
            if not started:
                kept(clean_clients, "clients")
            tagged = tag_through_client_check(kept(batch, "landing"), clean_clients, as_of, batch=batch_id)
            kept(tagged.groupBy("reason").agg(F.count(F.lit(1)).alias("n")), "reasons")
            passing = tagged.where("reason is null")
            repeated = staged(passing.groupBy("purchase_id").count().where("count > 1").select("purchase_id"))
            kept(_candidates(passing, repeated), "candidates")
            amounts = count_values(passing, "amount")
            if started:
                amounts = amounts.unionByName(log.latest("amounts")).groupBy("v").agg(F.sum("c").alias("c"))
            after = kept(counted_fence(kept(amounts, "amounts")), "fence").first()
            before = log.latest("fence").first() if started else None
            changes = kept(_changes(log, folder, batch_id, repeated, before, after), "changes")
            money = F.when(F.col("sign") < 0, -as_money("amount")).otherwise(as_money("amount"))
            totals = F.sum(money).alias("_sum"), F.sum("sign").alias("_n")
            kept(changes.groupBy(month_key("date_purchase").alias("mois")).agg(*totals), "month_changes")
            kept(changes.groupBy("client_id", "date_purchase").agg(*totals), "client_changes")

        log.once(batch_id, write)
    return process


def landed(spark: SparkSession, work: str) -> DataFrame:
    """The landing table: every landed row so far."""
    return BatchLog(spark, work).every("landing")


def _summed(log: BatchLog, table: str, *keys: str) -> DataFrame:
    """Totals over the changes of all batches, where purchases are left."""
    return log.every(table).groupBy(*keys).agg(F.sum("_sum").alias("_sum"), F.sum("_n").alias("_n")).where("_n > 0")


def silver_purchases(spark: SparkSession, work: str) -> DataFrame:
    """Clean purchases as of the last finished batch."""
    changes = BatchLog(spark, work).every("changes")
    # Only ids that once lost a purchase have changes that cancel out.
    changes = marked(changes, "purchase_id", changes.where("sign < 0").select("purchase_id"), "_lost")
    left = changes.where("_lost").groupBy(*PURCHASE_COLUMNS).agg(F.sum("sign").alias("n")).where("n > 0").drop("n")
    return changes.where("not _lost").select(*PURCHASE_COLUMNS).unionByName(left)


def monthly_sales(spark: SparkSession, work: str) -> DataFrame:
    """Revenue, mean basket and count per month as of the last finished batch, oldest month first."""
    months = _summed(BatchLog(spark, work), "month_changes", "mois")
    return months.select("mois", round_money("_sum").alias("chiffre_affaires"),
                         mean_half_up("_sum", "_n").alias("panier_moyen"), F.col("_n").alias("nb_achats")).orderBy("mois")


def client_summary(spark: SparkSession, work: str) -> DataFrame:
    """Every clean client with its purchases as of the last finished batch."""
    log = BatchLog(spark, work)
    stats = (_summed(log, "client_changes", "client_id", "date_purchase").groupBy("client_id").agg(
        F.sum("_sum").alias("_sum"), F.sum("_n").alias("nb_achats"),
        F.min("date_purchase").alias("premier_achat"), F.max("date_purchase").alias("dernier_achat")))
    return marts.with_stats(spark.read.parquet(f"{log.folders()[0]}/clients"), marts.rounded_stats(stats))


def cleaning_stats(spark: SparkSession, work: str) -> DataFrame:
    """Lines removed by each rule as of the last finished batch."""
    log = BatchLog(spark, work)
    outside = log.latest("amounts").select(F.col("v").alias("amount"), "c").where(~_inside(log.latest("fence").first()))
    rows = (log.every("reasons").select(F.coalesce("reason", F.lit("passed")).alias("r"), "n")
            .unionByName(outside.select(F.lit("outlier").alias("r"), F.col("c").alias("n")))
            .unionByName(log.every("month_changes").select(F.lit("kept").alias("r"), F.col("_n").alias("n"))))

    def lines(*reasons: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("r").isin(*reasons), F.col("n"))), F.lit(0))

    by_line = [r for r in PURCHASE_REASONS if r not in ("outlier", "duplicate")]
    return named_counters(rows.agg(
        lines("passed", *by_line).alias("initial_rows"), *[lines(r).alias(r) for r in (*by_line, "outlier")],
        (lines("passed") - lines("outlier")).alias("_passing"), lines("kept").alias("final_rows")), PURCHASE_REASONS)


def start_purchase_stream(spark: SparkSession, source: str, work: str,
                          clean_clients: DataFrame, as_of: _dt.datetime = DEFAULT_AS_OF,
                          files_per_batch: int | None = None) -> StreamingQuery:
    """Start processing every landed purchase file available in ``source``.

    Runs until the files present are processed (``availableNow``); start it
    again to pick up files that arrived since. ``clean_clients`` is held
    fixed for the life of the stream.
    """
    reader = spark.readStream.schema(LANDED_PURCHASE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(source)
    return (stream.writeStream.foreachBatch(process_batch(work, clean_clients, as_of))
            .option("checkpointLocation", f"{work}/_progress")
            .trigger(availableNow=True).start())

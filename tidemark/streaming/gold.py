"""Gold tables that stay current while client files and purchase files both land.

Both kinds of landed files feed one stream. A purchase line is parsed once, when it lands, and kept as a compact
typed row with the first rule that it fails by itself. Whether its client is known, whether its amount lies within
the fence and whether it is the first arrival of its id can change with any later line of either kind. Every batch
decides these three anew from the compact rows, so a purchase that landed before its client counts as soon as the
client has landed, and one that an earlier arrival replaces leaves the totals. A batch costs its own parsing plus
aggregations over the typed rows of all batches.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators import marts
from tidemark.operators.cleaning import ClientCleaning, PurchaseCleaning, recheck_clients, tag_lines
from tidemark.streaming.batches import BatchLog
from tidemark.streaming.purchases import LANDED_PURCHASE_SCHEMA
from tidemark.tables import ARRIVAL, CLIENT_FIELDS, DEFAULT_AS_OF, PURCHASE_FIELDS, stored

LANDED_CLIENT_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in CLIENT_FIELDS]
                                    + LANDED_PURCHASE_SCHEMA.fields[len(PURCHASE_FIELDS):])
GOLD = ("client_summary", "product_stats", "monthly_sales")


def _lines(stream: DataFrame, kind: str, fields) -> DataFrame:
    return stream.select(F.lit(kind).alias("kind"), F.array(*fields).alias("line"), *ARRIVAL)


def _of_kind(batch: DataFrame, kind: str, fields) -> DataFrame:
    return batch.where(F.col("kind") == kind).select(
        *[F.col("line")[i].alias(c) for i, c in enumerate(fields)], *ARRIVAL)


def process_batch(work: str, as_of: _dt.datetime = DEFAULT_AS_OF):
    """What to do with each micro-batch of client and purchase lines."""
    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        log = BatchLog(spark, work)

        def write(folder: str) -> None:
            new = stored(batch, f"{folder}/landing")
            stored(tag_lines(_of_kind(new, "purchase", PURCHASE_FIELDS), as_of, batch_id), f"{folder}/tagged")
            clients = ClientCleaning(_of_kind(log.every("landing", folder), "client", CLIENT_FIELDS), as_of) \
                .keep_winners().clean
            purchases = PurchaseCleaning(None, None, as_of, tagged=recheck_clients(
                log.every("tagged", folder), clients)).keep_winners().clean
            stored(marts.client_summary(clients, purchases), f"{folder}/client_summary")
            stored(marts.product_stats(purchases), f"{folder}/product_stats")
            stored(marts.monthly_sales(purchases), f"{folder}/monthly_sales")

        log.once(batch_id, write)
    return process


def start_gold_stream(spark: SparkSession, client_files: str, purchase_files: str, work: str,
                      as_of: _dt.datetime = DEFAULT_AS_OF) -> StreamingQuery:
    """Process every landed client and purchase file that is there; start it again for files landed since."""
    clients = spark.readStream.schema(LANDED_CLIENT_SCHEMA).parquet(client_files)
    purchases = spark.readStream.schema(LANDED_PURCHASE_SCHEMA).parquet(purchase_files)
    lines = _lines(clients, "client", CLIENT_FIELDS).unionByName(_lines(purchases, "purchase", PURCHASE_FIELDS))
    return (lines.writeStream.foreachBatch(process_batch(work, as_of))
            .option("checkpointLocation", f"{work}/_progress").trigger(availableNow=True).start())


def gold_rows(spark: SparkSession, work: str) -> DataFrame:
    """The three current gold tables as one: ``(table_name, row_key, revenue, mean_amount, purchases)``."""
    log = BatchLog(spark, work)
    out = None
    for table, columns in zip(GOLD, (("client_id", "total_achats", "panier_moyen", "nb_achats"),
                                     ("product", "chiffre_affaires", "prix_moyen", "nb_ventes"),
                                     ("mois", "chiffre_affaires", "panier_moyen", "nb_achats"))):
        key, revenue, mean, count = columns
        rows = log.latest(table).select(
            F.lit(table).alias("table_name"), F.col(key).cast("string").alias("row_key"),
            F.col(revenue).alias("revenue"), F.col(mean).alias("mean_amount"), F.col(count).alias("purchases"))
        out = rows if out is None else out.unionByName(rows)
    return out

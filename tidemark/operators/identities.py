"""Clients who hold several ids: found through shared e-mails, with the purchases that cleaning drops.

Cleaning keeps one client per e-mail, so purchases under that person's other ids fail the client check. Here all ids
that are linked by e-mails, also through chains of them, count as one person.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.money import money_sum, round_money
from tidemark.operators.cleaning import ROW_KEY, ClientCleaning, PurchaseCleaning
from tidemark.operators.components import components
from tidemark.operators.skew import hot_keys, salted_join
from tidemark.tables import ARRIVAL, DEFAULT_AS_OF, staged


def client_persons(clients: ClientCleaning) -> DataFrame:
    """``(client_id, person, arrival)`` for every id on a valid client line; ``person`` is its person's smallest id.

    Each e-mail links its ids to the smallest of them, so an e-mail with many ids gives one link per id.
    """
    lines = clients.tagged_rows.where("reason is null")
    ids = lines.groupBy("client_id").agg(F.min(F.struct(*ARRIVAL, *ROW_KEY)).alias("arrival"))
    held = staged(lines.select("email", "client_id").distinct())
    least = held.groupBy("email").agg(F.min("client_id").alias("least"))
    links = salted_join(held, least, "email", "inner", hot_keys(held, "email"), F.col("client_id"))
    person = components(links.select("client_id", "least")).withColumnRenamed("node", "client_id")
    return staged(ids.join(person, "client_id", "left").select(
        "client_id", F.coalesce("component", "client_id").alias("person"), "arrival"))


def merge_identities(client_records: DataFrame, purchase_records: DataFrame,
                     as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """One row per person, named by the id that arrived first, with the purchases under all of the person's ids.

    Purchases are cleaned anew with every such id accepted, so the outlier fence covers the added ones too.
    ``recovered_achats`` counts those whose id is not a clean client by itself.
    """
    clients = ClientCleaning(client_records, as_of)
    persons = client_persons(clients)
    purchases = PurchaseCleaning(purchase_records, persons.select("client_id"), as_of).clean
    bought = purchases.groupBy("client_id").agg(money_sum("amount").alias("_sum"), F.count(F.lit(1)).alias("_n"))
    clean = clients.clean.select("client_id", F.lit(True).alias("_clean"))
    none = F.lit(0).cast("long")
    merged = persons.join(bought, "client_id", "left").join(clean, "client_id", "left").groupBy("person").agg(
        F.min(F.struct("arrival", "client_id")).alias("first"),
        F.sort_array(F.collect_list("client_id")).alias("client_ids"),
        F.sum("_sum").alias("_sum"), F.coalesce(F.sum("_n"), none).alias("nb_achats"),
        F.coalesce(F.sum(F.when(F.col("_clean").isNull(), F.col("_n"))), none).alias("recovered_achats"))
    return merged.select(F.col("first.client_id").alias("client_id"), "client_ids",
                         F.coalesce(round_money("_sum"), F.lit(0.0)).alias("total_achats"),
                         "nb_achats", "recovered_achats")

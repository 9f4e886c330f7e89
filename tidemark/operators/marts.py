"""Gold tables: client summary, product statistics and monthly sales.

Money is summed exactly as decimals and rounded half up once, at the end.
Purchases are aggregated per client *before* the join with clients, so the
join matches one row per client on each side and cannot skew, however many
purchases one client has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.money import mean_half_up, money_sum, round_money
from tidemark.functions.text import month_key

SUMMARY_MEASURES = ("total_achats", "panier_moyen", "nb_achats", "premier_achat", "dernier_achat")


def client_purchase_stats(purchases: DataFrame) -> DataFrame:
    """Per client id: exact total and mean (2 decimals), count, first and last date."""
    agg = purchases.groupBy("client_id").agg(
        money_sum("amount").alias("_sum"),
        F.count(F.lit(1)).alias("nb_achats"),
        F.min("date_purchase").alias("premier_achat"),
        F.max("date_purchase").alias("dernier_achat"),
    )
    return rounded_stats(agg)


def rounded_stats(totals: DataFrame) -> DataFrame:
    """Client measures from the exact sum (``_sum``), count and dates of each client."""
    return totals.select(
        "client_id",
        round_money("_sum").alias("total_achats"),
        mean_half_up("_sum", "nb_achats").alias("panier_moyen"),
        "nb_achats", "premier_achat", "dernier_achat")


def client_summary(clients: DataFrame, purchases: DataFrame) -> DataFrame:
    """Every clean client with its purchase measures; no purchases gives 0s and null dates."""
    return with_stats(clients, client_purchase_stats(purchases))


def with_stats(clients: DataFrame, stats: DataFrame) -> DataFrame:
    """Every client with its measures, where it has any."""
    joined = clients.join(stats, "client_id", "left")
    return joined.select(
        "client_id", "name", "email", "date_inscription", "country",
        F.coalesce("total_achats", F.lit(0.0)).alias("total_achats"),
        F.coalesce("panier_moyen", F.lit(0.0)).alias("panier_moyen"),
        F.coalesce("nb_achats", F.lit(0)).cast("long").alias("nb_achats"),
        "premier_achat", "dernier_achat")


def product_stats(purchases: DataFrame) -> DataFrame:
    """Per product text: revenue, mean price, sales count; highest revenue first."""
    agg = purchases.groupBy("product").agg(
        money_sum("amount").alias("_sum"), F.count(F.lit(1)).alias("nb_ventes"))
    out = agg.select(
        "product",
        round_money("_sum").alias("chiffre_affaires"),
        mean_half_up("_sum", "nb_ventes").alias("prix_moyen"),
        "nb_ventes")
    return out.orderBy(F.desc("chiffre_affaires"), F.asc("product"))


def monthly_sales(purchases: DataFrame) -> DataFrame:
    """Per calendar month with purchases: revenue, mean basket, count; oldest first."""
    agg = purchases.groupBy(month_key("date_purchase").alias("mois")).agg(
        money_sum("amount").alias("_sum"), F.count(F.lit(1)).alias("nb_achats"))
    out = agg.select(
        "mois",
        round_money("_sum").alias("chiffre_affaires"),
        mean_half_up("_sum", "nb_achats").alias("panier_moyen"),
        "nb_achats")
    return out.orderBy("mois")


def reconcile_gold(purchases: DataFrame, summary: DataFrame, products: DataFrame,
                   months: DataFrame) -> DataFrame:
    """Revenue and purchase count per source; ``agrees`` compares with silver."""
    def one(df, source, money, count):
        return df.agg(money_sum(money).alias("_sum"), F.sum(count).cast("long").alias("_n")) \
            .select(F.lit(source).alias("source"),
                    round_money(F.coalesce("_sum", F.lit(0).cast("decimal(38,6)"))).alias("revenue"),
                    F.coalesce("_n", F.lit(0)).cast("long").alias("purchases"))

    rows = (one(purchases, "silver_purchases", "amount", F.lit(1))
            .unionByName(one(summary, "client_summary", "total_achats", F.col("nb_achats")))
            .unionByName(one(products, "product_stats", "chiffre_affaires", F.col("nb_ventes")))
            .unionByName(one(months, "monthly_sales", "chiffre_affaires", F.col("nb_achats"))))
    # Four rows: a window over them is trivially small.
    w = Window.partitionBy(F.lit(0))
    silver = F.col("source") == "silver_purchases"
    ref_rev = F.max(F.when(silver, F.col("revenue"))).over(w)
    ref_n = F.max(F.when(silver, F.col("purchases"))).over(w)
    return rows.select("source", "revenue", "purchases",
                       ((F.col("revenue") == ref_rev) & (F.col("purchases") == ref_n)).alias("agrees"))

"""Reports over the gold tables: lookups, rankings, breakdowns, KPIs, shares.

Every report is a lazy DataFrame. Group-bys run with partial aggregation,
so a country or product holding most rows is reduced map-side. Rankings of
a few rows (top-n) use Spark's bounded top-k; rankings of whole tables use
:func:`tidemark.operators.positions.with_positions`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.money import (
    as_money,
    format_amount,
    mean_half_up,
    money_sum,
    round_money,
)
from tidemark.operators.positions import with_positions
from tidemark.tables import staged

SUMMARY_COLUMNS = ("client_id", "name", "email", "date_inscription", "country", "total_achats",
                   "panier_moyen", "nb_achats", "premier_achat", "dernier_achat")


# ------------------------------------------------------------- breakdowns


def country_stats(summary: DataFrame) -> DataFrame:
    """Per country: clients, total, mean client total, mean of client baskets."""
    agg = summary.groupBy("country").agg(
        F.count(F.lit(1)).alias("total_clients"),
        money_sum("total_achats").alias("_ca"),
        money_sum("panier_moyen").alias("_basket"))
    return agg.select(
        "country", "total_clients",
        round_money("_ca").alias("total_ca"),
        mean_half_up("_ca", "total_clients").alias("ca_moyen"),
        mean_half_up("_basket", "total_clients").alias("panier_moyen"),
    ).orderBy(F.desc("total_ca"), F.asc("country"))


def country_revenue(summary: DataFrame) -> DataFrame:
    """Per country: total revenue and number of clients; highest revenue first."""
    agg = summary.groupBy("country").agg(money_sum("total_achats").alias("_ca"),
                                         F.count(F.lit(1)).alias("nb_clients"))
    return agg.select("country", round_money("_ca").alias("total_ca"), "nb_clients") \
        .orderBy(F.desc("total_ca"), F.asc("country"))


def sales_summary(monthly: DataFrame) -> DataFrame:
    """One row: revenue, purchase count, mean of monthly baskets, months (0s if empty)."""
    agg = monthly.agg(money_sum("chiffre_affaires").alias("_ca"),
                      F.sum("nb_achats").alias("_n"),
                      money_sum("panier_moyen").alias("_basket"),
                      F.count(F.lit(1)).alias("nb_mois"))
    return agg.select(
        F.coalesce(round_money("_ca"), F.lit(0.0)).alias("total_ca"),
        F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("total_achats"),
        F.coalesce(mean_half_up("_basket", "nb_mois"), F.lit(0.0)).alias("panier_moyen_global"),
        F.col("nb_mois").cast("long").alias("nb_mois"))


def client_kpis(summary: DataFrame) -> DataFrame:
    """Clients, active clients, mean spend and mean purchase count (unrounded)."""
    return summary.agg(
        F.count(F.lit(1)).alias("total_clients"),
        F.count_if(F.col("nb_achats") > 0).alias("active_clients"),
        # A decimal mean has a fixed scale, so exact sums are divided as doubles.
        F.try_divide(money_sum("total_achats").cast("double"), F.count(F.lit(1))).alias("avg_spent"),
        F.try_divide(F.sum("nb_achats").cast("double"), F.count(F.lit(1))).alias("avg_orders"))


def product_kpis(stats: DataFrame) -> DataFrame:
    """Product count, total revenue (2 decimals), total sales; 0s if empty."""
    agg = stats.agg(F.count(F.lit(1)).alias("nb_products"),
                    money_sum("chiffre_affaires").alias("_ca"),
                    F.sum("nb_ventes").alias("_n"))
    return agg.select(
        F.col("nb_products").cast("long").alias("nb_products"),
        F.coalesce(round_money("_ca"), F.lit(0.0)).alias("total_revenue"),
        F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("total_sales"))


def spend_histogram(summary: DataFrame, bins: int = 30) -> DataFrame:
    """Clients per equal-width band of total spend, from the lowest to the highest.

    Bands are computed on whole cents, so a value on an inner edge always
    goes to the upper band and the maximum to the last band. The minimum and
    maximum are two numbers fetched first, from a staged copy of the totals.
    """
    summary = staged(summary.select("total_achats"))
    cents = F.round(F.col("total_achats") * 100).cast("long")
    lo_hi = summary.agg(F.min(cents).alias("lo"), F.max(cents).alias("hi"),
                        F.min("total_achats").alias("m"), F.max("total_achats").alias("M")).first()
    lo, hi = lo_hi["lo"], lo_hi["hi"]
    if lo is None:
        return summary.sparkSession.createDataFrame(
            [], "bin int, lower double, upper double, clients bigint")
    span = hi - lo
    if span == 0:
        band = F.lit(1)
    else:
        a = (cents - F.lit(lo)) * F.lit(bins)
        band = F.least(((a - F.pmod(a, F.lit(span))) / F.lit(span)).cast("long") + 1, F.lit(bins))
    counts = summary.groupBy(band.cast("int").alias("bin")).agg(F.count(F.lit(1)).alias("clients"))
    m = lo_hi["m"]
    w = (lo_hi["M"] - m) / bins
    return counts.select(
        "bin",
        (F.lit(m) + (F.col("bin") - 1) * F.lit(w)).alias("lower"),
        (F.lit(m) + F.col("bin") * F.lit(w)).alias("upper"),
        "clients").orderBy("bin")


def country_client_share(summary: DataFrame) -> DataFrame:
    """Clients per country and the share of all clients; largest first."""
    counts = staged(summary.groupBy("country").agg(F.count(F.lit(1)).alias("clients")))
    total = counts.agg(F.sum("clients")).first()[0]
    return counts.select("country", "clients",
                         (F.col("clients") / F.lit(float(total or 1))).alias("share")) \
        .orderBy(F.desc("clients"), F.asc("country"))


def product_revenue_share(stats: DataFrame) -> DataFrame:
    """Each product's revenue and its share of all revenue (null when that is 0)."""
    stats = staged(stats.select("product", "chiffre_affaires"))
    total = stats.agg(money_sum("chiffre_affaires").alias("t")).first()["t"]
    total = float(total) if total is not None else 0.0
    share = (F.col("chiffre_affaires") / F.lit(total)) if total != 0 else F.lit(None).cast("double")
    return stats.select("product", "chiffre_affaires", share.alias("share")) \
        .orderBy(F.desc("chiffre_affaires"), F.asc("product"))


def distinct_countries(summary: DataFrame) -> DataFrame:
    """Distinct country texts, exact and case-sensitive."""
    return summary.select("country").distinct()


# ------------------------------------------------------------- rankings


def _ranked_top(df: DataFrame, order: list[Column], n: int, name: str) -> DataFrame:
    """The first ``n`` rows by ``order`` with a 1-based ``name`` column."""
    if n < 1:
        return df.select(F.lit(1).alias(name), *df.columns).where(F.lit(False))
    top = df.orderBy(*order).limit(n)
    # At most n rows: numbering them in one partition is bounded by n.
    return top.select(F.row_number().over(Window.orderBy(*order)).alias(name), *df.columns)


def top_clients(summary: DataFrame, n: int = 10) -> DataFrame:
    """The n highest spenders, ties by client id, with rank."""
    return _ranked_top(summary.select(*SUMMARY_COLUMNS),
                       [F.desc("total_achats"), F.asc("client_id")], n, "rank")


def top_countries(revenue: DataFrame, n: int = 10) -> DataFrame:
    """The n countries with the most revenue, with rank."""
    return _ranked_top(revenue, [F.desc("total_ca"), F.asc("country")], n, "rank")


def _positions(df: DataFrame, order: list[Column]) -> DataFrame:
    return with_positions(df, order).withColumn("position", F.col("position").cast("int"))


def products_by_revenue(stats: DataFrame) -> DataFrame:
    """Every product with its position by revenue (ties by name)."""
    return _positions(stats, [F.desc("chiffre_affaires"), F.asc("product")])


def products_by_mean_price(stats: DataFrame) -> DataFrame:
    """Every product with its position by mean price (ties by name)."""
    return _positions(stats, [F.desc("prix_moyen"), F.asc("product")])


def monthly_trend(monthly: DataFrame) -> DataFrame:
    """Every month in calendar order with its position.

    Months are few (twelve per year of data), so one window suffices.
    """
    return monthly.select(F.row_number().over(Window.orderBy("mois")).cast("int").alias("position"),
                          "mois", "chiffre_affaires", "panier_moyen", "nb_achats")


# ------------------------------------------------------------- filters


def _client_filter(country: str | None, min_total: float | None) -> Column:
    cond = F.lit(True)
    if country:  # None or empty means any country
        cond = cond & (F.col("country") == F.lit(country))
    if min_total is not None:
        cond = cond & (F.col("total_achats") >= F.lit(float(min_total)))
    return cond


def filter_clients(summary: DataFrame, country: str | None = None,
                   min_total: float | None = None) -> DataFrame:
    """Clients matching an exact country (if given) and a minimum total (if given)."""
    return summary.where(_client_filter(country, min_total)).select(*SUMMARY_COLUMNS)


def page_clients(summary: DataFrame, country: str | None = None, min_total: float | None = None,
                 limit: int = 100, skip: int = 0) -> DataFrame:
    """Positions skip+1..skip+limit of the filtered clients ordered by client id."""
    if not 1 <= limit <= 1000:
        raise ValueError("limit must be between 1 and 1000")
    if skip < 0:
        raise ValueError("skip must be at least 0")
    rows = filter_clients(summary, country, min_total)
    numbered = with_positions(rows, [F.asc("client_id")])
    return numbered.where((F.col("position") > skip) & (F.col("position") <= skip + limit))


def client_report(summary: DataFrame, min_total: float = 0.0,
                  country: str | None = None) -> DataFrame:
    """Filtered clients with spend and basket as euro text (``1,234.50 €``)."""
    cond = F.col("total_achats") >= F.lit(float(min_total))
    if country is not None:
        cond = cond & (F.col("country") == F.lit(country))
    return summary.where(cond).select(
        "client_id", "name", "email", "country",
        format_amount("total_achats").alias("total"),
        format_amount("panier_moyen").alias("basket"),
        "nb_achats")


def client_by_id(summary: DataFrame, client_id: int) -> DataFrame:
    """The client with this integer id, or no row."""
    return summary.where(F.col("client_id") == F.lit(int(client_id)).cast("long")) \
        .select(*SUMMARY_COLUMNS)


def product_by_name(stats: DataFrame, name: str) -> DataFrame:
    """The product whose name equals ``name`` exactly, or no row."""
    return stats.where(F.col("product") == F.lit(name)) \
        .select("product", "chiffre_affaires", "prix_moyen", "nb_ventes")


def sales_by_month(monthly: DataFrame, month: str) -> DataFrame:
    """The month whose ``YYYY-MM`` text equals ``month`` exactly, or no row."""
    return monthly.where(F.col("mois") == F.lit(month)) \
        .select("mois", "chiffre_affaires", "panier_moyen", "nb_achats")


def project_report(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Select and relabel report columns by name (``{column: label}``), skipping absent ones."""
    present = [F.col(c).alias(label) for c, label in columns.items() if c in df.columns]
    return df.select(*present)

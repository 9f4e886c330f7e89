"""Dashboard pages as one job each, and a replay of the whole API log.

A page's figures are computed from one checkpointed copy of its gold table,
so the cleaning behind them runs once per page. Figures come out as one
long table: ``figure`` names the chart or tile, ``position`` orders its
rows, ``label`` is the category or measure and ``value`` the number.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.money import format_amount
from tidemark.operators import api, reports
from tidemark.operators.metadata import refresh_info
from tidemark.operators.positions import with_positions
from tidemark.operators.skew import hot_keys, salted_join
from tidemark.tables import checkpointed, staged

FIGURE_SCHEMA = "figure string, position bigint, label string, value double"


def _figure(df: DataFrame, figure: str, position: Column, label: Column, value: Column,
            *more: str) -> DataFrame:
    return df.select(F.lit(figure).alias("figure"), position.cast("long").alias("position"),
                     label.cast("string").alias("label"), value.cast("double").alias("value"),
                     *more)


def _kpis(row_df: DataFrame, figure: str, names: list[str]) -> DataFrame:
    stack = F.explode(F.array(*[F.struct(F.lit(i + 1).alias("p"), F.lit(n).alias("l"),
                                         F.col(n).cast("double").alias("v"))
                                for i, n in enumerate(names)]))
    return row_df.select(stack.alias("s")).select(
        F.lit(figure).alias("figure"), F.col("s.p").cast("long").alias("position"),
        F.col("s.l").alias("label"), F.col("s.v").alias("value"))


def client_dashboard(summary: DataFrame, min_total: float = 0.0, country: str | None = None,
                     top_n: int = 10, bins: int = 30) -> DataFrame:
    """KPIs, top clients, top countries, spend histogram, country shares, client table.

    Rows of the client table also have ``cells``: e-mail, country, mean basket and purchases.
    """
    cells = F.array("email", "country", format_amount("panier_moyen"), F.col("nb_achats").cast("string"))
    summary = checkpointed(summary)
    kpis = _kpis(reports.client_kpis(summary), "kpis",
                 ["total_clients", "active_clients", "avg_spent", "avg_orders"])
    top = reports.top_clients(summary, top_n)
    countries = reports.top_countries(reports.country_revenue(summary), top_n)
    hist = reports.spend_histogram(summary, bins)
    shares = reports.country_client_share(summary)
    table = reports.filter_clients(summary, country, min_total if min_total else None)
    return (kpis
            .unionByName(_figure(top, "top_clients", F.col("rank"), F.col("name"),
                                 F.col("total_achats")))
            .unionByName(_figure(countries, "top_countries", F.col("rank"), F.col("country"),
                                 F.col("total_ca")))
            .unionByName(_figure(hist, "spend_histogram", F.col("bin"),
                                 F.format_number("lower", 2), F.col("clients")))
            .unionByName(_figure(shares, "country_share", F.lit(None), F.col("country"),
                                 F.col("share")))
            .withColumn("cells", F.lit(None).cast("array<string>"))
            .unionByName(_figure(table.withColumn("cells", cells), "client_table", F.col("client_id"),
                                 F.col("name"), F.col("total_achats"), "cells")))


def product_dashboard(products: DataFrame, months: DataFrame) -> DataFrame:
    """Product KPIs, revenue shares, price ranking and the monthly trends."""
    products, months = checkpointed(products), checkpointed(months)
    kpis = _kpis(reports.product_kpis(products), "product_kpis",
                 ["nb_products", "total_revenue", "total_sales"])
    shares = reports.product_revenue_share(products)
    by_price = reports.products_by_mean_price(products)
    trend = reports.monthly_trend(months)
    return (kpis
            .unionByName(_figure(shares, "revenue_share", F.lit(None), F.col("product"),
                                 F.col("share")))
            .unionByName(_figure(by_price, "mean_price", F.col("position"), F.col("product"),
                                 F.col("prix_moyen")))
            .unionByName(_figure(trend, "monthly_revenue", F.col("position"), F.col("mois"),
                                 F.col("chiffre_affaires")))
            .unionByName(_figure(trend, "monthly_orders", F.col("position"), F.col("mois"),
                                 F.col("nb_achats")))
            .unionByName(_figure(trend, "monthly_basket", F.col("position"), F.col("mois"),
                                 F.col("panier_moyen"))))


def detail_tables(summary: DataFrame, products: DataFrame, months: DataFrame) -> DataFrame:
    """The dashboards' tables of clients, countries, months and products, as labelled text cells."""
    summary = checkpointed(summary)

    def count(name: str) -> Column:
        return F.format_number(name, 0)

    tables = (
        ("clients", summary, [F.asc("client_id")],
         {"name": F.col("name"), "email": F.col("email"), "country": F.col("country"),
          "total_achats": format_amount("total_achats"), "panier_moyen": format_amount("panier_moyen"),
          "nb_achats": F.col("nb_achats").cast("string")}),
        ("countries", reports.country_stats(summary), [F.desc("total_ca"), F.asc("country")],
         {"Pays": F.col("country"), "Clients": count("total_clients"),
          "CA Total": format_amount("total_ca"), "CA Moyen": format_amount("ca_moyen"),
          "Panier Moyen": format_amount("panier_moyen")}),
        ("months", months, [F.asc("mois")],
         {"Mois": F.col("mois"), "CA": format_amount("chiffre_affaires"),
          "Panier Moyen": format_amount("panier_moyen"), "Transactions": count("nb_achats")}),
        ("products", products, [F.desc("chiffre_affaires"), F.asc("product")],
         {"Produit": F.col("product"), "CA": format_amount("chiffre_affaires"),
          "Prix Moyen": format_amount("prix_moyen"), "Ventes": count("nb_ventes")}),
    )
    out = None
    for name, table, order, cells in tables:
        rows = with_positions(table, order).select(
            F.lit(name).alias("table_name"), "position",
            F.array(*map(F.lit, cells)).alias("labels"), F.array(*cells.values()).alias("cells"))
        out = rows if out is None else out.unionByName(rows)
    return out


def serve_api_log(api_calls: DataFrame, summary: DataFrame, products: DataFrame,
                  months: DataFrame, meta: DataFrame) -> DataFrame:
    """Every distinct logged call with its HTTP status and the rows that it returns.

    One row per returned record: ``position`` within the answer and ``record`` as JSON;
    both are null for a call that returns none. Status 404 marks a lookup that finds nothing,
    422 a page limit above 1000 or a negative skip. A missing page limit means 100 clients,
    a missing number of top clients 10.
    """
    summary, products, months = checkpointed(summary), checkpointed(products), checkpointed(months)
    calls = staged(api_calls.dropDuplicates(["call_id"]))
    refused = ((F.col("endpoint") == api.CLIENT_LIST)
               & ((F.coalesce("page_limit", F.lit(0)) > 1000) | (F.coalesce("page_skip", F.lit(0)) < 0)))
    # A call takes its time along, so no answer has to meet the log again.
    served = staged(calls.where(~refused).fillna({"page_limit": 100, "top_n": 10})
                    .withColumn("call_id", F.struct("call_id", "called_at")))

    def with_record(table: DataFrame) -> DataFrame:
        fields = [c for c in table.columns if c not in ("call_id", "position", "rank", "found")]
        return table.withColumn("record", F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}))

    def answered(endpoint: str, rows: DataFrame, position: Column, record: Column = F.col("record"),
                 status: Column = F.lit(200)) -> DataFrame:
        return rows.select("call_id.*", F.lit(endpoint).alias("endpoint"), status.cast("int").alias("status"),
                           position.cast("long").alias("position"), record.cast("string").alias("record"))

    answers = []
    # Whole client records for both listings; the best clients are in every answer.
    clients = with_record(summary).select("client_id", "record")
    for endpoint, listed in (
            (api.CLIENT_LIST, api.answer_client_pages(served, summary)),
            (api.TOP_CLIENTS, api.answer_top_client_calls(served, summary).select(
                "call_id", F.col("rank").alias("position"), "client_id"))):
        listed = staged(listed)
        rows = salted_join(listed, clients, "client_id", "inner", hot_keys(listed, "client_id"), F.col("call_id"))
        answers += [answered(endpoint, rows, F.col("position")),
                    answered(endpoint, api.without_answer(served, endpoint, listed), F.lit(None), F.lit(None))]
    for endpoint, answer, table in (
            (api.COUNTRY_STATS, api.answer_country_stats_calls, reports.country_stats(summary)),
            (api.PRODUCT_LIST, api.answer_product_listing, products),
            (api.MONTH_LIST, api.answer_monthly_sales_calls, months)):
        answers += [answered(endpoint, answer(served, with_record(table)), F.col("position")),
                    answered(endpoint, api.without_answer(served, endpoint, table=table), F.lit(None), F.lit(None))]
    answers.append(answered(api.SALES_SUMMARY, with_record(
        api.answer_sales_summary_calls(served, reports.sales_summary(months))), F.lit(1)))
    for endpoint, found in (
            (api.CLIENT_LOOKUP, api.answer_client_lookups(served, summary, summary.columns)),
            (api.PRODUCT_LOOKUP, api.answer_product_lookups(served, products)),
            (api.MONTH_LOOKUP, api.answer_month_lookups(served, months)),
            (api.REFRESH_INFO, api.answer_refresh_info_calls(served, refresh_info(meta)))):
        answers.append(answered(endpoint, with_record(found), F.when(F.col("found"), 1),
                                F.when(F.col("found"), F.col("record")), F.when(F.col("found"), 200).otherwise(404)))
    others = calls.where(refused | ~F.col("endpoint").isin(*api.ENDPOINTS)).select(
        "call_id", "called_at", "endpoint", F.when(refused, 422).otherwise(200).alias("status"),
        F.lit(None).cast("long").alias("position"), F.lit(None).cast("string").alias("record"))
    return reduce(DataFrame.unionByName, answers, others)

"""Ready-made jobs: each reads the landed tables under a root folder and
returns the lazy result of one report or table.

``root`` holds ``client_records``, ``purchase_records``, ``api_calls``,
``refresh_loads`` and ``refresh_meta`` as Parquet tables. Every job reads
whole tables; the only parameters are the documented ones (cut-off date,
filters, page sizes).
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import analysis, api, identities, marts, metadata, quality, reports
from tidemark.operators.cleaning import ClientCleaning, PurchaseCleaning, typed_purchase_lines
from tidemark.plans import dashboards, incremental, named, refresh
from tidemark.sources import files
from tidemark.tables import (
    CLIENT_SUMMARY_SCHEMA,
    COLLECTIONS,
    DEFAULT_AS_OF,
    checkpointed,
    new_run_dir,
    read_table,
)


@dataclass
class Curated:
    """Silver and gold tables of one run, as lazy DataFrames."""

    clients: ClientCleaning
    purchases: PurchaseCleaning

    @property
    def summary(self) -> DataFrame:
        return marts.client_summary(self.clients.clean, self.purchases.clean)

    @property
    def products(self) -> DataFrame:
        return marts.product_stats(self.purchases.clean)

    @property
    def months(self) -> DataFrame:
        return marts.monthly_sales(self.purchases.clean)


def curated(spark: SparkSession, root: str, as_of: _dt.datetime = DEFAULT_AS_OF,
            fence_method: str = "exact") -> Curated:
    """Clean clients, then purchases against them, from the landed tables."""
    clients = ClientCleaning(read_table(spark, root, "client_records"), as_of)
    purchases = PurchaseCleaning(read_table(spark, root, "purchase_records"), clients.clean,
                                 as_of, fence_method)
    return Curated(clients, purchases)


# ------------------------------------------------------------- cleaning


def clean_clients(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    return ClientCleaning(read_table(spark, root, "client_records"), as_of).clean


def clean_purchases(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    return curated(spark, root, as_of).purchases.clean


def clean_purchases_approx(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    return curated(spark, root, as_of, fence_method="approx").purchases.clean


def clients_cleaning_stats(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    return ClientCleaning(read_table(spark, root, "client_records"), as_of).stats()


def purchases_cleaning_stats(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    return curated(spark, root, as_of).purchases.stats()


def rejected_clients(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    return ClientCleaning(read_table(spark, root, "client_records"), as_of).rejected()


def rejected_purchases(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    return curated(spark, root, as_of).purchases.rejected()


def amount_fence(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    return curated(spark, root, as_of).purchases.fence_frame(spark)


def amount_fence_approx(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    return curated(spark, root, as_of, fence_method="approx").purchases.fence_frame(spark)


def typed_purchase_lines_job(spark, root) -> DataFrame:
    return typed_purchase_lines(read_table(spark, root, "purchase_records"))


def orphan_client_ids(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    return curated(spark, root, as_of).purchases.orphans()


# ------------------------------------------------------------- gold


def client_summary(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    return curated(spark, root, as_of).summary


def product_stats(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    return curated(spark, root, as_of).products


def monthly_sales(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    return curated(spark, root, as_of).months


def reconcile_gold(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    c = curated(spark, root, as_of)
    return marts.reconcile_gold(c.purchases.clean, c.summary, c.products, c.months)


# ------------------------------------------------------------- reports


def country_stats(spark, root) -> DataFrame:
    return reports.country_stats(curated(spark, root).summary)


def country_revenue(spark, root) -> DataFrame:
    return reports.country_revenue(curated(spark, root).summary)


def sales_summary(spark, root) -> DataFrame:
    return reports.sales_summary(curated(spark, root).months)


def client_kpis(spark, root) -> DataFrame:
    return reports.client_kpis(curated(spark, root).summary)


def product_kpis(spark, root) -> DataFrame:
    return reports.product_kpis(curated(spark, root).products)


def spend_histogram(spark, root, bins: int = 30) -> DataFrame:
    return reports.spend_histogram(curated(spark, root).summary, bins)


def country_client_share(spark, root) -> DataFrame:
    return reports.country_client_share(clean_clients(spark, root))


def product_revenue_share(spark, root) -> DataFrame:
    return reports.product_revenue_share(curated(spark, root).products)


def distinct_countries(spark, root) -> DataFrame:
    return reports.distinct_countries(clean_clients(spark, root))


def top_clients(spark, root, n: int = 10) -> DataFrame:
    return reports.top_clients(curated(spark, root).summary, n)


def top_countries(spark, root, n: int = 10) -> DataFrame:
    return reports.top_countries(reports.country_revenue(curated(spark, root).summary), n)


def products_by_revenue(spark, root) -> DataFrame:
    return reports.products_by_revenue(curated(spark, root).products)


def products_by_mean_price(spark, root) -> DataFrame:
    return reports.products_by_mean_price(curated(spark, root).products)


def monthly_trend(spark, root) -> DataFrame:
    return reports.monthly_trend(curated(spark, root).months)


def filter_clients(spark, root, country=None, min_total=None) -> DataFrame:
    return reports.filter_clients(curated(spark, root).summary, country, min_total)


def page_clients(spark, root, country=None, min_total=None, limit=100, skip=0) -> DataFrame:
    return reports.page_clients(curated(spark, root).summary, country, min_total, limit, skip)


def client_report(spark, root, min_total=0.0, country=None) -> DataFrame:
    return reports.client_report(curated(spark, root).summary, min_total, country)


def client_by_id(spark, root, client_id: int = 1) -> DataFrame:
    return reports.client_by_id(curated(spark, root).summary, client_id)


def product_by_name(spark, root, name: str | None = None) -> DataFrame:
    """Look up ``name``; without one, the best-selling product is looked up."""
    products = curated(spark, root).products
    if name is None:
        first = products.select("product").first()
        name = first[0] if first else ""
    return reports.product_by_name(products, name)


def sales_by_month(spark, root, month: str = "2024-03") -> DataFrame:
    return reports.sales_by_month(curated(spark, root).months, month)


def client_cohorts(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    return analysis.client_cohorts(curated(spark, root, as_of).purchases.clean)


def sales_cube(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    c = curated(spark, root, as_of)
    return analysis.sales_cube(c.clients.clean, c.purchases.clean)


def also_bought(spark, root, n: int = 10, as_of=DEFAULT_AS_OF) -> DataFrame:
    return analysis.also_bought(curated(spark, root, as_of).purchases.clean, n)


def merge_client_identities(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    return identities.merge_identities(read_table(spark, root, "client_records"),
                                       read_table(spark, root, "purchase_records"), as_of)


# ------------------------------------------------------------- quality


def profile_raw_tables(spark, root) -> DataFrame:
    return quality.profile_raw_tables(read_table(spark, root, "client_records"),
                                      read_table(spark, root, "purchase_records"))


def quality_gate(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    c = curated(spark, root, as_of)
    return (quality.quality_gate(c.clients.clean, "clients")
            .unionByName(quality.quality_gate(c.purchases.clean, "purchases")))


def publish_key_check(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    c = curated(spark, root, as_of)
    tables = {"client_summary": c.summary, "product_stats": c.products, "monthly_sales": c.months}
    out = None
    for collection, table, key in COLLECTIONS:
        v = quality.key_violations(tables[table], collection, key)
        out = v if out is None else out.unionByName(v)
    return out


def repeated_purchase_ids(spark, root) -> DataFrame:
    return quality.repeated_purchase_ids(read_table(spark, root, "purchase_records"))


# ------------------------------------------------------------- metadata


def refresh_totals(spark, root) -> DataFrame:
    return metadata.refresh_totals(read_table(spark, root, "refresh_loads"))


def upsert_refresh_metadata(spark, root) -> DataFrame:
    return metadata.upsert_refresh_metadata(
        read_table(spark, root, "refresh_meta"),
        metadata.latest_refresh(read_table(spark, root, "refresh_loads")))


def refresh_info(spark, root) -> DataFrame:
    return metadata.refresh_info(read_table(spark, root, "refresh_meta"))


# ------------------------------------------------------------- API replay


def answer_client_lookups(spark, root) -> DataFrame:
    return api.answer_client_lookups(read_table(spark, root, "api_calls"), curated(spark, root).summary)


def answer_product_lookups(spark, root) -> DataFrame:
    return api.answer_product_lookups(read_table(spark, root, "api_calls"),
                                      curated(spark, root).products)


def answer_month_lookups(spark, root) -> DataFrame:
    return api.answer_month_lookups(read_table(spark, root, "api_calls"), curated(spark, root).months)


def answer_client_pages(spark, root) -> DataFrame:
    return api.answer_client_pages(read_table(spark, root, "api_calls"), curated(spark, root).summary)


def answer_top_client_calls(spark, root) -> DataFrame:
    return api.answer_top_client_calls(read_table(spark, root, "api_calls"),
                                       curated(spark, root).summary)


def answer_country_stats_calls(spark, root) -> DataFrame:
    return api.answer_country_stats_calls(read_table(spark, root, "api_calls"), country_stats(spark, root))


def answer_product_listing(spark, root) -> DataFrame:
    return api.answer_product_listing(read_table(spark, root, "api_calls"), product_stats(spark, root))


def answer_monthly_sales_calls(spark, root) -> DataFrame:
    return api.answer_monthly_sales_calls(read_table(spark, root, "api_calls"), monthly_sales(spark, root))


def answer_sales_summary_calls(spark, root) -> DataFrame:
    return api.answer_sales_summary_calls(read_table(spark, root, "api_calls"), sales_summary(spark, root))


def answer_refresh_info_calls(spark, root) -> DataFrame:
    return api.answer_refresh_info_calls(read_table(spark, root, "api_calls"), refresh_info(spark, root))


# ------------------------------------------------------------- pipeline jobs
# Each writes into a new folder under the shared checkpoint folder.


def build_silver(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Silver job on the landed tables; returns the cleaning counters."""
    out = new_run_dir(spark, "silver")
    counters, _, _ = refresh.build_silver(
        spark, read_table(spark, root, "client_records"),
        read_table(spark, root, "purchase_records"), out, "1", as_of)
    return refresh.silver_counters_frame(spark, counters)


def _silver_paths(spark, root, as_of):
    out = new_run_dir(spark, "refresh")
    _, outputs, _ = refresh.build_silver(
        spark, read_table(spark, root, "client_records"),
        read_table(spark, root, "purchase_records"), out, "1", as_of)
    return out, outputs


def build_gold(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Gold job reading the silver tables it first builds; returns per-table totals."""
    out, silver = _silver_paths(spark, root, as_of)
    rows, _ = refresh.build_gold(spark, silver["silver/clients"], silver["silver/purchases"],
                                 out, "1")
    return refresh.gold_frame(spark, rows)


def publish_gold(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Silver, gold, then publish the collections and the refresh metadata."""
    out, silver = _silver_paths(spark, root, as_of)
    _, gold = refresh.build_gold(spark, silver["silver/clients"], silver["silver/purchases"],
                                 out, "1")
    loads, _ = refresh.publish_gold(spark, gold, read_table(spark, root, "refresh_meta"), out, "1")
    return refresh.loads_frame(spark, loads)


def publish_documents(spark, root) -> DataFrame:
    """Publish the client summary as JSON documents; returns client_id and document."""
    path = new_run_dir(spark, "clients")
    summary = curated(spark, root).summary
    files.publish_documents(summary, path, "client_id")
    docs = spark.read.text(path).select(F.col("value").alias("document"))
    return docs.select(F.get_json_object("document", "$.client_id").cast("long").alias("client_id"),
                       "document")


def read_documents(spark, root) -> DataFrame:
    """Publish the client summary, then read the collection back as a table."""
    path = new_run_dir(spark, "clients")
    files.publish_documents(curated(spark, root).summary, path, "client_id")
    return files.read_documents(spark, path, CLIENT_SUMMARY_SCHEMA)


def export_csv(spark, root) -> DataFrame:
    """Export the client summary as CSV files and read them back."""
    path = new_run_dir(spark, "export")
    files.write_csv(curated(spark, root).summary, path)
    return files.read_csv(spark, path, CLIENT_SUMMARY_SCHEMA)


def merge_new_purchase_files(spark, root, runs: int = 4, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Merge the landed purchase files in ``runs`` increasing cut-offs, the last
    one repeated, and return silver purchases after the final run."""
    state = new_run_dir(spark, "merge")
    records = read_table(spark, root, "purchase_records")
    landed = read_table(spark, root, "client_records")

    def clients(cutoff) -> DataFrame:
        known = landed.where(F.col("landed_at") <= F.lit(cutoff.isoformat(sep=" ")).cast("timestamp_ntz"))
        return checkpointed(ClientCleaning(known, as_of).clean)

    lo, hi = records.agg(F.min("landed_at"), F.max("landed_at")).first()
    if lo is None:
        return incremental.merge_new_purchase_files(spark, state, records, clients(DEFAULT_AS_OF),
                                                    DEFAULT_AS_OF, as_of)
    cutoffs = [lo + (hi - lo) * (i + 1) / runs for i in range(runs)] + [hi]
    out = None
    for c in cutoffs:
        out = incremental.merge_new_purchase_files(spark, state, records, clients(c), c, as_of)
    return out


def serve_api_log(spark, root) -> DataFrame:
    c = curated(spark, root)
    return dashboards.serve_api_log(read_table(spark, root, "api_calls"), c.summary, c.products,
                                    c.months, read_table(spark, root, "refresh_meta"))


def client_dashboard(spark, root) -> DataFrame:
    return dashboards.client_dashboard(curated(spark, root).summary)


def product_dashboard(spark, root) -> DataFrame:
    c = curated(spark, root)
    return dashboards.product_dashboard(c.products, c.months)


def dashboard_tables(spark, root) -> DataFrame:
    c = curated(spark, root)
    return dashboards.detail_tables(c.summary, c.products, c.months)


def refresh_named_tables(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Write the silver and gold tables as a new version, switch their fixed names to it, and list what they hold."""
    named.VersionedTables(spark).refresh(read_table(spark, root, "client_records"),
                                         read_table(spark, root, "purchase_records"), as_of)
    return named.describe_named_tables(spark)

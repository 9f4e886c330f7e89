import os

import duckdb
import pandas as pd
import pytest

from tidemark import jobs
from tidemark.operators import reference_sql

TABLES = ["purchase_records", "client_records", "api_calls", "refresh_loads", "refresh_meta"]


@pytest.fixture(scope="module")
def duck(data_dir):
    con = duckdb.connect()
    root = os.path.join(data_dir, "sf0.01")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{root}/{t}.parquet'")
    return con, root


def _plain(v):
    """Arrays, structs and rows as plain Python lists and dicts, for comparison."""
    if hasattr(v, "asDict"):
        return {k: _plain(x) for k, x in v.asDict().items()}
    if isinstance(v, dict):
        return {k: _plain(x) for k, x in v.items()}
    if isinstance(v, (list, tuple)) or type(v).__name__ == "ndarray":
        return [_plain(x) for x in v]
    return v


@pytest.mark.parametrize("sql, job", [
    (reference_sql.CLEAN_CLIENTS, jobs.clean_clients),
    (reference_sql.CLIENTS_CLEANING_STATS, jobs.clients_cleaning_stats),
    (reference_sql.REPEATED_PURCHASE_IDS, jobs.repeated_purchase_ids),
    (reference_sql.CLEAN_PURCHASES, jobs.clean_purchases),
    (reference_sql.PURCHASES_CLEANING_STATS, jobs.purchases_cleaning_stats),
    (reference_sql.AMOUNT_FENCE, jobs.amount_fence),
    (reference_sql.CLIENT_SUMMARY, jobs.client_summary),
    (reference_sql.PRODUCT_STATS, jobs.product_stats),
    (reference_sql.ALSO_BOUGHT, jobs.also_bought),
    (reference_sql.MONTHLY_SALES, jobs.monthly_sales),
    (reference_sql.COUNTRY_STATS, jobs.country_stats),
    (reference_sql.COUNTRY_REVENUE, jobs.country_revenue),
    (reference_sql.SALES_SUMMARY, jobs.sales_summary),
    (reference_sql.PRODUCT_KPIS, jobs.product_kpis),
    (reference_sql.MONTHLY_TREND, jobs.monthly_trend),
    (reference_sql.ORPHAN_CLIENT_IDS, jobs.orphan_client_ids),
    (reference_sql.TYPED_PURCHASE_LINES, jobs.typed_purchase_lines_job),
    (reference_sql.REJECTED_PURCHASES, jobs.rejected_purchases),
    (reference_sql.DISTINCT_COUNTRIES, jobs.distinct_countries),
    (reference_sql.PRODUCTS_BY_REVENUE, jobs.products_by_revenue),
    (reference_sql.TOP_COUNTRIES, jobs.top_countries),
    (reference_sql.REJECTED_CLIENTS, jobs.rejected_clients),
    (reference_sql.QUALITY_GATE, jobs.quality_gate),
    (reference_sql.CLIENT_REPORT, jobs.client_report),
    (reference_sql.COUNTRY_CLIENT_SHARE, jobs.country_client_share),
    (reference_sql.PRODUCT_REVENUE_SHARE, jobs.product_revenue_share),
    (reference_sql.SPEND_HISTOGRAM, jobs.spend_histogram),
    (reference_sql.REFRESH_TOTALS, jobs.refresh_totals),
    (reference_sql.REFRESH_INFO, jobs.refresh_info),
])
def test_matches_reference_sql(spark, duck, sql, job):
    con, root = duck
    want = con.execute(sql).fetchdf()
    got = job(spark, root).toPandas()
    cols = list(got.columns)
    def norm(df):
        out = df[cols].copy()
        for c in cols:
            if pd.api.types.is_numeric_dtype(out[c]):
                out[c] = out[c].astype("float64")
            else:
                out[c] = out[c].map(_plain)
        return out.astype(str).sort_values(cols).reset_index(drop=True)
    assert norm(want).equals(norm(got))

"""Reports against results worked out by hand, from made-up gold tables."""

import pytest
from pyspark.sql import functions as F

from tidemark.functions.text import format_timestamp
from tidemark.operators import quantiles, reports
from tidemark.plans.refresh import build_silver
from tidemark.tables import CLIENT_SUMMARY_SCHEMA, MONTHLY_SALES_SCHEMA, PRODUCT_STATS_SCHEMA


@pytest.fixture(scope="module")
def summary(spark):
    rows = [(1, "Ann", "a@x.org", None, "FR", 10.0, 5.0, 2, None, None),
            (2, "Ben", "b@x.org", None, "UK", 30.5, 30.5, 1, None, None),
            (3, "Cem", "c@x.org", None, "FR", 20.5, 20.5, 1, None, None),
            (4, "Dan", "d@x.org", None, "fr", 0.0, 0.0, 0, None, None)]
    return spark.createDataFrame(rows, CLIENT_SUMMARY_SCHEMA)


@pytest.fixture(scope="module")
def products(spark):
    return spark.createDataFrame([("desk", 60.0, 30.0, 2), ("lamp", 20.0, 5.0, 4), ("Lamp", 20.0, 10.0, 2)],
                                 PRODUCT_STATS_SCHEMA)


def values(df):
    return [tuple(r) for r in df.collect()]


def test_countries(summary):
    assert values(reports.country_revenue(summary)) == [("FR", 30.5, 2), ("UK", 30.5, 1), ("fr", 0.0, 1)]
    assert values(reports.country_client_share(summary)) == [("FR", 2, 0.5), ("UK", 1, 0.25), ("fr", 1, 0.25)]
    assert sorted(values(reports.distinct_countries(summary))) == [("FR",), ("UK",), ("fr",)]
    assert values(reports.top_countries(reports.country_revenue(summary), 2)) == [(1, "FR", 30.5, 2), (2, "UK", 30.5, 1)]


def test_products(products):
    assert values(reports.product_kpis(products)) == [(3, 100.0, 8)]
    assert values(reports.product_revenue_share(products)) == [("desk", 60.0, 0.6), ("Lamp", 20.0, 0.2),
                                                               ("lamp", 20.0, 0.2)]
    by_revenue = reports.products_by_revenue(products).orderBy("position")
    assert [(r.position, r["product"]) for r in by_revenue.collect()] == [(1, "desk"), (2, "Lamp"), (3, "lamp")]
    by_price = reports.products_by_mean_price(products).orderBy("position")
    assert [(r.position, r["product"]) for r in by_price.collect()] == [(1, "desk"), (2, "Lamp"), (3, "lamp")]
    assert values(reports.product_by_name(products, "lamp")) == [("lamp", 20.0, 5.0, 4)]
    assert values(reports.product_by_name(products, "LAMP")) == []


def test_months(spark):
    months = spark.createDataFrame([("2024-02", 6.0, 3.0, 2), ("2023-12", 4.0, 4.0, 1)], MONTHLY_SALES_SCHEMA)
    assert values(reports.monthly_trend(months)) == [(1, "2023-12", 4.0, 4.0, 1), (2, "2024-02", 6.0, 3.0, 2)]
    assert values(reports.sales_by_month(months, "2024-02")) == [("2024-02", 6.0, 3.0, 2)]
    assert values(reports.sales_by_month(months, "2024-2")) == []


def test_client_by_id(summary):
    assert [r.name for r in reports.client_by_id(summary, 3).collect()] == ["Cem"]
    assert reports.client_by_id(summary, 9).count() == 0


def test_sketch_quartiles_are_within_their_rank_error(spark):
    values_ = spark.range(1, 100_001).select(F.col("id").cast("double").alias("v")).repartition(5)
    row = quantiles.approx_quantiles(values_, "v", (0.25, 0.75), accuracy=1000).first()
    assert row.n == 100_000 and abs(row.q0 - 25_000) <= 100 and abs(row.q1 - 75_000) <= 100


def test_silver_files_are_sorted_by_id(spark, hand_records, tmp_path):
    _, outputs, _ = build_silver(spark, *hand_records, str(tmp_path), "1")
    for table, key in (("silver/clients", "client_id"), ("silver/purchases", "purchase_id")):
        files = spark.read.parquet(outputs[table]).select("_metadata.file_name", key).collect()
        per_file = {}
        for name, value in files:
            per_file.setdefault(name, []).append(value)
        found = [per_file[name] for name in sorted(per_file)]
        assert [v for part in found for v in part] == sorted(v for _, v in files)


def test_format_timestamp_keeps_other_text(spark):
    texts = spark.createDataFrame([("2024-05-06T07:08:09",), ("2024-05-06",), ("2024-13-01",), (None,)], "t string")
    assert values(texts.select(format_timestamp("t"))) == [
        ("2024-05-06 07:08:09",), ("2024-05-06 00:00:00",), ("2024-13-01",), (None,)]

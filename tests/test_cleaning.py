import datetime as dt

from tidemark.operators import marts, reports
from tidemark.operators.cleaning import ClientCleaning, PurchaseCleaning


def _cleaned(hand_records):
    clients, purchases = hand_records
    cc = ClientCleaning(clients)
    return cc, PurchaseCleaning(purchases, cc.clean)


def test_clients(hand_records):
    cc, _ = _cleaned(hand_records)
    rows = {r.client_id: r for r in cc.clean.collect()}
    assert sorted(rows) == [1, 2, 3, 11]
    assert rows[1].name == "Ada" and rows[1].email == "ada@example.com"
    assert rows[2].name == "Unknown" and rows[2].country == "Unknown"
    s = cc.stats().first().asDict()
    assert s == {"initial_rows": 11, "removed_null_critical": 2, "removed_invalid_dates": 1,
                 "removed_future_dates": 1, "removed_invalid_emails": 1, "removed_duplicates": 2,
                 "final_rows": 4, "data_loss_percentage": 7 / 11 * 100}
    reasons = sorted((r.src_line, r.reason) for r in cc.rejected().collect())
    assert reasons == [(4, "null_critical"), (5, "null_critical"), (6, "invalid_date"),
                       (7, "future_date"), (8, "invalid_email"), (9, "duplicate"),
                       (10, "duplicate")]


def test_purchases(hand_records):
    _, pc = _cleaned(hand_records)
    rows = {r.purchase_id: r for r in pc.clean.collect()}
    assert sorted(rows) == [1, 2, 3, 4, 5, 7]
    assert rows[5].amount == 50.0 and rows[7].amount == 20.0
    assert rows[3].product == "Unknown Product" and rows[2].product == "Mouse"
    assert pc.fence["q1"] == 17.5625 and pc.fence["q3"] == 52.5
    s = pc.stats().first().asDict()
    assert (s["removed_null_critical"], s["removed_invalid_dates"], s["removed_future_dates"],
            s["removed_invalid_amounts"], s["removed_invalid_clients"], s["removed_outliers"],
            s["removed_duplicates"], s["final_rows"]) == (2, 1, 1, 2, 1, 1, 1, 6)
    rejected = pc.rejected().collect()
    assert len(rejected) + s["final_rows"] == s["initial_rows"]


def test_gold_and_reports(hand_records):
    cc, pc = _cleaned(hand_records)
    summary = marts.client_summary(cc.clean, pc.clean)
    got = {r.client_id: (r.total_achats, r.panier_moyen, r.nb_achats) for r in summary.collect()}
    assert got == {1: (20.25, 10.13, 2), 2: (70.0, 35.0, 2), 3: (0.0, 0.0, 0), 11: (70.0, 35.0, 2)}
    products = [tuple(r) for r in marts.product_stats(pc.clean).collect()]
    assert products == [("Phone", 90.0, 45.0, 2), ("Unknown Product", 30.0, 30.0, 1),
                        ("Mouse", 20.25, 10.13, 2), ("Laptop", 20.0, 20.0, 1)]
    months = [tuple(r) for r in marts.monthly_sales(pc.clean).collect()]
    assert months == [("2024-01", 20.25, 10.13, 2), ("2024-02", 120.0, 40.0, 3),
                      ("2024-03", 20.0, 20.0, 1)]
    countries = [tuple(r) for r in reports.country_stats(summary).collect()]
    assert countries == [("Canada", 1, 70.0, 70.0, 35.0), ("Unknown", 1, 70.0, 70.0, 35.0),
                         ("France", 2, 20.25, 10.13, 5.07)]
    assert tuple(reports.sales_summary(marts.monthly_sales(pc.clean)).first()) == (160.25, 6, 23.38, 3)
    top = [r.client_id for r in reports.top_clients(summary, 2).collect()]
    assert top == [2, 11]
    assert reports.top_clients(summary, 0).count() == 0
    recon = {r.source: r.agrees for r in marts.reconcile_gold(
        pc.clean, summary, marts.product_stats(pc.clean), marts.monthly_sales(pc.clean)).collect()}
    assert all(recon.values()) and len(recon) == 4


def test_empty_input(spark):
    from conftest import CLIENT_SCHEMA, PURCHASE_SCHEMA
    clients = spark.createDataFrame([], CLIENT_SCHEMA)
    purchases = spark.createDataFrame([], PURCHASE_SCHEMA)
    cc = ClientCleaning(clients)
    pc = PurchaseCleaning(purchases, cc.clean)
    assert cc.clean.count() == 0 and pc.clean.count() == 0
    s = pc.stats().first()
    assert s.initial_rows == 0 and s.final_rows == 0 and s.data_loss_percentage == 0.0
    assert pc.fence["n"] == 0 and pc.fence["q1"] is None
    summary = marts.client_summary(cc.clean, pc.clean)
    assert tuple(reports.sales_summary(marts.monthly_sales(pc.clean)).first()) == (0.0, 0, 0.0, 0)
    assert tuple(reports.product_kpis(marts.product_stats(pc.clean)).first()) == (0, 0.0, 0)
    kpis = reports.client_kpis(summary).first()
    assert kpis.total_clients == 0 and kpis.avg_spent is None
    assert reports.spend_histogram(summary).count() == 0


def test_all_rows_rejected(spark, hand_records):
    clients, purchases = hand_records
    cc = ClientCleaning(clients)
    # Made-up purchases that all point at an unknown client.
    from pyspark.sql import functions as F
    only_orphans = purchases.withColumn("client_id", F.lit("999"))
    pc = PurchaseCleaning(only_orphans, cc.clean)
    s = pc.stats().first()
    assert s.final_rows == 0 and s.data_loss_percentage == 100.0
    assert sum(v for k, v in s.asDict().items() if k.startswith("removed_")) == s.initial_rows


def test_rejected_purchases_keep_the_text_of_their_id(spark, hand_records):
    clients, purchases = hand_records
    texts = ["012", "12.0", " 12 ", "12", "abc", None]
    lines = spark.createDataFrame(
        [(t, "1", "2024-01-05", "0", "Mouse", "q.csv", i, dt.datetime(2024, 12, 1)) for i, t in enumerate(texts)],
        purchases.schema)
    cleaning = PurchaseCleaning(lines, ClientCleaning(clients).clean)
    assert [r.purchase_id for r in cleaning.rejected().orderBy("src_line").collect()] == texts
    assert [r.purchase_id_text for r in cleaning.tagged_rows.orderBy("src_line").collect()] == [
        "012", "12.0", " 12 ", None, "abc", None]

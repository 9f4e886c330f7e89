import datetime as dt
import random

import pytest
from conftest import CLIENT_SCHEMA, PURCHASE_SCHEMA
from pyspark.sql import functions as F
from tidemark.operators.analysis import also_bought, basket_pairs, client_cohorts, sales_cube
from tidemark.operators.cleaning import ClientCleaning, PurchaseCleaning
from tidemark.operators.identities import merge_identities
from tidemark.operators.skew import hot_keys, salted_join
from tidemark.plans.dashboards import detail_tables, serve_api_log
from tidemark.tables import (
    CLIENT_SUMMARY_SCHEMA,
    MONTHLY_SALES_SCHEMA,
    PRODUCT_STATS_SCHEMA,
)

JAN, MAR = dt.datetime(2024, 1, 5), dt.datetime(2024, 3, 9)
CALLS = ("call_id long, called_at timestamp_ntz, endpoint string, client_id string, product_name string, "
         "month string, country string, min_total double, page_limit int, page_skip int, top_n int")


@pytest.fixture(scope="module")
def sales(spark):
    """Made-up clean clients and purchases."""
    clients = spark.createDataFrame([(1, "FR"), (2, "UK"), (3, "FR")], "client_id long, country string")
    purchases = spark.createDataFrame(
        [(1, 1, JAN, 10.0, "a"), (2, 1, JAN, 20.0, "b"), (3, 1, MAR, 5.0, "a"), (4, 2, JAN, 1.25, "a"),
         (5, 3, MAR, 2.0, "a")],
        "purchase_id long, client_id long, date_purchase timestamp_ntz, amount double, product string")
    return clients, purchases


def test_client_cohorts(sales):
    assert sorted(map(tuple, client_cohorts(sales[1]).collect())) == [
        ("2024-01", 0, 2, 2, 1.0, 3, 31.25), ("2024-01", 2, 2, 1, 0.5, 1, 5.0),
        ("2024-03", 0, 1, 1, 1.0, 1, 2.0)]


def test_sales_cube(sales):
    rows = {tuple(r)[:4]: tuple(r)[4:] for r in sales_cube(*sales).collect()}
    assert rows["total", "", "", ""] == (38.25, 7.65, 5, 3)
    assert rows["country", "FR", "", ""] == (37.0, 9.25, 4, 2)
    assert rows["product+mois", "", "a", "2024-01"] == (11.25, 5.63, 2, 2)
    assert rows["country+product+mois", "FR", "a", "2024-03"] == (7.0, 3.5, 2, 2)
    levels = {}
    for key, row in rows.items():
        levels[key[0]] = levels.get(key[0], 0) + row[2]
    assert len(levels) == 8 and set(levels.values()) == {5}


def test_sales_cube_counts_buyers_without_copying_them_to_every_level(spark):
    """Made-up sales; a product with empty text stays apart from the level of all products."""
    draw = random.Random(4)
    country = {c: draw.choice(("FR", "UK")) for c in range(12)}
    sold = [(draw.randrange(12), dt.datetime(2024, draw.randrange(1, 4), 5), draw.choice(["a", "b", ""])) for _ in range(60)]
    cube = sales_cube(spark.createDataFrame(list(country.items()), "client_id long, country string"),
                      spark.createDataFrame([(*s, 1.0) for s in sold],
                                            "client_id long, date_purchase timestamp_ntz, product string, amount double"))
    want = {}
    for client, day, product in sold:
        full = {"country": country[client], "product": product, "mois": f"{day:%Y-%m}"}
        for bits in range(8):
            kept = [c for i, c in enumerate(full) if bits >> i & 1]
            key = ("+".join(kept) or "total", *[full[c] if c in kept else "" for c in full])
            want.setdefault(key, []).append(client)
    assert {tuple(r)[:4]: (r.nb_achats, r.nb_clients) for r in cube.collect()} == {
        key: (len(buyers), len(set(buyers))) for key, buyers in want.items()}
    assert "distinct" not in cube._jdf.queryExecution().optimizedPlan().toString()


def test_also_bought_equals_brute_force(spark):
    draw = random.Random(3)
    bought = [(draw.randrange(40), draw.choice("abcdefgh")) for _ in range(90)] + [(99, p) for p in "abcdefghi"]
    buyers = {p: {c for c, q in bought if q == p} for _, p in bought}
    want = []
    for p, own in buyers.items():
        ranked = sorted((-len(own & b), -len(b), q) for q, b in buyers.items() if q != p and own & b)[:3]
        want += [(p, i + 1, q, -s, -s / len(own)) for i, (s, _, q) in enumerate(ranked)]
    alone = [(100, "z")]  # a product without partners has no row
    got = also_bought(spark.createDataFrame(bought + alone, "client_id long, product string"), 3)
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_two_products_of_a_basket_are_paired_once(spark):
    baskets = spark.createDataFrame([(2, [1, 4, 9]), (5, [4]), (1, [4, 9])], "clients long, ids array<long>")
    got = sorted(map(tuple, basket_pairs(baskets).collect()))
    assert got == [(1, 4, 9), (2, 1, 4), (2, 1, 9), (2, 4, 9)]


def test_ids_that_share_emails_are_one_person(spark):
    """Made-up clients: 5, 1 and 3 are linked by a chain of e-mails, and 1, whose first e-mail is 5's, is no clean client."""
    day = dt.datetime(2024, 5, 1)
    clients = [("5", "a@x.org"), ("1", "A@x.org"), ("1", "b@x.org"), ("3", "b@x.org"), ("7", "c@x.org"), ("8", "bad"),
               ("5", "a@x.org")]
    landed = spark.createDataFrame([(i, "n", e, "2023-01-01", "FR", "c", line, day)
                                    for line, (i, e) in enumerate(clients)], CLIENT_SCHEMA)
    bought = [("5", "10"), ("1", "20.25"), ("3", "5"), ("3", "6"), ("8", "9"), ("3", "90000")]
    lines = spark.createDataFrame([(str(line), i, "2024-01-01", a, "m", "p", line, day)
                                   for line, (i, a) in enumerate(bought)], PURCHASE_SCHEMA)
    got = merge_identities(landed, lines).orderBy("client_id").collect()
    assert list(map(tuple, got)) == [(5, [1, 3, 5], 41.25, 4, 1), (7, [7], 0.0, 0, 0)]


def test_salted_join_equals_plain_join(spark):
    rows = spark.range(20000).select("id", F.when(F.col("id") % 3 == 0, 7).when(F.col("id") % 100 == 1, None)
                                     .otherwise(F.col("id") % 500).alias("k"))
    other = spark.range(400).select(F.col("id").alias("k"), (F.col("id") * 2).alias("v"))
    hot = hot_keys(rows, "k")
    assert 7 in [r[0] for r in hot.collect()]
    for how in ("inner", "left", "left_anti"):
        got, want = salted_join(rows, other, "k", how, hot, F.col("id")), rows.join(other, "k", how)
        assert got.count() == want.count() and got.select(want.columns).exceptAll(want).count() == 0


def test_lines_that_fail_early_keep_their_reason(spark, hand_records):
    clients, purchases = hand_records
    # Most lines lack an amount: made up for the test.
    many = spark.range(3000).select(
        F.col("id").cast("string").alias("purchase_id"), F.lit("1").alias("client_id"),
        F.lit("2024-01-05").alias("date_purchase"), F.lit(None).cast("string").alias("amount"),
        F.lit("Mouse").alias("product"), F.lit("q.csv").alias("src_file"), F.col("id").alias("src_line"),
        F.lit("2024-12-01").cast("timestamp_ntz").alias("landed_at"))
    clean = ClientCleaning(clients).clean
    alone = PurchaseCleaning(purchases, clean).stats().first()
    both = PurchaseCleaning(purchases.unionByName(many), clean).stats().first()
    assert both["removed_null_critical"] == alone["removed_null_critical"] + 3000
    assert both["final_rows"] == alone["final_rows"]


def _gold(spark):
    summary = spark.createDataFrame(
        [(i, f"n{i}", f"n{i}@x.org", None, "FR" if i % 2 else "UK", 1000.5 * i, 2.0, i, None, None)
         for i in range(1, 13)], CLIENT_SUMMARY_SCHEMA)
    products = spark.createDataFrame([("b", 5.0, 5.0, 1), ("a", 5.0, 2.5, 2)], PRODUCT_STATS_SCHEMA)
    months = spark.createDataFrame([("2024-02", 6.0, 3.0, 2), ("2024-01", 4.0, 4.0, 1)], MONTHLY_SALES_SCHEMA)
    return summary, products, months


def test_detail_tables(spark):
    rows = {(r.table_name, r.position): r.cells for r in detail_tables(*_gold(spark)).collect()}
    assert rows["clients", 2] == ["n2", "n2@x.org", "UK", "2,001.00 €", "2.00 €", "2"]
    assert rows["countries", 1][:3] == ["UK", "6", "42,021.00 €"]
    assert rows["months", 1] == ["2024-01", "4.00 €", "4.00 €", "1"]
    assert rows["products", 1] == ["a", "5.00 €", "2.50 €", "2"]
    assert len(rows) == 12 + 2 + 2 + 2

import datetime as dt

from pyspark.sql import functions as F

from tidemark.operators import rules
from tidemark.operators.cleaning import PurchaseCleaning, ClientCleaning, typed_purchase_lines


def test_rule_chain_matches_tagged_cleaning(hand_records):
    clients, purchases = hand_records
    clean_clients = ClientCleaning(clients).clean
    typed = typed_purchase_lines(purchases)
    typed = typed.withColumn("product", F.coalesce("product", F.lit("Unknown Product")))
    chained = (typed
               .transform(lambda d: rules.drop_null_keys(d, ["purchase_id", "client_id", "amount",
                                                              "date_purchase"]))
               .transform(lambda d: rules.drop_future_dates(d, "date_purchase", dt.datetime(2025, 1, 1)))
               .transform(rules.filter_positive_amounts)
               .transform(lambda d: rules.enforce_foreign_key(d, clean_clients, "client_id"))
               .transform(rules.filter_iqr_outliers)
               .transform(lambda d: rules.dedup_keep_first(d, "purchase_id",
                                                           ["landed_at", "src_file", "src_line"])))
    got = sorted(tuple(r) for r in chained.select("purchase_id", "client_id", "date_purchase",
                                                  "amount", "product").collect())
    want = sorted(tuple(r) for r in PurchaseCleaning(purchases, clean_clients).clean.collect())
    assert got == want


def test_small_rules(spark):
    df = spark.createDataFrame([(1, " A@B.com ", None), (1, "bad", "x"), (2, None, None)],
                               "k long, email string, name string")
    assert rules.filter_valid_emails(df).count() == 1
    assert rules.fill_defaults(df, {"name": "Unknown"}).where("name = 'Unknown'").count() == 2
    assert rules.count_duplicate_rows(df.union(df.limit(1))) == 1
    nulls = {r.column_name: r.null_count for r in rules.null_counts(df).collect()}
    assert nulls == {"k": 0, "email": 1, "name": 2}

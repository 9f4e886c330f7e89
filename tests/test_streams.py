"""Streams that stop inside a batch. The records are the made-up ones of conftest.py, and so are the calls."""

import datetime as dt

import pytest
from pyspark.errors import StreamingQueryException

from tidemark.operators import marts
from tidemark.operators.cleaning import ClientCleaning, PurchaseCleaning
from tidemark.streaming.gold import gold_rows, start_gold_stream

CALLS = ("call_id long, called_at timestamp_ntz, endpoint string, client_id string, product_name string, "
         "month string, country string, min_total double, page_limit int, page_skip int, top_n int")


def rows(df):
    return sorted(map(str, df.collect()))


def gold(clients, purchases):
    clean = ClientCleaning(clients).clean
    silver = PurchaseCleaning(purchases, clean).clean
    return marts.client_summary(clean, silver), marts.product_stats(silver), marts.monthly_sales(silver)


@pytest.fixture
def stop(monkeypatch):
    """Makes a function fail once, after letting through ``calls`` calls."""
    def arrange(owner, name, calls=0):
        real, left = getattr(owner, name), [calls]

        def failing(*args, **kwargs):
            left[0] -= 1
            if left[0] == -1:
                raise RuntimeError("stopped")
            return real(*args, **kwargs)
        monkeypatch.setattr(owner, name, failing)
    return arrange


def test_purchases_wait_for_their_client_and_stops_change_nothing(spark, hand_records, tmp_path, stop):
    clients, purchases = hand_records
    sources = f"{tmp_path}/clients/wave=*", f"{tmp_path}/purchases/wave=*"
    clients.where("client_id is null or client_id <> '1'").write.parquet(f"{tmp_path}/clients/wave=0")
    purchases.where("purchase_id is null or purchase_id <> '5'").write.parquet(f"{tmp_path}/purchases/wave=0")
    stop(marts, "monthly_sales")  # most tables of the first batch are written by then
    with pytest.raises(StreamingQueryException):
        start_gold_stream(spark, *sources, f"{tmp_path}/work").awaitTermination()
    start_gold_stream(spark, *sources, f"{tmp_path}/work").awaitTermination()
    first = rows(gold_rows(spark, f"{tmp_path}/work"))

    clients.where("client_id = '1'").write.parquet(f"{tmp_path}/clients/wave=1")
    purchases.where("purchase_id = '5'").write.parquet(f"{tmp_path}/purchases/wave=1")
    start_gold_stream(spark, *sources, f"{tmp_path}/work").awaitTermination()
    got = gold_rows(spark, f"{tmp_path}/work")
    summary, products, months = gold(clients, purchases)
    want = [str((t, str(r[k]), r[m], r[a], r[n])) for t, table, k, m, a, n in (
        ("client_summary", summary, "client_id", "total_achats", "panier_moyen", "nb_achats"),
        ("product_stats", products, "product", "chiffre_affaires", "prix_moyen", "nb_ventes"),
        ("monthly_sales", months, "mois", "chiffre_affaires", "panier_moyen", "nb_achats"))
        for r in table.collect()]
    assert sorted(str(tuple(r)) for r in got.collect()) == sorted(want)
    assert rows(got) != first

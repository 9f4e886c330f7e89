import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from conftest import codecs
from tidemark.operators import marts
from tidemark.operators.cleaning import ClientCleaning, PurchaseCleaning
from tidemark.plans import refresh
from tidemark.plans.refresh import collection_changes, completed_stages, refresh_all, stage_outputs
from tidemark.tables import REFRESH_META_SCHEMA

# Made-up export lines for the test: quotes, commas, a line break, padding,
# Unicode, an empty field and a line delivered twice.
PURCHASE_CSV = (
    'purchase_id,client_id,date_purchase,amount,product\n'
    '1,1,2024-01-05,10.00,"Screen 24"" wide"\n'
    '2,1,2024-01-06,12.50,"Dock, USB-C"\n'
    '3,2,2024-01-07, 7.25 ,"Two\nlines"\n'
    '3,2,2024-01-07, 7.25 ,"Two\nlines"\n'
    '4,2,2024-01-08,9.99,\n'
    '5,1,2024-01-09,3.00,\tCâble \n'
)
CLIENT_CSV = (
    'client_id,name,email,date_inscription,country\n'
    '1,Ana,ana@example.com,2023-01-01,France\n'
    '2,"Bo, Jr",bo@example.com,2023-02-01,Spain\n'
)


def _write(folder, name, text, mtime):
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)
    os.utime(path, (mtime, mtime))
    return folder


def test_refresh_resumes_to_the_same_result(spark):
    d = tempfile.mkdtemp()
    cdir = _write(os.path.join(d, "c"), "c1.csv", CLIENT_CSV, 1_700_000_000)
    pdir = _write(os.path.join(d, "p"), "p1.csv", PURCHASE_CSV, 1_700_000_100)
    meta = spark.createDataFrame([], REFRESH_META_SCHEMA)
    whole = refresh_all(spark, cdir, pdir, meta, os.path.join(d, "one"))
    out = os.path.join(d, "two")
    assert refresh_all(spark, cdir, pdir, meta, out, stop_after="silver") is None
    assert set(completed_stages(spark, out)) == {"land", "silver"}
    resumed = refresh_all(spark, cdir, pdir, meta, out)
    def key(df):
        return sorted((r.position, r.collection, r["count"]) for r in df.collect())
    assert key(whole) == key(resumed) == [(1, "clients", 2), (2, "products", 5),
                                          (3, "monthly_sales", 1)]
    done = completed_stages(spark, out)
    gold = spark.read.parquet(done["gold"]["outputs"]["gold/product_stats"])
    clean = PurchaseCleaning(spark.read.parquet(done["land"]["outputs"]["landing/purchases"]),
                             ClientCleaning(spark.read.parquet(done["land"]["outputs"]["landing/clients"])).clean)
    assert sorted(gold.collect()) == sorted(marts.product_stats(clean.clean).collect())
    meta_out = spark.read.parquet(done["publish"]["outputs"]["metadata"])
    assert meta_out.where(F.col("_id") == "refresh_info").count() == 1


def test_refresh_failing_inside_publish_then_rerun(spark, monkeypatch):
    import pytest

    from tidemark.plans import refresh
    d = tempfile.mkdtemp()
    cdir = _write(os.path.join(d, "c"), "c1.csv", CLIENT_CSV, 1_700_000_000)
    pdir = _write(os.path.join(d, "p"), "p1.csv", PURCHASE_CSV, 1_700_000_100)
    meta = spark.createDataFrame([], REFRESH_META_SCHEMA)
    out = os.path.join(d, "run")
    real = refresh.publish_documents
    calls = []

    def failing(df, path, key):
        calls.append(path)
        if len(calls) == 2:
            raise OSError("made-up storage failure for the test")
        return real(df, path, key)

    monkeypatch.setattr(refresh, "publish_documents", failing)
    with pytest.raises(refresh.StageFailed):
        refresh_all(spark, cdir, pdir, meta, out)
    assert set(completed_stages(spark, out)) == {"land", "silver", "gold"}
    assert not os.path.exists(os.path.join(out, "metadata"))
    monkeypatch.setattr(refresh, "publish_documents", real)
    loads = refresh_all(spark, cdir, pdir, meta, out).collect()
    assert [r.collection for r in sorted(loads)] == ["clients", "products", "monthly_sales"]
    done = completed_stages(spark, out)
    published = done["publish"]["outputs"]
    assert spark.read.text(published["collections/clients"]).count() == 2
    assert len(os.listdir(os.path.join(out, "metadata"))) == 1


def test_finished_refresh_starts_over_with_new_files(spark):
    d = tempfile.mkdtemp()
    cdir = _write(os.path.join(d, "c"), "c1.csv", CLIENT_CSV, 1_700_000_000)
    pdir = _write(os.path.join(d, "p"), "p1.csv", PURCHASE_CSV, 1_700_000_100)
    meta, out = spark.createDataFrame([], REFRESH_META_SCHEMA), os.path.join(d, "run")
    refresh_all(spark, cdir, pdir, meta, out)
    before = stage_outputs(spark, out, "publish")
    header, first = PURCHASE_CSV.splitlines()[:2]
    one = _write(os.path.join(d, "p2"), "p2.csv", f"{header}\n{first}\n", 1_700_000_200)
    refresh_all(spark, cdir, one, meta, out)
    after = stage_outputs(spark, out, "publish")
    found = {r.collection: tuple(r)[1:] for r in collection_changes(spark, before, after).collect()}
    assert found["clients"][:4] == (2, 2, 0, 0)
    assert found["products"] == (5, 1, 0, 4, 0, 1)
    same = collection_changes(spark, after, after).collect()
    assert all(r.before == r.after == r.unchanged and not r.added + r.removed + r.changed for r in same)


def test_silver_and_gold_are_stored_compactly(spark, hand_records, tmp_path):
    _, silver, _ = refresh.build_silver(spark, *hand_records, str(tmp_path), "1")
    _, gold = refresh.build_gold(spark, silver["silver/clients"], silver["silver/purchases"], str(tmp_path), "1")
    assert {c for path in (silver | gold).values() for c in codecs(spark.read.parquet(path))} == {"ZSTD"}

"""Versions of the named tables. The records are the made-up ones of conftest.py."""

import pytest
from pyspark.sql import functions as F

from conftest import codecs
from tidemark.operators import marts, reports
from tidemark.plans.named import TABLES, VersionedTables, describe_named_tables, describe_versions


def rows(df):
    return sorted(map(str, df.collect()))


@pytest.fixture
def tables(spark, tmp_path):
    name = f"db_{tmp_path.name}".replace("-", "_")
    spark.sql(f"CREATE DATABASE {name} LOCATION '{tmp_path}/db'")
    return VersionedTables(spark, f"{tmp_path}/tables", name)


def test_names_move_together_and_back(spark, tables, hand_records):
    clients, purchases = hand_records
    assert tables.current() is None
    assert tables.refresh(clients, purchases.where("client_id = 1")) == 1
    first = {t: rows(spark.table(f"{tables.database}.{t}")) for t in TABLES}
    assert first["purchases"] and first["purchases"] == rows(tables.read("purchases", 1))
    open_reader = spark.table(f"{tables.database}.purchases")

    assert tables.refresh(clients, purchases) == 2
    second = {t: rows(spark.table(f"{tables.database}.{t}")) for t in TABLES}
    assert second["clients"] == first["clients"] and len(second["purchases"]) > len(first["purchases"])
    assert second["gold_monthly_sales"] == rows(marts.monthly_sales(tables.read("purchases", 2)))
    assert rows(open_reader) in (first["purchases"], second["purchases"])

    tables.restore(1)
    assert {t: rows(spark.table(f"{tables.database}.{t}")) for t in TABLES} == first
    assert {t: rows(tables.read(t, 2)) for t in TABLES} == second
    found = describe_versions(tables).collect()
    assert {(r.version, r.table_name) for r in found if r.is_current} == {(1, t) for t in TABLES}
    assert len(found) == 10 and {r.revenue for r in found if r.table_name == "clients"} == {None}
    # Reports read the names; nothing is cleaned again.
    assert reports.country_stats(spark.table(f"{tables.database}.gold_client_summary")).count() > 0


@pytest.mark.parametrize("stopped_at", ["client_summary", "monthly_sales"])
def test_a_stop_leaves_readers_on_the_old_version(spark, tables, hand_records, monkeypatch, stopped_at):
    clients, purchases = hand_records
    tables.refresh(clients, purchases)
    before = rows(describe_named_tables(spark, tables.database))

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(marts, stopped_at, stop)
        with pytest.raises(RuntimeError):
            tables.refresh(clients.limit(1), purchases.where(F.lit(False)))
    assert tables.current() == 1 and rows(describe_named_tables(spark, tables.database)) == before
    assert tables.refresh(clients, purchases) == 2
    assert rows(describe_named_tables(spark, tables.database)) == before


def test_versions_are_stored_compactly(tables, hand_records):
    tables.refresh(*hand_records)
    assert {c for name in TABLES for c in codecs(tables.read(name))} == {"ZSTD"}

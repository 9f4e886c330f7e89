"""Shards hold every record once, in equal numbers and a random order."""

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm.sharding import shards, sharded_documents, write_shards


@pytest.fixture
def stored(spark, tmp_path):
    def store(rows):
        path = str(tmp_path / "rows")
        spark.createDataFrame(rows, "doc_id long, text string, shard string, place int").write.parquet(path)
        return spark.read.parquet(path)
    return store


def test_every_record_has_one_slot(spark, stored, tmp_path):
    rows = [(i, "x" * (i % 50), "clash", None) for i in range(1000)] + [(None, None, None, None)] * 499
    docs = stored(rows)  # a third of the rows are equal
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 1
    dealt = shards(docs, size, count=7, seed=3, bucket_bytes=4000)
    found = dealt.select("record.*", F.col("shard").alias("to"), "slot").toPandas()
    assert found.groupby("to").slot.apply(lambda s: sorted(s) == list(range(len(s)))).all()
    assert set(found.to.value_counts()) == {214, 215}
    assert sorted(found.doc_id.dropna()) == list(range(1000)) and found.doc_id.isna().sum() == 499
    order = found.sort_values(["to", "slot"]).doc_id.dropna().to_numpy()
    assert abs(np.corrcoef(order, np.arange(1000))[0, 1]) < 0.15
    again = shards(docs, size, count=7, seed=3, bucket_bytes=4000).select("record.*", "slot").toPandas()
    assert again.sort_values(["doc_id", "slot"]).slot.tolist() == found.sort_values(["doc_id", "slot"]).slot.tolist()
    write_shards(dealt, str(tmp_path / "shards"))
    assert spark.read.parquet(str(tmp_path / "shards" / "shard=6")).count() == 214


def test_few_and_no_records(stored):
    docs = stored([(1, "a", None, None), (2, "b", None, None)])
    assert sorted(r.slot for r in shards(docs, F.lit(1), count=5).collect()) == [0, 0]
    assert shards(docs.where(F.lit(False)), F.lit(1)).count() == 0


def test_document_columns(spark, stored, tmp_path):
    stored([(1, "é", None, None), (2, None, None, None)]).write.parquet(str(tmp_path / "documents.parquet"))
    one, two = sharded_documents(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert (one["size"], one.text_crc32, two["size"], two.text_crc32) == (3, zlib.crc32("é".encode()), 1, 0)
    assert {one.shard, two.shard} == {0, 8} and one.law == "rows" and one.grown_shard is None

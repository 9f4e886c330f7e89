"""Fitted operators by recall and held-out accuracy."""

import os

import numpy as np
from pyspark.sql import functions as F

from tidemark.llm.importance_resampling import resample
from tidemark.llm.neighbours import nearest
from tidemark.llm.url_filter import judge_urls
from tidemark.tables import read_table


def test_neighbours_recall_ties_and_odd_vectors(spark):
    x = np.random.default_rng(1).standard_normal((1500, 16))
    x[100:140] = x[99]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    rows += [(2000, None), (2020, [0.0] * 16), (2040, [float("nan")] * 16), (2060, [None] * 16), (2080, [1.0])]
    got = nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"),
                  "vec_id % 20 = 0").toPandas()
    scores, hits = x @ x.T, 0
    np.fill_diagonal(scores, -np.inf)
    for query, own in got.groupby("query_id"):
        assert own["rank"].tolist() == list(range(1, 21)) and query < 1500
        hits += len(set(np.argsort(-scores[query], kind="stable")[:20]) & set(own.vec_id))
    assert hits >= 0.9 * len(got)
    assert got[(got.query_id == 120) & (got["rank"] == 1)].vec_id.item() == 99
    assert nearest(spark.createDataFrame([], "vec_id long, embedding array<double>"), "true").count() == 0


def test_resampling_on_labels_it_did_not_see(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    held_out = F.pmod(F.hash("doc_id"), F.lit(4)) == 0
    drawn = resample(docs, labels.where(~held_out)).select("doc_id", F.lit(1).alias("drawn"))
    rows = labels.where(held_out).join(drawn, "doc_id", "left").fillna(0, ["drawn"]).toPandas()
    good = (rows.quality == 1) & (rows.toxic == 0)
    assert rows[good].drawn.mean() > 0.97 and rows[rows.quality == 0].drawn.mean() < 0.05


def test_resampling_tells_word_order(spark):
    """Made-up texts that walk through the same words, forwards in good ones and backwards in others."""
    texts = [[f"w{(start + step * (1 if i % 2 else -1)) % 50}" for step in range(40)]
             for i, start in enumerate(np.random.default_rng(4).integers(0, 50, 600).tolist())]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2, 0) for i in range(300)], "doc_id long, quality int, toxic int")
    drawn = {r.doc_id for r in resample(docs, labels).collect()}
    assert sum((i in drawn) == (i % 2 == 1) for i in range(300, 600)) > 285


def test_resampling_without_labels_draws_texts_with_words(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None), (3, " ")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert [r.doc_id for r in resample(docs, labels).collect()] == [1]
    assert resample(docs.where("false"), labels).count() == 0


def test_url_rules(spark):
    urls = ["http://A.Example.org/es/x", "https://example.org/en/12?q", "http://x.com/de/1", "http://org",
            "example.org/es/", None, "", "http://notexample.org/es/1", *["http://a.net/de/1"] * 3]
    urls += ["http://b.com/de/x", "http://b.com/fr/x"] * 40
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: r for r in judge_urls(pages).collect()}
    assert [got[i].rule for i in range(8)] == ["example.org/es/", "example.org/en/1", "com/de/", None, None,
                                               None, None, "org/"]
    assert got[0].host == "a.example.org" and (got[4].host, got[4].path) == ("", "")
    assert got[8].verdict == "block"  # mined from the other hosts' "de" pages
    assert judge_urls(pages.where("false")).count() == 0

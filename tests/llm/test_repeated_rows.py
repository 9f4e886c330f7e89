"""Rows that were delivered twice, and license notices with nearly the same words. All texts are made up."""

import pytest

from tidemark.llm import licenses, near_duplicates, neighbours, secrets, url_filter


def rows(df):
    return sorted(map(str, df.collect()))


def test_secrets_are_listed_once(spark):
    docs = spark.createDataFrame([(0, "a sk_live_0123456789ab", "s0"), (1, "password=hunter22", "s1")],
                                 "doc_id long, text string, source string")
    once = rows(secrets.find_secrets(docs))
    assert rows(secrets.find_secrets(docs.unionByName(docs))) == sorted(once * 2)


def test_near_duplicates_give_one_row_per_row(spark):
    text = " ".join(f"w{i}" for i in range(60))
    docs = spark.createDataFrame([(0, text), (1, text + " more"), (2, "something else"), (3, None)],
                                 "doc_id long, text string")
    once = rows(near_duplicates.near_duplicate_classes(docs))
    assert "n_links=1" in once[0]
    assert rows(near_duplicates.near_duplicate_classes(docs.unionByName(docs))) == sorted(once * 2)


def test_licenses_give_one_row_per_row(spark):
    docs = spark.createDataFrame([(0, "MIT License, under CC BY"), (1, ""), (2, "x")], "doc_id long, text string")
    once = rows(licenses.find_licenses(docs))
    assert rows(licenses.find_licenses(docs.unionByName(docs))) == sorted(once * 2)


@pytest.mark.parametrize("text, label", [
    ("licensed under the GNU General Public License version 2", "gpl-2.0"),
    ("licensed under the GNU General Public License, version 3", "gpl-3.0"),
    ("you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License", "lgpl"),
    ("you can redistribute it and/or modify it under the terms of the GNU General Public License", "gpl"),
])
def test_notices_are_told_apart(spark, text, label):
    docs = spark.createDataFrame([(0, text)], "doc_id long, text string")
    assert {s.label for s in licenses.find_licenses(docs).first().spans if not s.exact} == {label}


def test_neighbours_count_a_repeated_vector_once(spark):
    vectors = spark.createDataFrame([(i, [1.0, float(i)]) for i in range(6)], "vec_id long, embedding array<double>")
    once = rows(neighbours.nearest(vectors, "vec_id < 2", count=3))
    assert len(once) == 6 and rows(neighbours.nearest(vectors.unionByName(vectors), "vec_id < 2", count=3)) == once


def test_urls_with_a_long_shared_path(spark):
    path = "/".join(f"word{i}" for i in range(30))
    urls = [f"http://b.com/de/{path}/{i}" for i in range(40)] + [f"http://b.com/fr/x{i}" for i in range(400)]
    urls += ["http://a.net/word7/new", "http://a.net/other"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    once = {r.page_id: r.verdict for r in url_filter.judge_urls(pages).collect()}
    assert once[440] == "block" and once[441] == "allow"
    twice = url_filter.judge_urls(pages.unionByName(pages.where("page_id >= 440"))).collect()
    assert len(twice) == 444 and {r.page_id: r.verdict for r in twice} == once

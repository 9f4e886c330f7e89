"""Near duplicates and shared passages against brute force, on texts built here."""

import random

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import keep_one_of_near_copies
from tidemark.llm.near_duplicates import near_duplicate_classes
from tidemark.llm.repeated_passages import repeated_passages, without_repeats
from tidemark.llm.secrets import without_secrets
from tidemark.operators.components import components

SCHEMA = "doc_id long, text string, id string, key int"


def prose(seed, count):
    rng = random.Random(seed)
    return [f"w{rng.randrange(5000)}" for _ in range(count)]


@pytest.fixture(scope="module")
def texts():
    base, passage = prose(1, 200), prose(2, 60)
    near = [base[:i * 20] + ["changed"] + base[i * 20 + 1:] for i in range(1, 6)]
    others = [prose(10 + i, 80) for i in range(6)]
    shared = [others[0] + passage + others[1], others[2] + passage, passage + others[3]]
    rows = [base, base, *near, *shared, others[4], ["short"], ["short"], [], prose(3, 30) * 9]
    return [" ".join(r) for r in rows] + [None, "  "]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "clash", 1) for i, t in enumerate(texts)], SCHEMA)


def test_links_equal_brute_force(docs, texts):
    def shingles(text):
        w = (text or "").split()
        return frozenset(tuple(w[i:i + 5]) for i in range(max(min(len(w), 1), len(w) - 4)))

    sets = [shingles(t) for t in texts]
    got = {r.doc_id: r for r in near_duplicate_classes(docs).collect()}
    assert len(got) == len(texts)
    for i, a in enumerate(sets):
        near = {texts[j] for j, b in enumerate(sets) if a and b and texts[i] != texts[j]
                and len(a & b) >= 0.8 * len(a | b)}
        assert got[i].n_links == len(near)
        assert all(got[i].class_id == got[texts.index(t)].class_id for t in near)
    assert got[0].class_id == got[1].class_id == 0 and got[1].copy_id == 0
    assert len({got[i].class_id for i in range(7, 11)}) == 4


def test_shared_passages_are_found_and_cut_once(docs, texts):
    found = repeated_passages(docs).where("not cut").collect()
    spans = {r.doc_id: (r.start_word, r.end_word) for r in found if r.doc_id in (7, 8, 9)}
    assert spans == {7: (80, 140), 8: (80, 140), 9: (0, 60)}
    assert not {r.doc_id for r in found} & {10, 11, 12, 13, 14, 15, 16}
    clean = {r.doc_id: r for r in without_repeats(docs).collect()}
    assert clean[7].text == texts[7] and clean[15].text is None and clean[7].id == "clash"
    assert clean[8].text.split() == texts[8].split()[:80]
    assert clean[9].text.split() == texts[9].split()[60:]


def test_each_shared_passage_has_a_keeper_of_its_own(spark):
    phrase = prose(20, 40)
    texts = [phrase + prose(200 + i // 2, 14) for i in range(12)]
    docs = spark.createDataFrame([(i, " ".join(t), "", 1) for i, t in enumerate(texts)], SCHEMA)
    clean = {r.doc_id: r.text.split() for r in without_repeats(docs).collect()}
    assert clean == {i: [] if i % 2 else t for i, t in enumerate(texts)}


def test_passages_that_end_in_a_frequent_phrase(spark):
    phrase = prose(30, 40)
    texts = [prose(300 + i % 100, 14) + phrase + prose(500 + i, 40) for i in range(106)]
    docs = spark.createDataFrame([(i, " ".join(t), "", 1) for i, t in enumerate(texts)], SCHEMA)
    found = repeated_passages(docs).where("not cut").collect()
    assert {(r.doc_id, r.start_word, r.end_word, r.first_id) for r in found} == {
        (i, 0, 54, i % 100) for i in (*range(6), *range(100, 106))}


def test_repeated_rows_do_not_multiply(spark):
    text = " ".join(prose(40, 60)) + " password: madeup123"  # made up for this test
    docs = spark.createDataFrame([(i, text, "", 1) for i in (0, 0, 1, 1)], SCHEMA)
    assert [r.doc_id for r in keep_one_of_near_copies(spark, docs, "").collect()] == [0]
    cut = sorted((r.doc_id, r.text) for r in without_repeats(docs).collect())
    assert cut == [(0, text), (0, text), (1, ""), (1, "")]
    masked = [r.text for r in without_secrets(docs, owner="id", repository="id").collect()]
    assert len(masked) == 4 and all(t.endswith(" [SECRET]") for t in masked)


def test_empty_tables(docs):
    none = docs.where(F.lit(False))
    assert near_duplicate_classes(none).count() == 0
    assert without_repeats(none).count() == 0


def test_components_of_chains_and_loops(spark):
    links = [(i + 1, i) for i in range(40)] + [(100, 7), (200, 201), (202, 201), (5, 5), (None, 3), (9, None)]
    found = components(spark.createDataFrame(links, "a long, b long")).collect()
    assert sorted(map(tuple, found)) == sorted(
        [(i, 0) for i in [*range(41), 100]] + [(i, 200) for i in (200, 201, 202)])
    assert components(spark.createDataFrame([(4, 4)], "a long, b long")).count() == 0

"""Row-wise scans against plain Python versions. All texts and credentials are made up."""

import re

import pytest
from pyspark.sql import functions as F

from tidemark.llm import licenses, quality_rules, secrets

KEY = "0123456789abcdef0123456789abcdef"
TEXTS = [
    None, "", " \n\t ", "a b c a b c a b c", "one\ntwo\none\n\n\none", "x " * 300,
    f'token = "{KEY}" and PASSWORD: abc secret: token: abcdefgh', "AKIA" + "Q7" * 9 + " AKIASHORT",
    "Apache License, cc-by and the MIT LICENSE; GNU General Public License v3", "mit licenKe É",
    "Licensed under the very Apache License, Version 2.0.", "Größe " * 60 + "apache license",
]
SCHEMA = "doc_id long, text string, source string, lang string, words int, n_words string"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, None if i % 5 == 0 else f"s{i}", "en", i, "clash")
                                  for i, t in enumerate(TEXTS)], SCHEMA)


def test_quality_measurements(docs):
    for row in quality_rules.ledger(docs).collect():
        text = TEXTS[row.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        covered = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)}
        assert (row.n_words, row.word_chars) == (len(words), sum(map(len, words)))
        assert (row.n_dup_lines, row.n_repeat_words) == (len(lines) - len(set(lines)), len(covered))


def test_ablation_adds_up(docs):
    rows = quality_rules.ledger(docs)
    cost = {r.rule: r for r in quality_rules.ablation(rows).collect()}
    assert cost["few_words"].failing == rows.where("n_words < 50").count()
    assert cost["few_words"].only_failing == rows.where("failed = 1").count()


def test_secret_spans(docs):
    found = {r.doc_id: r for r in secrets.find_secrets(docs).collect()}
    assert len(found) == len(TEXTS) and not found[0].spans

    def listed(i):
        return [(s.kind, TEXTS[i][s.start:s.end]) for s in found[i].certain]

    # "secret: token" is too short a value, and its match uses up the word "token".
    assert listed(6) == [("assign", f'token = "{KEY}'), ("hex", KEY)]
    assert listed(7) == [("access", "AKIA" + "Q7" * 9)]


def test_loose_secrets_need_an_owner(spark):
    own, copied = "A1" * 20, "B2" * 20
    rows = [(i, f"key {copied}" + (f" {own}" if i == 0 else ""), f"s{i}") for i in range(9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = {r.doc_id: r for r in secrets.find_secrets(docs).collect()}
    assert [s.value for s in found[0].spans] == [own] and not found[1].spans
    clean = {r.doc_id: r.text for r in secrets.without_secrets(docs).collect()}
    assert clean[0] == f"key {copied} [SECRET]" and clean[1] == rows[1][1]


def test_long_logins_and_whole_private_keys(spark):
    # Made-up credentials.
    begin, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    body = "\n".join(["MIIabc+/" * 8] * 900)
    headers = "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,0A1B\n\n"
    texts = {
        f"a ://{'u' * 80}:{'p-' * 200}@host b": "a [SECRET]host b",
        f'{{"k": "{begin}\\nMIIabc\\nMIIdef==\\n{end}\\n"}}': '{"k": "[SECRET]\\n"}',
        f"a {begin}\n{headers}{body}\n{end} b": "a [SECRET] b",
        f"a {begin}\n{headers}{body}": "a [SECRET]",
        f"{begin}\nMIIabc\n{end} between {begin}\nMIIdef\n{end}": "[SECRET] between [SECRET]",
    }
    docs = spark.createDataFrame([(i, t, f"s{i}") for i, t in enumerate(texts)],
                                 "doc_id long, text string, source string")
    clean = {r.doc_id: r.text for r in secrets.without_secrets(docs).collect()}
    assert [clean[i] for i in range(len(texts))] == list(texts.values())


def test_license_places(docs):
    found = {r.doc_id: r for r in licenses.find_licenses(docs).collect()}
    for i, text in enumerate(TEXTS):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub(
            "[A-Z]", lambda m: m[0].lower(), text or ""))
        want = sorted((at, t.label) for t in licenses.NAMES for at in range(len(words))
                      if words[at:at + len(t.words.split())] == t.words.split())
        assert found[i].n_words == len(words)
        assert sorted((s.start, s.label) for s in found[i].spans if s.exact) == want
    assert "apache-2.0" in [s.label for s in found[10].spans]  # despite the word that was put in


def test_notices_need_their_words_in_order(spark):
    notice = "licensed under cc by nc 4.0"
    texts = ["CC BY 4.0 " * 3, f"{notice} {notice}", "licensed now under the cc by nc 4.0",
             "4.0 nc by cc under licensed " * 9, "under cc by 4.0 licensed under " + "x " * 9 + "by nc 4.0"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [(s.start, s.label, s.score) for s in r.spans if not s.exact]
             for r in licenses.find_licenses(docs, notices=(
                 licenses.Template("cc-by-nc", "licensed under cc by nc 4 0", 0.6),)).collect()}
    assert found == {0: [], 1: [(0, "cc-by-nc", 1.0), (7, "cc-by-nc", 1.0)],
                     2: [(2, "cc-by-nc", 4 / 6)], 3: [], 4: []}
    labels = {s.label for r in licenses.find_licenses(docs.where("doc_id = 0")).collect() for s in r.spans}
    assert labels == {"cc-by"}


def test_empty_tables(docs):
    none = docs.where(F.lit(False))
    assert quality_rules.ledger(none).count() == 0
    assert secrets.without_secrets(none).columns == docs.columns
    assert licenses.find_licenses(none).count() == 0

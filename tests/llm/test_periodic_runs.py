"""Periodic runs against a plain search of every period. All texts are made up."""

import random
import re

import pytest
from pyspark.sql import functions as F

from tidemark.llm.periodic_runs import find_runs, periodic_runs, run_digests


def every_run(words, least):
    """Each stretch of two periods or more that keeps its smallest period and can't grow."""
    runs = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(least, 2 * period):
                runs.setdefault((start, end - start), period)
            start = max(start, end - period) + 1
    return sorted((start, length, period) for (start, length), period in runs.items())


def looping(rng, size, kinds):
    words = [rng.randint(1, kinds) for _ in range(size)]
    for _ in range(rng.randint(0, 3) if size else 0):
        at, period = rng.randrange(size), rng.randint(1, 9)
        end = rng.randint(at, size)
        words[at:end] = [words[at + i % period] if at + i % period < size else 1 for i in range(end - at)]
    return words


@pytest.mark.parametrize("least", [2, 3, 12])
def test_runs_equal_a_plain_search(least):
    rng = random.Random(least)
    for _ in range(400):
        words = looping(rng, rng.randint(0, 60), rng.choice([1, 2, 3, 9]))
        found = [(start, length, period) for start, length, period in find_runs(words, least).tolist()]
        assert found == sorted(every_run(words, least), key=lambda run: (run[0], run[2]))


def test_documents(spark):
    rng = random.Random(7)
    texts = [None, "", " \n ", "one two", "é " * 12, "a b\tc\x0b" * 40, "x y " * 15, "word " * 30_000]
    texts += [" ".join(f"w{w}" for w in looping(rng, 200, 5)) for _ in range(40)]
    docs = spark.createDataFrame([(i, t, "clash", i) for i, t in enumerate(texts)] + [(5, texts[5], None, None)],
                                 "doc_id long, text string, runs string, id int")
    rows = periodic_runs(docs).collect()
    assert len(rows) == len(texts) + 1  # a row that is there twice gives two
    for row in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[row.id] or "")
        if len(words) < 10_000:
            want = every_run(words, 12)
            assert sorted(tuple(run) for run in row.runs) == want
        else:
            want = [(0, len(words), 1)]
        again = {i for start, length, period in want for i in range(start + period, start + length)}
        assert row.n_words == len(words)
        assert row.text == " ".join(w for i, w in enumerate(words) if i not in again)


def test_digests_of_the_longest_run(spark):
    docs = spark.createDataFrame([(1, "a b " * 7 + "c " * 14), (2, None)], "doc_id long, text string")
    one, two = run_digests(docs).orderBy("doc_id").collect()
    assert (one.n_runs, one.start, one.length, one.period, one.exponent_milli) == (2, 0, 14, 2, 7000)
    assert (two.n_runs, two.start, two.exponent_milli) == (0, None, None)
    assert run_digests(docs.where(F.lit(False))).count() == 0

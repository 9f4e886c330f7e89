import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.operators import reports
from tidemark.operators.positions import with_positions
from tidemark.operators.quantiles import exact_quantiles


@pytest.mark.parametrize("values", [
    [10.0, 20.0, 30.0, 40.0], [5.0], [3.0, 3.0, 3.0], [-2.5, 0.0, 7.25, 1e9, 0.001],
    [round(random.Random(1).uniform(0.01, 900), 2) for _ in range(2000)] + [42.0] * 500,
])
def test_exact_quantiles_match_numpy(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v double")
    row = exact_quantiles(df, "v", (0.25, 0.5, 0.75)).first()
    assert row["n"] == len(values)
    for i, p in enumerate((0.25, 0.5, 0.75)):
        assert row[f"q{i}"] == pytest.approx(float(np.quantile(values, p)), rel=1e-12, abs=1e-9)


def test_exact_quantiles_empty(spark):
    empty = spark.createDataFrame([], "v double")
    row = exact_quantiles(empty, "v", (0.25,)).first()
    assert row["n"] == 0 and row["q0"] is None


def test_positions_match_sort(spark):
    rng = random.Random(5)
    rows = [(rng.randint(0, 50), f"k{i}") for i in range(700)]
    df = spark.createDataFrame(rows, "score int, key string").repartition(7)
    got = [(r.position, r.score, r.key) for r in
           with_positions(df, [F.desc("score"), F.asc("key")]).orderBy("position").collect()]
    want = sorted(rows, key=lambda r: (-r[0], r[1]))
    assert [(i + 1, s, k) for i, (s, k) in enumerate(want)] == got


def _summary(spark, n=60):
    rng = random.Random(9)
    # Made-up clients for the test.
    rows = [(i, f"n{i}", f"e{i}", None, rng.choice(["A", "B", "", "a"]),
             float(rng.choice([0, 0, rng.randint(1, 5000)])), 0.0, 0, None, None)
            for i in range(1, n + 1)]
    schema = ("client_id long, name string, email string, date_inscription timestamp_ntz, "
              "country string, total_achats double, panier_moyen double, nb_achats long, "
              "premier_achat timestamp_ntz, dernier_achat timestamp_ntz")
    return rows, spark.createDataFrame(rows, schema)


def test_page_clients_and_histogram(spark):
    rows, summary = _summary(spark)
    page = [(r.position, r.client_id) for r in reports.page_clients(summary, "A", None, 3, 2).collect()]
    ids = [r[0] for r in sorted(rows) if r[4] == "A"]
    assert page == [(i + 3, c) for i, c in enumerate(ids[2:5])]
    with pytest.raises(ValueError):
        reports.page_clients(summary, limit=0)
    hist = reports.spend_histogram(summary).collect()
    assert sum(r.clients for r in hist) == len(rows)
    assert max(r.bin for r in hist) == 30


def test_positions_and_top_n_edges(spark):
    empty = spark.createDataFrame([], "score int, key string")
    assert with_positions(empty, [F.asc("key")]).count() == 0
    rows, summary = _summary(spark, n=5)
    top = reports.top_clients(summary, 50).collect()
    assert [r["rank"] for r in top] == [1, 2, 3, 4, 5]
    assert reports.page_clients(summary, None, None, 10, 100).count() == 0

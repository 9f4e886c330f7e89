import datetime as dt
import os
import random
import tempfile

from pyspark.sql import functions as F
from tidemark import jobs
from tidemark.operators.cleaning import ClientCleaning, clean_purchases
from tidemark.streaming import purchases as stream
from tidemark.streaming.purchases import start_purchase_stream
from tidemark.tables import read_table


def _root(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_stream_in_waves_equals_batch(spark, data_dir):
    root = _root(data_dir)
    records = read_table(spark, root, "purchase_records")
    clients = ClientCleaning(read_table(spark, root, "client_records")).clean
    base = tempfile.mkdtemp()
    source, work = os.path.join(base, "source"), os.path.join(base, "work")
    year = F.year("landed_at")
    for i, (lo, hi) in enumerate([(0, 2022), (2023, 2023), (2024, 9999)]):
        records.where((year >= lo) & (year <= hi)).write.parquet(f"{source}/wave={i}")
        # Each wave is processed by a fresh start that resumes from saved progress.
        start_purchase_stream(spark, f"{source}/wave=*", work, clients).awaitTermination()
    got = stream.silver_purchases(spark, work)
    want = jobs.clean_purchases(spark, root)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    stats = stream.cleaning_stats(spark, work).first()
    assert stats == jobs.purchases_cleaning_stats(spark, root).first()


def test_lines_with_an_id_of_their_own_are_not_shuffled(spark):
    """Made-up lines: only those of id 1 are compared."""
    day = dt.datetime(2024, 7, 1)
    lines = spark.createDataFrame(
        [(i, 5.0, day, "f", n, 0, n, 1, day, "Mouse") for n, i in enumerate((1, 1, 2, 3))],
        "purchase_id long, amount double, landed_at timestamp_ntz, src_file string, src_line long, _batch long, _row long, "
        "client_id long, date_purchase timestamp_ntz, product string")
    found = stream._candidates(lines, spark.createDataFrame([(1,)], "purchase_id long"))
    assert sorted((r.purchase_id, r.src_line) for r in found.collect()) == [(1, 0), (2, 2), (3, 3)]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Aggregate [purchase_id") == 1 and "RepartitionByExpression" not in plan

from pyspark.sql import functions as F

from tidemark.operators.cleaning import ClientCleaning
from tidemark.sources import generate

COUNTRIES = ("France", "UK", "USA")


def test_generated_exports_are_seeded_and_consistent(spark):
    a = generate.generate_clients(spark, 300, COUNTRIES, seed=7)
    b = generate.generate_clients(spark, 300, COUNTRIES, seed=7).repartition(5)
    assert sorted(a.collect()) == sorted(b.collect())
    p = generate.generate_purchases(spark, 5000, 300, ("Lamp", "Desk", "Chair"), seed=7)
    stats = p.agg(F.min(F.col("amount").cast("double")), F.max(F.col("amount").cast("double")),
                  F.countDistinct("client_id"), F.countDistinct("product")).first()
    assert 10.0 <= stats[0] and stats[1] <= 1000.0 and stats[2] <= 300 and stats[3] == 3
    assert set(r[0] for r in a.select("country").distinct().collect()) <= set(COUNTRIES)
    # Generated clients are clean: every one survives cleaning.
    landed = a.withColumn("src_file", F.lit("g.csv")).withColumn("src_line", F.col("client_id").cast("long")) \
        .withColumn("landed_at", F.lit("2024-12-31 00:00:00").cast("timestamp_ntz"))
    assert ClientCleaning(landed).clean.count() == 300

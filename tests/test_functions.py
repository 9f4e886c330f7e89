from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from tidemark.functions import money, text


def _one(spark, expr, value, type_="string"):
    return spark.createDataFrame([(value,)], f"v {type_}").select(expr(F.col("v")).alias("r")).first()[0]


def test_parse_id(spark):
    cases = {"12": 12, " 12.0 ": 12, " 007\t": 7, "12.5": None, "1e3": None, "abc": None,
             "N/A": None, "": None, "-3": -3, "99999999999999999999": None,
             "9223372036854775807": 9223372036854775807}
    for raw, want in cases.items():
        assert _one(spark, text.parse_id, raw) == want, raw


def test_parse_timestamp(spark):
    import datetime as dt
    cases = {"2024-02-29": dt.datetime(2024, 2, 29), "2024-02-30": None, "31/12/2023": None,
             " 2024-01-05 10:11:12 ": dt.datetime(2024, 1, 5, 10, 11, 12),
             "2024-01-05T10:11:12.5": dt.datetime(2024, 1, 5, 10, 11, 12, 500000),
             "2024": None, "yesterday": None, "NULL": None}
    for raw, want in cases.items():
        assert _one(spark, text.parse_timestamp, raw) == want, raw


def test_parse_amount(spark):
    cases = {"45.10": 45.10, " 1.5e2 ": 150.0, "12,50": None, "€20": None, "NaN": None,
             "-5.00": -5.0, "0": 0.0, "--": None, "Infinity": None}
    for raw, want in cases.items():
        assert _one(spark, text.parse_amount, raw) == want, raw


def test_null_tokens_are_exact(spark):
    assert _one(spark, text.null_if_token, "NA") is None
    assert _one(spark, text.null_if_token, " NA") == " NA"


def test_strip_text(spark):
    cases = {"a": "a", "": "", " ": "", "a b": "a b", "\u00a0a b": "a b", "a\u3000": "a", "\ta\n": "a", "é": "é", "é ": "é",
             "\x7f": "\x7f", "\x00 ": "\x00", "a é": "a é", None: None}
    for raw, want in cases.items():
        assert _one(spark, text.strip_text, raw) == want, repr(raw)


def test_email(spark):
    assert _one(spark, text.normalize_email, " ADA@Example.COM ") == "ada@example.com"
    assert _one(spark, text.is_valid_email, "zoë@example.net") is False
    assert _one(spark, text.is_valid_email, "a.b+c@x-y.org") is True


def test_mean_half_up_matches_decimal(spark):
    import random
    rng = random.Random(3)
    groups = [[round(rng.uniform(0.01, 500), 2) for _ in range(rng.randint(1, 9))] for _ in range(200)]
    groups += [[10.0, 10.25], [0.125 * 8 / 8, 0.125], [2.675, 2.675]]
    rows = [(g, v) for g, vals in enumerate(groups) for v in vals]
    df = spark.createDataFrame(rows, "g int, v double")
    got = {r[0]: r[1] for r in df.groupBy("g").agg(money.avg_half_up("v")).collect()}
    for g, vals in enumerate(groups):
        exact = sum(Decimal(str(v)) for v in vals) / len(vals)
        want = float(exact.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))
        assert got[g] == want, (vals, got[g], want)


def test_format_amount(spark):
    assert _one(spark, money.format_amount, 1234.5, "double") == "1,234.50 €"
    assert _one(spark, money.format_amount, 0.0, "double") == "0.00 €"

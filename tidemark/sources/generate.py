"""Seeded synthetic client and purchase exports, generated on the executors.

Every value is a hash draw of (seed, row id, field), so the same seed gives
the same rows whatever the partitioning, and nothing is built on the driver.
Clients get ids 1..n, a name, an e-mail, a sign-up date in the three years
before ``as_of`` and one of the given countries. Purchases get ids 1..n, a client
drawn uniformly among the generated clients, a date in the three years
before ``as_of``, an amount uniform on 10.00..1000.00 and one of the
given products. Values are text, as in a landed export.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_FIRST = ("Ada", "Bo", "Cy", "Di", "Ed", "Flo", "Gil", "Hal", "Ida", "Jo", "Kit", "Lu")
_LAST = ("Smith", "Martin", "Garcia", "Muller", "Dubois", "Rossi", "Silva", "Brown")
_DAYS = 3 * 365


def _draw(seed: int, field: str, modulo: int) -> Column:
    """Uniform integer in [0, modulo) from a hash of (seed, id, field)."""
    return F.pmod(F.xxhash64(F.lit(seed), F.col("id"), F.lit(field)), F.lit(modulo))


def _pick(values, seed: int, field: str) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]),
                        (_draw(seed, field, len(values)) + 1).cast("int"))


def _date(as_of: _dt.datetime, seed: int, field: str) -> Column:
    start = F.lit((as_of - _dt.timedelta(days=_DAYS)).date().isoformat()).cast("date")
    return F.date_format(F.date_add(start, _draw(seed, field, _DAYS).cast("int")), "yyyy-MM-dd")


def generate_clients(spark: SparkSession, n: int, countries: Sequence[str], seed: int = 42,
                     as_of: _dt.datetime | None = None) -> DataFrame:
    """n client export rows (all text)."""
    as_of = as_of or _dt.datetime(2025, 1, 1)
    first, last = _pick(_FIRST, seed, "first"), _pick(_LAST, seed, "last")
    return spark.range(1, n + 1).select(
        F.col("id").cast("string").alias("client_id"),
        F.concat_ws(" ", first, last).alias("name"),
        F.concat(F.lower(first), F.lit("."), F.lower(last), F.col("id").cast("string"),
                 F.lit("@example.com")).alias("email"),
        _date(as_of, seed, "signup").alias("date_inscription"),
        _pick(countries, seed, "country").alias("country"))


def generate_purchases(spark: SparkSession, n: int, n_clients: int, products: Sequence[str], seed: int = 42,
                       as_of: _dt.datetime | None = None) -> DataFrame:
    """n purchase export rows whose client ids are drawn from 1..n_clients."""
    as_of = as_of or _dt.datetime(2025, 1, 1)
    cents = _draw(seed, "amount", 99_001) + 1_000
    return spark.range(1, n + 1).select(
        F.col("id").cast("string").alias("purchase_id"),
        (_draw(seed, "client", n_clients) + 1).cast("string").alias("client_id"),
        _date(as_of, seed, "date").alias("date_purchase"),
        F.format_string("%.2f", cents / F.lit(100.0)).alias("amount"),
        _pick(products, seed, "product").alias("product"))

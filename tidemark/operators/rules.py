"""Single cleaning rules as composable DataFrame operators.

The cleaning jobs (:mod:`tidemark.operators.cleaning`) apply all rules in one
tagging pass so that every dropped row is counted under its first failed
rule. These operators apply one rule each, for pipelines that compose their
own steps with ``DataFrame.transform``. They work on typed columns (see
:func:`tidemark.operators.cleaning.typed_purchase_lines`).
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.text import is_valid_email, normalize_email, parse_timestamp, strip_text
from tidemark.operators.cleaning import ntz_literal
from tidemark.operators.quantiles import approx_fence, exact_fence


def drop_null_keys(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows where any of ``cols`` is null."""
    return df.na.drop(subset=list(cols))


def fill_defaults(df: DataFrame, defaults: Mapping[str, str]) -> DataFrame:
    """Replace nulls in text columns with defaults (e.g. ``{"name": "Unknown"}``)."""
    return df.na.fill(dict(defaults))


def strip_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Strip leading and trailing Unicode white space from text columns."""
    return df.select(*[strip_text(c).alias(c) if c in cols else F.col(c) for c in df.columns])


def drop_invalid_dates(df: DataFrame, col: str) -> DataFrame:
    """Parse an ISO date text column in place and drop rows where it does not parse."""
    return df.withColumn(col, parse_timestamp(col)).where(F.col(col).isNotNull())


def drop_future_dates(df: DataFrame, col: str, as_of: _dt.datetime) -> DataFrame:
    """Keep rows dated at or before ``as_of``."""
    return df.where(F.col(col) <= ntz_literal(as_of))


def filter_valid_emails(df: DataFrame, col: str = "email") -> DataFrame:
    """Normalize addresses (trim, lower-case) and keep those matching the pattern."""
    return df.withColumn(col, normalize_email(col)).where(is_valid_email(F.col(col)))


def filter_positive_amounts(df: DataFrame, col: str = "amount") -> DataFrame:
    """Keep rows whose amount is a number above zero (NaN is not)."""
    return df.where((F.col(col) > 0) & ~F.isnan(col))


def filter_iqr_outliers(df: DataFrame, col: str = "amount", k: float = 3.0,
                        exact: bool = True) -> DataFrame:
    """Keep rows within ``[Q1 - k*IQR, Q3 + k*IQR]`` (ends kept), fence computed once."""
    fence = (exact_fence(df, col, k) if exact else approx_fence(df, col, k)).first()
    if fence["lower"] is None:
        return df
    return df.where(F.col(col).between(float(fence["lower"]), float(fence["upper"])))


def enforce_foreign_key(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Keep child rows whose key exists in the parent (a semi join)."""
    return child.join(parent.select(key), key, "left_semi")


def dedup_keep_first(df: DataFrame, key: str, order: Sequence[str | Column]) -> DataFrame:
    """The first row per key by ``order`` (an aggregation, reduced before the shuffle).

    Every ``order`` column must be in ``df``; ties on all of them keep any
    one of the tied rows.
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    names = [f"_o{i}" for i in range(len(order_cols))]
    rest = [c for c in df.columns if c != key]
    packed = F.struct(*[c.alias(n) for c, n in zip(order_cols, names)],
                      *[F.col(c).alias(c) for c in rest])
    first = df.groupBy(key).agg(F.min(packed).alias("_w"))
    return first.select(*[F.col(key) if c == key else F.col(f"_w.{c}").alias(c) for c in df.columns])


def sort_by_key(df: DataFrame, key: str) -> DataFrame:
    """Order a table by its key (range-partitioned sort), as silver tables are written."""
    return df.orderBy(key)


def count_duplicate_rows(df: DataFrame) -> int:
    """Rows minus distinct whole rows, a null equal to a null."""
    row = df.agg(F.count(F.lit(1)).alias("n"), F.count_distinct(F.struct(*df.columns)).alias("d"))
    r = row.first()
    return int(r["n"] - r["d"])


def null_counts(df: DataFrame) -> DataFrame:
    """One row per column: null count and share of rows (percent)."""
    from tidemark.operators.quality import profile_table
    return profile_table(df, "table", null_tokens=False).select("column_name", "null_count", "null_pct")

"""Exact money arithmetic.

Amounts are stored as doubles, but every total and mean the reports show is
computed on decimals and rounded half up, so results do not depend on the
order in which partitions are merged.

``mean_half_up`` does the final division on unscaled integers: a decimal
``avg`` rounds once at its own scale and again at 2 decimals, and that double
rounding goes wrong for groups of more than about 5e7 rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact representation of an amount inside aggregates.
MONEY = "decimal(38,6)"
_SCALE = 6


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_money(c) -> Column:
    """Double amount to its exact decimal (shortest decimal text of the double)."""
    return _col(c).cast(MONEY)


def money_sum(c) -> Column:
    """Aggregate: exact decimal sum of a money column."""
    return F.sum(as_money(c))


def round_money(c, digits: int = 2) -> Column:
    """Round a decimal half up and return a double."""
    return F.round(_col(c), digits).cast("double")


def _floor_div(a: Column, b: Column) -> Column:
    """Exact floor(a / b) for non-negative integral decimals, b > 0."""
    return ((a - F.pmod(a, b)) / b).cast("decimal(38,0)")


def mean_half_up(total, count, digits: int = 2) -> Column:
    """Exact ``total / count`` rounded half up (away from zero) to ``digits``.

    ``total`` is a decimal of scale at most 6; ``count`` a long. Null when
    ``count`` is 0 or null.
    """
    total = _col(total)
    count = _col(count)
    unscaled = (total.cast(MONEY) * F.lit(10 ** _SCALE)).cast("decimal(38,0)")
    den = count.cast("decimal(38,0)") * F.lit(10 ** (_SCALE - digits)).cast("decimal(38,0)")
    q = _floor_div(F.abs(unscaled) * 2 + den, den * 2)
    signed = F.when(unscaled < 0, -q).otherwise(q)
    return F.when(count > 0, (signed / F.lit(10 ** digits)).cast("double"))


def sum_half_up(c, digits: int = 2) -> Column:
    """Aggregate: exact sum of a money column, rounded half up to a double."""
    return round_money(money_sum(c), digits)


def avg_half_up(c, digits: int = 2) -> Column:
    """Aggregate: exact mean of a money column, rounded half up to a double."""
    return mean_half_up(money_sum(c), F.count(_col(c)), digits)


def format_amount(c, digits: int = 2, suffix: str = " €") -> Column:
    """Money as report text with thousands separators, e.g. ``1,234.50 €``."""
    return F.concat(F.format_number(_col(c), digits), F.lit(suffix))

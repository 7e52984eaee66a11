"""Exact money sums and half-up rates.

Doubles summed in a distributed aggregate depend on the order of the rows, and rounding a
double at a half (2.675, 1.005) differs between engines.  Money is therefore summed as a
decimal, and rates are computed from integer counts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Wide enough that a sum over any realistic table cannot overflow (sum widens to 38 digits).
MONEY = "decimal(28,2)"

_INF = float("inf")


def to_money(amount: Column) -> Column:
    """A 2-decimal double amount as an exact decimal; null for null, NaN or infinite input."""
    finite = ~F.isnan(amount) & (F.abs(amount) < F.lit(_INF))
    return F.when(finite, amount.try_cast(MONEY))


def money_sum(amount: Column) -> Column:
    """Exact sum of 2-decimal amounts, returned as a double; null when there is none.

    A group holding an infinite amount sums to that infinity, as a double sum would.
    """
    pos_inf = F.max(F.when(amount == F.lit(_INF), F.lit(1)))
    neg_inf = F.max(F.when(amount == F.lit(-_INF), F.lit(1)))
    exact = F.sum(to_money(amount)).cast("double")
    return (
        F.when(pos_inf.isNotNull() & neg_inf.isNotNull(), F.lit(float("nan")))
        .when(pos_inf.isNotNull(), F.lit(_INF))
        .when(neg_inf.isNotNull(), F.lit(-_INF))
        .otherwise(exact)
    )


def money_sum_where(condition: Column, amount: Column) -> Column:
    """Exact sum of the amounts of rows meeting ``condition``; 0 where none does."""
    return F.coalesce(money_sum(F.when(condition, amount)), F.lit(0.0))


def int_div(numerator: Column, denominator: Column) -> Column:
    """Integer division of longs; null when the denominator is 0 or null."""
    return F.when(denominator != 0, F.call_function("div", numerator, denominator))


def pct_half_up(numerator: Column, denominator: Column, decimals: int = 2) -> Column:
    """``100 * numerator / denominator`` rounded half up to ``decimals``, from exact counts.

    Null when the denominator is 0 or null.  Both counts must be non-negative.
    """
    scale = 10**decimals
    num = numerator.cast("long")
    den = denominator.cast("long")
    # round_half_up(100 * scale * num / den) == (2 * 100 * scale * num + den) div (2 * den)
    units = int_div(F.lit(2 * 100 * scale) * num + den, F.lit(2) * den)
    return units.cast("double") / F.lit(float(scale))


def ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as a double, 0 where the denominator is 0."""
    return F.coalesce(F.try_divide(numerator.cast("double"), denominator.cast("double")), F.lit(0.0))


def round_half_up(value: Column, decimals: int, from_decimals: int = 2) -> Column:
    """Round a double that holds a ``from_decimals``-place value, half up, to ``decimals``."""
    exact = value.try_cast(f"decimal(20,{from_decimals})")
    return F.round(exact, decimals).cast("double")

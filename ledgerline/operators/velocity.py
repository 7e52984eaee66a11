"""How often and how much a customer moved in the days up to each transaction."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.numbers import money_sum, to_money


def customer_velocity(fact: DataFrame, days: int = 7) -> DataFrame:
    """Every fact row with ``n_recent``, ``recent_amount`` and ``days_since_previous``.

    The first two cover the ``days`` calendar days that end with the row's date, the row included;
    the last counts the days since the customer's latest earlier date, null if there is none.

    Transactions are first summed per customer and date.  The window then sees at most one row per
    date of a customer, so one with a large share of all transactions needs no task of its own size,
    and its transactions meet their sums by customer and date.
    """
    daily = fact.groupBy("customer_id", "date_id").agg(
        F.count("*").alias("_n"), F.sum(to_money(F.col("amount"))).alias("_amount"), money_sum(F.col("amount")).alias("_any")
    )
    dates = Window.partitionBy("customer_id").orderBy(F.unix_date("date_id"))
    recent = dates.rangeBetween(1 - days, 0)
    infinite = F.max(F.when(F.col("_any") == float("inf"), F.col("_any"))).over(recent)
    summed = daily.select(
        "customer_id",
        "date_id",
        F.sum("_n").over(recent).alias("n_recent"),
        F.coalesce(infinite, F.sum("_amount").over(recent).cast("double")).alias("recent_amount"),
        F.date_diff("date_id", F.lag("date_id").over(dates)).alias("days_since_previous"),
    )
    return fact.join(summed, ["customer_id", "date_id"]).select(
        "transaction_id", "customer_id", "date_id", "amount", "n_recent", "recent_amount", "days_since_previous"
    )

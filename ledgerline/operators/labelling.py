"""Weak fraud labels from business rules, seeded label noise, and label agreement counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.hashing import seeded_uniform
from ledgerline.operators.joins import hot_key_join

# Thresholds of the three fraud rules.
LARGE_AMOUNT_NEW_ACCOUNT = 150_000
NEW_ACCOUNT_DAYS = 60
VERY_LARGE_AMOUNT = 200_000


def customer_risk(customers: DataFrame) -> DataFrame:
    """One row per customer id: youngest account age and whether any row is a loan account.

    A customer id held by rows that disagree fires a rule when any of them would.
    """
    return (
        customers.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.min("account_age_days").alias("_min_age_days"),
            F.max((F.col("account_type") == F.lit("Loan")).cast("int")).alias("_any_loan"),
        )
    )


def label_fraud_rules(transactions: DataFrame, customers: DataFrame, hot: list | None = None) -> DataFrame:
    """Every transaction row with ``rule1``, ``rule2``, ``rule3`` and ``rule_label``.

    rule1: amount above 150,000 on an account younger than 60 days; rule2: amount above
    200,000; rule3: a ``Withdrawal`` on a ``Loan`` account (exact text).  An unknown or null
    customer counts as 365 days old with no loan.  Null or NaN values make a test false.
    """
    risk = customer_risk(customers)
    joined = hot_key_join(transactions, risk, "customer_id", "left", keys=hot)
    amount = F.col("amount")
    amount_ok = amount.isNotNull() & ~F.isnan(amount)
    age = F.coalesce(F.col("_min_age_days"), F.lit(365))
    rule1 = F.coalesce(amount_ok & (amount > LARGE_AMOUNT_NEW_ACCOUNT) & (age < NEW_ACCOUNT_DAYS), F.lit(False))
    rule2 = F.coalesce(amount_ok & (amount > VERY_LARGE_AMOUNT), F.lit(False))
    rule3 = F.coalesce((F.col("transaction_type") == F.lit("Withdrawal")) & (F.col("_any_loan") == 1), F.lit(False))
    return (
        joined.withColumn("rule1", rule1)
        .withColumn("rule2", rule2)
        .withColumn("rule3", rule3)
        .withColumn("rule_label", (F.col("rule1") | F.col("rule2") | F.col("rule3")).cast("int"))
        .drop("_min_age_days", "_any_loan")
    )


def label_baseline_noise(df: DataFrame, key: str, label: str, rate: float = 0.03, seed: int = 7) -> DataFrame:
    """``noisy_label``: the label, or 1 for a seeded random ``rate`` share of keys.

    The draw depends only on the seed and the key, so rows with the same key agree and the
    result does not depend on partitioning.  A label is never cleared.
    """
    flip = (seeded_uniform(seed, F.col(key)) < F.lit(rate)).cast("int")
    return df.withColumn("noisy_label", F.greatest(F.col(label).cast("int"), flip))


def agreement(df: DataFrame, given: str, derived: str) -> DataFrame:
    """Four rows ``(given, derived, n)`` over {0,1} x {0,1}, zero cells included."""
    cells = [(a, b) for a in (0, 1) for b in (0, 1)]
    counts = df.agg(
        *[
            F.count_if((F.col(given) == a) & (F.col(derived) == b)).cast("long").alias(f"n{a}{b}")
            for a, b in cells
        ]
    )
    rows = F.array(
        *[
            F.struct(F.lit(a).cast("int").alias(given), F.lit(b).cast("int").alias(derived), F.col(f"n{a}{b}").alias("n"))
            for a, b in cells
        ]
    )
    return counts.select(F.inline(rows))

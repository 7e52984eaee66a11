"""Seeded corruption of clean tables, to test that a rule set catches known defects at scale.

The presets plant the defects seen in the legacy exports: blank cities and impossible ages
among customers, missing amounts and a placeholder date among transactions, and exact copies
of rows as network retries make them.  Every sample is exact in size and seeded.
"""

from __future__ import annotations

import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators import quality, sampling
from ledgerline.session import cut_lineage

# Customer presets: share of rows and planted value.
BLANK_CITY_FRACTION = 0.05
BAD_AGE_FRACTION = 0.03
BAD_AGE_CHOICES = [-1, 0, 999]
CUSTOMER_COPY_FRACTION = 0.02

# Transaction presets.
NULL_AMOUNT_FRACTION = 0.04
PLACEHOLDER_DATE = "00/00/0000"
PLACEHOLDER_DATE_FRACTION = 0.03
TRANSACTION_COPY_FRACTION = 0.02


def bad_age(seed: int) -> int:
    """The one impossible age planted on every sampled customer, drawn from the seed."""
    return random.Random(seed).choice(BAD_AGE_CHOICES)


def inject_customer_defects(customers: DataFrame, seed: int) -> DataFrame:
    """Blank cities on 5% of rows, one bad age on 3%, then copies of 2% appended."""
    blanked = cut_lineage(sampling.overwrite_sample(customers, "city", F.lit(""), BLANK_CITY_FRACTION, seed))
    aged = cut_lineage(sampling.overwrite_sample(blanked, "age", F.lit(bad_age(seed)), BAD_AGE_FRACTION, seed + 1))
    return cut_lineage(sampling.append_copies(aged, CUSTOMER_COPY_FRACTION, seed + 2))


def inject_bad_values(transactions: DataFrame, seed: int) -> DataFrame:
    """Null amounts on an exact 4% sample and the placeholder date on an independent 3%."""
    no_amount = cut_lineage(sampling.overwrite_sample(transactions, "amount", F.lit(None), NULL_AMOUNT_FRACTION, seed))
    return sampling.overwrite_sample(
        no_amount, "transaction_date", F.lit(PLACEHOLDER_DATE), PLACEHOLDER_DATE_FRACTION, seed + 1
    )


def inject_duplicates(transactions: DataFrame, seed: int, fraction: float = TRANSACTION_COPY_FRACTION) -> DataFrame:
    """The rows plus exact copies of an exact ``fraction`` sample of them."""
    return sampling.append_copies(transactions, fraction, seed)


def _round_even(fraction: float, n):
    from decimal import Decimal

    return F.bround(F.lit(Decimal(str(fraction))) * n.cast("decimal(20,0)"), 0).cast("long")


def customer_recovery(clean_customers: DataFrame, seed: int) -> DataFrame:
    """``(rule_id, n_injected, n_affected)``: planted defects against what C1 to C4 caught."""
    injected = inject_customer_defects(clean_customers, seed)
    tagged = quality.tag_customers(injected)
    funnel = quality.rule_funnel(tagged, quality.CUSTOMER_DEDUP, quality.customer_rules())
    n = clean_customers.agg(F.count(F.lit(1)).alias("n"))
    planted = n.select(
        F.inline(
            F.array(
                F.struct(F.lit("C1").alias("rule_id"), _round_even(CUSTOMER_COPY_FRACTION, F.col("n")).alias("n_injected")),
                F.struct(F.lit("C2").alias("rule_id"), _round_even(BAD_AGE_FRACTION, F.col("n")).alias("n_injected")),
                F.struct(F.lit("C3").alias("rule_id"), _round_even(BLANK_CITY_FRACTION, F.col("n")).alias("n_injected")),
                F.struct(F.lit("C4").alias("rule_id"), F.lit(0).cast("long").alias("n_injected")),
            )
        )
    )
    return planted.join(funnel.select("rule_id", "n_affected", "step"), "rule_id").orderBy("step").drop("step")

"""Rules that settle repeated keys, so that exports with corrections can be loaded.

They go on after C1 to C4 and T1 to T5, on the rows that those keep:

- C5 holds back customers without a name, C6 those whose id several remaining rows hold;
- T6 rejects infinite amounts, T7 every version of a transaction that was sent again later.

Which version counts is decided among valid rows only, by ``extracted_at`` and not by the order of
the rows, so a rejected correction never displaces a valid row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.joins import hot_key_join
from ledgerline.operators.quality import FAILED, Reject, tag_rules


def customer_rules() -> list:
    return [Reject("C5", F.col("name").isNotNull()), Reject("C6", F.col("_alone"))]


def transaction_rules() -> list:
    return [Reject("T6", F.abs("amount") < float("inf")), Reject("T7", F.col("_newest"))]


def hold_back_customers(tagged: DataFrame) -> DataFrame:
    """Customer rows tagged by C1 to C4, tagged further by C5 and C6."""
    held = tagged.where(F.col(FAILED).isNull()).groupBy("customer_id").agg(F.count("*").alias("_rows"))
    repeated = held.where("_rows > 1").select("customer_id", F.lit(False).alias("_single"))
    joined = hot_key_join(tagged, repeated, "customer_id", "left").withColumn("_alone", F.coalesce("_single", F.lit(True)))
    return tag_rules(joined, customer_rules()).drop("_single", "_alone")


def keep_latest_versions(tagged: DataFrame) -> DataFrame:
    """Transaction rows tagged by T1 to T5, tagged further by T6 and T7.

    Only transactions with several valid versions take part in the join.
    """
    finite, newest_only = transaction_rules()
    tagged = tag_rules(tagged, [finite])
    valid = tagged.where(F.col(FAILED).isNull())
    sent_again = (
        valid.groupBy("transaction_id")
        .agg(F.count("*").alias("_versions"), F.max("extracted_at").alias("_last"))
        .where("_versions > 1")
        .drop("_versions")
    )
    joined = hot_key_join(tagged, sent_again, "transaction_id", "left")
    newest = F.col("_last").isNull() | (F.col("extracted_at") == F.col("_last"))
    return tag_rules(joined.withColumn("_newest", newest), [newest_only]).drop("_last", "_newest")

"""Cleansing both exports into the star schema's rows.

Without a folder to keep rows in, this is one plan that runs when its result is read.  Jobs that read
the result many times name a folder, so that the rules run once."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from ledgerline.operators import corrections, quality, star
from ledgerline.operators.joins import hot_keys
from ledgerline.sources.warehouse import COMPRESSION


@dataclass(frozen=True)
class Cleansed:
    """The tagged and kept rows of both exports, and the hot customer ids found on the way."""

    raw_customers: DataFrame
    raw_transactions: DataFrame
    tagged_customers: DataFrame
    dim_customer: DataFrame
    tagged_transactions: DataFrame
    fact: DataFrame
    hot_customers: list
    customer_rules: list
    transaction_rules: list

    @property
    def dim_date(self) -> DataFrame:
        return star.dim_date(self.fact)

    def customer_counts(self) -> DataFrame:
        return quality.pass_counts(self.tagged_customers)

    def transaction_counts(self) -> DataFrame:
        return quality.pass_counts(self.tagged_transactions)


def cleanse(
    raw_customers: DataFrame,
    raw_transactions: DataFrame,
    hot: list | None = None,
    keep_in: str | None = None,
    resolve: bool = False,
) -> Cleansed:
    """Run C1 to C4 on the customers and T1 to T5 on the transactions.

    Hot customer ids are looked up once on the raw transactions' customer column (one
    partially aggregated scan of one column) unless given.  The tagged rows are stored in the new
    folder ``keep_in``, if given.  With ``resolve``, repeated keys are settled by the rules of
    :mod:`ledgerline.operators.corrections`.
    """

    def kept(df: DataFrame, name: str) -> DataFrame:
        if keep_in is None:
            return df
        df.write.parquet(f"{keep_in}/{name}", compression=COMPRESSION)
        return df.sparkSession.read.parquet(f"{keep_in}/{name}")

    if hot is None:
        hot = hot_keys(raw_transactions, "customer_id")
    rules_c, rules_t = quality.customer_rules(), quality.transaction_rules()
    tagged_c = kept(quality.tag_customers(raw_customers), "customers")
    if resolve:
        tagged_c = kept(corrections.hold_back_customers(tagged_c), "customers-resolved")
        rules_c = rules_c + corrections.customer_rules()
    dim_customer = quality.clean_customers(tagged_c)
    tagged_t = kept(quality.tag_transactions(raw_transactions, dim_customer, hot, raw_transactions.count()), "transactions")
    if resolve:
        tagged_t = kept(corrections.keep_latest_versions(tagged_t), "transactions-resolved")
        rules_t = rules_t + corrections.transaction_rules()
    fact = quality.fact_rows(tagged_t)
    return Cleansed(raw_customers, raw_transactions, tagged_c, dim_customer, tagged_t, fact, hot, rules_c, rules_t)

"""The star schema: customer and date dimensions, the transaction fact, the model's star join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline import schemas
from ledgerline.functions.dates import calendar_parts
from ledgerline.operators.joins import broadcast_if_small, hot_key_join

# A calendar holds at most 3,652,059 dates (years 1 to 9999); broadcast the date dimension
# only when a count shows it is well below that.
DATE_BROADCAST_ROWS = 500_000


def dim_date(fact: DataFrame) -> DataFrame:
    """One row per distinct ``date_id`` of the fact rows, with calendar parts and names."""
    dates = fact.select("date_id").where(F.col("date_id").isNotNull()).distinct()
    parts = calendar_parts(F.col("date_id"))
    return dates.select("date_id", *[parts[name].alias(name) for name in schemas.DIM_DATE_COLUMNS[1:]])


def feature_join(
    fact: DataFrame,
    dim_customer: DataFrame,
    dim_date_df: DataFrame,
    hot: list | None = None,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Inner star join of fact rows with the customer and date dimensions.

    A customer id held by two customer rows gives two rows.  The customer join splits hot
    customer ids (``hot``) off to a broadcast join; the date dimension is broadcast when its
    row count is checked to be small.  ``keep`` names further fact columns to carry along.
    """
    customers = dim_customer.select("customer_id", "account_age_days", "credit_score", "account_type")
    facts = fact.select("transaction_id", "customer_id", "date_id", "transaction_type", "amount", "fraud_label", *keep)
    with_customer = hot_key_join(facts, customers, "customer_id", "inner", keys=hot)
    dates = broadcast_if_small(dim_date_df.select("date_id", "month", "day_of_week"), DATE_BROADCAST_ROWS)
    joined = with_customer.join(dates, "date_id", "inner")
    return joined.select(
        "transaction_id",
        "transaction_type",
        "amount",
        "fraud_label",
        "account_age_days",
        "credit_score",
        "account_type",
        "month",
        "day_of_week",
        *keep,
    )

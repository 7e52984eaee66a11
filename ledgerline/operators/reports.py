"""The dashboard reports over the warehouse, and two approximate summaries that stay cheap at scale.

No report takes a parameter except ``top_branches``'s ``k``.  Tied rows are ordered by the
group key, ascending, with null last, so every report has one fixed order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.dates import month_label, parse_date_text
from ledgerline.functions.numbers import money_sum, money_sum_where, pct_half_up
from ledgerline.operators.joins import dealt, hot_key_join


def monthly_volume(fact: DataFrame) -> DataFrame:
    """``(month_label, deposits, withdrawals)`` per calendar month with fact rows, in date order.

    Only the exact types ``Deposit`` and ``Withdrawal`` are summed; a month with neither
    shows 0 and 0.  The month comes from ``date_id``, which is what the date dimension holds
    for each date, so no join is needed.
    """
    t = F.col("transaction_type")
    monthly = (
        fact.where(F.col("date_id").isNotNull())
        .groupBy(F.year("date_id").alias("year"), F.month("date_id").alias("month"))
        .agg(
            money_sum_where(t == F.lit("Deposit"), F.col("amount")).alias("deposits"),
            money_sum_where(t == F.lit("Withdrawal"), F.col("amount")).alias("withdrawals"),
        )
    )
    return monthly.orderBy("year", "month").select(
        month_label(F.col("year"), F.col("month")).alias("month_label"), "deposits", "withdrawals"
    )


def account_distribution(dim_customer: DataFrame) -> DataFrame:
    """``(account_type, count)`` per exact account type text, largest first."""
    return (
        dim_customer.groupBy("account_type")
        .agg(F.count(F.lit(1)).cast("long").alias("count"))
        .orderBy(F.col("count").desc(), F.col("account_type").asc_nulls_last())
    )


def top_branches(fact: DataFrame, k: int = 10) -> DataFrame:
    """``(branch_id, tx_count, total_volume)`` of the ``k`` branches with the largest total amount.

    Partial aggregation runs on each task, and the top ``k`` is taken without a full sort.
    """
    return (
        fact.groupBy("branch_id")
        .agg(F.count(F.lit(1)).cast("long").alias("tx_count"), money_sum(F.col("amount")).alias("total_volume"))
        .orderBy(F.col("total_volume").desc(), F.col("branch_id").asc_nulls_last())
        .limit(k)
    )


def scored(fact_with_predictions: DataFrame) -> DataFrame:
    """Fact rows that carry a prediction (``fraud_predicted`` other than -1)."""
    return fact_with_predictions.where(F.col("fraud_predicted") != -1)


def fraud_stats(fact_with_predictions: DataFrame) -> DataFrame:
    """One row over scored rows: actual and predicted fraud, rows, actual fraud rate.

    With no scored row the counts and rate are null and ``total_transactions`` is 0.
    """
    rows = scored(fact_with_predictions)
    stats = rows.agg(
        F.sum("fraud_label").cast("long").alias("actual_fraud"),
        F.sum(F.when(F.col("fraud_predicted") == 1, 1).otherwise(0)).cast("long").alias("predicted_fraud"),
        F.count(F.lit(1)).cast("long").alias("total_transactions"),
    )
    return stats.select(
        "actual_fraud",
        "predicted_fraud",
        "total_transactions",
        pct_half_up(F.col("actual_fraud"), F.col("total_transactions")).alias("fraud_rate_pct"),
    )


def fraud_by_type(fact_with_predictions: DataFrame) -> DataFrame:
    """``(transaction_type, predicted_fraud)`` over scored rows, largest first; 0 kept."""
    return (
        scored(fact_with_predictions)
        .groupBy("transaction_type")
        .agg(F.sum(F.when(F.col("fraud_predicted") == 1, 1).otherwise(0)).cast("long").alias("predicted_fraud"))
        .orderBy(F.col("predicted_fraud").desc(), F.col("transaction_type").asc_nulls_last())
    )


# Credit-score bands with inclusive bounds, in band order; the labels use an en dash (U+2013).
CREDIT_BANDS = [
    ("Poor (300–499)", 300, 499),
    ("Fair (500–649)", 500, 649),
    ("Good (650–749)", 650, 749),
    ("Excellent (750–900)", 750, 900),
]
UNKNOWN_BAND = "Unknown"


def credit_band(score) -> F.Column:
    band = F.lit(UNKNOWN_BAND)
    for label, lo, hi in reversed(CREDIT_BANDS):
        band = F.when(score.between(lo, hi), F.lit(label)).otherwise(band)
    return band


def credit_distribution(dim_customer: DataFrame) -> DataFrame:
    """``(score_band, customer_count)`` per band that has customers, ordered by lowest score."""
    bands = dim_customer.groupBy(credit_band(F.col("credit_score")).alias("score_band")).agg(
        F.count(F.lit(1)).cast("long").alias("customer_count"), F.min("credit_score").alias("_low")
    )
    return bands.orderBy(F.col("_low").asc_nulls_last(), "score_band").drop("_low")


def kpi_summary(latest_audit: DataFrame, stats: DataFrame) -> DataFrame:
    """One row of headline figures: the latest run (nulls if none) and the fraud statistics."""
    audit = latest_audit.select("raw_transactions", "clean_transactions", "tx_pass_rate", "run_timestamp")
    joined = stats.join(audit, F.lit(True), "left")
    reject = F.round(F.lit(100).cast("decimal(4,1)") - F.coalesce(F.col("tx_pass_rate"), F.lit(0.0)).try_cast("decimal(4,1)"), 1)
    return joined.select(
        "raw_transactions",
        "clean_transactions",
        "tx_pass_rate",
        "actual_fraud",
        "predicted_fraud",
        "fraud_rate_pct",
        "run_timestamp",
        reject.cast("double").alias("reject_rate"),
    )


def approx_distinct_customers_by_month(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """``(month_label, n_customers)``: HyperLogLog++ estimate of distinct customers per month.

    The sketch is built on each task and merged, so a hot customer costs nothing extra.
    """
    monthly = (
        fact.where(F.col("date_id").isNotNull())
        .groupBy(F.year("date_id").alias("year"), F.month("date_id").alias("month"))
        .agg(F.approx_count_distinct("customer_id", rsd).cast("double").alias("n_customers"))
    )
    return monthly.orderBy("year", "month").select(
        month_label(F.col("year"), F.col("month")).alias("month_label"), "n_customers"
    )


def approx_amount_quantiles_by_type(fact: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """``(transaction_type, p50, p90, p99)`` of amount per exact type, from quantile sketches.

    The rank error is at most ``1 / accuracy`` of the group's rows.
    """
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return (
        fact.groupBy("transaction_type")
        .agg(q.alias("_q"))
        .select(
            "transaction_type",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p90"),
            F.col("_q")[2].alias("p99"),
        )
        .orderBy(F.col("transaction_type").asc_nulls_last())
    )



def branch_month_profile(fact: DataFrame) -> DataFrame:
    """Per branch and month with fact rows: ``tx_count``, ``total_amount`` and ``fraud_rate_pct``.

    The rate is the share of rows labelled as fraud.  A missing branch is a branch of its own.
    """
    return (
        fact.groupBy("branch_id", month_label(F.year("date_id"), F.month("date_id")).alias("month_label"))
        .agg(
            F.count(F.lit(1)).alias("tx_count"),
            money_sum(F.col("amount")).alias("total_amount"),
            F.count_if(F.col("fraud_label") == 1).alias("_fraud"),
        )
        .withColumn("fraud_rate_pct", pct_half_up(F.col("_fraud"), F.col("tx_count")))
        .drop("_fraud")
    )


def late_arrivals(transactions: DataFrame) -> DataFrame:
    """Raw rows per month of their date and days from that date to their extraction.

    Rows without a valid date are counted together, with null month and days.
    """
    dated = transactions.select(parse_date_text(F.col("transaction_date")).alias("day"), "extracted_at")
    known = F.col("day").isNotNull()
    return dated.groupBy(
        F.when(known, month_label(F.year("day"), F.month("day"))).alias("month_label"),
        F.datediff(F.col("extracted_at").cast("date"), "day").alias("days_late"),
    ).agg(F.count(F.lit(1)).alias("n_rows"))


def resend_corrections(transactions: DataFrame) -> DataFrame:
    """Transactions whose versions differ in amount, with the first and the last amount.

    Rows of one transaction with the same ``extracted_at`` are copies of one version.  NaN
    counts as a missing amount, which differs from any number.
    """
    amount = F.when(~F.isnan("amount"), F.col("amount"))
    rows = transactions.select("transaction_id", "extracted_at", amount.alias("amount"))
    once = dealt(rows, "transaction_id", rows=transactions.count())  # serves both groupings
    versions = once.groupBy("transaction_id", "extracted_at").agg(F.first("amount").alias("amount"))
    some_missing = F.col("_present").between(1, F.col("n_versions") - 1)
    return (
        versions.groupBy("transaction_id")
        .agg(
            F.count(F.lit(1)).alias("n_versions"),
            F.min_by("amount", "extracted_at").alias("first_amount"),
            F.max_by("amount", "extracted_at").alias("last_amount"),
            F.min("extracted_at").alias("first_extracted_at"),
            F.max("extracted_at").alias("last_extracted_at"),
            F.count("amount").alias("_present"),
            F.min("amount").alias("_least"),
            F.max("amount").alias("_most"),
        )
        .where((F.col("_least") < F.col("_most")) | some_missing)
        .drop("_present", "_least", "_most")
    )


def review_queue(flagged: DataFrame) -> DataFrame:
    """Flagged transactions with the rules that explain them, largest amounts first.

    ``flagged`` has fact columns and ``rule1`` to ``rule3``; ``customer_flags`` counts its rows per
    customer.
    """
    per_customer = flagged.groupBy("customer_id").agg(F.count("*").alias("customer_flags"))
    columns = ["transaction_id", "customer_id", "date_id", "transaction_type", "amount", "branch_id", "rule1", "rule2", "rule3"]
    counted = hot_key_join(flagged.select(columns), per_customer, "customer_id")
    return counted.orderBy(F.desc("amount"), "transaction_id")


def repair_list(blocked: DataFrame, customers: DataFrame) -> DataFrame:
    """Per customer who holds back transactions: what is wrong with the customer, and how much waits.

    ``blocked`` are the transactions without a valid customer.  A customer with several rows shows the
    faults of all; an unknown or missing one shows none.
    """
    age, score = F.col("age"), F.col("credit_score")
    faults = customers.groupBy("customer_id").agg(
        F.max(~F.coalesce(age.between(18, 100), F.lit(False))).alias("bad_age"),
        F.max(~F.coalesce(score.between(300, 900), F.lit(False))).alias("bad_score"),
    )
    waiting = blocked.groupBy("customer_id").agg(F.count("*").alias("n_blocked"), money_sum(F.col("amount")).alias("blocked_amount"))
    return (
        waiting.join(faults, "customer_id", "left")
        .select("customer_id", *(F.coalesce(c, F.lit(False)).alias(c) for c in ("bad_age", "bad_score")), "n_blocked", "blocked_amount")
        .orderBy(F.desc("blocked_amount"), F.asc_nulls_last("customer_id"))
    )


def close_restatement(clean: DataFrame, close_days: int = 5) -> DataFrame:
    """Each month's deposits and withdrawals as its books closed on them, and as they stand today.

    ``clean`` are valid transaction rows with ``extracted_at``.  A month closes ``close_days`` days after
    its last day and knows what was extracted until then.  Of the known versions of a transaction the
    one extracted last counts.  ``n_late`` are rows of today whose transaction was unknown at the
    close; ``n_corrected`` are rows of the close that a later version has replaced.
    """
    versions = Window.partitionBy("transaction_id")
    close = F.date_add(F.last_day("date_id"), close_days)
    known = clean.select(
        "date_id",
        "amount",
        "transaction_type",
        (F.to_date("extracted_at") <= close).alias("in_time"),
        F.to_date(F.lead("extracted_at").over(versions.orderBy("extracted_at"))).alias("next"),
        (F.to_date(F.min("extracted_at").over(versions)) > close).alias("unknown"),
        close.alias("close"),
    )
    now = F.col("next").isNull()
    closed = F.col("in_time") & (now | (F.col("next") > F.col("close")))
    sums = [
        money_sum_where(rows & (F.col("transaction_type") == kind), F.col("amount")).alias(f"{when}_{kind.lower()}s")
        for when, rows in (("closed", closed), ("current", now))
        for kind in ("Deposit", "Withdrawal")
    ]
    late, corrected = F.count_if(now & F.col("unknown")), F.count_if(closed & ~now)
    return known.groupBy(F.date_format("date_id", "yyyy-MM").alias("month_label")).agg(
        *sums, late.alias("n_late"), corrected.alias("n_corrected")
    )

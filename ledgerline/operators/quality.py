"""Ordered data-quality rules for the raw exports.

Rules run in order and each sees only the survivors of the one before, so a row that breaks
several rules is charged to the first.  Instead of materialising a frame per rule, the whole
list is evaluated as one plan:

1. ``groupBy(all columns).count()`` removes exact copies and keeps how many there were
   (customer copies collapse on each task before the shuffle; transactions are dealt by customer first,
   which spares the customer rule a shuffle of its own);
2. each row is tagged with the first rule it fails, in a single ``CASE`` chain in which a
   null test counts as a failure;
3. a fill rule counts the rows it repairs among those that no earlier rule rejected.

Kept rows, rejected rows, per-rule counts and pass rates all come from that tagged frame.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline import schemas
from ledgerline.functions.dates import parse_date_text
from ledgerline.functions.numbers import pct_half_up
from ledgerline.operators.expand import repeat_rows
from ledgerline.operators.joins import SALT, dealt, hot_key_join, hot_keys, with_salt

COPIES = "_copies"
FAILED = "failed_rule"


@dataclass(frozen=True)
class Dedup:
    """Removes surplus exact copies of whole rows (nulls equal, NaN equal)."""

    rule_id: str
    action: str = "removed"


@dataclass(frozen=True)
class Reject:
    """Keeps the rows for which ``keep`` is true; a null result rejects the row."""

    rule_id: str
    keep: Column
    action: str = "rejected"


@dataclass(frozen=True)
class Fill:
    """Replaces ``column`` by ``value`` where ``missing`` is true; rejects nothing."""

    rule_id: str
    column: str
    missing: Column
    value: Column
    action: str = "filled"


def _fill_flag(rule: Fill) -> str:
    return f"_filled_{rule.rule_id}"


# ---------------------------------------------------------------------------------------
# Single rules, each applied alone to every row


def dedup_rows(df: DataFrame) -> DataFrame:
    """One row per distinct whole row; nulls equal nulls, NaN equals NaN."""
    return df.dropDuplicates()


def keep_in_range(df: DataFrame, column: str, lo, hi) -> DataFrame:
    """Rows with ``lo <= column <= hi``; a null value is rejected."""
    return df.where(F.coalesce(F.col(column).between(lo, hi), F.lit(False)))


def fill_missing(df: DataFrame, column: str, value: str) -> DataFrame:
    """Every row, with ``column`` set to ``value`` where it is null or the empty string."""
    c = F.col(column)
    filled = F.when(c.isNull() | (c == F.lit("")), F.lit(value)).otherwise(c)
    return df.select(*[filled.alias(column) if name == column else F.col(name) for name in df.columns])


def drop_missing_amount(df: DataFrame, column: str = "amount") -> DataFrame:
    """Rows whose amount is neither null nor NaN."""
    c = F.col(column)
    return df.where(c.isNotNull() & ~F.isnan(c))


def keep_positive(df: DataFrame, column: str = "amount") -> DataFrame:
    """Rows with a strictly positive amount; null and NaN are not kept."""
    c = F.col(column)
    return df.where(F.coalesce((c > 0) & ~F.isnan(c), F.lit(False)))


def keep_valid_dates(df: DataFrame, text_column: str = "transaction_date", out: str = "date_id") -> DataFrame:
    """Rows whose date text names a real calendar date, with that date added as ``out``."""
    return df.withColumn(out, parse_date_text(F.col(text_column))).where(F.col(out).isNotNull())


def keep_known_keys(child: DataFrame, parent: DataFrame, key: str, hot: list | None = None) -> DataFrame:
    """Child rows whose ``key`` equals a key of ``parent``; a null key never matches.

    A parent key held by several rows does not multiply child rows.
    """
    keys = parent.select(key).where(F.col(key).isNotNull()).distinct()
    return hot_key_join(child, keys, key, "left_semi", keys=hot)


# ---------------------------------------------------------------------------------------
# Rule lists evaluated as one plan


def evaluate_rules(df: DataFrame, dedup: Dedup, rules: list) -> DataFrame:
    """Distinct rows of ``df`` tagged with copies, first failed rule and fill flags.

    The result has the input columns, ``_copies`` (how many equal input rows), ``failed_rule``
    (null for a kept row; the dedup rule is never named here, its count is ``_copies - 1``)
    and a boolean ``_filled_<rule_id>`` per fill rule.  Fills are not applied yet, so
    columns stay as read; :func:`kept_rows` applies them.
    """
    distinct = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(COPIES))
    return tag_rules(distinct, rules)


def tag_rules(df: DataFrame, rules: list) -> DataFrame:
    """Add ``failed_rule`` and fill flags to rows that need no dedup step.

    Rows that are tagged already keep their rule, so a second list of rules goes on after a first.
    """
    failed = F.col(FAILED) if FAILED in df.columns else F.lit(None).cast("string")
    flags = {}
    for rule in rules:
        if isinstance(rule, Reject):
            failed = F.when(failed.isNull() & ~F.coalesce(rule.keep, F.lit(False)), F.lit(rule.rule_id)).otherwise(
                failed
            )
        elif isinstance(rule, Fill):
            flags[_fill_flag(rule)] = failed.isNull() & F.coalesce(rule.missing, F.lit(False))
        else:
            raise TypeError(f"not a row rule: {rule!r}")
    tagged = df.withColumn(FAILED, failed)
    for name, flag in flags.items():
        tagged = tagged.withColumn(name, flag)
    return tagged


def kept_rows(tagged: DataFrame, rules: list, columns: list[str]) -> DataFrame:
    """Rows that passed every rule, with fills applied, in ``columns`` order."""
    fills = {rule.column: rule for rule in rules if isinstance(rule, Fill)}
    out = []
    for name in columns:
        if name in fills:
            rule = fills[name]
            out.append(F.when(F.col(_fill_flag(rule)), rule.value).otherwise(F.col(name)).alias(name))
        else:
            out.append(F.col(name))
    return tagged.where(F.col(FAILED).isNull()).select(*out)


def rule_funnel(tagged: DataFrame, dedup: Dedup, rules: list) -> DataFrame:
    """``(step, rule_id, action, n_affected)`` for the dedup step and each rule, in order."""
    aggs = [F.coalesce(F.sum(F.col(COPIES) - 1), F.lit(0)).cast("long").alias("n0")]
    for i, rule in enumerate(rules, start=1):
        if isinstance(rule, Reject):
            hit = F.col(FAILED) == F.lit(rule.rule_id)
        else:
            hit = F.col(_fill_flag(rule))
        aggs.append(F.count_if(F.coalesce(hit, F.lit(False))).cast("long").alias(f"n{i}"))
    counts = tagged.agg(*aggs)
    steps = [dedup] + list(rules)
    rows = F.array(
        *[
            F.struct(
                F.lit(i + 1).cast("int").alias("step"),
                F.lit(rule.rule_id).alias("rule_id"),
                F.lit(rule.action).alias("action"),
                F.col(f"n{i}").alias("n_affected"),
            )
            for i, rule in enumerate(steps)
        ]
    )
    return counts.select(F.inline(rows))


def quarantine(tagged: DataFrame, dedup: Dedup, columns: list[str]) -> DataFrame:
    """Every input row that was not kept, as read, with the first rule that removed it.

    Surplus copies are charged to the dedup rule; the one remaining copy of a distinct row
    carries its own failed rule, if any.
    """
    copies = tagged.where(F.col(COPIES) > 1).select(
        *columns, F.lit(dedup.rule_id).alias(FAILED), (F.col(COPIES) - 1).alias("_n")
    )
    surplus = repeat_rows(copies, "_n")
    rejected = tagged.where(F.col(FAILED).isNotNull()).select(*columns, F.col(FAILED))
    return surplus.unionByName(rejected)


def pass_counts(tagged: DataFrame) -> DataFrame:
    """One row: ``n_input`` (all rows, copies included) and ``n_output`` (rows kept)."""
    return tagged.agg(
        F.coalesce(F.sum(COPIES), F.lit(0)).cast("long").alias("n_input"),
        F.count_if(F.col(FAILED).isNull()).cast("long").alias("n_output"),
    )


# ---------------------------------------------------------------------------------------
# The banking presets

CUSTOMER_DEDUP = Dedup("C1")


def customer_rules(
    age_range: tuple[int, int] = (18, 100),
    score_range: tuple[int, int] = (300, 900),
    city_fill: str = "Unknown",
) -> list:
    """C2 valid age, C3 fill a missing city, C4 valid credit score."""
    city = F.col("city")
    return [
        Reject("C2", F.col("age").between(*age_range)),
        Fill("C3", "city", city.isNull() | (city == F.lit("")), F.lit(city_fill)),
        Reject("C4", F.col("credit_score").between(*score_range)),
    ]


TRANSACTION_DEDUP = Dedup("T1")

KNOWN_CUSTOMER = "_known_customer"


def transaction_rules() -> list:
    """T2 amount present, T3 amount positive, T4 valid date, T5 known customer.

    T4 and T5 read ``date_id`` and ``_known_customer``, which :func:`tag_transactions` adds.
    """
    amount = F.col("amount")
    return [
        Reject("T2", amount.isNotNull() & ~F.isnan(amount)),
        Reject("T3", amount > 0),
        Reject("T4", F.col("date_id").isNotNull()),
        Reject("T5", F.col(KNOWN_CUSTOMER)),
    ]


def tag_customers(raw_customers: DataFrame) -> DataFrame:
    """Distinct customer rows tagged by C1 to C4."""
    return evaluate_rules(raw_customers.select(*schemas.CUSTOMER_COLUMNS), CUSTOMER_DEDUP, customer_rules())


def clean_customers(tagged_customers: DataFrame) -> DataFrame:
    """The customers that pass C1 to C4, city filled: the rows of ``dim_customer``."""
    return kept_rows(tagged_customers, customer_rules(), schemas.CUSTOMER_COLUMNS)


def tag_transactions(
    raw_transactions: DataFrame, passing_customers: DataFrame, hot: list | None = None, rows: int = 0
) -> DataFrame:
    """Distinct transaction rows tagged by T1 to T5, with the parsed ``date_id``.

    ``passing_customers`` are the customers that survived C1 to C4; a transaction whose
    customer was rejected becomes an orphan.  ``hot`` lists customer ids that hold a large
    share of the transactions (see :func:`ledgerline.operators.joins.hot_keys`).

    Rows are dealt by customer once, which serves both the search for copies and the join.  ``rows``,
    how many there are, matters for large tables only (see :func:`ledgerline.operators.joins.dealt`).
    """
    if hot is None:
        hot = hot_keys(raw_transactions, "customer_id")
    salted = with_salt(raw_transactions.select(*schemas.TRANSACTION_COLUMNS), "customer_id", hot)
    distinct = dealt(salted, "customer_id", SALT, rows=rows).groupBy(*schemas.TRANSACTION_COLUMNS, SALT).agg(F.count(F.lit(1)).alias(COPIES))
    dated = distinct.withColumn("date_id", parse_date_text(F.col("transaction_date")))
    known = (
        passing_customers.select("customer_id")
        .where(F.col("customer_id").isNotNull())
        .distinct()
        .withColumn(KNOWN_CUSTOMER, F.lit(True))
    )
    joined = hot_key_join(dated, known, "customer_id", "left", keys=hot)
    joined = joined.withColumn(KNOWN_CUSTOMER, F.coalesce(F.col(KNOWN_CUSTOMER), F.lit(False)))
    return tag_rules(joined, transaction_rules())


def fact_rows(tagged_transactions: DataFrame, *more: str) -> DataFrame:
    """The transactions that pass all rules as fact rows, ``fraud_predicted`` = -1, with ``more`` columns."""
    kept = tagged_transactions.where(F.col(FAILED).isNull())
    return kept.select(
        "transaction_id",
        "customer_id",
        "date_id",
        "transaction_type",
        "amount",
        "branch_id",
        "fraud_label",
        F.lit(-1).cast("int").alias("fraud_predicted"),
        *more,
    )


# ---------------------------------------------------------------------------------------
# Summaries and constraints


def pass_rate_row(table_name: str, counts: DataFrame) -> DataFrame:
    """``(table_name, n_input, n_output, n_rejected, pass_rate)`` from :func:`pass_counts`."""
    return counts.select(
        F.lit(table_name).alias("table_name"),
        "n_input",
        "n_output",
        (F.col("n_input") - F.col("n_output")).alias("n_rejected"),
        pct_half_up(F.col("n_output"), F.col("n_input")).alias("pass_rate"),
    )


def key_violations(df: DataFrame, table_name: str, key: str) -> DataFrame:
    """``duplicate_key`` per key held by several rows, and one ``null_key`` row if any."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("n_rows"))
    dup = counts.where(F.col(key).isNotNull() & (F.col("n_rows") > 1)).select(
        F.lit(table_name).alias("table_name"),
        F.col(key).alias("key_value"),
        F.lit("duplicate_key").alias("violation"),
        F.col("n_rows").cast("long"),
    )
    null = counts.where(F.col(key).isNull()).select(
        F.lit(table_name).alias("table_name"),
        F.lit(None).cast("string").alias("key_value"),
        F.lit("null_key").alias("violation"),
        F.col("n_rows").cast("long"),
    )
    return dup.unionByName(null)


def value_violations(df: DataFrame, table_name: str, key: str, violation: str, bad: Column) -> DataFrame:
    """One row per key whose rows fail a not-null or finiteness check, with how many."""
    return (
        df.where(F.coalesce(bad, F.lit(False)))
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select(
            F.lit(table_name).alias("table_name"),
            F.col(key).alias("key_value"),
            F.lit(violation).alias("violation"),
            F.col("n_rows").cast("long"),
        )
    )


def check_constraints(dim_customer: DataFrame, fact: DataFrame) -> DataFrame:
    """Key and not-null violations that must stop a warehouse load; empty means load."""
    amount = F.col("amount")
    parts = [
        key_violations(dim_customer, "dim_customer", "customer_id"),
        value_violations(dim_customer, "dim_customer", "customer_id", "null_name", F.col("name").isNull()),
        key_violations(fact, "fact_transactions", "transaction_id"),
        value_violations(
            fact, "fact_transactions", "transaction_id", "non_finite_amount", F.isnan(amount) | (F.abs(amount) == F.lit(float("inf")))
        ),
    ]
    return reduce(DataFrame.unionByName, parts)

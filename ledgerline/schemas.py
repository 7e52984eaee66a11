"""Declared schemas of the raw exports, the warehouse tables and the audit history."""

from __future__ import annotations

from pyspark.sql import types as T

CUSTOMER_COLUMNS = [
    "customer_id",
    "name",
    "age",
    "city",
    "account_type",
    "account_age_days",
    "credit_score",
    "branch_id",
]

TRANSACTION_COLUMNS = [
    "transaction_id",
    "customer_id",
    "transaction_date",
    "transaction_type",
    "amount",
    "branch_id",
    "fraud_label",
    "extracted_at",
]

FACT_COLUMNS = [
    "transaction_id",
    "customer_id",
    "date_id",
    "transaction_type",
    "amount",
    "branch_id",
    "fraud_label",
    "fraud_predicted",
]

DIM_DATE_COLUMNS = [
    "date_id",
    "full_date",
    "day",
    "month",
    "month_name",
    "quarter",
    "year",
    "day_of_week",
]

AUDIT_COLUMNS = [
    "run_id",
    "run_timestamp",
    "raw_customers",
    "clean_customers",
    "raw_transactions",
    "clean_transactions",
    "cust_pass_rate",
    "tx_pass_rate",
]

SCORE_COLUMNS = ["transaction_id", "fraud_predicted", "model_version", "scored_at"]

RAW_CUSTOMERS = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("city", T.StringType()),
        T.StructField("account_type", T.StringType()),
        T.StructField("account_age_days", T.IntegerType()),
        T.StructField("credit_score", T.IntegerType()),
        T.StructField("branch_id", T.StringType()),
    ]
)

RAW_TRANSACTIONS = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("transaction_date", T.StringType()),
        T.StructField("transaction_type", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("branch_id", T.StringType()),
        T.StructField("fraud_label", T.IntegerType()),
        T.StructField("extracted_at", T.TimestampNTZType()),
    ]
)

FRAUD_SCORES = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("fraud_predicted", T.IntegerType()),
        T.StructField("model_version", T.StringType()),
        T.StructField("scored_at", T.TimestampNTZType()),
    ]
)

AUDIT_RUNS = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("run_timestamp", T.TimestampNTZType()),
        T.StructField("raw_customers", T.LongType()),
        T.StructField("clean_customers", T.LongType()),
        T.StructField("raw_transactions", T.LongType()),
        T.StructField("clean_transactions", T.LongType()),
        T.StructField("cust_pass_rate", T.DoubleType()),
        T.StructField("tx_pass_rate", T.DoubleType()),
    ]
)

DIM_CUSTOMER = RAW_CUSTOMERS

DIM_DATE = T.StructType(
    [
        T.StructField("date_id", T.DateType()),
        T.StructField("full_date", T.StringType()),
        T.StructField("day", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("month_name", T.StringType()),
        T.StructField("quarter", T.IntegerType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("day_of_week", T.StringType()),
    ]
)

FACT_TRANSACTIONS = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("date_id", T.DateType()),
        T.StructField("transaction_type", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("branch_id", T.StringType()),
        T.StructField("fraud_label", T.IntegerType()),
        T.StructField("fraud_predicted", T.IntegerType()),
    ]
)

GOVERNANCE_AUDIT = AUDIT_RUNS

# Warehouse table name -> declared schema.
WAREHOUSE_TABLES = {
    "dim_customer": DIM_CUSTOMER,
    "dim_date": DIM_DATE,
    "fact_transactions": FACT_TRANSACTIONS,
    "governance_audit": GOVERNANCE_AUDIT,
    "fraud_scores": FRAUD_SCORES,
}

# Raw table name -> declared schema.
RAW_TABLES = {
    "bank_customers": RAW_CUSTOMERS,
    "bank_transactions": RAW_TRANSACTIONS,
    "fraud_scores": FRAUD_SCORES,
    "audit_runs": AUDIT_RUNS,
}


def conform(df, schema: T.StructType):
    """Select the schema's columns in order, cast to the declared types."""
    from pyspark.sql import functions as F

    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])

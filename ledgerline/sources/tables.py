"""Readers for the raw exports stored as Parquet tables in one folder."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ledgerline import schemas


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``{folder}/{name}.parquet`` and conform it to the declared schema of ``name``."""
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    return schemas.conform(df, schemas.RAW_TABLES[name])


@dataclass(frozen=True)
class RawExports:
    """The four inputs of the jobs: two raw exports, the score feed and the run history."""

    customers: DataFrame
    transactions: DataFrame
    scores: DataFrame
    audit: DataFrame


def read_exports(spark: SparkSession, folder: str) -> RawExports:
    return RawExports(
        customers=read_table(spark, folder, "bank_customers"),
        transactions=read_table(spark, folder, "bank_transactions"),
        scores=read_table(spark, folder, "fraud_scores"),
        audit=read_table(spark, folder, "audit_runs"),
    )

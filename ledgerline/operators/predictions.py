"""Applying model scores to the fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline import schemas


def latest_scores(scores: DataFrame) -> DataFrame:
    """``(transaction_id, _pred, _scored_at)``: the latest non-null prediction per transaction.

    An aggregate rather than a window, so partial aggregation on each task handles a
    transaction scored many times.  Rows with the same transaction and time are copies.
    """
    return (
        scores.where(F.col("fraud_predicted").isNotNull() & F.col("transaction_id").isNotNull())
        .groupBy("transaction_id")
        .agg(
            F.max_by("fraud_predicted", "scored_at").alias("_pred"),
            F.max("scored_at").alias("_scored_at"),
        )
    )


def latest_flags(scores: DataFrame) -> DataFrame:
    """The latest scores that flag their transaction, with the columns that other steps read of a feed."""
    latest = latest_scores(scores).where(F.col("_pred") == 1)
    return latest.select("transaction_id", F.col("_pred").alias("fraud_predicted"), F.col("_scored_at").alias("scored_at"))


def write_back_predictions(fact: DataFrame, scores: DataFrame) -> DataFrame:
    """Every fact row once, ``fraud_predicted`` set from the latest score of its transaction.

    Scores for unknown transactions and null predictions change nothing; rows without a
    score keep their value.  Applying the same scores again gives the same rows.
    """
    latest = latest_scores(scores).select("transaction_id", "_pred")
    joined = fact.join(latest, "transaction_id", "left")
    out = [
        F.coalesce(F.col("_pred"), F.col("fraud_predicted")).cast("int").alias(c) if c == "fraud_predicted" else F.col(c)
        for c in fact.columns
    ]
    return joined.select(*out)


def apply_row_predictions(fact: DataFrame, predictions: DataFrame, match_columns: list[str]) -> DataFrame:
    """Fact rows with ``fraud_predicted`` from ``predictions`` matched on ``match_columns``.

    ``predictions`` has ``match_columns`` and ``prediction``; a fact row matched by several
    prediction rows is flagged when any of them is 1.  Nulls match nulls.
    """
    per_row = predictions.groupBy(*match_columns).agg(F.max("prediction").cast("int").alias("_pred"))
    cond = [fact[c].eqNullSafe(per_row[c]) for c in match_columns]
    joined = fact.join(per_row, cond, "left")
    out = [
        F.coalesce(per_row["_pred"], fact["fraud_predicted"]).cast("int").alias(c) if c == "fraud_predicted" else fact[c]
        for c in schemas.FACT_COLUMNS
    ]
    return joined.select(*out)


def upgrade_review(scores: DataFrame, transactions: DataFrame) -> DataFrame:
    """Per pair of model versions, how predictions changed when transactions were scored again.

    Each non-null score of a transaction forms a pair with the next one in time.  ``n_newly_flagged``
    and ``n_cleared`` count changes to 1 and to 0; ``n_fixed`` and ``n_broken`` those towards and away
    from the label, which is 1 if any row of the transaction has it.  Scores of unknown transactions
    are left out.
    """
    in_time = Window.partitionBy("transaction_id").orderBy("scored_at")
    pairs = (
        scores.where(F.col("fraud_predicted").isNotNull())
        .dropDuplicates()
        .select(
            "transaction_id",
            F.col("model_version").alias("old_model"),
            F.col("fraud_predicted").alias("_old"),
            F.lead("model_version").over(in_time).alias("new_model"),
            F.lead("fraud_predicted").over(in_time).alias("_new"),
        )
        .where(F.col("_new").isNotNull())
    )
    labels = transactions.groupBy("transaction_id").agg(F.max((F.col("fraud_label") == 1).cast("int")).alias("_label"))
    old, new, label = F.col("_old"), F.col("_new"), F.col("_label")
    return (
        pairs.join(labels, "transaction_id")
        .groupBy("old_model", "new_model")
        .agg(
            F.count("*").alias("n_rescored"),
            F.count_if(new > old).alias("n_newly_flagged"),
            F.count_if(new < old).alias("n_cleared"),
            F.count_if((new == label) & (old != label)).alias("n_fixed"),
            F.count_if((new != label) & (old == label)).alias("n_broken"),
        )
    )

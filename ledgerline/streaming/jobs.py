"""Structured Streaming versions of the cleansing, funnel, volume and score-upsert jobs.

Transactions arrive as Parquet files, in any order.  Each micro-batch keeps the first copy of
every row: it drops copies within the batch, and rows that an earlier batch has stored already.
Copies share ``extracted_at``, so only stored rows from the batch's own range of times are read,
and a file that comes months late is treated like any other.  First copies are tagged with the
first transaction rule they fail and written to a folder named by the batch id.  A batch
replayed after a restart overwrites its own folder, so nothing is lost or counted twice.  The
raw rows of each batch are counted beside it, so the copies removed by T1 are known as well.

The fact rows and the rule funnel are then read from those folders.  The monthly volume is kept as
totals: each batch adds its rows to the totals of the batch before and marks the months that changed.
The month of a row is that of its transaction date, so a row arriving months late updates its own month.

Scores arrive in any order.  Each batch keeps the latest non-null score per transaction;
the fact is read with the latest over all batches, so an older score arriving late never
overrides a newer one, and replays are harmless.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline import schemas
from ledgerline.functions.dates import parse_date_text
from ledgerline.functions.numbers import to_money
from ledgerline.operators import predictions, quality
from ledgerline.operators.joins import hot_key_join, hot_keys

STORED = T.StructType(
    [
        *schemas.RAW_TRANSACTIONS.fields,
        T.StructField("date_id", T.DateType()),
        T.StructField(quality.FAILED, T.StringType()),
        T.StructField("batch", T.LongType()),
    ]
)


def _stored(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema(STORED).parquet(f"{out}/tagged")


def _first_copies(batch: DataFrame, batch_id: int, out: str, first, last) -> DataFrame:
    """The distinct rows of ``batch``, extracted from ``first`` to ``last``, that no earlier batch holds."""
    rows = batch.dropDuplicates(schemas.TRANSACTION_COLUMNS)
    if batch_id == 0:
        return rows
    time = F.col("extracted_at")
    here = time.between(F.lit(first).cast("timestamp_ntz"), F.lit(last).cast("timestamp_ntz")) | time.isNull()
    earlier = _stored(batch.sparkSession, out).where((F.col("batch") < batch_id) & here)
    new, old = rows.alias("new"), earlier.alias("old")
    same = [F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")) for c in schemas.TRANSACTION_COLUMNS]
    return new.join(old, same, "left_anti")


def _tag(rows: DataFrame, known: DataFrame, hot: list) -> DataFrame:
    dated = rows.withColumn("date_id", parse_date_text(F.col("transaction_date")))
    joined = hot_key_join(dated, known, "customer_id", "left", keys=hot).withColumn(
        quality.KNOWN_CUSTOMER, F.coalesce(F.col(quality.KNOWN_CUSTOMER), F.lit(False))
    )
    return quality.tag_rules(joined, quality.transaction_rules())


def run_transaction_stream(
    spark: SparkSession,
    landing: str,
    dim_customer: DataFrame,
    out: str,
    files_per_batch: int = 1,
) -> None:
    """Process every file in ``landing`` (until drained) into tagged batches under ``out``.

    ``dim_customer`` holds the customers that passed C1 to C4.  Their ids are stored once at the
    start of each call, so all its batches are judged by the same customers.  Safe to run again:
    the checkpoint under ``out`` resumes where the last run stopped.
    """
    customers = f"{out}/customers/{uuid.uuid4().hex}"
    dim_customer.select("customer_id").where(F.col("customer_id").isNotNull()).distinct().write.parquet(customers)
    known = spark.read.parquet(customers).withColumn(quality.KNOWN_CUSTOMER, F.lit(True))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        time = F.col("extracted_at")
        n_rows, first, last = batch.agg(F.count(F.lit(1)), F.min(time), F.max(time)).first()
        tagged = _tag(_first_copies(batch, batch_id, out, first, last), known, hot_keys(batch, "customer_id"))
        tagged = tagged.select(*schemas.TRANSACTION_COLUMNS, "date_id", quality.FAILED)
        tagged.write.mode("overwrite").parquet(f"{out}/tagged/batch={batch_id}")
        counted = spark.createDataFrame([(n_rows,)], "n_rows long").coalesce(1)
        counted.write.mode("overwrite").parquet(f"{out}/raw/batch={batch_id}")
        _add_volume(spark, out, batch_id)

    source = spark.readStream.schema(schemas.RAW_TRANSACTIONS).option("maxFilesPerTrigger", files_per_batch)
    query = (
        source.parquet(landing)
        .writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", f"{out}/_checkpoints/tagged")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


VOLUMES = {"deposits": "Deposit", "withdrawals": "Withdrawal"}


def _add_volume(spark: SparkSession, out: str, batch_id: int) -> None:
    """Write the totals of all months after this batch; a batch that is run again writes the same."""
    kept = spark.read.schema(STORED).parquet(f"{out}/tagged/batch={batch_id}").where(F.col(quality.FAILED).isNull())
    amount, endless = F.col("amount"), float("inf")
    new = [F.date_format("date_id", "yyyy-MM").alias("month_label"), F.lit(True).alias("changed")]
    for name, kind in VOLUMES.items():
        mine = F.col("transaction_type") == kind
        new += [F.when(mine, to_money(amount)).alias(name), F.when(mine & (amount == endless), amount).alias(f"{name}_endless")]
    totals = kept.select(*new)
    if batch_id > 0:
        before = spark.read.parquet(f"{out}/volume/batch={batch_id - 1}").withColumn("changed", F.lit(False))
        totals = totals.unionByName(before)
    sums = [F.sum(name).cast("decimal(38,2)").alias(name) for name in VOLUMES]
    ends = [F.max(f"{name}_endless").alias(f"{name}_endless") for name in VOLUMES]
    totals = totals.groupBy("month_label").agg(F.max("changed").alias("changed"), *sums, *ends)
    totals.coalesce(1).write.mode("overwrite").parquet(f"{out}/volume/batch={batch_id}")


def stream_fact(spark: SparkSession, out: str) -> DataFrame:
    """The fact rows loaded by the stream so far."""
    kept = _stored(spark, out).where(F.col(quality.FAILED).isNull())
    return kept.select(
        "transaction_id",
        "customer_id",
        "date_id",
        "transaction_type",
        "amount",
        "branch_id",
        "fraud_label",
        F.lit(-1).cast("int").alias("fraud_predicted"),
    )


def stream_funnel(spark: SparkSession, out: str) -> DataFrame:
    """Running ``(step, rule_id, action, n_affected)`` over everything processed so far."""
    tagged = _stored(spark, out)
    raw = spark.read.parquet(f"{out}/raw").agg(F.sum("n_rows").cast("long").alias("n_raw"))
    counts = tagged.agg(
        F.count(F.lit(1)).cast("long").alias("n_first"),
        *[F.count_if(F.col(quality.FAILED) == r).cast("long").alias(r) for r in ("T2", "T3", "T4", "T5")],
    ).crossJoin(raw)
    rows = [F.struct(F.lit(1).alias("step"), F.lit("T1").alias("rule_id"), F.lit("removed").alias("action"), (F.col("n_raw") - F.col("n_first")).alias("n_affected"))]
    rows += [
        F.struct(F.lit(i).alias("step"), F.lit(r).alias("rule_id"), F.lit("rejected").alias("action"), F.col(r).alias("n_affected"))
        for i, r in enumerate(("T2", "T3", "T4", "T5"), start=2)
    ]
    return counts.select(F.inline(F.array(*rows))).withColumn("step", F.col("step").cast("int"))


def stream_monthly_volume(spark: SparkSession, out: str) -> DataFrame:
    """Monthly deposits and withdrawals over the rows loaded so far, late rows in their month."""
    last = spark.read.parquet(f"{out}/volume").agg(F.max("batch")).first()[0]
    return _volume(spark, out, last).orderBy("month_label")


def changed_months(spark: SparkSession, out: str, batch_id: int) -> DataFrame:
    """The new totals of the months that a batch changed, for readers that keep a copy."""
    return _volume(spark, out, batch_id, "changed")


def _volume(spark: SparkSession, out: str, batch_id: int, which: str = "true") -> DataFrame:
    totals = [F.coalesce(f"{name}_endless", F.col(name).cast("double"), F.lit(0.0)).alias(name) for name in VOLUMES]
    return spark.read.parquet(f"{out}/volume/batch={batch_id}").where(which).select("month_label", *totals)


def run_score_stream(spark: SparkSession, landing: str, out: str, files_per_batch: int = 1) -> None:
    """Keep the latest non-null score per transaction of each batch of score files."""
    source = spark.readStream.schema(schemas.FRAUD_SCORES).option("maxFilesPerTrigger", files_per_batch).parquet(landing)

    def write_latest(batch: DataFrame, batch_id: int) -> None:
        latest = predictions.latest_scores(batch).select(
            "transaction_id", F.col("_pred").alias("fraud_predicted"), F.col("_scored_at").alias("scored_at")
        )
        latest.write.mode("overwrite").parquet(f"{out}/latest/batch={batch_id}")

    query = (
        source.writeStream.foreachBatch(write_latest)
        .option("checkpointLocation", f"{out}/_checkpoints/scores")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def fact_with_streamed_scores(spark: SparkSession, fact: DataFrame, out: str) -> DataFrame:
    """The fact with each transaction's latest streamed score applied."""
    latest = spark.read.parquet(f"{out}/latest").drop("batch").withColumn("model_version", F.lit(None).cast("string"))
    return predictions.write_back_predictions(fact, latest)

"""Jobs that change a stored warehouse in place of loading everything again.

``load_days`` merges new days of the transaction export into the fact; ``replay_quarantine`` readmits
rejected transactions once their customers are corrected.  Both commit all tables that they touch as
one version, and rewrite only the months in which a stored row changes.
"""

from __future__ import annotations

import datetime
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline import schemas
from ledgerline.functions.dates import parse_date_text
from ledgerline.functions.numbers import pct_half_up
from ledgerline.operators import quality, star
from ledgerline.operators.joins import broadcast_if_small, hot_key_join
from ledgerline.operators.quality import COPIES, FAILED
from ledgerline.sources.warehouse import COMPRESSION, Snapshot, Warehouse, part_of

FACT = "fact_transactions"
AUDIT = "daily_audit"

#: Columns that a fact loaded by day has besides the declared ones: when the stored version was
#: extracted, and the first day on which a valid version of the transaction came.
VERSION = ["extracted_at", "first_date"]


def _kept(df: DataFrame, warehouse: Warehouse, label: str) -> DataFrame:
    path = f"{warehouse.root}/runs/{label}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path, compression=COMPRESSION)
    return df.sparkSession.read.parquet(path)


def load_days(
    warehouse: Warehouse,
    transactions: DataFrame,
    dim_customer: DataFrame,
    days_per_commit: int = 1,
    again: list[datetime.date] | None = None,
) -> DataFrame:
    """Load every day of the export that is not loaded yet; returns the audit rows of all days.

    A day holds the rows extracted on that date.  Days are merged in order: of the valid versions of
    a transaction the one extracted last is stored.  The audit table is the position: it is
    committed with the fact, so a job that stops leaves whole days, and the next run goes on with the
    first day missing.  Days in ``again`` are loaded once more, which changes nothing but replaces
    their audit rows.  After a long pause, ``days_per_commit`` merges several days in one version.

    ``dim_customer`` holds the customers that transactions may belong to.
    """
    snap = warehouse.version()
    time = F.col("extracted_at")
    if snap.has(AUDIT):
        last = snap.table(AUDIT).agg(F.max("load_date")).first()[0]
        wanted = F.lit(False) if last is None else time >= F.lit(last + datetime.timedelta(1)).cast("timestamp_ntz")
        for day in again or []:
            first, end = (F.lit(d).cast("timestamp_ntz") for d in (day, day + datetime.timedelta(1)))
            wanted = wanted | ((time >= first) & (time < end))
        transactions = transactions.where(wanted)
    tagged = quality.tag_transactions(transactions, dim_customer).withColumn("load_date", F.to_date("extracted_at"))
    tagged = _kept(tagged.repartitionByRange("load_date", "transaction_id"), warehouse, "days")
    days = [row[0] for row in tagged.select("load_date").distinct().orderBy("load_date").collect()]
    for k in range(0, len(days), days_per_commit):
        some = days[k : k + days_per_commit]
        snap = _merge_days(warehouse, snap, tagged.where(F.col("load_date").between(some[0], some[-1])), some)
    return snap.table(AUDIT) if snap.has(AUDIT) else _audit(tagged, tagged.select("transaction_id", F.col("load_date").alias("first_date")))


def _audit(rows: DataFrame, firsts: DataFrame) -> DataFrame:
    """One row per day; ``firsts`` has the first day of every transaction that is valid here."""
    clean = F.col(FAILED).isNull()
    totals = rows.groupBy("load_date").agg(F.sum(COPIES).alias("raw_transactions"), F.count_if(clean).alias("clean_transactions"))
    ids = rows.where(clean).select("load_date", "transaction_id").distinct().join(firsts, "transaction_id")
    new = F.col("load_date") == F.col("first_date")
    ids = ids.groupBy("load_date").agg(F.count_if(new).alias("n_new"), F.count_if(~new).alias("n_corrected"))
    return totals.join(ids, "load_date", "left").select(
        "load_date",
        "raw_transactions",
        "clean_transactions",
        *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_new", "n_corrected")),
        pct_half_up(F.col("clean_transactions"), F.col("raw_transactions")).alias("tx_pass_rate"),
    )


def _merge_days(warehouse: Warehouse, snap: Snapshot, rows: DataFrame, days: list[datetime.date]) -> Snapshot:
    """Merge the tagged rows of some days into the fact, and commit it with their audit rows."""
    versions = quality.fact_rows(rows, "extracted_at", "load_date").groupBy("transaction_id")
    content = F.struct(*schemas.FACT_COLUMNS[1:])
    newest = versions.agg(
        F.max_by(content, "extracted_at").alias("row"), F.max("extracted_at").alias("extracted_at"), F.min("load_date").alias("first_date")
    ).select("transaction_id", "row.*", *VERSION)
    staging = warehouse.begin(snap)
    firsts = newest.select("transaction_id", "first_date")
    if snap.has(FACT):
        coming = broadcast_if_small(newest.select("transaction_id", F.col("extracted_at").alias("new_at")))
        stored = snap.stored(FACT).select("transaction_id", part_of(FACT).alias("part"), *(F.col(c).alias(f"old_{c}") for c in VERSION))
        known = _kept(stored.join(coming, "transaction_id"), warehouse, "known")
        replaced = known.where("new_at > old_extracted_at")
        months = [row[0] for row in replaced.select("part").distinct().collect()]
        if months:
            left = snap.stored(FACT, months).join(replaced.select("transaction_id"), "transaction_id", "left_anti")
            staging.replace_parts(FACT, left, months)
        joined = newest.join(known.drop("part", "new_at"), "transaction_id", "left")
        first = F.least("first_date", "old_first_date")  # skips nulls
        firsts = joined.select("transaction_id", first.alias("first_date"))
        newer = F.col("old_extracted_at").isNull() | (F.col("extracted_at") > F.col("old_extracted_at"))
        newest = joined.where(newer).withColumn("first_date", first).select(newest.columns)
    staging.append(FACT, newest)
    audit = _audit(rows, firsts)
    if snap.has(AUDIT):
        audit = snap.table(AUDIT).where(~F.col("load_date").isin(days)).unionByName(audit)
    staging.write(AUDIT, audit.coalesce(1))
    return staging.commit()


def replay_quarantine(warehouse: Warehouse, customers: DataFrame) -> DataFrame:
    """Readmit transactions that only their customer held back; returns them as fact rows.

    ``customers`` is a corrected customer export.  Quarantined rows that failed T5 are tested against
    the customers that pass its rules.  Those that pass now move to the fact; the fact, the
    quarantines and both dimensions change in one version.  A second replay readmits nothing.
    """
    snap = warehouse.version()
    tagged = quality.tag_customers(customers)
    passing = quality.clean_customers(tagged)
    known = passing.select("customer_id").where("customer_id is not null").distinct().withColumn("_known", F.lit(True))
    held = snap.table("quarantine_transactions", ["T5"])
    tested = _kept(hot_key_join(held, known, "customer_id", "left"), warehouse, "replay")
    readmitted = tested.where("_known").withColumns({"date_id": parse_date_text(F.col("transaction_date")), FAILED: F.lit(None).cast("string")})
    staging = warehouse.begin(snap)
    added = staging.append(FACT, quality.fact_rows(readmitted))
    staging.replace_parts("quarantine_transactions", tested.where("_known is null").select(held.columns), ["T5"])
    staging.write("dim_customer", passing)
    staging.write("quarantine_customers", quality.quarantine(tagged, quality.CUSTOMER_DEDUP, schemas.CUSTOMER_COLUMNS))
    staging.append("dim_date", star.dim_date(added).join(snap.table("dim_date").select("date_id"), "date_id", "left_anti"))
    staging.commit()
    return schemas.conform(added, schemas.FACT_TRANSACTIONS)

"""Hot-key joins equal plain joins; warehouse versions, CSV round trips and JSON records."""

import datetime
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from ledgerline import schemas
from ledgerline.operators import joins, quality, reports
from ledgerline.operators.joins import hot_key_join, hot_keys
from ledgerline.plans import jobs
from ledgerline.sources.warehouse import CommitConflict, Warehouse


def test_hot_key_join_matches_plain_join(spark):
    left = spark.range(2000).select(
        F.when(F.col("id") % 3 == 0, F.lit("HOT")).when(F.col("id") % 17 == 0, F.lit(None)).otherwise(F.format_string("K%d", F.col("id") % 50)).alias("k"),
        F.col("id"),
    )
    right = spark.createDataFrame([("HOT", 1), ("K1", 2), ("K2", 3), ("K2", 4)], "k string, v int")
    assert hot_keys(left, "k", max_hot_keys=4, min_rows=10) == ["HOT"]
    for how in ("inner", "left", "left_semi"):
        split = hot_key_join(left, right, "k", how, keys=["HOT"])
        plain = left.join(right, "k", how).select(*split.columns)
        assert sorted(map(tuple, split.collect()), key=str) == sorted(map(tuple, plain.collect()), key=str)


def test_left_join_spreads_rows_without_a_key(spark):
    left = spark.range(1000).select(F.when(F.col("id") % 10 == 0, F.lit("K")).alias("k"), "id")
    right = spark.createDataFrame([("K", 1), (None, 2)], "k string, v int")
    joined = hot_key_join(left, right.hint("merge"), "k", "left", keys=[])
    rows = joined.collect()
    assert len(rows) == 1000
    assert {(r.k, r.v) for r in rows} == {("K", 1), (None, None)}
    tasks = joined.where("k is null").select(F.spark_partition_id().alias("task")).distinct()
    with_aqe = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # else small partitions are merged
    try:
        assert tasks.count() > 1
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", with_aqe)


def test_warehouse_versions_are_all_or_nothing(spark):
    root = tempfile.mkdtemp(prefix="wh-")
    wh = Warehouse(spark, root)
    first = wh.begin()
    first.write("dim_customer", spark.createDataFrame([("C1", "A", 30, "X", "Loan", 5, 700, "B")], schemas.DIM_CUSTOMER))
    assert wh.manifest() == {}
    first.commit()
    second = wh.begin()
    second.write("dim_customer", spark.createDataFrame([], schemas.DIM_CUSTOMER))
    # Not committed: readers still see the first version.
    assert wh.table("dim_customer").count() == 1
    second.commit()
    assert wh.table("dim_customer").count() == 0


def test_of_two_overlapping_loads_one_is_refused(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    one, two = wh.begin(), wh.begin()
    one.write("a", spark.range(1))
    two.write("b", spark.range(2))
    two.commit()
    with pytest.raises(CommitConflict):
        one.commit()
    assert set(wh.manifest()) == {"b"}
    # Tables made from an older version are refused too, even if the load begins later.
    read = wh.version()
    third = wh.begin()
    third.write("a", spark.range(3))
    third.commit()
    stale = wh.begin(read)
    stale.write("b", spark.range(4))
    with pytest.raises(CommitConflict):
        stale.commit()
    assert (wh.table("a").count(), wh.table("b").count()) == (3, 2)


def test_score_feed_makes_a_new_version_and_can_be_applied_again(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    day, noon = datetime.date(2024, 3, 5), datetime.datetime(2024, 3, 6, 12)
    rows = [(t, "C1", day, "Deposit", 5.0, "B1", 0, -1) for t in ("T1", "T2")]
    staging = wh.begin()
    staging.write("fact_transactions", spark.createDataFrame(rows, schemas.FACT_TRANSACTIONS))
    staging.commit()
    before = wh.version()
    scores = [("T1", 1, "m2", noon), ("T1", 0, "m1", noon - datetime.timedelta(1)), ("T9", 1, "m1", noon)]
    feed = spark.createDataFrame(scores, schemas.FRAUD_SCORES)
    for _ in range(2):
        fact = jobs.apply_score_feed(wh, feed)
        assert {r.transaction_id: r.fraud_predicted for r in fact.collect()} == {"T1": 1, "T2": -1}
    assert {r.fraud_predicted for r in before.table("fact_transactions").collect()} == {-1}


def test_bound_parameters_match_literally(spark):
    root = tempfile.mkdtemp(prefix="wh-")
    wh = Warehouse(spark, root)
    s = wh.begin()
    s.write("fact_transactions", spark.createDataFrame(
        [("T1", "C1", datetime.date(2024, 3, 5), "Deposit", 5.0, "BR-001", 0, -1),
         ("T2", "C1", datetime.date(2024, 3, 5), "Deposit", 5.0, "x' OR '1'='1", 0, -1)], schemas.FACT_TRANSACTIONS))
    s.commit()
    sql = "SELECT * FROM fact_transactions WHERE branch_id = :b"
    assert wh.version().query(sql, {"b": "x' OR '1'='1"}).count() == 1
    assert wh.version().query(sql, {"b": None}).count() == 0


def test_refused_load_leaves_its_rejected_rows_and_no_tables(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    # Made up for the test: one customer id with two cities, and one customer who is too young.
    people = [("C1", "A", 30, "X"), ("C1", "A", 30, "Y"), ("C2", "B", 17, "X")]
    customers = spark.createDataFrame([(*p, "Loan", 5, 700, "B1") for p in people], schemas.RAW_CUSTOMERS)
    noon = datetime.datetime(2024, 3, 6, 12)
    rows = [(f"T{k}", "C1", "2024-03-05", "Deposit", a, "B1", 0, noon) for k, a in enumerate((5.0, -1.0))]
    transactions = spark.createDataFrame(rows, schemas.RAW_TRANSACTIONS)
    history = spark.createDataFrame([], schemas.GOVERNANCE_AUDIT)
    run_ts = F.lit(noon).cast("timestamp_ntz")
    result = jobs.govern(spark, wh, customers, transactions, history, 1, run_ts)
    assert not result.ok and wh.manifest() == {}
    assert [r.customer_id for r in spark.read.parquet(f"{result.report_folder}/quarantine_customers").collect()] == ["C2"]
    assert [r.transaction_id for r in spark.read.parquet(f"{result.report_folder}/quarantine_transactions").collect()] == ["T1"]


def test_transactions_are_dealt_once_for_copies_and_customers(spark):
    from ledgerline import schemas
    from ledgerline.operators import quality

    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        # Made up for the test: copies of a hot customer's rows, and rows without a customer.
        rows = [(f"T{k % 50}", ["A", "B", None][k % 3], "2024-01-05", "Deposit", 1.0, "B1", 0, None) for k in range(300)]
        customers = spark.createDataFrame([("A",), ("A",)], "customer_id string")
        tagged = quality.tag_transactions(spark.createDataFrame(rows, schemas.RAW_TRANSACTIONS), customers, hot=["A"])
        moves = [line for line in tagged._jdf.queryExecution().executedPlan().toString().splitlines() if "Exchange hash" in line]
        assert len(moves) == 3, moves  # the transactions once; customer ids to make them distinct, and for the join
        found = {(r.transaction_id, r.customer_id): (r[quality.COPIES], r[quality.FAILED]) for r in tagged.collect()}
        assert len(found) == tagged.count() == 150
        assert all(n == 2 and failed == (None if customer == "A" else "T5") for (_, customer), (n, failed) in found.items())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_tables_are_stored_in_small_files(spark, tmp_path):
    staging = Warehouse(spark, f"{tmp_path}/warehouse").begin()
    stored = staging.write("numbers", spark.range(3))
    assert stored.count() == 3 and all(".zstd." in path for path in stored.inputFiles())


def test_large_tables_are_dealt_by_their_rows(spark, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 25)
    seen = datetime.datetime(2024, 1, 1)
    rows = [
        (f"T{k // 2}", "A", "2024-1-5", "deposit", float(k), "B1", 0, seen + datetime.timedelta(k % 2)) for k in range(4000)
    ]
    transactions = spark.createDataFrame(rows, schemas.RAW_TRANSACTIONS)
    found = reports.resend_corrections(transactions)
    assert found.count() == 2000
    assert found.rdd.getNumPartitions() == 160
    customers = spark.createDataFrame([("A",)], "customer_id string")
    tagged = quality.tag_transactions(transactions, customers, hot=[], rows=4000)
    assert tagged.where("_known_customer").count() == 4000
    assert tagged.rdd.getNumPartitions() == 160

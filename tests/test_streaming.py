"""The streaming cleanse on hand-made files: copies split across files, a restart, late rows."""

import datetime
import os
import tempfile

from pyspark.sql import functions as F

from ledgerline import schemas
from ledgerline.streaming import jobs as streaming


def _rows(day, n, start=0):
    t = datetime.datetime(2024, 3, day, 12, 0, 0)
    return [(f"X{start + i:04d}", "C1", "2024-01-15" if i == 0 else "2024-03-01", "Deposit", 10.0 + i, "B1", 0, t) for i in range(n)]


def test_stream_dedups_across_files_and_survives_restart(spark):
    folder = tempfile.mkdtemp(prefix="stream-")
    landing, out = os.path.join(folder, "landing"), os.path.join(folder, "out")
    customers = spark.createDataFrame([("C1", "A", 30, "X", "Loan", 5, 700, "B")], schemas.DIM_CUSTOMER)
    first = _rows(1, 3)
    # The last row of the first file is copied into the second file, with the same extracted_at.
    second = [first[-1]] + _rows(2, 2, start=10)
    spark.createDataFrame(first, schemas.RAW_TRANSACTIONS).coalesce(1).write.parquet(os.path.join(landing, "p0"))
    streaming.run_transaction_stream(spark, f"{landing}/*/*.parquet", customers, out)
    spark.createDataFrame(second, schemas.RAW_TRANSACTIONS).coalesce(1).write.parquet(os.path.join(landing, "p1"))
    # A second run resumes from the checkpoint and only reads the new file.
    streaming.run_transaction_stream(spark, f"{landing}/*/*.parquet", customers, out)
    fact = streaming.stream_fact(spark, out)
    assert fact.count() == 5
    funnel = {r.rule_id: r.n_affected for r in streaming.stream_funnel(spark, out).collect()}
    assert funnel == {"T1": 1, "T2": 0, "T3": 0, "T4": 0, "T5": 0}
    # The January rows arrived in March and still count in January.
    months = {r.month_label for r in streaming.stream_monthly_volume(spark, out).collect()}
    assert months == {"2024-01", "2024-03"}
    changed = [{r.month_label: r.deposits for r in streaming.changed_months(spark, out, k).collect()} for k in (0, 1)]
    assert changed == [{"2024-01": 10.0, "2024-03": 23.0}, {"2024-01": 20.0, "2024-03": 34.0}]
    # A file with rows of one month emits that month alone.
    late = [("X0050", "C1", "2024-01-20", "Withdrawal", 5.5, "B1", 0, datetime.datetime(2024, 5, 1))]
    spark.createDataFrame(late, schemas.RAW_TRANSACTIONS).coalesce(1).write.parquet(os.path.join(landing, "p2"))
    streaming.run_transaction_stream(spark, f"{landing}/*/*.parquet", customers, out)
    assert [tuple(r) for r in streaming.changed_months(spark, out, 2).collect()] == [("2024-01", 20.0, 5.5)]


def test_files_weeks_late_reach_the_fact_and_only_copies_count_as_such(spark):
    folder = tempfile.mkdtemp(prefix="stream-")
    landing, out = os.path.join(folder, "landing"), os.path.join(folder, "out")
    customers = spark.createDataFrame([("C1", "A", 30, "X", "Loan", 5, 700, "B")], schemas.DIM_CUSTOMER)
    newest, late = _rows(28, 2), _rows(1, 4, start=20)
    # Made up for the test: a copy with missing fields, and a corrected amount under the same id.
    bare = ("X0099", None, None, None, None, None, 0, late[0][-1])
    corrected = (*late[1][:4], 99.0, *late[1][5:])
    files = [newest, [*late, late[0], bare], [bare, corrected, late[2], newest[0]]]
    for k, rows in enumerate(files):
        spark.createDataFrame(rows, schemas.RAW_TRANSACTIONS).coalesce(1).write.parquet(os.path.join(landing, f"p{k}"))
        streaming.run_transaction_stream(spark, f"{landing}/*/*.parquet", customers, out)
    kept = sorted((r.transaction_id, r.amount) for r in streaming.stream_fact(spark, out).collect())
    assert kept == sorted((r[0], r[4]) for r in [*newest, *late, corrected])
    funnel = {r.rule_id: r.n_affected for r in streaming.stream_funnel(spark, out).collect()}
    assert funnel == {"T1": 4, "T2": 1, "T3": 0, "T4": 0, "T5": 0}

"""Jobs that change a stored warehouse: restarts, corrections and readmissions, on rows made up here."""

import datetime
import hashlib
import hmac
import tempfile

import pytest
from pyspark.sql import functions as F

from ledgerline import schemas
from ledgerline.operators import labelling, masking
from ledgerline.operators.velocity import customer_velocity
from ledgerline.plans import incremental, jobs
from ledgerline.sources.warehouse import Warehouse

NOON = datetime.datetime(2024, 3, 1, 12)


def person(customer_id, age=30, name="A"):
    return (customer_id, name, age, "X", "Loan", 500, 700, "B1")


def sent(transaction_id, day, amount, customer_id="C1", date="2024-02-10"):
    """A transaction extracted ``day`` days after the first one."""
    return (transaction_id, customer_id, date, "Deposit", amount, "B1", 0, NOON + datetime.timedelta(day))


def export(spark, rows):
    return spark.createDataFrame(rows, schemas.RAW_TRANSACTIONS)


def new_warehouse(spark):
    return Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))


def amounts(warehouse):
    return {r.transaction_id: r.amount for r in warehouse.table("fact_transactions").collect()}


def test_days_are_merged_once_and_a_restart_goes_on(spark, monkeypatch):
    customers = spark.createDataFrame([person("C1")], schemas.DIM_CUSTOMER)
    rows = [
        sent("T1", 0, 10.0), sent("T1", 0, 10.0), sent("T2", 0, 20.0, date="2024-01-05"), sent("T3", 0, -1.0),
        sent("T1", 1, 11.0), sent("T3", 1, 30.0), sent("T4", 1, 5.0, customer_id="nobody"),
        sent("T2", 3, 21.0, date="2024-01-05"), sent("T1", 3, 0.0), sent("T5", 3, 50.0), sent("T5", 3, 50.0),
    ]
    wh = new_warehouse(spark)
    merge, calls = incremental._merge_days, []

    def stops(*args):
        calls.append(args[-1])
        if len(calls) == 2:
            raise RuntimeError("stopped")
        return merge(*args)

    monkeypatch.setattr(incremental, "_merge_days", stops)
    with pytest.raises(RuntimeError):
        incremental.load_days(wh, export(spark, rows), customers)
    assert amounts(wh) == {"T1": 10.0, "T2": 20.0}
    january = wh.manifest()["fact_transactions"]["2024-01"]
    found = incremental.load_days(wh, export(spark, rows), customers)
    assert [d[0].day for d in calls] == [1, 2, 2, 4]
    first = NOON.date()
    expected = [
        (first, 4, 2, 2, 0, 50.0),
        (first + datetime.timedelta(1), 3, 2, 1, 1, 66.67),
        (first + datetime.timedelta(3), 4, 2, 1, 1, 50.0),
    ]
    assert sorted(map(tuple, found.collect())) == expected
    latest = {"T1": 11.0, "T2": 21.0, "T3": 30.0, "T5": 50.0}
    assert amounts(wh) == latest
    assert wh.manifest()["fact_transactions"]["2024-01"] != january  # T2 was corrected there on the last day
    # Loading a day again, or all days in one version, gives the same.
    again = incremental.load_days(wh, export(spark, rows), customers, again=[first, first + datetime.timedelta(1)])
    assert sorted(map(tuple, again.collect())) == expected and amounts(wh) == latest
    at_once = new_warehouse(spark)
    found = incremental.load_days(at_once, export(spark, rows), customers, days_per_commit=10)
    assert sorted(map(tuple, found.collect())) == expected and amounts(at_once) == latest


def test_a_day_leaves_months_alone_in_which_nothing_changes(spark):
    customers = spark.createDataFrame([person("C1")], schemas.DIM_CUSTOMER)
    wh = new_warehouse(spark)
    incremental.load_days(wh, export(spark, [sent("T1", 0, 1.0), sent("T2", 0, 2.0, date="2024-01-05")]), customers)
    before = wh.manifest()["fact_transactions"]
    incremental.load_days(wh, export(spark, [sent("T2", 1, 3.0, date="2024-01-05"), sent("T3", 1, 1.0)]), customers)
    after = wh.manifest()["fact_transactions"]
    assert before["2024-02"][0] in after["2024-02"] and before["2024-01"][0] not in after["2024-01"]
    plan = wh.version().table("fact_transactions", ["2024-01"])
    assert [r.transaction_id for r in plan.collect()] == ["T2"]
    assert all("2024-01" in f for f in plan.inputFiles())


def test_export_without_rows_gives_no_days(spark):
    wh = new_warehouse(spark)
    customers = spark.createDataFrame([], schemas.DIM_CUSTOMER)
    assert incremental.load_days(wh, export(spark, []), customers).count() == 0
    assert wh.manifest() == {}


def govern(spark, wh, customers, transactions, resolve=False, run_id=1):
    people = spark.createDataFrame(customers, schemas.RAW_CUSTOMERS)
    history = spark.createDataFrame([], schemas.GOVERNANCE_AUDIT)
    return jobs.govern(spark, wh, people, export(spark, transactions), history, run_id, F.lit(NOON).cast("timestamp_ntz"), resolve)


def test_repeated_keys_are_settled_with_a_reason(spark):
    people = [person("C1"), person("C2"), (*person("C2")[:3], "Y", *person("C2")[4:]), person("C3", name=None), person("C4", age=5)]
    rows = [
        sent("T1", 0, 10.0), sent("T1", 1, 12.0), sent("T1", 2, -5.0), sent("T2", 0, 1.0, customer_id="C2"),
        sent("T3", 0, 1.0, customer_id="C3"), sent("T4", 0, 3.0), sent("T4", 1, float("inf")), sent("T4", 1, float("inf")),
    ]
    wh = new_warehouse(spark)
    assert not govern(spark, wh, people, rows).ok and wh.manifest() == {}
    for _ in range(2):
        result = govern(spark, wh, people, rows, resolve=True)
        assert result.ok and amounts(wh) == {"T1": 12.0, "T4": 3.0}
        reasons = [(r.transaction_id, r.amount, r.failed_rule) for r in wh.table("quarantine_transactions").collect()]
        assert sorted(reasons) == sorted(
            [("T1", 10.0, "T7"), ("T1", -5.0, "T3"), ("T2", 1.0, "T5"), ("T3", 1.0, "T5"), ("T4", float("inf"), "T1"), ("T4", float("inf"), "T6")]
        )
        held = sorted((r.customer_id, r.failed_rule) for r in wh.table("quarantine_customers").collect())
        assert held == [("C2", "C6"), ("C2", "C6"), ("C3", "C5"), ("C4", "C2")]
        assert [r.clean_transactions for r in wh.table("governance_audit").collect()] == [2]


def test_replay_moves_rows_once(spark):
    people = [person("C1"), person("C2", age=999)]
    rows = [sent("T1", 0, 1.0), sent("T2", 0, 2.0, customer_id="C2", date="2024-01- 5"), sent("T3", 0, 3.0, customer_id="nobody"), sent("T4", 0, -1.0)]
    wh = new_warehouse(spark)
    assert govern(spark, wh, people, rows + rows[1:2]).ok
    corrected = spark.createDataFrame([person("C1"), person("C2"), person("C2")], schemas.RAW_CUSTOMERS)
    added = incremental.replay_quarantine(wh, corrected).collect()
    assert [(r.transaction_id, r.date_id) for r in added] == [("T2", datetime.date(2024, 1, 5))]
    for _ in range(2):
        assert amounts(wh) == {"T1": 1.0, "T2": 2.0}
        left = sorted((r.transaction_id, r.failed_rule) for r in wh.table("quarantine_transactions").collect())
        assert left == [("T2", "T1"), ("T3", "T5"), ("T4", "T3")]
        assert wh.table("dim_date").count() == 2 and wh.table("dim_customer").count() == 2
        assert incremental.replay_quarantine(wh, corrected).count() == 0


def test_nightly_chain_goes_on_with_the_failed_stage(spark, monkeypatch):
    ran = []

    def stage(name, fails=False):
        def run(*args):
            ran.append(name)
            if fails:
                raise OSError(name)
            return jobs.GovernResult(True, None, None, "")

        return run

    wh = new_warehouse(spark)
    call = lambda run_id: jobs.nightly(spark, wh, None, None, None, run_id, None)
    monkeypatch.setattr(jobs, "govern", stage("govern"))
    monkeypatch.setattr(jobs, "report", stage("report"))
    monkeypatch.setattr(jobs, "score", stage("score", fails=True))
    with pytest.raises(OSError):
        call(7)
    monkeypatch.setattr(jobs, "score", stage("score"))
    call(7)
    assert ran == ["govern", "score", "score", "report"]
    call(8)
    assert ran[4:] == ["govern", "score", "report"]


def test_velocity_counts_the_week_up_to_a_transaction(spark):
    days = {"C1": [1, 1, 7, 8, 20], "C2": [3]}
    rows = [
        (f"T{c}{k}", c, datetime.date(2024, 1, day), "Deposit", 0.1 * (k + 1), "B1", 0, -1) for c, ds in days.items() for k, day in enumerate(ds)
    ]
    found = customer_velocity(spark.createDataFrame(rows, schemas.FACT_TRANSACTIONS)).collect()
    got = {r.transaction_id: (r.n_recent, r.recent_amount, r.days_since_previous) for r in found}
    assert got == {"TC10": (2, 0.3, None), "TC11": (2, 0.3, None), "TC12": (3, 0.6, 6), "TC13": (2, 0.7, 1), "TC14": (1, 0.5, 12), "TC20": (1, 0.1, None)}


def test_tokens_are_keyed_hashes(spark):
    ids = ["CUST1", "", "é", None, "CUST1"]
    df = spark.createDataFrame([(i, k) for k, i in enumerate(ids)], "customer_id string, k int")
    found = masking.with_tokens(df, "customer_id", "made-up secret", "token")
    assert found.columns == ["token", "k"]
    assert "made-up" not in found._jdf.queryExecution().toString()
    key = hashlib.sha256(b"made-up secret").digest()
    expected = [hmac.new(key, b"\0" if i is None else b"\1" + i.encode(), "sha256").hexdigest() for i in ids]
    assert [r.token for r in found.orderBy("k").collect()] == expected
    other = masking.with_tokens(df, "customer_id", "another made-up secret", "token")
    assert not {r.token for r in other.collect()} & set(expected)


def test_label_noise_only_adds_labels_and_follows_ids(spark):
    df = spark.range(20_000).select(F.concat(F.lit("T"), F.col("id") % 10_000).alias("id"), (F.col("id") % 50 == 0).cast("int").alias("label"))
    found = labelling.label_baseline_noise(df, "id", "label", rate=0.03).select("id", "label", "noisy_label").collect()
    assert all(r.noisy_label >= r.label for r in found)
    flipped = {r.id for r in found if not r.label and r.noisy_label}
    assert all(r.noisy_label for r in found if r.id in flipped)
    assert 0.02 < len(flipped) / 9_800 < 0.04

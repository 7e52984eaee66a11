"""The ordered rules on hand-written rows, including every boundary and missing-value case."""

import datetime

from pyspark.sql import functions as F

from ledgerline import schemas
from ledgerline.operators import predictions, quality, reports
from ledgerline.plans.cleanse import cleanse

CUSTOMERS = [
    ("C01", "A", 18, "Pune", "Savings", 59, 300, "B1"),
    ("C01", "A", 18, "Pune", "Savings", 59, 300, "B1"),
    ("C02", "B", 100, "", "Loan", 60, 499, "B1"),
    ("C03", "C", 17, "", "Savings", 10, 600, "B1"),
    ("C04", "D", 101, "Pune", "Savings", 10, 299, "B1"),
    ("C05", "E", None, "Pune", "Savings", 10, 600, "B1"),
    ("C06", "F", 30, None, "Current", 10, 901, "B2"),
    ("C07", "G", 30, "Pune", "Current", 10, None, "B2"),
    ("C08", "H", 30, "Pune", "Current", 10, 500, "B2"),
    ("C09", "I", 30, " ", "Savings", 10, 649, "B2"),
    ("C10", "J", 30, "Pune", "Savings", 10, 650, "B2"),
    ("C11", "K", 30, "Pune", "Loan", 10, 749, "B2"),
    ("C12", "L", 30, "Pune", "Loan", 10, 750, "B2"),
    ("C13", "M", 30, "Pune", "Savings", 10, 900, "B2"),
]

T0 = datetime.datetime(2024, 7, 1, 0, 0, 0)
TRANSACTIONS = [
    ("X01", "C01", "2024-01-05", "Deposit", 100000.00, "B1", 0, T0),
    ("X01", "C01", "2024-01-05", "Deposit", 100000.00, "B1", 0, T0),
    ("X02", "C01", "2024-01-05", "Deposit", 100000.01, "B1", 0, T0),
    ("X03", "C01", "2024-02-29", "Transfer", 150000.01, "B1", 1, T0),
    ("X04", "C02", "2024-02-29", "Transfer", 200000.00, "B2", 0, T0),
    ("X05", "C02", "2024-03-31", "Deposit", 200000.01, "B2", 1, T0),
    ("X06", "C02", "2024-04-01", "Withdrawal", 10.00, "B2", 1, T0),
    ("X07", "C01", "00/00/0000", "Deposit", None, "B1", 0, T0),
    ("X08", "C01", "2024-01-05", "Deposit", float("nan"), "B1", 0, T0),
    ("X09", "C01", "2024-01-05", "Deposit", 0.0, "B1", 0, T0),
    ("X10", "C99", "2024-01-05", "Deposit", -5.00, "B1", 0, T0),
    ("X11", "C01", "2023-02-29", "Deposit", 5.00, "B1", 0, T0),
    ("X12", "C01", "", "Deposit", 5.00, "B1", 0, T0),
    ("X13", "C03", "2024-01-05", "Deposit", 5.00, "B1", 0, T0),
    ("X14", "C99", "2024-01-05", "Deposit", 5.00, "B1", 0, T0),
    ("X15", "C01", "2024-1-5", "Withdrawal", 7.50, "B1", 0, T0),
]


def _frames(spark):
    c = spark.createDataFrame(CUSTOMERS, schemas.RAW_CUSTOMERS)
    t = spark.createDataFrame(TRANSACTIONS, schemas.RAW_TRANSACTIONS)
    return c, t


def test_customer_funnel_charges_each_row_to_its_first_rule(spark):
    c, _ = _frames(spark)
    tagged = quality.tag_customers(c)
    funnel = {r.rule_id: r.n_affected for r in quality.rule_funnel(tagged, quality.CUSTOMER_DEDUP, quality.customer_rules()).collect()}
    # C06 has a null city and an invalid score: C3 fills it, then C4 rejects it.
    assert funnel == {"C1": 1, "C2": 3, "C3": 2, "C4": 2}
    kept = quality.clean_customers(tagged)
    assert kept.count() == 8
    cities = {r.customer_id: r.city for r in kept.collect()}
    assert cities["C02"] == "Unknown" and cities["C09"] == " "


def test_quarantine_plus_kept_is_the_input(spark):
    c, _ = _frames(spark)
    tagged = quality.tag_customers(c)
    q = quality.quarantine(tagged, quality.CUSTOMER_DEDUP, schemas.CUSTOMER_COLUMNS)
    assert q.count() + quality.clean_customers(tagged).count() == len(CUSTOMERS)
    assert sorted(r.failed_rule for r in q.collect()) == ["C1", "C2", "C2", "C2", "C4", "C4"]


def test_transaction_rules_and_fact(spark):
    c, t = _frames(spark)
    cl = cleanse(c, t, hot=[])
    funnel = {r.rule_id: r.n_affected for r in quality.rule_funnel(cl.tagged_transactions, quality.TRANSACTION_DEDUP, quality.transaction_rules()).collect()}
    assert funnel == {"T1": 1, "T2": 2, "T3": 2, "T4": 2, "T5": 2}
    fact = cl.fact.collect()
    assert sorted(r.transaction_id for r in fact) == ["X01", "X02", "X03", "X04", "X05", "X06", "X15"]
    x15 = [r for r in fact if r.transaction_id == "X15"][0]
    assert x15.date_id == datetime.date(2024, 1, 5) and x15.fraud_predicted == -1
    assert cl.dim_date.count() == 4


def test_date_text_rule(spark):
    from ledgerline.functions.dates import parse_date_text

    good = ["2024-1-5", "2024-01- 5", "2024-02-29", "9999-12-31"]
    bad = ["2024-02-30", "2024-13-01", "24-01-05", "2024", "2024-001-05", "0000-01-01", "+12345-01-01",
           "2024-01-05 10:00:00", " 2024-01-05", "2024-01-05 ", "2024/03/15", "15-03-2024", "", None, "2024-01-05\n"]
    df = spark.createDataFrame([(v,) for v in good + bad], "s string")
    parsed = {r.s: r.d for r in df.select("s", parse_date_text(F.col("s")).alias("d")).collect()}
    assert all(parsed[v] is not None for v in good)
    assert all(parsed[v] is None for v in bad)


def test_reports_on_edge_rows(spark):
    c, t = _frames(spark)
    cl = cleanse(c, t, hot=[])
    volume = [tuple(r) for r in reports.monthly_volume(cl.fact).collect()]
    assert volume == [("2024-01", 200000.01, 7.5), ("2024-02", 0.0, 0.0), ("2024-03", 200000.01, 0.0), ("2024-04", 0.0, 10.0)]
    top = [tuple(r) for r in reports.top_branches(cl.fact).collect()]
    assert top == [("B2", 3, 400010.01), ("B1", 4, 350007.52)]
    # Nothing is scored yet.
    assert [tuple(r) for r in reports.fraud_stats(cl.fact).collect()] == [(None, None, 0, None)]
    assert reports.fraud_by_type(cl.fact).count() == 0
    bands = [tuple(r) for r in reports.credit_distribution(quality.clean_customers(cl.tagged_customers)).collect()]
    assert [b for b, _ in bands] == ["Poor (300–499)", "Fair (500–649)", "Good (650–749)", "Excellent (750–900)"]
    assert all(n == 2 for _, n in bands)


def test_write_back_latest_score_wins_and_is_idempotent(spark):
    c, t = _frames(spark)
    fact = cleanse(c, t, hot=[]).fact
    scores = spark.createDataFrame(
        [
            ("X01", 1, "m1", datetime.datetime(2024, 7, 2)),
            ("X01", 0, "m2", datetime.datetime(2024, 7, 3)),
            ("X01", None, "m3", datetime.datetime(2024, 7, 4)),
            ("X02", 1, "m1", datetime.datetime(2024, 7, 2)),
            ("X02", 1, "m1", datetime.datetime(2024, 7, 2)),
            ("ZZZ", 1, "m1", datetime.datetime(2024, 7, 2)),
        ],
        schemas.FRAUD_SCORES,
    )
    once = predictions.write_back_predictions(fact, scores)
    got = {r.transaction_id: r.fraud_predicted for r in once.collect()}
    assert got["X01"] == 0 and got["X02"] == 1 and got["X03"] == -1
    twice = predictions.write_back_predictions(once, scores)
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))
    assert once.count() == fact.count()

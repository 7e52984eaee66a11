"""The fraud desk's list, on rows made up here."""

import datetime

from ledgerline import schemas
from ledgerline.plans import standard

NOON = datetime.datetime(2024, 3, 1, 12)
LATER = NOON + datetime.timedelta(days=1)


def sent(transaction_id, amount, at=NOON):
    return (transaction_id, "C1", "2024-02-10", "Deposit", amount, "B1", 0, at)


def test_only_flagged_transactions_are_cleansed(spark, monkeypatch, tmp_path):
    tables = {
        "bank_customers": ([("C1", "A", 30, "X", "Savings", 500, 700, "B1")], schemas.RAW_CUSTOMERS),
        "bank_transactions": (
            [sent("flagged", 250_000.0), sent("flagged", 250_000.0), sent("flagged", 10.0, LATER)]
            + [sent("flagged", -1.0), sent("cleared", 20.0), sent("unscored", 30.0)],
            schemas.RAW_TRANSACTIONS,
        ),
        "fraud_scores": (
            [("flagged", 0, "m1", NOON), ("flagged", 1, "m2", LATER), ("cleared", 1, "m1", NOON), ("cleared", 0, "m2", LATER)],
            schemas.FRAUD_SCORES,
        ),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    given, cleanse = [], standard.cleanse

    def noting(customers, transactions, **options):
        given.append(transactions)
        return cleanse(customers, transactions, **options)

    monkeypatch.setattr(standard, "cleanse", noting)
    listed = standard.fraud_review_queue(spark, str(tmp_path)).collect()
    assert [(r.transaction_id, r.amount, r.rule2, r.customer_flags) for r in listed] == [
        ("flagged", 250_000.0, True, 2),
        ("flagged", 10.0, False, 2),
    ]
    assert [r.transaction_id for r in given[0].collect()] == ["flagged"] * 4

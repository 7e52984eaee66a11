"""Every job with reference SQL returns the same rows as DuckDB running that SQL."""

import pytest

import oracle
from ledgerline.plans import reference_sql, standard


@pytest.mark.parametrize("name", sorted(reference_sql.BY_JOB))
def test_job_matches_reference_sql(spark, name):
    folder = oracle.data_dir("sf0.001")
    oracle.compare(getattr(standard, name)(spark, folder), folder, reference_sql.BY_JOB[name])


@pytest.mark.parametrize("name", ["fact_transactions", "transaction_rule_funnel", "quarantine_transactions", "monthly_volume", "write_back_predictions"])
def test_job_matches_reference_sql_at_larger_scale(spark, name):
    folder = oracle.data_dir("sf0.01")
    oracle.compare(getattr(standard, name)(spark, folder), folder, reference_sql.BY_JOB[name])

"""Ready-made jobs over a folder of raw exports.

Each function takes a ``SparkSession`` and the folder that holds ``bank_customers``,
``bank_transactions``, ``fraud_scores`` and ``audit_runs`` as Parquet tables, and returns
a DataFrame.  They are the everyday entry points for analysts; the operators they combine
live in :mod:`ledgerline.operators`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import schemas
from ledgerline.operators import audit, injection, labelling, model, predictions, profiling, quality, reports, sampling, star, velocity
from ledgerline.plans import incremental, jobs, modelling
from ledgerline.session import cut_lineage, run_folder
from ledgerline.sources import files
from ledgerline.sources.warehouse import Warehouse
from ledgerline.plans.cleanse import Cleansed, cleanse
from ledgerline.sources.tables import read_table

CUSTOMERS = "bank_customers"
TRANSACTIONS = "bank_transactions"
SCORES = "fraud_scores"
AUDIT = "audit_runs"


def _raw(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, CUSTOMERS), read_table(spark, folder, TRANSACTIONS)


def cleansed(spark: SparkSession, folder: str) -> Cleansed:
    customers, transactions = _raw(spark, folder)
    return cleanse(customers, transactions)


def fact_with_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The fact rows with ``fraud_predicted`` filled from the score feed."""
    return predictions.write_back_predictions(cleansed(spark, folder).fact, read_table(spark, folder, SCORES))


# --- profiling ----------------------------------------------------------------------------


def profile_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    customers, transactions = _raw(spark, folder)
    return profiling.row_counts({CUSTOMERS: customers, TRANSACTIONS: transactions})


def profile_missing_cells(spark: SparkSession, folder: str) -> DataFrame:
    customers, transactions = _raw(spark, folder)
    return profiling.missing_cells_of({CUSTOMERS: customers, TRANSACTIONS: transactions})


def profile_duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    customers, transactions = _raw(spark, folder)
    return profiling.duplicate_rows_of({CUSTOMERS: customers, TRANSACTIONS: transactions})


def label_prevalence(spark: SparkSession, folder: str) -> DataFrame:
    c = cleansed(spark, folder)
    return profiling.label_prevalence(c.raw_transactions, "raw").unionByName(
        profiling.label_prevalence(c.fact, "clean")
    )


def data_quality_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    c = cleansed(spark, folder)
    loaded_c = c.customer_counts().select(F.col("n_output").alias("n_loaded"))
    loaded_t = c.transaction_counts().select(F.col("n_output").alias("n_loaded"))
    return profiling.scorecard_row("customers", c.raw_customers, loaded_c).unionByName(
        profiling.scorecard_row("transactions", c.raw_transactions, loaded_t)
    )


# --- single rules, each applied alone -----------------------------------------------------


def dedup_customers(spark: SparkSession, folder: str) -> DataFrame:
    return quality.dedup_rows(read_table(spark, folder, CUSTOMERS))


def reject_invalid_age(spark: SparkSession, folder: str) -> DataFrame:
    return quality.keep_in_range(read_table(spark, folder, CUSTOMERS), "age", 18, 100)


def fill_missing_city(spark: SparkSession, folder: str) -> DataFrame:
    return quality.fill_missing(read_table(spark, folder, CUSTOMERS), "city", "Unknown")


def reject_invalid_score(spark: SparkSession, folder: str) -> DataFrame:
    return quality.keep_in_range(read_table(spark, folder, CUSTOMERS), "credit_score", 300, 900)


def dedup_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return quality.dedup_rows(read_table(spark, folder, TRANSACTIONS))


def reject_null_amount(spark: SparkSession, folder: str) -> DataFrame:
    return quality.drop_missing_amount(read_table(spark, folder, TRANSACTIONS))


def reject_nonpositive_amount(spark: SparkSession, folder: str) -> DataFrame:
    return quality.keep_positive(read_table(spark, folder, TRANSACTIONS))


def reject_malformed_date(spark: SparkSession, folder: str) -> DataFrame:
    return quality.keep_valid_dates(read_table(spark, folder, TRANSACTIONS))


def reject_orphan_transactions(spark: SparkSession, folder: str) -> DataFrame:
    c = cleansed(spark, folder)
    return quality.keep_known_keys(c.raw_transactions, c.dim_customer, "customer_id", hot=c.hot_customers)


# --- rule lists ---------------------------------------------------------------------------


def customer_rule_funnel(spark: SparkSession, folder: str) -> DataFrame:
    tagged = quality.tag_customers(read_table(spark, folder, CUSTOMERS))
    return quality.rule_funnel(tagged, quality.CUSTOMER_DEDUP, quality.customer_rules())


def transaction_rule_funnel(spark: SparkSession, folder: str) -> DataFrame:
    c = cleansed(spark, folder)
    return quality.rule_funnel(c.tagged_transactions, quality.TRANSACTION_DEDUP, quality.transaction_rules())


def quarantine_customers(spark: SparkSession, folder: str) -> DataFrame:
    tagged = quality.tag_customers(read_table(spark, folder, CUSTOMERS))
    return quality.quarantine(tagged, quality.CUSTOMER_DEDUP, schemas.CUSTOMER_COLUMNS)


def quarantine_transactions(spark: SparkSession, folder: str) -> DataFrame:
    c = cleansed(spark, folder)
    return quality.quarantine(c.tagged_transactions, quality.TRANSACTION_DEDUP, schemas.TRANSACTION_COLUMNS)


def pass_rate_summary(spark: SparkSession, folder: str) -> DataFrame:
    c = cleansed(spark, folder)
    return quality.pass_rate_row("customers", c.customer_counts()).unionByName(
        quality.pass_rate_row("transactions", c.transaction_counts())
    )


def check_constraints(spark: SparkSession, folder: str) -> DataFrame:
    c = cleansed(spark, folder)
    return quality.check_constraints(c.dim_customer, c.fact)


# --- star schema --------------------------------------------------------------------------


def dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    return quality.clean_customers(quality.tag_customers(read_table(spark, folder, CUSTOMERS)))


def fact_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return cleansed(spark, folder).fact


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    return cleansed(spark, folder).dim_date


def feature_join(spark: SparkSession, folder: str) -> DataFrame:
    c = cleansed(spark, folder)
    return star.feature_join(c.fact, c.dim_customer, c.dim_date, hot=c.hot_customers)


def audit_record(spark: SparkSession, folder: str, run_id: int | None = None, run_ts=None) -> DataFrame:
    """The run history with this run's audit row appended (same run id replaced).

    ``run_id`` defaults to one more than the largest in the history; ``run_ts`` to the
    latest ``extracted_at`` of the transaction export, the moment the export was cut.
    """
    c = cleansed(spark, folder)
    history = read_table(spark, folder, AUDIT)
    rid = history.agg(audit.next_run_id(history).alias("r")).first()["r"] if run_id is None else run_id
    if run_ts is None:
        ts = c.raw_transactions.agg(F.max("extracted_at").alias("t")).first()["t"]
        run_ts = F.lit(ts).cast("timestamp_ntz")
    elif not isinstance(run_ts, F.Column):
        run_ts = F.lit(run_ts).cast("timestamp_ntz")
    row = audit.audit_row(spark, rid, run_ts, c.customer_counts(), c.transaction_counts())
    return audit.append_run(history, row)


# --- reports ------------------------------------------------------------------------------


def latest_audit(spark: SparkSession, folder: str) -> DataFrame:
    return audit.latest_run(read_table(spark, folder, AUDIT))


def monthly_volume(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_volume(cleansed(spark, folder).fact)


def account_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return reports.account_distribution(dim_customer(spark, folder))


def top_branches(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_branches(cleansed(spark, folder).fact, 10)


def branch_month_profile(spark: SparkSession, folder: str) -> DataFrame:
    return reports.branch_month_profile(cleansed(spark, folder).fact)


def customer_velocity(spark: SparkSession, folder: str, days: int = 7) -> DataFrame:
    return velocity.customer_velocity(cleansed(spark, folder).fact, days)


def model_upgrade_review(spark: SparkSession, folder: str) -> DataFrame:
    return predictions.upgrade_review(read_table(spark, folder, SCORES), read_table(spark, folder, TRANSACTIONS))


def fraud_review_queue(spark: SparkSession, folder: str) -> DataFrame:
    """The flagged transactions with their rules.

    All copies of a row have one ``transaction_id``, so the rules need only the rows of flagged
    transactions.  These few are stored, and so is the list, which is read twice.
    """
    customers, transactions = _raw(spark, folder)
    flags = cut_lineage(predictions.latest_flags(read_table(spark, folder, SCORES)))
    suspect = transactions.join(flags, "transaction_id", "left_semi").select(transactions.columns)
    c = cleanse(customers, cut_lineage(suspect))
    scored = predictions.write_back_predictions(c.fact, flags).where("fraud_predicted = 1")
    return reports.review_queue(cut_lineage(labelling.label_fraud_rules(scored, customers, hot=c.hot_customers)))


def customer_repair_list(spark: SparkSession, folder: str) -> DataFrame:
    c = cleansed(spark, folder)
    return reports.repair_list(c.tagged_transactions.where(F.col(quality.FAILED) == "T5"), c.raw_customers)


def month_close_restatement(spark: SparkSession, folder: str, close_days: int = 5) -> DataFrame:
    clean = quality.fact_rows(cleansed(spark, folder).tagged_transactions, "extracted_at")
    return reports.close_restatement(clean, close_days)


def late_arrival_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.late_arrivals(read_table(spark, folder, TRANSACTIONS))


def resend_corrections(spark: SparkSession, folder: str) -> DataFrame:
    return reports.resend_corrections(read_table(spark, folder, TRANSACTIONS))


def credit_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return reports.credit_distribution(dim_customer(spark, folder))


def write_back_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Store the fact, then commit a second version of it with the score feed applied."""
    wh = Warehouse(spark, run_folder(spark, "warehouse"))
    staging = wh.begin()
    staging.write("fact_transactions", cleansed(spark, folder).fact)
    staging.commit()
    return jobs.apply_score_feed(wh, read_table(spark, folder, SCORES))


def fraud_stats(spark: SparkSession, folder: str) -> DataFrame:
    return reports.fraud_stats(fact_with_scores(spark, folder))


def fraud_by_type(spark: SparkSession, folder: str) -> DataFrame:
    return reports.fraud_by_type(fact_with_scores(spark, folder))


def kpi_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.kpi_summary(latest_audit(spark, folder), fraud_stats(spark, folder))


def classification_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return model.classification_metrics(reports.scored(fact_with_scores(spark, folder)), "fraud_label", "fraud_predicted")


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return model.confusion_matrix(reports.scored(fact_with_scores(spark, folder)), "fraud_label", "fraud_predicted")


def approx_distinct_customers_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_distinct_customers_by_month(cleansed(spark, folder).fact)


def approx_amount_quantiles_by_type(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_amount_quantiles_by_type(cleansed(spark, folder).fact)


# --- labels -------------------------------------------------------------------------------


def label_fraud_rules(spark: SparkSession, folder: str) -> DataFrame:
    customers, transactions = _raw(spark, folder)
    return labelling.label_fraud_rules(transactions, customers).select(
        "transaction_id", "rule1", "rule2", "rule3", "rule_label"
    )


def label_baseline_noise(spark: SparkSession, folder: str, rate: float = 0.03, seed: int = 7) -> DataFrame:
    labelled = label_fraud_rules(spark, folder)
    return labelling.label_baseline_noise(labelled, "transaction_id", "rule_label", rate=rate, seed=seed).select(
        "transaction_id", "rule_label", "noisy_label"
    )


def rule_label_agreement(spark: SparkSession, folder: str) -> DataFrame:
    c = cleansed(spark, folder)
    labelled = labelling.label_fraud_rules(c.fact, c.raw_customers, hot=c.hot_customers)
    return labelling.agreement(labelled, "fraud_label", "rule_label")



# --- sampling and fault injection ---------------------------------------------------------


def sample_exact_fraction(spark: SparkSession, folder: str, fraction: float = 0.02, seed: int = 11) -> DataFrame:
    return sampling.sample_exact_fraction(read_table(spark, folder, TRANSACTIONS), fraction, seed)


def fault_injection_recovery(spark: SparkSession, folder: str, seed: int = 5) -> DataFrame:
    """Blank cities, spoil ages and copy rows of the clean customers, then rerun C1 to C4.

    Reports per rule how many defects were injected and how many rows the rule caught.
    """
    return injection.customer_recovery(dim_customer(spark, folder), seed)


# --- model --------------------------------------------------------------------------------


def _cleansed_once(spark: SparkSession, folder: str) -> Cleansed:
    """The cleansed exports, stored, since the model reads the fact rows for their dates as well."""
    return cleanse(*_raw(spark, folder), keep_in=run_folder(spark, "model-input"))


def model_rows(spark: SparkSession, folder: str) -> modelling.ModelRows:
    c = _cleansed_once(spark, folder)
    return modelling.prepare(c.fact, c.dim_customer, c.dim_date, hot=c.hot_customers)


def joined_rows(spark: SparkSession, folder: str) -> DataFrame:
    c = _cleansed_once(spark, folder)
    return modelling.join_rows(c.fact, c.dim_customer, c.dim_date, hot=c.hot_customers)


def label_encode(spark: SparkSession, folder: str) -> DataFrame:
    categories = list(model.CATEGORICAL)
    seen = cut_lineage(joined_rows(spark, folder).select(*categories).distinct())
    return model.codes_in_use(seen, model.fit_label_codes(seen, categories), categories)


def high_amount_flag(spark: SparkSession, folder: str) -> DataFrame:
    return model.high_amount_flag(joined_rows(spark, folder)).select("transaction_id", "amount", "is_high_amount")


def assemble_features(spark: SparkSession, folder: str) -> DataFrame:
    rows = cut_lineage(joined_rows(spark, folder))
    return model.features_array(model.encode(rows, modelling.fit_codes(rows)))


def stratified_split(spark: SparkSession, folder: str) -> DataFrame:
    return model_rows(spark, folder).rows.select("transaction_id", "fraud_label", "split")


def split_summary(spark: SparkSession, folder: str) -> DataFrame:
    return model.split_summary(model_rows(spark, folder).rows)


def balanced_class_weights(spark: SparkSession, folder: str) -> DataFrame:
    return model.class_weights(model_rows(spark, folder).train)


def _fitted(spark: SparkSession, folder: str):
    prepared = model_rows(spark, folder)
    return prepared, modelling.fit(prepared)


def train_random_forest(spark: SparkSession, folder: str) -> DataFrame:
    _, fitted = _fitted(spark, folder)
    return model.tree_shapes(spark, fitted.forest)


def score_transactions(spark: SparkSession, folder: str) -> DataFrame:
    prepared, fitted = _fitted(spark, folder)
    scored_rows = modelling.score(fitted, prepared)
    return scored_rows.select("transaction_id", "split", "fraud_label", F.col("prediction").alias("fraud_predicted"))


def feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    _, fitted = _fitted(spark, folder)
    return model.feature_importance(spark, fitted.forest)


def recall_target_threshold(spark: SparkSession, folder: str, target: float = 0.80) -> DataFrame:
    prepared, fitted = _fitted(spark, folder)
    test = model.predict(fitted.forest, model.assemble(prepared.test))
    return model.threshold_for_recall(test, target)


# --- storage and jobs ---------------------------------------------------------------------


def csv_round_trip_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Export the customer table as CSV in a new run folder and read it back."""
    path = f"{run_folder(spark, 'csv-customers')}/bank_customers"
    files.write_csv(read_table(spark, folder, CUSTOMERS), path)
    return files.read_csv(spark, path, schemas.RAW_CUSTOMERS)


def csv_round_trip_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Export the transaction table as CSV in a new run folder and read it back."""
    path = f"{run_folder(spark, 'csv-transactions')}/bank_transactions"
    files.write_csv(read_table(spark, folder, TRANSACTIONS), path)
    return files.read_csv(spark, path, schemas.RAW_TRANSACTIONS)


def _export_cut(transactions: DataFrame):
    return F.lit(transactions.agg(F.max("extracted_at").alias("t")).first()["t"]).cast("timestamp_ntz")


def govern_run(spark: SparkSession, folder: str, run_id: int | None = None) -> DataFrame:
    """The govern job on the raw exports, into a new warehouse folder.

    Returns the run's audit row, or no row when the key check fails (as it does on exports
    that repeat keys); the violations are then in the run's report folder.
    """
    customers, transactions = _raw(spark, folder)
    history = read_table(spark, folder, AUDIT)
    rid = history.agg(audit.next_run_id(history).alias("r")).first()["r"] if run_id is None else run_id
    wh = Warehouse(spark, run_folder(spark, "warehouse"))
    result = jobs.govern(spark, wh, customers, transactions, history, rid, _export_cut(transactions))
    if result.ok:
        return result.audit_row
    return spark.createDataFrame([], schemas.GOVERNANCE_AUDIT)


def stage_unchecked(spark: SparkSession, folder: str, with_scores: bool, quarantine: bool = False, feed: bool = False) -> Warehouse:
    """A warehouse holding the rule output of the exports as they are, without the key check.

    For analysis jobs that read the warehouse the rules make; the govern job itself refuses
    to load tables that break a key.  ``quarantine`` stores the rejected transactions too, and
    ``feed`` the score feed.
    """
    root = run_folder(spark, "warehouse")
    c = cleanse(*_raw(spark, folder), keep_in=f"{root}/tagged" if quarantine else None)
    fact = c.fact
    if with_scores:
        fact = predictions.write_back_predictions(fact, read_table(spark, folder, SCORES))
    wh = Warehouse(spark, root)
    staging = wh.begin()
    staging.write("dim_customer", c.dim_customer)
    written = staging.write("fact_transactions", fact)
    staging.write("dim_date", star.dim_date(written))
    staging.write("governance_audit", read_table(spark, folder, AUDIT))
    if feed:
        staging.write("fraud_scores", read_table(spark, folder, SCORES))
    if quarantine:
        rejected = quality.quarantine(c.tagged_transactions, quality.TRANSACTION_DEDUP, schemas.TRANSACTION_COLUMNS)
        staging.write("quarantine_transactions", rejected)
    staging.commit()
    return wh


def corrected_load(spark: SparkSession, folder: str, run_id: int | None = None) -> DataFrame:
    """The govern job on exports that repeat keys: the latest valid version of each transaction."""
    customers, transactions = _raw(spark, folder)
    history = read_table(spark, folder, AUDIT)
    rid = history.agg(audit.next_run_id(history).alias("r")).first()["r"] if run_id is None else run_id
    wh = Warehouse(spark, run_folder(spark, "warehouse"))
    result = jobs.govern(spark, wh, customers, transactions, history, rid, _export_cut(transactions), resolve=True)
    if not result.ok:
        raise jobs.ConstraintViolation(result.violations, result.violations.count())
    return wh.table("fact_transactions")


def daily_load(spark: SparkSession, folder: str, days_per_commit: int = 92) -> DataFrame:
    """Load all days of the transaction export, a quarter of days in one version; one audit row a day."""
    wh = Warehouse(spark, run_folder(spark, "warehouse"))
    return incremental.load_days(wh, read_table(spark, folder, TRANSACTIONS), dim_customer(spark, folder), days_per_commit)


def score_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Train and store the forest, then score what the feed has missed with the stored one."""
    wh = stage_unchecked(spark, folder, with_scores=False, feed=True)
    jobs.train(wh)
    last = wh.table("fraud_scores").agg(F.max("scored_at")).first()[0]
    return jobs.score_backlog(wh, F.lit(last).cast("timestamp_ntz"))


def masked_export(spark: SparkSession, folder: str, secret: str = "change me") -> DataFrame:
    """The warehouse without names and customer ids.  Real exports need a secret of their own."""
    wh = stage_unchecked(spark, folder, with_scores=False)
    return jobs.export_masked(wh.version(), run_folder(spark, "masked"), secret)


def report_refresh(spark: SparkSession, folder: str) -> DataFrame:
    wh = stage_unchecked(spark, folder, with_scores=True)
    return jobs.report(spark, wh, f"{wh.root}/reports")


def score_run(spark: SparkSession, folder: str) -> DataFrame:
    wh = stage_unchecked(spark, folder, with_scores=False)
    result = jobs.score(spark, wh, f"{wh.root}/metrics")
    return result.predictions


def warehouse_query_branch_month(spark: SparkSession, folder: str, branch: str | None = "BR-001", month: str = "2024-03") -> DataFrame:
    """One branch's fact rows in one month, by a query with bound parameters."""
    wh = stage_unchecked(spark, folder, with_scores=False)
    return branch_month(wh, branch, month)


BRANCH_MONTH_SQL = """
SELECT transaction_id, customer_id, date_id, transaction_type, amount, branch_id, fraud_label, fraud_predicted
FROM fact_transactions
WHERE branch_id = :branch AND date_id >= to_date(:month_start) AND date_id < add_months(to_date(:month_start), 1)
"""


def branch_month(wh: Warehouse, branch: str | None, month: str) -> DataFrame:
    """The fact rows of one branch in one month; no other month is read."""
    return wh.version().query(BRANCH_MONTH_SQL, {"branch": branch, "month_start": f"{month}-01"}, {"fact_transactions": [month]})


def warehouse_sql_query(
    spark: SparkSession,
    folder: str,
    sql: str = "SELECT branch_id, count(*) AS n_fraud FROM fact_transactions WHERE fraud_label = :label GROUP BY branch_id",
    args: dict | None = None,
) -> DataFrame:
    """Any SQL over the stored warehouse tables, with parameters bound as values."""
    wh = stage_unchecked(spark, folder, with_scores=True)
    return wh.version().query(sql, args if args is not None else {"label": 1})

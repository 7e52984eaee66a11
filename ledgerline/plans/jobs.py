"""The batch jobs: govern (exports to warehouse), score (model), report (dashboard JSON), the nightly
chain of these, scoring what the score feed has missed, and the masked export.

Each job reads one warehouse version and, on success, commits a new one, so a job that
fails or is stopped leaves the earlier outputs readable and can simply be run again.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import schemas
from ledgerline.operators import audit, masking, model, predictions, profiling, quality, reports, star
from ledgerline.plans import modelling
from ledgerline.plans.cleanse import Cleansed, cleanse
from ledgerline.sources.files import write_json_records
from ledgerline.sources.warehouse import COMPRESSION, Snapshot, Staging, Warehouse

STAR_TABLES = ["dim_customer", "dim_date", "fact_transactions"]


class ConstraintViolation(RuntimeError):
    """The cleansed tables break a key or not-null constraint; nothing was loaded."""

    def __init__(self, violations: DataFrame, n: int):
        super().__init__(f"{n} constraint violations; the warehouse was not changed")
        self.violations = violations


@dataclass
class GovernResult:
    ok: bool
    audit_row: DataFrame | None
    violations: DataFrame
    report_folder: str


def _write_run_reports(c: Cleansed, folder: str) -> None:
    """Profiles and rule funnels of a run, as JSON records beside the warehouse."""
    tables = {"bank_customers": c.raw_customers, "bank_transactions": c.raw_transactions}
    write_json_records(profiling.row_counts(tables), f"{folder}/row_counts")
    write_json_records(profiling.missing_cells_of(tables), f"{folder}/missing_cells")
    tagged = {"bank_customers": c.tagged_customers, "bank_transactions": c.tagged_transactions}
    write_json_records(profiling.duplicates_of_tagged(tagged, quality.COPIES), f"{folder}/duplicate_rows")
    write_json_records(
        quality.rule_funnel(c.tagged_customers, quality.CUSTOMER_DEDUP, c.customer_rules),
        f"{folder}/customer_funnel",
    )
    write_json_records(
        quality.rule_funnel(c.tagged_transactions, quality.TRANSACTION_DEDUP, c.transaction_rules),
        f"{folder}/transaction_funnel",
    )


def load_star(
    warehouse: Warehouse,
    dim_customer: DataFrame,
    fact: DataFrame,
    extra: dict[str, DataFrame] | None = None,
    base: Snapshot | None = None,
) -> Snapshot:
    """Check keys, then replace the three star tables (and ``extra`` tables) as one version.

    Raises :class:`ConstraintViolation` before writing anything if the check finds a
    violation.  The date dimension is derived from the written fact.  ``base`` is the version that the tables were made from.
    """
    violations = quality.check_constraints(dim_customer, fact).persist(StorageLevel.MEMORY_AND_DISK)
    n = violations.count()
    if n:
        raise ConstraintViolation(violations, n)
    violations.unpersist()
    staging = warehouse.begin(base)
    staging.write("dim_customer", dim_customer)
    staging.write("dim_date", star.dim_date(staging.write("fact_transactions", fact)))
    for name, df in (extra or {}).items():
        staging.write(name, df)
    return staging.commit()


def govern(
    spark: SparkSession,
    warehouse: Warehouse,
    customers: DataFrame,
    transactions: DataFrame,
    history: DataFrame,
    run_id: int,
    run_ts: Column,
    resolve: bool = False,
) -> GovernResult:
    """Profile, cleanse, check, load and audit one pair of exports.

    Exports that repeat keys break the key check.  With ``resolve`` such customers are held back and
    of each transaction only the latest valid version is loaded, so that they can be loaded too.

    The rules run once; everything after reads the tagged rows that they leave in the run's folder.

    ``history`` is the run history to append to when the warehouse has none yet.  On a
    violation nothing is written to the warehouse and no audit row is added; the
    violations and the rejected rows are written to the run's report folder.
    """
    folder = f"{warehouse.root}/runs/{run_id}"
    c = cleanse(customers, transactions, keep_in=f"{folder}/tagged-{uuid.uuid4().hex[:12]}", resolve=resolve)
    _write_run_reports(c, folder)
    snap = warehouse.version()
    past = snap.table("governance_audit") if snap.has("governance_audit") else history
    row = audit.audit_row(spark, run_id, run_ts, c.customer_counts(), c.transaction_counts())
    new_history = audit.append_run(past, row)
    quarantine = {
        "quarantine_customers": quality.quarantine(c.tagged_customers, quality.CUSTOMER_DEDUP, schemas.CUSTOMER_COLUMNS),
        "quarantine_transactions": quality.quarantine(
            c.tagged_transactions, quality.TRANSACTION_DEDUP, schemas.TRANSACTION_COLUMNS
        ),
    }
    try:
        load_star(warehouse, c.dim_customer, c.fact, {"governance_audit": new_history, **quarantine}, snap)
    except ConstraintViolation as failure:
        write_json_records(failure.violations, f"{folder}/violations", ordered=False)
        failure.violations.unpersist()
        for name, rows in quarantine.items():
            rows.write.mode("overwrite").parquet(f"{folder}/{name}")
        return GovernResult(False, None, failure.violations, folder)
    written = warehouse.table("governance_audit").where(F.col("run_id") == F.lit(run_id))
    return GovernResult(True, written, spark.createDataFrame([], "table_name string, key_value string, violation string, n_rows bigint"), folder)


@dataclass
class ScoreResult:
    predictions: DataFrame
    metrics: DataFrame
    confusion: DataFrame
    importance: DataFrame
    split_summary: DataFrame
    forest: object


# Model rows carry a hash of their whole fact row; a prediction is written back to the fact rows
# that agree on it and on the transaction.
FACT_ROW = "_fact_row"
MATCH_COLUMNS = ["transaction_id", FACT_ROW]


def _save_model(staging: Staging, fitted: modelling.FittedForest, prepared: modelling.ModelRows) -> None:
    """Store the forest and the category codes that it was trained with."""
    staging.write_model("fraud_model", fitted.forest)
    staging.write("fraud_model_codes", prepared.codes)


def train(warehouse: Warehouse) -> None:
    """Fit the forest on the newest version and store it there, without scoring."""
    snap = warehouse.version()
    prepared = modelling.prepare(*(snap.table(name) for name in ("fact_transactions", "dim_customer", "dim_date")))
    staging = warehouse.begin(snap)
    _save_model(staging, modelling.fit(prepared), prepared)
    staging.commit()


def score_backlog(warehouse: Warehouse, scored_at: Column) -> DataFrame:
    """Score the transactions that the stored feed ``fraud_scores`` has no prediction for.

    Loads the stored forest and its codes; nothing is trained.  A transaction is flagged if any of its
    rows is.  The predictions join the feed with the forest's name as ``model_version``, so the next
    run finds no backlog.  Returns ``(transaction_id, fraud_predicted)`` of this run.
    """
    snap = warehouse.version()
    done = snap.table("fraud_scores").where(F.col("fraud_predicted").isNotNull()).select("transaction_id")
    missed = snap.table("fact_transactions").join(done, "transaction_id", "left_anti")
    rows = modelling.join_rows(missed, snap.table("dim_customer"), snap.table("dim_date"))
    forest = model.Forest.load(snap.model("fraud_model"))
    scored = model.predict(forest, model.assemble(model.encode(rows, snap.table("fraud_model_codes"))))
    new = scored.groupBy("transaction_id").agg(F.max("prediction").alias("fraud_predicted"))
    staging = warehouse.begin(snap)
    added = staging.append("fraud_scores", new.withColumns({"model_version": F.lit(forest.uid), "scored_at": scored_at}))
    staging.commit()
    return added.select("transaction_id", "fraud_predicted")


def export_masked(snap: Snapshot, folder: str, secret: str) -> DataFrame:
    """Write the fact and the customers to the new ``folder`` with ``customer_token`` in place of the
    customer's id, and without names; returns the fact as exported."""
    customers = snap.table("dim_customer").drop("name")
    masking.with_tokens(customers, "customer_id", secret, "customer_token").write.parquet(f"{folder}/dim_customer", compression=COMPRESSION)
    fact = masking.with_tokens(snap.table("fact_transactions"), "customer_id", secret, "customer_token")
    fact.write.parquet(f"{folder}/fact_transactions", compression=COMPRESSION)
    return snap.spark.read.parquet(f"{folder}/fact_transactions")


def score(spark: SparkSession, warehouse: Warehouse, metrics_folder: str | None = None) -> ScoreResult:
    """Fit the forest on the newest version, score every model row and write predictions back.

    Fact rows outside the model keep -1.  The new fact is committed as a new version; the
    metrics report (split, accuracy, precision, recall, F1, confusion, importances) is
    written as JSON before that, when ``metrics_folder`` is given.
    """
    snap = warehouse.version()
    fact = snap.table("fact_transactions")
    fact = fact.withColumn(FACT_ROW, F.xxhash64(*[c for c in fact.columns if c != "fraud_predicted"]))
    prepared = modelling.prepare(fact, snap.table("dim_customer"), snap.table("dim_date"), keep=(FACT_ROW,))
    fitted = modelling.fit(prepared)
    scored = modelling.score(fitted, prepared).select(
        *MATCH_COLUMNS, "fraud_label", "split", "prediction"
    ).persist(StorageLevel.MEMORY_AND_DISK)
    test = scored.where(F.col("split") == "test")
    result = ScoreResult(
        predictions=scored.select("transaction_id", "fraud_label", "split", F.col("prediction").alias("fraud_predicted")),
        metrics=model.classification_metrics(test, "fraud_label", "prediction"),
        confusion=model.confusion_matrix(test, "fraud_label", "prediction"),
        importance=model.feature_importance(spark, fitted.forest),
        split_summary=model.split_summary(prepared.rows),
        forest=fitted.forest,
    )
    new_fact = predictions.apply_row_predictions(fact, scored.select(*MATCH_COLUMNS, "prediction"), MATCH_COLUMNS)
    staging = warehouse.begin(snap)
    staging.write("fact_transactions", new_fact)
    stored = staging.write("model_scores", result.predictions)
    _save_model(staging, fitted, prepared)
    if metrics_folder:
        write_json_records(result.split_summary, f"{metrics_folder}/split_summary")
        write_json_records(result.metrics, f"{metrics_folder}/metrics")
        write_json_records(result.confusion, f"{metrics_folder}/confusion_matrix")
        write_json_records(result.importance, f"{metrics_folder}/feature_importance")
    staging.commit()
    scored.unpersist()
    result.predictions = stored
    return result


def apply_score_feed(warehouse: Warehouse, scores: DataFrame) -> DataFrame:
    """Commit a version of the fact with each transaction's latest score, and return that fact.

    Readers of the previous version keep it, and applying the same feed again changes no row.
    """
    snap = warehouse.version()
    staging = warehouse.begin(snap)
    staging.write("fact_transactions", predictions.write_back_predictions(snap.stored("fact_transactions"), scores))
    return staging.commit().table("fact_transactions")


REPORTS = [
    "latest_audit",
    "monthly_volume",
    "account_distribution",
    "top_branches",
    "fraud_stats",
    "fraud_by_type",
    "credit_distribution",
    "kpi_summary",
]


def build_reports(snap: Snapshot) -> dict[str, DataFrame]:
    """The seven dashboard reports and the KPI row, all from one warehouse version."""
    fact = snap.table("fact_transactions")
    dim_customer = snap.table("dim_customer")
    latest = audit.latest_run(snap.table("governance_audit"))
    stats = reports.fraud_stats(fact)
    return {
        "latest_audit": latest,
        "monthly_volume": reports.monthly_volume(fact),
        "account_distribution": reports.account_distribution(dim_customer),
        "top_branches": reports.top_branches(fact),
        "fraud_stats": stats,
        "fraud_by_type": reports.fraud_by_type(fact),
        "credit_distribution": reports.credit_distribution(dim_customer),
        "kpi_summary": reports.kpi_summary(latest, stats),
    }


def report(spark: SparkSession, warehouse: Warehouse, out_folder: str) -> DataFrame:
    """Write each report as JSON records under ``out_folder``; ``(report, n_rows)`` written."""
    snap = warehouse.version()
    counts = []
    for name, df in build_reports(snap).items():
        path = f"{out_folder}/{name}"
        write_json_records(df, path)
        n = spark.read.json(path).count()
        counts.append((name, n))
    return spark.createDataFrame(counts, "report string, n_rows bigint")


def count_tables(spark: SparkSession, warehouse: Warehouse, names: list[str]) -> DataFrame:
    """``(table_name, n_rows)`` of the newest version's tables, as read back."""
    snap = warehouse.version()
    parts = [snap.table(n).agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(n).alias("table_name"), "n_rows") for n in names]
    return reduce(DataFrame.unionByName, parts)


def _finished(spark: SparkSession, folder: str) -> set[str]:
    try:
        return {row.stage for row in spark.read.schema("stage string").json(f"{folder}/finished/*").collect()}
    except AnalysisException:
        return set()


def nightly(
    spark: SparkSession,
    warehouse: Warehouse,
    customers: DataFrame,
    transactions: DataFrame,
    history: DataFrame,
    run_id: int,
    run_ts: Column,
) -> DataFrame:
    """Govern, score and report, each after the one before; returns the reports with their rows.

    A stage that ends well is noted in the run's folder.  If one fails, later stages don't start and
    the warehouse keeps what earlier ones committed; the same call then goes on with the failed stage.
    """
    folder = f"{warehouse.root}/runs/{run_id}"

    def load() -> None:
        result = govern(spark, warehouse, customers, transactions, history, run_id, run_ts)
        if not result.ok:
            raise ConstraintViolation(result.violations, result.violations.count())

    done = _finished(spark, folder)
    for name, stage in (("govern", load), ("score", lambda: score(spark, warehouse, f"{folder}/metrics"))):
        if name not in done:
            stage()
            spark.createDataFrame([(name,)], "stage string").coalesce(1).write.mode("overwrite").json(f"{folder}/finished/{name}")
    return report(spark, warehouse, f"{folder}/reports")

"""Reference SQL, in DuckDB's dialect, for the ready-made jobs of :mod:`ledgerline.plans.standard`.

Each constant states in plain SQL what one job returns, over views named ``bank_customers``,
``bank_transactions``, ``fraud_scores`` and ``audit_runs``.  The tests run them in DuckDB and
compare the rows with Spark's.  Shared steps are written once as CTEs and composed.
"""

from __future__ import annotations

from ledgerline.schemas import CUSTOMER_COLUMNS, TRANSACTION_COLUMNS

# --- shared steps -------------------------------------------------------------------------

# C1: distinct customer rows with their copy count; C2 and C4 tags; C3 fill flag.
CUSTOMER_TAGS = """
c_distinct AS (
  SELECT customer_id, name, age, city, account_type, account_age_days, credit_score, branch_id,
         count(*) AS copies
  FROM bank_customers GROUP BY ALL),
c_tagged AS (
  SELECT *,
         CASE WHEN NOT coalesce(age BETWEEN 18 AND 100, false) THEN 'C2'
              WHEN NOT coalesce(credit_score BETWEEN 300 AND 900, false) THEN 'C4' END AS failed_rule,
         coalesce(age BETWEEN 18 AND 100, false) AND (city IS NULL OR city = '') AS filled
  FROM c_distinct),
dim_customer AS (
  SELECT customer_id, name, age,
         CASE WHEN filled THEN 'Unknown' ELSE city END AS city,
         account_type, account_age_days, credit_score, branch_id
  FROM c_tagged WHERE failed_rule IS NULL)"""

# T1: distinct transaction rows with copies; T4 date parse; T5 lookup; T2 to T5 tags.
TRANSACTION_TAGS = """
t_distinct AS (
  SELECT transaction_id, customer_id, transaction_date, transaction_type, amount, branch_id,
         fraud_label, extracted_at, count(*) AS copies
  FROM bank_transactions GROUP BY ALL),
known AS (SELECT DISTINCT customer_id FROM dim_customer WHERE customer_id IS NOT NULL),
t_parsed AS (
  SELECT t.*,
         CASE WHEN regexp_full_match(t.transaction_date, '[0-9]{4}-[0-9]{1,2}-([0-9]{1,2}| [0-9])')
                   AND substr(t.transaction_date, 1, 4) <> '0000'
              THEN CAST(try_strptime(replace(t.transaction_date, ' ', ''), '%Y-%m-%d') AS DATE) END AS date_id,
         k.customer_id IS NOT NULL AS known_customer
  FROM t_distinct t LEFT JOIN known k ON t.customer_id = k.customer_id),
t_tagged AS (
  SELECT *,
         CASE WHEN amount IS NULL OR isnan(amount) THEN 'T2'
              WHEN NOT (amount > 0) THEN 'T3'
              WHEN date_id IS NULL THEN 'T4'
              WHEN NOT known_customer THEN 'T5' END AS failed_rule
  FROM t_parsed),
fact_transactions AS (
  SELECT transaction_id, customer_id, date_id, transaction_type, amount, branch_id, fraud_label,
         CAST(-1 AS INTEGER) AS fraud_predicted
  FROM t_tagged WHERE failed_rule IS NULL)"""

# The fact with the latest non-null score per transaction applied, and its scored rows.
SCORED_FACT = """
latest AS (
  SELECT transaction_id, arg_max(fraud_predicted, scored_at) AS pred
  FROM fraud_scores WHERE fraud_predicted IS NOT NULL GROUP BY transaction_id),
fact_scored AS (
  SELECT f.transaction_id, f.customer_id, f.date_id, f.transaction_type, f.amount, f.branch_id,
         f.fraud_label, CAST(coalesce(l.pred, f.fraud_predicted) AS INTEGER) AS fraud_predicted
  FROM fact_transactions f LEFT JOIN latest l ON f.transaction_id = l.transaction_id),
scored AS (SELECT * FROM fact_scored WHERE fraud_predicted <> -1)"""

DIM_DATE_CTE = """
dim_date AS (
  SELECT date_id, strftime(date_id, '%Y-%m-%d') AS full_date,
         CAST(day(date_id) AS INTEGER) AS day, CAST(month(date_id) AS INTEGER) AS month,
         strftime(date_id, '%b') AS month_name, CAST(quarter(date_id) AS INTEGER) AS quarter,
         CAST(year(date_id) AS INTEGER) AS year, dayname(date_id) AS day_of_week
  FROM (SELECT DISTINCT date_id FROM fact_transactions WHERE date_id IS NOT NULL))"""

LATEST_AUDIT_CTE = """
latest_audit AS (
  SELECT raw_customers, clean_customers, raw_transactions, clean_transactions,
         CAST(round(CAST(cust_pass_rate AS DECIMAL(20,2)), 1) AS DOUBLE) AS cust_pass_rate,
         CAST(round(CAST(tx_pass_rate AS DECIMAL(20,2)), 1) AS DOUBLE) AS tx_pass_rate,
         run_timestamp
  FROM audit_runs ORDER BY run_id DESC LIMIT 1)"""

FRAUD_STATS_CTE = """
fraud_stats AS (
  SELECT CAST(sum(fraud_label) AS BIGINT) AS actual_fraud,
         CAST(sum(CASE WHEN fraud_predicted = 1 THEN 1 ELSE 0 END) AS BIGINT) AS predicted_fraud,
         count(*) AS total_transactions,
         CAST((20000 * CAST(sum(fraud_label) AS BIGINT) + count(*)) // nullif(2 * count(*), 0) AS DOUBLE) / 100
           AS fraud_rate_pct
  FROM scored)"""


def pct(num: str, den: str) -> str:
    """Half-up percentage at 2 decimals from integer counts; null for a zero denominator."""
    return (
        f"CAST((20000 * CAST({num} AS BIGINT) + CAST({den} AS BIGINT)) "
        f"// nullif(2 * CAST({den} AS BIGINT), 0) AS DOUBLE) / 100"
    )


def money(expr: str) -> str:
    """Exact sum of 2-decimal amounts as a double."""
    return f"CAST(sum(CAST({expr} AS DECIMAL(18,2))) AS DOUBLE)"


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",".join(ctes) + "\n"


WAREHOUSE = with_ctes(CUSTOMER_TAGS, TRANSACTION_TAGS)
WAREHOUSE_SCORED = with_ctes(CUSTOMER_TAGS, TRANSACTION_TAGS, SCORED_FACT)

_CUST_SELECT = ", ".join(CUSTOMER_COLUMNS)
_TX_SELECT = ", ".join(TRANSACTION_COLUMNS)

# --- profiling ----------------------------------------------------------------------------

PROFILE_ROW_COUNTS = """
SELECT 'bank_customers' AS table_name, count(*) AS n_rows FROM bank_customers
UNION ALL SELECT 'bank_transactions', count(*) FROM bank_transactions"""

_TEXT = "text"
_DOUBLE = "double"
_OTHER = "other"

_CUSTOMER_KINDS = [
    ("customer_id", _TEXT),
    ("name", _TEXT),
    ("age", _OTHER),
    ("city", _TEXT),
    ("account_type", _TEXT),
    ("account_age_days", _OTHER),
    ("credit_score", _OTHER),
    ("branch_id", _TEXT),
]
_TRANSACTION_KINDS = [
    ("transaction_id", _TEXT),
    ("customer_id", _TEXT),
    ("transaction_date", _TEXT),
    ("transaction_type", _TEXT),
    ("amount", _DOUBLE),
    ("branch_id", _TEXT),
    ("fraud_label", _OTHER),
    ("extracted_at", _OTHER),
]


def _missing_test(column: str, kind: str) -> str:
    extra = {_TEXT: f" OR {column} = ''", _DOUBLE: f" OR isnan({column})", _OTHER: ""}[kind]
    return f"{column} IS NULL{extra}"


def _missing_rows(table: str, kinds: list[tuple[str, str]]) -> str:
    parts = [
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, {i} AS ordinal, count_if({_missing_test(c, k)}) AS n_missing FROM {table}"
        for i, (c, k) in enumerate(kinds)
    ]
    return " UNION ALL ".join(parts)


PROFILE_MISSING_CELLS = f"""
WITH per_column AS ({_missing_rows('bank_customers', _CUSTOMER_KINDS)} UNION ALL {_missing_rows('bank_transactions', _TRANSACTION_KINDS)})
SELECT table_name, column_name, n_missing FROM (
  SELECT * FROM per_column
  UNION ALL SELECT table_name, '*', 99, CAST(sum(n_missing) AS BIGINT) FROM per_column GROUP BY table_name)
ORDER BY table_name, ordinal"""

PROFILE_DUPLICATE_ROWS = """
SELECT 'bank_customers' AS table_name,
       (SELECT count(*) FROM bank_customers) - (SELECT count(*) FROM (SELECT DISTINCT * FROM bank_customers)) AS n_duplicates
UNION ALL
SELECT 'bank_transactions',
       (SELECT count(*) FROM bank_transactions) - (SELECT count(*) FROM (SELECT DISTINCT * FROM bank_transactions))"""

LABEL_PREVALENCE = WAREHOUSE + f"""
SELECT 'raw' AS stage, count(*) AS n_rows, count_if(fraud_label = 1) AS n_positive,
       {pct('count_if(fraud_label = 1)', 'count(*)')} AS rate_pct FROM bank_transactions
UNION ALL
SELECT 'clean', count(*), count_if(fraud_label = 1), {pct('count_if(fraud_label = 1)', 'count(*)')} FROM fact_transactions"""

DATA_QUALITY_SCORECARD = with_ctes(
    CUSTOMER_TAGS,
    TRANSACTION_TAGS,
    f"""
missing_c AS (SELECT {' + '.join(f'count_if({_missing_test(c, k)})' for c, k in _CUSTOMER_KINDS)} AS n FROM bank_customers),
missing_t AS (SELECT {' + '.join(f'count_if({_missing_test(c, k)})' for c, k in _TRANSACTION_KINDS)} AS n FROM bank_transactions),
lines AS (
  SELECT 'customers' AS table_name, (SELECT count(*) FROM bank_customers) AS n_rows,
         (SELECT n FROM missing_c) AS n_missing_cells,
         (SELECT sum(copies - 1) FROM c_distinct) AS n_duplicate_rows,
         (SELECT count(*) FROM dim_customer) AS n_loaded
  UNION ALL
  SELECT 'transactions', (SELECT count(*) FROM bank_transactions), (SELECT n FROM missing_t),
         (SELECT sum(copies - 1) FROM t_distinct), (SELECT count(*) FROM fact_transactions))""",
) + f"""
SELECT table_name, CAST(n_rows AS BIGINT) AS n_rows, CAST(n_missing_cells AS BIGINT) AS n_missing_cells,
       CAST(coalesce(n_duplicate_rows, 0) AS BIGINT) AS n_duplicate_rows, CAST(n_loaded AS BIGINT) AS n_loaded,
       {pct('n_loaded', 'n_rows')} AS pass_rate
FROM lines"""

# --- single rules -------------------------------------------------------------------------

DEDUP_CUSTOMERS = "SELECT DISTINCT * FROM bank_customers"
REJECT_INVALID_AGE = f"SELECT {_CUST_SELECT} FROM bank_customers WHERE age BETWEEN 18 AND 100"
FILL_MISSING_CITY = (
    "SELECT customer_id, name, age, CASE WHEN city IS NULL OR city = '' THEN 'Unknown' ELSE city END AS city, "
    "account_type, account_age_days, credit_score, branch_id FROM bank_customers"
)
REJECT_INVALID_SCORE = f"SELECT {_CUST_SELECT} FROM bank_customers WHERE credit_score BETWEEN 300 AND 900"
DEDUP_TRANSACTIONS = "SELECT DISTINCT * FROM bank_transactions"
REJECT_NULL_AMOUNT = f"SELECT {_TX_SELECT} FROM bank_transactions WHERE amount IS NOT NULL AND NOT isnan(amount)"
REJECT_NONPOSITIVE_AMOUNT = f"SELECT {_TX_SELECT} FROM bank_transactions WHERE amount > 0 AND NOT isnan(amount)"
REJECT_MALFORMED_DATE = f"""
SELECT * FROM (
  SELECT {_TX_SELECT},
         CASE WHEN regexp_full_match(transaction_date, '[0-9]{{4}}-[0-9]{{1,2}}-([0-9]{{1,2}}| [0-9])')
                   AND substr(transaction_date, 1, 4) <> '0000'
              THEN CAST(try_strptime(replace(transaction_date, ' ', ''), '%Y-%m-%d') AS DATE) END AS date_id
  FROM bank_transactions)
WHERE date_id IS NOT NULL"""
REJECT_ORPHAN_TRANSACTIONS = with_ctes(CUSTOMER_TAGS) + f"""
SELECT {_TX_SELECT} FROM bank_transactions t
WHERE EXISTS (SELECT 1 FROM dim_customer d WHERE d.customer_id = t.customer_id)"""

# --- rule lists ---------------------------------------------------------------------------

CUSTOMER_RULE_FUNNEL = with_ctes(CUSTOMER_TAGS) + """
SELECT * FROM (VALUES (1, 'C1', 'removed'), (2, 'C2', 'rejected'), (3, 'C3', 'filled'), (4, 'C4', 'rejected'))
  AS s(step, rule_id, action)
CROSS JOIN LATERAL (
  SELECT CAST(CASE s.rule_id
           WHEN 'C1' THEN (SELECT coalesce(sum(copies - 1), 0) FROM c_tagged)
           WHEN 'C2' THEN (SELECT count(*) FROM c_tagged WHERE failed_rule = 'C2')
           WHEN 'C3' THEN (SELECT count(*) FROM c_tagged WHERE filled)
           ELSE (SELECT count(*) FROM c_tagged WHERE failed_rule = 'C4') END AS BIGINT) AS n_affected)"""

TRANSACTION_RULE_FUNNEL = WAREHOUSE + """
SELECT CAST(step AS INTEGER) AS step, rule_id, action, n_affected FROM (
  SELECT 1 AS step, 'T1' AS rule_id, 'removed' AS action, CAST(coalesce(sum(copies - 1), 0) AS BIGINT) AS n_affected FROM t_tagged
  UNION ALL SELECT 2, 'T2', 'rejected', count_if(failed_rule = 'T2') FROM t_tagged
  UNION ALL SELECT 3, 'T3', 'rejected', count_if(failed_rule = 'T3') FROM t_tagged
  UNION ALL SELECT 4, 'T4', 'rejected', count_if(failed_rule = 'T4') FROM t_tagged
  UNION ALL SELECT 5, 'T5', 'rejected', count_if(failed_rule = 'T5') FROM t_tagged)"""

QUARANTINE_CUSTOMERS = with_ctes(CUSTOMER_TAGS) + f"""
SELECT {_CUST_SELECT}, 'C1' AS failed_rule FROM c_tagged, range(copies - 1)
UNION ALL
SELECT {_CUST_SELECT}, failed_rule FROM c_tagged WHERE failed_rule IS NOT NULL"""

QUARANTINE_TRANSACTIONS = WAREHOUSE + f"""
SELECT {_TX_SELECT}, 'T1' AS failed_rule FROM t_tagged, range(copies - 1)
UNION ALL
SELECT {_TX_SELECT}, failed_rule FROM t_tagged WHERE failed_rule IS NOT NULL"""

PASS_RATE_SUMMARY = WAREHOUSE + f"""
SELECT table_name, n_input, n_output, n_input - n_output AS n_rejected, {pct('n_output', 'n_input')} AS pass_rate FROM (
  SELECT 'customers' AS table_name, CAST((SELECT count(*) FROM bank_customers) AS BIGINT) AS n_input,
         CAST((SELECT count(*) FROM dim_customer) AS BIGINT) AS n_output
  UNION ALL
  SELECT 'transactions', (SELECT count(*) FROM bank_transactions), (SELECT count(*) FROM fact_transactions))"""

CHECK_BODY = """
SELECT 'dim_customer' AS table_name, customer_id AS key_value, 'duplicate_key' AS violation, count(*) AS n_rows
FROM dim_customer WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1
UNION ALL
SELECT 'dim_customer', NULL, 'null_key', count(*) FROM dim_customer WHERE customer_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'dim_customer', customer_id, 'null_name', count(*) FROM dim_customer WHERE name IS NULL GROUP BY customer_id
UNION ALL
SELECT 'fact_transactions', transaction_id, 'duplicate_key', count(*)
FROM fact_transactions WHERE transaction_id IS NOT NULL GROUP BY transaction_id HAVING count(*) > 1
UNION ALL
SELECT 'fact_transactions', NULL, 'null_key', count(*) FROM fact_transactions WHERE transaction_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'fact_transactions', transaction_id, 'non_finite_amount', count(*)
FROM fact_transactions WHERE isinf(amount) OR isnan(amount) GROUP BY transaction_id"""

CHECK_CONSTRAINTS = WAREHOUSE + CHECK_BODY

# --- star schema --------------------------------------------------------------------------

DIM_CUSTOMER = with_ctes(CUSTOMER_TAGS) + "SELECT * FROM dim_customer"
FACT_TRANSACTIONS = WAREHOUSE + "SELECT * FROM fact_transactions"
DIM_DATE = with_ctes(CUSTOMER_TAGS, TRANSACTION_TAGS, DIM_DATE_CTE) + "SELECT * FROM dim_date"

FEATURE_JOIN_CTE = """
feature_join AS (
  SELECT f.transaction_id, f.transaction_type, f.amount, f.fraud_label, c.account_age_days, c.credit_score,
         c.account_type, d.month, d.day_of_week
  FROM fact_transactions f JOIN dim_customer c ON f.customer_id = c.customer_id
  JOIN dim_date d ON f.date_id = d.date_id)"""
FEATURE_JOIN = with_ctes(CUSTOMER_TAGS, TRANSACTION_TAGS, DIM_DATE_CTE, FEATURE_JOIN_CTE) + "SELECT * FROM feature_join"

MODEL_ROWS_CTE = """
model_rows AS (SELECT * FROM feature_join WHERE account_age_days IS NOT NULL),
codes AS (
  SELECT 'transaction_type' AS column_name, value,
         CAST(row_number() OVER (ORDER BY value) - 1 AS INTEGER) AS code
  FROM (SELECT DISTINCT transaction_type AS value FROM model_rows WHERE transaction_type IS NOT NULL)
  UNION ALL SELECT 'transaction_type', NULL, CAST(count(DISTINCT transaction_type) AS INTEGER) FROM model_rows
  UNION ALL
  SELECT 'account_type', value, CAST(row_number() OVER (ORDER BY value) - 1 AS INTEGER)
  FROM (SELECT DISTINCT account_type AS value FROM model_rows WHERE account_type IS NOT NULL)
  UNION ALL SELECT 'account_type', NULL, CAST(count(DISTINCT account_type) AS INTEGER) FROM model_rows
  UNION ALL
  SELECT 'day_of_week', value, CAST(row_number() OVER (ORDER BY value) - 1 AS INTEGER)
  FROM (SELECT DISTINCT day_of_week AS value FROM model_rows WHERE day_of_week IS NOT NULL)
  UNION ALL SELECT 'day_of_week', NULL, CAST(count(DISTINCT day_of_week) AS INTEGER) FROM model_rows)"""

_MODEL = with_ctes(CUSTOMER_TAGS, TRANSACTION_TAGS, DIM_DATE_CTE, FEATURE_JOIN_CTE, MODEL_ROWS_CTE)

LABEL_ENCODE = _MODEL + """
SELECT c.column_name, c.value, c.code FROM codes c JOIN (
  SELECT DISTINCT 'transaction_type' AS column_name, transaction_type AS value FROM model_rows
  UNION SELECT DISTINCT 'account_type', account_type FROM model_rows
  UNION SELECT DISTINCT 'day_of_week', day_of_week FROM model_rows) s
ON c.column_name = s.column_name AND c.value IS NOT DISTINCT FROM s.value"""

HIGH_AMOUNT_FLAG = _MODEL + """
SELECT transaction_id, amount, CAST(amount > 100000 AS INTEGER) AS is_high_amount FROM model_rows"""

ASSEMBLE_FEATURES = _MODEL + """
SELECT m.transaction_id, m.fraud_label,
       [CAST(m.amount AS DOUBLE), CAST(m.account_age_days AS DOUBLE), CAST(m.credit_score AS DOUBLE),
        CAST(t.code AS DOUBLE), CAST(a.code AS DOUBLE), CAST(d.code AS DOUBLE), CAST(m.month AS DOUBLE),
        CAST(CAST(m.amount > 100000 AS INTEGER) AS DOUBLE)] AS features
FROM model_rows m
JOIN codes t ON t.column_name = 'transaction_type' AND t.value IS NOT DISTINCT FROM m.transaction_type
JOIN codes a ON a.column_name = 'account_type' AND a.value IS NOT DISTINCT FROM m.account_type
JOIN codes d ON d.column_name = 'day_of_week' AND d.value IS NOT DISTINCT FROM m.day_of_week"""

_SPLIT_SIZES = """
class_counts AS (SELECT fraud_label, count(*) AS n_c FROM model_rows GROUP BY fraud_label),
sizes AS (
  SELECT fraud_label, n_c, t, (t * n_c) // n AS base, (t * n_c) % n AS rem,
         t - sum((t * n_c) // n) OVER () AS missing,
         row_number() OVER (ORDER BY (t * n_c) % n DESC, fraud_label) AS r
  FROM (SELECT *, sum(n_c) OVER () AS n, CAST(ceil(0.2 * sum(n_c) OVER ()) AS BIGINT) AS t FROM class_counts)),
test_sizes AS (SELECT fraud_label, n_c, base + CASE WHEN r <= missing THEN 1 ELSE 0 END AS k FROM sizes)"""

SPLIT_SUMMARY = with_ctes(CUSTOMER_TAGS, TRANSACTION_TAGS, DIM_DATE_CTE, FEATURE_JOIN_CTE, MODEL_ROWS_CTE, _SPLIT_SIZES) + f"""
SELECT split, CAST(n_rows AS BIGINT) AS n_rows, CAST(n_fraud AS BIGINT) AS n_fraud, {pct('n_fraud', 'n_rows')} AS fraud_pct FROM (
  SELECT 'test' AS split, sum(k) AS n_rows, sum(CASE WHEN fraud_label = 1 THEN k ELSE 0 END) AS n_fraud FROM test_sizes
  UNION ALL
  SELECT 'train', sum(n_c - k), sum(CASE WHEN fraud_label = 1 THEN n_c - k ELSE 0 END) FROM test_sizes)"""

BALANCED_CLASS_WEIGHTS = with_ctes(CUSTOMER_TAGS, TRANSACTION_TAGS, DIM_DATE_CTE, FEATURE_JOIN_CTE, MODEL_ROWS_CTE, _SPLIT_SIZES) + """
SELECT CAST(fraud_label AS INTEGER) AS fraud_label, CAST(n_c - k AS BIGINT) AS n_rows,
       CAST(sum(n_c - k) OVER () AS DOUBLE) / CAST(count(*) OVER () * (n_c - k) AS DOUBLE) AS weight
FROM test_sizes"""

AUDIT_CTE = """
audit_new AS (
  SELECT CAST((SELECT coalesce(max(run_id), 0) + 1 FROM audit_runs) AS BIGINT) AS run_id,
         (SELECT max(extracted_at) FROM bank_transactions) AS run_timestamp,
         CAST((SELECT count(*) FROM bank_customers) AS BIGINT) AS raw_customers,
         CAST((SELECT count(*) FROM dim_customer) AS BIGINT) AS clean_customers,
         CAST((SELECT count(*) FROM bank_transactions) AS BIGINT) AS raw_transactions,
         CAST((SELECT count(*) FROM fact_transactions) AS BIGINT) AS clean_transactions)"""

AUDIT_RECORD = with_ctes(CUSTOMER_TAGS, TRANSACTION_TAGS, AUDIT_CTE) + f"""
SELECT * FROM audit_runs WHERE run_id <> (SELECT run_id FROM audit_new)
UNION ALL
SELECT run_id, run_timestamp, raw_customers, clean_customers, raw_transactions, clean_transactions,
       {pct('clean_customers', 'raw_customers')}, {pct('clean_transactions', 'raw_transactions')}
FROM audit_new"""

# --- reports ------------------------------------------------------------------------------

LATEST_AUDIT = with_ctes(LATEST_AUDIT_CTE) + "SELECT * FROM latest_audit"

MONTHLY_VOLUME = WAREHOUSE + f"""
SELECT printf('%04d-%02d', year(date_id), month(date_id)) AS month_label,
       coalesce({money("CASE WHEN transaction_type = 'Deposit' THEN amount END")}, 0.0) AS deposits,
       coalesce({money("CASE WHEN transaction_type = 'Withdrawal' THEN amount END")}, 0.0) AS withdrawals
FROM fact_transactions GROUP BY year(date_id), month(date_id) ORDER BY year(date_id), month(date_id)"""

ACCOUNT_DISTRIBUTION = with_ctes(CUSTOMER_TAGS) + """
SELECT account_type, count(*) AS count FROM dim_customer GROUP BY account_type
ORDER BY count DESC, account_type ASC NULLS LAST"""

TOP_BRANCHES = WAREHOUSE + f"""
SELECT branch_id, count(*) AS tx_count, {money('amount')} AS total_volume
FROM fact_transactions GROUP BY branch_id ORDER BY total_volume DESC, branch_id ASC NULLS LAST LIMIT 10"""

BRANCH_MONTH_PROFILE = WAREHOUSE + f"""
SELECT branch_id, printf('%04d-%02d', year(date_id), month(date_id)) AS month_label, count(*) AS tx_count,
       {money('amount')} AS total_amount, {pct('count(*) FILTER (fraud_label = 1)', 'count(*)')} AS fraud_rate_pct
FROM fact_transactions GROUP BY branch_id, month_label"""

LATE_ARRIVAL_REPORT = WAREHOUSE + """
SELECT printf('%04d-%02d', year(date_id), month(date_id)) AS month_label,
       CAST(date_diff('day', date_id, CAST(extracted_at AS DATE)) AS INTEGER) AS days_late,
       CAST(sum(copies) AS BIGINT) AS n_rows
FROM t_parsed GROUP BY ALL"""

RESEND_CORRECTIONS = """
WITH versions AS (
  SELECT DISTINCT transaction_id, extracted_at, CASE WHEN NOT isnan(amount) THEN amount END AS amount
  FROM bank_transactions),
placed AS (
  SELECT *, first_value(amount) OVER w AS first_amount, last_value(amount) OVER w AS last_amount
  FROM versions
  WINDOW w AS (PARTITION BY transaction_id ORDER BY extracted_at
               ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING))
SELECT transaction_id, count(*) AS n_versions, any_value(first_amount) AS first_amount,
       any_value(last_amount) AS last_amount, min(extracted_at) AS first_extracted_at,
       max(extracted_at) AS last_extracted_at
FROM placed GROUP BY transaction_id
HAVING count(DISTINCT coalesce(CAST(amount AS VARCHAR), 'missing')) > 1"""

CREDIT_DISTRIBUTION = with_ctes(CUSTOMER_TAGS) + """
SELECT score_band, customer_count FROM (
  SELECT CASE WHEN credit_score BETWEEN 300 AND 499 THEN 'Poor (300–499)'
              WHEN credit_score BETWEEN 500 AND 649 THEN 'Fair (500–649)'
              WHEN credit_score BETWEEN 650 AND 749 THEN 'Good (650–749)'
              WHEN credit_score BETWEEN 750 AND 900 THEN 'Excellent (750–900)'
              ELSE 'Unknown' END AS score_band,
         count(*) AS customer_count, min(credit_score) AS low
  FROM dim_customer GROUP BY 1)
ORDER BY low ASC NULLS LAST, score_band"""

WRITE_BACK_PREDICTIONS = WAREHOUSE_SCORED + "SELECT * FROM fact_scored"

FRAUD_STATS = with_ctes(CUSTOMER_TAGS, TRANSACTION_TAGS, SCORED_FACT, FRAUD_STATS_CTE) + "SELECT * FROM fraud_stats"

FRAUD_BY_TYPE = WAREHOUSE_SCORED + """
SELECT transaction_type, CAST(sum(CASE WHEN fraud_predicted = 1 THEN 1 ELSE 0 END) AS BIGINT) AS predicted_fraud
FROM scored GROUP BY transaction_type ORDER BY predicted_fraud DESC, transaction_type ASC NULLS LAST"""

KPI_SUMMARY = with_ctes(CUSTOMER_TAGS, TRANSACTION_TAGS, SCORED_FACT, FRAUD_STATS_CTE, LATEST_AUDIT_CTE) + """
SELECT a.raw_transactions, a.clean_transactions, a.tx_pass_rate, s.actual_fraud, s.predicted_fraud,
       s.fraud_rate_pct, a.run_timestamp,
       CAST(round(100 - CAST(coalesce(a.tx_pass_rate, 0) AS DECIMAL(4,1)), 1) AS DOUBLE) AS reject_rate
FROM fraud_stats s LEFT JOIN latest_audit a ON true"""

_CONFUSION = """
counts AS (
  SELECT count_if(fraud_label = 1 AND fraud_predicted = 1) AS tp, count_if(fraud_label = 0 AND fraud_predicted = 1) AS fp,
         count_if(fraud_label = 1 AND fraud_predicted = 0) AS fn, count_if(fraud_label = 0 AND fraud_predicted = 0) AS tn
  FROM scored)"""

CLASSIFICATION_METRICS = with_ctes(CUSTOMER_TAGS, TRANSACTION_TAGS, SCORED_FACT, _CONFUSION) + """
SELECT accuracy, precision, recall,
       coalesce(2.0 * precision * recall / nullif(precision + recall, 0), 0.0) AS f1 FROM (
  SELECT coalesce(CAST(tp + tn AS DOUBLE) / nullif(CAST(tp + fp + fn + tn AS DOUBLE), 0), 0.0) AS accuracy,
         coalesce(CAST(tp AS DOUBLE) / nullif(CAST(tp + fp AS DOUBLE), 0), 0.0) AS precision,
         coalesce(CAST(tp AS DOUBLE) / nullif(CAST(tp + fn AS DOUBLE), 0), 0.0) AS recall
  FROM counts)"""

CONFUSION_MATRIX = with_ctes(CUSTOMER_TAGS, TRANSACTION_TAGS, SCORED_FACT, _CONFUSION) + """
SELECT 0 AS actual, 0 AS predicted, tn AS n FROM counts
UNION ALL SELECT 0, 1, fp FROM counts UNION ALL SELECT 1, 0, fn FROM counts UNION ALL SELECT 1, 1, tp FROM counts"""

# --- labels -------------------------------------------------------------------------------

_RISK = """
risk AS (
  SELECT customer_id, min(account_age_days) AS min_age, max(CAST(account_type = 'Loan' AS INTEGER)) AS any_loan
  FROM bank_customers WHERE customer_id IS NOT NULL GROUP BY customer_id)"""


def _rule_columns(table: str) -> str:
    return f"""
  SELECT t.*,
         coalesce(t.amount IS NOT NULL AND NOT isnan(t.amount) AND t.amount > 150000 AND coalesce(r.min_age, 365) < 60, false) AS rule1,
         coalesce(t.amount IS NOT NULL AND NOT isnan(t.amount) AND t.amount > 200000, false) AS rule2,
         coalesce(t.transaction_type = 'Withdrawal' AND r.any_loan = 1, false) AS rule3
  FROM {table} t LEFT JOIN risk r ON t.customer_id = r.customer_id"""


LABEL_FRAUD_RULES = with_ctes(_RISK, f"labelled AS ({_rule_columns('bank_transactions')})") + """
SELECT transaction_id, rule1, rule2, rule3, CAST(rule1 OR rule2 OR rule3 AS INTEGER) AS rule_label FROM labelled"""

RULE_LABEL_AGREEMENT = with_ctes(CUSTOMER_TAGS, TRANSACTION_TAGS, _RISK, f"labelled AS ({_rule_columns('fact_transactions')})") + """
SELECT CAST(a AS INTEGER) AS fraud_label, CAST(b AS INTEGER) AS rule_label,
       (SELECT count(*) FROM labelled WHERE fraud_label = a AND CAST(rule1 OR rule2 OR rule3 AS INTEGER) = b) AS n
FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) AS cells(a, b)"""

_TOKENS = "('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')"


def _untoken(column: str) -> str:
    return f"CASE WHEN {column} IN {_TOKENS} THEN NULL ELSE {column} END AS {column}"


CSV_ROUND_TRIP_CUSTOMERS = f"""
SELECT {_untoken('customer_id')}, {_untoken('name')}, age, {_untoken('city')}, {_untoken('account_type')},
       account_age_days, credit_score, {_untoken('branch_id')}
FROM bank_customers"""

CSV_ROUND_TRIP_TRANSACTIONS = f"""
SELECT {_untoken('transaction_id')}, {_untoken('customer_id')}, {_untoken('transaction_date')},
       {_untoken('transaction_type')}, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount,
       {_untoken('branch_id')}, fraud_label, extracted_at
FROM bank_transactions"""

GOVERN_RUN = with_ctes(CUSTOMER_TAGS, TRANSACTION_TAGS, AUDIT_CTE, f"violations AS ({CHECK_BODY})") + f"""
SELECT run_id, run_timestamp, raw_customers, clean_customers, raw_transactions, clean_transactions,
       {pct('clean_customers', 'raw_customers')} AS cust_pass_rate, {pct('clean_transactions', 'raw_transactions')} AS tx_pass_rate
FROM audit_new WHERE (SELECT count(*) FROM violations) = 0"""

REPORT_COUNTS_CTE = """
report_counts AS (
  SELECT 'latest_audit' AS report, CAST(least((SELECT count(*) FROM audit_runs), 1) AS BIGINT) AS n_rows
  UNION ALL SELECT 'monthly_volume', (SELECT count(*) FROM (SELECT DISTINCT year(date_id), month(date_id) FROM fact_transactions))
  UNION ALL SELECT 'account_distribution', (SELECT count(*) FROM (SELECT account_type FROM dim_customer GROUP BY account_type))
  UNION ALL SELECT 'top_branches', least(10, (SELECT count(*) FROM (SELECT branch_id FROM fact_transactions GROUP BY branch_id)))
  UNION ALL SELECT 'fraud_stats', 1
  UNION ALL SELECT 'fraud_by_type', (SELECT count(*) FROM (SELECT transaction_type FROM scored GROUP BY transaction_type))
  UNION ALL SELECT 'credit_distribution', (SELECT count(*) FROM (
      SELECT CASE WHEN credit_score BETWEEN 300 AND 499 THEN 1 WHEN credit_score BETWEEN 500 AND 649 THEN 2
                  WHEN credit_score BETWEEN 650 AND 749 THEN 3 WHEN credit_score BETWEEN 750 AND 900 THEN 4 ELSE 5 END AS b
      FROM dim_customer GROUP BY b))
  UNION ALL SELECT 'kpi_summary', 1)"""

REPORT_REFRESH = with_ctes(CUSTOMER_TAGS, TRANSACTION_TAGS, SCORED_FACT, REPORT_COUNTS_CTE) + "SELECT report, CAST(n_rows AS BIGINT) AS n_rows FROM report_counts"

WAREHOUSE_QUERY_BRANCH_MONTH = WAREHOUSE + """
SELECT * FROM fact_transactions
WHERE branch_id = 'BR-001' AND date_id >= DATE '2024-03-01' AND date_id < DATE '2024-04-01'"""

# The reference SQL of each job, by job name.
# --- jobs that change the stored warehouse ------------------------------------------------

CORRECTED_LOAD = with_ctes(
    CUSTOMER_TAGS,
    """
loaded AS (
  SELECT * FROM dim_customer WHERE name IS NOT NULL AND customer_id NOT IN (
    SELECT customer_id FROM dim_customer GROUP BY customer_id HAVING count(*) > 1))""",
    TRANSACTION_TAGS.replace("FROM dim_customer", "FROM loaded"),
) + """
SELECT transaction_id, customer_id, date_id, transaction_type, amount, branch_id, fraud_label,
       CAST(-1 AS INTEGER) AS fraud_predicted
FROM t_tagged WHERE failed_rule IS NULL AND NOT isinf(amount)
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY extracted_at DESC) = 1"""

DAILY_LOAD = WAREHOUSE + f"""
, clean AS (
  SELECT *, CAST(extracted_at AS DATE) AS load_date,
         min(CAST(extracted_at AS DATE)) OVER (PARTITION BY transaction_id) AS first_date
  FROM t_tagged WHERE failed_rule IS NULL),
days AS (SELECT CAST(extracted_at AS DATE) AS load_date, count(*) AS raw FROM bank_transactions GROUP BY ALL),
loaded AS (
  SELECT load_date, count(*) AS clean, count(DISTINCT transaction_id) FILTER (load_date = first_date) AS n_new,
         count(DISTINCT transaction_id) FILTER (load_date > first_date) AS n_corrected
  FROM clean GROUP BY ALL)
SELECT load_date, raw AS raw_transactions, coalesce(clean, 0) AS clean_transactions, coalesce(n_new, 0) AS n_new,
       coalesce(n_corrected, 0) AS n_corrected, {pct("coalesce(clean, 0)", "raw")} AS tx_pass_rate
FROM days LEFT JOIN loaded USING (load_date)"""

CUSTOMER_VELOCITY = WAREHOUSE + f"""
, daily AS (SELECT DISTINCT customer_id, date_id FROM fact_transactions)
SELECT f.transaction_id, f.customer_id, f.date_id, f.amount,
       (SELECT count(*) FROM fact_transactions r
        WHERE r.customer_id = f.customer_id AND r.date_id <= f.date_id AND r.date_id > f.date_id - 7) AS n_recent,
       (SELECT {money("r.amount")} FROM fact_transactions r
        WHERE r.customer_id = f.customer_id AND r.date_id <= f.date_id AND r.date_id > f.date_id - 7) AS recent_amount,
       CAST(f.date_id - (SELECT max(d.date_id) FROM daily d
        WHERE d.customer_id = f.customer_id AND d.date_id < f.date_id) AS INTEGER) AS days_since_previous
FROM fact_transactions f"""

MODEL_UPGRADE_REVIEW = """
WITH pairs AS (
  SELECT transaction_id, model_version AS old_model, fraud_predicted AS old,
         lead(model_version) OVER t AS new_model, lead(fraud_predicted) OVER t AS new
  FROM (SELECT DISTINCT * FROM fraud_scores WHERE fraud_predicted IS NOT NULL)
  WINDOW t AS (PARTITION BY transaction_id ORDER BY scored_at)),
labels AS (SELECT transaction_id, CAST(bool_or(fraud_label = 1) AS INTEGER) AS label FROM bank_transactions GROUP BY ALL)
SELECT old_model, new_model, count(*) AS n_rescored, count(*) FILTER (old = 0 AND new = 1) AS n_newly_flagged,
       count(*) FILTER (old = 1 AND new = 0) AS n_cleared, count(*) FILTER (new = label AND old <> label) AS n_fixed,
       count(*) FILTER (new <> label AND old = label) AS n_broken
FROM pairs JOIN labels USING (transaction_id) WHERE new IS NOT NULL GROUP BY ALL"""

FRAUD_REVIEW_QUEUE = with_ctes(
    CUSTOMER_TAGS, TRANSACTION_TAGS, SCORED_FACT, _RISK, f"labelled AS ({_rule_columns('fact_scored')})"
) + """
SELECT transaction_id, customer_id, date_id, transaction_type, amount, branch_id, rule1, rule2, rule3,
       count(*) OVER (PARTITION BY customer_id) AS customer_flags
FROM labelled WHERE fraud_predicted = 1"""

CUSTOMER_REPAIR_LIST = WAREHOUSE + f"""
, faults AS (
  SELECT customer_id, bool_or(NOT coalesce(age BETWEEN 18 AND 100, false)) AS bad_age,
         bool_or(NOT coalesce(credit_score BETWEEN 300 AND 900, false)) AS bad_score
  FROM bank_customers GROUP BY ALL)
SELECT t.customer_id, coalesce(any_value(bad_age), false) AS bad_age, coalesce(any_value(bad_score), false) AS bad_score,
       count(*) AS n_blocked, {money("amount")} AS blocked_amount
FROM t_tagged t LEFT JOIN faults f ON t.customer_id = f.customer_id WHERE failed_rule = 'T5' GROUP BY t.customer_id"""

_CLOSE = "CAST(last_day(date_id) + 5 AS DATE)"
MONTH_CLOSE_RESTATEMENT = WAREHOUSE + f"""
, clean AS (SELECT *, strftime(date_id, '%Y-%m') AS month_label, {_CLOSE} AS close FROM t_tagged WHERE failed_rule IS NULL),
marked AS (
  SELECT *, NOT EXISTS (FROM clean o WHERE o.transaction_id = c.transaction_id AND o.extracted_at > c.extracted_at) AS now,
         CAST(extracted_at AS DATE) <= close AND NOT EXISTS (
           FROM clean o WHERE o.transaction_id = c.transaction_id AND o.extracted_at > c.extracted_at
           AND CAST(o.extracted_at AS DATE) <= c.close) AS closed,
         EXISTS (FROM clean o WHERE o.transaction_id = c.transaction_id AND CAST(o.extracted_at AS DATE) <= c.close) AS was_known
  FROM clean c)
SELECT month_label,
       coalesce({money("CASE WHEN closed AND transaction_type = 'Deposit' THEN amount END")}, 0) AS closed_deposits,
       coalesce({money("CASE WHEN closed AND transaction_type = 'Withdrawal' THEN amount END")}, 0) AS closed_withdrawals,
       coalesce({money("CASE WHEN now AND transaction_type = 'Deposit' THEN amount END")}, 0) AS current_deposits,
       coalesce({money("CASE WHEN now AND transaction_type = 'Withdrawal' THEN amount END")}, 0) AS current_withdrawals,
       count(*) FILTER (now AND NOT was_known) AS n_late, count(*) FILTER (closed AND NOT now) AS n_corrected
FROM marked GROUP BY ALL"""

BY_JOB = {
    "profile_row_counts": PROFILE_ROW_COUNTS,
    "profile_missing_cells": PROFILE_MISSING_CELLS,
    "profile_duplicate_rows": PROFILE_DUPLICATE_ROWS,
    "label_prevalence": LABEL_PREVALENCE,
    "data_quality_scorecard": DATA_QUALITY_SCORECARD,
    "dedup_customers": DEDUP_CUSTOMERS,
    "reject_invalid_age": REJECT_INVALID_AGE,
    "fill_missing_city": FILL_MISSING_CITY,
    "reject_invalid_score": REJECT_INVALID_SCORE,
    "dedup_transactions": DEDUP_TRANSACTIONS,
    "reject_null_amount": REJECT_NULL_AMOUNT,
    "reject_nonpositive_amount": REJECT_NONPOSITIVE_AMOUNT,
    "reject_malformed_date": REJECT_MALFORMED_DATE,
    "reject_orphan_transactions": REJECT_ORPHAN_TRANSACTIONS,
    "customer_rule_funnel": CUSTOMER_RULE_FUNNEL,
    "transaction_rule_funnel": TRANSACTION_RULE_FUNNEL,
    "quarantine_customers": QUARANTINE_CUSTOMERS,
    "quarantine_transactions": QUARANTINE_TRANSACTIONS,
    "pass_rate_summary": PASS_RATE_SUMMARY,
    "check_constraints": CHECK_CONSTRAINTS,
    "dim_customer": DIM_CUSTOMER,
    "fact_transactions": FACT_TRANSACTIONS,
    "dim_date": DIM_DATE,
    "feature_join": FEATURE_JOIN,
    "label_encode": LABEL_ENCODE,
    "high_amount_flag": HIGH_AMOUNT_FLAG,
    "assemble_features": ASSEMBLE_FEATURES,
    "split_summary": SPLIT_SUMMARY,
    "balanced_class_weights": BALANCED_CLASS_WEIGHTS,
    "audit_record": AUDIT_RECORD,
    "latest_audit": LATEST_AUDIT,
    "monthly_volume": MONTHLY_VOLUME,
    "account_distribution": ACCOUNT_DISTRIBUTION,
    "top_branches": TOP_BRANCHES,
    "credit_distribution": CREDIT_DISTRIBUTION,
    "write_back_predictions": WRITE_BACK_PREDICTIONS,
    "fraud_stats": FRAUD_STATS,
    "fraud_by_type": FRAUD_BY_TYPE,
    "kpi_summary": KPI_SUMMARY,
    "classification_metrics": CLASSIFICATION_METRICS,
    "confusion_matrix": CONFUSION_MATRIX,
    "label_fraud_rules": LABEL_FRAUD_RULES,
    "rule_label_agreement": RULE_LABEL_AGREEMENT,
    "csv_round_trip_customers": CSV_ROUND_TRIP_CUSTOMERS,
    "csv_round_trip_transactions": CSV_ROUND_TRIP_TRANSACTIONS,
    "govern_run": GOVERN_RUN,
    "report_refresh": REPORT_REFRESH,
    "warehouse_query_branch_month": WAREHOUSE_QUERY_BRANCH_MONTH,
    "branch_month_profile": BRANCH_MONTH_PROFILE,
    "late_arrival_report": LATE_ARRIVAL_REPORT,
    "resend_corrections": RESEND_CORRECTIONS,
    "corrected_load": CORRECTED_LOAD,
    "daily_load": DAILY_LOAD,
    "customer_velocity": CUSTOMER_VELOCITY,
    "model_upgrade_review": MODEL_UPGRADE_REVIEW,
    "fraud_review_queue": FRAUD_REVIEW_QUEUE,
    "customer_repair_list": CUSTOMER_REPAIR_LIST,
    "month_close_restatement": MONTH_CLOSE_RESTATEMENT,
}

"""DuckDB reference queries for the streaming jobs' expected output once all input is processed."""

from duewatch.plans.evaluation_sql import VALID_SCORE
from duewatch.plans.invoices_sql import (
    RECEIVABLE,
    normalize_tax_id_sql,
    label_invoices_sql,
)
from duewatch.plans.refresh_sql import MERGED_INVOICES, latest_records_sql
from duewatch.plans.scoring_sql import latest_features_sql

LABELLED_UPDATES = f"""
SELECT DISTINCT update_id, invoice_id, company_id, billing_mode, issue_date, due_date, paid_date,
       maturity_date, amount, txn_count, delay, outcome, data_consulta
FROM ({label_invoices_sql("invoice_updates")})"""

CURRENT_INVOICES = f"SELECT * EXCLUDE (change_type) FROM ({MERGED_INVOICES})"

RECENTLY_BILLED_BY_DAY = f"""
SELECT day + later::INT AS run_date, count(DISTINCT invoice_id) AS n_invoices,
       count(DISTINCT digits) AS n_tax_ids, count(DISTINCT left(digits, 8)) AS n_companies
FROM (SELECT invoice_id, fim_periodo::DATE AS day, {normalize_tax_id_sql("cnpj_frota")} AS digits,
             unnest(range(8)) AS later
      FROM invoice_updates)
WHERE day IS NOT NULL AND digits IS NOT NULL GROUP BY run_date"""

OVERDUE_INVOICES = f"""
SELECT invoice_id, company_id, due_date, maturity_date, amount,
       len([day FOR day IN generate_series(due_date + 1, clock::DATE, INTERVAL 1 DAY)
            IF isodow(day) < 6 AND NOT list_contains(closed, day::DATE)])::INT AS days_overdue
FROM (SELECT *, (SELECT max(data_consulta) FROM invoice_updates) AS clock,
             (SELECT coalesce(list(holiday_date), []) FROM holidays) AS closed
      FROM ({label_invoices_sql(f"({latest_records_sql('invoice_updates', 'invoice_id')})")}))
WHERE {RECEIVABLE} AND paid_date IS NULL AND maturity_date::TIMESTAMP < clock"""

SCORES_WITH_PAYMENTS = f"""
SELECT DISTINCT score_id, update_id, invoice_id, company_id, due_date, score, delay, outcome,
       (outcome = 'late_major')::INT AS label
FROM live_scores JOIN ({LABELLED_UPDATES}) USING (company_id, due_date)
WHERE {VALID_SCORE} AND billing_mode = 1 AND paid_date IS NOT NULL
  AND data_consulta BETWEEN scored_at AND scored_at + INTERVAL 90 DAY"""

CURRENT_FEATURES = f"""
SELECT company_id, due_date, issue_date, outcome, history
FROM ({latest_features_sql(f"({MERGED_INVOICES})")})"""

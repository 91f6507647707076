"""DuckDB SQL for the portfolio reports."""

from duewatch.plans import defaults
from duewatch.plans.accounts_sql import PROFILES, TRAITS
from duewatch.plans.evaluation_sql import latest_scores_sql
from duewatch.plans.invoices_sql import LABELLED_INVOICES, LEDGER, RECEIVABLE
from duewatch.plans.scoring_sql import SCORING_LEDGER

_RECEIVABLES = f"(SELECT * FROM ({LABELLED_INVOICES}) WHERE {RECEIVABLE})"
_BY_MONTH = (
    f"SELECT *, date_trunc('month', due_date)::DATE AS due_month FROM ({LEDGER})"
)

MONTHLY_OUTCOME_MIX = f"""
WITH ledger AS ({_BY_MONTH}),
grid AS (
    SELECT due_month, count(*) AS n_month,
           unnest(['early', 'on_time', 'late_minor', 'late_major', 'unpaid']) AS outcome
    FROM ledger GROUP BY due_month),
mix AS (
    SELECT due_month, outcome, count(company_id) AS n_invoices,
           count(DISTINCT company_id) AS n_companies,
           coalesce(sum(amount), 0)::DECIMAL(28, 2) AS amount,
           n_invoices / max(n_month) AS share, avg(delay) AS mean_delay
    FROM grid LEFT JOIN ledger USING (due_month, outcome) GROUP BY due_month, outcome)
SELECT mix.*, earlier.share AS previous_share
FROM mix LEFT JOIN mix earlier
    ON earlier.outcome = mix.outcome AND earlier.due_month = mix.due_month - INTERVAL 1 MONTH"""

ROLL_RATES = f"""
SELECT due_quarter, from_outcome, to_outcome, count(*) AS n_pairs,
       count(*) / sum(count(*)) OVER (PARTITION BY due_quarter, from_outcome) AS rate,
       avg(gap) AS mean_gap_days
FROM (
    SELECT date_trunc('quarter', lead(due_date) OVER company)::DATE AS due_quarter,
           outcome AS from_outcome, lead(outcome) OVER company AS to_outcome,
           lead(due_date) OVER company - due_date AS gap
    FROM ({LEDGER}) WINDOW company AS (PARTITION BY company_id ORDER BY due_date))
WHERE to_outcome IS NOT NULL GROUP BY due_quarter, from_outcome, to_outcome"""

VINTAGE_DEFAULT_CURVES = f"""
WITH ledger AS (
    SELECT *, min(due_month) OVER (PARTITION BY company_id) AS cohort,
           max(due_month) OVER () AS last_month
    FROM ({_BY_MONTH})),
ages AS (
    SELECT cohort, unnest(
        generate_series(0, date_diff('month', cohort, max(last_month))))::INT AS age_months
    FROM ledger GROUP BY cohort)
SELECT cohort, age_months, count(DISTINCT company_id) AS n_companies,
       count(DISTINCT company_id)
           FILTER (date_diff('month', cohort, due_month) = age_months) AS n_billed,
       count(*) FILTER (
           outcome = 'unpaid' AND date_diff('month', cohort, due_month) <= age_months
       ) AS n_defaulted,
       n_defaulted / n_companies AS default_rate
FROM ages JOIN ledger USING (cohort) GROUP BY cohort, age_months"""

LATE_RATES_BY_PROFILE = f"""
SELECT {", ".join(f"coalesce({trait}, '(all)') AS {trait}" for trait in TRAITS)},
       count(*) AS n_invoices, count(DISTINCT company_id) AS n_companies,
       count(*) FILTER (outcome IN ('late_major', 'unpaid')) AS n_late,
       count(*) FILTER (outcome = 'unpaid') AS n_unpaid, n_late / n_invoices AS late_rate
FROM (
    SELECT company_id, outcome,
           {", ".join(f"coalesce({trait}::VARCHAR, '(none)') AS {trait}" for trait in TRAITS)}
    FROM ({LEDGER}) LEFT JOIN ({PROFILES}) USING (company_id))
GROUP BY CUBE ({", ".join(TRAITS)}) HAVING count(*) > 0"""

RECEIVABLES_BY_AGE = f"""
SELECT coalesce(state, '(none)') AS state,
       CASE WHEN age > 120 THEN 'over_120' WHEN age > 90 THEN '91_120' WHEN age > 60 THEN '61_90'
            WHEN age > 30 THEN '31_60' WHEN age > 0 THEN '1_30' ELSE 'not_due' END AS bucket,
       count(*) AS n_invoices, count(DISTINCT company_id) AS n_companies,
       coalesce(sum(amount), 0)::DECIMAL(28, 2) AS amount
FROM (
    SELECT company_id, amount, DATE '{defaults.AS_OF}' - due_date AS age FROM {_RECEIVABLES}
    GROUP BY invoice_id, company_id, due_date, amount HAVING max(paid_date) IS NULL)
LEFT JOIN ({PROFILES}) USING (company_id) GROUP BY ALL"""

EXPECTED_COLLECTIONS = f"""
WITH book AS (
    SELECT company_id, amount, min(issue_date) - due_date AS issued,
           min(paid_date) - due_date AS paid, DATE '{defaults.AS_OF}' - due_date AS age
    FROM {_RECEIVABLES} WHERE amount > 0 GROUP BY invoice_id, company_id, due_date, amount),
rates AS (
    SELECT day, count(*) FILTER (day = paid) / count(*) AS rate
    FROM (SELECT paid, unnest(range(issued, least(age, paid + 1))) AS day FROM book) GROUP BY day)
SELECT company_id, horizon_days, count(*) AS n_open, sum(amount)::DECIMAL(28, 2) AS open_amount,
       sum(amount::DOUBLE * (
           SELECT 1 - coalesce(product(1 - rate), 1) FROM rates
           WHERE day >= age AND day < age + horizon_days)) AS expected_amount
FROM (SELECT *, unnest([7, 14, 30, 60]) AS horizon_days FROM book WHERE paid IS NULL)
GROUP BY company_id, horizon_days"""

COLLECTION_WORKLIST = f"""
SELECT coalesce(state, '(none)') AS state,
       row_number() OVER (PARTITION BY coalesce(state, '(none)')
                          ORDER BY round(score * amount, 6) DESC, company_id)::INT AS position,
       company_id, due_date, amount, score, score * amount AS amount_at_risk
FROM ({SCORING_LEDGER})
JOIN ({latest_scores_sql(f"scored_at::DATE <= DATE '{defaults.AS_OF}'")}) USING (company_id, due_date)
LEFT JOIN ({PROFILES}) USING (company_id)
WHERE outcome = 'unpaid' AND amount > 0 QUALIFY position <= 50"""

DELAY_QUANTILES = f"""
SELECT period, count(*) AS n_rows, quantile_disc(delay, 0.5) AS p50,
       quantile_disc(delay, 0.9) AS p90, quantile_disc(delay, 0.99) AS p99
FROM (SELECT delay, unnest([strftime(due_date, '%Y-%m'), 'all']) AS period FROM {_RECEIVABLES})
WHERE delay IS NOT NULL GROUP BY period"""

EXACT_BILLED_COMPANIES = f"""
WITH billed AS (
    SELECT date_trunc('month', issue_date)::DATE AS month, company_id,
           CASE WHEN outcome = 'late_major' THEN company_id END AS late_id
    FROM {_RECEIVABLES})
SELECT issue_month, count(*) FILTER (month = issue_month) AS n_rows,
       count(DISTINCT company_id) FILTER (month = issue_month) AS companies,
       count(DISTINCT late_id) FILTER (month = issue_month) AS late_companies,
       count(DISTINCT company_id) AS companies_12m, count(DISTINCT late_id) AS late_companies_12m
FROM (SELECT DISTINCT month AS issue_month FROM billed)
JOIN billed ON date_diff('month', month, issue_month) BETWEEN 0 AND 11 GROUP BY issue_month"""

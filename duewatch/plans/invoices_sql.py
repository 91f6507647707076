"""DuckDB SQL for the ledger jobs, applying each rule explicitly with a daily calendar table."""

LEDGER_COLUMNS = "company_id, due_date, paid_date, maturity_date, issue_date, amount, txn_count, delay, outcome"
RECEIVABLE = "company_id IS NOT NULL AND billing_mode = 1 AND due_date > issue_date"
MATURE = "maturity_date::TIMESTAMP < data_consulta"
RANK_IN_DAY = """row_number() OVER (
    PARTITION BY company_id, due_date
    ORDER BY delay DESC NULLS FIRST, amount DESC NULLS LAST, issue_date, paid_date,
             txn_count NULLS LAST)"""


def normalize_tax_id_sql(column: str) -> str:
    """Return SQL that zero-pads a raw tax ID to 14 digits, yielding null if it is invalid."""
    is_valid = f"regexp_full_match({column}, '[0-9]{{1,14}}')"
    return f"CASE WHEN {is_valid} THEN lpad({column}, 14, '0') END"


def company_id_sql(column: str) -> str:
    """Return SQL that extracts the company ID from a raw tax ID, yielding null if it is invalid."""
    return rf"regexp_replace({normalize_tax_id_sql(column)}, '(..)(...)(...).*', '\1.\2.\3')"


def label_invoices_sql(source: str) -> str:
    """Return SQL that labels the invoices in ``source``, preserving all input columns."""
    return f"""
WITH dated AS (
    SELECT *, {company_id_sql("cnpj_frota")} AS company_id, modalidade_da_frota AS billing_mode,
           fim_periodo::DATE AS issue_date, data_pagamento::DATE AS paid_date,
           regexp_replace(vencimento::DATE::VARCHAR, '^2102', '2022')::DATE AS due_date
    FROM {source}),
days AS (
    SELECT unnest(generate_series(
        min(least(due_date, paid_date)), max(greatest(due_date, paid_date)) + 60, INTERVAL 1 DAY
    ))::DATE AS day
    FROM dated),
calendar AS (
    SELECT day, count(*) FILTER (
        isodow(day) < 6 AND day NOT IN (SELECT holiday_date FROM holidays)
    ) OVER (ORDER BY day) AS ordinal
    FROM days),
business AS (SELECT ordinal, min(day) AS day FROM calendar GROUP BY ordinal)
SELECT dated.*, business.day AS maturity_date, valor_total AS amount, transacoes AS txn_count,
       (paid.ordinal - due.ordinal)::INT AS delay,
       CASE WHEN delay < 0 THEN 'early' WHEN delay = 0 THEN 'on_time'
            WHEN delay <= 5 THEN 'late_minor' WHEN delay > 5 THEN 'late_major'
            ELSE 'unpaid' END AS outcome
FROM dated
LEFT JOIN calendar due ON due.day = due_date
LEFT JOIN calendar paid ON paid.day = paid_date
LEFT JOIN business ON business.ordinal = due.ordinal + 6"""


def truncate_at_default_sql(source: str, condition: str) -> str:
    """Return SQL for receivables matching ``condition``, up to each company's first default."""
    return f"""
SELECT * FROM ({label_invoices_sql(source)}) WHERE {RECEIVABLE} AND {condition}
QUALIFY coalesce(
    due_date <= min(due_date) FILTER (outcome = 'unpaid') OVER (PARTITION BY company_id), true)"""


def ledger_sql(source: str, condition: str = MATURE) -> str:
    """Return SQL that builds the ledger from the raw invoices in ``source``."""
    return f"""
SELECT {LEDGER_COLUMNS} FROM ({truncate_at_default_sql(source, condition)}) QUALIFY {RANK_IN_DAY} = 1"""


LABELLED_INVOICES = f"""
SELECT invoice_id, company_id, billing_mode, issue_date, due_date, paid_date, maturity_date,
       amount, txn_count, delay, outcome
FROM ({label_invoices_sql("invoices")})"""

LEDGER = ledger_sql("invoices")

DROPS_BY_REASON = f"""
WITH tested AS (
    SELECT *, CASE WHEN company_id IS NULL THEN 1
                   WHEN billing_mode IS DISTINCT FROM 1 THEN 2
                   WHEN due_date IS NULL THEN 3
                   WHEN issue_date IS NULL OR due_date <= issue_date THEN 4
                   WHEN NOT ({MATURE}) THEN 5 END AS failed
    FROM ({label_invoices_sql("invoices")})),
judged AS (
    SELECT amount, CASE
        WHEN failed IS NOT NULL THEN failed
        WHEN due_date > min(due_date) FILTER (outcome = 'unpaid')
                        OVER (PARTITION BY failed, company_id) THEN 6
        WHEN {RANK_IN_DAY.replace("PARTITION BY", "PARTITION BY failed,")} > 1 THEN 7
        ELSE 8 END AS found
    FROM tested)
SELECT reason_no, reason, count(found) AS n_rows, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS amount
FROM (VALUES (1, 'bad_tax_id'), (2, 'other_mode'), (3, 'no_due_date'), (4, 'due_not_after_issue'),
             (5, 'not_mature'), (6, 'after_first_unpaid'), (7, 'same_day'), (8, 'kept')
     ) reasons(reason_no, reason)
LEFT JOIN judged ON found = reason_no
GROUP BY reason_no, reason"""

FIRST_DEFAULTS = f"""
WITH settled AS (
    SELECT *, min(due_date) FILTER (outcome = 'unpaid')
              OVER (PARTITION BY company_id) AS first_unpaid_date
    FROM ({label_invoices_sql("invoices")}) WHERE {RECEIVABLE} AND {MATURE})
SELECT company_id, first_unpaid_date, (first_unpaid_date - min(due_date))::INT AS days_to_default,
       count(DISTINCT invoice_id) FILTER (due_date > first_unpaid_date) AS n_later,
       count(DISTINCT invoice_id)
           FILTER (due_date > first_unpaid_date AND paid_date IS NOT NULL) AS n_later_paid,
       max(due_date) FILTER (due_date > first_unpaid_date) AS last_due_date
FROM settled WHERE first_unpaid_date IS NOT NULL
GROUP BY company_id, first_unpaid_date"""

SAME_DAY_CONFLICTS = f"""
SELECT company_id, due_date, count(*) AS n_rows, count(DISTINCT invoice_id) AS n_invoices,
       count(DISTINCT outcome)::INT AS n_outcomes, max(outcome) FILTER (place = 1) AS kept_outcome,
       arg_min(outcome, list_position(
           ['early', 'on_time', 'late_minor', 'late_major', 'unpaid'], outcome)) AS best_outcome,
       max(amount) FILTER (place = 1) AS kept_amount,
       coalesce(sum(amount) FILTER (place > 1), 0)::DECIMAL(28, 2) AS dropped_amount
FROM (SELECT *, {RANK_IN_DAY} AS place FROM ({truncate_at_default_sql("invoices", MATURE)}))
GROUP BY company_id, due_date HAVING count(*) > 1"""

LATEST_INVOICES = f"""
SELECT *, last_value(paid_date IGNORE NULLS) OVER in_order AS last_paid_date,
       last_value(delay IGNORE NULLS) OVER in_order AS last_delay
FROM ({LEDGER})
WINDOW in_order AS (PARTITION BY company_id ORDER BY due_date)
QUALIFY due_date = max(due_date) OVER (PARTITION BY company_id)"""

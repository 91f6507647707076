"""DuckDB SQL for the scoring table jobs."""

from datetime import date

from duewatch.operators.features import HISTORY_FEATURES
from duewatch.plans import defaults
from duewatch.plans.accounts_sql import PROFILES, TRAITS
from duewatch.plans.extraction_sql import RECENT_EXTRACT, recent_extract_sql
from duewatch.plans.features_sql import (
    PACKED_HISTORY,
    PACKED_TRAINING_TABLE,
    history_features_sql,
)
from duewatch.plans.invoices_sql import LEDGER_COLUMNS, company_id_sql, ledger_sql


def latest_features_sql(source: str) -> str:
    """Return SQL for each company's latest open-ledger row in ``source``, with packed features."""
    return f"""
SELECT {LEDGER_COLUMNS}, {PACKED_HISTORY} FROM ({history_features_sql(ledger_sql(source, "true"))})
QUALIFY due_date = max(due_date) OVER (PARTITION BY company_id)"""


def _scoring_table_sql(source: str) -> str:
    return f"""
SELECT latest.*, {", ".join(TRAITS)}
FROM ({latest_features_sql(source)}) latest LEFT JOIN ({PROFILES}) USING (company_id)"""


def _replay_sql(day: date) -> str:
    snapshot_query = f"""(
    SELECT * REPLACE (
        CASE WHEN data_pagamento < DATE '{day}' THEN data_pagamento END AS data_pagamento)
    FROM invoices WHERE fim_periodo < DATE '{day}')"""
    return f"""
SELECT DATE '{day}' AS run_date, company_id, due_date, issue_date, outcome, history
FROM ({latest_features_sql(f"({recent_extract_sql(snapshot_query, day)})")})"""


SCORING_LEDGER = ledger_sql(f"({RECENT_EXTRACT})", "true")

SCORING_TABLE = _scoring_table_sql(f"({RECENT_EXTRACT})")

COMPANY_SCORING_TABLE = _scoring_table_sql(
    f"""(SELECT * FROM invoices WHERE {company_id_sql("cnpj_frota")} IN (
        SELECT {company_id_sql("cnpj_frota")} FROM ({RECENT_EXTRACT})))"""
)

REPLAYED_SCORING_TABLES = " UNION ALL ".join(map(_replay_sql, defaults.BACKFILL_DATES))

TRAINING_SERVING_SKEW = f"""
WITH pairs AS (
    SELECT run_date, unnest({HISTORY_FEATURES}) AS feature,
           unnest(served.history) AS early, unnest(trained.history) AS late
    FROM ({REPLAYED_SCORING_TABLES}) served
    LEFT JOIN ({PACKED_TRAINING_TABLE}) trained USING (company_id, due_date)),
gaps AS (
    SELECT *, if(abs(early - late) <= 1e-6 * greatest(1, abs(late)), 0, abs(early - late)) AS gap
    FROM pairs)
SELECT run_date, feature, count(*) AS n_served, count(gap) AS n_pairs,
       count(*) FILTER (gap > 0) AS n_different, avg(gap) AS mean_gap, max(gap) AS max_gap
FROM gaps GROUP BY ALL"""

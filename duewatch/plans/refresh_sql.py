"""DuckDB SQL that computes the expected output of the refresh jobs with a full rebuild."""

from duewatch.plans import defaults
from duewatch.plans.accounts_sql import profiles_sql
from duewatch.plans.features_sql import PACKED_HISTORY, training_table_sql
from duewatch.plans.invoices_sql import LEDGER, ledger_sql


def latest_records_sql(updates: str, key: str) -> str:
    """Return SQL that selects the latest record in ``updates`` for each ``key``."""
    return f"""
SELECT * EXCLUDE (update_id) FROM {updates}
QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY data_consulta DESC, update_id DESC) = 1"""


def _upsert_sql(table: str, updates: str, key: str) -> str:
    return f"""
WITH applied AS (
    SELECT * FROM ({latest_records_sql(updates, key)}) newest WHERE NOT EXISTS (
        FROM {table} held
        WHERE held.{key} = newest.{key} AND held.data_consulta >= newest.data_consulta))
SELECT *, 'kept' AS change_type FROM {table} WHERE {key} NOT IN (SELECT {key} FROM applied)
UNION ALL
SELECT *, CASE WHEN {key} IN (SELECT {key} FROM {table}) THEN 'updated' ELSE 'inserted' END
FROM applied"""


MERGED_INVOICES = _upsert_sql("invoices", "invoice_updates", "invoice_id")

REFRESHED_LEDGER = ledger_sql(
    f"({MERGED_INVOICES})", f"maturity_date < TIMESTAMP '{defaults.REFRESHED_AT}'"
)

REFRESHED_PROFILES = profiles_sql(
    f"({_upsert_sql('fleet_accounts', 'account_updates', 'account_id')})"
)

REFRESHED_TRAINING_TABLE = training_table_sql(
    REFRESHED_LEDGER, REFRESHED_PROFILES, PACKED_HISTORY
)

LEDGER_CHANGES = f"""
SELECT company_id, due_date,
       CASE WHEN a.outcome IS NULL THEN 'inserted' WHEN b.outcome IS NULL THEN 'deleted'
            ELSE 'updated' END AS change_type,
       a.outcome AS old_outcome, b.outcome AS new_outcome, a.delay AS old_delay,
       b.delay AS new_delay, a.amount AS old_amount, b.amount AS new_amount,
       coalesce((a.outcome IN ('late_major', 'unpaid')) <> (b.outcome IN ('late_major', 'unpaid')),
                false) AS label_flipped
FROM ({LEDGER}) a FULL JOIN ({REFRESHED_LEDGER}) b USING (company_id, due_date)
WHERE a IS DISTINCT FROM b"""

"""DuckDB SQL for the weekly scoring table, with one column per feature."""

from duewatch.plans import defaults
from duewatch.plans.extraction_sql import recent_extract_sql
from duewatch.plans.features_sql import history_features_sql
from duewatch.plans.invoices_sql import ledger_sql
from duewatch.plans.refresh_sql import MERGED_INVOICES, REFRESHED_PROFILES

_RECENT = recent_extract_sql("merged", defaults.REFRESHED_AT.date())

WEEKLY_SCORING_TABLE = f"""
WITH merged AS ({MERGED_INVOICES})
SELECT * FROM ({history_features_sql(ledger_sql(f"({_RECENT})", "true"))})
LEFT JOIN ({REFRESHED_PROFILES}) USING (company_id)
QUALIFY due_date = max(due_date) OVER (PARTITION BY company_id)"""

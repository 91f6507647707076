"""DuckDB SQL equivalents of the extraction jobs."""

from datetime import date

from duewatch.plans import defaults
from duewatch.plans.invoices_sql import normalize_tax_id_sql


def _snapshot_sql(table: str, *string_columns: str) -> str:
    nullif_exprs = ", ".join(f"nullif({name}, '') AS {name}" for name in string_columns)
    timestamp_expr = f"TIMESTAMP '{defaults.EXTRACTED_AT}' AS data_consulta"
    return f"SELECT * REPLACE ({nullif_exprs}, {timestamp_expr}) FROM {table}"


def recent_extract_sql(source: str, as_of: date) -> str:
    """Build SQL for the ``source`` rows whose tax ID was billed since a week before ``as_of``."""
    return f"""
SELECT * FROM {source} WHERE {normalize_tax_id_sql("cnpj_frota")} IN (
    SELECT {normalize_tax_id_sql("cnpj_frota")} FROM {source} WHERE fim_periodo >= DATE '{as_of}' - 7)"""


BILLING_SNAPSHOT = _snapshot_sql("invoices", "cnpj_frota", "observacao")

ACCOUNT_SNAPSHOT = _snapshot_sql(
    "fleet_accounts",
    "cnpj",
    "razao_social",
    "cargo_dono",
    "estado",
    "email_dono",
    "municipio",
)

RECENT_EXTRACT = recent_extract_sql("invoices", defaults.AS_OF)

RECENT_SNAPSHOT = _snapshot_sql(
    f"({recent_extract_sql('invoices', defaults.EXTRACTED_AT.date())})",
    "cnpj_frota",
    "observacao",
)

_TIMESTAMP_COLUMNS = {
    "invoices": [
        "inicio_periodo",
        "fim_periodo",
        "vencimento",
        "data_pagamento",
        "data_consulta",
    ],
    "fleet_accounts": ["data_inicio_contrato", "data_consulta"],
}
DATE_RANGES = " UNION ALL ".join(f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, min({column})::DATE AS min_date,
       max({column})::DATE AS max_date, count(*) AS n_rows,
       count(*) FILTER ({column} IS NULL) AS n_null
FROM {table}""" for table, columns in _TIMESTAMP_COLUMNS.items() for column in columns)

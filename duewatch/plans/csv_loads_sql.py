"""DuckDB SQL equivalents of the CSV loading jobs."""

from duewatch.plans.accounts_sql import profiles_sql
from duewatch.plans.invoices_sql import ledger_sql

_FIELD_PATTERN = r'(?:"(?:[^"]|"")*"|[^",\r\n]*)'
_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)?"
_MONEY_TYPE = "DECIMAL(18, 2)"

# Maps each source to (table name, tax ID column alias, required column types).
_EXPORTS = {
    "billing": (
        "invoice_csv",
        "cnpj_frota",
        {
            "modalidade_da_frota": "INT",
            "inicio_periodo": "TIMESTAMP",
            "fim_periodo": "TIMESTAMP",
            "vencimento": "TIMESTAMP",
            "data_pagamento": "TIMESTAMP",
            "valor_total_r$": _MONEY_TYPE,
            "transacoes": "BIGINT",
            "data_consulta": "TIMESTAMP",
        },
    ),
    "accounts": (
        "account_csv",
        "cnpj",
        {
            "modalidade": "INT",
            "cargo_dono": "VARCHAR",
            "estado": "VARCHAR",
            "email_dono": "VARCHAR",
            "municipio": "VARCHAR",
            "data_inicio_contrato": "TIMESTAMP",
            "data_consulta": "TIMESTAMP",
        },
    ),
}

_FIELDS_SQL = f"""CASE WHEN line <> '' AND regexp_full_match(line, '{_FIELD_PATTERN}(,{_FIELD_PATTERN})*') THEN [
    CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END
    FOR f IN regexp_extract_all(line || ',', '({_FIELD_PATTERN}),', 1)] END"""


def _headers_sql(source: str) -> str:
    table, _, required_columns = _EXPORTS[source]
    return rf"""
SELECT '{source}' AS source, file_id,
       coalesce([
           strip_accents(lower(translate(regexp_replace(
               regexp_replace(h, '([A-Z])([A-Z][a-z])', '\1_\2', 'g'),
               '([a-z0-9])([A-Z])', '\1_\2', 'g'), ' -', '__')))
           FOR h IN {_FIELDS_SQL}], []) AS names,
       [n FOR n IN names IF contains(n, 'cnpj')][1] AS tax_column,
       list_sort([n FOR n IN {list(required_columns)} IF NOT list_contains(names, n)]
                 || CASE WHEN tax_column IS NULL THEN ['cnpj'] ELSE [] END) AS missing,
       CASE WHEN len(names) = 0 THEN 'no_header' WHEN len(missing) > 0 THEN 'missing_column'
            WHEN list_unique(names) < len(names) THEN 'duplicate_column' ELSE 'ok' END AS status
FROM (SELECT file_id, max(line) FILTER (line_no = 0) AS line FROM {table} GROUP BY file_id)"""


def _field_text_sql(header: str) -> str:
    return f"nullif(fields[list_position(names, {header})], '')"


def _typed_value_sql(header: str, sql_type: str) -> str:
    patterns = {
        "VARCHAR": "(?s).*",
        "TIMESTAMP": _TIMESTAMP_PATTERN,
        _MONEY_TYPE: r"-?\d+(\.\d\d?0*)?",
    }
    text = _field_text_sql(repr(header))
    pattern = patterns.get(sql_type, r"-?\d+(\.0+)?")
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN try_cast({text} AS {sql_type}) END"


def _validated_lines_sql(source: str) -> str:
    table, _, required_columns = _EXPORTS[source]

    def cast_failed_sql(*sql_types: str) -> str:
        return " OR ".join(
            f"({_field_text_sql(repr(header))} IS NOT NULL AND {_typed_value_sql(header, sql_type)} IS NULL)"
            for header, sql_type in required_columns.items()
            if sql_type in sql_types
        )

    return f"""
SELECT *, {cast_failed_sql("TIMESTAMP")} AS bad_date,
       CASE WHEN status <> 'ok' THEN 'refused' WHEN line = '' THEN 'empty'
            WHEN len(fields) IS DISTINCT FROM len(names) THEN 'malformed'
            WHEN {cast_failed_sql("INT", "BIGINT", _MONEY_TYPE)} THEN 'bad_number' ELSE 'accepted' END AS verdict
FROM (SELECT *, {_FIELDS_SQL} AS fields FROM {table} WHERE line_no > 0)
JOIN ({_headers_sql(source)}) USING (file_id)"""


def _accepted_rows_sql(source: str) -> str:
    _, tax_id_alias, required_columns = _EXPORTS[source]
    select_list = ", ".join(
        f"{_typed_value_sql(header, sql_type)} AS {header.removesuffix('_r$')}"
        for header, sql_type in required_columns.items()
    )
    return f"""
SELECT file_id, line_no, {_field_text_sql("tax_column")} AS {tax_id_alias}, {select_list}
FROM ({_validated_lines_sql(source)}) WHERE verdict = 'accepted'"""


HEADER_CHECKS = " UNION ALL ".join(map(_headers_sql, _EXPORTS))

LINES_BY_VERDICT = " UNION ALL ".join(f"""
SELECT files.source, file_id, files.status, count(verdict) AS n_lines,
       count(*) FILTER (verdict = 'refused') AS n_refused,
       count(*) FILTER (verdict = 'empty') AS n_empty,
       count(*) FILTER (verdict = 'malformed') AS n_malformed,
       count(*) FILTER (verdict = 'bad_number') AS n_bad_number,
       count(*) FILTER (verdict = 'accepted') AS n_accepted,
       count(*) FILTER (verdict = 'accepted' AND bad_date) AS n_bad_date
FROM ({_headers_sql(source)}) files LEFT JOIN ({_validated_lines_sql(source)}) USING (file_id)
GROUP BY ALL""" for source in _EXPORTS)

REJECTED_LINES = " UNION ALL ".join(
    f"""
SELECT source, file_id, line_no, verdict AS reason, line
FROM ({_validated_lines_sql(source)}) WHERE verdict IN ('refused', 'malformed', 'bad_number')"""
    for source in _EXPORTS
)

BILLING_ROWS = _accepted_rows_sql("billing")

ACCOUNT_ROWS = _accepted_rows_sql("accounts")

EXPORTED_LEDGER = ledger_sql(f"({BILLING_ROWS})")

EXPORTED_PROFILES = profiles_sql(f"({ACCOUNT_ROWS})")

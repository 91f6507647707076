"""DuckDB SQL reference implementations of the account jobs."""

from duewatch.functions.account_traits import (
    CAPITALS,
    OTHER_STATES,
    PUBLIC_MAIL_PROVIDERS,
)
from duewatch.plans.invoices_sql import LEDGER, company_id_sql, normalize_tax_id_sql

TRAITS = ("corporate_email", "owner_role", "state", "in_capital")


def traits_sql(source: str) -> str:
    """Return SQL selecting the credit-billed accounts in ``source`` with company ID and traits."""
    return f"""
SELECT *, {company_id_sql("cnpj")} AS company_id, lower(strip_accents(cargo_dono)) AS title,
       CASE WHEN regexp_matches(title, 'president|prop|dono|dona') THEN 'owner'
            WHEN regexp_matches(title, 'soc|ceo') THEN 'partner'
            WHEN regexp_matches(title, 'dir|execut') THEN 'director'
            WHEN regexp_matches(title, 'ger|ges|sup|coord|adm') THEN 'manager'
            WHEN title <> 'nan' THEN 'other' END AS owner_role,
       (string_split(string_split(email_dono, '@')[-1], '.')[1]
            NOT IN {PUBLIC_MAIL_PROVIDERS})::INT AS corporate_email,
       CASE WHEN estado IN {OTHER_STATES} THEN 'Outros' ELSE estado END AS state,
       (lower(municipio) IN {CAPITALS})::INT AS in_capital
FROM {source} WHERE modalidade = 1"""


def profiles_sql(source: str) -> str:
    """Return SQL building company profiles from the accounts in ``source``."""
    mode_joins = "".join(f"""
LEFT JOIN (
    SELECT company_id, {trait} FROM traits WHERE {trait} IS NOT NULL GROUP BY company_id, {trait}
    QUALIFY row_number() OVER (PARTITION BY company_id ORDER BY count(*) DESC, {trait}) = 1
) USING (company_id)""" for trait in TRAITS)
    return f"""
WITH traits AS ({traits_sql(source)})
SELECT * FROM (SELECT DISTINCT company_id FROM traits WHERE company_id IS NOT NULL){mode_joins}"""


OWNER_TRAITS = f"""
SELECT account_id, owner_role, corporate_email FROM ({traits_sql("fleet_accounts")})"""

LOCATION_TRAITS = (
    f"SELECT account_id, state, in_capital FROM ({traits_sql('fleet_accounts')})"
)

PROFILES = profiles_sql("fleet_accounts")

_NORMALIZED_ACCOUNTS = """(
    SELECT * REPLACE (lower(strip_accents(municipio)) AS municipio,
                      lower(strip_accents(email_dono)) AS email_dono)
    FROM fleet_accounts)"""
NORMALIZED_PROFILES = f"""
SELECT folded.*, folded.corporate_email IS DISTINCT FROM plain.corporate_email
                 OR folded.in_capital IS DISTINCT FROM plain.in_capital AS changed
FROM ({profiles_sql(_NORMALIZED_ACCOUNTS)}) folded JOIN ({PROFILES}) plain USING (company_id)"""

TAX_ID_DIRECTORY = rf"""
WITH uses AS (
    SELECT cnpj_frota AS raw, true AS billed FROM invoices
    UNION ALL SELECT cnpj, false FROM fleet_accounts),
named AS (
    SELECT *, regexp_replace(
        {normalize_tax_id_sql("raw")}, '(..)(...)(...)(....)(..)', '\1.\2.\3/\4-\5') AS tax_id
    FROM uses)
SELECT tax_id, left(tax_id, 10) AS company_id, count(DISTINCT raw) AS n_spellings,
       count(*) FILTER (billed) AS n_invoice_rows, count(*) FILTER (NOT billed) AS n_account_rows,
       count(*) OVER (PARTITION BY left(tax_id, 10)) AS n_branches
FROM named WHERE tax_id IS NOT NULL GROUP BY tax_id"""

OWNER_GROUPS = f"""
WITH RECURSIVE uses AS (
    SELECT DISTINCT company_id, lower(trim(email_dono, ' ')) AS address
    FROM ({traits_sql("fleet_accounts")}) WHERE company_id IS NOT NULL),
links AS (
    SELECT DISTINCT a.company_id AS here, b.company_id AS there
    FROM uses a JOIN uses b USING (address) WHERE contains(address, '@')),
reach(company_id, other) AS (
    SELECT company_id, company_id FROM uses
    UNION SELECT company_id, there FROM reach JOIN links ON here = other),
members AS (
    SELECT company_id, min(other) AS group_id,
           company_id IN (SELECT company_id FROM ({LEDGER}) WHERE outcome = 'unpaid') AS defaulted
    FROM reach GROUP BY company_id)
SELECT company_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size,
       count(*) FILTER (defaulted) OVER (PARTITION BY group_id) AS n_defaulted
FROM members"""

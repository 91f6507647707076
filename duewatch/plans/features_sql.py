"""Brute-force DuckDB SQL for the feature jobs, joining each invoice to all earlier ones."""

from itertools import product

from duewatch.operators.features import HISTORY_FEATURES
from duewatch.plans import defaults
from duewatch.plans.accounts_sql import PROFILES, TRAITS
from duewatch.plans.invoices_sql import LEDGER

_OUTCOMES = ("early", "on_time", "late_minor", "late_major")
_HORIZONS = ("30d", "60d", "90d", "120d", "all")

PACKED_HISTORY = (
    f"[{', '.join(f'{name}::DOUBLE' for name in HISTORY_FEATURES)}] AS history"
)


def _horizon_predicate(date_col: str, anchor_col: str, horizon: str) -> str:
    return (
        "true" if horizon == "all" else f"{date_col} >= {anchor_col} - {horizon[:-1]}"
    )


def _total_expressions(
    prefix: str, value_expr: str, sql_type: str, date_col: str
) -> list[str]:
    return [
        f"coalesce(sum({value_expr}) FILTER (h.outcome = '{outcome}'"
        f" AND {_horizon_predicate(date_col, 'a.issue_date', horizon)}), 0)::{sql_type}"
        f" AS {prefix}_{outcome}_{horizon}"
        for outcome, horizon in product(_OUTCOMES, _HORIZONS)
    ]


def _ratios(prefix: str) -> list[str]:
    return [
        f"{prefix}_{outcome}_30d / coalesce(nullif({prefix}_{outcome}_{days}d, 0), 1)"
        f" AS {prefix}_ratio_{outcome}_30_{days}"
        for outcome, days in product(_OUTCOMES, (60, 90, 120))
    ]


def _point_in_time_history_sql(
    anchors: str, totals: list[str], derived: list[str]
) -> str:
    return f"""
SELECT *, {", ".join(derived)} FROM (
    SELECT a.company_id, a.due_date, {", ".join(totals)}
    FROM {anchors} a
    LEFT JOIN ledger h ON h.company_id = a.company_id AND h.maturity_date < a.issue_date
    GROUP BY a.company_id, a.due_date)"""


def _history_counts_sql(anchors: str = "ledger") -> str:
    shares = [
        f"coalesce(n_{outcome}_{horizon}"
        f" / nullif({' + '.join(f'n_{other}_{horizon}' for other in _OUTCOMES)}, 0), 0)"
        f" AS share_{outcome}_{horizon}"
        for outcome, horizon in product(_OUTCOMES, _HORIZONS)
    ]
    totals = [
        "count(h.outcome) AS n_invoices",
        *_total_expressions("n", "1", "BIGINT", "h.due_date"),
    ]
    return _point_in_time_history_sql(anchors, totals, shares + _ratios("n"))


def _history_sums_sql(prefix: str, value_expr: str, sql_type: str) -> str:
    totals = _total_expressions(prefix, value_expr, sql_type, "h.maturity_date")
    return _point_in_time_history_sql("ledger", totals, _ratios(prefix))


def _delay_statistics_sql(join_condition: str) -> str:
    statistics = {
        "mean": ("avg(delay)", 0),
        "median": ("quantile_cont(delay, 0.5)", 0),
        "std": ("stddev_samp(delay)", 1),
        "slope": ("regr_slope(delay, place)", 1),
    }
    columns = [
        f"CASE WHEN count(delay) {filter_sql} > {count_threshold} THEN {agg_sql} {filter_sql} ELSE 0 END"
        f" AS delay_{name}_{horizon}"
        for (name, (agg_sql, count_threshold)), horizon in product(
            statistics.items(), _HORIZONS
        )
        for filter_sql in [
            f"FILTER ({_horizon_predicate('earlier_due', 'due_date', horizon)})"
        ]
    ]
    return f"""
SELECT company_id, due_date, count(delay) AS n_known, {", ".join(columns)} FROM (
    SELECT a.company_id, a.due_date, h.due_date AS earlier_due, h.delay,
           row_number() OVER (PARTITION BY a.company_id, a.due_date ORDER BY h.due_date) AS place
    FROM ledger a
    LEFT JOIN ledger h ON h.company_id = a.company_id AND h.due_date < a.due_date AND {join_condition})
GROUP BY company_id, due_date"""


_AMOUNTS = _history_sums_sql("amount", "h.amount", "DOUBLE")
_TRANSACTIONS = _history_sums_sql("txn", "h.txn_count", "BIGINT")
_DELAYS = f"""
SELECT * EXCLUDE (n_known),
       (due_date - min(due_date) OVER (PARTITION BY company_id))::INT AS tenure_days
FROM ({_delay_statistics_sql("true")})"""


def history_features_sql(ledger_query: str) -> str:
    """Return SQL that adds all history features to the rows of ``ledger_query``."""
    feature_queries = (_history_counts_sql(), _DELAYS, _AMOUNTS, _TRANSACTIONS)
    joins = " ".join(
        f"JOIN ({query}) USING (company_id, due_date)" for query in feature_queries
    )
    return f"WITH ledger AS ({ledger_query}) SELECT * FROM ledger {joins}"


def training_table_sql(
    ledger_query: str, profiles_query: str, history_projection: str
) -> str:
    """Return SQL for the training table, selecting history features with ``history_projection``."""
    return f"""
SELECT company_id, due_date, outcome, {history_projection}, {", ".join(TRAITS)}
FROM ({history_features_sql(ledger_query)}) LEFT JOIN ({profiles_query}) USING (company_id) WHERE tenure_days > 60"""


HISTORY_COUNTS = f"WITH ledger AS ({LEDGER}) {_history_counts_sql()}"

HISTORY_AMOUNTS = f"WITH ledger AS ({LEDGER}) {_AMOUNTS}"

HISTORY_TRANSACTIONS = f"WITH ledger AS ({LEDGER}) {_TRANSACTIONS}"

DELAY_STATISTICS = f"WITH ledger AS ({LEDGER}) {_DELAYS}"

LEAK_FREE_DELAY_STATISTICS = f"""
WITH ledger AS ({LEDGER})
SELECT company_id, due_date, n_known,
       row_number() OVER (PARTITION BY company_id ORDER BY due_date) - 1 - n_known AS n_hidden,
       * EXCLUDE (company_id, due_date, n_known)
FROM ({_delay_statistics_sql("h.paid_date < a.issue_date")})"""

MONTHLY_COMPANY_HISTORY = f"""
WITH ledger AS ({LEDGER}),
months AS (
    SELECT company_id, unnest(generate_series(
        date_trunc('month', min(maturity_date)) + INTERVAL 1 MONTH,
        TIMESTAMP '{defaults.AS_OF}', INTERVAL 1 MONTH))::DATE AS due_date
    FROM ledger GROUP BY company_id),
defaults AS (SELECT company_id, maturity_date FROM ledger WHERE outcome = 'unpaid')
SELECT company_id, due_date AS snapshot_date,
       coalesce(maturity_date < due_date, false) AS defaulted,
       counts.* EXCLUDE (company_id, due_date)
FROM ({_history_counts_sql("(SELECT *, due_date AS issue_date FROM months)")}) counts
LEFT JOIN defaults USING (company_id)"""

LEDGER_FEATURES = history_features_sql(LEDGER)

TRAINING_TABLE = training_table_sql(LEDGER, PROFILES, ", ".join(HISTORY_FEATURES))

PACKED_TRAINING_TABLE = training_table_sql(LEDGER, PROFILES, PACKED_HISTORY)

"""DuckDB SQL equivalents of the evaluation jobs. AUC uses mean ranks instead of the ROC curve."""

from duewatch.plans.accounts_sql import PROFILES
from duewatch.plans.invoices_sql import LEDGER

# Parquet statistics ignore NaN, so without isnan DuckDB may skip the range check as always true.
VALID_SCORE = "score BETWEEN 0 AND 1 AND NOT isnan(score)"

_VALID_SCORED_ROWS = (
    f"(SELECT * FROM scored_rows WHERE label IN (0, 1) AND {VALID_SCORE})"
)
_GROUP_KEYS = "model_name, feature_set, split"


def metrics_sql(source: str, group_keys: str) -> str:
    """Build SQL for row counts, mean score, AUC, KS and average precision per ``group_keys``."""
    return f"""
SELECT {group_keys}, count(*) AS n_rows, sum(label)::BIGINT AS n_positive, avg(score) AS mean_score,
       1 - (sum(mid_rank * label) - n_positive * (n_positive + 1) / 2)
           / nullif(n_positive * (n_rows - n_positive), 0) AS auc,
       max(gap) AS ks, CASE WHEN auc IS NOT NULL THEN avg(ppv) FILTER (label = 1) END AS aucpr
FROM (
    SELECT *, (rank() OVER down + count(*) OVER down) / 2 AS mid_rank, avg(label) OVER down AS ppv,
           sum(label) OVER down / nullif(sum(label) OVER whole, 0)
           - sum(1 - label) OVER down / nullif(sum(1 - label) OVER whole, 0) AS gap
    FROM {source}
    WINDOW whole AS (PARTITION BY {group_keys}), down AS (PARTITION BY {group_keys} ORDER BY score DESC))
GROUP BY {group_keys}"""


def latest_scores_sql(condition: str) -> str:
    """Build SQL for the latest valid live score matching ``condition`` per company and due date."""
    return f"""
SELECT company_id, due_date, score FROM live_scores WHERE {VALID_SCORE} AND {condition}
QUALIFY row_number() OVER (
    PARTITION BY company_id, due_date ORDER BY scored_at DESC, score_id DESC) = 1"""


METRICS_BY_SPLIT = f"""
SELECT * EXCLUDE (mean_score) FROM ({metrics_sql(_VALID_SCORED_ROWS, _GROUP_KEYS)}) WHERE split IN ('val', 'oot')"""

_SPLIT_COLUMNS = ", ".join(
    f"max({metric}) FILTER (split = '{split}') AS {metric}_{split}"
    for split in ("val", "oot")
    for metric in ("auc", "ks", "aucpr")
)
LEADERBOARD = f"""
SELECT model_name, feature_set, {_SPLIT_COLUMNS} FROM ({METRICS_BY_SPLIT}) GROUP BY ALL"""

SCORE_CURVES = f"""
WITH points AS (
    SELECT DISTINCT {_GROUP_KEYS}, dense_rank() OVER down AS position, score AS threshold,
           (sum(label) OVER down)::BIGINT AS tp, (sum(1 - label) OVER down)::BIGINT AS fp,
           sum(label) OVER whole AS p, sum(1 - label) OVER whole AS n
    FROM {_VALID_SCORED_ROWS}
    WINDOW whole AS (PARTITION BY {_GROUP_KEYS}), down AS (PARTITION BY {_GROUP_KEYS} ORDER BY score DESC))
SELECT * EXCLUDE (p, n), tp / nullif(p, 0) AS tpr, fp / nullif(n, 0) AS fpr, tp / (tp + fp) AS ppv,
       p * n > 0 AND row_number() OVER (
           PARTITION BY {_GROUP_KEYS} ORDER BY tp * n - fp * p DESC, position) = 1 AS is_ks_cutoff
FROM points"""

GAINS_BY_DECILE = f"""
SELECT {_GROUP_KEYS}, decile, count(*) AS n_rows, sum(label)::BIGINT AS n_positive,
       min(score) AS min_score, max(score) AS max_score, avg(score) AS mean_score,
       avg(label) AS late_rate, late_rate / nullif(max(base_rate), 0) AS lift,
       max(caught) AS captured
FROM (
    SELECT *, (1 + 10 * (rank() OVER down - 1) // count(*) OVER whole)::INT AS decile,
           avg(label) OVER whole AS base_rate,
           sum(label) OVER down / nullif(sum(label) OVER whole, 0) AS caught
    FROM {_VALID_SCORED_ROWS}
    WINDOW whole AS (PARTITION BY {_GROUP_KEYS}), down AS (PARTITION BY {_GROUP_KEYS} ORDER BY score DESC))
GROUP BY {_GROUP_KEYS}, decile"""

SCORE_FREQUENCIES = f"""
SELECT model_name, feature_set,
       row_number() OVER (experiment ORDER BY count(*) DESC, score) AS position,
       score, count(*) AS n_rows, count(*) / sum(count(*)) OVER experiment AS share
FROM scored_rows WHERE split = 'oot' AND {VALID_SCORE}
GROUP BY model_name, feature_set, score
WINDOW experiment AS (PARTITION BY model_name, feature_set)"""

_SEGMENTED = f"""(
    SELECT model_name, feature_set, label, score,
           unnest(['month', 'state', 'owner_role']) AS dimension,
           coalesce(unnest([strftime(due_date, '%Y-%m'), state, owner_role]), '(none)') AS segment
    FROM {_VALID_SCORED_ROWS} LEFT JOIN ({PROFILES}) USING (company_id) WHERE split = 'oot')"""
METRICS_BY_SEGMENT = f"""
SELECT * EXCLUDE (mean_score)
FROM ({metrics_sql(_SEGMENTED, "model_name, feature_set, dimension, segment")})"""

_SCORED_LEDGER = f"""(
    SELECT date_trunc('month', due_date)::DATE AS due_month, score,
           (outcome IN ('late_major', 'unpaid'))::INT AS label,
           count(*) OVER (PARTITION BY date_trunc('month', due_date)) AS n_invoices
    FROM ({LEDGER})
    LEFT JOIN ({latest_scores_sql("scored_at::DATE <= due_date")}) USING (company_id, due_date)
    QUALIFY score IS NOT NULL)"""
LIVE_SCORE_METRICS = f"""
SELECT * RENAME (n_rows AS n_scored) FROM ({metrics_sql(_SCORED_LEDGER, "due_month, n_invoices")})"""

_EVALUATED_TRIALS = """
SELECT *, CASE WHEN complete THEN list_avg(train) END AS train_mean,
       CASE WHEN complete THEN list_avg(test) END AS test_mean,
       CASE WHEN complete THEN list_stddev_pop(train) END AS train_std,
       CASE WHEN complete THEN list_stddev_pop(test) END AS test_std,
       round(abs(train_mean - test_mean), 9) > 0.05 AS overfit,
       CASE WHEN overfit THEN 0 ELSE test_mean END AS objective
FROM (
    SELECT *, [x FOR x IN train_auc IF x BETWEEN 0 AND 1] AS train,
           [x FOR x IN test_auc IF x BETWEEN 0 AND 1] AS test,
           [len(train_auc), len(train), len(test_auc), len(test)]
               IS NOT DISTINCT FROM [5, 5, 5, 5] AS complete
    FROM tuning_trials)"""

FOLD_SUMMARIES = f"""
SELECT trial_id, model_name, feature_set, complete, train_mean, test_mean, train_std, test_std,
       objective
FROM ({_EVALUATED_TRIALS})"""

BEST_TRIALS = f"""
SELECT model_name, feature_set, trial_id, objective, params.*, count(*) OVER experiment AS n_trials,
       count(*) FILTER (complete) OVER experiment AS n_complete,
       count(*) FILTER (overfit) OVER experiment AS n_overfit
FROM ({_EVALUATED_TRIALS})
WINDOW experiment AS (PARTITION BY model_name, feature_set)
QUALIFY complete
    AND row_number() OVER (experiment ORDER BY round(objective, 9) DESC NULLS LAST, trial_id) = 1"""

CHAMPION = f"""
SELECT model_name, feature_set, auc_oot, trial_id, trees, max_depth, max_leaves, learning_rate,
       row_fraction, column_fraction, positive_weight, features
FROM ({LEADERBOARD})
LEFT JOIN ({BEST_TRIALS}) USING (model_name, feature_set)
LEFT JOIN feature_lists USING (feature_set)
WHERE auc_oot IS NOT NULL ORDER BY round(auc_oot, 9) DESC, model_name, feature_set LIMIT 1"""

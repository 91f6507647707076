"""DuckDB SQL equivalents of the split and feature-screening jobs. Both splits must be non-empty."""

from duewatch.operators.features import FEATURES, HISTORY_FEATURES, TEXT_FEATURES
from duewatch.plans import defaults
from duewatch.plans.features_sql import TRAINING_TABLE

_NUMERIC_FEATURES = [name for name in FEATURES if name not in TEXT_FEATURES]


def _double_array_sql(columns: list[str]) -> str:
    return f"[{', '.join(f'{name}::DOUBLE' for name in columns)}]"


_SPLIT_CTE = f"""
WITH training AS ({TRAINING_TABLE}),
placed AS (
    SELECT due_date, row_number() OVER (ORDER BY due_date) - 1 AS place, count(*) OVER () AS n
    FROM training),
split AS (
    SELECT *, CASE outcome WHEN 'late_major' THEN 'late' WHEN 'unpaid' THEN 'unpaid'
                           ELSE 'current' END AS status,
           (status <> 'current')::INT AS label,
           CASE WHEN due_date < cutoff_date THEN 'dev' ELSE 'oot' END AS split
    FROM (SELECT *, (SELECT due_date FROM placed WHERE place = floor(0.75 * n)) AS cutoff_date
          FROM training)),
cells AS (
    SELECT company_id, due_date, split, label, unnest({HISTORY_FEATURES}) AS feature,
           unnest({_double_array_sql(HISTORY_FEATURES)}) AS value
    FROM split)"""

OUT_OF_TIME_SPLIT = f"""{_SPLIT_CTE}
SELECT company_id, due_date, status, label, split, cutoff_date FROM split"""

SPLIT_SIZES = f"""{_SPLIT_CTE}
SELECT split, coalesce(status, 'all') AS status, count(*) AS n_rows,
       100 * count(*) / max(n_split) AS pct_of_split, 100 * count(*) / max(n_all) AS pct_of_total,
       min(due_date) AS first_due, max(due_date) AS last_due
FROM (SELECT *, count(*) OVER (PARTITION BY split) AS n_split, count(*) OVER () AS n_all FROM split)
GROUP BY split, ROLLUP (status)"""

FEATURE_KINDS = f"""{_SPLIT_CTE}
SELECT feature, CASE WHEN list_sort(list(DISTINCT filled)) = [0, 1] THEN 'binary'
                     ELSE 'numeric' END AS kind,
       kind = 'binary' AS is_categorical, count(*) - count(value) AS n_null,
       min(filled) AS min_value, max(filled) AS max_value
FROM (SELECT *, round(coalesce(value, 0), 12) AS filled FROM (
    SELECT unnest({_NUMERIC_FEATURES}) AS feature, unnest({_double_array_sql(_NUMERIC_FEATURES)}) AS value
    FROM split WHERE split = 'dev'))
GROUP BY feature
UNION ALL
SELECT feature, 'text', true, count(*) - count(value), NULL, NULL
FROM (SELECT unnest({list(TEXT_FEATURES)}) AS feature, unnest([{", ".join(TEXT_FEATURES)}]) AS value
      FROM split WHERE split = 'dev')
GROUP BY feature"""

DESIGN_MATRIX = f"""{_SPLIT_CTE},
listed AS (
    SELECT list_filter(features, lambda name, i: list_position(features, name) = i) AS names
    FROM feature_lists WHERE feature_set = '{defaults.FEATURE_SET}')
SELECT company_id, due_date, split, label,
       [coalesce(every_number[list_position({_NUMERIC_FEATURES}, name)], 0)
        FOR name IN names IF list_contains({_NUMERIC_FEATURES}, name)] AS numbers,
       [coalesce(CASE name WHEN 'state' THEN state ELSE owner_role END, '0')
        FOR name IN names IF name IN {TEXT_FEATURES}] AS categories
FROM (SELECT *, {_double_array_sql(_NUMERIC_FEATURES)} AS every_number, (SELECT names FROM listed) AS names
      FROM split)"""

# Covers only the target encoding columns that do not depend on the random fold assignment.
SMOOTHED_LATE_RATES = f"""{_SPLIT_CTE},
texts AS (
    SELECT company_id, due_date, unnest({list(TEXT_FEATURES)}) AS feature,
           coalesce(unnest([{", ".join(TEXT_FEATURES)}]), '0') AS value, split, label,
           if(split = 'dev', label, NULL) AS seen
    FROM split)
SELECT * EXCLUDE (seen),
       (coalesce(sum(seen) OVER alike, 0) + avg(seen) OVER ()) / (count(seen) OVER alike + 1)
           AS saved_rate
FROM texts WINDOW alike AS (PARTITION BY feature, value)"""

SINGLE_FEATURE_METRICS = f"""{_SPLIT_CTE},
ranked AS (
    SELECT feature, label, (rank() OVER up + count(*) OVER up) / 2 AS mid_rank,
           sum(label) OVER up / nullif(sum(label) OVER whole, 0)
           - sum(1 - label) OVER up / nullif(sum(1 - label) OVER whole, 0) AS gap
    FROM cells WHERE split = 'dev'
    WINDOW whole AS (PARTITION BY feature), up AS (PARTITION BY feature ORDER BY round(value, 6)))
SELECT feature, sum(label)::BIGINT AS n_positive, sum(1 - label)::BIGINT AS n_negative,
       (sum(mid_rank * label) - n_positive * (n_positive + 1) / 2)
           / nullif(n_positive * n_negative, 0) AS auc,
       max(abs(gap)) AS ks
FROM ranked GROUP BY feature"""

FEATURE_DRIFT = f"""{_SPLIT_CTE},
observed AS (SELECT feature, split, round(value, 6) AS value FROM cells),
edged AS (
    SELECT feature, count(*) FILTER (split = 'dev') AS n_dev, count(*) - n_dev AS n_oot,
           avg(value) FILTER (split = 'dev') AS dev_mean,
           avg(value) FILTER (split = 'oot') AS oot_mean,
           list_distinct(list_select(list(value ORDER BY value) FILTER (split = 'dev'),
                                     [(k * n_dev + 9) // 10 FOR k IN range(1, 10)])) AS edges
    FROM observed GROUP BY feature),
bins AS (
    SELECT feature, greatest(count(*) FILTER (split = 'dev') / max(n_dev), 0.0001) AS d,
           greatest(count(*) FILTER (split = 'oot') / max(n_oot), 0.0001) AS o
    FROM observed JOIN edged USING (feature)
    GROUP BY feature, len([edge FOR edge IN edges IF edge < value]))
SELECT feature, dev_mean, oot_mean, (len(edges) + 1)::INT AS n_bins, sum((o - d) * ln(o / d)) AS psi
FROM edged JOIN bins USING (feature) GROUP BY ALL"""

FEATURE_CORRELATIONS = f"""{_SPLIT_CTE},
centred AS (
    SELECT feature, count(*) AS n_rows, max(value) - min(value) >= 1e-9 AS varies,
           list(value - mean ORDER BY company_id, due_date) AS deviations
    FROM (SELECT *, avg(value) OVER (PARTITION BY feature) AS mean FROM cells WHERE split = 'dev')
    GROUP BY feature)
SELECT a.feature AS feature_a, b.feature AS feature_b, a.n_rows,
       CASE WHEN a.varies AND b.varies
            THEN list_cosine_similarity(a.deviations, b.deviations) END AS correlation
FROM centred a JOIN centred b ON a.feature < b.feature"""

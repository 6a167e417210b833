"""DuckDB SQL versions of the feature row queries, used as a reference in tests."""

from tapewatch.plans.common_sql import number

_ROWS_CTE = f"""
typed AS (
    SELECT row_id, dataset, {number("spread")} AS spread,
           {number("bid_vol")} AS bid_vol, {number("ask_vol")} AS ask_vol,
           {number("imbalance")} AS imbalance, {number("cancel_rate")} AS cancel_rate,
           CASE trim(label, ' ') WHEN '0' THEN 0 WHEN '1' THEN 1 END AS label
    FROM feature_rows),
usable AS (SELECT * FROM typed WHERE COLUMNS(*) IS NOT NULL),
tested AS (SELECT label, (imbalance > 0.5)::INT AS prediction FROM usable WHERE dataset = 'test')"""

VALID_ROWS = f"WITH {_ROWS_CTE} SELECT * FROM usable"

LABEL_COUNTS = f"""
WITH {_ROWS_CTE}
SELECT dataset, count(u.label) AS total, count(*) FILTER (u.label = 0) AS normal,
       count(*) FILTER (u.label = 1) AS spoofing, count(*) - total AS skipped,
       coalesce(round(100 * spoofing / nullif(total, 0), 4), 0) AS spoofing_percent
FROM feature_rows LEFT JOIN usable u USING (row_id, dataset) GROUP BY dataset"""

CLASS_WEIGHTS = f"""
WITH {_ROWS_CTE}
SELECT row_id, label,
       CASE WHEN count(DISTINCT label) OVER () = 2 THEN count(*) OVER () / (2 * count(*) OVER (PARTITION BY label))
            ELSE 1 END AS class_weight
FROM usable WHERE dataset = 'train'"""

CONFUSION_COUNTS = f"""
WITH {_ROWS_CTE}
SELECT count(*) FILTER (label = 0 AND prediction = 0) AS tn, count(*) FILTER (label = 0 AND prediction = 1) AS fp,
       count(*) FILTER (label = 1 AND prediction = 0) AS fn, count(*) FILTER (label = 1 AND prediction = 1) AS tp
FROM tested"""

CLASSIFICATION_REPORT = f"""
WITH {_ROWS_CTE},
counts AS (
    SELECT scope, (SELECT count(*) FROM tested WHERE label = class AND prediction = class) AS hits,
           (SELECT count(*) FROM tested WHERE prediction = class) AS predicted,
           (SELECT count(*) FROM tested WHERE label = class) AS support
    FROM (VALUES ('normal', 0), ('spoofing', 1)) classes (scope, class)),
classes AS (
    SELECT scope, coalesce(hits / nullif(predicted, 0), 0) AS precision,
           coalesce(hits / nullif(support, 0), 0) AS recall,
           coalesce(2 * hits / nullif(predicted + support, 0), 0) AS f1, support
    FROM counts),
scopes AS (
    SELECT * FROM classes
    UNION ALL
    SELECT 'macro', sum(precision) / 2, sum(recall) / 2, sum(f1) / 2, sum(support)::BIGINT FROM classes
    UNION ALL
    SELECT 'weighted', coalesce(sum(COLUMNS('precision|recall|f1') * support) / nullif(sum(support), 0), 0),
           sum(support)::BIGINT
    FROM classes)
SELECT *, (SELECT coalesce(sum(hits) / nullif(sum(support), 0), 0) FROM counts) AS accuracy FROM scopes"""

AREA_UNDER_ROC = f"""
WITH {_ROWS_CTE},
ranks AS (
    SELECT dataset, label, rank() OVER (PARTITION BY dataset ORDER BY imbalance)
                           + (count(*) OVER (PARTITION BY dataset, imbalance) - 1) / 2 AS mid_rank
    FROM usable)
SELECT dataset, count(*) FILTER (label = 1) AS positives, count(*) FILTER (label = 0) AS negatives,
       (sum(mid_rank * label) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS roc_auc
FROM ranks GROUP BY dataset"""

"""DuckDB SQL equivalents of the training matrix and fold audit jobs."""

from placegauge.plans.features_sql import FEATURE_ROWS, packed_features_sql

TRAINING_MATRIX = f"""
SELECT geo, year, if(year <= 2019, 'train', 'test') AS split, target_score AS label, {packed_features_sql()}
FROM ({FEATURE_ROWS}) JOIN score_labels USING (geo, year)
WHERE target_score IS NOT NULL
"""

FOLD_AUDIT = f"""
WITH years AS (
    SELECT year, count(*) AS examples, row_number() OVER (ORDER BY year) - 1 AS position, count(*) OVER () AS n
    FROM ({TRAINING_MATRIX}) WHERE split = 'train' GROUP BY year),
sides AS (
    SELECT *, position < n - (5 - fold) * (n // 6) AS trains,
        NOT trains AND position < n - (4 - fold) * (n // 6) AS validates
    FROM (SELECT *, unnest(range(5))::INTEGER AS fold FROM years WHERE n >= 6))
SELECT fold, min(year) FILTER (trains) AS train_first, max(year) FILTER (trains) AS train_last,
    min(year) FILTER (validates) AS valid_first, max(year) FILTER (validates) AS valid_last,
    (sum(examples) FILTER (trains))::BIGINT AS train_rows,
    (sum(examples) FILTER (validates))::BIGINT AS valid_rows,
    (count(*) FILTER (trains AND validates))::INTEGER AS shared_years,
    shared_years = 0 AND train_last < valid_first AS passed
FROM sides GROUP BY fold
"""

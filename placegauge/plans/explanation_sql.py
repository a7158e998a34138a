"""DuckDB reference queries for the jobs that evaluate and explain the saved model.

Shapley values are computed from their definition: for each leaf, a sum over all subsets of the features on its path.
"""

from placegauge.functions.statements import render_each, rank_sql
from placegauge.operators.features import FEATURES
from placegauge.plans.features_sql import (
    FEATURE_ROWS,
    SCORED_FEATURE_ROWS,
    packed_features_sql,
)

# ``players`` lists the features on each leaf's path, each with the value range that reaches the leaf and a bit flag.
# ``matches`` holds, per row and leaf, a bitmask of the features whose values satisfy the path's split conditions.
_LEAF_CTES = f"""
WITH RECURSIVE branches AS (
    SELECT child.node_id, parent.node_id AS parent_id, parent.feature, child.cover / parent.cover AS share,
        if(child.node_id = parent.left_id, '-inf'::DOUBLE, parent.threshold) AS above,
        if(child.node_id = parent.left_id, parent.threshold, 'inf'::DOUBLE) AS up_to,
        (child.node_id = parent.left_id) = parent.null_left AS takes_null
    FROM model_nodes AS parent JOIN model_nodes AS child ON child.node_id IN (parent.left_id, parent.right_id)
    WHERE NOT parent.is_leaf),
paths AS (
    SELECT node_id AS leaf, node_id FROM model_nodes WHERE is_leaf
    UNION ALL SELECT leaf, parent_id FROM paths JOIN branches USING (node_id)),
players AS (
    SELECT leaf, feature, product(share) AS share, max(above) AS above, min(up_to) AS up_to,
        bool_and(takes_null) AS takes_null, count(*) OVER (PARTITION BY leaf) AS n,
        1 << (row_number() OVER (PARTITION BY leaf ORDER BY feature) - 1) AS bit
    FROM paths JOIN branches USING (node_id) GROUP BY leaf, feature),
leaves AS (
    SELECT node_id AS leaf, leaf_value, cover / sum(cover) OVER (PARTITION BY tree_no) AS reach,
        (1 << (SELECT count(*) FROM players WHERE players.leaf = node_id)) - 1 AS all_bits
    FROM model_nodes WHERE is_leaf),
cells AS (
    SELECT * FROM (SELECT geo, year, COLUMNS(* EXCLUDE (geo, year))::DOUBLE FROM ({FEATURE_ROWS}))
    UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (geo, year))))),
matches AS (
    SELECT geo, year, leaf, bit_or(if(coalesce(value > above AND value <= up_to, takes_null), bit, 0)) AS bits
    FROM cells JOIN players USING (feature) GROUP BY ALL),
predictions AS (
    SELECT geo, year, sum(if(bits = all_bits, leaf_value, 0))
        + (SELECT coalesce(sum(leaf_value), 0) FROM leaves WHERE all_bits = 0) AS predicted_score
    FROM matches JOIN leaves USING (leaf) GROUP BY geo, year)
"""

_SHAPLEY_CTES = f"""
{_LEAF_CTES},
worths AS (
    SELECT leaf, bits, known,
        any_value(leaf_value) * product(if(known & bit = 0, share, (bits & bit > 0)::DOUBLE)) AS worth
    FROM (
        SELECT *, unnest(generate_series(0, all_bits)) AS known
        FROM (SELECT *, unnest(generate_series(0, all_bits)) AS bits FROM leaves))
    JOIN players USING (leaf)
    GROUP BY leaf, bits, known),
payouts AS (
    SELECT leaf, bits, feature,
        sum((joined.worth - alone.worth) * gamma(bit_count(alone.known) + 1)
            * gamma(n - bit_count(alone.known)) / gamma(n + 1)) AS payout
    FROM players JOIN worths AS alone USING (leaf) JOIN worths AS joined USING (leaf, bits)
    WHERE alone.known & bit = 0 AND joined.known = alone.known | bit
    GROUP BY ALL),
shapley AS (
    SELECT geo, year, feature, value, coalesce(shap, 0) AS shap
    FROM cells
    LEFT JOIN (
        SELECT geo, year, feature, sum(payout) AS shap
        FROM matches JOIN payouts USING (leaf, bits) GROUP BY ALL
    ) USING (geo, year, feature))
"""

_BASE_VALUE = "(SELECT sum(leaf_value * reach) FROM leaves)"

PREDICTIONS = f"{_LEAF_CTES} SELECT * FROM predictions"

METRICS = f"""
SELECT split, count(*) AS row_count, sqrt(avg(error * error)) AS rmse, avg(abs(error)) AS mae,
    if(min(label) = max(label), (rmse = 0)::DOUBLE, 1 - rmse * rmse / var_pop(label)) AS r2,
    count(label_step) AS step_count,
    avg((sign(trunc(label_step * 1e9)) = sign(trunc(prediction_step * 1e9)))::DOUBLE) AS direction_accuracy
FROM (
    SELECT if(year <= 2019, 'train', 'test') AS split, target_score AS label,
        target_score - predicted_score AS error, target_score - lag(target_score) OVER series AS label_step,
        predicted_score - lag(predicted_score) OVER series AS prediction_step
    FROM ({PREDICTIONS}) JOIN score_labels USING (geo, year)
    WHERE target_score IS NOT NULL
    WINDOW series AS (PARTITION BY geo, year <= 2019 ORDER BY year))
GROUP BY split
"""

RELEASE_GATES = f"""
SELECT max(rmse) FILTER (split = 'train') AS train_rmse, max(rmse) FILTER (split = 'test') AS test_rmse,
    max(r2) FILTER (split = 'test') AS test_r2,
    train_rmse / if(test_rmse < 1e-9, 1e-9, test_rmse) AS train_over_test,
    test_rmse / if(train_rmse < 1e-9, 1e-9, train_rmse) AS test_over_train,
    coalesce(test_over_train > 1.2, false) AS overfit, coalesce(test_r2 >= 0.70, false) AS accepted
FROM ({METRICS})
"""

ATTRIBUTIONS = f"""
{_SHAPLEY_CTES}
SELECT geo, year, {packed_features_sql("shap_")}, {_BASE_VALUE} AS base_value, predicted_score
FROM (
    SELECT geo, year, {render_each(FEATURES.names, "max(if(feature = '{0}', shap, NULL)) AS shap_{0}")}
    FROM shapley GROUP BY geo, year)
JOIN predictions USING (geo, year)
"""

_IMPORTANCE = """
SELECT feature, (row_number() OVER (ORDER BY round(avg(abs(shap)), 6) DESC, feature))::INTEGER AS rank,
    avg(abs(shap)) AS mean_abs_shap
FROM shapley GROUP BY feature
"""

GLOBAL_IMPORTANCE = f"{_SHAPLEY_CTES} {_IMPORTANCE} QUALIFY rank <= 20"

DEPENDENCE = f"""
{_SHAPLEY_CTES}
SELECT feature, geo, year, rank, value AS feature_value, shap AS attribution
FROM shapley JOIN ({_IMPORTANCE}) USING (feature) WHERE rank <= 5
"""

TOP_FEATURES_PER_PLACE = f"""
{_SHAPLEY_CTES}
SELECT geo,
    (row_number() OVER (PARTITION BY geo ORDER BY round(abs(avg(shap)), 6) DESC, feature))::INTEGER AS rank,
    feature, avg(shap) AS mean_shap
FROM shapley GROUP BY geo, feature QUALIFY rank <= 15
"""

WATERFALLS = f"""
{_SHAPLEY_CTES},
best AS (
    SELECT geo, year FROM ({SCORED_FEATURE_ROWS}) WHERE year = 2024 AND target_score IS NOT NULL
    QUALIFY {rank_sql("round(target_score, 6)")} <= 30),
steps AS (
    SELECT *, least(row_number() OVER (PARTITION BY geo ORDER BY round(abs(shap), 6) DESC, feature), 15) AS step
    FROM shapley JOIN best USING (geo, year))
SELECT geo, step::INTEGER AS position, if(step = 15, 'other', max(feature)) AS feature,
    if(step = 15, NULL, max(value)) AS feature_value, sum(shap) AS contribution, {_BASE_VALUE} AS base_value,
    {_BASE_VALUE} + sum(sum(shap)) OVER (PARTITION BY geo ORDER BY step) AS running_total
FROM steps GROUP BY geo, step
"""

"""DuckDB reference queries for the feature jobs."""

from __future__ import annotations

from placegauge.functions.statements import DISPLAY_NAME, render_each
from placegauge.operators.features import FEATURES, RATE_INDICATORS
from placegauge.plans.index_sql import INDEX_SCORES, PILLAR_COLUMNS
from placegauge.plans.panel_sql import FILLED_PANEL
from placegauge.schemas import INDICATORS

FEATURE_ROWS = f"""
SELECT *, {render_each(RATE_INDICATORS, "coalesce(({0} - {0}_lag1) / nullif({0}_lag1, 0), 0) AS {0}_roc")},
    healthcare_spend_per_capita * life_expectancy AS interact_health_spend_x_life_exp,
    education_spend_pct_gdp * hdi_score AS interact_edu_spend_x_hdi,
    co2_emissions_per_capita * air_quality_score AS interact_co2_x_epi_air,
    year - 2000 AS year_since_2000
FROM (
    SELECT *, {render_each(INDICATORS, "lag({0}, 1) OVER series AS {0}_lag1, lag({0}, 2) OVER series AS {0}_lag2")}
    FROM ({FILLED_PANEL}) WINDOW series AS (PARTITION BY geo ORDER BY year))
WHERE life_expectancy_lag2 IS NOT NULL
"""


def packed_features_sql(prefix: str = "") -> str:
    """Return the select list for all features, packing the indicators and each of their lags into arrays."""
    arrays = (
        f"[{render_each(INDICATORS, prefix + '{0}' + lag_suffix)}] AS {prefix}indicators{lag_suffix}"
        for lag_suffix in ("", "_lag1", "_lag2")
    )
    return ", ".join(
        [*arrays, *(prefix + name for name in FEATURES.names[3 * len(INDICATORS) :])]
    )


PACKED_FEATURES = f"SELECT geo, year, {packed_features_sql()} FROM ({FEATURE_ROWS})"

SCORED_FEATURE_ROWS = (
    f"SELECT * FROM ({FEATURE_ROWS}) JOIN ({INDEX_SCORES}) USING (geo, year)"
)

FEATURE_STORE = f"SELECT geo, year, {packed_features_sql()}, target_score, {PILLAR_COLUMNS} FROM ({SCORED_FEATURE_ROWS})"

NAMED_FEATURE_STORE = f"""
SELECT {DISPLAY_NAME}, store.* FROM ({FEATURE_STORE}) AS store LEFT JOIN geo_names USING (geo)
"""

FEATURE_CHECKS = f"""
WITH store AS ({SCORED_FEATURE_ROWS}),
cells AS (
    SELECT name, value
    FROM (SELECT length(geo)::DOUBLE AS geo, COLUMNS(* EXCLUDE (geo))::DOUBLE FROM store)
    UNPIVOT (value FOR name IN (COLUMNS(*))))
SELECT *, if(check_name = 'place_count', observed >= 50, observed = 0) AS passed
FROM (
    SELECT 'empty_columns' AS check_name, 81 - count(DISTINCT name) AS observed FROM cells
    UNION ALL SELECT 'infinite_values', count(*) FROM cells WHERE isinf(value)
    UNION ALL SELECT 'null_indicators', {render_each(INDICATORS, "count(*) - count({0})", " + ")} FROM store
    UNION ALL SELECT 'score_range', count(*) FROM store
        WHERE (target_score BETWEEN -1e-9 AND 100 + 1e-9) IS NOT TRUE
    UNION ALL SELECT 'repeated_keys', count(*) - count(DISTINCT (geo, year)) FROM store
    UNION ALL SELECT 'place_count', count(DISTINCT geo) FROM store)
"""

DUMMY_LEVELS = """
SELECT geo, row_number() OVER (ORDER BY geo) - 1 AS dummy_index, count(*) OVER () AS dummy_count,
    'country_' || geo AS dummy_name
FROM dev_indicators WHERE length(geo) = 6 GROUP BY geo
"""

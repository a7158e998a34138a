"""DuckDB reference queries for the dashboard jobs."""

from placegauge.functions.statements import DISPLAY_NAME, rank_sql
from placegauge.plans.explanation_sql import TOP_FEATURES_PER_PLACE
from placegauge.plans.forecasting_sql import (
    FORECAST_CHANGES,
    FORECAST_RANKS,
    LATEST_YEAR,
    forecast_sql,
)
from placegauge.plans.index_sql import INDEX_SCORES, PILLAR_COLUMNS, STANDINGS
from placegauge.plans.travel_sql import (
    AFFORDABILITY,
    PERSONA_BUDGETS,
    RENT_RANKS,
    TOP_ROUTES,
)

PLACE_DIRECTORY = f"""
SELECT *, row_number() OVER (ORDER BY display_name, geo) AS position,
    display_name || ' (' || geo || ')' AS option_label, (SELECT min(year) FROM score_labels) AS first_year,
    {LATEST_YEAR} AS last_year, (SELECT count(DISTINCT year) FROM score_labels)::INTEGER AS year_count
FROM (SELECT DISTINCT geo, {DISPLAY_NAME} FROM score_labels LEFT JOIN geo_names USING (geo))
"""

_YEARLY_RANKS = f"""
SELECT geo, year, {DISPLAY_NAME}, target_score, {rank_sql("target_score", "year")} AS rank,
    count(*) OVER (PARTITION BY year) AS ranked_places
FROM score_labels LEFT JOIN geo_names USING (geo)
"""

LATEST_RANKS = f"{_YEARLY_RANKS} WHERE year = {LATEST_YEAR}"

YEARLY_EXTREMES = f"""
SELECT year, side, position::INTEGER AS position, geo, display_name, target_score, rank
FROM (
    SELECT *, unnest(['top', 'bottom']) AS side, unnest([rank, ranked_places + 1 - rank]) AS position
    FROM ({_YEARLY_RANKS}))
WHERE position <= 10
"""

LATEST_CHANGES = """
SELECT *, lag(year) OVER series AS previous_year, lag(target_score) OVER series AS previous_score,
    target_score - previous_score AS score_change
FROM score_labels
WINDOW series AS (PARTITION BY geo ORDER BY year)
QUALIFY lead(year) OVER series IS NULL
"""

_INDEX_TRENDS = forecast_sql(
    f"(SELECT geo, year, target_score FROM ({INDEX_SCORES}) WHERE year >= 2002)"
)

SCORECARDS = f"""
WITH outlooks AS (SELECT geo, yhat FROM ({_INDEX_TRENDS}) WHERE year = 2029),
strongest AS (SELECT geo, feature FROM ({TOP_FEATURES_PER_PLACE}) WHERE rank = 1),
budgets AS (SELECT geo AS code, budget FROM ({PERSONA_BUDGETS}) WHERE persona = 'digital_nomad')
SELECT geo, {DISPLAY_NAME}, rank, score_change, target_score, {PILLAR_COLUMNS}, yhat AS yhat_2029,
    feature AS top_driver, budget AS monthly_budget
FROM ({STANDINGS})
LEFT JOIN geo_names USING (geo)
LEFT JOIN outlooks USING (geo)
LEFT JOIN strongest USING (geo)
LEFT JOIN budgets ON code = upper(geo)
"""

PUBLISHED_VIEWS = {
    "list_place_directory": PLACE_DIRECTORY,
    "rank_latest_scores": LATEST_RANKS,
    "top_bottom_places": YEARLY_EXTREMES,
    "latest_score_change": LATEST_CHANGES,
    "rank_forecasts": FORECAST_RANKS,
    "forecast_score_change": FORECAST_CHANGES,
    "place_drivers": TOP_FEATURES_PER_PLACE,
    "cost_affordability": AFFORDABILITY,
    "peer_rent_ladder": RENT_RANKS,
    "top_routes": TOP_ROUTES,
}

PUBLISHED_TABLES = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count, count(DISTINCT geo) AS places FROM ({view})"
    for name, view in PUBLISHED_VIEWS.items()
)

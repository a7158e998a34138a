"""DuckDB reference queries for the index jobs."""

from __future__ import annotations

from placegauge.functions.statements import DISPLAY_NAME, PILLARS, render_each, rank_sql
from placegauge.plans.collection_sql import PLACE_REGISTRY
from placegauge.plans.panel_sql import FILLED_CELLS

DEFAULT_WEIGHTS = "[0.30, 0.25, 0.15, 0.20, 0.10]::DOUBLE[]"
PILLAR_NAMES = "[" + render_each(PILLARS, "'{0}'") + "]"
PILLAR_COLUMNS = render_each(PILLARS, "pillar_{0}")


def scoring_ctes(scoped_cells_sql: str, bounds_expr: str = "value") -> str:
    """Return CTEs that score panel cells, min-max scaled to the range of ``bounds_expr`` within each ``scope``."""
    return f"""
    WITH weights AS (SELECT unnest({PILLAR_NAMES}) AS pillar, unnest({DEFAULT_WEIGHTS}) AS weight),
    bounded AS (
        SELECT *, min({bounds_expr}) OVER peers AS low, max({bounds_expr}) OVER peers AS high
        FROM ({scoped_cells_sql}) JOIN indicator_catalog USING (indicator) JOIN weights USING (pillar)
        WINDOW peers AS (PARTITION BY scope, indicator)),
    entries AS (
        SELECT *, if(low = high, 50, 100 * (value - low) / (high - low)) AS scaled,
            if(direction = -1, 100 - scaled, scaled) AS entry
        FROM bounded),
    pillars AS (
        SELECT scope, geo, year, pillar, weight, if(count(low) = 0, 50, avg(entry)) AS score
        FROM entries GROUP BY ALL),
    scores AS (
        SELECT scope, geo, year, if(count(score) = 5, sum(score * weight), NULL) AS target_score,
            {render_each(PILLARS, "max(score) FILTER (pillar = '{0}') AS pillar_{0}")}
        FROM pillars GROUP BY ALL)
    """


_GLOBAL_SCORING_CTES = scoring_ctes(f"SELECT *, 'all' AS scope FROM ({FILLED_CELLS})")

INDEX_SCORES = f"{_GLOBAL_SCORING_CTES} SELECT * EXCLUDE (scope) FROM scores"

YEARLY_SCORE_SUMMARY = f"""
SELECT year, count(*) AS row_count, count(target_score) AS scored_rows, min(target_score) AS min_score,
    max(target_score) AS max_score, avg(target_score) AS mean_score
FROM ({INDEX_SCORES}) GROUP BY year
"""

CONTRIBUTIONS = f"""
{_GLOBAL_SCORING_CTES}
SELECT *, points - avg(points) OVER (PARTITION BY indicator) AS deviation
FROM (
    SELECT geo, year, indicator, pillar,
        entry * weight / count(*) OVER (PARTITION BY geo, year, pillar) AS points
    FROM entries JOIN scores USING (geo, year)
    WHERE entry IS NOT NULL AND target_score IS NOT NULL)
"""

LATEST_PILLARS = f"""
{_GLOBAL_SCORING_CTES}
SELECT geo, year, pillar,
    array_to_string([upper(word[1]) || word[2:] FOR word IN string_split(pillar, '_')], ' ') AS label, score
FROM pillars WHERE year = 2024
"""

STANDINGS = f"""
SELECT *, {rank_sql("round(target_score, 6)")} AS rank, count(*) OVER () AS ranked_places
FROM (
    SELECT *, target_score - lag(target_score) OVER (PARTITION BY geo ORDER BY year) AS score_change
    FROM ({INDEX_SCORES}))
WHERE year = 2024
"""

MOVERS = f"""
SELECT geo, {DISPLAY_NAME}, target_score, score_change, rank, ranked_places
FROM ({STANDINGS}) LEFT JOIN geo_names USING (geo)
"""

MEAN_SCORE_RANKS = f"""
SELECT geo, avg(target_score) AS mean_score, count(target_score)::INTEGER AS scored_years,
    {rank_sql("round(avg(target_score), 6)")} AS rank
FROM ({INDEX_SCORES}) GROUP BY geo
"""

REGIONAL_RANKS = f"""
{scoring_ctes(f"SELECT *, region_id AS scope FROM ({FILLED_CELLS}) JOIN ({PLACE_REGISTRY}) USING (geo)")}
SELECT geo, scope AS region_id, target_score, {rank_sql("round(target_score, 6)", "scope")} AS rank,
    count(*) OVER (PARTITION BY scope) AS ranked_places
FROM scores WHERE year = 2024 AND scope IS NOT NULL
"""

IMPUTED_PILLARS = f"""
{_GLOBAL_SCORING_CTES}
SELECT geo, year, pillar,
    least(greatest(coalesce(score, median(score) OVER (PARTITION BY pillar)), 0), 100) AS value
FROM pillars WHERE year >= 2002
"""

WEIGHTED_MEAN = "sum(value * weight) / if(sum(weight) = 0, 1, sum(weight))"

SCENARIO_SCORES = f"""
SELECT scenario, geo, year, {WEIGHTED_MEAN} AS score
FROM ({IMPUTED_PILLARS})
JOIN (
    SELECT scenario, unnest({PILLAR_NAMES}) AS pillar, unnest(weights) AS weight
    FROM (VALUES
        ('default', {DEFAULT_WEIGHTS}), ('equal', [1, 1, 1, 1, 1]), ('green', [0, 0, 0, 1, 0]),
        ('zero', [0, 0, 0, 0, 0])) AS scenarios (scenario, weights)
) USING (pillar)
GROUP BY ALL
"""

SCENARIO_SHIFTS = f"""
SELECT *, max(if(scenario = 'default', rank, NULL)) OVER (PARTITION BY geo) - rank AS places_gained
FROM (
    SELECT scenario, geo, score, {rank_sql("round(score, 6)", "scenario")} AS rank
    FROM ({SCENARIO_SCORES}) WHERE year = 2024)
"""

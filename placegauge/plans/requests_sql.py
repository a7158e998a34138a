"""DuckDB SQL equivalents of the comparison request jobs."""

from __future__ import annotations

from placegauge.functions.statements import PILLARS, render_each, to_decimal_sql
from placegauge.plans.forecasting_sql import LATEST_YEAR
from placegauge.plans.index_sql import (
    IMPUTED_PILLARS,
    DEFAULT_WEIGHTS,
    PILLAR_NAMES,
    STANDINGS,
    WEIGHTED_MEAN,
)
from placegauge.plans.travel_sql import (
    COST_CATEGORIES,
    PERSONA_BUDGETS,
    PRICED_ROUTES,
    READINESS,
    SPOTS,
)

_REQUESTS = "SELECT DISTINCT * REPLACE (upper(geo_a) AS geo_a, upper(geo_b) AS geo_b) FROM compare_requests"

_ALL_SIDES = f"""
SELECT *, unnest(['a', 'b']) AS side, unnest([geo_a, geo_b]) AS geo, unnest([geo_b, geo_a]) AS from_geo
FROM ({_REQUESTS})
"""

PAIR_SIDES = f"{_ALL_SIDES} WHERE geo_a <> geo_b"


def _pivot_sides(value_expr: str, prefix: str) -> str:
    return render_each(
        "ab", f"max({value_expr}) FILTER (side = '{{0}}') AS {prefix}_{{0}}"
    )


def _higher_side(prefix: str) -> str:
    diff_expr = f"{prefix}_a - {prefix}_b"
    return f"CASE WHEN abs({diff_expr}) < 1e-9 THEN 'tie' WHEN {diff_expr} > 0 THEN 'a' WHEN {diff_expr} < 0 THEN 'b' END"


COMPARED_STANDINGS = f"""
SELECT request_id, geo_a, geo_b, metric, {_pivot_sides("value", "value")}
FROM (
    SELECT *, unnest(['target_score', 'rank', {render_each(PILLARS, "'pillar_{0}'")}]) AS metric,
        unnest([target_score, rank, {render_each(PILLARS, "if(rank IS NULL, 0, pillar_{0})")}]) AS value
    FROM ({PAIR_SIDES}) LEFT JOIN ({STANDINGS}) USING (geo))
GROUP BY request_id, geo_a, geo_b, metric
"""

COMPARED_HISTORIES = f"""
SELECT request_id, year, {_pivot_sides("target_score", "score")}, score_a - score_b AS gap
FROM ({PAIR_SIDES}) JOIN score_labels USING (geo)
WHERE (year < year_from OR year > year_to) IS NOT TRUE
GROUP BY request_id, year
"""

COMPARED_EXPENSES = f"""
SELECT request_id, category, {render_each("ab", "coalesce(max(amount_usd) FILTER (side = '{0}'), 0) AS amount_{0}")}
FROM ({PAIR_SIDES}) JOIN ({COST_CATEGORIES}) USING (geo)
WHERE is_expense GROUP BY request_id, category
"""

RESCORED_REQUESTS = f"""
WITH asked AS (
    SELECT request_id, side, geo,
        list_max([y FOR y IN range(2002, 2025) IF (y < year_from OR y > year_to) IS NOT TRUE]) AS year,
        unnest({PILLAR_NAMES}) AS pillar,
        unnest(if(weights IS NULL, {DEFAULT_WEIGHTS}, [{render_each(PILLARS, "coalesce(weights.{0}, 0)")}])) AS weight
    FROM ({PAIR_SIDES})),
sides AS (
    SELECT request_id, side, year, {WEIGHTED_MEAN} AS score
    FROM asked LEFT JOIN ({IMPUTED_PILLARS}) USING (geo, year, pillar)
    WHERE year IS NOT NULL GROUP BY ALL)
SELECT request_id, year::INTEGER AS year, {_pivot_sides("score", "score")}, {_higher_side("score")} AS leader
FROM sides GROUP BY request_id, year
"""

RECOMMENDATIONS = f"""
WITH asked AS (
    SELECT request_id, side, geo,
        if(persona IN ('budget_backpacker', 'family_one_child', 'retiree_comfort'), persona, 'digital_nomad')
            AS persona
    FROM ({PAIR_SIDES})),
readiness AS (
    SELECT geo, (
        {render_each(("visa_friction", "healthcare_access", "internet_reliability"), "coalesce({0}, 0)", " + ")}
        - 0.6 * (coalesce(climate_risk, 0) + coalesce(safety_risk, 0))) / 3 AS ready
    FROM (SELECT geo, unnest({READINESS}) FROM geo_profiles)),
sides AS (
    SELECT *, 0.55 * coalesce(target_score, 0) + 0.35 * coalesce(ready, 0)
        + 0.10 * if(budget <> 0, greatest((1800 - budget) / 18, 0), 0) AS fit
    FROM asked
    LEFT JOIN (SELECT * FROM score_labels WHERE year = {LATEST_YEAR}) USING (geo)
    LEFT JOIN readiness USING (geo)
    LEFT JOIN ({PERSONA_BUDGETS}) USING (geo, persona))
SELECT request_id, persona, {_pivot_sides("fit", "fit")}, {_higher_side("fit")} AS winner
FROM sides GROUP BY request_id, persona
"""

DIRECT_ROUTES = f"""
SELECT request_id, 'into_' || side AS direction, pos, mode, duration_hrs, estimated_cost_usd,
    reliability_score, carbon_kg
FROM ({PAIR_SIDES}) LEFT JOIN ({PRICED_ROUTES}) USING (geo, from_geo)
QUALIFY row_number() OVER (PARTITION BY request_id, side ORDER BY pos) = 1
"""

BEST_VALUE_ROUTES = f"""
SELECT request_id, direction, mode, duration_hrs, estimated_cost_usd, reliability_score,
    ({to_decimal_sql("reliability_score")} - 0.08 * {to_decimal_sql("estimated_cost_usd")} - 3 * {to_decimal_sql("duration_hrs")}
        - 0.02 * {to_decimal_sql("carbon_kg")})::DOUBLE AS value_score
FROM ({DIRECT_ROUTES}) WHERE pos IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY value_score DESC, direction) = 1
"""

PLACE_FACTS = f"""
SELECT request_id, side, geo, geo_profiles.geo IS NOT NULL AS has_profile, name, capital, population, area_km2,
    languages[1] AS main_language,
    if(len(languages) > 1, array_to_string(languages[2:], ', '), NULL) AS other_languages,
    currency.code AS currency_code
FROM ({_ALL_SIDES}) LEFT JOIN geo_profiles USING (geo)
"""

REQUESTED_SPOTS = f"""
SELECT request_id, pos, geo, name, type, best_season, entry_fee_usd, entry_fee_usd IS NULL AS is_free,
    pos < 3 AS is_highlight
FROM ({_REQUESTS}) JOIN ({SPOTS}) ON geo = geo_a
WHERE spot_type IS NULL OR spot_type IN ('All', type)
"""

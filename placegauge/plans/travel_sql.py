"""DuckDB SQL equivalents of the place profile jobs."""

from __future__ import annotations

from placegauge.functions.statements import (
    DISPLAY_NAME,
    render_each,
    to_decimal_sql,
    round_half_even_sql,
)

_BASE_COSTS = (
    "monthly_rent_city_1br",
    "monthly_groceries",
    "monthly_transport",
    "monthly_utilities",
)
EXPENSES = (*_BASE_COSTS, "meal_cheap_restaurant")
_CATEGORIES = (*_BASE_COSTS, "avg_monthly_salary_net", "meal_cheap_restaurant")
_DEFAULTED_FIELDS = (
    "tourist_spots",
    "transport_internal",
    "data_quality",
    "move_readiness",
)

READINESS = """coalesce(move_readiness, {
    'visa_friction': 58, 'healthcare_access': 64, 'internet_reliability': 71, 'climate_risk': 54,
    'safety_risk': 52})"""


def _sum_costs(*categories: str) -> str:
    return f"({render_each(categories, to_decimal_sql('coalesce(cost_of_living.{0}, 0)'), ' + ')})"


PROFILE_SUMMARIES = f"""
SELECT geo, coalesce(name, geo) AS display_name,
    {render_each(_DEFAULTED_FIELDS, "({0} IS NULL)::INTEGER", " + ")} AS defaults_used,
    coalesce(len(tourist_spots), 5)::INTEGER AS spot_count,
    if(tourist_spots IS NULL, 40, coalesce(list_sum([spot.entry_fee_usd FOR spot IN tourist_spots]), 0))
        AS spot_fees,
    coalesce(len(fastest_routes), 0)::INTEGER AS route_count,
    if(data_quality IS NULL, 0.76, data_quality.confidence_score) AS confidence_score, unnest({READINESS})
FROM geo_profiles
"""

SPOTS = """
SELECT geo, (generate_subscripts(tourist_spots, 1) - 1)::INTEGER AS pos,
    unnest(tourist_spots, recursive := true)
FROM geo_profiles
"""

HIGHLIGHTED_SPOTS = f"""
SELECT *, entry_fee_usd IS NULL AS is_free
FROM (
    SELECT geo, pos, name, type, entry_fee_usd FROM ({SPOTS}) WHERE pos < 3
    UNION ALL
    SELECT geo, unnest([0, 1, 2]),
        coalesce(name, geo) || ' ' || unnest(['Historic Quarter', 'Nature Reserve', 'City Walk']),
        unnest(['Heritage', 'Nature', 'City']), unnest([NULL, 12, NULL])
    FROM geo_profiles WHERE coalesce(len(tourist_spots), 0) = 0)
"""

LOCAL_TRANSPORT = """
SELECT geo, false AS is_default,
    coalesce(nullif(array_to_string(transport_internal.metro_cities, ', '), ''), 'N/A') AS metro_cities,
    coalesce(transport_internal.intercity_options, []) AS intercity_options,
    coalesce(nullif(array_to_string(transport_internal.ride_hailing_apps, ', '), ''), 'N/A') AS ride_hailing_apps,
    coalesce(transport_internal.notes, 'N/A') AS notes
FROM geo_profiles WHERE transport_internal IS NOT NULL
UNION ALL
SELECT geo, true, 'Capital City', ['Domestic flights', 'Rail network', 'Intercity buses'],
    'Uber, Bolt, Local Taxi Apps',
    'General guidance only; check the timetables of ' || coalesce(name, geo) || ' locally.'
FROM geo_profiles WHERE transport_internal IS NULL
"""

PRICED_ROUTES = f"""
WITH listed AS (
    SELECT geo, (generate_subscripts(fastest_routes, 1) - 1)::INTEGER AS pos, unnest(fastest_routes) AS route
    FROM geo_profiles),
based AS (
    SELECT *, {to_decimal_sql("coalesce(route.duration_hrs, 0)")} AS hours, CASE route.mode
        WHEN 'Flight' THEN [240, 72, 180] WHEN 'Train' THEN [65, 84, 28] WHEN 'Bus' THEN [45, 68, 35]
        WHEN 'Ferry' THEN [55, 70, 40] ELSE [95, 62, 70] END AS bases
    FROM listed)
SELECT geo, pos, route.from_geo, coalesce(route.mode, 'Road') AS mode, hours::DOUBLE AS duration_hrs,
    {round_half_even_sql("bases[1] + 9.5 * hours", 1)} AS estimated_cost_usd,
    {round_half_even_sql("least(greatest(bases[2] - 1.2 * hours, 35), 98)", 1)} AS reliability_score,
    {round_half_even_sql("bases[3] + 6 * hours", 1)} AS carbon_kg
FROM based
"""

TOP_ROUTES = f"""
SELECT geo, strategy, (row_number() OVER (PARTITION BY geo, strategy ORDER BY sort_value, pos))::INTEGER AS rank,
    pos, from_geo, mode, sort_value
FROM (
    SELECT *, unnest(['fastest', 'cheapest', 'low_carbon', 'best_value']) AS strategy,
        unnest([duration_hrs, estimated_cost_usd, carbon_kg,
            0.08 * {to_decimal_sql("estimated_cost_usd")} + 2.5 * {to_decimal_sql("duration_hrs")} - {to_decimal_sql("reliability_score")}
        ]) AS sort_value
    FROM ({PRICED_ROUTES}))
QUALIFY rank <= 5
"""

PERSONA_BUDGETS = f"""
SELECT geo, persona, base::DOUBLE AS base_cost, {round_half_even_sql("base * factor", 0)} AS budget
FROM (
    SELECT geo, {_sum_costs(*_BASE_COSTS)} AS base, unnest([0.75, 1.1, 1.85, 1.2]) AS factor,
        unnest(['budget_backpacker', 'digital_nomad', 'family_one_child', 'retiree_comfort']) AS persona
    FROM geo_profiles)
"""

AFFORDABILITY = f"""
SELECT geo, spent::DOUBLE AS total_expenses, earned::DOUBLE AS salary, (earned - spent)::DOUBLE AS surplus,
    earned < spent AS is_deficit, if(earned = 0, 0, least(100 * total_expenses / salary, 200)) AS burden_pct
FROM (
    SELECT geo, {_sum_costs(*EXPENSES)} AS spent, {_sum_costs("avg_monthly_salary_net")} AS earned
    FROM geo_profiles WHERE cost_of_living IS NOT NULL)
"""

COST_CATEGORIES = f"""
SELECT *, category <> 'avg_monthly_salary_net' AS is_expense
FROM (
    SELECT geo, unnest([{render_each(_CATEGORIES, "'{0}'")}]) AS category, unnest([1, 2, 3, 4, 5, 6]) AS position,
        unnest([{render_each(_CATEGORIES, "coalesce(cost_of_living.{0}, 0)")}]) AS amount_usd
    FROM geo_profiles WHERE cost_of_living IS NOT NULL)
"""

RENT_RANKS = f"""
SELECT geo, {DISPLAY_NAME}, rent, row_number() OVER (ORDER BY rent, geo) AS position,
    avg(rent) OVER (ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW)
        AS others_mean_rent
FROM (
    SELECT geo, coalesce(cost_of_living.monthly_rent_city_1br, 0) AS rent
    FROM geo_profiles WHERE cost_of_living IS NOT NULL AND geo IN (SELECT geo FROM score_labels))
LEFT JOIN geo_names USING (geo)
QUALIFY count(*) OVER () >= 2
"""

EXCHANGE_QUOTES = """
SELECT geo, currency.code AS currency_code, currency.approx_usd_rate AS rate,
    if(rate > 0, greatest(rate, 1 / rate), NULL) AS quote,
    if(rate > 0, if(rate < 1, 'usd_per_unit', 'units_per_usd'), NULL) AS quote_style
FROM geo_profiles WHERE currency IS NOT NULL
"""

"""DuckDB reference queries for the panel jobs."""

from placegauge.functions.statements import GRID_PREDICATE, render_each
from placegauge.schemas import EXTRACTS, INDICATORS

KEY_MEANS = {table: f"""
    SELECT geo, year, {render_each(indicators, "avg({0}) FILTER (isfinite({0})) AS {0}")}
    FROM {table} WHERE {GRID_PREDICATE} GROUP BY geo, year
    """ for table, indicators in EXTRACTS.items()}

HARMONIZED_PANEL = f"""
SELECT geo, year, {render_each(INDICATORS, "{0}")}
FROM (
    SELECT geo, unnest(generate_series(2000, 2024))::INTEGER AS year
    FROM (SELECT DISTINCT geo FROM dev_indicators WHERE length(geo) = 6))
{render_each(KEY_MEANS.values(), "LEFT JOIN ({0}) USING (geo, year)", " ")}
"""

_FILL_TEMPLATE = "coalesce(last_value({0} IGNORE NULLS) OVER past, first_value({0} IGNORE NULLS) OVER future) AS {0}"
_NON_NEGATIVE_INDICATORS = [
    name for name in INDICATORS if name != "co2_emissions_per_capita"
]

FILLED_PANEL = f"""
SELECT * REPLACE ({render_each(_NON_NEGATIVE_INDICATORS, "if({0} < 0, 0, {0}) AS {0}")})
FROM (
    SELECT geo, year, {render_each(INDICATORS, _FILL_TEMPLATE)}
    FROM ({HARMONIZED_PANEL})
    WINDOW past AS (PARTITION BY geo ORDER BY year ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
        future AS (PARTITION BY geo ORDER BY year ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING))
"""

_UNPIVOT_INDICATORS = (
    f"UNPIVOT INCLUDE NULLS (value FOR indicator IN ({render_each(INDICATORS, '{0}')}))"
)
HARMONIZED_CELLS = f"SELECT * FROM ({HARMONIZED_PANEL}) {_UNPIVOT_INDICATORS}"
FILLED_CELLS = f"SELECT * FROM ({FILLED_PANEL}) {_UNPIVOT_INDICATORS}"

CELL_ORIGINS = f"""
SELECT geo, year, indicator,
    if(raw.value IS NOT NULL, 'observed', if(filled.value IS NOT NULL, 'carried', 'estimated')) AS origin,
    filled.value AS known_value
FROM ({HARMONIZED_CELLS}) AS raw JOIN ({FILLED_CELLS}) AS filled USING (geo, year, indicator)
"""

NULL_PROFILE = f"""
SELECT coalesce(indicator, 'all') AS indicator, count(origin) AS cells,
    count(*) FILTER (origin <> 'observed') AS nulls_before,
    count(*) FILTER (origin = 'estimated') AS nulls_after,
    nulls_before / nullif(cells, 0) AS share_before, nulls_after / nullif(cells, 0) AS share_after
FROM (SELECT unnest([{render_each(INDICATORS, "'{0}'")}]) AS indicator) LEFT JOIN ({CELL_ORIGINS}) USING (indicator)
GROUP BY ROLLUP (indicator)
"""

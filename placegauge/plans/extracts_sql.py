"""DuckDB reference queries for the source extract jobs."""

from placegauge.functions.statements import GRID_PREDICATE, render_each
from placegauge.plans.collection_sql import COLLECTED_DEV
from placegauge.plans.panel_sql import KEY_MEANS
from placegauge.schemas import DEV_INDICATORS, EXTRACTS, PRIMARY_SOURCE

REVISED_SOURCE = f"""
SELECT geo, year, if(delivery.geo IS NULL, 'stored', if(kept.geo IS NULL, 'inserted', 'merged')) AS origin,
    {render_each(DEV_INDICATORS, "coalesce(delivery.{0}, kept.{0}) AS {0}")}
FROM ({KEY_MEANS[PRIMARY_SOURCE]}) AS kept FULL JOIN ({COLLECTED_DEV}) AS delivery USING (geo, year)
"""

_VIOLATIONS = """
SELECT '{0}' AS source_table, count(*) AS row_count, count(*) FILTER (geo IS NULL) AS null_geo,
    count(*) FILTER (length(geo) <> 6) AS geo_length,
    count(*) FILTER (year IS NULL OR year < 2000 OR year > 2024) AS year_range
FROM {0}
"""

RAW_CHECKS = f"""
SELECT source_table, check_name, violations, row_count, violations = 0 AS passed
FROM ({render_each(EXTRACTS, _VIOLATIONS, " UNION ALL ")})
UNPIVOT (violations FOR check_name IN (null_geo, geo_length, year_range))
"""

SOURCE_SUMMARY = " UNION ALL ".join(f"""
    SELECT '{name}' AS indicator, count(*) AS value_count, count(DISTINCT geo) AS places,
        min(year) AS first_year, max(year) AS last_year,
        min({name}) AS min_value, max({name}) AS max_value, avg({name}) AS mean_value
    FROM {table} WHERE {GRID_PREDICATE} AND isfinite({name})
    """ for table, indicators in EXTRACTS.items() for name in indicators)

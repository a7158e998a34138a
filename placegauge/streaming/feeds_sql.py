"""DuckDB reference queries for the streaming sink tables after all input has been processed.

The latest indicator values and the index match the batch jobs' output, so they reuse the batch queries.
"""

from placegauge.functions.statements import GRID_PREDICATE, render_each
from placegauge.plans.requests_sql import RECOMMENDATIONS
from placegauge.schemas import HEALTH_INDICATORS

HEALTH_MEANS = f"""
SELECT geo, year, {render_each(HEALTH_INDICATORS, "avg({0}) FILTER (isfinite({0})) AS {0}")},
    count(*) AS row_count, max(loaded_at) AS last_loaded_at
FROM health_indicators WHERE {GRID_PREDICATE} GROUP BY geo, year
"""

WEEKLY_LOAD_CHECKS = """
SELECT day - dayofweek(day)::INTEGER AS week_start, count(*) AS row_count,
    count(*) FILTER (geo IS NULL) AS null_geo, count(*) FILTER (length(geo) <> 6) AS bad_geo_length,
    count(*) FILTER (year IS NULL OR year < 2000 OR year > 2024) AS bad_year,
    null_geo + bad_geo_length + bad_year = 0 AS passed
FROM (SELECT *, make_timestamp(epoch_us(loaded_at))::DATE AS day FROM dev_indicators)
GROUP BY week_start
"""

REQUEST_VERDICTS = f"""
SELECT request_id, requested_at, persona, fit_a, fit_b, winner
FROM ({RECOMMENDATIONS}) JOIN (SELECT DISTINCT request_id, requested_at FROM compare_requests)
    USING (request_id)
"""

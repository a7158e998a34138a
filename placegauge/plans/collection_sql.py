"""DuckDB reference queries for the collection jobs."""

from __future__ import annotations

from placegauge.functions.statements import (
    GRID_PREDICATE,
    render_each,
    parse_finite_sql,
    trim_sql,
)
from placegauge.schemas import DEV_INDICATORS, HEALTH_INDICATORS

_PAGES = """
SELECT *, CASE WHEN json_type(listed) = 'ARRAY' THEN json_extract(listed, '$[*]') END AS records
FROM (
    SELECT *, if(feed = 'health', json_extract(document, '$.value'), json_extract(document, '$[1]')) AS listed
    FROM (SELECT *, if(json_valid(body), body, NULL) AS document FROM api_pages))
"""

PAGE_RECORD_COUNTS = f"""
SELECT page_id, pull_id, feed, series_code, page_no, fetched_at, body, coalesce(len(records), 0) AS record_count
FROM ({_PAGES}) WHERE body <> ''
"""

_RECORDS = f"""
SELECT page_id, feed, series_code, fetched_at, unnest(records) AS record,
    generate_subscripts(records, 1) - 1 AS pos
FROM ({_PAGES})
"""

_NEWEST_FIRST = "ORDER BY fetched_at DESC, page_id DESC, pos DESC"


def _json_field(path: str) -> str:
    return f"json_extract_string(record, '$.{path}')"


def _parse_year(path: str) -> str:
    return f"CASE WHEN regexp_full_match({_json_field(path)}, '[0-9]{{4}}') THEN {_json_field(path)}::INTEGER END"


PLACE_REGISTRY = f"""
SELECT geo, coalesce({_json_field("name")}, geo) AS geo_name, region_id
FROM (SELECT *, {trim_sql(_json_field("id"))} AS geo, {_json_field("region.id")} AS region_id FROM ({_RECORDS}))
WHERE feed = 'registry' AND length(geo) = 6 AND region_id IS DISTINCT FROM 'NA'
QUALIFY row_number() OVER (PARTITION BY geo {_NEWEST_FIRST}) = 1
"""

INDICATOR_RECORDS = f"""
SELECT *, CASE
    WHEN geo IS NULL OR length(geo) <> 6 THEN 'bad_code'
    WHEN year IS NULL OR year NOT BETWEEN 2000 AND 2024 THEN 'bad_year'
    WHEN value IS NULL THEN 'no_value'
    ELSE 'ok' END AS status
FROM (
    SELECT page_id, pos::INTEGER AS pos, indicator, nullif({trim_sql(_json_field("countryiso3code"))}, '') AS geo,
        {_parse_year("date")} AS year, {parse_finite_sql(_json_field("value"))} AS value
    FROM ({_RECORDS}) JOIN indicator_catalog USING (series_code)
    WHERE feed = 'indicator' AND source_table = 'dev_indicators')
"""

LATEST_VALUES = f"""
SELECT geo, year, indicator, value, page_id, count(*) OVER (PARTITION BY geo, year, indicator) AS versions
FROM ({INDICATOR_RECORDS}) JOIN api_pages USING (page_id)
WHERE status = 'ok'
QUALIFY row_number() OVER (PARTITION BY geo, year, indicator {_NEWEST_FIRST}) = 1
"""

COLLECTED_DEV = f"""
WITH newest AS (SELECT * FROM ({LATEST_VALUES}) WHERE geo IN (SELECT geo FROM ({PLACE_REGISTRY})))
SELECT geo, year, {render_each(DEV_INDICATORS, "max(value) FILTER (indicator = '{0}') AS {0}")}
FROM newest
WHERE geo IN (SELECT geo FROM newest GROUP BY geo, indicator HAVING count(*) >= 5)
GROUP BY geo, year
"""

COLLECTED_HEALTH = f"""
SELECT geo, year, {render_each(HEALTH_INDICATORS, "avg(value) FILTER (indicator = '{0}') AS {0}")},
    count(*) AS record_count
FROM (
    SELECT indicator, {trim_sql(_json_field("SpatialDim"))} AS geo, {_parse_year("TimeDim")} AS year,
        {parse_finite_sql(_json_field("NumericValue"))} AS value
    FROM ({_RECORDS}) JOIN indicator_catalog USING (series_code)
    WHERE feed = 'health' AND source_table = 'health_indicators')
WHERE {GRID_PREDICATE} AND value IS NOT NULL
GROUP BY geo, year
"""

PULL_AUDIT = f"""
WITH attempts AS (
    SELECT pull_id, page_no, page_id, fetched_at, len(records) AS size, coalesce(size > 0, false) AS usable,
        TRY_CAST(json_extract_string(document, '$[0].pages') AS DOUBLE) AS stated
    FROM ({_PAGES})),
pulls AS (
    SELECT pull_id, count(*) AS attempts, count(*) FILTER (NOT usable) AS failed_attempts,
        coalesce(max(stated) FILTER (usable AND stated = trunc(stated)), 1)::INTEGER AS expected_pages
    FROM attempts GROUP BY pull_id),
arrived AS (
    SELECT * FROM attempts WHERE usable
    QUALIFY row_number() OVER (PARTITION BY pull_id, page_no ORDER BY fetched_at DESC, page_id DESC) = 1),
gaps AS (
    SELECT pull_id, count(*) AS missing_pages, min(page_no) AS resume_page
    FROM (SELECT pull_id, unnest(generate_series(1, expected_pages)) AS page_no FROM pulls)
    ANTI JOIN arrived USING (pull_id, page_no)
    GROUP BY pull_id)
SELECT pulls.*, coalesce(missing_pages, 0)::INTEGER AS missing_pages, resume_page::INTEGER AS resume_page,
    coalesce(records, 0)::BIGINT AS record_count
FROM pulls
LEFT JOIN gaps USING (pull_id)
LEFT JOIN (SELECT pull_id, sum(size) AS records FROM arrived GROUP BY pull_id) USING (pull_id)
"""

# CTEs that extract each workbook's header and data cells and resolve each data row to a place.
_WORKBOOKS = f"""
WITH sheets AS (
    SELECT file_id,
        coalesce(min(sheet_pos) FILTER (kind = 'hdi' AND sheet_name ILIKE '%hdi%'), min(sheet_pos)) AS sheet_pos
    FROM sheet_rows WHERE kind IN ('hdi', 'epi') GROUP BY file_id),
chosen AS (SELECT * FROM sheet_rows JOIN sheets USING (file_id, sheet_pos)),
all_cells AS (
    SELECT * REPLACE ({trim_sql("cell")} AS cell)
    FROM (
        SELECT file_id, row_no, (generate_subscripts(cells, 1) - 1)::INTEGER AS col_no, kind, sheet_name,
            unnest(cells) AS cell
        FROM chosen)
    WHERE cell IS NOT NULL),
header_rows AS (
    SELECT file_id, if(kind = 'epi', min(row_no), coalesce(min(naming), min(row_no) FILTER (row_no = 4))) AS top
    FROM chosen
    LEFT JOIN (SELECT file_id, min(row_no) AS naming FROM all_cells WHERE cell ILIKE '%country%' GROUP BY ALL)
        USING (file_id)
    GROUP BY file_id, kind),
headers AS (
    SELECT file_id, kind, col_no, cell AS header
    FROM all_cells JOIN header_rows USING (file_id) WHERE row_no = top),
data_cells AS (SELECT all_cells.* FROM all_cells JOIN header_rows USING (file_id) WHERE row_no > top),
key_columns AS (
    SELECT file_id, min(col_no) FILTER (header ILIKE '%country%') AS name_col,
        min(col_no) FILTER (
            upper(header) IN ('ISO3', 'ISO', 'CODE', 'ISO CODE', if(kind = 'hdi', 'COUNTRY CODE', 'ISOCODE'))
        ) AS code_col
    FROM headers GROUP BY file_id),
row_keys AS (
    SELECT file_id, row_no, kind, max(cell) FILTER (col_no = name_col) AS raw_name,
        max(upper(cell)) FILTER (col_no = code_col AND regexp_full_match(cell, '[A-Za-z]{{6}}')) AS code
    FROM data_cells LEFT JOIN key_columns USING (file_id)
    GROUP BY file_id, row_no, kind),
places AS (
    SELECT file_id, row_no, kind, raw_name, coalesce(code, geo_aliases.geo) AS geo,
        if(code IS NOT NULL, 'code', if(alias_name IS NOT NULL, 'alias', 'unresolved')) AS method
    FROM row_keys LEFT JOIN geo_aliases ON raw_name = alias_name)
"""

LABELLED_CELLS = f"""
{_WORKBOOKS}
SELECT file_id, row_no, col_no, kind, sheet_name, header, cell
FROM data_cells LEFT JOIN headers USING (file_id, kind, col_no)
"""

ROW_PLACES = f"{_WORKBOOKS} SELECT * EXCLUDE (kind) FROM places"


def _numeric_cell_value(column: str) -> str:
    return f"max({parse_finite_sql('cell')}) FILTER (col_no = {column})"


COLLECTED_HDI = f"""
{_WORKBOOKS},
dated AS (
    SELECT file_id, col_no AS dated_col, TRY_CAST(header AS INTEGER) AS stated_year
    FROM headers WHERE regexp_full_match(header, '[0-9]+') AND stated_year BETWEEN 2000 AND 2030
    QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY stated_year DESC, col_no) = 1),
undated AS (SELECT file_id, min(col_no) AS undated_col FROM headers WHERE header ILIKE '%hdi%' GROUP BY ALL)
SELECT geo, coalesce(stated_year, 2022) AS year, {_numeric_cell_value("coalesce(dated_col, undated_col)")} AS hdi_score
FROM places JOIN data_cells USING (file_id, row_no, kind)
LEFT JOIN dated USING (file_id)
LEFT JOIN undated USING (file_id)
WHERE kind = 'hdi' AND geo IS NOT NULL
GROUP BY file_id, row_no, geo, year
QUALIFY row_number() OVER (PARTITION BY geo, year ORDER BY file_id, row_no) = 1
"""

COLLECTED_EPI = f"""
{_WORKBOOKS},
bound AS (
    SELECT file_id, min(col_no) FILTER (header ILIKE '%epi%' AND header ILIKE '%score%') AS epi,
        {render_each(("air", "ecosystem", "water"), "min(col_no) FILTER (header ILIKE '%{0}%') AS {0}")}
    FROM headers GROUP BY file_id)
SELECT geo, 2024 AS year, {_numeric_cell_value("epi")} AS epi_score, {_numeric_cell_value("air")} AS air_quality_score,
    {_numeric_cell_value("ecosystem")} AS ecosystem_vitality_score, {_numeric_cell_value("water")} AS water_sanitation_score
FROM places JOIN data_cells USING (file_id, row_no, kind) LEFT JOIN bound USING (file_id)
WHERE kind = 'epi' AND geo IS NOT NULL
GROUP BY file_id, row_no, geo
QUALIFY row_number() OVER (PARTITION BY geo ORDER BY file_id, row_no) = 1
"""

_SUMMARY_AGGREGATES = """
count(*) AS row_count, count(DISTINCT geo) AS places, min(year) AS first_year, max(year) AS last_year
"""

COLLECTED_TABLES = f"""
WITH dev AS ({COLLECTED_DEV})
SELECT 'dev' AS source, {_SUMMARY_AGGREGATES} FROM dev
UNION ALL SELECT 'health', {_SUMMARY_AGGREGATES} FROM ({COLLECTED_HEALTH})
UNION ALL SELECT 'hdi', {_SUMMARY_AGGREGATES} FROM ({COLLECTED_HDI})
UNION ALL SELECT 'epi', {_SUMMARY_AGGREGATES} FROM ({COLLECTED_EPI})
UNION ALL SELECT 'names', count(*), count(DISTINCT geo), NULL, NULL FROM ({PLACE_REGISTRY}) SEMI JOIN dev USING (geo)
"""

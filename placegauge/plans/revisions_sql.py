"""DuckDB SQL equivalents of the revision jobs."""

from __future__ import annotations

from placegauge.functions.statements import render_each, rank_sql
from placegauge.plans.collection_sql import (
    COLLECTED_DEV,
    COLLECTED_EPI,
    COLLECTED_HDI,
    COLLECTED_HEALTH,
)
from placegauge.plans.index_sql import INDEX_SCORES, scoring_ctes
from placegauge.plans.panel_sql import FILLED_CELLS, KEY_MEANS
from placegauge.schemas import EXTRACTS

_DELIVERED = {
    "dev_indicators": COLLECTED_DEV,
    "health_indicators": COLLECTED_HEALTH,
    "snapshot_indicators": f"FROM ({COLLECTED_HDI}) FULL JOIN ({COLLECTED_EPI}) USING (geo, year)",
}

_REVISED_EXTRACTS = ", ".join(
    f"""revised_{table} AS MATERIALIZED (
    SELECT geo, year, {render_each(indicators, "coalesce(delivered.{0}, kept.{0}) AS {0}")}
    FROM ({KEY_MEANS[table]}) AS kept FULL JOIN ({_DELIVERED[table]}) AS delivered USING (geo, year)
    UNION ALL BY NAME SELECT DISTINCT geo FROM {table})"""
    for table, indicators in EXTRACTS.items()
)


def _with_revised_extracts(query: str) -> str:
    """Wrap a query in CTEs that shadow the extract tables with their revised versions."""
    return f"WITH {render_each(EXTRACTS, '{0} AS (FROM revised_{0})')} FROM ({query})"


_BEFORE_AFTER_CTES = f"""
WITH {_REVISED_EXTRACTS},
cells_before AS ({FILLED_CELLS}), cells_after AS ({_with_revised_extracts(FILLED_CELLS)}),
scores_before AS ({INDEX_SCORES}), scores_after AS ({_with_revised_extracts(INDEX_SCORES)})
"""

_RANKS_TEMPLATE = f"""
SELECT geo, year, target_score AS score_{{0}}, {rank_sql("round(target_score, 6)", "year")} AS rank_{{0}}
FROM scores_{{0}}
"""

REVISIONS = f"""
{_BEFORE_AFTER_CTES}
SELECT geo, year, score_before, score_after, score_after - score_before AS score_change, rank_before, rank_after,
    revised_cells
FROM ({_RANKS_TEMPLATE.format("after")}) LEFT JOIN ({_RANKS_TEMPLATE.format("before")}) USING (geo, year)
LEFT JOIN (
    SELECT geo, year,
        (count(*) FILTER (abs(a.value - b.value) > 1e-9 OR (a.value IS NULL) <> (b.value IS NULL)))::INTEGER
            AS revised_cells
    FROM cells_before AS b JOIN cells_after AS a USING (geo, year, indicator) GROUP BY ALL) USING (geo, year)
"""

_OLD_AND_NEW_CELLS = """
SELECT geo, year, indicator, b.value, a.value AS later_value, 'all' AS scope
FROM cells_after AS a LEFT JOIN cells_before AS b USING (geo, year, indicator)
"""

REVISION_CAUSES = f"""
{_BEFORE_AFTER_CTES}
SELECT geo, year, a.target_score - b.target_score AS score_change, a.target_score - r.target_score AS data_change,
    r.target_score - b.target_score AS scale_change
FROM scores_after AS a JOIN scores_before AS b USING (geo, year)
JOIN ({scoring_ctes(_OLD_AND_NEW_CELLS, "later_value")} FROM scores) AS r USING (geo, year)
"""

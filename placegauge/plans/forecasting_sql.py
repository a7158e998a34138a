"""DuckDB reference queries for the forecasting jobs, excluding their prediction intervals."""

from __future__ import annotations

from placegauge.functions.statements import (
    DISPLAY_NAME,
    to_decimal_sql,
    round_half_even_sql,
    rank_sql,
)

LATEST_YEAR = "(SELECT max(year) FROM score_labels)"


def _trend_fit_ctes(scores_table: str, train_predicate: str = "true") -> str:
    """Return CTEs that fit a least-squares trend per place, using orthogonal polynomials of the year."""
    return f"""
    WITH points AS (
        SELECT *, count(*) OVER place AS row_count, count(if(year < 2022, 1, NULL)) OVER place AS train_rows,
            if(train_rows >= 8, 2, 1) AS degree
        FROM {scores_table} WHERE target_score IS NOT NULL
        WINDOW place AS (PARTITION BY geo) QUALIFY row_count >= 4),
    centred AS (SELECT *, avg(year) OVER (PARTITION BY geo) AS mid, year - mid AS t FROM points WHERE {train_predicate}),
    bent AS (
        SELECT *, avg(t * t) OVER place AS spread, avg(t * t * t) OVER place / spread AS skew,
            t * t - skew * t - spread AS u
        FROM centred WINDOW place AS (PARTITION BY geo)),
    curves AS (
        SELECT geo, max(mid) AS mid, max(spread) AS spread, max(skew) AS skew, avg(target_score) AS a,
            sum(target_score * t) / sum(t * t) AS b,
            if(max(degree) = 2, sum(target_score * u) / sum(u * u), 0) AS c
        FROM bent GROUP BY geo HAVING count(*) > max(degree))
    """


def _trend_value_sql(year_col: str) -> str:
    return f"(a + b * ({year_col} - mid) + c * (({year_col} - mid) * ({year_col} - mid - skew) - spread))"


def forecast_sql(scores_table: str) -> str:
    """Return a query that predicts ``yhat`` for each place's scored years and the five years after its last."""
    return f"""
    {_trend_fit_ctes(scores_table)}
    SELECT geo, year::INTEGER AS year, least(greatest({_trend_value_sql("year")}, 0), 100) AS yhat
    FROM (
        SELECT geo, year FROM points
        UNION ALL SELECT geo, unnest(generate_series(max(year) + 1, max(year) + 5)) FROM points GROUP BY geo)
    JOIN curves USING (geo)
    """


TRENDS = f"""
{_trend_fit_ctes("score_labels")}
SELECT geo, row_count::INTEGER AS row_count, last_year, degree, {_trend_value_sql("last_year")} AS level,
    b + c * (2 * (last_year - mid) - skew) AS slope, c AS curvature
FROM (SELECT geo, row_count, degree, max(year) AS last_year FROM points GROUP BY ALL) JOIN curves USING (geo)
"""

BACKTESTS = f"""
{_trend_fit_ctes("score_labels", "year < 2022")}
SELECT geo, degree, train_rows::INTEGER AS train_rows, count(*)::INTEGER AS holdout_rows,
    sqrt(avg(pow(target_score - {_trend_value_sql("year")}, 2))) AS holdout_rmse
FROM points LEFT JOIN curves USING (geo) WHERE year >= 2022 GROUP BY geo, degree, train_rows
"""

PROJECTED_SCORES = forecast_sql("score_labels")

_FUTURE_SCORES = f"SELECT * FROM ({PROJECTED_SCORES}) WHERE year > {LATEST_YEAR}"

HISTORY_AND_FORECAST = f"""
SELECT geo, year, {DISPLAY_NAME}, kind, score
FROM (
    SELECT geo, year, 'observed' AS kind, target_score AS score FROM score_labels
    UNION ALL SELECT geo, year, 'forecast', yhat FROM ({_FUTURE_SCORES}))
LEFT JOIN geo_names USING (geo)
"""

FORECAST_RANKS = f"""
SELECT geo, year, {DISPLAY_NAME}, {rank_sql("round(yhat, 6)", "year")} AS rank,
    count(*) OVER (PARTITION BY year) AS ranked_places, {round_half_even_sql(to_decimal_sql("yhat"), 1)} AS predicted_score
FROM ({_FUTURE_SCORES}) LEFT JOIN geo_names USING (geo)
"""

FORECAST_CHANGES = f"""
SELECT geo, year, display_name, latest_score, predicted_score,
    {round_half_even_sql(f"{to_decimal_sql('predicted_score')} - {to_decimal_sql('latest_score')}", 1)} AS score_change
FROM ({FORECAST_RANKS})
LEFT JOIN (SELECT geo, target_score AS latest_score FROM score_labels WHERE year = {LATEST_YEAR}) USING (geo)
QUALIFY year = max(year) OVER ()
"""

"""What-if scenarios: recompute scores from the stored pillars with alternative weights."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placegauge.functions.numbers import round_for_ordering
from placegauge.functions.templates import (
    unpivot_records,
    aliased_columns,
    number,
    quoted,
    string,
)
from placegauge.operators.index import NEUTRAL_SCORE, pillar_columns
from placegauge.operators.medians import (
    compute_approximate_medians,
    compute_exact_medians,
)
from placegauge.operators.ranking import ranking_order, rank_rows
from placegauge.schemas import KEYS

BASE_SCENARIO = "default"


def _coalesce_median_sql(column: str, medians: Mapping[str, float]) -> str:
    return f"coalesce({quoted(column)}, {number(medians.get(column, NEUTRAL_SCORE))})"


def impute_pillars(scores: DataFrame, pillars: Iterable[str]) -> DataFrame:
    """Return the keys and pillars, imputing nulls with each pillar's exact median and clamping to 0-100."""
    columns = pillar_columns(pillars)
    medians = compute_exact_medians(scores, columns)
    imputed_exprs = {
        name: f"least(greatest({_coalesce_median_sql(name, medians)}, 0D), 100D)"
        for name in columns
    }
    return scores.select(*KEYS, *aliased_columns(imputed_exprs))


def impute_pillars_approx(scores: DataFrame, pillars: Iterable[str]) -> DataFrame:
    """Unpivot to one row per key and pillar, imputing nulls in ``value`` with the approximate median.

    The original value is kept in ``known_value``.
    """
    columns = pillar_columns(pillars)
    medians = compute_approximate_medians(scores, columns)
    records = (
        {
            "pillar": string(name),
            "known_value": quoted(name),
            "value": _coalesce_median_sql(name, medians),
        }
        for name in columns
    )
    return scores.select(*KEYS, unpivot_records(records))


def weighted_mean_sql(weights: Mapping[str, str]) -> str:
    """Build SQL for a weighted mean from a mapping of columns to SQL weights. The mean is 0 if all weights are 0."""
    weighted_sum = " + ".join(
        f"{quoted(column)} * {weight}" for column, weight in weights.items()
    )
    total_weight = " + ".join(weights.values())
    return f"({weighted_sum}) / if({total_weight} = 0, 1D, {total_weight})"


def score_scenarios(
    imputed_df: DataFrame,
    pillars: Sequence[str],
    scenarios: Mapping[str, Mapping[str, float]],
) -> DataFrame:
    """Compute a ``score`` per ``scenario`` for each row from ``impute_pillars``. Weights are normalized."""
    records = []
    for name, weights in scenarios.items():
        weight_literals = [number(weights.get(pillar, 0.0)) for pillar in pillars]
        score = weighted_mean_sql(
            dict(zip(pillar_columns(pillars), weight_literals, strict=True))
        )
        records.append({"scenario": string(name), "score": f"least({score}, 100D)"})
    return imputed_df.select(*KEYS, unpivot_records(records)).select(
        "scenario", *KEYS, "score"
    )


def compute_rank_shifts(scores: DataFrame) -> DataFrame:
    """Rank one year's places per scenario and add ``places_gained``, the rank improvement over the base scenario."""
    ranked = rank_rows(
        scores.select("scenario", "geo", "score"),
        ranking_order(round_for_ordering("score")),
        by=["scenario"],
    )
    base_rank = F.expr(
        f"max(if(scenario = {string(BASE_SCENARIO)}, rank, NULL)) OVER (PARTITION BY geo)"
    )
    return ranked.withColumn("places_gained", base_rank - F.col("rank"))

"""The 0-100 composite index: a weighted sum of pillars, each the mean of its min-max scaled indicators."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placegauge.functions.numbers import clip
from placegauge.functions.templates import (
    unpivot_records,
    apply_template,
    aliased_columns,
    number,
    quoted,
    string,
)
from placegauge.operators.lookups import skew_safe_join
from placegauge.schemas import KEYS, CatalogEntry
from placegauge.storage.buckets import join_by_place
from placegauge.storage.scratch import materialize

log = logging.getLogger(__name__)

# Score assigned to a constant indicator, and to a pillar with no indicator data.
NEUTRAL_SCORE = 50.0


def pillar_columns(pillars: Iterable[str]) -> list[str]:
    """Return the score column name for each pillar."""
    return [f"pillar_{pillar}" for pillar in pillars]


@dataclass(frozen=True)
class IndexSpec:
    """Index definition: the pillar weights and the catalog entries of their indicators."""

    weights: Mapping[str, float]
    members: Sequence[CatalogEntry]

    @classmethod
    def from_catalog(
        cls,
        catalog: Iterable[CatalogEntry],
        weights: Mapping[str, float],
        columns: Sequence[str],
    ) -> IndexSpec:
        """Build the spec for a panel with the given columns. Unweighted pillars are still scored, with weight 0."""
        entries = [entry for entry in catalog if entry.pillar != "none"]
        if missing := [
            entry.indicator for entry in entries if entry.indicator not in columns
        ]:
            log.warning(
                "skipped in the index, since no source delivers them: %s",
                ", ".join(missing),
            )
        zero_weights = {
            entry.pillar: 0.0 for entry in entries if entry.pillar not in weights
        }
        return cls(
            {**weights, **zero_weights},
            [entry for entry in entries if entry.indicator in columns],
        )

    @property
    def indicators(self) -> list[str]:
        """Names of all indicators in the index."""
        return [entry.indicator for entry in self.members]

    @property
    def pillar_columns(self) -> list[str]:
        """Names of the pillar score columns."""
        return pillar_columns(self.weights)

    @property
    def score_columns(self) -> list[str]:
        """Names of the composite and pillar score columns."""
        return ["target_score", *self.pillar_columns]

    def members_of(self, pillar: str) -> list[CatalogEntry]:
        """Return the catalog entries that belong to a pillar."""
        return [entry for entry in self.members if entry.pillar == pillar]


def add_indicator_bounds(
    panel: DataFrame,
    indicators: Sequence[str],
    group_col: str | None = None,
    among: DataFrame | None = None,
) -> DataFrame:
    """Add each indicator's min and max as ``<indicator>_low`` and ``_high``, globally or per ``group_col``.

    The panel is read eagerly for the bounds and again when the result is evaluated, so pass a materialized one.
    Filtering the result does not change the bounds. Pass ``among`` to compute them from another panel.
    """
    among = panel if among is None else among
    bound_aggs = [
        *apply_template(indicators, "min({c})", "{}_low"),
        *apply_template(indicators, "max({c})", "{}_high"),
    ]
    if not bound_aggs:
        return panel
    if group_col:
        return skew_safe_join(
            panel, materialize(among.groupBy(group_col).agg(*bound_aggs)), [group_col]
        )
    bounds = among.agg(*bound_aggs).first().asDict()
    if all_null := [name for name in indicators if bounds[f"{name}_low"] is None]:
        log.warning(
            "skipped in the index, since they have no value: %s", ", ".join(all_null)
        )
    return panel.select(
        "*", *aliased_columns({name: number(value) for name, value in bounds.items()})
    )


def _value_and_bound_columns(member: CatalogEntry) -> list[str]:
    return [quoted(member.indicator + suffix) for suffix in ("", "_low", "_high")]


def minmax_scale_sql(member: CatalogEntry) -> str:
    """Return SQL that min-max scales an indicator from 0 (worst) to 100 (best). Requires ``add_indicator_bounds``.

    Scaled values are inlined as expressions rather than added as columns. Otherwise a filter on a score would
    make the optimizer infer one constraint per subset of those columns, which takes minutes.
    """
    value, low, high = _value_and_bound_columns(member)
    scaled = f"if({high} = {low}, {number(NEUTRAL_SCORE)}, try_divide({value} - {low}, {high} - {low}) * 100)"
    return f"(100 - {scaled})" if member.direction < 0 else scaled


def _non_null_count_sql(members: Iterable[CatalogEntry]) -> str:
    non_null_flags = (
        f"if({x} IS NOT NULL OR {low} = {high}, 1, 0)"
        for x, low, high in map(_value_and_bound_columns, members)
    )
    return " + ".join(non_null_flags) or "0"


def _pillar_score_sql(members: Sequence[CatalogEntry]) -> str:
    has_no_bounds = (
        " AND ".join(
            f"{low} IS NULL" for _, low, _ in map(_value_and_bound_columns, members)
        )
        or "true"
    )
    scaled_sum = (
        " + ".join(f"coalesce({minmax_scale_sql(member)}, 0D)" for member in members)
        or "0D"
    )
    return f"if({has_no_bounds}, {number(NEUTRAL_SCORE)}, try_divide({scaled_sum}, {_non_null_count_sql(members)}))"


def pillar_scores(bounded: DataFrame, spec: IndexSpec) -> DataFrame:
    """Add each pillar's score: the mean of its non-null scaled indicators, or 50 if none of them has bounds."""
    score_exprs = (
        _pillar_score_sql(spec.members_of(pillar)) for pillar in spec.weights
    )
    return bounded.select(
        "*", *aliased_columns(dict(zip(spec.pillar_columns, score_exprs, strict=True)))
    )


def composite_score(pillars: DataFrame, spec: IndexSpec) -> DataFrame:
    """Add ``target_score``: the weighted sum of the pillar scores, or null if any of them is null."""
    column_weights = zip(spec.pillar_columns, spec.weights.values(), strict=True)
    weighted_sum = F.expr(
        " + ".join(
            f"{quoted(column)} * {number(weight)}" for column, weight in column_weights
        )
    )
    scored_df = pillars.withColumn("target_score", weighted_sum)
    return scored_df.withColumn("target_score", clip(F.col("target_score"), 0.0, 100.0))


def add_scores(
    panel: DataFrame, spec: IndexSpec, group_col: str | None = None
) -> DataFrame:
    """Add composite and pillar scores to a materialized panel, scaling within each ``group_col`` group if given."""
    return (
        add_indicator_bounds(panel, spec.indicators, group_col)
        .transform(pillar_scores, spec)
        .transform(composite_score, spec)
        .selectExpr(*map(quoted, [*panel.columns, *spec.score_columns]))
    )


def join_scores(features: DataFrame, scores: DataFrame) -> DataFrame:
    """Left-join the scores on place and year, replacing any existing score columns in ``features``."""
    score_columns = [column for column in scores.columns if column not in KEYS]
    return join_by_place(features.drop(*score_columns), scores, "left")


def compute_indicator_contributions(panel: DataFrame, spec: IndexSpec) -> DataFrame:
    """Compute the ``points`` each indicator contributes to each score, and their ``deviation`` from its mean."""
    contribution_exprs = {}
    for member in spec.members:
        weighted = f"{minmax_scale_sql(member)} * {number(spec.weights[member.pillar])}"
        contribution_exprs[member.indicator] = (
            f"try_divide({weighted}, {_non_null_count_sql(spec.members_of(member.pillar))})"
        )
    pillars_df = pillar_scores(add_indicator_bounds(panel, spec.indicators), spec)
    points_df = pillars_df.dropna(subset=spec.pillar_columns).select(
        *KEYS, *aliased_columns(contribution_exprs)
    )
    means = points_df.agg(*apply_template(spec.indicators, "avg({c})")).first()
    unpivot_expr = unpivot_records(
        {
            "indicator": string(member.indicator),
            "pillar": string(member.pillar),
            "points": quoted(member.indicator),
            "deviation": f"{quoted(member.indicator)} - {number(means[member.indicator])}",
        }
        for member in spec.members
    )
    return points_df.select(*KEYS, unpivot_expr).filter(F.col("points").isNotNull())

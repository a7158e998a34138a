"""Quality-of-life index jobs: scoring, rankings and what-if reweighting scenarios."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placegauge.functions.numbers import round_for_ordering
from placegauge.functions.templates import apply_template
from placegauge.jobs import job
from placegauge.operators.features import FEATURES
from placegauge.operators.index import (
    IndexSpec,
    add_scores,
    compute_indicator_contributions,
)
from placegauge.operators.lookups import add_display_names
from placegauge.operators.panel import filter_scope
from placegauge.operators.ranking import ranking_order, compute_mean_scores, rank_rows
from placegauge.operators.scenarios import (
    BASE_SCENARIO,
    impute_pillars_approx,
    impute_pillars,
    compute_rank_shifts,
    score_scenarios,
)
from placegauge.operators.summaries import summarize_scores
from placegauge.plans.collection import collect_geo_registry
from placegauge.plans.panel import (
    FILLED_PANEL,
    SCORES,
    load_current_panel,
    filled_panel,
    store_filled_panel,
)
from placegauge.schemas import INDICATORS, KEYS, CatalogEntry
from placegauge.settings import DEFAULT_SETTINGS, PanelGrid, Settings
from placegauge.sources.inputs import (
    read_catalog,
    read_extracts,
    read_or_empty,
    read_table,
)
from placegauge.storage.scratch import materialize
from placegauge.storage.store import Store, get_store_if_current, read_or_compute

log = logging.getLogger(__name__)


def build_index_spec(
    spark: SparkSession,
    data_dir: str,
    settings: Settings,
    columns: Sequence[str] = INDICATORS,
) -> IndexSpec:
    """Build the index spec from the catalog and the configured weights, for a panel with the given columns."""
    return IndexSpec.from_catalog(
        read_catalog(spark, data_dir, settings.added_indicators),
        settings.weights,
        columns,
    )


def read_index_spec(store: Store) -> IndexSpec | None:
    """Return the index spec recorded in the score table's metadata, or None if there isn't one."""
    metadata = store.notes(SCORES)
    if "catalog" not in metadata:
        return None
    return IndexSpec(
        metadata["weights"], [CatalogEntry(**entry) for entry in metadata["catalog"]]
    )


def resolve_index_spec(
    spark: SparkSession, data_dir: str, settings: Settings, columns: Sequence[str]
) -> IndexSpec:
    """Return the spec matching ``load_current_panel``: the stored scores' spec, falling back to ``build_index_spec``."""
    store = get_store_if_current(spark, settings.results_dir, SCORES)
    return (store and read_index_spec(store)) or build_index_spec(
        spark, data_dir, settings, columns
    )


def build_index_inputs(
    extracts: Mapping[str, DataFrame], spec: IndexSpec, grid: PanelGrid
) -> DataFrame:
    """Build the filled panel and select only the columns the index needs."""
    return filled_panel(extracts, grid).select(*KEYS, *spec.indicators)


def build_score_table(panel: DataFrame, spec: IndexSpec) -> DataFrame:
    """Return the keys, index score and pillar scores for every row of a materialized panel."""
    return add_scores(panel, spec).select(*KEYS, *spec.score_columns)


def _compute_scores_from_extracts(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    spec = build_index_spec(spark, data_dir, settings)
    return build_score_table(
        materialize(
            build_index_inputs(read_extracts(spark, data_dir), spec, settings.grid)
        ),
        spec,
    )


def load_index_scores(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    """Load the index scores from a previous run, falling back to computing them from the extracts."""
    return read_or_compute(
        spark,
        settings.results_dir,
        SCORES,
        partial(_compute_scores_from_extracts, spark, data_dir, settings),
    )


def store_scores(
    store: Store, panel_name: str, data_dir: str, settings: Settings
) -> tuple[DataFrame, IndexSpec]:
    """Score a stored panel, overwrite the score table and report its range and mean; return the scored panel and spec.

    The table's metadata records the panel version, weights and catalog entries. Views that need more than the
    scores use this lineage, so later writes and configuration changes don't affect them.
    """
    panel = store.read(panel_name, by_place=True)
    spec = build_index_spec(store.spark, data_dir, settings, panel.columns)
    scored_df = add_scores(panel, spec)
    catalog = [entry._asdict() for entry in spec.members]
    metadata = {
        "panel": store.stamp(panel_name),
        "weights": dict(spec.weights),
        "catalog": catalog,
    }
    stored_df = store.write(
        SCORES,
        scored_df.select(*KEYS, *spec.score_columns),
        buckets=store.buckets(panel_name),
        **metadata,
    )
    store.report(f"{SCORES}_report", **summarize_scores(stored_df).first().asDict())
    return scored_df, spec


def record_index_run(store: Store, data_dir: str, settings: Settings) -> Store:
    """Score the extracts in a new run and return that run's store."""
    with store.new_run("build_index_scores") as run:
        store_filled_panel(run, read_extracts(store.spark, data_dir), settings.grid)
        store_scores(run, FILLED_PANEL, data_dir, settings)
    return run


def get_published_years(grid: PanelGrid) -> tuple[int, int]:
    """Return the first and last published year. Only years with complete features are published."""
    return grid.first_year + FEATURES.warmup_years, grid.last_year


def load_published_scores(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    """Load the dashboard's scores from a previous run, falling back to the ``score_labels`` table."""
    if settings.results_dir and (store := Store(spark, settings.results_dir)).has(
        SCORES
    ):
        return filter_scope(
            store.read(SCORES), years=get_published_years(settings.grid)
        ).select(*KEYS, "target_score")
    if settings.results_dir:
        log.warning(
            "%s has no table %s, so score_labels is shown", settings.results_dir, SCORES
        )
    return read_table(spark, data_dir, "score_labels")


def load_published_pillars(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    """Load and materialize the pillar scores for the published years."""
    scores = load_index_scores(spark, data_dir, settings).drop("target_score")
    return materialize(filter_scope(scores, years=get_published_years(settings.grid)))


def load_view_scores(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    """Load the published scores with ``settings.view`` applied. Its year filter doesn't affect the imputed medians."""
    if settings.view.weights is None:
        scores = load_published_scores(spark, data_dir, settings)
    else:
        imputed_df = impute_pillars(
            load_published_pillars(spark, data_dir, settings), settings.weights
        )
        rescored_df = score_scenarios(
            imputed_df, list(settings.weights), {"view": settings.view.weights}
        )
        scores = rescored_df.selectExpr(*KEYS, "score AS target_score")
    return filter_scope(scores, years=settings.view.years)


def compute_standings(scores: DataFrame, grid: PanelGrid) -> DataFrame:
    """Return each place's scores for the grid's last year, with ``score_change``, ``rank`` and ``ranked_places``."""
    latest_template = f"max({{c}}) FILTER (WHERE year = {grid.last_year})"
    previous_score_sql = f"max(target_score) FILTER (WHERE year < {grid.last_year})"
    score_change = F.expr(
        f"{latest_template.format(c='target_score')} - {previous_score_sql} AS score_change"
    )
    recent_df = filter_scope(scores, years=(grid.last_year - 1, grid.last_year))
    place_scores = recent_df.groupBy("geo").agg(
        *apply_template(scores.drop(*KEYS).columns, latest_template), score_change
    )
    return rank_rows(
        place_scores,
        ranking_order(round_for_ordering("target_score")),
        total="ranked_places",
    )


@job
def build_index_scores(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Store the weighted 0-100 index and its pillars for every place and year, along with the source panel."""
    return record_index_run(Store(spark, out_dir), data_dir, settings).read(SCORES)


@job
def summarize_index_scores(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the number of scored places and the min, max and mean score for each year."""
    return summarize_scores(load_index_scores(spark, data_dir, settings), "year")


@job
def index_contributions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Decompose every score into exact per-indicator contributions, with deviations from each indicator's mean."""
    panel = load_current_panel(spark, data_dir, settings)
    spec = resolve_index_spec(spark, data_dir, settings, panel.columns)
    return compute_indicator_contributions(
        materialize(panel.select(*KEYS, *spec.indicators)), spec
    )


@job
def rank_index_movers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Rank places by their latest index score and include the year-over-year score change."""
    ranked_df = compute_standings(
        load_index_scores(spark, data_dir, settings).select(*KEYS, "target_score"),
        settings.grid,
    )
    named_df = add_display_names(ranked_df, read_or_empty(spark, data_dir, "geo_names"))
    return named_df.select(
        "geo", "display_name", "target_score", "score_change", "rank", "ranked_places"
    )


@job
def rank_mean_scores(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Rank places by their mean score over all years, logging a warning if the top-ranked place is unexpected."""
    mean_scores = compute_mean_scores(load_index_scores(spark, data_dir, settings))
    ranked_df = rank_rows(mean_scores, ranking_order(round_for_ordering("mean_score")))
    leader = (
        ranked_df.filter(F.col("rank") == 1).first()
        if settings.expected_leaders
        else None
    )
    if leader and leader.geo not in settings.expected_leaders:
        log.warning(
            "%s leads the index but isn't an expected leader; check the scoring",
            leader.geo,
        )
    return ranked_df


@job
def rank_within_regions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Rank places within their region, using an index that is normalized per region."""
    regions = collect_geo_registry(spark, data_dir, settings).filter(
        F.col("region_id").isNotNull()
    )
    panel = load_current_panel(spark, data_dir, settings).join(regions, "geo")
    spec = resolve_index_spec(spark, data_dir, settings, panel.columns)
    scored_df = add_scores(
        materialize(panel.select(*KEYS, "region_id", *spec.indicators)),
        spec,
        "region_id",
    )
    latest_df = scored_df.filter(F.col("year") == settings.grid.last_year).select(
        "geo", "region_id", "target_score"
    )
    return rank_rows(
        latest_df,
        ranking_order(round_for_ordering("target_score")),
        by=["region_id"],
        total="ranked_places",
    )


@job
def reweight_scenarios(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute what-if scores for every place and year under the base weights and each configured scenario."""
    imputed_df = impute_pillars(
        load_published_pillars(spark, data_dir, settings), settings.weights
    )
    scenarios = {BASE_SCENARIO: settings.weights, **settings.scenarios}
    return score_scenarios(imputed_df, list(settings.weights), scenarios)


@job
def rank_scenario_shifts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each place's change in latest-year rank under each scenario, relative to the base weights."""
    scores = reweight_scenarios(spark, data_dir, settings)
    return compute_rank_shifts(scores.filter(F.col("year") == settings.grid.last_year))


@job
def approx_median_fill(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return all pillar scores, imputing missing ones with an approximate median from a single-pass sketch."""
    return impute_pillars_approx(
        load_published_pillars(spark, data_dir, settings), settings.weights
    )


@job
def pillar_breakdown(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Unpivot each place's latest pillar scores into labelled rows for a radar chart."""
    latest_df = load_index_scores(spark, data_dir, settings).filter(
        F.col("year") == settings.grid.last_year
    )
    pillar_cols = [
        F.col(f"pillar_{pillar}").alias(pillar) for pillar in settings.weights
    ]
    unpivoted_df = latest_df.unpivot(list(KEYS), pillar_cols, "pillar", "score")
    return unpivoted_df.selectExpr(
        *KEYS, "pillar", "initcap(replace(pillar, '_', ' ')) AS label", "score"
    )

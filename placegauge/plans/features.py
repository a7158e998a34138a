"""Feature store jobs: derive, score, refresh, validate and export the feature table."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from placegauge.jobs import job
from placegauge.operators.features import (
    FEATURES,
    FeatureSpec,
    derive_features,
    build_dummy_levels,
    one_hot_encode,
    pack_indicators,
)
from placegauge.operators.filling import mask_bit_count_sql
from placegauge.operators.index import IndexSpec, add_scores, join_scores
from placegauge.operators.lookups import add_display_names, can_broadcast
from placegauge.operators.panel import (
    average_duplicates,
    build_dense_grid,
    filter_scope,
    get_panel_places,
    union_by_name,
)
from placegauge.operators.quality import (
    QualityReport,
    check_keys,
    check_values,
    find_schema_errors,
)
from placegauge.plans.collection import collect_dev_indicators
from placegauge.plans.index import resolve_index_spec, store_scores
from placegauge.plans.panel import (
    FILLED_PANEL,
    IMPUTED_PANEL,
    RAW_PANEL,
    SCORES,
    load_current_panel,
    fill_panel,
    filled_panel,
    harmonize_panel,
    impute_raw_panel,
    build_revised_panel,
    store_filled_panel,
    store_raw_panel,
    read_stored_panel,
)
from placegauge.plans.runs import run_stages
from placegauge.schemas import INDICATORS, KEYS, PRIMARY_SOURCE
from placegauge.session import run_concurrently
from placegauge.settings import DEFAULT_SETTINGS, PanelGrid, Settings
from placegauge.sources.csv_files import read_csv, write_csv
from placegauge.sources.inputs import read_extracts, read_or_empty, read_table
from placegauge.storage.buckets import estimate_bucket_count, join_by_place
from placegauge.storage.scratch import materialize
from placegauge.storage.store import Store, get_store_if_current, read_or_compute
from placegauge.storage.tables import get_measure_columns

FEATURE_TABLE = "features"
FEATURE_LIST = "feature_list"
FEATURE_EXPORT = "feature_export"
PLACE_DUMMIES = "place_dummies"

STAGE_COLUMNS = {
    RAW_PANEL: (*KEYS, *INDICATORS),
    IMPUTED_PANEL: (*KEYS, *INDICATORS),
    SCORES: (*KEYS, "target_score"),
    FEATURE_TABLE: (*KEYS, *FEATURES.names, "target_score"),
}


def store_feature_list(store: Store, spec: FeatureSpec) -> None:
    """Record the indicators and ordered feature names as store metadata."""
    store.report(FEATURE_LIST, indicators=list(spec.indicators), features=spec.names)


def read_feature_spec(store: Store) -> FeatureSpec:
    """Return the spec of the stored feature table, or the default spec if none was recorded."""
    return (
        FeatureSpec.over(store.notes(FEATURE_LIST)["indicators"])
        if store.has(FEATURE_LIST)
        else FEATURES
    )


def resolve_feature_spec(spark: SparkSession, root: str | None) -> FeatureSpec:
    """Return the feature spec that ``load_feature_rows`` uses for the store at ``root``."""
    if store := get_store_if_current(spark, root, FEATURE_TABLE):
        return read_feature_spec(store)
    panel = read_stored_panel(spark, root)
    return FEATURES if panel is None else FeatureSpec.over(get_measure_columns(panel))


def load_feature_rows(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    """Load the keys and all features as flat columns, deriving them if the stored table is missing or stale."""
    spec = resolve_feature_spec(spark, settings.results_dir)

    def compute_features() -> DataFrame:
        return derive_features(load_current_panel(spark, data_dir, settings), spec)

    return read_or_compute(
        spark, settings.results_dir, FEATURE_TABLE, compute_features
    ).selectExpr(*KEYS, *spec.names)


def build_scored_panel(
    spark: SparkSession, data_dir: str, settings: Settings
) -> tuple[DataFrame, IndexSpec, FeatureSpec]:
    """Return the scored current panel, its index spec and its feature spec. The panel is cheap to re-read."""
    if (panel := read_stored_panel(spark, settings.results_dir, by_place=True)) is None:
        extracts = read_extracts(spark, data_dir)
        buckets = estimate_bucket_count(extracts.values())
        panel = materialize(filled_panel(extracts, settings.grid, buckets), buckets)
    index_spec = resolve_index_spec(spark, data_dir, settings, panel.columns)
    return (
        add_scores(panel, index_spec),
        index_spec,
        FeatureSpec.over(get_measure_columns(panel)),
    )


def store_scored_features(
    store: Store, panel_name: str, data_dir: str, settings: Settings
) -> None:
    """Overwrite the score table (all years) and the scored feature table from a stored panel.

    Every indicator in the panel becomes a feature; the catalog determines how it contributes to the index.
    """
    scored_df, index_spec = store_scores(store, panel_name, data_dir, settings)
    feature_spec = FeatureSpec.over(get_measure_columns(store.read(panel_name)))
    store_feature_list(store, feature_spec)
    features = derive_features(scored_df, feature_spec, index_spec.score_columns)
    store.write(
        FEATURE_TABLE,
        features,
        buckets=store.buckets(panel_name),
        made_from=store.stamp(SCORES),
    )


def _store_from_extracts(store: Store, data_dir: str, settings: Settings) -> None:
    store_filled_panel(store, read_extracts(store.spark, data_dir), settings.grid)
    store_scored_features(store, FILLED_PANEL, data_dir, settings)


def store_features(
    store: Store, extracts: Mapping[str, DataFrame], grid: PanelGrid
) -> DataFrame:
    """Overwrite the feature table with unscored features from the extracts. Refreshes preserve its bucketing."""
    buckets = estimate_bucket_count(extracts.values())
    return store.write(
        FEATURE_TABLE,
        derive_features(filled_panel(extracts, grid, buckets)),
        buckets=buckets,
    )


def rescore_features(store: Store) -> DataFrame:
    """Join the stored scores into the stored feature table, replacing any existing score columns."""
    rescored_df = join_scores(
        store.read(FEATURE_TABLE, by_place=True), store.read(SCORES, by_place=True)
    )
    return store.write(
        FEATURE_TABLE,
        rescored_df,
        buckets=store.buckets(FEATURE_TABLE),
        made_from=store.stamp(SCORES),
    )


@job
def engineer_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Store lags, rates of change, interactions and a trend for every place and year after the warm-up period."""
    store = Store(spark, out_dir)
    features = store_features(store, read_extracts(spark, data_dir), settings.grid)
    store_feature_list(store, FEATURES)
    return pack_indicators(features)


@job
def build_feature_store(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write the scored feature table and the score table, then join the stored scores back to keep them consistent."""
    with Store(spark, out_dir).new_run("build_feature_store") as run:
        _store_from_extracts(run, data_dir, settings)
        return pack_indicators(rescore_features(run))


@job
def build_imputed_index(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    start_at: str | None = None,
) -> DataFrame:
    """Harmonize, impute, derive features and score in one run, so that every place gets a score.

    Each stage reads the previous stage's stored output, so ``start_at`` can resume from 'impute' or 'score'.
    """
    stages = {
        "harmonize": lambda run: harmonize_panel(spark, data_dir, run.root, settings),
        "impute": impute_raw_panel,
        "score": lambda run: store_scored_features(
            run, IMPUTED_PANEL, data_dir, settings
        ),
    }
    run = run_stages(
        Store(spark, out_dir),
        "build_imputed_index",
        stages,
        (data_dir, settings),
        start_at,
    )
    imputed_df, scores = (
        run.read(name, by_place=True) for name in (IMPUTED_PANEL, SCORES)
    )
    estimated_counts = imputed_df.selectExpr(
        *KEYS, f"{mask_bit_count_sql('estimated_mask')} AS estimated_cells"
    )
    return join_by_place(estimated_counts, scores)


@job
def add_catalog_indicator(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Ingest the catalog's new primary indicators from the landed pages into the panel, features and index.

    Adding an indicator takes only a catalog row or an ``added_indicators`` entry. No values are estimated.
    Returns the new features alongside the extended scores.
    """
    with Store(spark, out_dir).new_run("add_catalog_indicator") as run:
        collected_df = collect_dev_indicators(spark, data_dir, run.root, settings)
        panel = store_raw_panel(
            run,
            build_revised_panel(
                read_extracts(spark, data_dir), [collected_df], settings.grid
            ),
        )
        run.write(FILLED_PANEL, fill_panel(panel))
        store_scored_features(run, FILLED_PANEL, data_dir, settings)
    return run.read(FEATURE_TABLE).drop(*FEATURES.names)


def refresh_features(
    store: Store,
    extracts: Mapping[str, DataFrame],
    incremental_dfs: Iterable[DataFrame],
    grid: PanelGrid,
) -> DataFrame:
    """Upsert recomputed features for the places in ``incremental_dfs``; return all rows with a ``refreshed`` flag.

    ``extracts`` must hold the full history, including the new rows. Features are independent across places, so
    only the affected rows are computed and written. Scores are not, so a scored table needs a full rebuild.
    """
    if "target_score" in store.read(FEATURE_TABLE).columns:
        raise ValueError(
            "the stored features are scored, and a new extreme rescales them all; rebuild them"
        )
    affected_places = materialize(
        get_panel_places(
            union_by_name(df.select("geo") for df in incremental_dfs), grid
        )
    )
    if not can_broadcast(affected_places):
        # The join will shuffle, so pre-aggregate to one row per place and year to limit skew.
        extracts = {name: average_duplicates(df, grid) for name, df in extracts.items()}
    history = {
        name: df.join(affected_places, "geo", "left_semi")
        for name, df in extracts.items()
    }
    store.upsert(
        FEATURE_TABLE,
        derive_features(filled_panel(history, grid, store.buckets(FEATURE_TABLE))),
        KEYS,
    )
    flagged_df = store.read(FEATURE_TABLE, by_place=True).join(
        affected_places.withColumn("refreshed", F.lit(True)), "geo", "left"
    )
    return flagged_df.selectExpr(
        *KEYS, "refreshed IS NOT NULL AS refreshed", *FEATURES.names
    )


@job
def refresh_features_since(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    since: datetime,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Incrementally refresh the ``engineer_features`` table with source rows loaded at or after ``since``."""
    extracts = read_extracts(spark, data_dir)
    incremental_dfs = [
        df.filter(F.col("loaded_at") >= since) for df in extracts.values()
    ]
    return pack_indicators(
        refresh_features(
            Store(spark, out_dir), extracts, incremental_dfs, settings.grid
        )
    )


def build_feature_store_report(
    store: Store, settings: Settings, tables: Sequence[str]
) -> QualityReport:
    """Build a report of data quality checks on the scored features and schema checks on the given stage tables."""
    schema_errors = []
    for name in tables:
        columns = store.read(name).columns if store.has(name) else None
        schema_errors += find_schema_errors(name, columns, STAGE_COLUMNS[name])
    features = store.read(FEATURE_TABLE)
    indicators = read_feature_spec(store).indicators
    checks = [
        partial(check_values, features, indicators),
        partial(check_keys, features),
    ]
    rows = [
        (
            check,
            observed,
            (
                observed >= settings.min_places
                if check == "place_count"
                else observed == 0
            ),
        )
        for counts in run_concurrently(store.spark, checks)
        for check, observed in counts.items()
    ]
    return QualityReport.of(
        store.spark,
        rows,
        "check_name string, observed bigint, passed boolean",
        schema_errors,
    )


def ensure_feature_store(store: Store, data_dir: str, settings: Settings) -> None:
    """Build the scored feature table if it doesn't exist yet."""
    if not (
        store.has(FEATURE_TABLE) and "target_score" in store.read(FEATURE_TABLE).columns
    ):
        _store_from_extracts(store, data_dir, settings)


@job
def validate_feature_store(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    strict: bool = False,
) -> DataFrame:
    """Check that the scored feature table is complete and valid for training, building it first if missing.

    Logs the overall result. With ``strict``, raises if validation fails.
    """
    store = Store(spark, out_dir)
    ensure_feature_store(store, data_dir, settings)
    report = build_feature_store_report(store, settings, [SCORES, FEATURE_TABLE])
    return report.announce("the feature store", strict)


@job
def export_feature_csv(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    places: Sequence[str] | None = None,
) -> DataFrame:
    """Export scored features and display names to CSV, optionally filtered to ``places``; return the rows read back."""
    store = Store(spark, out_dir)
    observation = Observation()
    scored_df, index_spec, feature_spec = build_scored_panel(spark, data_dir, settings)
    features = derive_features(
        filter_scope(scored_df, places), feature_spec, index_spec.score_columns
    )
    named_df = add_display_names(features, read_or_empty(spark, data_dir, "geo_names"))
    export_df = named_df.selectExpr("display_name", *features.columns)
    with store.new_version(FEATURE_EXPORT) as export_dir:
        write_csv(
            export_df.observe(observation, F.count("*").alias("rows")), export_dir
        )
    store.report(f"{FEATURE_EXPORT}_report", folder=export_dir, **observation.get)
    return pack_indicators(read_csv(spark, export_dir, export_df.schema))


@job
def encode_place_dummies(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Store a sparse one-hot encoding of the place for every panel row, and return the encoding's levels."""
    levels = build_dummy_levels(
        get_panel_places(read_table(spark, data_dir, PRIMARY_SOURCE), settings.grid)
    )
    dummies = build_dense_grid(one_hot_encode(levels), settings.grid).select(
        *KEYS, "dummies"
    )
    Store(spark, out_dir).write(PLACE_DUMMIES, dummies)
    return levels

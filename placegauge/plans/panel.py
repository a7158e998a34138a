"""Panel jobs: harmonize all sources onto a dense place-year grid and fill missing values."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placegauge.functions.templates import (
    FINITE_OR_NULL,
    apply_template,
    quoted,
    string,
)
from placegauge.jobs import job
from placegauge.operators.filling import (
    SIGNED_INDICATORS,
    clip_non_negative,
    fill_gaps,
    mask_bit_sql,
    build_null_mask,
    profile_nulls,
)
from placegauge.operators.imputation import impute_iterative
from placegauge.operators.panel import harmonize, get_panel_places
from placegauge.operators.quality import assert_rows
from placegauge.operators.summaries import null_share
from placegauge.schemas import INDICATORS, KEYS, PRIMARY_SOURCE
from placegauge.settings import DEFAULT_SETTINGS, PanelGrid, Settings
from placegauge.sources.inputs import read_extracts
from placegauge.storage.buckets import estimate_bucket_count
from placegauge.storage.scratch import materialized
from placegauge.storage.store import Store, get_store_if_current
from placegauge.storage.tables import get_measure_columns

RAW_PANEL = "raw_panel"
FILLED_PANEL = "filled_panel"
IMPUTED_PANEL = "imputed_panel"
SCORES = "scores"


def _get_measure_columns(sources: Iterable[DataFrame]) -> list[str]:
    return list(
        dict.fromkeys(
            [*INDICATORS, *(name for df in sources for name in get_measure_columns(df))]
        )
    )


def raw_panel(
    extracts: Mapping[str, DataFrame],
    grid: PanelGrid,
    ordered: bool = False,
    buckets: int | None = None,
) -> DataFrame:
    """Harmonize the extracts onto the grid of the primary source's places. Indicators precede other measures."""
    places = get_panel_places(extracts[PRIMARY_SOURCE], grid)
    measures = _get_measure_columns(extracts.values())
    return harmonize(
        places, extracts.values(), measures, grid, ordered=ordered, buckets=buckets
    )


def build_revised_panel(
    extracts: Mapping[str, DataFrame],
    collected_dfs: Sequence[DataFrame],
    grid: PanelGrid,
    buckets: int | None = None,
) -> DataFrame:
    """Build the panel with newly collected values overriding the extracts, bucketed if ``buckets`` is set, else sorted.

    The first collected table is the primary source, and its places are added to the grid. New indicators come last.
    """
    places = get_panel_places(
        extracts[PRIMARY_SOURCE].select("geo").union(collected_dfs[0].select("geo")),
        grid,
    )
    measures = _get_measure_columns(collected_dfs)
    return harmonize(
        places,
        extracts.values(),
        measures,
        grid,
        collected_dfs,
        ordered=not buckets,
        buckets=buckets,
    )


def fill_panel(panel: DataFrame, indicators: Sequence[str] = ()) -> DataFrame:
    """Forward- and back-fill the indicators (default: all) and clip invalid negatives. An all-null series stays null."""
    indicators = indicators or get_measure_columns(panel)
    return clip_non_negative(fill_gaps(panel, indicators), indicators)


def filled_panel(
    extracts: Mapping[str, DataFrame], grid: PanelGrid, buckets: int | None = None
) -> DataFrame:
    """Build the ``raw_panel`` and apply ``fill_panel`` to the standard indicators."""
    return fill_panel(raw_panel(extracts, grid, buckets=buckets), INDICATORS)


def store_filled_panel(
    store: Store, extracts: Mapping[str, DataFrame], grid: PanelGrid
) -> None:
    """Overwrite the stored ``filled_panel``, preserving the bucketing from its single shuffle by place."""
    buckets = estimate_bucket_count(extracts.values())
    store.write(FILLED_PANEL, filled_panel(extracts, grid, buckets), buckets=buckets)


def read_stored_panel(
    spark: SparkSession, root: str | None, by_place: bool = False
) -> DataFrame | None:
    """Read the panel version that produced the scores at ``root``, falling back to the imputed panel, then None."""
    if (store := get_store_if_current(spark, root, SCORES)) and (
        panel_version := store.notes(SCORES).get("panel")
    ):
        panel = store.read(*panel_version.popitem(), by_place=by_place)
    elif store := get_store_if_current(spark, root, IMPUTED_PANEL):
        panel = store.read(IMPUTED_PANEL, by_place=by_place)
    else:
        return None
    return panel.select(*KEYS, *get_measure_columns(panel))


def load_current_panel(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    """Load the stored panel, falling back to building the filled panel from the extracts."""
    return read_stored_panel(spark, settings.results_dir) or fill_panel_gaps(
        spark, data_dir, settings
    )


def store_raw_panel(store: Store, panel: DataFrame) -> DataFrame:
    """Overwrite the stored raw panel and report its share of null values."""
    stored_df = store.write(RAW_PANEL, panel)
    store.report(
        f"{RAW_PANEL}_report",
        null_share=null_share(stored_df, get_measure_columns(stored_df)),
    )
    return stored_df


def store_imputed_panel(
    store: Store,
    panel: DataFrame,
    signed: Collection[str] = SIGNED_INDICATORS,
    buckets: int | None = None,
) -> DataFrame:
    """Impute a raw panel and overwrite the stored imputed panel.

    Two bitmasks track each cell's provenance: bit n of ``unobserved_mask`` is set if the n-th indicator was missing
    in the sources, and bit n of ``estimated_mask`` if it was still missing after forward- and back-filling.
    """
    indicators = get_measure_columns(panel)
    panel = panel.repartition(buckets, "geo") if buckets else panel
    filled_df = fill_gaps(
        panel.withColumn("unobserved_mask", build_null_mask(indicators)), indicators
    )
    with materialized(
        filled_df.withColumn("estimated_mask", build_null_mask(indicators))
    ) as flagged_df:
        imputed_df, complete_columns = impute_iterative(flagged_df, indicators)
        # Nulls are coalesced to infinity and Spark orders NaN above it, so one comparison catches both.
        abs_values_sql = ", ".join(
            [
                "0D",
                *(
                    f"coalesce(abs({quoted(name)}), double('inf'))"
                    for name in complete_columns
                ),
            ]
        )
        is_complete = F.expr(f"array_max(array({abs_values_sql})) < double('inf')")
        validated_df = assert_rows(
            imputed_df, is_complete, "imputation left a cell without a value"
        )
        return store.write(
            IMPUTED_PANEL,
            clip_non_negative(validated_df, indicators, signed),
            buckets=buckets,
        )


def impute_raw_panel(store: Store) -> DataFrame:
    """Run ``store_imputed_panel`` on the stored raw panel. Downstream scores and features reuse its bucketing."""
    panel = store.read(RAW_PANEL)
    return store_imputed_panel(store, panel, buckets=estimate_bucket_count([panel]))


def clean_and_impute_panel(
    store: Store, panel: DataFrame, signed: Collection[str] = SIGNED_INDICATORS
) -> DataFrame:
    """Clean, impute and store any table keyed by ``geo`` and ``year``, treating all other columns as indicators.

    Non-numeric and non-finite values count as missing, duplicate keys are averaged, and null keys are dropped.
    Returns the keys, ``known_values`` and ``imputed_values`` (arrays in column order), and ``estimated_cells``.
    """
    if not (indicators := panel.drop(*KEYS).columns):
        raise ValueError("the panel has no column besides its keys")
    numeric_df = panel.select(
        *KEYS, *apply_template(indicators, "try_cast({c} AS double)")
    ).dropna(subset=KEYS)
    imputed_df = store_imputed_panel(
        store,
        numeric_df.groupBy(*KEYS).agg(
            *apply_template(indicators, f"avg({FINITE_OR_NULL})")
        ),
        signed,
    )
    imputed_values_sql = (
        f"array({', '.join(map(quoted, indicators))}) AS imputed_values"
    )
    known_values_sql = f"transform(imputed_values, (value, at) -> if({mask_bit_sql('estimated_mask', 'at')}, NULL, value))"
    return (
        imputed_df.selectExpr(*KEYS, "estimated_mask", imputed_values_sql)
        .selectExpr(*KEYS, f"{known_values_sql} AS known_values", "imputed_values")
        .selectExpr(
            "*",
            "size(array_compact(imputed_values)) - size(array_compact(known_values)) AS estimated_cells",
        )
    )


@job
def harmonize_panel(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Harmonize all sources onto a dense place-year grid, averaging duplicate keys, and store the result."""
    panel = raw_panel(read_extracts(spark, data_dir), settings.grid, ordered=True)
    return store_raw_panel(Store(spark, out_dir), panel)


@job
def fill_panel_gaps(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the panel with each series forward-filled, then back-filled, and invalid negatives clipped to 0."""
    return filled_panel(read_extracts(spark, data_dir), settings.grid)


@job
def profile_panel_nulls(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Profile each indicator's nulls in the panel before and after gap filling."""
    return profile_nulls(
        raw_panel(read_extracts(spark, data_dir), settings.grid), INDICATORS
    )


@job
def impute_panel(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Store the imputed panel and return one row per cell with its origin: observed, carried or estimated."""
    panel = raw_panel(read_extracts(spark, data_dir), settings.grid)
    imputed_df = store_imputed_panel(Store(spark, out_dir), panel)
    cells = imputed_df.select(
        "*", F.posexplode(F.array(*INDICATORS)).alias("bit", "value")
    )
    is_estimated = mask_bit_sql("estimated_mask", "bit")
    is_unobserved = mask_bit_sql("unobserved_mask", "bit")
    return cells.selectExpr(
        *KEYS,
        f"array({', '.join(map(string, INDICATORS))})[bit] AS indicator",
        f"if({is_estimated}, 'estimated', if({is_unobserved}, 'carried', 'observed')) AS origin",
        f"if({is_estimated}, NULL, value) AS known_value",
        "value",
    )


@job
def impute_any_panel(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    signed: Sequence[str] = SIGNED_INDICATORS,
) -> DataFrame:
    """Impute the Parquet panel at ``data_dir``. Supports any number of indicators and needs no catalog."""
    return clean_and_impute_panel(
        Store(spark, out_dir), spark.read.parquet(data_dir), signed
    )

"""Streaming jobs that incrementally update tables from API pages, source rows and requests."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from placegauge.functions.templates import FINITE_OR_NULL, apply_template
from placegauge.jobs import job
from placegauge.operators.comparisons import recommend_places, get_request_pairs
from placegauge.operators.panel import (
    average_duplicates,
    has_valid_code,
    in_year_range,
    filter_to_grid,
)
from placegauge.operators.quality import key_violation_counts
from placegauge.plans.index import (
    build_index_inputs,
    build_index_spec,
    build_score_table,
)
from placegauge.plans.panel import SCORES
from placegauge.plans.requests import load_persona_fits
from placegauge.schemas import (
    EXTRACTS,
    HEALTH_INDICATORS,
    KEYS,
    PRIMARY_SOURCE,
    keyed_schema,
)
from placegauge.settings import DEFAULT_SETTINGS, Settings
from placegauge.sources.inputs import (
    read_catalog,
    read_stream,
    read_table,
    get_series_mapping,
)
from placegauge.sources.pages import newest_values, read_indicator_records
from placegauge.storage.scratch import checkpoint, materialize, materialized
from placegauge.storage.store import Store
from placegauge.streaming.batches import (
    process_available_batches,
    upsert_aggregates,
    read_sink_table,
)

LANDED_PRIMARY_TABLE = "landed_dev_means"
VERDICTS_TABLE = "request_verdicts"
VERDICT_SCHEMA = """
    request_id bigint, requested_at timestamp, persona string, fit_a double, fit_b double, winner string"""


@job
def stream_indicator_pages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Upsert the latest value per place, year and indicator, regardless of page arrival order."""
    pages = read_stream(spark, data_dir, "api_pages", settings.files_per_batch)
    series = get_series_mapping(
        read_catalog(spark, data_dir, settings.added_indicators), PRIMARY_SOURCE
    )
    records = read_indicator_records(pages, series, settings.grid)
    return upsert_aggregates(
        newest_values(records),
        Store(spark, out_dir),
        "newest_values",
        [*KEYS, "indicator"],
    )


@job
def stream_health_means(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Upsert health indicator means per place and year. State per key is constant in size, even for hot keys."""
    health_df = filter_to_grid(
        read_stream(spark, data_dir, "health_indicators", settings.files_per_batch),
        settings.grid,
    )
    means = health_df.groupBy(*KEYS).agg(
        *apply_template(HEALTH_INDICATORS, f"avg({FINITE_OR_NULL})"),
        F.count("*").alias("row_count"),
        F.max("loaded_at").alias("last_loaded_at"),
    )
    return upsert_aggregates(means, Store(spark, out_dir), "health_means", KEYS)


def _week_start(timestamp_col: str) -> Column:
    """Return the last Sunday on or before a timestamp, in UTC regardless of the session time zone."""
    utc_date = f"date_from_unix_date(int(floor(unix_seconds({timestamp_col}) / 86400)))"
    return F.expr(f"next_day({utc_date}, 'Sunday') - 7 AS week_start")


@job
def stream_weekly_load_checks(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Upsert raw data quality results per weekly load. Late rows count toward the week of their ``loaded_at``."""
    weekly_checks = (
        read_stream(spark, data_dir, PRIMARY_SOURCE, settings.files_per_batch)
        .groupBy(_week_start("loaded_at"))
        .agg(*key_violation_counts(settings.grid))
        .withColumn("passed", F.expr("null_geo + geo_length + year_range = 0"))
        .withColumnsRenamed({"geo_length": "bad_geo_length", "year_range": "bad_year"})
    )
    return upsert_aggregates(
        weekly_checks, Store(spark, out_dir), "load_checks", ["week_start"]
    )


@job
def stream_index_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Ingest primary source rows and recompute the index after each micro-batch.

    Rows are stored as running means per place and year, so no batch rereads earlier raw rows. A new minimum or
    maximum rescales the history of every place, so the scores table is always fully overwritten;
    ``Store.superseded`` lists the versions that can be deleted.
    """
    store = Store(spark, out_dir)
    spec = build_index_spec(spark, data_dir, settings)

    @cache
    def load_static_sources() -> dict[str, DataFrame]:
        """Load the static sources, aggregated to one row per key and cached across batches."""
        sources = {
            name: read_table(spark, data_dir, name)
            for name in EXTRACTS
            if name != PRIMARY_SOURCE
        }
        return {
            name: materialize(average_duplicates(df, settings.grid))
            for name, df in sources.items()
        }

    def refresh_scores(updates_df: DataFrame, _: int) -> None:
        store.upsert(LANDED_PRIMARY_TABLE, updates_df, KEYS)
        extracts = {
            PRIMARY_SOURCE: store.read(LANDED_PRIMARY_TABLE),
            **load_static_sources(),
        }
        with materialized(build_index_inputs(extracts, spec, settings.grid)) as panel:
            store.write(SCORES, build_score_table(panel, spec))

    # Rows with out-of-range years still add their place to the panel, so group them under one sentinel year.
    year = (
        F.when(in_year_range(settings.grid), F.col("year"))
        .otherwise(settings.grid.first_year - 1)
        .alias("year")
    )
    primary_df = read_stream(
        spark, data_dir, PRIMARY_SOURCE, settings.files_per_batch
    ).filter(has_valid_code(settings.grid))
    means = primary_df.groupBy("geo", year).agg(
        *apply_template(EXTRACTS[PRIMARY_SOURCE], f"avg({FINITE_OR_NULL})")
    )
    process_available_batches(means, store, LANDED_PRIMARY_TABLE, refresh_scores)
    return read_sink_table(store, SCORES, keyed_schema(spec.score_columns))


@job
def stream_request_verdicts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Recommend a place exactly once per request, even with duplicate or late deliveries."""
    store = Store(spark, out_dir)
    persona_fits = load_persona_fits(spark, data_dir, settings)
    requests = read_stream(
        spark, data_dir, "compare_requests", settings.files_per_batch
    )

    def append_verdicts(new_pairs: DataFrame, batch_id: int) -> None:
        store.append(
            VERDICTS_TABLE,
            recommend_places(checkpoint(new_pairs), persona_fits),
            part=batch_id,
        )

    process_available_batches(
        get_request_pairs(requests, "requested_at", "persona"),
        store,
        VERDICTS_TABLE,
        append_verdicts,
    )
    return read_sink_table(store, VERDICTS_TABLE, VERDICT_SCHEMA)

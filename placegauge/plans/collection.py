"""Collection: from landed pages and workbooks to the raw source tables."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placegauge.jobs import job
from placegauge.operators.lookups import present_in
from placegauge.operators.panel import filter_coverage, filter_scope, pivot_indicators
from placegauge.operators.summaries import describe_tables
from placegauge.schemas import (
    DEV_INDICATORS,
    EPI_INDICATORS,
    EXTRACTS,
    HDI_INDICATORS,
    HEALTH_INDICATORS,
    KEYS,
    PRIMARY_SOURCE,
    keyed_schema,
)
from placegauge.session import run_concurrently
from placegauge.settings import DEFAULT_SETTINGS, Settings
from placegauge.sources import pages, workbooks
from placegauge.sources.inputs import (
    read_catalog,
    read_or_empty,
    read_table,
    get_series_mapping,
)
from placegauge.sources.responses import (
    LANDED_PAGES,
    land_responses,
    pages_among,
    read_responses,
)
from placegauge.storage.scratch import checkpoint
from placegauge.storage.store import Store
from placegauge.storage.tables import MissingTable, create_small_df

log = logging.getLogger(__name__)

COLLECTED_SCHEMAS = {
    "dev": keyed_schema(DEV_INDICATORS),
    "names": "geo string, geo_name string, region_id string",
    "health": keyed_schema(HEALTH_INDICATORS) + ", record_count bigint",
    "hdi": keyed_schema(HDI_INDICATORS),
    "epi": keyed_schema(EPI_INDICATORS),
}


def collected_table_name(source: str) -> str:
    """The name under which a collected source is stored."""
    return f"collected_{source}"


def read_collected_indicators(store: Store) -> list[DataFrame]:
    """The four collected tables that hold indicators, the primary one first."""
    return [
        store.read(collected_table_name(source))
        for source in COLLECTED_SCHEMAS
        if source != "names"
    ]


def _read_pages(spark: SparkSession, data_dir: str, settings: Settings) -> DataFrame:
    """The pages to collect from: the files in the settings' ``responses_dir``, else the table ``api_pages``."""
    if settings.responses_dir:
        return pages_among(read_responses(spark, settings.responses_dir))
    return read_table(spark, data_dir, "api_pages")


def _report_record_counts(
    store: Store, source: str, values: DataFrame, indicators: Sequence[str]
) -> None:
    counts = dict(values.groupBy("indicator").sum("records").collect())
    store.report(
        f"{collected_table_name(source)}_records",
        **{name: counts.get(name, 0) for name in indicators},
    )


@job
def collect_geo_registry(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """The code, name and region of every place in the landed registry pages, without aggregates."""
    return pages.read_registry(_read_pages(spark, data_dir, settings), settings.grid)


def _read_source_series(
    spark: SparkSession, data_dir: str, settings: Settings, source: str
) -> dict[str, str]:
    return get_series_mapping(
        read_catalog(spark, data_dir, settings.added_indicators), source
    )


def _get_indicator_columns(source: str, series: Mapping[str, str]) -> list[str]:
    """The columns that are collected for a source: those of its extract, then the catalog's further ones."""
    return list(dict.fromkeys([*EXTRACTS[source], *series.values()]))


@job
def parse_indicator_records(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Every record of the landed indicator pages, typed, with the reason if it can't be used."""
    series = _read_source_series(spark, data_dir, settings, PRIMARY_SOURCE)
    return pages.read_indicator_records(
        _read_pages(spark, data_dir, settings), series, settings.grid
    ).drop("fetched_at")


@job
def audit_page_pulls(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """For each paged download: its failed attempts, its missing pages, and the page at which to resume."""
    return pages.audit_pulls(_read_pages(spark, data_dir, settings))


def _store_dev(
    store: Store, landed: DataFrame, series: Mapping[str, str], settings: Settings
) -> DataFrame:
    indicators = _get_indicator_columns(PRIMARY_SOURCE, series)
    records = filter_scope(
        pages.read_indicator_records(landed, series, settings.grid), settings.scope
    )
    newest = pages.newest_values(records).withColumnRenamed("versions", "records")
    registered = pages.read_registry(landed, settings.grid)
    values, registry = run_concurrently(
        store.spark, [partial(checkpoint, newest), partial(checkpoint, registered)]
    )

    if settings.scope is None:
        wide = pivot_indicators(
            values.repartition("geo").join(registry, "geo", "left_semi"), indicators
        )
        wide = filter_coverage(wide, indicators, settings.min_years)
    else:
        wide = pivot_indicators(values, indicators)
    table = store.write(collected_table_name("dev"), wide)
    store.write(collected_table_name("names"), present_in(registry, table))
    _report_record_counts(store, "dev", values, indicators)
    return table


@job
def collect_dev_indicators(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Store the newest primary indicators of registered, well-covered places, and those places' names.

    A ``scope`` in the settings names the places outright, so that neither registry nor coverage is asked.
    """
    series = _read_source_series(spark, data_dir, settings, PRIMARY_SOURCE)
    return _store_dev(
        Store(spark, out_dir), _read_pages(spark, data_dir, settings), series, settings
    )


def _store_health(
    store: Store, landed: DataFrame, series: Mapping[str, str], settings: Settings
) -> DataFrame:
    indicators = _get_indicator_columns("health_indicators", series)
    facts = pages.read_health_facts(landed, series, settings.grid)
    values = checkpoint(
        filter_scope(facts, settings.scope)
        .groupBy(*KEYS, "indicator")
        .agg(F.avg("value").alias("value"), F.count("*").alias("records"))
    )
    wide = pivot_indicators(values, indicators, F.sum("records").alias("record_count"))
    table = store.write(collected_table_name("health"), wide)
    _report_record_counts(store, "health", values, indicators)
    return table


@job
def collect_health_indicators(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Store the health indicators, with all records of a place and year reduced to their mean."""
    series = _read_source_series(spark, data_dir, settings, "health_indicators")
    return _store_health(
        Store(spark, out_dir), _read_pages(spark, data_dir, settings), series, settings
    )


@job
def collect_response_folder(
    spark: SparkSession,
    data_dir: str,
    responses_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Land a folder of downloaded responses as a table of pages, and collect the registry and both feeds from it.

    Lists the pages with their numbers of records. Files that aren't pages stay in the table with their problem, and
    are counted in its report.
    """
    store = Store(spark, out_dir)
    responses = land_responses(store, responses_dir)
    if problems := dict(
        responses.filter("problem IS NOT NULL").groupBy("problem").count().collect()
    ):
        log.warning("some files in %s aren't pages: %s", responses_dir, problems)
    store.report(f"{LANDED_PAGES}_report", problems=problems)
    landed = pages_among(responses)
    collectors = [
        partial(
            store.write,
            collected_table_name("registry"),
            pages.read_registry(landed, settings.grid),
        ),
        partial(
            _store_dev,
            store,
            landed,
            _read_source_series(spark, data_dir, settings, PRIMARY_SOURCE),
            settings,
        ),
        partial(
            _store_health,
            store,
            landed,
            _read_source_series(spark, data_dir, settings, "health_indicators"),
            settings,
        ),
    ]
    run_concurrently(spark, collectors)
    return pages.with_record_counts(landed)


def _read_workbook_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "sheet_rows"), read_or_empty(
        spark, data_dir, "geo_aliases"
    )


@job
def promote_workbook_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every data cell of every workbook, labelled with the header of its column."""
    return workbooks.promote_headers(read_table(spark, data_dir, "sheet_rows"))


@job
def resolve_workbook_places(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """The place of every workbook row, by code or alias; unresolved rows show which aliases are lacking."""
    return workbooks.read_row_places(
        *_read_workbook_inputs(spark, data_dir), settings.grid
    )


@job
def collect_hdi_workbooks(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Store the development index per place and year, from the newest value column of each workbook."""
    scores = workbooks.read_hdi_scores(
        *_read_workbook_inputs(spark, data_dir), settings.grid
    )
    return Store(spark, out_dir).write(
        collected_table_name("hdi"), filter_scope(scores, settings.scope)
    )


@job
def collect_epi_workbooks(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Store the four environment scores per place, found in each workbook by keywords in its headers."""
    scores = workbooks.read_epi_scores(
        *_read_workbook_inputs(spark, data_dir), settings.grid
    )
    return Store(spark, out_dir).write(
        collected_table_name("epi"), filter_scope(scores, settings.scope)
    )


# Each collector and the sources that it writes.
COLLECTORS: Mapping[Callable[..., DataFrame], Sequence[str]] = {
    collect_dev_indicators: ("dev", "names"),
    collect_health_indicators: ("health",),
    collect_hdi_workbooks: ("hdi",),
    collect_epi_workbooks: ("epi",),
}


def get_failed_sources(store: Store) -> list[str]:
    """The sources that were never collected, or whose last collection failed."""
    names = {source: collected_table_name(source) for source in COLLECTED_SCHEMAS}
    return [
        source
        for source, name in names.items()
        if not store.has(name) or "error" in store.notes(name)
    ]


def collect_sources(
    store: Store, data_dir: str, settings: Settings, force: bool
) -> None:
    """Run the collectors side by side. One that fails leaves empty tables, and is tried again next time."""
    unfinished = set(get_failed_sources(store))

    def attempt(collector: Callable[..., DataFrame], sources: Sequence[str]) -> None:
        if not force and unfinished.isdisjoint(sources):
            return
        try:
            collector(store.spark, data_dir, store.root, settings)
        except (MissingTable, PySparkException, Py4JJavaError) as error:
            log.warning(
                "%s failed and leaves empty tables: %s", collector.__name__, error
            )
            for source in sources:
                empty = create_small_df(store.spark, [], COLLECTED_SCHEMAS[source])
                store.write(collected_table_name(source), empty, error=str(error))

    run_concurrently(
        store.spark, (partial(attempt, *collector) for collector in COLLECTORS.items())
    )


@job
def collect_all_sources(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    force: bool = False,
) -> DataFrame:
    """Run all four collectors, surviving a failed one, and describe the five tables they wrote.

    Tables that an earlier run finished are kept unless ``force`` asks to collect them again.
    """
    store = Store(spark, out_dir)
    collect_sources(store, data_dir, settings, force)
    return describe_tables(
        {
            source: store.read(collected_table_name(source))
            for source in COLLECTED_SCHEMAS
        },
        "source",
    )

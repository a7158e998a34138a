"""Jobs that load, upsert, validate and profile the source extracts."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from placegauge.jobs import job
from placegauge.operators.panel import (
    average_duplicates,
    build_upsert_rows,
    union_by_name,
)
from placegauge.operators.quality import (
    QualityReport,
    key_violation_counts,
    key_violations,
    find_schema_errors,
)
from placegauge.operators.summaries import (
    summarize_indicators_approx,
    summarize_indicators,
)
from placegauge.plans.collection import collect_dev_indicators
from placegauge.schemas import DEV_INDICATORS, EXTRACTS, KEYS, PRIMARY_SOURCE
from placegauge.session import run_concurrently
from placegauge.settings import DEFAULT_SETTINGS, Settings
from placegauge.sources.csv_files import coerce_numeric, read_delivery
from placegauge.sources.inputs import (
    read_extracts,
    read_or_empty,
    read_table,
    stored_columns,
)
from placegauge.storage.store import Store

REVISED_PRIMARY = "revised_dev"

REQUIRED_COLUMNS = {
    **{name: (*KEYS, *indicators) for name, indicators in EXTRACTS.items()},
    "geo_names": ("geo", "geo_name"),
}


@job
def load_csv_delivery(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    optional: Sequence[str] = (),
    multiline: bool = False,
    extract: str = PRIMARY_SOURCE,
) -> DataFrame:
    """Load an extract from the CSV files in ``data_dir`` into a typed table.

    ``optional`` lists additional directories, which may be missing. Rows without an integer year are dropped and
    counted; all other rows are kept, since downstream jobs filter to the grid.
    """
    store = Store(spark, out_dir)
    observation = Observation()
    raw_df = read_delivery(spark, EXTRACTS[extract], data_dir, optional, multiline)
    typed_df = coerce_numeric(raw_df, EXTRACTS[extract])
    observed_df = typed_df.observe(
        observation, F.expr("count(*) AS rows_read"), F.expr("count(year) AS rows_kept")
    )
    table = store.write(
        f"loaded_{extract}", observed_df.filter(F.col("year").isNotNull())
    )
    dropped_count = observation.get["rows_read"] - observation.get["rows_kept"]
    store.report(
        f"loaded_{extract}_report", **observation.get, dropped_for_year=dropped_count
    )
    return table


@job
def upsert_source_revisions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Upsert newly collected primary values into the target table, initializing it from the extract if needed.

    Incoming non-null values overwrite existing ones, incoming nulls leave them unchanged, and no rows are deleted.
    Only the incoming keys are written.
    """
    store = Store(spark, out_dir)

    def get_or_create_target() -> DataFrame:
        if store.has(REVISED_PRIMARY):
            return store.read(REVISED_PRIMARY)
        extract_df = average_duplicates(
            read_table(spark, data_dir, PRIMARY_SOURCE), settings.grid
        )
        return store.write(
            REVISED_PRIMARY,
            extract_df.selectExpr(*KEYS, "'stored' AS origin", *DEV_INDICATORS),
        )

    collect_updates = partial(
        collect_dev_indicators, spark, data_dir, store.root, settings
    )
    target_df, updates_df = run_concurrently(
        spark, [get_or_create_target, collect_updates]
    )
    store.upsert(
        REVISED_PRIMARY,
        build_upsert_rows(target_df, updates_df.select(*KEYS, *DEV_INDICATORS)),
        KEYS,
    )
    return store.read(REVISED_PRIMARY)


def build_raw_source_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> QualityReport:
    """Run the ``validate_raw_sources`` checks and return a report with the overall pass/fail status."""
    actual_columns = run_concurrently(
        spark,
        (partial(stored_columns, spark, data_dir, name) for name in REQUIRED_COLUMNS),
    )
    schema_errors = [
        error
        for (name, required), columns in zip(
            REQUIRED_COLUMNS.items(), actual_columns, strict=True
        )
        for error in find_schema_errors(name, columns, required)
    ]
    violation_aggs = key_violation_counts(settings.grid)
    counts_df = union_by_name(
        read_or_empty(spark, data_dir, name).agg(
            F.lit(name).alias("name"), *violation_aggs
        )
        for name in EXTRACTS
    )
    rows = [
        (counts.name, check, counts[check], counts.row_count, counts[check] == 0)
        for counts in counts_df.collect()
        for check in key_violations(settings.grid)
    ]
    schema = "source_table string, check_name string, violations bigint, row_count bigint, passed boolean"
    return QualityReport.of(spark, rows, schema, schema_errors)


@job
def validate_raw_sources(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    strict: bool = False,
) -> DataFrame:
    """Count the rows in each extract with a null or malformed geo code or a year outside the grid.

    Logs the overall result. With ``strict``, raises an error if validation fails.
    """
    return build_raw_source_report(spark, data_dir, settings).announce(
        "the raw sources", strict
    )


@job
def summarize_sources(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the exact coverage and value range of every indicator in the extracts."""
    return summarize_indicators(
        list(read_extracts(spark, data_dir).values()), settings.grid
    )


@job
def approx_source_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Profile very large extracts quickly with approximate distinct place counts and quartiles per indicator."""
    return summarize_indicators_approx(
        list(read_extracts(spark, data_dir).values()), settings.grid
    )

"""Jobs that record versioned index runs and compare a later run with an earlier one."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from placegauge.functions.templates import aliased_columns
from placegauge.jobs import job
from placegauge.operators.index import (
    composite_score,
    pillar_scores,
    add_indicator_bounds,
)
from placegauge.operators.revisions import revised_cells, revised_scores
from placegauge.plans.collection import collect_sources, read_collected_indicators
from placegauge.plans.index import record_index_run, store_scores, read_index_spec
from placegauge.plans.panel import (
    FILLED_PANEL,
    SCORES,
    fill_panel,
    build_revised_panel,
    read_stored_panel,
)
from placegauge.schemas import KEYS
from placegauge.settings import DEFAULT_SETTINGS, Settings
from placegauge.sources.inputs import read_extracts
from placegauge.storage.buckets import estimate_bucket_count, join_by_place
from placegauge.storage.store import Store


def record_revised_run(store: Store, data_dir: str, settings: Settings) -> Store:
    """Upsert the latest delivery into the extracts, score them without estimation, and return the new run."""
    with store.new_run("revise_index_scores") as run:
        collect_sources(run, data_dir, settings, force=True)
        extracts = read_extracts(store.spark, data_dir)
        collected = read_collected_indicators(run)
        # This usually matches the previous run's bucket count, so the two runs can be joined without a shuffle.
        num_buckets = estimate_bucket_count(extracts.values())
        num_buckets = num_buckets and max(num_buckets, estimate_bucket_count(collected))
        run.write(
            FILLED_PANEL,
            fill_panel(
                build_revised_panel(extracts, collected, settings.grid, num_buckets)
            ),
            buckets=num_buckets,
        )
        store_scores(run, FILLED_PANEL, data_dir, settings)
    return run


def _runs(
    store: Store,
    data_dir: str,
    settings: Settings,
    before: str | None,
    after: str | None,
) -> list[Store]:
    return [
        (
            store.open_run(before)
            if before
            else record_index_run(store, data_dir, settings)
        ),
        (
            store.open_run(after)
            if after
            else record_revised_run(store, data_dir, settings)
        ),
    ]


@job
def compare_index_runs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    before: str | None = None,
    after: str | None = None,
) -> DataFrame:
    """Compare each place's scores, ranks and indicators between two index runs.

    ``before`` and ``after`` name runs in the store. If omitted, ``before`` is a new run on the unmodified extracts
    and ``after`` is a new run with the latest delivery applied. Each run has its own scaling bounds, so a score can
    change even if none of its indicator values did.
    """
    runs = _runs(Store(spark, out_dir), data_dir, settings, before, after)
    score_changes_df = revised_scores(*(run.read(SCORES) for run in runs))
    return join_by_place(
        score_changes_df,
        revised_cells(
            *(read_stored_panel(spark, run.root, by_place=True) for run in runs)
        ),
    )


@job
def explain_score_revisions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    before: str | None = None,
    after: str | None = None,
) -> DataFrame:
    """Decompose each score revision into the effects of the place's own data and of changed scoring parameters.

    Runs are resolved as in ``compare_index_runs``. The earlier panel is rescored with the later run's bounds,
    weights and indicators. ``scale_change`` is the effect of that rescoring, and ``data_change`` is the remainder.
    """
    before_run, after_run = _runs(
        Store(spark, out_dir), data_dir, settings, before, after
    )
    spec = read_index_spec(after_run)
    after_df = read_stored_panel(spark, after_run.root)
    before_df = read_stored_panel(spark, before_run.root, by_place=True)
    before_df = before_df.select(
        "*",
        *aliased_columns(
            {
                name: "double(NULL)"
                for name in after_df.columns
                if name not in before_df.columns
            }
        ),
    )
    rescored_df = composite_score(
        pillar_scores(
            add_indicator_bounds(before_df, spec.indicators, among=after_df), spec
        ),
        spec,
    )
    score_dfs = {
        "after": after_run.read(SCORES, by_place=True),
        "before": before_run.read(SCORES, by_place=True),
        "rescored": rescored_df,
    }
    joined_df = reduce(
        join_by_place,
        (
            df.selectExpr(*KEYS, f"target_score AS {name}")
            for name, df in score_dfs.items()
        ),
    )
    return joined_df.selectExpr(
        *KEYS,
        "after - before AS score_change",
        "after - rescored AS data_change",
        "rescored - before AS scale_change",
    )

"""Tests for aligning sources to the panel grid, filling gaps and deriving features."""

from contextlib import nullcontext
from datetime import UTC, datetime

import pandas as pd
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.ml.linalg import SparseVector
from pyspark.ml.stat import Summarizer
from hypothesis import given, settings
from hypothesis import strategies as st

from placegauge.operators.features import FeatureSpec, derive_features
from placegauge.operators.filling import clip_non_negative, fill_gaps
from placegauge.operators.panel import harmonize, get_panel_places
from placegauge.operators.quality import check_keys, check_values
from placegauge.plans import features
from placegauge.plans.features_sql import PACKED_FEATURES
from placegauge.plans.panel import harmonize_panel
from placegauge.schemas import EXTRACTS, keyed_schema
from placegauge.settings import PanelGrid
from placegauge.storage.tables import create_small_df
from tests.helpers import (
    force_large_table_plans,
    assert_matches_sql,
    write_input_dir,
    collect_sorted_rows,
    read_sample_table,
)

GRID = PanelGrid(2000, 2002, code_length=3)
NAN, INFINITY = float("nan"), float("inf")


def test_harmonize_aligns_sources_to_primary_grid(spark):
    duplicate_key_rows = [
        ("AAA", 2000, value) for value in (10.0, 10.0, 25.0, None, NAN, INFINITY)
    ]
    off_grid_rows = [
        ("CCC", 1999, 1.0),
        (" AAA", 2001, 1.0),
        (None, 2001, 1.0),
        ("AAA", None, 1.0),
    ]
    primary_df = create_small_df(
        spark, duplicate_key_rows + off_grid_rows, keyed_schema("a")
    )
    secondary_df = create_small_df(
        spark, [("AAA", 2002, 7.0), ("BBB", 2002, 8.0)], keyed_schema("b")
    )
    assert collect_sorted_rows(
        harmonize(
            get_panel_places(primary_df, GRID),
            [primary_df, secondary_df],
            ["a", "b"],
            GRID,
        )
    ) == [
        ("AAA", 2000, 15.0, None),
        ("AAA", 2001, None, None),
        ("AAA", 2002, None, 7.0),
        *(("CCC", year, None, None) for year in (2000, 2001, 2002)),
    ]


def test_only_non_null_revisions_override_source_values(spark):
    source_df = create_small_df(
        spark, [("AAA", 2000, 9.0), ("AAA", 2001, 9.0)], keyed_schema("a")
    )
    revision_rows = [("AAA", 2000, 1.0), ("AAA", 2001, None), ("AAA", 2002, 3.0)]
    revision_dfs = [create_small_df(spark, revision_rows, keyed_schema("a"))]
    panel_df = harmonize(
        get_panel_places(source_df, GRID), [source_df], ["a"], GRID, revision_dfs
    )
    assert collect_sorted_rows(panel_df, "year", "a") == [
        (2000, 1.0),
        (2001, 9.0),
        (2002, 3.0),
    ]


def test_stored_panel_is_sorted_across_files(spark, data_dir, store):
    with force_large_table_plans(spark):
        files = sorted(harmonize_panel(spark, data_dir, store.root).inputFiles())
    panel_pdf = pd.concat(pq.read_table(path).to_pandas() for path in files).set_index(
        ["geo", "year"]
    )
    assert len(files) > 1
    assert panel_pdf.index.is_monotonic_increasing
    assert store.notes("raw_panel_report")["null_share"] == pytest.approx(
        panel_pdf.isna().to_numpy().mean()
    )


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.none() | st.floats(-9, 9), min_size=1, max_size=6),
        min_size=1,
        max_size=8,
    )
)
def test_fill_gaps_matches_pandas_and_is_idempotent(spark, series):
    rows = [
        (f"P{place}", *cell)
        for place, values in enumerate(series)
        for cell in enumerate(values)
    ]
    filled_df = fill_gaps(
        create_small_df(spark, reversed(rows), keyed_schema("a")), ["a"]
    )
    expected = pd.concat(
        pd.Series(values, dtype=float).ffill().bfill() for values in series
    )
    assert [row[2] for row in collect_sorted_rows(filled_df)] == [
        None if pd.isna(value) else value for value in expected
    ]
    assert collect_sorted_rows(fill_gaps(filled_df, ["a"])) == collect_sorted_rows(
        filled_df
    )


def test_clip_non_negative_preserves_nulls_and_signed_indicators(spark):
    columns = ["unemployment_rate", "co2_emissions_per_capita"]
    panel_df = create_small_df(
        spark,
        [("AAA", 2000, -1.0, -1.0), ("AAA", 2001, None, 2.0)],
        keyed_schema(columns),
    )
    assert collect_sorted_rows(clip_non_negative(panel_df, columns), *columns) == [
        (0.0, -1.0),
        (None, 2.0),
    ]


def test_custom_feature_spec_omits_features_and_rows_with_missing_inputs(spark):
    rows = [
        ("AAA", 2000 + offset, value)
        for offset, value in enumerate([5.0, 0.0, 10.0, 15.0, 15.0])
    ]
    rows += [("BBB", year, None) for year in range(2000, 2005)]
    panel_df = create_small_df(spark, rows, keyed_schema(["life_expectancy"]))
    features_df = derive_features(panel_df, FeatureSpec.over(["life_expectancy"]))
    assert features_df.columns[-2:] == ["life_expectancy_roc", "year_since_2000"]
    assert collect_sorted_rows(features_df) == [
        ("AAA", 2002, 10.0, 0.0, 5.0, 0.0, 2),
        ("AAA", 2003, 15.0, 10.0, 0.0, 0.5, 3),
        ("AAA", 2004, 15.0, 15.0, 10.0, 0.0, 4),
    ]


def test_incremental_refresh_matches_full_rebuild_and_is_idempotent(
    spark, data_dir, store, tmp_path
):
    since = datetime(2025, 12, 1, tzinfo=UTC)
    extracts = {name: read_sample_table(data_dir, name) for name in EXTRACTS}
    initial_extracts = {
        name: table.filter(pc.field("loaded_at") < since)
        for name, table in extracts.items()
    }
    features.engineer_features(
        spark, write_input_dir(tmp_path / "earlier", **initial_extracts), store.root
    )
    for plan_context in (nullcontext(), force_large_table_plans(spark)):
        with plan_context:
            features_df = features.refresh_features_since(
                spark, data_dir, store.root, since
            )
            assert_matches_sql(features_df.drop("refreshed"), data_dir, PACKED_FEATURES)

    late_geos_per_extract = [
        table.filter(pc.field("loaded_at") >= since)["geo"].to_pylist()
        for table in extracts.values()
    ]
    refreshed_by_geo = dict(collect_sorted_rows(features_df, "geo", "refreshed"))
    assert refreshed_by_geo == {
        geo: any(geo in late_geos for late_geos in late_geos_per_extract)
        for geo in refreshed_by_geo
    }
    rewritten_df = spark.read.parquet(store.path(features.FEATURE_TABLE))
    assert (
        0
        < rewritten_df.count()
        == features_df.where("refreshed").count()
        < features_df.count()
    )


def test_quality_checks_count_all_violations_in_scored_table(spark):
    rows = [
        ("AAA", 2002, INFINITY, -INFINITY, None, 100 + 1e-12),
        ("AAA", 2002, None, -INFINITY, None, 100.1),
        ("AAA", 2002, NAN, INFINITY, None, None),
        ("BBB", 2002, None, 1.0, None, 0.0),
    ]
    scored_df = create_small_df(
        spark, rows, keyed_schema(["a", "b", "empty", "target_score"])
    )
    expected = {
        "empty_columns": 1,
        "infinite_values": 4,
        "null_indicators": 2,
        "score_range": 2,
    }
    assert check_values(scored_df, ["a", "b"]) == expected
    assert check_keys(scored_df) == {"repeated_keys": 2, "place_count": 2}


def test_one_hot_encodes_place_for_each_panel_row(spark, data_dir, store):
    levels = collect_sorted_rows(
        features.encode_place_dummies(spark, data_dir, store.root), "geo", "dummy_index"
    )
    dummies_df = store.read(features.PLACE_DUMMIES)
    assert collect_sorted_rows(dummies_df, "geo", "year", "dummies") == [
        (geo, year, SparseVector(len(levels), [index], [1.0]))
        for geo, index in levels
        for year in range(2000, 2025)
    ]
    assert list(
        dummies_df.select(Summarizer.sum(dummies_df["dummies"])).first()[0]
    ) == [25] * len(levels)

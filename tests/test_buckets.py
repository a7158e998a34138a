"""Test that tables bucketed by place are not reshuffled."""

from datetime import UTC, datetime

import pytest
from placegauge.plans import features
from placegauge.plans.features import FEATURE_TABLE
from placegauge.plans.features_sql import (
    FEATURE_STORE,
    NAMED_FEATURE_STORE,
    PACKED_FEATURES,
)
from placegauge.plans.revisions_sql import REVISION_CAUSES, REVISIONS
from placegauge.schemas import KEYS
from placegauge.storage.buckets import join_by_place
from placegauge.storage.store import Store
from placegauge.storage.tables import create_small_df
from tests.helpers import (
    force_large_table_plans,
    assert_matches_sql,
    collect_sorted_rows,
)


@pytest.fixture(autouse=True)
def large(spark):
    with force_large_table_plans(spark):
        yield


@pytest.fixture
def shuffles(capsys):
    def count_shuffles(df):
        df.explain()
        return capsys.readouterr().out.count("Exchange")

    return count_shuffles


@pytest.fixture
def written(monkeypatch, shuffles):
    """Record the number of shuffles in each write's query plan, keyed by table name."""
    shuffle_counts, original_write = {}, Store.write

    def write_with_shuffle_count(store, name, table, *args, **kwargs):
        shuffle_counts.setdefault(name, []).append(shuffles(table))
        return original_write(store, name, table, *args, **kwargs)

    monkeypatch.setattr(Store, "write", write_with_shuffle_count)
    return shuffle_counts


def test_bucketed_join_matches_regular_join_with_null_and_duplicate_keys(
    spark, tmp_path, shuffles
):
    store = Store(spark, tmp_path / "it's 100%")
    keys = [("A", 1), ("A", 1), ("A", None), (None, 1), ("é", 2), ("A", 2)]
    for name, table_keys in {"a": keys, "b": keys[:-1], "none": []}.items():
        rows = [(*key, float(position)) for position, key in enumerate(table_keys)]
        store.write(
            name,
            create_small_df(spark, rows, f"geo string, year int, {name} double"),
            buckets=3,
        )
    for right_table, how in (
        ("b", "inner"),
        ("b", "left"),
        ("b", "anti"),
        ("none", "left"),
    ):
        joined_df = join_by_place(
            store.read("a", by_place=True), store.read(right_table, by_place=True), how
        )
        assert shuffles(joined_df) == 0
        assert collect_sorted_rows(joined_df) == collect_sorted_rows(
            store.read("a").join(store.read(right_table), list(KEYS), how)
        )


def test_features_are_derived_and_rescored_without_shuffle(
    spark, data_dir, store, written
):
    assert_matches_sql(
        features.build_feature_store(spark, data_dir, store.root),
        data_dir,
        FEATURE_STORE,
    )
    assert written[FEATURE_TABLE] == [0, 0]


def test_reading_refreshed_table_shuffles_only_affected_places(
    spark, data_dir, store, shuffles
):
    features.engineer_features(spark, data_dir, store.root)
    refreshed_df = features.refresh_features_since(
        spark, data_dir, store.root, datetime(2025, 12, 1, tzinfo=UTC)
    )
    assert shuffles(refreshed_df) == 1
    assert_matches_sql(refreshed_df.drop("refreshed"), data_dir, PACKED_FEATURES)
    assert (
        refreshed_df.filter("refreshed").count()
        == spark.read.parquet(store.path(FEATURE_TABLE)).count()
        > 0
    )


def test_csv_export_shuffles_only_place_names(
    spark, data_dir, store, shuffles, monkeypatch
):
    shuffle_counts = []
    original_write_csv = features.write_csv
    monkeypatch.setattr(
        features,
        "write_csv",
        lambda df, path: shuffle_counts.append(shuffles(df))
        or original_write_csv(df, path),
    )
    assert_matches_sql(
        features.export_feature_csv(spark, data_dir, store.root),
        data_dir,
        NAMED_FEATURE_STORE,
    )
    assert shuffle_counts == [1]


def test_no_shuffle_after_imputation(spark, data_dir, store, shuffles, written):
    scores_df = features.build_imputed_index(spark, data_dir, store.root)
    assert shuffles(scores_df) == 0 and written[FEATURE_TABLE] == [0]
    assert collect_sorted_rows(scores_df, *KEYS) == collect_sorted_rows(
        store.read("raw_panel"), *KEYS
    )

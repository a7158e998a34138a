"""Tests that finished runs are immutable and views of a store never mix inconsistent table versions."""

import shutil

import pytest
from placegauge.plans import features, index, revisions
from placegauge.plans.index_sql import CONTRIBUTIONS, MOVERS
from placegauge.plans.revisions_sql import REVISION_CAUSES, REVISIONS
from placegauge.schemas import EXTRACTS
from placegauge.settings import Settings
from placegauge.storage.store import Store
from placegauge.storage.tables import create_small_df
from tests.helpers import assert_matches_sql, write_input_dir, collect_sorted_rows


def test_finished_run_is_immutable_snapshot_of_inputs_and_outputs(
    spark, store, tmp_path
):
    def make_df(*rows):
        return create_small_df(spark, rows, "key int, value string")

    store.write("kept", make_df((1, "before")))
    store.report("unread", by="other")
    with store.new_run("job") as run:
        run.report("own", by="run")
        run.upsert("kept", make_df((2, "run")), ["key"])
        store.report("own", by="other")
        assert run.notes("own") == {"by": "run"} and store.finished_runs() == []
    assert collect_sorted_rows(store.read("kept")) == [(1, "before"), (2, "run")]
    store.write("kept", make_df((3, "after")))
    store.report("own", by="last")

    shutil.copytree(store.root, tmp_path / "moved")
    for parent_store in (store, Store(spark, tmp_path / "moved")):
        (run_name,) = parent_store.finished_runs("job")
        snapshot = Store(spark, parent_store.open_run(run_name).root)
        assert collect_sorted_rows(snapshot.read("kept")) == [(1, "before"), (2, "run")]
        assert snapshot.notes("own") == {"by": "run"} and not snapshot.has("unread")
    with pytest.raises(PermissionError, match="has finished"):
        run.report("own", by="late")
    with pytest.raises(FileNotFoundError, match="no run"):
        store.open_run("00000009-job")
    assert store.superseded("kept") == [] and store.superseded("own") == [
        f"{store.root}/own/00000002-full"
    ]


def test_table_becomes_stale_when_any_upstream_dependency_changes(store):
    store.report("a")
    store.report("b", made_from=store.stamp("a"))
    store.report("c", made_from=store.stamp("b"))
    store.report("without", made_from=store.stamp("absent"))
    assert all(
        map(store.is_current, ["a", "b", "c", "without"])
    ) and not store.is_current("absent")
    store.report("a")
    store.report("absent")
    assert list(filter(store.is_current, ["a", "b", "c", "without"])) == ["a"]


def test_runs_can_be_compared_and_queried_without_source_data(
    spark, data_dir, store, tmp_path
):
    comparison_df = revisions.compare_index_runs(spark, data_dir, store.root)
    assert_matches_sql(comparison_df, data_dir, REVISIONS)
    assert not comparison_df.filter(
        "revised_cells > 0 AND rank_before != rank_after"
    ).isEmpty()

    before_run, after_run = store.finished_runs()
    omitted_tables = dict.fromkeys([*EXTRACTS, "api_pages", "indicator_catalog"])
    names_only_dir = write_input_dir(tmp_path / "in", data_dir, **omitted_tables)
    causes_df = revisions.explain_score_revisions(
        spark, names_only_dir, store.root, before=before_run, after=after_run
    )
    assert_matches_sql(causes_df, data_dir, REVISION_CAUSES)
    before_settings = Settings(
        results_dir=store.open_run(before_run).root, weights={"health": 1}
    )
    assert_matches_sql(
        index.rank_index_movers(spark, names_only_dir, before_settings),
        data_dir,
        MOVERS,
    )
    assert_matches_sql(
        index.index_contributions(spark, names_only_dir, before_settings),
        data_dir,
        CONTRIBUTIONS,
    )

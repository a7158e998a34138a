"""Tests for the physical plan properties that jobs rely on to scale to large tables."""

import re

import pytest
from placegauge.plans import features, requests, training
from placegauge.settings import DEFAULT_SETTINGS
from placegauge.sources.inputs import read_table
from tests.helpers import force_large_table_plans


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


def get_shuffle_keys(plan):
    """Return the partitioning keys of each hash shuffle, in reverse execution order."""
    shuffles = re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", plan)
    return [re.sub(r"#\d+L?", "", keys) for keys in shuffles]


def test_feature_plan_shuffles_panel_once_and_has_no_join(spark, data_dir, plan_of):
    plan = plan_of(features.load_feature_rows(spark, data_dir, DEFAULT_SETTINGS))
    assert get_shuffle_keys(plan) == [
        "geo",
        "geo",
        "geo, year",
        "geo, year",
        "geo, year",
    ]
    assert len(re.findall(r"functions=\[partial_avg", plan)) == 3
    assert plan.count("GreaterThanOrEqual(year,2000)") == 3
    assert plan.count("Sort [") == 1
    assert "Join" not in plan and "Python" not in plan


def test_labelled_matrix_plan_has_no_join(spark, data_dir, plan_of):
    assert "Join" not in plan_of(
        training.labelled_matrix(spark, data_dir, DEFAULT_SETTINGS)
    )


def test_salting_does_not_rescan_request_log(spark, data_dir, plan_of):
    with force_large_table_plans(spark):
        assert "compare_requests" not in plan_of(
            requests.recommend_by_persona(spark, data_dir)
        )

"""Job tests on a synthetic dataset of four places, small enough to compute every expected result by hand.

Only life expectancy (health, 50-100) and CO2 (environment, 0-10, lower is better) are measured. The other pillars
default to 50, so the index is ``25 + 0.3 * health + 0.2 * environment``:

    place  health             environment  index               published scores
    A      0, in 2024 100     100          45, in 2024 75      60, 62, 64, 66, 68 in 2020-2024
    B      100                0            55                  74 in 2021-2024
    C      60                 60           55                  97, 98, 99, 100 in 2018-2021
    D      20                 null         null                null in 2024
"""

import json
import math
from datetime import UTC, date, datetime

import pytest
from pytest import approx
from placegauge.plans import extracts, features, index, panel, requests
from placegauge.schemas import CatalogEntry
from placegauge.settings import Settings
from placegauge.streaming import feeds
from tests.helpers import configured, write_input_dir, collect_sorted_rows

A, B, C, D, UNKNOWN = (letter * 6 for letter in "ABCDZ")
LIFE = "life_expectancy"
CO2 = "co2_emissions_per_capita"
SUNDAY = datetime(2026, 1, 4, tzinfo=UTC)
SATURDAY_NIGHT = datetime(2026, 1, 3, 23, 59, 59, 999999, tzinfo=UTC)

CATALOG = [
    CatalogEntry(LIFE, 1, "dev_indicators", "LIFE", "health", 1),
    CatalogEntry(CO2, 2, "dev_indicators", "CO2", "environment", -1),
]
LITERACY = CatalogEntry("literacy_pct", 3, "dev_indicators", "READ", "education", 1)


def records(columns, *rows):
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def make_stump(tree_no, feature, threshold, left_leaf, right_leaf):
    """Build the node records of a single-split tree from two (value, cover) leaves. Nulls go to the right leaf."""
    root_id = 3 * tree_no
    return records(
        "node_id tree_no is_leaf feature threshold null_left left_id right_id leaf_value cover",
        (
            root_id,
            tree_no,
            False,
            feature,
            threshold,
            False,
            root_id + 1,
            root_id + 2,
            0.0,
            left_leaf[1] + right_leaf[1],
        ),
        (
            root_id + 1,
            tree_no,
            True,
            "",
            0.0,
            False,
            root_id + 1,
            root_id + 1,
            *left_leaf,
        ),
        (
            root_id + 2,
            tree_no,
            True,
            "",
            0.0,
            False,
            root_id + 2,
            root_id + 2,
            *right_leaf,
        ),
    )


def make_api_page(page_id, series_code, *observations):
    body = json.dumps(
        [{"pages": 1}, records("countryiso3code date value", *observations)]
    )
    return {
        "page_id": page_id,
        "feed": "indicator",
        "series_code": series_code,
        "fetched_at": SUNDAY,
        "body": body,
    }


PROFILES = [
    {
        "geo": A,
        "name": "Zeta",
        "capital": "Zetaville",
        "population": "about 9",
        "area_km2": 12,
        "languages": ["x", "y", "z"],
        "currency": {"code": "AAA", "approx_usd_rate": 0.25},
        "cost_of_living": {
            "monthly_rent_city_1br": 600,
            "monthly_groceries": 300,
            "monthly_utilities": 100,
            "avg_monthly_salary_net": 2000,
            "meal_cheap_restaurant": 10,
        },
        "tourist_spots": records(
            "name entry_fee_usd", ("w", 0), ("x", None), ("y", 5), ("z", 6)
        ),
        "transport_internal": {
            "metro_cities": ["b", " a", "b"],
            "ride_hailing_apps": [""],
        },
    },
    {
        "geo": B,
        "languages": ["x"],
        "currency": {"code": "BBB", "approx_usd_rate": 0},
        "tourist_spots": [],
    },
    {
        "geo": C,
        "name": "Gamma",
        "languages": [],
        "currency": {"code": "CCC", "approx_usd_rate": 1},
    },
]


@pytest.fixture(scope="module")
def world(spark, tmp_path_factory):
    return write_input_dir(
        tmp_path_factory.mktemp("world"),
        indicator_catalog=[entry._asdict() for entry in CATALOG],
        dev_indicators=records(
            f"geo year {LIFE} {CO2} loaded_at",
            (A, 2000, 50, 0, SATURDAY_NIGHT),
            (A, 2024, 90, None, SUNDAY),
            (A, 2024, 110, None, SUNDAY),
            (B, 2010, 100, 10, SUNDAY),
            (C, 2010, 80, 4, SUNDAY),
            (D, 2010, 60, math.nan, SUNDAY),
            (A, 1999, 999, 999, SUNDAY),
            ("AB", None, 999, 999, SUNDAY),
            (None, 2010, 999, 999, SUNDAY),
        ),
        health_indicators=[],
        snapshot_indicators=[],
        geo_names=records(
            "geo geo_name", (A, "Zeta"), (B, ""), (C, "alpha"), (UNKNOWN, "Nowhere")
        ),
        geo_profiles=PROFILES,
        score_labels=records(
            "geo year target_score",
            *((A, 2020 + offset, 60 + 2 * offset) for offset in range(5)),
            *((B, 2021 + offset, 74) for offset in range(4)),
            *((C, 2018 + offset, 97 + offset) for offset in range(4)),
            (D, 2024, None),
        ),
        model_nodes=make_stump(0, LIFE, 70.0, (40.0, 3), (80.0, 1))
        + make_stump(1, CO2, 5.0, (2.0, 1), (-2.0, 1)),
        compare_requests=records(
            "request_id geo_a geo_b year_from year_to weights",
            *[(1, A.lower(), B, 2023, None, None)] * 2,
            (2, A, UNKNOWN, 2024, 2020, None),
            (3, A, A.lower(), None, None, None),
            (4, None, B, None, None, None),
            (5, D, C, None, 2018, {"environment": 0.5}),
            (6, UNKNOWN, B, 2024, 2030, {"health": 0}),
        ),
        api_pages=[
            make_api_page(1, "LIFE", (A, "2000", 55), (B, "2020", 65)),
            make_api_page(2, "READ", (B, "2020", 80), (B, "2024", 40), (C, "2020", -5)),
        ],
    )


def assert_rows_approx_equal(df, expected, *columns):
    assert collect_sorted_rows(df, *columns) == [
        approx(row, abs=1e-9) for row in expected
    ]


def test_index_movers_break_ties_by_geo_and_rank_nulls_last(spark, world):
    expected = [
        (A, "Zeta", 75, 30, 1, 4),
        (B, B, 55, 0, 2, 4),
        (C, "alpha", 55, 0, 3, 4),
        (D, D, None, None, 4, 4),
    ]
    assert_rows_approx_equal(index.rank_index_movers(spark, world), expected)


def test_mean_score_ranking_averages_over_all_years(spark, world):
    expected = [
        (A, (24 * 45 + 75) / 25, 25, 3),
        (B, 55, 25, 1),
        (C, 55, 25, 2),
        (D, None, 0, 4),
    ]
    assert_rows_approx_equal(index.rank_mean_scores(spark, world), expected)


def test_scenarios_impute_null_pillar_with_median(spark, world):
    rows_by_scenario = {
        "default": [(75, 1, 0), (55, 2, 0), (55, 3, 0), (43, 4, 0)],
        "equal": [(70, 1, 0), (50, 3, -1), (54, 2, 1), (46, 4, 0)],
        "green": [(100, 1, 0), (0, 4, -2), (60, 2, 1), (60, 3, 1)],
        "zero": [(0, 1, 0), (0, 2, 0), (0, 3, 0), (0, 4, 0)],
    }
    expected = [
        (name, geo, *row)
        for name, rows in rows_by_scenario.items()
        for geo, row in zip((A, B, C, D), rows)
    ]
    assert_rows_approx_equal(index.rank_scenario_shifts(spark, world), expected)


def test_yearly_summary_counts_null_scores_but_excludes_them_from_mean(spark, world):
    expected = [(2023, 4, 3, 45, 55, 155 / 3), (2024, 4, 3, 55, 75, 185 / 3)]
    assert_rows_approx_equal(
        index.summarize_index_scores(spark, world).filter("year > 2022"), expected
    )


def test_pillar_breakdown_keeps_null_pillar(spark, world):
    pillars = [
        ("Economy", 50),
        ("Education", 50),
        ("Environment", None),
        ("Health", 20),
        ("Safety Infra", 50),
    ]
    expected = [
        (D, 2024, label.lower().replace(" ", "_"), label, score)
        for label, score in pillars
    ]
    assert_rows_approx_equal(
        index.pillar_breakdown(spark, world).filter(f"geo = '{D}'"), expected
    )


def test_source_summary_counts_duplicates_and_excludes_invalid_keys(spark, world):
    summary_df = extracts.summarize_sources(spark, world).filter(
        f"indicator IN ('{LIFE}', '{CO2}', 'hdi_score')"
    )
    expected = [
        (CO2, 3, 3, 2000, 2010, 0, 10, 14 / 3),
        ("hdi_score", 0, 0, *[None] * 5),
    ]
    assert_rows_approx_equal(
        summary_df, [*expected, (LIFE, 6, 4, 2000, 2024, 50, 110, 490 / 6)]
    )


def test_only_all_null_series_stay_null_after_gap_filling(spark, world):
    profile_df = panel.profile_panel_nulls(spark, world).filter(
        f"indicator IN ('{LIFE}', '{CO2}', 'all')"
    )
    expected = [
        ("all", 2100, 2092, 1925, 2092 / 2100, 1925 / 2100),
        (CO2, 100, 97, 25, 0.97, 0.25),
    ]
    assert_rows_approx_equal(profile_df, [*expected, (LIFE, 100, 95, 0, 0.95, 0)])


def test_comparison_defaults_unknown_place_pillars_to_zero_but_preserves_null_pillars(
    spark, world
):
    result_df = requests.compare_places(spark, world).filter(
        "metric IN ('pillar_environment', 'rank', 'target_score')"
    )
    rows_by_request = {
        (1, A, B): [(100, 0), (1, 2), (75, 55)],
        (2, A, UNKNOWN): [(100, 0), (1, None), (75, None)],
        (5, D, C): [(None, 60), (4, 3), (None, 55)],
        (6, UNKNOWN, B): [(0, 0), (None, 2), (None, 55)],
    }
    metrics = "pillar_environment", "rank", "target_score"
    assert_rows_approx_equal(
        result_df,
        [
            (*key, name, *row)
            for key, rows in rows_by_request.items()
            for name, row in zip(metrics, rows)
        ],
    )


def test_score_histories_treat_null_bounds_as_open_and_reversed_ranges_as_empty(
    spark, world
):
    expected = [
        (1, 2023, 66, 74, -8),
        (1, 2024, 68, 74, -6),
        (5, 2018, None, 97, None),
        (6, 2024, None, 74, None),
    ]
    assert_rows_approx_equal(requests.compare_score_histories(spark, world), expected)


def test_forecast_leader_changes_where_trends_cross(spark, world):
    crossover_rows = [
        (1, 2025 + i, 70 + 2 * i, 74, leader)
        for i, leader in enumerate(["b", "b", "tie", "a", "a"])
    ]
    expected = [*crossover_rows, (5, 2025, None, 100, None), (5, 2026, None, 100, None)]
    result_df = requests.compare_forecasts(spark, world).filter("request_id IN (1, 5)")
    assert_rows_approx_equal(
        result_df, expected, "request_id", "year", "yhat_a", "yhat_b", "leader"
    )


def test_requests_are_rescored_with_default_partial_and_zero_weights(spark, world):
    expected = [
        (1, 2024, 75, 55, "a"),
        (5, 2018, 60, 60, "tie"),
        (6, 2024, None, 0, None),
    ]
    assert_rows_approx_equal(requests.rescore_requests(spark, world), expected)


def test_living_costs_require_data_for_one_side_and_default_the_other_to_zero(
    spark, world
):
    amounts = {
        "meal_cheap_restaurant": 10,
        "monthly_groceries": 300,
        "monthly_rent_city_1br": 600,
    }
    amounts |= {"monthly_transport": 0, "monthly_utilities": 100}
    expected = [
        (request_id, name, amount, 0)
        for request_id in (1, 2)
        for name, amount in amounts.items()
    ]
    assert_rows_approx_equal(requests.compare_living_costs(spark, world), expected)


def test_place_facts_include_both_sides_of_every_request(spark, world):
    facts = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(requests.lookup_place_facts(spark, world))
    }
    assert len(facts) == 12
    assert (
        facts[1, "a"]
        == facts[3, "b"]
        == (A, True, "Zeta", "Zetaville", "about 9", 12, "x", "y, z", "AAA")
    )
    assert (facts[1, "b"][-3:], facts[5, "b"][-3:]) == (
        ("x", None, "BBB"),
        (None, None, "CCC"),
    )
    assert (facts[2, "b"], facts[4, "a"]) == (
        (UNKNOWN, False, *[None] * 7),
        (None, False, *[None] * 7),
    )


def test_upsert_overwrites_only_provided_values_and_is_idempotent(spark, world, store):
    expected = [
        *[
            (A, 2000, "merged", 55, 0),
            (A, 2024, "stored", 100, None),
            (B, 2010, "stored", 100, 10),
        ],
        *[
            (B, 2020, "inserted", 65, None),
            (C, 2010, "stored", 80, 4),
            (D, 2010, "stored", 60, None),
        ],
    ]
    for _ in range(2):
        upserted_df = extracts.upsert_source_revisions(
            spark, world, store.root, Settings(scope=(A, B))
        )
        assert_rows_approx_equal(
            upserted_df, expected, "geo", "year", "origin", LIFE, CO2
        )


@pytest.mark.parametrize("by_table", [True, False], ids=["catalog table", "settings"])
def test_new_catalog_entry_propagates_from_api_pages_to_features_and_scores(
    spark, world, store, tmp_path, by_table
):
    catalog = [entry._asdict() for entry in CATALOG + [LITERACY] * by_table]
    input_dir = write_input_dir(
        tmp_path / "in",
        world,
        indicator_catalog=catalog,
        sheet_rows=None,
        geo_aliases=None,
    )
    settings = Settings(scope=(B, C), added_indicators=() if by_table else (LITERACY,))
    result_df = features.add_catalog_indicator(spark, input_dir, store.root, settings)
    # B's ingested life expectancy of 65 gives a health score of 30, and C's literacy of -5 is clipped to 0.
    expected = [
        (A, 2024, None, None, None, None, 100, 50, None, 100, 50),
        (B, 2024, 40, 80, 80, 17.5 + 9 + 7.5, 30, 50, 50, 0, 50),
        (C, 2024, 0, 0, 0, 17.5 + 18 + 12, 60, 50, 0, 60, 50),
    ]
    assert_rows_approx_equal(result_df.filter(f"year = 2024 AND geo < '{D}'"), expected)
    assert store.notes("collected_dev_records")["literacy_pct"] == 3
    feature_columns = features.load_feature_rows(
        spark, input_dir, Settings(results_dir=store.root)
    ).columns[2:]
    assert feature_columns == store.notes("feature_list")["features"]
    assert feature_columns[21:66:22] == [
        "literacy_pct",
        "literacy_pct_lag1",
        "literacy_pct_lag2",
    ]


def test_weekly_load_window_starts_sunday_midnight_utc_regardless_of_session_time_zone(
    spark, world
):
    with configured(spark, {"spark.sql.session.timeZone": "Pacific/Auckland"}):
        weekly_rows = collect_sorted_rows(feeds.stream_weekly_load_checks(spark, world))
    assert weekly_rows == [
        (date(2025, 12, 28), 1, 0, 0, 0, True),
        (date(2026, 1, 4), 8, 1, 1, 2, False),
    ]


def test_streaming_means_ignore_non_finite_values_but_count_their_rows(spark, tmp_path):
    values = [(A, 2020, value, SATURDAY_NIGHT) for value in (10, 10, 40, math.inf)]
    rows = records(
        "geo year financial_hardship_pct loaded_at",
        *values,
        (A, 2020, None, SUNDAY),
        (A, 2025, 1, SUNDAY),
    )
    means = (
        feeds.stream_health_means(
            spark, write_input_dir(tmp_path, health_indicators=rows)
        )
        .toArrow()
        .to_pylist()
    )
    assert [tuple(row.values()) for row in means] == [
        (A, 2020, None, 20, None, 5, SUNDAY)
    ]

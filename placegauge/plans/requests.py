"""Jobs that process the dashboard's comparison request log. Duplicate requests are counted once."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from placegauge.jobs import job
from placegauge.operators import comparisons
from placegauge.operators.lookups import present_in
from placegauge.operators.routes import better_route, routes_between
from placegauge.operators.scenarios import impute_pillars
from placegauge.plans.forecasting import banded_future
from placegauge.plans.index import (
    load_index_scores,
    load_published_pillars,
    load_published_scores,
    get_published_years,
    compute_standings,
    load_view_scores,
)
from placegauge.plans.travel import enrich_routes
from placegauge.settings import DEFAULT_SETTINGS, Settings
from placegauge.sources.inputs import read_table
from placegauge.storage.scratch import materialize


def _read_requests(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return comparisons.deduplicate_requests(
        read_table(spark, data_dir, "compare_requests"), *columns
    )


def _read_request_pairs(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return comparisons.get_request_pairs(
        read_table(spark, data_dir, "compare_requests"), *columns
    )


def load_persona_fits(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    """Compute a fit score for each place and persona from the view scores and place profiles."""
    profiles_df = read_table(spark, data_dir, "geo_profiles")
    return comparisons.compute_persona_fits(
        load_view_scores(spark, data_dir, settings), profiles_df
    )


@job
def compare_places(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare the latest score, overall rank and pillar scores of the two places in each request."""
    standings_df = compute_standings(
        load_index_scores(spark, data_dir, settings), settings.grid
    )
    return comparisons.compare_standings(
        _read_request_pairs(spark, data_dir), standings_df, list(settings.weights)
    )


@job
def compare_score_histories(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return both places' published scores and their difference for each requested year."""
    pairs_df = _read_request_pairs(spark, data_dir, "year_from", "year_to")
    return comparisons.compare_histories(
        pairs_df, load_view_scores(spark, data_dir, settings)
    )


@job
def compare_forecasts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return both places' forecasts with uncertainty bands, and the expected leader, for each future year."""
    pairs_df = materialize(_read_request_pairs(spark, data_dir))
    filter_requested = partial(
        present_in, facts=pairs_df.selectExpr("explode(array(geo_a, geo_b)) AS geo")
    )
    forecasts_df = banded_future(
        load_published_scores(spark, data_dir, settings), settings, filter_requested
    )
    return comparisons.compare_outlooks(pairs_df, forecasts_df)


@job
def compare_living_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly expenses by category for the two places in each request."""
    return comparisons.compare_expenses(
        _read_request_pairs(spark, data_dir),
        read_table(spark, data_dir, "geo_profiles"),
    )


@job
def rescore_requests(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Rescore both places with the request's pillar weights and return the leader at the end of its year range."""
    imputed_df = impute_pillars(
        load_published_pillars(spark, data_dir, settings), settings.weights
    )
    pairs_df = _read_request_pairs(spark, data_dir, "year_from", "year_to", "weights")
    return comparisons.rescore_pairs(
        pairs_df, imputed_df, settings.weights, get_published_years(settings.grid)
    )


@job
def recommend_by_persona(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Recommend the better place for each request's persona, based on score, move readiness and budget."""
    return comparisons.recommend_places(
        _read_request_pairs(spark, data_dir, "persona"),
        load_persona_fits(spark, data_dir, settings),
    )


@job
def routes_between_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first listed direct route in each direction between the two places in each request."""
    return routes_between(
        _read_request_pairs(spark, data_dir), enrich_routes(spark, data_dir)
    ).drop("geo_a", "geo_b")


@job
def best_value_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the better of each request's two direct routes, based on reliability, cost, duration and carbon."""
    best_routes_df = better_route(
        _read_request_pairs(spark, data_dir), enrich_routes(spark, data_dir)
    )
    return best_routes_df.drop("geo_a", "geo_b", "pos", "carbon_kg")


@job
def lookup_place_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the name, capital, size, languages and currency of both places in each request."""
    requests_df = _read_requests(spark, data_dir, "geo_a", "geo_b")
    return comparisons.get_pair_facts(
        requests_df, read_table(spark, data_dir, "geo_profiles")
    )


@job
def filter_tourist_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tourist spots of each request's first place, filtered by the requested type."""
    requests_df = _read_requests(spark, data_dir, "geo_a", "spot_type")
    return comparisons.get_requested_spots(
        requests_df, read_table(spark, data_dir, "geo_profiles")
    )

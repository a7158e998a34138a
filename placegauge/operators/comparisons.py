"""Bulk processing of a log of requests that each compare two places.

The log can be heavily skewed towards one popular place. Place facts are therefore first reduced to what a request
needs, then joined with ``skew_safe_join``, which spreads hot keys across many tasks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placegauge.functions.numbers import TOLERANCE, zero_if_null
from placegauge.functions.templates import unpivot_records, number, quoted, string
from placegauge.operators.costs import (
    DEFAULT_PERSONA,
    EXPENSES,
    PERSONA_FACTORS,
    with_budgets,
)
from placegauge.operators.index import pillar_columns
from placegauge.operators.lookups import can_broadcast, skew_safe_join
from placegauge.operators.profiles import (
    ALL_SPOT_TYPES,
    DEFAULT_READINESS,
    explode_spots,
    select_quick_facts,
    literal_struct,
)
from placegauge.operators.ranking import filter_latest_year
from placegauge.operators.scenarios import weighted_mean_sql
from placegauge.storage.scratch import checkpoint, materialize

SIDES = ("a", "b")

# Weights of the score, readiness and budget boost in a place's persona fit.
SCORE_SHARE = 0.55
READINESS_SHARE = 0.35
BOOST_SHARE = 0.10

# Risks are subtracted from readiness at this weight. The boost falls from 100 to 0 as the budget rises to the cutoff.
RISK_WEIGHT = 0.6
BOOST_CUTOFF_USD = 1800


def deduplicate_requests(requests: DataFrame, *columns: str) -> DataFrame:
    """Return one row per request with ``request_id`` and the given columns, upper-casing place codes."""
    select_cols = (
        F.upper(name).alias(name) if name in ("geo_a", "geo_b") else name
        for name in columns
    )
    df = requests.select("request_id", *select_cols)
    # Duplicates are exact copies. Hashing whole rows is faster, but a stream would have to keep them all in state.
    return df.dropDuplicates(["request_id"]) if df.isStreaming else df.distinct()


def get_request_pairs(requests: DataFrame, *columns: str) -> DataFrame:
    """Return deduplicated requests whose ``geo_a`` and ``geo_b`` differ, with those two and the given columns."""
    return deduplicate_requests(requests, "geo_a", "geo_b", *columns).filter(
        F.col("geo_a") != F.col("geo_b")
    )


def join_both_sides(
    pairs: DataFrame, facts: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Join a materialized table of place facts to both sides of each pair, as ``<column>_a`` and ``<column>_b``."""
    if not can_broadcast(facts):
        # Salting counts the join keys first; checkpoint so that the count doesn't deduplicate the log again.
        pairs = checkpoint(pairs)
    joined = pairs
    for side in SIDES:
        side_facts = facts.toDF(
            *(
                name if name in extra_keys else f"{name}_{side}"
                for name in facts.columns
            )
        )
        joined = skew_safe_join(
            joined, side_facts, [f"geo_{side}", *extra_keys], counted=pairs
        )
    return joined


def higher_side(col_a: str, col_b: str) -> Column:
    """Return 'a' or 'b' for the higher column, 'tie' if they are within ``TOLERANCE``, or null if either is null."""
    diff = F.col(col_a) - F.col(col_b)
    return (
        F.when(F.abs(diff) < TOLERANCE, "tie").when(diff > 0, "a").when(diff < 0, "b")
    )


def compare_standings(
    pairs: DataFrame, standings: DataFrame, pillars: Sequence[str]
) -> DataFrame:
    """Return one row per pair and ``metric`` (score, rank and each pillar). Pillars are 0 for an unknown place."""
    pillar_cols = pillar_columns(pillars)
    facts = materialize(
        standings.select(
            "geo", "target_score", F.col("rank").cast("double"), *pillar_cols
        )
    )

    def value_sql(metric: str, side: str) -> str:
        column = quoted(f"{metric}_{side}")
        return (
            f"if(rank_{side} IS NULL, 0D, {column})"
            if metric in pillar_cols
            else column
        )

    metrics = (
        {
            "metric": string(metric),
            "value_a": value_sql(metric, "a"),
            "value_b": value_sql(metric, "b"),
        }
        for metric in ("target_score", "rank", *pillar_cols)
    )
    return join_both_sides(pairs, facts).select(
        *pairs.columns, unpivot_records(metrics)
    )


def align_pairs_by_year(
    pairs: DataFrame, yearly_df: DataFrame, value: Column
) -> DataFrame:
    """Return ``value_a`` and ``value_b`` for each pair and each ``year`` in which either place has a row.

    ``yearly_df`` must have one row per place and year. Each place's time series is collected into one small map, so
    pairs are joined before they are exploded by year and the result is never shuffled.
    """
    series = yearly_df.groupBy("geo").agg(
        F.map_from_entries(F.collect_list(F.struct("year", value))).alias("series")
    )
    years = F.array_union(
        *(F.coalesce(F.map_keys(f"series_{side}"), F.array()) for side in SIDES)
    )
    aligned = join_both_sides(pairs, materialize(series)).withColumn(
        "year", F.explode(years)
    )
    return aligned.selectExpr(
        *pairs.columns, "year", "series_a[year] AS value_a", "series_b[year] AS value_b"
    )


def compare_histories(pairs: DataFrame, scores: DataFrame) -> DataFrame:
    """Return both places' scores and their ``gap`` from ``year_from`` to ``year_to``. A null bound is open-ended."""
    return (
        align_pairs_by_year(pairs, scores, F.col("target_score"))
        .filter("year BETWEEN coalesce(year_from, year) AND coalesce(year_to, year)")
        .selectExpr(
            "request_id",
            "year",
            "value_a AS score_a",
            "value_b AS score_b",
            "value_a - value_b AS gap",
        )
    )


def compare_outlooks(pairs: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Return both places' forecasts and prediction intervals, and the expected ``leader``, for each future year."""
    fields = ("yhat", "yhat_lower", "yhat_upper")
    side_exprs = (
        f"value_{side}.{name} AS {name}_{side}" for side in SIDES for name in fields
    )
    outlooks = align_pairs_by_year(pairs, forecasts, F.struct(*fields)).selectExpr(
        "request_id", "year", *side_exprs
    )
    return outlooks.withColumn("leader", higher_side("yhat_a", "yhat_b"))


def compare_expenses(pairs: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return both places' expenses by category, for pairs where at least one has cost data. Missing amounts are 0."""
    costs = profiles.filter("cost_of_living IS NOT NULL").selectExpr(
        "geo", "cost_of_living AS costs"
    )
    expenses = (
        {
            "category": string(name),
            **{
                f"amount_{side}": f"coalesce(costs_{side}.{name}, 0D)" for side in SIDES
            },
        }
        for name in EXPENSES
    )
    pairs_with_costs = join_both_sides(pairs, costs).filter(
        "costs_a IS NOT NULL OR costs_b IS NOT NULL"
    )
    return pairs_with_costs.select("request_id", unpivot_records(expenses))


def rescore_pairs(
    pairs: DataFrame,
    filled_pillars: DataFrame,
    default_weights: Mapping[str, float],
    year_range: tuple[int, int],
) -> DataFrame:
    """Score both places with the request's ``weights``, for the latest requested year within ``year_range``.

    ``filled_pillars`` holds the pillars without nulls. A request with null ``weights`` uses ``default_weights``;
    otherwise any missing weight is 0.
    """
    first_year, last_year = year_range
    pairs_with_year = pairs.withColumn("year", F.least("year_to", F.lit(last_year)))
    in_range = pairs_with_year.filter(
        F.col("year") >= F.greatest("year_from", F.lit(first_year))
    )
    weight_exprs = [
        f"if(weights IS NULL, {number(weight)}, coalesce(weights.{quoted(pillar)}, 0D))"
        for pillar, weight in default_weights.items()
    ]

    def score_sql(side: str) -> str:
        columns = [f"{column}_{side}" for column in pillar_columns(default_weights)]
        return f"{weighted_mean_sql(dict(zip(columns, weight_exprs, strict=True)))} AS score_{side}"

    scored = join_both_sides(in_range, filled_pillars, ["year"]).selectExpr(
        "request_id", "year", *map(score_sql, SIDES)
    )
    return scored.withColumn("leader", higher_side("score_a", "score_b"))


def compute_living_conditions(profiles: DataFrame) -> DataFrame:
    """Compute each profile's ``budgets`` and relocation ``readiness`` score."""
    readiness = F.expr(
        "(ready.visa_friction + ready.healthcare_access + ready.internet_reliability"
        f" - {number(RISK_WEIGHT)} * (ready.climate_risk + ready.safety_risk)) / 3"
    )
    factors = F.coalesce("move_readiness", literal_struct(DEFAULT_READINESS))
    return (
        with_budgets(profiles)
        .withColumn(
            "ready",
            F.struct(
                *(zero_if_null(factors[name]).alias(name) for name in DEFAULT_READINESS)
            ),
        )
        .select("geo", "budgets", readiness.alias("readiness"))
    )


def persona_fit(persona: str) -> Column:
    """Compute persona fit from a score and ``compute_living_conditions`` columns. Unknown personas use the default."""
    budget = f"nullif(budgets[{string(persona if persona in PERSONA_FACTORS else DEFAULT_PERSONA)}], 0D)"
    boost = f"greatest(({BOOST_CUTOFF_USD} - {budget}) / {number(BOOST_CUTOFF_USD / 100)}, 0D)"
    return F.expr(
        f"{number(SCORE_SHARE)} * coalesce(target_score, 0D)"
        f" + {number(READINESS_SHARE)} * coalesce(readiness, 0D) + {number(BOOST_SHARE)} * {boost}"
    )


def compute_persona_fits(scores: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return a materialized table of each place's ``fits``, a map from persona to fit score."""
    fits = F.map_from_arrays(
        F.lit(list(PERSONA_FACTORS)), F.array(*map(persona_fit, PERSONA_FACTORS))
    )
    places = filter_latest_year(scores).join(
        compute_living_conditions(profiles), "geo", "full"
    )
    return materialize(places.select("geo", fits.alias("fits")))


def recommend_places(pairs: DataFrame, fits: DataFrame) -> DataFrame:
    """Replace a pair's place codes with ``fit_a``, ``fit_b`` and the ``winner`` for its persona (or the default)."""
    persona = F.when(
        F.col("persona").isin(*PERSONA_FACTORS), F.col("persona")
    ).otherwise(DEFAULT_PERSONA)
    pair_fits = join_both_sides(pairs.withColumn("persona", persona), fits).selectExpr(
        *pairs.drop("geo_a", "geo_b").columns,
        *(f"coalesce(fits_{side}[persona], 0D) AS fit_{side}" for side in SIDES),
    )
    return pair_fits.withColumn("winner", higher_side("fit_a", "fit_b"))


def get_pair_facts(requests: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return one row per request and ``side``, with a ``has_profile`` flag and the place's quick facts, if any."""
    facts = select_quick_facts(profiles)
    sides = requests.select(
        "request_id",
        unpivot_records({"side": string(side), "geo": f"geo_{side}"} for side in SIDES),
    )
    joined = skew_safe_join(sides, facts.withColumn("_found", F.lit(True)), ["geo"])
    has_profile = F.col("_found").isNotNull().alias("has_profile")
    return joined.select(*sides.columns, has_profile, *facts.drop("geo").columns)


def get_requested_spots(requests: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return the spots in each request's ``geo_a`` that match its ``spot_type``. 'All' or null matches every type.

    Each spot is keyed by both its own type and 'All', so the join produces only matching rows.
    """
    all_types = F.lit(ALL_SPOT_TYPES)
    spots = explode_spots(profiles)
    keyed_spots = spots.withColumn(
        "wanted", F.explode(F.array_distinct(F.array(all_types, "type")))
    )
    request_keys = requests.select(
        "request_id",
        F.col("geo_a").alias("geo"),
        F.coalesce("spot_type", all_types).alias("wanted"),
    )
    return skew_safe_join(
        request_keys, materialize(keyed_spots), ["geo", "wanted"], how="inner"
    ).select("request_id", *spots.columns)

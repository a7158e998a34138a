"""Explicit schemas for the input tables. Readers never use schema inference."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

KEYS = ("geo", "year")

DEV_INDICATORS = (
    "life_expectancy",
    "infant_mortality",
    "healthcare_spend_per_capita",
    "hospital_beds_per_1000",
    "gdp_per_capita_ppp",
    "unemployment_rate",
    "gni_per_capita_ppp",
    "education_spend_pct_gdp",
    "co2_emissions_per_capita",
    "electricity_access_pct",
    "internet_users_pct",
    "urban_population_pct",
    "homicide_rate_per_100k",
)
HDI_INDICATORS = ("hdi_score",)
HEALTH_INDICATORS = (
    "uhc_service_coverage_index",
    "financial_hardship_pct",
    "tb_incidence_per_100k",
)
EPI_INDICATORS = (
    "epi_score",
    "air_quality_score",
    "ecosystem_vitality_score",
    "water_sanitation_score",
)

# The panel's indicator columns, in order.
INDICATORS = DEV_INDICATORS + HDI_INDICATORS + HEALTH_INDICATORS + EPI_INDICATORS

# Source extract tables and their indicator columns. The primary source defines the set of places.
PRIMARY_SOURCE = "dev_indicators"
EXTRACTS = {
    PRIMARY_SOURCE: DEV_INDICATORS,
    "health_indicators": HEALTH_INDICATORS,
    "snapshot_indicators": HDI_INDICATORS + EPI_INDICATORS,
}


class CatalogEntry(NamedTuple):
    """An indicator catalog row. ``direction`` is 1 if higher is better, -1 if lower is, and 0 if not in the index."""

    indicator: str
    ordinal: int
    source_table: str
    series_code: str
    pillar: str
    direction: int


def keyed_schema(indicators: Iterable[str]) -> str:
    """Build a DDL schema string with the ``geo`` and ``year`` keys and a double column per indicator."""
    return ", ".join(
        ["geo string", "year int", *(f"{name} double" for name in indicators)]
    )


SCHEMAS = {
    **{
        name: keyed_schema(indicators) + ", loaded_at timestamp"
        for name, indicators in EXTRACTS.items()
    },
    "api_pages": """
        page_id bigint, pull_id bigint, feed string, series_code string, page_no int, fetched_at timestamp,
        body string""",
    "sheet_rows": """
        file_id bigint, kind string, sheet_name string, sheet_pos int, row_no int, cells array<string>""",
    "geo_names": "geo string, geo_name string",
    "geo_aliases": "alias_name string, geo string",
    "score_labels": "geo string, year int, target_score double",
    "geo_profiles": """
        geo string, name string, capital string, population string, area_km2 int, languages array<string>,
        history string, fun_facts array<string>,
        currency struct<name: string, code: string, symbol: string, approx_usd_rate: double>,
        cost_of_living struct<
            monthly_rent_city_1br: double, monthly_groceries: double, monthly_transport: double,
            monthly_utilities: double, avg_monthly_salary_net: double, meal_cheap_restaurant: double>,
        tourist_spots array<struct<
            name: string, description: string, type: string, entry_fee_usd: double, best_season: string>>,
        fastest_routes array<struct<from_geo: string, mode: string, duration_hrs: double, notes: string>>,
        transport_internal struct<
            metro_cities: array<string>, intercity_options: array<string>, ride_hailing_apps: array<string>,
            notes: string>,
        data_quality struct<
            source: string, updated_at: string, confidence_score: double, quality_notes: string>,
        move_readiness struct<
            visa_friction: double, healthcare_access: double, internet_reliability: double,
            climate_risk: double, safety_risk: double>""",
    "compare_requests": """
        request_id bigint, requested_at timestamp, geo_a string, geo_b string, persona string,
        spot_type string, year_from int, year_to int,
        weights struct<
            health: double, economy: double, education: double, environment: double, safety_infra: double>""",
    "indicator_catalog": """
        indicator string, ordinal int, source_table string, series_code string, pillar string,
        direction int""",
    "model_nodes": """
        node_id bigint, tree_no int, depth int, is_leaf boolean, feature string, threshold double,
        null_left boolean, left_id bigint, right_id bigint, leaf_value double, cover bigint""",
}

"""Enrich and flatten the manually maintained, nested place profiles."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placegauge.functions.templates import number, string, struct_array
from placegauge.operators.costs import with_budgets
from placegauge.operators.routes import route_metrics
from placegauge.settings import ProvenanceSettings

# Default tourist spots for a place without a list: type, entry fee (None means free), title and description.
DEFAULT_SPOTS = (
    ("Heritage", None, "Historic Quarter", "The oldest streets and monuments."),
    ("Nature", 12.0, "Nature Reserve", "Protected landscape with marked trails."),
    ("City", None, "City Walk", "A first tour of the capital."),
    ("Beach", 8.0, "Shore", "A day by the water."),
    ("Adventure", 20.0, "Trek", "A guided outdoor trip."),
)

# Default relocation readiness scores, each 0-100.
DEFAULT_READINESS = {
    "visa_friction": 58.0,
    "healthcare_access": 64.0,
    "internet_reliability": 71.0,
    "climate_risk": 54.0,
    "safety_risk": 52.0,
}

# Default data quality metadata for a place that provides none.
DEFAULT_DATA_QUALITY = {
    "source": "Published indicators and modelled baselines",
    "updated_at": ProvenanceSettings.updated_at,
    "confidence_score": 0.76,
    "quality_notes": "Not assessed for this place; travel costs are estimates.",
}

# Default local transport options.
DEFAULT_TRANSPORT = {
    "metro_cities": ["Capital City"],
    "intercity_options": ["Domestic flights", "Rail network", "Intercity buses"],
    "ride_hailing_apps": ["Uber", "Bolt", "Local Taxi Apps"],
}

ALL_SPOT_TYPES = "All"
MAX_HIGHLIGHTED_SPOTS = 3


def literal_struct(values: dict) -> Column:
    """Build a struct literal from a dict."""
    return F.struct(*(F.lit(value).alias(name) for name, value in values.items()))


def _default_spots() -> Column:
    return struct_array(
        {
            "name": f"concat(display_name, ' ', {string(title)})",
            "description": string(description),
            "type": string(spot_type),
            "entry_fee_usd": number(fee),
            "best_season": "'All year'",
        }
        for spot_type, fee, title, description in DEFAULT_SPOTS
    )


def fill_defaults(
    profiles: DataFrame, provenance: ProvenanceSettings = ProvenanceSettings()
) -> DataFrame:
    """Replace null nested fields with defaults and count them in ``defaults_used``. Empty values are kept."""
    transport_notes = F.format_string(
        "General guidance only; check the timetables of %s locally.", "display_name"
    )
    defaults = {
        "tourist_spots": _default_spots(),
        "transport_internal": literal_struct(
            DEFAULT_TRANSPORT | {"notes": transport_notes}
        ),
        "data_quality": literal_struct(
            DEFAULT_DATA_QUALITY | {"updated_at": provenance.updated_at}
        ),
        "move_readiness": literal_struct(DEFAULT_READINESS),
    }
    null_count = " + ".join(f"int({name} IS NULL)" for name in defaults)
    annotated_df = profiles.selectExpr(
        "*", "coalesce(name, geo) AS display_name", f"{null_count} AS defaults_used"
    )
    return annotated_df.withColumns(
        {name: F.coalesce(name, default) for name, default in defaults.items()}
    )


def _enrich_route(route: Column, provenance: ProvenanceSettings) -> Column:
    fields = {
        "from_geo": route["from_geo"],
        **route_metrics(route),
        "notes": route["notes"],
        **{name: F.lit(value) for name, value in asdict(provenance).items()},
    }
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def enrich_profiles(
    profiles: DataFrame, provenance: ProvenanceSettings = ProvenanceSettings()
) -> DataFrame:
    """Fill defaults, add metrics and provenance to every route, and add persona ``budgets``."""
    routes = F.transform(
        F.coalesce("fastest_routes", F.array()),
        lambda route: _enrich_route(route, provenance),
    )
    return with_budgets(
        fill_defaults(profiles, provenance).withColumn("fastest_routes", routes)
    )


def summarize_profiles(enriched_profiles: DataFrame) -> DataFrame:
    """Return a flat summary of the output of ``enrich_profiles``."""
    return enriched_profiles.selectExpr(
        "geo",
        "display_name",
        "defaults_used",
        "size(tourist_spots) AS spot_count",
        "aggregate(tourist_spots.entry_fee_usd, 0D, (total, fee) -> total + coalesce(fee, 0D)) AS spot_fees",
        "size(fastest_routes) AS route_count",
        "data_quality.confidence_score",
        "move_readiness.*",
    )


def select_quick_facts(profiles: DataFrame) -> DataFrame:
    """Select the facts shown at the top of a place's page, without applying defaults."""
    other_languages = "array_join(slice(languages, 2, size(languages)), ', ')"
    return profiles.selectExpr(
        "geo",
        "name",
        "capital",
        "population",
        "area_km2",
        "get(languages, 0) AS main_language",
        f"CASE WHEN size(languages) > 1 THEN {other_languages} END AS other_languages",
        "currency.code AS currency_code",
    )


def format_local_transport(profiles: DataFrame) -> DataFrame:
    """Format local transport options for display. Defaults apply only when ``transport_internal`` is null."""

    def array_join_sql(field: str) -> str:
        return f"coalesce(nullif(array_join(transport_internal.{field}, ', '), ''), 'N/A') AS {field}"

    return fill_defaults(
        profiles.withColumn("is_default", F.isnull("transport_internal"))
    ).selectExpr(
        "geo",
        "is_default",
        array_join_sql("metro_cities"),
        "coalesce(transport_internal.intercity_options, array()) AS intercity_options",
        array_join_sql("ride_hailing_apps"),
        "coalesce(transport_internal.notes, 'N/A') AS notes",
    )


def explode_spots(profiles: DataFrame) -> DataFrame:
    """Explode ``tourist_spots`` to one row per spot, with its array index in ``pos``."""
    spots = profiles.select("geo", F.posexplode("tourist_spots").alias("pos", "spot"))
    return spots.selectExpr(
        "pos",
        "geo",
        "spot.name",
        "spot.type",
        "spot.best_season",
        "spot.entry_fee_usd",
        "spot.entry_fee_usd IS NULL AS is_free",
        f"pos < {MAX_HIGHLIGHTED_SPOTS} AS is_highlight",
    )

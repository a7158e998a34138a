"""Feature engineering on the imputed panel: lags, rates of change, interactions, a time trend and one-hot encoding."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from placegauge.functions.templates import apply_template, aliased_columns, quoted
from placegauge.operators.filling import SERIES_WINDOW
from placegauge.operators.ranking import rank_rows
from placegauge.schemas import INDICATORS, KEYS

# Indicators whose year-over-year rate of change is a feature.
RATE_INDICATORS = (
    "air_quality_score",
    "gdp_per_capita_ppp",
    "life_expectancy",
    "internet_users_pct",
    "epi_score",
    "hdi_score",
)

# Interaction features, each the product of two indicators.
INTERACTIONS = {
    "interact_health_spend_x_life_exp": (
        "healthcare_spend_per_capita",
        "life_expectancy",
    ),
    "interact_edu_spend_x_hdi": ("education_spend_pct_gdp", "hdi_score"),
    "interact_co2_x_epi_air": ("co2_emissions_per_capita", "air_quality_score"),
}

DUMMY_PREFIX = "country_"


@dataclass(frozen=True)
class FeatureSpec:
    """Specifies which features to derive. Column roles are declared here and never inferred from column names."""

    indicators: Sequence[str] = INDICATORS
    lags: Sequence[int] = (1, 2)
    rates: Sequence[str] = RATE_INDICATORS
    interactions: Mapping[str, tuple[str, str]] = field(
        default_factory=INTERACTIONS.copy
    )
    trend_origin: int = 2000

    @classmethod
    def over(cls, indicators: Sequence[str]) -> FeatureSpec:
        """Build the default spec for the given indicators, omitting features whose inputs are missing."""
        rates = tuple(name for name in RATE_INDICATORS if name in indicators)
        interactions = {
            name: pair
            for name, pair in INTERACTIONS.items()
            if set(pair) <= set(indicators)
        }
        return cls(tuple(indicators), rates=rates, interactions=interactions)

    @property
    def blocks(self) -> dict[str, list[str]]:
        """Named feature groups: one for the indicators and one for each lag."""
        suffixes = ["", *(f"_lag{lag}" for lag in self.lags)]
        return {
            f"indicators{suffix}": [name + suffix for name in self.indicators]
            for suffix in suffixes
        }

    @property
    def names(self) -> list[str]:
        """All feature names, in model input order."""
        return [
            *(name for block in self.blocks.values() for name in block),
            *(f"{name}_roc" for name in self.rates),
            *self.interactions,
            f"year_since_{self.trend_origin}",
        ]

    @property
    def warmup_years(self) -> int:
        """The number of years at the start of the panel with incomplete lags."""
        return max(self.lags)


FEATURES = FeatureSpec()


def add_lags(
    panel: DataFrame, indicators: Sequence[str], lags: Sequence[int]
) -> DataFrame:
    """Add ``<indicator>_lag<n>``, the place's value n years earlier. The panel must be dense."""
    lag_cols = (
        apply_template(
            indicators, f"lag({{c}}, {n}) OVER ({SERIES_WINDOW})", f"{{}}_lag{n}"
        )
        for n in lags
    )
    return panel.select("*", *(column for columns in lag_cols for column in columns))


def add_rate_of_change(lagged: DataFrame, indicators: Sequence[str]) -> DataFrame:
    """Add ``<indicator>_roc``, the change relative to ``<indicator>_lag1``, or 0 where that is undefined."""
    rate_exprs = {}
    for name in indicators:
        current = quoted(name)
        previous = quoted(f"{name}_lag1")
        rate_exprs[f"{name}_roc"] = (
            f"coalesce(try_divide({current} - {previous}, {previous}), 0D)"
        )
    return lagged.select("*", *aliased_columns(rate_exprs))


def add_interactions(
    panel: DataFrame, pairs: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Add one interaction column per entry in ``pairs``, as the product of its two columns."""
    return panel.select(
        "*",
        *aliased_columns(
            {name: f"{quoted(a)} * {quoted(b)}" for name, (a, b) in pairs.items()}
        ),
    )


def add_trend(panel: DataFrame, origin: int) -> DataFrame:
    """Add the number of years since ``origin``."""
    return panel.withColumn(f"year_since_{origin}", F.col("year") - origin)


def drop_warmup(lagged: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Drop rows where the first indicator's longest lag is null: a place's warm-up years, or all of its rows."""
    return lagged.filter(
        F.col(quoted(f"{spec.indicators[0]}_lag{spec.warmup_years}")).isNotNull()
    )


def derive_features(
    panel: DataFrame, spec: FeatureSpec = FEATURES, keep: Sequence[str] = ()
) -> DataFrame:
    """Derive features from a dense, imputed panel, returning the keys, the features and then the ``keep`` columns."""
    return (
        add_lags(panel, spec.indicators, spec.lags)
        .transform(drop_warmup, spec)
        .transform(add_rate_of_change, spec.rates)
        .transform(add_interactions, spec.interactions)
        .transform(add_trend, spec.trend_origin)
        .selectExpr(*map(quoted, [*KEYS, *spec.names, *keep]))
    )


def pack_indicators(
    df: DataFrame, spec: FeatureSpec = FEATURES, prefix: str = ""
) -> DataFrame:
    """Narrow a wide table for display by replacing each feature block with one array column in the same position."""
    select_exprs = {name: quoted(name) for name in df.columns}
    for block, features in spec.blocks.items():
        first, *rest = block_cols = [prefix + name for name in features]
        select_exprs[first] = (
            f"array({', '.join(map(quoted, block_cols))}) AS {quoted(prefix + block)}"
        )
        for name in rest:
            del select_exprs[name]
    return df.selectExpr(*select_exprs.values())


def build_dummy_levels(places: DataFrame, prefix: str = DUMMY_PREFIX) -> DataFrame:
    """Assign each of the distinct ``places`` a zero-based index in ``geo`` order, as its one-hot encoding level."""
    return rank_rows(places, [F.asc("geo")], total="dummy_count").select(
        "geo",
        (F.col("rank") - 1).alias("dummy_index"),
        "dummy_count",
        F.concat(F.lit(prefix), "geo").alias("dummy_name"),
    )


def one_hot_encode(levels: DataFrame) -> DataFrame:
    """Encode each place as a sparse MLlib vector, ``dummies``, whose storage doesn't grow with the number of levels."""
    # No built-in function creates a sparse vector, but the JSON reader can build one from its underlying struct.
    struct_sql = "named_struct('type', 0, 'size', int(dummy_count), 'indices', array(dummy_index), 'values', array(1D))"
    vectors = F.from_json(
        F.expr(f"to_json(array({struct_sql}))"),
        ArrayType(VectorUDT()),
        {"mode": "FAILFAST"},
    )
    return levels.select("geo", vectors[0].alias("dummies"))

"""Run configuration, validated on construction."""

from __future__ import annotations

import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field, fields, is_dataclass, replace
from typing import Any, ClassVar

from placegauge.schemas import CatalogEntry

# Weight of each pillar in the index.
PILLAR_WEIGHTS = {
    "health": 0.30,
    "economy": 0.25,
    "education": 0.15,
    "environment": 0.20,
    "safety_infra": 0.10,
}

# What-if weights to compare with the baseline index. Pillars omitted from a scenario have weight 0.
SCENARIOS = {
    "equal": dict.fromkeys(PILLAR_WEIGHTS, 1.0),
    "green": {"environment": 1.0},
    "zero": {},
}

LATEST_SUPPORTED_YEAR = 2030


def _validate(condition: bool, message: str) -> None:
    if not condition:
        raise ValueError(message)


@dataclass(frozen=True)
class PanelGrid:
    """Valid panel keys: fixed-length place codes and an inclusive year range."""

    first_year: int = 2000
    last_year: int = 2024
    code_length: int = 6

    def __post_init__(self) -> None:
        _validate(
            self.first_year < self.last_year <= LATEST_SUPPORTED_YEAR,
            f"years must rise and end by {LATEST_SUPPORTED_YEAR}, got {self.first_year}-{self.last_year}",
        )
        _validate(self.code_length > 0, "code_length must be positive")


@dataclass(frozen=True)
class TrainingConfig:
    """Settings for the temporal train/test split, model fitting and acceptance thresholds.

    With validation years, boosting stops early after ``patience`` trees without improvement. Trees whose learning
    rates sum to ``stage_rate`` share the data passes that find their splits; at 0, each tree uses its own passes.
    ``place_effects`` adds the place as a feature of every model, regularized by the ridge penalty ``place_penalty``.
    """

    train_end: int = 2019
    test_start: int = 2020
    folds: int = 5
    stack_below_r2: float = 0.85
    accept_from_r2: float = 0.70
    overfit_ratio: float = 1.2
    seed: int = 42
    patience: int = 50
    stage_rate: float = 1.0
    place_effects: bool = False
    place_penalty: float = 1.0

    def __post_init__(self) -> None:
        _validate(
            self.train_end < self.test_start,
            "test years must follow the training years",
        )
        _validate(
            self.folds > 0 and self.patience > 0, "folds and patience must be positive"
        )
        _validate(
            self.stage_rate >= 0 and self.place_penalty >= 0,
            "stage_rate and place_penalty must not be negative",
        )


@dataclass(frozen=True)
class BoostingConfig:
    """Hyperparameters for gradient-boosted regression trees.

    A leaf's residual sum is soft-thresholded by ``l1_penalty``, then divided by its row count plus ``l2_penalty``.
    """

    name: ClassVar[str] = "boosting"

    trees: int = 15
    max_depth: int = 4
    learning_rate: float = 0.3
    row_share: float = 1.0
    feature_share: float = 0.7
    min_leaf_rows: int = 2
    l1_penalty: float = 0.0
    l2_penalty: float = 0.0

    def __post_init__(self) -> None:
        _validate(
            min(self.trees, self.max_depth, self.learning_rate) > 0,
            "trees, depth and rate must be positive",
        )
        _validate(
            all(0 < fraction <= 1 for fraction in (self.row_share, self.feature_share)),
            "shares must lie in (0, 1]",
        )
        _validate(
            min(self.l1_penalty, self.l2_penalty) >= 0, "penalties must not be negative"
        )


@dataclass(frozen=True)
class ForestSettings:
    """Random forest regression hyperparameters. Nodes with fewer than ``min_split_rows`` sampled rows aren't split."""

    name: ClassVar[str] = "forest"

    trees: int = 20
    max_depth: int = 7
    min_leaf_rows: int = 2
    max_features: str = "sqrt"
    min_split_rows: int = 2

    def __post_init__(self) -> None:
        _validate(
            min(self.trees, self.max_depth, self.min_leaf_rows) > 0,
            "trees, depth and leaf rows must be positive",
        )
        _validate(self.min_split_rows > 1, "a split needs at least two rows")


@dataclass(frozen=True)
class TuningSettings:
    """Trial counts and search space for hyperparameter tuning. All ranges are inclusive."""

    boosting_trials: int = 100
    boosting_trees: tuple[int, int] = (100, 1000)
    forest_trials: int = 50
    forest_trees: tuple[int, int] = (100, 500)
    boosting_depth: tuple[int, int] = (2, 8)
    boosting_leaf_rows: tuple[int, int] = (1, 10)
    learning_rate: tuple[float, float] = (0.01, 0.3)
    row_share: tuple[float, float] = (0.5, 1.0)
    feature_share: tuple[float, float] = (0.5, 1.0)
    forest_depth: tuple[int, int] = (3, 15)
    forest_leaf_rows: tuple[int, int] = (1, 10)
    max_features: tuple[str, ...] = ("sqrt", "log2", "0.5", "0.8")
    l1_penalty: tuple[float, float] = (1e-5, 10.0)
    l2_penalty: tuple[float, float] = (1e-5, 10.0)
    forest_split_rows: tuple[int, int] = (2, 20)

    def __post_init__(self) -> None:
        _validate(
            min(self.boosting_trials, self.forest_trials) > 0,
            "a search needs at least one trial",
        )
        _validate(bool(self.max_features), "max_features needs at least one choice")
        _validate(min(self.forest_split_rows) > 1, "a split needs at least two rows")
        for name, bounds in vars(self).items():
            if isinstance(bounds, tuple) and name != "max_features":
                _validate(
                    len(bounds) == 2 and 0 < bounds[0] <= bounds[1],
                    f"{name} is not a positive range: {bounds}",
                )


@dataclass(frozen=True)
class ForecastSettings:
    """Settings for fitting, backtesting and extrapolating score trends, and for their uncertainty intervals."""

    min_rows: int = 4
    quadratic_from_rows: int = 8
    holdout_start: int = 2022
    horizon: int = 5
    resamples: int = 200
    level: float = 0.95
    seed: int = 42

    def __post_init__(self) -> None:
        _validate(
            self.min_rows > 1 and self.quadratic_from_rows > 2,
            "too few rows to determine a trend",
        )
        _validate(
            self.horizon > 0 and self.resamples > 0,
            "horizon and resamples must be positive",
        )
        _validate(0 < self.level < 1, "level must lie between 0 and 1")


@dataclass(frozen=True)
class ViewSettings:
    """Dashboard display options. These do not affect stored data.

    If ``weights`` is set, scores are recomputed from the pillars; only the weight ratios matter. ``years`` is the
    inclusive range to display, and 'latest' refers to its last year.
    """

    weights: Mapping[str, float] | None = None
    years: tuple[int, int] | None = None
    persona: str = "digital_nomad"

    def __post_init__(self) -> None:
        _validate(
            all(weight >= 0 for weight in (self.weights or {}).values()),
            "weights must not be negative",
        )


@dataclass(frozen=True)
class ProvenanceSettings:
    """Provenance metadata for routes and proxy values that are modelled rather than observed."""

    visa_friction: str = "Not assessed"
    data_source: str = "Modelled from mode and duration"
    updated_at: str = "Not dated"


@dataclass(frozen=True)
class Settings:
    """Top-level configuration for a run.

    ``scope`` limits ingestion to the listed places. ``min_years`` is the minimum coverage for a place to be ingested,
    and ``min_places`` is the minimum feature table size for training. ``expected_leaders`` lists the places that may
    top the index without triggering a warning. ``files_per_batch`` caps the number of files per micro-batch.

    ``results_dir`` points to a store or to one of its runs. When set, query jobs reuse any panel, scores, features,
    model and attributions stored there instead of recomputing them from the input tables.
    ``responses_dir`` is a directory of downloaded responses to ingest instead of the ``api_pages`` table.
    ``added_indicators`` holds extra indicator catalog entries. ``boosting`` and ``forest`` are the hyperparameters
    used until the models have been tuned.
    """

    grid: PanelGrid = PanelGrid()
    training: TrainingConfig = TrainingConfig()
    boosting: BoostingConfig = BoostingConfig()
    forest: ForestSettings = ForestSettings()
    search: TuningSettings = TuningSettings()
    forecast: ForecastSettings = ForecastSettings()
    view: ViewSettings = ViewSettings()
    provenance: ProvenanceSettings = ProvenanceSettings()
    weights: Mapping[str, float] = field(default_factory=PILLAR_WEIGHTS.copy)
    scenarios: Mapping[str, Mapping[str, float]] = field(default_factory=SCENARIOS.copy)
    scope: tuple[str, ...] | None = None
    min_years: int = 5
    min_places: int = 50
    expected_leaders: tuple[str, ...] = ()
    files_per_batch: int = 1000
    results_dir: str | None = None
    responses_dir: str | None = None
    added_indicators: tuple[CatalogEntry, ...] = ()

    def __post_init__(self) -> None:
        total = sum(self.weights.values())
        _validate(abs(total - 1) < 1e-6, f"pillar weights must sum to 1, got {total:g}")
        _validate(
            min(self.weights.values()) >= 0, "pillar weights must not be negative"
        )
        _validate(
            set(self.view.weights or ()) <= set(self.weights),
            "the view weighs a pillar that the index lacks",
        )

    @classmethod
    def from_file(cls, path: str) -> Settings:
        """Load settings from a TOML file whose keys and tables match the field names. Omitted fields use defaults."""
        with open(path, "rb") as file:
            return _apply_overrides(cls(), tomllib.load(file))


def _apply_overrides(section: Any, overrides: Mapping[str, Any]) -> Any:
    unknown_keys = set(overrides) - {
        section_field.name for section_field in fields(section)
    }
    _validate(not unknown_keys, f"unknown settings: {', '.join(sorted(unknown_keys))}")
    changes = {}
    for name, value in overrides.items():
        if is_dataclass(getattr(section, name)):
            changes[name] = _apply_overrides(getattr(section, name), value)
        elif name == "added_indicators":
            changes[name] = tuple(CatalogEntry(**entry) for entry in value)
        else:
            changes[name] = tuple(value) if isinstance(value, list) else value
    return replace(section, **changes)


DEFAULT_SETTINGS = Settings()

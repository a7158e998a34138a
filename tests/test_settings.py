"""Tests for validating settings on construction and loading them from a file."""

from pathlib import Path

import pytest

from placegauge.settings import (
    DEFAULT_SETTINGS,
    ForecastSettings,
    PanelGrid,
    TuningSettings,
    Settings,
    TrainingConfig,
)


@pytest.mark.parametrize(
    ("section", "values"),
    [
        (Settings, {"weights": {"health": 0.5, "economy": 0.4}}),
        (Settings, {"weights": {"health": 1.5, "economy": -0.5}}),
        (PanelGrid, {"first_year": 2024, "last_year": 2024}),
        (PanelGrid, {"last_year": 2031}),
        (TrainingConfig, {"train_end": 2020, "test_start": 2020}),
        (TuningSettings, {"forest_trees": (10, 5)}),
        (TuningSettings, {"learning_rate": (0, 0.1)}),
        (ForecastSettings, {"horizon": 0}),
        (ForecastSettings, {"level": 95}),
    ],
)
def test_rejects_invalid_settings(section, values):
    with pytest.raises(ValueError):
        section(**values)


def test_file_overrides_only_specified_settings(tmp_path):
    path = tmp_path / "settings.toml"
    path.write_text('scope = ["NOR", "SGP"]\n[grid]\ncode_length = 3\n')
    assert Settings.from_file(str(path)) == Settings(
        scope=("NOR", "SGP"), grid=PanelGrid(code_length=3)
    )


def test_unknown_setting_is_reported_in_error(tmp_path):
    path = tmp_path / "settings.toml"
    path.write_text("[grid]\nlast_yaer = 2025\n")
    with pytest.raises(ValueError, match="last_yaer"):
        Settings.from_file(str(path))


def test_example_file_matches_defaults():
    example = Settings.from_file(
        str(Path(__file__).parents[1] / "settings.example.toml")
    )
    assert example == DEFAULT_SETTINGS

"""Tests for CLI argument parsing and per-job options."""

from datetime import UTC, datetime

import pytest

from placegauge.cli import build_parser, main


def test_loads_settings_from_file(spark, data_dir, tmp_path, capsys):
    (tmp_path / "settings.toml").write_text("[grid]\ncode_length = 2\n")
    main(
        [
            "collect_geo_registry",
            data_dir,
            "--settings",
            str(tmp_path / "settings.toml"),
        ]
    )
    codes = [
        line.split("|")[1].strip()
        for line in capsys.readouterr().out.splitlines()
        if "|" in line
    ]
    assert codes[0] == "geo" and {len(code) for code in codes[1:]} <= {2}


def test_naive_timestamp_defaults_to_utc():
    arguments = [
        "refresh_features_since",
        "in",
        "--out-dir",
        "out",
        "--since",
        "2025-12-01",
    ]
    assert build_parser().parse_args(arguments).since == datetime(
        2025, 12, 1, tzinfo=UTC
    )


@pytest.mark.parametrize("arguments", [["refresh_features_since", "in"]])
def test_rejects_missing_required_options(arguments):
    with pytest.raises(SystemExit):
        build_parser().parse_args(arguments)

"""Tests for the end-to-end collection job and the jobs that load, upsert and validate extracts."""

import pytest
from py4j.protocol import Py4JJavaError

from placegauge.operators.panel import filter_coverage
from placegauge.operators.quality import QualityError
from placegauge.plans import extracts
from placegauge.plans.collection import (
    COLLECTED_SCHEMAS,
    collect_all_sources,
    collected_table_name,
)
from placegauge.plans.collection_sql import (
    COLLECTED_DEV,
    COLLECTED_TABLES,
    INDICATOR_RECORDS,
)
from placegauge.plans.extracts_sql import REVISED_SOURCE
from placegauge.schemas import DEV_INDICATORS, EXTRACTS, HEALTH_INDICATORS
from placegauge.settings import Settings
from placegauge.storage.tables import create_small_df
from tests.helpers import (
    make_arrow_input,
    assert_matches_sql,
    write_input_dir,
    query,
    collect_sorted_rows,
)


def test_failed_sources_are_empty_and_rerun_retries_only_them(
    spark, data_dir, store, tmp_path
):
    no_workbooks_dir = write_input_dir(tmp_path / "in", data_dir, sheet_rows=None)
    counts = dict(
        collect_sorted_rows(
            collect_all_sources(spark, no_workbooks_dir, store.root),
            "source",
            "row_count",
        )
    )
    assert (
        counts["hdi"]
        == counts["epi"]
        == 0
        < min(counts["dev"], counts["names"], counts["health"])
    )
    original_dev_path = store.path(collected_table_name("dev"))

    assert_matches_sql(
        collect_all_sources(spark, data_dir, store.root), data_dir, COLLECTED_TABLES
    )
    assert store.path(collected_table_name("dev")) == original_dev_path
    for source, schema in COLLECTED_SCHEMAS.items():
        assert (
            store.read(collected_table_name(source)).dtypes
            == create_small_df(spark, [], schema).dtypes
        )
    valid_count = query(
        data_dir, f"SELECT * FROM ({INDICATOR_RECORDS}) WHERE status = 'ok'"
    ).num_rows
    assert sum(store.notes("collected_dev_records").values()) == valid_count

    geo = query(data_dir, COLLECTED_DEV)["geo"][0].as_py()
    forced_df = collect_all_sources(
        spark, data_dir, store.root, Settings(scope=(geo,)), force=True
    )
    assert max(row.places for row in forced_df.collect()) == 1


def test_coverage_filter_uses_most_complete_indicator(spark):
    rows = [("KEPT", year, 1.0, None) for year in range(5)]
    rows += [
        ("LOST", year, 1.0 if year else None, 1.0 if year < 4 else None)
        for year in range(5)
    ]
    panel_df = create_small_df(spark, rows, "geo string, year int, a double, b double")
    assert (
        collect_sorted_rows(filter_coverage(panel_df, ["a", "b"], 5), "geo")
        == [("KEPT",)] * 5
    )


def test_upsert_source_revisions_is_idempotent(spark, data_dir, store):
    extracts.upsert_source_revisions(spark, data_dir, store.root)
    rerun_df = extracts.upsert_source_revisions(spark, data_dir, store.root)
    assert_matches_sql(rerun_df, data_dir, REVISED_SOURCE)


def test_csv_load_casts_types_and_counts_dropped_rows(spark, store, tmp_path):
    # The malformed fields are synthetic test data.
    lines = [
        " AAAAAA ,2020,0.30000000000000004",
        '"",1850.0,NaN',
        '"B,B", 2021 ,0.7d',
        "CCCCCC,2022,-Infinity",
        "CCCCCC,2022,-Infinity",
        "DDDDDD,2020.5,1",
        "DDDDDD,,1",
    ]
    padding = "," * (len(DEV_INDICATORS) - 1)
    header = ",".join(["geo", "year", *DEV_INDICATORS])
    (tmp_path / "extract.csv").write_text(
        "\r\n".join([header, *(line + padding for line in lines)])
    )
    missing_paths = [str(tmp_path / "absent")]
    loaded_df = extracts.load_csv_delivery(
        spark, str(tmp_path / "extract.csv"), store.root, missing_paths
    )
    assert collect_sorted_rows(loaded_df, "geo", "year", "life_expectancy") == [
        (" AAAAAA ", 2020, 0.30000000000000004),
        ("B,B", 2021, None),
        ("CCCCCC", 2022, None),
        ("CCCCCC", 2022, None),
        (None, 1850, None),
    ]
    assert store.notes("loaded_dev_indicators_report")["dropped_for_year"] == 2


def test_csv_header_must_match_extract_schema(spark, store, tmp_path):
    path = tmp_path / "health.csv"
    path.write_text(
        ",".join(["geo", "year", *HEALTH_INDICATORS]) + "\nAAAAAA,2020,1,2,3\n"
    )
    loaded_df = extracts.load_csv_delivery(
        spark, str(path), store.root, extract="health_indicators"
    )
    assert collect_sorted_rows(loaded_df) == [("AAAAAA", 2020, 1.0, 2.0, 3.0)]
    with pytest.raises(Py4JJavaError, match="header"):
        extracts.load_csv_delivery(spark, str(path), store.root)


def test_raw_source_validation_checks_rows_tables_and_columns(
    spark, data_dir, tmp_path
):
    inputs = {name: [{"geo": "AAAAAA", "year": 2020}] for name in EXTRACTS}
    assert extracts.build_raw_source_report(
        spark, write_input_dir(tmp_path / "clean", **inputs, geo_names=[])
    ).passed

    inputs["health_indicators"] = make_arrow_input(
        "health_indicators", []
    ).drop_columns("tb_incidence_per_100k")
    report = extracts.build_raw_source_report(
        spark, write_input_dir(tmp_path / "partial", **inputs)
    )
    assert report.problems == [
        "health_indicators lacks the column tb_incidence_per_100k",
        "geo_names is missing",
    ]
    assert collect_sorted_rows(report.checks, "passed") == [(True,)] * 9

    with pytest.raises(QualityError, match="geo_length"):
        extracts.validate_raw_sources(spark, data_dir, strict=True)


def test_approx_summary_matches_exact_within_tolerance(spark, larger_data_dir):
    summaries = {
        row.indicator: row
        for row in extracts.approx_source_summary(spark, larger_data_dir).collect()
    }
    assert len(summaries) == 21
    for table, indicators in EXTRACTS.items():
        for name in indicators:
            predicate = (
                f"length(geo) = 6 AND year BETWEEN 2000 AND 2024 AND isfinite({name})"
            )
            rows = query(
                larger_data_dir, f"SELECT geo, {name} FROM {table} WHERE {predicate}"
            )
            values = rows[name].to_numpy()
            summary = summaries[name]
            assert summary.value_count == len(values)
            assert summary.approx_places == pytest.approx(
                len(rows["geo"].unique()), rel=0.03
            )
            for probability, quartile in (
                (0.25, summary.q25),
                (0.5, summary.q50),
                (0.75, summary.q75),
            ):
                assert quartile in values
                assert (
                    (values < quartile).mean() - 0.005
                    <= probability
                    <= (values <= quartile).mean() + 0.005
                )

"""Tests that chained-equation imputation on Gram matrices matches a row-level reference implementation."""

import numpy as np
import pandas as pd
import pytest
from placegauge.plans.panel import impute_any_panel, impute_panel
from placegauge.plans.panel_sql import CELL_ORIGINS, FILLED_PANEL
from tests.helpers import assert_matches_sql


def reference_bayesian_ridge(x_train, y_train, x_new):
    """Fit Bayesian ridge regression using explicit matrix inversion and return predictions for `x_new`."""
    x = x_train - x_train.mean(axis=0)
    y = y_train - y_train.mean()
    noise_precision = 1 / y.var()
    prior_precision = 1.0
    weights = np.inf
    for _ in range(300):
        covariance = np.linalg.inv(
            prior_precision * np.eye(x.shape[1]) + noise_precision * x.T @ x
        )
        previous_weights = weights
        weights = noise_precision * covariance @ x.T @ y
        if np.abs(weights - previous_weights).sum() < 1e-3:
            break
        effective_dof = x.shape[1] - prior_precision * np.trace(covariance)
        prior_precision = (effective_dof + 2e-6) / (weights @ weights + 2e-6)
        noise_precision = (len(y) - effective_dof + 2e-6) / (
            np.square(y - x @ weights).sum() + 2e-6
        )
    return (x_new - x_train.mean(axis=0)) @ weights + y_train.mean()


def reference_chained_imputation(values, max_iter):
    missing_mask = np.isnan(values)
    imputed = np.where(missing_mask, np.nanmean(values, axis=0), values)
    for _ in range(max_iter):
        previous = imputed.copy()
        for column in np.argsort(missing_mask.sum(axis=0), kind="stable"):
            is_missing = missing_mask[:, column]
            predictors = np.delete(imputed, column, axis=1)
            imputed[is_missing, column] = reference_bayesian_ridge(
                predictors[~is_missing],
                imputed[~is_missing, column],
                predictors[is_missing],
            )
        if np.abs(imputed - previous).sum(axis=1).max() < 1e-3 * np.nanmax(
            np.abs(values)
        ):
            break
    return imputed


def generate_correlated_data(scales):
    rng = np.random.default_rng(1)
    values = (
        rng.normal(size=(300, 1)) + rng.normal(0, 0.4, (300, len(scales))) + 3
    ) * scales
    values[:, 1:][rng.random((300, len(scales) - 1)) < [0.3, 0.1, 0.2]] = np.nan
    return values


def test_wide_panel_imputation_matches_reference(spark, store, tmp_path):
    rng = np.random.default_rng(3)
    values = rng.normal(size=(600, 3)) @ rng.normal(size=(3, 104)) + rng.normal(
        0, 0.3, (600, 104)
    )
    values[:, 0] += 2000
    values[rng.random(values.shape) < 0.04] = np.nan
    panel_pdf = (
        pd.DataFrame(values)
        .add_prefix("x.")
        .assign(geo=np.arange(600), year=2000, unknown="n/a")
    )
    panel_pdf.to_parquet(tmp_path / "panel")

    result_pdf = (
        impute_any_panel(spark, str(tmp_path / "panel"), store.root, signed=["x.70"])
        .orderBy("geo")
        .toPandas()
    )
    lower_bounds = np.where(np.arange(104) == 70, -np.inf, 0)
    known = np.stack(result_pdf.known_values)
    imputed = np.stack(result_pdf.imputed_values)
    np.testing.assert_array_equal(
        known[:, :-1].astype(float), values.clip(lower_bounds)
    )
    np.testing.assert_allclose(
        imputed[:, :-1].astype(float),
        reference_chained_imputation(values, 10).clip(lower_bounds),
        atol=1e-6,
    )
    np.testing.assert_array_equal(
        result_pdf.estimated_cells, np.isnan(values).sum(axis=1)
    )
    assert pd.isna(imputed[:, -1]).all() and set(panel_pdf) <= set(
        store.read("imputed_panel").columns
    )


def test_impute_panel_fills_every_cell_and_records_origin(spark, data_dir, store):
    cells_df = impute_panel(spark, data_dir, store.root)
    assert_matches_sql(cells_df.drop("value"), data_dir, CELL_ORIGINS)
    assert cells_df.where(
        "value IS NULL OR isnan(value) OR value != known_value"
    ).isEmpty()
    assert cells_df.where(
        "value < 0 AND indicator != 'co2_emissions_per_capita'"
    ).isEmpty()
    assert not cells_df.where("origin = 'estimated'").isEmpty()

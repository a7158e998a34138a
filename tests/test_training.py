"""Tests for cross-validation folds, metrics, tuning and model selection, evaluated on held-out years."""

from dataclasses import replace

import numpy as np
import pyarrow.compute as pc
import pytest
from placegauge.models.examples import expanding_folds
from placegauge.models.fitted import Model
from placegauge.plans import training
from placegauge.plans.features import load_feature_rows
from placegauge.plans.training_sql import FOLD_AUDIT, TRAINING_MATRIX
from placegauge.schemas import KEYS
from placegauge.storage.tables import create_small_df
from tests.helpers import (
    assert_matches_sql,
    write_input_dir,
    make_input_df,
    collect_sorted_rows,
    read_sample_table,
)

EXAMPLES_SQL = f"SELECT geo, year, split, label FROM ({TRAINING_MATRIX})"


def r_squared(pdf):
    return 1 - np.mean((pdf.label - pdf.prediction) ** 2) / np.var(pdf.label)


def test_expanding_folds_validate_on_equal_windows_of_latest_years():
    folds = expanding_folds(range(2002, 2020), 5)
    assert [(max(fold.train_years), *fold.valid_years) for fold in folds] == [
        (year - 1, year, year + 1, year + 2) for year in range(2005, 2020, 3)
    ]
    assert expanding_folds([2019, 2002, 2004, 2008, 2016], 2) == [
        ([2002, 2004, 2008], [2016]),
        ([2002, 2004, 2008, 2016], [2019]),
    ]
    assert expanding_folds(range(2015, 2020), 5) == []


@pytest.mark.parametrize(
    "fit", [training.fit_boosted_trees, training.fit_random_forest]
)
def test_model_predicts_held_out_years_without_label_leakage(
    spark, data_dir, tmp_path, fit
):
    predictions_df = fit(spark, data_dir)
    assert_matches_sql(predictions_df.drop("prediction"), data_dir, EXAMPLES_SQL)
    assert (
        r_squared(predictions_df.where("split = 'test'").toArrow().to_pandas()) >= 0.70
    )

    labels = read_sample_table(data_dir, "score_labels")
    scores = labels["target_score"]
    flipped_scores = pc.if_else(
        pc.greater_equal(labels["year"], 2020), pc.subtract(100, scores), scores
    )
    flipped_dir = write_input_dir(
        tmp_path,
        data_dir,
        score_labels=labels.set_column(2, "target_score", flipped_scores),
    )
    assert collect_sorted_rows(
        fit(spark, flipped_dir), *KEYS, "prediction"
    ) == collect_sorted_rows(predictions_df, *KEYS, "prediction")


def direction_accuracy(pdf):
    deltas = np.diff(pdf.sort_values(["year", "geo"])[["label", "prediction"]], axis=0)
    return np.mean(np.equal(*np.where(np.abs(deltas) < 1e-9, 0, np.sign(deltas)).T))


def test_place_effects_match_ridge_on_dummies_at_high_cardinality(spark, store):
    leaf = {
        "node_id": 0,
        "tree_no": 0,
        "is_leaf": True,
        "left_id": 0,
        "right_id": 0,
        "leaf_value": 50,
        "cover": 1,
    }
    constant_model = Model.single(
        "flat", [], make_input_df(spark, "model_nodes", [leaf])
    )
    train_df = spark.range(60_000).selectExpr(
        "int(sqrt(id * 150)) AS place", "int(id) AS year"
    )
    train_df = train_df.selectExpr(
        "string(place) AS geo",
        "year",
        "50 + place % 7 + hash(year) / 2D / 2147483648 AS label",
    )
    constant_model.with_effects(
        constant_model.predict(train_df, train_df.columns), penalty=1.0
    ).save(store, "model")
    model = Model.load(store, "model")
    effects_pdf = model.effects.toPandas()
    assert (
        len(effects_pdf) > 2900
        and np.corrcoef(effects_pdf.geo.astype(int) % 7, effects_pdf.place_effect)[0, 1]
        > 0.97
    )

    sample_pdf = train_df.where("year < 300").toPandas()
    sample_pdf = sample_pdf[sample_pdf.geo != sample_pdf.geo.iloc[-1]]
    dummies = sample_pdf.geo.to_numpy()[:, None] == sample_pdf.geo.unique().astype(
        object
    )
    regularized_gram = 1.0 * dummies.T @ dummies + np.eye(dummies.shape[1])
    expected_effects = dummies @ np.linalg.solve(
        regularized_gram, dummies.T @ (sample_pdf.label.to_numpy() - 50)
    )
    inference_df = create_small_df(
        spark,
        [*zip(sample_pdf.geo, sample_pdf.year, strict=True), ("new", 999)],
        "geo string, year int",
    )
    np.testing.assert_allclose(
        model.predict(inference_df).orderBy("year").toPandas().prediction - 50,
        [*expected_effects, 0],
        atol=1e-9,
    )
    np.testing.assert_allclose(
        model.explain(inference_df).orderBy("year").toPandas().shap_place,
        [*expected_effects, 0],
        atol=1e-9,
    )

"""Training jobs for models of the published scores: training data, folds, tuning, fitting and model selection.

Labels are derived from the same year's indicators, and missing values are imputed using later years too. A high
R-squared therefore shows that a model reproduces the scoring function; it does not measure forecasting skill.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placegauge.jobs import job
from placegauge.models.boosting import boost
from placegauge.models.examples import (
    FOLD_AUDIT_SCHEMA,
    LABELLED_COLUMNS,
    TrainingSet,
    audit_folds,
    expanding_folds,
    build_training_matrix,
    training_rows_per_year,
    prepare_training_set,
)
from placegauge.models.fitted import Model, predict_models
from placegauge.models.forests import fit_forest
from placegauge.models.learners import Learner, stored_learners, stored_settings
from placegauge.models.metrics import pooled_direction_accuracy
from placegauge.models.releases import SELECTED_MODEL, register_model
from placegauge.models.training import (
    fit_each,
    fit_stack,
    train_and_select,
    with_place_input,
)
from placegauge.models.tuning import cross_validate, tune_boosting, tune_forest
from placegauge.operators.features import derive_features, pack_indicators
from placegauge.operators.panel import union_by_name
from placegauge.plans.features import (
    FEATURE_TABLE,
    load_feature_rows,
    resolve_feature_spec,
)
from placegauge.plans.index import load_published_scores
from placegauge.plans.panel import filled_panel
from placegauge.schemas import KEYS
from placegauge.session import run_concurrently
from placegauge.settings import DEFAULT_SETTINGS, Settings
from placegauge.sources.inputs import read_extracts
from placegauge.storage.scratch import materialize, materialized
from placegauge.storage.store import Store, get_store_if_current
from placegauge.storage.tables import create_small_df


def build_labelled_features(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    """Return all feature rows with their published ``target_score``, which is null for unlabelled rows.

    When the panel is built from the extracts, the labels are included as an additional source. Joining them
    afterwards would shuffle the wide rows again.
    """
    store = get_store_if_current(spark, settings.results_dir, FEATURE_TABLE)
    if store and "target_score" in (stored_df := store.read(FEATURE_TABLE)).columns:
        return stored_df
    labels_df = load_published_scores(spark, data_dir, settings)
    if settings.results_dir:
        return load_feature_rows(spark, data_dir, settings).join(
            labels_df, list(KEYS), "left"
        )
    sources = {**read_extracts(spark, data_dir), "labels": labels_df}
    return derive_features(filled_panel(sources, settings.grid), keep=["target_score"])


def labelled_matrix(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    """Build the training matrix from the feature rows that have a published score."""
    feature_names = resolve_feature_spec(spark, settings.results_dir).names
    return build_training_matrix(
        build_labelled_features(spark, data_dir, settings),
        feature_names,
        settings.training,
    )


def _build_training_set(
    spark: SparkSession, data_dir: str, settings: Settings
) -> TrainingSet:
    with materialized(
        labelled_matrix(spark, data_dir, settings).filter(F.col("split") == "train")
    ) as matrix_df:
        return prepare_training_set(matrix_df, settings.training)


def get_label_source(store: Store, settings: Settings) -> dict[str, str | None]:
    """Return model metadata recording the labels' ``results_dir``, where '.' denotes the model's own store."""
    source_dir = settings.results_dir
    is_in_store = source_dir and f"{source_dir}/".startswith(f"{store.home}/")
    return {
        "labels_from": (
            "." + source_dir.removeprefix(store.home) if is_in_store else source_dir
        )
    }


def restore_label_settings(
    store: Store, model_name: str, settings: Settings
) -> Settings:
    """Return settings that make ``labelled_matrix`` use the labels a stored model was trained on."""
    source_dir = store.notes(model_name).get("labels_from")
    is_in_store = source_dir and source_dir.partition("/")[0] == "."
    return replace(
        settings, results_dir=store.home + source_dir[1:] if is_in_store else source_dir
    )


def store_selected_model(
    store: Store,
    matrix_df: DataFrame,
    settings: Settings,
    training_set: TrainingSet | None = None,
) -> DataFrame:
    """Train on a materialized matrix, replace the selected model, record the run, and return all metrics.

    Pass ``training_set`` to reuse an existing ``prepare_training_set`` result for the matrix.
    """
    learners = stored_learners(store, settings)
    metadata = get_label_source(store, settings)
    model, metrics_df = train_and_select(
        matrix_df,
        training_set or prepare_training_set(matrix_df, settings.training),
        learners,
    )
    register_model(
        store,
        SELECTED_MODEL,
        model,
        metrics_df.filter("selected"),
        settings.training,
        learners,
        **metadata,
    )
    return metrics_df


@job
def split_training_matrix(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Split the labelled rows into training and test sets by year, and save the feature order."""
    Store(spark, out_dir).report(
        "training_features",
        features=resolve_feature_spec(spark, settings.results_dir).names,
    )
    return pack_indicators(labelled_matrix(spark, data_dir, settings))


@job
def audit_expanding_folds(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report each fold's year ranges and row counts to verify that no future data leaks into training."""
    rows_per_year = training_rows_per_year(labelled_matrix(spark, data_dir, settings))
    folds = expanding_folds(list(rows_per_year), settings.training.folds)
    return create_small_df(spark, audit_folds(folds, rows_per_year), FOLD_AUDIT_SCHEMA)


@job
def cross_validate_forest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Refit a random forest on each fold and compare its error on later years with a mean baseline."""
    with _build_training_set(spark, data_dir, settings).cached() as training_set:
        return cross_validate(
            training_set, stored_settings(Store(spark, out_dir), settings.forest)
        )


@job
def tune_boosted_trees(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Tune the boosting hyperparameters on the last fold, save the best, and return the trials.

    The stored ``boosting_trials`` table also includes each trial's L1 and L2 penalties and early-stopping iteration.
    """
    with _build_training_set(spark, data_dir, settings).cached() as training_set:
        trials_df = tune_boosting(training_set, settings.search, Store(spark, out_dir))
    return trials_df.drop("l1_penalty", "l2_penalty", "best_tree", "last_tree")


@job
def tune_random_forest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Tune the random forest hyperparameters across all folds, save the best, and return the trials.

    The stored ``forest_trials`` table also includes each trial's best ``min_split_rows``.
    """
    with _build_training_set(spark, data_dir, settings).cached() as training_set:
        return tune_forest(training_set, settings.search, Store(spark, out_dir)).drop(
            "min_split_rows"
        )


def _fit_and_predict(
    store: Store,
    matrix_df: DataFrame,
    training_set: TrainingSet,
    learners: Sequence[Learner],
) -> DataFrame:
    """Fit and save one model per learner, then predict with the reloaded models to match what users will get."""
    (nodes_by_model,), training_settings = (
        fit_each([training_set], learners),
        training_set.training,
    )
    models = [
        Model.single(name, training_set.features, nodes_df)
        for name, nodes_df in nodes_by_model.items()
    ]
    if training_settings.place_effects:
        train_prediction_dfs = predict_models(
            models, matrix_df.filter(F.col("split") == "train"), LABELLED_COLUMNS
        )
        models = [
            with_place_input(model, df, training_settings)
            for model, df in zip(models, train_prediction_dfs, strict=True)
        ]
    for model in models:
        model.save(store, f"{model.name}_model")
    prediction_dfs = predict_models(
        [Model.load(store, f"{name}_model") for name in nodes_by_model],
        matrix_df,
        LABELLED_COLUMNS,
    )
    return union_by_name(
        df.withColumnRenamed(f"{name}_prediction", "tree_prediction").withColumn(
            "model", F.lit(name)
        )
        for name, df in zip(nodes_by_model, prediction_dfs, strict=True)
    )


def _fit_single_model(
    default_learner: Learner, store: Store, data_dir: str, settings: Settings
) -> DataFrame:
    matrix_df = materialize(labelled_matrix(store.spark, data_dir, settings))
    training_set = prepare_training_set(matrix_df, settings.training)
    return _fit_and_predict(
        store, matrix_df, training_set, [stored_settings(store, default_learner)]
    ).select(*LABELLED_COLUMNS, "prediction")


@job
def fit_boosted_trees(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Fit gradient-boosted trees on the training years, save the model, and predict every labelled row."""
    return _fit_single_model(
        settings.boosting, Store(spark, out_dir), data_dir, settings
    )


@job
def fit_random_forest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Fit a random forest on the training years, save the model, and predict every labelled row."""
    return _fit_single_model(settings.forest, Store(spark, out_dir), data_dir, settings)


@job
def fit_stacked_ensemble(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Stack both models with ridge regression, and return the out-of-fold predictions it used and test predictions."""
    learners = stored_learners(Store(spark, out_dir), settings)
    matrix_df = materialize(labelled_matrix(spark, data_dir, settings))
    with prepare_training_set(matrix_df, settings.training).cached() as training_set:
        model, out_of_fold_df = fit_stack(training_set, learners)
    blended_df = out_of_fold_df.withColumns(
        {"prediction": model.blend, "role": F.lit("blend")}
    )
    test_df = matrix_df.filter(F.col("split") == "test").withColumnRenamed(
        "split", "role"
    )
    return model.predict(test_df, [*KEYS, "role", "label"]).unionByName(blended_df)


@job
def train_and_select_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Fit both models, stacking them if they underperform; save the best, record the run, and return all metrics."""
    matrix_df = materialize(labelled_matrix(spark, data_dir, settings))
    return store_selected_model(Store(spark, out_dir), matrix_df, settings)


@job
def train_with_place_effects(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Fit and save both models with place effects, and decompose each prediction into tree and place components.

    ``direction_accuracy`` is computed per model and split, over consecutive rows ordered by year and place.
    """
    store = Store(spark, out_dir)
    matrix_df = materialize(labelled_matrix(spark, data_dir, settings))
    training_set = prepare_training_set(
        matrix_df, replace(settings.training, place_effects=True)
    )
    prediction_columns = "place_rows", "tree_prediction", "place_effect", "prediction"
    predictions_df = _fit_and_predict(
        store, matrix_df, training_set, stored_learners(store, settings)
    )
    results_df = materialize(
        predictions_df.select("model", *LABELLED_COLUMNS, *prediction_columns)
    )
    # Safe to broadcast: one row per model and split, so at most four rows.
    accuracy_df = F.broadcast(
        materialize(pooled_direction_accuracy(results_df, ["model", "split"]))
    )
    return results_df.join(accuracy_df, ["model", "split"]).select(
        *results_df.columns, "direction_accuracy"
    )


@job
def export_regularised_trees(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Fit regularised, early-stopped boosting and a pruned forest on the last fold, and return their tree nodes.

    Hyperparameters come from ``settings.boosting`` and ``settings.forest``. Each boosted tree includes the validation
    error after its iteration, and trees up to the lowest error are flagged as ``kept``. The kept trees are saved as
    ``boosting_model`` and ``forest_model``.
    """
    store = Store(spark, out_dir)
    with _build_training_set(spark, data_dir, settings).cached() as training_set:
        last_fold = training_set.require_folds()[-1]
        fit_boosting = partial(boost, training_set, settings.boosting, last_fold)
        boosting_fit, forest_nodes_df = run_concurrently(
            spark,
            [
                fit_boosting,
                partial(fit_forest, training_set.before(last_fold), settings.forest),
            ],
        )

    boosting_nodes_df = boosting_fit.nodes(spark)
    learning_rate = float(settings.boosting.learning_rate)
    eval_history = [
        (tree_no, learning_rate, rmse, tree_no <= boosting_fit.best_tree)
        for tree_no, rmse in enumerate(boosting_fit.errors)
    ]
    eval_history = create_small_df(
        spark,
        eval_history,
        "tree_no int, learning_rate double, valid_rmse double, kept boolean",
    )
    nodes_by_model = {
        "boosting": boosting_nodes_df.join(eval_history, "tree_no").select(
            *boosting_nodes_df.columns, *eval_history.columns[1:]
        ),
        "forest": forest_nodes_df.withColumn("kept", F.lit(True)),
    }
    for name, df in nodes_by_model.items():
        Model.single(
            name,
            training_set.features,
            df.filter("kept").select(*boosting_nodes_df.columns),
        ).save(store, f"{name}_model")
    return union_by_name(
        df.select(F.lit(name).alias("model"), "*")
        for name, df in nodes_by_model.items()
    )

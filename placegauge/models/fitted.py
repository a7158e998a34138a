"""A fitted model and its ordered features, with prediction, SHAP explanation and persistence."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placegauge.functions.templates import number, quoted
from placegauge.models.attribution import SHAP_PREFIX, tree_attributions
from placegauge.models.trees import (
    load_ensembles,
    predict_ensembles,
    predict_scores,
    sum_over_trees,
)
from placegauge.schemas import KEYS, SCHEMAS
from placegauge.storage.scratch import materialize
from placegauge.storage.store import Store
from placegauge.storage.tables import write_parquet

# The feature name that place effects are attributed to.
PLACE = "place"

_EFFECTS = "place_effects"
_EFFECTS_SCHEMA = "geo string, place_rows int, place_effect double"


def predict_members(
    df: DataFrame, members: Mapping[str, DataFrame], keep: Sequence[str]
) -> DataFrame:
    """Return the ``keep`` columns of a feature table and one ``<member>_prediction`` column per node table."""
    output_cols = [f"{name}_prediction" for name in members]
    if ensembles := load_ensembles(
        dict(zip(output_cols, members.values(), strict=True))
    ):
        return predict_ensembles(df, ensembles, keep)
    for output_col, nodes in zip(output_cols, members.values(), strict=True):
        keep_cols = (
            [*keep, *output_cols[:-1]] if output_col == output_cols[-1] else df.columns
        )
        df = sum_over_trees(df, nodes, predict_scores, keep_cols).withColumnRenamed(
            "predicted_score", output_col
        )
    return df


@dataclass(frozen=True)
class Model:
    """An intercept plus a weighted sum of tree models stored as node tables: a single model or a stacked ensemble.

    ``shares`` holds the member weights. The optional ``effects`` add one offset per place. They are also a
    DataFrame, so they scale to any number of places.
    """

    name: str
    features: Sequence[str]
    members: Mapping[str, DataFrame]
    shares: Mapping[str, float]
    intercept: float = 0.0
    effects: DataFrame | None = None

    @classmethod
    def single(cls, name: str, features: Sequence[str], nodes: DataFrame) -> Model:
        """Create a model with a single member of weight 1."""
        return cls(name, features, {name: nodes}, {name: 1.0})

    @property
    def blend(self) -> Column:
        """The intercept plus the weighted sum of the prediction columns from ``predict_members``."""
        terms = (
            f"{number(weight)} * {name}_prediction"
            for name, weight in self.shares.items()
        )
        return F.expr(" + ".join([number(self.intercept), *terms]))

    def with_effects(self, predictions: DataFrame, penalty: float) -> Model:
        """Return a copy with place effects, fitted on the ``predict_members`` output for labelled training rows.

        This is a ridge regression of the residuals on one dummy variable per place. Each row has only one place, so
        the coefficients can be solved independently: ``sum(residuals) / (row count + penalty)`` for each place.
        """
        effect = F.sum(F.col("label") - self.blend) / (F.count("*") + penalty)
        effects = predictions.groupBy("geo").agg(
            F.count("*").cast("int").alias("place_rows"), effect.alias("place_effect")
        )
        return replace(self, effects=materialize(effects))

    def _effects_of(self, df: DataFrame) -> DataFrame:
        return df.join(self.effects, "geo", "left").fillna(
            {"place_rows": 0, "place_effect": 0.0}
        )

    def complete(self, predictions: DataFrame) -> DataFrame:
        """Add ``prediction`` and any place effects to the ``predict_members`` output. An unseen place's effect is 0."""
        if self.effects is None:
            return predictions.withColumn("prediction", self.blend)
        return self._effects_of(predictions).withColumn(
            "prediction", self.blend + F.col("place_effect")
        )

    def predict(self, df: DataFrame, keep: Sequence[str] = KEYS) -> DataFrame:
        """Return the ``keep`` columns, which must include ``geo``, with member and final predictions."""
        return self.complete(predict_members(df, self.members, keep))

    def explain(self, df: DataFrame, keep: Sequence[str] = KEYS) -> DataFrame:
        """Compute ``tree_attributions`` for a feature table. A stacked model uses only its first (boosted) member.

        The place effect is additive, so it is reported directly as the attribution of the ``PLACE`` feature.
        """
        explain_fn = partial(tree_attributions, features=self.features)
        shap_df = sum_over_trees(
            df, next(iter(self.members.values())), explain_fn, keep
        )
        if self.effects is None:
            return shap_df
        exprs = {
            SHAP_PREFIX + PLACE: F.col("place_effect"),
            "predicted_score": F.expr("predicted_score + place_effect"),
        }
        return (
            self._effects_of(shap_df)
            .withColumns(exprs)
            .drop("place_rows", "place_effect")
        )

    def fingerprint(self) -> str:
        """Return a content hash of the node tables and place effects that is identical across copies of the model."""
        dfs = [
            *self.members.values(),
            *([] if self.effects is None else [self.effects]),
        ]
        return " ".join(
            str(df.agg(F.expr("bit_xor(xxhash64(*))")).first()[0]) for df in dfs
        )

    def save(self, store: Store, name: str, **notes: object) -> None:
        """Save the model under ``name`` as a new version, replacing the current one."""
        notes |= {
            "model": self.name,
            "features": list(self.features),
            "shares": dict(self.shares),
            "intercept": self.intercept,
            _EFFECTS: self.effects is not None,
        }
        with store.new_version(name, **notes) as model_dir:
            for member, nodes in self.members.items():
                write_parquet(nodes, f"{model_dir}/{member}")
            if self.effects is not None:
                write_parquet(self.effects, f"{model_dir}/{_EFFECTS}")

    @classmethod
    def load(cls, store: Store, name: str) -> Model:
        """Load the model stored under ``name``."""
        notes = store.notes(name)
        model_dir = store.path(name)
        if _EFFECTS not in notes:
            raise ValueError(f"{model_dir} holds no node tables; train the model again")

        def read_table(subdir: str, schema: str) -> DataFrame:
            return store.spark.read.schema(schema).parquet(f"{model_dir}/{subdir}")

        members = {
            member: read_table(member, SCHEMAS["model_nodes"])
            for member in notes["shares"]
        }
        effects = read_table(_EFFECTS, _EFFECTS_SCHEMA) if notes[_EFFECTS] else None
        return cls(
            notes["model"],
            notes["features"],
            members,
            notes["shares"],
            notes["intercept"],
            effects,
        )


def predict_models(
    models: Sequence[Model], df: DataFrame, keep: Sequence[str] = KEYS
) -> list[DataFrame]:
    """Return each model's ``predict`` output. Features are read once, as that costs more than tree traversal."""
    if len(models) == 1:
        return [models[0].predict(df, keep)]
    members = {
        f"{name}_{index}": nodes
        for index, model in enumerate(models)
        for name, nodes in model.members.items()
    }
    predictions = materialize(predict_members(df, members, keep))

    def select_predictions(index: int, model: Model) -> DataFrame:
        aliases = (
            f"{name}_{index}_prediction AS {name}_prediction" for name in model.members
        )
        return model.complete(predictions.selectExpr(*map(quoted, keep), *aliases))

    return [select_predictions(index, model) for index, model in enumerate(models)]

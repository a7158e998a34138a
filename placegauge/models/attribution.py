"""SHAP feature attributions and their summaries: feature importance, dependence tables and waterfalls."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placegauge.functions.arrow import list_array_to_matrix, coalesce_batches
from placegauge.functions.numbers import round_for_ordering
from placegauge.functions.templates import unpivot_records, quoted, string
from placegauge.models.shapley import TreeShapExplainer
from placegauge.models.trees import VALUES_COLUMN, Ensemble, map_feature_batches
from placegauge.operators.quality import assert_rows
from placegauge.schemas import KEYS

SHAP_PREFIX = "shap_"

# An additivity error of this size or more indicates a corrupt model.
ADDITIVITY_TOLERANCE = 0.1

# In larger batches, more rows share the same decision paths. A batch of this size uses about 250 MB.
_ROWS_PER_BLOCK = 80_000


def tree_attributions(
    table: DataFrame,
    ensemble: Ensemble,
    features: Sequence[str],
    keep: Sequence[str] = KEYS,
) -> DataFrame:
    """Return the ``keep`` columns, one ``shap_`` column per feature, ``base_value`` and ``predicted_score``.

    SHAP values are exact and computed independently per row, so no shuffle or background sample is needed.
    """
    output_columns = [
        *(SHAP_PREFIX + name for name in features),
        "base_value",
        "predicted_score",
    ]

    def explain_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in coalesce_batches(batches, _ROWS_PER_BLOCK):
            feature_values = list_array_to_matrix(
                batch[VALUES_COLUMN], len(ensemble.features)
            )
            shap_values = np.zeros_like(feature_values)
            for tree in ensemble.trees:
                TreeShapExplainer(tree).add_to(shap_values, feature_values)
            shap_by_feature, zeros = dict(
                zip(ensemble.features, shap_values, strict=True)
            ), np.zeros(batch.num_rows)
            results = [
                *(shap_by_feature.get(name, zeros) for name in features),
                zeros + ensemble.base_value,
            ]
            columns = [
                *batch.select(keep).columns,
                *results,
                ensemble.predict(feature_values),
            ]
            yield pa.record_batch(columns, names=[*keep, *output_columns])

    return map_feature_batches(
        table, ensemble.features, explain_batches, keep, output_columns
    )


def attributed_features(attributions: DataFrame) -> list[str]:
    """Return the features that have a SHAP column in the output of ``tree_attributions``."""
    return [
        name.removeprefix(SHAP_PREFIX)
        for name in attributions.columns
        if name.startswith(SHAP_PREFIX)
    ]


def explained_score(features: Sequence[str]) -> Column:
    """Return the sum of the base value and a row's SHAP values."""
    return F.expr(
        " + ".join(["base_value", *(quoted(SHAP_PREFIX + name) for name in features)])
    )


def check_additivity(attributions: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return the input with a lazy assertion that each row's base value and SHAP values sum to its prediction."""
    abs_error = F.abs(explained_score(features) - F.col("predicted_score"))
    return assert_rows(
        attributions,
        abs_error < ADDITIVITY_TOLERANCE,
        "attributions miss the prediction",
    )


def _feature_array_sql(
    features: Sequence[str], template: str, prefix: str = SHAP_PREFIX
) -> str:
    return f"array({', '.join(template.format(c=quoted(prefix + name)) for name in features)})"


def _feature_names_sql(features: Sequence[str]) -> str:
    return f"array({', '.join(map(string, features))})"


def _top_features_by_mean(
    attributions: DataFrame,
    features: Sequence[str],
    template: str,
    group_by: Sequence[str],
    top_n: int,
) -> DataFrame:
    """Return ``rank``, ``feature`` and ``mean`` for each group's top features by the absolute mean of ``template``.

    Each group's sums are collected and sorted in a single array, which avoids exploding the input by feature.
    """
    sums = F.expr(f"{_feature_array_sql(features, f'sum({template})')} AS sums")
    groups = (
        attributions.groupBy(*group_by)
        .agg(F.count("*").alias("rows"), sums)
        .filter("rows > 0")
    )

    def to_sortable_struct(feature: Column, total: Column) -> Column:
        mean = total / F.col("rows")
        return F.struct(
            -round_for_ordering(F.abs(mean)),
            feature.alias("feature"),
            mean.alias("mean"),
        )

    top_features = F.slice(
        F.sort_array(
            F.zip_with(F.expr(_feature_names_sql(features)), "sums", to_sortable_struct)
        ),
        1,
        top_n,
    )
    exploded = groups.select(*group_by, F.posexplode(top_features))
    return exploded.selectExpr(*group_by, "pos + 1 AS rank", "col.feature", "col.mean")


def global_importance(
    attributions: DataFrame, features: Sequence[str], top_n: int = 20
) -> DataFrame:
    """Return the top features by mean absolute SHAP value across all rows."""
    top_features = _top_features_by_mean(attributions, features, "abs({c})", [], top_n)
    return top_features.selectExpr("feature", "rank", "mean AS mean_abs_shap")


def top_features_per_place(
    attributions: DataFrame, features: Sequence[str], top_n: int = 15
) -> DataFrame:
    """Return each place's top features, ranked by the magnitude of their signed mean SHAP value across years."""
    top_features = _top_features_by_mean(attributions, features, "{c}", ["geo"], top_n)
    return top_features.withColumnRenamed("mean", "mean_shap")


def build_dependence_table(
    attributions: DataFrame, ranked_features: Sequence[str]
) -> DataFrame:
    """Unpivot to one row per input row and feature, with the feature's value and SHAP value.

    ``attributions`` must include the feature columns (see ``keep`` in ``tree_attributions``).
    """
    feature_records = (
        {
            "feature": string(name),
            "rank": str(rank),
            "feature_value": f"double({quoted(name)})",
            "attribution": quoted(SHAP_PREFIX + name),
        }
        for rank, name in enumerate(ranked_features, 1)
    )
    unpivoted = attributions.select(*KEYS, unpivot_records(feature_records))
    return unpivoted.select("feature", *KEYS, "rank", "feature_value", "attribution")


def build_waterfalls(
    attributions: DataFrame, features: Sequence[str], max_steps: int = 15
) -> DataFrame:
    """Build each place's waterfall chart steps, from the base value to its prediction.

    ``attributions`` must have one row per place and include the feature columns. Contributions are ordered by
    descending magnitude. If there are more than ``max_steps``, the last step aggregates the remainder as 'other'.
    """
    contributions = attributions.selectExpr(
        "geo",
        "base_value",
        f"{_feature_names_sql(features)} AS feature",
        f"{_feature_array_sql(features, 'double({c})', prefix='')} AS feature_value",
        f"{_feature_array_sql(features, '{c}')} AS contribution",
    ).select(
        "geo",
        "base_value",
        F.inline(F.arrays_zip("feature", "feature_value", "contribution")),
    )
    geo_window = Window.partitionBy("geo")
    rank = F.row_number().over(
        geo_window.orderBy(F.desc(round_for_ordering(F.abs("contribution"))), "feature")
    )
    waterfall = (
        contributions.withColumn("position", F.least(rank, F.lit(max_steps)))
        .groupBy("geo", "position")
        .agg(
            F.expr("if(count(*) = 1, max(feature), 'other') AS feature"),
            F.expr("if(count(*) = 1, max(feature_value), NULL) AS feature_value"),
            F.sum("contribution").alias("contribution"),
            F.max("base_value").alias("base_value"),
        )
    )
    cumulative_sum = F.sum("contribution").over(geo_window.orderBy("position"))
    return waterfall.withColumn("running_total", F.col("base_value") + cumulative_sum)

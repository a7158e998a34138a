"""Tests for the number of data passes in fitting and validation; fewer passes must not change results."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from placegauge.functions.arrow import list_array_to_matrix
from placegauge.models.examples import prepare_training_set
from placegauge.models.trees import VALUES_COLUMN, map_feature_batches
from placegauge.settings import TrainingConfig

ROWS = 600


@pytest.fixture(scope="module")
def examples(spark):
    noise_exprs = [
        f"double(hash(id, {seed}) % 100) AS {name}"
        for seed, name in enumerate(["label", "x", "y"])
    ]
    matrix_df = spark.range(ROWS).selectExpr(
        "string(id div 6) AS geo",
        "int(id % 6) AS year",
        "'train' AS split",
        *noise_exprs,
    )
    return prepare_training_set(matrix_df, TrainingConfig(folds=2))


@pytest.fixture
def counted(spark, examples):
    """Return the training set and an accumulator that counts reads of its label column."""
    read_count = spark.sparkContext.accumulator(0)
    label_col = F.udf(lambda value: read_count.add(1) or value, "double")("label")
    return (
        replace(examples, rows=examples.rows.withColumn("label", label_col)),
        read_count,
    )


@pytest.mark.parametrize(
    "features", [["whole", "odd name", "gap"], []], ids=["three", "none"]
)
def test_features_are_passed_to_python_as_single_array_column(spark, features):
    def echo_batches(batches):
        for batch in batches:
            values = list_array_to_matrix(batch[VALUES_COLUMN], len(features))
            column_counts = np.full(len(batch), float(batch.num_columns))
            yield pa.record_batch(
                [batch["id"], column_counts, *values],
                names=["id", "columns", *features],
            )

    column_exprs = (
        "if(id = 1, NULL, id / 4) AS gap",
        "float(id / 2) AS `odd name`",
        "int(id) AS whole",
        "'x' AS unused",
    )
    df = spark.range(0, 5, 1, 1).selectExpr("id", *column_exprs)
    result_pdf = map_feature_batches(
        df, features, echo_batches, ["id"], ["columns", *features]
    ).toPandas()
    assert result_pdf["columns"].tolist() == [2] * 5
    np.testing.assert_array_equal(result_pdf[features], df.toPandas()[features])

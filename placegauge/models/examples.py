"""Labelled examples with temporal splits, so a model is always evaluated on years after its training data."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from threading import Semaphore
from typing import NamedTuple

from pyspark import StorageLevel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placegauge.functions.templates import number, quoted
from placegauge.operators.quality import QualityError
from placegauge.schemas import KEYS
from placegauge.session import CONCURRENT_ACTIONS, get_storage_memory_bytes
from placegauge.settings import TrainingConfig
from placegauge.storage.scratch import checkpoint

# Non-feature columns of the training matrix.
LABELLED_COLUMNS = (*KEYS, "split", "label")

# MLlib trees don't accept nulls. This sentinel is below every real value, so a tree can isolate nulls, no
# statistics leak in from other rows, and a null always takes the left branch.
NULL_SENTINEL = -1e300

# A fit runs hundreds of short jobs, so a partition should be large enough to justify the task overhead and still fit
# in memory. Partitions stay small until there are SMALL_PARTITIONS of them, then grow. The partition count affects
# the fitted model, so it must not depend on the cluster. Each partition shuffles a histogram for every node of every
# tree, which for deep trees costs more than processing the rows of a small partition.
SMALL_PARTITIONS = 12
MIN_PARTITION_ROWS = 10_000
MAX_PARTITION_ROWS = 250_000

# Memory budget per row and per feature value during a fit. MLlib stores them as objects and scans them once per tree
# level, which is many times slower once they spill to disk.
FIT_ROW_BYTES = 200
FIT_VALUE_BYTES = 6

# Approximate multiplier on that budget for a boosting fit plus its cached vectors.
_WITH_VECTORS = 3

FOLD_AUDIT_SCHEMA = """
    fold int, train_first int, train_last int, valid_first int, valid_last int, train_rows bigint,
    valid_rows bigint, shared_years int, passed boolean"""


def temporal_split(examples: DataFrame, config: TrainingConfig) -> DataFrame:
    """Add a ``split`` column ('train' or 'test') and drop any years between the two periods."""
    year = F.col("year")
    split = F.when(year <= config.train_end, "train").when(
        year >= config.test_start, "test"
    )
    return examples.withColumn("split", split).filter(F.col("split").isNotNull())


def build_training_matrix(
    scored: DataFrame, features: Sequence[str], config: TrainingConfig
) -> DataFrame:
    """Return the keys, ``split``, ``label`` and features for rows with a non-null ``target_score``."""
    labelled = temporal_split(scored.filter(F.col("target_score").isNotNull()), config)
    return labelled.selectExpr(
        *KEYS, "split", "target_score AS label", *map(quoted, features)
    )


def feature_vector(features: Sequence[str]) -> Column:
    """Assemble the features, in the given order, into an MLlib vector column."""
    values_sql = ", ".join(
        f"coalesce({quoted(name)}, {number(NULL_SENTINEL)})" for name in features
    )
    metadata = {"ml_attr": {"num_attrs": len(features)}}
    return array_to_vector(F.expr(f"array({values_sql})")).alias(
        "features", metadata=metadata
    )


class Fold(NamedTuple):
    """The training and validation years of one cross-validation fold."""

    train_years: Sequence[int]
    valid_years: Sequence[int]

    @property
    def is_train(self) -> Column:
        """Predicate that matches the training rows."""
        return F.col("year").isin(*self.train_years)

    @property
    def is_valid(self) -> Column:
        """Predicate that matches the validation rows."""
        return F.col("year").isin(*self.valid_years)

    def train(self, df: DataFrame) -> DataFrame:
        """Return the training rows."""
        return df.filter(self.is_train)

    def valid(self, df: DataFrame) -> DataFrame:
        """Return the validation rows."""
        return df.filter(self.is_valid)

    @property
    def shared_years(self) -> int:
        """Number of years in both the training and validation sets."""
        return len(set(self.train_years) & set(self.valid_years))

    @property
    def looks_forward(self) -> bool:
        """Whether every training year precedes every validation year."""
        return max(self.train_years) < min(self.valid_years)


def expanding_folds(years: Sequence[int], num_folds: int) -> list[Fold]:
    """Return expanding-window folds, or an empty list if there are too few years.

    The most recent years are split into equal-sized validation blocks, and each fold trains on all earlier years.
    """
    sorted_years = sorted(years)
    fold_size = len(sorted_years) // (num_folds + 1)
    starts = (
        range(len(sorted_years) - num_folds * fold_size, len(sorted_years), fold_size)
        if fold_size
        else ()
    )
    return [
        Fold(sorted_years[:start], sorted_years[start : start + fold_size])
        for start in starts
    ]


def training_rows_per_year(matrix: DataFrame) -> dict[int, int]:
    """Count the training examples per year, omitting years that have none."""
    return dict(
        matrix.filter(F.col("split") == "train").groupBy("year").count().collect()
    )


def audit_folds(folds: Sequence[Fold], rows_per_year: Mapping[int, int]) -> list[tuple]:
    """Return one ``FOLD_AUDIT_SCHEMA`` row per fold."""
    return [
        (
            fold_index,
            *(agg_func(years) for years in fold for agg_func in (min, max)),
            *(sum(rows_per_year[year] for year in years) for years in fold),
            fold.shared_years,
            fold.looks_forward,
        )
        for fold_index, fold in enumerate(folds)
    ]


@dataclass(frozen=True)
class TrainingSet:
    """Checkpointed training vectors and their cross-validation folds. Contains no data from the test years.

    The ``turns`` semaphore limits concurrent fits, and ``storage`` is the storage level for cached vectors.
    """

    rows: DataFrame
    features: Sequence[str]
    folds: Sequence[Fold]
    training: TrainingConfig
    turns: Semaphore
    storage: StorageLevel

    def before(self, fold: Fold) -> TrainingSet:
        """Return a copy restricted to the fold's training years."""
        return replace(self, rows=fold.train(self.rows), folds=())

    def as_columns(self, df: DataFrame) -> DataFrame:
        """Expand the feature vectors in ``df`` into one column per feature, as node tables expect.

        ``NULL_SENTINEL`` values are left in place, since they take the left branch just as nulls do.
        """
        columns = (
            f"features[{index}] AS {quoted(name)}"
            for index, name in enumerate(self.features)
        )
        return df.withColumn("features", F.unwrap_udt("features")["values"]).selectExpr(
            *KEYS, "label", *columns
        )

    def require_folds(self) -> Sequence[Fold]:
        """Return the folds, or raise ``QualityError`` if there are none."""
        if not self.folds:
            raise QualityError(
                "there are too few training years to form validation folds"
            )
        return self.folds

    @contextmanager
    def cached(self) -> Iterator[TrainingSet]:
        """Persist the rows for the duration of the ``with`` block so that multiple fits can reuse them."""
        self.rows.persist(self.storage)
        try:
            yield self
        finally:
            self.rows.unpersist()


def prepare_training_set(matrix: DataFrame, config: TrainingConfig) -> TrainingSet:
    """Vectorize and checkpoint the training rows of a stored ``build_training_matrix`` result for reuse across fits."""
    features = matrix.drop(*LABELLED_COLUMNS).columns
    rows_per_year = training_rows_per_year(matrix)
    if not rows_per_year:
        raise QualityError(
            f"there is no labelled row up to {config.train_end} to train on"
        )
    folds = expanding_folds(list(rows_per_year), config.folds)
    if not all(fold.looks_forward for fold in folds):
        raise QualityError(
            "a fold would train on years that it validates on, or on later ones"
        )

    num_rows = sum(rows_per_year.values())
    min_partitions = min(math.ceil(num_rows / MIN_PARTITION_ROWS), SMALL_PARTITIONS)
    # MLlib samples by position within partitions. Deterministic, checkpointed partitioning makes seeded fits
    # reproducible and guarantees identical rows after an executor is lost.
    train_df = checkpoint(
        matrix.filter(F.col("split") == "train")
        .repartition(
            max(min_partitions, math.ceil(num_rows / MAX_PARTITION_ROWS)), "geo"
        )
        .sortWithinPartitions(*KEYS)
        .select(*KEYS, "label", feature_vector(features))
    )
    max_concurrent_fits = get_storage_memory_bytes(matrix.sparkSession) // (
        num_rows * (FIT_ROW_BYTES + FIT_VALUE_BYTES * len(features))
    )
    # Cached vectors are plain bytes and cheap to read from disk, so when memory is tight, leave it to MLlib.
    has_enough_memory = max_concurrent_fits >= _WITH_VECTORS * CONCURRENT_ACTIONS
    storage_level = (
        StorageLevel.MEMORY_AND_DISK_DESER
        if has_enough_memory
        else StorageLevel.DISK_ONLY
    )
    return TrainingSet(
        train_df,
        features,
        folds,
        config,
        Semaphore(max(max_concurrent_fits, 1)),
        storage_level,
    )

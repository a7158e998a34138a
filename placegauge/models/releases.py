"""Model registry for a store: the model selected by training, the release candidates, and the released model.

Candidates are versioned in registration order. A candidate is promoted to the released model only if it passes the
accuracy gate, and serving code never reads a candidate.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import asdict
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placegauge.models.fitted import Model
from placegauge.models.learners import Learner
from placegauge.models.metrics import release_gates
from placegauge.operators.quality import QualityError
from placegauge.settings import TrainingConfig
from placegauge.storage.store import Store
from placegauge.storage.tables import create_small_df

log = logging.getLogger(__name__)

SELECTED_MODEL = "model"
CANDIDATE_MODEL = "candidate_model"
RELEASED_MODEL = "released_model"

RUNS_SCHEMA = """
    run_id string, finished_at timestamp, settings map<string, string>, saved_as string, version int, model string,
    test_r2 double, test_rmse double, test_mae double, overfit boolean, accepted boolean"""


def require_accepted(gates: Mapping[str, object], config: TrainingConfig) -> None:
    """Raise ``QualityError`` unless the ``release_gates`` result marks the model as accepted."""
    if not gates["accepted"]:
        raise QualityError(
            f"a test R-squared of {gates['test_r2']} misses the gate of {config.accept_from_r2}"
        )


def _evaluate_release_gates(
    name: str, metrics: DataFrame, config: TrainingConfig
) -> dict[str, Any]:
    metric_rows = metrics.collect()
    gates = release_gates(
        create_small_df(metrics.sparkSession, metric_rows, metrics.schema), config
    ).first()
    if gates.overfit:
        log.warning(
            "%s may overfit: it errs %.2f times as much in tests",
            name,
            gates.test_over_train,
        )
    if not gates.accepted:
        log.warning("%s misses the accuracy gate of %.2f", name, config.accept_from_r2)
    return {
        "model": name,
        "test_r2": gates.test_r2,
        "test_rmse": gates.test_rmse,
        "test_mae": next((row.mae for row in metric_rows if row.split == "test"), None),
        "overfit": gates.overfit,
        "accepted": gates.accepted,
    }


def register_model(
    store: Store,
    name: str,
    model: Model,
    metrics: DataFrame,
    config: TrainingConfig,
    learners: Sequence[Learner] = (),
    **notes: object,
) -> dict[str, Any]:
    """Evaluate the release gates on per-split ``metrics``, save the model, report the result and append it to ``runs``.

    Returns the evaluation result, including the saved model's ``version``.
    """
    evaluation = _evaluate_release_gates(model.name, metrics, config)
    model.save(store, name, metrics=evaluation, **notes)
    result = {"version": store.number(name), **evaluation}
    store.report("model_metrics", **result)
    run_id = uuid.uuid4().hex
    settings = {learner.name: json.dumps(asdict(learner)) for learner in learners}
    run_df = create_small_df(
        store.spark,
        [(run_id, datetime.now(UTC), settings, name, *result.values())],
        RUNS_SCHEMA,
    )
    store.append(
        "runs",
        run_df.withColumn(
            "released", F.col("accepted") & F.lit(name == CANDIDATE_MODEL)
        ),
        part=run_id,
    )
    return result


def register_candidate_model(
    store: Store,
    model: Model,
    metrics: DataFrame,
    config: TrainingConfig,
    learners: Sequence[Learner] = (),
    **notes: object,
) -> dict[str, Any]:
    """Register a new candidate with ``register_model`` and promote it to the released model if it is ``accepted``."""
    result = register_model(
        store, CANDIDATE_MODEL, model, metrics, config, learners, **notes
    )
    if result["accepted"]:
        Model.load(store, CANDIDATE_MODEL).save(
            store, RELEASED_MODEL, metrics=result, **notes
        )
    return result


def get_serving_model_name(store: Store) -> str | None:
    """Return the name of the released model, falling back to the selected model, or None if neither exists."""
    return next(filter(store.has, (RELEASED_MODEL, SELECTED_MODEL)), None)

"""Decision lists of threshold rules, learned by sequential covering with reduced-error pruning.

Follows Fürnkranz and Widmer (1994) and Cohen (1995): grow a rule on two thirds of the examples, prune it on the
held-out third, remove the examples it covers, and repeat on the rest.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from placegauge.storage.store import Store


@dataclass(frozen=True)
class Condition:
    """A threshold predicate: ``feature > threshold`` if ``above``, otherwise ``feature <= threshold``."""

    feature: str
    above: bool
    threshold: float

    def sql(self, prefix: str = "") -> str:
        """Render the condition as Spark SQL, qualifying the feature name with ``prefix``."""
        return (
            f"{prefix}{self.feature} {'>' if self.above else '<='} {self.threshold!r}D"
        )


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class DecisionList:
    """An ordered list of conjunctive rules. A row is flagged only if it matches at least one rule."""

    rules: tuple[Rule, ...] = ()

    def sql(self, prefix: str = "") -> str:
        """Return a ``CASE`` expression for the 1-based index of the first matching rule, or null if none matches."""
        branches = [
            f"WHEN {' AND '.join(condition.sql(prefix) for condition in rule)} THEN {rule_number}"
            for rule_number, rule in enumerate(self.rules, 1)
        ]
        return f"CASE {' '.join(branches)} END" if branches else "CAST(NULL AS INT)"

    def first_match(self, prefix: str = "") -> Column:
        """Return the ``sql`` expression as a column."""
        return F.expr(self.sql(prefix))

    def save(self, store: Store, name: str = "decision_list") -> None:
        """Save the rules as a new version for ``load``, along with their SQL for readability."""
        store.report(name, **asdict(self), sql=self.sql())

    @classmethod
    def load(cls, store: Store, name: str = "decision_list") -> DecisionList:
        """Load the most recently saved rules."""
        return cls(
            tuple(
                tuple(Condition(**condition) for condition in rule)
                for rule in store.notes(name)["rules"]
            )
        )


@dataclass(frozen=True)
class Examples:
    """Weighted training examples, with one array per feature and a boolean ``flagged`` label."""

    features: Mapping[str, np.ndarray]
    flagged: np.ndarray
    weights: np.ndarray

    def __getitem__(self, rows: np.ndarray) -> Examples:
        features = {name: values[rows] for name, values in self.features.items()}
        return Examples(features, self.flagged[rows], self.weights[rows])

    def meet(self, rule: Rule) -> np.ndarray:
        """Return a boolean mask of the examples that satisfy every condition in the rule."""
        mask = np.ones(len(self.flagged), bool)
        for condition in rule:
            mask &= (
                self.features[condition.feature] > condition.threshold
            ) == condition.above
        return mask

    def precision(self, rule: Rule) -> float:
        """Return the rule's weighted precision, or 1 if it covers no examples."""
        mask = self.meet(rule)
        return (
            float(np.average(self.flagged[mask], weights=self.weights[mask]))
            if mask.any()
            else 1.0
        )


def _round_threshold_between(low: float, high: float) -> float:
    """Return the number with the fewest significant digits near the midpoint of ``low`` and ``high``."""
    midpoint = (low + high) / 2
    candidates = (float(f"{midpoint:.{digits}g}") for digits in range(1, 18))
    return next(
        (
            value
            for value in candidates
            if abs(value - midpoint) <= (high - low) / 8 and value < high
        ),
        low,
    )


def _find_best_condition(examples: Examples) -> Condition | None:
    """Return the condition with the highest FOIL gain, breaking ties by the widest gap between feature values."""
    prior = examples.precision(())
    best_score = (0.0, np.inf)
    best_condition = None
    for name, values in examples.features.items():
        unique_values, bin_indices = np.unique(values, return_inverse=True)
        bin_weights, bin_positives = np.bincount(
            bin_indices, examples.weights
        ), np.bincount(bin_indices, examples.weights * examples.flagged)
        gaps = np.diff(unique_values) / (values.std() or 1)
        for above in (True, False) if len(gaps) else ():
            covered, positives = (
                np.cumsum(x[::-1])[-2::-1] if above else np.cumsum(x)[:-1]
                for x in (bin_weights, bin_positives)
            )
            gains = np.round(
                positives * np.log(np.maximum(positives / covered, 1e-12) / prior), 6
            )
            split = np.lexsort((gaps, gains))[-1]
            if (gains[split], gaps[split]) > best_score:
                best_score = gains[split], gaps[split]
                best_condition = Condition(
                    name,
                    above,
                    _round_threshold_between(
                        float(unique_values[split]), float(unique_values[split + 1])
                    ),
                )
    return best_condition


def grow_rule(examples: Examples) -> Rule:
    """Greedily add conditions until the rule covers only flagged examples or no condition has positive gain."""
    rule = ()
    while condition := _find_best_condition(examples):
        rule += (condition,)
        examples = examples[examples.meet(rule)]
    return rule


def prune_rule(rule: Rule, holdout: Examples) -> Rule:
    """Return the shortest prefix of the rule that minimizes the weighted error on the holdout set."""

    def weighted_error(prefix: Rule) -> float:
        return holdout.weights[holdout.meet(prefix) != holdout.flagged].sum()

    return min(
        (rule[:length] for length in range(1, len(rule) + 1)),
        key=weighted_error,
        default=(),
    )


def learn_decision_list(
    examples: Examples, min_precision: float = 0.7, min_support: int = 3
) -> DecisionList:
    """Learn rules for the flagged examples by sequential covering.

    Training stops at the first rule that covers fewer than ``min_support`` flagged examples, or whose precision
    on all remaining examples or on their held-out third is below ``min_precision``. Empty or single-class input
    produces an empty list. The result is independent of the input order.
    """
    examples = examples[np.lexsort([*examples.features.values(), examples.flagged])]
    rules = []
    while examples.flagged.sum() >= max(min_support, 2):
        is_holdout = np.arange(len(examples.flagged)) % 3 == 2
        rule = prune_rule(grow_rule(examples[~is_holdout]), examples[is_holdout])
        is_covered = examples.meet(rule)
        precision = min(examples.precision(rule), examples[is_holdout].precision(rule))
        if (
            not rule
            or precision < min_precision
            or examples.flagged[is_covered].sum() < min_support
        ):
            break
        rules.append(rule)
        examples = examples[~is_covered]
    return DecisionList(tuple(rules))

"""Logistic regression, trained with MLlib and evaluated as a native column expression."""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from typing import ClassVar

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerscore.functions.columns import sql_double
from ledgerscore.functions.risk import sigmoid
from ledgerscore.models.training_set import TrainingSet
from ledgerscore.schema import LABEL

LOGISTIC = "logistic_regression"
INTERCEPT = "intercept"
PENALTIES = ("l1", "l2")


@dataclass(frozen=True)
class LogisticModel:
    """A fitted logistic regression with one weight per feature and an intercept."""

    family: ClassVar[str] = LOGISTIC

    weights: Mapping[str, float]
    intercept: float

    def log_odds(self) -> Column:
        """Return the intercept plus the weighted sum of the features."""
        terms = [
            f"{sql_double(weight)} * `{name}`" for name, weight in self.weights.items()
        ]
        return F.expr(" + ".join([sql_double(self.intercept), *terms]))

    def probability(self) -> Column:
        """Return the predicted probability of high risk."""
        return sigmoid(self.log_odds())

    def loss(self) -> Column:
        """Return the log loss per labelled row, in a numerically stable form that avoids overflow."""
        negative_margin = self.log_odds() * (1 - 2 * F.col(LABEL))
        return F.greatest(negative_margin, F.lit(0.0)) + F.log1p(
            F.exp(-F.abs(negative_margin))
        )


@dataclass(frozen=True)
class LogisticCandidate:
    """Minimises ``c_value`` times the total loss plus the ``penalty`` on the weights. The intercept is not regularised."""

    family: ClassVar[str] = LOGISTIC

    penalty: str = "l2"
    c_value: float = 1.0
    tolerance: float = 1e-4
    max_iterations: int = 100

    def __post_init__(self):
        if self.penalty not in PENALTIES or self.c_value <= 0:
            raise ValueError(
                f"Expected a penalty among {PENALTIES} and a positive c_value, not {self}"
            )

    def fit(self, training_set: TrainingSet) -> LogisticModel:
        """Fit the model. MLlib averages the loss instead of summing it, so the penalty is divided by the row count."""
        if not training_set.has_both_classes:
            return LogisticModel(
                dict.fromkeys(training_set.features, 0.0),
                math.inf if training_set.n_risky else -math.inf,
            )
        estimator = LogisticRegression(
            labelCol=LABEL,
            regParam=1 / (self.c_value * training_set.n_rows),
            elasticNetParam=1.0 if self.penalty == "l1" else 0.0,
            standardization=False,
            tol=self.tolerance,
            maxIter=self.max_iterations,
        )
        model = estimator.fit(training_set.for_light_passes())
        return LogisticModel(
            dict(zip(training_set.features, model.coefficients.toArray().tolist())),
            model.intercept,
        )

    def objective(self, model: LogisticModel) -> Column:
        """Return the objective that ``fit`` minimises, as an aggregate over labelled, encoded customers."""
        penalty_term = sum(
            abs(weight) if self.penalty == "l1" else weight**2 / 2
            for weight in model.weights.values()
        )
        return self.c_value * F.sum(model.loss()) + penalty_term

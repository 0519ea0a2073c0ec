"""A small neural network regressor, which MLlib does not provide.

It has one tanh hidden layer and is trained with Levenberg-Marquardt. In each pass, every task accumulates the
Gauss-Newton matrix for its partition and Spark sums the partial results. The matrix size is quadratic in the number
of weights, so neither the number of passes nor the amount collected to the driver grows with the data.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass
class NetworkModel(Model):
    """A trained network compiled to a single SQL expression, so that scoring stays in the JVM."""

    expression: str

    def __post_init__(self) -> None:
        super().__init__()

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn("prediction", F.expr(self.expression))


@dataclass
class NetworkRegressor(Estimator):
    """Predicts ``label`` from ``features`` by minimizing squared loss with an L2 penalty of strength ``decay``."""

    features: Sequence[str]
    label: str
    hidden: int = 8
    passes: int = 8
    decay: float = 5.0
    seed: int = 42

    def __post_init__(self) -> None:
        super().__init__()

    def _fit(self, dataset: DataFrame) -> NetworkModel:
        columns = [*self.features, self.label]
        n_rows, means, stddevs = dataset.agg(
            F.count("*"),
            F.array(*map(F.avg, columns)),
            F.array(*map(F.stddev_pop, columns)),
        ).first()
        # Round to single precision to drop the low-order bits, which depend on task completion order.
        means, scales = np.float32(means), np.float32(
            [stddev or 1.0 for stddev in stddevs]
        )
        standardized = [
            f"({name} - {_to_sql_literal(mean)}) / {_to_sql_literal(scale)}"
            for name, mean, scale in zip(columns, means, scales)
        ]
        weights = self._train(dataset.selectExpr(*standardized).toDF(*columns), n_rows)

        hidden_weights, output_weights = _unpack_layers(weights, self.hidden)
        activations = [
            f"tanh({_weighted_sum_sql(standardized[:-1], unit_weights)})"
            for unit_weights in hidden_weights
        ]
        return NetworkModel(
            f"{_to_sql_literal(means[-1])} + {_to_sql_literal(scales[-1])} * ({_weighted_sum_sql(activations, output_weights)})"
        )

    def _train(self, df: DataFrame, n_rows: int) -> np.ndarray:
        n_weights = self.hidden * (len(self.features) + 2) + 1
        trial_weights = np.random.default_rng(self.seed).normal(
            scale=0.2, size=n_weights
        )
        damping, best_loss = 0.05 * n_rows, np.inf
        for _ in range(self.passes):
            gram = _gram_matrix(df, trial_weights, self.hidden)
            loss = gram[-1, -1] + self.decay * trial_weights @ trial_weights
            if loss < best_loss:
                weights = trial_weights
                best_loss = loss
                damping = damping / 3
                hessian = gram[:-1, :-1]
                neg_gradient = gram[:-1, -1] - self.decay * trial_weights
            else:
                damping *= 8
            trial_weights = weights + np.linalg.solve(
                hessian + (self.decay + damping) * np.eye(n_weights), neg_gradient
            )
        return weights


def _gram_matrix(df: DataFrame, weights: np.ndarray, n_hidden: int) -> np.ndarray:
    """Compute the Gram matrix of the Jacobian, augmented with the residuals as its last column."""
    hidden_weights, output_weights = _unpack_layers(weights, n_hidden)
    upper_indices = np.triu_indices(len(weights) + 1)

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_gram = np.zeros((len(weights) + 1,) * 2)
        for batch in batches:
            *features, label = (column.to_numpy() for column in batch.columns)
            inputs = np.column_stack([*features, np.ones(len(label))])
            activations = np.tanh(inputs @ hidden_weights.T)
            hidden_gradients = ((1 - activations**2) * output_weights[:-1])[
                :, :, None
            ] * inputs[:, None, :]
            residual = label - activations @ output_weights[:-1] - output_weights[-1]
            augmented_jacobian = np.column_stack(
                [
                    hidden_gradients.reshape(len(label), hidden_weights.size),
                    activations,
                    inputs[:, -1],
                    residual,
                ]
            )
            partial_gram += augmented_jacobian.T @ augmented_jacobian
        yield pa.record_batch(
            {
                "cell": np.arange(len(upper_indices[0])),
                "value": partial_gram[upper_indices],
            }
        )

    # Sum as decimals so that the total does not depend on the order in which partial results arrive.
    total = F.sum(F.col("value").cast("decimal(28,8)")).cast("double")
    summed = (
        df.mapInArrow(compute_partial_gram, "cell bigint, value double")
        .groupBy("cell")
        .agg(total.alias("value"))
        .toArrow()
    )
    gram = np.zeros((len(weights) + 1,) * 2)
    gram[upper_indices] = gram.T[upper_indices] = summed.sort_by("cell")[
        "value"
    ].to_numpy()
    return gram


def _unpack_layers(weights: np.ndarray, n_hidden: int) -> tuple[np.ndarray, np.ndarray]:
    """Split ``weights`` into one row per hidden unit and the output weights; each ends with its bias."""
    return weights[: -n_hidden - 1].reshape(n_hidden, -1), weights[-n_hidden - 1 :]


def _weighted_sum_sql(terms: Sequence[str], weights: np.ndarray) -> str:
    return " + ".join(
        f"{_to_sql_literal(weight)} * ({term})"
        for term, weight in zip([*terms, "1"], weights)
    )


def _to_sql_literal(number: float) -> str:
    return f"({float(number)!r}D)"

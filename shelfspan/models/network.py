"""A two-headed neural network with a gate that weights the heads for each row.

Some weeks can be predicted from their status, others only from demand and history. With a shared
hidden layer, the gate lets each head specialise in one case (a mixture of experts; Jacobs et al.,
1991).

Training is data-parallel. In each epoch every partition takes Adam steps over its own rows, one
Arrow batch at a time, and the resulting weights are averaged (McMahan et al., 2017). A tenth of the
training runs is held out as a validation set for learning rate decay and early stopping.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial
from typing import ClassVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, expr, lit, xxhash64

from shelfspan.columns import ENCODED_KEY, ENCODED_LABEL, RUN_KEY
from shelfspan.errors import FitWarning
from shelfspan.models.evaluation import mean_log_loss
from shelfspan.models.matrix import TrainingLayout, input_array_sql
from shelfspan.models.partition_sums import pack_batches, sum_over_partitions
from shelfspan.sources.builds import Build
from shelfspan.sources.scratch import cached
from shelfspan.sources.small import create_local_df

_INPUTS_COL = "network_inputs"
_OUTPUT_COLUMNS = ("gate", "first_head", "second_head", "probability")


@dataclass(frozen=True)
class NetworkSettings(TrainingLayout):
    """Hyperparameters for the network architecture and optimiser."""

    hidden_units: int = 32
    batch_rows: int = 256
    learning_rate: float = 0.005
    weight_decay: float = 0.003
    # The learning rate is halved when an epoch improves validation loss by less than this fraction.
    # Training stops after `n_halvings` halvings, or with a warning after `max_epochs`.
    tolerance: float = 1e-3
    n_halvings: int = 4
    max_epochs: int = 100


DEFAULT_NETWORK_SETTINGS = NetworkSettings()


@dataclass(frozen=True)
class GatedNetwork:
    """A fitted network, stored as a flat weight array and the names of its encoded input columns."""

    weights: np.ndarray
    inputs: list[str]
    settings: NetworkSettings

    reads_encoded: ClassVar[bool] = True

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        input_cols: Sequence[str],
        settings: NetworkSettings = DEFAULT_NETWORK_SETTINGS,
    ) -> GatedNetwork:
        """Train the network and return the model from the epoch with the lowest validation loss.

        If there are too few runs to split, all rows are used for both training and validation.
        """
        columns = [
            f"{input_array_sql(input_cols, 'float')} AS {_INPUTS_COL}",
            ENCODED_LABEL,
        ]
        sampled_df, n_partitions = settings.choose(train_df)
        is_validation = xxhash64(lit("watched"), lit(settings.seed), *RUN_KEY) % 10 == 0
        fit_df = sampled_df.filter(~is_validation)
        validation_df = sampled_df.filter(is_validation)
        if fit_df.isEmpty() or validation_df.isEmpty():
            fit_df = validation_df = sampled_df
        # Shuffle by a hash of the key so that a recomputed partition has the same row order.
        shuffle_key_expr = (
            f"xxhash64({settings.seed}, {', '.join(ENCODED_KEY)}) AS turn"
        )
        shuffled_df = fit_df.selectExpr(shuffle_key_expr, *columns).repartition(
            n_partitions, "turn"
        )
        shuffled_df = pack_batches(
            shuffled_df.sortWithinPartitions("turn").drop("turn")
        )

        network = best_network = cls(
            _initialize_weights(len(input_cols), settings), list(input_cols), settings
        )
        best_loss, n_halvings = np.inf, 0
        with cached(shuffled_df), cached(
            validation_df.selectExpr(*columns)
        ) as validation_df:
            for _ in range(settings.max_epochs):
                rate = settings.learning_rate / 2**n_halvings
                train_partition = partial(
                    _train_local_epoch, network.weights, rate, settings
                )
                weighted_sum, n_rows = sum_over_partitions(
                    shuffled_df, train_partition, [0 * network.weights, 0]
                )
                network = replace(network, weights=weighted_sum / n_rows)
                loss = mean_log_loss(network.score(validation_df))
                n_halvings += loss > best_loss * (1 - settings.tolerance)
                if loss < best_loss:
                    best_network, best_loss = network, loss
                if n_halvings == settings.n_halvings:
                    return best_network
        warnings.warn(
            f"The loss still falls after {settings.max_epochs} epochs", FitWarning, 2
        )
        return best_network

    @classmethod
    def load(cls, build: Build) -> GatedNetwork:
        weights = np.array(build.read("weights").first().weights)
        return cls(
            weights, build.notes["inputs"], NetworkSettings(**build.notes["settings"])
        )

    def save(self, build: Build) -> None:
        weights_df = create_local_df(
            build.spark, [(self.weights.tolist(),)], "weights array<double>"
        )
        build.write("weights", weights_df)
        build.notes.update(inputs=self.inputs, settings=asdict(self.settings))

    def score(self, df: DataFrame) -> DataFrame:
        """Add `probability`, each head's probability, and `gate`, the weight of the first head."""
        weights = self.weights

        @arrow_udf(", ".join(f"{name} double" for name in _OUTPUT_COLUMNS))
        def predict(inputs: pa.Array) -> pa.Array:
            _, gate, first_head, second_head = forward(weights, _as_matrix(inputs))
            outputs = [
                gate,
                first_head,
                second_head,
                np.clip(gate * first_head + (1 - gate) * second_head, 0, 1),
            ]
            return pa.StructArray.from_arrays(
                [pa.array(output) for output in outputs], _OUTPUT_COLUMNS
            )

        inputs_expr = (
            _INPUTS_COL
            if _INPUTS_COL in df.columns
            else input_array_sql(self.inputs, "float")
        )
        scored_df = df.withColumn("_outputs", predict(expr(inputs_expr)))
        return scored_df.select("*", "_outputs.*").drop("_outputs")

    def diagnose(self, spark: SparkSession) -> DataFrame:
        """Return the L2 norm of each feature's hidden-layer weights, in descending order."""
        norms = np.linalg.norm(
            _unpack_layers(self.weights, len(self.inputs))[0][:-1], axis=1
        ).tolist()
        ranked = sorted(zip(self.inputs, norms, strict=True), key=lambda pair: -pair[1])
        return create_local_df(spark, ranked, "feature string, weight_norm double")


def loss_gradient(
    weights: np.ndarray, inputs: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Compute the gradient of the mean log-loss over a mini-batch."""
    hidden, gate, first_head, second_head = forward(weights, inputs)
    # The responsibility is the posterior probability of the first head, given the label.
    first_joint = gate * np.where(labels == 1, first_head, 1 - first_head)
    second_joint = (1 - gate) * np.where(labels == 1, second_head, 1 - second_head)
    responsibility = (first_joint + 1e-15 * gate) / (first_joint + second_joint + 1e-15)
    output_grad = np.column_stack(
        [
            gate - responsibility,
            responsibility * (first_head - labels),
            (1 - responsibility) * (second_head - labels),
        ]
    ) / len(labels)
    hidden_grad = (
        output_grad @ _unpack_layers(weights, inputs.shape[1])[1][:-1].T * (hidden > 0)
    )
    gradients = [
        inputs.T @ hidden_grad,
        hidden_grad.sum(0),
        hidden.T @ output_grad,
        output_grad.sum(0),
    ]
    return np.concatenate(gradients, axis=None)


def _initialize_weights(n_inputs: int, settings: NetworkSettings) -> np.ndarray:
    rng = np.random.default_rng(settings.seed)
    n_hidden = settings.hidden_units
    shapes = [(n_inputs + 1, n_hidden), (n_hidden + 1, 3)]
    hidden_layer, output_layer = (
        rng.normal(0, shape[0] ** -0.5, shape) for shape in shapes
    )
    # Give the heads opposite biases to break symmetry; otherwise the gate collapses onto one head.
    output_layer[-1] = [0, 2, -2]
    return np.concatenate([hidden_layer, output_layer], axis=None)


def _unpack_layers(weights: np.ndarray, n_inputs: int) -> tuple[np.ndarray, np.ndarray]:
    """Return views of the hidden layer and the output layer (the gate and both heads).

    The last row of each matrix holds the biases.
    """
    n_hidden = (len(weights) - 3) // (n_inputs + 4)
    hidden_layer, output_layer = np.split(weights, [(n_inputs + 1) * n_hidden])
    return hidden_layer.reshape(-1, n_hidden), output_layer.reshape(-1, 3)


def forward(weights: np.ndarray, inputs: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the hidden activations, followed by the probabilities of the gate and both heads."""
    hidden_layer, output_layer = _unpack_layers(weights, inputs.shape[1])
    hidden = np.maximum(inputs @ hidden_layer[:-1] + hidden_layer[-1], 0)
    return hidden, *(
        0.5 + 0.5 * np.tanh((hidden @ output_layer[:-1] + output_layer[-1]).T / 2)
    )


def _as_matrix(inputs: pa.ListArray) -> np.ndarray:
    return inputs.flatten().to_numpy().reshape(len(inputs), -1).astype(np.float64)


def _train_local_epoch(
    start: np.ndarray,
    rate: float,
    settings: NetworkSettings,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, int]]:
    """Run one epoch of Adam on a partition and yield `(weights * n_rows, n_rows)` for averaging."""
    weights = start.copy()
    first_moment = np.zeros_like(start)
    second_moment = np.zeros_like(start)
    n_rows = n_steps = 0
    for batch in batches:
        inputs = _as_matrix(batch[_INPUTS_COL])
        labels = batch[ENCODED_LABEL].to_numpy()
        n_rows += len(labels)
        n_minibatches = max(1, len(labels) // settings.batch_rows)
        for indices in np.array_split(np.arange(len(labels)), n_minibatches):
            gradient = loss_gradient(weights, inputs[indices], labels[indices])
            gradient += settings.weight_decay * weights
            n_steps += 1
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            denominator = np.sqrt(second_moment / (1 - 0.999**n_steps)) + 1e-8
            weights -= rate * first_moment / (1 - 0.9**n_steps) / denominator
    yield weights * n_rows, n_rows

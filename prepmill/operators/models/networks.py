"""Small fully connected networks, trained on the full dataset with local gradient steps and model averaging.

Rows are hashed by key into shards of bounded size. In each pass, every shard trains the current model on its own
rows, and Spark averages the parameters. The result depends on the data and the seed, not on the input partitioning.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    coalesce,
    collect_list,
    expr,
    lit,
    posexplode,
    sort_array,
    stddev_pop,
    struct,
)

from prepmill.functions.columns import named
from prepmill.functions.draws import random_below
from prepmill.kernels.lists import matrix_to_lists, numbers, to_matrix
from prepmill.operators.fitted import Fitted
from prepmill.operators.models.stored import probabilities
from prepmill.operators.sizing import shuffle_partition_count
from prepmill.workspace import snapshot

# Adam's beta1 and beta2: the decay rates for the moving averages of the gradient and the squared gradient.
_MOMENT_DECAYS = np.array([[0.9], [0.999]])


class TrainingSchedule(NamedTuple):
    """Hyperparameters for `passes` rounds of model averaging, each after `local_epochs` epochs per shard.

    The learning rate decays linearly over the passes.
    """

    passes: int = 8
    local_epochs: int = 3
    learning_rate: float = 0.003
    weight_decay: float = 0.1
    batch_rows: int = 64
    shard_rows: int = 4096
    seed: int = 0


def _unpack_layers(sizes: Sequence[int], parameters: np.ndarray) -> list[np.ndarray]:
    """Return a matrix view of the flat parameters for each layer: one weight row per input, then a bias row."""
    shapes = [(fan_in + 1, fan_out) for fan_in, fan_out in pairwise(sizes)]
    chunks = np.split(
        parameters, np.cumsum([rows * columns for rows, columns in shapes])[:-1]
    )
    return [chunk.reshape(shape) for chunk, shape in zip(chunks, shapes)]


def _forward(layers: Sequence[np.ndarray], inputs: np.ndarray) -> list[np.ndarray]:
    """Run a forward pass and return the inputs, each hidden layer's ReLU activations, and the linear outputs."""
    activations = [inputs]
    for layer in layers:
        pre_activation = activations[-1] @ layer[:-1] + layer[-1]
        activations.append(
            pre_activation if layer is layers[-1] else np.maximum(pre_activation, 0)
        )
    return activations


def _gradient(
    layers: Sequence[np.ndarray], inputs: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Compute the gradient of the mean loss: half squared error for one output, softmax cross-entropy for several."""
    *activations, outputs = _forward(layers, inputs)
    classes = np.arange(outputs.shape[1])
    errors = (
        probabilities(outputs) - (labels[:, None] == classes)
        if len(classes) > 1
        else outputs - labels[:, None]
    )
    gradients = []
    for layer, layer_input in zip(reversed(layers), reversed(activations)):
        gradients = [(layer_input.T @ errors).ravel(), errors.sum(0), *gradients]
        errors = errors @ layer[:-1].T * (layer_input > 0)
    return np.concatenate(gradients) / len(labels)


def _train_shard(
    sizes: Sequence[int],
    initial_parameters: np.ndarray,
    rows: pa.Array,
    schedule: TrainingSchedule,
    pass_no: int,
) -> np.ndarray:
    """Train on one shard with AdamW (Adam with decoupled weight decay) and return the updated parameters."""
    inputs = to_matrix(rows.field("inputs"), sizes[0])
    labels = numbers(rows.field("label"))
    parameters = initial_parameters.copy()
    moments = np.zeros((2, len(initial_parameters)))
    layers = _unpack_layers(sizes, parameters)
    learning_rate = schedule.learning_rate * (1 - pass_no / schedule.passes)
    rng = np.random.default_rng([schedule.seed, pass_no])
    indices = np.concatenate(
        [rng.permutation(len(labels)) for _ in range(schedule.local_epochs)]
    )
    for step, batch in enumerate(
        np.array_split(indices, max(1, len(indices) // schedule.batch_rows)), 1
    ):
        gradient = _gradient(layers, inputs[batch], labels[batch])
        moments += (1 - _MOMENT_DECAYS) * (np.stack([gradient, gradient**2]) - moments)
        m_hat, v_hat = moments / (1 - _MOMENT_DECAYS**step)
        parameters -= learning_rate * (
            m_hat / (np.sqrt(v_hat) + 1e-8) + schedule.weight_decay * parameters
        )
    return parameters


def _train_and_average(
    shards_df: DataFrame,
    sizes: Sequence[int],
    initial_parameters: np.ndarray,
    schedule: TrainingSchedule,
    pass_no: int,
) -> np.ndarray:
    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (shard.values for batch in batches for shard in batch["rows"]):
            yield pa.record_batch(
                {
                    "n": [len(rows)],
                    "parameters": [
                        _train_shard(sizes, initial_parameters, rows, schedule, pass_no)
                    ],
                }
            )

    models_df = shards_df.mapInArrow(
        train_partition, "n bigint, parameters array<double>"
    )
    parameters_df = models_df.select("n", posexplode("parameters").alias("at", "value"))
    averaged_df = parameters_df.groupBy("at").agg(
        expr("sum(n * value) / sum(n) AS value")
    )
    return averaged_df.toArrow().sort_by("at")["value"].to_numpy()


@dataclass(frozen=True)
class DenseNetwork(Fitted):
    """A fully connected network with ReLU hidden layers.

    `sizes` holds the input, hidden and output layer sizes, and `parameters` the flattened weights and biases. With one
    output it is a regressor trained on squared loss; with several, their softmax gives the class probabilities.
    """

    sizes: list[int]
    parameters: list[float]

    @classmethod
    def fit(
        cls,
        train: DataFrame,
        key: str,
        inputs: Column,
        label: Column,
        sizes: list[int],
        schedule: TrainingSchedule = TrainingSchedule(),
    ) -> Self:
        """Fit a network to predict `label` (a number or class index) from the `inputs` array. `key` is the row ID."""
        n_shards = -(-train.count() // schedule.shard_rows)
        if not n_shards:
            raise ValueError("there are no train rows")
        row = struct(
            named(key),
            label.cast("double").alias("label"),
            inputs.cast("array<double>").alias("inputs"),
        )
        assigned_df = train.select(
            random_below(n_shards, schedule.seed, "shard", named(key)).cast("int"), row
        ).toDF("shard", "row")
        assigned_df = assigned_df.repartitionById(
            min(n_shards, shuffle_partition_count(train.sparkSession)), "shard"
        )
        shards_df = snapshot(
            assigned_df.groupBy("shard").agg(
                sort_array(collect_list("row")).alias("rows")
            )
        )
        rng = np.random.default_rng(schedule.seed)
        layers = [
            np.append(rng.normal(0, fan_in**-0.5, fan_in * fan_out), np.zeros(fan_out))
            for fan_in, fan_out in pairwise(sizes)
        ]
        parameters = np.concatenate(layers)
        for pass_no in range(schedule.passes):
            parameters = _train_and_average(
                shards_df, sizes, parameters, schedule, pass_no
            )
        return cls(sizes, parameters.tolist())

    def outputs(self, inputs: Column) -> Column:
        """Return the network's linear outputs for an array column of inputs."""
        layers = _unpack_layers(self.sizes, np.array(self.parameters))
        input_size = self.sizes[0]

        @arrow_udf("array<double>")
        def forward(rows: pa.Array) -> pa.Array:
            return matrix_to_lists(_forward(layers, to_matrix(rows, input_size))[-1])

        return forward(inputs)


def _standardize(name: str, mean: float, stddev: float) -> Column:
    return coalesce((named(name) - mean) / stddev, lit(0.0)) if stddev else lit(0.0)


@dataclass(frozen=True)
class DenseRegressor(Fitted):
    """A regression network on standardized columns.

    `moments` holds each column's training mean and standard deviation, with the label last. Nulls and zero-variance
    columns are standardized to 0.
    """

    moments: list[tuple[str, float, float]]
    sizes: list[int]
    parameters: list[float]

    @classmethod
    def fit(
        cls,
        train: DataFrame,
        key: str,
        features: Sequence[str],
        label: str,
        hidden_sizes: Sequence[int] = (64, 64),
        schedule: TrainingSchedule = TrainingSchedule(),
    ) -> Self:
        names = [*features, label]
        stats = train.agg(
            *(struct(avg(named(name)), stddev_pop(named(name))) for name in names)
        ).collect()[0]
        moments = [
            (name, mean or 0.0, stddev or 0.0)
            for name, (mean, stddev) in zip(names, stats)
        ]
        *inputs, target = (_standardize(*column_stats) for column_stats in moments)
        network = DenseNetwork.fit(
            train,
            key,
            array(*inputs),
            target,
            [len(inputs), *hidden_sizes, 1],
            schedule,
        )
        return cls(moments, network.sizes, network.parameters)

    def prediction(self) -> Column:
        """Return the predicted label on its original scale."""
        *feature_stats, (_, mean, stddev) = self.moments
        inputs = array(*(_standardize(*column_stats) for column_stats in feature_stats))
        return (
            DenseNetwork(self.sizes, self.parameters).outputs(inputs)[0] * stddev + mean
        )

"""Recurrent sequence models: scoring windows with stored weights.

A model is a stack of long short-term memory layers and a linear readout of the last
state.  Its forward pass runs over Arrow batches of windows, one matrix product a step
for all windows of a batch.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, predict_batch_udf
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from tickloom.session import checkpoint_root


class Layer(NamedTuple):
    """Weights of the input, forget and output gates and of the new content, in this
    order along the last axis: (width, 4 * units), (units, 4 * units), (4 * units,)."""

    of_input: np.ndarray
    of_state: np.ndarray
    bias: np.ndarray


class RecurrentModel(NamedTuple):
    layers: list[Layer]
    readout: np.ndarray  # intercept, then a weight for each unit of the last layer


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -60, 60)))


def last_states(layers: list[Layer], windows: np.ndarray) -> np.ndarray:
    """State of the last layer after the last step of each window (window, step, feature)."""
    steps = np.moveaxis(np.asarray(windows, dtype="float64"), 1, 0)
    for layer in layers:
        units = len(layer.of_state)
        # A sigmoid is (1 + tanh(x / 2)) / 2: one call serves the gates and the content.
        of_input, of_state, bias = (weights * np.repeat([0.5, 1.0], [3 * units, units]) for weights in layer)
        memory = np.zeros((steps.shape[1], units))
        states = np.zeros((len(steps) + 1, *memory.shape))
        for step, inputs in enumerate(steps):
            gates = inputs @ of_input
            gates += states[step] @ of_state
            gates += bias
            np.tanh(gates, out=gates)
            gates[:, : 3 * units] += 1
            gates[:, : 3 * units] *= 0.5
            take, keep, show, content = np.split(gates, 4, axis=1)
            memory = keep * memory + take * content
            states[step + 1] = show * np.tanh(memory)
        steps = states[1:]
    return steps[-1]


def seeded_layers(width: int, units: int = 64, depth: int = 2, seed: int = 42) -> list[Layer]:
    """Layers with random weights that remember for long: an open forget gate, and state
    weights whose effect neither grows nor dies out."""
    rng, layers = np.random.default_rng(seed), []
    for size in (width, *[units] * (depth - 1)):
        of_state = np.concatenate([np.linalg.qr(rng.normal(size=(units, units)))[0] for _ in range(4)], axis=1)
        bias = np.concatenate([np.zeros(units), np.full(units, 3.0), np.zeros(2 * units)])
        layers.append(Layer(rng.normal(size=(size, 4 * units)) / size**0.5, of_state, bias))
    return layers


def recurrent_sequence_model(model: RecurrentModel) -> Callable[[], Callable[[np.ndarray], np.ndarray]]:
    """A ``make_predict_fn`` for ``models.sequence_scores`` from the model's weights."""
    width = len(model.layers[0].of_input)

    def make() -> Callable[[np.ndarray], np.ndarray]:
        def predict(batch: np.ndarray) -> np.ndarray:
            states = last_states(model.layers, batch.reshape(len(batch), -1, width))
            return _sigmoid(states @ model.readout[1:] + model.readout[0])

        return predict

    return make


def fit_readout(windows: DataFrame, layers: list[Layer], label: str = "target", max_iter: int = 50) -> RecurrentModel:
    """Fit the readout of fixed ``layers`` to labelled windows (``x``, ``label``): the
    last states are computed in batches, stored, and go to MLlib's logistic regression,
    which reads its rows more than once."""
    width = len(layers[0].of_input)

    def make() -> Callable[[np.ndarray], np.ndarray]:
        return lambda batch: last_states(layers, batch.reshape(len(batch), -1, width))

    length = windows.select(F.size("x")).first()[0]
    states = predict_batch_udf(make, return_type=ArrayType(DoubleType()), batch_size=256, input_tensor_shapes=[[length * width]])
    rows = windows.select(array_to_vector(states(F.flatten("x"))).alias("features"), F.col(label).cast("double").alias("label"))
    checkpoint_root(windows.sparkSession)
    fitted = LogisticRegression(maxIter=max_iter, regParam=0.01).fit(rows.checkpoint())
    return RecurrentModel(layers, np.concatenate([[fitted.intercept], fitted.coefficients.toArray()]))


_WEIGHTS = "layer int, name string, shape array<int>, weights array<double>"


def save_model(spark: SparkSession, model: RecurrentModel, path: str) -> None:
    """Store the weights as a Parquet table, one row for each array."""
    arrays = [(i, name, values) for i, layer in enumerate(model.layers) for name, values in layer._asdict().items()]
    arrays.append((len(model.layers), "readout", model.readout))
    rows = [(i, name, list(values.shape), values.ravel().tolist()) for i, name, values in arrays]
    spark.createDataFrame(rows, _WEIGHTS).coalesce(1).write.mode("overwrite").parquet(path)


def load_model(spark: SparkSession, path: str) -> RecurrentModel:
    found = {(r.layer, r.name): np.array(r.weights).reshape(r.shape) for r in spark.read.schema(_WEIGHTS).parquet(path).collect()}
    depth = max(layer for layer, _ in found)
    return RecurrentModel([Layer(*(found[i, name] for name in Layer._fields)) for i in range(depth)], found[depth, "readout"])

"""The recurrent forward pass against a step-by-step loop."""

import math

import numpy as np
import pytest

from tickloom.operators import recurrent, sequences
from tickloom.operators.models import sequence_scores


def looped(model, window):
    """Probability of one window, number by number."""
    def sigmoid(x):
        return 1 / (1 + math.exp(-x))

    steps = [list(row) for row in window]
    for layer in model.layers:
        units = len(layer.of_state)
        state, memory, out = [0.0] * units, [0.0] * units, []
        for row in steps:
            gate = [
                layer.bias[g] + sum(x * layer.of_input[i, g] for i, x in enumerate(row)) + sum(s * layer.of_state[i, g] for i, s in enumerate(state))
                for g in range(4 * units)
            ]
            memory = [sigmoid(gate[units + u]) * memory[u] + sigmoid(gate[u]) * math.tanh(gate[3 * units + u]) for u in range(units)]
            state = [sigmoid(gate[2 * units + u]) * math.tanh(memory[u]) for u in range(units)]
            out.append(state)
        steps = out
    return sigmoid(model.readout[0] + sum(w * s for w, s in zip(model.readout[1:], steps[-1])))


def test_batches_equal_a_loop_and_weights_read_back(spark, tmp_path):
    rng = np.random.default_rng(1)
    model = recurrent.RecurrentModel(recurrent.seeded_layers(3, units=4), rng.normal(size=5))
    recurrent.save_model(spark, model, str(tmp_path / "m"))
    stored = recurrent.load_model(spark, str(tmp_path / "m"))
    windows = rng.normal(size=(9, 5, 3))
    df = spark.createDataFrame([(i, w.tolist()) for i, w in enumerate(windows)], "i long, x array<array<double>>")
    found = sequence_scores(df, recurrent.recurrent_sequence_model(stored), 5, 3, batch_size=4)
    assert {r.i: r.probability for r in found.collect()} == {i: pytest.approx(looped(model, w), rel=1e-12) for i, w in enumerate(windows)}


def test_readout_learns_the_trend_of_all_steps(spark):
    rng = np.random.default_rng(5)
    windows = rng.normal(size=(1200, 6, 2))
    rows = [(i, w.tolist(), int(w[:, 0].sum() > 0)) for i, w in enumerate(windows)]
    df = spark.createDataFrame(rows, "i long, x array<array<double>>, target int")
    model = recurrent.fit_readout(df.where("i < 900"), recurrent.seeded_layers(2, units=24))
    scored = sequence_scores(df.where("i >= 900"), recurrent.recurrent_sequence_model(model), 6, 2).collect()
    assert np.mean([(r.probability > 0.5) == (r.target == 1) for r in scored]) > 0.85


def test_fit_runs_the_layers_once(spark):
    layers, passes = recurrent.seeded_layers(2, 4), spark.sparkContext.accumulator(0)

    class Counted:
        def __getitem__(self, i):
            return layers[i]

        def __iter__(self):
            passes.add(1)
            return iter(layers)

    rng = np.random.default_rng(3)
    rows = [(rng.random((5, 2)).tolist(), i % 2) for i in range(40)]
    recurrent.fit_readout(spark.createDataFrame(rows, "x array<array<float>>, target int").coalesce(1), Counted())
    assert passes.value == 1


def test_more_windows_take_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(sequences, "WINDOWS_A_TASK", 20)
    rows = spark.range(600).selectExpr("concat('s', id % 60) as symbol", "id as ts", "double(id) as f", "int(id % 2) as target")
    windows = sequences.sequence_windows_in_sample(sequences.dealt_by_windows(rows), 5, ["f"])
    assert windows.rdd.getNumPartitions() == 30 and windows.count() == 300


def test_tasks_take_about_as_many_windows_each(spark, monkeypatch):
    monkeypatch.setattr(sequences, "WINDOWS_A_TASK", 20)
    rows = spark.range(600).selectExpr("concat('s', id % 60) as symbol", "id as ts")
    sizes = sequences.dealt_by_windows(rows).rdd.glom().map(len).collect()
    # Two series of ten rows fill a task; one more may join them.
    assert sum(sizes) == 600 and max(sizes) <= 30

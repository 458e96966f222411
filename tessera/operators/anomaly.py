"""Unsupervised reconstruction model (tanh autoencoder) trained data-parallel on Spark.

Rows are dealt into shards by their values. In every Spark job each shard takes some steps on its own rows with NumPy inside
``mapInPandas``, and the executors average the weights (a few hundred numbers) that the shards end up with. Scoring and hidden-layer activations run the same forward pass per Arrow batch.
"""

from __future__ import annotations

import json
from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from tessera.session import cut_lineage


#: Rows whose activations are held at a time.
PIECE = 16_384


class Autoencoder:
    """Layer widths ``[d, h1, ..., d]``; tanh hidden layers and a linear output layer."""

    def __init__(self, widths: list[int], params: list[np.ndarray] | None = None, seed: int = 42):
        self.widths = list(widths)
        if params is None:
            rng = np.random.default_rng(seed)
            params = []
            for a, b in zip(widths[:-1], widths[1:]):
                limit = np.sqrt(6.0 / (a + b))
                params.append(rng.uniform(-limit, limit, size=(a, b)))
                params.append(np.zeros(b))
        self.params = params

    # -- flat parameter vector, for shipping to tasks and for the optimiser
    def flat(self) -> np.ndarray:
        return np.concatenate([p.ravel() for p in self.params])

    def set_flat(self, v: np.ndarray) -> None:
        out, i = [], 0
        for p in self.params:
            out.append(v[i:i + p.size].reshape(p.shape))
            i += p.size
        self.params = out

    def to_json(self) -> str:
        return json.dumps({"widths": self.widths, "flat": self.flat().tolist()})

    @classmethod
    def from_json(cls, text: str) -> "Autoencoder":
        d = json.loads(text)
        m = cls(d["widths"])
        m.set_flat(np.asarray(d["flat"]))
        return m

    def forward(self, x: np.ndarray) -> list[np.ndarray]:
        """Activations of every layer, input first, reconstruction last."""
        acts = [x]
        n_layers = len(self.params) // 2
        for k in range(n_layers):
            z = acts[-1] @ self.params[2 * k] + self.params[2 * k + 1]
            acts.append(z if k == n_layers - 1 else np.tanh(z))
        return acts

    def loss_and_grad(self, x: np.ndarray, times: np.ndarray | float = 1.0) -> tuple[float, np.ndarray]:
        """Sum over rows of the per-row mean squared reconstruction error, and its gradient; each row counts ``times`` times."""
        if len(x) > PIECE:
            times = np.broadcast_to(times, len(x))
            pieces = [self.loss_and_grad(x[i:i + PIECE], times[i:i + PIECE]) for i in range(0, len(x), PIECE)]
            return sum(loss for loss, _ in pieces), sum(gradient for _, gradient in pieces)
        acts = self.forward(x)
        d = x.shape[1]
        diff = acts[-1] - x
        times = np.broadcast_to(times, len(x))[:, None]
        loss = float((times * diff * diff).sum() / d)
        grads = [None] * len(self.params)
        delta = 2.0 * times * diff / d
        n_layers = len(self.params) // 2
        for k in reversed(range(n_layers)):
            grads[2 * k] = acts[k].T @ delta
            grads[2 * k + 1] = delta.sum(axis=0)
            if k > 0:
                delta = (delta @ self.params[2 * k].T) * (1.0 - acts[k] ** 2)
        return loss, np.concatenate([g.ravel() for g in grads])


def _matrix(pdf: pd.Series) -> np.ndarray:
    return np.stack(pdf.to_numpy()).astype(np.float64) if len(pdf) else np.zeros((0, 0))


@dataclass
class Adam:
    """State of the optimiser: weights, running means of gradients and their squares, and the loss at each step."""

    weights: np.ndarray
    mean: np.ndarray
    square: np.ndarray
    losses: list[float]

    @classmethod
    def start(cls, weights: np.ndarray) -> "Adam":
        return cls(weights, np.zeros_like(weights), np.zeros_like(weights), [])

    def step(self, loss: float, gradient: np.ndarray, rows: float, rate: float) -> None:
        """Take a step from the sums over all rows."""
        self.losses.append(loss / rows)
        t, gradient = len(self.losses), gradient / rows
        self.mean = 0.9 * self.mean + 0.1 * gradient
        self.square = 0.999 * self.square + 0.001 * gradient * gradient
        self.weights = self.weights - rate * (self.mean / (1 - 0.9 ** t)) / (np.sqrt(self.square / (1 - 0.999 ** t)) + 1e-8)


#: Steps that a shard takes by itself before the shards' weights are averaged.
LOCAL_STEPS = 15
#: Rows are dealt into at least this many shards, and into more where a shard would exceed so many bytes.
SHARDS, SHARD_BYTES = 8, 64 << 20


def _train_shards(rows: DataFrame, widths: list[int], state: Adam, steps: int, rate: float) -> Adam:
    """One Spark job: every shard takes ``steps`` steps from the same state, and the executors average where they end up."""
    done = len(state.losses)

    def train(batches):
        parts = defaultdict(list)  # plain numbers, which take a fraction of the memory of a frame of arrays
        for pdf in batches:
            for number, shard in pdf.groupby("shard"):
                parts[number].append((_matrix(shard["x"]), shard["times"].to_numpy(float)))
        for number in sorted(parts):
            x, times = map(np.concatenate, zip(*parts.pop(number)))
            model, own = Autoencoder(widths), Adam(state.weights, state.mean, state.square, list(state.losses))
            for _ in range(steps):
                model.set_flat(own.weights)
                own.step(*model.loss_and_grad(x, times), times.sum(), rate)
            values = np.concatenate([[1.0], own.weights, own.mean, own.square, own.losses[done:]])
            yield pd.DataFrame({"values": [values * times.sum()]})

    sums = rows.mapInPandas(train, "values array<double>").select(F.posexplode("values").alias("place", "value")).groupBy("place").agg(F.sum("value"))
    total = np.array([value for _, value in sorted(map(tuple, sums.collect()))])
    weights, mean, square, losses = np.split(total[1:] / total[0], np.cumsum([len(state.weights)] * 3))
    return Adam(weights, mean, square, state.losses + losses.tolist())


def fit_autoencoder(rows: DataFrame, widths: list[int], steps: int = 200, lr: float = 0.01, seed: int = 42,
                    col: str = "x") -> tuple[Autoencoder, list[float]]:
    """Adam on the mean reconstruction error; returns the model and the loss per step.

    Rows are dealt into shards by their values, and equal rows count as one with a weight. In each Spark job the shards take
    ``LOCAL_STEPS`` steps by themselves, then their weights are averaged, so a fit takes few jobs. Shards don't follow from partitions, and
    neither does the result, but for rounding. A table without rows leaves the model as it starts.
    """
    model = Autoencoder(widths, seed=seed)
    distinct = cut_lineage(rows.select(F.col(col).alias("x")).groupBy("x").agg(F.count(F.lit(1)).alias("times")))
    count, state = distinct.count(), Adam.start(model.flat())
    shards = max(SHARDS, -(-count * widths[0] * 8 // SHARD_BYTES))
    dealt = cut_lineage(distinct.withColumn("shard", F.pmod(F.xxhash64("x"), F.lit(shards)).cast("int")).repartition(shards, "shard"))
    while count and len(state.losses) < steps:
        state = _train_shards(dealt, widths, state, min(LOCAL_STEPS, steps - len(state.losses)), lr)
    model.set_flat(state.weights)
    return model, state.losses


def reconstruction_error(rows: DataFrame, model: Autoencoder, col: str = "x", out: str = "error") -> DataFrame:
    """Mean squared reconstruction error per row (all other columns kept)."""
    payload = model.to_json()
    schema = T.StructType(rows.schema.fields + [T.StructField(out, T.DoubleType())])

    def score(batches):
        m = Autoencoder.from_json(payload)
        for pdf in batches:
            if len(pdf) == 0:
                yield pdf.assign(**{out: pd.Series([], dtype="float64")})
                continue
            x = _matrix(pdf[col])
            rec = m.forward(x)[-1]
            yield pdf.assign(**{out: ((rec - x) ** 2).mean(axis=1)})

    return rows.mapInPandas(score, schema)


def hidden_features(rows: DataFrame, model: Autoencoder, layer: int, col: str = "x", out: str = "code") -> DataFrame:
    """Activations of hidden layer ``layer`` (0 is the first hidden layer) as ``array<double>``."""
    payload = model.to_json()
    schema = T.StructType(rows.schema.fields + [T.StructField(out, T.ArrayType(T.DoubleType()))])

    def encode(batches):
        m = Autoencoder.from_json(payload)
        for pdf in batches:
            if len(pdf) == 0:
                yield pdf.assign(**{out: pd.Series([], dtype="object")})
                continue
            h = m.forward(_matrix(pdf[col]))[layer + 1]
            yield pdf.assign(**{out: list(h)})

    return rows.mapInPandas(encode, schema)


def save_autoencoder(spark: SparkSession, model: Autoencoder, path: str) -> None:
    """Write the model as a one-row table (widths and flat weights)."""
    spark.createDataFrame([(model.widths, model.flat().tolist())], "widths array<int>, weights array<double>") \
         .write.mode("overwrite").parquet(path)


def load_autoencoder(spark: SparkSession, path: str) -> Autoencoder:
    row = spark.read.parquet(path).first()
    m = Autoencoder(list(row["widths"]))
    m.set_flat(np.asarray(row["weights"]))
    return m


def column_scales(df: DataFrame, cols: list[str]) -> tuple[list[float], list[float]]:
    """Mean and sample deviation of each column; a column that never varies has deviation 1."""
    row = df.agg(*[F.avg(c) for c in cols], *[F.stddev_samp(c) for c in cols]).first()
    return [m or 0.0 for m in row[:len(cols)]], [s or 1.0 for s in row[len(cols):]]


def scaled_array(df: DataFrame, cols: list[str], means: list[float], deviations: list[float], out: str = "x") -> DataFrame:
    """Columns less their means over their deviations, packed into one ``array<double>``."""
    return df.withColumn(out, F.array(*[((F.col(c) - m) / s).cast("double") for c, m, s in zip(cols, means, deviations, strict=True)]))


def standardized_array(df: DataFrame, cols: list[str], out: str = "x") -> DataFrame:
    """Columns scaled to zero mean and unit sample deviation, packed into one ``array<double>``."""
    return scaled_array(df, cols, *column_scales(df, cols), out)

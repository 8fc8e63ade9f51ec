"""A factorisation machine for binary classification, trained on Spark with parameter averaging.

The margin of a row ``x`` is ``sum(w[i] x[i]) + sum(<v[i], v[j]> x[i] x[j] for i < j)``. The pairs
are never enumerated: their sum is half of ``|sum(v[i] x[i])|**2 - sum(|v[i] x[i]|**2)``.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, pmod, size

from loanloom.llm.arrays import (
    from_list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    sigmoid,
)

# Target number of feature values per training task.
SHARD_VALUES = 2**21


@dataclass(frozen=True)
class GradientDescentParams:
    """Training hyperparameters: the interaction rank and the optimiser settings."""

    rank: int = 8
    rounds: int = 3
    steps_per_round: int = 120
    batch_rows: int = 64
    learning_rate: float = 0.3
    factor_learning_rate: float = 0.05
    l2: float = 0.003
    seed: int = 7


@dataclass(frozen=True)
class SparseRows:
    """Sparse feature rows in CSR format, each with at least one value and no duplicate features."""

    features: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    def take(self, row_indices: np.ndarray) -> SparseRows:
        """Return the rows at ``row_indices``, in that order."""
        lengths = self.offsets[row_indices + 1] - self.offsets[row_indices]
        offsets = lengths_to_offsets(lengths)
        value_indices = np.arange(offsets[-1]) + np.repeat(
            self.offsets[row_indices] - offsets[:-1], lengths
        )
        return SparseRows(
            self.features[value_indices], self.values[value_indices], offsets
        )


@dataclass(frozen=True)
class FactorisationMachine:
    """A model with linear weights in ``parameters[0]`` and latent factors in the remaining rows."""

    parameters: np.ndarray

    def margins(self, rows: SparseRows) -> np.ndarray:
        """Compute the log-odds of each row, in time linear in its number of values."""
        return _forward(self.parameters, rows)[0]

    def descend(
        self, rows: SparseRows, labels, config: GradientDescentParams, seed: int
    ) -> np.ndarray:
        """Return the parameters after one round of mini-batch AdaGrad on the logistic loss."""
        parameters = self.parameters.copy()
        squared_grad_sums = np.ones_like(self.parameters)
        learning_rates = np.array(
            [[config.learning_rate]] + [[config.factor_learning_rate]] * config.rank
        )
        order = np.random.default_rng(seed).permutation(len(labels))
        num_steps = max(
            config.steps_per_round, math.ceil(len(labels) / config.batch_rows)
        )
        for batch_indices in np.resize(order, (num_steps, config.batch_rows)):
            batch = rows.take(batch_indices)
            margins, terms, sums = _forward(parameters, batch)
            row_indices = offsets_to_row_indices(batch.offsets)
            entry_grads = sums[:, row_indices] - terms
            entry_grads[0] = 1
            entry_grads *= (sigmoid(margins) - labels[batch_indices])[
                row_indices
            ] * batch.values
            active_features, inverse_indices = np.unique(
                batch.features, return_inverse=True
            )
            gradient = np.array(
                [np.bincount(inverse_indices, grads) for grads in entry_grads]
            )
            gradient += config.l2 * parameters[:, active_features]
            squared_grad_sums[:, active_features] += gradient**2
            parameters[:, active_features] -= (
                learning_rates
                * gradient
                / np.sqrt(squared_grad_sums[:, active_features])
            )
        return parameters


def _forward(parameters: np.ndarray, rows: SparseRows) -> tuple[np.ndarray, ...]:
    terms = parameters.take(rows.features, axis=1) * rows.values
    starts = rows.offsets[:-1]
    sums = np.add.reduceat(terms, starts, axis=1)
    sum_of_squares = np.add.reduceat(
        np.einsum("ij,ij->j", terms[1:], terms[1:]), starts
    )
    return sums[0] + 0.5 * ((sums[1:] ** 2).sum(axis=0) - sum_of_squares), terms, sums


def fit_factorisation_machine(
    examples: DataFrame, width: int, config: GradientDescentParams
) -> FactorisationMachine:
    """Train on materialised rows of ``doc_id``, ``label``, ``features`` and ``values``.

    Feature indices must be less than ``width``. In each round every shard trains the model on its
    own rows and Spark averages the results, so only model parameters leave the executors. With no
    examples, every margin is 0.
    """
    parameters = np.zeros((1 + config.rank, width))
    num_values = examples.agg(F.sum(size("features"))).first()[0]
    if not num_values:
        return FactorisationMachine(parameters)
    parameters[1:] = np.random.default_rng(config.seed).normal(
        0, 0.01, (config.rank, width)
    )
    model = FactorisationMachine(parameters)
    shard = pmod(F.hash("doc_id"), math.ceil(num_values / SHARD_VALUES))
    for round_index in range(config.rounds):
        model = _run_averaging_round(
            model, examples.withColumn("shard", shard), config, round_index
        )
    return model


def _run_averaging_round(
    model, examples: DataFrame, config: GradientDescentParams, round_index: int
):
    param_columns = [f"p{row}" for row in range(1 + config.rank)]

    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("doc_id")
        features, offsets = from_list_array(shard["features"].combine_chunks())
        rows = SparseRows(
            features, from_list_array(shard["values"].combine_chunks())[0], offsets
        )
        updated_params = model.descend(
            rows, shard["label"].to_numpy(), config, config.seed + round_index
        )
        active_features = np.flatnonzero(np.bincount(features))
        return pa.table(
            [active_features, *updated_params[:, active_features]],
            ["feature", *param_columns],
        )

    schema = "feature long, " + ", ".join(f"{name} double" for name in param_columns)
    shard_params = examples.groupBy("shard").applyInArrow(train_shard, schema)
    means = (
        shard_params.groupBy("feature")
        .agg(*(avg(name).alias(name) for name in param_columns))
        .toArrow()
    )
    parameters = model.parameters.copy()
    # Cast to float32 to mask rounding differences caused by the order in which shards are summed.
    averaged = np.array([means[name].to_numpy() for name in param_columns], np.float32)
    parameters[:, means["feature"].to_numpy()] = averaged
    return FactorisationMachine(parameters)

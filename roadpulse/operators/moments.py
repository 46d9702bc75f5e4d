"""Fit statistics that add up: counts, means and co-moments of features and target.

They are all that a least-squares fit with penalties needs.  One pass over the
rows gives them per group (a fold, a day), groups are merged by adding, and
any number of models is solved from the merged numbers without another look
at the rows.  Means and co-moments are kept rather than plain sums, as sums of
squares lose all digits of a feature that varies little around a large value.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MOMENT_SCHEMA = "rows bigint, means array<double>, comoments array<double>"


@dataclass(frozen=True)
class Moments:
    """``rows``, the mean of each column, and the sums of products of deviations from the means."""

    rows: int
    means: np.ndarray
    comoments: np.ndarray

    @staticmethod
    def from_row(row) -> "Moments":
        """Read one row with the columns of ``MOMENT_SCHEMA``."""
        means = np.array(row["means"], float)
        comoments = np.zeros((len(means), len(means)))
        comoments[np.triu_indices(len(means))] = row["comoments"]
        return Moments(row["rows"], means, comoments + np.triu(comoments, 1).T)

    def __add__(self, other: "Moments") -> "Moments":
        rows = self.rows + other.rows
        shift = other.means - self.means
        means = self.means + shift * (other.rows / rows)
        return Moments(rows, means, self.comoments + other.comoments + np.outer(shift, shift) * (self.rows * other.rows / rows))


def collect_moments(rows: DataFrame, columns: list[str], by: Column | None = None) -> DataFrame:
    """One row of statistics over ``columns`` (finite doubles) for each value of ``by``, as ``part``.

    Tasks combine their rows before anything is exchanged.
    """
    pairs = combinations_with_replacement(columns, 2)
    return rows.groupBy((F.lit(0) if by is None else by).alias("part")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.array(*[F.avg(c) for c in columns]).alias("means"),
        F.array(*[F.covar_pop(a, b) * F.count(F.lit(1)) for a, b in pairs]).alias("comoments"),
    )


@dataclass(frozen=True)
class LinearFit:
    """A fitted regression on features divided by ``scaler_std`` (0 for a constant feature, which counts as 0)."""

    weights: np.ndarray
    intercept: float
    scaler_std: np.ndarray

    @property
    def slopes(self) -> np.ndarray:
        """Weight of each feature before scaling."""
        return np.divide(self.weights, self.scaler_std, out=np.zeros_like(self.weights), where=self.scaler_std > 0)


def fit_elastic_net(moments: Moments, reg_param: float, elastic_net_param: float, sweeps: int = 20_000) -> LinearFit:
    """The exact elastic-net regression of the last column on the others.

    Minimises ``|y - Xw - b|^2 / 2n + reg * mix * |w|_1 + reg * (1 - mix) *
    |w|^2 / (2 sigma)``, the features being divided by their sample standard
    deviation and ``sigma`` being the target's population standard deviation.
    Coordinate descent finds which weights are zero and the signs of the
    others, which then follow from one system of linear equations.  All
    weights are 0 when the target is constant.
    """
    n, d = moments.rows, len(moments.means) - 1
    spread = np.diag(moments.comoments)
    # Deviations that rounding alone explains count as none.
    varies = spread > n * (1e-14 * np.abs(moments.means)) ** 2
    std = np.sqrt(np.where(varies[:d], spread[:d], 0.0) / max(n - 1, 1))
    sigma = float(np.sqrt(spread[d] / n)) if varies[d] else 0.0
    weights = np.zeros(d)
    used = np.flatnonzero(std)
    if sigma and len(used):
        gram = moments.comoments[np.ix_(used, used)] / np.outer(std[used], std[used]) / n
        target = moments.comoments[used, d] / std[used] / n
        lasso, ridge = reg_param * elastic_net_param, reg_param * (1 - elastic_net_param) / sigma
        weights[used] = _solve(gram + ridge * np.eye(len(used)), target, lasso, sweeps)
    slopes = np.divide(weights, std, out=np.zeros(d), where=std > 0)
    return LinearFit(weights, float(moments.means[d] - slopes @ moments.means[:d]), std)


def _solve(gram: np.ndarray, target: np.ndarray, lasso: float, sweeps: int) -> np.ndarray:
    """The w that minimises ``w gram w / 2 - target w + lasso |w|_1``."""
    w = np.zeros(len(target))
    for _ in range(sweeps):
        largest = 0.0
        for j in range(len(w)):
            rest = target[j] - gram[j] @ w + gram[j, j] * w[j]
            new = np.sign(rest) * max(abs(rest) - lasso, 0.0) / gram[j, j]
            largest, w[j] = max(largest, abs(new - w[j])), new
        if largest <= 1e-13 * max(1.0, np.abs(w).max()):
            break
    held = np.flatnonzero(w)
    if len(held):
        exact = np.linalg.lstsq(gram[np.ix_(held, held)], target[held] - lasso * np.sign(w[held]), rcond=None)[0]
        if (np.sign(exact) == np.sign(w[held])).all():
            w[held] = exact
    return w

"""Walk-forward forecasts: each stretch of time is predicted by a linear model of what was known before it."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DAY_US = 86_400_000_000


def linear_prediction(weights: Column, inputs: list[str]) -> Column:
    """The weighted sum of the inputs plus the constant, which comes last among the weights."""
    return reduce(add, [weights[i] * F.col(c) for i, c in enumerate(inputs)]) + weights[len(inputs)]


def ridge_weights(moments: np.ndarray, regularization: float) -> np.ndarray:
    """Weights and constant of a ridge regression on standardized columns.

    ``moments`` holds the sums of products of the columns 1, inputs and label. Columns that
    do not vary get no weight.
    """
    means = moments[0, 1:] / moments[0, 0]
    squares = moments[1:, 1:] / moments[0, 0]
    covariance = squares - np.outer(means, means)
    variance = np.diag(covariance)
    varies = variance > 1e-12 * np.diag(squares)
    weights = np.zeros(len(means) - 1)
    used = np.flatnonzero(varies[:-1])
    if varies[-1] and len(used):
        spread, label_spread = np.sqrt(variance[used]), np.sqrt(variance[-1])
        alike = covariance[np.ix_(used, used)] / np.outer(spread, spread)
        penalty = np.eye(len(used)) * regularization / label_spread
        weights[used] = np.linalg.solve(alike + penalty, covariance[used, -1] / spread) / spread
    return np.append(weights, means[-1] - weights @ means[:-1])


def walk_forward(rows: DataFrame, inputs: list[str], label: str, first_days: int = 30, fold_days: int = 7,
                 regularization: float = 0.01) -> DataFrame:
    """Rows after the first period, with ``fold`` and ``predicted``.

    ``rows`` have ``timestamp`` and ``known``, the moment from which their label was known; it
    is read several times. A fold's model learns from all rows whose label was known at its
    start. Folds without such rows are left out.

    The sums of products that a regression needs are added up once for each fold's new rows
    and then carried forward, so the work does not grow with rows times folds. One task
    solves the models; it gets one small matrix for each fold.
    """
    first, last = rows.agg(F.min(F.unix_micros("timestamp")), F.max(F.unix_micros("timestamp"))).first()
    if first is None:
        return rows.select("*", F.lit(0).alias("fold"), F.lit(0.0).alias("predicted"))
    start, length = first + first_days * DAY_US, fold_days * DAY_US
    folds = (last - start) // length + 1
    columns = [*inputs, label]
    size = len(columns) + 1

    def products(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, np.ndarray] = {}
        for part in parts:
            for fold, group in part.groupby("fold"):
                values = np.column_stack([np.ones(len(group)), group[columns].to_numpy(dtype=float)])
                sums[fold] = sums.get(fold, 0) + values.T @ values
        for fold, total in sums.items():
            yield pd.DataFrame({"fold": fold, "place": np.arange(size * size), "value": total.ravel()})

    def solve(part: pd.DataFrame) -> pd.DataFrame:
        total, found = np.zeros(size * size), []
        by_fold = dict(list(part.groupby("fold")))
        for fold in range(folds):
            if fold in by_fold:
                total[by_fold[fold]["place"]] += by_fold[fold]["value"]
            if total[0]:
                found.append((fold, ridge_weights(total.reshape(size, size), regularization)))
        return pd.DataFrame(found, columns=["fold", "weights"])

    usable = F.greatest(F.ceil((F.unix_micros("known") - F.lit(start)) / F.lit(length)), F.lit(0))
    learned = rows.select(usable.alias("fold"), *columns).where(F.col("fold") < folds)
    sums = learned.mapInPandas(products, "fold long, place int, value double").groupBy("fold", "place").agg(F.sum("value").alias("value"))
    models = sums.groupBy().applyInPandas(solve, "fold int, weights array<double>")
    fold = F.floor((F.unix_micros("timestamp") - F.lit(start)) / F.lit(length)).cast("int")
    return rows.withColumn("fold", fold).where("fold >= 0").join(models, "fold").withColumn(
        "predicted", linear_prediction(F.col("weights"), inputs)).drop("weights")

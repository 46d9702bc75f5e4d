"""How far a model's error could be off by chance: bootstrap intervals from one pass over the readings.

Resampling every reading thousands of times would be far too slow.  Errors of
nearly the same size are interchangeable, so they are counted in narrow
classes first, and the class counts are redrawn instead.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Classes of error size per doubling: sizes within one differ by less than 1 %.
CLASSES_PER_DOUBLING = 100
COLUMNS = "model_id string, rows bigint, rmse double, rmse_low double, rmse_high double, mae double, mae_low double, mae_high double"


def error_classes(scored: DataFrame) -> DataFrame:
    """Rows, absolute and squared errors summed per model and class of error size (some thousands of rows a model)."""
    size = F.abs(F.col("speed_kmh") - F.col("prediction"))
    smallest = F.greatest(size, F.lit(1e-9))
    return scored.groupBy("model_id", F.floor(F.log2(smallest) * CLASSES_PER_DOUBLING).alias("size_class")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum(size).alias("absolute"), F.sum(size * size).alias("squared")
    )


def error_interval(rows: np.ndarray, absolute: np.ndarray, squared: np.ndarray, draws: int = 4000, seed: int = 42) -> tuple:
    """rows, then rmse and mae, each with the 2.5 % and 97.5 % points over ``draws`` samples of as many rows with replacement."""
    n, rng = int(rows.sum()), np.random.default_rng(seed)
    result = [n]
    totals = np.zeros((draws, 2))
    means = np.column_stack([squared / rows, absolute / rows])
    for start in range(0, draws, 500):  # bounds memory to 500 draws of all classes
        totals[start : start + 500] = rng.multinomial(n, rows / n, size=min(500, draws - start)) @ means / n
    for metric, value in enumerate((np.sqrt(squared.sum() / n), absolute.sum() / n)):
        drawn = np.sqrt(totals[:, 0]) if metric == 0 else totals[:, 1]
        result += [float(value), *map(float, np.quantile(drawn, [0.025, 0.975]))]
    return tuple(result)


def error_confidence(scored: DataFrame, model_ids: list[str], draws: int = 4000) -> DataFrame:
    """Error of every model with its 95 % interval; NULL for a model without scored rows.

    ``scored`` holds finite speeds and predictions per ``model_id``.
    """
    classes: dict[str, list] = {}
    for row in error_classes(scored).orderBy("model_id", "size_class").collect():
        classes.setdefault(row["model_id"], []).append((row["rows"], row["absolute"], row["squared"]))
    rows = []
    for model_id in model_ids:
        found = classes.get(model_id)
        rows.append((model_id, *(error_interval(*np.array(found, float).T, draws) if found else (0, *[None] * 6))))
    return scored.sparkSession.createDataFrame(rows, COLUMNS)

"""Correlations between all numeric columns of a table, each pair over the rows where both values are known."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverline.functions import clean_double

_SUMS = ("n", "sum_a", "sum_b", "squares_a", "squares_b", "products")
_LIMITS = ("low_a", "high_a", "low_b", "high_b")


class CoMoments:
    """Sums over pairs of columns that add up across batches of rows; missing values are NaN."""

    def __init__(self, width: int):
        self.sums = np.zeros((len(_SUMS), width, width))
        self.low, self.high = np.full((width, width), np.inf), np.full((width, width), -np.inf)

    def add(self, values: np.ndarray) -> None:
        known = ~np.isnan(values)
        filled, present = np.where(known, values, 0.0), known.astype(float)
        self.sums += [present.T @ present, filled.T @ present, present.T @ filled, (filled**2).T @ present, present.T @ filled**2, filled.T @ filled]
        lowest, highest = np.where(known, values, np.inf), np.where(known, values, -np.inf)
        for other in range(values.shape[1]):
            rows = known[:, other]
            if rows.any():
                self.low[:, other] = np.minimum(self.low[:, other], lowest[rows].min(0))
                self.high[:, other] = np.maximum(self.high[:, other], highest[rows].max(0))


def correlate_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``column_a``, ``column_b``, ``n`` and Pearson ``correlation`` for every unordered pair of the columns.

    NULL and NaN are missing.  The correlation is NULL when fewer than two rows have both values or when
    either column has a single value in them.  Columns are centred and scaled by their overall mean and
    deviation first, so large values don't drown small differences.  Each task hands on one row per pair,
    whatever number of rows it has read.
    """
    names = sorted(columns)
    values = df.select(*[clean_double(f"`{c}`").alias(f"v{i}") for i, c in enumerate(names)])
    overall = values.agg(*[f(f"v{i}") for f in (F.avg, F.stddev_pop) for i in range(len(names))]).first()
    centre, scale = np.array([x or 0.0 for x in overall], float).reshape(2, -1)
    scale = np.where(scale > 0, scale, 1.0)
    first, second = np.triu_indices(len(names), 1)

    def moments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = CoMoments(len(names))
        for batch in batches:
            table = np.stack([column.to_numpy(zero_copy_only=False).astype(float) for column in batch.columns], 1)
            found.add((table - centre) / scale)
        limits = [found.low[first, second], found.high[first, second], found.low[second, first], found.high[second, first]]
        arrays = [pa.array(x) for x in (first, second, *found.sums[:, first, second], *limits)]
        yield pa.RecordBatch.from_arrays(arrays, ["a", "b", *_SUMS, *_LIMITS])

    per_task = values.mapInArrow(moments, "a long, b long, " + ", ".join(f"{c} double" for c in (*_SUMS, *_LIMITS)))
    merged = per_task.groupBy("a", "b").agg(*[F.sum(c).alias(c) for c in _SUMS], *[(F.min if c.startswith("low") else F.max)(c).alias(c) for c in _LIMITS])
    spread = lambda squares, total: F.col(squares) - F.col(total) ** 2 / F.col("n")
    together = F.col("products") - F.col("sum_a") * F.col("sum_b") / F.col("n")
    correlation = together / F.sqrt(spread("squares_a", "sum_a") * spread("squares_b", "sum_b"))
    varied = (F.col("n") >= 2) & (F.col("low_a") < F.col("high_a")) & (F.col("low_b") < F.col("high_b"))
    name = F.array(*[F.lit(c) for c in names])
    return merged.select(name[F.col("a")].alias("column_a"), name[F.col("b")].alias("column_b"), F.col("n").cast("long").alias("n"),
                         F.when(varied, F.greatest(F.least(correlation, F.lit(1.0)), F.lit(-1.0))).alias("correlation"))

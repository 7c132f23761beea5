"""Least-squares fit of the price-erosion curve ``floor + (1 - floor) * exp(-rate * t)``.

The fit is a relational job. Points are first reduced to sufficient statistics
per curve and offset ``t`` (count, sum and sum of squares of the index), so a
curve never holds more entries than there are distinct quarters, even when all
events are pooled into one curve. For a fixed rate the best floor has a closed
form, ``sum((y - e)(1 - e)) / sum((1 - e)^2)`` with ``e = exp(-rate * t)``,
clipped to its bounds. The rate is found by a coarse grid over its bounds and
two finer grids around the best point (steps 0.05, 0.001, 0.00002); the
smallest squared error wins and ties go to the smaller rate. Each Arrow batch
of curves searches the grids for many curves at once.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rxtide.session import ship_package

RATE_BOUNDS = (0.0, 5.0)
FLOOR_BOUNDS = (0.0, 1.5)
GRID_STEPS = (0.05, 0.001, 0.00002)
MIN_POINTS = 4
CHUNK = 256


def _best_of(stats: tuple[np.ndarray, ...], rates: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per curve, the squared error, rate and floor of its best candidate of ``rates`` (curves, candidates)."""
    a, b, sse = (np.zeros(rates.shape) for _ in range(3))
    points = [[x[:, None] for x in point] for point in zip(*(x.T for x in stats))]
    decays = [np.exp(-rates * t) for t, _, _, _ in points]
    for (_, n, s, _), e in zip(points, decays):
        a += n * (1 - e) * (1 - e)
        b += (s - n * e) * (1 - e)
    floor = np.where(a > 0, np.clip(b / np.where(a > 0, a, 1.0), *FLOOR_BOUNDS), 0.0)
    for (_, n, s, q), e in zip(points, decays):
        m = floor + (1 - floor) * e
        sse += q - 2 * s * m + n * m * m
    best = np.argmin(np.where(np.isnan(sse), np.inf, sse), axis=1)[:, None]
    return tuple(np.take_along_axis(x, best, axis=1)[:, 0] for x in (sse, rates, floor))


def _fit_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
    """A batch of curves with their statistics replaced by the fitted rate, floor and squared error."""
    points = batch.column(batch.num_columns - 1)
    counts, found = points.value_lengths().to_numpy(), np.zeros((3, len(points)))
    flat = [x.to_numpy(zero_copy_only=False) for x in points.flatten().flatten()]
    ends = np.cumsum(counts)
    for i in range(0, len(points), CHUNK):
        n = counts[i:i + CHUNK]
        # Shorter curves are filled up with points that count nothing.
        filled = np.arange(n.max()) < n[:, None]
        stats = tuple(np.zeros(filled.shape) for _ in flat)
        for x, values in zip(stats, flat):
            x[filled] = values[ends[i] - n[0]:ends[i + len(n) - 1]]
        lo, hi = RATE_BOUNDS
        rates = np.tile(lo + np.arange(round((hi - lo) / GRID_STEPS[0]) + 1) * GRID_STEPS[0], (len(n), 1))
        best = _best_of(stats, np.clip(rates, lo, hi))
        for wide, step in zip(GRID_STEPS, GRID_STEPS[1:]):
            half = round(wide / step)
            best = _best_of(stats, np.clip(best[1][:, None] + np.arange(-half, half + 1) * step, lo, hi))
        found[:, i:i + CHUNK] = best
    return pa.RecordBatch.from_arrays([*batch.columns[:-1], *map(pa.array, found)],
                                      names=[*batch.schema.names[:-1], "_sse", "_rate", "_floor"])


def fit_erosion(points: DataFrame, group_cols, t: str = "t", y: str = "price_index") -> DataFrame:
    """Fitted rate, floor and point count per group of (t, y) points.

    Uses points with ``t >= 0`` and non-NULL ``y``; groups with fewer than 4
    points get no row. ``floor`` is NULL when the best rate is 0 (unidentified).
    An empty ``group_cols`` pools all points into one curve.
    """
    group_cols = list(group_cols)
    pts = points.where((F.col(t) >= 0) & F.col(y).isNotNull())
    per_t = pts.groupBy(*group_cols, t).agg(
        F.count(F.lit(1)).cast("double").alias("n"), F.sum(y).alias("s"),
        F.sum(F.col(y) * F.col(y)).alias("q"))
    stats = F.struct(F.col(t).cast("double").alias("t"), "n", "s", "q")
    if group_cols:
        curves = per_t.groupBy(*group_cols)
    else:
        curves = per_t.groupBy()
    curves = curves.agg(F.collect_list(stats).alias("_stats"),
                        F.sum("n").cast("long").alias("n_points"))
    curves = curves.where(F.col("n_points") >= MIN_POINTS)
    ship_package(points.sparkSession)
    schema = T.StructType([*curves.drop("_stats").schema.fields,
                           *(T.StructField(c, T.DoubleType()) for c in ("_sse", "_rate", "_floor"))])
    fit = curves.select(*group_cols, "n_points", "_stats").mapInArrow(lambda batches: map(_fit_batch, batches), schema)
    rate = F.col("_rate")
    return fit.select(
        *group_cols, "n_points",
        rate.alias("rate"),
        F.when(rate > 0, F.col("_floor")).alias("floor"),
        F.when(rate > 0, F.lit(math.log(2.0)) / rate).alias("half_life"),
        F.col("_sse").alias("sse"),
    )


def rounded_fit(fit: DataFrame) -> DataFrame:
    """Report form: rate and floor to 3 dp, half-life to 2 dp (half to even)."""
    return (fit.withColumn("erosion_rate", F.bround("rate", 3))
            .withColumn("price_floor", F.bround("floor", 3))
            .withColumn("half_life_q", F.bround("half_life", 2)))

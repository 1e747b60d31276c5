"""Per-group geometric median: the point that minimises the mean great-circle distance.

Spark aggregates each group into a summary of bounded size: the cell centroids of a polar grid
around the current estimate, fine nearby and coarse far away. A task computes the summary's median.
Replacing points with their centroid can only reduce their total distance to any location, so the
summary's minimum mean distance is a lower bound on the group's. An estimate has converged once its
exact mean is close to that bound; otherwise the summary's median becomes the next estimate. Two
iterations are usually enough.
"""

import itertools
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, greatest, lit, log, percentile_approx

from beatbook.functions.geo import (
    EARTH_RADIUS_KM,
    bearing,
    haversine,
    unit_vector,
    unit_vectors,
)
from beatbook.operators.joins import lookup_join
from beatbook.operators.rows import union_by_name
from beatbook.workspace import materialize

# Cell size as a fraction of its distance from the estimate. From the innermost ring to the antipode
# this gives fewer than 50,000 cells, with an error of about 0.01 percent in the lower bound.
_CELL_SHARE = 0.05
_INNERMOST_KM = 0.0002
# Convergence tolerance: relative to the lower bound or in kilometres, whichever is larger.
_TOLERANCE = 0.0005
_UNDAMPED_PASSES = 8

_NUM_STARTS = 8
_MAX_STEPS = 200
_ANGLE_EPSILON = 1e-9


def geometric_medians(points: DataFrame, key: str, weight_col: str) -> DataFrame:
    """Return ``weight``, ``site_lat``, ``site_lon`` and the exact ``mean_km`` per non-null ``key``.

    Each input row has ``lat`` and ``lon``; ``weight_col`` holds the number of points it represents.
    """
    points = materialize(
        points.select(key, "lat", "lon", col(weight_col).alias("weight"))
    )
    estimates = points.groupBy(key).agg(
        percentile_approx("lat", 0.5, 100).alias("site_lat"),
        percentile_approx("lon", 0.5, 100).alias("site_lon"),
    )
    estimate_fields = (
        "site_lat double, site_lon double, mean_km double, floor_km double"
    )
    schema = (
        f"{key} {points.schema[key].dataType.simpleString()}, weight long, {estimate_fields}, "
        "next_lat double, next_lon double"
    )
    tolerance_km = greatest("floor_km", lit(1.0)) * _TOLERANCE
    is_converged = col("mean_km") - col("floor_km") <= tolerance_km

    converged = []
    for iteration in itertools.count():
        summary = _summarise_cells(lookup_join(points, estimates, [key]), key)
        cells = summary.withColumn("stride", lit(_step_size(iteration)))
        evaluated = materialize(
            cells.groupBy(key).applyInPandas(_evaluate_estimate, schema)
        )
        converged.append(evaluated.filter(is_converged))
        unconverged = evaluated.filter(~is_converged)
        if unconverged.isEmpty():
            return union_by_name(*converged).select(
                key, "weight", "site_lat", "site_lon", "mean_km"
            )
        estimates = unconverged.select(key, "next_lat", "next_lon").toDF(
            *estimates.columns
        )


def _step_size(iteration: int) -> float:
    """Return the fraction of the distance that an estimate moves toward the summary's median.

    Of two equally weighted clusters, the distant one always appears more compact, so an estimate
    could oscillate between them indefinitely. To damp this, every other iteration takes a half
    step, and the step size decays in later iterations.
    """
    if iteration < _UNDAMPED_PASSES:
        return 0.5 if iteration % 2 else 1.0
    return 2 / (iteration - _UNDAMPED_PASSES + 3)


def _summarise_cells(points: DataFrame, key: str) -> DataFrame:
    with_distance = points.withColumn(
        "km", haversine("site_lat", "site_lon", "lat", "lon")
    )
    ring = floor(log(greatest("km", lit(_INNERMOST_KM))) / _CELL_SHARE)
    sector = floor(bearing("site_lat", "site_lon", "lat", "lon") / _CELL_SHARE)
    measures = {"km": col("km"), **unit_vector("lat", "lon")}
    cell_keys = [
        key,
        "site_lat",
        "site_lon",
        ring.alias("ring"),
        sector.alias("sector"),
    ]
    return with_distance.groupBy(*cell_keys).agg(
        F.sum("weight").alias("weight"),
        *(F.sum(value * col("weight")).alias(name) for name, value in measures.items()),
    )


def _evaluate_estimate(key: tuple, cells: pd.DataFrame) -> pd.DataFrame:
    """Return a group's estimate, its exact mean distance, the lower bound and the next estimate."""
    cells = cells.sort_values(["ring", "sector"])
    total_weight = cells["weight"].sum()
    weights = cells["weight"].to_numpy() / total_weight
    centroids = cells[["x", "y", "z"]].to_numpy()
    centroids = centroids / np.linalg.norm(centroids, axis=1, keepdims=True)

    # Points spread over the globe can have several local minima, so start the descent from
    # multiple cells, at evenly spaced quantiles of the cumulative weight.
    start_indices = np.unique(
        np.searchsorted(weights.cumsum(), np.arange(_NUM_STARTS) / _NUM_STARTS, "right")
    )
    solutions = (
        _run_weiszfeld(centroids[i], centroids, weights) for i in start_indices
    )
    mean_angle, median = min(solutions, key=lambda solution: solution[0])

    estimate = cells["site_lat"].iloc[0], cells["site_lon"].iloc[0]
    step_size = cells["stride"].iloc[0]
    x, y, z = step_size * median + (1 - step_size) * unit_vectors(*estimate)
    next_estimate = math.degrees(math.atan2(z, math.hypot(x, y))), math.degrees(
        math.atan2(y, x)
    )
    mean_km = cells["km"].sum() / total_weight
    lower_bound_km = mean_angle * EARTH_RADIUS_KM
    return pd.DataFrame(
        [(*key, total_weight, *estimate, mean_km, lower_bound_km, *next_estimate)]
    )


def _weiszfeld_step(
    estimate: np.ndarray, centroids: np.ndarray, weights: np.ndarray
) -> tuple:
    """Return the mean angle from ``estimate`` to the centroids, and the next Weiszfeld step."""
    cosines = np.einsum("ma,a->m", centroids, estimate)
    tangents = centroids - np.outer(cosines, estimate)
    sines = np.sqrt(np.einsum("ma,ma->m", tangents, tangents))
    angles = np.arctan2(sines, cosines)
    direction = np.einsum(
        "m,ma->a", weights / np.maximum(sines, _ANGLE_EPSILON), tangents
    )
    return (weights * angles).sum(), direction / (
        weights / np.maximum(angles, _ANGLE_EPSILON)
    ).sum()


def _run_weiszfeld(
    estimate: np.ndarray, centroids: np.ndarray, weights: np.ndarray
) -> tuple:
    """Run Weiszfeld's algorithm and return the mean angle and the median.

    Each step is doubled while the mean keeps decreasing, because convergence is slow near a
    heavily weighted centroid.
    """
    mean, step = _weiszfeld_step(estimate, centroids, weights)
    for _ in range(_MAX_STEPS):
        start = estimate
        start_mean = mean
        scaled_step = step
        while np.linalg.norm(scaled_step) < 4:
            trial = (start + scaled_step) / np.linalg.norm(start + scaled_step)
            trial_mean, trial_step = _weiszfeld_step(trial, centroids, weights)
            if trial_mean >= mean:
                break
            estimate = trial
            mean = trial_mean
            step = trial_step
            scaled_step = scaled_step * 2
        if start_mean - mean <= 1e-9 * mean:
            break
    return mean, estimate

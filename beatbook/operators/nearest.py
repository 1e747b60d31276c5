"""Exact k-nearest-neighbour joins from points to sites, without a cross join.

Points have the columns ``lat`` and ``lon``, sites ``site_lat`` and ``site_lon``. Each point first
gets a candidate list guaranteed to contain its nearest sites, which is then ranked by haversine
distance. Ties are broken by the site columns, from left to right.
"""

import math
from collections import Counter
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_repeat,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    floor,
    get,
    isnotnull,
    least,
    lit,
    nullif,
    shiftright,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
)
from pyspark.sql.types import ArrayType

from beatbook.functions.geo import haversine, unit_vector, unit_vectors
from beatbook.operators.joins import lookup_join
from beatbook.operators.ranking import top_k_per_group
from beatbook.operators.rows import with_columns_no_pushdown, require_not_null
from beatbook.operators.sizing import collect_if_small
from beatbook.sources.sinks import write_parquet
from beatbook.workspace import materialize, resolve_table_folder

# Sites within this tolerance of the cutoff remain candidates. It exceeds any rounding error.
_EPSILON = 1e-12
# Depth of the octree around the unit sphere (leaves of about 400 metres), and levels per step.
_HALVINGS = 15
_HALVINGS_PER_STEP = 3
# Unroll short lists: Spark generates code for per-site expressions but interprets ``transform``.
_MAX_UNROLLED_LENGTH = 6


def nearest_sites(points: DataFrame, sites: DataFrame, k: int = 1) -> DataFrame:
    """Add ``nearest``: up to ``k`` structs of ``distance_km`` and ``site``, nearest first.

    Coordinates must not be null. Returns no rows if ``sites`` is empty.
    """
    local_sites = collect_if_small(sites)
    if local_sites is None:
        with_candidates = _find_candidates_by_cubes(points, sites, [], k)
    elif local_sites.num_rows:
        k = min(k, local_sites.num_rows)
        with_candidates = points.withColumn(
            "_shortlist", _find_candidates_in_task(local_sites, sites, k)
        )
    else:
        null_sites = lit(None).cast(ArrayType(sites.schema))
        with_candidates = points.filter(lit(False)).withColumn("_shortlist", null_sites)
    max_length = None if local_sites is None else k
    nearest = F.slice(sort_array(_compute_distances("_shortlist", max_length)), 1, k)
    return with_columns_no_pushdown(with_candidates, nearest=nearest).drop("_shortlist")


def nearest_site(points: DataFrame, sites: DataFrame) -> DataFrame:
    """Add the columns of each point's nearest site and ``distance_km``."""
    with_nearest = nearest_sites(points, sites).withColumn("nearest", get("nearest", 0))
    return with_nearest.select(*points.columns, "nearest.site.*", "nearest.distance_km")


def nearest_in_group(points: DataFrame, sites: DataFrame, key: str) -> DataFrame:
    """Like :func:`nearest_site`, but consider only sites with the same ``key`` as the point.

    Points whose group has no site are dropped. A site without coordinates is chosen, with a null
    distance, only if no site in its group has coordinates.
    """
    sites = require_not_null(sites, key)
    site = struct(*sites.drop(key).columns)
    local_sites = collect_if_small(sites)
    max_length = None
    if local_sites is None:
        geocoded_sites = require_not_null(sites, "site_lat", "site_lon").distinct()
        fallbacks = sites.groupBy(key).agg(array(F.min(site)).alias("_stand_in"))
        with_candidates = _find_candidates_by_cubes(
            lookup_join(points, fallbacks, [key]), geocoded_sites, [key], 1
        )
        with_candidates = with_candidates.withColumn(
            "_shortlist", coalesce("_shortlist", "_stand_in")
        )
    else:
        local_sites_df = points.sparkSession.createDataFrame(local_sites)
        sites_by_key = local_sites_df.groupBy(key).agg(
            collect_set(site).alias("_shortlist")
        )
        with_candidates = points.join(broadcast(sites_by_key), key)
        max_length = max(Counter(local_sites[key].to_pylist()).values(), default=1)
    with_nearest = with_columns_no_pushdown(
        with_candidates, nearest=array_min(_compute_distances("_shortlist", max_length))
    )
    distance = nullif("nearest.distance_km", lit(math.inf)).alias("distance_km")
    return with_nearest.select(*points.columns, "nearest.site.*", distance)


def _compute_distances(candidates_col: str, max_length: int | None = None) -> Column:
    """Pair each candidate site with its distance. ``max_length`` bounds the list size, if known."""

    def with_distance(site: Column) -> Column:
        km = haversine("lat", "lon", site["site_lat"], site["site_lon"])
        return struct(
            coalesce(km, lit(math.inf)).alias("distance_km"), site.alias("site")
        )

    if max_length is None or max_length > _MAX_UNROLLED_LENGTH:
        return transform(candidates_col, with_distance)
    sites = (get(candidates_col, i) for i in range(max_length))
    return array(*(when(isnotnull(site), with_distance(site)) for site in sites))


def _haversines(start: np.ndarray, end: np.ndarray) -> np.ndarray:
    hav_lat, hav_lon = np.sin(np.radians(end - start) / 2) ** 2
    return hav_lat + np.cos(np.radians(start[0])) * np.cos(np.radians(end[0])) * hav_lon


def _find_candidates_in_task(local_sites: pa.Table, sites: DataFrame, k: int) -> Column:
    """Find each point's ``k`` nearest sites in a small table with an Arrow UDF, without a shuffle.

    Requires at least ``k`` sites. One matrix product per batch ranks all sites. It is too imprecise
    to resolve ties, so the top candidates are re-ranked with the haversine formula.
    """
    local_sites = local_sites.sort_by(
        [(name, "ascending") for name in local_sites.column_names],
        null_placement="at_start",
    )
    site_structs = local_sites.to_struct_array().combine_chunks()
    site_coords = np.stack([local_sites["site_lat"], local_sites["site_lon"]])

    @arrow_udf(ArrayType(sites.schema))
    def find_candidates(lat: pa.Array, lon: pa.Array) -> pa.Array:
        point_coords = np.stack([lat, lon])
        cosines = np.einsum(
            "ap,as->ps", unit_vectors(*point_coords), unit_vectors(*site_coords)
        )
        cutoff = (
            cosines.max(axis=1) if k == 1 else np.partition(cosines, -k, axis=1)[:, -k]
        )
        point_idx, site_idx = np.nonzero(cosines >= cutoff[:, None] - _EPSILON)
        ranked = site_idx[
            np.lexsort(
                (
                    site_idx,
                    _haversines(point_coords[:, point_idx], site_coords[:, site_idx]),
                    point_idx,
                )
            )
        ]
        top_k_idx = np.searchsorted(point_idx, np.arange(len(lat)))[
            :, None
        ] + np.arange(k)
        offsets = np.arange(len(lat) + 1, dtype=np.int32) * k
        return pa.ListArray.from_arrays(
            offsets, site_structs.take(ranked[top_k_idx.ravel()])
        )

    return find_candidates("lat", "lon")


def _find_candidates_by_cubes(
    points: DataFrame, sites: DataFrame, group_cols: Sequence[str], k: int
) -> DataFrame:
    """Find candidates among any number of sites by descending an octree of cubes containing points.

    A cube inherits its parent's sites and prunes those that are farther from its centre than the
    k-th nearest plus the cube's diagonal. By the triangle inequality none of them can be among the
    k nearest for a point inside. Euclidean and great-circle distances give the same ranking.
    """
    keys = [*group_cols, "_cube"]
    coords = unit_vector("lat", "lon").values()
    max_index = lit(2**_HALVINGS - 1)
    leaf_cube = array(
        *(least(floor((c + 1) * 2 ** (_HALVINGS - 1)), max_index) for c in coords)
    )
    points = points.withColumn("_cube", leaf_cube)
    occupied_cubes = materialize(points.select(*keys).distinct())

    def cube_at_depth(depth: int) -> Column:
        return transform("_cube", lambda index: shiftright(index, _HALVINGS - depth))

    # A checkpoint keeps Spark's size estimate, which every join below multiplies. Writing the table
    # resets the estimate to the actual size, so it cannot blow up for an iterative caller.
    sites = write_parquet(sites, resolve_table_folder(sites.sparkSession, "sites"))
    candidates = sites.select(
        *group_cols,
        array_repeat(lit(0).cast("long"), 3).alias("_cube"),
        struct(*sites.drop(*group_cols).columns).alias("site"),
    )
    for depth in range(_HALVINGS_PER_STEP, _HALVINGS + 1, _HALVINGS_PER_STEP):
        children = occupied_cubes.select(
            *group_cols,
            cube_at_depth(depth - _HALVINGS_PER_STEP).alias("_cube"),
            cube_at_depth(depth).alias("child"),
        ).distinct()
        inherited = lookup_join(candidates, children, keys).withColumn(
            "_cube", col("child")
        )
        candidates = _prune_distant_sites(inherited, keys, side=2 / 2**depth, k=k)
    candidate_lists = candidates.groupBy(*keys).agg(
        collect_list("site").alias("_shortlist")
    )
    return lookup_join(points, candidate_lists, keys, "left").drop("_cube")


def _prune_distant_sites(
    pairs: DataFrame, keys: Sequence[str], side: float, k: int
) -> DataFrame:
    site_coords = unit_vector("site.site_lat", "site.site_lon").values()
    offsets = (
        coord + 1 - (get("_cube", i) + 0.5) * side
        for i, coord in enumerate(site_coords)
    )
    pairs = pairs.withColumn("gap", sqrt(sum(F.pow(offset, 2) for offset in offsets)))
    nearest = top_k_per_group(pairs.select(*keys, "gap"), keys, ["gap"], k)
    search_radii = nearest.groupBy(*keys).agg(
        (F.max("gap") + side * math.sqrt(3) + _EPSILON).alias("reach")
    )
    return materialize(
        lookup_join(pairs, search_radii, keys)
        .filter("gap <= reach")
        .select(*keys, "site")
    )

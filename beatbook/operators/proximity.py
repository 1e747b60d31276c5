"""Distance joins using a global grid index.

The grid consists of latitude bands, each divided into columns that form roughly square cells. One
side of a join is keyed by its own cell and the other is replicated to every cell within the search
radius, so each nearby pair is joined exactly once, even at the poles and across the antimeridian.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    cos,
    explode,
    floor,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    radians,
    sequence,
    xxhash64,
)

from beatbook.functions import ColumnLike, as_column
from beatbook.functions.geo import KM_PER_DEGREE, haversine
from beatbook.operators.aggregates import count_by
from beatbook.operators.box_tree import BoxTree
from beatbook.operators.joins import (
    replicate_to_tiles,
    lookup_join,
    salted_join,
    tile_counts,
)
from beatbook.operators.sizing import shuffle_partitions
from beatbook.workspace import materialize

# Pad the search radius by this factor so that rounding cannot exclude a neighbouring cell.
_MARGIN = 1 + 1e-6
# Above this many events per block, a bounding-box tree is faster than pairwise comparison.
DENSE_BLOCK = 1024
# Each task handles about this many events per side and queries the tree in small batches.
TREE_EVENTS = 2**16
_SEARCHED_AT_ONCE = 256


@dataclass(frozen=True)
class Grid:
    """A grid of cells ``side_km`` high and at most that wide. Coordinates must be valid."""

    side_km: float

    def cell(self, lat: ColumnLike, lon: ColumnLike) -> list[Column]:
        """Return the ``band`` and ``column`` of the cell containing a point."""
        band = self._band(as_column(lat))
        num_columns = self._columns(band)
        column = pmod(floor(as_column(lon) / 360 * num_columns), num_columns)
        return [band.alias("band"), column.alias("column")]

    def visit(self, df: DataFrame, lat: str, lon: str, radius_km: float) -> DataFrame:
        """Replicate each row to every cell within ``radius_km``, adding ``band`` and ``column``."""
        radius_deg = radius_km * _MARGIN / KM_PER_DEGREE
        south = greatest(col(lat) - radius_deg, lit(-90.0))
        north = least(col(lat) + radius_deg, lit(90.0))
        bands = df.withColumn(
            "band", explode(sequence(self._band(south), self._band(north)))
        )
        bands = bands.withColumn("_columns", self._columns(col("band")))

        min_cos_lat = cos(radians(greatest(-south, north)))
        lon_radius = least(radius_deg / min_cos_lat, lit(180.0))
        num_columns = col("_columns")
        west = floor((col(lon) - lon_radius) / 360 * num_columns)
        east = least(
            floor((col(lon) + lon_radius) / 360 * num_columns), west + num_columns - 1
        )
        replicated = bands.withColumn("column", explode(sequence(west, east)))
        return replicated.withColumn("column", pmod("column", num_columns)).drop(
            "_columns"
        )

    def _band(self, lat: Column) -> Column:
        return floor(lat * (KM_PER_DEGREE / self.side_km))

    def _columns(self, band: Column) -> Column:
        side_deg = self.side_km / KM_PER_DEGREE
        min_abs_lat_rad = (F.abs(band + 0.5) - 0.5) * math.radians(side_deg)
        return greatest(ceil(cos(min_abs_lat_rad) * (360 / side_deg)), lit(1))


def join_sites_within_radius(
    points: DataFrame, sites: DataFrame, radius_km: float
) -> DataFrame:
    """Join each point to every site at most ``radius_km`` away, adding ``distance_km``.

    Points have ``lat`` and ``lon``, sites ``site_lat`` and ``site_lon``. Only the sites are
    replicated, so small cells are affordable and few candidate pairs are false positives.
    """
    grid = Grid(radius_km / 3)
    replicated_sites = grid.visit(sites, "site_lat", "site_lon", radius_km)
    pairs = lookup_join(
        points.select("*", *grid.cell("lat", "lon")),
        replicated_sites,
        ["band", "column"],
    )
    with_distance = pairs.withColumn(
        "distance_km", haversine("lat", "lon", "site_lat", "site_lon")
    )
    return with_distance.filter(col("distance_km") <= radius_km).drop("band", "column")


@dataclass(frozen=True)
class SpatiotemporalWindow:
    """A window within ``km`` of an event and from ``first_day`` to ``last_day`` days after it.

    Events have ``lat``, ``lon`` and an integer ``day``. They are joined on blocks a few times the
    size of the window, which limits replication to three or four copies per event.
    """

    km: float
    first_day: int
    last_day: int

    def block(self, keys: Sequence[str]) -> Column:
        """Return an event's blocking key: a hash of ``keys``, its grid cell and its time period."""
        return xxhash64(*keys, *self._grid.cell("lat", "lon"), self._period(0))

    def pairs(
        self, events: DataFrame, others: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        """Join each event to every row of ``others`` in its window with the same ``keys``.

        Columns from ``others`` get the prefix ``other_``. Skewed blocks are salted across tasks.
        """
        prefixed_cols = (
            col(name).alias(f"other_{name}") for name in others.drop(*keys).columns
        )
        targets = others.select(self.block(keys).alias("_block"), *keys, *prefixed_cols)
        joined = salted_join(
            self._visits(events, keys), targets, ["_block", *keys]
        ).drop("_block")
        joined = joined.withColumn(
            "distance_km", haversine("lat", "lon", "other_lat", "other_lon")
        )
        # Evaluate the cheap predicates first so that most pairs skip the haversine calculation.
        return joined.filter(
            (col("other_day") - col("day")).between(self.first_day, self.last_day)
            & (
                F.abs(col("other_lat") - col("lat"))
                <= self.km * _MARGIN / KM_PER_DEGREE
            )
            & (col("distance_km") <= self.km)
        )

    def split_dense(
        self, events: DataFrame, keys: Sequence[str]
    ) -> list[DataFrame] | None:
        """Split events by block density into ``[sparse, dense]``; None if no block is dense."""
        with_block = events.withColumn("_block", self.block(keys))
        dense_blocks = count_by(with_block, ["_block"], "_events").filter(
            col("_events") > DENSE_BLOCK
        )
        if (dense_blocks := materialize(dense_blocks)).isEmpty():
            return None
        flagged = lookup_join(
            with_block,
            dense_blocks,
            ["_block"],
            "left",
            stored=True,
            fact_rows="_events",
        )
        is_sparse = isnull("_events")
        return [
            flagged.filter(condition).select(*events.columns)
            for condition in (is_sparse, ~is_sparse)
        ]

    def tallies(
        self, events: DataFrame, others: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        """Aggregate ``others`` by ``group`` within each event's window, without generating pairs.

        ``others`` must have a non-null ``group`` and a ``weight``. Each output row holds an event,
        a group, and that group's total ``weight``, latest ``other_day`` and minimum
        ``distance_km`` within the window.
        """
        block_keys = ["_block", *keys]
        queries = self._visits(events, keys)
        weight = col("weight").cast("long")
        target_cols = ["lat", "lon", "day", "group", weight]
        targets = others.select(self.block(keys).alias("_block"), *keys, *target_cols)
        counts = materialize(tile_counts(queries, targets, block_keys, TREE_EVENTS))
        queries, targets = replicate_to_tiles(
            queries, targets, counts, block_keys, "inner"
        )
        combined = queries.unionByName(targets, allowMissingColumns=True)
        tile_keys = ["_row", "_column"]
        tiles = combined.repartition(
            shuffle_partitions(combined), *block_keys, *tile_keys
        ).groupBy(*block_keys, *tile_keys)
        event_cols = events.columns
        schema = combined.select(*event_cols, "group", "weight").schema
        return tiles.applyInArrow(
            lambda tile: pa.concat_tables(self._tally(tile, event_cols)),
            schema.add("other_day", "integer").add("distance_km", "double"),
        )

    def _tally(self, tile: pa.Table, event_cols: list[str]) -> Iterator[pa.Table]:
        def extract_coords(table: pa.Table) -> tuple:
            return tuple(table[name].to_numpy() for name in ("lat", "lon", "day"))

        events = tile.filter(tile["group"].is_null())
        others = tile.filter(tile["group"].is_valid())
        output_cols = [*event_cols, "group", "weight", "other_day", "distance_km"]
        yield tile[:0].select(
            [*event_cols, "group", "weight", "day", "lat"]
        ).rename_columns(output_cols)
        if not others.num_rows:
            return
        groups = others["group"].combine_chunks().dictionary_encode()
        group_ids = groups.indices.to_numpy()
        weights = others["weight"].to_numpy()
        tree = BoxTree(extract_coords(others), group_ids, weights, self.km, self._days)
        for offset in range(0, events.num_rows, _SEARCHED_AT_ONCE):
            batch = events.slice(offset, _SEARCHED_AT_ONCE).select(event_cols)
            lat, lon, day = extract_coords(batch)
            matches = tree.search(lat, lon, day + self.first_day)
            columns = [
                *batch.take(matches.query).columns,
                groups.dictionary.take(matches.group),
            ]
            yield pa.table(
                [*columns, matches.weight, matches.last_day, matches.nearest_km],
                output_cols,
            )

    def _visits(self, events: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Replicate each event to every ``_block`` that its window overlaps."""
        periods = sequence(self._period(self.first_day), self._period(self.last_day))
        return (
            self._grid.visit(events, "lat", "lon", self.km)
            .withColumn("period", explode(periods))
            .select(
                xxhash64(*keys, "band", "column", "period").alias("_block"),
                *events.columns,
            )
        )

    @property
    def _days(self) -> int:
        return self.last_day - self.first_day + 1

    @property
    def _grid(self) -> Grid:
        return Grid(4 * self.km)

    def _period(self, day_offset: int) -> Column:
        return floor((col("day") + day_offset) / (2 * self._days))

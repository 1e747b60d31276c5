"""Spatiotemporal range counting with a k-d tree.

Events are split recursively into bounding boxes. A box entirely within the query range contributes
its total, so only boxes on the boundary, and those that may hold the nearest event, are expanded.
The cost of one query grows at most with the two-thirds power of the number of events in range.
"""

import math
from typing import NamedTuple

import numpy as np

from beatbook.functions.geo import EARTH_RADIUS_KM, unit_vectors

_SPACE, _DAY, _GROUP = slice(0, 3), 3, 4


class RangeQueryResult(NamedTuple):
    """One entry per query and group with an event in range, and the number of boxes visited."""

    query: np.ndarray
    group: np.ndarray
    weight: np.ndarray
    last_day: np.ndarray
    nearest_km: np.ndarray
    boxes: int


class BoxTree:
    """A k-d tree of weighted events with group ids, for queries within ``km`` and ``days``."""

    def __init__(
        self,
        events: tuple[np.ndarray, np.ndarray, np.ndarray],
        group: np.ndarray,
        weight: np.ndarray,
        km: float,
        days: int,
    ):
        lat, lon, day = events
        self.chord = 2 * math.sin(min(km / EARTH_RADIUS_KM, math.pi) / 2)
        self.days = days
        self.groups = int(group.max()) + 1
        self.levels = []
        points = np.vstack([unit_vectors(lat, lon), day, group])
        # Split by group first, then on the widest axis relative to the query range.
        axis_scales = np.array([[2 * self.chord + 1e-15]] * 3 + [[days], [1e-30]])
        for height in reversed(range((len(day) - 1).bit_length() + 1)):
            box_starts, box = (
                np.arange(0, len(day), 1 << height),
                np.arange(len(day)) >> height,
            )
            low, high = (
                f.reduceat(points, box_starts, axis=1) for f in (np.minimum, np.maximum)
            )
            self.levels.append((low, high, np.add.reduceat(weight, box_starts)))
            split_axis = ((high - low) / axis_scales).argmax(axis=0)
            order = np.lexsort((points[split_axis[box], np.arange(len(day))], box))
            points, weight = points[:, order], weight[order]

    def search(
        self, lat: np.ndarray, lon: np.ndarray, first_day: np.ndarray
    ) -> RangeQueryResult:
        """Aggregate the events near each point in the time window starting on its ``first_day``."""
        points = unit_vectors(lat, lon)
        num_slots = len(lat) * self.groups
        weight = np.zeros(num_slots, dtype=np.int64)
        last_day = np.full(num_slots, -np.inf)
        nearest_sq_dist = np.full(num_slots, np.inf)
        boxes_visited = 0
        query = np.arange(len(lat))
        box = np.zeros(len(lat), dtype=np.int64)
        counted = np.zeros(len(lat), dtype=bool)
        for lows, highs, totals in self.levels:
            box_exists = box < len(totals)
            query = query[box_exists]
            box = box[box_exists]
            counted = counted[box_exists]
            boxes_visited += len(box)
            low = lows[:, box]
            high = highs[:, box]
            start = first_day[query]
            below = low[_SPACE] - points[:, query]
            above = points[:, query] - high[_SPACE]
            min_sq_dist = (np.maximum(np.maximum(below, above), 0) ** 2).sum(axis=0)
            max_sq_dist = (np.minimum(below, above) ** 2).sum(axis=0)
            in_window = (low[_DAY] >= start) & (high[_DAY] < start + self.days)
            contained = (
                in_window
                & (max_sq_dist <= self.chord**2)
                & (low[_GROUP] == high[_GROUP])
            )

            slot = query * self.groups + low[_GROUP].astype(np.int64)
            to_count = contained & ~counted
            np.add.at(weight, slot[to_count], totals[box[to_count]])
            np.maximum.at(last_day, slot[to_count], high[_DAY, to_count])
            np.minimum.at(nearest_sq_dist, slot[contained], max_sq_dist[contained])

            overlaps_window = (high[_DAY] >= start) & (low[_DAY] < start + self.days)
            to_expand = np.where(
                contained,
                min_sq_dist < nearest_sq_dist[slot],
                overlaps_window & (min_sq_dist <= self.chord**2),
            )
            query = query[to_expand].repeat(2)
            counted = contained[to_expand].repeat(2)
            box = (2 * box[to_expand, None] + [0, 1]).ravel()
        matched = np.flatnonzero(np.isfinite(nearest_sq_dist))
        km = (
            2
            * EARTH_RADIUS_KM
            * np.arcsin(np.minimum(np.sqrt(nearest_sq_dist[matched]) / 2, 1))
        )
        days = last_day[matched].astype(np.int32)
        return RangeQueryResult(
            *np.divmod(matched, self.groups), weight[matched], days, km, boxes_visited
        )

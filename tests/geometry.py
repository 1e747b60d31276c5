"""NumPy reference implementations for checking distances computed in Spark."""

import numpy as np


def distance_km(lat1, lon1, lat2, lon2):
    """Return the haversine distance in kilometres. Arguments follow NumPy broadcasting rules."""
    lat1, lon1, lat2, lon2 = map(np.radians, (lat1, lon1, lat2, lon2))
    lon_term = np.cos(lat1) * np.cos(lat2) * np.sin((lon2 - lon1) / 2) ** 2
    return 12742 * np.arcsin(
        np.sqrt(np.clip(np.sin((lat2 - lat1) / 2) ** 2 + lon_term, 0, 1))
    )


def pairwise_distances(origins: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the distance matrix between (lat, lon) ``origins`` (rows) and ``targets`` (columns)."""
    return distance_km(origins[:, :1], origins[:, 1:], targets[:, 0], targets[:, 1])


def generate_points(
    rng: np.random.Generator, centres: list, n_per_centre: int, std_deg: float
) -> np.ndarray:
    """Sample normally distributed (lat, lon) points around each centre, within valid ranges."""
    points = np.repeat(centres, n_per_centre, axis=0) + rng.normal(
        0, std_deg, (len(centres) * n_per_centre, 2)
    )
    return np.column_stack(
        [points[:, 0].clip(-90, 90), (points[:, 1] + 180) % 360 - 180]
    )


def enumerate_points(points: np.ndarray) -> list[tuple]:
    return [(point_id, *point) for point_id, point in enumerate(points.tolist())]

"""Planar distance between polygons, for which Spark has no built-in function.

An outline is an array with one row per edge: start x, start y, end x, end y and polygon index.
"""

import json

import numpy as np

OUTLINE_COLUMNS = 5

_EDGES_PER_BLOCK = 64


def outline_of(geometry: str | None) -> np.ndarray | None:
    """Return the edges of a GeoJSON Polygon or MultiPolygon with closed rings, otherwise None."""
    try:
        geojson = json.loads(geometry)
        polygons = {
            "Polygon": [geojson["coordinates"]],
            "MultiPolygon": geojson["coordinates"],
        }
        edges = []
        for polygon_id, rings in enumerate(polygons[geojson["type"]]):
            for ring in rings:
                points = np.array([(x, y) for x, y, *_ in ring]) + 0.0
                if (
                    len(ring) < 4
                    or ring[0] != ring[-1]
                    or not np.isfinite(points).all()
                ):
                    return None
                polygon_ids = np.full(len(ring) - 1, polygon_id)
                edges.append(np.column_stack([points[:-1], points[1:], polygon_ids]))
        return np.concatenate(edges)
    except (ValueError, TypeError, KeyError):
        return None


def gap_between(first: np.ndarray, second: np.ndarray) -> float:
    """Return the minimum distance between two outlines, filled using the even-odd rule."""
    if _covers_any_ring_start(first, second) or _covers_any_ring_start(second, first):
        return 0.0
    (blocks_a, min_a, max_a), (blocks_b, min_b, max_b) = _build_edge_blocks(
        first
    ), _build_edge_blocks(second)
    axis_gaps = np.maximum(min_a[:, None] - max_b, min_b - max_a[:, None]).clip(min=0)
    lower_bounds = np.linalg.norm(axis_gaps, axis=2)
    min_dist = np.inf
    for i, j in zip(
        *np.unravel_index(np.argsort(lower_bounds, axis=None), lower_bounds.shape)
    ):
        if lower_bounds[i, j] >= min_dist:
            break
        min_dist = min(
            min_dist, _min_edge_distance(blocks_a[i][:, None], blocks_b[j][None])
        )
    return float(min_dist)


def _build_edge_blocks(
    outline: np.ndarray,
) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Return blocks of consecutive edges and the min and max corners of their bounding boxes."""
    starts = np.arange(0, len(outline), _EDGES_PER_BLOCK)
    endpoints = outline[:, 0:2], outline[:, 2:4]
    mins, maxs = (
        ufunc.reduceat(ufunc(*endpoints), starts) for ufunc in (np.minimum, np.maximum)
    )
    return np.split(outline, starts[1:]), mins, maxs


def _min_edge_distance(first: np.ndarray, second: np.ndarray) -> float:
    """Return 0 if any edge pair intersects, otherwise the minimum endpoint-to-edge distance."""
    min_dist, intersects = np.inf, True
    for edges, other_edges in ((first, second), (second, first)):
        start, end, *points = (
            side[..., x] + 1j * side[..., x + 1]
            for side in (edges, other_edges)
            for x in (0, 2)
        )
        # Transform to local coordinates in which the edge runs from 0 to 1 along the real axis.
        z1, z2 = (
            (point - start) / np.where(end == start, 1, end - start) for point in points
        )
        for point, z in zip(points, (z1, z2)):
            min_dist = min(
                min_dist,
                np.abs(point - start - z.real.clip(0, 1) * (end - start)).min(),
            )
        overlaps = (np.minimum(z1.real, z2.real) <= 1) & (
            np.maximum(z1.real, z2.real) >= 0
        )
        intersects = intersects & overlaps & (z1.imag * z2.imag < 0)
    return 0.0 if intersects.any() else min_dist


def _covers_any_ring_start(outline: np.ndarray, other: np.ndarray) -> bool:
    """Check by ray casting whether ``outline`` covers the first point of any ring in ``other``."""
    is_ring_start = np.append(True, (other[1:, 0:2] != other[:-1, 2:4]).any(axis=1))
    for x, y in other[is_ring_start, 0:2]:
        x1, y1, x2, y2, polygon_ids = outline[
            (outline[:, 1] > y) != (outline[:, 3] > y)
        ].T
        crosses_ray = x < x1 + (y - y1) / (y2 - y1) * (x2 - x1)
        if (np.bincount(polygon_ids[crosses_ray].astype(int)) % 2).any():
            return True
    return False

"""Mapbox Vector Tile (MVT) version 2 encoding: geometry commands in protocol buffers.

Every step is vectorized over a batch of features, using NumPy or Arrow arrays.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pinproof.operators.arrays import expand_ranges, run_ends, run_starts

# Tile size in tile units, and the buffer kept around a tile so lines connect across its edges.
EXTENT = 4096
BUFFER = 64

# Field numbers, geometry types and command ids from the MVT specification.
_TILE_LAYER = 3
_NAME = 1
_FEATURE = 2
_KEY = 3
_VALUE = 4
_EXTENT = 5
_VERSION = 15
_TAGS, _TYPE, _GEOMETRY = 2, 3, 4
_TEXT_VALUE, _COUNT_VALUE = 1, 5
POINT, POLYGON = 1, 3
_MOVE_TO, _LINE_TO, _CLOSE_PATH = 1, 2, 7

COUNT_KEY = "points"
_UNIT_SQUARE = np.array([[0, 0], [1, 0], [1, 1], [0, 1]])


class Vertices(NamedTuple):
    """Ordered vertices in tile coordinates, each with its ring index."""

    xy: np.ndarray
    ring: np.ndarray

    def take(self, selector: np.ndarray) -> "Vertices":
        return Vertices(self.xy[selector], self.ring[selector])

    def following(self) -> np.ndarray:
        """Return each vertex's successor in its ring, wrapping around at the end."""
        next_xy = np.roll(self.xy, -1, axis=0)
        next_xy[run_ends(self.ring)] = self.xy[run_starts(self.ring)]
        return next_xy

    def areas(self, num_rings: int) -> np.ndarray:
        (x, y), (next_x, next_y) = self.xy.T, self.following().T
        return np.bincount(self.ring, x * next_y - next_x * y, num_rings)


def encode_geometries(
    vertices: Vertices, feature_idx: np.ndarray, geom_types: np.ndarray
) -> pa.Array:
    """Encode each feature's geometry, returning empty bytes for features outside the tile.

    ``feature_idx`` maps each ring to its feature, and a point is a ring with a single vertex.
    A polygon that collapses to zero area becomes a unit square so that it stays visible.
    """
    is_shell = run_starts(feature_idx)
    is_point = geom_types[feature_idx] == POINT
    is_collapsed = is_shell & ~is_point & (vertices.areas(len(feature_idx)) == 0)
    vertices = _clip_to_tile(_replace_with_unit_squares(vertices, is_collapsed))
    differs_from_next = (vertices.xy != vertices.following()).any(axis=1)
    vertices = vertices.take(differs_from_next | is_point[vertices.ring])

    areas = vertices.areas(len(feature_idx))
    is_visible = is_point | ((areas != 0) & (areas[is_shell] != 0)[feature_idx])
    vertices = vertices.take(is_visible[vertices.ring])
    # Winding order must be clockwise for shells and counterclockwise for holes.
    direction = np.where((areas > 0) == is_shell, 1, -1)[vertices.ring]
    vertices = vertices.take(
        np.lexsort((direction * np.arange(len(direction)), vertices.ring))
    )
    return _encode_commands(vertices, feature_idx[vertices.ring], len(geom_types))


class LayerEncoder:
    """Accumulates the encoded features of a single tile layer, batch by batch."""

    def __init__(self, name: str, keys: Sequence[str]):
        self._count_key, self._values = len(keys), 0
        self._fields = [
            _encode_number_field(_VERSION, np.array([2])),
            _encode_bytes_field(_NAME, pa.array([name])),
            _encode_number_field(_EXTENT, np.array([EXTENT])),
            _encode_bytes_field(_KEY, pa.array([*keys, COUNT_KEY])),
        ]

    def add(
        self,
        geom_types: np.ndarray,
        geometry: pa.Array,
        properties: pa.Array,
        counts: np.ndarray,
    ) -> None:
        """Add features with their string properties, in key order, and any positive point count."""
        encoded_values = properties.flatten().dictionary_encode()
        unique_counts, count_idx = np.unique(counts, return_inverse=True)
        value_idx = np.column_stack(
            [
                encoded_values.indices.fill_null(-1)
                .to_numpy()
                .reshape(len(geom_types), self._count_key),
                np.where(counts > 0, len(encoded_values.dictionary) + count_idx, -1),
            ]
        )
        feature_idx, key_idx = np.nonzero(value_idx >= 0)
        tag_pairs = np.column_stack(
            [key_idx, self._values + value_idx[feature_idx, key_idx]]
        )
        tags = _encode_bytes_field(
            _TAGS,
            _encode_varints(tag_pairs.ravel(), feature_idx.repeat(2), len(geom_types)),
        )
        messages = _concat_bytes(
            tags,
            _encode_number_field(_TYPE, geom_types),
            _encode_bytes_field(_GEOMETRY, geometry),
        )
        self._fields += [
            _encode_bytes_field(_FEATURE, messages),
            _encode_bytes_field(
                _VALUE, _encode_bytes_field(_TEXT_VALUE, encoded_values.dictionary)
            ),
            _encode_bytes_field(
                _VALUE, _encode_number_field(_COUNT_VALUE, unique_counts)
            ),
        ]
        self._values += len(encoded_values.dictionary) + len(unique_counts)

    def finish(self) -> bytes:
        """Serialize the layer. A tile is the concatenation of its serialized layers."""
        fields = pa.concat_arrays(self._fields)
        body = pc.binary_join(pa.ListArray.from_arrays([0, len(fields)], fields), b"")
        return _encode_bytes_field(_TILE_LAYER, body)[0].as_py()


def _replace_with_unit_squares(vertices: Vertices, ring_mask: np.ndarray) -> Vertices:
    """Replace each ring selected by ``ring_mask`` with a unit square at its first vertex."""
    repeats = np.where(
        ring_mask[vertices.ring], len(_UNIT_SQUARE) * run_starts(vertices.ring), 1
    )
    vertex_idx, corner_idx = expand_ranges(np.zeros_like(repeats), repeats)
    return Vertices(
        vertices.xy[vertex_idx] + _UNIT_SQUARE[corner_idx], vertices.ring[vertex_idx]
    )


def _clip_to_tile(vertices: Vertices) -> Vertices:
    """Clip rings to the tile and its buffer using the Sutherland-Hodgman algorithm."""
    for axis in (0, 1):
        for outward_sign, limit in ((-1, -BUFFER), (1, EXTENT + BUFFER)):
            start, end = vertices.xy, vertices.following()
            start_dist, end_dist = (
                outward_sign * (xy[:, axis] - limit) for xy in (start, end)
            )
            crosses = start_dist * end_dist < 0
            fraction = start_dist / np.where(crosses, start_dist - end_dist, np.inf)
            intersection = np.rint(start + fraction[:, None] * (end - start)).astype(
                np.int64
            )
            candidates = Vertices(
                np.hstack([start, intersection]).reshape(-1, 2), vertices.ring.repeat(2)
            )
            vertices = candidates.take(
                np.column_stack([start_dist <= 0, crosses]).ravel()
            )
    return vertices


def _encode_commands(
    vertices: Vertices, feature_idx: np.ndarray, features: int
) -> pa.Array:
    """Encode each vertex as up to four integers: a command, two zigzag deltas and a ClosePath."""
    deltas = (
        vertices.xy
        - np.roll(vertices.xy, 1, axis=0) * ~run_starts(feature_idx)[:, None]
    )
    is_first = run_starts(vertices.ring)
    is_last = run_ends(vertices.ring)
    line_counts = np.bincount(vertices.ring)[vertices.ring] - 1
    values = np.column_stack(
        [
            np.where(is_first, _MOVE_TO | 1 << 3, _LINE_TO | line_counts << 3),
            (deltas << 1) ^ (deltas >> 63),
            np.full(len(deltas), _CLOSE_PATH | 1 << 3),
        ]
    )
    mask = np.column_stack(
        [
            is_first | np.roll(is_first, 1),
            np.ones(deltas.shape, bool),
            is_last & ~is_first,
        ]
    )
    return _encode_varints(values[mask], feature_idx[mask.nonzero()[0]], features)


def _encode_varints(values: np.ndarray, row_idx: np.ndarray, num_rows: int) -> pa.Array:
    """Encode ``values`` as packed varints, one byte string per row. ``row_idx`` must be sorted."""
    values = values.astype(np.int64)
    sizes = 1 + np.searchsorted(1 << np.arange(7, 63, 7), values, "right")
    value_idx, byte_idx = expand_ranges(np.zeros_like(sizes), sizes)
    octets = (
        values[value_idx] >> 7 * byte_idx & 0x7F
        | (byte_idx < sizes[value_idx] - 1) << 7
    )
    offsets = np.searchsorted(row_idx[value_idx], np.arange(num_rows + 1)).astype(
        np.int32
    )
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(octets.astype(np.uint8))]
    return pa.Array.from_buffers(pa.binary(), num_rows, buffers)


def _concat_bytes(*parts: pa.Array | bytes) -> pa.Array:
    return pc.binary_join_element_wise(*parts, b"")


def _encode_number_field(
    field_number: int, values: np.ndarray, wire_type: int = 0
) -> pa.Array:
    varints = _encode_varints(values, np.arange(len(values)), len(values))
    return _concat_bytes(bytes([field_number << 3 | wire_type]), varints)


def _encode_bytes_field(field_number: int, values: pa.Array) -> pa.Array:
    prefixes = _encode_number_field(
        field_number, pc.binary_length(values).to_numpy(), wire_type=2
    )
    return _concat_bytes(prefixes, values.cast(pa.binary()))

"""S2 cell ids of coordinates, computed in vectorised NumPy inside Arrow batches.

The cell of a point follows the public S2 geometry definition: the point on
the unit sphere is projected onto one of six cube faces, the face coordinates
are warped by the quadratic transform, discretised to 30 levels, and the
(i, j) position is mapped along the Hilbert curve of the face.  The leaf id is
``face << 61 | pos << 1 | 1``; the parent at level L keeps the top
``3 + 2L`` bits followed by a single 1 bit.  Ids are returned as signed
64-bit integers.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from graphloom.session import ship_module

# Executors may not have this package installed: send this module's code with
# the tasks that use it.
ship_module(__name__)

MAX_LEVEL = 30

# Hilbert curve tables of S2: position of each (i, j) quadrant per orientation
# (rows: orientation 0..3; columns: ij = 2*i_bit + j_bit), and the orientation
# change after entering each position (swap = 1, invert = 2).
IJ_TO_POS = np.array([[0, 1, 3, 2], [0, 3, 1, 2], [2, 3, 1, 0], [2, 1, 3, 0]], dtype=np.uint64)
POS_TO_ORIENTATION = np.array([1, 0, 0, 3], dtype=np.int64)


def _face_uv(x, y, z):
    ax, ay, az = np.abs(x), np.abs(y), np.abs(z)
    face = np.where((ax >= ay) & (ax >= az), 0, np.where(ay >= az, 1, 2))
    coord = np.choose(face, [x, y, z])
    face = np.where(coord < 0, face + 3, face)
    u = np.empty_like(x)
    v = np.empty_like(x)
    with np.errstate(divide="ignore", invalid="ignore"):
        for f, (uu, vv) in enumerate(
            [(y / x, z / x), (-x / y, z / y), (-x / z, -y / z), (z / x, y / x), (z / y, -x / y), (-y / z, -x / z)]
        ):
            m = face == f
            u[m] = uu[m]
            v[m] = vv[m]
    return face.astype(np.int64), u, v


def _uv_to_st(u):
    with np.errstate(invalid="ignore"):
        return np.where(u >= 0, 0.5 * np.sqrt(1 + 3 * u), 1 - 0.5 * np.sqrt(1 - 3 * u))


def _st_to_ij(s):
    return np.clip(np.floor(s * (1 << MAX_LEVEL)), 0, (1 << MAX_LEVEL) - 1).astype(np.uint64)


def leaf_cells(lat_deg: np.ndarray, lng_deg: np.ndarray) -> np.ndarray:
    """Level-30 S2 cell ids (as uint64) of points given in degrees."""
    lat = np.radians(lat_deg.astype(np.float64))
    lng = np.radians(lng_deg.astype(np.float64))
    x = np.cos(lat) * np.cos(lng)
    y = np.cos(lat) * np.sin(lng)
    z = np.sin(lat)
    face, u, v = _face_uv(x, y, z)
    i = _st_to_ij(_uv_to_st(u))
    j = _st_to_ij(_uv_to_st(v))
    orientation = face & 1
    pos = np.zeros(len(face), dtype=np.uint64)
    for level in range(MAX_LEVEL - 1, -1, -1):
        ib = (i >> np.uint64(level)) & np.uint64(1)
        jb = (j >> np.uint64(level)) & np.uint64(1)
        ij = (ib << np.uint64(1)) | jb
        p = IJ_TO_POS[orientation, ij.astype(np.int64)]
        pos = (pos << np.uint64(2)) | p
        orientation = orientation ^ POS_TO_ORIENTATION[p.astype(np.int64)]
    return (face.astype(np.uint64) << np.uint64(61)) | (pos << np.uint64(1)) | np.uint64(1)


def parent_cells(leaf: np.ndarray, level: int) -> np.ndarray:
    """Ancestor ids at ``level`` of level-30 ids (uint64): top ``3 + 2*level`` bits, then a 1."""
    lsb = np.uint64(1) << np.uint64(2 * (MAX_LEVEL - level))
    return (leaf & ~((lsb << np.uint64(1)) - np.uint64(1))) | lsb


def cells_at_levels(lat: np.ndarray, lng: np.ndarray, levels: list[int]) -> list[np.ndarray]:
    leaf = leaf_cells(lat, lng)
    return [parent_cells(leaf, level).view(np.int64) for level in levels]


def cell_ids(lat: Column, lng: Column, levels: list[int]) -> Column:
    """An array column of the signed S2 cell ids containing (lat, lng) at ``levels``."""
    levels = list(levels)

    @F.pandas_udf(ArrayType(LongType()))
    def _cells(lat_s: pd.Series, lng_s: pd.Series) -> pd.Series:
        per_level = cells_at_levels(lat_s.to_numpy(dtype=np.float64), lng_s.to_numpy(dtype=np.float64), levels)
        stacked = np.stack(per_level, axis=1) if per_level else np.zeros((len(lat_s), 0), dtype=np.int64)
        return pd.Series(list(stacked))

    return _cells(lat, lng)

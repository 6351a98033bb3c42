"""Postcode geometry: GeoPackage blob decoding, then planar area and centroid.

Decoding bytes into coordinates is the one step Spark SQL cannot express (it has no
bytes-to-double function), so it runs as an Arrow-batched pandas UDF. The same UDF
measures each geometry with NumPy while its coordinates are at hand (ring counts,
shoelace area and centroid) and returns only those numbers, never the coordinates.

A GeoPackage blob is: ``GP``, a version byte, a flags byte (bit 0 byte order with 1 for
little-endian; bits 1-3 the envelope kind; bit 4 empty), an int32 SRS id, the optional
envelope, then a WKB Polygon or MultiPolygon.
"""

from __future__ import annotations

import struct

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Envelope kind (flag bits 1-3) to the number of envelope doubles.
ENVELOPE_DOUBLES = {0: 0, 1: 4, 2: 6, 3: 6, 4: 8}
# Base WKB geometry type codes used by postcode layers.
WKB_POLYGON = 3
WKB_MULTIPOLYGON = 6
GEOMETRY_NAMES = {WKB_POLYGON: "Polygon", WKB_MULTIPOLYGON: "MultiPolygon"}

DECODED = T.StructType(
    [
        T.StructField("geometry_type", T.StringType()),
        T.StructField("n_polygons", T.IntegerType()),
        T.StructField("n_rings", T.IntegerType()),
        T.StructField("n_points", T.IntegerType()),
        T.StructField("area_m2", T.DoubleType()),
        T.StructField("x_centroid", T.DoubleType()),
        T.StructField("y_centroid", T.DoubleType()),
    ]
)


def _wkb_type(code: int) -> tuple[int, int]:
    """Base type and coordinate count of a WKB type code (ISO or extended flags)."""
    dims = 2
    if code & 0x80000000:
        dims += 1
    if code & 0x40000000:
        dims += 1
    code &= 0x0FFFFFFF
    if code >= 1000:
        dims = {1: 3, 2: 3, 3: 4}.get(code // 1000, 2)
        code %= 1000
    return code, dims


def _read_polygon(buf: bytes, pos: int, index: int, rings: list) -> int:
    order = "<" if buf[pos] == 1 else ">"
    code, dims = _wkb_type(struct.unpack_from(order + "I", buf, pos + 1)[0])
    if code != WKB_POLYGON:
        raise ValueError(f"expected a polygon, found WKB type {code}")
    n_rings = struct.unpack_from(order + "I", buf, pos + 5)[0]
    pos += 9
    dtype = np.dtype("<f8" if order == "<" else ">f8")
    for r in range(n_rings):
        n_points = struct.unpack_from(order + "I", buf, pos)[0]
        pos += 4
        coords = np.frombuffer(buf, dtype=dtype, count=n_points * dims, offset=pos)
        coords = coords.reshape(n_points, dims).astype(np.float64)
        pos += 8 * n_points * dims
        rings.append((index, r > 0, coords[:, 0], coords[:, 1]))
    return pos


def decode_geopackage_blob(blob: bytes | None) -> dict | None:
    """Decode one blob into its type name, polygon count and rings; NULL stays NULL."""
    if blob is None:
        return None
    buf = bytes(blob)
    if buf[:2] != b"GP":
        raise ValueError("not a GeoPackage geometry blob")
    flags = buf[3]
    envelope = ENVELOPE_DOUBLES.get((flags >> 1) & 0x07, 0)
    empty = bool(flags & 0x10)
    pos = 8 + 8 * envelope
    if pos >= len(buf):
        return {"geometry_type": None, "n_polygons": 0, "rings": []}
    order = "<" if buf[pos] == 1 else ">"
    code, _ = _wkb_type(struct.unpack_from(order + "I", buf, pos + 1)[0])
    name = GEOMETRY_NAMES.get(code)
    rings: list = []
    if empty:
        return {"geometry_type": name, "n_polygons": 0, "rings": rings}
    if code == WKB_POLYGON:
        _read_polygon(buf, pos, 0, rings)
        n_polygons = 1
    elif code == WKB_MULTIPOLYGON:
        n_polygons = struct.unpack_from(order + "I", buf, pos + 5)[0]
        part = pos + 9
        for k in range(n_polygons):
            part = _read_polygon(buf, part, k, rings)
    else:
        raise ValueError(f"unsupported WKB type {code}")
    return {"geometry_type": name, "n_polygons": n_polygons, "rings": rings}


def ring_moments(x: np.ndarray, y: np.ndarray, x0: float, y0: float) -> tuple[float, float, float]:
    """Signed shoelace area and first moments of one ring, relative to (x0, y0).

    The ring is closed implicitly: the edge from the last point back to the first is
    included (it has zero length when the ring repeats its first point).
    """
    if len(x) == 0:
        return 0.0, 0.0, 0.0
    xs, ys = x - x0, y - y0
    xn, yn = np.roll(xs, -1), np.roll(ys, -1)
    cross = xs * yn - xn * ys
    return float(cross.sum() / 2.0), float(((xs + xn) * cross).sum() / 6.0), float(((ys + yn) * cross).sum() / 6.0)


def measure(decoded: dict | None) -> dict | None:
    """Counts, area net of holes and area-weighted centroid of a decoded geometry.

    Each ring is oriented so its own area is positive, then outer rings add and holes
    subtract, so winding does not matter. Coordinates are shifted to the first vertex
    before multiplying, which keeps the precision of large projected coordinates.
    """
    if decoded is None:
        return None
    rings = decoded["rings"]
    out = {
        "geometry_type": decoded["geometry_type"],
        "n_polygons": decoded["n_polygons"],
        "n_rings": len(rings),
        "n_points": int(sum(len(r[2]) for r in rings)),
        "area_m2": 0.0,
        "x_centroid": None,
        "y_centroid": None,
    }
    if not rings:
        return out
    x0, y0 = float(rings[0][2][0]) if len(rings[0][2]) else 0.0, float(rings[0][3][0]) if len(rings[0][3]) else 0.0
    area = mx = my = 0.0
    for _, hole, x, y in rings:
        a, cx, cy = ring_moments(x, y, x0, y0)
        orient = -1.0 if a < 0 else 1.0
        sign = -1.0 if hole else 1.0
        area += sign * abs(a)
        mx += sign * orient * cx
        my += sign * orient * cy
    out["area_m2"] = area
    if area != 0:
        out["x_centroid"] = mx / area + x0
        out["y_centroid"] = my / area + y0
    return out


@F.pandas_udf(DECODED)
def measure_geometry(blobs: pd.Series) -> pd.DataFrame:
    """Arrow-batched: decode each GeoPackage blob and measure it; NULL stays NULL."""
    measured = [measure(decode_geopackage_blob(b)) for b in blobs]
    cols = {f.name: [None if m is None else m[f.name] for m in measured] for f in DECODED.fields}
    for name in ("n_polygons", "n_rings", "n_points"):
        cols[name] = pd.array(cols[name], dtype="Int32")
    for name in ("area_m2", "x_centroid", "y_centroid"):
        cols[name] = pd.array(cols[name], dtype="Float64")
    return pd.DataFrame(cols)

"""Postcode polygons: blob decoding, area net of holes and the area-weighted centroid."""

from __future__ import annotations

import pytest

from stemtafel.operators.dimensions import postcode_dimension, postcode_polygons
from stemtafel.schemas import POSTCODE_AREA

from . import fixtures as fx


def cases(clockwise: bool, big_endian: bool):
    sq = fx.square(237000, 584000, 237100, 584100, clockwise)
    holed = [fx.square(0, 0, 10, 10, clockwise), fx.square(1, 1, 3, 3, not clockwise)]
    multi = [[fx.square(0, 0, 2, 2, clockwise)], [fx.square(10, 0, 14, 4, clockwise)]]
    return [
        (1, "1000AA", 25, 10, fx.gpkg_blob(fx.wkb_polygon([sq], big_endian), True, big_endian)),
        (2, "2000BB", -99997, 10, fx.gpkg_blob(fx.wkb_polygon(holed, big_endian), False, big_endian)),
        (3, "3000CC", 0, 10, fx.gpkg_blob(fx.wkb_multipolygon(multi, big_endian), True, big_endian)),
        (4, "4000DD", -5, 0, fx.gpkg_blob(fx.wkb_polygon([], big_endian), True, big_endian, empty=True)),
        (5, "5000EE", None, None, None),
    ]


@pytest.mark.parametrize("clockwise", [False, True])
@pytest.mark.parametrize("big_endian", [False, True])
def test_area_and_centroid(spark, clockwise, big_endian):
    df = spark.createDataFrame(cases(clockwise, big_endian), POSTCODE_AREA)
    got = {r["postcode"]: r for r in postcode_dimension(df).collect()}
    assert got["1000AA"]["population"] == 25
    assert got["1000AA"]["area_m2"] == pytest.approx(10000)
    assert got["1000AA"]["x_centroid"] == pytest.approx(237050)
    assert got["1000AA"]["y_centroid"] == pytest.approx(584050)
    assert got["2000BB"]["population"] is None
    assert got["2000BB"]["area_m2"] == pytest.approx(96)
    assert got["2000BB"]["x_centroid"] == pytest.approx(5.125)
    assert got["2000BB"]["y_centroid"] == pytest.approx(5.125)
    assert got["3000CC"]["population"] == 0
    assert got["3000CC"]["area_m2"] == pytest.approx(20)
    assert got["3000CC"]["x_centroid"] == pytest.approx(9.8)
    assert got["3000CC"]["y_centroid"] == pytest.approx(1.8)
    assert got["4000DD"]["population"] == -5
    assert got["4000DD"]["area_m2"] == 0
    assert got["4000DD"]["x_centroid"] is None
    assert got["5000EE"]["area_m2"] is None and got["5000EE"]["x_centroid"] is None


def test_polygon_counts(spark):
    df = spark.createDataFrame(cases(False, False), POSTCODE_AREA)
    got = {r["postcode"]: r for r in postcode_polygons(df).collect()}
    assert (got["1000AA"]["geometry_type"], got["1000AA"]["n_polygons"], got["1000AA"]["n_rings"], got["1000AA"]["n_points"]) == ("Polygon", 1, 1, 5)
    assert (got["2000BB"]["n_rings"], got["2000BB"]["n_points"]) == (2, 10)
    assert (got["3000CC"]["geometry_type"], got["3000CC"]["n_polygons"], got["3000CC"]["n_rings"]) == ("MultiPolygon", 2, 2)
    assert (got["4000DD"]["n_polygons"], got["4000DD"]["n_rings"], got["4000DD"]["n_points"]) == (0, 0, 0)
    assert got["5000EE"]["geometry_type"] is None and got["5000EE"]["n_points"] is None
    assert got["2000BB"]["population"] == -99997

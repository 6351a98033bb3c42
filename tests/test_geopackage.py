"""The GeoPackage reader on small files that the test writes."""

from __future__ import annotations

import sqlite3
from collections import Counter

from stemtafel.sources.geopackage import read_postcode_geopackage


def write_layer(path, rows):
    con = sqlite3.connect(path)
    con.execute('CREATE TABLE "post code" (fid INTEGER PRIMARY KEY, postcode6 TEXT, aantal_inwoners INTEGER, other TEXT, geom BLOB)')
    con.executemany('INSERT INTO "post code" VALUES (?, ?, ?, ?, ?)', rows)
    con.commit()
    con.close()


def test_all_rows_of_all_files_are_read_once(spark, tmp_path):
    # Rowids with wide gaps, one below zero, missing values, and a file with an empty layer.
    ids = [-5, 1, 2, 3, 4, 5, 900, 10**15, 10**15 + 1]
    first = [(i, f"{i}AA", None if i == 2 else i % 100, "x", None if i == 3 else bytes([i % 7])) for i in ids]
    paths = [str(tmp_path / name) for name in ("a.gpkg", "b.gpkg", "c.gpkg")]
    for path, rows in zip(paths, [first, [], [(1, None, -99997, None, b"")]]):
        write_layer(path, rows)
    for rows_per_slice in (None, 2):
        got = read_postcode_geopackage(spark, paths, "post code", rows_per_slice).collect()
        want = [(r[1], r[2], r[4]) for r in first] + [(None, -99997, b"")]
        assert Counter((p, n, None if g is None else bytes(g)) for p, n, g in got) == Counter(want)
    assert read_postcode_geopackage(spark, paths[1], "post code").collect() == []

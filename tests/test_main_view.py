"""The published view on a small invented election, computed by hand."""

from __future__ import annotations

from stemtafel import schemas
from stemtafel.plans import star

from . import fixtures as fx


def candidate(district, party, nr, last, first, infix=None, gender="v"):
    return (district, "1", party, nr, last, "A.", infix, first, gender, "Stad", "NL", "NL")


def test_all_columns_of_the_published_view(spark, tmp_path):
    hall, bus = "Stembureau Hal (postcode: 1000 AA)", "Stembureau Bus"
    staged = spark.createDataFrame(
        [
            ("Alfa", 1, 1, 10, hall, "0014::SB1", "Noorddorp", "0014", "Noord", "1"),
            ("Alfa", 1, 2, None, hall, "0014::SB1", "Noorddorp", "0014", "Noord", "1"),
            ("Beta", 2, 1, 5, hall, "0014::SB1", "Noorddorp", "0014", "Noord", "1"),
            ("Beta", 2, 9, 3, bus, "0014::SB2", "Noorddorp", "0014", "Noord", "1"),
            # The same party id under a second name.
            ("Bèta", 2, 1, 4, bus, "0014::SB2", "Noorddorp", "0014", "Noord", "1"),
        ],
        schemas.STAGED_VOTE,
    )
    candidates = spark.createDataFrame(
        [candidate("alle", "Alfa", "1", "Visser", "Anna"), candidate("1", "Beta", "1", "Wit", "Bram", "de", "m")],
        schemas.CANDIDATE_LIST,
    )
    blob = bytearray(fx.gpkg_blob(fx.wkb_polygon([fx.square(0, 0, 10, 20)])))
    postcodes = spark.createDataFrame([(1, "1000AA", 45, 20, blob)], schemas.POSTCODE_AREA)
    star.write_star_schema(star.build_star_tables(staged, candidates, postcodes), str(tmp_path / "star"))
    main = star.publish_main_view(spark, str(tmp_path / "star"), "main_of_test")
    assert main.columns == schemas.MAIN_COLUMNS and len(main.columns) == 23

    place = ("1", "Noord", "0014", "Noorddorp")
    at_hall, at_bus = place + ("0014::SB1", "Hal", "1000AA"), place + ("0014::SB2", None, None)
    area, no_area, nobody = (5.0, 10.0, 45, 200.0), (None,) * 4, (None,) * 6
    anna = ("f2c9b0a6", "Anna", None, "Visser", "v", "NL")
    bram = ("e3bbe563", "Bram", "de", "Wit", "m", "NL")
    expected = [
        at_hall + (1, "Alfa", 1) + anna + (10, 10, 15) + area,
        at_hall + (1, "Alfa", 2) + nobody + (None, 10, 15) + area,
    ]
    for name in ("Beta", "Bèta"):
        expected += [
            at_hall + (2, name, 1) + bram + (5, 5, 15) + area,
            at_bus + (2, name, 9) + nobody + (3, 7, 7) + no_area,
            at_bus + (2, name, 1) + bram + (4, 7, 7) + no_area,
        ]
    assert sorted(map(repr, (tuple(r) for r in main.collect()))) == sorted(map(repr, expected))

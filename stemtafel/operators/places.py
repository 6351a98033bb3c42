"""Stations and postcodes on the map: the nearest station, and how densely built a place is.

Coordinates are metres. Places are compared through squares of the map, never all with all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.geometry import measure_geometry
from ..functions.stats import share
from ..functions.text import station_postcode
from ..session import ensure_checkpoint_dir
from .dimensions import SUPPRESSED_POPULATION

# Sides of the nested squares that narrow down the nearest place; each divides the one before.
# The earth has some 500 squares of the largest size.
SQUARE_SIDES = (2.0**20, 2.0**17, 2.0**14, 2.0**11)
# The surroundings of a station: dwellings up to this distance.
NEARBY_METRES = 1000.0
URBANITY_CLASSES = 5


def _square(side: float) -> F.Column:
    return F.struct(F.floor(F.col("x") / side).alias("i"), F.floor(F.col("y") / side).alias("j"))


def _drop_farther(boxes: DataFrame) -> DataFrame:
    """Keep, for each point, the boxes that may hold its nearest place.

    A box can be left out when its nearest edge is farther than the far corner of another one.
    """
    x, y = F.col("x"), F.col("y")
    zero = F.lit(0.0)
    near_x, near_y = F.greatest(F.col("x_min") - x, x - F.col("x_max"), zero), F.greatest(F.col("y_min") - y, y - F.col("y_max"), zero)
    far_x, far_y = F.greatest(x - F.col("x_min"), F.col("x_max") - x), F.greatest(y - F.col("y_min"), F.col("y_max") - y)
    measured = boxes.withColumns({"near": near_x * near_x + near_y * near_y, "far": far_x * far_x + far_y * far_y})
    closest = F.min("far").over(Window.partitionBy("x", "y"))
    return measured.withColumn("closest", closest).where("near <= closest")


def nearest_place(points: DataFrame, places: DataFrame) -> DataFrame:
    """The nearest of ``places`` (``x``, ``y``, ``label``) for each distinct point (``x``, ``y``).

    Returns ``x``, ``y``, ``label`` and ``distance``; ties go to the smallest label. Points get
    no row when there are no places. The search goes from large squares to small ones and
    follows only those that may hold the nearest place, so a point meets few places however
    far away or crowded they are.
    """
    bounds = [F.min("x").alias("x_min"), F.max("x").alias("x_max"), F.min("y").alias("y_min"), F.max("y").alias("y_max")]
    first = places.groupBy(_square(SQUARE_SIDES[0]).alias("square")).agg(*bounds)
    all_first = first.agg(F.collect_list(F.struct("square", "x_min", "x_max", "y_min", "y_max"))).scalar()
    found = points.select("x", "y").distinct().withColumn("boxes", all_first).select("x", "y", F.inline("boxes"))
    for outer, inner in zip(SQUARE_SIDES, SQUARE_SIDES[1:]):
        boxes = places.groupBy(_square(outer).alias("square"), _square(inner).alias("inner")).agg(*bounds)
        found = _drop_farther(found).select("x", "y", "square").join(boxes, "square").drop("square").withColumnRenamed("inner", "square")
    last = places.select(_square(SQUARE_SIDES[-1]).alias("square"), F.col("x").alias("place_x"), F.col("y").alias("place_y"), "label")
    dx, dy = F.col("x") - F.col("place_x"), F.col("y") - F.col("place_y")
    compared = _drop_farther(found).select("x", "y", "square").join(last, "square").withColumn("squared", dx * dx + dy * dy)
    nearest = compared.groupBy("x", "y").agg(F.min(F.struct("squared", "label")).alias("best"))
    return nearest.select("x", "y", "best.label", F.sqrt("best.squared").alias("distance"))


def nearest_polling_station(stations: DataFrame, postcodes: DataFrame) -> DataFrame:
    """Each row of the postcode table with its nearest station and the distance to it.

    A station lies at the centroid of the postcode in its label. Of several stations at one
    distance, that with the smallest id is taken. Postcodes without a centroid have no station.
    """
    ensure_checkpoint_dir(postcodes.sparkSession)
    areas = postcodes.select("postcode", "population", F.col("x_centroid").alias("x"), F.col("y_centroid").alias("y")).checkpoint()
    located = areas.where("x IS NOT NULL AND y IS NOT NULL")
    places = stations.join(located, "postcode").groupBy("x", "y").agg(F.min("id").alias("label")).checkpoint()
    return areas.join(nearest_place(located, places), ["x", "y"], "left").select(
        "postcode", "population", F.col("label").alias("bureau_id"), F.col("distance").alias("distance_m")
    )


def postcode_places(postcode_area: DataFrame) -> DataFrame:
    """``fid``, ``postcode``, ``dwellings`` and the centroid ``x``, ``y`` of areas that have one."""
    shape = measure_geometry(F.col("geom"))
    dwellings = F.coalesce(F.nullif(F.col("aantal_woningen"), F.lit(SUPPRESSED_POPULATION)), F.lit(0))
    measured = postcode_area.select("fid", F.col("postcode6").alias("postcode"), dwellings.alias("dwellings"), shape.alias("shape"))
    return measured.select(
        "fid", "postcode", "dwellings", F.col("shape.x_centroid").alias("x"), F.col("shape.y_centroid").alias("y")
    ).where("x IS NOT NULL AND y IS NOT NULL")


def dwellings_nearby(points: DataFrame, places: DataFrame, metres: float = NEARBY_METRES) -> DataFrame:
    """``x``, ``y`` and the ``dwellings`` of all places up to ``metres`` away, for each distinct point."""
    around = F.transform(F.sequence(F.lit(0), F.lit(8)), lambda k: F.struct(
        (F.floor(F.col("x") / metres) + k % 3 - 1).alias("i"), (F.floor(F.col("y") / metres) + F.floor(k / 3) - 1).alias("j")
    ))
    sums = places.groupBy("x", "y").agg(F.sum("dwellings").alias("dwellings"))
    copies = sums.select(F.inline(around), F.col("x").alias("place_x"), F.col("y").alias("place_y"), "dwellings")
    at = points.select("x", "y").distinct().select("x", "y", F.floor(F.col("x") / metres).alias("i"), F.floor(F.col("y") / metres).alias("j"))
    dx, dy = F.col("x") - F.col("place_x"), F.col("y") - F.col("place_y")
    within = F.when(dx * dx + dy * dy <= metres * metres, F.col("dwellings"))
    return at.join(copies, ["i", "j"], "left").groupBy("x", "y").agg(F.coalesce(F.sum(within), F.lit(0)).alias("dwellings"))


def party_votes_by_urbanity(vote: DataFrame, places: DataFrame, metres: float = NEARBY_METRES) -> DataFrame:
    """Votes and share per party in five classes of stations, from the most rural (1) to the most urban (5).

    Stations are ranked by the dwellings within ``metres`` of their postcode's centroid, those
    with equally many in the same class. Votes of stations without a place have no class.
    ``places`` is the table that ``postcode_places`` makes.
    """
    ensure_checkpoint_dir(vote.sparkSession)
    total = F.coalesce(F.sum("votes").cast("bigint"), F.lit(0).cast("bigint"))
    labels = vote.groupBy("bureau_id", "bureau", "party_id").agg(total.alias("votes")).withColumn("postcode", station_postcode("bureau")).checkpoint()
    places = places.checkpoint()
    centroids = places.groupBy("postcode").agg(F.min_by(F.struct("x", "y"), "fid").alias("at")).select("postcode", "at.*")
    stations = labels.select("bureau_id", "postcode").distinct().join(centroids, "postcode")
    built = stations.join(dwellings_nearby(stations, places, metres), ["x", "y"]).select("postcode", "dwellings").checkpoint()
    # The ranking sees one row per number of dwellings, which no number of stations can raise.
    sizes = built.groupBy("dwellings").agg(F.count("*").alias("n"))
    fewer = F.sum("n").over(Window.orderBy("dwellings")) - F.col("n")
    ranked = sizes.select("dwellings", fewer.alias("fewer"), F.sum("n").over(Window.partitionBy()).alias("n_all"))
    classes = ranked.select("dwellings", F.expr(f"1 + {URBANITY_CLASSES} * fewer div n_all").cast("int").alias("urbanity"))
    by_postcode = built.distinct().join(classes, "dwellings").select("postcode", "urbanity")
    sums = labels.join(by_postcode, "postcode", "left").groupBy("urbanity", "party_id").agg(total.alias("votes"))
    return sums.withColumn("group_votes", F.sum("votes").over(Window.partitionBy("urbanity"))).withColumn(
        "share", share(F.col("votes"), F.col("group_votes"))
    )

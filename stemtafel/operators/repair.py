"""Repair of staged votes: one name per id, and each station's votes once.

The dimensions are distinct over id and name, so a second spelling of a name repeats every
vote row joined through it; a station that was staged twice counts twice.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import schemas
from ..session import ensure_checkpoint_dir
from .dimensions import dealt_by_station

# Name columns of the staged votes with the id that each of them belongs to.
NAMED_IDS = {"party": "party_id", "kieskring": "kieskring_id", "gemeente": "gemeente_id", "bureau": "bureau_id"}
VOTE_KEY = ["kieskring_id", "gemeente_id", "bureau_id", "party_id", "candidate_nr"]


def usual_names(staged: DataFrame) -> DataFrame:
    """``kind``, ``id`` and ``name``: the name that most rows of an id carry.

    Ties go to the smallest name by code point. Ids without any name are left out. Rows are
    counted per station and party first, so the four kinds of names need one scan.
    """
    labels = staged.groupBy(*NAMED_IDS, *NAMED_IDS.values()).agg(F.count("*").alias("n_rows"))
    pairs = F.array(*[
        F.struct(F.lit(kind).alias("kind"), F.col(id_col).cast("string").alias("id"), F.col(kind).alias("name"))
        for kind, id_col in NAMED_IDS.items()
    ])
    counted = (
        labels.select("n_rows", F.inline(pairs)).where("id IS NOT NULL AND name IS NOT NULL")
        .groupBy("kind", "id", "name").agg(F.sum("n_rows").alias("n_rows"))
    )
    return counted.groupBy("kind", "id").agg(F.min_by("name", F.struct(-F.col("n_rows"), F.col("name"))).alias("name"))


def repair_staged_votes(staged: DataFrame) -> DataFrame:
    """The staged votes with one name per id and without repeated rows.

    Rows with the same five keys become one with their highest votes. A row that lacks a key
    is only dropped where another one equals it in every column; without a party id it keeps
    its own party name. Repeats are removed on the ids alone, so names are joined to the rows
    that remain. Repairing the result again changes nothing.
    """
    ensure_checkpoint_dir(staged.sparkSession)
    names = usual_names(staged).checkpoint()
    lacks_key = reduce(or_, [F.col(c).isNull() for c in VOTE_KEY])
    own_names = [F.when(F.col(id_col).isNull(), F.col(kind)).alias(f"own_{kind}") for kind, id_col in NAMED_IDS.items()]
    # Most rows have a key of their own, so they are dealt by station first: that serves both the
    # grouping and the join of station names. The other names do not grow with the votes.
    narrow = staged.select(*VOTE_KEY, *own_names, F.when(lacks_key, F.col("votes")).alias("own_votes"), "votes")
    rows = dealt_by_station(narrow).groupBy(*[c for c in narrow.columns if c != "votes"]).agg(F.max("votes").alias("votes"))
    for kind, id_col in NAMED_IDS.items():
        usual = names.where(F.col("kind") == kind).select(F.col("id").alias("named_id"), F.col("name").alias(f"usual_{kind}"))
        usual = usual.hint("shuffle_hash" if kind == "bureau" else "broadcast")
        rows = rows.join(usual, F.col(id_col).cast("string") == F.col("named_id"), "left").drop("named_id")
    named = {kind: F.coalesce(f"usual_{kind}", f"own_{kind}") for kind in NAMED_IDS}
    return rows.withColumns(named).select(*schemas.STAGED_VOTE_COLUMNS)

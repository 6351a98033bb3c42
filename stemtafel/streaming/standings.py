"""The standings of the count after every delivered file.

Each file is parsed once, in the micro-batch that brings it, and leaves one small row: its
municipality, its time of arrival and its votes per party. The standings follow from these
rows alone, in order of arrival, whatever batches the files came in. A batch that is replayed
after a stop replaces its own rows, so no standing is lost or repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.counts import classify_count_files, document_gemeente_id, file_rows, flatten_counts, quarantine_bad_counts
from ..operators.seats import CHAMBER_SEATS, seats_of_totals
from ..session import ensure_checkpoint_dir
from .count_stream import read_batches, write_batch_partition

SUMMARY = "file_id bigint, received_at timestamp, gemeente_id string, parties array<struct<party_id: int, votes: bigint>>, batch_id bigint"
REJECTS = "file_id bigint, path string, reason string, batch_id bigint"


def _votes() -> F.Column:
    return F.coalesce(F.sum("votes").cast("bigint"), F.lit(0).cast("bigint"))


def summarise_deliveries(good: DataFrame) -> DataFrame:
    """One row per good file with its municipality, arrival and votes per party."""
    sums = flatten_counts(good, "file_id").where("party_id IS NOT NULL").groupBy("file_id", "party_id").agg(_votes().alias("votes"))
    parties = sums.groupBy("file_id").agg(F.collect_list(F.struct("party_id", "votes")).alias("parties"))
    files = file_rows(good).select("file_id", "received_at", document_gemeente_id(F.col("head")).alias("gemeente_id"))
    return files.join(parties, "file_id", "left")


def standings_after_each_delivery(deliveries: DataFrame, staged: DataFrame, seats: int = CHAMBER_SEATS) -> DataFrame:
    """National votes and seats per party after each delivery, and how the delivery changed them.

    The count opens with the ``staged`` votes. A delivery replaces all votes of its
    municipality. A party has a row from the first file that names it, or from the start if
    the staged votes do. Nothing larger than a row per file and party is sorted or joined.
    """
    ensure_checkpoint_dir(staged.sparkSession)
    arrival = F.struct("received_at", "file_id")
    opening = staged.where("party_id IS NOT NULL").groupBy("gemeente_id", "party_id").agg(_votes().alias("votes")).checkpoint()
    in_turn = Window.partitionBy("gemeente_id").orderBy("received_at", "file_id")
    files = deliveries.select(
        arrival.alias("arrival"), "gemeente_id", "parties",
        F.lead(arrival).over(in_turn).alias("replaced_by"), (F.row_number().over(in_turn) == 1).alias("is_first"),
    ).checkpoint()

    # A file adds its votes when it arrives, and takes away those that it replaces.
    counted = files.select("arrival", "replaced_by", F.inline("parties"))
    replaced_opening = opening.join(files.where("is_first").select("gemeente_id", "arrival"), "gemeente_id")
    taken = counted.where("replaced_by IS NOT NULL").select(F.col("replaced_by").alias("arrival"), "party_id", "votes").unionByName(
        replaced_opening.select("arrival", "party_id", "votes")
    )
    changes = (
        counted.select("arrival", "party_id", "votes").unionByName(taken.withColumn("votes", -F.col("votes")))
        .groupBy("arrival", "party_id").agg(F.sum("votes").alias("votes_change"))
    )

    at_start = opening.groupBy("party_id").agg(F.sum("votes").alias("votes"))
    first_named = counted.groupBy("party_id").agg(F.min("arrival").alias("since")).join(at_start, "party_id", "full").select(
        "party_id", F.when(F.col("votes").isNull(), F.col("since")).alias("since"), F.coalesce("votes", F.lit(0)).alias("opening_votes")
    )
    # The parties on the ballot are few, so each file can list those named so far.
    ballot = first_named.agg(F.collect_list(F.struct("party_id", "since", "opening_votes"))).scalar()
    rows = (
        files.select("arrival", "gemeente_id").withColumn("ballot", ballot)
        .select("arrival", "gemeente_id", F.inline("ballot")).where("since IS NULL OR since <= arrival")
    )
    by_party = Window.partitionBy("party_id").orderBy("arrival")
    change = F.coalesce("votes_change", F.lit(0))
    standing = rows.join(changes, ["arrival", "party_id"], "left").select(
        "arrival", "gemeente_id", "party_id", change.alias("votes_change"),
        (F.col("opening_votes") + F.sum(change).over(by_party)).alias("votes"),
    ).checkpoint()

    won = seats_of_totals(standing.select("arrival", "party_id", "votes"), seats, by=("arrival",)).drop("votes")
    won_at_start = seats_of_totals(at_start, seats).select("party_id", F.col("seats").alias("opening_seats"))
    joined = standing.join(won, ["arrival", "party_id"]).join(won_at_start, "party_id", "left")
    before = F.coalesce(F.lag("seats").over(by_party), F.col("opening_seats"), F.lit(0))
    return joined.select(
        "arrival.file_id", "gemeente_id", "party_id", "votes", "seats", "votes_change", (F.col("seats") - before).alias("seats_change")
    )


class DeliveryStandings:
    """Folders and batch function of a stream of count files (``file_id``, ``path``, ``received_at``, ``content``)."""

    def __init__(self, state_dir: str):
        self.deliveries_dir = f"{state_dir.rstrip('/')}/deliveries"
        self.quarantine_dir = f"{state_dir.rstrip('/')}/quarantine"

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        good, rejects = quarantine_bad_counts(classify_count_files(batch))
        write_batch_partition(rejects, batch_id, self.quarantine_dir)
        write_batch_partition(summarise_deliveries(good), batch_id, self.deliveries_dir)

    def start(self, stream: DataFrame, checkpoint_dir: str) -> StreamingQuery:
        """Process all files that have arrived, then stop; a later start goes on from there."""
        writer = stream.writeStream.foreachBatch(self.process_batch).option("checkpointLocation", checkpoint_dir)
        return writer.trigger(availableNow=True).start()

    def rejects(self, spark: SparkSession) -> DataFrame:
        return read_batches(spark, self.quarantine_dir, REJECTS)

    def standings(self, spark: SparkSession, staged: DataFrame) -> DataFrame:
        """The standings after every good file so far; see ``standings_after_each_delivery``."""
        return standings_after_each_delivery(read_batches(spark, self.deliveries_dir, SUMMARY), staged)

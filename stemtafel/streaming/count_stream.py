"""Streaming ingest of count files as they arrive.

Files are read with Structured Streaming's file source in arrival order (modification
time). Each micro-batch is handled in ``foreachBatch``:

1. parse and classify the batch's files once, storing the documents for the batch;
2. quarantine bad files;
3. skip municipalities staged before the stream started or by an earlier batch, and
   keep each remaining municipality's first good file (earliest arrival, then path);
4. record the accepted files in a ledger partition for this batch id;
5. stage their vote rows per municipality (dynamic partition overwrite);
6. store this batch's partial party totals per station.

Every write replaces the partition of its own batch id or municipality, so when a batch
is replayed after a stop, it rewrites the same output instead of adding it twice. The
ledger read in step 3 only looks at batch ids below the current one, which keeps a
replay's decisions identical to the first attempt. The stream's checkpoint records
which files each batch took, so a restart neither repeats nor loses a file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from .. import schemas
from ..operators.counts import REASON_EMPTY, classify_count_files, document_gemeente_id, file_rows, flatten_counts
from ..sources.count_files import BINARY_FILE, COUNT_FILE_GLOB, read_binary_count_files, scan_count_folder
from ..sources.staged import read_staged_votes, staged_ids, write_staged_votes

LEDGER = T.StructType(
    [
        T.StructField("gemeente_id", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("batch_id", T.LongType()),
    ]
)
PARTIALS = T.StructType(
    [
        T.StructField("party_id", T.IntegerType()),
        T.StructField("bureau_id", T.StringType()),
        T.StructField("votes", T.LongType()),
        T.StructField("batch_id", T.LongType()),
    ]
)
REJECTS = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("batch_id", T.LongType()),
    ]
)


def read_count_file_stream(
    spark: SparkSession, root: str, folder: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A stream of count files arriving in ``root/folder``, oldest first."""
    reader = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE)
        .option("pathGlobFilter", COUNT_FILE_GLOB)
        .option("latestFirst", "false")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    raw = reader.load(f"{root.rstrip('/')}/{folder}")
    return read_binary_count_files(raw, folder)


def write_batch_partition(df: DataFrame, batch_id: int, path: str) -> None:
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    from pyspark.errors import AnalysisException

    try:
        return spark.read.schema(schema).option("basePath", path).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


class CountFileStreamIngest:
    """State folders and the batch function of the streaming ingest.

    ``initial_staged`` holds the rows staged before the stream started; its
    municipalities are never ingested again.
    """

    def __init__(self, initial_staged: DataFrame, state_dir: str):
        self.initial_staged = initial_staged
        self.state_dir = state_dir.rstrip("/")
        self.staged_dir = f"{self.state_dir}/staged"
        self.ledger_dir = f"{self.state_dir}/ledger"
        self.partials_dir = f"{self.state_dir}/party_partials"
        self.quarantine_dir = f"{self.state_dir}/quarantine"
        self.documents_dir = f"{self.state_dir}/documents"

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        files = batch.withColumn("file_id", F.xxhash64("path"))
        docs_path = f"{self.documents_dir}/batch_id={batch_id}"
        classify_count_files(files).write.mode("overwrite").parquet(docs_path)
        docs = spark.read.parquet(docs_path)

        rejects = file_rows(docs).filter(F.col("reason").isNotNull()).select("path", "reason")
        write_batch_partition(rejects, batch_id, self.quarantine_dir)

        earlier = (
            read_batches(spark, self.ledger_dir, LEDGER)
            .filter(F.col("batch_id") < batch_id)
            .select("gemeente_id")
            .unionByName(staged_ids(self.initial_staged))
            .distinct()
        )
        good = file_rows(docs).filter(F.col("reason").isNull()).select(
            "path", "received_at", document_gemeente_id(F.col("head")).alias("gemeente_id")
        )
        first = F.min_by("path", F.struct("received_at", "path"))
        accepted = (
            good.join(earlier, "gemeente_id", "left_anti")
            .groupBy("gemeente_id")
            .agg(first.alias("path"), F.min("received_at").alias("received_at"))
        )
        write_batch_partition(accepted, batch_id, self.ledger_dir)
        ledger = read_batches(spark, self.ledger_dir, LEDGER).filter(F.col("batch_id") == batch_id)

        rows = flatten_counts(docs.join(ledger.select("path"), "path", "left_semi"))
        write_staged_votes(rows, self.staged_dir)
        staged_now = read_staged_votes(spark, self.staged_dir).join(
            ledger.select("gemeente_id"), "gemeente_id", "left_semi"
        )
        partials = staged_now.groupBy("party_id", "bureau_id").agg(
            F.sum("votes").cast("bigint").alias("votes")
        )
        write_batch_partition(partials, batch_id, self.partials_dir)

    def start(
        self, stream: DataFrame, checkpoint_dir: str, available_now: bool = True, name: str | None = None
    ) -> StreamingQuery:
        writer = stream.writeStream.foreachBatch(self.process_batch).option(
            "checkpointLocation", checkpoint_dir
        )
        if name:
            writer = writer.queryName(name)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
        return writer.start()

    def staged_rows(self, spark: SparkSession) -> DataFrame:
        """Rows the stream staged, as stored per municipality."""
        from pyspark.errors import AnalysisException

        try:
            return read_staged_votes(spark, self.staged_dir)
        except AnalysisException:
            return spark.createDataFrame([], schemas.STAGED_VOTE)

    def rejects(self, spark: SparkSession, root: str | None = None, folder: str | None = None) -> DataFrame:
        """Rejected files with the reason and their batch.

        A file stream never delivers zero-length files. With the landing folder
        ``root/folder`` given, those that lie there now are listed too, without a batch.
        """
        stored = read_batches(spark, self.quarantine_dir, REJECTS)
        if root is None or folder is None:
            return stored
        empty = scan_count_folder(spark, root, folder).filter(F.col("size_bytes") == 0).select(
            "path", F.lit(REASON_EMPTY).alias("reason"), F.lit(None).cast("bigint").alias("batch_id")
        )
        return stored.unionByName(empty)

    def party_totals(self, spark: SparkSession) -> DataFrame:
        """Running national totals per party id: earlier staged rows plus accepted files."""
        before = self.initial_staged.select(
            "party_id", "bureau_id", F.col("votes").cast("bigint").alias("votes")
        )
        partials = read_batches(spark, self.partials_dir, PARTIALS).select("party_id", "bureau_id", "votes")
        return (
            before.unionByName(partials)
            .groupBy("party_id")
            .agg(
                F.sum("votes").cast("bigint").alias("votes"),
                F.countDistinct("bureau_id").alias("n_stations"),
            )
        )

"""The candidate list file: ';'-separated text with a header, every field as text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas

# Header names of the columns that the candidate jobs use, beside their table names.
USED_HEADERS = {
    "Kieskring": "kieskring",
    "Politieke Groepering": "politieke_groepering",
    "Nr.": "nr",
    "Roepnaam": "roepnaam",
    "Tussenvoegsel": "tussenvoegsel",
    "Achternaam": "achternaam",
    "Geslacht": "geslacht",
    "Taal": "taal",
}


def read_candidate_csv(spark: SparkSession, path: str, sep: str = ";", encoding: str = "UTF-8") -> DataFrame:
    """Read the file and select the used columns by header name, not by position.

    Every field is read as text and nothing is trimmed; an empty field is NULL. The
    result has the candidate list's column names, ready for normalisation.
    """
    raw = (
        spark.read.option("header", "true")
        .option("sep", sep)
        .option("encoding", encoding)
        .option("inferSchema", "false")
        .option("enforceSchema", "false")
        .option("mode", "PERMISSIVE")
        .csv(path)
    )
    # Backticks keep the '.' of "Nr." from reading as a struct field access.
    return raw.select(*[F.col(f"`{h}`").alias(name) for h, name in USED_HEADERS.items()])


def candidate_csv_header() -> list[str]:
    """The header of a full candidate list file, in file order."""
    return [h for h, _ in schemas.CANDIDATE_CSV_HEADER]

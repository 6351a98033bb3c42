"""From count files to vote rows: station pieces, file verdicts and the flattening.

A count file is parsed as pieces, each station on its own, so a file that holds a large
share of all stations is parsed by many tasks instead of one. A file's verdict (good,
or the reason it is rejected) is a per-file aggregate over its pieces.

The selection list of a station mixes party headers and candidates; a candidate belongs
to the nearest header before it. Instead of a window over exploded rows (a shuffle of
every vote row), each station's array is cut into header segments with array functions
and exploded once, so the whole step is a narrow, per-document transformation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas
from ..functions.text import empty_as_null, lenient_int
from ..session import ensure_checkpoint_dir
from ..sources.count_files import (
    contests,
    count_files,
    parse_count_pieces,
    split_count_documents,
    stations_of,
)

REASON_MALFORMED = "not well-formed XML with root EML"
REASON_EMPTY = "empty file"
REASON_NO_AUTHORITY = "no AuthorityIdentifier Id"
REASON_CONTESTS = "not exactly one Contest"
REASON_CANDIDATE_FIRST = "candidate selection before the first party header"


def _is_header(sel: Column) -> Column:
    return sel["AffiliationIdentifier"].isNotNull()


def _is_candidate(sel: Column) -> Column:
    return sel["AffiliationIdentifier"].isNull() & sel["Candidate"].isNotNull()


def _first_position(flags: Column) -> Column:
    """1-based position of the first true flag, 0 when there is none."""
    return F.array_position(flags, True)


def candidate_before_header(selections: Column) -> Column:
    """True when a candidate selection comes before the station's first party header."""
    sel = F.coalesce(selections, F.array().cast(T.ArrayType(schemas.SELECTION)))
    first_header = _first_position(F.transform(sel, _is_header))
    first_candidate = _first_position(F.transform(sel, _is_candidate))
    return (first_candidate > 0) & ((first_header == 0) | (first_candidate < first_header))


def _size0(arr: Column) -> Column:
    return F.when(arr.isNull(), F.lit(0)).otherwise(F.size(arr))


def _shuffle_partitions(df: DataFrame) -> int:
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)


def spread_files(files: DataFrame) -> DataFrame:
    """Hash-spread count files by ``file_id`` before they are cut into pieces.

    A Parquet table of whole files can sit in a single row group, which would put the
    cutting of every file into one task.
    """
    return files.repartition(_shuffle_partitions(files), "file_id")


def spread_pieces(pieces: DataFrame) -> DataFrame:
    """Hash-spread pieces by (file, part) so that parses of one file run in many tasks.

    The count is ``spark.sql.shuffle.partitions``, set for the data size: the parse
    costs CPU per byte, so pieces are not merged into fewer, larger partitions.
    """
    return pieces.repartition(_shuffle_partitions(pieces), "file_id", "part")


def file_verdicts(pieces: DataFrame) -> DataFrame:
    """One row per count file from its parsed pieces: header, shape and ``reason``.

    ``reason`` is NULL for a good file. The station pieces are reduced by a partial
    aggregation per file, then joined to the file's envelope piece.
    """
    doc = F.col("doc")
    envelope = pieces.filter(F.col("part") == 0).select(
        "file_id",
        "path",
        "received_at",
        "content_length",
        F.col("well_formed").alias("envelope_ok"),
        F.struct(
            doc["ManagingAuthority"]["AuthorityIdentifier"]["_Id"].alias("gemeente_id"),
            doc["ManagingAuthority"]["AuthorityIdentifier"]["_VALUE"].alias("gemeente"),
            F.get(contests(doc), 0)["ContestIdentifier"]["_Id"].alias("kieskring_id"),
            F.get(contests(doc), 0)["ContestIdentifier"]["ContestName"].alias("kieskring"),
            (_size0(F.get(contests(doc), 0)["TotalVotes"]) > 0).alias("has_totals"),
        ).alias("head"),
        _size0(contests(doc)).alias("n_contests"),
    )
    station = F.get(stations_of(doc), 0)
    per_file = (
        pieces.filter(F.col("part") > 0)
        .groupBy("file_id")
        .agg(
            F.count(F.lit(1)).alias("n_stations"),
            F.bool_or(~F.col("well_formed")).alias("bad_station"),
            F.bool_or(candidate_before_header(station["Selection"])).alias("candidate_first"),
            F.sum(_size0(station["Selection"])).cast("bigint").alias("n_selections"),
        )
    )
    joined = envelope.join(per_file, "file_id", "left")
    well_formed = F.col("envelope_ok") & ~F.coalesce(F.col("bad_station"), F.lit(False))
    reason = (
        F.when(F.col("content_length") == 0, F.lit(REASON_EMPTY))
        .when(~well_formed, F.lit(REASON_MALFORMED))
        .when(F.col("head.gemeente_id").isNull(), F.lit(REASON_NO_AUTHORITY))
        .when(F.col("n_contests") != 1, F.lit(REASON_CONTESTS))
        .when(F.coalesce(F.col("candidate_first"), F.lit(False)), F.lit(REASON_CANDIDATE_FIRST))
    )
    return joined.select(
        "file_id",
        "path",
        "received_at",
        "head",
        well_formed.alias("well_formed"),
        "n_contests",
        F.coalesce(F.col("n_stations"), F.lit(0)).cast("bigint").alias("n_stations"),
        F.coalesce(F.col("n_selections"), F.lit(0)).cast("bigint").alias("n_selections"),
        reason.alias("reason"),
    )


def parsed_count_pieces(files: DataFrame) -> DataFrame:
    """Split and parse count files; the parsed pieces are checkpointed.

    The reliable checkpoint (in the session's checkpoint folder) makes the parse run
    once, although the verdicts and the pieces both read it, and survives lost
    executors.
    """
    ensure_checkpoint_dir(files.sparkSession)
    pieces = parse_count_pieces(spread_pieces(split_count_documents(spread_files(count_files(files)))))
    return pieces.checkpoint(eager=True)


def classify_count_files(files: DataFrame) -> DataFrame:
    """Parsed pieces of every count file with the file's ``head`` and ``reason``.

    One row per piece: ``part`` 0 is the document without its stations, ``part`` k its
    k-th station (``doc`` holds one contest with that one station). ``head`` holds the
    municipality and district of the file; ``reason`` is NULL for a good file and the
    same on every piece of a file.
    """
    pieces = parsed_count_pieces(files)
    verdicts = file_verdicts(pieces).select("file_id", "head", "reason")
    return pieces.join(verdicts, "file_id", "inner").select(
        "file_id", "path", "received_at", "part", "doc", "head", "reason"
    )


def read_count_xml(files: DataFrame) -> DataFrame:
    """Shape of every well-formed count document.

    ``n_contests`` counts Contest elements, ``n_stations`` ReportingUnitVotes elements
    and ``n_selections`` the Selection elements inside them, headers included.
    """
    verdicts = file_verdicts(parsed_count_pieces(files))
    return verdicts.filter(F.col("well_formed")).select(
        "file_id",
        F.col("head.gemeente_id").alias("gemeente_id"),
        "n_contests",
        "n_stations",
        "n_selections",
    )


def file_rows(classified: DataFrame) -> DataFrame:
    """One row per file of classified pieces (its envelope piece)."""
    return classified.filter(F.col("part") == 0)


def quarantine_bad_counts(classified: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split classified pieces into good pieces and rejects ``(file_id, path, reason)``."""
    good = classified.filter(F.col("reason").isNull())
    rejects = file_rows(classified).filter(F.col("reason").isNotNull()).select(
        "file_id", "path", "reason"
    )
    return good, rejects


def good_count_documents(files: DataFrame) -> DataFrame:
    good, _ = quarantine_bad_counts(classify_count_files(files))
    return good


def document_gemeente_id(head: Column) -> Column:
    return head["gemeente_id"]


def count_header(good: DataFrame) -> DataFrame:
    """District and municipality of each good document, as text."""
    return file_rows(good).select(
        "file_id",
        F.col("head.kieskring_id").alias("kieskring_id"),
        F.col("head.kieskring").alias("kieskring"),
        F.col("head.gemeente_id").alias("gemeente_id"),
        F.col("head.gemeente").alias("gemeente"),
    )


def _stations(good: DataFrame, *keep: str | Column) -> DataFrame:
    return good.select(*keep, F.explode(stations_of(F.col("doc"))).alias("station"))


def explode_stations(good: DataFrame) -> DataFrame:
    """One row per reporting unit with its selection and candidate counts."""
    st = F.col("station")
    sel = F.coalesce(st["Selection"], F.array().cast(T.ArrayType(schemas.SELECTION)))
    return _stations(good, "file_id").select(
        "file_id",
        st["ReportingUnitIdentifier"]["_Id"].alias("bureau_id"),
        st["ReportingUnitIdentifier"]["_VALUE"].alias("bureau"),
        F.size(sel).alias("n_selections"),
        F.size(F.filter(sel, lambda s: s["Candidate"].isNotNull())).alias("n_candidates"),
    )


def header_segments(selections: Column) -> Column:
    """Cut a station's selections into ``(header, stated, candidates)`` segments.

    Each party header owns the selections after it up to the next header. Positions
    come from one pass over the array, so the cost is linear in its length.
    """
    sel = F.coalesce(selections, F.array().cast(T.ArrayType(schemas.SELECTION)))
    starts = F.filter(
        F.transform(sel, lambda s, i: F.when(_is_header(s), i)), lambda p: p.isNotNull()
    )
    # Inside a lambda function Spark works out a computed array, or a slice, over the whole array
    # each time. So all ends are known before, and selections are taken by their positions.
    ends = F.slice(F.concat(starts, F.array(F.size(sel))), F.lit(2), F.size(sel) + 1)

    def segment(start: Column, end: Column) -> Column:
        own = F.when(end > start + 1, F.transform(F.sequence(start + 1, end - 1), lambda i: sel[i]))
        return F.struct(
            sel[start]["AffiliationIdentifier"].alias("header"),
            sel[start]["ValidVotes"].alias("stated"),
            F.filter(F.coalesce(own, F.array().cast(T.ArrayType(schemas.SELECTION))), _is_candidate).alias("candidates"),
        )

    return F.zip_with(starts, ends, segment)


def selections_to_votes(stations: DataFrame, *keep: str) -> DataFrame:
    """Candidate rows with the party of the nearest header before them.

    ``stations`` has a ``station`` struct column; headers give no rows and an empty
    party name becomes NULL.
    """
    st = F.col("station")
    segments = stations.select(
        *keep,
        st["ReportingUnitIdentifier"]["_Id"].alias("bureau_id"),
        st["ReportingUnitIdentifier"]["_VALUE"].alias("bureau"),
        F.explode(header_segments(st["Selection"])).alias("segment"),
    )
    rows = segments.select(
        *keep,
        "bureau_id",
        "bureau",
        F.col("segment.header").alias("header"),
        F.explode(F.col("segment.candidates")).alias("sel"),
    )
    return rows.select(
        *keep,
        "bureau_id",
        "bureau",
        empty_as_null(F.col("header.RegisteredName")).alias("party"),
        lenient_int(F.col("header._Id")).alias("party_id"),
        lenient_int(F.col("sel.Candidate.CandidateIdentifier._Id")).alias("candidate_nr"),
        lenient_int(F.col("sel.ValidVotes")).alias("votes"),
    )


def selection_votes(good: DataFrame) -> DataFrame:
    """``(file_id, bureau_id, party, party_id, candidate_nr, votes)`` of good documents."""
    return selections_to_votes(_stations(good, "file_id"), "file_id").select(
        "file_id", "bureau_id", "party", "party_id", "candidate_nr", "votes"
    )


def flatten_counts(good: DataFrame, *keep: str) -> DataFrame:
    """Ten-column vote rows of good documents, plus the ``keep`` columns in front."""
    stations = good.select(
        *keep,
        F.col("head.gemeente").alias("gemeente"),
        F.col("head.gemeente_id").alias("gemeente_id"),
        F.col("head.kieskring").alias("kieskring"),
        F.col("head.kieskring_id").alias("kieskring_id"),
        F.explode(stations_of(F.col("doc"))).alias("station"),
    )
    header = ("gemeente", "gemeente_id", "kieskring", "kieskring_id")
    rows = selections_to_votes(stations, *keep, *header)
    return rows.select(*keep, *schemas.STAGED_VOTE_COLUMNS)


def subtotal_mismatches(good: DataFrame) -> DataFrame:
    """Stated subtotals of good documents that differ from the candidate votes counted.

    Per file, station and party, the votes stated by the party's headers are compared with
    those of the candidates after them. Per file and party, with a NULL ``bureau_id``, the
    headers of the file's ``TotalVotes`` are compared with the candidates of all its
    stations; a party found on one side only has 0 on the other. Both levels go through one
    aggregation, whose partial sums leave a row per station and party to shuffle.
    """
    none = F.lit(0).cast("bigint")
    doc = F.col("doc")
    votes = lambda c: F.coalesce(lenient_int(c).cast("bigint"), none)
    segment = F.col("segment")
    counted = F.aggregate(F.transform(segment["candidates"], lambda c: votes(c["ValidVotes"])), none, lambda a, b: a + b)
    stations = _stations(good, "file_id", F.col("head.has_totals").alias("has_totals"))
    parties = stations.select(
        "file_id", "has_totals", F.col("station.ReportingUnitIdentifier._Id").alias("bureau_id"),
        F.explode(header_segments(F.col("station.Selection"))).alias("segment"),
    ).select(
        "file_id", "has_totals", "bureau_id", lenient_int(segment["header"]["_Id"]).alias("party_id"),
        votes(segment["stated"]).alias("stated"), counted.alias("counted"),
    )
    # Each party of a station counts for the station and, if the file states totals, for the file.
    by_station = F.struct(F.lit(False).alias("whole_file"), "bureau_id", F.col("stated").alias("stated"))
    by_file = F.struct(F.lit(True).alias("whole_file"), F.lit(None).cast("string").alias("bureau_id"), none.alias("stated"))
    levels = F.when(F.col("has_totals"), F.array(by_station, by_file)).otherwise(F.array(by_station))
    counted_rows = parties.select("file_id", "party_id", "counted", F.inline(levels)).select(
        "file_id", "whole_file", "bureau_id", "party_id", "stated", "counted"
    )
    totals = F.flatten(F.transform(F.get(contests(doc), 0)["TotalVotes"], lambda t: t["Selection"]))
    total_rows = (
        file_rows(good).select("file_id", F.explode(F.filter(totals, _is_header)).alias("sel"))
        .select(
            "file_id", F.lit(True).alias("whole_file"), F.lit(None).cast("string").alias("bureau_id"),
            lenient_int(F.col("sel.AffiliationIdentifier._Id")).alias("party_id"), votes(F.col("sel.ValidVotes")).alias("stated"), none.alias("counted"),
        )
    )
    sums = counted_rows.unionByName(total_rows).groupBy("file_id", "whole_file", "bureau_id", "party_id").agg(
        F.sum("stated").alias("stated_votes"), F.sum("counted").alias("counted_votes")
    )
    return sums.where("stated_votes <> counted_votes").select("file_id", "bureau_id", "party_id", "stated_votes", "counted_votes")

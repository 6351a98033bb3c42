"""Count files: listing, the raw-text municipality id, folder scans and the XML parse.

A count file is one EML document per municipality. Files are carried as rows of
``(file_id, path, received_at, content)``; the XML is parsed on executors with Spark's
built-in ``from_xml`` against a declared schema, so ids keep their leading zeros.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas
from ..functions.text import extract_or_null, file_name

# Regex that a count file's name must match somewhere ('.' is any character).
COUNT_FILE_PATTERN = r".eml.xml"
# The same rule as a file-name glob: '?' is one character, '*' any run.
COUNT_FILE_GLOB = "*?eml?xml*"
# Where the municipality id sits in the raw text of a count file.
AUTHORITY_ID_PATTERN = r'AuthorityIdentifier Id="(\d+)"'
# Root element name of a count document.
ROOT_ELEMENT = "EML"
# Optional byte order mark and XML declaration, which only the start of a document may hold.
_DECLARATION = r"^\x{FEFF}?(?:<\?xml\s[^>]*+>)?"
# The first element name, in text without comments, processing instructions and document type.
_ROOT_PATTERN = _DECLARATION + r"\s*+<([A-Za-z_][-A-Za-z0-9_.:]*)"
# Anything but white space after the first end of the root.
_AFTER_ROOT = rf"</{ROOT_ELEMENT}\s*+>\s*+\S"
# What can be left out of a document: comments, which hold no '--' but their end, and processing
# instructions, whose name is not 'xml'. CDATA sections are matched to leave them whole.
_SIDE_MARKUP = (
    r"(?s)(<!\[CDATA\[.*?\]\]>)"
    r"|<!--[^-]*+(?:-[^-]++)*+-->"
    r"|<\?(?!(?i:xml)[\s?])[A-Za-z_:][^\s?]*+(?:\s.*?)?\?>"
)
# A document type before the root, with quoted names and an internal subset in brackets.
_DOCUMENT_TYPE = (
    rf"""({_DECLARATION}\s*+)<!DOCTYPE\s(?:[^\[<>"']++|"[^"]*+"|'[^']*+')*+(?:\[[^\]]*+\]\s*+)?>"""
)
_CDATA_OPEN, _CDATA_CLOSE = "<![CDATA[", "]]>"

XML_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": schemas.CORRUPT_COLUMN,
    # Labels and names are kept exactly as written, outer spaces included.
    "ignoreSurroundingSpaces": "false",
}


def is_count_file(path: Column | str) -> Column:
    """True when the file name matches the count file pattern (case-sensitive)."""
    return file_name(path).rlike(COUNT_FILE_PATTERN)


def authority_id_from_text(content: Column | str) -> Column:
    """Digits of the first ``AuthorityIdentifier Id="…"`` in the raw text, or NULL."""
    return extract_or_null(content, AUTHORITY_ID_PATTERN)


def count_files(files: DataFrame) -> DataFrame:
    """Only the rows whose file name marks a count file."""
    return files.filter(is_count_file("path"))


def count_file_manifest(files: DataFrame) -> DataFrame:
    """``(file_id, path, gemeente_id)`` per count file, without parsing any XML."""
    return count_files(files).select(
        "file_id", "path", authority_id_from_text("content").alias("gemeente_id")
    )


def scan_count_folder(spark: SparkSession, root: str, folder: str) -> DataFrame:
    """Read the count files directly inside ``root/folder`` (subfolders are skipped).

    Returns ``path`` relative to ``root``, ``received_at`` (the modification time),
    ``size_bytes`` and ``content`` as UTF-8 text. Each file is read whole.

    Spark's file scan skips zero-length files, so the file list comes from the scan's
    own listing (``inputFiles``, driver-side metadata as in any file scan) and files
    the scan did not return are listed with size 0 and empty content.
    """
    from urllib.parse import unquote, urlparse

    root = root.rstrip("/")
    # A one-level glob lists only the folder's own entries; the parent check below
    # drops files of a subfolder whose name matches too.
    raw = spark.read.format("binaryFile").load(f"{root}/{folder}/{COUNT_FILE_GLOB}")
    listed = sorted({unquote(urlparse(uri).path) for uri in raw.inputFiles()})
    listing = _in_folder(spark.createDataFrame([(p,) for p in listed], "path string"), folder)
    scanned = read_binary_count_files(raw, folder)
    return listing.join(scanned, "path", "left").select(
        "path",
        "received_at",
        F.coalesce("size_bytes", F.lit(0).cast("bigint")).alias("size_bytes"),
        F.coalesce("content", F.lit("")).alias("content"),
    )


def _in_folder(files: DataFrame, folder: str) -> DataFrame:
    """Files directly in ``folder`` whose name marks a count file, paths made relative."""
    uri = F.col("path")
    parent = F.regexp_extract(uri, r"^(.*)/[^/]*$", 1)
    name = file_name(uri)
    folder_name = folder.rstrip("/").split("/")[-1]
    in_folder = F.regexp_extract(parent, r"([^/]*)$", 1) == F.lit(folder_name)
    return files.filter(in_folder & name.rlike(COUNT_FILE_PATTERN)).withColumn(
        "path", F.concat(F.lit(folder.rstrip("/") + "/"), name)
    )


def read_binary_count_files(raw: DataFrame, folder: str) -> DataFrame:
    """Turn ``binaryFile`` rows of one folder into count-file rows (batch or stream)."""
    return _in_folder(raw, folder).select(
        "path",
        F.col("modificationTime").alias("received_at"),
        F.col("length").alias("size_bytes"),
        F.decode(F.col("content"), "UTF-8").alias("content"),
    )


# Schema of Spark's binaryFile source, needed when it is read as a stream.
BINARY_FILE = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modificationTime", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)


def root_element(content: Column | str) -> Column:
    """Name of the document's first element, or NULL for text that starts otherwise."""
    return extract_or_null(content, _ROOT_PATTERN)


STATION_ELEMENT = "ReportingUnitVotes"
# A station element starts where this zero-width pattern matches and ends after STATION_CLOSE.
STATION_OPEN = r"(?=<ReportingUnitVotes[\s>/])"
# A character that no XML document may hold.
_CUT = "\x01"
STATION_CLOSE = "</ReportingUnitVotes>"
# A station element written as one self-closing tag at the start of a piece.
SELF_CLOSED_STATION = r"^(<ReportingUnitVotes(?:\s[^>]*)?/>)"
# The minimal envelope that lets one station piece parse with the document schema.
PIECE_PREFIX = "<EML><Count><Election><Contests><Contest>"
PIECE_SUFFIX = "</Contest></Contests></Election></Count></EML>"


def plain_markup(content: Column | str) -> Column:
    """The same document with elements and text only.

    Comments, processing instructions and the document type are left out, CDATA sections
    become escaped text, and stations have closing tags without white space. After this,
    every ``<`` followed by a name is a tag. Markup that never ends or is not allowed where it
    stands stays as it is, so that the document fails to parse.
    """
    text = F.col(content) if isinstance(content, str) else content
    elements = F.regexp_replace(F.regexp_replace(text, _SIDE_MARKUP, "$1"), _DOCUMENT_TYPE, "$1")

    def escaped(piece: Column) -> Column:
        end = F.instr(piece, _CDATA_CLOSE)
        data = F.substr(piece, F.lit(len(_CDATA_OPEN) + 1), end - len(_CDATA_OPEN) - 1)
        for mark, entity in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;")):
            data = F.replace(data, F.lit(mark), F.lit(entity))
        plain = F.concat(data, F.substr(piece, end + len(_CDATA_CLOSE)))
        return F.when(F.startswith(piece, F.lit(_CDATA_OPEN)) & (end > 0), plain).otherwise(piece)

    pieces = F.split(elements, r"(?=<!\[CDATA\[)")
    joined = F.when(F.contains(text, F.lit(_CDATA_OPEN)), F.array_join(F.transform(pieces, escaped), "")).otherwise(elements)
    # Most documents hold no such markup but the declaration; finding that out takes far less
    # time than the patterns.
    starts = lambda mark: F.startswith(text, F.lit(mark))
    only_elements = ~F.contains(text, F.lit("<!")) & (F.locate("<?", text, 2) == 0) & (~starts("<?") | starts("<?xml "))
    return F.regexp_replace(F.when(only_elements, text).otherwise(joined), r"</ReportingUnitVotes\s++>", STATION_CLOSE)


def only_contest_stations(text: Column) -> Column:
    """The same document with another name for station elements that lie outside a contest."""

    def renamed(piece: Column) -> Column:
        for tag in ("<", "</"):
            piece = F.replace(piece, F.lit(f"{tag}{STATION_ELEMENT}"), F.lit(f"{tag}Other{STATION_ELEMENT}"))
        return piece

    # Each piece but the first begins with the tag that opens or closes a contest.
    inside = lambda p: F.startswith(p, F.lit("<Contest")) & ~p.rlike(r"^<Contest\s[^>]*+(?<=/)>")
    pieces = F.split(text, r"(?=</?Contest[\s>])")
    checked = F.array_join(F.transform(pieces, lambda p: F.when(inside(p), p).otherwise(renamed(p))), "")
    # Usually there is one contest, and no station before or after it.
    one = lambda tag: F.regexp_count(text, F.lit(rf"{tag}[\s>]")) == 1
    none = lambda part: ~F.contains(part, F.lit(STATION_ELEMENT))
    before, after = F.substring_index(text, "<Contest>", 1), F.substring_index(text, "</Contest>", -1)
    return F.when(none(before) & none(after) & one("<Contest") & one("</Contest"), text).otherwise(checked)


def cut_at_stations(text: Column) -> Column:
    """The text in pieces, of which all but the first begin with a station element.

    A search for plain text that marks the cuts is much faster than one for empty matches.
    """
    marked = F.regexp_replace(text, r"<ReportingUnitVotes[\s>/]", f"{_CUT}$0")
    return F.when(F.contains(text, F.lit(_CUT)), F.split(text, STATION_OPEN)).otherwise(F.split(marked, _CUT))


def split_count_documents(files: DataFrame) -> DataFrame:
    """Cut each count file into pieces at the station elements of its contests, before any parse.

    One row per piece: ``part`` 0 is the document with these station elements cut out
    (header, totals and closing tags; it keeps the file's start, so the root check
    still applies), ``part`` k is the k-th station wrapped in a minimal envelope.
    A station ends at its closing tag (or is one self-closing tag); a station without
    either stays whole, so it fails to parse and rejects its file. Pieces are
    parsed separately, so one large file no longer means one long task. Other columns
    kept: ``file_id``, ``path``, ``received_at`` and ``content_length``.
    """
    close_len = len(STATION_CLOSE)

    def empty_station(p: Column) -> Column:
        # A self-closing station element, or '' when the piece starts otherwise.
        closes_itself = F.endswith(F.substring_index(p, ">", 1), F.lit("/"))
        return F.when(closes_itself, F.regexp_extract(p, SELF_CLOSED_STATION, 1)).otherwise(F.lit(""))

    def station_end(p: Column) -> Column:
        """Characters of the piece up to the end of its station, 0 when it never ends."""
        closed = F.instr(p, STATION_CLOSE)
        return (
            F.when(F.length(empty_station(p)) > 0, F.length(empty_station(p)))
            .when(closed > 0, closed + (close_len - 1))
            .otherwise(F.lit(0))
        )

    # Each step is its own projection, so the text is changed and split once per file and the
    # end of each station is found once per piece.
    keys = ["file_id", "path", "received_at", "content_length"]
    plain = files.select("file_id", "path", "received_at", F.length("content").alias("content_length"), plain_markup("content").alias("text"))
    checked = plain.select(*keys, F.coalesce(only_contest_stations(F.col("text")), F.lit("")).alias("text"))
    cut = checked.select(*keys, cut_at_stations(F.col("text")).alias("pieces"))
    split = cut.select(
        *keys,
        F.coalesce(F.element_at("pieces", 1), F.lit("")).alias("head_text"),
        F.transform(
            F.slice("pieces", 2, F.greatest(F.size("pieces") - 1, F.lit(0))),
            lambda p: F.struct(p.alias("text"), station_end(p).alias("end")),
        ).alias("stations"),
    )

    def station_text(st: Column) -> Column:
        whole = F.when(st["end"] > 0, F.substr(st["text"], F.lit(1), st["end"])).otherwise(st["text"])
        return F.concat(F.lit(PIECE_PREFIX), whole, F.lit(PIECE_SUFFIX))

    def after_station(st: Column) -> Column:
        return F.when(st["end"] > 0, F.substr(st["text"], st["end"] + 1)).otherwise(F.lit(""))

    envelope = F.concat(F.col("head_text"), F.array_join(F.transform("stations", after_station), ""))
    texts = F.concat(F.array(envelope), F.transform("stations", station_text))
    return split.select(*keys, F.posexplode(texts).alias("part", "text"))


def parse_count_pieces(pieces: DataFrame) -> DataFrame:
    """Parse each piece into the declared EML schema.

    Adds ``doc`` and ``well_formed`` (parsed without error; for part 0 also a non-empty
    file with root ``EML`` and nothing after it) and drops the text. A damaged piece yields a NULL document
    and ``well_formed`` false instead of failing the job.
    """
    parsed = F.from_xml(F.col("text"), schemas.EML_DOCUMENT, XML_OPTIONS)
    one_root = (root_element("text") == F.lit(ROOT_ELEMENT)) & ~F.col("text").rlike(_AFTER_ROOT)
    envelope_ok = (F.col("content_length") > 0) & one_root
    with_doc = pieces.withColumn("doc", parsed)
    ok = F.col("doc").isNotNull() & F.col(f"doc.{schemas.CORRUPT_COLUMN}").isNull()
    return with_doc.withColumn(
        "well_formed",
        F.coalesce(F.when(F.col("part") == 0, ok & envelope_ok).otherwise(ok), F.lit(False)),
    ).drop("text")


def contests(doc: Column) -> Column:
    return doc["Count"]["Election"]["Contests"]["Contest"]


def _size0(arr: Column) -> Column:
    return F.when(arr.isNull(), F.lit(0)).otherwise(F.size(arr))


def stations_of(doc: Column) -> Column:
    """All ``ReportingUnitVotes`` of all contests, flattened into one array."""
    no_contests = F.array().cast(T.ArrayType(schemas.CONTEST))
    no_stations = F.array().cast(T.ArrayType(schemas.REPORTING_UNIT))
    return F.flatten(
        F.transform(
            F.coalesce(contests(doc), no_contests),
            lambda c: F.coalesce(c["ReportingUnitVotes"], no_stations),
        )
    )

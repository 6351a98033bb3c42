"""Declared schemas of every source and published table.

Schemas are declared rather than inferred: inference would turn the municipality id
``0014`` into the number 14 and would read XML leaves with unstable types.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
I = T.IntegerType()
L = T.LongType()
D = T.DoubleType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Delivered count documents, one row per file.
COUNT_FILE = _struct(
    ("file_id", L), ("path", S), ("received_at", T.TimestampType()), ("content", S)
)

# Flattened vote rows as staged per municipality.
STAGED_VOTE = _struct(
    ("party", S),
    ("party_id", I),
    ("candidate_nr", I),
    ("votes", I),
    ("bureau", S),
    ("bureau_id", S),
    ("gemeente", S),
    ("gemeente_id", S),
    ("kieskring", S),
    ("kieskring_id", S),
)
STAGED_VOTE_COLUMNS = [f.name for f in STAGED_VOTE.fields]

# The narrow vote fact of the star schema.
VOTE = _struct(
    ("kieskring_id", S), ("gemeente_id", S), ("bureau_id", S), ("party_id", I), ("candidate_nr", I), ("votes", I)
)

# Names and votes per station and party, kept beside the star schema.
STATION_PARTY = _struct(
    ("party", S), ("party_id", I), ("bureau", S), ("bureau_id", S), ("gemeente", S), ("gemeente_id", S),
    ("kieskring", S), ("kieskring_id", S), ("votes", L),
)

# Count files that were applied to a stored star schema.
DELIVERY = _struct(("gemeente_id", S), ("file_id", L), ("received_at", T.TimestampType()))

# Candidate list rows as read from the ';' file, all text.
CANDIDATE_LIST = _struct(
    ("kieskring", S),
    ("lijstnummer", S),
    ("politieke_groepering", S),
    ("nr", S),
    ("achternaam", S),
    ("voorletters", S),
    ("tussenvoegsel", S),
    ("roepnaam", S),
    ("geslacht", S),
    ("woonplaats", S),
    ("land", S),
    ("taal", S),
)

# Header names of the candidate list file, in file order, beside the table column names.
CANDIDATE_CSV_HEADER = [
    ("Kieskring", "kieskring"),
    ("Lijstnummer", "lijstnummer"),
    ("Politieke Groepering", "politieke_groepering"),
    ("Nr.", "nr"),
    ("Achternaam", "achternaam"),
    ("Voorletters", "voorletters"),
    ("Tussenvoegsel", "tussenvoegsel"),
    ("Roepnaam", "roepnaam"),
    ("Geslacht", "geslacht"),
    ("Woonplaats", "woonplaats"),
    ("Land", "land"),
    ("Taal", "taal"),
]

# The eight normalised candidate columns.
CANDIDATE_COLUMNS = [
    "kieskring_id",
    "party",
    "candidate_nr",
    "first_name",
    "infix",
    "last_name",
    "gender",
    "language",
]

POSTCODE_AREA = _struct(
    ("fid", L),
    ("postcode6", S),
    ("aantal_inwoners", I),
    ("aantal_woningen", I),
    ("geom", T.BinaryType()),
)

# The parts of an EML count document that the ingest reads. Every leaf is text and is
# cast later; attributes carry the ``_`` prefix and element text is ``_VALUE``.
_ID_ONLY = _struct(("_Id", S))
_ID_TEXT = _struct(("_Id", S), ("_VALUE", S))
SELECTION = _struct(
    ("AffiliationIdentifier", _struct(("_Id", S), ("RegisteredName", S))),
    ("Candidate", _struct(("CandidateIdentifier", _ID_ONLY))),
    ("ValidVotes", S),
)
REPORTING_UNIT = _struct(
    ("ReportingUnitIdentifier", _ID_TEXT),
    ("Selection", T.ArrayType(SELECTION)),
)
CONTEST = _struct(
    ("ContestIdentifier", _struct(("_Id", S), ("ContestName", S))),
    ("TotalVotes", T.ArrayType(_struct(("Selection", T.ArrayType(SELECTION))))),
    ("ReportingUnitVotes", T.ArrayType(REPORTING_UNIT)),
)
CORRUPT_COLUMN = "_corrupt_record"
EML_DOCUMENT = _struct(
    ("ManagingAuthority", _struct(("AuthorityIdentifier", _ID_TEXT))),
    (
        "Count",
        _struct(("Election", _struct(("Contests", _struct(("Contest", T.ArrayType(CONTEST))))))),
    ),
    (CORRUPT_COLUMN, S),
)

# The analysis view: column name and Spark type, in order.
MAIN_VIEW = [
    ("kieskring_id", S),
    ("kieskring", S),
    ("gemeente_id", S),
    ("gemeente", S),
    ("bureau_id", S),
    ("location", S),
    ("postcode", S),
    ("party_id", I),
    ("party", S),
    ("candidate_nr", I),
    ("candidate_id", S),
    ("first_name", S),
    ("infix", S),
    ("last_name", S),
    ("gender", S),
    ("language", S),
    ("votes", I),
    ("party_votes", L),
    ("bureau_votes", L),
    ("x_centroid", D),
    ("y_centroid", D),
    ("population", I),
    ("area_m2", D),
]
MAIN_COLUMNS = [n for n, _ in MAIN_VIEW]

STAR_TABLES = ["vote", "party", "kieskring", "gemeente", "bureau", "postcode", "candidate"]

"""Column expressions for text: lenient integers, station labels and person names.

Everything here is a built-in Spark expression, so it stays inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Pattern of the station location: greedy text between "Stembureau " and " (postcode:".
LOCATION_PATTERN = r"Stembureau (.+) \(postcode:"
# Pattern of the station postcode: four digits, a space and two word characters.
# (?U) gives \w its Unicode meaning, as in the label conventions of the source data.
POSTCODE_PATTERN = r"(?U)\(postcode: (\d{4} \w{2})\)"
# The text that stands for a missing value in candidate list files.
MISSING_TEXT = "NA"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_outer_space(c: Column | str) -> Column:
    """Remove leading and trailing white space (space, tab, CR, LF, FF, VT)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def lenient_int(c: Column | str, signed: bool = True, strip: bool = True) -> Column:
    """Text to int: ASCII digits (optionally a leading '-') within int range, else NULL.

    ``strip`` allows outer white space. Text such as ``abc``, ``1.0`` or ``7a`` and
    out-of-range numbers become NULL instead of failing the job under ANSI mode.
    """
    s = strip_outer_space(c) if strip else _col(c)
    pattern = r"^-?[0-9]+$" if signed else r"^[0-9]+$"
    # Most text is a number just as Spark writes it; finding that out takes far less time
    # than the patterns.
    number = _col(c).try_cast("int")
    plain = number.cast("string") == _col(c)
    if not signed:
        plain = plain & (number >= 0)
    return F.when(plain, number).otherwise(F.when(s.rlike(pattern), s.try_cast("int")))


def missing_as_null(c: Column | str) -> Column:
    """NULL or exactly the text ``NA`` become NULL; other text is kept as it is."""
    c = _col(c)
    return F.when(c != F.lit(MISSING_TEXT), c)


def empty_as_null(c: Column | str) -> Column:
    return F.nullif(_col(c), F.lit(""))


def extract_or_null(c: Column | str, pattern: str, group: int = 1) -> Column:
    """Group ``group`` of the leftmost match of ``pattern``, or NULL without a match."""
    c = _col(c)
    return F.when(c.rlike(pattern), F.regexp_extract(c, pattern, group))


def station_location(label: Column | str) -> Column:
    """The location part of a station label, NULL when the label has no postcode part."""
    return extract_or_null(label, LOCATION_PATTERN)


def station_postcode(label: Column | str) -> Column:
    """The postcode of a station label with its space removed, e.g. ``1000AA``."""
    return F.regexp_replace(extract_or_null(label, POSTCODE_PATTERN), " ", "")


def full_name(first: Column | str, infix: Column | str, last: Column | str) -> Column:
    """Name parts joined by single spaces, missing parts skipped: ``Anna Visser``."""
    return F.concat_ws(" ", _col(first), _col(infix), _col(last))


def hash_name(first: Column | str, infix: Column | str, last: Column | str) -> Column:
    """Name parts joined by single spaces with a missing part written ``NA``.

    This is the input of the person id: ``Anna NA Visser``.
    """
    na = F.lit(MISSING_TEXT)
    return F.concat_ws(
        " ", F.coalesce(_col(first), na), F.coalesce(_col(infix), na), F.coalesce(_col(last), na)
    )


def file_name(path: Column | str) -> Column:
    """The part of a path after the last '/'."""
    return F.regexp_extract(_col(path), r"([^/]*)$", 1)

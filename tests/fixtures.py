"""Small invented inputs with hand-computed expected results.

All names, ids and counts below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import struct


def selection_header(pid: str, name: str | None, votes: str = "0") -> str:
    reg = "<RegisteredName/>" if name is None else f"<RegisteredName>{name}</RegisteredName>"
    return (
        f'<Selection><AffiliationIdentifier Id="{pid}">{reg}</AffiliationIdentifier>'
        f"<ValidVotes>{votes}</ValidVotes></Selection>"
    )


def selection_candidate(nr: str, votes: str) -> str:
    return (
        f'<Selection><Candidate><CandidateIdentifier Id="{nr}"/></Candidate>'
        f"<ValidVotes>{votes}</ValidVotes></Selection>"
    )


def station(sid: str, label: str, parts: list[str]) -> str:
    return (
        "<ReportingUnitVotes>"
        f'<ReportingUnitIdentifier Id="{sid}">{label}</ReportingUnitIdentifier>'
        + "\n".join(parts)
        + "</ReportingUnitVotes>"
    )


def document(gid: str, gname: str, kid: str, kname: str, stations: list[str], total: str = "") -> str:
    return (
        '<?xml version="1.0" encoding="UTF-8"?>\n<EML Id="510b">\n'
        f'  <ManagingAuthority><AuthorityIdentifier Id="{gid}">{gname}</AuthorityIdentifier></ManagingAuthority>\n'
        "  <Count><Election><Contests><Contest>\n"
        f'    <ContestIdentifier Id="{kid}"><ContestName>{kname}</ContestName></ContestIdentifier>\n'
        f"    {total}\n"
        + "\n".join(stations)
        + "\n  </Contest></Contests></Election></Count>\n</EML>\n"
    )


def alfa_beta(a1, a2, b1, b2) -> list[str]:
    return [
        selection_header("1", "Alfa", "99"),
        selection_candidate("1", str(a1)),
        selection_candidate("2", str(a2)),
        selection_header("2", "Beta", "99"),
        selection_candidate("1", str(b1)),
        selection_candidate("2", str(b2)),
    ]


TOTALS = "<TotalVotes>" + "".join(alfa_beta(1000, 1000, 1000, 1000)) + "</TotalVotes>"

NOORDDORP = document(
    "0014",
    "Noorddorp",
    "1",
    "Noord",
    [
        station("0014::SB1", "Stembureau Dorpshuis (postcode: 1000 AA)", alfa_beta(10, 5, 3, 0)),
        station("0014::SB2", "Stembureau Mobiel", alfa_beta(4, 1, 6, 2)),
    ],
    TOTALS,
)
ZUIDSTAD = document(
    "0034",
    "Zuidstad",
    "2",
    "Zuid",
    [station("0034::SB1", "Stembureau School (aula) (postcode: 2000 BB)", alfa_beta(7, 2, 1, 9))],
)

T0 = dt.datetime(2029, 3, 21, 22, 0, 0)


def count_rows(extra: list[tuple[int, str, str]] = ()) -> list[tuple]:
    rows = [
        (1, "Gemeente tellingen/Telling_gemeente_0014.eml.xml", T0, NOORDDORP),
        (2, "Gemeente tellingen/Telling_gemeente_0034.eml.xml", T0 + dt.timedelta(hours=1), ZUIDSTAD),
    ]
    for i, (fid, path, content) in enumerate(extra):
        rows.append((fid, path, T0 + dt.timedelta(hours=2 + i), content))
    return rows


# Made-up candidate list file, ';'-separated, the used columns only.
CANDIDATE_CSV = """Kieskring;Politieke Groepering;Nr.;Roepnaam;Tussenvoegsel;Achternaam;Geslacht;Taal
alle;Alfa;1;Anna;;Visser;v;NL
alle;Alfa;1;Anna;;Visser;v;NL
alle;Alfa;2;Zoë;van der;Meer;v;NL
1;Alfa;1;Otto;;Schaduw;m;NL
1;Beta;1;Bram;de;Wit;m;NL
2;Beta;1;Cas;;Smit;m;NL
2;Beta;2;Bram;de;Wit;m;NL
1;Beta;2;;;Naamloos;;NL
1;Gamma;1;Dirk;;Mol;m;NL
21;Beta;1;Eva;;Buiten;v;NL
"""


def _ring_bytes(order: str, ring: list[tuple[float, float]]) -> bytes:
    out = struct.pack(order + "I", len(ring))
    for x, y in ring:
        out += struct.pack(order + "dd", x, y)
    return out


def wkb_polygon(rings: list[list[tuple[float, float]]], big_endian: bool = False) -> bytes:
    order = ">" if big_endian else "<"
    head = bytes([0 if big_endian else 1]) + struct.pack(order + "I", 3) + struct.pack(order + "I", len(rings))
    return head + b"".join(_ring_bytes(order, r) for r in rings)


def wkb_multipolygon(polygons: list[list[list[tuple[float, float]]]], big_endian: bool = False) -> bytes:
    order = ">" if big_endian else "<"
    head = bytes([0 if big_endian else 1]) + struct.pack(order + "I", 6) + struct.pack(order + "I", len(polygons))
    return head + b"".join(wkb_polygon(p, big_endian) for p in polygons)


def gpkg_blob(wkb: bytes, envelope: bool = True, big_endian: bool = False, empty: bool = False) -> bytes:
    flags = (0 if big_endian else 1) | ((1 if envelope else 0) << 1) | ((1 if empty else 0) << 4)
    order = ">" if big_endian else "<"
    head = b"GP" + bytes([0, flags]) + struct.pack(order + "i", 28992)
    env = struct.pack(order + "dddd", 0.0, 1.0, 0.0, 1.0) if envelope else b""
    return head + env + wkb


def square(x0, y0, x1, y1, clockwise=False):
    ring = [(x0, y0), (x1, y0), (x1, y1), (x0, y1), (x0, y0)]
    return list(reversed(ring)) if clockwise else ring

"""Conversations as training texts: marked turns, with the parts that a model should learn.

A template states the marks of each role, whether its texts are learned, and which role may
follow which. Roles are the states of a finite-state machine: every turn is checked against
the one before it and becomes three segments, its opening mark, its text and its closing
mark. Marks that occur inside texts are escaped, so a formatted conversation can be read
back exactly. Everything is a built-in Spark expression.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window, functions as F

SEGMENTS = "array<struct<text: string, loss: boolean>>"


@dataclass(frozen=True)
class Turn:
    """How a role's turns are marked, and whether their texts are learned."""

    opening: str
    closing: str
    loss: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """Marks per role, and the turn orders that are allowed.

    ``follows`` lists the roles that may come after a role, and under ``None`` those that may
    come first. ``last`` lists the roles that may end a conversation. A turn of a role without
    marks is written as ``other.opening``, role, ``name_end``, text, ``other.closing``.
    """

    roles: Mapping[str, Turn] = field(default_factory=lambda: {
        "system": Turn("[SYS]", "[/SYS]"),
        "user": Turn("[INST]", "[/INST]"),
        "assistant": Turn("<s>", "</s>", loss=True),
    })
    follows: Mapping[str | None, tuple[str, ...]] = field(default_factory=lambda: {
        None: ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",),
    })
    last: tuple[str, ...] = ("assistant",)
    other: Turn = Turn("[ROLE]", "[/TURN]")
    name_end: str = "[/ROLE]"

    def __post_init__(self) -> None:
        marks = self.marks()
        firsts = {m[:1] for m in marks}
        unclear = [m for m in marks if len(m) < 2 or "\\" in m or firsts & set(m[1:])]
        if unclear or len(set(marks)) < len(marks) or any(a != b and b.startswith(a) for a in marks for b in marks):
            raise ValueError(f"marks must differ, hold no backslash and begin with a character of their own: {marks}")

    def marks(self) -> list[str]:
        turns = [*self.roles.values(), self.other]
        return [*(t.opening for t in turns), *(t.closing for t in turns), self.name_end]

    def _pattern(self, escapes: str) -> str:
        """A mark's first character, some backslashes, and (not consumed) the rest of a mark."""
        firsts = "".join(sorted({re.escape(m[0]) for m in self.marks()}))
        rests = "|".join(sorted({re.escape(m[1:]) for m in self.marks()}))
        return rf"([{firsts}]){escapes}(?={rests})"

    def escape(self, text: Column) -> Column:
        """Put one more backslash after the first character of everything that reads like a mark."""
        return F.regexp_replace(text, self._pattern(r"(\\*)"), r"$1\\$2")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._pattern(r"\\(\\*)"), "$1$2")


def format_turns(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """``conv_id``, ``place``, ``legal``, ``ends`` and ``segments`` for every turn.

    The rows of a conversation are taken by ``turn`` (nulls first), then role and text, and
    ``place`` counts them from 1. ``legal`` tells whether the role may follow the one before
    it; a turn out of order is kept, and the next one is checked against it. ``ends`` tells
    whether a conversation may stop after the turn. Null roles and texts count as empty, and
    repeated rows as turns of their own. Other columns are left out.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    before = F.lag("role").over(order)
    rows = turns.select("conv_id", "turn", role.alias("role"), text.alias("text")).select(
        "conv_id", F.row_number().over(order).alias("place"), before.alias("before"), "role", "text"
    )

    allowed = F.lit(False)
    for state, roles in template.follows.items():
        at = F.col("before").isNull() if state is None else F.coalesce(F.col("before") == state, F.lit(False))
        allowed = allowed | (at & F.col("role").isin(*roles))

    def segment(part: Column | str, loss: bool = False) -> Column:
        return F.struct((F.lit(part) if isinstance(part, str) else part).alias("text"), F.lit(loss).alias("loss"))

    escaped = template.escape(F.col("text"))
    name = F.concat(F.lit(template.other.opening), template.escape(F.col("role")), F.lit(template.name_end))
    segments = F.array(segment(name), segment(escaped, template.other.loss), segment(template.other.closing))
    for known, marks in template.roles.items():
        own = F.array(segment(marks.opening), segment(escaped, marks.loss), segment(marks.closing))
        segments = F.when(F.col("role") == known, own).otherwise(segments)
    return rows.select("conv_id", "place", allowed.alias("legal"), F.col("role").isin(*template.last).alias("ends"), segments.cast(SEGMENTS).alias("segments"))


def join_turns(formatted: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id``, ``valid`` and all its ``segments`` in order.

    ``valid`` tells whether every turn is legal and the last one may end a conversation.
    """
    turns = F.array_sort(F.collect_list(F.struct("place", "segments")))
    return formatted.groupBy("conv_id").agg(
        (F.bool_and("legal") & F.max_by("ends", "place")).alias("valid"),
        F.flatten(F.transform(turns, lambda t: t["segments"])).alias("segments"),
    )


def format_conversations(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Each conversation as one training text in segments; see ``format_turns`` and ``join_turns``."""
    return join_turns(format_turns(turns, template))


def formatted_text(segments: Column) -> Column:
    """The whole text of a conversation."""
    return F.array_join(segments["text"], "")


def learned_text(segments: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """The texts under the loss mask, without escapes and with nothing between them."""
    learned = F.filter(segments, lambda s: s["loss"])
    return F.array_join(F.transform(learned, lambda s: template.unescape(s["text"])), "")


def read_turns(text: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """The ``role`` and ``text`` of each turn of a formatted conversation, as an array."""
    openings = [t.opening for t in (*template.roles.values(), template.other)]
    pieces = F.filter(F.split(text, f"(?={'|'.join(map(re.escape, openings))})"), lambda p: p != "")

    def between(piece: Column, marks: Turn) -> Column:
        kept = F.length(piece) - len(marks.opening) - len(marks.closing)
        return F.substr(piece, F.lit(len(marks.opening) + 1), kept)

    def turn(role: Column, escaped: Column) -> Column:
        return F.struct(role.alias("role"), template.unescape(escaped).alias("text"))

    def parse(piece: Column) -> Column:
        inner = between(piece, template.other)
        name = F.substring_index(inner, template.name_end, 1)
        after = F.substr(inner, F.length(name) + len(template.name_end) + 1)
        found = turn(template.unescape(name), after)
        for role, marks in template.roles.items():
            found = F.when(F.startswith(piece, F.lit(marks.opening)), turn(F.lit(role), between(piece, marks))).otherwise(found)
        return found

    return F.transform(pieces, parse)


def summarise_conversations(formatted: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Per conversation: its turns and learned text as read back from the formatted text, as counts and digests."""
    whole = formatted.select("conv_id", "segments", formatted_text(F.col("segments")).alias("text"), learned_text(F.col("segments"), template).alias("learned"))
    read = whole.select("conv_id", "text", "learned", read_turns(F.col("text"), template).alias("turns"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("text").cast("long").alias("formatted_chars"),
    )

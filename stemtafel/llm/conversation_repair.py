"""Repair of conversations with the fewest changes: lost, empty, repeated and cut-off turns.

A repaired conversation has an optional system turn, then user and assistant turns in pairs,
or no turn at all. Turns can be kept, given another role, deleted, or inserted; the cheapest
way is found for each conversation.

The turns' roles and faults are written as one letter each, so most conversations share long
stretches of letters. A grammar replaces each frequent pair of neighbouring letters by a new
one, again and again (Re-Pair). For every letter a small matrix holds, for each state before
and after it, the lowest cost and the edits that reach it; the matrix of a pair is the
min-plus product of its parts. So a stretch that occurs in many conversations is solved once.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

#: Cost of an edit. A turn that ends in the middle of a sentence costs more unless it goes.
KEEP, RENAME, DELETE, INSERT, CUT_OFF = 0, 3, 4, 3, 3
#: Pairs that one task keeps in its grammar, at most. Letters beyond that are not paired.
MAX_RULES = 4096

_SPACES = " \t\n\x0b\f\r"
_TURN_ENDS = (".", "!", "?")
#: States: before the first turn, and after a system, a user and an assistant turn.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_FINAL = (_START, _ASSISTANT)

#: Edits in order: nothing, one letter, or two ropes in a row.
Rope = str | tuple
#: The lowest cost and its edits for each possible step from one state to another.
Matrix = dict[tuple[int, int], tuple[int, Rope]]


def _next_state(state: int) -> int:
    """The state after a turn whose role is chosen to fit."""
    return _ASSISTANT if state == _USER else _USER


def letters(rope: Rope) -> str:
    """The edits of a rope, in order."""
    parts, waiting = [], [rope]
    while waiting:
        top = waiting.pop()
        if isinstance(top, str):
            parts.append(top)
        else:
            waiting += (top[1], top[0])
    return "".join(parts)


def _better(a: tuple[int, Rope], b: tuple[int, Rope] | None) -> bool:
    """Whether ``a`` costs less, or as much with edits that come first in ASCII order."""
    return b is None or a[0] < b[0] or (a[0] == b[0] and letters(a[1]) < letters(b[1]))


def product(a: Matrix, b: Matrix) -> Matrix:
    """The cheapest way through two parts, for each state before and after them."""
    made: Matrix = {}
    for (start, middle), (cost, rope) in a.items():
        for end in range(4):
            step = b.get((middle, end))
            if step is not None:
                way = (cost + step[0], (rope, step[1]))
                if _better(way, made.get((start, end))):
                    made[start, end] = way
    return made


def _insertions() -> Matrix:
    """No inserted turn, or some."""
    made: Matrix = {}
    for start in range(4):
        state, way = start, (0, "")
        for _ in range(3):
            if _better(way, made.get((start, state))):
                made[start, state] = way
            state, way = _next_state(state), (way[0] + INSERT, (way[1], "I"))
    return made


def _turn_matrix(letter: str) -> Matrix:
    """Insertions before a turn, then what can be done with the turn itself.

    ``d`` is a turn that must go. Other letters are the role's first letter, or ``x`` for
    unknown roles; capitals mark turns that are cut off.
    """
    own: Matrix = {(s, s): (DELETE, "D") for s in range(4)}
    if letter != "d":
        extra = CUT_OFF if letter.isupper() else 0
        for state in range(4):
            fitting, kept = _next_state(state), None
            if letter.lower() == "s" and state == _START:
                kept = _SYSTEM
            elif letter.lower() == ("a" if state == _USER else "u"):
                kept = fitting
            for end, way in ((fitting, (RENAME + extra, "R")), (kept, (KEEP + extra, "K"))):
                if end is not None and _better(way, own.get((state, end))):
                    own[state, end] = way
    return product(_insertions(), own)


class RepairGrammar:
    """Solves letter sequences and remembers the pairs that they share."""

    def __init__(self, max_rules: int = MAX_RULES) -> None:
        self.max_rules, self.rules = max_rules, {}
        self.matrices = {x: _turn_matrix(x) for x in "dsuaxSUAX"}

    def _compress(self, text: str) -> str:
        for pair, symbol in self.rules.items():
            text = text.replace(pair, symbol)
        learning = True
        while learning:
            learning = False
            pairs = Counter(zip(text, text[1:]))
            for (a, b), count in pairs.most_common():
                if count < 2 or len(self.rules) >= self.max_rules:
                    break
                pair = a + b
                if "\n" not in pair and text.count(pair) > 1:
                    # Private code points; they are never written anywhere.
                    symbol = chr(0xF0000 + len(self.rules))
                    self.rules[pair] = symbol
                    self.matrices[symbol] = product(self.matrices[a], self.matrices[b])
                    text, learning = text.replace(pair, symbol), True
        return text

    def cheapest_edits(self, sequences: Sequence[str]) -> dict[str, str]:
        """The edits of each different sequence: K(eep), R(ename), D(elete) and I(nsert)."""
        different = list(dict.fromkeys(sequences))
        found = {}
        for sequence, short in zip(different, self._compress("\n".join(different)).split("\n")):
            parts = [self.matrices[x] for x in short] + [_insertions()]
            while len(parts) > 1:
                # Neighbours are joined in turn, so that a long sequence needs few long ropes.
                parts = [reduce(product, parts[i : i + 2]) for i in range(0, len(parts), 2)]
            ways = [parts[0][_START, end] for end in _FINAL if (_START, end) in parts[0]]
            found[sequence] = letters(reduce(lambda a, b: a if _better(a, b) else b, ways)[1])
        return found


REPAIRED = "conv_id {id}, step int, edit string, fault string, turn {turn}, old_role string, role string, text string"


def _repair(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Repair conversations that come one after the other, each first as letters, then as turns."""
    grammar, nobody = RepairGrammar(), object()
    reading = nobody
    signs: list[str] = []
    faults: list[str | None] = []
    seen: set[int] = set()
    own_faults, edits, state, step, place = faults, "", _START, 0, 0
    for batch in batches:
        rows = list(zip(*(c.to_pylist() for c in batch.columns)))
        complete = {}
        for conv_id, with_text, _, _, key, letter, fault, _ in rows:
            if with_text:
                if reading is not nobody:
                    complete[conv_id] = ("".join(signs), faults)
                    reading = nobody
                continue
            if reading is nobody:
                reading, signs, faults, seen = conv_id, [], [], set()
            repeated = fault != "blank" and key in seen
            seen.add(key)
            signs.append("d" if repeated else letter)
            faults.append("duplicate" if repeated else fault)
        solved = grammar.cheapest_edits([s for s, _ in complete.values()])
        out: list[tuple] = []
        for conv_id, with_text, turn, role, _, _, _, text in rows:
            if not with_text:
                continue
            if conv_id in complete:
                own_signs, own_faults = complete.pop(conv_id)
                edits, state, step, place = solved[own_signs], _START, 0, 0
            place += 1
            while step < len(edits):
                edit = edits[step]
                step += 1
                fitting = "assistant" if state == _USER else "user"
                if edit == "I":
                    out.append((conv_id, step, edit, None, None, None, fitting, ""))
                    state = _next_state(state)
                    continue
                fault = own_faults[place - 1]
                if edit == "D":
                    out.append((conv_id, step, edit, fault, turn, role, None, None))
                else:
                    kept = edit == "K"
                    out.append((conv_id, step, edit, fault, turn, role, role if kept else fitting, text))
                    state = _SYSTEM if kept and role[:1] == "s" else _next_state(state)
                # The last turn takes the insertions after it along.
                if place < len(own_faults):
                    break
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out) if out else [()] * len(schema), schema)], schema=schema)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Every edit of every conversation of ``turns``, in order.

    Columns: ``conv_id``; ``step``, the edit's number from 1; ``edit``, which is K (kept), R
    (given another role), D (deleted) or I (inserted); ``fault``, which is ``blank`` (only white
    space), ``duplicate`` (role and text occurred before), ``truncated`` (the last character
    does not end a sentence) or null; the row's ``turn`` and ``old_role``; and the repaired
    ``role`` and ``text``, null for deleted turns. Blank and duplicate turns always go.

    Rows are taken by ``turn`` (nulls first), then role, then text, of which the first 64
    characters and a hash decide. Null roles and texts count as empty, repeated rows as
    duplicates. Other columns are left out. The edits of a conversation come out one after
    the other within one partition; a task holds one letter per turn, never all its texts.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    base = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))
    end = F.right(F.rtrim("text", F.lit(_SPACES)), F.lit(1))
    fault = F.when(end == "", "blank").when(~end.isin(*_TURN_ENDS), "truncated")
    initial = F.left("role", F.lit(1))
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    letter = F.when(F.col("fault") == "blank", "d").when(F.col("fault") == "truncated", F.upper(known)).otherwise(known)
    rows = base.select("*", F.substring("text", 1, 64).alias("beginning"), F.xxhash64("role", "text").alias("key"), fault.alias("fault")).withColumn("letter", letter)
    # Each conversation passes twice: first its letters, which decide the edits, then its texts.
    twice = rows.select("*", F.explode(F.array(F.lit(False), F.lit(True))).alias("with_text"))
    once = lambda column, second: F.when(F.col("with_text") == second, F.col(column)).alias(column)
    ordered = (
        twice.select("conv_id", "with_text", "turn", "role", "beginning", "key", once("letter", False), once("fault", False), once("text", True))
        .repartition("conv_id").sortWithinPartitions("conv_id", "with_text", "turn", "role", "beginning", "key")
        .select("conv_id", "with_text", "turn", "role", "key", "letter", "fault", "text")
    )
    kinds = {name: turns.schema[name].dataType.simpleString() for name in ("conv_id", "turn")}
    schema = REPAIRED.format(id=kinds["conv_id"], turn=kinds["turn"])

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        strings = ("edit", "fault", "old_role", "role", "text")
        fields = {"conv_id": first.schema.field("conv_id").type, "step": pa.int32(), "turn": first.schema.field("turn").type} | dict.fromkeys(strings, pa.string())
        names = ("conv_id", "step", "edit", "fault", "turn", "old_role", "role", "text")
        chained = (b for source in ((first,), batches) for b in source)
        yield from _repair(chained, pa.schema([(n, fields[n]) for n in names]))

    return ordered.mapInArrow(repair, schema)


SUMMARY = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")


def summarise_repairs(repaired: DataFrame) -> DataFrame:
    """Per conversation: its faults, the cost and letters of its edits, and a digest of the result.

    ``gaps`` counts missing turn numbers, ``illegal`` neighbouring roles out of order before
    the repair. Reads the output of ``repair_conversations`` in its order.
    """
    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        id_type, digest = None, None

        def finished() -> tuple:
            counts["gaps"] = 0 if low is None else high - low + 1 - numbers
            return (current, *(counts[c] for c in SUMMARY), "".join(audit), digest.hexdigest())

        def made(rows: list[tuple]) -> pa.RecordBatch:
            types = (id_type, *[pa.int64()] * len(SUMMARY), pa.string(), pa.string())
            columns = [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * len(types), types)]
            return pa.record_batch(columns, ["conv_id", *SUMMARY, "audit", "repaired_sha256"])

        for batch in batches:
            id_type, done = batch.schema.field("conv_id").type, []
            for conv_id, step, edit, fault, turn, old_role, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if step == 1:
                    if digest is not None:
                        done.append(finished())
                    current, counts, audit, digest = conv_id, Counter(), [], hashlib.sha256()
                    low = high = before = None
                    numbers, joint = 0, ""
                audit.append(edit)
                counts["cost"] += {"K": KEEP, "R": RENAME, "D": DELETE, "I": INSERT}[edit]
                if edit != "I":
                    counts[fault] += 1
                    counts["cost"] += CUT_OFF * (fault == "truncated" and edit != "D")
                    counts["illegal"] += before is not None and before + old_role[:1] not in ("su", "ua", "au")
                    before = old_role[:1]
                    if turn is not None and turn != high:
                        low, high, numbers = turn if low is None else low, turn, numbers + 1
                if edit != "D":
                    digest.update(f"{joint}{role}:{text}".encode())
                    joint = "\n"
            yield made(done)
        if digest is not None:
            yield made([finished()])

    conv_type = repaired.schema["conv_id"].dataType.simpleString()
    longs = ", ".join(f"{c} long" for c in SUMMARY)
    return repaired.mapInArrow(summarise, f"conv_id {conv_type}, {longs}, audit string, repaired_sha256 string")

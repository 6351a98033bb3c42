"""Periodic runs, chat formatting and conversation repair against plain versions, with odd rows."""

from __future__ import annotations

import itertools
import random
import re

import pytest
from pyspark.sql import functions as F

from stemtafel.llm import chat_format, conversation_repair, periodic_runs

TURNS = "conv_id long, turn long, role string, text string, segments string, step int"


def plain_runs(words):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(12, 2 * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


@pytest.fixture(scope="module")
def looping_texts():
    """Invented texts that repeat themselves in many ways."""
    rng = random.Random(3)
    texts = [None, "", " \n", "only three words", "Loop loop " * 20, "ab " * 400, "x y " * 40 + "x " + "x y " * 40]
    for k in range(60):
        part = [rng.choice("abc") for _ in range(rng.randrange(1, 70))]
        words = [rng.choice("abcdefgh") for _ in range(rng.randrange(30))] + part * rng.randrange(1, 8)
        words[rng.randrange(len(words))] = "é"
        texts.append("\n ".join(words + words[: rng.randrange(len(words))]))
    return texts + texts[-1:]


def test_runs_match_a_plain_search(spark, looping_texts):
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(looping_texts)], "doc_id long, text string, runs string")
    marked = periodic_runs.mark_periodic_runs(docs)
    assert marked.columns == ["doc_id", "text", "runs", "collapsed"] and marked.count() == len(looping_texts)
    for row in marked.collect():
        words = re.findall("[^\x20\x09-\x0D]+", row["text"] or "")
        expected = plain_runs(words)
        assert [tuple(r) for r in row["runs"]] == expected
        repeated = {i for start, length, period in expected for i in range(start + period, start + length)}
        assert row["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in repeated)
    assert periodic_runs.mark_periodic_runs(docs.limit(0)).count() == 0


def test_a_very_long_text_has_one_run(spark):
    docs = spark.range(1).select(F.col("id").alias("doc_id"), F.repeat(F.lit("one two three "), 200_000).alias("text"))
    row = periodic_runs.mark_periodic_runs(docs).first()
    assert ([tuple(r) for r in row["runs"]], row["collapsed"]) == ([(0, 600_000, 3)], "one two three")


@pytest.fixture(scope="module")
def conversations():
    """Made-up turns with control strings, missing values, repeated rows and roles out of order."""
    marks = ["</s>", "[INST]", "<\\s>", "[\\\\/INST]", "[ROLE]x[/ROLE]", "<", "[", "\\", "plain", "", None]
    rng = random.Random(4)
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi?"), (1, 2, "assistant", "Hello."), (2, 0, "assistant", "First."), (3, None, None, None)]
    for conv in range(4, 60):
        for turn in range(rng.randrange(1, 9)):
            text = None if rng.random() < 0.05 else "".join(rng.choice(marks) or "" for _ in range(rng.randrange(6))) + rng.choice(["", ".", "!\n", "?"])
            rows += [(conv, rng.choice([turn, turn, None]), rng.choice(["system", "user", "user", "assistant", "assistant", "tool [/ROLE]", None]), text)] * rng.choice([1, 1, 1, 2])
    return [(*r, "clash", 1) for r in rows]


def in_order(rows):
    key = lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")
    return {c: [(r[1], r[2] or "", r[3] or "") for r in sorted(g, key=key)] for c, g in itertools.groupby(sorted(rows, key=lambda r: r[0]), key=lambda r: r[0])}


def test_formatted_conversations_read_back(spark, conversations):
    turns = spark.createDataFrame(conversations, TURNS).repartition(3)
    formatted = chat_format.format_conversations(turns)
    segments = F.col("segments")
    rows = formatted.select(
        "conv_id", "valid", chat_format.formatted_text(segments).alias("text"), chat_format.learned_text(segments).alias("learned"),
        chat_format.read_turns(chat_format.formatted_text(segments)).alias("turns"),
    ).collect()
    expected = in_order(conversations)
    assert {r["conv_id"] for r in rows} == set(expected)
    for row in rows:
        own = [(role, text) for _, role, text in expected[row["conv_id"]]]
        assert [tuple(t) for t in row["turns"]] == own
        assert row["learned"] == "".join(text for role, text in own if role == "assistant")
        assert row["valid"] == bool(re.fullmatch("(system )?(user assistant )+", "".join(f"{role} " for role, _ in own)))
    first = next(r for r in rows if r["conv_id"] == 1)
    assert first["text"] == "[SYS]Be kind.[/SYS][INST]Hi?[/INST]<s>Hello.</s>"
    assert chat_format.format_conversations(turns.limit(0)).count() == 0


def test_unclear_marks_are_refused():
    with pytest.raises(ValueError):
        chat_format.ChatTemplate(name_end="<<x")


def plain_repair(rows):
    """The cheapest edits by trying all, kept per state."""
    faults, seen = [], set()
    for _, role, text in rows:
        last = text.rstrip(" \t\n\v\f\r")[-1:]
        faults.append("blank" if not last else "duplicate" if (role, text) in seen else "truncated" if last not in ".!?" else None)
        seen.add((role, text))

    def insert(ways):
        for _ in range(3):
            for state, (cost, audit, made) in list(ways.items()):
                role = "assistant" if state[-1:] == "u" else "user"
                put(ways, role[0], (cost + 3, audit + "I", made + [f"{role}:"]))
        return ways

    def put(ways, state, way):
        if state not in ways or way[:2] < ways[state][:2]:
            ways[state] = way

    ways = {"": (0, "", [])}
    for (_, role, text), fault in zip(rows, faults):
        new = {}
        for state, (cost, audit, made) in insert(ways).items():
            put(new, state, (cost + 4, audit + "D", made))
            if fault not in ("blank", "duplicate"):
                extra, wanted = 3 * (fault == "truncated"), "assistant" if state == "u" else "user"
                put(new, wanted[0], (cost + 3 + extra, audit + "R", made + [f"{wanted}:{text}"]))
                if role[:1] == wanted[0] or (role[:1] == "s" and state == ""):
                    put(new, role[0], (cost + extra, audit + "K", made + [f"{role}:{text}"]))
        ways = new
    cost, audit, made = min(w for s, w in insert(ways).items() if s in ("", "a"))
    return faults, cost, audit, made


def test_repairs_are_the_cheapest(spark, conversations):
    turns = spark.createDataFrame(conversations, TURNS).repartition(3)
    repaired = conversation_repair.repair_conversations(turns)
    summary = {r["conv_id"]: r for r in conversation_repair.summarise_repairs(repaired).collect()}
    edits = {}
    for r in repaired.collect():
        edits.setdefault(r["conv_id"], []).append(r)
    expected = in_order(conversations)
    assert set(summary) == set(expected) == set(edits)
    for conv, rows in expected.items():
        faults, cost, audit, made = plain_repair(rows)
        own, numbers = summary[conv], {t for t, _, _ in rows if t is not None}
        assert (own["cost"], own["audit"]) == (cost, audit), rows
        assert [f"{r['role']}:{r['text']}" for r in edits[conv] if r["edit"] != "D"] == made
        assert [r["fault"] for r in edits[conv] if r["edit"] != "I"] == faults
        assert [own[f] for f in ("blank", "duplicate", "truncated")] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        assert own["gaps"] == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        assert own["illegal"] == sum((a[1][:1] + b[1][:1]) not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    empty = turns.limit(0)
    assert conversation_repair.summarise_repairs(conversation_repair.repair_conversations(empty)).count() == 0


def test_a_long_conversation_is_solved_whole():
    grammar = conversation_repair.RepairGrammar()
    letters = "ua" * 50_000 + "uUdA"
    # Of the last four turns, the second is cut off and the third a duplicate.
    assert grammar.cheapest_edits([letters])[letters] == "K" * 100_000 + "KDDK"

"""Repair of logged conversations with the cheapest edits, written down as an audit."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

_SEEN = re.compile(r"[^\x20\x09-\x0D]")
_BASE, _MODULUS = 1_000_003, (1 << 61) - 1
_MOST_CHARS = 1 << 23  # of repaired text in one batch of results

# What has been said so far: nothing, an opening system turn, a user turn last, an assistant turn last.
_NONE, _SYSTEM, _USER, _ASSISTANT = range(4)
_FOLLOWS = {(_NONE, "s"): _SYSTEM, (_NONE, "u"): _USER, (_SYSTEM, "u"): _USER, (_USER, "a"): _ASSISTANT, (_ASSISTANT, "u"): _USER}
_DUE = {_NONE: _USER, _SYSTEM: _USER, _USER: _ASSISTANT, _ASSISTANT: _USER}
_ROLES = {_USER: "user", _ASSISTANT: "assistant"}


class Edits:
    """A string of edits that shares its beginning with others: one letter, linked to what comes before it.

    ``up`` holds the ancestors 1, 2, 4, ... letters back, and ``mark`` a rolling
    hash of the whole string.
    """

    __slots__ = ("letter", "size", "mark", "up", "twin")

    def __init__(self, before: Edits | None = None, letter: str = ""):
        self.letter, self.twin, self.up = letter, None, []
        self.size, self.mark = (before.size + 1, (before.mark * _BASE + ord(letter)) % _MODULUS) if before else (0, 0)
        while before:
            self.up.append(before)
            step = len(self.up) - 1
            before = before.up[step] if step < len(before.up) else None

    def cut(self, size: int) -> Edits:
        """The beginning of ``size`` letters."""
        node = self
        while node.size > size:
            node = node.up[(node.size - size).bit_length() - 1]
        return node

    def first(self) -> Edits:
        """The node that stands for all that were found to spell the same."""
        node = self
        while node.twin:
            node = node.twin
        return node

    def spells(self, other: Edits) -> bool:
        """Whether two strings of one size are equal, letter by letter back to where they meet."""
        a, b = self.first(), other.first()
        while a is not b:
            if a.letter != b.letter:
                return False
            a, b = a.up[0].first(), b.up[0].first()
        if self.first() is not other.first():
            other.first().twin = self.first()
        return True

    def __lt__(self, other: Edits) -> bool:
        """Order by letters. The common beginning is found by hashes and then compared."""
        size = min(self.size, other.size)
        a, b = self.cut(size), other.cut(size)
        if a.mark == b.mark and a.spells(b):
            return self.size < other.size
        if a.mark != b.mark:
            for step in reversed(range(len(a.up))):
                if step < len(a.up) and a.up[step].mark != b.up[step].mark:
                    a, b = a.up[step], b.up[step]
            if a.up[0].spells(b.up[0]):
                return a.letter < b.letter
        return str(self) < str(other)  # different beginnings had one hash

    def __str__(self) -> str:
        letters, node = [], self
        while node.size:
            letters.append(node.letter)
            node = node.up[0]
        return "".join(reversed(letters))


def cheapest_edits(turns: Iterable[tuple[str, bool, bool]]) -> tuple[int, str]:
    """Cost and audit of the cheapest edits to turns of (role, must go, ends early).

    K keeps a turn at no cost, R gives it the role that is due for 2, D deletes it
    for 3, and I inserts an empty turn of the role due for 2. A turn that ends
    early and stays costs 1 more. What is left alternates between user and
    assistant, ends with the assistant, and may open with the system; it may also
    be empty. Of equally cheap audits the least in ASCII order is taken.
    """
    best: dict[int, tuple[int, Edits]] = {_NONE: (0, Edits())}

    def offer(found: dict, state: int, cost: int, before: Edits, letter: str) -> None:
        known = found.get(state)
        if known is None or cost <= known[0]:
            edits = Edits(before, letter)
            if known is None or cost < known[0] or edits < known[1]:
                found[state] = cost, edits

    def insert(found: dict) -> dict:
        for _ in range(2):  # a third turn in a row would undo the first
            for state, (cost, edits) in list(found.items()):
                offer(found, _DUE[state], cost + 2, edits, "I")
        return found

    insert(best)
    for role, must_go, early in turns:
        after: dict[int, tuple[int, Edits]] = {}
        for state, (cost, edits) in best.items():
            offer(after, state, cost + 3, edits, "D")
            if not must_go:
                kept = _FOLLOWS.get((state, role[:1]))
                if kept is not None:
                    offer(after, kept, cost + early, edits, "K")
                offer(after, _DUE[state], cost + 2 + early, edits, "R")
        best = insert(after)
    cost, edits = min(best[state] for state in (_NONE, _ASSISTANT) if state in best)
    return cost, str(edits)


def repair(rows: list[tuple[int | None, str | None, str | None]]) -> dict:
    """Faults, cheapest edits and repaired turns of one conversation's (turn, role, text), in order."""
    counts, seen, turns = {"blank": 0, "duplicate": 0, "truncated": 0}, set(), []
    rows = [(turn, role or "", text or "") for turn, role, text in rows]
    for _, role, text in rows:
        visible = text.rstrip("\x20\x09\x0a\x0b\x0c\x0d")
        fault = "blank" if not visible else "duplicate" if (role, text) in seen else "truncated" if visible[-1] not in ".!?" else None
        seen.add((role, text))
        if fault:
            counts[fault] += 1
        turns.append((role, fault in ("blank", "duplicate"), fault == "truncated"))
    cost, audit = cheapest_edits(turns)
    repaired, state, left = [], _NONE, iter(rows)
    for letter in audit:
        _, role, text = (None, "", "") if letter == "I" else next(left)
        if letter != "D":
            state = _FOLLOWS[state, role[:1]] if letter == "K" else _DUE[state]
            repaired.append({"role": role if letter == "K" else _ROLES[state], "text": text})
    numbers = {turn for turn, _, _ in rows if turn is not None}
    return {
        "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        **counts,
        "illegal": sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in pairwise(rows)),
        "cost": cost, "audit": audit, "repaired": repaired,
    }


def repaired_conversations(turns: DataFrame) -> DataFrame:
    """Every conversation of ``turns`` (conv_id, turn, role, text) with its faults and their cheapest repair.

    Returns conv_id; gaps, the turn numbers missing between the first and the
    last; the turns that are blank, that repeat an earlier one's role and text, or
    that end without a full stop, exclamation or question mark, each counted under
    its first fault; illegal, the neighbours whose roles don't follow each other;
    the cost and audit of ``cheapest_edits``, by which blank and repeated turns go;
    and repaired, the turns that result.

    Turns are taken by number, null first, those of one number by role and text.
    A null role or text counts as empty; a turn without a known role can't stay as
    it is. A null conv_id is a conversation of its own. Further columns are
    ignored. Sorted rows pass through a task one conversation at a time: it holds
    the turns of one, which also have to fit in a row of the result.
    """
    columns = ["conv_id", "turn", "role", "text"]
    rows = turns.select(*[turns[c].alias(c) for c in columns]).repartition("conv_id").sortWithinPartitions(*columns)
    counts = [T.StructField(name, T.LongType()) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    said = T.ArrayType(T.StructType([T.StructField("role", T.StringType()), T.StructField("text", T.StringType())]))
    schema = T.StructType([rows.schema["conv_id"], *counts, T.StructField("audit", T.StringType()), T.StructField("repaired", said)])
    text = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))

    def mend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = None

        def read():
            nonlocal kind
            for batch in batches:
                kind = batch.schema.field("conv_id").type
                yield from zip(*[batch[c].to_pylist() for c in columns])

        def batch_of(found: list[dict]) -> pa.RecordBatch:
            types = [kind, *[pa.int64()] * len(counts), pa.string(), text]
            return pa.record_batch([pa.array([r[f.name] for r in found], t) for f, t in zip(schema, types)], names=schema.names)

        found, chars = [], 0
        for conversation, group in groupby(read(), key=lambda row: row[0]):
            found.append({"conv_id": conversation, **repair([row[1:] for row in group])})
            chars += sum(len(turn["text"]) for turn in found[-1]["repaired"])
            if chars > _MOST_CHARS or len(found) == 10_000:
                yield batch_of(found)
                found, chars = [], 0
        if found:
            yield batch_of(found)

    return rows.mapInArrow(mend, schema)

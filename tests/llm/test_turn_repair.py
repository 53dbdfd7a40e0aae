import random
import re
from itertools import product

from metricweave.llm import turn_repair
from metricweave.llm.turn_repair import cheapest_edits, repair, repaired_conversations


def every_repair(turns):
    """(cost, audit) of every way to edit a few turns, with at most two insertions in a row."""
    inserted = ["", "u", "a", "ua", "au"]
    options = [[("D", "", 3)] + ([] if gone else [("K", role[:1] or " ", early), ("R", "u", 2 + early), ("R", "a", 2 + early)]) for role, gone, early in turns]
    for edits in product(*options):
        for new in product(inserted, repeat=len(turns) + 1):
            said = new[0] + "".join(said + more for (_, said, _), more in zip(edits, new[1:]))
            if re.fullmatch("(s?(ua)+)?", said):
                yield sum(cost for _, _, cost in edits) + 2 * sum(map(len, new)), "I" * len(new[0]) + "".join(edit + "I" * len(more) for (edit, _, _), more in zip(edits, new[1:]))


def test_edits_equal_brute_force():
    draw = random.Random(4)
    for _ in range(150):
        turns = [(draw.choice(["system", "user", "user", "assistant", "assistant", "tool", ""]), draw.random() < 0.2, draw.random() < 0.3) for _ in range(draw.randint(0, 3))]
        assert cheapest_edits(turns) == min(every_repair(turns)), turns


def plain_edits(turns):
    """The same search over whole strings."""
    due, follows = turn_repair._DUE, turn_repair._FOLLOWS

    def closed(found):
        for _ in range(2):
            found += [(cost + 2, audit + "I", due[state]) for cost, audit, state in found]
        return [min(x for x in found if x[2] == state) for state in {x[2] for x in found}]

    best = closed([(0, "", 0)])
    for role, gone, early in turns:
        found = [(cost + 3, audit + "D", state) for cost, audit, state in best]
        if not gone:
            found += [(cost + 2 + early, audit + "R", due[state]) for cost, audit, state in best]
            found += [(cost + early, audit + "K", follows[state, role[:1]]) for cost, audit, state in best if (state, role[:1]) in follows]
        best = closed(found)
    return min(x[:2] for x in best if x[2] in (0, 3))


def test_long_conversations_and_colliding_hashes(monkeypatch):
    draw = random.Random(5)
    for size, modulus in [(700, turn_repair._MODULUS), (200, 7), (200, 1)]:
        monkeypatch.setattr(turn_repair, "_MODULUS", modulus)
        for _ in range(5):
            turns = [(draw.choice(["user", "user", "assistant", "system"]), draw.random() < 0.1, draw.random() < 0.3) for _ in range(size)]
            assert cheapest_edits(turns) == plain_edits(turns)


def test_faults_and_repaired_turns():
    # Made-up turns: a repeated one, a blank one, and an answer that stops early.
    found = repair([(0, "system", "Be brief."), (1, "user", "Why?"), (1, "user", "Why?"), (2, "assistant", " \n"), (4, "assistant", "Because")])
    assert (found["gaps"], found["blank"], found["duplicate"], found["truncated"], found["illegal"]) == (1, 1, 1, 1, 2)
    assert (found["cost"], found["audit"]) == (7, "KKDDK")
    assert found["repaired"] == [{"role": "system", "text": "Be brief."}, {"role": "user", "text": "Why?"}, {"role": "assistant", "text": "Because"}]


def test_odd_tables(spark):
    # Made-up turns with nulls, a repeated number, a long text, and columns that other steps use themselves.
    rows = [(1, 0, "user", "Hi."), (1, None, None, None), (2, 0, None, "x"), (None, 0, "user", "Hi."), (None, 1, "assistant", "So."), (3, 1, "user", "b."), (3, 1, "assistant", "a."), (4, 0, "user", "w " * 300_000 + "w.")]
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], "conv_id long, turn long, role string, text string, audit string, cost int")
    found = {r["conv_id"]: r for r in repaired_conversations(table).collect()}
    assert len(found) == 5 and found[None]["audit"] == "KK" and found[1]["audit"] == "DKI"
    assert found[2]["blank"] == 0 and found[3]["illegal"] == 0 and found[3]["audit"] == min(every_repair([("assistant", False, False), ("user", False, False)]))[1]
    assert found[4]["audit"] == "KI" and found[4]["repaired"][0]["text"] == "w " * 300_000 + "w."
    assert repaired_conversations(table.where("false")).count() == 0

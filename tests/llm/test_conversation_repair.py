"""Conversation repair against a search through all lists of edits, on made-up turns."""

import hashlib
import random
import re

from clickfold.llm.conversation_repair import least_edits, repair_report, repaired_turns

SOUND = re.compile("(s?(ua)+)?")
KINDS = {"s": 1, "u": 2, "a": 3, "?": 0}


def cheapest(turns):
    """(cost, audit) by widening every unfinished list of edits; turns: (initial, state of the text)."""
    ways = {"": (0, "")}

    def inserted(ways):
        for _ in range(2):
            for roles, (cost, audit) in list(ways.items()):
                for role in "ua":
                    new = (cost + 3, audit + "I")
                    ways[roles + role] = min(ways.get(roles + role, new), new)
        return ways

    for initial, text in turns:
        after = {}
        for roles, (cost, audit) in inserted(ways).items():
            options = [(roles, cost + 4, audit + "D")]
            if text != "unusable":
                extra = 3 * (text == "cut")
                options.append((roles + initial, cost + extra, audit + "K"))
                options += [(roles + role, cost + 3 + extra, audit + "R") for role in "ua"]
            for new, *way in options:
                if SOUND.fullmatch(new) or SOUND.fullmatch(new + "a") or new == "s":
                    after[new] = min(after.get(new, tuple(way)), tuple(way))
        ways = after
    return min(way for roles, way in inserted(ways).items() if SOUND.fullmatch(roles))


def test_edits_are_the_cheapest_and_first_in_order():
    rng = random.Random(4)
    for _ in range(1500):
        turns = [
            (rng.choice("ssuuuuaaaa?"), rng.choice(["", "", "", "cut", "unusable"]))
            for _ in range(rng.randint(0, 7))
        ]
        kinds = bytes(8 if t == "unusable" else KINDS[i] + 4 * (t == "cut") for i, t in turns)
        assert "".join(least_edits(kinds)) == cheapest(turns)[1], turns


# Made-up conversations with every fault; None stands for a null.
CHATS = {
    1: [(0, "user", "Hello?"), (1, "assistant", "Yes.")],
    2: [(0, "system", "Be kind."), (1, "user", "Hi."), (1, "user", "Hi."), (4, "assistant", "And so")],
    3: [(None, None, None), (3, "user", " \n"), (3, "assistant", "Well. \t"), (9, "tool", "x!")],
    4: [(k, ("user", "assistant")[k % 2], f"Turn {k}.") for k in range(300)],
    5: [(2, "user", "Alone.")],
}


def table(spark, chats):
    rows = [(c, t, role, text, "x", 1) for c, turns in chats.items() for t, role, text in turns]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, id string, full int")


def test_report_and_repaired_turns_agree(spark):
    turns = table(spark, CHATS)
    report = {r.conv_id: r for r in repair_report(turns).collect()}
    mended = {}
    for r in repaired_turns(turns).orderBy("conv_id", "place").collect():
        mended.setdefault(r.conv_id, []).append(r)
    assert set(report) == set(CHATS)
    for key, r in report.items():
        lines = [f"{t.role}:{t.text}" for t in mended.get(key, [])]
        assert r.repaired_sha256 == hashlib.sha256("\n".join(lines).encode()).hexdigest()
        assert SOUND.fullmatch("".join(t.role[0] for t in mended.get(key, [])))
        assert [t.place for t in mended.get(key, [])] == list(range(len(lines)))
        assert r.audit.replace("D", "") == "".join(t.edit for t in mended.get(key, []))
    assert (report[1].audit, report[1].cost) == ("KK", 0)
    second = report[2]
    assert (second.gaps, second.duplicate, second.truncated, second.illegal) == (2, 1, 1, 1)
    assert (second.audit, second.cost) == ("KKDK", 7)
    third = report[3]
    assert (third.gaps, third.blank, third.illegal) == (5, 2, 2)
    assert report[4].audit == "K" * 300
    assert (report[5].audit, report[5].cost) == ("KI", 3)


def test_empty_table(spark):
    empty = table(spark, {})
    assert repair_report(empty).count() == 0
    assert repaired_turns(empty).count() == 0

"""Conversation repair against a trial of all edits. All turns are made up for the tests."""

from __future__ import annotations

import random
import re
from itertools import product

from clustra.llm.turn_repair import cheapest_edits, repair_conversations, turn_digests

TURNS = "conv_id long, turn long, role string, text string, fault int, audit string"


def every_way(word):
    """(cost, edits) of all edits of a word that give a proper order of roles, with up to two turns put in at each place."""
    inserts = [""] + ["".join(p) for n in (1, 2) for p in product("ua", repeat=n)]
    ways = {"": (0, "")}
    for symbol in [*word, None]:
        ways_on = {}
        for (roles, (cost, edits)), new in product(ways.items(), inserts):
            here, before = (cost + 2 * len(new), edits + "I" * len(new)), roles + new
            if symbol is None:
                options = [("", 0, "")]
            else:
                extra = symbol.isupper()
                options = [("", 3, "D")]
                if symbol != "-":
                    options += [(symbol.lower(), extra, "K"), ("u", 2 + extra, "R"), ("a", 2 + extra, "R")]
            for role, more, edit in options:
                if re.fullmatch("s?(ua)*u?", before + role):
                    way = (here[0] + more, here[1] + edit)
                    ways_on[before + role] = min(way, ways_on.get(before + role, way))
        ways = ways_on
    return min(way for roles, way in ways.items() if re.fullmatch("(s?(ua)+)?", roles))


def test_cheapest_edits_match_all_ways(spark):
    rng = random.Random(2)
    words = ["", "-", "s", "o"] + ["".join(rng.choice("suaoSUAO-") for _ in range(rng.randint(1, 6))) for _ in range(300)]
    rows = spark.createDataFrame(list(enumerate(words * 2)), "conv_id long, word string")
    got = {r.conv_id: (r.cost, r.audit) for r in cheapest_edits(rows.repartition(3)).collect()}
    assert got == {i: every_way(word) for i, word in enumerate(words * 2)}


def test_faults_and_repaired_turns(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi?"), (1, 2, "assistant", "Hello!"),
        (2, 0, "user", "Hi?"), (2, 0, "user", "Hi?"), (2, 4, "assistant", "no end"),
        (3, 1, "assistant", "Answer."), (3, None, None, "Text."), (4, 0, "user", None),
        (None, None, None, None), (5, 0, "", "One."), (5, 1, "user", "Two.\n"),
    ]
    turns = spark.createDataFrame([(*r, 7, "mine") for r in rows], TURNS)
    summary, repaired = repair_conversations(turns)
    got = {r.conv_id: tuple(r)[1:] for r in summary.collect()}
    assert summary.columns == ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
    assert got == {
        1: (0, 0, 0, 0, 0, 0, "KKK"), 2: (3, 0, 1, 1, 1, 4, "KDK"), 3: (0, 0, 0, 0, 1, 2, "RK"),
        4: (0, 1, 0, 0, 0, 3, "D"), None: (0, 1, 0, 0, 0, 3, "D"), 5: (0, 0, 0, 0, 1, 4, "RR"),
    }
    texts = {}
    for r in sorted(repaired.collect(), key=lambda r: (r.conv_id, r.position)):
        texts.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    assert texts == {
        1: ["system:Be kind.", "user:Hi?", "assistant:Hello!"], 2: ["user:Hi?", "assistant:no end"],
        3: ["user:Text.", "assistant:Answer."], 5: ["user:One.", "assistant:Two.\n"],
    }
    assert turn_digests(repaired).count() == 4


def test_empty_table_and_long_conversation(spark):
    empty, nothing = repair_conversations(spark.createDataFrame([], TURNS))
    assert empty.isEmpty() and nothing.isEmpty()
    long_one = spark.range(30_001).selectExpr(
        "1L as conv_id", "id as turn", "if(id % 2 = 0, 'user', 'assistant') as role", "concat(id, '.') as text"
    )
    summary, repaired = repair_conversations(long_one)
    assert summary.select("cost", "audit").collect() == [(2, "K" * 30_001 + "I")]
    assert repaired.count() == 30_002

"""Faults of conversations, and the cheapest edits that give them a proper order of roles.

A sound conversation is empty, or an optional system turn followed by pairs of a user
and an assistant turn. Each turn becomes one symbol for its role and fault; a
conversation is the word that they spell. These words share their endings in an
automaton (a DAWG built from the end): each node stands for one ending, whichever
conversations have it. For each node and each place in the order of roles, the cheapest
way to the end and its first edits are worked out once. Words sorted by their endings
arrive in an order in which all words below a node follow each other, so that a task
needs to hold only the nodes of the word at hand.

Turns are never gathered by conversation: they stream through sorted partitions, so a
conversation may be longer than memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.window import Window

from clustra.session import work_dir, write_table

# Where a conversation can stand, and the roles that may follow: at its start, after s(ystem), u(ser), a(ssistant).
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = [{"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER}]
ROLE_AT = ["user", "user", "assistant", "user"]
# Cheapest way to a proper end from each place: its cost and edits.
END = (0, 4, 2, 0), ("", "II", "I", "")
INSERT, REROLE, DELETE, TRUNCATED = 2, 2, 3, 1
# Symbol of a turn that has to go; others are the role's initial, in upper case when the text is truncated.
GONE = "-"
# ASCII white space, as a set of a pattern.
SPACE = r"\x20\x09-\x0D"


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _stream(rows: DataFrame, work: Callable[[Iterator[tuple]], Iterator[tuple]], schema: T.StructType) -> DataFrame:
    """Run ``work`` over the rows of each partition in order, a few at a time."""
    arrow = to_arrow_schema(schema)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done = work(_rows(batches))
        while some := list(islice(done, 1_000)):
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*some), arrow)], schema=arrow)

    return rows.mapInArrow(run, schema)


def _fields(turns: DataFrame, names: str) -> T.StructType:
    """``conv_id`` as it is in ``turns``, then the named fields."""
    return T.StructType([T.StructField("conv_id", turns.schema["conv_id"].dataType), *T.StructType.fromDDL(names)])


def _readable(turns: DataFrame) -> DataFrame:
    """The columns that matter; a null role or text reads as one space."""
    read = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    return read.withColumn("digest", F.unhex(F.sha2("text", 256)))


def find_faults(turns: DataFrame) -> DataFrame:
    """One row per conversation: counts of its faults, and ``word``, one symbol for every turn.

    ``blank``, ``duplicate`` (role and text were there before) and ``truncated`` (the text
    does not end in ``.``, ``!`` or ``?``) count turns by their first fault. ``illegal``
    counts neighbours whose roles may not follow each other, ``gaps`` the turn numbers
    that are missing between the first and the last.
    """
    # The text stays behind: only its digest and whether it is blank or truncated are shuffled.
    read = _readable(turns).select(
        "conv_id", "turn", "role", "digest",
        F.col("text").rlike(f"[^{SPACE}]").alias("says"), F.col("text").rlike(rf"[.!?][{SPACE}]*\z").alias("ends"),
    )
    same = Window.partitionBy("conv_id", "role", "digest").orderBy("turn")
    fault = (
        F.when(~F.col("says"), "blank")
        .when(F.row_number().over(same) > 1, "duplicate")
        .when(~F.col("ends"), "truncated")
    )
    # A window within conversations needs no shuffle of its own behind this one.
    judged = read.repartition("conv_id").withColumn("fault", fault)
    ordered = judged.sortWithinPartitions("conv_id", "turn", "role", "digest").select("conv_id", "turn", "role", "fault")

    def count(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, own in groupby(rows, itemgetter(0)):
            faults, illegal, numbers = {None: 0, "blank": 0, "duplicate": 0, "truncated": 0}, 0, 0
            word, first, last, before = [], None, None, None
            for _, turn, role, fault in own:
                initial = role[:1]
                faults[fault] += 1
                illegal += before is not None and before + initial not in ("su", "ua", "au")
                before = initial
                if turn is not None and turn != last:
                    first, last, numbers = turn if first is None else first, turn, numbers + 1
                known = initial if initial and initial in "sua" else "o"
                word.append(GONE if fault in ("blank", "duplicate") else known.upper() if fault else known)
            gaps = last - first + 1 - numbers if numbers else 0
            yield conv_id, gaps, faults["blank"], faults["duplicate"], faults["truncated"], illegal, "".join(word)

    counts = "gaps long, blank long, duplicate long, truncated long, illegal long, word string"
    return _stream(ordered, count, _fields(turns, counts))


@lru_cache(maxsize=None)
def _node(symbol: str, after: tuple[int, ...]) -> tuple[int, tuple[int, ...], tuple[tuple[str, int], ...]]:
    """The automaton's node for ``symbol`` before an ending whose costs from each place are ``after``.

    Returns its least cost, how much more each place costs, and for each place the edits
    up to this turn with the place to which they lead. Costs differ by little between
    places, so there are few different nodes.
    """
    initial, extra = symbol.lower(), TRUNCATED * symbol.isupper()
    best = []
    for place, following in enumerate(NEXT):
        ways = [(DELETE + after[place], "D", place)]
        if symbol != GONE:
            other = following[ROLE_AT[place][0]]
            ways.append((REROLE + extra + after[other], "R", other))
            if initial in following:
                ways.append((extra + after[following[initial]], "K", following[initial]))
        best.append(min(ways))
    for _ in range(2):  # an inserted turn leads to the next place, a second one to the place after it
        inserted = [best[following[ROLE_AT[place][0]]] for place, following in enumerate(NEXT)]
        best = [min(way, (INSERT + cost, "I" + edits, to)) for way, (cost, edits, to) in zip(best, inserted)]
    least = min(cost for cost, _, _ in best)
    return least, tuple(cost - least for cost, _, _ in best), tuple((edits, to) for _, edits, to in best)


def _cheapest(rows: Iterator[tuple]) -> Iterator[tuple]:
    """(conv_id, cost, audit) for rows of (conv_id, word backwards), sorted by the latter."""
    before, nodes = "", [(0, END[0], ())]  # nodes[i]: cost up to the end, costs by place, and edits, i turns before the end
    for conv_id, ending in rows:
        shared = next((i for i, (a, b) in enumerate(zip(before, ending)) if a != b), min(len(before), len(ending)))
        del nodes[shared + 1 :]
        for symbol in ending[shared:]:
            least, costs, steps = _node(symbol, nodes[-1][1])
            nodes.append((nodes[-1][0] + least, costs, steps))
        before, place, audit = ending, START, []
        for _, _, steps in reversed(nodes[1:]):
            edits, place = steps[place]
            audit.append(edits)
        yield conv_id, nodes[-1][0] + nodes[-1][1][START], "".join(audit) + END[1][place]


def cheapest_edits(faults: DataFrame) -> DataFrame:
    """(conv_id, cost, audit) for every row of (conv_id, word).

    ``audit`` names the edits in order: K keeps a turn, R gives it the role that is due
    (cost 2), D deletes it (3), I inserts an empty turn of the due role (2). A truncated
    turn that stays costs 1. Of equally cheap ways the first in ASCII order is taken.
    """
    endings = faults.select("conv_id", F.reverse("word").alias("ending"))
    # Conversations that spell one word can fill many partitions: their ids divide them.
    dealt = endings.repartitionByRange("ending", "conv_id").sortWithinPartitions("ending")
    return _stream(dealt, _cheapest, _fields(faults, "cost long, audit string"))


def repaired_turns(turns: DataFrame, edits: DataFrame) -> DataFrame:
    """(conv_id, position, role, text): the turns of every conversation after its edits.

    ``edits`` holds (conv_id, audit) as ``cheapest_edits`` gives them for these turns. The
    rows of a conversation lie in one partition, in order.
    """
    audits = edits.select("conv_id", F.col("audit").alias("text"), F.lit(True).alias("is_audit"))
    both = _readable(turns).withColumn("is_audit", F.lit(False)).unionByName(audits, allowMissingColumns=True)
    dealt = both.repartition("conv_id").sortWithinPartitions("conv_id", F.desc("is_audit"), "turn", "role", "digest")

    def edit(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, own in groupby(rows, itemgetter(0)):
            place, position = START, 0
            for step in next(own)[3]:
                due = ROLE_AT[place]
                role, text = (due, "") if step == "I" else next(own)[2:4]
                if step == "D":
                    continue
                role = due if step == "R" else role
                yield conv_id, position, role, text
                place, position = NEXT[place][role[0]], position + 1

    chosen = dealt.select("conv_id", "turn", "role", "text")
    return _stream(chosen, edit, _fields(turns, "position long, role string, text string"))


def turn_digests(repaired: DataFrame) -> DataFrame:
    """(conv_id, sha256) of every conversation's ``role:text`` lines, for rows as ``repaired_turns`` returns them."""

    def digest(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, own in groupby(rows, itemgetter(0)):
            total = hashlib.sha256()
            for _, position, role, text in own:
                total.update(f"{chr(10) if position else ''}{role}:{text}".encode("utf-8", "replace"))
            yield conv_id, total.hexdigest()

    return _stream(repaired, digest, _fields(repaired, "sha256 string"))


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Faults and cheapest edits of every conversation, and its repaired turns.

    ``turns`` has conv_id, turn, role and text; other columns are ignored. Turns are taken
    by number, null first; those with one number by role, then by the text's digest. A null
    role or text reads as one space, so such a text is blank. Rows without a conv_id are
    one conversation. The same row twice is a duplicate turn. An empty table gives empty
    results.
    """
    base = work_dir(turns.sparkSession, "conversations")
    faults = write_table(find_faults(turns), f"{base}/faults")
    edits = write_table(cheapest_edits(faults), f"{base}/edits")
    summary = faults.join(edits, faults.conv_id.eqNullSafe(edits.conv_id)).drop(edits.conv_id, faults.word)
    return summary, repaired_turns(turns, edits)

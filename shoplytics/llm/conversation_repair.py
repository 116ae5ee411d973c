"""Repair the order of roles in conversations with the cheapest edits.

A sound conversation is empty, or an optional system turn followed by pairs of a
user and an assistant turn.  Every turn is kept (free), given the role of a user or
assistant (``REROLE``) or deleted (``DELETE``); a user or assistant turn without text
may be inserted anywhere (``INSERT``).  Blank turns and those that repeat an earlier
turn must go; a truncated turn, whose text ends without a full stop, question or
exclamation mark, costs ``TRUNCATED`` more unless it is deleted.  Of equally cheap
repairs the one whose edit letters (D, I, K, R) come first in ASCII order is taken.

The cheapest edits follow from Viterbi costs computed from the end of a conversation.
A long conversation is cut into chunks that are solved side by side: each starts from
a guessed cost vector, and passes rerun those whose true vector, found by the chunk
behind, differs from the guess by more than a constant.  Such differences die out
within a few turns, so few passes are needed, but they go on until none is left.
Then the states are handed on from the front, and every chunk traces its edits.

Turns are taken by turn number (nulls first), role and text.  Null roles and texts
count as one space; a role other than those starting with s, u or a cannot be kept; an
empty role is kept without effect.  An empty table gives no rows.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F

from shoplytics.session import run_dir

CHUNK_TURNS = 1024
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
SPACES = " \t\n\v\f\r"

# States: nothing yet, after a system, a user and an assistant turn.  A conversation may end in the first and last.
KEEPS = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
FITTED = (2, 2, 3, 2)                   # the state after a user or assistant turn that was made to fit
FIT_ROLE = ("user", "user", "assistant", "user")
END = (0, 2 * INSERT, INSERT, 0)        # costs behind the last turn
GUESS = (0, 0, 0, 0)

TURNS = "turns array<bigint>, roles array<string>, texts array<string>"
CHUNK = f"conv_id bigint, chunk bigint, {TURNS}, faults array<string>"


@lru_cache(maxsize=1 << 16)
def step(after: tuple[int, ...], initial: str, fault: str | None) -> tuple[tuple[int, ...], tuple[tuple[str, int], ...]]:
    """Costs before a turn, less their minimum, from those behind it; and per state the first edit and the next state."""
    extra = TRUNCATED if fault == "truncated" else 0
    options = []
    for state in range(4):
        ways = [(DELETE + after[state], "D", state)]
        if fault not in ("blank", "duplicate"):
            kept = state if initial == "" else KEEPS.get((state, initial))
            if kept is not None:
                ways.append((extra + after[kept], "K", kept))
            ways.append((REROLE + extra + after[FITTED[state]], "R", FITTED[state]))
        options.append(ways)
    costs = [min(ways)[0] for ways in options]
    for _ in range(3):   # inserted turns lead from state to state before this turn
        costs = [min(cost, INSERT + costs[FITTED[state]]) for state, cost in enumerate(costs)]
    moves = []
    for state, ways in enumerate(options):
        ways.append((INSERT + costs[FITTED[state]], "I", FITTED[state]))
        moves.append(min((letter, to) for cost, letter, to in ways if cost == costs[state]))
    least = min(costs)
    return tuple(cost - least for cost in costs), tuple(moves)


def solve(roles: list[str], faults: list[str | None], after: tuple[int, ...]) -> tuple[tuple[int, ...], list]:
    """Costs before a chunk and the moves at each of its turns, given the costs behind it."""
    moves = []
    for role, fault in zip(reversed(roles), reversed(faults)):
        after, move = step(after, role[:1], fault)
        moves.append(move)
    return after, moves[::-1]


def trace(moves: list, state: int, last: bool) -> tuple[str, int]:
    """Edit letters of a chunk entered in ``state``, and the state behind it; the last chunk is brought to a sound end."""
    edits = []
    for move in moves:
        while move[state][0] == "I":
            edits.append("I")
            state = FITTED[state]
        letter, state = move[state]
        edits.append(letter)
    while last and END[state]:
        edits.append("I")
        state = FITTED[state]
    return "".join(edits), state


def repaired_turns(roles: list[str], texts: list[str], edits: str, state: int) -> Iterator[tuple[str, str]]:
    """Role and text of the turns that a chunk entered in ``state`` has after its edits."""
    place = 0
    for letter in edits:
        if letter == "I":
            yield FIT_ROLE[state], ""
        elif letter != "D":
            yield FIT_ROLE[state] if letter == "R" else roles[place], texts[place]
        if letter in "IR":
            state = FITTED[state]
        elif letter == "K" and roles[place]:
            state = KEEPS[state, roles[place][0]]
        place += letter != "I"


def text_fault(text: str) -> str | None:
    end = text.rstrip(SPACES)[-1:]
    return "blank" if not end else None if end in ".!?" else "truncated"


def chunk_turns(table: DataFrame) -> DataFrame:
    """Runs of up to ``CHUNK_TURNS`` turns of a conversation in order; ``chunk`` grows with the turns."""
    space = F.lit(" ")
    rows = table.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                        F.coalesce("role", space).alias("role"), F.coalesce("text", space).alias("text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 33
        held, ready = [], []

        def close() -> None:
            nonlocal first
            seen, faults = set(), []
            for _, _, *turn in held:
                fault = text_fault(turn[1])
                faults.append("duplicate" if fault != "blank" and tuple(turn) in seen else fault)
                seen.add(tuple(turn))
            conv, turns, roles, texts = zip(*held)
            ready.append((conv[0], first, turns, roles, texts, faults))
            first += 1
            held.clear()

        def flush() -> pa.RecordBatch:
            out = pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(zip(*ready), types)], names)
            ready.clear()
            return out

        text = pa.list_(pa.string())
        types = [pa.int64(), pa.int64(), pa.list_(pa.int64()), text, text, text]
        names = ["conv_id", "chunk", "turns", "roles", "texts", "faults"]
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                if held and (held[0][0] != row[0] or len(held) == CHUNK_TURNS):
                    close()
                held.append(row)
            if ready:
                yield flush()
        if held:
            close()
            yield flush()

    # The start of the text keeps the ranges in the order of the sort and parts turns of one number.
    return rows.repartitionByRange("conv_id", "turn", "role", F.substring("text", 1, 32)) \
        .sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(cut, CHUNK)


def with_earlier_chunks(chunks: DataFrame) -> DataFrame:
    """Chunks of long conversations, their ``faults`` also naming turns that an earlier chunk holds."""
    turns = chunks.select("conv_id", "chunk", F.explode(F.arrays_zip("roles", "texts")).alias("turn")).distinct()
    first = turns.groupBy("conv_id", "turn").agg(F.min("chunk").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    seen = turns.join(first, ["conv_id", "turn"]).where("chunk > first").groupBy("conv_id", "chunk").agg(F.collect_list("turn").alias("seen"))
    again = lambda fault, i: F.when((fault.isNull() | (fault != "blank")) & F.array_contains("seen", F.struct(
        F.get("roles", i).alias("roles"), F.get("texts", i).alias("texts"))), "duplicate").otherwise(fault)
    return chunks.join(seen, ["conv_id", "chunk"], "left") \
        .withColumn("faults", F.when(F.col("seen").isNull(), F.col("faults")).otherwise(F.transform("faults", again))).drop("seen")


def boundary_costs(chunks: DataFrame, folder: str) -> DataFrame:
    """``after``, the costs behind each chunk of the long conversations, right up to a constant."""
    spark, schema = chunks.sparkSession, "conv_id bigint, chunk bigint, initials array<string>, faults array<string>, after array<int>, before array<int>"

    def rerun(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = batch.to_pydict()
            before = [solve(r, f, tuple(a))[0] if b is None else b for r, f, a, b in
                      zip(columns["initials"], columns["faults"], columns["after"], columns["before"])]
            yield batch.set_column(batch.schema.get_field_index("before"), "before", pa.array(before, pa.list_(pa.int32())))

    order = Window.partitionBy("conv_id").orderBy("chunk")
    costs = lambda values: F.array(*map(F.lit, values))
    rows = chunks.select("conv_id", "chunk", F.transform("roles", lambda r: F.substring(r, 1, 1)).alias("initials"), "faults",
                         F.when(F.lead("chunk").over(order).isNull(), costs(END)).otherwise(costs(GUESS)).alias("after"),
                         F.lit(None).cast("array<int>").alias("before"))
    number = 0
    while True:
        rows.mapInArrow(rerun, schema).write.parquet(f"{folder}/pass-{number}")
        rows = spark.read.schema(schema).parquet(f"{folder}/pass-{number}")
        # Cost vectors are kept less their minimum, so those that differ by a constant are equal.
        rows = rows.withColumn("found", F.coalesce(F.lead("before").over(order), "after"))
        if not rows.where("found != after").take(1):
            return rows.select("conv_id", "chunk", "after")
        rows = rows.withColumn("before", F.when(F.col("found") == F.col("after"), F.col("before"))) \
            .withColumn("after", F.col("found")).drop("found")
        number += 1


def entry_states(chunks: DataFrame) -> DataFrame:
    """``state`` in which each chunk is entered, handed on from chunk to chunk."""
    def exits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            c = batch.to_pydict()
            moves = [solve(r, f, tuple(a))[1] for r, f, a in zip(c["roles"], c["faults"], c["after"])]
            leads = [[trace(m, state, False)[1] for state in range(4)] for m in moves]
            yield pa.RecordBatch.from_pydict({"conv_id": c["conv_id"], "chunk": c["chunk"], "leads": pa.array(leads, pa.list_(pa.int32()))})

    def hand_on(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, state = None, 0
        for batch in batches:
            c, states = batch.to_pydict(), []
            for conv_id, leads in zip(c["conv_id"], c["leads"]):
                state = 0 if conv_id != last else state
                states.append(state)
                last, state = conv_id, leads[state]
            yield pa.RecordBatch.from_pydict({"conv_id": c["conv_id"], "chunk": c["chunk"], "state": pa.array(states, pa.int32())})

    return chunks.select("conv_id", "chunk", "roles", "faults", "after").mapInArrow(exits, "conv_id bigint, chunk bigint, leads array<int>") \
        .repartition("conv_id").sortWithinPartitions("conv_id", "chunk").mapInArrow(hand_on, "conv_id bigint, chunk bigint, state int")


def repair_conversations(table: DataFrame) -> DataFrame:
    """Chunks of turns (see ``chunk_turns``) with their ``edits``, the ``state`` they are entered in, and whether
    the conversation has several chunks (``long``).  ``repaired_turns`` gives a chunk's turns after the edits."""
    spark, folder = table.sparkSession, run_dir(table.sparkSession, "conversations")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{folder}/{name}")

    chunks = stored(chunk_turns(table), "chunks")
    long = stored(chunks.groupBy("conv_id").agg(F.count("*").alias("n"), F.max("chunk").alias("end")).where("n > 1").drop("n"), "long")
    whole = chunks.join(long, "conv_id", "left_anti") \
        .select("*", F.array(*map(F.lit, END)).alias("after"), F.lit(0).alias("state"), F.lit(True).alias("last"), F.lit(False).alias("long"))
    if long.take(1):
        parts = stored(with_earlier_chunks(chunks.join(long, "conv_id")), "parts")
        parts = parts.join(boundary_costs(parts, folder), ["conv_id", "chunk"])
        parts = parts.join(stored(entry_states(parts), "states"), ["conv_id", "chunk"])
        whole = whole.unionByName(parts.withColumn("last", F.col("chunk") == F.col("end")).drop("end").withColumn("long", F.lit(True)))

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            c = {name: batch.column(name).to_pylist() for name in ("roles", "faults", "after", "state", "last")}
            edits = [trace(solve(r, f, tuple(a))[1], s, last)[0] for r, f, a, s, last in zip(*c.values())]
            yield batch.drop_columns(["after", "last"]).append_column("edits", pa.array(edits, pa.string()))

    return whole.mapInArrow(edit, f"{CHUNK}, state int, long boolean, edits string")


REPORT = ("conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, "
          "cost bigint, audit string, repaired_sha256 string")


class Report:
    """Faults, edits and the digest of one conversation, added up chunk by chunk."""

    def __init__(self, conv_id: int) -> None:
        self.conv_id, self.low, self.high, self.distinct = conv_id, None, None, 0
        self.faults, self.illegal, self.cost, self.edits = Counter(), 0, 0, []
        self.initial, self.digest, self.begun = None, hashlib.sha256(), False

    def add(self, turns: list, roles: list[str], texts: list[str], faults: list[str | None], edits: str, state: int) -> None:
        for turn, role in zip(turns, roles):
            if turn is not None and turn != self.high:
                self.low, self.high, self.distinct = turn if self.low is None else self.low, turn, self.distinct + 1
            self.illegal += self.initial is not None and self.initial + role[:1] not in ("su", "ua", "au")
            self.initial = role[:1]
        self.faults.update(faults)
        self.edits.append(edits)
        self.cost += sum({"K": 0, "R": REROLE, "D": DELETE, "I": INSERT}[letter] for letter in edits)
        self.cost += TRUNCATED * sum(fault == "truncated" and letter != "D" for fault, letter in zip(faults, edits.replace("I", "")))
        for role, text in repaired_turns(roles, texts, edits, state):
            self.digest.update(f"{'\n' * self.begun}{role}:{text}".encode())
            self.begun = True

    def row(self) -> tuple:
        gaps = 0 if self.low is None else self.high - self.low + 1 - self.distinct
        return (self.conv_id, gaps, *(self.faults[f] for f in ("blank", "duplicate", "truncated")), self.illegal, self.cost,
                "".join(self.edits), self.digest.hexdigest())


def repair_report(table: DataFrame) -> DataFrame:
    """Per conversation: missing turn numbers, faulty turns, neighbours out of order, the repair's cost and edits,
    and the SHA-256 of the repaired turns as ``role:text`` lines.

    A digest needs its conversation in order, so the chunks of a long one pass through one task, one after another.
    """
    names = [field.split()[0] for field in REPORT.split(", ")]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        report, rows = None, []
        for batch in batches:
            for conv_id, *chunk in zip(*(batch.column(n).to_pylist() for n in ("conv_id", "turns", "roles", "texts", "faults", "edits", "state"))):
                if report is None or report.conv_id != conv_id:
                    rows += [report.row()] if report else []
                    report = Report(conv_id)
                report.add(*chunk)
            if rows:
                yield pa.RecordBatch.from_pydict(dict(zip(names, zip(*rows))))
                rows = []
        if report:
            yield pa.RecordBatch.from_pydict(dict(zip(names, zip(*[report.row()]))))

    chunks = repair_conversations(table)
    in_order = chunks.where("long").repartition("conv_id").sortWithinPartitions("conv_id", "chunk")
    return chunks.where("not long").mapInArrow(add, REPORT).unionByName(in_order.mapInArrow(add, REPORT))

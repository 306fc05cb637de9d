"""Repair conversations with the fewest edits, so that user and assistant take turns after an optional system message.

The cheapest edits of a conversation follow a shortest path: a row moves the
conversation from one of four states to another.  Path costs are computed
backwards, with the rows of a conversation cut into chunks that are worked on
at the same time.  Each chunk starts from a guess of the costs behind it.  A
fix-up pass reruns the chunks whose guess differs from what the next chunk
found by more than a constant, until none does; usually a few rows suffice to
forget the guess.  Edits are then traced forwards along the costs.

The edits are K (keep), R (change the role), D (delete) and I (insert an empty
message).
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm.staging import keep
from touchline.operators.ids import number_within

CHUNK = 4096
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
WHITE = " \t\n\v\f\r"
# States: nothing yet, after a system, a user and an assistant message.  Per state, what a user or assistant message leads to.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = (USER, USER, ASSISTANT, USER)
# What it costs to end in each state: a user message needs its answer.
END = [0, 2 * INSERT, INSERT, 0]
# Codes of rows: to be deleted, or 2 * (position of the initial) + (truncated).
GONE, INITIALS = -1, "sua"


def _kept(state: int, initial: int) -> int | None:
    """The state after keeping a row, if it may follow."""
    if initial == 0:
        return SYSTEM if state == START else None
    return NEXT[state] if initial == NEXT[state] - 1 else None


def costs_before(code: int, after: list[int]) -> list[int]:
    """The least cost from each state on, before a row, given those after it."""
    plain = []
    for state in range(4):
        options = [DELETE + after[state]]
        if code != GONE:
            kept = _kept(state, code >> 1)
            options.append(TRUNCATED * (code & 1) + (REROLE + after[NEXT[state]] if kept is None else after[kept]))
            if kept == SYSTEM:
                options.append(TRUNCATED * (code & 1) + REROLE + after[USER])
        plain.append(min(options))
    once = [min(plain[s], INSERT + plain[NEXT[s]]) for s in range(4)]
    return [min(plain[s], INSERT + once[NEXT[s]]) for s in range(4)]


def shape(costs: list[int]) -> list[int]:
    """Costs up to a constant."""
    return [c - min(costs) for c in costs]


def start_costs(codes: list[int], after: list[int]) -> list[int]:
    for code in reversed(codes):
        after = shape(costs_before(code, after))
    return after


def trace(codes: list[int], after: list[int], state: int) -> tuple[str, int]:
    """(edits, state behind them) of the cheapest path from ``state`` through some rows; of several, the least in ASCII order."""
    costs = [after]
    for code in reversed(codes):
        costs.append(costs_before(code, costs[-1]))
    edits = []
    for k, code in enumerate(codes):
        here, behind = costs[len(codes) - k], costs[len(codes) - k - 1]
        while here[state] != DELETE + behind[state]:
            if here[state] == INSERT + here[NEXT[state]]:
                edits.append("I")
                state = NEXT[state]
                continue
            kept = _kept(state, code >> 1)
            keeps = kept is not None and here[state] == TRUNCATED * (code & 1) + behind[kept]
            edits.append("K" if keeps else "R")
            state = kept if keeps else NEXT[state]
            break
        else:
            edits.append("D")
    return "".join(edits), state


def _with_faults(rows: DataFrame) -> DataFrame:
    """Number each conversation's rows and name the first fault of each: blank, duplicate or truncated."""
    numbered = number_within(rows, ["conv_id"], ["turn", "role", "text"], "seq").withColumn("digest", F.sha2("text", 256))
    firsts = numbered.groupBy("conv_id", "role", "digest").agg(F.min("seq").alias("seq")).select("conv_id", "seq", F.lit(True).alias("first"))
    solid = F.rtrim("text", F.lit(WHITE))
    return numbered.join(firsts, ["conv_id", "seq"], "left").select(
        "conv_id", "seq", "turn", "role", "text",
        F.when(F.coalesce(F.length(solid), F.lit(0)) == 0, "blank").when(F.col("first").isNull(), "duplicate")
        .when(~F.right(solid, F.lit(1)).isin(".", "!", "?"), "truncated").alias("fault"))


def _chunks(rows: DataFrame) -> DataFrame:
    """(conv_id, chunk, codes, after, before): the costs behind each chunk's rows and before them, up to constants."""
    place = F.position(F.left("role", F.lit(1)), F.lit(INITIALS))
    initial = F.when((F.length("role") > 0) & (place > 0), place - 1).otherwise(len(INITIALS))
    code = F.when(F.col("fault").isin("blank", "duplicate"), GONE).otherwise(2 * initial + F.when(F.col("fault") == "truncated", 1).otherwise(0))
    coded = rows.groupBy("conv_id", F.expr(f"(seq - 1) div {CHUNK}").alias("chunk")).agg(
        F.array_sort(F.collect_list(F.struct("seq", code.cast("int").alias("code")))).alias("rows"))
    guessed = coded.select("conv_id", "chunk", F.col("rows.code").alias("codes"), F.array(*map(F.lit, END)).alias("after"))
    chunks = keep(_run(guessed), "conversation-chunks")
    while not chunks.where("chunk > 0").isEmpty():
        # Rows that must go change no state, so a chunk of nothing else passes on what is behind it.
        known = F.when(F.exists("codes", lambda c: c != GONE), F.col("before"))
        behind = Window.partitionBy("conv_id").orderBy("chunk").rowsBetween(1, Window.unboundedFollowing)
        found = chunks.select("conv_id", "chunk", known.alias("known")).select(
            "conv_id", "chunk", F.coalesce(F.first("known", ignorenulls=True).over(behind), F.array(*map(F.lit, END))).alias("found"))
        wrong = chunks.join(found, ["conv_id", "chunk"]).withColumn("stale", F.col("found") != F.col("after"))
        if wrong.where("stale").isEmpty():
            break
        again = _run(wrong.where("stale").select("conv_id", "chunk", "codes", F.col("found").alias("after")))
        chunks = keep(wrong.where("NOT stale").select(*chunks.columns).unionByName(again), "conversation-chunks")
    return chunks


def _run(chunks: DataFrame) -> DataFrame:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            before = [start_costs(c, a) for c, a in zip(batch["codes"].to_pylist(), batch["after"].to_pylist())]
            yield pa.record_batch([*batch.columns, pa.array(before, pa.list_(pa.int32()))], names=[*batch.schema.names, "before"])

    kind = chunks.schema["conv_id"].dataType.simpleString()
    return chunks.mapInArrow(run, f"conv_id {kind}, chunk long, codes array<int>, after array<int>, before array<int>")


def _traced(chunks: DataFrame) -> DataFrame:
    """(conv_id, seq, part, edit, new_role): every edit, those of one row by ``part``."""
    kind = chunks.schema["conv_id"].dataType.simpleString()

    def follow(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = [[trace(c, a, s) for s in range(4)] for c, a in zip(batch["codes"].to_pylist(), batch["after"].to_pylist())]
            yield pa.record_batch({"conv_id": batch["conv_id"], "chunk": batch["chunk"], "edits": [[e for e, _ in p] for p in paths],
                                   "ends": pa.array([[s for _, s in p] for p in paths], pa.list_(pa.int32()))})

    def stitch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, state = None, START
        for batch in batches:
            states, chosen, left = [], [], []
            for conv, chunk, edits, ends in zip(*(batch[c].to_pylist() for c in ("conv_id", "chunk", "edits", "ends"))):
                if chunk == 0 or conv != conversation:
                    conversation, state = conv, START
                states.append(state)
                chosen.append(edits[state])
                state = ends[state]
                left.append(state)
            yield pa.record_batch({"conv_id": batch["conv_id"], "chunk": batch["chunk"], "state": pa.array(states, pa.int32()),
                                   "end": pa.array(left, pa.int32()), "edits": pa.array(chosen, pa.string())})

    def spell(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for conv, chunk, state, end, edits, codes, last in zip(*(batch[c].to_pylist() for c in batch.schema.names)):
                seq, part = chunk * CHUNK + 1, 0
                row = iter(codes)
                for edit in edits + "I" * (END[end] // INSERT if last else 0):
                    code = next(row) if edit != "I" else GONE
                    role = None
                    if edit in "IR":
                        state = NEXT[state]
                        role = "user" if state == USER else "assistant"
                    elif edit == "K":
                        state = _kept(state, code >> 1)
                    out.append((conv, seq, part, edit, role))
                    seq, part = (seq, part + 1) if edit == "I" else (seq + 1, 0)
            columns = list(zip(*out)) or [()] * 5
            types = batch["conv_id"].type, pa.int64(), pa.int32(), pa.string(), pa.string()
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names=["conv_id", "seq", "part", "edit", "new_role"])

    paths = chunks.mapInArrow(follow, f"conv_id {kind}, chunk long, edits array<string>, ends array<int>")
    stitched = paths.repartition("conv_id").sortWithinPartitions("conv_id", "chunk").mapInArrow(
        stitch, f"conv_id {kind}, chunk long, state int, end int, edits string")
    final = chunks.groupBy("conv_id").agg(F.max("chunk").alias("chunk")).withColumn("last", F.lit(True))
    whole = stitched.join(chunks.select("conv_id", "chunk", "codes"), ["conv_id", "chunk"]).join(final, ["conv_id", "chunk"], "left")
    return whole.select("conv_id", "chunk", "state", "end", "edits", "codes", "last").mapInArrow(
        spell, f"conv_id {kind}, seq long, part int, edit string, new_role string")


def repair_conversations(rows: DataFrame) -> DataFrame:
    """Every edit of the cheapest repair of each conversation of ``rows(conv_id, turn, role, text)``, in the order (seq, part).

    Rows follow each other by turn, NULL first, then role and text.  A row's
    ``fault`` is the first of: blank (no text but white space), duplicate (its
    role and text stood earlier), truncated (the last character is not one of
    ``.!?``).  Keeping a row is free, changing its role to user or assistant
    costs 3, deleting it 4 and inserting an empty message 3; blank and
    duplicate rows must go, and truncated ones that stay cost 3 more.  What
    is left is nothing, or pairs of a user and an assistant message after at
    most one system message; roles go by their first letter.

    Returns (conv_id, seq, part, edit, turn, role, text, fault, new_role):
    inserted messages have no turn, role, text or fault, and ``new_role`` is
    set where an edit chose the role.  NULL text is blank.  Rows without a
    ``conv_id`` are left out, further columns too.
    """
    known = rows.where("conv_id IS NOT NULL").select("conv_id", F.col("turn").cast("long").alias("turn"), "role", "text")
    faulty = keep(_with_faults(known), "numbered-turns")
    edits = _traced(_chunks(faulty))
    return edits.withColumn("row", F.when(F.col("edit") != "I", F.col("seq"))).join(
        faulty.withColumnRenamed("seq", "row"), ["conv_id", "row"], "left").select(
        "conv_id", "seq", "part", "edit", "turn", "role", "text", "fault", "new_role")


REPORT = ("gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string")


class _Report:
    """Sums up one conversation's edits, given in order, without keeping its texts."""

    def __init__(self) -> None:
        self.turns: list[int] = []
        self.faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        self.illegal, self.cost, self.audit, self.digest = 0, 0, [], hashlib.sha256()
        self.role, self.started, self.distinct = None, False, 0

    def add(self, edit: str, turn: int | None, role: str | None, text: str | None, fault: str | None, new_role: str | None) -> None:
        self.audit.append(edit)
        self.cost += {"K": 0, "R": REROLE, "D": DELETE, "I": INSERT}[edit] + TRUNCATED * (fault == "truncated" and edit != "D")
        if edit != "I":
            if turn is not None and self.turns[1:] != [turn]:
                self.turns, self.distinct = [*self.turns[:1], turn] if self.turns else [turn, turn], self.distinct + 1
            if fault:
                self.faults[fault] += 1
            initial = (role or "")[:1]
            self.illegal += self.role is not None and self.role + initial not in ("su", "ua", "au")
            self.role = initial
        if edit != "D":
            self.digest.update(f"{chr(10) * self.started}{new_role or role or ''}:{text or ''}".encode())
            self.started = True

    def row(self) -> tuple:
        gaps = self.turns[1] - self.turns[0] + 1 - self.distinct if self.turns else 0
        return gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.digest.hexdigest()


def repair_report(edits: DataFrame) -> DataFrame:
    """One row per conversation of ``repair_conversations``: missing turns, faults, roles out of turn, the cost and string of edits, and a
    SHA-256 of the repaired ``role:text`` lines."""
    kind = edits.schema["conv_id"].dataType.simpleString()
    names = ["conv_id", *(f.split()[0] for f in REPORT.split(", "))]

    def summed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, report, done = None, None, []
        for batch in batches:
            for conv, *edit in zip(*(batch[c].to_pylist() for c in ("conv_id", "edit", "turn", "role", "text", "fault", "new_role"))):
                if report is None or conv != conversation:
                    if report is not None:
                        done.append((conversation, *report.row()))
                    conversation, report = conv, _Report()
                report.add(*edit)
            if done:
                yield pa.RecordBatch.from_pylist([dict(zip(names, d)) for d in done])
                done = []
        if report is not None:
            yield pa.RecordBatch.from_pylist([dict(zip(names, (conversation, *report.row())))])

    return edits.repartition("conv_id").sortWithinPartitions("conv_id", "seq", "part").mapInArrow(summed, f"conv_id {kind}, {REPORT}")

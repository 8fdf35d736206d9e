"""Repair of the turn structure of conversations by cheapest edits.

A repaired conversation has at most one system message, then pairs of user and assistant messages.  Rows are dealt to
tasks by ranges of (conversation, turn), so a very long conversation is spread over many.  Each task finds the
cheapest edits of the stretches that it holds; for a stretch that may go on elsewhere, for every state before and
after it.  Afterwards the stretches of a conversation are put together: only edits, one letter a row, meet there.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from wardlight.llm.corpus import stored
from wardlight.llm.edit_lattice import (
    FINAL, MUST_GO, ROLES, START, after, cheapest_edits, edit_table, joined_tables, needed, row_code,
)

STRETCH_ROWS = 2_000  # rows that a task edits together
_HEAD = 32  # characters by which texts of one turn are ordered; equal ones by a hash

_COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal"]
_EDITS = pa.list_(pa.struct([("entry", pa.int32()), ("leave", pa.int32()), ("cost", pa.int64()), ("letters", pa.string())]))
_STRETCH = pa.schema([(c, pa.int64()) for c in ("conv_id", "part", "number", "low", "high", "turns", *_COUNTS[1:])]
                     + [("initials", pa.string()), ("edits", _EDITS)])
_REPORT = pa.schema([(c, pa.int64()) for c in ("conv_id", *_COUNTS, "cost")] + [("audit", pa.string())])
_TURNS = pa.schema([("conv_id", pa.int64()), ("position", pa.int64()), ("role", pa.string()), ("text", pa.string())])
_LEGAL_PAIRS = ("su", "ua", "au")


def _ordered_columns(turns: DataFrame) -> DataFrame:
    """The rows with what orders those of one turn; a null role or text counts as empty."""
    filled = turns.filter("conv_id is not null").select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return filled.withColumns({"head": F.substring("text", 1, _HEAD),
                               "message": F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"))})


_ORDER = ["conv_id", "turn", "role", "head", "message"]


@dataclass
class _Stretch:
    """Consecutive rows of one conversation."""

    conv_id: int
    open: bool  # rows of the conversation may stand before or after it
    codes: list[str] = field(default_factory=list)
    turns: list[int] = field(default_factory=list)  # the first and last one that is not null
    distinct: int = 0
    faults: dict[str, int] = field(default_factory=lambda: dict.fromkeys(["blank", "duplicate", "truncated", "illegal"], 0))
    first: str = ""
    last: str | None = None

    def take(self, turn: int | None, initial: str, fault: str | None) -> None:
        if turn is not None and (not self.turns or turn != self.turns[1]):
            self.turns = [self.turns[0] if self.turns else turn, turn]
            self.distinct += 1
        if self.last is None:
            self.first = initial
        elif self.last + initial not in _LEGAL_PAIRS:
            self.faults["illegal"] += 1
        self.last = initial
        if fault:
            self.faults[fault] += 1
        self.codes.append(MUST_GO if fault in ("blank", "duplicate") else row_code(initial, fault == "truncated"))

    def row(self, part: int, number: int) -> dict:
        codes = "".join(self.codes)
        table = edit_table(codes) if self.open else {(START, FINAL[-1]): cheapest_edits(codes)}
        low, high = self.turns or (None, None)
        return {"conv_id": self.conv_id, "part": part, "number": number, "low": low, "high": high, "turns": self.distinct,
                **self.faults, "initials": f"{self.first or ' '}{self.last or ' '}",
                "edits": [{"entry": e, "leave": s, "cost": c, "letters": a} for (e, s), (c, a) in table.items()]}


def _stretches(batches):
    """For mapInArrow over ordered rows: one row for each stretch, as far as a task holds it."""
    part, number = TaskContext.get().partitionId(), 0
    stretch = before = None
    for batch in batches:
        rows = []
        for conv_id, turn, initial, fault, repeats, message in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if stretch is None or conv_id != stretch.conv_id or len(stretch.codes) == STRETCH_ROWS:
                goes_on = stretch is None or conv_id == stretch.conv_id
                if stretch is not None:
                    stretch.open |= goes_on
                    rows.append(stretch.row(part, number))
                    number += 1
                stretch = _Stretch(conv_id, goes_on)
            seen = repeats == "later" or (repeats == "first turn" and (conv_id, turn, message) == before)
            before = conv_id, turn, message
            stretch.take(turn, initial, "duplicate" if seen and fault != "blank" else fault)
        yield pa.RecordBatch.from_pylist(rows, schema=_STRETCH)
    if stretch is not None:
        stretch.open = True
        yield pa.RecordBatch.from_pylist([stretch.row(part, number)], schema=_STRETCH)


def _report_row(stretches: list[dict]) -> dict:
    total = {c: sum(s[c] for s in stretches) for c in _COUNTS[1:]}
    distinct, last, low = 0, None, None
    for before, stretch in zip([None, *stretches], stretches, strict=False):
        distinct += stretch["turns"] - (last is not None and stretch["low"] == last)
        low = stretch["low"] if low is None else low
        last = last if stretch["high"] is None else stretch["high"]
        if before:
            total["illegal"] += before["initials"][1] + stretch["initials"][0] not in _LEGAL_PAIRS
    table = joined_tables([{(e["entry"], e["leave"]): (e["cost"], e["letters"]) for e in s["edits"]} for s in stretches])
    cost, audit = min(table[START, state] for state in FINAL if (START, state) in table)
    return {"conv_id": stretches[0]["conv_id"], "gaps": last - low + 1 - distinct if last is not None else 0, **total,
            "cost": cost, "audit": audit}


def _reports(batches):
    """For mapInArrow over the stretches in order: one row for each conversation."""
    waiting = []
    for batch in batches:
        rows = []
        for stretch in batch.to_pylist():
            if waiting and waiting[0]["conv_id"] != stretch["conv_id"]:
                rows.append(_report_row(waiting))
                waiting = []
            waiting.append(stretch)
        yield pa.RecordBatch.from_pylist(rows, schema=_REPORT)
    if waiting:
        yield pa.RecordBatch.from_pylist([_report_row(waiting)], schema=_REPORT)


def cheapest_repairs(turns: DataFrame) -> DataFrame:
    """What is wrong with each conversation and the cheapest edits that mend it.

    turns: conv_id, turn (longs), role, text.  Rows stand in order of turn, nulls first; those of one turn in order of
    role and text.  The first fault of a row counts: ``blank`` text, ``duplicate`` of an earlier row of the conversation
    or ``truncated`` text, which does not end in ``.``, ``!`` or ``?``.  ``gaps`` counts missing turn numbers and
    ``illegal`` the neighbours whose roles may not follow each other.

    ``audit`` holds one letter an edit: K keeps a row, R gives it the role user or assistant, D deletes it and I inserts an
    empty one; of equally cheap edits the least letters.  Null roles and texts count as empty, rows without
    conv_id are left out, and an empty table gives an empty table.
    """
    rows = _ordered_columns(turns)
    repeated = (rows.groupBy("conv_id", "message").agg(F.min(F.struct("turn")).alias("first"), F.count("*").alias("n"))
                .filter("n > 1").drop("n"))
    visible = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    fault = F.when(visible == "", "blank").when(~visible.isin(".", "!", "?"), "truncated")
    narrow = rows.select(*_ORDER, F.substring("role", 1, 1).alias("initial"), fault.alias("fault"))
    repeats = F.when(F.struct("turn") > F.col("first"), "later").when(F.col("first").isNotNull(), "first turn")
    ordered = (narrow.join(repeated, ["conv_id", "message"], "left").withColumn("repeats", repeats)
               .repartitionByRange(*_ORDER).sortWithinPartitions(*_ORDER))
    stretches = ordered.select("conv_id", "turn", "initial", "fault", "repeats", "message").mapInArrow(_stretches, from_arrow_schema(_STRETCH))
    return (stretches.repartition("conv_id").sortWithinPartitions("conv_id", "part", "number")
            .mapInArrow(_reports, from_arrow_schema(_REPORT)))


def _edited(batches):
    """For mapInArrow over each conversation's edits, followed by its rows in order: the rows that result."""
    conv_id, audit = None, ""
    done = state = position = 0
    for batch in batches:
        rows = []

        def put(role: str, text: str) -> None:
            nonlocal position
            rows.append((conv_id, position, role, text))
            position += 1

        def insert() -> None:
            nonlocal done, state
            while audit[done:done + 1] == "I":
                state, done = needed(state), done + 1
                put(ROLES[state], "")

        for own, edits, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if edits is not None:
                conv_id, audit, done, state, position = own, edits, 0, START, 0
            else:
                edit, done = audit[done], done + 1
                state = after(state, edit, row_code(role[:1], False))
                if edit != "D":
                    put(role if edit == "K" else ROLES[state], text)
            insert()
        columns = zip(*rows, strict=True) if rows else [[]] * 4
        yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, _TURNS.types, strict=True)], schema=_TURNS)


def repaired_turns(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """The conversations after the edits that :func:`cheapest_repairs` found: conv_id, position (from 0), role, text.

    The rows of a conversation stand together and in order.  A task streams them, so none is held whole.
    """
    rows = _ordered_columns(turns).select(*_ORDER, F.lit(None).cast("string").alias("edits"), "text")
    edits = repairs.select("conv_id", *[F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in _ORDER[1:]],
                           F.col("audit").alias("edits"), F.lit(None).cast("string").alias("text"))
    return (edits.union(rows).repartition("conv_id")
            .sortWithinPartitions("conv_id", F.col("edits").isNull(), *_ORDER[1:])
            .select("conv_id", "edits", "role", "text").mapInArrow(_edited, from_arrow_schema(_TURNS)))


def _digests(batches):
    conv_id = digest = None
    for batch in batches:
        done = []
        for own, position, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if position == 0:
                if digest is not None:
                    done.append((conv_id, digest.hexdigest()))
                conv_id, digest = own, hashlib.sha256()
            digest.update(f"{chr(10) if position else ''}{role}:{text}".encode("utf-8", "surrogatepass"))
        yield _digest_batch(done)
    if digest is not None:
        yield _digest_batch([(conv_id, digest.hexdigest())])


def _digest_batch(rows: list[tuple[int, str]]) -> pa.RecordBatch:
    return pa.record_batch([pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.string())],
                           names=["conv_id", "repaired_sha256"])


def repair_report(turns: DataFrame, conv_ids: DataFrame) -> DataFrame:
    """:func:`cheapest_repairs` for each distinct ``conv_id`` of ``conv_ids``, with a digest of the repaired rows.

    ``repaired_sha256`` is the SHA-256 of ``role:text`` of the repaired rows, joined by newlines.  A conversation without
    rows in ``turns`` gives zeros, no edits and the digest of nothing, as does one that loses all rows.
    """
    repairs = stored(cheapest_repairs(turns))
    digests = repaired_turns(turns, repairs).mapInArrow(_digests, "conv_id long, repaired_sha256 string")
    filled = {**dict.fromkeys([*_COUNTS, "cost"], 0), "audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    return (conv_ids.filter("conv_id is not null").select("conv_id").distinct()
            .join(repairs, "conv_id", "left").join(digests, "conv_id", "left").fillna(filled))

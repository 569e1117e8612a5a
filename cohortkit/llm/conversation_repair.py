"""Cheapest repair of damaged conversations, turn by turn, with an audit of every edit.

A conversation is in order if its roles are an optional system turn and then user and assistant turns in
alternation, ending with the assistant. What a turn costs depends on the first letter of its role and its
fault only, so a conversation is a string of such symbols. Runs of equal symbols are advanced at
once: what a run costs from each role before it to each role behind it is a matrix of the min-plus
algebra, taken from remembered binary powers. The choices inside the runs are unrolled afterwards.

Each turn goes through its task twice, at first as a symbol. All symbols of a conversation are sorted before
its texts, so the edits are known when the texts arrive and no conversation is held in memory, only its
symbols and edits.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
DELETE, INSERT, KEEP, REROLE = "DIKR"
DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 2, 5, 1, 5
NEVER = 1 << 60

#: What stands before a turn: nothing, the system, the user or the assistant; and the role that has to follow.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWING = (USER, USER, ASSISTANT, USER)
NAMES = {USER: "user", ASSISTANT: "assistant"}
#: What has to be inserted at the end, in turns.
MISSING = (0, 2, 1, 0)
END = tuple(INSERT_COST * n for n in MISSING)

Costs = tuple[int, ...]


def _keeps(symbol: str, before: int) -> int | None:
    """What stands behind a turn that keeps its role, if it may do so."""
    if symbol in "sS" and before == NOTHING:
        return SYSTEM
    return FOLLOWING[before] if symbol.lower() == "?ua"[FOLLOWING[before] - 1] else None


def _choices(symbol: str, before: int) -> list[tuple[str, int, int]]:
    """Edits that use up a turn: letter, cost and what then stands behind it.

    Symbols are s, u, a or o for any other role; in upper case for truncated turns; x must be deleted.
    """
    found = [(DELETE, DELETE_COST, before)]
    if symbol != "x":
        truncated = TRUNCATED_COST * symbol.isupper()
        if (kept := _keeps(symbol, before)) is not None:
            found.append((KEEP, truncated, kept))
        found.append((REROLE, truncated + REROLE_COST, FOLLOWING[before]))
    return found


@lru_cache(maxsize=4096)
def _power(symbol: str, exponent: int) -> tuple[Costs, ...]:
    """Least costs of 2**exponent equal turns, from each role before them to each behind them."""
    if exponent:
        half = _power(symbol, exponent - 1)
        return tuple(tuple(min(row[k] + half[k][j] for k in range(4)) for j in range(4)) for row in half)
    rows = []
    for start in range(4):
        row, before, inserted = [NEVER] * 4, start, 0
        for _ in range(3):  # a third insertion leads to a role that was there before
            for _, cost, behind in _choices(symbol, before):
                row[behind] = min(row[behind], inserted + cost)
            before, inserted = FOLLOWING[before], inserted + INSERT_COST
        rows.append(tuple(row))
    return tuple(rows)


def _before_run(symbol: str, length: int, after: Costs) -> Costs:
    """Least costs to the end from each role before a run, given those behind it."""
    exponent = 0
    while length:
        if length & 1:
            after = tuple(min(c + a for c, a in zip(row, after)) for row in _power(symbol, exponent))
        length, exponent = length >> 1, exponent + 1
    return after


def _unroll(symbol: str, length: int, before: int, after: Costs, edits: list[str]) -> int:
    """Append the edits of a run, the least letters among equally cheap ones; what then stands behind it."""
    while length > 1:
        half = length // 2
        before = _unroll(symbol, half, before, _before_run(symbol, length - half, after), edits)
        length -= half
    left = _before_run(symbol, 1, after)[before]
    while True:
        deleted, *others = _choices(symbol, before)
        if deleted[1] + after[deleted[2]] == left:
            edits.append(DELETE)
            return deleted[2]
        inserted = _before_run(symbol, 1, after)[FOLLOWING[before]]
        if INSERT_COST + inserted != left:
            break
        edits.append(INSERT)
        before, left = FOLLOWING[before], inserted
    letter, _, behind = next(choice for choice in others if choice[1] + after[choice[2]] == left)
    edits.append(letter)
    return behind


@lru_cache(maxsize=1 << 14)
def _plan(symbols: str) -> tuple[int, str]:
    runs = [(symbol, len(list(turns))) for symbol, turns in groupby(symbols)]
    costs = [END]
    for symbol, length in reversed(runs):
        costs.append(_before_run(symbol, length, costs[-1]))
    total, before, edits = costs.pop()[NOTHING], NOTHING, []
    for symbol, length in runs:
        before = _unroll(symbol, length, before, costs.pop(), edits)
    return total, "".join(edits) + INSERT * MISSING[before]


def plan_edits(symbols: str) -> tuple[int, str]:
    """Cost and letters of the cheapest edits, in order; of several, the first in ASCII order."""
    return _plan(symbols) if len(symbols) <= 100 else _plan.__wrapped__(symbols)


REPORT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
EDIT = "conv_id long, place long, edit string, role string, text string, report struct<" + REPORT.replace(" ", ":").replace(",:", ",") + ">"


def repair_conversations(turns: DataFrame) -> DataFrame:
    """All edits of each conversation, and a report on it.

    ``turns`` has ``conv_id`` (an integer), ``turn`` (their order, null first), ``role`` and ``text``; other columns
    are ignored. Turns of equal place are in order of role and text. A turn's first fault counts: blank
    (nothing but white space, or null), duplicate (its role and text stood before in the conversation),
    truncated (no ``.``, ``!`` or ``?`` at the end). Turns may be kept, rerole to user or assistant, be
    deleted, as blank and duplicate ones must, or empty ones be inserted.

    The row with ``place`` 0 holds the ``report``: missing turn numbers, turns for each fault, neighbours whose
    roles may not follow each other, and the edits with their cost. The others hold an ``edit`` each, with the
    role and text that it leaves, which are null for deleted turns. Rows without ``conv_id`` are one conversation.
    """
    seen = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), "role", "text").repartition("conv_id")
    text = F.rtrim(F.translate("text", "\t\n\x0b\x0c\r", "     "))
    fault = (
        F.when(F.coalesce(text, F.lit("")) == "", BLANK)
        .when(F.row_number().over(seen) > 1, DUPLICATE)
        .when(~F.right(text, F.lit(1)).isin(".", "!", "?"), TRUNCATED)
    )
    judged = rows.withColumn("fault", fault)
    twice = judged.select("conv_id", F.explode(F.array(F.lit(False), F.lit(True))).alias("is_text"), "turn", "role", "text", "fault")
    in_order = twice.sortWithinPartitions("conv_id", "is_text", "turn", "role", "text")
    return in_order.select("conv_id", "is_text", "turn", "role", F.when(F.col("is_text"), F.col("text")).alias("text"), "fault").mapInArrow(_edits, EDIT)


class _Conversation:
    """What is known of the conversation at hand: its symbols, later its edits."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.symbols, self.faults = conv_id, [], {BLANK: 0, DUPLICATE: 0, TRUNCATED: 0}
        self.first = self.last = self.role = None
        self.distinct = self.illegal = self.place = self.at = 0
        self.before, self.audit = NOTHING, None

    def see(self, turn: int | None, role: str | None, fault: str | None) -> None:
        if turn is not None and turn != self.last:
            self.first, self.last, self.distinct = turn if self.first is None else self.first, turn, self.distinct + 1
        initial = (role or "")[:1]
        if self.symbols and self.role + initial not in ("su", "ua", "au"):
            self.illegal += 1
        self.role = initial
        if fault:
            self.faults[fault] += 1
        symbol = initial if initial and initial in "sua" else "o"
        self.symbols.append("x" if fault in (BLANK, DUPLICATE) else symbol.upper() if fault else symbol)

    def report(self) -> dict:
        cost, self.audit = plan_edits("".join(self.symbols))
        gaps = self.last - self.first + 1 - self.distinct if self.distinct else 0
        report = {"gaps": gaps, **self.faults, "illegal": self.illegal, "cost": cost, "audit": self.audit}
        return {"conv_id": self.conv_id, "place": 0, "report": report}

    def edit(self, role: str | None, text: str | None) -> dict:
        """The next edit of a turn; insertions have none."""
        letter = self.audit[self.at]
        self.at += 1
        self.place += 1
        row = {"conv_id": self.conv_id, "place": self.place, "edit": letter}
        if letter == DELETE:
            return row
        if letter == KEEP and self.before == NOTHING and (role or "")[:1] == "s":
            self.before = SYSTEM
        else:
            self.before = FOLLOWING[self.before]
        return row | {"role": role if letter == KEEP else NAMES[self.before], "text": text}

    def inserted(self) -> Iterator[dict]:
        while self.at < len(self.audit) and self.audit[self.at] == INSERT:
            yield self.edit(None, "")


def _edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    one = pa.struct([(name, pa.string() if name == "audit" else pa.int64()) for name in ("gaps", BLANK, DUPLICATE, TRUNCATED, "illegal", "cost", "audit")])
    schema = pa.schema({"conv_id": pa.int64(), "place": pa.int64(), "edit": pa.string(), "role": pa.string(), "text": pa.string(), "report": one})
    current = None
    for batch in batches:
        out = []
        for conv_id, is_text, turn, role, text, fault in zip(*(column.to_pylist() for column in batch.columns)):
            if current is None or conv_id != current.conv_id:
                current = _Conversation(conv_id)
            if not is_text:
                current.see(turn, role, fault)
                continue
            if current.audit is None:
                out.append(current.report())
            out += current.inserted()
            out.append(current.edit(role, text))
            if current.at + 2 >= len(current.audit) and set(current.audit[current.at :]) <= {INSERT}:
                out += current.inserted()
        yield pa.RecordBatch.from_pylist(out, schema)

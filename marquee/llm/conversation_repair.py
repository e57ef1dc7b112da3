"""Repair conversations so that their turns follow ``(s?(ua)+)?``: an optional system turn, then user and
assistant in turns, ended by the assistant.

Each conversation is aligned by edit distance with the one target string of every length that the grammar
allows. A target is built from its end, so a single table of costs serves all lengths: a cell holds the cost
of turning the turns from some place on into the last so many roles of a target. Only a band of cells that
can still beat a repair already known is filled. Of the cheapest repairs the one whose audit, its edits'
initials in order, comes first in ASCII is taken.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

DELETE, REROLE, INSERT, UNFINISHED = 2, 1, 5, 5
NAMES = {"u": "user", "a": "assistant"}
LEGAL = {"su", "ua", "au"}
NO_WAY = 1 << 29
BLANKS = " \t\n\v\f\r"
TURNS_PER_BATCH = 10_000


def simple_cost(turns: str, faults: str) -> int:
    """Cost of the repair that takes each turn in passing: what does not follow the turn before it goes."""
    cost, last = 0, ""
    for turn, fault in zip(turns, faults):
        follows = turn == ("a" if last == "u" else "u") or (turn == "s" and not last)
        if fault in "bd" or not follows:
            cost += DELETE
        else:
            cost, last = cost + UNFINISHED * (fault == "t"), turn
    # A last user turn needs an answer; so does a system turn alone, which may as well go.
    return min(cost + INSERT * (last == "u") + 2 * INSERT * (last == "s"), DELETE * len(turns))


class Alignment:
    """Costs of all repairs of one conversation that are no dearer than ``incumbent``.

    Row ``i`` and column ``c`` stand for the turns from ``i`` on and the last ``k`` roles of a target, where
    ``k`` is the number of these turns, plus ``c``, less ``below``: going along a diagonal keeps the column.
    """

    def __init__(self, turns: str, faults: str, incumbent: int):
        self.turns, self.faults, self.n = turns, faults, len(turns)
        # One more for the system turn, which a target's last k roles leave out.
        self.below, above = incumbent // DELETE + 1, incumbent // INSERT
        self.width = width = self.below + above + 1
        columns = np.arange(width)
        self.costs = np.full((self.n + 1, width + 1), NO_WAY, np.int32)
        # With a system turn still to come, before the last k roles.
        self.opening = np.full((self.n + 1, width + 1), NO_WAY, np.int32)
        for i in range(self.n, -1, -1):
            k = self.n - i + columns - self.below
            if i == self.n:
                row = np.where(k == 0, 0, NO_WAY)
            else:
                row = np.minimum(self.costs[i + 1, 1:] + DELETE, self.costs[i + 1, :-1] + self.taken(i, k))
            row[k < 0] = NO_WAY
            # Roles inserted in front, any number of them.
            self.costs[i, :-1] = np.minimum.accumulate(row - INSERT * columns) + INSERT * columns
            self.costs[i, :-1][k < 0] = NO_WAY
            if i < self.n:
                self.opening[i, :-1] = np.minimum(self.opening[i + 1, 1:] + DELETE, self.costs[i + 1, 1:] + self.taken_first(i))

    def price(self, i: int) -> int:
        """What keeping turn ``i`` costs whatever its role: blank and repeated turns can't stay."""
        return {"b": NO_WAY, "d": NO_WAY, "t": UNFINISHED}.get(self.faults[i], 0)

    def taken(self, i: int, k):
        """Cost of turn ``i`` as the role that has ``k - 1`` more behind it."""
        return self.price(i) + np.where(np.where(k % 2 == 0, "u", "a") == self.turns[i], 0, REROLE)

    def taken_first(self, i: int) -> int:
        return self.price(i) if self.turns[i] == "s" else NO_WAY

    def cheapest(self) -> tuple[int, str]:
        """Cost and audit of the best repair over all lengths of the grammar."""
        k = self.n + np.arange(self.width) - self.below
        plain = np.where((k >= 0) & (k % 2 == 0), self.costs[0, :-1], NO_WAY)
        opened = np.where((k >= 2) & (k % 2 == 0), self.opening[0, :-1], NO_WAY)
        best = min(plain.min(), opened.min())
        audits = [self.audit(c, False) for c in np.flatnonzero(plain == best)]
        return int(best), min(audits + [self.audit(c, True) for c in np.flatnonzero(opened == best)])

    def audit(self, c: int, opening: bool) -> str:
        """Edits from the first turn on, each the first in ASCII that still leads to the least cost."""
        edits, i = [], 0
        while i < self.n or c != self.below:
            table = self.opening if opening else self.costs
            cost = table[i, c]
            if i < self.n and table[i + 1, c + 1] + DELETE == cost:
                edits.append("D")
                i, c = i + 1, c + 1
            elif opening:
                edits.append("K")
                i, c, opening = i + 1, c + 1, False
            elif c and self.costs[i, c - 1] + INSERT == cost:
                edits.append("I")
                c -= 1
            else:
                same = self.turns[i] == ("u" if (self.n - i + c - self.below) % 2 == 0 else "a")
                edits.append("K" if same else "R")
                i += 1
        return "".join(edits)


@functools.lru_cache(maxsize=100_000)
def best_repair(turns: str, faults: str) -> tuple[int, str]:
    """Least cost and its audit for turns given by their roles' initials and by their faults: ``b`` blank,
    ``d`` repeated, ``t`` truncated, else a blank."""
    return Alignment(turns, faults, simple_cost(turns, faults)).cheapest()


def fault_of(turn: tuple[str, str], seen: set) -> str:
    visible = turn[1].rstrip(BLANKS)
    if not visible:
        return "b"
    if turn in seen:
        return "d"
    return " " if visible[-1] in ".!?" else "t"


def repaired(turns: list[tuple[str, str]]) -> tuple[str, int, int, str, list[tuple[str, str]]]:
    """Faults, illegal neighbours, cost, audit and repaired turns of one conversation, given as role and text."""
    seen, faults = set(), ""
    for turn in turns:
        faults += fault_of(turn, seen)
        seen.add(turn)
    initials = [role[:1] for role, _ in turns]
    cost, audit = best_repair("".join(x if x in ("s", "u", "a") else "-" for x in initials), faults)
    result, left = [], iter(turns)
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(left)
        if edit in "IR":
            role = NAMES["a" if result and result[-1][0][:1] == "u" else "u"]
        if edit != "D":
            result.append((role, text))
    illegal = sum(a + b not in LEGAL for a, b in zip(initials, initials[1:]))
    return faults, illegal, cost, audit, result


def gaps(numbers: Iterable[int | None]) -> int:
    """Turn numbers missing between the lowest and the highest one."""
    known = {n for n in numbers if n is not None}
    return max(known) - min(known) + 1 - len(known) if known else 0


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row per ``conv_id`` of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``): its faults and its repair.

    Turns stand by number, those without one first, equal numbers by role and text. ``gaps`` counts missing
    numbers; ``blank``, ``duplicate`` and ``truncated`` count turns by their first fault: nothing visible, the
    role and text of an earlier turn, no ``.``, ``!`` or ``?`` at the end; ``illegal`` counts neighbours whose
    roles don't follow each other. ``cost`` and ``audit`` (K keep, R change the role, D delete, I insert an
    empty turn) describe the cheapest repair, and ``repaired`` holds its turns. A missing role or text counts as
    empty; turns without ``conv_id`` are one conversation; an empty table has none. A task reads its sorted
    turns as they come and holds one conversation at a time.
    """
    counts = [T.StructField(x, T.LongType()) for x in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    turn = T.StructType([T.StructField("role", T.StringType()), T.StructField("text", T.StringType())])
    schema = T.StructType([turns.schema["conv_id"], *counts, T.StructField("audit", T.StringType()), T.StructField("repaired", T.ArrayType(turn))])

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        found, held = [], 0
        for conv_id, group in groupby(rows, key=itemgetter(0)):
            group = list(group)
            faults, illegal, cost, audit, result = repaired([row[2:] for row in group])
            by_kind = [faults.count(x) for x in "bdt"]
            result = [{"role": role, "text": text} for role, text in result]
            found.append((conv_id, gaps(row[1] for row in group), *by_kind, illegal, cost, audit, result))
            held += len(group)
            if held >= TURNS_PER_BATCH:
                yield as_batch(found)
                found, held = [], 0
        if found:
            yield as_batch(found)

    def as_batch(found: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*found), kinds)], names=schema.names)

    kinds = [to_arrow_type(field.dataType) for field in schema]
    text = [F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")]
    order = ["conv_id", "turn", "role", "text"]
    ready = turns.select("conv_id", "turn", *text).repartition("conv_id").sortWithinPartitions(*order)
    return ready.mapInArrow(repair, schema)

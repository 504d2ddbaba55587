"""Repairs conversations so that their turns follow the grammar ``system? (user assistant)+``.

Blank, repeated and truncated turns are found first. Then the turns are aligned with the strings of
the grammar by edit distance: a turn may be kept, given another role or deleted, and an empty turn
inserted. For each string length that can still win, Wagner and Fischer's table is filled within a
band that the cheapest alignment found so far allows, and its edits are read off as an audit.
Equally cheap audits are compared as text.

A long conversation is aligned in blocks of ``BLOCK`` turns. For a block it matters only which role
came last, so the cheapest audits for each such role are carried on; edits on which all of them
agree are applied at once, and their turns let go. A conversation is thus read as a stream.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Costs of edits, and of a truncated turn that stays.
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
BLOCK = 16
#: No continuation costs more than this above the same one after another last role.
_SLACK = 7
_SPACE = " \t\n\x0b\x0c\r"
_ROLES = {"u": "user", "a": "assistant"}
_REPORT = pa.schema([("conv_id", pa.int64()), *((name, pa.int64()) for name in (
    "n_turns", "gaps", "blank", "duplicate", "truncated", "illegal", "cost")), ("audit", pa.string()), ("repaired_sha256", pa.string())])
_TURNS = pa.schema([("conv_id", pa.int64()), ("turn", pa.int64()), ("role", pa.string()), ("text", pa.string())])


def _strings(last: str, length: int) -> list[str]:
    """The strings of ``length`` roles that can follow the role ``last`` ('' at the start)."""
    user_first = "ua" * (length // 2 + 1)
    if last == "u":
        return [user_first[1:length + 1]]
    return [user_first[:length]] + (["s" + user_first[:length - 1]] if last == "" and length else [])


def _aligned(turns: str, target: str, most: int) -> tuple[int, str] | None:
    """The cheapest edits of ``turns`` to ``target`` if they cost ``most`` at most, and of these the least audit.

    A turn is its role's initial, in upper case if truncated, or 'x' if it has to go.
    """
    n, m, never = len(turns), len(target), most + 1
    spare = most - (DELETE * (n - m) if n > m else INSERT * (m - n))
    if spare < 0:
        return None
    # A cell further off than this needs more deletions and insertions than ``most`` allows.
    margin = spare // (DELETE + INSERT)
    low, high = min(0, m - n) - margin, max(0, m - n) + margin
    costs = [[never] * (m + 2) for _ in range(n + 2)]
    costs[n][m] = 0
    for i in range(n, -1, -1):
        row, below = costs[i], costs[i + 1]
        for j in range(min(m, i + high), max(0, i + low) - 1, -1):
            if i < n:
                row[j] = min(row[j], DELETE + below[j])
                if j < m:
                    row[j] = min(row[j], _placed(turns[i], target[j]) + below[j + 1])
            if j < m and target[j] != "s":
                row[j] = min(row[j], INSERT + row[j + 1])
    if costs[0][0] > most:
        return None
    audit, i, j = [], 0, 0
    while i < n or j < m:
        left = costs[i][j]
        if i < n and left == DELETE + costs[i + 1][j]:
            audit.append("D")
            i += 1
        elif j < m and target[j] != "s" and left == INSERT + costs[i][j + 1]:
            audit.append("I")
            j += 1
        else:
            audit.append("K" if turns[i].lower() == target[j] else "R")
            i, j = i + 1, j + 1
    return costs[0][0], "".join(audit)


def _placed(turn: str, role: str) -> int:
    """What it costs to have a turn stand for ``role``."""
    if turn == "x" or role == "s" != turn.lower():
        return 1 << 30
    return (turn.lower() != role) * REROLE + turn.isupper() * TRUNCATED


@lru_cache(1 << 15)
def _block(turns: str, last: str) -> dict[str, tuple[int, str]]:
    """For each role that can come last after a block, the cheapest edits that lead there from ``last``."""
    best: dict[str, tuple[int, str]] = {}
    n = len(turns)
    lengths = sorted(range(2 * n + 4), key=lambda m: abs(m - n))
    for length in lengths:
        for target in _strings(last, length):
            end = target[-1:] or last
            # At worst all turns go and three are put in.
            most = best[end][0] if end in best else DELETE * n + 3 * INSERT + TRUNCATED
            found = _aligned(turns, target, most)
            if found:
                best[end] = min(best.get(end, found), found)
    return best


class _Conversation:
    """One conversation, fed turn by turn."""

    def __init__(self) -> None:
        self.n = self.blank = self.duplicate = self.truncated = self.illegal = self.distinct = 0
        self.first = self.last = None
        self.initial = None
        self.seen: set[bytes] = set()
        self.codes = ""
        self.waiting: list[tuple[str, str]] = []
        #: The cheapest (cost, edits not yet applied) for each last role.
        self.ways: dict[str, tuple[int, str]] = {"": (0, "")}
        self.audit: list[str] = []
        self.role = ""
        self.digest = hashlib.sha256()

    def add(self, turn: int | None, role: str, text: str) -> Iterator[tuple[str, str]]:
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last = turn
            self.distinct += 1
        initial = role[:1]
        self.illegal += self.n > 0 and self.initial + initial not in ("su", "ua", "au")
        self.initial = initial
        self.n += 1
        words = text.rstrip(_SPACE)
        same = hashlib.blake2b(f"{len(role)}:{role}{text}".encode(), digest_size=16).digest()
        code = initial if initial and initial in "sua" else "-"
        if not words:
            self.blank += 1
            code = "x"
        elif same in self.seen:
            self.duplicate += 1
            code = "x"
        elif words[-1] not in ".!?":
            self.truncated += 1
            code = code.upper() if code != "-" else "O"
        self.seen.add(same)
        self.codes += code
        self.waiting.append((role, text))
        if len(self.codes) == BLOCK:
            yield from self._align()

    def _align(self) -> Iterator[tuple[str, str]]:
        """Carries the ways over the turns read, and applies the edits on which all of them agree."""
        after: dict[str, tuple[int, str]] = {}
        for last, (cost, edits) in self.ways.items():
            for end, (more, further) in _block(self.codes, last).items():
                way = cost + more, edits + further
                after[end] = min(after.get(end, way), way)
        least = min(cost for cost, _ in after.values())
        self.ways = {end: way for end, way in after.items() if way[0] <= least + _SLACK}
        self.codes = ""
        yield from self._apply(os.path.commonprefix([edits for _, edits in self.ways.values()]))

    def _apply(self, edits: str) -> Iterator[tuple[str, str]]:
        used = 0
        for edit in edits:
            role, text = ("", "") if edit == "I" else self.waiting[used]
            used += edit != "I"
            if edit == "D":
                continue
            if edit != "K":
                role = _ROLES["a" if self.role == "u" else "u"]
            self.digest.update(("\n" * (self.role != "") + f"{role}:{text}").encode())
            self.role = role[0]
            yield role, text
        del self.waiting[:used]
        self.ways = {end: (cost, way[len(edits):]) for end, (cost, way) in self.ways.items()}
        self.audit.append(edits)

    def close(self) -> Iterator[tuple[str, str]]:
        if self.codes:
            yield from self._align()
        # The grammar ends with an assistant's turn, or has none at all.
        self.cost, edits = min((cost + more, edits + further) for last, (cost, edits) in self.ways.items()
                               for end, (more, further) in _block("", last).items() if end in ("", "a"))
        yield from self._apply(edits)

    def report(self) -> tuple:
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.distinct
        return (self.n, gaps, self.blank, self.duplicate, self.truncated, self.illegal, self.cost, "".join(self.audit), self.digest.hexdigest())


def _turns_in_order(turns: DataFrame) -> DataFrame:
    text = [F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")]
    return (turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), *text).repartition("conv_id")
            .sortWithinPartitions("conv_id", "turn", "role", "text"))


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, _Conversation, Iterator[tuple[str, str]], bool]]:
    """Each conversation with the repaired turns that become known, and whether it is at its end."""
    conversation, conv_id = None, None
    for batch in batches:
        for key, turn, role, text in zip(*(column.to_pylist() for column in batch.columns)):
            if conversation is None or key != conv_id:
                if conversation is not None:
                    yield conv_id, conversation, conversation.close(), True
                conversation, conv_id = _Conversation(), key
            yield conv_id, conversation, conversation.add(turn, role, text), False
    if conversation is not None:
        yield conv_id, conversation, conversation.close(), True


def audit_conversations(turns: DataFrame) -> DataFrame:
    """One row per ``conv_id`` of ``turns`` (conv_id, turn, role, text): its faults and its cheapest repair.

    ``gaps`` counts missing turn numbers, ``illegal`` neighbours that the grammar doesn't allow.
    ``audit`` has a letter per edit: Keep, Rerole, Delete, Insert. ``repaired_sha256`` is the digest
    of the repaired turns, written ``role:text`` line by line. A turn that is blank, or equal to an
    earlier one, has to be deleted. Turns are taken by number, those without one first, and by role
    and text where numbers are equal; null roles and texts count as a space. An empty table gives
    an empty result, and other columns play no part.
    """
    def audited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        for conv_id, conversation, repaired, ended in _read(batches):
            for _ in repaired:
                pass
            if ended:
                rows.append((conv_id, *conversation.report()))
            if len(rows) == 1000:
                yield _table(rows, _REPORT)
                rows = []
        if rows:
            yield _table(rows, _REPORT)

    return _turns_in_order(turns).mapInArrow(
        audited, "conv_id long, n_turns long, gaps long, blank long, duplicate long, truncated long, illegal long, "
                 "cost long, audit string, repaired_sha256 string")


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The turns of all repaired conversations: (conv_id, turn, role, text), numbered from 0.

    Conversations are repaired as ``audit_conversations`` says; those without a turn left have no row.
    """
    def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, number = [], 0
        for conv_id, _, found, ended in _read(batches):
            for role, text in found:
                rows.append((conv_id, number, role, text))
                number += 1
            number = 0 if ended else number
            if len(rows) >= 1000:
                yield _table(rows, _TURNS)
                rows = []
        if rows:
            yield _table(rows, _TURNS)

    return _turns_in_order(turns).mapInArrow(repaired, "conv_id long, turn long, role string, text string")


def _table(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), schema.types)], schema=schema)

"""Repair of conversations: cheapest edits that make the turns alternate between user and assistant."""

from __future__ import annotations

import hashlib
from collections import Counter, deque
from collections.abc import Iterator
from functools import lru_cache
from math import ceil
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Edits, by their letters: delete a turn, insert an empty one, keep one, give one another role.
DELETE, INSERT, KEEP, REROLE = "DIKR"
COST = {DELETE: 4, INSERT: 3, KEEP: 0, REROLE: 3}
# What an undeleted turn whose text breaks off costs more.
TRUNCATED = 3
# Turns that are aligned at a time.
PART = 8
USER, ASSISTANT, SYSTEM = "u", "a", "s"
ROLE = {USER: "user", ASSISTANT: "assistant"}
SPACE = " \t\n\v\f\r"
PAIRS = {SYSTEM + USER, USER + ASSISTANT, ASSISTANT + USER}

# Code of a turn in an alignment: the initial of its role, in upper case if its
# text breaks off, or GONE if it must be deleted.  Other roles are OTHER.
GONE, OTHER = "-", "x"
# A conversation is empty, or alternates from user to assistant, perhaps after a
# system turn.  Targets go on from the last role so far; "" is the start.
TARGETS = {"": (USER, SYSTEM + USER), SYSTEM: (USER,), ASSISTANT: (USER,), USER: (ASSISTANT,)}


def _target(opening: str, length: int) -> str:
    """The role initials that begin with ``opening`` and go on alternating."""
    pair = ASSISTANT + USER if opening[-1] == USER else USER + ASSISTANT
    return (opening + pair * (length // 2 + 1))[:length]


def _pair(turn: str, role: str) -> float:
    """What it costs to let a turn stand for a role of the target."""
    if turn == GONE or (role == SYSTEM and turn.lower() != role):
        return float("inf")
    return (COST[KEEP] if turn.lower() == role else COST[REROLE]) + TRUNCATED * turn.isupper()


def _least(turns: int, roles: int) -> int:
    """What aligning so many turns with so many roles costs at least."""
    return COST[DELETE] * max(turns - roles, 0) + COST[INSERT] * max(roles - turns, 0)


def _align(turns: str, target: str, limit: float) -> tuple[float, str] | None:
    """Wagner-Fischer alignment of turns with target roles: its cost, and the ASCII-least cheapest edits.

    Only cells that an alignment of at most ``limit`` can pass are filled
    (Ukkonen's band); null if there is no such alignment.
    """
    n, m, inf = len(turns), len(target), float("inf")
    # cost[i][j]: what is left to pay once i turns and j roles are done.
    cost = [[inf] * (m + 2) for _ in range(n + 2)]
    cost[n][m] = 0
    paired = [[_pair(turn, role) for role in target] + [inf] for turn in turns] + [[inf] * (m + 1)]
    added = [inf if role == SYSTEM else COST[INSERT] for role in target] + [inf]
    # So many deletions, or insertions, beyond those that the lengths need.
    spare = (limit - _least(n, m)) / (COST[DELETE] + COST[INSERT])
    low, high = min(n - m, 0) - spare, max(n - m, 0) + spare
    for i in range(n, -1, -1):
        row, after, pairs = cost[i], cost[i + 1], paired[i]
        for j in range(min(m, int(i - low)), max(-1, ceil(i - high) - 1), -1):
            row[j] = min(row[j], COST[DELETE] + after[j], added[j] + row[j + 1], pairs[j] + after[j + 1])
    if cost[0][0] > limit:
        return None
    i, j, audit = 0, 0, []
    while (i, j) != (n, m):
        # In ASCII order of the letters; a role that can be kept is never worth a change.
        if cost[i][j] == COST[DELETE] + cost[i + 1][j]:
            audit.append(DELETE)
            i += 1
        elif cost[i][j] == added[j] + cost[i][j + 1]:
            audit.append(INSERT)
            j += 1
        else:
            audit.append(KEEP if turns[i].lower() == target[j] else REROLE)
            i, j = i + 1, j + 1
    return cost[0][0], "".join(audit)


@lru_cache(1 << 16)
def align_part(turns: str, last: str) -> dict[str, tuple[int, str]]:
    """Cheapest edits of some turns that follow a turn of role ``last``, for each role they can end with.

    Every feasible length of the target is tried, nearest to the number of turns
    first, until insertions or deletions alone would cost too much.  Two more
    insertions lead from any end to any that a later turn can need, so an end
    that costs more than the cheapest by that is left out.
    """
    best: dict[str, tuple[int, str]] = {}
    n = len(turns)
    limit = COST[DELETE] * n + 2 * COST[INSERT]  # delete all
    for length in sorted(range(3 * n + 5), key=lambda length: _least(n, length)):
        if _least(n, length) > limit:
            break
        for target in {_target(opening, length) for opening in TARGETS[last]}:
            end = target[-1] if target else last
            found = _align(turns, target, min(limit, best[end][0]) if end in best else limit)
            if found and (end not in best or found < best[end]):
                best[end] = found
                limit = min(limit, found[0] + 2 * COST[INSERT])
    return best


class Repair:
    """Edits of one conversation whose turns arrive one by one.

    Parts of ``PART`` turns are aligned for every role they can begin and end
    with.  What all cheapest ways so far have in common is decided and handed
    out, so a conversation of any length needs little memory.
    """

    def __init__(self):
        self.waiting = ""
        self.ways: dict[str, tuple[int, str]] = {"": (0, "")}

    def add(self, turn: str) -> str:
        """Take a turn's code and return the edits decided since."""
        self.waiting += turn
        return self._advance() if len(self.waiting) == PART else ""

    def _advance(self) -> str:
        ways: dict[str, tuple[int, str]] = {}
        for last, (cost, audit) in self.ways.items():
            for end, (more, edits) in align_part(self.waiting, last).items():
                way = cost + more, audit + edits
                if end not in ways or way < ways[end]:
                    ways[end] = way
        self.waiting = ""
        decided = commonprefix([audit for _, audit in ways.values()])
        self.ways = {end: (cost, audit[len(decided):]) for end, (cost, audit) in ways.items()}
        return decided

    def finish(self) -> tuple[int, str]:
        """Total cost and the edits still open."""
        decided = self._advance()
        cost, audit = min(self.ways[end] for end in ("", ASSISTANT) if end in self.ways)
        return cost, decided + audit


EDITED = pa.schema([("turn", pa.int64()), ("fault", pa.string()), ("edit", pa.string()), ("old_role", pa.string()),
                    ("role", pa.string()), ("text", pa.string())])
REPORT = pa.schema([(name, pa.int64()) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
                   + [("audit", pa.string()), ("repaired_sha256", pa.string())])


class _Conversation:
    """Turns of one conversation on their way through a repair."""

    def __init__(self, conv_id):
        self.conv_id, self.repair = conv_id, Repair()
        self.waiting: deque = deque()
        self.last = ""

    def add(self, code: str, *row) -> list[tuple]:
        self.waiting.append(row)
        return self._apply(self.repair.add(code))

    def finish(self) -> list[tuple]:
        return self._apply(self.repair.finish()[1])

    def _apply(self, edits: str) -> list[tuple]:
        done = []
        for edit in edits:
            turn, fault, role, text = self.waiting.popleft() if edit != INSERT else (None, None, None, "")
            new = role if edit == KEEP else None if edit == DELETE else ROLE[ASSISTANT if self.last == USER else USER]
            if new:
                self.last = new[0]
            done.append((self.conv_id, turn, fault, edit, role, new, text))
        return done


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(schema)
    return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edit conversations whose turns follow each other in order."""
    current, schema = None, None
    for batch in batches:
        schema = schema or pa.schema([batch.schema.field("conv_id"), *EDITED])
        done = []
        for conv_id, *row in zip(*(batch[c].to_pylist() for c in ("conv_id", "code", "turn", "fault", "role", "text"))):
            if current is None or current.conv_id != conv_id:
                done += current.finish() if current else []
                current = _Conversation(conv_id)
            done += current.add(*row)
        yield _batch(done, schema)
    if current:
        yield _batch(current.finish(), schema)


class _Report:
    """Running totals over the edited turns of one conversation."""

    def __init__(self, conv_id):
        self.conv_id, self.first, self.latest, self.distinct, self.initial = conv_id, None, None, 0, None
        self.faults, self.illegal, self.cost, self.audit = Counter(), 0, 0, []
        self.digest, self.started = hashlib.sha256(), False

    def add(self, turn, fault, edit, old_role, role, text) -> None:
        self.audit.append(edit)
        self.cost += COST[edit] + TRUNCATED * (fault == "truncated" and edit != DELETE)
        if edit != INSERT:
            self.faults[fault] += 1
            self.illegal += self.initial is not None and self.initial + old_role[:1] not in PAIRS
            self.initial = old_role[:1]
            if turn != self.latest:
                self.first = turn if self.first is None else self.first
                self.latest, self.distinct = turn, self.distinct + 1
        if edit != DELETE:
            self.digest.update(f"{chr(10) * self.started}{role}:{text}".encode())
            self.started = True

    def row(self) -> tuple:
        gaps = self.latest - self.first + 1 - self.distinct if self.distinct else 0
        return (self.conv_id, gaps, self.faults["blank"], self.faults["duplicate"], self.faults["truncated"], self.illegal,
                self.cost, "".join(self.audit), self.digest.hexdigest())


def _summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current, schema = None, None
    for batch in batches:
        schema = schema or pa.schema([batch.schema.field("conv_id"), *REPORT])
        done = []
        for conv_id, *row in zip(*(column.to_pylist() for column in batch.columns)):
            if current is None or current.conv_id != conv_id:
                done += [current.row()] if current else []
                current = _Report(conv_id)
            current.add(*row)
        yield _batch(done, schema)
    if current:
        yield _batch([current.row()], schema)


def repair_conversations(rows: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text") -> DataFrame:
    """Edit every conversation at least cost so that user and assistant alternate, perhaps after a system turn.

    Turns count in the order of ``turn`` (nulls first; then by role and text).
    Faults are, in this order: ``blank`` (nothing but white space), ``duplicate``
    (role and text as in an earlier turn) and ``truncated`` (the last character
    is none of ``.!?``).  Blank and duplicate turns are deleted; a truncated one
    may stay at extra cost.  Roles are told apart by their first letter.  The
    turns are aligned with each feasible length of the alternating roles, and of
    the cheapest edits those with the ASCII-least letters are made.

    A conversation passes through one task in order, a few turns at a time, so
    its length is bounded by no memory; different ones run in parallel.

    Returns one row per edit, in order within each conversation: ``conv_id``,
    ``turn``, ``fault``, ``edit`` (D deleted, I inserted, K kept, R new role),
    ``old_role``, ``role`` (null if deleted) and ``text``.  Null roles and texts
    count as empty.  Conversations without turns, as in an empty table, give no rows.
    """
    turns = rows.select(F.col(conv_col).alias("conv_id"), F.col(turn_col).cast("long").alias("turn"),
                        F.coalesce(F.col(role_col), F.lit("")).alias("role"),
                        F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    end = F.substring(F.rtrim("text", F.lit(SPACE)), -1, 1)
    earlier = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))) > 1
    fault = F.when(end == "", "blank").when(earlier, "duplicate").when(~end.isin(*".!?"), "truncated")
    initial = F.substring("role", 1, 1)
    initial = F.when(initial.isin(USER, ASSISTANT, SYSTEM), initial).otherwise(OTHER)
    code = (F.when(F.col("fault").isin("blank", "duplicate"), GONE).when(F.col("fault") == "truncated", F.upper(initial))
            .otherwise(initial))
    ordered = (turns.repartition("conv_id").withColumn("fault", fault).withColumn("code", code)
               .sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text"))
    id_type = turns.schema["conv_id"].dataType.simpleString()
    return ordered.mapInArrow(_repair, f"conv_id {id_type}, turn long, fault string, edit string, old_role string, "
                                       "role string, text string")


def report_repairs(edited: DataFrame) -> DataFrame:
    """One row per conversation that ``repair_conversations`` returned, read in the order it gives.

    ``gaps`` counts missing turn numbers, ``blank``, ``duplicate`` and
    ``truncated`` the faults, ``illegal`` the neighbours whose roles may not
    follow each other, all before the repair.  ``cost`` and ``audit`` (letters)
    tell the edits, and ``repaired_sha256`` is the digest of the repaired turns,
    a line ``role:text`` each.
    """
    id_type = edited.schema["conv_id"].dataType.simpleString()
    return edited.mapInArrow(_summarise, f"conv_id {id_type}, gaps long, blank long, duplicate long, truncated long, "
                                         "illegal long, cost long, audit string, repaired_sha256 string")

"""Repairing damaged conversations with the cheapest edits.

A sound conversation is an optional system turn, then pairs of a user's and an
assistant's turn.  Each turn of a damaged one is kept (K), given the role that is
due (R) or deleted (D), and empty turns may be inserted (I) anywhere.

Costs are found from each conversation's end backwards, for every turn and every
role that may stand before it.  Edits that lie on a cheapest way form a graph.
Its nodes are ranked by the first edit that follows, then by two, four, eight,
with pointers that jump as far; the last ranks order whole audits.  Conversations
with equal ranks share one audit, which the jumps spell out.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from hashlib import sha256
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from pricewatch.session import materialize, prepare_python

EDITS = np.array(["", "D", "I", "K", "R"])  # in the order of their letters
RETYPE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
NOTHING, SYSTEM, USER, ASSISTANT, OTHER = range(5)  # the last role so far, or a turn's own
DUE = np.array([USER, USER, ASSISTANT, USER])
# KEPT[last role, a turn's role]: whether the turn can stay as it is.
KEPT = np.zeros((4, 5), bool)
KEPT[NOTHING, SYSTEM] = True
KEPT[range(4), DUE] = True
FAR = 1 << 40

ROWS_AT_ONCE = 1 << 16
ROWS_A_BATCH = 1000


def least_audits(roles: np.ndarray, bad: np.ndarray, truncated: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cost and audit of each conversation; ``sizes`` says how many turns each
    has, ``bad`` which turns must go."""
    # Places lie before each turn and behind the last one of a conversation.
    ends = np.cumsum(sizes + 1) - 1
    places = int(ends[-1]) + 1
    inner = np.ones(places, bool)
    inner[ends] = False

    def at_places(values: np.ndarray, fill: int) -> np.ndarray:
        out = np.full(places, fill, np.int64)
        out[inner] = values
        return out

    roles, bad, extra = at_places(roles, OTHER), at_places(bad, 1).astype(bool), at_places(truncated * TRUNCATED, 0)

    def steps(at: np.ndarray, later: np.ndarray) -> np.ndarray:
        """Costs (place, last role, edit) of all ways on that begin with an edit of the next turn."""
        out = np.full((len(at), 4, len(EDITS)), FAR)
        out[:, :, 1] = later + DELETE
        stays = KEPT[:, roles[at]].T & ~bad[at, None]
        out[:, :, 3] = np.where(stays, np.take_along_axis(later, np.minimum(roles[at], 3)[:, None], 1) + extra[at, None], FAR)
        out[:, :, 4] = np.where(bad[at, None], FAR, later[:, DUE] + RETYPE + extra[at, None])
        return out

    # cost[place, last role, whether a turn was just inserted here]; two insertions in a row never pay.
    cost = np.full((places, 4, 2), FAR)
    cost[ends[:, None], [NOTHING, ASSISTANT]] = 0
    cost[ends, :, 0] = np.minimum(cost[ends, :, 0], cost[ends][:, DUE, 1] + INSERT)
    for back in range(1, int(sizes.max(initial=0)) + 1):
        at = ends[sizes >= back] - back
        cost[at, :, 1] = steps(at, cost[at + 1, :, 0]).min(axis=2)
        cost[at, :, 0] = np.minimum(cost[at, :, 1], cost[at][:, DUE, 1] + INSERT)

    # Each edit leads to one node, so the least letter on a cheapest way is one pointer.
    every = np.arange(places)
    ways = np.full((places, 4, 2, len(EDITS)), FAR)
    ways[inner] = steps(every[inner], cost[every[inner] + 1, :, 0])[:, :, None]
    ways[ends[:, None], [NOTHING, ASSISTANT], :, 0] = 0
    ways[:, :, 0, 2] = cost[:, DUE, 1] + INSERT
    letter = (ways == cost[..., None]).argmax(axis=3)
    last = np.broadcast_to(np.arange(4)[None, :, None], letter.shape)
    then = np.choose(letter, [last, last, DUE[last], np.minimum(roles, 3)[:, None, None], DUE[last]])
    place = every[:, None, None] + ((letter != 0) & (letter != 2))
    jump = (np.minimum(place, places - 1) * 8 + then * 2 + (letter == 2)).ravel()
    jump = np.where((cost < FAR).ravel(), jump, np.arange(len(jump)))
    letter = letter.ravel()

    ranks, jumps = letter, []
    while (1 << len(jumps)) < 2 * int(sizes.max(initial=0)) + 2:
        jumps.append(jump)
        ranks = np.unique(ranks * (int(ranks.max()) + 1) + ranks[jump], return_inverse=True)[1]
        jump = jump[jump]
    starts = (ends - sizes) * 8 + NOTHING * 2
    _, chosen, shared = np.unique(ranks[starts], return_index=True, return_inverse=True)
    path = starts[chosen][:, None]
    for jump in reversed(jumps):
        path = np.stack((path, jump[path]), axis=2).reshape(len(path), -1)
    audits = np.array(["".join(row) for row in EDITS[letter[path]]], object)
    return cost.ravel()[starts], audits[shared]


def _changes(column: pa.Array) -> np.ndarray:
    """Where a value differs from the one before; the first always does."""
    a, b = column.slice(1), column.slice(0, max(len(column) - 1, 0))
    differ = pc.or_(pc.fill_null(pc.not_equal(a, b), False), pc.xor(pc.is_null(a), pc.is_null(b)))
    return np.append(True, differ.to_numpy(zero_copy_only=False))[: len(column)]


def _judge(rows: pa.RecordBatch) -> pa.RecordBatch:
    """Faults, cost and audit of whole conversations in order."""
    new = _changes(rows.column("conv_id"))
    first = np.flatnonzero(new)
    sizes = np.diff(np.append(first, len(new)))
    roles, fault = rows.column("role_no").to_numpy(), rows.column("fault").to_numpy()
    turns = pc.fill_null(rows.column("turn"), 0).to_numpy()
    dated = ~rows.column("turn").is_null().to_numpy(zero_copy_only=False)
    fresh = dated & (new | _changes(rows.column("turn")))
    has_turns = np.logical_or.reduceat(dated, first)
    # Rows without a turn come first, so the last row has the largest and the first fresh one the least.
    lowest = np.minimum.reduceat(np.where(dated, turns, np.iinfo(np.int64).max), first)
    span = np.where(has_turns, turns[first + sizes - 1] - np.where(has_turns, lowest, 0) + 1, 0)
    sound = np.isin(np.append(0, roles[:-1] * 5) + roles, [SYSTEM * 5 + USER, USER * 5 + ASSISTANT, ASSISTANT * 5 + USER])
    found = {name: np.add.reduceat(values.astype(np.int64), first) for name, values in
             {"blank": fault == 1, "duplicate": fault == 2, "truncated": fault == 3, "illegal": ~new & ~sound, "fresh": fresh}.items()}
    cost, audit = np.zeros(len(first), np.int64), np.empty(len(first), object)
    # Conversations of about the same length at a time.
    width = np.frexp(sizes)[1]
    for w in np.unique(width):
        group = width == w
        inside = np.repeat(group, sizes)
        cost[group], audit[group] = least_audits(roles[inside], np.isin(fault[inside], [1, 2]), fault[inside] == 3, sizes[group])
    return pa.record_batch({"conv_id": rows.column("conv_id").take(pa.array(first)), "gaps": span - found.pop("fresh"), **found,
                            "cost": cost, "audit": pa.array(audit, pa.string())})


def _judge_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, size = [], 0

    def joined() -> pa.RecordBatch:
        return pa.Table.from_batches(held).combine_chunks().to_batches()[0]

    for batch in batches:
        if batch.num_rows:
            held.append(batch)
            size += batch.num_rows
        if size >= ROWS_AT_ONCE:
            rows = joined()
            last = int(np.flatnonzero(_changes(rows.column("conv_id")))[-1])
            if last:
                yield _judge(rows.slice(0, last))
            held = [rows.slice(last)]
            # A conversation that fills all of it waits for twice as many rows.
            size = 0 if not last else len(rows) - last
    if held:
        yield _judge(joined())


def _faults(turns: DataFrame) -> DataFrame:
    """``row``, ``role_no`` and the first ``fault`` of each turn: 1 blank, 2 a
    copy of an earlier turn, 3 truncated."""
    initial = F.substring("role", 1, 1)
    role = F.when(initial == "s", SYSTEM).when(initial == "u", USER).when(initial == "a", ASSISTANT).otherwise(OTHER)
    end = F.regexp_extract("text", r"([^ \t-\r])[ \t-\r]*\z", 1)
    facts = turns.select("conv_id", "turn", "row", "role", F.md5("text").alias("digest"), role.cast("long").alias("role_no"),
                         F.coalesce(end, F.lit("")).alias("end"))
    # By row numbers, which are unique, so a turn that is repeated often doesn't burden one task.
    originals = (facts.groupBy("conv_id", "role", "digest").agg(F.min(F.struct("turn", "row")).alias("first"))
                 .select("first.row", F.lit(True).alias("original")))
    fault = F.when(F.col("end") == "", 1).when(F.col("original").isNull(), 2).when(~F.col("end").isin(".", "!", "?"), 3).otherwise(0)
    return facts.join(originals, "row", "left").select("conv_id", "turn", "row", "role_no", fault.cast("long").alias("fault"))


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """(conv_id, position, role, text) of the turns that the audits give, and
    (conv_id, None, None, None) after each conversation."""
    conversation, audit, edit, last, position = None, None, 0, "", 0

    def due() -> str:
        return "assistant" if last == "u" else "user"

    def inserted() -> Iterator[tuple]:
        nonlocal edit, last, position
        while audit.startswith("I", edit):
            role = due()
            yield conversation, position, role, ""
            edit, last, position = edit + 1, role[0], position + 1

    for batch in batches:
        for conv_id, own_audit, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "audit", "role", "text"))):
            if own_audit is not None:
                if audit is not None:
                    yield from inserted()
                    yield conversation, None, None, None
                conversation, audit, edit, last, position = conv_id, own_audit, 0, "", 0
                continue
            yield from inserted()
            if audit[edit] != "D":
                role = role if audit[edit] == "K" else due()
                yield conversation, position, role, text
                last, position = role[0], position + 1
            edit += 1
    if audit is not None:
        yield from inserted()
        yield conversation, None, None, None


def _tables(rows: Iterator[tuple], names: tuple[str, ...], types: list[pa.DataType]) -> Iterator[pa.RecordBatch]:
    for part in batched(rows, ROWS_A_BATCH):
        yield pa.record_batch([pa.array(column, kind) for column, kind in zip(zip(*part), types)], names)


def _turns(batches: Iterator[pa.RecordBatch], id_type: pa.DataType) -> Iterator[pa.RecordBatch]:
    rows = (row for row in _repaired(batches) if row[1] is not None)
    return _tables(rows, ("conv_id", "position", "role", "text"), [id_type, pa.int64(), pa.string(), pa.string()])


def _digests(batches: Iterator[pa.RecordBatch], id_type: pa.DataType) -> Iterator[pa.RecordBatch]:
    def rows() -> Iterator[tuple]:
        digest = sha256()
        for conv_id, position, role, text in _repaired(batches):
            if position is None:
                yield conv_id, digest.hexdigest()
                digest = sha256()
            else:
                digest.update(("\n" * (position > 0) + f"{role}:{text}").encode())

    return _tables(rows(), ("conv_id", "repaired_sha256"), [id_type, pa.string()])


class Repair:
    """Repair of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``; other
    columns are left out).

    Turns stand in the order of ``turn``, those without one first, equal ones as
    in the table.  Roles count by their first letter (s, u, a).  A null text is
    blank, a null role is none of the three, and turns without ``conv_id`` form
    one conversation.  Blank turns and copies of an earlier turn (role and text)
    are deleted at 3 each; so may be others.  Giving a turn another role or
    inserting one costs 2; a kept text that doesn't end in ``.!?`` costs 1.  Of
    equally cheap audits the first in the order of letters is taken.
    """

    def __init__(self, turns: DataFrame):
        prepare_python(turns.sparkSession)
        self.turns = materialize(turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit(" ")).alias("role"),
                                              F.coalesce("text", F.lit("")).alias("text"), F.monotonically_increasing_id().alias("row")))
        self.id_type = self.turns.schema["conv_id"].dataType.simpleString()
        faults = _faults(self.turns).repartition("conv_id").sortWithinPartitions("conv_id", "turn", "row")
        self.audits = materialize(faults.select("conv_id", "turn", "role_no", "fault").mapInArrow(
            _judge_all, f"conv_id {self.id_type}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"))

    def _edited(self, function, columns: str) -> DataFrame:
        # Each conversation's audit comes before its turns, so texts pass through one by one.
        rows = self.audits.select("conv_id", "audit").unionByName(self.turns, allowMissingColumns=True)
        rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), "turn", "row")
        id_type = to_arrow_type(self.turns.schema["conv_id"].dataType)
        return rows.select("conv_id", "audit", "role", "text").mapInArrow(
            partial(function, id_type=id_type), f"conv_id {self.id_type}, {columns}")

    def repaired_turns(self) -> DataFrame:
        """``conv_id``, ``position`` from 0, ``role`` and ``text`` of all sound conversations."""
        return self._edited(_turns, "position long, role string, text string")

    def report(self) -> DataFrame:
        """One row per conversation: ``gaps`` (turn numbers missing between its
        first and last), ``blank``, ``duplicate`` and ``truncated`` turns,
        ``illegal`` changes of role, ``cost``, ``audit`` and the SHA-256 of its
        repaired turns (``role:text`` lines)."""
        digests = self._edited(_digests, "repaired_sha256 string")
        return (self.audits.withColumnRenamed("conv_id", "id").join(digests, F.col("id").eqNullSafe(F.col("conv_id")))
                .select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"))

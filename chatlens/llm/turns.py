"""Repairs the turn structure of conversations at the least cost.

A conversation should be empty or alternate between user and assistant, after
an optional system turn, and end with the assistant.  Rows can be kept, given
another role, deleted or inserted.  Each row is a symbol of its role and fault,
and a symbol is a matrix of the costs between the states of a conversation
(empty, after the system, after the user, after the assistant).  Equal symbols
in a row are one run: min-plus powers of its matrix, made once by squaring, carry
the costs over it.  The choices are then read off in order, run by run, again by
halves that are made once.

The search sees one symbol a row.  The texts are read afterwards, in order and
one at a time, so a conversation of any length needs little memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlens.llm.corpus import WORD, stored

# States of a conversation, the role that each expects next, and where that leads.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
EXPECTED = ("u", "u", "a", "u")
AFTER = {"u": USER, "a": ASSISTANT}
NAMES = {"u": "user", "a": "assistant"}

DELETE, INSERT, REROLE, TRUNCATED = 3, 2, 2, 1
# Costs of ending in each state: what is missing is inserted.
ENDS = (0, 2 * INSERT, INSERT, 0)

Costs = tuple[int, ...]


def options(symbol: str, state: int) -> list[tuple[str, int, int]]:
    """What can be done with a row in a state: the edit's letter, its cost and the state after it.

    ``symbol`` is ``x`` for a row that must go, or its role's initial, which
    is upper-case if the text breaks off.
    """
    found = [("D", DELETE, state)]
    if symbol != "x":
        role, broken = symbol.lower(), TRUNCATED * symbol.isupper()
        expected = EXPECTED[state]
        if role == expected:
            found.append(("K", broken, AFTER[role]))
        elif role == "s" and state == EMPTY:
            found.append(("K", broken, SYSTEM))
        found.append(("R", REROLE + broken, AFTER[expected]))
    return found


def _with_inserts(costs: Costs) -> Costs:
    """The costs to go when turns may first be inserted: one or two, as three lead back."""
    once = tuple(min(c, INSERT + costs[AFTER[EXPECTED[s]]]) for s, c in enumerate(costs))
    return tuple(min(c, INSERT + once[AFTER[EXPECTED[s]]]) for s, c in enumerate(once))


@lru_cache(maxsize=10_000)
def power(symbol: str, doublings: int) -> tuple[Costs, ...]:
    """Least costs from each state to each over ``2 ** doublings`` equal rows."""
    if not doublings:
        far = 1 << 60
        ends = [tuple(0 if s == end else far for s in range(4)) for end in range(4)]
        columns = [before(symbol, end) for end in ends]
        return tuple(tuple(column[s] for column in columns) for s in range(4))
    half = power(symbol, doublings - 1)
    return tuple(tuple(min(half[s][m] + half[m][e] for m in range(4)) for e in range(4)) for s in range(4))


def before(symbol: str, costs: Costs) -> Costs:
    """The costs to go before a row, from those after it."""
    return _with_inserts(tuple(min(cost + costs[after] for _, cost, after in options(symbol, s)) for s in range(4)))


def carry(symbol: str, doublings: int, costs: Costs) -> Costs:
    """The costs to go before ``2 ** doublings`` equal rows, from those after them."""
    return tuple(min(step + cost for step, cost in zip(row, costs, strict=True)) for row in power(symbol, doublings))


def _finish(state: int) -> str:
    return "I" * (ENDS[state] // INSERT)


@lru_cache(maxsize=100_000)
def _choose(symbol: str, doublings: int, state: int, costs: Costs) -> tuple[str, int]:
    """The first of the cheapest edits of equal rows, and the state after them.

    ``costs`` are the costs to go after them, less the smallest of these.
    """
    if doublings:
        edits, state = _choose(symbol, doublings - 1, state, _relative(carry(symbol, doublings - 1, costs)))
        more, state = _choose(symbol, doublings - 1, state, costs)
        return edits + more, state
    edits, due = "", before(symbol, costs)
    while True:
        best = min(((letter, after) for letter, cost, after in options(symbol, state) if cost + costs[after] == due[state]), default=None)
        inserted = AFTER[EXPECTED[state]]
        if INSERT + due[inserted] == due[state] and (best is None or best[0] > "I"):
            edits, state = edits + "I", inserted
            continue
        return edits + best[0], best[1]


def _relative(costs: Costs) -> Costs:
    least = min(costs)
    return tuple(cost - least for cost in costs)


def cheapest_edits(runs: list[tuple[str, int]]) -> tuple[int, str]:
    """The least cost of repairing runs of equal symbols, and the edits.

    Edits are the initials of delete, insert, keep and rerole, in order.  Of
    equally cheap ones the alphabetically first is taken.
    """
    parts = [(symbol, bit) for symbol, length in runs for bit in range(length.bit_length()) if length >> bit & 1]
    after, costs = [], ENDS
    for symbol, bit in reversed(parts):
        after.append(_relative(costs))
        costs = tuple(c + min(costs) for c in carry(symbol, bit, after[-1]))
    edits, state = [], EMPTY
    for (symbol, bit), togo in zip(parts, reversed(after), strict=True):
        chosen, state = _choose(symbol, bit, state, togo)
        edits.append(chosen)
    return costs[EMPTY], "".join(edits) + _finish(state)


PLAN = "conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string"


def _plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Faults and cheapest edits of every conversation.

    Rows are ``conv_id, turn, initial, digest, blank, broken, first_turn``, in
    order; ``first_turn`` is set where equal rows exist, and tells the turn of
    the first of them.
    """
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns), strict=True))
    for conversation, turns in groupby(rows, key=lambda row: row[0]):
        runs: list[list] = []
        blank = duplicate = truncated = illegal = distinct = 0
        low = high = last = last_initial = None
        for _, turn, initial, digest, empty, broken, first_turn in turns:
            repeated = first_turn is not None and (first_turn != (_FIRST if turn is None else turn) or last == (turn, digest))
            if turn is not None and turn != high:
                low, high, distinct = turn if low is None else low, turn, distinct + 1
            blank += empty
            duplicate += repeated and not empty
            truncated += broken and not (empty or repeated)
            illegal += last_initial is not None and last_initial + initial not in ("su", "ua", "au")
            last, last_initial = (turn, digest), initial
            role = initial if initial in ("s", "u", "a") else "o"
            symbol = "x" if empty or repeated else role.upper() if broken else role
            if runs and runs[-1][0] == symbol:
                runs[-1][1] += 1
            else:
                runs.append([symbol, 1])
        cost, audit = cheapest_edits(runs)
        gaps = high - low + 1 - distinct if distinct else 0
        yield pa.RecordBatch.from_pylist([{
            "conv_id": conversation, "gaps": gaps, "blank": blank, "duplicate": duplicate, "truncated": truncated,
            "illegal": illegal, "cost": cost, "audit": audit}], schema=_PLAN)


_PLAN = pa.schema([(name, pa.int64()) for name in "conv_id gaps blank duplicate truncated illegal cost".split()] + [("audit", pa.string())])
# Stands for a null turn, which comes first.
_FIRST = -(1 << 63)


def repaired_turns(audit: str, turns: Iterator[tuple[str, str]]) -> Iterator[tuple[str, str]]:
    """Applies edits to the ``role, text`` rows of a conversation."""
    state = EMPTY
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(turns)
        if edit == "D":
            continue
        if edit != "K":
            role = NAMES[EXPECTED[state]]
        state = AFTER.get(role[:1], SYSTEM)
        yield role, text


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes each repaired conversation, reading it turn by turn.

    Rows are ``conv_id, audit, role, text``: first the edits of a
    conversation, then its turns.
    """
    rows = (row for batch in batches for start in range(0, batch.num_rows, 500)
            for row in zip(*(column.to_pylist() for column in batch.slice(start, 500).columns), strict=True))
    for conversation, turns in groupby(rows, key=lambda row: row[0]):
        audit, digest, between = next(turns)[1], hashlib.sha256(), ""
        for role, text in repaired_turns(audit, (row[2:] for row in turns)):
            digest.update(f"{between}{role}:{text}".encode())
            between = "\n"
        yield pa.record_batch([pa.array([conversation], pa.int64()), pa.array([digest.hexdigest()])], names=["conv_id", "repaired_sha256"])


def repair(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The faults of every conversation and its cheapest repair.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  A
    conversation's rows are taken by turn, null turns first, then by role and
    a hash of role and text.  Null roles and texts count as one space.  A row's fault is
    that it is blank, else that its role and text occur earlier, else that its
    text does not end in a full stop, exclamation or question mark.

    Returns one row per ``conv_id``: ``gaps`` (missing turn numbers),
    ``blank``, ``duplicate``, ``truncated``, ``illegal`` (neighbours whose
    roles may not follow each other), ``cost``, ``audit`` (the edits, see
    :func:`cheapest_edits`) and ``repaired_sha256`` of the repaired
    ``role:text`` lines.  Rows without a ``conv_id`` are left out.  Those of
    ``conversations`` that have no turns get zeros, no edits and the hash of an
    empty text; an empty table gives an empty result.
    """
    rows = (turns.where("conv_id IS NOT NULL")
            .select(F.col("conv_id").cast("bigint").alias("conv_id"), F.col("turn").cast("bigint").alias("turn"),
                    F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
            .withColumn("digest", F.unhex(F.md5(F.concat_ws(":", F.length("role").cast("string"), "role", "text")))))
    order = ["conv_id", F.asc_nulls_first("turn"), "role", "digest"]
    symbols = rows.select("conv_id", "turn", "role", "digest", F.substring("role", 1, 1).alias("initial"), (~F.col("text").rlike(WORD)).alias("blank"),
                          (~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z")).alias("broken"))
    copies = (symbols.groupBy("conv_id", "digest").agg(F.min(F.coalesce("turn", F.lit(_FIRST))).alias("first_turn"), F.count("*").alias("copies"))
              .where("copies > 1").drop("copies"))
    plans = (symbols.join(copies, ["conv_id", "digest"], "left").repartition("conv_id").sortWithinPartitions(*order)
             .select("conv_id", "turn", "initial", "digest", "blank", "broken", "first_turn").mapInArrow(_plan, PLAN))

    plans = stored(plans, "conversation-plans")
    texts = (rows.withColumn("audit", F.lit(None).cast("string"))
             .unionByName(plans.select("conv_id", "audit"), allowMissingColumns=True)
             .repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), *order[1:]))
    digests = texts.select("conv_id", "audit", "role", "text").mapInArrow(_digest, "conv_id bigint, repaired_sha256 string")
    found = plans.join(digests, "conv_id")
    if conversations is None:
        return found
    empty = {**dict.fromkeys(["gaps", "blank", "duplicate", "truncated", "illegal", "cost"], 0),
             "audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    names = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("bigint").alias("conv_id")).distinct()
    return names.join(found, "conv_id", "left").fillna(empty)

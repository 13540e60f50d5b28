"""Repairing the order of roles in conversations at the least cost.

A sound conversation is empty, or an optional system message and then user and
assistant messages in turn.  Messages can be kept, given another role or deleted,
and empty messages inserted, each at a cost.

The cheapest repair comes from weighted parsing over intervals.  The symbol (p, q)
stands for messages that lead from place p in a conversation to place q, and the
rules are (p, r) -> (p, q) (q, r), so every rule has two symbols.  A cell holds, for
one interval of messages, the cheapest (cost, edits) of each symbol, insertions
included.  Since the rules hold wherever an interval is cut, each needs one cut
only: cells of neighbours are joined until one interval covers the conversation.
"""

from __future__ import annotations

import functools

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Where a conversation can stand, and which role's initial leads where.
START, OPENED, ASKED, ANSWERED = range(4)
LEADS = {"s": {START: OPENED}, "u": {START: ASKED, OPENED: ASKED, ANSWERED: ASKED}, "a": {ASKED: ANSWERED}}
SOUND_ENDS = (START, ANSWERED)

# Edits are written as their initials; keeping a message costs nothing.
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
TRUNCATED = 5

REPAIR = "cost long, audit string, messages array<struct<row: int, role: string>>"

Cell = dict[tuple[int, int], tuple[int, str]]

BLANK = r"^[\x20\x09-\x0D]*$"
CUT_OFF = r"[^.!?\x20\x09-\x0D][\x20\x09-\x0D]*$"


def cheapest(options) -> Cell:
    """The least (cost, edits) for each symbol among ``options``."""
    cell: Cell = {}
    for symbol, way in options:
        if symbol not in cell or way < cell[symbol]:
            cell[symbol] = way
    return cell


def join(left: Cell, right: Cell) -> Cell:
    """The cell of two neighbouring intervals together."""
    return cheapest(((p, r), (cost + more, edits + others))
                    for (p, q), (cost, edits) in left.items()
                    for (at, r), (more, others) in right.items() if at == q)


def insertions() -> Cell:
    """The cell of no message at all: what inserted user and assistant messages can do."""
    one = [((p, q), (COSTS[INSERT], INSERT)) for role in "ua" for p, q in LEADS[role].items()]
    cell = cheapest([((p, p), (0, "")) for p in range(4)] + one)
    while (longer := join(cell, cell)) != cell:
        cell = longer
    return cell


INSERTED = insertions()


@functools.lru_cache(maxsize=1_000)
def message_cell(kind: str) -> Cell:
    """The cell of one message of a ``kind``: its role's initial, in upper case if it is truncated;
    ``-`` for other roles, ``_`` for those that are also truncated; ``x`` if it must go."""
    ways = [((p, p), (COSTS[DELETE], DELETE)) for p in range(4)]
    if kind != "x":
        extra = TRUNCATED if kind.isupper() or kind == "_" else 0
        ways += [((p, q), (COSTS[KEEP] + extra, KEEP)) for p, q in LEADS.get(kind.lower(), {}).items()]
        ways += [((p, q), (COSTS[REROLE] + extra, REROLE)) for role in "ua" for p, q in LEADS[role].items()]
    return join(join(INSERTED, cheapest(ways)), INSERTED)


@functools.lru_cache(maxsize=100_000)
def repair(kinds: str) -> tuple[int, str]:
    """The least cost of a repair and its edits in order, the first in ASCII order among equals."""
    cells = [message_cell(kind) for kind in kinds] or [INSERTED]
    while len(cells) > 1:
        pairs = [join(a, b) for a, b in zip(cells[::2], cells[1::2])]
        cells = pairs + cells[2 * len(pairs):]
    return min(cells[0][START, end] for end in SOUND_ENDS if (START, end) in cells[0])


def repaired_messages(kinds: str, edits: str) -> list[dict]:
    """The messages after ``edits``: the number of the old one, and the role where it is new."""
    out, place, row = [], START, 0
    for edit in edits:
        if edit != DELETE:
            role = kinds[row].lower() if edit == KEEP else "a" if place == ASKED else "u"
            place = LEADS[role][place]
            out.append({"row": None if edit == INSERT else row,
                        "role": None if edit == KEEP else {"u": "user", "a": "assistant"}[role]})
        row += edit != INSERT
    return out


def _repair(kinds: pd.Series) -> pd.DataFrame:
    rows = [(*repair(k), repaired_messages(k, repair(k)[1])) for k in kinds]
    return pd.DataFrame(rows, columns=["cost", "audit", "messages"])


def repair_conversations(messages: DataFrame, conversation: str = "conv_id", turn: str = "turn",
                         role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation: its faults, the cheapest repair and the repaired messages.

    Messages are taken by turn, null turns first, then by role and text.  A null role or
    text counts as one space.  ``blank``, ``duplicate`` (role and text seen before) and
    ``truncated`` (no ``.``, ``!`` or ``?`` at the end) count each message's first fault,
    ``illegal`` the neighbours whose roles cannot follow each other, and ``gaps`` the turns
    missing between the first and the last.  ``audit`` lists the edits, ``messages`` the
    (role, text) that they leave.  Blank and duplicate messages are always deleted.

    Messages with a null conversation form one of their own; other columns are ignored.
    A conversation ends in one row, so it must fit into a task's memory; only one letter
    per message leaves the JVM.
    """
    rows = messages.select(F.col(conversation).alias("conversation"), F.col(turn).alias("turn"),
                           F.coalesce(role, F.lit(" ")).alias("role"), F.coalesce(text, F.lit(" ")).alias("text"))
    # One shuffle by conversation serves both the search for duplicates and the grouping.
    same = Window.partitionBy("conversation", "role", "text").orderBy("turn")
    rows = rows.repartition("conversation").withColumn("nth", F.row_number().over(same))
    fault = (F.when(F.col("text").rlike(BLANK), "blank").when(F.col("nth") > 1, "duplicate")
             .when(F.col("text").rlike(CUT_OFF), "truncated"))
    initial = F.substring("role", 1, 1)
    known = initial.isin("s", "u", "a")
    kind = (F.when(F.col("fault").isin("blank", "duplicate"), "x")
            .when(F.col("fault") == "truncated", F.when(known, F.upper(initial)).otherwise("_"))
            .when(known, initial).otherwise("-"))
    row = F.struct(F.col("turn").isNotNull().alias("has_turn"), "turn", "role", "text", "nth",
                   kind.alias("kind"), initial.alias("initial"))
    whole = (rows.withColumn("fault", fault).groupBy("conversation").agg(
        F.sort_array(F.collect_list(row)).alias("rows"),
        *[F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")],
        (F.max("turn") - F.min("turn") + 1).alias("span")))
    turns = F.size(F.array_distinct(F.filter(F.col("rows.turn"), lambda t: t.isNotNull())))
    initials = F.col("rows.initial")
    follow = F.zip_with(F.slice(initials, 1, F.size("rows") - 1), F.slice(initials, 2, F.size("rows")),
                        lambda a, b: F.concat(a, b))
    legal = ("su", "ua", "au")
    plan = whole.withColumn("plan", F.pandas_udf(_repair, REPAIR)(F.array_join("rows.kind", "")))
    repaired = F.transform("plan.messages", lambda m: F.struct(
        F.coalesce(m["role"], F.get("rows.role", m["row"])).alias("role"),
        F.coalesce(F.get("rows.text", m["row"]), F.lit("")).alias("text")))
    return plan.select(
        F.col("conversation").alias(conversation),
        F.coalesce(F.col("span") - turns, F.lit(0)).cast("long").alias("gaps"), "blank", "duplicate", "truncated",
        F.size(F.filter(follow, lambda pair: ~pair.isin(*legal))).cast("long").alias("illegal"),
        "plan.cost", "plan.audit", repaired.alias("messages"))

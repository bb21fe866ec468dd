"""Repairing the structure of conversations with the cheapest edits.

A well-formed conversation is empty, or it has an optional system turn and then user and
assistant turns in pairs. Depth-first branch and bound looks for the cheapest edits: an
explicit stack of prefixes, a lower bound for what each prefix still needs, the best
complete answer so far, and a table of the lowest cost at which each place was reached, so
that worse prefixes end at once. Branches are tried in the order of their letters, so of
several cheapest answers the first in ASCII order is found first.
"""

from __future__ import annotations

import hashlib
import pickle
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain, groupby, islice
from operator import itemgetter
from tempfile import SpooledTemporaryFile

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEEP, RENAME, DELETE, INSERT, TRUNCATED = 0, 3, 4, 3, 3

#: What a conversation is after the turns so far: nothing, or ended by one of three roles.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {NOTHING: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
COMPLETE = (NOTHING, ASSISTANT)
ROLE_NAMES = {USER: "user", ASSISTANT: "assistant"}
FITTING = {("s", NOTHING): SYSTEM, ("u", NOTHING): USER, ("u", SYSTEM): USER, ("u", ASSISTANT): USER,
           ("a", USER): ASSISTANT}
LEGAL_PAIRS = ("su", "ua", "au")

#: White space; other characters count as content.
BLANKS = " \t\n\x0b\x0c\r"

#: Turns of one conversation stay in memory up to this size, then wait in a temporary file.
SPOOL_BYTES = 16 << 20


def _edits(turn: str, state: int) -> Iterator[tuple[str, int, int]]:
    """Edits of one turn after ``state``: letter, next state, cost.

    ``turn`` is ``-`` if it must go, else its role's initial, in upper case if the text is truncated.
    """
    yield "D", state, DELETE
    if turn != "-":
        extra = TRUNCATED * turn.isupper()
        if (turn.lower(), state) in FITTING:
            yield "K", FITTING[turn.lower(), state], KEEP + extra
        yield "R", NEXT[state], RENAME + extra


def _bounds(turns: str) -> list[list[int]]:
    """Lowest cost of finishing from each turn on, by state."""
    ahead = [0, 2 * INSERT, INSERT, 0]
    bounds = [ahead]
    for turn in reversed(turns):
        here = [min(cost + ahead[after] for _, after, cost in _edits(turn, state)) for state in range(4)]
        here[USER], here[ASSISTANT] = (min(here[USER], INSERT + here[ASSISTANT]),
                                       min(here[ASSISTANT], INSERT + here[USER]))
        here[NOTHING], here[SYSTEM] = (min(here[s], INSERT + here[USER]) for s in (NOTHING, SYSTEM))
        bounds.append(ahead := here)
    return bounds[::-1]


@lru_cache(maxsize=4096)
def cheapest_edits(turns: str) -> tuple[int, str]:
    """Cost and letters of the cheapest edits of ``turns``; of equals, the first in ASCII order.

    The letters are K (keep), R (rename the role), D (delete) and I (insert an empty turn).
    """
    bounds = _bounds(turns)
    best, audit = bounds[0][NOTHING], None  # no answer costs less, so dearer prefixes never start
    reached: dict[tuple[int, int], int] = {}
    stack, letters = [(0, "", 0, NOTHING, 0)], []
    while stack:
        depth, letter, at, state, cost = stack.pop()
        if cost + bounds[at][state] > best or audit is not None or reached.get((at, state), best + 1) <= cost:
            continue
        reached[at, state] = cost
        letters[depth:] = letter
        if at == len(turns) and state in COMPLETE:
            best, audit = cost, "".join(letters)
            continue
        branches = [("I", at, NEXT[state], INSERT)]
        if at < len(turns):
            branches += [(edit, at + 1, after, price) for edit, after, price in _edits(turns[at], state)]
        stack += [(len(letters), edit, to, after, cost + price)
                  for edit, to, after, price in sorted(branches, reverse=True)]
    return best, audit


def repaired(turns: Iterator[tuple[str, str]], audit: str) -> Iterator[tuple[str, str]]:
    """Roles and texts after the edits that ``audit`` lists."""
    state = NOTHING
    for letter in audit:
        role, text = ("", "") if letter == "I" else next(turns)
        if letter == "K":
            state = FITTING[role[:1], state]
            yield role, text
        elif letter != "D":
            state = NEXT[state]
            yield ROLE_NAMES[state], text


class Conversation:
    """One conversation, read turn by turn; its texts may be longer than memory."""

    def __init__(self, turns: Iterator[tuple[object, int | None, str, str]]):
        self.faults = dict.fromkeys(("blank", "duplicate", "truncated", "illegal"), 0)
        self.file, codes, seen, numbers, before = SpooledTemporaryFile(SPOOL_BYTES), [], set(), [0, 0, 0], ""
        for _, turn, role, text in turns:
            pickle.dump((role, text), self.file)
            if turn is not None:
                low, high, different = numbers
                numbers = [turn, turn, 1] if not different else [low, turn, different + (turn != high)]
            key = hashlib.blake2b(pickle.dumps((role, text)), digest_size=16).digest()
            content = text.rstrip(BLANKS)
            fault = ("blank" if not content else "duplicate" if key in seen
                     else "truncated" if content[-1] not in ".!?" else None)
            seen.add(key)
            initial = role[:1]
            self.faults["illegal"] += bool(codes) and before + initial not in LEGAL_PAIRS
            before, code = initial, initial if initial in ("s", "u", "a") else "x"
            if fault:
                self.faults[fault] += 1
                code = code.upper() if fault == "truncated" else "-"
            codes.append(code)
        low, high, different = numbers
        self.gaps = high - low + 1 - different if different else 0
        self.cost, self.audit = cheapest_edits("".join(codes))

    def repaired(self) -> Iterator[tuple[str, str]]:
        self.file.seek(0)
        with self.file:
            yield from repaired((pickle.load(self.file) for _ in iter(int, 1)), self.audit)


def _by_conversation(turns: DataFrame, rows_of: Callable, schema: str) -> DataFrame:
    """``rows_of(conv_id, Conversation)`` for every conversation, its turns in order."""
    blank = F.lit(" ")
    ordered = (turns.select("conv_id", F.col("turn").cast("long").alias("turn"),
                            F.coalesce("role", blank).alias("role"), F.coalesce("text", blank).alias("text"))
               .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text"))
    out = pa.schema([(name, {"long": pa.int64(), "string": pa.string()}[kind]) for name, kind in
                     (c.split() for c in schema.split(", "))])

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(zip(*[c.to_pylist() for c in b.columns]) for b in batches)
        made = chain.from_iterable(rows_of(key, Conversation(group)) for key, group in groupby(rows, itemgetter(0)))
        while part := list(islice(made, 1000)):
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*part), out)], schema=out)

    return ordered.mapInArrow(repair, schema)


def conversation_repairs(turns: DataFrame) -> DataFrame:
    """Faults and cheapest repair of every conversation in ``conv_id, turn, role, text``.

    Returns one row per ``conv_id``: ``gaps`` in the turn numbers; turns that are ``blank``, a
    ``duplicate`` of an earlier one or ``truncated`` (only the first that holds counts);
    ``illegal`` neighbours; ``cost`` and ``audit`` of the cheapest edits (see
    ``cheapest_edits``), and ``repaired_sha256`` over the lines ``role:text`` that they give.
    A null role or text is one space. Turns without number come first; turns with equal
    numbers go by role and text, so repeated rows follow each other and all but one are
    duplicates. An empty table gives no rows, and other columns are not read. A conversation
    of any length is read turn by turn: memory holds some bytes per turn, never all texts.
    """
    def row(conv_id: int | None, found: Conversation) -> Iterator[tuple]:
        digest, between = hashlib.sha256(), b""
        for role, text in found.repaired():
            digest.update(between + f"{role}:{text}".encode())
            between = b"\n"
        yield conv_id, found.gaps, *found.faults.values(), found.cost, found.audit, digest.hexdigest()

    return _by_conversation(turns.withColumn("conv_id", F.col("conv_id").cast("long")), row,
                            "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, "
                            "cost long, audit string, repaired_sha256 string")


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The turns of every conversation after its cheapest repair, numbered from 0.

    Returns ``conv_id, turn, role, text``; a conversation of which nothing stays has no rows.
    Everything else is as in ``conversation_repairs``.
    """
    def rows(conv_id: int | None, found: Conversation) -> Iterator[tuple]:
        return ((conv_id, turn, role, text) for turn, (role, text) in enumerate(found.repaired()))

    return _by_conversation(turns.withColumn("conv_id", F.col("conv_id").cast("long")), rows,
                            "conv_id long, turn long, role string, text string")

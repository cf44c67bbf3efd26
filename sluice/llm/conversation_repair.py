"""Repair conversations whose turns were lost, repeated, cut off or given wrong roles.

A conversation is well-formed if an optional system turn is followed by pairs of a
user's and an assistant's turn. A parser reads the roles of a damaged one. At each turn
it takes all edits that the grammar allows, so it has several stacks at once; stacks
with equal tops behave alike from there on and are merged into the cheapest. The links
between the tops of neighbouring turns form one graph, in which the repair is a path.

The edits are K (keep), R (rerole: make it a user's or an assistant's turn), D (delete)
and I (insert an empty turn). Blank and repeated turns have to go.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REROLE, DELETE, INSERT = 3, 4, 3
#: What a turn that breaks off costs if it isn't deleted.
TRUNCATED = 3

#: Stack tops: nothing yet, a system turn, a user's turn without an answer, a whole pair. Next top by role initial.
_NEXT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
#: The role that may follow each top, but for a first system turn.
_FOLLOWS = ("u", "u", "a", "u")
_ROLES = {"u": "user", "a": "assistant"}
#: Inserts after the last turn that complete the conversation.
_ENDINGS = ("", "II", "I", "")
_LEGAL = {"su", "ua", "au"}
_SPACES = " \t\n\x0b\f\r"
_SUMMARY = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
_COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")


@cache
def _moves(initial: str, fault: str) -> list[tuple[int, int, int, str]]:
    """Each way from top to top over a turn, inserts before it included: from, to, cost and edits."""
    found = []
    for start in range(4):
        top = start
        for inserts in range(3):
            cost, edits = INSERT * inserts, "I" * inserts
            found.append((start, top, cost + DELETE, edits + "D"))
            follows = _FOLLOWS[top]
            if fault not in ("blank", "duplicate"):
                extra = TRUNCATED if fault == "truncated" else 0
                if (top, initial) in _NEXT:
                    found.append((start, _NEXT[top, initial], cost + extra, edits + "K"))
                found.append((start, _NEXT[top, follows], cost + extra + REROLE, edits + "R"))
            top = _NEXT[top, follows]
    return found


#: Every link of the graph, so that a byte can name it.
_LINKS = [(start, "I" * n + edit) for start in range(4) for n in range(3) for edit in "DKR"]
_LINK = {link: i for i, link in enumerate(_LINKS)}


class StackGraph:
    """The merged stacks of one conversation; takes four bytes for each turn."""

    def __init__(self) -> None:
        self._tops = {0: (0, 0)}  # of each top, the lowest cost, and the place of its edits in alphabetic order
        self._links = bytearray()

    def push(self, initial: str, fault: str) -> None:
        best: dict[int, tuple[int, int, str, int]] = {}
        for start, top, cost, edits in _moves(initial, fault):
            if start in self._tops:
                before, place = self._tops[start]
                way = (before + cost, place, edits, start)
                if top not in best or way < best[top]:
                    best[top] = way
        order = sorted(best, key=lambda top: best[top][1:3])
        self._tops = {top: (best[top][0], place) for place, top in enumerate(order)}
        self._links += bytes(_LINK[best[t][3], best[t][2]] if t in best else 0 for t in range(4))

    def cheapest(self) -> tuple[int, str]:
        """The lowest cost of a repair and its edits; of equally cheap ones the first in alphabetic order."""
        cost, _, ending, top = min(
            (cost + INSERT * len(_ENDINGS[top]), place, _ENDINGS[top], top) for top, (cost, place) in self._tops.items()
        )
        edits = [ending]
        for at in range(len(self._links) - 4, -1, -4):
            top, step = _LINKS[self._links[at + top]]
            edits.append(step)
        return cost, "".join(reversed(edits))


def _ordered(turns: DataFrame) -> DataFrame:
    """Turns without NULLs, with the columns they are sorted by: turn (none first), role, text."""
    text = F.coalesce("text", F.lit(""))
    return turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.col("turn").isNotNull().alias("numbered"),
        F.coalesce(F.col("turn").cast("long"), F.lit(0)).alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.substring(text, 1, 40).alias("start"),
        F.xxhash64(text).alias("digest"),
        text.alias("text"),
    )


_ORDER = ("numbered", "turn", "role", "start", "digest")


def _plans(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row for each conversation; its turns follow each other, also across frames."""
    current = None

    def finished() -> list:
        cost, audit = graph.cheapest()
        gaps = last - first + 1 - different if different else 0
        return [current, gaps, faults["blank"], faults["duplicate"], faults["truncated"], illegal, cost, audit]

    for frame in frames:
        out = []
        columns = ("conv_id", "numbered", "turn", "role", "digest", "blank", "truncated")
        for conv, numbered, turn, role, digest, blank, truncated in zip(*(frame[c].tolist() for c in columns), strict=True):
            if conv != current:
                if current is not None:
                    out.append(finished())
                current, graph, seen, before = conv, StackGraph(), set(), None
                faults = {"blank": 0, "duplicate": 0, "truncated": 0, "": 0}
                first = last = different = illegal = 0
            if numbered and not (different and turn == last):
                first = first if different else turn
                last, different = turn, different + 1
            fault = "blank" if blank else "duplicate" if (role, digest) in seen else "truncated" if truncated else ""
            seen.add((role, digest))
            faults[fault] += 1
            initial = role[:1]
            illegal += before is not None and before + initial not in _LEGAL
            before = initial
            graph.push(initial if initial in ("s", "u", "a") else "", fault)
        yield pd.DataFrame(out, columns=["conv_id", *_COUNTS, "audit"])
    if current is not None:
        yield pd.DataFrame([finished()], columns=["conv_id", *_COUNTS, "audit"])


def plan_repairs(turns: DataFrame) -> DataFrame:
    """The cheapest repair of each conversation, from turns with conv_id, turn, role and text.

    Returns conv_id, gaps (numbers missing between its turns), blank, duplicate and
    truncated (turns by their first fault), illegal (neighbouring roles that can't follow
    each other), cost, and audit: the edits' letters in order.

    Turns are taken by their number, those without one first; ties go by role and text.
    NULL roles and texts are empty; turns without conv_id are left out. Texts aren't moved,
    and a conversation takes about a hundred bytes a turn in the task that plans it.
    """
    last = F.substring(F.rtrim(F.col("text"), F.lit(_SPACES)), -1, 1)
    rows = _ordered(turns).select("conv_id", *_ORDER, (last == "").alias("blank"), (~last.isin(".", "!", "?")).alias("truncated"))
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", *_ORDER)
    return rows.mapInPandas(_plans, f"conv_id long, {_SUMMARY}")


def _with_plans(turns: DataFrame) -> DataFrame:
    """All turns in order, each conversation's after a row with its plan."""
    rows = _ordered(turns).select("conv_id", F.lit(True).alias("is_turn"), *_ORDER, "text")
    plans = plan_repairs(turns).withColumn("is_turn", F.lit(False))
    both = plans.unionByName(rows, allowMissingColumns=True).repartition("conv_id")
    wanted = ("conv_id", "is_turn", "role", "text", "audit", *_COUNTS)
    filled: list[Column] = [F.coalesce(c, F.lit(0)).alias(c) if c in _COUNTS else F.col(c) for c in wanted]
    return both.sortWithinPartitions("conv_id", "is_turn", *_ORDER).select(*filled)


def _repaired(frames: Iterator[pd.DataFrame]) -> Iterator[tuple]:
    """For each conversation its plan's row, then edit, role and text of each repaired turn."""
    audit, at, before = "", 0, ""

    def inserts() -> Iterator[tuple]:
        nonlocal at, before
        while audit[at : at + 1] == "I":
            before = "a" if before == "u" else "u"
            at += 1
            yield "I", _ROLES[before], ""

    for frame in frames:
        for row in frame.itertuples(index=False):
            if not row.is_turn:
                yield from inserts()
                audit, at, before = row.audit, 0, ""
                yield (row,)
                continue
            yield from inserts()
            edit, role = audit[at], row.role
            at += 1
            if edit == "R":
                role = _ROLES["a" if before == "u" else "u"]
            if edit != "D":
                before = role[0]
                yield edit, role, row.text
    yield from inserts()


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The repaired conversations: conv_id, turn (from 0), role, text and edit (K, R or I) of every turn.

    See plan_repairs for how turns are read and what each repair costs. A conversation of
    which nothing is left has no rows.
    """

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out, size, conv, turn = [], 0, 0, 0
        columns = ["conv_id", "turn", "role", "text", "edit"]
        for item in _repaired(frames):
            if len(item) == 1:
                conv, turn = item[0].conv_id, 0
                continue
            edit, role, text = item
            out.append((conv, turn, role, text, edit))
            turn, size = turn + 1, size + len(text)
            if size > 1_000_000 or len(out) >= 10_000:
                yield pd.DataFrame(out, columns=columns)
                out, size = [], 0
        yield pd.DataFrame(out, columns=columns)

    return _with_plans(turns).mapInPandas(write, "conv_id long, turn long, role string, text string, edit string")


def repair_digests(turns: DataFrame) -> DataFrame:
    """plan_repairs' rows with repaired_sha256: of the repaired turns as lines "role:text", joined by newlines.

    A digest is worked out while the texts pass by; no conversation is held as a whole.
    """
    import hashlib

    def digest(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = ["conv_id", *_COUNTS, "audit", "repaired_sha256"]
        out, plan, total, started = [], None, None, False
        for item in _repaired(frames):
            if len(item) == 1:
                if plan is not None:
                    out.append((*plan, total.hexdigest()))
                row = item[0]
                plan = (row.conv_id, *(getattr(row, c) for c in _COUNTS), row.audit)
                total, started = hashlib.sha256(), False
                if len(out) >= 10_000:
                    yield pd.DataFrame(out, columns=columns)
                    out = []
                continue
            _, role, text = item
            total.update(("\n" * started + f"{role}:{text}").encode("utf-8", "surrogatepass"))
            started = True
        if plan is not None:
            out.append((*plan, total.hexdigest()))
        yield pd.DataFrame(out, columns=columns)

    return _with_plans(turns).mapInPandas(digest, f"conv_id long, {_SUMMARY}, repaired_sha256 string")

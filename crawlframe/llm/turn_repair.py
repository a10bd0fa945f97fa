"""Repair of damaged conversations at the least cost, by interval parsing.

A conversation is whole when its roles read: nothing, or an optional system turn
and then user and assistant turns in pairs.  The edits are

* keep a turn (0), give it the role user or assistant (1), delete it (2);
* insert an empty user or assistant turn anywhere (5).

Blank turns and repeats of an earlier turn must go; a turn that breaks off costs
5 more unless it goes.  Among the cheapest repairs the one whose edits read
first in ASCII (``D``, ``I``, ``K``, ``R``) is taken.

The grammar is in Chomsky normal form.  ``[p q]`` derives the spans that lead
from role ``p`` to role ``q``; it splits into ``[p r] [r q]`` or is one edited
turn, with insertions closed over beforehand.  Cells hold the least cost and its
audit, and spans are joined bottom-up by length.  A derivation of ``[p q]`` passes
some role at every point of its span, so each span needs one split point, and a
conversation takes joins in proportion to its turns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache, lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlframe.llm.common import stored

START, SYSTEM, USER, ASSISTANT = range(4)
# The role after a turn with this initial; any other order is no conversation.
FOLLOWS = {
    (START, "s"): SYSTEM,
    (START, "u"): USER,
    (SYSTEM, "u"): USER,
    (USER, "a"): ASSISTANT,
    (ASSISTANT, "u"): USER,
}
WHOLE = (START, ASSISTANT)
RENAME, DELETE, INSERT, BROKEN_OFF = 1, 2, 5, 5

WHITE_SPACE = " \t\n\x0b\x0c\r"
# Turns of a conversation whose repair is remembered, and how many are.
REMEMBERED_TURNS, REMEMBERED = 24, 1 << 15

# (from role, to role) -> (cost, audits that may still become the least)
Cells = dict[tuple[int, int], tuple[int, tuple[str, ...]]]


def _offer(cells: Cells, span: tuple[int, int], cost: int, audits: tuple[str, ...]) -> None:
    """Keep the cheapest audits of a span.

    Of two audits the lesser one wins whatever follows, unless it begins the
    other: then both stay, as what follows decides.
    """
    known = cells.get(span)
    if known is None or cost < known[0]:
        known = (cost, ())
    elif cost > known[0]:
        return
    first, *others = sorted({*known[1], *audits})
    kept = [first]
    for audit in others:
        if not audit.startswith(kept[-1]):
            break
        kept.append(audit)
    cells[span] = (cost, tuple(kept))


def join_spans(left: Cells, right: Cells) -> Cells:
    """The cells of two neighbouring spans taken as one."""
    cells: Cells = {}
    for (begin, middle), (cost, heads) in left.items():
        for end in range(4):
            if (middle, end) in right:
                more, tails = right[middle, end]
                _offer(cells, (begin, end), cost + more, tuple(h + t for h in heads for t in tails))
    return cells


@cache
def insertions() -> Cells:
    """What inserted turns alone lead to, closed under more of them."""
    one: Cells = {(role, role): (0, ("",)) for role in range(4)}
    for (before, initial), after in FOLLOWS.items():
        if initial != "s":
            _offer(one, (before, after), INSERT, ("I",))
    closed = one
    while (longer := join_spans(closed, one)) != closed:
        closed = longer
    return closed


@cache
def turn_cells(turn: str) -> Cells:
    """A single turn, edited, with what may be inserted before it.

    ``turn`` is the role's initial and ``-`` (must go), ``~`` (breaks off) or
    ``=`` (sound).
    """
    initial, state = turn[:-1], turn[-1]
    cells: Cells = {(role, role): (DELETE, ("D",)) for role in range(4)}
    if state != "-":
        extra = BROKEN_OFF if state == "~" else 0
        for (before, role), after in FOLLOWS.items():
            if role == initial:
                _offer(cells, (before, after), extra, ("K",))
            if role != "s":
                _offer(cells, (before, after), extra + RENAME, ("R",))
    return join_spans(insertions(), cells)


def _parse(turns: tuple[str, ...]) -> tuple[int, str]:
    spans = [turn_cells(turn) for turn in turns] + [insertions()]
    while len(spans) > 1:
        pairs = [join_spans(a, b) for a, b in zip(spans[::2], spans[1::2], strict=False)]
        spans = pairs + spans[len(pairs) * 2 :]
    return min((cost, audits[0]) for (begin, end), (cost, audits) in spans[0].items() if begin == START and end in WHOLE)


_remembered_parse = lru_cache(REMEMBERED)(_parse)


def cheapest_repair(turns: tuple[str, ...]) -> tuple[int, str]:
    """Cost and audit of the best repair; turns as for :func:`turn_cells`."""
    return _remembered_parse(turns) if len(turns) <= REMEMBERED_TURNS else _parse(turns)


REPORT = (
    "conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string"
)
_LEGAL = {"su", "ua", "au"}


def _report(conv_id: int, rows: list[tuple]) -> dict:
    """What is wrong with one conversation, and its repair."""
    seen, turns, faults = set(), [], {"blank": 0, "duplicate": 0, "truncated": 0}
    for _, initial, last, digest in rows:
        fault = "blank" if not last else "duplicate" if digest in seen else "truncated" if last not in ".!?" else None
        seen.add(digest)
        if fault:
            faults[fault] += 1
        turns.append(initial + {None: "=", "truncated": "~"}.get(fault, "-"))
    numbers = {number for number, *_ in rows if number is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[1] + b[1] not in _LEGAL for a, b in zip(rows, rows[1:], strict=False))
    cost, audit = cheapest_repair(tuple(turns))
    return {"conv_id": conv_id, "gaps": gaps, **faults, "illegal": illegal, "cost": cost, "audit": audit}


def _reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([(c.split()[0], pa.string() if c.endswith("string") else pa.int64()) for c in REPORT.split(", ")])
    current, rows = None, []
    for batch in batches:
        done = []
        for conv_id, *row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if conv_id != current:
                if rows:
                    done.append(_report(current, rows))
                current, rows = conv_id, []
            rows.append(row)
        yield pa.RecordBatch.from_pylist(done, schema)
    if rows:
        yield pa.RecordBatch.from_pylist([_report(current, rows)], schema)


def _clean(turns: DataFrame) -> DataFrame:
    text = [F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")]
    return turns.where("conv_id is not null").select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), *text)


def repair_report(turns: DataFrame) -> DataFrame:
    """Faults and best repair of every conversation in ``conv_id, turn, role, text``.

    Turns go by number, null first, then role and text.  Returns one row per
    conversation:

    * ``gaps``: turn numbers missing between the least and the greatest;
    * ``blank``, ``duplicate``, ``truncated``: turns by their first fault;
    * ``illegal``: neighbours whose roles cannot follow each other;
    * ``cost`` and ``audit``: the repair, one letter for every edit.

    Null roles and texts count as empty, rows without ``conv_id`` take no part,
    and no rows give no rows.  Python sees a digest of every text, not the text.
    """
    ordered = _clean(turns).repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    digest = F.unhex(F.md5(F.concat(F.md5("role"), F.md5("text"))))
    narrow = ordered.select("conv_id", "turn", F.left("role", F.lit(1)), F.right(F.rtrim("text", F.lit(WHITE_SPACE)), F.lit(1)), digest)
    return stored(narrow.mapInArrow(_reports, REPORT), "repair-report")


REPAIRED = "conv_id bigint, position bigint, role string, text string"


def _apply_audits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turns in order, every conversation led by its audit, as repaired turns."""
    audit, at, position, last = "", 0, 0, ""
    for batch in batches:
        out = []

        def add(role: str | None, text: str) -> None:
            nonlocal position, last
            role = ("assistant" if last == "u" else "user") if role is None else role
            out.append((conv_id, position, role, text))
            position, last = position + 1, role[:1]

        def insert() -> None:
            nonlocal at
            while audit[at : at + 1] == "I":
                add(None, "")
                at += 1

        for conv_id, given, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "audit", "role", "text")), strict=True):
            if given is not None:
                audit, at, position, last = given, 0, 0, ""
            else:
                if audit[at] != "D":
                    add(role if audit[at] == "K" else None, text)
                at += 1
            insert()
        columns = list(zip(*out, strict=True)) or [[]] * 4
        types = [pa.int64(), pa.int64(), pa.string(), pa.string()]
        yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["conv_id", "position", "role", "text"])


def repaired_turns(turns: DataFrame, report: DataFrame) -> DataFrame:
    """The turns that a :func:`repair_report` leaves, with those that it inserts.

    Returns ``conv_id, position, role, text``, positions from 0.  The turns of
    one conversation follow each other in one partition, and texts stream
    through its task one batch at a time.
    """
    rows = _clean(turns).withColumn("audit", F.lit(None).cast("string"))
    led = rows.unionByName(report.select("conv_id", "audit"), allowMissingColumns=True)
    ordered = led.repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").desc_nulls_last(), "turn", "role", "text")
    return ordered.mapInArrow(_apply_audits, REPAIRED)


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of every conversation's ``role:text`` lines, from :func:`repaired_turns` as it comes."""

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        for batch in batches:
            ids, values = [], []
            for conv_id, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text")), strict=True):
                line = f"{role}:{text}".encode()
                if conv_id == current:
                    digest.update(b"\n" + line)
                    continue
                if digest:
                    ids.append(current)
                    values.append(digest.hexdigest())
                current, digest = conv_id, hashlib.sha256(line)
            yield pa.record_batch([pa.array(ids, pa.int64()), pa.array(values, pa.string())], ["conv_id", "repaired_sha256"])
        if digest:
            yield pa.record_batch([pa.array([current], pa.int64()), pa.array([digest.hexdigest()])], ["conv_id", "repaired_sha256"])

    return repaired.mapInArrow(digests, "conv_id bigint, repaired_sha256 string")

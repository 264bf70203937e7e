"""Repairs the turn structure of conversations at the least cost.

A sound conversation is an optional system message followed by pairs of user
and assistant messages.  Rows may be kept, given another role, deleted or
preceded by an inserted empty message; each edit has a cost.  The best repair is
a lightest derivation in a weighted hypergraph: an item says that a stretch of
rows takes the conversation from one state to another, and its weight is the
pair (cost, audit), the audit being the initials of its edits.  Joining items
never lowers a weight and keeps their order, so Knuth's agenda can finalise
items from light to heavy and stop at the goal.

Rows are range-partitioned by conversation and turn, so a conversation of any
length is spread over tasks and handled in parts of bounded size.  Only one or
two letters a row are brought together to find the repair of one that has
several parts.
"""

from __future__ import annotations

import hashlib
import heapq
import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumage.llm.tables import written

#: Which roles (by initial) may follow a state, which is the initial of the last message.
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}
COSTS = {"K": 0, "R": 1, "D": 2, "I": 5}
TRUNCATED_COST = 5
BLOCK_ROWS = 64
PART_ROWS, PART_CHARS = 1000, 1 << 20
_SHOWN = re.compile(r"[^\x20\x09-\x0D]").search
_LAST = re.compile(r"[.!?][\x20\x09-\x0D]*\Z").search
_MESSAGE = "struct<role:string,text:string>"

Weight = tuple[int, str]


def lightest(axioms: Iterable[tuple[Weight, tuple]], deduce: Callable, goal: tuple | None = None) -> dict:
    """Final weights of all items that can be derived, or of those no heavier than the goal.

    ``deduce(item, final)`` gives the items that follow from ``item`` and those finalised before.
    """
    agenda, final = list(axioms), {}
    heapq.heapify(agenda)
    while agenda:
        weight, item = heapq.heappop(agenda)
        if item in final:
            continue
        final[item] = weight
        if item == goal:
            break
        for found in deduce(item, final):
            if found[1] not in final:
                heapq.heappush(agenda, found)
    return final


@lru_cache(maxsize=100_000)
def _block_repairs(initials: str, faults: str) -> dict[tuple[str, str], Weight]:
    """The lightest repair of some rows for each pair of states before and after them."""
    def deduce(item: tuple, final: dict) -> Iterator[tuple[Weight, tuple]]:
        at, start, state = item
        cost, audit = final[item]
        new = FOLLOWS[state][-1]
        yield (cost + COSTS["I"], audit + "I"), (at, start, new)
        if at == len(initials):
            return
        yield (cost + COSTS["D"], audit + "D"), (at + 1, start, state)
        if faults[at] not in "bd":
            cost += TRUNCATED_COST * (faults[at] == "t")
            yield (cost + COSTS["R"], audit + "R"), (at + 1, start, new)
            if initials[at] in FOLLOWS[state]:
                yield (cost + COSTS["K"], audit + "K"), (at + 1, start, initials[at])

    final = lightest([((0, ""), (0, state, state)) for state in FOLLOWS], deduce)
    return {(start, end): weight for (at, start, end), weight in final.items() if at == len(initials)}


def _halves(low: int, high: int) -> Iterator[tuple[tuple[int, int], tuple[int, int], tuple[int, int]]]:
    """Every span of more than one block with its two halves."""
    if high - low > 1:
        middle = (low + high) // 2
        yield (low, high), (low, middle), (middle, high)
        yield from _halves(low, middle)
        yield from _halves(middle, high)


def lightest_repair(initials: str, faults: str) -> Weight:
    """Cost and audit of the best repair of a conversation.

    ``initials`` has a letter per row (``s``, ``u``, ``a``, or ``o`` for any other role), ``faults`` one of
    ``b`` (blank), ``d`` (duplicate), ``t`` (truncated) and ``.`` (none).
    """
    cuts = range(0, max(len(initials), 1), BLOCK_ROWS)
    whole = (0, len(cuts))
    goal = (whole, "", "sound")
    above = {half: (span, left, right) for span, left, right in _halves(*whole) for half in (left, right)}

    def deduce(item: tuple, final: dict) -> Iterator[tuple[Weight, tuple]]:
        span, start, end = item
        cost, audit = final[item]
        if span == whole:
            if start == "" and end in ("", "a"):
                yield (cost, audit), goal
            return
        parent, left, right = above[span]
        for state in FOLLOWS:
            if span == left and (other := final.get((right, end, state))):
                yield (cost + other[0], audit + other[1]), (parent, start, state)
            elif span == right and (other := final.get((left, state, start))):
                yield (cost + other[0], other[1] + audit), (parent, state, end)

    axioms = [(weight, ((k, k + 1), *states)) for k, at in enumerate(cuts) for states, weight in
              _block_repairs(initials[at:at + BLOCK_ROWS], faults[at:at + BLOCK_ROWS]).items()]
    return lightest(axioms, deduce, goal)[goal]


def _initial(role: str) -> str:
    return role[0] if role and role[0] in "sua" else "o"


def _fault(text: str) -> str:
    return "b" if not _SHOWN(text) else "." if _LAST(text) else "t"


def _cut(batches: Iterator[pa.RecordBatch], part_rows: int) -> Iterator[dict]:
    """Parts of consecutive rows of one conversation; ``whole`` if no other part can exist."""
    number, rows, chars, inside = TaskContext.get().partitionId() << 32, [], 0, True

    def part(whole: bool) -> dict:
        turns, roles, texts = (list(column) for column in zip(*[row[1:] for row in rows]))
        return {"conv_id": rows[0][0], "part": number, "whole": whole, "turns": turns, "roles": roles, "texts": texts,
                "initials": "".join(map(_initial, roles)), "faults": "".join(map(_fault, texts))}

    for batch in batches:
        for at in range(0, batch.num_rows, PART_ROWS):
            for row in zip(*[column.to_pylist() for column in batch.slice(at, PART_ROWS).columns]):
                other = rows and row[0] != rows[0][0]
                if other or len(rows) >= part_rows or chars >= PART_CHARS:
                    yield part(bool(other) and not inside)
                    # A conversation at the border of a task, or cut here, goes on elsewhere.
                    number, rows, chars, inside = number + 1, [], 0, not other
                rows.append(row)
                chars += len(row[3])
    if rows:
        yield part(False)


def _mend(part: dict, audit: str, state: str = "", last: str = "", last_turn: int | None = None) -> dict:
    """The repaired messages of a part and counts that add up over a conversation's parts."""
    messages, at, cost = [], 0, 0
    initials, faults = part["initials"], part["faults"]
    for edit in audit:
        cost += COSTS[edit]
        if edit != "D":
            state = initials[at] if edit == "K" else FOLLOWS[state][-1]
            messages.append({"role": part["roles"][at] if edit == "K" else ROLES[state],
                             "text": "" if edit == "I" else part["texts"][at]})
            cost += TRUNCATED_COST * (edit != "I" and faults[at] == "t")
        at += edit != "I"
    turns = {turn for turn in part["turns"] if turn is not None}
    pairs = zip(last + initials, (last + initials)[1:])
    return {"conv_id": part["conv_id"], "part": part["part"], "whole": part["whole"],
            "first_turn": min(turns, default=None), "last_turn": max(turns, default=None),
            "n_turns": len(turns - {last_turn}), "blank": faults.count("b"), "duplicate": faults.count("d"),
            "truncated": faults.count("t"), "illegal": sum(a + b not in ("su", "ua", "au") for a, b in pairs),
            "cost": cost, "audit": audit, "messages": messages}


def _repeats_marked(part: dict) -> str:
    """The faults of a whole conversation with its duplicates."""
    seen, marks = set(), []
    for message, fault in zip(zip(part["roles"], part["texts"]), part["faults"]):
        marks.append("d" if fault != "b" and message in seen else fault)
        seen.add(message)
    return "".join(marks)


_PART = {"conv_id": "bigint", "part": "bigint", "whole": "boolean", "turns": "array<bigint>", "roles": "array<string>",
         "texts": "array<string>", "initials": "string", "faults": "string"}
_PLAN = {"conv_id": "bigint", "part": "bigint", "faults": "string", "audit": "string", "state": "string",
         "last": "string", "before": "bigint"}
_MENDED = {"conv_id": "bigint", "part": "bigint", "whole": "boolean", "first_turn": "bigint", "last_turn": "bigint",
           "n_turns": "bigint", "blank": "bigint", "duplicate": "bigint", "truncated": "bigint", "illegal": "bigint",
           "cost": "bigint", "audit": "string", "messages": f"array<{_MESSAGE}>"}
_SUMMARY = {"conv_id": "bigint", "gaps": "bigint", **{name: "bigint" for name in
            ("blank", "duplicate", "truncated", "illegal", "cost")}, "audit": "string", "repaired_sha256": "string"}


def _map_rows(df: DataFrame, function: Callable[[Iterator], Iterator[dict]], columns: dict[str, str],
              arrow: bool = False) -> DataFrame:
    """Apply ``function`` to the rows of each task, as dicts or as Arrow batches, and return its dicts as rows."""
    from pyspark.sql.pandas.types import to_arrow_schema

    spark_schema = df.sparkSession.createDataFrame([], ", ".join(f"{n} {t}" for n, t in columns.items())).schema
    schema = to_arrow_schema(spark_schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = batches if arrow else (
            row for batch in batches for at in range(0, batch.num_rows, 16) for row in batch.slice(at, 16).to_pylist())
        ready, size = [], 0
        for row in function(rows):
            ready.append(row)
            size += len(row.get("texts") or row.get("messages") or "1")
            if size >= PART_ROWS:
                yield pa.RecordBatch.from_pylist(ready, schema)
                ready, size = [], 0
        if ready:
            yield pa.RecordBatch.from_pylist(ready, schema)

    return df.mapInArrow(run, spark_schema)


def _plans(conversations: Iterator[dict]) -> Iterator[dict]:
    """Share the best repair of each conversation out to its parts."""
    for conversation in conversations:
        parts = conversation["parts"]
        _, audit = lightest_repair(*("".join(part[name] for part in parts) for name in ("initials", "faults")))
        at, state, last, before = 0, "", "", None
        for k, part in enumerate(parts):
            end, left = at, len(part["initials"])
            while left:
                left -= audit[end] != "I"
                end += 1
            end = len(audit) if k == len(parts) - 1 else end
            yield {"conv_id": conversation["conv_id"], "part": part["part"], "faults": part["faults"],
                   "audit": audit[at:end], "state": state, "last": last, "before": before}
            row = 0
            for edit in audit[at:end]:
                if edit != "D":
                    state = part["initials"][row] if edit == "K" else FOLLOWS[state][-1]
                row += edit != "I"
            at, last = end, part["initials"][-1]
            before = part["last_turn"] if part["last_turn"] is not None else before


def _mend_split(parts: DataFrame) -> DataFrame:
    """Repair conversations that have several parts."""
    keys = F.transform(F.arrays_zip("roles", "texts"), lambda m: F.sha2(
        F.concat_ws(":", F.length(m["roles"]), m["roles"], m["texts"]), 256))
    first = (parts.select("conv_id", "part", F.posexplode(keys).alias("at", "key"))
             .groupBy("conv_id", "key").agg(F.min(F.struct("part", "at")).alias("first"))
             .groupBy("conv_id", F.col("first.part").alias("part")).agg(F.collect_set("first.at").alias("new")))
    marks = F.transform(F.split("faults", ""), lambda fault, at: F.when(
        (fault != "b") & ~F.coalesce(F.array_contains("new", at), F.lit(False)), "d").otherwise(fault))
    letters = parts.select("conv_id", "part", "initials", "faults", F.array_max("turns").alias("last_turn")).join(
        first, ["conv_id", "part"], "left").withColumn("faults", F.array_join(marks, ""))
    together = letters.groupBy("conv_id").agg(F.sort_array(F.collect_list(
        F.struct("part", "initials", "faults", "last_turn"))).alias("parts"))
    plans = _map_rows(together, _plans, _PLAN).withColumnRenamed("faults", "marks")

    def mend(rows: Iterator[dict]) -> Iterator[dict]:
        for row in rows:
            yield _mend({**row, "faults": row["marks"]}, row["audit"], row["state"], row["last"], row["before"])

    return _map_rows(parts.join(plans, ["conv_id", "part"]), mend, _MENDED)


def repair_conversations(rows: DataFrame, part_rows: int = PART_ROWS) -> DataFrame:
    """Repaired conversations from rows ``conv_id, turn, role, text``, in parts of bounded size.

    A conversation is one row (``whole``) or several in the order of ``part``, with its repaired ``messages``,
    the ``audit`` of edits and counts that add up over the parts.  Rows are taken by turn (null first), role and
    text; a null role or text counts as one space; rows without a ``conv_id`` belong to no conversation.
    """
    rows = rows.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.coalesce("role", F.lit(" ")).alias("role"),
        F.coalesce("text", F.lit(" ")).alias("text"))
    # The last key spreads even rows that are equal in everything else.
    keys = ["conv_id", "turn", "role", F.substring("text", 1, 32), F.monotonically_increasing_id()]
    dealt = rows.repartitionByRange(*keys).sortWithinPartitions("conv_id", "turn", "role", "text")
    parts = written(_map_rows(dealt, lambda b: _cut(b, part_rows), _PART, arrow=True), "conversation-parts")

    def mend(whole: Iterator[dict]) -> Iterator[dict]:
        for part in whole:
            part["faults"] = _repeats_marked(part)
            yield _mend(part, lightest_repair(part["initials"], part["faults"])[1])

    return _map_rows(parts.where("whole"), mend, _MENDED).unionByName(_mend_split(parts.where("NOT whole")))


def _summaries(parts: Iterator[dict]) -> Iterator[dict]:
    """Add up consecutive parts of one conversation, hashing its messages as they come."""
    now: dict = {}

    def done() -> dict:
        span = 0 if now["first_turn"] is None else now["last_turn"] - now["first_turn"] + 1
        return {**{name: now[name] for name in _SUMMARY if name in now}, "gaps": span - now["n_turns"],
                "audit": "".join(now["audits"]), "repaired_sha256": now["sha"].hexdigest()}

    for part in parts:
        if part["conv_id"] != now.get("conv_id"):
            if now:
                yield done()
            now = {**part, "audits": [], "sha": hashlib.sha256(), "empty": True}
        else:
            for name in ("n_turns", "blank", "duplicate", "truncated", "illegal", "cost"):
                now[name] += part[name]
            now["first_turn"] = part["first_turn"] if now["first_turn"] is None else now["first_turn"]
            now["last_turn"] = now["last_turn"] if part["last_turn"] is None else part["last_turn"]
        now["audits"].append(part["audit"])
        for message in part["messages"]:
            line = f"{message['role']}:{message['text']}"
            now["sha"].update((line if now["empty"] else "\n" + line).encode())
            now["empty"] = False
    if now:
        yield done()


def summarize_repairs(repaired: DataFrame, conv_ids: DataFrame | None = None) -> DataFrame:
    """One row per conversation: faults found, cost and audit of its repair, digest of the repaired text.

    ``conv_ids`` names conversations that must appear even if they have no rows: with zeros, an empty audit
    and the digest of the empty text.
    """
    split = repaired.where("NOT whole").repartition("conv_id").sortWithinPartitions("conv_id", "part")
    found = _map_rows(repaired.where("whole"), _summaries, _SUMMARY).unionByName(_map_rows(split, _summaries, _SUMMARY))
    if conv_ids is None:
        return found
    ids = conv_ids.where(F.col("conv_id").isNotNull()).select(F.col("conv_id").cast("long")).distinct()
    empty = {name: 0 for name, kind in _SUMMARY.items() if kind == "bigint" and name != "conv_id"}
    return ids.join(found, "conv_id", "left").fillna(
        {**empty, "audit": "", "repaired_sha256": hashlib.sha256().hexdigest()})

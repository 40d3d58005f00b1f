"""Repair of conversation structure with the cheapest edits.

A sound conversation is empty or runs (system) user assistant user assistant ...
The edits are found by iterative-deepening A*: a depth-first search tries edits
in ASCII order under a cost bound that rises by one, and a table of failed
states keeps it from searching the same rest twice. The first path that ends
well is the cheapest, and of equally cheap ones the least in ASCII order.

Messages are sorted over all partitions, so a conversation of any length is
spread over several. Each partition tells what its first and last conversation
would cost from every role before to every role after it; these few figures
settle how the pieces of a long conversation fit together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from ..sources.joins import join_groups
from ..sources.warehouse import materialize
from .text import column

ROWS_AT_ONCE = 32
# Which role may follow: "^" stands for the start, letters for roles.
FOLLOWS = {"^": "su", "s": "u", "u": "a", "a": "u"}
NAMES = {"s": "system", "u": "user", "a": "assistant"}
DELETE, INSERT, RENAME, CUT_SHORT = 3, 2, 2, 1
# What closes a conversation that ends in this state: an unanswered user needs an answer, a system message an exchange.
CLOSING = {"^": "", "s": "II", "u": "I", "a": ""}
AT_END = {state: INSERT * len(edits) for state, edits in CLOSING.items()}
LEGAL = ("su", "ua", "au")

BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
EDITED = pa.schema([
    ("part", pa.int32()), ("place", pa.int64()), ("times", pa.int64()), ("turn", pa.int64()), ("edit", pa.string()),
    ("fault", pa.string()), ("illegal", pa.int64()), ("cost", pa.int64()), ("role", pa.string()),
])
WAYS = pa.list_(pa.struct([("start", pa.string()), ("goal", pa.string()), ("cost", pa.int64()), ("rank", pa.int64())]))
PIECE_WAYS = "part long, conversation string, initial string, ways array<struct<start: string, goal: string, cost: long, rank: long>>"


def edits_here(row: str, state: str) -> Iterator[tuple[str, int, int, str]]:
    """(edit, cost, rows passed, next state) in ASCII order. ``row`` is the initial of its role, a capital if cut short."""
    follow = "a" if state == "u" else "u"
    short = CUT_SHORT if row.isupper() else 0
    if row:
        yield "D", DELETE, 1, state
    yield "I", INSERT, 0, follow
    if row and row.lower() in FOLLOWS[state]:
        yield "K", short, 1, row.lower()
    if row:
        yield "R", RENAME + short, 1, follow


@lru_cache(maxsize=100_000)
def cheapest_edits(rows: str, start: str = "^", goal: str | None = None) -> tuple[int, str] | None:
    """(cost, edits) from state ``start`` over all rows: to a sound end, or to ``goal`` with no insert after the last row."""
    if goal == "^" != start or goal == "s" != start and not (start == "^" and "s" in rows.lower()):
        return None
    if goal and not rows:
        return (0, "") if goal == start else None
    least = [0]
    for row in reversed(rows):
        least.append(least[-1] + (CUT_SHORT if row.isupper() else 0) + (0 if row.lower() in NAMES else RENAME))
    least.reverse()
    failed: dict[tuple[int, str], int] = {}
    path: list[str] = []

    def search(at: int, state: str, left: int) -> bool:
        if at == len(rows) and (state == goal if goal else state in "^a"):
            return True
        if at == len(rows) and goal or least[at] > left or failed.get((at, state), -1) >= left:
            return False
        for edit, cost, passed, follow in edits_here(rows[at : at + 1], state):
            if cost <= left and search(at + passed, follow, left - cost):
                path.append(edit)
                return True
        failed[at, state] = left
        return False

    bound = least[0]
    while not search(0, start, bound):
        bound += 1
    return bound, "".join(reversed(path))


def edits_between(rows: str, start: str, after: dict[str, int]) -> tuple[int, str, str]:
    """(cost, edits, last state) for rows of any number, given what the rest costs from each state."""
    pieces = [rows[i : i + ROWS_AT_ONCE] for i in range(0, len(rows), ROWS_AT_ONCE)]
    rest = [after]
    for piece in reversed(pieces):
        ways = {s: [way[0] + cost for goal, cost in rest[-1].items() if (way := cheapest_edits(piece, s, goal))] for s in FOLLOWS}
        rest.append({s: min(costs) for s, costs in ways.items() if costs})
    total, state, edits = rest.pop().get(start, 0), start, []
    for piece, later in zip(pieces, reversed(rest)):
        # No list of edits begins another, so the least piece by piece is the least of all.
        ways = [(way[0] + cost, way[1], goal) for goal, cost in later.items() if (way := cheapest_edits(piece, state, goal))]
        _, chosen, state = min(ways)
        edits.append(chosen)
    return total - after[state], "".join(edits), state


def _conversations(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each conversation in this partition."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        start = 0
        for i, name in enumerate(batch.column("conversation").to_pylist()):
            if name != last and (held or i > start):
                yield pa.Table.from_batches([*held, batch.slice(start, i - start)])
                held, start = [], i
            last = name
        held.append(batch.slice(start))
    if held and (rows := pa.Table.from_batches(held)).num_rows:
        yield rows


def _open_rows(rows: pa.Table) -> list[str]:
    """What the search sees of each row: nothing if it must go, else the initial of its role."""
    return [
        "" if fault in (BLANK, DUPLICATE) else (initial if initial in NAMES else "o").upper() if fault == TRUNCATED
        else initial if initial in NAMES else "o"
        for initial, fault in zip(rows.column("initial").to_pylist(), rows.column("fault").to_pylist())
    ]


def _piece_ways(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What the first and the last conversation of a partition cost from each state to each other, least edits first."""
    first = last = None
    for last in _conversations(batches):
        first = first or last
    for rows in [] if first is None else [first] if first is last else [first, last]:
        codes, ways = "".join(_open_rows(rows)), []
        for start in FOLLOWS:
            found = []
            for goal in FOLLOWS:
                if goal == start or codes and cheapest_edits("s" if "s" in codes.lower() else "o", start, goal):
                    cost, edits, _ = edits_between(codes, start, {goal: 0})
                    found.append((edits, goal, cost))
            ways += [{"start": start, "goal": goal, "cost": cost, "rank": rank} for rank, (_, goal, cost) in enumerate(sorted(found))]
        piece = {"part": [rows["part"][0].as_py()], "conversation": [repr(rows["conversation"][0].as_py())]}
        yield pa.RecordBatch.from_pydict(piece | {"initial": [rows["initial"][-1].as_py()], "ways": pa.array([ways], WAYS)})


def _joints(pieces: list) -> dict[tuple[int, str], tuple[str, str, dict[str, int], bool]]:
    """For each piece of a conversation that spans partitions: initial and state before it, costs after it, and if it is the last."""
    spans: dict[str, list] = {}
    for piece in sorted(pieces, key=lambda piece: piece["part"]):
        spans.setdefault(piece["conversation"], []).append(piece)
    joints = {}
    for name, pieces in spans.items():
        after = [AT_END]
        for piece in reversed(pieces[1:]):
            costs: dict[str, int] = {}
            for way in piece["ways"]:
                if way["goal"] in after[-1]:
                    cost = way["cost"] + after[-1][way["goal"]]
                    costs[way["start"]] = min(cost, costs.get(way["start"], cost))
            after.append(costs)
        initial, state = "", "^"
        for number, (piece, later) in enumerate(zip(pieces, reversed(after)), 1):
            joints[piece["part"], name] = (initial, state, later, number == len(pieces))
            ways = [w for w in piece["ways"] if w["start"] == state and w["goal"] in later]
            state = min(ways, key=lambda w: (w["cost"] + later[w["goal"]], w["rank"]))["goal"]
            initial = piece["initial"]
    return joints


def _applied(rows: pa.Table, before: str, state: str, after: dict[str, int], closes: bool) -> tuple[list[dict], list[int | None]]:
    """The edited messages of a piece of a conversation, and the row that each takes its text from."""
    codes = _open_rows(rows)
    searched = "".join(codes)
    if state == "^" and closes and len(searched) <= ROWS_AT_ONCE:
        edits = iter(cheapest_edits(searched)[1])
    else:
        _, found, end = edits_between(searched, state, after)
        edits = iter(found + CLOSING[end] * closes)
    out: list[dict] = []
    sources: list[int | None] = []

    def add(edit: str, source: int | None = None, **values) -> None:
        out.append({"place": len(out), "times": 1, "edit": edit, "illegal": 0} | values)
        sources.append(source)

    def next_edit() -> str:
        """The next edit of an existing message, after any inserted ones."""
        nonlocal state
        for edit in edits:
            if edit in "IR":
                state = "a" if state == "u" else "u"
            if edit != "I":
                return edit
            add("I", cost=INSERT, role=NAMES[state])
        return ""

    columns = (rows.column(name).to_pylist() for name in ("turn", "role", "initial", "fault", "copies"))
    for row, (code, turn, role, initial, fault, copies) in enumerate(zip(codes, *columns)):
        edit = next_edit() if code else "D"
        values = {"turn": turn, "fault": fault, "illegal": int(bool(before) and before + initial not in LEGAL)}
        if edit == "D":
            add("D", cost=DELETE, **values)
        else:
            state = code.lower() if edit == "K" else state
            cost = (CUT_SHORT if fault == TRUNCATED else 0) + (RENAME if edit == "R" else 0)
            add(edit, row, cost=cost, role=NAMES[state] if edit == "R" else role, **values)
        before = initial
        if more := copies - 1:
            fault = BLANK if fault == BLANK else DUPLICATE
            add("D", times=more, cost=DELETE * more, turn=turn, fault=fault, illegal=more)
    next_edit()
    return out, sources


def _edited(batches: Iterable[pa.RecordBatch], joints: dict) -> Iterator[pa.RecordBatch]:
    for rows in _conversations(batches):
        part, name = rows["part"][0].as_py(), rows["conversation"][0]
        out, sources = _applied(rows, *joints.get((part, repr(name.as_py())), ("", "^", AT_END, True)))
        table = pa.Table.from_pylist([row | {"part": part} for row in out], EDITED)
        texts = rows["text"].combine_chunks().take(pa.array(sources, pa.int64()))
        inserted = pa.array(["" if row["edit"] == "I" else None for row in out], texts.type)
        names = pa.repeat(name, len(out))
        yield from table.append_column("text", pc.coalesce(texts, inserted)).add_column(0, "conversation", names).to_batches()


def repaired_messages(
    table: DataFrame, id_column: str = "conv_id", turn_column: str = "turn", role_column: str = "role", text_column: str = "text"
) -> DataFrame:
    """Every message with its fault and the edit it gets, and the inserted ones, ordered by (part, place) in a conversation.

    ``edit`` is K (keep), R (rename to user or assistant), D (delete) or I
    (insert an empty message); ``role`` and ``text`` are those after the edit,
    null if deleted. A message is at fault if it is blank, repeats an earlier
    role and text, or is cut short, that is its last visible character is none of
    ``.!?``; blank and repeated ones must go. ``illegal`` counts the steps from the
    message before that no sound conversation has. Further copies of a row
    stand in one row with ``times``.

    Messages are taken by turn, nulls first, then by role and text. Null text is
    blank, and a null or empty role is an unknown one. Messages with a null
    conversation id are one conversation. An empty table gives no rows; other
    columns are not read.
    """
    wanted = table.select(
        column(id_column).alias("conversation"),
        column(turn_column).cast("long").alias("turn"),
        F.coalesce(column(role_column), F.lit(" ")).alias("role"),
        F.coalesce(column(text_column), F.lit(" ")).alias("text"),
    )
    rows = wanted.groupBy(*wanted.columns).agg(F.count(F.lit(1)).alias("copies"))
    rows = rows.withColumns({"same": F.xxhash64("conversation", "role", "text"), "as_well": F.hash("text", "role", "conversation")})
    place = F.struct(F.col("turn").isNotNull(), "turn")
    earliest = rows.groupBy("same", "as_well").agg(F.min(place).alias("earliest"))
    spoken = F.regexp_replace("text", r"[\x20\x09-\x0D]+$", "")
    fault: Column = (
        F.when(spoken == "", BLANK).when(place != F.col("earliest"), DUPLICATE).when(~F.substring(spoken, -1, 1).isin(".", "!", "?"), TRUNCATED)
    )
    marked = join_groups(rows, earliest, ["same", "as_well"]).select(
        *wanted.columns, "copies", fault.alias("fault"), F.rpad(F.substring("role", 1, 1), 1, " ").alias("initial")
    )
    # Cuts between partitions may fall within a conversation; the start of a text is enough to tell where.
    ordered = materialize(
        marked.repartitionByRange("conversation", "turn", "role", F.substring("text", 1, 32))
        .sortWithinPartitions("conversation", "turn", "role", "text")
        .withColumn("part", F.spark_partition_id())
    )
    joints = _joints(ordered.drop("text").mapInArrow(_piece_ways, PIECE_WAYS).collect())
    kinds = {"int32": "int", "int64": "long", "string": "string"}
    columns = ", ".join(f"{f.name} {kinds[str(f.type)]}" for f in EDITED)
    schema = StructType([StructField("conversation", ordered.schema["conversation"].dataType), *StructType.fromDDL(f"{columns}, text string")])
    return ordered.mapInArrow(lambda batches: _edited(batches, joints), schema).withColumnRenamed("conversation", id_column)


def conversation_report(messages: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """Faults, missing turns, illegal steps and cost of the repair for each conversation of ``repaired_messages``."""
    turns = F.max("turn") - F.min("turn") + 1 - F.countDistinct("turn")
    faults = (F.sum(F.when(F.col("fault") == kind, F.col("times")).otherwise(0)).alias(kind) for kind in (BLANK, DUPLICATE, TRUNCATED))
    return messages.groupBy(column(id_column)).agg(
        F.coalesce(turns, F.lit(0)).alias("gaps"), *faults, F.sum("illegal").alias("illegal"), F.sum("cost").alias("cost")
    )


def repair_digests(messages: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """(id, audit, repaired_sha256): all edits in order, and the digest of the repaired ``role:text`` lines.

    A digest reads its conversation in order, so the rows stream through one
    task per conversation and are never held together.
    """

    def digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def closed() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([name], kind), pa.array(["".join(audit)]), pa.array([digest.hexdigest()])], ["name", "audit", "repaired_sha256"]
            )

        name, audit, digest, kind, begun = None, [], hashlib.sha256(), None, False
        for batch in batches:
            kind = batch.column("name").type
            for row in batch.to_pylist():
                if begun and row["name"] != name:
                    yield closed()
                    audit, digest, begun = [], hashlib.sha256(), False
                if not begun:
                    name, begun, line = row["name"], True, ""
                audit.append(row["edit"] * row["times"])
                if row["edit"] != "D":
                    digest.update(f"{line}{row['role']}:{row['text']}".encode())
                    line = "\n"
        if begun:
            yield closed()

    rows = messages.select(column(id_column).alias("name"), "part", "place", "times", "edit", "role", "text")
    schema = StructType([rows.schema["name"], *StructType.fromDDL("audit string, repaired_sha256 string")])
    ordered = rows.repartition("name").sortWithinPartitions("name", "part", "place")
    return ordered.mapInArrow(digests, schema).withColumnRenamed("name", id_column)

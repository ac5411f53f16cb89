"""Repair of broken conversations by the cheapest edits.

A conversation should be an optional system turn and then question and answer in
turn, the last word being the assistant's.  Its edits form a lattice: one side is
the place in the conversation, the other what may come next.  Keeping, deleting,
re-labelling and inserting turns are its edges.  The cheapest way through is
found by Dijkstra's method from both ends at once: two heaps grow until they
meet, all crossings of equal cost are finished, and the least audit among them is
taken.

No task holds a whole conversation.  Turns are sorted across the cluster and cut
into blocks; each block is solved for every state that it may be entered and left
in, and the blocks of a conversation are joined by these few costs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from perfledger.llm import texts

BLOCK_BITS = 10  # up to 1,024 turns in a block
SEEN_BLOCKS = 4096

KEEP, RELABEL, DELETE, INSERT = "KRDI"
RELABEL_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 1, 2, 5, 5

#: What was said last: nothing yet, the system's turn, the user's, the assistant's.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
_ENDS = (NOTHING, ASSISTANT)
_FOLLOWS = {"s": {NOTHING: SYSTEM}, "u": {NOTHING: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
_NEXT = {NOTHING: "u", SYSTEM: "u", USER: "a", ASSISTANT: "u"}
_WAYS = pa.list_(pa.struct([("entry", pa.int32()), ("exit", pa.int32()), ("cost", pa.int64()), ("rank", pa.int32()), ("audit", pa.string())]))


def _steps(codes: str, at: int, state: int, inserts_last: bool) -> Iterator[tuple[int, str, int, int]]:
    """The edges out of a node: cost, letter, next place and state."""
    role = _NEXT[state]
    if at < len(codes) or inserts_last:
        yield INSERT_COST, INSERT, at, _FOLLOWS[role][state]
    if at < len(codes):
        code = codes[at]
        yield DELETE_COST, DELETE, at + 1, state
        if code != "x":
            extra = TRUNCATED_COST if code in "SUA_" else 0
            follows = _FOLLOWS.get(code.lower(), {})
            if state in follows:
                yield extra, KEEP, at + 1, follows[state]
            if code.lower() != role:
                yield extra + RELABEL_COST, RELABEL, at + 1, _FOLLOWS[role][state]


@lru_cache(SEEN_BLOCKS)
def cheapest_edits(codes: str, entry: int = NOTHING, exits: tuple[int, ...] = _ENDS, inserts_last: bool = True) -> tuple[int, str] | None:
    """The least cost and, of the audits with that cost, the least one; None if no exit can be reached.

    ``codes`` has a letter for each turn: s, u or a for its role and ``-`` for any
    other, S, U, A or ``_`` if it breaks off, and x if it has to go.
    """
    back: dict[tuple[int, int], list[tuple[int, str, int, int]]] = {}
    for at in range(len(codes) + 1):
        for state in range(4):
            for cost, letter, *node in _steps(codes, at, state, inserts_last):
                back.setdefault(tuple(node), []).append((cost, letter, at, state))
    # Within one cost, nodes come in the order of their places, so a label is final when its node is taken.
    labels = [{(0, entry): (0, "")}, {(len(codes), e): (0, "") for e in exits}]
    heaps = [[(0, 0, entry)], [(0, 0, e) for e in exits]]
    done: list[set[tuple[int, int]]] = [set(), set()]
    best = None
    while heaps[0] and heaps[1] and (best is None or heaps[0][0][0] + heaps[1][0][0] <= best[0]):
        side = int(heaps[1][0][0] < heaps[0][0][0])
        cost, depth, state = heappop(heaps[side])
        node = (len(codes) - depth if side else depth, state)
        if node in done[side]:
            continue
        done[side].add(node)
        audit = labels[side][node][1]
        if node in labels[1 - side]:
            best = _crossing(labels, node, best)
        for more, letter, *target in back.get(node, ()) if side else _steps(codes, *node, inserts_last):
            target, found = tuple(target), (cost + more, letter + audit if side else audit + letter)
            if target not in labels[side] or found < labels[side][target]:
                labels[side][target] = found
                heappush(heaps[side], (found[0], len(codes) - target[0] if side else target[0], target[1]))
                if target in labels[1 - side]:
                    best = _crossing(labels, target, best)
    return best


def _crossing(labels: list[dict], node: tuple[int, int], best: tuple[int, str] | None) -> tuple[int, str]:
    (before, head), (after, tail) = labels[0][node], labels[1][node]
    found = (before + after, head + tail)
    return found if best is None or found < best else best


def _blocks(turns: DataFrame) -> DataFrame:
    """Runs of turns of one conversation as strings with a letter for each turn, and what they hold."""
    spoken = F.rtrim("text", F.lit(" \t\n\v\f\r"))
    initial = F.when(F.substring("role", 1, 1).isin("s", "u", "a"), F.substring("role", 1, 1)).otherwise("-")
    first_said = turns.groupBy("conv_id", "role", "text").agg(F.min("seq").alias("seq")).select("seq", F.lit(True).alias("new"))
    rows = turns.select("seq", "conv_id", "turn", initial.alias("initial"), (spoken == "").alias("blank"), F.right(spoken, F.lit(1)).isin(*".!?").alias("ended")).join(first_said, "seq", "left")
    again = ~F.col("blank") & F.col("new").isNull()
    cut_off = ~F.col("blank") & ~again & ~F.col("ended")
    code = F.when(F.col("blank") | again, "x").when(cut_off, F.translate("initial", "sua-", "SUA_")).otherwise(F.col("initial"))
    grouped = rows.groupBy("conv_id", F.shiftright("seq", BLOCK_BITS).alias("block")).agg(
        F.min("seq").alias("start"),
        F.array_sort(F.collect_list(F.struct("seq", "initial", code.alias("code")))).alias("turns"),
        F.array_compact(F.collect_set("turn")).alias("numbers"),
        F.count_if("blank").alias("blank"),
        F.count_if(again).alias("duplicate"),
        F.count_if(cut_off).alias("truncated"),
    )
    strings = grouped.select(
        "conv_id", "start", "blank", "duplicate", "truncated",
        F.array_join("turns.initial", "").alias("initials"),
        F.array_join("turns.code", "").alias("codes"),
        F.array_min("numbers").alias("low"),
        F.array_max("numbers").alias("high"),
        F.size("numbers").alias("distinct"),
    )
    order = Window.partitionBy("conv_id").orderBy("start")
    joined = F.concat(F.coalesce(F.right(F.lag("initials").over(order), F.lit(1)), F.lit("")), F.col("initials"))
    legal = sum((F.length("joined") - F.length(F.replace("joined", F.lit(pair), F.lit("")))) / 2 for pair in ("su", "ua", "au"))
    return strings.withColumns(
        {
            "joined": joined,
            "first": F.lag("start").over(order).isNull(),
            "last": F.lead("start").over(order).isNull(),
            "distinct": F.col("distinct") - F.coalesce((F.lag("high").over(order) == F.col("low")).cast("int"), F.lit(0)),
        }
    ).withColumn("illegal", (F.length("joined") - 1 - legal).cast("long")).drop("joined", "initials")


def _solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds the cheapest edits of each block for every state that it may be entered and left in."""
    for batch in batches:
        ways = []
        for codes, first, last in zip(*(batch[c].to_pylist() for c in ("codes", "first", "last"))):
            ways.append([])
            for entry in (NOTHING,) if first else range(4):
                exits = {ASSISTANT: _ENDS} if last else {e: (e,) for e in range(4)}
                found = {e: cheapest_edits(codes, entry, ends, last) for e, ends in exits.items()}
                ranked = sorted((way[1], way[0], e) for e, way in found.items() if way)
                ways[-1] += [{"entry": entry, "exit": e, "cost": cost, "rank": rank, "audit": audit} for rank, (audit, cost, e) in enumerate(ranked)]
        yield batch.append_column("ways", pa.array(ways, _WAYS))


def _route(blocks: pa.Table) -> pa.Table:
    """The way through each block of one conversation, from a few numbers for each."""
    rest, chosen = dict.fromkeys(range(4), 0), []
    blocks = blocks.sort_by("start")
    for ways in reversed(blocks["ways"].to_pylist()):
        best: dict[int, tuple] = {}
        for way in ways:
            if way["exit"] in rest:
                found = (way["cost"] + rest[way["exit"]], way["rank"], way["exit"])
                best[way["entry"]] = min(found, best.get(way["entry"], found))
        chosen.append({entry: exit_ for entry, (_, _, exit_) in best.items()})
        rest = {entry: cost for entry, (cost, _, _) in best.items()}
    state, entries, exits = NOTHING, [], []
    for ways in reversed(chosen):
        entries.append(state)
        state = ways[state]
        exits.append(state)
    return pa.table({"start": blocks["start"], "entry": pa.array(entries, pa.int32()), "exit": pa.array(exits, pa.int32())})


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each edit that leaves a turn, with the new role if it has one."""
    names = {"u": "user", "a": "assistant"}
    for batch in batches:
        rows = []
        for conv_id, start, state, codes, audit in zip(*(batch[c].to_pylist() for c in ("conv_id", "start", "entry", "codes", "audit"))):
            seq = start
            for step, edit in enumerate(audit):
                role = codes[seq - start].lower() if edit == KEEP else _NEXT[state]
                if edit != DELETE:
                    state = _FOLLOWS[role][state]
                    rows.append((conv_id, start, step, edit, None if edit == KEEP else names[role], -seq - 1 if edit == INSERT else seq))
                seq += edit != INSERT
        columns = list(zip(*rows)) or [[]] * 6
        kinds = [batch.schema.field("conv_id").type, pa.int64(), pa.int32(), pa.string(), pa.string(), pa.int64()]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["conv_id", "start", "step", "edit", "new_role", "seq"])


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What is wrong with each conversation, and all conversations after the cheapest repair.

    ``turns`` has the columns ``conv_id``, ``turn``, ``role`` and ``text``; others
    are ignored.  A null role or text is one space.  Turns go by their number,
    nulls first, then by role and text.  The first of these faults counts for a
    turn: it is ``blank``, a ``duplicate`` of an earlier turn's role and text, or
    ``truncated``, not ending in one of ``.!?``.

    Keeping a turn costs 0, a new role 1, deleting 2, an inserted empty turn 5 and
    a truncated turn that stays 5 more.  Blank turns and duplicates have to go.

    The first table has for each ``conv_id`` the missing turn numbers ``gaps``, the
    number of each fault, ``illegal`` neighbours, the ``cost`` and the ``audit``: a
    letter for each edit, K, R, D or I.  The second one has the turns that remain:
    ``conv_id``, ``start`` and ``step`` (their order), ``edit``, ``role`` and
    ``text``.  A null ``conv_id`` is a conversation too.  An empty table gives two
    empty ones, and a conversation that loses all turns has rows only in the first.
    """
    spoken = turns.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    ordered = texts.written(spoken.orderBy("conv_id", "turn", "role", "text").withColumn("seq", F.monotonically_increasing_id()), "turns")
    blocks = _blocks(ordered)
    ways = "array<struct<entry: int, exit: int, cost: long, rank: int, audit: string>>"
    schema = ", ".join(f"{name} {kind}" for name, kind in blocks.dtypes)
    blocks = texts.written(blocks.mapInArrow(_solve, f"{schema}, ways {ways}"), "conversation-blocks")

    # A conversation in one block has one way.  Only longer ones have to be put together.
    whole = F.col("first") & F.col("last")
    costs = F.transform("ways", lambda w: w.dropFields("audit")).alias("ways")
    routes = blocks.filter(~whole).select("conv_id", "start", costs).groupBy("conv_id").applyInArrow(_route, "start long, entry int, exit int")
    routes = routes.unionByName(blocks.filter(whole).select("start", F.lit(NOTHING).alias("entry"), F.lit(ASSISTANT).alias("exit")))
    taken = blocks.join(routes, "start").withColumn("way", F.filter("ways", lambda w: (w["entry"] == F.col("entry")) & (w["exit"] == F.col("exit")))[0])
    solved = texts.written(taken.select(*(c for c in blocks.columns if c != "ways"), "entry", "way.cost", "way.audit"), "conversation-edits")

    parts = F.array_sort(F.collect_list(F.struct("start", "audit")))
    report = solved.groupBy("conv_id").agg(
        F.coalesce(F.max("high") - F.min("low") + 1 - F.sum("distinct"), F.lit(0)).cast("long").alias("gaps"),
        *(F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated", "illegal", "cost")),
        F.array_join(parts["audit"], "").alias("audit"),
    )
    kind = turns.schema["conv_id"].dataType.simpleString()
    edits = solved.select("conv_id", "start", "entry", "codes", "audit").mapInArrow(_edited, f"conv_id {kind}, start long, step int, edit string, new_role string, seq long")
    repaired = edits.join(ordered.select("seq", "role", "text"), "seq", "left").select(
        "conv_id", "start", "step", "edit", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    return report, repaired


def conversation_digests(turns: DataFrame) -> DataFrame:
    """``conv_id`` and the SHA-256 digest ``sha256`` of its turns as ``role:text`` lines, in the order of ``start`` and ``step``.

    A digest can only be made from beginning to end, so one task reads all turns of
    a conversation, a batch at a time.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, digests, now, names = [], [], None, ["conv_id", "sha256"]
        for batch in batches:
            id_type = batch.schema.field("conv_id").type
            for conv_id, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "role", "text"))):
                if now is None or conv_id != ids[-1]:
                    digests += [now.hexdigest()] if now else []
                    ids.append(conv_id)
                    now = hashlib.sha256(f"{role}:{text}".encode())
                else:
                    now.update(f"\n{role}:{text}".encode())
            yield pa.RecordBatch.from_arrays([pa.array(ids[: len(digests)], id_type), pa.array(digests, pa.string())], names)
            ids, digests = ids[len(digests) :], []
        if now:
            yield pa.RecordBatch.from_arrays([pa.array(ids, id_type), pa.array([now.hexdigest()], pa.string())], names)

    rows = turns.select("conv_id", "start", "step", "role", "text")
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "start", "step").select("conv_id", "role", "text").mapInArrow(run, f"conv_id {kind}, sha256 string")

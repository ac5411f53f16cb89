"""Shards of near equal bytes that keep documents with equal texts together.

The groups of equal texts are partitioned by repeated differencing: the two
partial partitions whose parts differ most are combined in opposite order, the
largest part of one with the smallest of the other, until one is left.  Each
task does so for runs of ``GROUPS_AT_ONCE`` groups, of which a sum for each shard
remains.  Tasks combine those of ``RUNS_AT_ONCE`` runs the same way, level by
level, until one run is left.  So no task holds more than that, however many
documents there are, and nothing is gathered outside of tasks.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from perfledger.llm.texts import written

GROUPS_AT_ONCE = 50_000
RUNS_AT_ONCE = 2_000
ROWS_AT_ONCE = 100_000


def differencing(partials: list[list[int]], parts: int) -> list[list[int]]:
    """Combines partial partitions, each a list of at most ``parts`` sums, into one.

    Returns for each partial partition the final part of each of its sums.
    """
    heap = []
    for i, sums in enumerate(partials):
        slots = sorted(((s, (i, k)) for k, s in enumerate(sums)), key=lambda x: -x[0]) + [(0, None)] * (parts - len(sums))
        heap.append((slots[-1][0] - slots[0][0], i, slots))
    heapq.heapify(heap)
    order = len(heap)
    while len(heap) > 1:
        (_, _, a), (_, _, b) = heapq.heappop(heap), heapq.heappop(heap)
        slots = [(x + y, (m, n) if m and n else m or n) for (x, m), (y, n) in zip(a, reversed(b))]
        slots.sort(key=lambda x: -x[0])
        order += 1
        heapq.heappush(heap, (slots[-1][0] - slots[0][0], order, slots))
    final = [[0] * len(sums) for sums in partials]
    for part, (_, members) in enumerate(heap[0][2] if heap else []):
        open_ones = [members] if members else []
        while open_ones:
            a, b = open_ones.pop()
            if isinstance(a, tuple):
                open_ones += [a, b]
            else:
                final[a][b] = part
    return final


def combine_runs(sums: DataFrame, runs: int, shards: int, at_once: int = RUNS_AT_ONCE) -> DataFrame:
    """``run``, ``part`` and its ``shard``, from the ``size`` of every part of all runs."""

    def combine(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["run", "part"], ignore_index=True)
        final = differencing([sizes.tolist() for _, sizes in rows.groupby("run")["size"]], shards)
        return rows.assign(place=[place for places in final for place in places])

    joints = max(1, -(-runs // at_once))
    joint = F.pmod(F.xxhash64("run"), F.lit(joints)).alias("joint")
    combined = sums.select("run", "part", "size", joint).groupBy("joint").applyInPandas(combine, "run long, part int, size long, joint long, place int")
    if joints <= 1:
        return combined.select("run", "part", F.col("place").alias("shard"))
    combined = written(combined, "shard-parts")
    above = combined.groupBy(F.col("joint").alias("run"), F.col("place").alias("part")).agg(F.sum("size").alias("size"))
    settled = combine_runs(above, joints, shards, at_once).withColumnsRenamed({"run": "joint", "part": "place"})
    return combined.join(settled, ["joint", "place"]).select("run", "part", "shard")


def shard_by_bytes(docs: DataFrame, shards: int) -> DataFrame:
    """Places every row in one of ``shards`` shards of near equal bytes.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text and 1), ``text_crc32``,
    ``shard`` and ``slot``, the gapless place in the shard.  Rows with equal
    texts share a shard; a null text counts as empty.  Repeated and null
    document ids keep a row each.  Other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("group"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, run = TaskContext.get().partitionId(), 0
        for batch in batches:
            for at in range(0, batch.num_rows, GROUPS_AT_ONCE):
                piece = batch.slice(at, GROUPS_AT_ONCE)
                part = [x[0] for x in differencing([[s] for s in piece["size"].to_pylist()], shards)]
                yield pa.RecordBatch.from_arrays([piece["group"], piece["size"], piece["rows"], pa.array([(task << 32) + run] * len(part), pa.int64()), pa.array(part, pa.int32())], ["group", "size", "rows", "run", "part"])
                run += 1

    groups = rows.groupBy("group").agg(F.sum("size").alias("size"), F.count("*").alias("rows"))
    placed = written(groups.mapInArrow(place, "group long, size long, rows long, run long, part int"), "shard-groups")

    total, runs = placed.agg(F.coalesce(F.sum("rows"), F.lit(0)), F.countDistinct("run")).first()
    sums = placed.groupBy("run", "part").agg(F.sum("size").alias("size"))
    shard_of = written(combine_runs(sums, runs, shards), "shard-of-parts")
    chosen = placed.join(shard_of, ["run", "part"]).select("group", "shard")

    stretch = F.pmod(F.xxhash64("doc_id"), F.lit(1 + total // ROWS_AT_ONCE)).alias("stretch")
    sharded = rows.join(chosen, "group").select("doc_id", "size", "text_crc32", "shard", stretch)
    before = Window.partitionBy("shard").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    counts = sharded.groupBy("shard", "stretch").agg(F.count("*").alias("rows"))
    starts = counts.select("shard", "stretch", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("before"))
    place_in_stretch = F.row_number().over(Window.partitionBy("shard", "stretch").orderBy("doc_id", "text_crc32")) - 1
    return sharded.withColumn("place", place_in_stretch).join(starts, ["shard", "stretch"]).select("doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("place")).alias("slot"))

"""Exact similarity join of documents by the Jaccard index of their word shingles.

Sets of similar size that overlap enough differ in at most k shingles.  The
domain of shingles is cut into more than k / 2 groups of partitions, so two
such sets differ at most once in some group and agree on all but one of its
partitions.  A signature for every choice of those partitions therefore is
shared by any two linked sets of the same size band (or of two bands side by
side, which share a scheme).

Documents with equal sets are one node.  Nodes with a common signature are
compared with one of them, their centre, first.  Two nodes that link with each
other but are apart after that must share much of what sets them off from the
centre.  So they are paired by these differences, the rarest first, and a large
group of near copies costs a comparison or a few for each, not one for every two.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from perfledger.llm import texts
from perfledger.llm.components import connected_components

PARTITIONS = 2  # of the domain in each group
DIFFERING = 1  # of these may differ
COMMON_SHARE = 3  # one more group for so many makes up for the most frequent signatures
BAND_BITS = 12  # of a signature tell its band
FILTER_BITS = 1 << 25
COUNTED = 256
ENTRIES_AT_ONCE = 2_000_000
DIFFERENCES_AT_ONCE = 200_000


@cache
def _band_starts(percent: int) -> np.ndarray:
    """Smallest sizes of the bands; a set only links with its own band and the next ones on either side."""
    starts = [1]
    while starts[-1] < 1 << 40:
        starts.append(starts[-1] * 100 // percent + 1)
    return np.array(starts)


@cache
def _groups(percent: int, band: int) -> tuple[int, int]:
    """Groups of partitions for links whose smaller set is in a band, and how many of them may have an empty choice.

    Linked sets have at least one signature more in common than _common_ones() counts.
    """
    largest = int(_band_starts(percent)[band + 1]) - 1
    differing = (100 - percent) * largest // percent
    if not differing:
        return 0, 0  # only equal sets link
    groups = differing // (DIFFERING + 1) + 1
    spare = 1 + groups // 16
    return groups + spare + _common_ones(percent, band), spare


@cache
def _common_ones(percent: int, band: int) -> int:
    """How many of a set's signatures for a band, the most frequent ones, no link depends on."""
    return (100 - percent) * (int(_band_starts(percent)[band + 1]) - 1) // percent // (DIFFERING + 1) // COMMON_SHARE


def signatures(shingles: np.ndarray, percent: int) -> np.ndarray:
    """The signatures of a sorted set of shingle hashes.

    Spare groups make sure that two linked sets agree in more groups than may
    have an empty choice, so empty choices only count for sets with more.
    """
    own = int(np.searchsorted(_band_starts(percent), len(shingles), "right")) - 1
    sums = np.append(np.uint64(0), np.cumsum(texts.mix(shingles)))
    found = []
    for band in (own - 1, own):
        groups, spare = _groups(percent, band) if band >= 0 else (0, 0)
        if not groups:
            continue
        edges = np.searchsorted(shingles, _edges(groups * PARTITIONS))
        parts = (sums[edges[1:]] - sums[edges[:-1]]).reshape(groups, PARTITIONS)
        sizes = np.diff(edges).reshape(groups, PARTITIONS)
        choices = list(combinations(range(PARTITIONS), PARTITIONS - DIFFERING))
        empty = np.stack([sizes[:, c].sum(1) == 0 for c in choices], 1)
        place = (np.arange(groups * len(choices), dtype=np.uint64) + np.uint64(band << 40)).reshape(groups, len(choices))
        made = texts.mix(np.stack([parts[:, c].sum(1, dtype=np.uint64) for c in choices], 1) + texts.mix(place))
        made = made >> np.uint64(BAND_BITS) << np.uint64(BAND_BITS) | np.uint64(band)
        found.append(made.ravel() if empty.any(1).sum() > spare else made[~empty])
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


@cache
def _edges(parts: int) -> np.ndarray:
    return np.array([(i << 64) // parts for i in range(parts)] + [(1 << 64) - 1], np.uint64)


@dataclass(frozen=True)
class Shingles:
    """Sets of ``length`` words each, linked when 100 * common >= ``percent`` * all of both."""

    length: int = 5
    percent: int = 80

    def sets(self, column: pa.Array) -> Iterator[np.ndarray]:
        """The sorted shingle hashes of each text; a shorter text is one shingle, one without words has none."""
        words = texts.Words(column, fold_case=True)
        whole = texts.windows(words.hashes, self.length)
        for a, b in zip(words.first[:-1], words.first[1:]):
            if b - a >= self.length:
                yield np.unique(whole[a : b - self.length + 1])
            else:
                yield texts.windows(words.hashes[a:b], int(b - a)) if b > a else words.hashes[:0]

    def node(self, shingles: np.ndarray) -> int | None:
        """A number for the set; equal sets have equal numbers."""
        total = np.array([texts.mix(shingles).sum(dtype=np.uint64) + np.uint64(len(shingles))])
        return int(texts.mix(total).view(np.int64)[0]) if len(shingles) else None

    def linked(self, a: np.ndarray, b: np.ndarray) -> bool:
        common = len(np.intersect1d(a, b, assume_unique=True))
        return 100 * common >= self.percent * (len(a) + len(b) - common)


def _nodes(docs: DataFrame, scheme: Shingles) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts.slices(batches, size=texts.SMALL_SLICE_BYTES):
            found = [(len(s), scheme.node(s)) for s in scheme.sets(batch["text"])]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array([n for n, _ in found], pa.int64()), pa.array([x for _, x in found], pa.int64())], ["doc_id", "n_shingles", "node"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_shingles long, node long")


def _shared_signatures(docs: DataFrame, scheme: Shingles) -> DataFrame:
    """``signature`` and ``node`` for signatures of more than one node; a pair may repeat.

    Signatures travel packed, in about as many buckets as the square root of
    the rows, which keeps both the buckets and the packs of a task small.
    """
    buckets = 1 + math.isqrt(docs.count())

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts.slices(batches):
            distinct = {scheme.node(s): s for s in scheme.sets(batch["text"]) if len(s)}
            made = [signatures(s, scheme.percent) for s in distinct.values()]
            if not made:
                continue
            nodes = np.repeat(np.fromiter(distinct, np.int64), [len(m) for m in made])
            found = np.concatenate(made)
            bucket = (found >> np.uint64(32)).astype(np.int64) % buckets
            order = np.argsort(bucket, kind="stable")
            edges = np.searchsorted(bucket[order], np.arange(buckets + 1))
            full = np.flatnonzero(np.diff(edges))
            spans = [order[edges[i] : edges[i + 1]] for i in full]
            yield pa.RecordBatch.from_arrays([pa.array(full), pa.array([found[s].tobytes() for s in spans], pa.binary()), pa.array([nodes[s].tobytes() for s in spans], pa.binary())], ["bucket", "signatures", "nodes"])

    def share(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket, held = None, Held()
        for batch in batches:
            for now, found, nodes in zip(batch["bucket"].to_pylist(), batch["signatures"], batch["nodes"]):
                if now != bucket:
                    yield held.settle()
                    bucket, held = now, Held()
                held.add(np.frombuffer(found.as_buffer(), np.uint64), np.frombuffer(nodes.as_buffer(), np.int64))
                if held.full():
                    yield held.settle()
        yield held.settle()

    packed = docs.select("text").mapInArrow(pack, "bucket long, signatures binary, nodes binary")
    return packed.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(share, "signature long, node long")


def _without_common(shared: DataFrame, percent: int) -> DataFrame:
    """``signature`` and ``node`` without each node's most frequent signatures, as far as no link depends on them.

    Documents that merely share a well-known passage share these few.  Linked
    ones share more; of those, the rarest is among the most frequent of neither.
    """
    times = shared.groupBy("signature").agg(F.count("*").alias("times"))
    band = F.col("signature").bitwiseAND((1 << BAND_BITS) - 1)
    order = Window.partitionBy("node", band).orderBy(F.desc("times"), "signature")
    counts = F.array(*(F.lit(_common_ones(percent, b)) for b in range(len(_band_starts(percent)) - 1)))
    ranked = shared.distinct().join(times, "signature").select("signature", "node", F.row_number().over(order).alias("place"))
    return ranked.filter(F.col("place") > F.get(counts, band.cast("int"))).select("signature", "node")


class Held:
    """The signatures of a bucket so far.

    Settling gives out the nodes of all shared signatures and keeps one node
    for each signature, so the nodes of a very common one are never held together.
    """

    def __init__(self):
        self.found, self.nodes, self.told = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], np.zeros(0, bool)
        self.size, self.limit = 0, ENTRIES_AT_ONCE

    def add(self, found: np.ndarray, nodes: np.ndarray) -> None:
        self.found.append(found)
        self.nodes.append(nodes)
        self.size += len(found)

    def full(self) -> bool:
        return self.size > self.limit

    def settle(self) -> pa.RecordBatch:
        found, nodes = np.concatenate(self.found), np.concatenate(self.nodes)
        told = np.append(self.told, np.zeros(len(found) - len(self.told), bool))
        order = np.lexsort((~told, nodes, found))
        found, nodes, told = found[order], nodes[order], told[order]
        new = np.ones(len(found), bool)
        new[1:] = (found[1:] != found[:-1]) | (nodes[1:] != nodes[:-1])
        found, nodes, told = found[new], nodes[new], told[new]
        first = np.ones(len(found), bool)
        first[1:] = found[1:] != found[:-1]
        run = np.cumsum(first) - 1
        shared = (np.bincount(run) > 1)[run] if len(run) else first
        given = shared & ~told
        out = pa.RecordBatch.from_arrays([pa.array(found[given].view(np.int64)), pa.array(nodes[given])], ["signature", "node"])
        known = np.bincount(run, told | shared).astype(bool) if len(run) else told
        self.found, self.nodes, self.told = [found[first]], [nodes[first]], known
        self.size = len(known)
        self.limit = ENTRIES_AT_ONCE + 2 * self.size
        return out


def _node_sets(docs: DataFrame, scheme: Shingles, wanted: DataFrame) -> DataFrame:
    """``node``, ``size``, packed ``shingles`` and ``counts`` of the wanted nodes and of a few others.

    ``counts`` says how many shingles lie in each of COUNTED parts of the domain.

    A bit field of fixed size says which nodes may be wanted; however many are,
    none is missed.
    """
    bits = wanted.select(F.pmod("node", F.lit(FILTER_BITS)).alias("bit"))
    cells = bits.selectExpr("bit div 32 AS cell", "shiftleft(1L, int(bit % 32)) AS bits").groupBy("cell").agg(F.bit_or("bits").alias("bits")).toPandas()
    field = np.zeros(FILTER_BITS // 32, np.uint32)
    field[cells["cell"].to_numpy(np.int64)] = cells["bits"].to_numpy(np.int64).astype(np.uint32)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts.slices(batches, size=texts.SMALL_SLICE_BYTES):
            sets = {scheme.node(s): s for s in scheme.sets(batch["text"]) if len(s)}
            sets = {n: s for n, s in sets.items() if field[(n % FILTER_BITS) // 32] >> np.uint32(n % 32) & np.uint32(1)}
            yield pa.RecordBatch.from_arrays([pa.array(list(sets), pa.int64()), pa.array([len(s) for s in sets.values()], pa.int64()), pa.array([s.tobytes() for s in sets.values()], pa.binary()), pa.array([counts(s) for s in sets.values()], pa.binary())], ["node", "size", "shingles", "counts"])

    def counts(shingles: np.ndarray) -> bytes:
        return np.minimum(np.diff(np.searchsorted(shingles, _edges(COUNTED))), 255).astype(np.uint8).tobytes()

    found = docs.select("text").mapInArrow(run, "node long, size long, shingles binary, counts binary")
    return found.groupBy("node").agg(*(F.first(c).alias(c) for c in ("size", "shingles", "counts")))


def _linked(pairs: DataFrame, sets: DataFrame, scheme: Shingles, work: texts.WorkTables, name: str) -> DataFrame:
    """A table ``name`` of those pairs ``a``, ``b`` of nodes whose sets are linked.

    Sets differ at least as much as their counts do, which rules out most
    pairs before the shingles themselves have to travel.
    """

    def close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (np.frombuffer(b"".join(batch[c].to_pylist()), np.uint8).reshape(-1, COUNTED).astype(np.int16) for c in ("counts_a", "counts_b"))
            sizes = batch["size_a"].to_numpy() + batch["size_b"].to_numpy()
            fits = np.abs(a - b).sum(1) * (100 + scheme.percent) <= (100 - scheme.percent) * sizes
            yield pa.RecordBatch.from_arrays([batch["a"], batch["b"]], ["a", "b"]).filter(pa.array(fits))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = [[np.frombuffer(x.as_buffer(), np.uint64) for x in batch[c]] for c in ("shingles_a", "shingles_b")]
            yield pa.RecordBatch.from_arrays([batch["a"], batch["b"]], ["a", "b"]).filter(pa.array([scheme.linked(a, b) for a, b in zip(*sides)], pa.bool_()))

    near = pairs
    for end in "ab":
        near = near.join(sets.select(F.col("node").alias(end), F.col("size").alias(f"size_{end}"), F.col("counts").alias(f"counts_{end}")), end)
    near = work.write("close-pairs", near.mapInArrow(close, "a long, b long"))
    for end in "ab":
        near = near.join(sets.select(F.col("node").alias(end), F.col("shingles").alias(f"shingles_{end}")), end)
    links = work.write(name, near.mapInArrow(run, "a long, b long"))
    work.drop("close-pairs")
    return links


def differences(own: np.ndarray, centre: np.ndarray, centre_node: int, percent: int) -> tuple[np.ndarray, int, int, bool, bool]:
    """What a set's links besides the centre can be looked up by.

    Returns all ``keys``, how many of them are ``early`` and how many ``late``, and
    whether the set is ``near`` the centre and ``inner``, that is, linked with it.
    Put the keys of all sets beside the centre in one order, whichever it is.  If
    two sets then link and are not both inner, they have a key in common that is
    among the early ones of a set that is near.  For the other one it is among the
    early ones too, or among the late ones if the first is inner.

    How many keys suffice follows from how many differences from the centre two
    linked sets must share at least.
    """
    added = np.setdiff1d(own, centre, assume_unique=True)
    removed = np.setdiff1d(centre, own, assume_unique=True)
    n, m, d = len(own), len(centre), len(added) + len(removed)
    scale, slack = 100 + percent, 100 - percent
    inner = scale * d <= slack * (n + m)
    enough = n * slack // 100 + 1  # shingles of a set: a linked one has one of them at least
    near = len(added) < enough
    if 100 * percent * len(added) > (100 * 100 - percent * percent) * n:
        return np.zeros(0, np.uint64), 0, 0, near, inner  # too far off to link with a set near the centre
    early = d - (scale * d + slack * (m - n)) // (2 * scale)
    late = early if inner else d + 1 + (slack * (n + m) - scale * d) // (2 * scale)
    return texts.mix(np.concatenate([added, removed]) ^ _salt(centre_node)), early, late, near, inner


def _salt(node: int) -> np.uint64:
    return texts.mix(np.array([node], np.int64).view(np.uint64))[0]


def _pairs_beside_centres(spokes: DataFrame, sets: DataFrame, percent: int, work: texts.WorkTables) -> DataFrame:
    """A table of pairs ``a``, ``b`` of nodes in different components that may link, from nodes ``a`` with their centres ``b``.

    Two sets that are both far from their centre are looked up by shingles that it
    lacks, all others by their differences from it.  Keys that only one component
    has come first, as they give no pair, and then the rarest.  So what all copies
    but the centre have in common, because the centre was edited there, comes last.
    """
    fields = {"key": "long", "spoke": "long", "node": "long", "component": "long", "near": "boolean", "inner": "boolean", "keys": "long", "early": "long", "late": "long"}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            columns = (batch[c].to_pylist() for c in ("spoke", "a", "b", "component"))
            for spoke, node, centre_node, component, mine, other in zip(*columns, batch["shingles_a"], batch["shingles_b"]):
                own, centre = (np.frombuffer(x.as_buffer(), np.uint64) for x in (mine, other))
                keys, early, late, near, inner = differences(own, centre, centre_node, percent)
                held.append((keys, spoke, node, component, near, inner, len(keys), early, late))
                if not near:
                    added = np.setdiff1d(own, centre, assume_unique=True)
                    enough = len(own) * (100 - percent) // 100 + 1
                    held.append((texts.mix(added ^ ~_salt(centre_node)), ~spoke, node, component, True, False, len(added), enough, enough))
                    size += len(added)
                size += len(keys)
                if size > DIFFERENCES_AT_ONCE:
                    yield table(held)
                    held, size = [], 0
        if held:
            yield table(held)

    def table(held: list[tuple]) -> pa.RecordBatch:
        keys, *others = zip(*held)
        lengths = [len(k) for k in keys]
        columns = [np.concatenate(keys).view(np.int64), *(np.repeat(np.array(x), lengths) for x in others)]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], list(fields))

    for end in "ab":
        spokes = spokes.join(sets.select(F.col("node").alias(end), F.col("shingles").alias(f"shingles_{end}")), end)
    found = work.write("differences", spokes.mapInArrow(run, ", ".join(f"{name} {kind}" for name, kind in fields.items())))
    telling = found.groupBy("key").agg(F.count("*").alias("times"), F.min("component").alias("low"), F.max("component").alias("high")).filter("low < high")
    beside = Window.partitionBy("spoke")  # a node beside a centre
    telling = found.select("key", "spoke").join(telling.select("key", "times"), "key")
    placed = telling.select("key", "spoke", F.count("*").over(beside).alias("telling"), F.row_number().over(beside.orderBy("times", "key")).alias("place"))
    whole = found.groupBy("spoke").agg(*(F.max(name).alias(name) for name in list(fields)[2:]))
    place = F.col("keys") - F.col("telling") + F.col("place") - 1  # after all keys that only one component has
    ranked = placed.join(whole, "spoke").withColumn("place", place).filter("place < greatest(early, late)")
    ranked = work.write("telling-differences", ranked.select("key", "node", "component", "near", "inner", F.expr("place < early").alias("early")))
    work.drop("differences")
    x, y = ranked.filter("early AND near").alias("x"), ranked.filter("NOT inner").alias("y")
    pairs = x.join(y, F.expr("x.key = y.key AND x.component <> y.component AND (x.inner OR y.early)"))
    rest = work.write("pairs-beside-centres", pairs.select(F.greatest("x.node", "y.node").alias("a"), F.least("x.node", "y.node").alias("b")).distinct())
    work.drop("telling-differences")
    return rest


def similar_components(docs: DataFrame, scheme: Shingles) -> DataFrame:
    """The component of every document in the graph of linked documents.

    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the smallest
    ``doc_id`` that can be reached through links.  A null text or one without
    words links with nothing.  Rows with equal sets are linked, so repeated
    rows share a component; null ids never name one unless it has no other.
    """
    work = texts.WorkTables(docs.sparkSession)
    nodes = work.write("nodes", _nodes(docs, scheme))
    shared = work.write("all-signatures", _shared_signatures(docs, scheme))
    shared = work.write("signatures", _without_common(shared, scheme.percent))
    work.drop("all-signatures")
    sets = work.write("shingles", _node_sets(docs, scheme, shared.select("node")))

    # The centre of a signature's nodes is the one that agrees with most others over all signatures, as an original does with its copies.
    common = shared.groupBy("signature").agg(F.count("*").alias("times"))
    weights = shared.join(common, "signature").groupBy("node").agg(F.sum("times").alias("weight"))
    centres = shared.join(weights, "node").groupBy("signature").agg(F.max(F.struct("weight", "node"))["node"].alias("b"))
    centres = work.write("centres", centres)
    tried = work.write("pairs", shared.join(centres, "signature").filter("node <> b").select(F.col("node").alias("a"), "b").distinct())
    links = _linked(tried, sets, scheme, work, "links")
    work.drop("pairs")
    near = connected_components(links)

    # Signatures whose nodes are in different components by now; with two nodes only, there is nothing left to compare.
    placed = shared.join(near, "node", "left").select("signature", "node", F.coalesce("component", "node").alias("component"))
    apart = placed.groupBy("signature").agg(F.count("*").alias("nodes"), F.min("component").alias("low"), F.max("component").alias("high")).filter("low < high AND nodes > 2")
    spokes = placed.join(apart.join(centres, "signature").select("signature", "b"), "signature").filter("node <> b")
    spokes = work.write("apart", spokes.select(F.col("node").alias("a"), "b", "component").distinct().withColumn("spoke", F.monotonically_increasing_id()))
    work.drop("signatures", "centres")
    more = _linked(_pairs_beside_centres(spokes, sets, scheme.percent, work), sets, scheme, work, "more-links")
    if more.limit(1).count():
        near = connected_components(links.unionByName(more))
    work.drop("shingles", "apart", "pairs-beside-centres", "links", "more-links")

    member = nodes.join(near, "node", "left").select("doc_id", "n_shingles", F.coalesce("component", "node").alias("component"))
    lowest = member.filter("component IS NOT NULL").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return member.join(lowest, "component", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def drop_similar(docs: DataFrame, scheme: Shingles) -> DataFrame:
    """``docs`` with one document of each component: that with the smallest ``doc_id``, null being the last.

    Of documents that share an id and a component, that with the smallest
    hash of its text stays, and one of rows that share the text too.
    Documents without words all stay.
    """
    name, place = texts.free_name(docs.columns, "document"), texts.free_name(docs.columns, "place")
    document = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("text"))
    found = similar_components(docs.select(document.alias("doc_id"), "text"), scheme)
    first = found.groupBy(F.col("doc_id").alias(name)).agg(F.max("n_shingles").alias("n_shingles"), F.max(F.col("doc_id").eqNullSafe(F.col("component_id"))).alias("first"))
    staying = first.filter("first").select(name, F.when(F.col("n_shingles") > 0, 1).alias(place))
    rows = docs.withColumn(name, document).join(staying, name)
    number = F.row_number().over(Window.partitionBy(name).orderBy(name))
    return rows.withColumn(place, F.col(place).isNull() | (number == 1)).filter(place).select(*docs.columns)

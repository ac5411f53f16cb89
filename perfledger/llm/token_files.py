"""Token ids in files from which any token can be read without decoding a block.

Each id is split into chunks of eight bits.  The first level holds the lowest
chunk of every id, the next level the second chunk of those ids that have one,
and so on.  A bitmap beside each level marks the ids that continue, and a
directory holds the number of marks before every 512th id, so the place of an
id's next chunk is a directory entry and the marks of at most 512 ids.

A file is Parquet with a row per block of consecutive documents, in ascending
order of document id: ``part`` and ``block`` order the rows, ``part_start``
counts the ids of the part before the block, ``doc_ids`` and ``ends`` name the
documents and where each one ends in the block, and ``codes`` holds the ids.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from perfledger.llm import texts
from perfledger.llm.bpe import PieceEncoder

MARKS = 512  # ids for each entry of a rank directory
BLOCK_SCHEMA = "part int, block int, part_start long, doc_ids array<long>, ends array<int>, codes binary"


class DirectCodes:
    """Non-negative ids below 2**32 in chunk levels."""

    def __init__(self, levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]]):
        self.levels = levels  # chunks, marks packed eight to a byte, directory

    def __len__(self) -> int:
        return len(self.levels[0][0]) if self.levels else 0

    @classmethod
    def encode(cls, ids: np.ndarray) -> DirectCodes:
        levels, rest = [], ids.astype(np.uint32)
        while len(rest):
            more = rest > 0xFF
            padded = np.zeros(-(-len(rest) // MARKS) * MARKS, bool)
            padded[: len(rest)] = more
            before = np.cumsum(padded.reshape(-1, MARKS).sum(1)) - padded.reshape(-1, MARKS).sum(1)
            levels.append(((rest & 0xFF).astype(np.uint8), np.packbits(padded), before.astype(np.uint32)))
            rest = rest[more] >> np.uint32(8)
        return cls(levels)

    def to_bytes(self) -> bytes:
        """The number of levels and their lengths, then each level's chunks, marks and directory (little-endian)."""
        sizes = np.array([len(self.levels), *(len(chunks) for chunks, _, _ in self.levels)], "<u4")
        return sizes.tobytes() + b"".join(chunks.tobytes() + marks.tobytes() + ranks.astype("<u4").tobytes() for chunks, marks, ranks in self.levels)

    @classmethod
    def from_bytes(cls, data: bytes) -> DirectCodes:
        count = int(np.frombuffer(data, "<u4", 1)[0])
        levels, at = [], 4 * (1 + count)
        for n in np.frombuffer(data, "<u4", count, 4).tolist():
            groups = -(-n // MARKS)
            marks, ranks = at + n, at + n + groups * MARKS // 8
            levels.append((np.frombuffer(data, np.uint8, n, at), np.frombuffer(data, np.uint8, groups * MARKS // 8, marks), np.frombuffer(data, "<u4", groups, ranks)))
            at = ranks + 4 * groups
        return cls(levels)

    def at(self, places: np.ndarray) -> np.ndarray:
        """The ids at any places, each found through the directories alone."""
        places = np.asarray(places, np.int64)
        ids, open_ones = np.zeros(len(places), np.uint32), np.arange(len(places))
        for level, (chunks, marks, ranks) in enumerate(self.levels):
            ids[open_ones] |= chunks[places].astype(np.uint32) << np.uint32(8 * level)
            group, inner = places // MARKS, places % MARKS
            bits = np.unpackbits(marks.reshape(-1, MARKS // 8)[group], axis=1)
            more = bits[np.arange(len(places)), inner] == 1
            rank = ranks[group] + (bits * (np.arange(MARKS) < inner[:, None])).sum(1)
            places, open_ones = rank[more].astype(np.int64), open_ones[more]
            if not len(places):
                break
        return ids

    def span(self, start: int, end: int) -> np.ndarray:
        """The ids from place ``start`` up to ``end``, of which each level is read only where they have chunks."""
        parts = []
        for chunks, marks, ranks in self.levels:
            if start >= end:
                break
            more = np.unpackbits(marks[start // 8 : -(-end // 8)])[start % 8 :][: end - start].astype(bool)
            parts.append((chunks[start:end], more))
            group = start // MARKS
            before = np.unpackbits(marks[group * MARKS // 8 : -(-start // 8)])[: start % MARKS]
            start = int(ranks[group]) + int(before.sum())
            end = start + int(more.sum())
        ids = np.zeros(0, np.uint32)
        for chunks, more in reversed(parts):
            whole = chunks.astype(np.uint32)
            whole[more] |= ids << np.uint32(8)
            ids = whole
        return ids


def write_token_files(docs: DataFrame, tokenizer: str, path: str, end_id: int) -> None:
    """Encodes the ``text`` of every row, appends ``end_id`` to each, and writes the files to the new folder ``path``.

    A null or empty text is its end id alone.  Repeated document ids keep a
    place each, ordered by text; null ids come first.  Other columns are
    ignored.  An empty table gives a folder without blocks.
    """

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, start = PieceEncoder.of(tokenizer), TaskContext.get().partitionId(), 0
        for block, batch in enumerate(texts.slices(batches)):
            ids, ends = encoder.encode(batch["text"])
            ids = np.insert(ids, ends[1:], end_id)
            ends = ends[1:] + np.arange(1, len(ends))
            row = [part, block, start, batch["doc_id"].to_pylist(), ends.tolist(), DirectCodes.encode(ids).to_bytes()]
            start += len(ids)
            types = [pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array([x], kind) for x, kind in zip(row, types)], ["part", "block", "part_start", "doc_ids", "ends", "codes"])

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(blocks, BLOCK_SCHEMA).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The blocks of a folder, with ``start``, the ids of all blocks before each."""
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    totals = blocks.groupBy("part").agg(F.max(F.col("part_start") + F.element_at("ends", -1)).alias("size"))  # a row for each writing task
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = totals.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before"))
    return blocks.join(F.broadcast(parts), "part").withColumn("start", F.col("before") + F.col("part_start")).drop("before")


def document_digests(blocks: DataFrame) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32`` (of little-endian 32-bit ids) of every document in the blocks."""

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                codes = DirectCodes.from_bytes(row["codes"])
                ends = np.array(row["ends"], np.int64)
                starts = np.append(0, ends[:-1])
                sums = [zlib.crc32(codes.span(a, b).astype("<u4")) for a, b in zip(starts.tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays([pa.array(row["doc_ids"], pa.int64()), pa.array(starts + row["start"]), pa.array(ends - starts), pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return blocks.select("start", "doc_ids", "ends", "codes").mapInArrow(digests, "doc_id long, start long, n_tokens long, ids_crc32 long")


def tokens_at(blocks: DataFrame, places: DataFrame) -> DataFrame:
    """``doc_id``, ``place`` and ``token`` for every place (from 0) of a document that ``places`` asks for.

    Only blocks that hold such a document are fetched, and no block is decoded.
    Places beyond a document's end, unknown and null ids give no row, places
    asked for repeatedly give one; a repeated document id answers for each of its
    texts.
    """
    ends = F.col("ends")
    starts = F.concat(F.array(F.lit(0)), F.slice(ends, 1, F.greatest(F.size(ends) - 1, F.lit(0))))
    documents = blocks.select("part", "block", F.inline(F.arrays_zip(F.col("doc_ids").alias("doc_id"), starts.alias("first"), ends.alias("end"))))
    at = F.col("first") + F.col("place")
    wanted = places.select(F.col("doc_id").cast("long"), F.col("place").cast("long")).distinct().join(documents, "doc_id")
    wanted = wanted.filter((F.col("place") >= 0) & (at < F.col("end")))
    wanted = wanted.groupBy("part", "block").agg(F.collect_list(F.struct("doc_id", "place", at.alias("at"))).alias("wanted"))  # no more than the ids of a block

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for codes, found in zip(batch["codes"], batch["wanted"]):
                ids, place, at = found.values.flatten()
                tokens = DirectCodes.from_bytes(codes.as_py()).at(at.to_numpy())
                yield pa.RecordBatch.from_arrays([ids, place, pa.array(tokens.astype(np.int64))], ["doc_id", "place", "token"])

    return blocks.select("part", "block", "codes").join(wanted, ["part", "block"]).select("codes", "wanted").mapInArrow(read, "doc_id long, place long, token long")

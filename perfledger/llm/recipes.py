"""Exact duplicates among whole texts, found by comparing recipes of chunks.

Every text is cut where its content says so: before a space whose next bytes
hash to a chosen value.  Equal passages therefore give equal chunks wherever
they stand.  Each distinct chunk is named by a short identifier, and one pass
over the distinct chunks verifies that no two of them have the same one.  The
ordered identifiers of a text, its recipe, then stand for the text itself: texts
are equal exactly when their recipes are, and only recipes are grouped and
joined, about a hundredth of the texts' size.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perfledger.llm import texts

WORDS_PER_CHUNK = 256  # on average; a power of two
LONGEST_CHUNK = 1 << 16  # bytes, for texts without spaces
NAME_BYTES = 16
HOT_GROUPS = 1000
HOT_RECIPE_BYTES = 4096


def one_spaced(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row with one space for each run of white space, and where each text begins and ends."""
    data, offsets = texts.flat(column)
    space = texts.SPACE[data]
    again = space.copy()
    again[1:] &= space[:-1]
    again[offsets[:-1][offsets[:-1] < offsets[1:]]] = False
    kept = np.concatenate([[0], np.cumsum(~again)])
    return np.where(space, np.uint8(0x20), data)[~again], kept[offsets]


def chunk_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where the chunks of each text begin, by its own content alone."""
    spaces = np.flatnonzero(data == 0x20)
    ends = offsets[np.searchsorted(offsets, spaces, "right")] if len(spaces) else spaces
    spaces = spaces[spaces + 8 <= ends]
    cuts = spaces[:0]
    if len(spaces):
        following = np.lib.stride_tricks.sliding_window_view(data, 8)[spaces].view(np.uint64)[:, 0]
        cuts = spaces[texts.mix(following) % np.uint64(WORDS_PER_CHUNK) == 0]
    starts = np.union1d(offsets[:-1][offsets[:-1] < offsets[1:]], cuts)
    more = (np.diff(np.append(starts, len(data))) - 1) // LONGEST_CHUNK
    place = np.arange(more.sum()) - np.repeat(np.cumsum(more) - more, more)
    return np.union1d(starts, np.repeat(starts, more) + LONGEST_CHUNK * (place + 1)).astype(np.int64)


def chunk_name(chunk: bytes, draw: int, size: int = NAME_BYTES) -> bytes:
    """The identifier of a chunk; another ``draw`` gives all chunks other ones."""
    return hashlib.blake2b(chunk, digest_size=size, salt=draw.to_bytes(8, "little")).digest()


def _named_chunks(column: pa.Array, draw: int, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[bytes], list[bytes]]:
    data, offsets = one_spaced(column)
    starts = chunk_starts(data, offsets)
    chunks = [data[a:b].tobytes() for a, b in zip(starts, np.append(starts[1:], len(data)))]
    return data, offsets, starts, chunks, [chunk_name(c, draw, size) for c in chunks]


def text_recipes(docs: DataFrame, draw: int = 0, name_bytes: int = NAME_BYTES) -> DataFrame:
    """``doc_id``, the ``recipe`` of its text and the SHA-256 digest ``text_sha256`` of the text with single spaces."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts.slices(batches):
            data, offsets, starts, _, names = _named_chunks(batch["text"], draw, name_bytes)
            ends = (np.searchsorted(starts, offsets) * name_bytes).astype(np.int32)
            recipes = pa.Array.from_buffers(pa.binary(), batch.num_rows, [None, pa.py_buffer(ends), pa.py_buffer(b"".join(names))])
            digests = [hashlib.sha256(data[a:b]).hexdigest() for a, b in zip(offsets[:-1], offsets[1:])]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], recipes, pa.array(digests, pa.string())], ["doc_id", "recipe", "text_sha256"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, recipe binary, text_sha256 string")


def ambiguous_names(docs: DataFrame, draw: int = 0, name_bytes: int = NAME_BYTES) -> DataFrame:
    """Identifiers that two different chunks share."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts.slices(batches):
            *_, chunks, names = _named_chunks(batch["text"], draw, name_bytes)
            distinct = dict(zip(chunks, names))
            yield pa.RecordBatch.from_arrays([pa.array(distinct.values(), pa.binary()), pa.array(distinct, pa.binary())], ["name", "chunk"])

    chunks = docs.select("text").mapInArrow(run, "name binary, chunk binary").distinct()
    return chunks.groupBy("name").count().filter("count > 1").select("name")


def _beside_groups(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Each row with its group.

    A group that holds a thousandth of all rows or more would make one join task
    long.  There are at most a thousand such groups, so they are broadcast.
    """
    total = groups.agg(F.sum("group_size")).first()[0] or 0
    hot = (F.col("group_size") * HOT_GROUPS >= total) & (F.length("recipe") <= HOT_RECIPE_BYTES)
    few = F.broadcast(groups.filter(hot))
    others = rows.join(few.select("recipe"), "recipe", "left_anti").join(groups.filter(~hot), "recipe")
    return rows.join(few, "recipe").unionByName(others)


def exact_duplicates(docs: DataFrame, name_bytes: int = NAME_BYTES) -> DataFrame:
    """Which rows of ``docs`` repeat the text of another row.

    Texts are equal if they are after every run of ASCII white space is replaced
    by one space.  The row with the smallest ``doc_id`` of each group stays.

    Returns for every row ``doc_id``, ``keep_id`` (the ``doc_id`` of the row that
    stays), ``group_size``, ``kept`` and ``text_sha256`` (of the text with single
    spaces).  A null text is an empty one, and all empty texts are equal.  Null
    ids come after all others.  Of repeated ids in a group one row stays.  An
    empty table gives an empty result, and other columns are ignored.

    If two chunks share an identifier of ``name_bytes``, all are drawn anew.
    """
    draw = 0
    while not ambiguous_names(docs, draw, name_bytes).isEmpty():
        draw += 1
    rows = texts.written(text_recipes(docs, draw, name_bytes).withColumn("row", F.monotonically_increasing_id()), "recipes")
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")
    groups = texts.written(rows.groupBy("recipe").agg(F.min(order).alias("stays"), F.count("*").alias("group_size")), "equal-texts")
    return _beside_groups(rows, groups).select(
        "doc_id", F.col("stays.doc_id").alias("keep_id"), "group_size", (F.col("row") == F.col("stays.row")).alias("kept"), "text_sha256"
    )

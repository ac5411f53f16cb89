"""Byte-pair encoding and decoding of whole texts.

A long text is cut into leaves that are encoded in parallel, wherever the cuts
fall, and the encodings are joined pairwise as a tree.  Near a cut the two
encodings may differ from that of the whole text, so a window around the cut
is encoded again, and grows until it agrees with both sides on a token each.
A sequence of tokens is the encoding of its text exactly when every two
neighbours encode to themselves, so one agreed token on either side makes the
joined sequence exact.

Most of a text is made of words seen before.  Each task keeps the ids of the
pieces (white space and the word after it, or punctuation) that it has met, up
to ``KNOWN_PIECES``, and passes only new ones to the tokenizer.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from perfledger.llm import texts

KNOWN_PIECES = 1_000_000
PIECES_AT_ONCE = 20_000
SLOT_BITS = 21
LEAF_CHARS = 32_768

#: Last two bytes of the white space beyond ASCII, as first * 256 + second.
_WIDE_SPACE = np.array([0xC285, 0xC2A0, 0x9A80, *range(0x8080, 0x808B), 0x80A8, 0x80A9, 0x80AF, 0x819F], np.int64)

_TYPES = {
    "n_tokens": ("long", pa.int64()),
    "ids": ("array<int>", pa.list_(pa.int32())),
    "decoded": ("string", pa.string()),
    "ids_sha256": ("string", pa.string()),
    "decoded_sha256": ("string", pa.string()),
}


def read_tokenizer(path: str) -> str:
    """The definition in a tokenizer file, to be sent to the tasks."""
    with open(path, encoding="utf-8") as file:
        return file.read()


class PieceEncoder:
    """Encodes batches of texts, passing each distinct piece to the tokenizer once."""

    _by_definition: dict[str, PieceEncoder] = {}

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        added = {c for t in self.tokenizer.get_added_tokens_decoder().values() for c in t.content}
        self.ending = np.array([chr(c) in ",.!?;:#$%&*" and chr(c) not in added for c in range(256)])
        self._forget()

    @classmethod
    def of(cls, definition: str) -> PieceEncoder:
        """The encoder of this process, which keeps what earlier tasks met."""
        if definition not in cls._by_definition:
            cls._by_definition[definition] = cls(definition)
        return cls._by_definition[definition]

    def _forget(self) -> None:
        self.keys = np.zeros(1 << SLOT_BITS, np.uint64)  # hash of the piece that has the slot
        self.keys[0] = 1
        self.place = np.zeros(1 << SLOT_BITS, np.int32)  # and its place among all pieces
        self.begin = np.zeros(1, np.int64)  # where the ids of each piece are
        self.pool = np.zeros(0, np.int32)

    def plain(self, pieces: Sequence[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and where those of each text begin and end."""
        data, offsets = texts.flat(column)
        starts = _piece_starts(data, offsets, self.ending)
        if not len(starts):
            return np.zeros(0, np.int32), np.zeros(len(offsets), np.int64)
        ends = np.append(starts[1:], len(data))
        hashes = texts.span_hashes(data, starts, ends)
        if len(self.begin) > KNOWN_PIECES:
            self._forget()
        slots = hashes >> np.uint64(64 - SLOT_BITS)
        place = self.place[slots].astype(np.int64)
        new = np.flatnonzero(self.keys[slots] != hashes)
        distinct, first, which = np.unique(hashes[new], return_index=True, return_inverse=True)
        place[new] = len(self.begin) - 1 + which
        self.keys[distinct >> np.uint64(64 - SLOT_BITS)] = distinct
        self.place[distinct >> np.uint64(64 - SLOT_BITS)] = len(self.begin) - 1 + np.arange(len(distinct))
        self._learn(data, starts[new[first]], ends[new[first]])
        begin = self.begin[place]
        count = self.begin[place + 1] - begin
        after = np.concatenate([[0], np.cumsum(count)])
        ids = self.pool[np.repeat(begin - after[:-1], count) + np.arange(after[-1])]
        return ids, after[np.searchsorted(starts, offsets)]

    def _learn(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        pools, lengths = [self.pool], []
        for at in range(0, len(starts), PIECES_AT_ONCE):
            span = slice(at, at + PIECES_AT_ONCE)
            ids = self.plain([data[a:b].tobytes().decode("utf-8", "replace") for a, b in zip(starts[span].tolist(), ends[span].tolist())])
            lengths += map(len, ids)
            pools.append(np.fromiter(chain.from_iterable(ids), np.int32))
        self.pool = np.concatenate(pools)
        self.begin = np.append(self.begin, self.begin[-1] + np.cumsum(np.array(lengths, np.int64)))


def _piece_starts(data: np.ndarray, offsets: np.ndarray, ending: np.ndarray) -> np.ndarray:
    """Places where no token spans.

    These are the start of each text, white space after something else, and
    ``ending`` punctuation after a plain letter or digit.
    """
    space = texts.SPACE[data]
    cut = space.copy()
    cut[1:] &= ~space[:-1]
    wide = np.flatnonzero(cut[1:] & (data[:-1] >= 0x80)) + 1
    wide = wide[wide >= 2]
    cut[wide[np.isin(data[wide - 2].astype(np.int64) * 256 + data[wide - 1], _WIDE_SPACE)]] = False
    cut[1:] |= ending[data[1:]] & ~texts.PUNCTUATION[data[:-1]] & (data[:-1] < 0x80)
    cut[offsets[:-1][offsets[:-1] < offsets[1:]]] = True
    return np.flatnonzero(cut)


def _same(a: Sequence[int], b: Sequence[int]) -> int:
    """How many items at the start are equal."""
    n = 0
    for x, y in zip(a, b):
        if x != y:
            break
        n += 1
    return n


def join_encodings(encode: Callable[[list[str]], list[list[int]]], left: tuple[str, list[int]], right: tuple[str, list[int]], window: int = 64) -> tuple[str, list[int]]:
    """The text of both sides with its exact encoding, from the (text, ids) of each side.

    The first ``window`` has to be longer than any added token, such as an end marker.
    """
    (left_text, left_ids), (right_text, right_ids) = left, right
    while True:
        tail, head = left_text[-window:], right_text[:window]
        before, across, after = encode([tail, tail + head, head])
        # The last token of the tail that stands in all three of: the tail's encoding, the window's, the left side's.
        kept = _same(before, across) - 1
        left_agrees = 0 <= len(before) - _same(before[::-1], left_ids[::-1]) <= kept
        first = len(after) - _same(after[::-1], across[::-1])
        right_agrees = first < _same(after, right_ids)
        if window >= len(left_text):
            left_agrees, kept, before = True, 0, left_ids
        if window >= len(right_text):
            right_agrees, first, after = True, len(right_ids), right_ids
        if left_agrees and right_agrees:
            middle = across[kept : len(across) - (len(after) - first)]
            return left_text + right_text, left_ids[: len(left_ids) - (len(before) - kept)] + middle + right_ids[first:]
        window *= 2


def join_all(encode: Callable[[list[str]], list[list[int]]], leaves: list[tuple[str, list[int]]]) -> list[int]:
    """The encoding of consecutive leaves, joined pairwise as a balanced tree."""
    while len(leaves) > 1:
        pairs = [join_encodings(encode, *leaves[i : i + 2]) for i in range(0, len(leaves) - 1, 2)]
        leaves = pairs + leaves[len(pairs) * 2 :]
    return leaves[0][1]


def _results(encoder: PieceEncoder, ids: np.ndarray, ends: np.ndarray, outputs: Sequence[str]) -> list[pa.Array]:
    def per_text(made: Callable[[list[int]], str]) -> pa.Array:
        return pa.array([made(ids[a:b].tolist()) for a, b in zip(ends[:-1], ends[1:])], pa.string())

    def decode(one: list[int]) -> str:
        return encoder.tokenizer.decode(one, skip_special_tokens=False)

    def sha(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    made = {
        "n_tokens": lambda: pa.array(np.diff(ends), pa.int64()),
        "ids": lambda: pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(ids.astype(np.int32))),
        "decoded": lambda: per_text(decode),
        "ids_sha256": lambda: per_text(lambda one: sha(" ".join(map(str, one)))),
        "decoded_sha256": lambda: per_text(lambda one: sha(decode(one))),
    }
    return [made[name]() for name in outputs]


def encode_texts(docs: DataFrame, tokenizer: str, outputs: Sequence[str] = ("ids",), leaf_chars: int = LEAF_CHARS) -> DataFrame:
    """Encodes the ``text`` of every row and returns ``doc_id`` with the wanted outputs.

    ``tokenizer`` is a definition from :func:`read_tokenizer`.  ``outputs`` are
    any of ``n_tokens``, ``ids``, ``decoded`` (the text that the ids decode to)
    and the SHA-256 digests ``ids_sha256`` (of the decimal ids joined by a
    space) and ``decoded_sha256``.

    A null or empty text has no tokens.  Repeated rows and ids, and null ids,
    stay rows of their own; other columns are ignored, whatever their names.
    """
    id_type = docs.schema["doc_id"].dataType
    schema = ", ".join(["doc_id " + id_type.simpleString(), *(f"{x} {_TYPES[x][0]}" for x in outputs)])
    names = ["doc_id", *outputs]

    def in_place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder.of(tokenizer)
        for batch in texts.slices(batches):
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *_results(encoder, *encoder.encode(batch["text"]), outputs)], names)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts.slices(batches):
            for row, doc_id, text in zip(batch["row"], batch["doc_id"], batch["text"]):
                whole = text.as_py()
                leaves = [whole[i : i + leaf_chars] for i in range(0, len(whole), leaf_chars)]
                n = len(leaves)
                yield pa.RecordBatch.from_arrays([pa.array([row.as_py()] * n), pa.array([doc_id.as_py()] * n, doc_id.type), pa.array(range(n), pa.int32()), pa.array(leaves, pa.string())], ["row", "doc_id", "leaf", "text"])

    def encode_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder.of(tokenizer)
        for batch in texts.slices(batches):
            yield batch.append_column("ids", _results(encoder, *encoder.encode(batch["text"]), ["ids"])[0])

    def join(leaves: pa.Table) -> pa.Table:
        encoder = PieceEncoder.of(tokenizer)
        leaves = leaves.sort_by("leaf")
        ids = np.array(join_all(encoder.plain, list(zip(leaves["text"].to_pylist(), leaves["ids"].to_pylist()))), np.int32)
        return pa.Table.from_arrays([leaves["doc_id"][:1], *_results(encoder, ids, np.array([0, len(ids)]), outputs)], names)

    texts.small_batches(docs.sparkSession)
    rows = docs.select("doc_id", "text")
    long = F.coalesce(F.length("text"), F.lit(0)) > leaf_chars
    leaf = f"row long, doc_id {id_type.simpleString()}, leaf int, text string"
    leaves = rows.filter(long).withColumn("row", F.monotonically_increasing_id()).mapInArrow(cut, leaf)
    encoded = leaves.repartition("row", "leaf").mapInArrow(encode_leaves, f"{leaf}, ids array<int>")
    return rows.filter(~long).mapInArrow(in_place, schema).unionByName(encoded.groupBy("row").applyInArrow(join, schema))

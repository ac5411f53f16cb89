"""Finds benchmark passages in documents, a few changed words included.

Both sides are hashed through spaced seeds: masks over a stretch of words that
ignore some positions, so a changed word in an ignored place leaves the hash
as it was.  Every equal hash gives an alignment of the document with the
passage, and the words around it are compared before it counts.

The passages are the stated query set.  They go to the tasks in blocks of at
most ``BLOCK_WORDS`` words, each of which meets all documents.  One block is held
at a time.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cache, reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from perfledger.llm import texts

BLOCK_WORDS = 1_000_000
SHORTEST_EVIDENCE = 5  # passages of fewer words are found in ordinary text, so they cost no document its place
STRETCH = 13  # words that have to agree, or the whole passage if it is shorter
AGREEING = 0.8
SEEDED = 10  # words under a mask; it may miss as many as a longer stretch

#: Scripts without spaces, each character of which is a word, and their punctuation.
UNSPACED = r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}])"
UNSPACED_MARKS = r"[\x{3000}-\x{3004}\x{3008}-\x{3020}\x{30FB}\x{FF01}-\x{FF0F}\x{FF1A}-\x{FF20}\x{FF61}-\x{FF65}]"

_ODD = np.random.default_rng(8).integers(1, 1 << 62, 64, np.uint64) * np.uint64(2) + np.uint64(1)
_FILTER_BITS = 20


@cache
def masks(length: int) -> list[str]:
    """Positions of a stretch that count, so that one mask is whole wherever words differ that ``AGREEING`` allows.

    The stretch is cut into parts, and each mask leaves out as many of them as
    words may differ.  There are as few parts as leave 60 % of the words, and four.
    """
    differing = length - math.ceil(AGREEING * length - 1e-9)
    least = max(4, math.ceil(0.6 * length - 1e-9))
    parts = next((n for n in range(differing + 1, length + 1) if length - differing * -(-length // n) >= least), length)
    part_of = [i * parts // length for i in range(length)]
    return ["".join("01"[part not in left_out] for part in part_of) for left_out in combinations(range(parts), differing)]


def split_words(column: pa.Array) -> texts.Words:
    """Plain words; in scripts without spaces every character is one."""
    spaced = pc.replace_substring_regex(pc.fill_null(column, ""), UNSPACED_MARKS, " ")
    return texts.plain_words(pc.replace_substring_regex(spaced, UNSPACED, r" \1 "))


def _seeded(hashes: np.ndarray, mask: str) -> np.ndarray:
    """A hash of the counting words of every stretch."""
    n = max(0, len(hashes) - len(mask) + 1)
    total = np.full(n, _ODD[int(mask, 2) % 64], np.uint64)
    for k, counts in enumerate(mask):
        if counts == "1":
            total += hashes[k : k + n] * _ODD[k]
    return total


@dataclass(frozen=True)
class Passages:
    """A block of passages with an index of their seed hashes."""

    ids: list[int]
    words: np.ndarray
    first: np.ndarray
    index: dict[str, tuple[np.ndarray, np.ndarray, np.ndarray]]  # per mask: a filter of packed bits, the sorted hashes, their places

    @classmethod
    def of(cls, ids: list[int], passages: list[str], shortest: int = 1) -> Passages:
        words = split_words(pa.array(passages, pa.string()))
        counts = words.counts()
        item = np.repeat(np.arange(len(ids)), counts)
        lengths = sorted({min(int(n), SEEDED) for n in counts if n >= shortest})
        index = {}
        for mask in [mask for n in lengths for mask in masks(n)]:
            hashes = _seeded(words.hashes, mask)
            whole = np.flatnonzero(item[: len(hashes)] == item[len(mask) - 1 :]) if len(hashes) else np.zeros(0, np.int64)
            if len(mask) < SEEDED:
                whole = whole[counts[item[whole]] == len(mask)]
            order = whole[np.argsort(hashes[whole], kind="stable")]
            bits = np.zeros(1 << _FILTER_BITS, bool)
            bits[hashes[order] >> np.uint64(64 - _FILTER_BITS)] = True
            index[mask] = np.packbits(bits, bitorder="little"), hashes[order], order
        return cls(ids, words.hashes, words.first, index)

    def _alignments(self, hashes: np.ndarray) -> np.ndarray:
        """Pairs of equal seeds, as a word of the batch and a word of the passages."""
        found = [np.zeros((0, 2), np.int64)]
        for mask, (bits, known, places) in self.index.items():
            seeds = _seeded(hashes, mask)
            bit = seeds >> np.uint64(64 - _FILTER_BITS)
            at = np.flatnonzero(bits[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & np.uint8(1))
            low, high = np.searchsorted(known, seeds[at]), np.searchsorted(known, seeds[at], "right")
            count = high - low
            inner = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            found.append(np.stack([np.repeat(at, count), places[np.repeat(low, count) + inner]], 1))
        return np.concatenate(found)

    def find(self, column: pa.Array) -> list[list[dict]]:
        """For each text the passages that it holds: item, first word, words compared, share that agrees."""
        words = split_words(column)
        out: list[dict[int, dict]] = [{} for _ in range(len(column))]
        pairs = self._alignments(words.hashes)
        text_of = np.searchsorted(words.first, pairs[:, 0], "right") - 1
        item_of = np.searchsorted(self.first, pairs[:, 1], "right") - 1
        for text, item, shift in np.unique(np.stack([text_of, item_of, pairs[:, 0] - pairs[:, 1]], 1), axis=0).tolist():
            low = max(int(self.first[item]), int(words.first[text]) - shift)
            high = min(int(self.first[item + 1]), int(words.first[text + 1]) - shift)
            length = min(STRETCH, int(self.first[item + 1] - self.first[item]))
            if high - low < length:
                continue
            agree = np.append(0, np.cumsum(self.words[low:high] == words.hashes[low + shift : high + shift]))
            share = float((agree[length:] - agree[:-length]).max() / length)
            if share >= AGREEING and share > out[text].get(item, {"share": 0})["share"]:
                out[text][item] = {"item_id": self.ids[item], "word": low + shift - int(words.first[text]), "words": high - low, "share": share}
        return [list(x.values()) for x in out]


def passage_blocks(benchmark: DataFrame, block_words: int = BLOCK_WORDS) -> list[DataFrame]:
    """The benchmark in parts of about ``block_words`` words; null texts are left out."""
    known = benchmark.filter("text IS NOT NULL").select("item_id", "text")
    # Not more words than this, as each ends at an ASCII character other than a letter or digit, or is one character of a script without spaces.
    total = known.agg(F.sum(F.length(F.regexp_replace("text", r"[A-Za-z0-9\x{80}-\x{DFF}]", "")) + 1)).first()[0] or 0
    blocks = 1 + total // block_words
    return [known.filter(F.pmod(F.xxhash64("text"), F.lit(blocks)) == i) for i in range(blocks)]


FOUND = ArrayType(StructType([StructField("item_id", LongType()), StructField("word", LongType()), StructField("words", LongType()), StructField("share", DoubleType())]))


def mark_passages(docs: DataFrame, block: DataFrame, name: str, keep: list[str] | None = None, shortest: int = 1) -> DataFrame:
    """``docs`` (or the columns ``keep``) with an array ``name`` of the block's passages of ``shortest`` words or more that the text holds."""
    rows = block.orderBy("item_id", "text").collect()  # a block, so of bounded size
    passages = Passages.of([r["item_id"] for r in rows], [r["text"] for r in rows], shortest)
    kind = pa.list_(pa.struct([("item_id", pa.int64()), ("word", pa.int64()), ("words", pa.int64()), ("share", pa.float64())]))
    return texts.annotate(docs, name, FOUND, lambda column: pa.array(passages.find(column), kind), keep)


def find_passages(docs: DataFrame, benchmark: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """A row for every document and benchmark item whose passage it holds.

    Returns ``doc_id``, ``item_id``, ``first_word`` (place of the passage in
    the text; in scripts without spaces each character is a word), ``n_words`` compared and ``share`` that agrees in the best
    stretch.  Items of fewer than five words have to be there unchanged.  Case and
    punctuation do not count.  Null and empty texts hold nothing, and an empty
    benchmark finds nothing.  Repeated rows give a row each.  Of places that agree
    equally well the first one counts.
    """
    blocks = passage_blocks(benchmark, block_words)
    found = []
    for block in blocks:
        part = mark_passages(docs, block, "found", ["doc_id"]).select("doc_id", F.inline("found"))
        found.append(texts.written(part, "passages") if len(blocks) > 1 else part)
    return reduce(DataFrame.unionByName, found).select("doc_id", "item_id", F.col("word").alias("first_word"), F.col("words").alias("n_words"), "share")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, shortest: int = SHORTEST_EVIDENCE, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The rows of ``docs`` whose text holds no benchmark passage of ``shortest`` words or more, with their columns as they were.

    Rows with a null or empty text stay, and so do all repeated rows of a clean text.
    """
    columns, blocks = docs.columns, passage_blocks(benchmark, block_words)
    for block in blocks:
        name = texts.free_name(columns, "found")
        docs = mark_passages(docs, block, name, shortest=shortest).filter(F.size(name) == 0).select(*columns)
        docs = texts.written(docs, "clean") if len(blocks) > 1 else docs
    return docs

"""Stupid-backoff scores of documents under a word-pair model of their own corpus.

A word scores count(previous, word) / count(previous), or BACKOFF times its own
share of all words if no other document has the pair.  The table of pair
counts is partitioned by hash; the pairs of every document meet it there, and
the logarithms go back to be summed per document.

Counts of the ``VOCABULARY`` most frequent words, and of pairs among the
``HEAD`` most frequent ones, are tables of fixed size that every task gets.  So
no pair that is left to the partitioned table makes up more than one in
``HEAD`` of all words.

All other words are rare.  They are counted by hash where their own pairs meet,
so their number may grow with the corpus.  A pair of two rare words goes to
both: the previous word scores it if another document has it, else the word.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perfledger.llm import texts

VOCABULARY = 65_535
HEAD = 1_024
BACKOFF = 0.4
COUNTS_AT_ONCE = 2_000_000

#: A rare word in a text: how often it occurs, begins the text, or stands before or after the word ``other``.
RARE = np.dtype([("text", np.uint32), ("times", np.uint32), ("word", np.uint64), ("other", np.uint64), ("role", np.uint8)])
OCCURS, BEGINS, BEFORE, AFTER = range(4)


def _added(keys: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys with the sums of their times."""
    order = np.argsort(keys, kind="stable")
    keys, times = keys[order], times[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else order
    return keys[first], np.add.reduceat(times, first) if len(keys) else times


def _by_bucket(buckets: np.ndarray, *columns: np.ndarray) -> Iterator[tuple[int, list[bytes]]]:
    """The packed values of each bucket."""
    order = np.argsort(buckets, kind="stable")
    ordered = buckets[order]
    edges = np.append(np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])), len(order)) if len(order) else []
    columns = [c[order] for c in columns]
    for a, b in zip(edges[:-1], edges[1:]):
        yield int(ordered[a]), [c[a:b].tobytes() for c in columns]


def _groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[tuple[int, list[dict]]]:
    """Rows of equal keys from batches that are sorted by it."""
    now, rows = None, []
    for batch in batches:
        for row in batch.to_pylist():
            if row[key] != now and rows:
                yield now, rows
                rows = []
            now = row[key]
            rows.append(row)
    if rows:
        yield now, rows


def _joined(rows: list[dict], column: str, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(row[column] for row in rows), kind)


@dataclass(frozen=True)
class WordModel:
    words: np.ndarray  # sorted hashes of the known words
    ranks: np.ndarray  # their numbers, 1 for the most frequent; a rare word has 0
    counts: np.ndarray  # by number; all rare words together at 0
    pairs: np.ndarray | None = None  # counts of pairs below HEAD

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self.words):
            return np.zeros(len(hashes), np.uint16)
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        return np.where(self.words[at] == hashes, self.ranks[at], 0).astype(np.uint16)

    def logs(self, pairs: np.ndarray, others: np.ndarray) -> np.ndarray:
        """Natural logarithm of the score of each pair, from how often it is in other documents."""
        seen = np.log(np.maximum(others, 1)) - np.log(np.maximum(self.counts[pairs >> 16], 1))
        unseen = np.log(BACKOFF) + self._shares()[pairs & 0xFFFF]
        return np.where(others > 0, seen, unseen)

    def rare_logs(self, rare: np.ndarray) -> np.ndarray:
        """What each entry adds to the score of its text; all entries of its word have to be given."""
        _, word_of = np.unique(rare["word"], return_inverse=True)
        occurs = rare["role"] == OCCURS
        own = np.log(np.maximum(np.bincount(word_of[occurs], rare["times"][occurs], word_of.max(initial=0) + 1), 1))[word_of]
        _, pair_of = np.unique(_rare_keys(rare), return_inverse=True)
        others = np.bincount(pair_of, rare["times"])[pair_of] - rare["times"]
        share = own - np.log(max(self.counts.sum(), 1))
        number = self.numbers(rare["other"])
        seen, known = np.log(np.maximum(others, 1)), number > 0
        before = np.where(others > 0, seen - own, np.where(known, np.log(BACKOFF) + self._shares()[number], 0))
        after = np.where(others == 0, np.log(BACKOFF) + share, np.where(known, seen - np.log(np.maximum(self.counts[number], 1)), 0))
        return rare["times"] * np.choose(rare["role"], [np.zeros(len(rare)), share, before, after])

    def _shares(self) -> np.ndarray:
        return np.log(np.maximum(self.counts, 1)) - np.log(max(self.counts.sum(), 1))


def _own_pairs(words: texts.Words, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct pairs of known words of each text: text, pair (previous * 65536 + word) and times."""
    text_of = np.repeat(np.arange(len(words.first) - 1), words.counts())
    pairs = numbers[:-1].astype(np.int64) << 16 | numbers[1:]
    inside = (text_of[1:] == text_of[:-1]) & (numbers[:-1] > 0) & (numbers[1:] > 0)
    keys, times = np.unique(text_of[1:][inside] << 32 | pairs[inside], return_counts=True)
    return keys >> 32, keys & 0xFFFFFFFF, times


def _rare_keys(rare: np.ndarray) -> np.ndarray:
    """A hash of the word, the other word and the role."""
    return texts.mix(texts.mix(rare["word"] + rare["role"]) + rare["other"])


def _own_rare(words: texts.Words, numbers: np.ndarray) -> np.ndarray:
    """The distinct entries of the rare words of each text."""
    text_of = np.repeat(np.arange(len(words.first) - 1), words.counts())
    rare, same = numbers == 0, text_of[1:] == text_of[:-1]
    begins = words.first[:-1][words.counts() > 0]
    places = [np.flatnonzero(rare), begins[rare[begins]], np.flatnonzero(rare[:-1] & same), np.flatnonzero(rare[1:] & same) + 1]
    found = np.zeros(sum(map(len, places)), RARE)
    at = np.concatenate(places)
    found["role"] = np.repeat(np.arange(4), [len(p) for p in places])
    found["text"], found["word"] = text_of[at], words.hashes[at]
    found["other"][found["role"] == BEFORE] = words.hashes[places[BEFORE] + 1]
    found["other"][found["role"] == AFTER] = words.hashes[places[AFTER] - 1]
    _, first, times = np.unique(texts.mix(_rare_keys(found) + found["text"]), return_index=True, return_counts=True)
    found = found[first]
    found["times"] = times
    return found


def count_words(docs: DataFrame, buckets: int) -> WordModel:
    """The most frequent words of all texts with their exact counts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(0, np.uint64), np.zeros(0, np.int64)

        def packed() -> pa.RecordBatch:
            rows = list(_by_bucket((held[0] >> np.uint64(40)).astype(np.int64) % buckets, held[0], held[1].astype(np.uint32)))
            return pa.RecordBatch.from_arrays([pa.array([b for b, _ in rows], pa.int64()), *(pa.array([x[i] for _, x in rows], pa.binary()) for i in range(2))], ["bucket", "words", "times"])

        for batch in texts.slices(batches):
            found, times = np.unique(texts.plain_words(batch["text"]).hashes, return_counts=True)
            held = _added(np.append(held[0], found), np.append(held[1], times))
            if len(held[0]) > COUNTS_AT_ONCE:
                yield packed()
                held = held[0][:0], held[1][:0]
        yield packed()

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in _groups(batches, "bucket"):
            words, times = _added(_joined(rows, "words", np.uint64), _joined(rows, "times", np.uint32).astype(np.int64))
            top = np.argsort(-times, kind="stable")
            rest = times[top[VOCABULARY:]].sum()
            top = top[:VOCABULARY]
            yield pa.RecordBatch.from_arrays([pa.array(np.append(words[top].view(np.int64), 0)), pa.array(np.append(times[top], rest)), pa.array(np.append(np.ones(len(top), bool), False))], ["word", "times", "known"])

    packed = docs.select("text").mapInArrow(count, "bucket long, words binary, times binary")
    totals = texts.written(packed.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(total, "word long, times long, known boolean"), "words")
    top = totals.filter("known").orderBy(F.desc("times"), "word").limit(VOCABULARY).toPandas()
    everything = totals.agg(F.sum("times")).first()[0] or 0
    words, order = top["word"].to_numpy(np.int64).view(np.uint64), np.argsort(top["word"].to_numpy(np.int64).view(np.uint64))
    counts = np.zeros(VOCABULARY + 1, np.int64)
    counts[1 : len(top) + 1] = top["times"]
    counts[0] = everything - counts.sum()
    return WordModel(words[order], order + 1, counts)


def count_head_pairs(docs: DataFrame, model: WordModel) -> WordModel:
    """The model with exact counts of all pairs of its most frequent words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(HEAD * HEAD, np.int64)
        for batch in texts.slices(batches):
            words = texts.plain_words(batch["text"])
            _, pairs, times = _own_pairs(words, model.numbers(words.hashes))
            head = (pairs >> 16 < HEAD) & (pairs & 0xFFFF < HEAD)
            np.add.at(table, (pairs[head] >> 16) * HEAD + (pairs[head] & 0xFFFF), times[head])
        full = np.flatnonzero(table)
        yield pa.RecordBatch.from_arrays([pa.array(full), pa.array(table[full])], ["pair", "times"])

    counted = docs.select("text").mapInArrow(count, "pair long, times long").groupBy("pair").agg(F.sum("times").alias("times")).toPandas()
    pairs = np.zeros(HEAD * HEAD, np.int64)
    pairs[counted["pair"].to_numpy(np.int64)] = counted["times"]
    return WordModel(model.words, model.ranks, model.counts, pairs)


def score_fluency(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words`` and ``score``, the mean natural logarithm of the backoff scores of its words.

    The first word of a text has its share of all words.  A document's own
    pairs do not speak for it, but those of its copies do.  Texts without
    words have a null score; repeated and null ids keep a row each.
    """
    spark = docs.sparkSession
    buckets = 1 + math.isqrt(docs.count())
    shared = spark.sparkContext.broadcast(count_head_pairs(docs, count_words(docs, buckets)))
    packs = "bucket long, block long, texts binary, pairs binary, times binary, ids array<long>, words binary, logs binary, rare binary"
    names = ["bucket", "block", "texts", "pairs", "times", "ids", "words", "logs", "rare"]
    kinds = [pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.binary(), pa.list_(pa.int64()), pa.binary(), pa.binary(), pa.binary()]

    def batch_of(rows: list[tuple], picked: slice = slice(None)) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds[picked])], names[picked])

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, task = shared.value, TaskContext.get().partitionId()
        for n, batch in enumerate(texts.slices(batches)):
            block = (task << 32) + n
            words = texts.plain_words(batch["text"])
            numbers, counts = model.numbers(words.hashes), words.counts()
            text_of, pairs, times = _own_pairs(words, numbers)
            head = (pairs >> 16 < HEAD) & (pairs & 0xFFFF < HEAD)
            known = model.pairs[(pairs[head] >> 16) * HEAD + (pairs[head] & 0xFFFF)] - times[head]
            logs = np.bincount(text_of[head], times[head] * model.logs(pairs[head], known), len(counts)).astype(float)
            worded = np.flatnonzero(counts)
            begins = numbers[words.first[worded]]
            logs[worded[begins > 0]] += model._shares()[begins[begins > 0]]
            text_of, pairs, times = text_of[~head].astype(np.uint32), pairs[~head].astype(np.uint32), times[~head].astype(np.uint32)
            bucket = (texts.mix(pairs.astype(np.uint64)) >> np.uint64(32)).astype(np.int64) % buckets
            rows = [(b, block, *packed, None, None, None, None) for b, packed in _by_bucket(bucket, text_of, pairs, times)]
            rare = _own_rare(words, numbers)
            rows += [(b, block, *[None] * 6, *packed) for b, packed in _by_bucket((rare["word"] >> np.uint64(40)).astype(np.int64) % buckets, rare)]
            yield batch_of([*rows, (block % buckets, block, None, None, None, batch["doc_id"].to_pylist(), counts.astype(np.int64).tobytes(), logs.tobytes(), None)])

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for _, rows in _groups(batches, "bucket"):
            out = [(r["block"], None, r["ids"], r["words"], r["logs"]) for r in rows if r["ids"] is not None]
            entries = [r for r in rows if r["rare"] is not None]
            rare = _joined(entries, "rare", RARE)
            rare_logs, at = model.rare_logs(rare).astype(np.float32), 0
            for r in entries:
                part = slice(at, at + len(r["rare"]) // RARE.itemsize)
                scored = part.start + np.flatnonzero(rare_logs[part])
                out.append((r["block"], rare["text"][scored].tobytes(), None, None, rare_logs[scored].tobytes()))
                at = part.stop
            rows = [r for r in rows if r["pairs"] is not None]
            pairs, times = _joined(rows, "pairs", np.uint32).astype(np.int64), _joined(rows, "times", np.uint32).astype(np.int64)
            known, totals = _added(pairs, times)
            logs = (times * model.logs(pairs, totals[np.searchsorted(known, pairs)] - times)).astype(np.float32)
            at = 0
            for r in rows:
                n = len(r["texts"]) // 4
                out.append((r["block"], r["texts"], None, None, logs[at : at + n].tobytes()))
                at += n
            fields = [1, 2, 5, 6, 7]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in out], kinds[f]) for i, f in enumerate(fields)], [names[f] for f in fields])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in _groups(batches, "block"):
            own = next(r for r in rows if r["ids"] is not None)
            rows = [r for r in rows if r["ids"] is None]
            counts = np.frombuffer(own["words"], np.int64)
            logs = np.frombuffer(own["logs"], np.float64) + np.bincount(_joined(rows, "texts", np.uint32), _joined(rows, "logs", np.float32), len(counts))
            yield pa.RecordBatch.from_arrays([pa.array(own["ids"], pa.int64()), pa.array(counts), pa.array(logs / np.maximum(counts, 1), mask=counts == 0)], ["doc_id", "n_words", "score"])

    exploded = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(explode, packs)
    scored = exploded.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(look_up, "block long, texts binary, ids array<long>, words binary, logs binary")
    return scored.repartition("block").sortWithinPartitions("block").mapInArrow(add_up, "doc_id long, n_words long, score double")

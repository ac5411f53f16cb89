"""Vectorised words and hashes over the texts of Arrow batches.

A word is a maximal run of bytes other than the ASCII white space
(0x20, 0x09-0x0D).  Words are hashed to 64 bits straight from the UTF-8 bytes
of a whole batch, without a Python object per word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, StructField, StructType

from perfledger.session import fresh_path, remove_own_path

SLICE_BYTES = 1 << 20
SMALL_SLICE_BYTES = 1 << 18  # where nothing is gathered over a slice
BATCH_BYTES = 8 << 20
MAX_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
CLEAN_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

#: All of ASCII but letters and digits.
PUNCTUATION = np.array([c < 128 and not chr(c).isalnum() for c in range(256)])

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_CODES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_FOLDED_CODES = _BYTE_CODES.copy()
_FOLDED_CODES[65:91] = _BYTE_CODES[97:123]
_powers: dict[int, np.ndarray] = {}


def mix(values: np.ndarray) -> np.ndarray:
    """A bijective scrambling of unsigned 64-bit values."""
    x = values ^ (values >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1), modulo 2 ** 64."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        factors = np.full(max(n, SLICE_BYTES + 4096), base, np.uint64)
        factors[0] = 1
        known = _powers[base] = np.cumprod(factors, dtype=np.uint64)
    return known[:n]


def flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text begins and ends; a null text is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    texts = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def small_batches(spark: SparkSession) -> None:
    """Has Spark hand rows to Python a few MB at a time, unless the session sets a size itself.

    Otherwise thousands of whole texts are copied at once, by the JVM and by Python.
    """
    if spark.conf.get(MAX_BATCH_BYTES, None) is None:
        spark.conf.set(MAX_BATCH_BYTES, str(BATCH_BYTES))


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cuts batches so that each piece holds about ``size`` bytes of text, or one longer text.

    Memory that is free after a batch goes back to the system, as Python processes outlive their tasks.
    """
    for batch in batches:
        _, offsets = flat(batch[column])
        at = 0
        while at < batch.num_rows:
            to = int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1
            to = min(max(to, at + 1), batch.num_rows)
            yield batch.slice(at, to - at)
            at = to
        pa.default_memory_pool().release_unused()


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, codes: np.ndarray = _BYTE_CODES) -> np.ndarray:
    """A 64-bit hash of each stretch of bytes ``data[starts[i]:ends[i]]``; the stretches are in order and apart."""
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(out):  # in blocks, so that a very long text needs no wide arrays of its own length
        low = starts[at]
        to = max(at + 1, int(np.searchsorted(ends, low + SLICE_BYTES, "right")))
        span = data[low : ends[to - 1]]
        sums = np.zeros(len(span) + 1, np.uint64)
        np.cumsum(codes[span] * _power(_BASE, len(span)), out=sums[1:])
        begin, end = starts[at:to] - low, ends[at:to] - low
        out[at:to] = mix((sums[end] - sums[begin]) * _power(_INVERSE, len(span))[begin])
        at = to
    return out


class Words:
    """The words of a batch of texts: ``hashes`` of all in order, those of text i at ``first[i]:first[i + 1]``."""

    def __init__(self, column: pa.Array, fold_case: bool = False, between: np.ndarray = SPACE):
        self.data, self.offsets = flat(column)
        n = len(self.data)
        inside = ~between[self.data]
        begins, ends = inside.copy(), inside.copy()
        if n:
            begins[1:] &= ~inside[:-1]
            ends[:-1] &= ~inside[1:]
            edges = self.offsets[(self.offsets > 0) & (self.offsets < n)]
            begins[edges] = inside[edges]
            ends[edges - 1] = inside[edges - 1]
        self.starts = np.flatnonzero(begins)
        self.ends = np.flatnonzero(ends) + 1
        self.first = np.searchsorted(self.starts, self.offsets)
        self.hashes = span_hashes(self.data, self.starts, self.ends, _FOLDED_CODES if fold_case else _BYTE_CODES)

    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def windows(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` hashes, in order."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for k in range(length):
        total = total * np.uint64(_BASE) + hashes[k : k + n]
    return mix(total)


def plain_words(column: pa.Array) -> Words:
    """Words of letters and digits in lower case, without punctuation."""
    return Words(pc.utf8_lower(pc.fill_null(column, "")), between=PUNCTUATION)


def per_text(texts_of: np.ndarray, count: int) -> np.ndarray:
    """How many of the given text numbers are 0, 1, .. ``count`` - 1."""
    return np.bincount(texts_of, minlength=count)[:count].astype(np.int64)


def free_name(columns: Sequence[str], wanted: str) -> str:
    """``wanted``, or that with underscores so that no column has the name."""
    while wanted.lower() in {c.lower() for c in columns}:
        wanted += "_"
    return wanted


def annotate(docs: DataFrame, name: str, kind: DataType, compute: Callable[[pa.Array], pa.Array], keep: Sequence[str] | None = None) -> DataFrame:
    """``docs`` (or its columns ``keep``) with a column ``name`` that ``compute`` makes from the texts of a batch."""
    rows = docs.select(*dict.fromkeys([*(docs.columns if keep is None else keep), "text"]))
    kept = rows.columns if keep is None else list(keep)
    small_batches(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, size=SMALL_SLICE_BYTES):
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), compute(batch["text"])], [*kept, name])

    return rows.mapInArrow(run, StructType([*(rows.schema[c] for c in kept), StructField(name, kind)]))


def written(frame: DataFrame, label: str, path: str | None = None) -> DataFrame:
    """``frame`` as a table in the shared work folder, so that later steps and lost executors never compute it again.

    The shuffle files that went into it are of no more use then, so Spark is asked to remove them.
    """
    spark = frame.sparkSession
    path = path or fresh_path(spark, label)
    small_batches(spark)
    before = spark.conf.get(CLEAN_SHUFFLES)
    spark.conf.set(CLEAN_SHUFFLES, "true")
    try:
        frame.write.parquet(path)
    finally:
        spark.conf.set(CLEAN_SHUFFLES, before)
    return spark.read.schema(frame.schema).parquet(path)


class WorkTables:
    """Tables between the steps of one job, each of which goes as soon as no step needs it."""

    def __init__(self, spark: SparkSession):
        self.spark, self.paths = spark, {}

    def write(self, name: str, frame: DataFrame) -> DataFrame:
        """``frame`` as a table; another one of that name must have been dropped."""
        if name in self.paths:
            raise ValueError(f"there is a table {name} already")
        self.paths[name] = fresh_path(self.spark, name)
        return written(frame, name, self.paths[name])

    def drop(self, *names: str) -> None:
        for name in names:
            remove_own_path(self.spark, self.paths.pop(name))

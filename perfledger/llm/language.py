"""Language identification by n-grams in Bloom filters that share their bits.

A table holds a bit per language in every slot.  Each frequent letter trigram
of a language sets that language's bit in ``PROBES`` slots, so the bitwise AND
of a trigram's slots names all languages that contain it.  A text goes to the
language that contains most of its trigrams, after the trigrams that a filter
of that density would contain by chance are taken off.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from perfledger.llm import texts

DOCUMENTS_PER_LANGUAGE = 3_000
RAREST = 2e-5  # least share of a language's trigrams, so at most 50,000 trigrams of a language are kept
SLOTS = 1 << 19
PROBES = 3
UNKNOWN = "und"
LEAST_TYPICAL = 0.01  # share of a language's own documents that may score below its least score

_letters: list[np.ndarray] = []


def _is_letter() -> np.ndarray:
    if not _letters:
        _letters.append(np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000))
    return _letters[0]


def _trigrams(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all trigrams around a letter, the text of each, and the number of letters of each text.

    Case is folded and everything but letters counts as a space.
    """
    lower = pc.utf8_lower(pc.fill_null(column, ""))
    lengths = pc.utf8_length(lower).to_numpy(zero_copy_only=False).astype(np.int64)
    data, _ = texts.flat(lower)
    codes = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    letter = _is_letter()[codes]
    padded = np.zeros(len(codes) + 2, np.uint64)
    padded[1:-1] = np.where(letter, codes, 0)
    text_of = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)[letter]
    at = np.flatnonzero(letter)
    before, after = padded[at], padded[at + 2]
    ends = np.cumsum(lengths)
    before[np.isin(at, ends - lengths)] = 0
    after[np.isin(at, ends - 1)] = 0
    return texts.mix(before << np.uint64(42) | padded[at + 1] << np.uint64(21) | after), text_of, np.bincount(text_of, minlength=len(lengths))


def _slots(trigrams: np.ndarray) -> list[np.ndarray]:
    return [((trigrams >> np.uint64(20 * k)) & np.uint64(SLOTS - 1)).astype(np.int64) for k in range(PROBES)]


@dataclass(frozen=True)
class LanguageFilters:
    languages: list[str]
    table: np.ndarray  # a bit for each language in every slot; a row of slots for 64 languages
    chance: np.ndarray  # share of foreign trigrams that each language's filter contains

    def predict(self, column: pa.Array) -> pa.Array:
        """A struct of the language and a score from 0 to 1 for each text."""
        trigrams, text_of, letters = _trigrams(column)
        slots = _slots(trigrams)
        hits = np.zeros((max(1, len(self.languages)), len(letters)))
        for row, table in enumerate(self.table):
            found = table[slots[0]]
            for more in slots[1:]:
                found &= table[more]
            for i in range(64 * row, min(64 * row + 64, len(self.languages))):
                hits[i] = np.bincount(text_of[found & np.uint64(1 << i % 64) > 0], minlength=len(letters))
        share = hits / np.maximum(letters, 1)
        share = np.clip((share - self.chance[:, None]) / (1 - self.chance[:, None]), 0, 1) if self.languages else share
        best = share.argmax(0)
        known = (letters > 0) & bool(self.languages)
        names = pa.array([self.languages[i] if ok else UNKNOWN for i, ok in zip(best, known)], pa.string())
        return pa.StructArray.from_arrays([names, pa.array(np.where(known, share[best, np.arange(len(best))], 0.0))], ["lang_pred", "score"])


def learn_languages(docs: DataFrame, documents_per_language: int = DOCUMENTS_PER_LANGUAGE) -> LanguageFilters:
    """Learns from about ``documents_per_language`` rows of each ``lang``, chosen by a hash of the text.

    Rows without text or language are left out.
    """
    known = docs.filter("text IS NOT NULL AND lang IS NOT NULL").select("text", "lang")
    counts = known.groupBy("lang").count()
    languages = sorted(r["lang"] for r in counts.collect())
    drawn = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) * F.col("count") < F.lit(documents_per_language << 30)
    sample = known.join(F.broadcast(counts), "lang").filter(drawn).select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts.slices(batches):
            trigrams, text_of, _ = _trigrams(batch["text"])
            names = batch["lang"].to_numpy(zero_copy_only=False)
            for lang in np.unique(names):
                found, times = np.unique(trigrams[(names == lang)[text_of]], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(found), pa.string()), pa.array(found.view(np.int64)), pa.array(times.astype(np.int64))], ["lang", "trigram", "times"])

    counted = sample.mapInArrow(count, "lang string, trigram long, times long").groupBy("lang", "trigram").agg(F.sum("times").alias("times"))
    counted = texts.written(counted, "trigrams")
    totals = counted.groupBy("lang").agg(F.sum("times").alias("all"))
    frequent = counted.join(F.broadcast(totals), "lang").filter(F.col("times") >= RAREST * F.col("all")).select("lang", "trigram").toPandas()

    table = np.zeros((-(-len(languages) // 64), SLOTS), np.uint64)
    number = {lang: i for i, lang in enumerate(languages)}
    for lang, trigrams in frequent.groupby("lang")["trigram"]:
        row, bit = divmod(number[lang], 64)
        for slots in _slots(trigrams.to_numpy(np.int64).view(np.uint64)):
            table[row, slots] |= np.uint64(1 << bit)
    density = np.array([np.count_nonzero(table[i // 64] & np.uint64(1 << i % 64)) / SLOTS for i in range(len(languages))])
    return LanguageFilters(languages, table, density**PROBES)


def identify_languages(docs: DataFrame, filters: LanguageFilters, name: str = "language", keep: list[str] | None = None) -> DataFrame:
    """``docs`` (or the columns ``keep``) with a struct ``name`` of ``lang_pred`` and ``score``.

    The score is the share of the text's trigrams that the language contains
    beyond chance.  A text that is null or has no letter is ``und`` with score 0.
    """
    kind = StructType([StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    return texts.annotate(docs, name, kind, filters.predict, keep)


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from learning; a null id is not."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def least_scores(labelled: DataFrame, filters: LanguageFilters) -> dict[str, float]:
    """The score that all but ``LEAST_TYPICAL`` of each language's documents reach.

    ``labelled`` must not have been learned from.  A language without documents
    there gets the lowest score of the others, or 0 if there are none.
    """
    found = identify_languages(labelled, filters, "language", ["lang"]).filter(F.col("language")["lang_pred"] == F.col("lang"))
    rows = found.groupBy("lang").agg(F.percentile_approx(F.col("language")["score"], LEAST_TYPICAL, 10_000).alias("least")).collect()
    least = {r["lang"]: r["least"] for r in rows}
    lowest = min(least.values(), default=0.0)
    return {lang: least.get(lang, lowest) for lang in filters.languages}


def is_typical(name: str, least: dict[str, float]) -> Column:
    """Whether the language in the struct ``name`` is known and its score is at least that of ``least``."""
    if not least:
        return F.lit(False)
    scores = F.create_map(*(F.lit(x) for item in least.items() for x in item))
    return F.coalesce(F.col(name)["score"] >= scores[F.col(name)["lang_pred"]], F.lit(False))

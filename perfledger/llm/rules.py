"""Quality rules learned from labelled documents as an ordered decision list.

Each rule is a conjunction of thresholds on plain statistics of a text.  Rules
are learned one after another: a rule is grown condition by condition on two
thirds of the labelled documents not yet covered, pruned on the other third,
and kept while it is precise there.  The list becomes one conditional Spark
expression that a reader can check.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from perfledger.llm import texts

LABELLED_ROWS = 20_000
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals")

#: What rules may test, from the statistics.
FEATURES = {
    "n_words": "double(n_words)",
    "chars_per_word": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "repeated_lines": "n_dup_lines / greatest(n_lines, 1)",
    "repeated_words": "n_repeat_words / greatest(n_words, 1)",
    "capitals": "n_capitals / greatest(word_chars, 1)",
}

_SYMBOL = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
_CAPITAL = (np.arange(256) >= 65) & (np.arange(256) <= 90)
_CHARACTER = (np.arange(256) & 0xC0) != 0x80


def _statistics(column: pa.Array) -> pa.Array:
    words = texts.Words(column)
    n, data, offsets = len(column), words.data, words.offsets
    counts = words.counts()
    spans = list(zip(offsets[:-1], offsets[1:]))

    def bytes_in(table: np.ndarray) -> np.ndarray:
        return np.fromiter((np.count_nonzero(table[data[a:b]]) for a, b in spans), np.int64, n)

    text_of = np.repeat(np.arange(n), counts)
    salt = texts.mix(np.arange(n, dtype=np.uint64) + np.uint64(1))

    breaks = np.flatnonzero(data == 10)
    begins = np.unique(np.concatenate([offsets[:-1][offsets[:-1] < offsets[1:]], breaks + 1]))
    begins = begins[begins < len(data)]
    ends = np.minimum(np.append(begins[1:], len(data)), np.append(breaks, len(data))[np.searchsorted(breaks, begins)])
    worded = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, begins)
    begins, ends = begins[worded], ends[worded]
    line_text = np.searchsorted(offsets, begins, "right") - 1
    _, firsts = np.unique(texts.span_hashes(data, begins, ends) + salt[line_text], return_index=True)
    n_lines = texts.per_text(line_text, n)

    repeated = np.zeros(len(text_of), bool)
    threes = texts.windows(words.hashes, 3)
    inside = np.flatnonzero(text_of[: len(threes)] == text_of[2:]) if len(threes) else np.zeros(0, np.int64)
    _, which, times = np.unique(threes[inside] + salt[text_of[inside]], return_inverse=True, return_counts=True)
    again = inside[times[which] > 1]
    for k in range(3):
        repeated[again + k] = True

    made = {
        "n_words": counts,
        "word_chars": bytes_in(_CHARACTER & ~texts.SPACE),
        "n_symbols": bytes_in(_SYMBOL),
        "n_dup_lines": n_lines - texts.per_text(line_text[firsts], n),
        "n_repeat_words": texts.per_text(text_of[repeated], n),
        "n_lines": n_lines,
        "n_capitals": bytes_in(_CAPITAL),
    }
    return pa.StructArray.from_arrays([pa.array(made[x].astype(np.int64)) for x in STATISTICS], list(STATISTICS))


def text_statistics(docs: DataFrame, name: str = "statistics", keep: list[str] | None = None) -> DataFrame:
    """``docs`` (or the columns ``keep``) with a struct of STATISTICS of ``text``; a null text has zeros."""
    kind = StructType([StructField(x, LongType()) for x in STATISTICS])
    return texts.annotate(docs, name, kind, _statistics, keep)


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def holds(self, table: dict[str, np.ndarray]) -> np.ndarray:
        values = table[self.feature]
        return values > self.threshold if self.above else values <= self.threshold

    def sql(self) -> str:
        return f"{FEATURES[self.feature]} {'>' if self.above else '<='} {self.threshold!r}D"


def _holds(rule: list[Condition], table: dict[str, np.ndarray], size: int) -> np.ndarray:
    held = np.ones(size, bool)
    for condition in rule:
        held &= condition.holds(table)
    return held


def learn_decision_list(table: dict[str, np.ndarray], bad: np.ndarray, precision: float = 0.9, cuts: int = 64, longest: int = 4) -> list[list[Condition]]:
    """Rules for ``bad`` rows by sequential covering; none when the labels allow no precise rule."""
    size, rules = len(bad), []
    options = [Condition(f, above, float(t)) for f, values in table.items() for t in np.unique(np.quantile(values, np.linspace(0, 1, cuts))) for above in (True, False)] if size else []
    held = {c: c.holds(table) for c in options}
    grow = np.arange(size) % 3 != 2
    left = np.ones(size, bool)
    while (bad & left & grow).any():
        rule, covered = [], left & grow
        while len(rule) < longest and (covered & ~bad).any():
            positive = np.count_nonzero(covered & bad)
            base = math.log2(positive / np.count_nonzero(covered))

            def gain(condition: Condition) -> float:
                now = covered & held[condition]
                hits = np.count_nonzero(now & bad)
                return hits * (math.log2(hits / np.count_nonzero(now)) - base) if hits else 0.0

            best = max(options, key=gain)
            if gain(best) <= 0:
                break
            rule.append(best)
            covered = covered & held[best]

        def worth(part: list[Condition]) -> float:
            now = left & ~grow & _holds(part, table, size)
            return (np.count_nonzero(now & bad) - np.count_nonzero(now & ~bad)) / max(np.count_nonzero(now), 1)

        rule = max((rule[:n] for n in range(1, len(rule) + 1)), key=worth, default=[])
        covered = left & _holds(rule, table, size)
        if not rule or worth(rule) < 2 * precision - 1 or np.count_nonzero(covered & bad) < precision * np.count_nonzero(covered):
            break
        rules.append(rule)
        left &= ~covered
    return rules


def _in_struct(sql: str, statistics: str) -> str:
    return re.sub("|".join(STATISTICS), lambda m: f"`{statistics}`.{m[0]}", sql)


def verdict(rules: list[list[Condition]], statistics: str) -> Column:
    """True to keep a document, by the first rule that holds for its statistics struct."""
    keep = F.lit(True)
    for rule in reversed(rules):
        test = " AND ".join(f"({c.sql()})" for c in rule)
        keep = F.when(F.expr(_in_struct(test, statistics)), False).otherwise(keep)
    return keep


def learn_rules(docs: DataFrame, labels: DataFrame, labelled_rows: int = LABELLED_ROWS) -> list[list[Condition]]:
    """Learns when a document has ``quality`` 0 from at most ``labelled_rows`` labelled documents.

    Those with the smallest hash of their id are taken; rows with a null
    label or id are left out, and of repeated ids each row counts.
    """
    known = labels.filter("quality IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", "quality")
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(labelled_rows)
    found = text_statistics(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), keep=["doc_id", "quality"])
    features = [F.expr(_in_struct(sql, "statistics")).alias(name) for name, sql in FEATURES.items()]
    rows = found.select("quality", *features, F.xxhash64("doc_id").alias("order")).toPandas().sort_values(["order", *FEATURES])
    return learn_decision_list({f: rows[f].to_numpy(float) for f in FEATURES}, rows["quality"].to_numpy() == 0)


def base_failed(statistics: str) -> Column:
    """Too few words, or too many of them in repeated three-word windows."""
    s = F.col(statistics)
    return (s["n_words"] < MIN_WORDS) | (100 * s["n_repeat_words"] > MAX_REPEAT_PERCENT * s["n_words"])

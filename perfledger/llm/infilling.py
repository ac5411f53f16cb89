"""Fill-in-the-middle training texts: a text cut in three and put together in another order.

Cuts are drawn in code points, while texts are stored as UTF-8 bytes.  A learned
rank index maps one to the other: straight lines are fitted to the byte offsets
of all code points, each line as long as no offset is further than a byte's
worth from it, and the small differences are stored.  A cut is predicted from its
line and corrected by the stored difference, which makes it exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perfledger.llm import texts

MOST_RESIDUAL = 127  # a stored difference takes one byte


@dataclass(frozen=True)
class Infilling:
    """The three markers, the seed of all draws, and how many of a hundred texts stay plain or begin with the suffix."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"
    seed: int = 1
    plain_percent: int = 10
    suffix_first_percent: int = 20


class RankIndex:
    """The byte offset of every code point in a stretch of UTF-8, as fitted lines and one byte for each code point."""

    def __init__(self, data: np.ndarray):
        firsts, bases, slopes, residuals, rank = [], [], [], [], 0
        for at in range(0, len(data) + 1, texts.SLICE_BYTES):  # in blocks, so that a very long text needs no wide arrays
            begins = np.flatnonzero((data[at : at + texts.SLICE_BYTES] & 0xC0) != 0x80) + at
            if at + texts.SLICE_BYTES > len(data):
                begins = np.append(begins, len(data))  # the end is a boundary too
            if len(begins):
                first, slope, residual = _fitted_lines(begins)
                firsts.append(first + rank)
                bases.append(begins[first])
                slopes.append(slope)
                residuals.append(residual)
                rank += len(begins)
        self.first, self.base, self.slope, self.residual = map(np.concatenate, (firsts, bases, slopes, residuals))

    def offsets(self, ranks: np.ndarray) -> np.ndarray:
        """Where the code points with the given places in the stretch begin."""
        line = np.searchsorted(self.first, ranks, "right") - 1
        return _on_line(self.base[line], self.slope[line], ranks - self.first[line]) + self.residual[ranks]


def _on_line(base: np.ndarray, slope: np.ndarray, steps: np.ndarray) -> np.ndarray:
    return base + np.rint(slope * steps).astype(np.int64)


def _fitted_lines(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First places and slopes of lines through ``offsets``, halved until all offsets are near, and the differences."""
    first = np.zeros(1, np.int64)
    while True:
        end = np.append(first[1:], len(offsets))
        slope = (offsets[end - 1] - offsets[first]) / np.maximum(end - 1 - first, 1)
        length = end - first
        steps = np.arange(len(offsets)) - np.repeat(first, length)
        residual = offsets - _on_line(np.repeat(offsets[first], length), np.repeat(slope, length), steps)
        far = np.maximum.reduceat(np.abs(residual), first) > MOST_RESIDUAL
        if not far.any():
            return first, slope, residual.astype(np.int8)
        first = np.union1d(first, (first + end)[far] // 2)


def _code_points(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """How many code points each text has."""
    begins = (data & 0xC0) != 0x80
    return np.array([np.count_nonzero(begins[a:b]) for a, b in zip(ends[:-1], ends[1:])], np.int64)


def _draws(seed: int, doc_id: object) -> list[int]:
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return [int.from_bytes(digest[i : i + 4]) for i in (0, 4, 8, 12)]


def fill_in_middle(docs: DataFrame, how: Infilling = Infilling()) -> DataFrame:
    """Each text as a training example for filling in its middle.

    Returns ``doc_id``, the length ``n`` in code points, the ``form``, the code
    points ``prefix_chars`` and ``middle_chars`` of the first two parts, and the
    ``output``.  Forms are ``psm`` (prefix, suffix, middle), ``spm`` (suffix,
    prefix, middle), each part after its marker, and ``plain``, the text as it is,
    whose part lengths are null.

    All draws come from ``seed`` and ``doc_id``, so repeated rows give equal
    results and a repeated run does too; null ids share one draw.  A null text is
    an empty one.  Empty texts, and texts that hold a marker, stay plain.  Other
    columns are ignored.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    prefix, suffix, middle = (m.encode() for m in (how.prefix, how.suffix, how.middle))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts.slices(batches):
            data, ends = texts.flat(batch["text"])
            index = RankIndex(data)
            first = np.concatenate([[0], np.cumsum(_code_points(data, ends))])
            length = np.diff(first)
            draws = np.array([_draws(how.seed, i) for i in batch["doc_id"].to_pylist()], np.int64).reshape(-1, 4)
            cuts = np.sort(draws[:, :2] % (length[:, None] + 1), axis=1)
            places = index.offsets(first[:-1, None] + cuts)
            forms, outputs = [], []
            for a, b, (x, y), (_, _, plain, order) in zip(ends[:-1], ends[1:], places, draws):
                text = data[a:b].tobytes()
                if not text or plain % 100 >= 100 - how.plain_percent or any(m in text for m in (prefix, suffix, middle)):
                    form, output = "plain", text
                else:
                    parts = (prefix + text[: x - a], suffix + text[y - a :], middle + text[x - a : y - a])
                    form = "spm" if order % 100 < how.suffix_first_percent else "psm"
                    output = b"".join(parts if form == "psm" else (parts[1], parts[0], parts[2]))
                forms.append(form)
                outputs.append(output)
            plain = np.array(forms) == "plain"
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(length), pa.array(forms, pa.string()), pa.array(cuts[:, 0], mask=plain), pa.array(cuts[:, 1] - cuts[:, 0], mask=plain), pa.array(outputs, pa.binary()).cast(pa.string())],
                ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"],
            )

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n long, form string, prefix_chars long, middle_chars long, output string")


def restored_text(how: Infilling = Infilling(), output: str = "output", form: str = "form") -> Column:
    """The text that an output of :func:`fill_in_middle` was made from."""
    markers = "|".join(rf"\Q{m}\E" for m in (how.prefix, how.suffix, how.middle))
    one, two, three = (F.get(F.split(output, markers), F.lit(i)) for i in (1, 2, 3))
    return (
        F.when(F.col(form) == "psm", F.concat(one, three, two))
        .when(F.col(form) == "spm", F.concat(two, three, one))
        .otherwise(F.col(output))
    )

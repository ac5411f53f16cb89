"""Exact duplicates and fill-in-the-middle examples.  All texts are made up for the test."""

import hashlib
import random
import re

import numpy as np
from pyspark.sql import functions as F

from perfledger.llm import infilling, recipes

SCHEMA = "doc_id long, text string"


def single_spaced(text):
    return re.sub(r"[\x20\x09-\x0d]+", " ", text or "")


def odd_texts(seed):
    draw = random.Random(seed)
    words = ["the", "éclair", "ß", "日本語", "x", "a,b", " ", "\U0001f600"]
    rows = [(None, "no id"), (None, "no  id"), (4, None), (5, ""), (6, " "), (7, "\t\n "), (8, "x" * 200_000), (9, "x" * 200_001), (3, "twice"), (3, "twice")]
    for i in range(10, 90):
        text = "".join(draw.choice(words) + draw.choice([" ", "  ", "\n", "\r\n\t"]) for _ in range(draw.choice([1, 3, 50, 2000])))
        rows += [(i, text), (1000 - i, re.sub(r"\s*\n", " ", text) if i % 2 else text)]
        rows += [(2000 + i, text + "!")] if i % 5 == 0 else []
    draw.shuffle(rows)
    return rows


def test_duplicates_equal_plain_grouping(spark):
    rows = odd_texts(1)
    found = recipes.exact_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(single_spaced(text), []).append(doc_id)
    expected = []
    for text, ids in groups.items():
        ids.sort(key=lambda i: (i is None, i))
        expected += [(i, ids[0], len(ids), place == 0, hashlib.sha256(text.encode()).hexdigest()) for place, i in enumerate(ids)]
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, expected))


def test_chunks_with_one_identifier_are_told_apart(spark):
    names = {}
    for i in range(5000):
        names.setdefault(recipes.chunk_name(f"text {i}".encode(), 0, 2), []).append(i)
    a, b = next(same for same in names.values() if len(same) > 1)[:2]
    docs = spark.createDataFrame([(1, f"text {a}"), (2, f"text {b}"), (3, f"text {a}")], SCHEMA)
    assert recipes.ambiguous_names(docs, 0, 2).count() == 1
    assert sorted((r["doc_id"], r["keep_id"]) for r in recipes.exact_duplicates(docs, 2).collect()) == [(1, 1), (2, 2), (3, 1)]


def test_duplicates_of_an_empty_table_and_clashing_columns(spark):
    docs = spark.createDataFrame([(1, "a", "r"), (2, "a", "s")], SCHEMA + ", recipe string")
    assert sorted(r["kept"] for r in recipes.exact_duplicates(docs).collect()) == [False, True]
    assert recipes.exact_duplicates(docs.limit(0)).count() == 0


def test_chunks_depend_on_their_own_text_alone():
    import pyarrow as pa

    draw = random.Random(3)
    body = " ".join(str(draw.randint(0, 9999)) for _ in range(20_000))
    alone, _ = recipes.one_spaced(pa.array([body]))
    later, offsets = recipes.one_spaced(pa.array(["intro of another text", "some words first " + body, "z"]))
    a = recipes.chunk_starts(alone, np.array([0, len(alone)]))
    b = recipes.chunk_starts(later, offsets) - (offsets[2] - len(alone))
    assert len(a) > 20 and set(a[1:]) <= set(b)


def plain_example(doc_id, text):
    """The same example, by slices of a Python string."""
    text, n = text or "", len(text or "")
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in (0, 8, 16, 24)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return doc_id, n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    p, s, m = "<P>" + text[:a], "<S>" + text[b:], "<M>" + text[a:b]
    return (doc_id, n, "spm", a, b - a, s + p + m) if h[3] % 100 < 20 else (doc_id, n, "psm", a, b - a, p + s + m)


def test_examples_equal_plain_slices_and_give_the_text_back(spark):
    rows = [r for r in odd_texts(2) if r[0] is not None] + [(5000 + i, t) for i, t in enumerate(["<P>", "a<S>b", "<", "<P", "P>", "<<S", "é" * 70_000 + "x" * 70_000] * 5)]
    made = infilling.fill_in_middle(spark.createDataFrame(rows, SCHEMA)).withColumn("restored", infilling.restored_text())
    found = sorted((tuple(r) for r in made.collect()), key=str)
    assert found == sorted(((*plain_example(*r), r[1] or "") for r in rows), key=str)
    assert {f[2] for f in found} == {"plain", "psm", "spm"}


def test_examples_of_null_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "some text", 1), (None, "some text", 2)], SCHEMA + ", output int")
    assert infilling.fill_in_middle(docs).distinct().count() == 1
    assert infilling.fill_in_middle(docs.limit(0)).count() == 0
    assert infilling.fill_in_middle(docs).select(F.sum("n")).first()[0] == 18


def test_rank_index_is_exact_across_blocks(monkeypatch):
    monkeypatch.setattr(infilling.texts, "SLICE_BYTES", 1000)
    draw = random.Random(4)
    text = "".join(draw.choice("aé日\U0001f600") * draw.choice([1, 5, 400]) for _ in range(300))
    index = infilling.RankIndex(np.frombuffer(text.encode(), np.uint8))
    sizes = np.cumsum([0, *(len(c.encode()) for c in text)])
    assert (index.offsets(np.arange(len(text) + 1)) == sizes).all()

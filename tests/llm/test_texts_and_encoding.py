"""Encoding, token files and length histograms against the tokenizer itself.  All texts are made up for the test."""

import hashlib
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from perfledger.llm import bpe, lengths, texts, token_files
from perfledger.session import fresh_path
from pyspark.sql.types import LongType

ODD_TEXTS = ["", None, "  \n", "a  b \n\n  c  d　 e", "it's 's'' ''''re <|endoftext|> x.y,z", "Éá été! 12.5%", "x" * 300, "One two. " * 90]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def definition(request):
    return bpe.read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], request.param))


def odd_docs(spark):
    rows = [(i, t, "extra") for i, t in enumerate(ODD_TEXTS)] + [(3, ODD_TEXTS[3], "extra"), (None, "no id", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")


def test_leaves_join_to_the_encoding_of_the_whole_text(definition):
    encoder = bpe.PieceEncoder(definition)
    draw = random.Random(5)
    syllables = ["a", "the", "ing", "'s", "''", "é", "é", " ", "\n", "  ", "1", "23", "!", "<|endoftext|>", "ß", "日本", "q", "ABC", "'re"]
    for _ in range(300):
        text = "".join(draw.choices(syllables, k=draw.randint(2, 300)))
        size = draw.randint(5, 120)
        leaves = [text[i : i + size] for i in range(0, len(text), size)]
        while len(leaves) > 1:
            sides = list(zip(leaves, encoder.plain(leaves)))
            joined = [bpe.join_encodings(encoder.plain, *sides[i : i + 2], window=16) for i in range(0, len(sides) - 1, 2)]
            assert [ids for _, ids in joined] == encoder.plain([t for t, _ in joined])
            leaves = [t for t, _ in joined] + leaves[len(joined) * 2 :]


def test_encoding_equals_the_tokenizer_for_any_leaf_size(spark, definition):
    encoder = bpe.PieceEncoder(definition)
    docs = odd_docs(spark)
    want = sorted((r["doc_id"] if r["doc_id"] is not None else -1, encoder.plain([r["text"] or ""])[0]) for r in docs.collect())
    for leaf_chars in (50, 10_000):
        rows = bpe.encode_texts(docs, definition, ["ids", "n_tokens", "decoded_sha256"], leaf_chars).collect()
        assert sorted((r["doc_id"] if r["doc_id"] is not None else -1, r["ids"]) for r in rows) == want
        for r in rows:
            decoded = encoder.tokenizer.decode(r["ids"], skip_special_tokens=False)
            assert (r["n_tokens"], r["decoded_sha256"]) == (len(r["ids"]), hashlib.sha256(decoded.encode()).hexdigest())


def test_no_rows_encode_to_no_rows(spark, definition):
    assert bpe.encode_texts(odd_docs(spark).limit(0), definition).count() == 0


def test_direct_codes_read_any_place_and_round_trip():
    ids = np.random.default_rng(1).choice([0, 7, 255, 256, 50_000, 70_000, 2**32 - 1], 3000).astype(np.uint32)
    codes = token_files.DirectCodes.from_bytes(token_files.DirectCodes.encode(ids).to_bytes())
    places = np.random.default_rng(2).integers(0, len(ids), 500)
    assert codes.span(0, len(ids)).tolist() == ids.tolist()
    for a, b in np.sort(places.reshape(-1, 2)).tolist():
        assert codes.span(a, b).tolist() == ids[a:b].tolist()
    assert codes.at(places).tolist() == ids[places].tolist()
    assert len(token_files.DirectCodes.from_bytes(token_files.DirectCodes.encode(ids[:0]).to_bytes()).span(0, 0)) == 0


def test_token_files_hold_every_document_in_order(spark, definition):
    encoder = bpe.PieceEncoder(definition)
    path = fresh_path(spark, "token-files")
    docs = odd_docs(spark).filter("doc_id IS NOT NULL")
    token_files.write_token_files(docs, definition, path, end_id=0)
    start, want = 0, []
    for r in docs.orderBy("doc_id", "text").collect():
        ids = np.array(encoder.plain([r["text"] or ""])[0] + [0], "<u4")
        want.append((r["doc_id"], start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert [tuple(r) for r in token_files.document_digests(token_files.read_token_files(spark, path)).orderBy("start").collect()] == want


def test_any_token_is_found_by_document_and_place(spark, definition):
    encoder = bpe.PieceEncoder(definition)
    path = fresh_path(spark, "token-files")
    docs = odd_docs(spark)
    token_files.write_token_files(docs, definition, path, end_id=0)
    want = set()
    for r in docs.filter("doc_id IS NOT NULL").collect():
        want |= {(r["doc_id"], place, token) for place, token in enumerate([*encoder.plain([r["text"] or ""])[0], 0])}
    asked = [(i, place) for i, place, _ in want] + [(3, 10**6), (3, -1), (99, 0), (None, 0), (0, None), (3, 1)]
    places = spark.createDataFrame(asked, "doc_id long, place long")
    blocks = token_files.read_token_files(spark, path)
    found = [tuple(r) for r in token_files.tokens_at(blocks, places).collect()]
    assert set(found) == want and len(found) == len(want) + len(encoder.plain([ODD_TEXTS[3]])[0]) + 1  # document 3 is there twice
    assert token_files.tokens_at(blocks, places.limit(0)).count() == 0


def test_a_folder_without_documents(spark, definition):
    path = fresh_path(spark, "token-files")
    token_files.write_token_files(odd_docs(spark).limit(0), definition, path, end_id=0)
    assert token_files.document_digests(token_files.read_token_files(spark, path)).count() == 0


def test_context_limits_equal_sums_over_all_lengths(spark):
    found = [0, 3, 3, 1023, 1024, 5000, 5000, 5001]
    frame = spark.createDataFrame([(n,) for n in [*found, None]], "n_tokens long")
    for r in lengths.context_limits(lengths.length_histogram(frame)).collect():
        limit = r["context_limit"]
        assert r["documents"] == found.count(limit)
        assert r["longer_documents"] == sum(n > limit for n in found)
        assert r["truncated_tokens"] == sum(min(n, limit) for n in found)
        assert r["total_tokens"] == sum(found)
    assert lengths.context_limits(lengths.length_histogram(frame.limit(0))).count() == 0


def test_words_are_runs_without_ascii_space():
    words = texts.Words(pa.array(["A b\x0bc", None, "", " b d ", "c"]), fold_case=True)
    assert words.counts().tolist() == [3, 0, 0, 1, 1]
    assert words.hashes[2] == words.hashes[4] and len(set(words.hashes.tolist())) == 4


def test_long_texts_reach_python_a_few_at_a_time(spark):
    docs = spark.range(0, 4000, 1, 1).selectExpr("id AS doc_id", "repeat('word ', 2000) AS text")

    def received(column: pa.Array) -> pa.Array:
        return pa.array([column.buffers()[2].size] * len(column), pa.int64())

    found = texts.annotate(docs, "bytes", LongType(), received, ["doc_id"]).agg({"doc_id": "count", "bytes": "max"}).first()
    assert found["count(doc_id)"] == 4000
    assert found["max(bytes)"] <= 2 * texts.BATCH_BYTES


def test_free_memory_is_given_back_after_each_batch(monkeypatch):
    given_back = []

    class Pool:
        def release_unused(self):
            given_back.append(True)

    monkeypatch.setattr(pa, "default_memory_pool", Pool)
    batch = pa.RecordBatch.from_arrays([pa.array(["one", "two"])], ["text"])
    assert [piece.num_rows for piece in texts.slices(iter([batch] * 3), size=3)] == [1] * 6
    assert len(given_back) == 3

"""One job per operator over the tables of a corpus folder: ``job(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perfledger.llm import bpe, decontaminate, fluency, infilling, language, lengths, licenses, recipes, rules, sharding, similarity, texts, token_files
from perfledger.session import fresh_path

SHARDS = 16
END_ID = 0


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer(name: str) -> str:
    """The definition of a tokenizer in the folder that TOKENIZER_DIR names."""
    return bpe.read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], name))


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to, to compare corpora across systems."""
    return bpe.encode_texts(_table(spark, tables_dir, "documents"), tokenizer("word_bpe_49k.json"), ["n_tokens", "ids_sha256", "decoded_sha256"])


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document, learned from those that are not held out."""
    docs = _table(spark, tables_dir, "documents")
    filters = language.learn_languages(docs.filter(~language.held_out()))
    found = language.identify_languages(docs, filters, keep=["doc_id"])
    return found.select("doc_id", language.held_out().alias("held_out"), "language.lang_pred", "language.score")


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of every document and whether the learned rules keep it."""
    docs = _table(spark, tables_dir, "documents")
    learned = rules.learn_rules(docs, _table(spark, tables_dir, "labels"))
    found = rules.text_statistics(docs, keep=["doc_id"]).withColumn("base_failed", rules.base_failed("statistics"))
    kept = ~F.col("base_failed") & rules.verdict(learned, "statistics")
    return found.select("doc_id", *(f"statistics.{x}" for x in rules.STATISTICS[:5]), "base_failed", kept.alias("kept"))


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many documents and tokens every context limit leaves."""
    encoded = bpe.encode_texts(_table(spark, tables_dir, "documents"), tokenizer("byte_bpe_50k.json"), ["n_tokens"])
    return lengths.context_limits(texts.written(lengths.length_histogram(encoded), "length-histogram"))


def token_file_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes all documents as token files and returns each one's place and checksum as read back."""
    path = fresh_path(spark, "token-files")
    token_files.write_token_files(_table(spark, tables_dir, "documents"), tokenizer("byte_bpe_50k.json"), path, END_ID)
    return token_files.document_digests(token_files.read_token_files(spark, path))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard and slot of every document, in shards of near equal bytes."""
    placed = sharding.shard_by_bytes(_table(spark, tables_dir, "documents"), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark passage that a document holds, changed words included."""
    return decontaminate.find_passages(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that documents carry notices of."""
    return licenses.scan_licenses(_table(spark, tables_dir, "documents"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The component of every document among documents that share 85 % of their four-word shingles."""
    return similarity.similar_components(_table(spark, tables_dir, "documents"), similarity.Shingles(4, 85))


def document_fluency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How usual the wording of every document is in the corpus."""
    return fluency.score_fluency(_table(spark, tables_dir, "documents"))


def text_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents repeat the text of another one, white space aside."""
    return recipes.exact_duplicates(_table(spark, tables_dir, "documents"))


def infilling_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document as a fill-in-the-middle example and of the text restored from it."""
    made = infilling.fill_in_middle(_table(spark, tables_dir, "documents"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"), F.sha2(infilling.restored_text(), 256).alias("restored_sha256"))

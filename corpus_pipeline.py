"""From raw documents to token ids: the stages that prepare a corpus for training.

Each stage takes what its predecessor kept, rejects documents for good, and
hands on the columns of ``documents``; the last one returns the token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from perfledger.llm import bpe, decontaminate, language, queries, rules, similarity, texts


def good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that are too short, repeat themselves or break a learned quality rule."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    learned = rules.learn_rules(docs, labels)
    name = texts.free_name(docs.columns, "statistics")
    found = rules.text_statistics(docs, name)
    return found.filter(~rules.base_failed(name) & rules.verdict(learned, name)).select(*docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents in none of the corpus's languages."""
    filters = language.learn_languages(docs.filter(~language.held_out()))
    least = language.least_scores(docs.filter(language.held_out()), filters)
    name = texts.free_name(docs.columns, "language")
    found = language.identify_languages(docs, filters, name)
    return found.filter(language.is_typical(name, least)).select(*docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group that shares 80 % of its five-word shingles."""
    return similarity.drop_similar(docs, similarity.Shingles(5, 80))


def without_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark passage."""
    return decontaminate.drop_contaminated(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def token_ids(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The token ids of every remaining document."""
    return bpe.encode_texts(docs, queries.tokenizer("word_bpe_49k.json"), ["n_tokens", "ids"])


STAGES = [
    ("quality rules", good_quality),
    ("language", known_language),
    ("near duplicates", one_of_each),
    ("benchmark passages", without_benchmarks),
    ("token ids", token_ids),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the documents of a folder; each stage's result is written before the next begins."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = texts.written(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs

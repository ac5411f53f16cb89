"""Token counts of a corpus from an exact histogram of document lengths.

The histogram has a row per distinct length, so it is tiny beside the corpus,
and suffix sums over it answer for every context limit how many documents fit,
how many tokens remain when longer ones are cut, and any quantile.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Lengths summed together before the sums run over all lengths.
BAND = 1024


def length_histogram(lengths: DataFrame) -> DataFrame:
    """``n_tokens`` with the number of ``documents`` of exactly that length; null lengths are left out."""
    return lengths.filter(F.col("n_tokens").isNotNull()).groupBy("n_tokens").agg(F.count("*").alias("documents"))


def context_limits(histogram: DataFrame) -> DataFrame:
    """What each context limit does to the corpus, with a row per distinct length.

    ``longer_documents`` exceed the limit; ``truncated_tokens`` are left when
    those are cut to it, ``total_tokens`` without cutting; ``fitting_share`` is
    the share of documents that fit, so the smallest limit with a share of q or
    more is the q-quantile of the lengths.  No rows give no rows.  The histogram
    is read twice, so give it as a written table.
    """
    banded = histogram.withColumn("band", F.floor(F.col("n_tokens") / BAND))
    tokens = F.col("documents") * F.col("n_tokens")
    after = Window.orderBy(F.desc("band")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    bands = banded.groupBy("band").agg(F.sum("documents").alias("band_documents"), F.sum(tokens).alias("band_tokens"))
    bands = bands.select(
        "band",
        F.coalesce(F.sum("band_documents").over(after), F.lit(0)).alias("later_documents"),
        F.coalesce(F.sum("band_tokens").over(after), F.lit(0)).alias("later_tokens"),
        F.sum("band_documents").over(everything).alias("all_documents"),
        F.sum("band_tokens").over(everything).alias("total_tokens"),
    )
    longer = Window.partitionBy("band").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    suffix = banded.join(bands, "band").select(
        F.col("n_tokens").alias("context_limit"),
        "documents",
        (F.coalesce(F.sum("documents").over(longer), F.lit(0)) + F.col("later_documents")).alias("longer_documents"),
        (F.coalesce(F.sum(tokens).over(longer), F.lit(0)) + F.col("later_tokens")).alias("longer_tokens"),
        "all_documents",
        "total_tokens",
    )
    return suffix.select(
        "context_limit",
        "documents",
        "longer_documents",
        (F.col("total_tokens") - F.col("longer_tokens") + F.col("longer_documents") * F.col("context_limit")).alias("truncated_tokens"),
        "total_tokens",
        (1 - F.col("longer_documents") / F.col("all_documents")).alias("fitting_share"),
    )

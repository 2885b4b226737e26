"""Mergeable mean summaries: (total, count) per key, merged across batches.

A mean is kept as its sum and count; summaries from separate loads merge by
adding both parts, in any grouping or order, and the division happens last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.operators.questions import brazil_prices, is_brazil
from tradelens.functions.text import ws_trim


def summarise(rows: DataFrame, keys: list[str], value: str = "price") -> DataFrame:
    """Summary of ``value`` per ``keys``: ``price_total`` and ``n``."""
    return rows.where(F.col(value).isNotNull()).groupBy(*keys).agg(
        F.sum(value).alias("price_total"), F.count(value).alias("n")
    )


def merge_summaries(summaries: DataFrame, keys: list[str]) -> DataFrame:
    """Add up summaries per ``keys`` and derive ``avg_price``."""
    return (
        summaries.groupBy(*keys)
        .agg(F.sum("price_total").alias("price_total"), F.sum("n").alias("n"))
        .withColumn("avg_price", F.col("price_total") / F.col("n"))
    )


def unique_summaries(summaries: DataFrame) -> DataFrame:
    """One row per ``summary_id`` (re-delivered summaries are identical copies)."""
    return summaries.dropDuplicates(["summary_id"])


def merged_price_means(summaries: DataFrame) -> DataFrame:
    """Overall ``price_total, n, avg_price`` per (country, year, flow) as
    written; a NULL flow is a group of its own."""
    keys = ["country", "year", "flow"]
    return merge_summaries(unique_summaries(summaries), keys).select(
        *keys, "price_total", "n", "avg_price"
    )


def brazil_means_with_new_lines(summaries: DataFrame, lines: DataFrame) -> DataFrame:
    """Brazil's mean price per year over earlier batch summaries (any flow,
    country trimmed and lower-cased) together with newly landed lines."""
    old = (
        unique_summaries(summaries)
        .where(is_brazil(ws_trim(F.col("country"))))
        .select("year", "price_total", "n")
    )
    new = summarise(brazil_prices(lines), ["year"])
    merged = merge_summaries(old.unionByName(new), ["year"])
    return merged.select(
        "year", F.col("price_total").alias("total_price"), "n", "avg_price"
    )

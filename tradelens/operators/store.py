"""Maintenance of the cleaned store: re-runs, incremental loads, merges.

The store holds cleaned lines (line_id, src_file, value, cleaned_at).  Every
operation is a per-file set operation expressed as joins on ``src_file`` or
``file_name``: the per-file tables (one row per delivery) are small next to
the lines, and adaptive execution turns their joins into broadcasts when the
runtime size allows and splits skewed file partitions otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.functions.text import file_name
from tradelens.operators.cleaning import clean_lines


def dedupe_store(store: DataFrame) -> DataFrame:
    """Keep only the rows of each file's earliest cleaning run (its smallest
    ``cleaned_at``); rows appended by later runs of the same file go."""
    first_run = store.groupBy("src_file").agg(F.min("cleaned_at").alias("cleaned_at"))
    return store.join(first_run, ["src_file", "cleaned_at"], "left_semi").select(
        "line_id", "src_file", "value", "cleaned_at"
    )


def new_deliveries(landed: DataFrame, store: DataFrame) -> DataFrame:
    """Landed rows of deliveries whose ``src_file`` is not in the store yet."""
    known = store.select("src_file").distinct()
    return landed.join(known, "src_file", "left_anti")


def incremental_clean(landed: DataFrame, store: DataFrame) -> DataFrame:
    """Cleaned lines of new deliveries only: ``line_id, src_file, value``.

    After these rows are appended, the same call returns nothing, so a
    repeated or restarted run adds no delivery twice.
    """
    fresh = clean_lines(new_deliveries(landed, store), keep=("line_id", "src_file"))
    return fresh.select("line_id", "src_file", F.col("cleaned").alias("value"))


def latest_deliveries(landed: DataFrame) -> DataFrame:
    """``file_name, src_file`` of the latest delivery of each file name: the
    largest arrived_at, ties to the larger path."""
    per_file = landed.groupBy("src_file").agg(F.max("arrived_at").alias("arrived_at"))
    return (
        per_file.withColumn("file_name", file_name("src_file"))
        .groupBy("file_name")
        .agg(F.max(F.struct("arrived_at", "src_file")).alias("_latest"))
        .select("file_name", F.col("_latest.src_file").alias("src_file"))
    )


def fresh_lines(landed: DataFrame) -> DataFrame:
    """Cleaned lines of the latest delivery of each file name:
    ``file_name, src_file, line_id, value``."""
    latest = latest_deliveries(landed)
    rows = landed.join(latest.select("src_file"), "src_file", "left_semi")
    cleaned = clean_lines(rows, keep=("line_id", "src_file"))
    return cleaned.select(
        file_name("src_file").alias("file_name"), "src_file", "line_id", F.col("cleaned").alias("value")
    )


def upsert_by_file(landed: DataFrame, store: DataFrame) -> DataFrame:
    """The store after replacing, for every file name that landed, its rows
    by the cleaned lines of the name's latest delivery: ``line_id, src_file,
    value, cleaned_at``, the last NULL for lines cleaned just now.

    Applying it twice gives the same store.
    """
    names = landed.select(file_name("src_file").alias("file_name")).distinct()
    kept = (
        store.withColumn("file_name", file_name("src_file"))
        .join(names, "file_name", "left_anti")
        .select("line_id", "src_file", "value", "cleaned_at")
    )
    fresh = fresh_lines(landed).withColumn("cleaned_at", F.lit(None).cast("timestamp"))
    return kept.unionByName(fresh.select(*kept.columns))


def diff_by_file(landed: DataFrame, store: DataFrame) -> DataFrame:
    """Per file name in both the store and the landing: stored and fresh line
    counts, and fresh lines missing from the store (``added``) and stored
    lines missing from the fresh cleaning (``removed``), as multisets.

    Lines are counted per (file_name, value) on each side and the two count
    tables are full-outer-joined, so no line is ever compared pairwise.
    """
    stored = (
        store.select(file_name("src_file").alias("file_name"), "value")
        .groupBy("file_name", "value")
        .agg(F.count(F.lit(1)).alias("s"))
    )
    fresh = fresh_lines(landed).groupBy("file_name", "value").agg(F.count(F.lit(1)).alias("f"))
    both_names = (
        store.select(file_name("src_file").alias("file_name"))
        .distinct()
        .join(landed.select(file_name("src_file").alias("file_name")).distinct(), "file_name")
    )
    s, f = F.coalesce(F.col("s"), F.lit(0)), F.coalesce(F.col("f"), F.lit(0))
    per_value = (
        stored.join(fresh, ["file_name", "value"], "full_outer")
        .join(both_names, "file_name", "left_semi")
        .groupBy("file_name")
        .agg(
            F.sum(s).alias("stored"),
            F.sum(f).alias("fresh"),
            F.sum(F.greatest(f - s, F.lit(0))).alias("added"),
            F.sum(F.greatest(s - f, F.lit(0))).alias("removed"),
        )
    )
    zero = F.lit(0).cast("long")
    return both_names.join(per_value, "file_name", "left").select(
        "file_name",
        F.coalesce(F.col("stored"), zero).alias("stored"),
        F.coalesce(F.col("fresh"), zero).alias("fresh"),
        F.coalesce(F.col("added"), zero).alias("added"),
        F.coalesce(F.col("removed"), zero).alias("removed"),
    )

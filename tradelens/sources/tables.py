"""Readers for the landed tables and for raw delimited text files."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradelens.functions.staging import pinned
from tradelens.session import table_path


#: Session setting: round-robin every scan over so many partitions before parsing.
SCAN_PARTITIONS = "spark.tradelens.scanPartitions"


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan over SCAN_PARTITIONS tasks, if the session sets it.

    By default a scan keeps its splits, nothing is shuffled and filters reach the
    files.  The setting is for tables stored as one row group, which would
    otherwise be parsed in one task.
    """
    partitions = df.sparkSession.conf.get(SCAN_PARTITIONS, None)
    if not partitions or df.isStreaming:
        return df
    # Pinned columns keep later filters (which may carry whole parses) above
    # the repartition, so they run in the spread tasks, not the scan task.
    spread_df = df.repartition(int(partitions))
    return spread_df.select(*[pinned(F.col(c)).alias(c) for c in spread_df.columns])


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A Parquet table ``<data_dir>/<name>.parquet``.

    Only the columns and rows a plan uses are read: Catalyst prunes the
    projection and pushes filters into the Parquet scan.
    """
    return spread(spark.read.parquet(table_path(data_dir, name)))


def trade_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed transaction lines: line_id, src_file, line_no, value, arrived_at."""
    return read_table(spark, data_dir, "trade_lines")


def cleaned_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned store: line_id, src_file, value, cleaned_at."""
    return read_table(spark, data_dir, "cleaned_lines")


def price_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-batch price summaries of earlier loads."""
    return read_table(spark, data_dir, "price_summaries")


def fire_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw forest-fire observation lines: line_id, src_file, line_no, value."""
    return read_table(spark, data_dir, "fire_lines")


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Scan delimited text files (a file, a glob, or a folder with all its subfolders) into landed-line rows.

    Returns line_id, src_file, line_no, value, arrived_at (the file's modification
    time) and split_start (where the file split that holds the line begins).
    ``line_no`` is NULL until :func:`number_lines` fills it in, which needs another look
    at the files.  A line break is ``\\n``, ``\\r\\n`` or ``\\r``; the break itself is
    removed, and so is a byte-order mark that opens a file.
    """
    return spark.read.option("recursiveFileLookup", "true").text(path).select(
        F.monotonically_increasing_id().alias("line_id"),
        F.col("_metadata.file_path").alias("src_file"),
        F.lit(None).cast("long").alias("line_no"),
        "value",
        F.col("_metadata.file_modification_time").alias("arrived_at"),
        F.col("_metadata.file_block_start").alias("split_start"),
    )


def number_lines(rows: DataFrame, lines: DataFrame) -> DataFrame:
    """``rows``, taken from ``lines`` of :func:`read_text_lines`, with their 1-based number in the file.

    Filter first: only the rows left are joined.  Ids rise within a file split, so
    a line's number follows from its id and the rows of the file's earlier splits,
    a table with one row per split, as Spark's driver lists them to plan the scan.  That table
    is broadcast, so the rows stay where they are and no text is shuffled.  The upper bits of an id tell
    the partition that read the line, so a line only meets the splits that were read with it,
    however many its file has.  Both sides come from the one listing of files in ``lines``,
    so a file that lands meanwhile changes nothing.
    """
    partition = lambda line_id: F.shiftright(line_id, 33)
    splits = lines.groupBy("src_file", "split_start").agg(
        F.min("line_id").alias("first_id"), F.count(F.lit(1)).alias("lines")
    )
    in_file = Window.partitionBy("src_file").orderBy("split_start")
    splits = splits.select(
        F.col("src_file").alias("_file"), partition("first_id").alias("_partition"), "first_id", "lines",
        (F.sum("lines").over(in_file) - F.col("lines")).alias("lines_before"),
    )
    place = F.col("line_id") - F.col("first_id")
    together = (F.col("src_file") == F.col("_file")) & (partition("line_id") == F.col("_partition"))
    found = rows.join(F.broadcast(splits), together & (place >= 0) & (place < F.col("lines")))
    return found.withColumn("line_no", F.col("lines_before") + place + 1).select(*rows.columns)


def path_below(folder: str) -> Column:
    """``src_file`` of :func:`read_text_lines` as a plain path relative to ``folder`` (an absolute path or URI)."""
    scheme = "^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?"
    root = re.sub("/+", "/", re.sub(scheme, "", folder)).rstrip("/") + "/"
    # File paths are percent-encoded, with a plus sign left as it is.
    decoded = F.url_decode(F.replace("src_file", F.lit("+"), F.lit("%2B")))
    full = F.regexp_replace(F.regexp_replace(decoded, scheme, ""), "^/+", "/")
    return F.when(F.startswith(full, F.lit(root)), F.substring(full, len(root) + 1, 1 << 30)).otherwise(full)

"""What becomes of transactions when their file is delivered again.

Each distinct ``src_file`` is one delivery of its file name.  Deliveries of a name are ordered
by their first arrival, ties by path, and the last one counts.  If a delivery repeats a line
number, its row with the smallest line_id counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelens.functions.text import file_name
from tradelens.operators.cleaning import classify, cleaned_text, typed_columns
from tradelens.schema import EMITTED

KEYS = ("country", "year", "flow")


def deliveries_of(lines: DataFrame) -> DataFrame:
    """``src_file`` and ``arrived_at`` (its smallest) of each delivery."""
    return lines.groupBy("src_file").agg(F.min("arrived_at").alias("arrived_at"))


def lines_of(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """``lines`` of these deliveries.  What arrived before all of them is not read from the files."""
    since = deliveries.agg(F.min("arrived_at")).first()[0]
    return lines.where(F.col("arrived_at") >= F.lit(since)).join(deliveries.select("src_file"), "src_file", "left_semi")


def _emitted(lines: DataFrame) -> DataFrame:
    """``src_file, line_no, line_id`` and the typed fields of all lines; the fields are NULL unless the line is emitted."""
    parsed = classify(lines, keep=("src_file", "line_no", "line_id"))
    fields = F.when(F.col("status") == EMITTED, F.col("fields"))
    return parsed.select("src_file", "line_no", "line_id", "status", fields.alias("fields"), "year") \
        .select("src_file", "line_no", "line_id", "status", *typed_columns(F.col("fields"), F.when(F.col("status") == EMITTED, F.col("year"))))


def price_summaries_by_delivery(lines: DataFrame) -> DataFrame:
    """``src_file, arrived_at, country, year, flow, price_total, n`` of each delivery.

    A delivery without any price has one row too, with ``n`` = 0, so that it is known.
    """
    priced = F.col("price").isNotNull()
    rows = _emitted(lines).select("src_file", "line_no", "line_id", "price", *[F.when(priced, F.col(k)).alias(k) for k in KEYS])
    first = rows.groupBy("src_file", "line_no").agg(F.min(F.struct("line_id", "price", *KEYS)).alias("line"))
    sums = first.select("src_file", "line.*").groupBy("src_file", *KEYS) \
        .agg(F.coalesce(F.sum("price"), F.lit(0.0)).alias("price_total"), F.count("price").alias("n"))
    return sums.join(deliveries_of(lines), "src_file").select("src_file", "arrived_at", *KEYS, "price_total", "n")


def current_means(summaries: DataFrame) -> DataFrame:
    """Means over the last delivery of each file name: ``country, year, flow, price_total, n, avg_price``.

    Replaced deliveries are left out, not subtracted, so their prices leave no rounding error behind.
    """
    last = deliveries_of(summaries).groupBy(file_name("src_file")).agg(
        F.max(F.struct("arrived_at", "src_file")).alias("last")).select("last.src_file")
    return summaries.where("n > 0").join(last, "src_file", "left_semi").groupBy(*KEYS) \
        .agg(F.sum("price_total").alias("price_total"), F.sum("n").alias("n")) \
        .withColumn("avg_price", F.col("price_total") / F.col("n"))


def transaction_versions(lines: DataFrame) -> DataFrame:
    """Every version of each cleaned line: ``file_name, src_file, line_no, cleaned, valid_from, valid_to``.

    A version lasts while consecutive deliveries of a file name have the same cleaned line at
    the same line number.  It begins with the arrival of the first of them (``src_file``) and
    ends with the arrival of the delivery after the last; ``valid_to`` is NULL if none follows.
    ``lines`` must hold all deliveries of the file names in it.
    """
    by_name = Window.partitionBy("file_name").orderBy("arrived_at", "src_file")
    deliveries = deliveries_of(lines).withColumn("file_name", file_name("src_file")).select(
        "file_name", "src_file", F.col("arrived_at").alias("valid_from"),
        F.row_number().over(by_name).alias("k"), F.lead("arrived_at").over(by_name).alias("next"))
    cleaned = F.when(F.col("status") == EMITTED, cleaned_text())
    rows = _emitted(lines).select("src_file", "line_no", "line_id", cleaned.alias("cleaned")).join(deliveries, "src_file")
    # One shuffle serves both the repeated line numbers and the comparison of deliveries.
    rows = rows.repartition("file_name", "line_no").groupBy("file_name", "line_no", "k").agg(
        F.min(F.struct("line_id", "cleaned", "src_file", "valid_from", "next")).alias("line"))
    rows = rows.select("file_name", "line_no", "k", "line.*").where("cleaned is not null")
    line = Window.partitionBy("file_name", "line_no").orderBy("k")
    same = (F.lag("k").over(line) == F.col("k") - 1) & (F.lag("cleaned").over(line) == F.col("cleaned"))
    rows = rows.withColumn("begins", ~F.coalesce(same, F.lit(False)))
    # A version's last delivery is the one before the next beginning.
    rows = rows.withColumn("version", F.count_if("begins").over(line))
    of_version = Window.partitionBy("file_name", "line_no", "version").orderBy("k").rowsBetween(0, Window.unboundedFollowing)
    return rows.withColumn("valid_to", F.last("next").over(of_version)).where("begins") \
        .select("file_name", "src_file", "line_no", "cleaned", "valid_from", "valid_to")

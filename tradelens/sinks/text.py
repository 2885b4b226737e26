"""Text sinks: delimited lines, reports, single files and line locations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.schema import TRADE_WIDTH


def write_lines(
    df: DataFrame,
    path: str,
    column: str = "line",
    mode: str = "errorifexists",
    order: list[str] | None = None,
    single_file: bool = False,
) -> None:
    """Write one text line per row of ``column`` into the folder ``path``.

    ``mode`` is ``errorifexists`` (fail when the folder exists) or
    ``overwrite`` (replace earlier output).  With ``order`` the part files
    hold the lines in that order (range-partitioned sort).  ``single_file``
    gathers the finished lines into one part file through one final shuffle,
    so the work before it keeps its parallelism.
    """
    out = df
    if order:
        out = out.orderBy(*order)
    if single_file:
        out = out.repartition(1) if not order else out.coalesce(1)
    out.select(F.col(column).cast("string")).write.mode(mode).text(path)


def read_lines(spark, path: str) -> DataFrame:
    """Lines of every text file in a folder, as ``value``."""
    return spark.read.text(path)


def line_locations(malformed: DataFrame) -> DataFrame:
    """``location`` text ``<src_file>:<line_no>`` for located lines."""
    return malformed.select(
        F.concat_ws(":", F.col("src_file"), F.col("line_no").cast("string")).alias("location")
    )


def audit_folder(spark, path: str, width: int = TRADE_WIDTH, sep: str = ";") -> DataFrame:
    """Width audit (``lines, bad``) of the text lines written under ``path``."""
    from tradelens.operators.quality import width_audit

    return width_audit(read_lines(spark, path), width=width, sep=sep)

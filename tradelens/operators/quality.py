"""Data-quality reports over landed lines and the cleaned store."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelens.functions.text import comma_decimal, file_name, n_fields
from tradelens.operators.cleaning import classify, counters_of, valid_year
from tradelens.schema import (
    BAD_YEAR,
    EMITTED,
    NUMBER_FIELDS,
    STATUSES,
    TRADE_FIELDS,
    TRADE_WIDTH,
)


class WidthAuditError(RuntimeError):
    """Raised when an audited table holds lines of the wrong width."""


def width_audit(lines: DataFrame, width: int = TRADE_WIDTH, sep: str = ";") -> DataFrame:
    """One row ``lines, bad``: all rows, and rows that do not split into
    exactly ``width`` fields on every ``sep`` (an empty value is bad)."""
    return lines.agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(n_fields("value", sep) != width).alias("bad"),
    )


def require_width(audit: DataFrame) -> tuple[int, int]:
    """Collect a one-row width audit; raise :class:`WidthAuditError` when
    ``bad`` is above 0."""
    row = audit.first()
    lines, bad = int(row["lines"]), int(row["bad"])
    if bad > 0:
        raise WidthAuditError(f"{bad} of {lines} lines do not have the expected number of fields")
    return lines, bad


def malformed_lines(lines: DataFrame, width: int = TRADE_WIDTH, sep: str = ";") -> DataFrame:
    """``line_id, src_file, line_no, n_fields`` of every line not of ``width`` fields."""
    return (
        lines.select("line_id", "src_file", "line_no", n_fields("value", sep).alias("n_fields"))
        .where(F.col("n_fields") != width)
    )


def reject_counts_by_file(lines: DataFrame) -> DataFrame:
    """Per delivered file: its lines and how many got each cleaning outcome."""
    c = classify(lines, keep=("src_file",))
    return c.groupBy("src_file").agg(F.count(F.lit(1)).alias("lines"), *counters_of(STATUSES))


def _field_states(name: str, text: Column) -> tuple[Column, Column]:
    """(is_empty, is_filled) of one trimmed quote-aware field."""
    empty = F.length(text) == 0
    if name == "year":
        filled = valid_year(text).isNotNull()
    elif name in NUMBER_FIELDS:
        filled = comma_decimal(text).isNotNull()
    else:
        filled = ~empty
    return empty, filled & ~empty


def column_quality_profile(lines: DataFrame) -> DataFrame:
    """Per transaction field: lines whose value is filled (valid), empty or
    invalid, over lines that parse into ten fields (bad years included).

    One pass with 30 conditional counts, then the single result row is turned
    into ten rows.
    """
    parsed = classify(lines, keep=()).where(F.col("status").isin(BAD_YEAR, EMITTED))
    aggs = []
    for i, name in enumerate(TRADE_FIELDS):
        empty, filled = _field_states(name, F.get(F.col("fields"), F.lit(i)))
        aggs += [
            F.count_if(filled).alias(f"{name}__filled"),
            F.count_if(empty).alias(f"{name}__empty"),
            F.count(F.lit(1)).alias(f"{name}__all"),
        ]
    wide = parsed.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(name).alias("column"),
                F.col(f"{name}__filled").alias("filled"),
                F.col(f"{name}__empty").alias("empty"),
                (F.col(f"{name}__all") - F.col(f"{name}__filled") - F.col(f"{name}__empty")).alias("invalid"),
            )
            for name in TRADE_FIELDS
        ]
    )
    return wide.select(F.inline(rows))


def duplicate_lines(lines: DataFrame) -> DataFrame:
    """Emitted lines landed more than once (exact text): ``value, n, files,
    first_line_id``.  A hot value is pre-counted inside each task."""
    c = classify(lines, keep=("line_id", "src_file", "value"))
    emitted = c.where(F.col("status") == F.lit(EMITTED))
    return (
        emitted.groupBy("value")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_distinct("src_file").alias("files"),
            F.min("line_id").alias("first_line_id"),
        )
        .where(F.col("n") >= 2)
    )


def redelivered_files(lines: DataFrame) -> DataFrame:
    """File names delivered under two or more paths, with first and last
    arrival and whether all deliveries hold the same (line_no, value) pairs.

    Exact without comparing files pairwise: a file name's deliveries are
    identical exactly when every (line_no, value) pair of the name occurs in
    all of its deliveries.
    """
    t = lines.select(
        file_name("src_file").alias("file_name"), "src_file", "line_no", "value", "arrived_at"
    )
    deliveries = (
        t.groupBy("file_name")
        .agg(
            F.count_distinct("src_file").alias("deliveries"),
            F.min("arrived_at").alias("first_arrived_at"),
            F.max("arrived_at").alias("last_arrived_at"),
        )
        .where(F.col("deliveries") >= 2)
    )
    pairs = (
        t.join(deliveries.select("file_name"), "file_name", "left_semi")
        .groupBy("file_name", "line_no", "value")
        .agg(F.count_distinct("src_file").alias("k"))
        .groupBy("file_name")
        .agg(F.min("k").alias("min_k"))
    )
    return deliveries.join(pairs, "file_name").select(
        "file_name",
        "deliveries",
        "first_arrived_at",
        "last_arrived_at",
        (F.col("min_k") == F.col("deliveries")).alias("identical"),
    )


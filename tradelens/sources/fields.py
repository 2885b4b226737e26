"""Splitting landed lines into positional fields and typing them.

Two layouts of the same ``;``-separated text are read here:

* the *strict* layout of the questions: split on every ``;`` (quotes are
  ordinary characters), keep rows of exactly (or at least) ten fields and type
  each field into a nullable column, so every question drops only on the
  columns it needs;
* the *cleaned store* layout: ten fields with ``Unknown`` and ``-1`` written
  for missing values, read back into nulls.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelens.functions.staging import pinned
from tradelens.functions.text import (
    comma_decimal,
    decimal_text,
    empty_to_null,
    field,
    int_text,
    split_plain,
    ws_trim,
)
from tradelens.schema import (
    MISSING_NUMBER,
    MISSING_TEXT,
    TEXT_FIELDS,
    TRADE_FIELDS,
    TRADE_WIDTH,
)


def strict_typed_columns(fields: Column) -> list[Column]:
    """Typed columns from an array of raw strict fields.

    Text is trimmed and NULL when empty; the year is an optional sign plus
    ASCII digits within 32 bits (no range check); numbers take a decimal comma
    and must be finite plain or scientific decimals.
    """
    out = []
    for i, name in enumerate(TRADE_FIELDS):
        raw = ws_trim(field(fields, i))
        if name in TEXT_FIELDS:
            out.append(empty_to_null(raw).alias(name))
        elif name == "year":
            out.append(int_text(raw).alias(name))
        else:
            out.append(comma_decimal(raw).alias(name))
    return out


def parse_strict_fields(lines: DataFrame) -> DataFrame:
    """Every landed line with exactly ten ``;`` fields, typed into nullable
    columns: line_id plus the ten transaction fields.  Header lines stay,
    with a NULL year."""
    split = lines.select("line_id", split_plain("value").alias("_f")).withColumn("_n", pinned(F.size("_f")))
    return split.where(F.col("_n") == TRADE_WIDTH).select("line_id", *strict_typed_columns(F.col("_f")))


def cleaned_typed_columns(fields: Column) -> list[Column]:
    """Typed columns from the ten fields of a cleaned line, sentinels to NULL.

    ``Unknown`` text and the exact number text ``-1`` mean missing; ``-1.0`` is
    a real minus one.
    """
    out = []
    for i, name in enumerate(TRADE_FIELDS):
        raw = field(fields, i)
        if name in TEXT_FIELDS:
            out.append(F.when(raw != F.lit(MISSING_TEXT), raw).alias(name))
        elif name == "year":
            out.append(int_text(raw).alias(name))
        else:
            out.append(F.when(raw != F.lit(MISSING_NUMBER), decimal_text(raw)).alias(name))
    return out


def read_cleaned(store: DataFrame, keep: list[str] | tuple[str, ...] = ("line_id", "src_file")) -> DataFrame:
    """Typed rows of a cleaned store: rows with exactly ten fields, sentinels
    turned back into NULL.  Rows of other widths are left out (the width
    audit counts them); rows appended twice stay twice."""
    split = store.select(*keep, split_plain("value").alias("_f")).withColumn("_n", pinned(F.size("_f")))
    return split.where(F.col("_n") == TRADE_WIDTH).select(*keep, *cleaned_typed_columns(F.col("_f")))


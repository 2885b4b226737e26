"""The cleaning of landed transaction lines.

Each line is classified by the first check that fails, in this order:

1. ``EMPTY``: the value is the empty string (dropped, counted nowhere);
2. ``SKIPPED_HEADER``: after trimming the line, its text before the first
   ``;``, without ``"`` and trimmed, is ``country`` in any case;
3. ``PARSE_ERROR``: split on ``;`` outside double quotes (every ``"`` toggles
   quoting and is removed, CR/LF become spaces) gives fewer than ten pieces;
4. ``BAD_YEAR``: field 1 is not an optional sign plus ASCII digits valued
   1900-2100;
5. ``EMITTED``: otherwise.  The first ten pieces, trimmed, become the cleaned
   line: empty text becomes ``Unknown`` and ``;`` inside text a blank; numbers
   take a decimal comma and are written as Java prints a double, anything
   non-finite or unreadable as ``-1``.

All of it is one narrow projection (no shuffle): the classification and the
typed fields are plain column expressions evaluated per row inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelens.functions.text import (
    comma_decimal,
    field,
    int_text,
    java_double_text,
    split_quoted,
    ws_trim,
)
from tradelens.functions.staging import pinned
from tradelens.schema import (
    BAD_YEAR,
    EMITTED,
    EMPTY,
    MISSING_NUMBER,
    MISSING_TEXT,
    PARSE_ERROR,
    SKIPPED_HEADER,
    STATUSES,
    TEXT_FIELDS,
    TRADE_FIELDS,
    TRADE_WIDTH,
    YEAR_MAX,
    YEAR_MIN,
)


# A first field that is ``country`` in any case, once quotes and outer blanks are gone.
HEADER_PATTERN = r"""(?i)^[\x00-\x20"]*""" + '"*'.join("country") + r"""[\x00-\x20"]*(;|\z)"""


def _blank_breaks(line: Column) -> Column:
    """CR and LF inside a line become blanks."""
    return F.replace(F.replace(line, F.lit("\r"), F.lit(" ")), F.lit("\n"), F.lit(" "))


def is_header(value: Column) -> Column:
    """Header test on the trimmed line: first field, unquoted and trimmed, is ``country``."""
    return value.rlike(HEADER_PATTERN)


def ten_fields(line: Column, pieces: Column) -> Column:
    """The first ten pieces of a line, trimmed; NULL with fewer than ten.  The
    quote-aware split has already removed every quote.

    Most lines have nothing to trim.  The others are trimmed by one expression for
    all pieces: written out per piece, the generated method is too long for the
    JVM to compile, and then every line is interpreted.
    """
    first = F.slice(pieces, 1, TRADE_WIDTH)
    loose = line.contains('"') | line.contains("; ") | line.contains(" ;") | line.rlike(r"[\x00-\x1F]")
    trimmed = F.when(loose, F.transform(first, ws_trim)).otherwise(first)
    return F.when(F.size(pieces) >= TRADE_WIDTH, trimmed)


def valid_year(text: Column) -> Column:
    """Year of an optional sign plus ASCII digits within the valid range; else NULL."""
    return in_range(int_text(text))


def in_range(year: Column) -> Column:
    """A year within the valid range; else NULL."""
    return F.when(year.between(YEAR_MIN, YEAR_MAX), year)


def status_of(value: Column, fields: Column, year: Column) -> Column:
    return (
        F.when(value == F.lit(""), F.lit(EMPTY))
        .when(is_header(value), F.lit(SKIPPED_HEADER))
        .when(fields.isNull(), F.lit(PARSE_ERROR))
        .when(year.isNull(), F.lit(BAD_YEAR))
        .otherwise(F.lit(EMITTED))
    )


def classify(lines: DataFrame, keep: list[str] | tuple[str, ...] = ("line_id",)) -> DataFrame:
    """``keep`` columns plus ``status``, the ten parsed fields ``fields``
    (NULL for parse errors, headers and empty lines) and the typed year.

    Each stage is its own projection so that the split runs once per line;
    the optimizer does not merge a stage whose costly result is used many
    times by the next one.
    """
    staged = lines.select(
        *keep,
        F.col("value").alias("_value"),
        _blank_breaks(ws_trim(F.col("value"))).alias("_line"),
    )
    staged = staged.select(*keep, "_value", "_line", split_quoted(F.col("_line")).alias("_pieces"))
    staged = staged.select(*keep, "_value", ten_fields(F.col("_line"), F.col("_pieces")).alias("fields"))
    staged = staged.select(*keep, "_value", "fields", int_text(field(F.col("fields"), 1)).alias("_year"))
    staged = staged.select(*keep, "_value", "fields", in_range(F.col("_year")).alias("year"))
    return staged.select(
        *keep,
        pinned(status_of(F.col("_value"), F.col("fields"), F.col("year"))).alias("status"),
        "fields",
        "year",
    )


def typed_columns(fields: Column, year: Column) -> list[Column]:
    """Typed cleaned fields: NULL where the cleaner writes a sentinel."""
    out = []
    for i, name in enumerate(TRADE_FIELDS):
        raw = field(fields, i)
        if name in TEXT_FIELDS:
            out.append(F.when(F.length(raw) > 0, F.replace(raw, F.lit(";"), F.lit(" "))).alias(name))
        elif name == "year":
            out.append(year.alias("year"))
        else:
            out.append(comma_decimal(raw).alias(name))
    return out


def cleaned_text(typed: dict[str, Column] | None = None) -> Column:
    """The cleaned line from typed columns: sentinels for NULL, ``;``-joined."""
    typed = typed or {name: F.col(name) for name in TRADE_FIELDS}
    parts = []
    for name in TRADE_FIELDS:
        c = typed[name]
        if name in TEXT_FIELDS:
            parts.append(F.coalesce(c, F.lit(MISSING_TEXT)))
        elif name == "year":
            parts.append(c.cast("string"))
        else:
            parts.append(F.coalesce(java_double_text(c), F.lit(MISSING_NUMBER)))
    return F.concat_ws(";", *parts)


def typed_transactions(lines: DataFrame, keep: list[str] | tuple[str, ...] = ("line_id",)) -> DataFrame:
    """Emitted lines as a typed table: ``keep`` plus the ten nullable fields."""
    c = classify(lines, keep).where(F.col("status") == F.lit(EMITTED))
    return c.select(*keep, *typed_columns(F.col("fields"), F.col("year")))


def clean_lines(lines: DataFrame, keep: list[str] | tuple[str, ...] = ("line_id",)) -> DataFrame:
    """Emitted lines as ``keep`` plus ``cleaned``: the ten cleaned fields joined by ``;``."""
    typed = typed_transactions(lines, keep)
    return typed.select(*keep, cleaned_text().alias("cleaned"))


def line_status(lines: DataFrame) -> DataFrame:
    """line_id and cleaning outcome of every landed line."""
    return classify(lines).select("line_id", "status")


def counters_of(statuses: list[str] | None = None) -> list[Column]:
    """Aggregate columns counting rows per status (one column per status)."""
    return [F.count_if(F.col("status") == F.lit(s)).alias(s.lower()) for s in statuses or STATUSES]


def cleaning_counters(lines: DataFrame) -> DataFrame:
    """One row with the four cleaning counters; empty lines count nowhere."""
    return classify(lines, keep=()).agg(*counters_of(STATUSES[1:]))


def quarantine(lines: DataFrame) -> DataFrame:
    """Rejected lines (parse errors and bad years) with where they came from."""
    c = classify(lines, keep=("line_id", "src_file", "line_no", "value"))
    return c.where(F.col("status").isin(PARSE_ERROR, BAD_YEAR)).select(
        "line_id", "src_file", "line_no", "value", F.col("status").alias("reason")
    )


def quoted_fields(lines: DataFrame) -> DataFrame:
    """line_id and the first ten quote-aware pieces of every non-empty line
    (NULL when a line has fewer than ten); headers are split like any line."""
    staged = lines.where(F.col("value") != F.lit("")).select(
        "line_id", _blank_breaks(ws_trim(F.col("value"))).alias("_line")
    )
    staged = staged.select("line_id", "_line", split_quoted(F.col("_line")).alias("_pieces"))
    return staged.select("line_id", ten_fields(F.col("_line"), F.col("_pieces")).alias("fields"))

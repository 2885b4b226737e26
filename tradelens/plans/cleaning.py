"""End-to-end cleaning jobs over a folder of landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradelens.operators import cleaning as c
from tradelens.plans import sql_text as sql
from tradelens.sources.fields import parse_strict_fields as _parse_strict
from tradelens.sources.tables import trade_lines


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned ten-field lines of every emitted landed line: line_id, cleaned."""
    return c.clean_lines(trade_lines(spark, data_dir))


def cleaning_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four cleaning counters in one row."""
    return c.cleaning_counters(trade_lines(spark, data_dir))


def line_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaning outcome of every landed line."""
    return c.line_status(trade_lines(spark, data_dir))


def quarantine_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse errors and bad years with file, line number and reason."""
    return c.quarantine(trade_lines(spark, data_dir))


def clean_typed_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed table of emitted lines, NULL where the cleaner writes a sentinel."""
    return c.typed_transactions(trade_lines(spark, data_dir))


def parse_quoted_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """First ten quote-aware fields of every non-empty landed line."""
    return c.quoted_fields(trade_lines(spark, data_dir))


def parse_strict_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict ten-field lines typed into nullable columns."""
    return _parse_strict(trade_lines(spark, data_dir))


# Reference SQL (DuckDB) of the cleaning, over the view ``trade_lines``.

_CLASSIFIED = sql.quoted_classified("trade_lines", keep="line_id, src_file, line_no")

LINE_STATUS_SQL = f"SELECT line_id, status FROM ({_CLASSIFIED})"

CLEANING_COUNTERS_SQL = (
    "SELECT count_if(status = 'SKIPPED_HEADER') AS skipped_header, "
    "count_if(status = 'PARSE_ERROR') AS parse_error, count_if(status = 'BAD_YEAR') AS bad_year, "
    f"count_if(status = 'EMITTED') AS emitted FROM ({_CLASSIFIED})"
)

QUARANTINE_REJECTED_LINES_SQL = (
    "SELECT line_id, src_file, line_no, value, status AS reason "
    f"FROM ({_CLASSIFIED}) WHERE status IN ('PARSE_ERROR', 'BAD_YEAR')"
)

CLEAN_TYPED_TRANSACTIONS_SQL = sql.typed_transactions_sql("trade_lines")

PARSE_QUOTED_FIELDS_SQL = f"SELECT line_id, q AS fields FROM ({sql.quoted_classified()}) WHERE value <> ''"

PARSE_STRICT_FIELDS_SQL = (
    f"SELECT s.line_id, {sql.strict_typed('s')} FROM ({sql.strict_rows()}) s WHERE s.width = 10"
)

CLEAN_TRANSACTIONS_SQL = f"SELECT line_id, cleaned FROM ({sql.cleaned_lines_sql('trade_lines')})"

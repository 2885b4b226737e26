"""Data-quality jobs over landed lines and the cleaned store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradelens.operators import quality as qa
from tradelens.plans import sql_text as sql
from tradelens.sources.tables import cleaned_lines, trade_lines


def audit_raw_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed lines and those without exactly ten ``;`` fields."""
    return qa.width_audit(trade_lines(spark, data_dir))


def malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the landed lines without exactly ten fields are."""
    return qa.malformed_lines(trade_lines(spark, data_dir))


def audit_cleaned_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned-store lines and those without exactly ten fields."""
    return qa.width_audit(cleaned_lines(spark, data_dir))


def reject_counts_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaning outcomes per delivered file."""
    return qa.reject_counts_by_file(trade_lines(spark, data_dir))


def column_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filled, empty and invalid counts per transaction field."""
    return qa.column_quality_profile(trade_lines(spark, data_dir))


def duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emitted lines landed more than once."""
    return qa.duplicate_lines(trade_lines(spark, data_dir))


def redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """File names delivered more than once, and whether identically."""
    return qa.redelivered_files(trade_lines(spark, data_dir))


# Reference SQL (DuckDB) of the quality reports.

_WIDTH = "(CASE WHEN value = '' THEN 0 ELSE len(string_split(value, ';')) END)"

AUDIT_RAW_WIDTH_SQL = f"SELECT count(*) AS lines, count_if({_WIDTH} <> 10) AS bad FROM trade_lines"

MALFORMED_LINES_SQL = (
    f"SELECT line_id, src_file, line_no, CAST({_WIDTH} AS INTEGER) AS n_fields FROM trade_lines "
    f"WHERE {_WIDTH} <> 10"
)

AUDIT_CLEANED_WIDTH_SQL = f"SELECT count(*) AS lines, count_if({_WIDTH} <> 10) AS bad FROM cleaned_lines"

_CLASSIFIED = sql.quoted_classified("trade_lines", keep="line_id, src_file")

REJECT_COUNTS_BY_FILE_SQL = (
    "SELECT src_file, count(*) AS lines, count_if(status = 'EMPTY') AS empty, "
    "count_if(status = 'SKIPPED_HEADER') AS skipped_header, count_if(status = 'PARSE_ERROR') AS parse_error, "
    "count_if(status = 'BAD_YEAR') AS bad_year, count_if(status = 'EMITTED') AS emitted "
    f"FROM ({_CLASSIFIED}) GROUP BY src_file"
)

DUPLICATE_LINES_SQL = (
    "SELECT value, count(*) AS n, count(DISTINCT src_file) AS files, min(line_id) AS first_line_id "
    f"FROM ({_CLASSIFIED}) WHERE status = 'EMITTED' GROUP BY value HAVING count(*) >= 2"
)

REDELIVERED_FILES_SQL = """
WITH t AS (SELECT regexp_extract(src_file, '[^/]*$') AS file_name, src_file, line_no, value, arrived_at
           FROM trade_lines),
     d AS (SELECT file_name, count(DISTINCT src_file) AS deliveries, min(arrived_at) AS first_arrived_at,
                  max(arrived_at) AS last_arrived_at FROM t GROUP BY file_name HAVING count(DISTINCT src_file) >= 2),
     p AS (SELECT file_name, line_no, value, count(DISTINCT src_file) AS k FROM t GROUP BY ALL)
SELECT d.file_name, d.deliveries, d.first_arrived_at, d.last_arrived_at,
       (SELECT min(k) FROM p WHERE p.file_name = d.file_name) = d.deliveries AS identical
FROM d"""

COLUMN_QUALITY_PROFILE_SQL = f"""
WITH p AS (SELECT q FROM ({sql.quoted_classified('trade_lines')}) WHERE status IN ('BAD_YEAR', 'EMITTED')),
     f AS (SELECT unnest(['country', 'year', 'commodity_code', 'commodity', 'flow', 'price', 'weight',
                          'unit', 'amount', 'category']) AS "column",
                  unnest(range(1, 11)) AS i, q FROM p),
     v AS (SELECT "column", q[i] AS x,
                  CASE WHEN "column" = 'year' THEN {sql.int_of('q[i]')} BETWEEN 1900 AND 2100
                       WHEN "column" IN ('price', 'weight', 'amount') THEN {sql.comma_dec_of('q[i]')} IS NOT NULL
                       ELSE length(q[i]) > 0 END AS ok
           FROM f)
SELECT "column", count_if(length(x) > 0 AND coalesce(ok, false)) AS filled, count_if(length(x) = 0) AS empty,
       count_if(length(x) > 0 AND NOT coalesce(ok, false)) AS invalid
FROM v GROUP BY "column\""""

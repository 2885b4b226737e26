"""End-to-end question jobs over a folder of landed tables.

Each function takes a session and the folder holding ``trade_lines.parquet``
and returns the typed answer; :mod:`tradelens.plans.reports` renders and writes
them as text reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradelens.operators import questions as q
from tradelens.plans import sql_text as sql
from tradelens.sources.tables import trade_lines


def brazil_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of landed Brazilian transactions, any spelling or case."""
    return q.brazil_count(trade_lines(spark, data_dir))


def count_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed transactions per integer year."""
    return q.count_by_year(trade_lines(spark, data_dir))


def count_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed transactions per category text."""
    return q.count_by_category(trade_lines(spark, data_dir))


def count_by_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed transactions per flow text."""
    return q.count_by_flow(trade_lines(spark, data_dir))


def brazil_avg_price_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean price and priced-line count per year for Brazil."""
    return q.brazil_avg_price_by_year(trade_lines(spark, data_dir))


def brazil_2016_price_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cheapest and most expensive Brazilian line of 2016."""
    return q.brazil_2016_price_extremes(trade_lines(spark, data_dir))


def brazil_export_avg_price_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean price and count per year for Brazilian exports."""
    return q.brazil_export_avg_price_by_year(trade_lines(spark, data_dir))


def amount_range_by_year_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smallest and largest amount per (year, country text)."""
    return q.amount_range_by_year_country(trade_lines(spark, data_dir))


# Reference SQL (DuckDB) of the questions, over the view ``trade_lines``.

_S = sql.strict_rows()
_ST = f"SELECT s.line_id, s.value, s.width, {sql.strict_typed('s')} FROM ({_S}) s"
_BRAZIL_SQL = "lower(country) IN ('brazil', 'brasil')"
_NOT_HEADER_SQL = f"coalesce(lower({sql.ws('replace(country, chr(34), ' + chr(39) * 2 + ')')}) <> 'country', true)"

_EXACT_MEAN_SQL = "CAST(CAST(sum(CAST(price AS DECIMAL(38, 10))) AS DECIMAL(38, 10)) / count(price) AS DOUBLE)"

BRAZIL_COUNT_SQL = f"SELECT count_if({_BRAZIL_SQL}) AS n FROM ({_ST}) t WHERE width = 10"

COUNT_BY_YEAR_SQL = (
    f"SELECT year, count(*) AS n FROM ({_ST}) t WHERE width = 10 AND year IS NOT NULL GROUP BY year"
)

COUNT_BY_CATEGORY_SQL = (
    f"SELECT category, count(*) AS n FROM ({_ST}) t "
    "WHERE width = 10 AND category IS NOT NULL AND lower(category) <> 'category' GROUP BY category"
)

COUNT_BY_FLOW_SQL = (
    f"SELECT flow, count(*) AS n FROM ({_ST}) t "
    "WHERE width = 10 AND flow IS NOT NULL AND lower(flow) <> 'flow' GROUP BY flow"
)

BRAZIL_PRICED_ROWS_SQL = (
    f"SELECT * FROM ({_ST}) t WHERE width = 10 AND {_NOT_HEADER_SQL} AND {_BRAZIL_SQL} "
    "AND year IS NOT NULL AND price IS NOT NULL"
)

BRAZIL_AVG_PRICE_BY_YEAR_SQL = (
    f"SELECT year, {_EXACT_MEAN_SQL} AS avg_price, count(price) AS n FROM ({BRAZIL_PRICED_ROWS_SQL}) b GROUP BY year"
)

BRAZIL_EXPORT_AVG_PRICE_BY_YEAR_SQL = (
    f"SELECT year, {_EXACT_MEAN_SQL} AS avg_price, count(price) AS n FROM ({BRAZIL_PRICED_ROWS_SQL}) b "
    "WHERE lower(flow) = 'export' GROUP BY year"
)

BRAZIL_2016_PRICE_EXTREMES_SQL = f"""
WITH b AS ({BRAZIL_PRICED_ROWS_SQL} AND year = 2016)
SELECT * FROM (
  (SELECT 'CheapestTransaction2016_Brazil' AS extreme, line_id, value, price FROM b
   ORDER BY price ASC, line_id ASC LIMIT 1)
  UNION ALL
  (SELECT 'MostExpensiveTransaction2016_Brazil' AS extreme, line_id, value, price FROM b
   ORDER BY price DESC, line_id ASC LIMIT 1)
)"""

AMOUNT_RANGE_BY_YEAR_COUNTRY_SQL = (
    f"SELECT year, country, min(amount) AS min_amount, max(amount) AS max_amount FROM ({_ST}) t "
    "WHERE width >= 10 AND NOT starts_with(value, 'Country;') AND country IS NOT NULL "
    "AND year IS NOT NULL AND amount IS NOT NULL GROUP BY year, country"
)

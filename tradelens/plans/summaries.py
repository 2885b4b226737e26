"""Merging earlier price summaries, alone and with new lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradelens.operators import summaries as sm
from tradelens.plans import sql_text as sql
from tradelens.plans.questions import BRAZIL_PRICED_ROWS_SQL
from tradelens.sources.tables import price_summaries, trade_lines


def merged_price_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overall mean price per (country, year, flow) from batch summaries."""
    return sm.merged_price_means(price_summaries(spark, data_dir))


def merged_means_with_new_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brazil's mean price per year over summaries and new landed lines."""
    return sm.brazil_means_with_new_lines(price_summaries(spark, data_dir), trade_lines(spark, data_dir))


# Reference SQL (DuckDB) of the summary merges.

_UNIQUE = "SELECT DISTINCT ON (summary_id) * FROM price_summaries"

MERGED_PRICE_MEANS_SQL = (
    "SELECT country, year, flow, sum(price_total) AS price_total, sum(n) AS n, "
    f"sum(price_total) / sum(n) AS avg_price FROM ({_UNIQUE}) GROUP BY country, year, flow"
)

MERGED_MEANS_WITH_NEW_LINES_SQL = f"""
WITH old AS (SELECT year, price_total, n FROM ({_UNIQUE}) u
             WHERE lower({sql.ws('country')}) IN ('brazil', 'brasil')),
     new AS (SELECT year, sum(price) AS price_total, count(price) AS n
             FROM ({BRAZIL_PRICED_ROWS_SQL}) b GROUP BY year),
     u AS (SELECT * FROM old UNION ALL SELECT * FROM new)
SELECT year, sum(price_total) AS total_price, sum(n) AS n, sum(price_total) / sum(n) AS avg_price
FROM u GROUP BY year"""

"""Economic indicators, end to end from landed lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradelens.operators import indicators as i
from tradelens.operators.cleaning import typed_transactions
from tradelens.plans import enrichment
from tradelens.session import scratch_path
from tradelens.sources.tables import trade_lines


def price_index_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """How prices of each category moved from year to year, over the same goods."""
    return i.price_index_by_category(typed_transactions(trade_lines(spark, data_dir)))


def goods_exported_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which categories tend to be exported by the same countries."""
    return i.goods_exported_together(typed_transactions(trade_lines(spark, data_dir)))


def write_complexity(typed: DataFrame, output: str) -> None:
    """Write the complexity of countries and of categories as two Parquet tables, replacing earlier output."""
    countries, categories = i.economic_complexity(typed)
    categories.write.mode("overwrite").parquet(f"{output}/categories")
    countries.write.mode("overwrite").parquet(f"{output}/countries")


def economic_complexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Countries by the complexity of what they export, year by year; the categories' table is written beside it."""
    output = scratch_path(spark, "complexity")
    write_complexity(typed_transactions(trade_lines(spark, data_dir)), output)
    return spark.read.parquet(f"{output}/countries")


# Reference SQL (DuckDB) of these jobs, over the view ``trade_lines``.

PRICE_INDEX_BY_CATEGORY_SQL = f"""
WITH RECURSIVE {enrichment.NAMED_SQL}, g AS MATERIALIZED (
  SELECT category, year, commodity_code AS code, sum(weight) AS q, sum(price) / sum(weight) AS p FROM named
  WHERE category IS NOT NULL AND price > 0 AND weight > 0 AND commodity_code <> 'TOTAL' GROUP BY ALL),
l AS MATERIALIZED (
  SELECT b.category, b.year, count(a.p) AS matched,
         sqrt(sum(b.p * a.q) / sum(a.p * a.q) * sum(b.p * b.q) FILTER (a.p IS NOT NULL) / sum(a.p * b.q)) AS link
  FROM g b LEFT JOIN g a ON a.category = b.category AND a.code = b.code AND a.year = b.year - 1 GROUP BY ALL),
c AS (
  SELECT category, year, matched, 100.0::DOUBLE AS price_index, year AS base_year FROM l WHERE matched = 0
  UNION ALL
  SELECT l.category, l.year, l.matched, c.price_index * l.link, c.base_year
  FROM c JOIN l ON l.category = c.category AND l.year = c.year + 1 WHERE l.matched > 0)
SELECT * FROM c"""

GOODS_EXPORTED_TOGETHER_SQL = f"""
WITH s AS MATERIALIZED (
  SELECT country, year, category FROM ({enrichment.EXPORT_SPECIALISATION_SQL}) WHERE advantage >= 1 - 1e-9),
n AS (SELECT category, count(*) AS n FROM s GROUP BY category),
p AS (SELECT a.category AS a, b.category AS b, count(*) AS together
      FROM s a JOIN s b ON a.country = b.country AND a.year = b.year AND a.category < b.category GROUP BY ALL)
SELECT a AS category_a, b AS category_b, together, together / greatest(x.n, y.n) AS proximity
FROM p JOIN n x ON x.category = a JOIN n y ON y.category = b"""

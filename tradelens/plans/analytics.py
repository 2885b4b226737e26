"""Analyses of the cleaned transactions, end to end from landed lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.operators import analytics as a
from tradelens.operators import questions as q
from tradelens.operators.cleaning import typed_transactions
from tradelens.plans import questions as q_sql
from tradelens.plans import sql_text as sql
from tradelens.sources.tables import trade_lines


def _typed(spark: SparkSession, data_dir: str) -> DataFrame:
    return typed_transactions(trade_lines(spark, data_dir))


def count_by_country_year_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned transactions per (country, year, flow)."""
    return a.count_by_country_year_flow(_typed(spark, data_dir))


def avg_price_by_country_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, total and count of prices per (country, year)."""
    return a.avg_price_by_country_year(_typed(spark, data_dir))


def price_extremes_by_country_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cheapest and most expensive cleaned transaction per (country, year)."""
    return a.price_extremes_by_country_year(_typed(spark, data_dir))


def brazil_share_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year: strict lines, Brazilian lines and their share."""
    rows = q.strict_rows(q.question_rows(trade_lines(spark, data_dir), keep_value=False))
    return (
        rows.where(F.col("year").isNotNull())
        .groupBy("year")
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(q.is_brazil(F.col("country"))).alias("brazil_n"))
        .withColumn("share", F.col("brazil_n") / F.col("n"))
    )


def flow_value_by_country_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trade value per (country, year) by flow, with the trade balance."""
    return a.flow_value_by_country_year(_typed(spark, data_dir))


def brazil_avg_price_yoy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-over-year change of Brazil's mean price."""
    return a.yoy_change(q.brazil_avg_price_by_year(trade_lines(spark, data_dir)))


def top_categories_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five categories with most cleaned transactions per year."""
    return a.top_categories_by_year(_typed(spark, data_dir))


def top_priced_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hundred most expensive non-aggregate cleaned transactions."""
    return a.top_priced_transactions(_typed(spark, data_dir))


def unit_value_by_commodity_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trade value per kilogram per (commodity code, year)."""
    return a.unit_value_by_commodity_year(_typed(spark, data_dir))


def price_trend_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear trend of each category's yearly mean price."""
    return a.price_trend_by_category(_typed(spark, data_dir))


def approx_distinct_commodities_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct commodity codes per country."""
    return a.approx_distinct_commodities_by_country(_typed(spark, data_dir))


def approx_median_price_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated median price per year."""
    return a.approx_median_price_by_year(_typed(spark, data_dir))


def approx_price_percentiles_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated 50th, 90th and 99th price percentiles per category."""
    return a.approx_price_percentiles_by_category(_typed(spark, data_dir))


def approx_top_commodities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commodity codes on more than one percent of cleaned transactions."""
    return a.frequent_commodities(_typed(spark, data_dir), share=0.01)


def year_coverage_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Span of years per country and the years missing inside it."""
    return a.year_coverage_by_country(_typed(spark, data_dir))


def total_row_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """TOTAL rows against the sum of their itemised transactions."""
    return a.total_row_reconciliation(_typed(spark, data_dir)).select(
        "country", "year", "flow", "reported", "total_rows", "itemised", "gap"
    )


def commodity_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usual description and category of every commodity code."""
    return a.commodity_catalog(_typed(spark, data_dir))


def country_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country texts that differ only in case or Unicode form."""
    return a.spelling_variants(_typed(spark, data_dir), "country")


def category_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category texts that differ only in case or Unicode form, with their
    line counts, to guide fixes of the source (``01_x`` against ``01_X``)."""
    return a.spelling_variants(_typed(spark, data_dir), "category")


def flow_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flow texts that differ only in case or Unicode form (``Export``,
    ``EXPORT``, ``export``), with their line counts."""
    return a.spelling_variants(_typed(spark, data_dir), "flow")


# Reference SQL (DuckDB) of the analyses, over the view ``trade_lines``.

_T = f"({sql.typed_transactions_sql('trade_lines')})"
_NOT_TOTAL = "coalesce(commodity_code <> 'TOTAL', true)"

COUNT_BY_COUNTRY_YEAR_FLOW_SQL = f"SELECT country, year, flow, count(*) AS n FROM {_T} t GROUP BY ALL"

AVG_PRICE_BY_COUNTRY_YEAR_SQL = (
    "SELECT country, year, avg(price) AS avg_price, sum(price) AS total_price, count(price) AS n "
    f"FROM {_T} t WHERE price IS NOT NULL GROUP BY country, year"
)

PRICE_EXTREMES_BY_COUNTRY_YEAR_SQL = (
    "SELECT country, year, min(price) AS min_price, arg_min(line_id, (price, line_id)) AS min_line_id, "
    "max(price) AS max_price, arg_min(line_id, (-price, line_id)) AS max_line_id "
    f"FROM {_T} t WHERE price IS NOT NULL GROUP BY country, year"
)

BRAZIL_SHARE_BY_YEAR_SQL = (
    "SELECT year, count(*) AS n, count_if(lower(country) IN ('brazil', 'brasil')) AS brazil_n, "
    "count_if(lower(country) IN ('brazil', 'brasil')) / count(*) AS share "
    f"FROM (SELECT s.width, {sql.strict_typed('s')} FROM ({sql.strict_rows()}) s) t "
    "WHERE width = 10 AND year IS NOT NULL GROUP BY year"
)

FLOW_VALUE_BY_COUNTRY_YEAR_SQL = f"""
SELECT country, year,
       coalesce(sum(price) FILTER (flow = 'Export'), 0) AS export_value,
       coalesce(sum(price) FILTER (flow = 'Import'), 0) AS import_value,
       coalesce(sum(price) FILTER (flow = 'Re-Export'), 0) AS re_export_value,
       coalesce(sum(price) FILTER (flow = 'Re-Import'), 0) AS re_import_value,
       coalesce(sum(price) FILTER (flow IN ('Export', 'Re-Export')), 0)
         - coalesce(sum(price) FILTER (flow IN ('Import', 'Re-Import')), 0) AS balance
FROM {_T} t
WHERE price IS NOT NULL AND {_NOT_TOTAL} AND flow IN ('Export', 'Import', 'Re-Export', 'Re-Import')
GROUP BY country, year"""

TOP_CATEGORIES_BY_YEAR_SQL = f"""
SELECT year, CAST(rank AS INTEGER) AS rank, category, n FROM (
  SELECT year, category, n, row_number() OVER (PARTITION BY year ORDER BY n DESC, category ASC) AS rank
  FROM (SELECT year, category, count(*) AS n FROM {_T} t WHERE category IS NOT NULL GROUP BY ALL))
WHERE rank <= 5"""

TOP_PRICED_TRANSACTIONS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY price DESC, line_id ASC) AS INTEGER) AS rank,
       line_id, country, year, commodity_code, price
FROM {_T} t WHERE price IS NOT NULL AND {_NOT_TOTAL}
ORDER BY price DESC, line_id ASC LIMIT 100"""

UNIT_VALUE_BY_COMMODITY_YEAR_SQL = (
    "SELECT commodity_code, year, sum(price) AS total_price, sum(weight) AS total_weight, "
    "sum(price) / sum(weight) AS unit_value, count(*) AS n "
    f"FROM {_T} t WHERE price IS NOT NULL AND weight > 0 AND {_NOT_TOTAL} GROUP BY commodity_code, year"
)

PRICE_TREND_BY_CATEGORY_SQL = f"""
SELECT category, CAST(count(*) AS INTEGER) AS years,
       CASE WHEN count(*) >= 2 THEN regr_slope(m, year) END AS slope,
       CASE WHEN count(*) >= 2 THEN regr_intercept(m, year) END AS intercept
FROM (SELECT category, year, avg(price) AS m FROM {_T} t
      WHERE price IS NOT NULL AND category IS NOT NULL GROUP BY ALL)
GROUP BY category"""

YEAR_COVERAGE_BY_COUNTRY_SQL = (
    "SELECT country, min(year) AS first_year, max(year) AS last_year, "
    "CAST(count(DISTINCT year) AS INTEGER) AS years, "
    "CAST(max(year) - min(year) + 1 - count(DISTINCT year) AS INTEGER) AS missing "
    f"FROM {_T} t WHERE country IS NOT NULL GROUP BY country"
)

TOTAL_ROW_RECONCILIATION_SQL = f"""
SELECT country, year, flow,
       sum(price) FILTER (commodity_code = 'TOTAL') AS reported,
       count_if(commodity_code = 'TOTAL') AS total_rows,
       coalesce(sum(price) FILTER ({_NOT_TOTAL}), 0) AS itemised,
       sum(price) FILTER (commodity_code = 'TOTAL') - coalesce(sum(price) FILTER ({_NOT_TOTAL}), 0) AS gap
FROM {_T} t WHERE price IS NOT NULL GROUP BY country, year, flow
HAVING count_if(commodity_code = 'TOTAL') > 0"""

COMMODITY_CATALOG_SQL = f"""
WITH t AS (SELECT * FROM {_T} x WHERE commodity_code IS NOT NULL),
     d AS (SELECT commodity_code, commodity, count(*) AS k FROM t GROUP BY ALL),
     c AS (SELECT commodity_code, category, count(*) AS k FROM t GROUP BY ALL)
SELECT n.commodity_code, n.n,
       (SELECT commodity FROM d WHERE d.commodity_code = n.commodity_code AND commodity IS NOT NULL
        ORDER BY k DESC, commodity ASC LIMIT 1) AS commodity,
       (SELECT category FROM c WHERE c.commodity_code = n.commodity_code AND category IS NOT NULL
        ORDER BY k DESC, category ASC LIMIT 1) AS category,
       (SELECT count(DISTINCT commodity) FROM t WHERE t.commodity_code = n.commodity_code) AS descriptions
FROM (SELECT commodity_code, count(*) AS n FROM t GROUP BY commodity_code) n"""

BRAZIL_AVG_PRICE_YOY_SQL = f"""
SELECT year, avg_price, prev_year,
       CASE WHEN prev_avg <> 0 THEN avg_price / prev_avg - 1 END AS change
FROM (SELECT year, avg_price, lag(year) OVER (ORDER BY year) AS prev_year,
             lag(avg_price) OVER (ORDER BY year) AS prev_avg
      FROM ({q_sql.BRAZIL_AVG_PRICE_BY_YEAR_SQL}) b)"""

def _variants_sql(column: str) -> str:
    return f"""
WITH c AS (SELECT {column}, count(*) AS n FROM {_T} t WHERE {column} IS NOT NULL GROUP BY {column}),
     f AS (SELECT lower(nfc_normalize({column})) AS folded, {column}, n FROM c)
SELECT folded, {column}, n FROM f
WHERE folded IN (SELECT folded FROM f GROUP BY folded HAVING count(*) >= 2)"""


COUNTRY_SPELLING_VARIANTS_SQL = _variants_sql("country")
CATEGORY_SPELLING_VARIANTS_SQL = _variants_sql("category")
FLOW_SPELLING_VARIANTS_SQL = _variants_sql("flow")

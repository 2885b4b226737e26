"""Repaired and enriched transactions, end to end from landed lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradelens.operators import enrichment as e
from tradelens.operators.cleaning import typed_transactions
from tradelens.plans import sql_text as sql
from tradelens.sources.tables import trade_lines


def standardise_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """One agreed spelling of country, flow and category for every transaction."""
    typed = typed_transactions(trade_lines(spark, data_dir))
    return e.standardise_names(typed).select("line_id", "country", "flow", "category")


def export_specialisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which goods each country specialises in, by year and category."""
    return e.export_specialisation(typed_transactions(trade_lines(spark, data_dir)))


def estimate_missing_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight of every transaction, estimated where it is missing, and its source."""
    typed = typed_transactions(trade_lines(spark, data_dir))
    return e.fill_missing_weights(typed).select("line_id", "weight", "source")


def unit_value_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions whose value per kilogram is implausible for their commodity."""
    return e.unit_value_outliers(typed_transactions(trade_lines(spark, data_dir)))


def delivery_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that each re-delivery of a file changed, added or removed."""
    return e.delivery_corrections(trade_lines(spark, data_dir))


# Reference SQL (DuckDB) of these jobs, over the view ``trade_lines``.

_T = f"t AS MATERIALIZED ({sql.typed_transactions_sql('trade_lines')})"


def _agreed_sql(column: str) -> str:
    fold = f"lower(nfc_normalize({column}))"
    if column == "country":
        fold = f"CASE {fold} WHEN 'brasil' THEN 'brazil' ELSE {fold} END"
    return f"""{column}_names AS (
  SELECT {column} AS text, first_value({column}) OVER (PARTITION BY {fold} ORDER BY count(*) DESC, {column}) AS agreed
  FROM t WHERE {column} IS NOT NULL GROUP BY {column})"""


NAMED_SQL = f"""{_T}, {_agreed_sql('country')}, {_agreed_sql('flow')}, {_agreed_sql('category')},
named AS (
  SELECT t.* REPLACE (c.agreed AS country, f.agreed AS flow, g.agreed AS category)
  FROM t LEFT JOIN country_names c ON t.country = c.text LEFT JOIN flow_names f ON t.flow = f.text
  LEFT JOIN category_names g ON t.category = g.text)"""

STANDARDISE_NAMES_SQL = f"WITH {NAMED_SQL} SELECT line_id, country, flow, category FROM named"

EXPORT_SPECIALISATION_SQL = f"""
WITH {NAMED_SQL}, x AS (
  SELECT * FROM named WHERE country IS NOT NULL AND category IS NOT NULL AND price > 0
  AND lower(flow) = 'export' AND commodity_code IS DISTINCT FROM 'TOTAL')
SELECT country, year, category, sum(price) AS export_value,
       (sum(price) / (SELECT sum(price) FROM x a WHERE a.country = x.country AND a.year = x.year))
       / ((SELECT sum(price) FROM x a WHERE a.category = x.category AND a.year = x.year)
          / (SELECT sum(price) FROM x a WHERE a.year = x.year)) AS advantage
FROM x GROUP BY country, year, category"""

ESTIMATE_MISSING_WEIGHTS_SQL = f"""
WITH {_T}, k AS (SELECT * FROM t WHERE price > 0 AND weight > 0 AND commodity_code <> 'TOTAL'),
y AS (SELECT commodity_code, year, nullif(sum(price) / sum(weight), 0) AS u FROM k GROUP BY ALL),
a AS (SELECT commodity_code, nullif(sum(price) / sum(weight), 0) AS u FROM k GROUP BY ALL)
SELECT line_id, CASE WHEN weight IS NOT NULL THEN weight WHEN price > 0 THEN price / coalesce(y.u, a.u) END AS weight,
       CASE WHEN weight IS NOT NULL THEN 'reported' WHEN price > 0 AND y.u IS NOT NULL THEN 'commodity_year'
            WHEN price > 0 AND a.u IS NOT NULL THEN 'commodity' ELSE 'none' END AS source
FROM t LEFT JOIN y USING (commodity_code, year) LEFT JOIN a USING (commodity_code)"""

UNIT_VALUE_OUTLIERS_SQL = f"""
WITH {_T}, u AS (
  SELECT line_id, commodity_code, price / weight AS unit_value,
         row_number() OVER (PARTITION BY commodity_code ORDER BY price / weight) AS k,
         count(*) OVER (PARTITION BY commodity_code) AS n
  FROM t WHERE price > 0 AND weight > 0 AND commodity_code <> 'TOTAL'),
q AS (SELECT commodity_code, max(unit_value) FILTER (k = (n + 3) // 4) AS q1,
             max(unit_value) FILTER (k = (3 * n + 3) // 4) AS q3 FROM u GROUP BY commodity_code),
f AS (SELECT commodity_code, q1 / pow(q3 / q1, 1.5) AS low, q3 * pow(q3 / q1, 1.5) AS high FROM q)
SELECT line_id, commodity_code, unit_value, low, high FROM u JOIN f USING (commodity_code)
WHERE unit_value < low * (1 - 1e-9) OR unit_value > high * (1 + 1e-9)"""

DELIVERY_CORRECTIONS_SQL = """
WITH d AS (
  SELECT src_file, lag(src_file) OVER (PARTITION BY regexp_extract(src_file, '[^/]*$')
                                       ORDER BY min(arrived_at), src_file) AS earlier
  FROM trade_lines GROUP BY src_file),
l AS (SELECT src_file, line_no, arg_min(value, line_id) AS value FROM trade_lines GROUP BY src_file, line_no),
o AS (SELECT d.src_file, line_no, value FROM l JOIN d ON l.src_file = d.earlier),
n AS (SELECT src_file, line_no, value FROM l JOIN d USING (src_file) WHERE earlier IS NOT NULL)
SELECT src_file, line_no, CASE WHEN o.value IS NULL THEN 'added' WHEN n.value IS NULL THEN 'removed'
       ELSE 'changed' END AS change, o.value AS old_value, n.value AS new_value
FROM o FULL JOIN n USING (src_file, line_no) WHERE o.value IS DISTINCT FROM n.value"""

"""Tables that follow the deliveries of transaction files, run by run.

A run takes up the deliveries that its store doesn't know yet.  It publishes them in one step,
so an interrupted run leaves nothing behind, and a repeated one finds nothing to do.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.functions.text import file_name
from tradelens.operators import deliveries as d
from tradelens.plans import sql_text as sql
from tradelens.session import checkpoint_root, scratch_path
from tradelens.sinks.versions import read_store_if_any, write_store_version
from tradelens.sources.tables import trade_lines

SUMMARIES = "src_file string, arrived_at timestamp, country string, year int, flow string, price_total double, n long"
DELIVERIES = "src_file string, arrived_at timestamp"
VERSIONS = "file_name string, src_file string, line_no long, cleaned string, valid_from timestamp, valid_to timestamp, run long"


def _unknown(lines: DataFrame, known: DataFrame) -> DataFrame:
    """Deliveries in ``lines`` that are not in ``known``, fixed for this run."""
    checkpoint_root(lines.sparkSession)
    return d.deliveries_of(lines).join(known.select("src_file").distinct(), "src_file", "left_anti").checkpoint()


def take_up_prices(lines: DataFrame, store: str) -> int:
    """Add the price summaries of new deliveries to ``store``; returns the number of deliveries."""
    new = _unknown(lines, read_store_if_any(lines.sparkSession, store, SUMMARIES))
    if count := new.count():
        write_store_version(d.price_summaries_by_delivery(d.lines_of(lines, new)), store, replace=False)
    return count


def means_from(spark: SparkSession, store: str) -> DataFrame:
    """Mean price per country, year and flow over the last delivery of each file in ``store``."""
    return d.current_means(read_store_if_any(spark, store, SUMMARIES))


def take_up_history(lines: DataFrame, store: str) -> int:
    """Bring the history in ``store`` up to date; returns the number of new deliveries.

    Only files with a new delivery are read and written again, which also ends the versions
    that it replaces.  The rows of a file's latest run count.  The deliveries are
    entered last: if a run stops before, the next one repeats its files.
    """
    spark = lines.sparkSession
    new = _unknown(lines, read_store_if_any(spark, f"{store}/deliveries", DELIVERIES))
    if count := new.count():
        names = new.select(file_name("src_file").alias("file_name")).distinct()
        touched = d.deliveries_of(lines).withColumn("file_name", file_name("src_file")).join(names, "file_name", "left_semi")
        versions = d.transaction_versions(d.lines_of(lines, touched)).withColumn("run", F.lit(time.time_ns()))
        write_store_version(versions, f"{store}/versions", replace=False)
        write_store_version(new, f"{store}/deliveries", replace=False)
    return count


def history_from(spark: SparkSession, store: str) -> DataFrame:
    """Every version of each cleaned line: ``src_file, line_no, cleaned, valid_from, valid_to``."""
    rows = read_store_if_any(spark, f"{store}/versions", VERSIONS)
    latest = rows.groupBy("file_name").agg(F.max("run").alias("run"))
    return rows.join(latest, ["file_name", "run"], "left_semi").select("src_file", "line_no", "cleaned", "valid_from", "valid_to")


def means_after_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean prices in which each re-delivery replaces the delivery before, from summaries stored by delivery."""
    store = scratch_path(spark, "delivery-prices")
    take_up_prices(trade_lines(spark, data_dir), store)
    return means_from(spark, store)


def transaction_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each cleaned transaction with the time it was valid."""
    store = scratch_path(spark, "transaction-history")
    take_up_history(trade_lines(spark, data_dir), store)
    return history_from(spark, store)


# Reference SQL (DuckDB) of these jobs, over the view ``trade_lines``.

_DELIVERIES_SQL = """
d AS MATERIALIZED (
  SELECT src_file, regexp_extract(src_file, '[^/]*$') AS file_name, min(arrived_at) AS arrived,
         row_number() OVER (PARTITION BY regexp_extract(src_file, '[^/]*$') ORDER BY min(arrived_at), src_file) AS k,
         lead(min(arrived_at)) OVER (PARTITION BY regexp_extract(src_file, '[^/]*$') ORDER BY min(arrived_at), src_file) AS next
  FROM trade_lines GROUP BY src_file),
f AS (SELECT src_file, min(line_id) AS line_id FROM trade_lines GROUP BY src_file, line_no)"""

MEANS_AFTER_CORRECTIONS_SQL = f"""
WITH {_DELIVERIES_SQL}
SELECT country, year, flow, sum(price) AS price_total, count(*) AS n, sum(price) / count(*) AS avg_price
FROM ({sql.typed_transactions_sql('trade_lines')}) t JOIN f USING (line_id) JOIN d USING (src_file)
WHERE d.next IS NULL AND price IS NOT NULL GROUP BY ALL"""

TRANSACTION_HISTORY_SQL = f"""
WITH {_DELIVERIES_SQL},
c AS (SELECT d.*, t.line_no, t.cleaned FROM ({sql.cleaned_lines_sql('trade_lines')}) t JOIN f USING (line_id) JOIN d ON d.src_file = t.src_file),
g AS (SELECT *, k - row_number() OVER (PARTITION BY file_name, line_no, cleaned ORDER BY k) AS run FROM c)
SELECT arg_min(src_file, k) AS src_file, line_no, cleaned, min(arrived) AS valid_from, arg_max(coalesce(next, 'infinity'), k) AS valid_to
FROM g GROUP BY file_name, line_no, cleaned, run"""
TRANSACTION_HISTORY_SQL = f"SELECT * REPLACE (nullif(valid_to, 'infinity') AS valid_to) FROM ({TRANSACTION_HISTORY_SQL})"

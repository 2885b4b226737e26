"""The eight question reports, produced together from one parse."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.operators import questions as q
from tradelens.plans import questions as qs
from tradelens.plans import sql_text as sql
from tradelens.operators.reports import report_lines
from tradelens.sinks.text import write_lines
from tradelens.sources.tables import trade_lines


def answers(lines: DataFrame) -> dict[str, DataFrame]:
    """Typed answers q1..q8 from one scan, one parse and one aggregation
    (see :func:`tradelens.operators.questions.all_answers`)."""
    return q.all_answers(lines)


def question_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every report line: ``question, position, line``."""
    return report_lines(answers(trade_lines(spark, data_dir)))


QUESTIONS = tuple(f"q{i}" for i in range(1, 9))


def write_reports(lines: DataFrame, out_dir: str, wanted: tuple[str, ...] = QUESTIONS) -> dict[str, str]:
    """Write the ``wanted`` questions' reports to folders ``<out_dir>/<question>``;
    writes nothing if one of these exists already."""
    fs_path = lines.sparkSession._jvm.org.apache.hadoop.fs.Path(out_dir)
    files = fs_path.getFileSystem(lines.sparkSession._jsc.hadoopConfiguration())
    taken = [name for name in wanted if files.exists(fs_path.suffix(f"/{name}"))]
    if taken:
        raise FileExistsError(f"{out_dir} already holds {', '.join(taken)}")
    reports = report_lines(answers(lines))
    written = {}
    for qname in wanted:
        path = os.path.join(out_dir, qname)
        write_lines(
            reports.where(F.col("question") == qname), path, order=["position"], mode="errorifexists"
        )
        written[qname] = path
    return written


# Reference SQL (DuckDB) of the report lines, over the view ``trade_lines``.

def _report_sql() -> str:
    tab = "chr(9)"
    f2 = sql.two_decimals
    parts = [
        f"SELECT 'q1' AS question, 1 AS position, 'Brazil_transactions' || {tab} || CAST(n AS VARCHAR) AS line "
        f"FROM ({qs.BRAZIL_COUNT_SQL})",
        f"SELECT 'q2', row_number() OVER (ORDER BY year), CAST(year AS VARCHAR) || {tab} || CAST(n AS VARCHAR) "
        f"FROM ({qs.COUNT_BY_YEAR_SQL})",
        f"SELECT 'q3', row_number() OVER (ORDER BY category), category || {tab} || CAST(n AS VARCHAR) "
        f"FROM ({qs.COUNT_BY_CATEGORY_SQL})",
        f"SELECT 'q4', row_number() OVER (ORDER BY flow), flow || {tab} || CAST(n AS VARCHAR) "
        f"FROM ({qs.COUNT_BY_FLOW_SQL})",
        f"SELECT 'q5', row_number() OVER (ORDER BY year), CAST(year AS VARCHAR) || {tab} || "
        f"CAST({f2('avg_price')} AS VARCHAR) || {tab} || 'count=' || CAST(n AS VARCHAR) "
        f"FROM ({qs.BRAZIL_AVG_PRICE_BY_YEAR_SQL})",
        f"SELECT 'q6', row_number() OVER (ORDER BY extreme LIKE 'Most%'), extreme || {tab} || value || {tab} || "
        f"'price=' || CAST({f2('price')} AS VARCHAR) FROM ({qs.BRAZIL_2016_PRICE_EXTREMES_SQL})",
        f"SELECT 'q7', row_number() OVER (ORDER BY year), CAST(year AS VARCHAR) || {tab} || "
        f"CAST({f2('avg_price')} AS VARCHAR) || ' (count=' || CAST(n AS VARCHAR) || ')' "
        f"FROM ({qs.BRAZIL_EXPORT_AVG_PRICE_BY_YEAR_SQL})",
        f"SELECT 'q8', row_number() OVER (ORDER BY year, country), CAST(year AS VARCHAR) || ',' || "
        f"country || {tab} || 'Min: ' || {sql.java_double('min_amount')} || ' | Max: ' || "
        f"{sql.java_double('max_amount')} FROM ({qs.AMOUNT_RANGE_BY_YEAR_COUNTRY_SQL})",
    ]
    return "\nUNION ALL\n".join(f"({p})" for p in parts)


QUESTION_REPORTS_SQL = _report_sql()

"""Analyses of the typed, cleaned transactions.

Inputs are the rows of :func:`tradelens.operators.cleaning.typed_transactions`
(line_id plus ten nullable fields).  Every analysis is a grouped aggregation
with a map-side partial aggregate, so a hot key (one country holding a third
of the rows) is pre-reduced inside each task before the shuffle; windows only
ever run over already-aggregated rows, partitioned by their group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelens.functions.text import nfc
from tradelens.schema import FLOWS, TOTAL_CODE
from tradelens.session import checkpoint_root


def not_total(code: Column) -> Column:
    """Rows that are not aggregate rows (a NULL code is not ``TOTAL``)."""
    return ~F.coalesce(code == F.lit(TOTAL_CODE), F.lit(False))


def count_by_country_year_flow(typed: DataFrame) -> DataFrame:
    """``country, year, flow, n``; NULL keys are groups of their own."""
    return typed.groupBy("country", "year", "flow").agg(F.count(F.lit(1)).alias("n"))


def avg_price_by_country_year(typed: DataFrame) -> DataFrame:
    """``country, year, avg_price, total_price, n`` over rows with a price."""
    return (
        typed.where(F.col("price").isNotNull())
        .groupBy("country", "year")
        .agg(
            F.avg("price").alias("avg_price"),
            F.sum("price").alias("total_price"),
            F.count("price").alias("n"),
        )
    )


def price_extremes_by_country_year(typed: DataFrame) -> DataFrame:
    """Lowest and highest price per (country, year) with the line_id of its
    row; price ties go to the smallest line_id."""
    lo = F.min(F.struct(F.col("price").alias("p"), F.col("line_id").alias("id")))
    hi = F.min(F.struct((-F.col("price")).alias("p"), F.col("line_id").alias("id")))
    return (
        typed.where(F.col("price").isNotNull())
        .groupBy("country", "year")
        .agg(lo.alias("lo"), hi.alias("hi"))
        .select(
            "country",
            "year",
            F.col("lo.p").alias("min_price"),
            F.col("lo.id").alias("min_line_id"),
            (-F.col("hi.p")).alias("max_price"),
            F.col("hi.id").alias("max_line_id"),
        )
    )


def flow_value_by_country_year(typed: DataFrame, flows: list[str] = FLOWS) -> DataFrame:
    """Trade value per (country, year) split by flow, and the balance
    (exports and re-exports minus imports and re-imports).  Aggregate rows,
    rows without a price and other flow texts are left out."""
    rows = typed.where(
        F.col("price").isNotNull() & not_total(F.col("commodity_code")) & F.col("flow").isin(flows)
    )
    names = {f: f.lower().replace("-", "_") + "_value" for f in flows}
    sums = [
        F.coalesce(F.sum(F.when(F.col("flow") == F.lit(f), F.col("price"))), F.lit(0.0)).alias(names[f])
        for f in flows
    ]
    out = rows.groupBy("country", "year").agg(*sums)
    return out.withColumn(
        "balance",
        F.col("export_value") + F.col("re_export_value") - F.col("import_value") - F.col("re_import_value"),
    )


def yoy_change(by_year: DataFrame, value: str = "avg_price") -> DataFrame:
    """``year, value, prev_year, change``: change against the largest earlier
    year present (gaps skipped), NULL without one or when its value is 0.

    The input has one row per year, so the ordered window runs over a table
    whose size is bounded by the number of distinct years, not by the data.
    """
    w = Window.orderBy("year")
    prev_year = F.lag("year").over(w)
    prev_value = F.lag(value).over(w)
    return by_year.select(
        "year",
        value,
        prev_year.alias("prev_year"),
        F.when(prev_value != 0, F.col(value) / prev_value - 1).alias("change"),
    )


def top_categories_by_year(typed: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` categories with most rows per year: ``year, rank, category, n``;
    ties by category text."""
    counts = (
        typed.where(F.col("category").isNotNull())
        .groupBy("year", "category")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    w = Window.partitionBy("year").orderBy(F.col("n").desc(), F.col("category").asc())
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("year", F.col("rank").cast("int").alias("rank"), "category", "n")
    )


def top_priced_transactions(typed: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most expensive non-aggregate rows, ranked by price then line_id.

    ``orderBy(...).limit(k)`` plans as a per-task top-k followed by one merge
    of k rows per task; the rank is numbered over those k rows only.
    """
    top = (
        typed.where(F.col("price").isNotNull() & not_total(F.col("commodity_code")))
        .select("line_id", "country", "year", "commodity_code", "price")
        .orderBy(F.col("price").desc(), F.col("line_id").asc())
        .limit(k)
    )
    w = Window.orderBy(F.col("price").desc(), F.col("line_id").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "line_id",
        "country",
        "year",
        "commodity_code",
        "price",
    )


def unit_value_by_commodity_year(typed: DataFrame) -> DataFrame:
    """Trade value per kilogram for each (commodity_code, year)."""
    rows = typed.where(
        F.col("price").isNotNull() & (F.col("weight") > 0) & not_total(F.col("commodity_code"))
    )
    return (
        rows.groupBy("commodity_code", "year")
        .agg(
            F.sum("price").alias("total_price"),
            F.sum("weight").alias("total_weight"),
            F.count(F.lit(1)).alias("n"),
        )
        .withColumn("unit_value", F.col("total_price") / F.col("total_weight"))
        .select("commodity_code", "year", "total_price", "total_weight", "unit_value", "n")
    )


def price_trend_by_category(typed: DataFrame) -> DataFrame:
    """Least-squares line through (year, mean price) of each category:
    ``category, years, slope, intercept`` (NULL with fewer than two years)."""
    yearly = (
        typed.where(F.col("price").isNotNull() & F.col("category").isNotNull())
        .groupBy("category", "year")
        .agg(F.avg("price").alias("m"))
    )
    return yearly.groupBy("category").agg(
        F.count(F.lit(1)).cast("int").alias("years"),
        F.regr_slope("m", F.col("year").cast("double")).alias("slope"),
        F.regr_intercept("m", F.col("year").cast("double")).alias("intercept"),
    )


def approx_distinct_commodities_by_country(typed: DataFrame, lg_size: int = 14) -> DataFrame:
    """Estimated distinct commodity codes per country (HyperLogLog sketches
    of at most ``2 ** lg_size`` cells, merged across tasks; small counts are exact)."""
    return (
        typed.where(F.col("country").isNotNull() & F.col("commodity_code").isNotNull())
        .groupBy("country")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("commodity_code", lg_size)).alias("n_commodities"))
    )


def approx_median_price_by_year(typed: DataFrame, accuracy: int = 10000) -> DataFrame:
    """``year, n, median_price``: a price of rank within n/accuracy of the median."""
    return (
        typed.where(F.col("price").isNotNull())
        .groupBy("year")
        .agg(
            F.count("price").alias("n"),
            F.percentile_approx("price", 0.5, accuracy).alias("median_price"),
        )
    )


def approx_price_percentiles_by_category(typed: DataFrame, accuracy: int = 10000) -> DataFrame:
    """``category, n, p50, p90, p99`` from one mergeable quantile sketch per category."""
    q = F.percentile_approx("price", [0.5, 0.9, 0.99], accuracy)
    return (
        typed.where(F.col("price").isNotNull() & F.col("category").isNotNull())
        .groupBy("category")
        .agg(F.count("price").alias("n"), q.alias("q"))
        .select("category", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
    )


def frequent_commodities(typed: DataFrame, share: float = 0.01) -> DataFrame:
    """Commodity codes on more than ``share`` of all rows, with their counts.

    Counting per code is a partial aggregation (each task ships one count per
    code it saw), so the counts are exact.  The per-code table (one row per
    distinct code) is checkpointed, so the row total, the sum of its counts
    taken as a scalar subquery, and the filter read the same rows and the
    input is parsed once.
    """
    checkpoint_root(typed.sparkSession)
    counts = typed.groupBy("commodity_code").agg(F.count(F.lit(1)).alias("n")).checkpoint(eager=True)
    total = counts.select(F.sum("n")).scalar()
    return counts.where(
        F.col("commodity_code").isNotNull() & (F.col("n") > total * F.lit(share))
    )


def year_coverage_by_country(typed: DataFrame) -> DataFrame:
    """Span of years per country and how many years inside it are missing."""
    return (
        typed.where(F.col("country").isNotNull())
        .groupBy("country")
        .agg(
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            F.count_distinct("year").cast("int").alias("years"),
        )
        .withColumn("missing", (F.col("last_year") - F.col("first_year") + 1 - F.col("years")).cast("int"))
    )


def total_row_reconciliation(typed: DataFrame) -> DataFrame:
    """Reported ``TOTAL`` rows against the sum of itemised rows of the same
    (country, year, flow); only groups with an aggregate row."""
    is_total = F.coalesce(F.col("commodity_code") == F.lit(TOTAL_CODE), F.lit(False))
    return (
        typed.where(F.col("price").isNotNull())
        .groupBy("country", "year", "flow")
        .agg(
            F.sum(F.when(is_total, F.col("price"))).alias("reported"),
            F.count_if(is_total).alias("total_rows"),
            F.coalesce(F.sum(F.when(~is_total, F.col("price"))), F.lit(0.0)).alias("itemised"),
        )
        .where(F.col("total_rows") > 0)
        .withColumn("gap", F.col("reported") - F.col("itemised"))
    )


def _usual(counts: DataFrame, key: str, text: str) -> DataFrame:
    """Per ``key``, the non-NULL ``text`` on most rows (ties to the smallest)."""
    best = F.min(F.when(F.col(text).isNotNull(), F.struct((-F.col("n")).alias("m"), F.col(text).alias("t"))))
    return counts.groupBy(key, text).agg(F.sum("n").alias("n")).groupBy(key).agg(
        best.alias("_best"), F.count(text).alias(f"_{text}_distinct"), F.sum("n").alias("n")
    )


def commodity_catalog(typed: DataFrame) -> DataFrame:
    """Reference table per commodity code: rows, usual description and
    category, number of distinct descriptions.

    One partial aggregation by (code, commodity, category) feeds both
    "usual value" aggregations, so the input is read and parsed once.
    """
    counts = (
        typed.where(F.col("commodity_code").isNotNull())
        .groupBy("commodity_code", "commodity", "category")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    desc = _usual(counts, "commodity_code", "commodity").select(
        "commodity_code",
        "n",
        F.col("_best.t").alias("commodity"),
        F.col("_commodity_distinct").alias("descriptions"),
    )
    cat = _usual(counts, "commodity_code", "category").select(
        "commodity_code", F.col("_best.t").alias("category")
    )
    return desc.join(cat, "commodity_code").select(
        "commodity_code", "n", "commodity", "category", "descriptions"
    )


def spelling_variants(typed: DataFrame, column: str = "country") -> DataFrame:
    """Texts of ``column`` that share their case- and Unicode-folded form
    with another text: ``folded, <column>, n``.

    Texts are counted first, so the folding (Unicode NFC, then lower case)
    runs once per distinct text, not per row.
    """
    counts = (
        typed.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("folded", F.lower(nfc(F.col(column))))
    )
    w = Window.partitionBy("folded")
    return (
        counts.withColumn("_texts", F.count(F.lit(1)).over(w))
        .where(F.col("_texts") >= 2)
        .select("folded", column, "n")
    )

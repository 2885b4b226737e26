"""The eight questions over landed transaction lines.

Each question reads the raw lines with the strict layout (split on every
``;``, quotes ordinary) and drops a line only when a column it needs is
missing or invalid, so the questions disagree on purpose about which lines
count.  All are one scan, a filter and at most one aggregation with a map-side
partial aggregate; only the value column (and line_id where a row is returned)
is read from Parquet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tradelens.functions.staging import pinned
from tradelens.functions.text import split_plain, ws_trim
from tradelens.schema import (
    BRAZIL_ALIASES,
    CHEAPEST_LABEL,
    DEAREST_LABEL,
    TRADE_WIDTH,
)
from tradelens.session import checkpoint_root
from tradelens.sources.fields import strict_typed_columns


def is_brazil(country: Column) -> Column:
    """Trimmed country, lower-cased, is one of Brazil's spellings."""
    return F.coalesce(F.lower(country).isin(BRAZIL_ALIASES), F.lit(False))


def not_header(country: Column) -> Column:
    """First field, without quotes and trimmed, is not ``country`` in any case."""
    first = F.lower(ws_trim(F.translate(country, '"', "")))
    return ~F.coalesce(first == F.lit("country"), F.lit(False))


def question_rows(lines: DataFrame, keep_value: bool = True) -> DataFrame:
    """Every landed line split once on every ``;`` and typed: ``line_id``,
    ``width`` (number of fields), ``header8`` (the value starts with
    ``Country;``), the ten nullable fields and, with ``keep_value``, the raw
    ``value``.  All eight questions read this shape, so one parse can serve
    them all."""
    split = lines.select(
        "line_id",
        *(["value"] if keep_value else []),
        F.col("value").startswith("Country;").alias("header8"),
        split_plain("value").alias("_f"),
    )
    return split.select(
        "line_id",
        *(["value"] if keep_value else []),
        pinned(F.size("_f")).alias("width"),
        "header8",
        *strict_typed_columns(F.col("_f")),
    )


def _rows(lines: DataFrame) -> DataFrame:
    """Shared question rows, parsing raw landed lines when given those."""
    return lines if "width" in lines.columns else question_rows(lines)


def strict_rows(lines: DataFrame) -> DataFrame:
    """Shared question rows with exactly ten strict fields."""
    return _rows(lines).where(F.col("width") == TRADE_WIDTH)


def brazil_count(lines: DataFrame) -> DataFrame:
    """One row ``n``: strict ten-field lines whose country is Brazil in any
    spelling or case; 0 when none."""
    return strict_rows(lines).agg(F.count_if(is_brazil(F.col("country"))).alias("n"))


def count_by_year(lines: DataFrame) -> DataFrame:
    """``year, n``: strict ten-field lines per integer year, no range check."""
    t = strict_rows(lines)
    return t.where(F.col("year").isNotNull()).groupBy("year").agg(F.count(F.lit(1)).alias("n"))


def _count_by_text(lines: DataFrame, name: str) -> DataFrame:
    t = strict_rows(lines)
    keep = F.col(name).isNotNull() & (F.lower(F.col(name)) != F.lit(name))
    return t.where(keep).groupBy(name).agg(F.count(F.lit(1)).alias("n"))


def count_by_category(lines: DataFrame) -> DataFrame:
    """``category, n``: strict ten-field lines per trimmed, case-sensitive
    category text; header lines (``category``) are skipped."""
    return _count_by_text(lines, "category")


def count_by_flow(lines: DataFrame) -> DataFrame:
    """``flow, n``: strict ten-field lines per trimmed, case-sensitive flow text."""
    return _count_by_text(lines, "flow")


def brazil_prices(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Brazilian strict lines with a valid year and price (the mean questions'
    input): ``keep`` plus year, price and flow."""
    t = strict_rows(lines)
    return t.where(
        not_header(F.col("country"))
        & is_brazil(F.col("country"))
        & F.col("year").isNotNull()
        & F.col("price").isNotNull()
    ).select(*keep, "year", "price", "flow")


def price_total(price: Column) -> Column:
    """Sum of prices, whole parts and fractions apart: cents then keep their
    precision, and the order in which tasks add them up hardly matters."""
    return F.sum(price - price % 1) + F.sum(price % 1)


def _price_parts(price: Column, name: str) -> list[Column]:
    """Sums of whole parts and of fractions, and the count, to be added up again."""
    return [
        F.sum(price - price % 1).alias(f"{name}_whole"), F.sum(price % 1).alias(f"{name}_rest"),
        F.count(price).alias(f"{name}_n"),
    ]


def mean_price_by_year(priced: DataFrame) -> DataFrame:
    return priced.groupBy("year").agg(
        (price_total(F.col("price")) / F.count("price")).alias("avg_price"),
        F.count("price").alias("n"),
    )


def brazil_avg_price_by_year(lines: DataFrame) -> DataFrame:
    """``year, avg_price, n``: unweighted mean price of Brazilian lines per year."""
    return mean_price_by_year(brazil_prices(lines))


def brazil_export_avg_price_by_year(lines: DataFrame) -> DataFrame:
    """As :func:`brazil_avg_price_by_year`, for flow ``export`` in any case
    (re-exports excluded)."""
    p = brazil_prices(lines)
    return mean_price_by_year(p.where(F.lower(F.col("flow")) == F.lit("export")))


def extreme_rows(
    rows: DataFrame,
    value: str,
    payload: list[str],
    low_label: str,
    high_label: str,
) -> DataFrame:
    """Up to two rows: the row with the lowest and the one with the highest
    ``value``, ties to the smallest ``payload`` (its first column first).

    One global aggregate of two struct minimums: each task keeps only its own
    two candidates, so the final single-partition step sees two rows per task.
    """
    low = F.min(F.struct(F.col(value).alias("v"), *payload))
    high = F.min(F.struct((-F.col(value)).alias("v"), *payload))
    agg = rows.agg(low.alias("lo"), high.alias("hi"))
    both = F.array(
        F.struct(
            F.lit(low_label).alias("extreme"),
            *[F.col(f"lo.{p}").alias(p) for p in payload],
            F.col("lo.v").alias(value),
        ),
        F.struct(
            F.lit(high_label).alias("extreme"),
            *[F.col(f"hi.{p}").alias(p) for p in payload],
            (-F.col("hi.v")).alias(value),
        ),
    )
    return (
        agg.select(F.inline(both))
        .where(F.col(value).isNotNull())
        .select("extreme", *payload, value)
    )


def brazil_2016_price_extremes(
    lines: DataFrame,
    low_label: str = CHEAPEST_LABEL,
    high_label: str = DEAREST_LABEL,
) -> DataFrame:
    """``extreme, line_id, value, price``: the cheapest and the most expensive
    Brazilian line of 2016, as whole lines; ties to the smallest line_id."""
    p = brazil_prices(lines, keep=("line_id", "value")).where(F.col("year") == 2016)
    return extreme_rows(p, "price", ["line_id", "value"], low_label, high_label)


def amount_range_by_year_country(lines: DataFrame) -> DataFrame:
    """``year, country, min_amount, max_amount`` over all countries.

    Lines starting with ``Country;`` are headers; lines need at least ten
    strict fields (extra fields ignored).  Country keys are exact trimmed
    text.
    """
    t = _rows(lines).where((F.col("width") >= TRADE_WIDTH) & ~F.col("header8"))
    return (
        t.where(
            F.col("country").isNotNull()
            & F.col("year").isNotNull()
            & F.col("amount").isNotNull()
        )
        .groupBy("year", "country")
        .agg(F.min("amount").alias("min_amount"), F.max("amount").alias("max_amount"))
    )


def all_answers(lines: DataFrame) -> dict[str, DataFrame]:
    """The eight answers from one scan, one parse and one aggregation.

    The lines are parsed once into the shared question rows and hash-aggregated
    once by (year, category, flow, country); each question is a conditional
    aggregate that only counts its own qualifying rows.  The grouping sets (),
    (year), (category), (flow) and (year, country) are then taken from that much
    smaller table.  The two extreme rows are observed on the way.  The aggregated
    table is checkpointed, and the answers are cut from it.
    """
    rows = _rows(lines)
    strict = F.col("width") == TRADE_WIDTH
    country = F.col("country")
    brazil = strict & not_header(country) & is_brazil(country)
    priced = brazil & F.col("year").isNotNull() & F.col("price").isNotNull()
    export = priced & (F.lower(F.col("flow")) == F.lit("export"))
    y2016 = priced & (F.col("year") == 2016)
    ranged = (
        (F.col("width") >= TRADE_WIDTH) & ~F.col("header8")
        & country.isNotNull() & F.col("year").isNotNull() & F.col("amount").isNotNull()
    )
    cat_ok = strict & F.col("category").isNotNull() & (F.lower(F.col("category")) != F.lit("category"))
    flow_ok = strict & F.col("flow").isNotNull() & (F.lower(F.col("flow")) != F.lit("flow"))
    price = F.col("price")
    extreme = Observation("price extremes")
    cheapest = F.when(y2016, F.struct(price.alias("v"), "line_id", "value"))
    dearest = F.when(y2016, F.struct((-price).alias("v"), "line_id", "value"))
    rows = rows.observe(extreme, F.min(cheapest).alias("low"), F.min(dearest).alias("high"))
    keys = ["year", "category", "flow", "country"]
    by_keys = rows.groupBy(*keys).agg(
        F.count_if(strict & is_brazil(country)).alias("q1_n"),
        F.count_if(strict & F.col("year").isNotNull()).alias("q2_n"),
        F.count_if(cat_ok).alias("q3_n"),
        F.count_if(flow_ok).alias("q4_n"),
        *_price_parts(F.when(priced, price), "q5"),
        *_price_parts(F.when(export, price), "q7"),
        F.min(F.when(ranged, F.col("amount"))).alias("q8_min"),
        F.max(F.when(ranged, F.col("amount"))).alias("q8_max"),
    )
    sets = [[], ["year"], ["category"], ["flow"], ["year", "country"]]
    agg = by_keys.groupingSets(sets, *keys).agg(
        F.grouping_id().alias("gid"),
        *[F.sum(f"q{i}_n").alias(f"q{i}_n") for i in (1, 2, 3, 4, 5, 7)],
        *[(F.sum(f"q{i}_whole") + F.sum(f"q{i}_rest")).alias(f"q{i}_total") for i in (5, 7)],
        F.min("q8_min").alias("q8_min"),
        F.max("q8_max").alias("q8_max"),
    )
    checkpoint_root(lines.sparkSession)
    agg = agg.checkpoint(eager=True)
    # grouping_id bits follow the column order year, category, flow, country.
    gid_all, gid_year, gid_cat, gid_flow, gid_yc = 15, 7, 11, 13, 6

    def by(gid: int) -> DataFrame:
        return agg.where(F.col("gid") == gid)

    # Without any rows the observation is cut from the plan and never filled.
    found = {"low": None, "high": None} if agg.isEmpty() else extreme.get
    extremes = [
        (label, row["line_id"], row["value"], sign * row["v"])
        for label, row, sign in ((CHEAPEST_LABEL, found["low"], 1), (DEAREST_LABEL, found["high"], -1)) if row
    ]
    return {
        "q1": agg.agg(
            F.coalesce(F.max(F.when(F.col("gid") == gid_all, F.col("q1_n"))), F.lit(0)).cast("long").alias("n")
        ),
        "q2": by(gid_year).where(F.col("year").isNotNull() & (F.col("q2_n") > 0)).select(
            "year", F.col("q2_n").cast("long").alias("n")),
        "q3": by(gid_cat).where(F.col("q3_n") > 0).select("category", F.col("q3_n").cast("long").alias("n")),
        "q4": by(gid_flow).where(F.col("q4_n") > 0).select("flow", F.col("q4_n").cast("long").alias("n")),
        "q5": by(gid_year).where(F.col("q5_n") > 0).select(
            "year", (F.col("q5_total") / F.col("q5_n")).alias("avg_price"), F.col("q5_n").alias("n")),
        "q6": lines.sparkSession.createDataFrame(extremes, "extreme string, line_id long, value string, price double"),
        "q7": by(gid_year).where(F.col("q7_n") > 0).select(
            "year", (F.col("q7_total") / F.col("q7_n")).alias("avg_price"), F.col("q7_n").alias("n")),
        "q8": by(gid_yc).where(F.col("q8_min").isNotNull()).select(
            "year", "country", F.col("q8_min").alias("min_amount"), F.col("q8_max").alias("max_amount")),
    }

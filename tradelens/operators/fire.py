"""Forest-fire observations: the 13-field comma layout and its summaries."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelens.functions.staging import pinned
from tradelens.functions.text import empty_to_null, field, int_text, is_finite, n_fields, ws_trim
from tradelens.schema import FIRE_FIELDS, FIRE_INT_FIELDS, FIRE_TEXT_FIELDS, FIRE_WIDTH, MONTHS

# A plain decimal: optional sign, digits with an optional point (no exponent).
PLAIN_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"


def plain_decimal(c: Column) -> Column:
    d = F.when(c.rlike(PLAIN_DECIMAL), c.try_cast("double"))
    return F.when(is_finite(d), d)


def parse_fire(lines: DataFrame) -> DataFrame:
    """Typed observations: ``line_id`` and the 13 columns.

    The value is trimmed and split on every ``,`` (no quoting); lines with
    exactly 13 fields are kept unless field 0 is the header word ``x``.
    Integers and plain decimals become NULL when unreadable (``NA``, empty);
    month and day are lower-cased.
    """
    split = lines.select("line_id", F.split(ws_trim(F.col("value")), ",", -1).alias("_f"))
    split = split.withColumn("_n", pinned(F.size("_f")))
    body = split.where(
        (F.col("_n") == FIRE_WIDTH) & (F.lower(ws_trim(field(F.col("_f"), 0))) != F.lit("x"))
    )
    cols = []
    for i, name in enumerate(FIRE_FIELDS):
        raw = ws_trim(field(F.col("_f"), i))
        if name in FIRE_INT_FIELDS:
            cols.append(int_text(raw).alias(name))
        elif name in FIRE_TEXT_FIELDS:
            cols.append(F.lower(empty_to_null(raw)).alias(name))
        else:
            cols.append(plain_decimal(raw).alias(name))
    return body.select("line_id", *cols)


def fire_width_audit(lines: DataFrame) -> DataFrame:
    """``lines, bad``: rows whose trimmed value does not split into 13 fields."""
    return lines.agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(n_fields(ws_trim(F.col("value")), ",") != FIRE_WIDTH).alias("bad"),
    )


def _in_months(df: DataFrame) -> DataFrame:
    return df.where(F.col("month").isin(MONTHS))


def avg_temp_by_month(fires: DataFrame) -> DataFrame:
    """``month, avg_temp, n`` over observations with a temperature."""
    return (
        _in_months(fires.where(F.col("temp").isNotNull()))
        .groupBy("month")
        .agg(F.avg("temp").alias("avg_temp"), F.count("temp").alias("n"))
    )


def area_by_month(fires: DataFrame) -> DataFrame:
    """``month, n, fires, burnt_area, max_area`` over observations with an area."""
    return (
        _in_months(fires.where(F.col("area").isNotNull()))
        .groupBy("month")
        .agg(
            F.count("area").alias("n"),
            F.count_if(F.col("area") > 0).alias("fires"),
            F.sum("area").alias("burnt_area"),
            F.max("area").alias("max_area"),
        )
    )


REGRESSORS = ["temp", "rh", "wind", "rain"]


def least_squares(df: DataFrame, target: str, regressors: list[str]) -> DataFrame:
    """Ordinary least squares ``target = b0 + sum(b_i * x_i)`` over rows where
    all are non-NULL: one row per term (``intercept`` first) with ``coef``.

    The data is reduced in one distributed aggregation to the cross-product
    sums X'X and X'y (a (k+1)^2 table, whatever the row count); only that is
    solved on the driver.
    """
    names = ["_one", *regressors]
    rows = df.where(F.col(target).isNotNull())
    for r in regressors:
        rows = rows.where(F.col(r).isNotNull())
    terms = {"_one": F.lit(1.0), **{r: F.col(r).cast("double") for r in regressors}}
    y = F.col(target).cast("double")
    aggs = []
    for i, a in enumerate(names):
        for b in names[i:]:
            aggs.append(F.sum(terms[a] * terms[b]).alias(f"xx_{a}_{b}"))
        aggs.append(F.sum(terms[a] * y).alias(f"xy_{a}"))
    sums = rows.agg(*aggs).first()
    k = len(names)
    xtx = np.zeros((k, k))
    xty = np.zeros(k)
    for i, a in enumerate(names):
        for j in range(i, k):
            v = sums[f"xx_{a}_{names[j]}"] or 0.0
            xtx[i, j] = xtx[j, i] = v
        xty[i] = sums[f"xy_{a}"] or 0.0
    coef = np.linalg.lstsq(xtx, xty, rcond=None)[0] if xtx[0, 0] > 0 else np.full(k, np.nan)
    labels = ["intercept", *regressors]
    spark = df.sparkSession
    return spark.createDataFrame(
        [(label, float(c)) for label, c in zip(labels, coef)], "term string, coef double"
    )


def area_regression(fires: DataFrame) -> DataFrame:
    """Linear model of burnt area on temperature, humidity, wind and rain."""
    return least_squares(fires, "area", REGRESSORS)

"""Repairs of the typed, cleaned transactions: agreed names, missing weights,
implausible unit values, and what re-deliveries corrected.

A look-up (agreed names, unit values, fences) is aggregated from the rows and joined
back to them.  No join forces a broadcast: adaptive execution broadcasts a look-up whose
measured size is small and splits hot keys otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelens.functions.text import file_name, nfc
from tradelens.operators.analytics import not_total
from tradelens.schema import BRAZIL_ALIASES
from tradelens.session import scratch_path

NAME_COLUMNS = ("country", "flow", "category")

#: Slices for each factor e of unit value, in the search for quartiles.
SLICES = 1000


def name_fold(name: str) -> Column:
    """What spellings of one name share: NFC form in lower case; Brazil's spellings are one."""
    fold = F.lower(nfc(F.col(name)))
    return F.when(fold.isin(BRAZIL_ALIASES), F.lit("brazil")).otherwise(fold) if name == "country" else fold


def standardise_names(typed: DataFrame) -> DataFrame:
    """``typed`` with each country, flow and category in its most frequent spelling.

    Ties go to the smallest text; NULL stays NULL.  Rows are counted once per combination
    of the three names, so the spellings are compared on a small table.
    """
    names = typed.groupBy(*NAME_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    names = names.select("*", *[name_fold(c).alias(f"_fold_{c}") for c in NAME_COLUMNS])
    for c in NAME_COLUMNS:
        names = names.withColumn("_rows", F.sum("_n").over(Window.partitionBy(c)))
        best = F.min(F.struct(-F.col("_rows"), F.col(c).alias("text"))).over(Window.partitionBy(f"_fold_{c}"))
        names = names.withColumn(f"_best_{c}", best["text"])
    names = names.select(*[F.col(c).alias(f"_{c}") for c in NAME_COLUMNS], *[f"_best_{c}" for c in NAME_COLUMNS])
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in NAME_COLUMNS]
    joined = typed.join(names, same[0] & same[1] & same[2], "left")
    return joined.select(*[F.col(f"_best_{c}").alias(c) if c in NAME_COLUMNS else c for c in typed.columns])


def export_specialisation(typed: DataFrame) -> DataFrame:
    """Revealed comparative advantage: ``country, year, category, export_value, advantage``.

    The advantage is the category's share of the country's exports of a year, divided by
    its share of all countries' exports.  Above 1, the country specialises in it.
    """
    exports = standardise_names(typed).where(
        F.col("country").isNotNull() & F.col("category").isNotNull() & (F.col("price") > 0)
        & (F.lower("flow") == "export") & not_total(F.col("commodity_code"))
    )
    values = exports.groupBy("country", "year", "category").agg(F.sum("price").alias("export_value"))

    def total(*keys: str) -> Column:
        return F.sum("export_value").over(Window.partitionBy(*keys))

    own, world = F.col("export_value") / total("country", "year"), total("year", "category") / total("year")
    return values.withColumn("advantage", own / world)


def fill_missing_weights(typed: DataFrame) -> DataFrame:
    """``typed`` with missing weights estimated, and the ``source`` of each weight.

    An estimate is the price divided by the commodity's value per kilogram in that year
    (``commodity_year``), or in all years where that year has none (``commodity``).  A
    weight that was there is ``reported``; one that can't be estimated stays NULL (``none``).
    A value per kilogram too small for a double counts as none.
    """
    known = typed.where((F.col("price") > 0) & (F.col("weight") > 0) & F.col("commodity_code").isNotNull())
    yearly = known.where(not_total(F.col("commodity_code"))).groupBy("commodity_code", "year").agg(
        F.sum("price").alias("p"), F.sum("weight").alias("w")
    )
    # At most one entry for each valid year, so a commodity's map stays small.
    usual = yearly.groupBy(F.col("commodity_code").alias("_code")).agg(
        F.map_from_entries(F.collect_list(F.struct("year", F.nullif(F.col("p") / F.col("w"), F.lit(0.0))))).alias("_by_year"),
        F.nullif(F.sum("p") / F.sum("w"), F.lit(0.0)).alias("_overall"),
    )
    joined = typed.join(usual, F.col("commodity_code") == F.col("_code"), "left")
    of_year, priced = F.try_element_at("_by_year", F.col("year")), F.col("price") > 0
    source = (
        F.when(F.col("weight").isNotNull(), "reported")
        .when(priced & of_year.isNotNull(), "commodity_year")
        .when(priced & F.col("_overall").isNotNull(), "commodity")
        .otherwise("none")
    )
    estimate = F.when(priced, F.col("price") / F.coalesce(of_year, F.col("_overall")))
    weight = F.coalesce(F.col("weight"), estimate).alias("weight")
    return joined.select(*[weight if c == "weight" else c for c in typed.columns], source.alias("source"))


def unit_value_quartiles(rows: DataFrame) -> DataFrame:
    """Exact first and third quartile of ``unit_value`` per ``commodity_code``: ``q1``, ``q3``.

    Sorting a frequent commodity's rows would take one task.  Instead its values are counted
    in narrow slices; the counts tell which slice holds a quartile, and only the distinct
    values of that slice are put in order.
    """
    # A value that underflowed to 0 has no logarithm and belongs in the lowest slice.
    place = F.coalesce(F.floor(F.ln("unit_value") * SLICES), F.lit(-SLICES * SLICES))
    sliced = rows.select("commodity_code", "unit_value", place.alias("slice"))

    def at_rank(counts: DataFrame, keys: list[str], order: str) -> DataFrame:
        """The row whose span of ranks holds ``rank``, and the rank within the row."""
        before = F.sum("n").over(Window.partitionBy(*keys).orderBy(order)) - F.col("n")
        found = counts.withColumn("before", before)
        found = found.where((F.col("before") < F.col("rank")) & (F.col("rank") <= F.col("before") + F.col("n")))
        return found.withColumn("rank", F.col("rank") - F.col("before")).drop("n", "before")

    counts = sliced.groupBy("commodity_code", "slice").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy("commodity_code"))
    wanted = counts.withColumn("total", total).withColumn("quarter", F.explode(F.array(F.lit(1), F.lit(3))))
    wanted = wanted.withColumn("rank", F.expr("(quarter * total + 3) div 4")).drop("total")
    wanted = at_rank(wanted, ["commodity_code", "quarter"], "slice")
    values = sliced.join(wanted, ["commodity_code", "slice"]).groupBy(
        "commodity_code", "quarter", "rank", "unit_value"
    ).agg(F.count(F.lit(1)).alias("n"))
    return at_rank(values, ["commodity_code", "quarter"], "unit_value").groupBy("commodity_code").agg(
        *[F.max(F.when(F.col("quarter") == q, F.col("unit_value"))).alias(f"q{q}") for q in (1, 3)]
    )


def unit_value_outliers(typed: DataFrame) -> DataFrame:
    """Transactions whose value per kilogram is implausible for their commodity:
    ``line_id, commodity_code, unit_value, low, high``.

    The fences lie 1.5 interquartile ranges outside the quartiles, on a logarithmic scale.
    If a quartile is too small for a double, that range is unbounded and nothing lies outside.
    The unit values are used three times, so they are written once below the checkpoint folder
    and the lines behind ``typed`` are parsed only once.
    """
    where = scratch_path(typed.sparkSession, "unit-values")
    typed.where(
        (F.col("price") > 0) & (F.col("weight") > 0) & F.col("commodity_code").isNotNull()
        & not_total(F.col("commodity_code"))
    ).select("line_id", "commodity_code", (F.col("price") / F.col("weight")).alias("unit_value")).write.parquet(where)
    rows = typed.sparkSession.read.parquet(where)
    spread = F.pow(F.try_divide("q3", "q1"), 1.5)
    fences = unit_value_quartiles(rows).select(
        F.col("commodity_code"), (F.col("q1") / spread).alias("low"), (F.col("q3") * spread).alias("high")
    )
    outside = (F.col("unit_value") < F.col("low") * (1 - 1e-9)) | (F.col("unit_value") > F.col("high") * (1 + 1e-9))
    return rows.join(fences, "commodity_code").where(outside).select(
        "line_id", "commodity_code", "unit_value", "low", "high"
    )


def delivery_corrections(lines: DataFrame) -> DataFrame:
    """What each re-delivery of a file changed: ``src_file, line_no, change, old_value, new_value``.

    A delivery is compared with the one before it under the same file name, line number by
    line number; ``change`` is ``changed``, ``added`` or ``removed``.  Of a repeated line
    number the row with the smallest line_id counts.  Only lines of files delivered more than
    once are shuffled, each to the comparisons it takes part in.
    """
    deliveries = lines.groupBy("src_file").agg(F.min("arrived_at").alias("arrived"))
    in_order = Window.partitionBy(file_name("src_file")).orderBy("arrived", "src_file")
    deliveries = deliveries.select(
        "src_file", F.lag("src_file").over(in_order).alias("earlier"), F.lead("src_file").over(in_order).alias("later")
    ).where("earlier is not null or later is not null")
    roles = F.array(
        F.struct(F.when(F.col("earlier").isNotNull(), F.col("src_file")).alias("file"), F.lit(True).alias("is_new")),
        F.struct(F.col("later").alias("file"), F.lit(False).alias("is_new")),
    )
    rows = lines.select("src_file", "line_no", "line_id", "value").join(deliveries, "src_file")
    rows = rows.select("line_no", "line_id", "value", F.inline(roles)).where(F.col("file").isNotNull())
    line = F.struct("line_id", "value")
    both = rows.groupBy(F.col("file").alias("src_file"), "line_no").agg(
        F.min(F.when(~F.col("is_new"), line)).alias("old"), F.min(F.when(F.col("is_new"), line)).alias("new")
    )
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    return both.select(
        "src_file", "line_no", change.alias("change"),
        F.col("old.value").alias("old_value"), F.col("new.value").alias("new_value"),
    ).where((F.col("change") != "changed") | ~F.col("old_value").eqNullSafe(F.col("new_value")))

"""Economic indicators of the typed, cleaned transactions: price indices, related goods, complexity.

The transactions are aggregated at once, to one row per category, year and commodity, or per
country, year and category.  What follows works on these tables, which grow with the
classification and the number of countries, not with the transactions.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelens.operators.analytics import not_total
from tradelens.operators.enrichment import export_specialisation, standardise_names
from tradelens.session import checkpoint_root

#: An advantage of 1 counts as specialisation even if its shares were rounded.
SPECIALISED = 1 - 1e-9
#: Categories of one matrix; a commodity classification has about a hundred.
MAX_CATEGORIES = 4000


def price_index_by_category(typed: DataFrame) -> DataFrame:
    """How prices of each category moved: ``category, year, matched, price_index, base_year``.

    Two calendar years are compared by the commodities that the category has in both
    (``matched``), as the geometric mean of the comparisons at the earlier and at the later
    year's quantities.  The index chains these links; it starts at 100 in ``base_year``, and
    again after a year without any common commodity.
    """
    rows = standardise_names(typed).where(
        F.col("category").isNotNull() & (F.col("price") > 0) & (F.col("weight") > 0)
        & F.col("commodity_code").isNotNull() & not_total(F.col("commodity_code"))
    )
    goods = rows.groupBy("category", "year", "commodity_code").agg(
        F.sum("weight").alias("q"), (F.sum("price") / F.sum("weight")).alias("p"))
    before = F.lag(F.struct("year", "p", "q")).over(Window.partitionBy("category", "commodity_code").orderBy("year"))
    goods = goods.withColumn("_before", before).withColumn("old", F.when(F.col("_before.year") == F.col("year") - 1, F.col("_before")))
    value = lambda price, quantity: F.sum(F.when(F.col("old").isNotNull(), F.col(price) * F.col(quantity)))
    years = goods.groupBy("category", "year").agg(
        F.count("old").alias("matched"),
        (F.try_divide(value("p", "old.q"), value("old.p", "old.q")) * F.try_divide(value("p", "q"), value("old.p", "q"))).alias("squared"))
    in_order = Window.partitionBy("category").orderBy("year")
    years = years.withColumn("base_year", F.max(F.when(F.col("matched") == 0, F.col("year"))).over(in_order))
    chained = F.sum(F.coalesce(F.ln("squared"), F.lit(0.0))).over(Window.partitionBy("category", "base_year").orderBy("year"))
    return years.select("category", "year", "matched", (100 * F.exp(chained / 2)).alias("price_index"), "base_year")


def specialised(typed: DataFrame) -> DataFrame:
    """``country, year, category`` where the country's exports of that year specialise in the category."""
    return export_specialisation(typed).where(F.col("advantage") >= SPECIALISED).select("country", "year", "category")


def _together(links: DataFrame) -> DataFrame:
    """Ordered pairs of categories that a country specialises in at once, with how many it has: ``a, b, held``.

    A pair of country and year has at most one entry for each category, so its pairs are few.
    """
    held = links.groupBy("country", "year").agg(F.array_sort(F.collect_set("category")).alias("all"))
    firsts = held.select("all", F.explode("all").alias("a"), F.size("all").alias("held"))
    return firsts.select("a", F.explode("all").alias("b"), "held")


def goods_exported_together(typed: DataFrame) -> DataFrame:
    """Categories that the same countries export: ``category_a, category_b, together, proximity``.

    ``together`` counts the years and countries that specialise in both; ``proximity`` is the
    smaller of the two conditional probabilities of one given the other.
    """
    pairs = _together(specialised(typed)).groupBy("a", "b").agg(F.count(F.lit(1)).alias("together"))
    # A category's own count stands where both ends are the same.
    pairs = pairs.withColumn("of_a", F.max(F.when(F.col("a") == F.col("b"), F.col("together"))).over(Window.partitionBy("a"))) \
        .withColumn("of_b", F.max(F.when(F.col("a") == F.col("b"), F.col("together"))).over(Window.partitionBy("b")))
    return pairs.where("a < b").select(
        F.col("a").alias("category_a"), F.col("b").alias("category_b"), "together",
        (F.col("together") / F.greatest("of_a", "of_b")).alias("proximity"))


def _category_scores(names: list[str], ties: np.ndarray, degree: np.ndarray) -> np.ndarray:
    """Scores of the categories in the group with most links, NaN for others; all 0 if nothing tells its countries apart.

    ``ties[a, b]`` sums 1 / (number of its categories) over the countries and years with both.
    """
    group = np.arange(len(names))
    while True:
        least = np.where(ties > 0, group, len(names)).min(axis=1)
        if (least == group).all():
            break
        group = least
    links = np.bincount(group, degree, len(names))
    # Names are in order, so the first of equal groups has the smallest category.
    inside = np.flatnonzero(group == np.argmax(links))
    root = np.sqrt(degree[inside])
    values, vectors = np.linalg.eigh(ties[np.ix_(inside, inside)] / np.outer(root, root))
    scores = np.full(len(names), np.nan)
    # The largest value, 1, belongs to equal scores; at 0, all countries score 0.
    scores[inside] = vectors[:, -2] / root if len(values) > 1 and values[-2] > 1e-9 else 0
    return scores


def economic_complexity(typed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Countries by the complexity of their exports, and categories by that of their exporters.

    Returns ``country, year, categories, complexity`` and ``category, countries, complexity``.
    A country's score in a year is the mean score of the categories it specialises in, and a
    category's score is, up to a factor, the mean score of the countries that specialise in it.
    Only the largest connected group of countries and categories is scored.  Countries' scores
    have mean 0 and standard deviation 1 and rise with the number of categories; they are NULL
    if the group gives no reason to tell its countries apart.
    """
    spark = typed.sparkSession
    checkpoint_root(spark)
    links = specialised(typed).checkpoint()
    ties = _together(links).groupBy("a", "b").agg(F.sum(1 / F.col("held")).alias("tie"), F.count(F.lit(1)).alias("n"))
    if (found := links.select("category").distinct().count()) > MAX_CATEGORIES:
        raise ValueError(f"{found} categories are too many for a classification")
    rows = ties.collect()  # at most one row for each pair of categories
    names = sorted({r.a for r in rows})
    at = {name: i for i, name in enumerate(names)}
    matrix, degree = np.zeros((len(names), len(names))), np.zeros(len(names))
    for r in rows:
        matrix[at[r.a], at[r.b]] = r.tie
        if r.a == r.b:
            degree[at[r.a]] = r.n
    scores = _category_scores(names, matrix, degree) if names else np.zeros(0)
    table = [(n, int(d), float(s)) for n, d, s in zip(names, degree, scores) if np.isfinite(s)]
    categories = spark.createDataFrame(table, "category string, countries long, score double")
    countries = links.join(categories, "category").groupBy("country", "year") \
        .agg(F.count(F.lit(1)).alias("categories"), F.avg("score").alias("score")).checkpoint()
    mean, spread, slope = countries.agg(F.avg("score"), F.stddev_pop("score"), F.covar_pop("score", "categories")).first()
    scale = (-1 if (slope or 0) < 0 else 1) / spread if spread and np.nansum(np.abs(scores)) > 0 else None
    scaled = ((F.col("score") - F.lit(mean or 0.0)) * F.lit(scale).cast("double")).alias("complexity")
    return countries.select("country", "year", "categories", scaled), categories.select("category", "countries", scaled)

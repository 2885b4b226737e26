"""Text renderings of the question answers, in their published line formats.

Formats, with a TAB between parts:

* brazil count: ``Brazil_transactions``, n
* counts per year, category or flow: key, n
* Brazil mean price per year: year, avg (two decimals), ``count=``n
* 2016 price extremes: label, the raw line, ``price=``p (two decimals)
* Brazil export mean per year: year, ``avg (count=n)``
* amount range: ``year,country``, ``Min: x | Max: y`` (Java double text)

Lines are ordered by key ascending (numbers numerically, text by UTF-8
bytes); :func:`with_position` numbers them without a single-task sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelens.functions.text import java_double_text, two_decimals
from tradelens.session import checkpoint_root

_TAB = "\t"
_LOW_BITS = (1 << 33) - 1


def with_position(
    df: DataFrame,
    order: list[Column | str],
    group: list[str] | tuple[str, ...] = (),
    name: str = "position",
) -> DataFrame:
    """Number rows 1, 2, ... in ``order`` within each ``group``, distributed.

    The rows are range-partitioned and sorted, tagged with
    ``monotonically_increasing_id`` (partition index in the high bits, row
    within the partition in the low bits) and checkpointed so that every use
    sees the same tags.  A table with one row per (partition, group) gives
    each segment its offset, which is joined back; no task ever holds more
    than its own partition.
    """
    checkpoint_root(df.sparkSession)
    keys = [F.col(g) for g in group] + [F.col(o) if isinstance(o, str) else o for o in order]
    tagged = df.orderBy(*keys).withColumn("_tag", F.monotonically_increasing_id()).checkpoint(eager=True)
    part = F.shiftright(F.col("_tag"), 33).alias("_part")
    idx = F.col("_tag").bitwiseAND(F.lit(_LOW_BITS))
    segments = tagged.groupBy(part, *group).agg(
        F.min(idx).alias("_first"), F.count(F.lit(1)).alias("_rows")
    )
    w = Window.partitionBy(*group).orderBy("_part")
    offsets = segments.withColumn("_before", F.sum("_rows").over(w) - F.col("_rows")).drop("_rows")
    joined = tagged.withColumn("_part", F.shiftright(F.col("_tag"), 33)).join(
        F.broadcast(offsets), ["_part", *group]
    )
    pos = (F.col("_before") + idx - F.col("_first") + 1).cast("int")
    return joined.withColumn(name, pos).drop("_tag", "_part", "_first", "_before")


def render_brazil_count(df: DataFrame) -> DataFrame:
    return df.select(F.concat(F.lit("Brazil_transactions" + _TAB), F.col("n").cast("string")).alias("line"))


def render_counts(df: DataFrame, key: str) -> DataFrame:
    return df.select(key, F.concat_ws(_TAB, F.col(key).cast("string"), F.col("n").cast("string")).alias("line"))


def render_means(df: DataFrame) -> DataFrame:
    line = F.concat_ws(
        _TAB,
        F.col("year").cast("string"),
        two_decimals("avg_price"),
        F.concat(F.lit("count="), F.col("n").cast("string")),
    )
    return df.select("year", line.alias("line"))


def render_export_means(df: DataFrame) -> DataFrame:
    line = F.concat(
        F.col("year").cast("string"),
        F.lit(_TAB),
        two_decimals("avg_price"),
        F.lit(" (count="),
        F.col("n").cast("string"),
        F.lit(")"),
    )
    return df.select("year", line.alias("line"))


def render_extremes(df: DataFrame) -> DataFrame:
    line = F.concat_ws(
        _TAB, F.col("extreme"), F.col("value"), F.concat(F.lit("price="), two_decimals("price"))
    )
    order = F.when(F.col("extreme").contains("Cheapest"), 1).otherwise(2)
    return df.select(order.alias("_side"), line.alias("line"))


def render_amount_range(df: DataFrame) -> DataFrame:
    line = F.concat(
        F.col("year").cast("string"),
        F.lit(","),
        F.col("country"),
        F.lit(_TAB + "Min: "),
        java_double_text("min_amount"),
        F.lit(" | Max: "),
        java_double_text("max_amount"),
    )
    return df.select("year", "country", line.alias("line"))


def report_lines(answers: dict[str, DataFrame]) -> DataFrame:
    """All report lines of the given answers as ``question, position, line``.

    ``answers`` maps q1..q8 to the typed answers of the eight questions.  The
    reports share one distributed numbering: a common sort key (an integer
    and a text part) orders every report by its own key.
    """
    parts = []
    renders = {
        "q1": lambda d: render_brazil_count(d).select(
            F.lit(0).alias("_ki"), F.lit(None).cast("string").alias("_ks"), "line"
        ),
        "q2": lambda d: render_counts(d, "year").select(
            F.col("year").alias("_ki"), F.lit(None).cast("string").alias("_ks"), "line"
        ),
        "q3": lambda d: render_counts(d, "category").select(
            F.lit(0).alias("_ki"), F.col("category").alias("_ks"), "line"
        ),
        "q4": lambda d: render_counts(d, "flow").select(
            F.lit(0).alias("_ki"), F.col("flow").alias("_ks"), "line"
        ),
        "q5": lambda d: render_means(d).select(
            F.col("year").alias("_ki"), F.lit(None).cast("string").alias("_ks"), "line"
        ),
        "q6": lambda d: render_extremes(d).select(
            F.col("_side").alias("_ki"), F.lit(None).cast("string").alias("_ks"), "line"
        ),
        "q7": lambda d: render_export_means(d).select(
            F.col("year").alias("_ki"), F.lit(None).cast("string").alias("_ks"), "line"
        ),
        "q8": lambda d: render_amount_range(d).select(
            F.col("year").alias("_ki"), F.col("country").alias("_ks"), "line"
        ),
    }
    for q, df in sorted(answers.items()):
        parts.append(renders[q](df).select(F.lit(q).alias("question"), "_ki", "_ks", "line"))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    ranked = with_position(union, ["_ki", "_ks"], group=("question",))
    return ranked.select("question", "position", "line")


"""Checks captured URLs against dated filter lists, as the lists stood at fetch time.

A list is a history of entries added and removed.  Each entry becomes intervals in which
it was active, and a capture joins the intervals of its own host, parent domains and paths
that contain its fetch time.  Everything is a built-in expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Copies of each entry among which the captures of one busy host are split.
SALTS = 16


def active_intervals(changes: DataFrame) -> DataFrame:
    """``list``, ``entry``, ``since`` and ``until`` from rows of ``list``, ``entry``, ``action``, ``changed_at``.

    ``action`` is ``add`` or ``remove``.  An interval holds its start, not its end; NULL in
    ``until`` means still active.  Adding an active entry or removing an inactive one changes
    nothing; of changes at the same time, an addition counts last.  Rows with a NULL are ignored.
    """
    entry = F.regexp_replace(F.lower(F.trim("entry")), r"^[.]+|/+$", "")
    known = changes.select("list", entry.alias("entry"), "action", "changed_at") \
        .where(F.col("action").isin("add", "remove")).dropna()
    history = Window.partitionBy("list", "entry").orderBy("changed_at", F.desc("action"))
    turns = known.withColumn("before", F.lag("action", 1, "remove").over(history)).where("action != before")
    return turns.withColumn("until", F.lead("changed_at").over(history)) \
        .where((F.col("action") == "add") & (F.col("until").isNull() | (F.col("until") > F.col("changed_at")))) \
        .select("list", "entry", F.col("changed_at").alias("since"), "until")


def url_entries(url: Column) -> Column:
    """All entries that would match a URL: its host, parent domains, and the host with each beginning of its path."""
    host = F.lower(F.try_parse_url(url, F.lit("HOST")))
    labels = F.split(host, "[.]")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    steps = F.filter(F.split(F.coalesce(F.try_parse_url(url, F.lit("PATH")), F.lit("")), "/"), lambda s: s != "")
    depth = F.size(steps)
    paths = F.transform(
        F.when(depth > 0, F.sequence(F.lit(1), depth)).otherwise(F.array().cast("array<int>")),
        lambda i: F.concat_ws("/", host, F.lower(F.array_join(F.slice(steps, 1, i), "/"))),
    )
    return F.when(host.isNotNull(), F.array_distinct(F.concat(domains, paths)))


def match_lists(captures: DataFrame, changes: DataFrame, key: str = "page_id") -> DataFrame:
    """For each capture (``key``, ``url``, ``fetched_at``), the lists that had an entry for it then.

    Adds ``lists`` and ``entries`` (both sorted) and ``blocked``.  Other columns are left
    out.  Repeated captures give one row.  A URL without a host, or a capture without a
    URL or time, matches nothing.
    """
    captures = captures.select(key, "url", "fetched_at")
    intervals = active_intervals(changes).withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    asked = captures.withColumn("asked", F.explode_outer(url_entries(F.col("url")))) \
        .withColumn("asked_salt", F.pmod(F.xxhash64(key, "url", "fetched_at"), F.lit(SALTS)).cast("int"))
    active = (
        (F.col("asked") == F.col("entry")) & (F.col("asked_salt") == F.col("salt"))
        & (F.col("since") <= F.col("fetched_at")) & (F.col("until").isNull() | (F.col("fetched_at") < F.col("until")))
    )
    return asked.join(intervals, active, "left").groupBy(key, "url", "fetched_at").agg(
        F.sort_array(F.collect_set("list")).alias("lists"),
        F.sort_array(F.collect_set("entry")).alias("entries"),
    ).withColumn("blocked", F.size("lists") > 0)

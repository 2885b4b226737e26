import os

from pyspark.sql import functions as F

from tradelens.operators import store as st
from tradelens.operators import summaries as sm
from tradelens.operators import questions as q
from tradelens.sources.tables import cleaned_lines, price_summaries, trade_lines


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_dedupe_is_idempotent(spark, sf001):
    store = cleaned_lines(spark, sf001)
    once = st.dedupe_store(store)
    assert _rows(st.dedupe_store(once)) == _rows(once)
    runs = once.groupBy("src_file").agg(F.countDistinct("cleaned_at").alias("k"))
    assert runs.where(F.col("k") != 1).count() == 0


def test_incremental_append_then_nothing_new(spark, sf001):
    landed, store = trade_lines(spark, sf001), cleaned_lines(spark, sf001)
    fresh = st.incremental_clean(landed, store)
    appended = store.unionByName(
        fresh.withColumn("cleaned_at", F.current_timestamp()), allowMissingColumns=True
    )
    assert st.incremental_clean(landed, appended).count() == 0
    known = {r[0] for r in store.select("src_file").distinct().collect()}
    assert not ({r[0] for r in fresh.select("src_file").distinct().collect()} & known)


def test_upsert_twice_is_the_same(spark, sf001):
    landed, store = trade_lines(spark, sf001), cleaned_lines(spark, sf001)
    once = st.upsert_by_file(landed, store)
    twice = st.upsert_by_file(landed, once)
    assert _rows(once) == _rows(twice)


def test_diff_law(spark, sf001):
    diff = st.diff_by_file(trade_lines(spark, sf001), cleaned_lines(spark, sf001)).collect()
    assert diff
    for r in diff:
        assert r["stored"] - r["removed"] == r["fresh"] - r["added"]


def test_merge_order_does_not_matter(spark, sf001):
    summaries = price_summaries(spark, sf001)
    direct = {(r[0], r[1], r[2]): (r[3], r[4]) for r in sm.merged_price_means(summaries).collect()}
    a = summaries.where(F.col("batch_id") % 2 == 0)
    b = summaries.where(F.col("batch_id") % 2 == 1)
    keys = ["country", "year", "flow"]
    partial = sm.unique_summaries(a).unionByName(sm.unique_summaries(b)).select(*keys, "price_total", "n")
    merged = sm.merge_summaries(partial, keys).collect()
    for r in merged:
        total, n = direct[(r["country"], r["year"], r["flow"])]
        assert r["n"] == n and abs(r["price_total"] - total) <= 1e-6 * max(1.0, abs(total))


def test_means_with_no_summaries_equal_new_lines(spark, sf001):
    lines = trade_lines(spark, sf001)
    none = price_summaries(spark, sf001).limit(0)
    merged = {r["year"]: (r["avg_price"], r["n"]) for r in sm.brazil_means_with_new_lines(none, lines).collect()}
    direct = {r["year"]: (r["avg_price"], r["n"]) for r in q.brazil_avg_price_by_year(lines).collect()}
    assert merged.keys() == direct.keys()
    for y, (avg, n) in direct.items():
        assert merged[y][1] == n and abs(merged[y][0] - avg) <= 1e-9 * max(1.0, abs(avg))

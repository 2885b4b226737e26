from pyspark.sql import functions as F

from tradelens.llm.url_lists import match_lists


def test_entries_match_at_any_depth_of_the_path(spark):
    changes = spark.createDataFrame([("spam", "host.example/a/b/c/d"), ("adult", "host.example/a/b/c/d/e/f")], "list string, entry string") \
        .select("*", F.lit("add").alias("action"), F.to_timestamp(F.lit("2025-01-01")).alias("changed_at"))
    urls = ["http://host.example/a/b/c/d", "http://host.example/a/b/c/d/e/f/g?q", "http://host.example/a/b/c", "http://host.example/a/b/c/dd"]
    captures = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string") \
        .withColumn("fetched_at", F.to_timestamp(F.lit("2025-02-01")))
    found = {r.page_id: r.lists for r in match_lists(captures, changes).collect()}
    assert found == {0: ["spam"], 1: ["adult", "spam"], 2: [], 3: []}

"""Shards of equal size that keep linked documents together, by balanced label propagation.

Documents with equal texts are linked, and so are those that share a line.  In every round,
each line that documents share calls them to the shard that holds most of them, the louder
the larger that shard's part of them is.  A document prefers the shard with the most calls.
As all holders of a line hear the same call, neighbours don't swap places.  A shard takes in
as many as its capacity allows, those first that gain most.  Documents without links fill up
what is left, so all shards end up with the same number of rows, give or take one.

Rows with one text move as one.  A text with so many copies that they'd fill a good part of a
shard is cut into pieces, which are linked with each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradelens.session import checkpoint_root, scratch_path, table_path

#: A line of fewer characters links nothing.
LINE_CHARS = 20
#: Pieces of a very frequent text hold about this part of a shard.
PIECE = 1 / 8
ROUNDS = 4
#: Rows that are numbered together.
_SLICE_ROWS = 20_000


def _numbered(rows: DataFrame, count: int, *keys: str) -> DataFrame:
    """``rows`` with a gapless ``number`` from 0 within ``keys``; nothing is sorted as a whole."""
    sliced = rows.withColumn("slice", F.pmod(F.xxhash64("row"), F.lit(count // _SLICE_ROWS + 1)))
    sizes = sliced.groupBy(*keys, "slice").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy(*keys).orderBy("slice")) - F.col("n")
    within = F.row_number().over(Window.partitionBy(*keys, "slice").orderBy("row"))
    return sliced.withColumn("place", within).join(sizes.withColumn("before", before), [*keys, "slice"]) \
        .withColumn("number", F.col("before") + F.col("place") - 1).drop("slice", "place", "n", "before")


def _hash(column: Column, seed: int) -> Column:
    return F.xxhash64(column, F.lit(seed))


def _moves(links: DataFrame, where: DataFrame, still: DataFrame, capacity: int) -> DataFrame:
    """``where`` (``node``, ``rows``, ``shard``) after one round; ``still`` are nodes that no line calls."""
    held = links.join(where, "node")
    crowd = held.groupBy("key", "shard").agg(F.sum("rows").alias("crowd")).groupBy("key").agg(
        F.max(F.struct(F.col("crowd"), F.xxhash64("key", "shard"), F.col("shard").alias("to"))).alias("most"),
        F.sum("crowd").alias("all"))
    calls = crowd.select("key", "most.to", (F.col("most.crowd") / F.col("all")).alias("call"))
    heard = held.join(calls, "key").groupBy("node", "rows", "shard", "to").agg(F.sum("call").alias("call"))
    wish = heard.groupBy("node", "rows", "shard").agg(
        F.max(F.struct("call", "to")).alias("best"),
        F.coalesce(F.max(F.when(F.col("to") == F.col("shard"), F.col("call"))), F.lit(0.0)).alias("here"))
    gain = F.col("best.call") - F.col("here")
    # Who may enter is decided on counts by shard and level of gain, a table of fixed size.
    level = F.when(gain > 0, F.least(F.floor(gain * 16), F.lit(63)) * 16 + F.pmod(F.xxhash64("node"), F.lit(16)))
    wish = wish.select("node", "rows", "shard", "best.to", level.alias("level")).checkpoint()
    load = wish.select("shard", "rows").unionByName(still.select("shard", "rows")).groupBy("shard").agg(F.sum("rows").alias("load"))
    queue = wish.where("level is not null").groupBy("to", "level").agg(F.sum("rows").alias("wanted")) \
        .withColumn("ahead", F.sum("wanted").over(Window.partitionBy("to").orderBy(F.desc("level"))))
    enters = queue.join(load, queue["to"] == load["shard"], "left") \
        .where(F.col("ahead") + F.coalesce("load", F.lit(0)) <= capacity).select("to", "level", F.lit(True).alias("enters"))
    return wish.join(enters, ["to", "level"], "left").select("node", "rows", F.when(F.col("enters"), F.col("to")).otherwise(F.col("shard")).alias("shard"))


def balanced_shards(docs: DataFrame, shards: int = 16, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """A shard for every row: ``doc_id``, ``size`` (UTF-8 bytes plus 1), ``text_crc32``, ``law``, ``shard``,
    ``slot`` and ``linked``.

    The law is ``rows``: the shards' numbers of rows differ by one at most.  ``slot`` numbers
    a shard's rows from 0 without gaps.  ``linked`` says whether another row has the same text
    or shares a line.  A NULL text counts as empty; neither is linked with anything.  Rows that
    repeat an id, or have none, are rows like any other.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    folder = scratch_path(spark, "shards")
    content = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(content, "\n"), lambda line: F.length(F.trim(line)) >= LINE_CHARS)
    # Rows keep their numbers from here on, and texts are read no more.
    docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(doc_id).alias("doc_id"),
        (F.octet_length(content) + 1).cast("long").alias("size"), F.crc32(content.cast("binary")).alias("text_crc32"),
        F.when(content != "", F.xxhash64(content)).alias("same"),
        F.array_distinct(F.transform(lines, lambda line: _hash(F.trim(line), 1))).alias("lines"),
    ).write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    count = rows.count()
    capacity = count // shards

    copies = rows.where("same is not null").groupBy("same").agg(F.count("*").alias("copies"), F.first("lines").alias("lines"))
    pieces = F.greatest(F.lit(1), F.ceil(F.col("copies") / max(1.0, capacity * PIECE))).cast("long")
    texts = copies.withColumn("pieces", pieces)
    keys = texts.select("same", "copies", "pieces", F.explode("lines").alias("key")) \
        .unionByName(texts.where("pieces > 1").select("same", "copies", "pieces", F.col("same").alias("key")))
    shared = keys.groupBy("key").agg(F.count("*").alias("texts"), F.max("pieces").alias("most")).where("texts > 1 or most > 1").select("key")
    node = lambda piece: _hash(F.struct("same", piece.cast("long")), 2).alias("node")
    links = keys.join(shared, "key").select("key", "same", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)).alias("piece")) \
        .select("key", node(F.col("piece"))).distinct()
    links.write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")

    placed = rows.join(texts.select("same", "copies", "pieces"), "same", "left") \
        .withColumn("node", F.when(F.col("same").isNotNull(), node(F.pmod(F.xxhash64("row"), F.col("pieces")))))
    called = links.select("node").distinct().withColumn("called", F.lit(True))
    sizes = placed.where("node is not null").groupBy("node").agg(F.count("*").alias("rows")).join(called, "node", "left")
    linked = sizes.where("called or rows > 1") \
        .withColumn("shard", F.pmod(_hash(F.col("node"), 0), F.lit(shards)).cast("int")).checkpoint()
    still, where = linked.where("called is null").drop("called"), linked.where("called").drop("called")
    for _ in range(ROUNDS):
        where = _moves(links, where, still, capacity)
    where = where.unionByName(still).checkpoint()

    placed = placed.select("row", "doc_id", "size", "text_crc32", "node").join(where.select("node", "shard"), "node", "left") \
        .withColumn("linked", F.col("shard").isNotNull()).drop("node")
    return _filled(placed, count, shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", "linked")


def _filled(placed: DataFrame, count: int, shards: int) -> DataFrame:
    """Each row's final ``shard`` and ``slot``: rows without a shard fill up the shards to equal counts."""
    room = F.lit(count // shards) + (F.col("shard") < count % shards).cast("int")
    settled = _numbered(placed.where("shard is not null"), count, "shard").withColumn("stays", F.col("number") < room)
    taken = settled.where("stays").groupBy("shard").agg(F.count("*").alias("taken"))
    all_shards = placed.sparkSession.range(shards).select(F.col("id").cast("int").alias("shard"))
    gaps = all_shards.join(taken, "shard", "left").withColumn("taken", F.coalesce("taken", F.lit(0))).withColumn("free", room - F.col("taken"))
    gaps = gaps.withColumn("until", F.sum("free").over(Window.partitionBy(F.lit(0)).orderBy("shard"))) \
        .select(F.col("shard").alias("gap"), "taken", "until", (F.col("until") - F.col("free")).alias("since"))
    loose = placed.where("shard is null").unionByName(settled.where("not stays").select(*placed.columns))
    loose = _numbered(loose.withColumn("all", F.lit(0)), count, "all").drop("all")
    filling = loose.join(F.broadcast(gaps), (F.col("number") >= F.col("since")) & (F.col("number") < F.col("until")))
    columns = [c for c in placed.columns if c != "shard"]
    return settled.where("stays").select(*columns, "shard", F.col("number").alias("slot")).unionByName(
        filling.select(*columns, F.col("gap").alias("shard"), (F.col("taken") + F.col("number") - F.col("since")).alias("slot")))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 16 shards; no shard grows, so ``grown_shard`` is NULL."""
    shards = balanced_shards(spark.read.parquet(table_path(data_dir, "documents")))
    return shards.select("doc_id", "size", "text_crc32", "law", "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "linked")

"""Groups of documents whose sets of word n-grams overlap: an exact Jaccard join.

1. Each part of the corpus learns how widely each of its shingles is spread (see ``parts``).
   A document can only have a partner if enough of its shingles occur elsewhere; most
   documents drop out here.  Documents with equal sets go on as one.
2. Two linked sets always share one of their rarest shingles, if enough of these are
   taken.  Sharing them ties the remaining sets into groups.
3. Within a group, a signature tree finds the links.  Its nodes hold the OR-combined token
   bitmaps and the range of sizes of the sets below them.  Two nodes are walked through
   together only while their bitmaps and sizes leave room for a link, and while they are
   not already known to be connected.
4. Connected components of the links are the result.

A group too large for one task is compared in blocks: first every block with one of them,
which joins up a crowd of near copies; then only the sets outside the group's largest
component are compared with all blocks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradelens.llm import parts
from tradelens.llm.components import connected_components
from tradelens.llm.words import BLANK_SEPARATED_LOWER, Words, chunks, mix, scan, windows
from tradelens.session import scratch_path, table_path

SHINGLE_WORDS, PERCENT = 5, 80
#: Shingles that one block of a group holds, and bits of a signature.
BLOCK_SHINGLES, SIGNATURE_BITS = 2_000_000, 4096
#: Node pairs, or sets, whose bitmaps are worked on together.
_AT_ONCE = 4096

SETS = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("n_shingles", T.LongType()),
    T.StructField("set_id", T.BinaryType()),
    T.StructField("rare", T.ArrayType(T.LongType())),
    T.StructField("shared", T.BinaryType()),
])


def shingle_sets(words: Words, size: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """Each text's distinct shingles, sorted; a text of fewer words is one shingle as a whole."""
    hashes, at = windows(words, size)
    bounds = np.searchsorted(at, words.first)
    sets = []
    for lo, hi, a, b in zip(words.first, words.first[1:], bounds, bounds[1:]):
        if 0 < hi - lo < size:
            whole = words.hash[lo:hi].copy()
            for k in range(1, len(whole)):
                whole[k] = mix(whole[k - 1 : k] * np.uint64(3) + whole[k : k + 1])[0]
            sets.append(whole[-1:])
        else:
            sets.append(np.unique(hashes[a:b]))
    return sets


def may_link(a: int | np.ndarray, b: int | np.ndarray, shared: int | np.ndarray) -> bool | np.ndarray:
    """Whether sets of sizes a and b with so many common elements are similar enough."""
    return 100 * shared >= PERCENT * (a + b - shared)


def prepare_sets(docs: DataFrame) -> DataFrame:
    """SETS of all documents; ``rare`` and ``shared`` only where a partner is possible.

    Of the documents of a part with equal sets, the one with the smallest id carries them.
    """
    n = parts.part_count(docs, "text")
    dealt = docs.withColumn("part", parts.by_hash("doc_id", n)).repartition("part")

    def sets_of(table: pa.Table) -> list[np.ndarray]:
        return [s for piece in chunks(table.combine_chunks(), "text") for s in shingle_sets(scan(piece["text"], BLANK_SEPARATED_LOWER))]

    def ask(table: pa.Table) -> pa.Table:
        """Every shingle of the part once: 31 bits of it, and whether several documents hold it."""
        keys, count = np.unique(np.concatenate(sets_of(table)), return_counts=True)
        short = (keys >> np.uint64(33)).astype(np.uint32) << np.uint32(1) | (count > 1)
        rows = [(k, parts.part_of(table), b"", short[at].astype(np.uint32).tobytes()) for k, at in parts.by_shard(keys, n)]
        return parts.table_of(rows, parts.MESSAGE)

    def answer(table: pa.Table) -> pa.Table:
        """How widely each shingle is spread, up to 255, in the order of each part's question."""
        asked, row = parts.unpacked(table, "values", np.uint32)
        _, inverse = np.unique(asked >> np.uint32(1), return_inverse=True)
        spread = np.minimum(np.bincount(inverse, 1 + (asked & np.uint32(1))), 255).astype(np.uint8)[inverse]
        cuts = np.searchsorted(row, np.arange(table.num_rows + 1))
        shard = table["shard"][0].as_py()
        rows = [(shard, p, b"", spread[a:b].tobytes()) for p, a, b in zip(table["part"].to_pylist(), cuts, cuts[1:])]
        return parts.table_of(rows, parts.MESSAGE)

    def choose(table: pa.Table, answers: pa.Table) -> pa.Table:
        sets = sets_of(table)
        keys = np.unique(np.concatenate(sets))
        spread = np.zeros(len(keys), np.uint8)
        found = dict(zip(answers["shard"].to_pylist(), answers["values"].to_pylist()))
        for shard, at in parts.by_shard(keys, n):
            spread[at] = np.frombuffer(found[shard], np.uint8)
        rows, carrier = [], {}
        ids = table["doc_id"].to_pylist()
        for i in sorted(range(len(ids)), key=lambda i: (ids[i] is None, ids[i])):
            own = sets[i]
            size = len(own)
            set_id = np.array([size, own.sum(), mix(own).sum()], np.uint64).tobytes() if size else None
            rare = shared = None
            if size and set_id not in carrier:
                carrier[set_id] = i
                wide = spread[np.searchsorted(keys, own)]
                common = own[wide > 1]
                if 100 * len(common) >= PERCENT * size:
                    order = np.lexsort((common, wide[wide > 1]))
                    # Linked sets miss at most this many of each other's shingles.
                    missing = size - -(-PERCENT * size // 100)
                    rare = common[order[: missing + 1 - (size - len(common))]].astype(np.int64)
                    shared = common.tobytes()
            rows.append((ids[i], size, set_id, rare, shared))
        return parts.table_of(rows, SETS)

    by_part = dealt.groupBy("part")
    answers = by_part.applyInArrow(ask, parts.MESSAGE).groupBy("shard").applyInArrow(answer, parts.MESSAGE)
    return by_part.cogroup(answers.groupBy("part")).applyInArrow(choose, SETS)


class SignatureTree:
    """Sets as leaves, in a given order; each node above combines two below it."""

    def __init__(self, bitmaps: np.ndarray, sizes: np.ndarray, surplus: np.ndarray, group: np.ndarray):
        self.levels = [(bitmaps, sizes, sizes, surplus, group)]
        while len(self.levels[-1][0]) > 1:
            bits, low, high, surplus, group = self.levels[-1]
            if len(bits) % 2:
                bits, low, high, surplus, group = (np.concatenate([x, x[-1:]]) for x in self.levels[-1])
            self.levels.append((
                bits[::2] | bits[1::2], np.minimum(low[::2], low[1::2]), np.maximum(high[::2], high[1::2]),
                np.maximum(surplus[::2], surplus[1::2]), np.where(group[::2] == group[1::2], group[::2], -1),
            ))

    def regroup(self, group: np.ndarray) -> None:
        """Let the nodes know which sets are connected by now; nodes of one group aren't compared any more."""
        for level, known in enumerate(self.levels):
            self.levels[level] = (*known[:-1], group)
            group = np.append(group, group[-1:]) if len(group) % 2 else group
            group = np.where(group[::2] == group[1::2], group[::2], -1)

    def pairs(self, level: int, a: np.ndarray, b: np.ndarray):
        """Leaf pairs below these node pairs that may link, some at a time."""
        bits, low, high, surplus, group = self.levels[level]
        room = np.bitwise_count(bits[a] & bits[b]).sum(axis=1, dtype=np.int64) + np.minimum(surplus[a], surplus[b])
        room = np.minimum(room, np.minimum(high[a], high[b]))
        open_ = may_link(low[a], low[b], room) & (100 * high[a] >= PERCENT * low[b]) & (100 * high[b] >= PERCENT * low[a])
        open_ &= (group[a] != group[b]) | (group[a] < 0)
        a, b = a[open_], b[open_]
        if not level:
            yield a[a < b], b[a < b]
            return
        below = len(self.levels[level - 1][0])
        a, b = (np.concatenate(x) for x in zip(*((2 * a + i, 2 * b + j) for i in (0, 1) for j in (0, 1))))
        keep = (a <= b) & (b < below)
        a, b = a[keep], b[keep]
        for k in range(0, len(a), _AT_ONCE):
            yield from self.pairs(level - 1, a[k : k + _AT_ONCE], b[k : k + _AT_ONCE])


def link_sets(sizes: np.ndarray, shared: list[np.ndarray]) -> np.ndarray:
    """For each set, the number of the first set it is connected to through links among these sets.

    ``sizes`` counts all elements of a set, ``shared`` holds those that other sets may have.
    """
    m = len(sizes)
    root = np.arange(m)
    tokens = np.concatenate(shared)
    kinds, token = np.unique(tokens, return_inverse=True)
    first = np.concatenate([[0], np.cumsum([len(s) for s in shared])])
    owner = np.repeat(np.arange(m), np.diff(first))

    def join(a: int, b: int) -> None:
        a, b = sorted((root[a], root[b]))
        root[root == b] = a

    # Sets that share their smallest tokens are likely alike; as neighbours they make tight nodes.
    least = np.minimum.reduceat(mix(tokens), first[:-1])
    order = np.lexsort((sizes, least))
    packed = np.empty((m, SIGNATURE_BITS // 64), np.uint64)
    for lo in range(0, m, _AT_ONCE):
        hi = min(lo + _AT_ONCE, m)
        at = slice(first[lo], first[hi])
        bits = np.zeros((hi - lo, SIGNATURE_BITS), bool)
        bits[owner[at] - lo, token[at] % SIGNATURE_BITS] = True
        packed[lo:hi] = np.packbits(bits, axis=1).view(np.uint64)
    surplus = np.diff(first) - np.bitwise_count(packed).sum(axis=1, dtype=np.int64)
    tree = SignatureTree(packed[order], sizes[order], surplus[order], root[order])
    top = np.zeros(1, np.int64)
    for left, right in tree.pairs(len(tree.levels) - 1, top, top):
        left, right = order[left], order[right]
        joined = False
        for a, b in zip(left, right):
            if root[a] != root[b]:
                common = len(np.intersect1d(shared[a], shared[b], assume_unique=True))
                if may_link(sizes[a], sizes[b], common):
                    join(a, b)
                    joined = True
        if joined:
            tree.regroup(root[order])
    return root


def _links(members: DataFrame) -> DataFrame:
    """Links within each ``task`` of sets, as edges from each set to one it is connected to."""

    def link(table: pa.Table) -> pa.Table:
        table = table.sort_by("doc_id")
        ids = np.asarray(table["doc_id"])
        root = link_sets(np.asarray(table["n_shingles"]), [np.frombuffer(x, np.uint64) for x in table["shared"].to_pylist()])
        tied = root != np.arange(len(root))
        return pa.table({"a": ids[tied], "b": ids[root[tied]]})

    return members.groupBy("task").applyInArrow(link, "a long, b long")


def link_groups(sets: DataFrame, block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """Edges ``a``, ``b`` that connect all linked sets (``doc_id``, ``group``, ``n_shingles``, ``shared``)."""
    totals = sets.groupBy("group").agg(F.ceil(F.sum("n_shingles") / block_shingles).cast("int").alias("blocks"))
    sets = sets.join(totals, "group").withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
    task = lambda *names: F.struct(*names).alias("task")
    columns = ["doc_id", "n_shingles", "shared"]
    small = _links(sets.where("blocks = 1").select(task("group"), *columns))
    large = sets.where("blocks > 1")
    if large.isEmpty():
        return small
    # Block 0 meets every block, which connects most of the group.
    meets = F.when(F.col("block") == 0, F.sequence(F.lit(1), F.col("blocks") - 1)).otherwise(F.array("block"))
    first = _links(large.withColumn("other", F.explode(meets)).select(task("group", "other"), *columns)).checkpoint()
    known = connected_components(first)
    large = large.join(known.withColumnRenamed("node", "doc_id"), "doc_id", "left") \
        .withColumn("component", F.coalesce("component", "doc_id"))
    largest = large.groupBy("group", "component").count().groupBy("group") \
        .agg(F.max_by("component", F.struct("count", "component")).alias("largest"))
    # A link that is still unknown has an end outside the largest component.
    rest = large.join(largest, "group").where("component != largest")
    slices = rest.groupBy("group").agg(F.ceil(F.sum("n_shingles") / block_shingles).cast("int").alias("slices"))
    rest = rest.join(slices, "group").withColumn("slice", F.pmod(F.xxhash64("doc_id"), F.col("slices")).cast("int"))
    everywhere = rest.withColumn("at", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    others = large.join(slices, "group").withColumn("slice", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
    pairs = everywhere.select(task("group", F.col("at").alias("block"), "slice"), *columns) \
        .unionByName(others.select(task("group", "block", "slice"), *columns)).dropDuplicates(["task", "doc_id"])
    return small.unionByName(first).unionByName(_links(pairs))


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    Two documents are linked if their sets of 5-word shingles have a Jaccard similarity of
    at least 0.8; ``component_id`` is the smallest id that links lead to, the document's own
    included.  Case is ignored.  A text of fewer words is one shingle; NULL and empty texts
    have none and stay alone.  Rows that repeat an id each give a row.  A row without an id
    joins a component, but never names one; alone, it has none.
    """
    spark = docs.sparkSession
    where = scratch_path(spark, "shingle-sets")
    prepare_sets(docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))).write.parquet(where)
    sets = spark.read.parquet(where)

    heads = sets.where("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("head"))
    carried = sets.where("shared is not null and doc_id is not null")
    carriers = carried.select("doc_id", "set_id", "rare") \
        .join(heads, [carried["set_id"] == heads["set_id"], carried["doc_id"] == heads["head"]], "left_semi")
    keys = carriers.select("doc_id", F.explode("rare").alias("key"))
    hubs = keys.groupBy("key").agg(F.min("doc_id").alias("hub"), F.max("doc_id").alias("last")).where("hub < last")
    ties = keys.join(hubs, "key").where("doc_id != hub").select(F.col("doc_id").alias("a"), F.col("hub").alias("b")).distinct()
    groups = connected_components(ties)
    grouped = sets.where("shared is not null").join(
        groups.select(F.col("node").alias("doc_id"), F.col("component").alias("group")), "doc_id")
    components = connected_components(link_groups(grouped.select("doc_id", "group", "n_shingles", "shared")))
    named = heads.join(components.withColumnRenamed("node", "head"), "head", "left") \
        .select("set_id", F.coalesce("component", "head").alias("component_id"))
    return sets.select("doc_id", "n_shingles", "set_id").join(named, "set_id", "left") \
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return near_duplicate_groups(spark.read.parquet(table_path(data_dir, "documents")))

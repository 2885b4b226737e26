"""Exact top-k search by inner product with a bit-sliced index.

Vectors are quantised to integers and indexed in blocks.  For each component, a block keeps
one bitmap per bit, with a bit for each vector: a bit-sliced attribute.  A query adds up
the slices, weighted by its own components, with bitmap arithmetic alone, which gives the
bit slices of all vectors' scores.  Only the upper bits of a component enter this sum, so a
score is known up to a fixed error.  The top rows are then selected from the most
significant slice of the scores downwards.  All rows that the error leaves in doubt are
resolved exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradelens.session import table_path

#: Vectors in a block of the index, queries in a block, and the upper bits of a component in the sum.
BLOCK_VECTORS, BLOCK_QUERIES, SLICE_BITS = 16_384, 2_048, 7


def quantised(vector: str, scale: int) -> Column:
    """floor(scale * x) of each component; NULL if a component is NULL, NaN or infinite."""
    x = F.col(vector)
    whole = x.isNotNull() & ~F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    return F.when(whole, F.transform(x, lambda v: F.floor(v.cast("double") * scale).cast("long")))


def add_slices(slices: list[list[np.ndarray]]) -> np.ndarray:
    """Bit slices of the sum of bitmaps; ``slices[w]`` holds those that count 2**w each."""
    result, weight = [], 0
    while weight < len(slices):
        stack = np.concatenate(slices[weight]) if slices[weight] else None
        while stack is not None and len(stack) > 1:
            # Full adders: three bitmaps become their sum and a carry of twice the weight.
            if len(stack) == 2:
                a, b = stack
                total, carry, rest = (a ^ b)[None], (a & b)[None], stack[:0]
            else:
                n = len(stack) // 3
                a, b, c = stack[:n], stack[n : 2 * n], stack[2 * n : 3 * n]
                half = a ^ b
                total, carry, rest = half ^ c, (a & b) | (half & c), stack[3 * n :]
            if weight + 1 == len(slices):
                slices.append([])
            slices[weight + 1].append(carry)
            stack = np.concatenate([total, rest])
        result.append(stack[0] if stack is not None else None)
        weight += 1
    blank = np.zeros_like(next(r for r in result if r is not None))
    return np.array([blank if r is None else r for r in result])


def select_top(scores: np.ndarray, alive: np.ndarray, k: int, slack: int) -> np.ndarray:
    """Bitmap of the rows whose score is within ``slack`` of the k-th highest, from the top slice down."""
    chosen, tied, bound = np.zeros_like(alive), alive.copy(), 0
    for weight in range(len(scores) - 1, -1, -1):
        more = tied & scores[weight]
        if int(np.bitwise_count(chosen | more).sum()) >= k:
            tied, bound = more, bound + (1 << weight)
        else:
            chosen |= more
            tied &= ~scores[weight]
    # ``bound`` is now the k-th highest score; take every row of at least bound - slack.
    least = max(bound - slack, 0)
    above, equal = np.zeros_like(alive), alive.copy()
    for weight in range(len(scores) - 1, -1, -1):
        if least >> weight & 1:
            equal &= scores[weight]
        else:
            above |= equal & scores[weight]
            equal &= ~scores[weight]
    return above | equal


class SlicedBlock:
    """The bit-sliced index of one block of vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.low = vectors.min()
        top = int(vectors.max() - self.low)
        self.dropped = max(0, top.bit_length() - SLICE_BITS)
        upper = (vectors - self.low) >> self.dropped
        rows = -(-len(ids) // 64) * 64
        self.alive = self._packed(np.arange(rows)[None] < len(ids))[0]
        padded = np.zeros((vectors.shape[1], rows), np.int64)
        padded[:, : len(ids)] = upper.T
        self.slices = np.stack([self._packed(padded >> b & 1) for b in range(SLICE_BITS)])

    @staticmethod
    def _packed(bits: np.ndarray) -> np.ndarray:
        return np.packbits(bits.astype(bool), axis=1, bitorder="little").view(np.uint64)

    def search(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the block's k best vectors for a query, itself left out."""
        size = np.abs(query)
        # Components with a negative weight count from the top: their slices are inverted.
        slices = self.slices ^ np.where(query < 0, ~np.uint64(0), np.uint64(0))[None, :, None]
        bits = int(size.max(initial=0)).bit_length()
        weighted = [[] for _ in range(max(bits, 1) + SLICE_BITS)]
        for bit in range(bits):
            used = np.flatnonzero(size >> bit & 1)
            for b in range(SLICE_BITS):
                if len(used):
                    weighted[bit + b].append(slices[b][used])
        others = self.ids != query_id
        if bits and others.sum() > k:
            alive = self.alive.copy()
            for own in np.flatnonzero(~others).tolist():
                alive[own >> 6] &= ~np.uint64(1 << (own & 63))
            # One unit of a component's upper bits stands for less than one more unit.
            rows = select_top(add_slices(weighted), alive, k, int(size.sum()))
            places = np.flatnonzero(np.unpackbits(rows.view(np.uint8), bitorder="little"))
        else:
            places = np.flatnonzero(others)
        scores = self.vectors[places] @ query
        order = np.lexsort((self.ids[places], -scores))[:k]
        return self.ids[places][order], scores[order]


def top_matches(
    vectors: DataFrame, queries: DataFrame, k: int = 10, scale: int = 1024, key: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """The k vectors with the highest inner product for each query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Components count as floor(scale * x).  Ties go to the smaller id; a query never finds its
    own id, and a repeated query counts once.  Rows without an id or with a NULL or non-finite
    component take no part, nor do vectors whose length differs from the query's.  A repeated
    row is found as often as it occurs.
    ``queries`` is compared with all vectors, a block of bounded size at a time.
    """
    usable = lambda df: df.select(F.col(key).cast("long").alias("id"), quantised(vector, scale).alias("x")) \
        .where("id is not null and x is not null and size(x) > 0")
    vectors, queries = usable(vectors), usable(queries).dropDuplicates(["id"])
    blocks = max(1, -(-queries.count() // BLOCK_QUERIES))
    schema = "query_id long, vec_id long, score long"
    found = None
    for block in range(blocks):
        rows = queries.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).collect()
        wanted = queries.sparkSession.sparkContext.broadcast([(r.id, np.array(r.x, np.int64)) for r in rows])

        def search(batches: Iterator[pa.RecordBatch], wanted=wanted) -> Iterator[pa.RecordBatch]:
            for ids, matrix in _matrices(batches):
                index, out = SlicedBlock(ids, matrix), []
                for query_id, query in wanted.value:
                    if len(query) == matrix.shape[1]:
                        best, scores = index.search(query_id, query, k)
                        out.append((np.full(len(best), query_id), best, scores))
                if out:
                    columns = [pa.array(np.concatenate(c), pa.int64()) for c in zip(*out)]
                    yield pa.RecordBatch.from_arrays(columns, names=["query_id", "vec_id", "score"])

        part = vectors.mapInArrow(search, schema)
        found = part if found is None else found.unionByName(part)
    # Each block of vectors gives at most k rows for a query.  Spark limits these to the
    # best k of each task before it shuffles them.
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")


def _matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Blocks of vectors of one length each."""
    for batch in batches:
        lengths = np.asarray(batch.column(1).value_lengths())
        for length in np.unique(lengths):
            rows = batch.filter(pa.array(lengths == length))
            for lo in range(0, rows.num_rows, BLOCK_VECTORS):
                part = rows.slice(lo, BLOCK_VECTORS)
                yield np.asarray(part.column(0)), np.asarray(part.column(1).flatten()).reshape(-1, length)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best matches of every hundredth embedding among all others."""
    vectors = spark.read.parquet(table_path(data_dir, "embeddings"))
    return top_matches(vectors, vectors.where(F.col("vec_id") % 100 == 0))

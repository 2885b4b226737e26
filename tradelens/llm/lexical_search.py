"""Ranked lexical search: the best documents for each of a set of texts, by shared terms.

Scores follow BM25 in whole numbers.  Of each document only the terms that some item asks
for are kept, the most frequent first.  Within a task, such vectors form an FP-tree: documents
whose vectors begin alike share a path.  Each subtree knows the highest count of each of its
terms and the lowest length norm, which bound the score of every document below it.  An item
walks down the tree depth first, best bound first, and leaves out all subtrees that can't
reach its best documents so far.

Items are taken in blocks of bounded size; each block is compared with all documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradelens.llm.words import ALPHANUMERIC_LOWER, chunks, scan
from tradelens.session import scratch_path, table_path

#: Bytes of items' text in a block, unless one item is longer.
BLOCK_BYTES = 1 << 20
#: Documents that the tree doesn't part any further, and terms of all documents in one tree.
LEAF_DOCS, TREE_TERMS = 32, 2_000_000

_NO_ID = np.iinfo(np.int64).max


def term_vectors(docs: DataFrame, terms: np.ndarray) -> DataFrame:
    """``id``, ``n`` (its terms with repeats), and which of ``terms`` each document holds (``at``) how often (``tf``).

    ``terms`` are hashes in ascending order.  Documents without any term are left out.
    """
    asked = docs.sparkSession.sparkContext.broadcast(terms)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = asked.value
        for batch in batches:
            for part in chunks(batch, "text"):
                words = scan(part.column(1), ALPHANUMERIC_LOWER)
                at = np.minimum(np.searchsorted(terms, words.hash), len(terms) - 1)
                known = terms[at] == words.hash
                pairs, tf = np.unique(words.text_of_word()[known] * np.int64(len(terms)) + at[known], return_counts=True)
                begin = np.searchsorted(pairs, np.arange(part.num_rows + 1) * np.int64(len(terms))).astype(np.int32)
                lists = [pa.ListArray.from_arrays(begin, pa.array(x.astype(np.int32))) for x in (pairs % len(terms), tf)]
                out = pa.RecordBatch.from_arrays([part.column(0), pa.array(words.count.astype(np.int64)), *lists], ["id", "n", "at", "tf"])
                yield out.filter(pa.array(words.count > 0))

    return docs.mapInArrow(run, "id long, n long, at array<int>, tf array<int>")


def gain(tf: np.ndarray, norm: np.ndarray) -> np.ndarray:
    """What a term counts for in a document, before its weight: more for a higher tf or a lower norm."""
    return 1_000_000_000 * tf // (1000 * tf + 8 * norm)


@dataclass
class Vectors:
    """Sparse rows: row i has the entries from ``begin[i]`` up to ``begin[i + 1]``; none is empty."""

    begin: np.ndarray
    term: np.ndarray
    tf: np.ndarray
    norm: np.ndarray

    def rows(self, lo: int, hi: int) -> slice:
        return slice(self.begin[lo], self.begin[hi])

    def taken(self, rows: np.ndarray) -> Vectors:
        size = np.diff(self.begin)[rows]
        begin = np.append(0, np.cumsum(size))
        at = np.repeat(self.begin[rows] - begin[:-1], size) + np.arange(begin[-1])
        return Vectors(begin, self.term[at], self.tf[at], self.norm[rows])

    def summary(self, lo: int, hi: int) -> tuple[np.ndarray, np.ndarray, int]:
        """The terms of these rows, each with its highest tf, and the lowest norm."""
        at = self.rows(lo, hi)
        order = np.argsort(self.term[at], kind="stable")
        term, tf = self.term[at][order], self.tf[at][order]
        first = np.flatnonzero(np.diff(term, prepend=-1))
        return term[first], np.maximum.reduceat(tf, first), self.norm[lo:hi].min()

    @staticmethod
    def of(summaries: list[tuple[np.ndarray, np.ndarray, int]]) -> Vectors:
        term, tf, norm = zip(*summaries)
        return Vectors(np.append(0, np.cumsum([len(t) for t in term])), np.concatenate(term), np.concatenate(tf), np.array(norm))


class DocumentTree:
    """An FP-tree over documents whose terms are numbered from the most frequent on."""

    def __init__(self, ids: np.ndarray, docs: Vectors):
        keys = [docs.term[a:b].astype(">u4").tobytes() for a, b in zip(docs.begin, docs.begin[1:])]
        order = np.array(sorted(range(len(ids)), key=keys.__getitem__), np.int64)
        self.ids, self.docs = ids[order], docs.taken(order)
        self.gains = gain(self.docs.tf, np.repeat(self.docs.norm, np.diff(self.docs.begin)))
        #: For each node its children, the vectors that sum them up and these vectors' gains; None for a leaf.
        self.below: dict[tuple[int, int], tuple | None] = {}
        self.root = (0, len(ids))
        self._grow()

    def _parts(self, lo: int, hi: int) -> list[tuple[int, int]]:
        """The documents from lo to hi, parted where their paths do; small neighbours stay together."""
        begin, term = self.docs.begin, self.docs.term
        first, last = (term[begin[i] : begin[i + 1]] for i in (lo, hi - 1))
        short = min(len(first), len(last))
        apart = np.flatnonzero(first[:short] != last[:short])
        depth = int(apart[0]) if len(apart) else short
        place = begin[lo:hi] + depth
        step = np.where(place < begin[lo + 1 : hi + 1], term[np.minimum(place, len(term) - 1)], -1)
        cuts = [lo]
        edges = [*(np.flatnonzero(np.diff(step)) + 1 + lo).tolist(), hi]
        for edge, after in zip(edges, edges[1:]):
            if after - cuts[-1] > LEAF_DOCS:
                cuts.append(edge)
        return list(zip(cuts, [*cuts[1:], hi]))

    def _grow(self) -> None:
        nodes = [self.root]
        for node in nodes:
            parts = self._parts(*node) if node[1] - node[0] > LEAF_DOCS else []
            self.below[node] = parts if len(parts) > 1 else None
            nodes.extend(parts if len(parts) > 1 else [])
        known = {}
        for node in reversed(nodes):
            if parts := self.below[node]:
                children = Vectors.of([known.pop(part) for part in parts])
                self.below[node] = parts, children, gain(children.tf, np.repeat(children.norm, np.diff(children.begin)))
                known[node] = children.summary(0, len(parts))
            else:
                known[node] = self.docs.summary(*node)

    def search(self, weight: np.ndarray, k: int, found: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """``found`` (scores and ids of the k best so far) with this tree's documents; ``weight`` is by term."""
        scores, ids = found
        walk = [(self.root, _NO_ID)]
        while walk:
            node, bound = walk.pop()
            if len(scores) == k and bound < scores[-1]:
                continue
            if below := self.below[node]:
                parts, children, gains = below
                bounds = np.add.reduceat(weight[children.term] * gains, children.begin[:-1])
                # The best comes last, and so is taken first.
                walk += [(parts[i], bounds[i]) for i in np.argsort(bounds, kind="stable") if bounds[i] > 0]
                continue
            at = self.docs.rows(*node)
            own = np.add.reduceat(weight[self.docs.term[at]] * self.gains[at], self.docs.begin[node[0] : node[1]] - at.start)
            good = np.flatnonzero(own >= (scores[-1] if len(scores) == k else 1))
            if len(good):
                scores, ids = np.append(scores, own[good]), np.append(ids, self.ids[node[0] : node[1]][good])
                order = np.lexsort((ids, -scores))[:k]
                scores, ids = scores[order], ids[order]
        return scores, ids


def _items(rows: list) -> tuple[list, list[np.ndarray], np.ndarray]:
    """The ids, each one's distinct terms as places in the sorted array of all terms, and that array."""
    words = scan(pa.array([r["text"] for r in rows], pa.large_string()), ALPHANUMERIC_LOWER)
    terms, at = np.unique(words.hash, return_inverse=True)
    own: dict = {}
    for row, lo, hi in zip(rows, words.first, words.first[1:]):
        own.setdefault(row["item"], []).append(at[lo:hi])
    return list(own), [np.unique(np.concatenate(parts)) for parts in own.values()], terms


def best_documents(
    docs: DataFrame,
    items: DataFrame,
    k: int = 10,
    doc_id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """The k documents with the highest score for each item: ``item_id``, ``rank``, ``doc_id``, ``score``.

    Terms are runs of letters, digits and non-ASCII characters; the case of A-Z is ignored.
    Only scores above 0 count, and ties go to the smaller doc_id.  NULL and empty texts have
    no terms.  Rows that repeat an item's id make one item with the terms of all of them; a
    repeated document is found as often as it occurs, and one without an id comes after others
    of the same score.
    """
    spark = docs.sparkSession
    where = scratch_path(spark, "lexical-search")
    docs = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    items = items.select(F.col(item_id).cast("long").alias("item"), F.col(item_text).alias("text")).where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-size // BLOCK_BYTES))
    found = spark.createDataFrame([], "item_id long, doc_id long, score long")
    for block in range(blocks):
        ids, own, terms = _items(items.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).collect())
        if len(terms):
            vectors = f"{where}/vectors-{block}"
            term_vectors(docs, terms).write.parquet(vectors)
            _search(spark.read.parquet(vectors), ids, own, len(terms), k).write.parquet(f"{where}/found-{block}")
            found = found.unionByName(spark.read.parquet(f"{where}/found-{block}"))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k) \
        .select("item_id", "rank", "doc_id", "score")


def _bounded(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Runs of vectors with TREE_TERMS terms at most, unless one alone has more, and each vector's number of terms."""
    for batch in batches:
        size = np.asarray(batch.column(2).value_lengths())
        batch, size = batch.filter(pa.array(size > 0)), size[size > 0]
        part = np.cumsum(size, dtype=np.int64) // TREE_TERMS
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(size)]
        for lo, hi in zip(cuts, cuts[1:]):
            if lo < hi:
                yield batch.slice(lo, hi - lo), size[lo:hi]


def _search(vectors: DataFrame, ids: list, own: list[np.ndarray], n_terms: int, k: int) -> DataFrame:
    """The k best documents of each task for each item."""
    total = vectors.agg(F.count("*"), F.sum("n")).first()
    documents, length = total[0], total[1] or 1
    df = np.zeros(n_terms, np.int64)
    for at, n in vectors.select(F.explode("at").alias("at")).groupBy("at").count().collect():
        df[at] = n
    number = np.empty(n_terms, np.int32)
    number[np.argsort(-df, kind="stable")] = np.arange(n_terms)
    weight = np.floor(1000 * np.log((2 * documents + 2) / (2 * df + 1))).astype(np.int64)
    shared = vectors.sparkSession.sparkContext.broadcast((ids, own, number, weight))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, own, number, weight = shared.value
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(ids)
        asked = np.zeros(len(number), np.int64)
        for batch, size in _bounded(batches):
            term, tf = number[np.asarray(batch.column(2).flatten())], np.asarray(batch.column(3).flatten()).astype(np.int64)
            order = np.lexsort((term, np.repeat(np.arange(len(size)), size)))
            norm = 10 + 90 * np.asarray(batch.column(1)) * documents // length
            tree = DocumentTree(
                np.asarray(batch.column(0).fill_null(_NO_ID)),
                Vectors(np.append(0, np.cumsum(size)), term[order], tf[order], norm),
            )
            for i, terms in enumerate(own):
                asked[number[terms]] = weight[terms]
                found[i] = tree.search(asked, k, found[i])
                asked[number[terms]] = 0
        size = [len(scores) for scores, _ in found]
        scores, docs = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (zip(*found) if found else ([], [])))
        yield pa.RecordBatch.from_arrays([
            pa.array([i for i, n in zip(ids, size) for _ in range(n)], pa.int64()),
            pa.array(docs, mask=docs == _NO_ID), pa.array(scores),
        ], names=["item_id", "doc_id", "score"])

    return vectors.mapInArrow(run, "item_id long, doc_id long, score long")


def documents_for_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents closest to each benchmark item."""
    read = lambda name: spark.read.parquet(table_path(data_dir, name))
    return best_documents(read("documents"), read("benchmark"))

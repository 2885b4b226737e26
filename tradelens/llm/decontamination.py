"""Benchmark text in training documents, found through a positional inverted index.

Each partition of the documents holds the index of its own documents, as search
engines split one: for every term of the benchmark, the sorted positions at which
it occurs.  A benchmark window is looked up from its rarest term.  Each posting of
that term gives a place where the window may start; the postings of the next rarer
terms, shifted by their offset in the window, thin out these places until all terms
are matched.  Within a tolerance for the shift, the same lookup over a window's
rarest terms finds near matches, where words were added or removed.

The benchmark is the query side.  It goes to all tasks in blocks of bounded size, so
documents are read once for each block and never shuffled or gathered.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradelens.llm.words import ALPHANUMERIC_LOWER, Words, add_columns, scan
from tradelens.session import table_path

#: Words of a benchmark window, and bytes of benchmark text in one block.
WINDOW_WORDS, BLOCK_BYTES = 10, 16 << 20
#: A near match has a window's rarest terms, each at most this many words out of place.
NEAR_TERMS, NEAR_SHIFT = 5, 3

MATCHES = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("hit_words", T.ArrayType(T.IntegerType())),
    T.StructField("exact_items", T.ArrayType(T.LongType())),
    T.StructField("near_items", T.ArrayType(T.LongType())),
])


@dataclass
class Queries:
    """Distinct benchmark windows as rows of term numbers (-1 past a short window's end)."""

    vocabulary: np.ndarray
    terms: np.ndarray
    size: np.ndarray
    item_of: np.ndarray  # (window, item id) pairs, sorted by window
    window_of: np.ndarray


def build_queries(items: list[tuple[int, str | None]], window: int = WINDOW_WORDS) -> Queries:
    """All windows of the items; an item with fewer words than a window is one window."""
    words = scan(pa.array([text for _, text in items], pa.string()), ALPHANUMERIC_LOWER)
    vocabulary, number = np.unique(words.hash, return_inverse=True)
    rows, owners = [], []
    for (item, _), lo, hi in zip(items, words.first, words.first[1:]):
        for start in range(lo, max(hi - window + 1, lo + (hi > lo))):
            row = np.full(window, -1, np.int64)
            found = number[start : min(start + window, hi)]
            row[: len(found)] = found
            rows.append(row)
            owners.append(item)
    if not rows:
        return Queries(vocabulary, np.zeros((0, window), np.int64), *(np.zeros(0, np.int64) for _ in range(3)))
    terms, index = np.unique(np.array(rows), axis=0, return_inverse=True)
    pairs = np.unique(np.stack([index.ravel(), np.array(owners, np.int64)], axis=1), axis=0)
    return Queries(vocabulary, terms, (terms >= 0).sum(axis=1), pairs[:, 1], pairs[:, 0])


class Postings:
    """Positions of the benchmark's terms in a run of documents, sorted by term and position."""

    def __init__(self, words: Words, vocabulary: np.ndarray):
        place = np.searchsorted(vocabulary, words.hash)
        place[place == len(vocabulary)] = 0
        at = np.flatnonzero(vocabulary[place] == words.hash) if len(vocabulary) else np.zeros(0, np.int64)
        self.width = len(words.hash) + 2 * WINDOW_WORDS + 2 * NEAR_SHIFT + 2
        self.keys = np.sort(place[at] * self.width + at + WINDOW_WORDS + NEAR_SHIFT)
        self.first = np.searchsorted(self.keys, np.arange(len(vocabulary) + 1) * self.width)

    def count(self, terms: np.ndarray) -> np.ndarray:
        return np.diff(self.first)[terms]

    def has(self, terms: np.ndarray, at: np.ndarray, shift: int) -> np.ndarray:
        """Whether each term occurs at most ``shift`` words from each position."""
        low = terms * self.width + at + WINDOW_WORDS + NEAR_SHIFT - shift
        found = np.searchsorted(self.keys, low)
        inside = found < len(self.keys)
        inside[inside] = self.keys[found[inside]] <= low[inside] + 2 * shift
        return inside

    def starts(self, terms: np.ndarray, offset: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each query and posting of its term, the query's number and where its window would start."""
        counts = self.count(terms)
        query = np.repeat(np.arange(len(terms)), counts)
        place = np.arange(len(query)) - np.repeat(np.cumsum(counts) - counts, counts)
        at = self.keys[self.first[terms][query] + place] - terms[query] * self.width
        return query, at - WINDOW_WORDS - NEAR_SHIFT - offset[query]


def look_up(words: Words, queries: Queries) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Window numbers and start positions of all exact and then of all near matches."""
    none = np.zeros(0, np.int64)
    if not len(words.hash) or not len(queries.terms):
        return none, none, none, none
    index = Postings(words, queries.vocabulary)
    used = queries.terms >= 0
    counts = np.where(used, index.count(np.maximum(queries.terms, 0)), np.iinfo(np.int64).max)
    text = words.text_of_word()
    results = []
    for shift, n_terms in ((0, queries.terms.shape[1]), (NEAR_SHIFT, NEAR_TERMS)):
        order = np.argsort(counts, axis=1, kind="stable")  # a window's terms, the rarest here first
        needed = np.minimum(queries.size, n_terms)
        rare = np.take_along_axis(counts, order, axis=1)
        live = np.flatnonzero((rare[:, 0] > 0) & ((queries.size >= NEAR_TERMS) | (shift == 0)))
        first = order[live, 0]
        row, start = index.starts(queries.terms[live, first], first)
        window = live[row]
        for k in range(1, n_terms):
            offset = order[window, k]
            more = needed[window] > k
            keep = ~more | index.has(np.maximum(queries.terms[window, offset], 0), start + offset, shift)
            window, start = window[keep], start[keep]
        end = start + queries.size[window] - 1
        inside = (start >= 0) & (end < len(text))
        window, start, end = window[inside], start[inside], end[inside]
        whole = text[start] == text[end]
        results += [window[whole], start[whole]]
    return tuple(results)


def _lists(values: np.ndarray, owner: np.ndarray, n: int, kind: pa.DataType) -> pa.Array:
    """Sorted distinct values of each of ``n`` owners as a list column."""
    if len(values):
        pairs = np.unique(np.stack([owner, values], axis=1), axis=0)
        owner, values = pairs[:, 0], pairs[:, 1]
    offsets = np.searchsorted(owner, np.arange(n + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, kind))


def match_batch(texts: pa.Array, queries: Queries) -> list[pa.Array]:
    words = scan(texts, ALPHANUMERIC_LOWER)
    n, text = len(texts), words.text_of_word()
    window, start, near_window, near_start = look_up(words, queries)
    change = np.zeros(len(words.hash) + 1, np.int64)
    np.add.at(change, start, 1)
    np.add.at(change, start + queries.size[window], -1)
    hit = np.flatnonzero(np.cumsum(change[:-1]) > 0)

    def items(window: np.ndarray, start: np.ndarray) -> pa.Array:
        pairs = np.unique(np.stack([window, text[start]], axis=1), axis=0) if len(window) else np.zeros((0, 2), np.int64)
        lo, hi = (np.searchsorted(queries.window_of, pairs[:, 0], side) for side in ("left", "right"))
        row = np.repeat(np.arange(len(pairs)), hi - lo)
        place = np.arange(len(row)) - np.repeat(np.cumsum(hi - lo) - (hi - lo), hi - lo)
        return _lists(queries.item_of[lo[row] + place], pairs[row, 1], n, pa.int64())

    return [
        pa.array(words.count, pa.int64()),
        _lists(hit - words.first[text[hit]], text[hit], n, pa.int32()),
        items(window, start),
        items(near_window, near_start),
    ]


def _blocks(benchmark: DataFrame, item_id: str, text: str) -> Iterator[list[tuple[int, str | None]]]:
    """The benchmark's items in runs of about BLOCK_BYTES of text."""
    items = benchmark.select(F.col(item_id).cast("long"), F.col(text))
    total = items.agg(F.sum(F.octet_length(text))).first()[0] or 0
    n = -(-total // BLOCK_BYTES) or 1
    for k in range(n):
        yield [tuple(row) for row in items.where(F.pmod(F.xxhash64(text), F.lit(n)) == k).collect()]


def with_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    prefix: str = "",
) -> DataFrame:
    """``docs`` with the places where benchmark windows occur in each whole text.

    Adds ``n_words``, ``hit_words`` (0-based words inside an exact match),
    ``exact_items`` and ``near_items`` (ids of the items matched, ascending), each after
    ``prefix``; columns of these names are replaced.  NULL and empty texts have no words and match nothing,
    as do such items; repeated rows and items are each treated alike.  A benchmark
    without rows matches nothing.
    """
    place, result = docs.columns.index(text), docs
    fields = T.StructType([T.StructField(prefix + f.name, f.dataType) for f in MATCHES.fields])
    for k, block in enumerate(_blocks(benchmark, item_id, item_text)):
        queries = docs.sparkSession.sparkContext.broadcast(build_queries(block))

        def compute(batch: pa.RecordBatch, queries=queries) -> list[pa.Array]:
            return match_batch(batch.column(place), queries.value)

        if not k:
            result = add_columns(docs, text, fields, compute)
            place = result.columns.index(text)
            continue
        # Later blocks add what they match to what the earlier ones found.
        more = T.StructType([T.StructField(f"_{f.name}", f.dataType) for f in fields.fields])
        result = add_columns(result, text, more, compute)
        for name in fields.names[1:]:
            result = result.withColumn(name, F.array_sort(F.array_union(name, f"_{name}")))
        result = result.drop(*more.names)
    return result


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The documents without any exact benchmark window; rows and columns stay as they are."""
    found = with_benchmark_matches(docs, benchmark, text, prefix="_benchmark_")
    return found.where(F.size("_benchmark_exact_items") == 0).select(*docs.columns)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, how many of its words and which benchmark items it shares."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    found = with_benchmark_matches(docs, spark.read.parquet(table_path(data_dir, "benchmark")))
    names = F.array_sort(F.transform("exact_items", lambda i: i.cast("string")))
    return found.select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("exact_items").cast("long").alias("n_items"),
        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
        F.size("near_items").cast("long").alias("n_near_items"),
    )

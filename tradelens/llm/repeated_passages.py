"""Removal of passages that an earlier document already holds.

A repeated run of ``WINDOW`` words holds at least one whole block of ``BLOCK`` words of
the document it repeats, wherever that document's fixed, non-overlapping blocks fall.
So the blocks of all documents are the anchors of an index, and every rolling run of
``BLOCK`` words is a probe.  Probes that hit an anchor are extended to all windows around
them.  Those are compared whole, over the full corpus, and every word of a
window that an earlier document holds too is removed; neighbouring windows join into
maximal repeats.

Probes and windows travel as packed keys, once per part of the corpus (see ``parts``), so
neither thousands of copies nor a passage in every document burdens a single task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradelens.llm import parts
from tradelens.llm.words import BLANK_SEPARATED, Words, chunks, scan, windows
from tradelens.session import table_path

WINDOW = 13
BLOCK = (WINDOW + 1) // 2

RESULT = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("n_words", T.LongType()),
    T.StructField("n_removed", T.LongType()),
    T.StructField("kept_text", T.StringType()),
])
_LAST = np.iinfo(np.int64).max

# A probe is 30 bits of its hash and two marks.  With the shard's number that tells
# blocks apart well enough: a false hit only adds a window that the next step compares whole.
_ANCHOR, _AGAIN = np.uint32(1), np.uint32(2)


def _short(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(34)).astype(np.uint32) << np.uint32(2)


def _key(shard: np.ndarray | int, short: np.ndarray) -> np.ndarray:
    """One number for a shard and a short hash of its own."""
    return (np.uint64(shard) if np.isscalar(shard) else shard.astype(np.uint64)) << np.uint64(32) | short


def in_order(docs: DataFrame, n: int) -> DataFrame:
    """``docs`` with ``part``: ``n`` ranges of about as many documents, in order of ``doc_id`` (NULL last)."""
    known = docs.select(F.col("doc_id").cast("double").alias("id")).where("id is not null")
    cuts = known.approxQuantile("id", [k / n for k in range(1, n)], 0.1 / n) if n > 1 else []
    splits = [-float("inf"), *sorted({c for c in cuts}), float("inf")]
    docs = docs.withColumn("_id", F.coalesce(F.col("doc_id").cast("double"), F.lit(float("inf"))))
    if len(splits) < 3:
        return docs.withColumn("part", F.lit(0)).drop("_id")
    return Bucketizer(splits=splits, inputCol="_id", outputCol="_part").transform(docs) \
        .withColumn("part", F.col("_part").cast("int")).drop("_id", "_part")


def _scanned(table: pa.Table) -> list[tuple[np.ndarray, Words]]:
    """Document ids and words of a part, a chunk at a time."""
    return [
        (np.asarray(piece["doc_id"].fill_null(_LAST)), scan(piece["text"], BLANK_SEPARATED))
        for piece in chunks(table.combine_chunks(), "text")
    ]


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document without the words of windows that a document with a smaller id holds too.

    Returns, per row: ``doc_id``, ``n_words``, ``n_removed`` and ``kept_text``, the words
    that stay, joined by single blanks.  Windows are judged on the input, not on what is
    left of it.  NULL and empty texts have no words; texts shorter than a window stay
    whole.  Rows that repeat an id don't count as earlier than each other.  Documents
    without an id come last, and none of them is earlier than another.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    n = parts.part_count(docs, "text")
    dealt = in_order(docs, n).repartition("part")

    def probe(table: pa.Table) -> pa.Table:
        """Every run of BLOCK words once, marked if it is an anchor or occurs again in the part."""
        found = []
        for _, words in _scanned(table):
            hashes, at = windows(words, BLOCK)
            place = at - np.repeat(words.first[:-1], words.count)[at]
            found.append((hashes, place % BLOCK == 0))
        hashes, anchor = (np.concatenate(x) for x in zip(*found))
        keys, inverse, count = np.unique(hashes, return_inverse=True, return_counts=True)
        marks = np.zeros(len(keys), np.uint32)
        marks[inverse[anchor]] = _ANCHOR
        marks[count > 1] |= _AGAIN
        rows = [
            (k, parts.part_of(table), b"", np.sort(_short(keys[at]) | marks[at]).tobytes())
            for k, at in parts.by_shard(keys, n)
        ]
        return parts.table_of(rows, parts.MESSAGE)

    def hits(table: pa.Table) -> pa.Table:
        """For each part, its probes that hit an anchor and occur more than once."""
        probes, row = parts.unpacked(table, "values", np.uint32)
        short, inverse, count = np.unique(probes >> np.uint32(2), return_inverse=True, return_counts=True)
        anchored, again = np.zeros(len(short), bool), count > 1
        anchored[inverse[probes & _ANCHOR > 0]] = True
        again[inverse[probes & _AGAIN > 0]] = True
        hit = (anchored & again)[inverse]
        cuts = np.searchsorted(row[hit], np.arange(table.num_rows + 1))
        sent, shard = (short[inverse] << np.uint32(2))[hit], table["shard"][0].as_py()
        rows = [(shard, p, b"", sent[a:b].tobytes())
                for p, a, b in zip(table["part"].to_pylist(), cuts, cuts[1:]) if b > a]
        return parts.table_of(rows, parts.MESSAGE)

    def extend(table: pa.Table, answers: pa.Table) -> pa.Table:
        """Every window around a hit, whole."""
        known = np.sort(np.concatenate([np.zeros(0, np.uint64), *(
            _key(shard, np.frombuffer(x, np.uint32))
            for shard, x in zip(answers["shard"].to_pylist(), answers["values"].to_pylist())
        )]))
        found = [np.zeros(0, np.uint64)]
        if len(known) and table.num_rows:
            for _, words in _scanned(table):
                hashes, at = windows(words, BLOCK)
                keys = _key(hashes % np.uint64(n), _short(hashes))
                place = np.minimum(np.searchsorted(known, keys), len(known) - 1)
                hit = np.zeros(len(words.hash) + 1, np.int64)
                hit[at + 1] = known[place] == keys
                hit = np.cumsum(hit)
                hashes, at = windows(words, WINDOW)
                found.append(hashes[hit[at + WINDOW - BLOCK + 1] > hit[at]])
        keys = np.unique(np.concatenate(found))
        if not len(keys):
            return parts.table_of([], parts.MESSAGE)
        return parts.messages(parts.part_of(table), keys, None, n)

    def earlier(table: pa.Table) -> pa.Table:
        """For each part, its windows that a part before it holds too."""
        keys, row = parts.unpacked(table, "keys", np.uint64)
        part = np.array(table["part"].to_pylist())
        order = np.lexsort((part[row], keys))
        keys, row = keys[order], row[order]
        later = np.zeros(len(keys), bool)
        later[1:] = keys[1:] == keys[:-1]
        keys, row = keys[later], row[later]
        order = np.argsort(row, kind="stable")
        keys, cuts = keys[order], np.searchsorted(row[order], np.arange(len(part) + 1))
        shard = table["shard"][0].as_py()
        rows = [(shard, int(p), keys[a:b].tobytes(), b"") for p, a, b in zip(part, cuts, cuts[1:]) if b > a]
        return parts.table_of(rows, parts.MESSAGE)

    def remove(table: pa.Table, answers: pa.Table) -> pa.Table:
        if not table.num_rows:
            return parts.table_of([], RESULT)
        before = np.sort(parts.unpacked(answers, "keys", np.uint64)[0])
        scanned = _scanned(table)
        inside = [(*windows(words, WINDOW), ids, words) for ids, words in scanned]
        keys, inverse = np.unique(np.concatenate([x[0] for x in inside]), return_inverse=True)
        owner = np.concatenate([ids[words.text_of_word()[at]] for _, at, ids, words in inside])
        first = np.full(len(keys), _LAST)
        np.minimum.at(first, inverse, owner)
        if len(before) and len(keys):
            place = np.minimum(np.searchsorted(before, keys), len(before) - 1)
            first[before[place] == keys] = np.iinfo(np.int64).min
        repeated, out, done = first[inverse] < owner, [], 0
        for (_, at, _, words), piece in zip(inside, chunks(table.combine_chunks(), "text")):
            starts = at[repeated[done : done + len(at)]]
            done += len(at)
            change = np.zeros(len(words.hash) + 1, np.int64)
            change[starts] += 1
            np.subtract.at(change, starts + WINDOW, 1)
            kept = np.cumsum(change[:-1]) == 0
            text_of = words.text_of_word()
            out.append(pa.Table.from_arrays([
                piece["doc_id"],
                pa.array(words.count, pa.int64()),
                pa.array(np.bincount(text_of, ~kept, piece.num_rows).astype(np.int64)),
                joined(words, kept),
            ], names=RESULT.names))
        return pa.concat_tables(out).combine_chunks()

    by_part = dealt.groupBy("part")
    found = by_part.applyInArrow(probe, parts.MESSAGE).groupBy("shard").applyInArrow(hits, parts.MESSAGE)
    whole = by_part.cogroup(found.groupBy("part")).applyInArrow(extend, parts.MESSAGE)
    repeats = whole.groupBy("shard").applyInArrow(earlier, parts.MESSAGE)
    return by_part.cogroup(repeats.groupBy("part")).applyInArrow(remove, RESULT)


def joined(words: Words, kept: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by single blanks."""
    start, end = words.start[kept], words.end[kept]
    text_of = words.text_of_word()[kept]
    last = np.ones(len(start), bool)
    last[:-1] = text_of[1:] != text_of[:-1]
    size = end - start + ~last
    stop = np.cumsum(size)
    data = np.full(stop[-1] if len(stop) else 0, 0x20, np.uint8)
    letters = np.ones(len(data), bool)
    letters[stop[~last] - 1] = False
    source = np.repeat(start - (stop - size), size) + np.arange(len(data))
    data[letters] = words.data[source[letters]]
    bounds = np.append(0, stop)[np.searchsorted(text_of, np.arange(len(words.first)))]
    texts = pa.LargeStringArray.from_buffers(len(words.first) - 1, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data))
    return texts.cast(pa.string())


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words each document loses to earlier ones, and a digest of what stays."""
    kept = remove_repeats(spark.read.parquet(table_path(data_dir, "documents")))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))

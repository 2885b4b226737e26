"""Packing tokenized documents into training sequences of one length, in order.

Documents follow each other as one stream of tokens.  Dynamic programming over
the document and sentence ends of the stream chooses where sequences end.  A step
from one chosen end to the next holds any number of sequences, all full but the
last, and costs the last one's padding plus a penalty for every cut inside a
sentence.  What a step costs depends on how far into a full sequence its two ends
lie.  So of all earlier ends only those matter that no other one beats at every
later end; a monotone queue keeps them.
"""

from __future__ import annotations

import functools
import json
import os
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradelens.llm.words import chunks
from tradelens.session import table_path

#: The tokens of padding that one cut inside a sentence is worth.
CUT_PENALTY = 4
#: Tokens packed as one stream; its last sequences have lengths of powers of two.
STREAM_TOKENS = 2_000_000

PIECES = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("start", T.LongType()),
    T.StructField("length", T.LongType()),
    T.StructField("ids", T.BinaryType()),
    T.StructField("doc_tokens", T.LongType()),
    T.StructField("sequence_id", T.LongType()),
    T.StructField("offset", T.LongType()),
])


def choose_ends(ends: np.ndarray, length: int) -> list[int]:
    """Where to end sequences in a stream whose last token is at ``ends[-1]``.

    ``ends`` holds the increasing positions after which a document or sentence
    ends.  Returns the positions at which sequences end, at most ``length`` apart.
    """
    ends = [0, *ends.tolist()]
    back = [0] * len(ends)
    sequence = length + CUT_PENALTY
    # Earlier ends by their place in a full sequence, with the least total cost of each; both ascend.
    places, costs, sources = [0], [0], [0]
    for j in range(1, len(ends)):
        full, place = divmod(ends[j], length)
        # From an earlier place in the sequence, the step needs one sequence more.
        at = bisect_left(places, place)
        best, source = costs[0] + sequence, sources[0]
        if at < len(places) and costs[at] <= best:
            best, source = costs[at], sources[at]
        back[j] = source
        # Totals leave out what is the same for all steps into an end: full sequences, and tokens.
        best -= CUT_PENALTY
        if at < len(places) and costs[at] <= best:
            continue
        after = at + (at < len(places) and places[at] == place)
        while at and costs[at - 1] >= best:
            at -= 1
        places[at:after], costs[at:after], sources[at:after] = [place], [best], [j]
    chosen, j = [], len(ends) - 1
    while j:
        i = back[j]
        chosen += [ends[j], *range(ends[i] + (ends[j] - ends[i] - 1) // length * length, ends[i], -length)]
        j = i
    return chosen[::-1]


def cut_last(start: int, end: int) -> list[int]:
    """Ends that cut the last stretch of a stream into lengths of powers of two, which need no padding."""
    out, left = [], end - start
    while left:
        size = 1 << (left.bit_length() - 1)
        start, left = start + size, left - size
        out.append(start)
    return out


class Encoder:
    """Token ids of texts under a byte-level BPE vocabulary in a ``tokenizers`` file.

    The library ``tiktoken`` gives the same ids several times faster.  It encodes
    texts whose characters both libraries split alike; any other text, and one that
    names a special token, goes to ``tokenizers``.
    """

    SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    UNCOMMON = regex.compile("[^\t\n\r\x20-\x7e¡-ɏ‐-‧€]")

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.exact = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.special = [t["content"] for t in spec.get("added_tokens", [])]
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        shown = {chr(b): b for b in plain}
        shown |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
        ranks = {
            bytes(shown[c] for c in token): rank
            for token, rank in spec["model"]["vocab"].items()
            if token not in self.special
        }
        self.fast = tiktoken.Encoding("vocabulary", pat_str=self.SPLIT, mergeable_ranks=ranks, special_tokens={})

        # Ids of tokens that end a sentence or line.
        self.closing = np.zeros(self.exact.get_vocab_size(), bool)
        for i in range(len(self.closing)):
            self.closing[i] = self.exact.decode([i]).rstrip(" ").endswith((".", "!", "?", "\n"))

    def encode(self, text: str) -> np.ndarray:
        if self.UNCOMMON.search(text) or any(s in text for s in self.special):
            return np.array(self.exact.encode(text, add_special_tokens=False).ids, np.uint32)
        return np.array(self.fast.encode_ordinary(text), np.uint32)


@functools.cache
def encoder_of(path: str) -> Encoder:
    """A Python worker runs many tasks; it reads a vocabulary once."""
    return Encoder(path)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    length: int = 1024,
    end_id: int = 0,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Pack whole documents into sequences of at most ``length`` tokens; one row per piece.

    A document's tokens are its text's ids and then ``end_id``; a NULL text is
    empty.  Each token lies in exactly one piece.  ``ids`` holds the piece's token
    ids as little-endian unsigned 32-bit numbers; ``offset`` is its place in its
    sequence.  Documents keep their order within an input partition, and each
    partition is packed on its own, so nothing is shuffled and a lost task is redone
    alone.  Repeated rows are packed as often as they occur; no rows give no pieces.
    ``tokenizer_path`` must be readable on every executor.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder = encoder_of(tokenizer_path)
        sequence = TaskContext.get().partitionId() << 33
        waiting: list[tuple] = []
        tokens = 0

        def flush() -> Iterator[pa.RecordBatch]:
            nonlocal waiting, sequence, tokens
            if waiting:
                rows, sequence = _pack_stream(waiting, encoder.closing, length, sequence)
                yield pa.RecordBatch.from_arrays(rows, names=PIECES.names)
            waiting, tokens = [], 0

        for batch in batches:
            for part in chunks(batch, "text"):
                for key, value in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                    ids = np.append(encoder.encode(value or ""), np.uint32(end_id)).astype("<u4")
                    waiting.append((key, ids))
                    tokens += len(ids)
                    if tokens >= STREAM_TOKENS:
                        yield from flush()
        yield from flush()

    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(run, PIECES)


def _pack_stream(docs: list[tuple], closing: np.ndarray, length: int, sequence: int) -> tuple[list[pa.Array], int]:
    """Pieces of the documents of one stream as columns, and the next free sequence id."""
    stream = np.concatenate([ids for _, ids in docs])
    sizes = np.array([len(ids) for _, ids in docs])
    doc_end = np.cumsum(sizes)
    ends = np.union1d(np.flatnonzero(closing[stream]) + 1, doc_end)
    cuts = choose_ends(ends, length)
    last = cuts[-2] if len(cuts) > 1 else 0
    cuts = np.array([*cuts[:-1], *cut_last(last, len(stream))])
    stops = np.union1d(cuts, doc_end)
    starts = np.concatenate([[0], stops[:-1]])
    doc = np.searchsorted(doc_end, starts, side="right")
    part = np.searchsorted(cuts, starts, side="right")
    opens = np.concatenate([[0], cuts])
    keys = [key for key, _ in docs]
    data = stream.tobytes()
    arrays = [
        pa.array([keys[i] for i in doc], pa.int64()),
        pa.array(starts - (doc_end - sizes)[doc], pa.int64()),
        pa.array(stops - starts, pa.int64()),
        pa.array([data[4 * a : 4 * b] for a, b in zip(starts.tolist(), stops.tolist())], pa.binary()),
        pa.array(sizes[doc], pa.int64()),
        pa.array(sequence + part, pa.int64()),
        pa.array(starts - opens[part], pa.int64()),
    ]
    return arrays, sequence + len(cuts)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every token of every document lies in sequences of 1,024 tokens, with a checksum of each piece."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return pack_documents(docs, path).withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32")

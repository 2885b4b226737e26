"""Words of whole Arrow batches as flat NumPy arrays.

Every text operator here works on the words of millions of documents.  A
Python object per word would dominate the run time, so a batch of texts is
scanned as one byte buffer: a 256-entry table says which bytes belong to words
(and lower-cases A-Z), and each word becomes one 64-bit hash.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Text bytes that one call works on at a time, unless one document is longer.
CHUNK_BYTES = 2 << 20


def byte_table(is_word: Callable[[int], bool], lower: bool) -> np.ndarray:
    """For each byte, 0 outside words, else the byte that the word counts it as."""
    table = np.zeros(256, np.uint8)
    for b in range(256):
        seen = b + 32 if lower and 65 <= b <= 90 else b
        if is_word(seen):
            table[b] = seen
    return table


def _not_blank(b: int) -> bool:
    return b != 0x20 and not 0x09 <= b <= 0x0D


#: Words between ASCII white space, as written and in lower case.  0 means
#: "outside words", so a NUL byte takes the value of the blank, which is free.
BLANK_SEPARATED = byte_table(_not_blank, lower=False)
BLANK_SEPARATED[0] = 0x20
BLANK_SEPARATED_LOWER = byte_table(_not_blank, lower=True)
BLANK_SEPARATED_LOWER[0] = 0x20
#: Runs of letters, digits and non-ASCII characters, in lower case.
ALPHANUMERIC_LOWER = byte_table(
    lambda b: 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80, lower=True
)

_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, np.uint64) | np.uint64(1)
_BYTE_VALUES[0] = 0  # separators add nothing to the hash of the word before them
_STEP = np.uint64(0x9E3779B97F4A7C15)
_WINDOW_STEP = 0xD6E8FEB86659FD93


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any part of them can serve as a key."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@dataclass
class Words:
    """Words of consecutive texts; ``first[i]:first[i + 1]`` are those of text i."""

    first: np.ndarray
    start: np.ndarray  # byte offsets into ``data``
    end: np.ndarray
    hash: np.ndarray
    data: np.ndarray

    @property
    def count(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1, dtype=np.int32), self.count)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts (NULL: empty) and the offsets that part them."""
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def scan(texts: pa.Array, table: np.ndarray) -> Words:
    """Find and hash every word of every text."""
    data, offsets = text_bytes(texts)
    codes = table[data]
    inside = codes != 0
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = offsets[:-1][np.diff(offsets) > 0]
    begins[edges] = inside[edges]
    edges = edges[edges > 0] - 1
    ends[edges] = inside[edges]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    if len(start):
        span = np.diff(start, append=len(codes))
        powers = np.full(span.max(), _STEP)
        powers[0] = 1
        np.multiply.accumulate(powers, out=powers)
        place = np.arange(start[0], len(codes)) - np.repeat(start, span)
        values = _BYTE_VALUES[codes[start[0] :]] * powers[place]
        hashes = mix(np.add.reduceat(values, start - start[0]))
    else:
        hashes = np.zeros(0, np.uint64)
    return Words(np.searchsorted(start, offsets), start, end, hashes, data)


def windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and index of the first word of each run of ``size`` words within one text."""
    n = len(words.hash) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total, step = words.hash[:n].copy(), 1
    for k in range(1, size):
        step = step * _WINDOW_STEP % 2**64
        total += words.hash[k : k + n] * np.uint64(step)
    whole = np.ones(n, bool)
    for edge in words.first[1:-1]:
        whole[max(edge - size + 1, 0) : edge] = False
    at = np.flatnonzero(whole)
    return mix(total[at]), at


def chunks(batch: pa.RecordBatch | pa.Table, text: str) -> Iterator[pa.RecordBatch | pa.Table]:
    """Cut a batch into runs of rows of about CHUNK_BYTES of text each."""
    if not batch.num_rows:
        return
    sizes = np.asarray(pc.fill_null(pc.binary_length(batch.column(text)), 0))
    part = np.cumsum(sizes, dtype=np.int64) // CHUNK_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
    for lo, hi in zip(cuts, cuts[1:]):
        yield batch.slice(lo, hi - lo)


def add_columns(
    df: DataFrame,
    text: str,
    fields: T.StructType,
    compute: Callable[[pa.RecordBatch], Iterable[pa.Array]],
) -> DataFrame:
    """``df`` with columns that ``compute`` makes from each batch of its rows.

    Like ``withColumn``, a new column takes the place of one of the same name
    (in any case).  Rows neither move between partitions nor change order.
    """
    new = {name.lower() for name in fields.names}
    kept = [f for f in df.schema.fields if f.name.lower() not in new]
    schema = T.StructType(kept + fields.fields)
    places = [i for i, f in enumerate(df.schema.fields) if f.name.lower() not in new]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, text):
                arrays = [part.column(i) for i in places] + list(compute(part))
                yield pa.RecordBatch.from_arrays(arrays, names=schema.names)

    return df.mapInArrow(run, schema)


def in_part(doc_id: Column, parts: int, part: int) -> Column:
    """Whether a document falls into one of ``parts`` fixed random parts of the ids."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % parts == part, F.lit(False))

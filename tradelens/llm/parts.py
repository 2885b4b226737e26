"""Questions that parts of a corpus ask about the whole of it.

A document often needs to know how often its words, or in which other documents its
passages, occur in the corpus.  One shuffled row per word occurrence would be many
times the corpus.  Instead the documents are dealt into parts of bounded size, and
each part sends every key it holds once, as packed arrays, to the shard that owns the
key.  A shard sees a key's entries from all parts and answers them.  However often one
key occurs, it makes one entry per part, so frequent keys don't burden their shard.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Text bytes in a part; a part is held in the memory of one task.
PART_BYTES = 8 << 20

MESSAGE = T.StructType([
    T.StructField("shard", T.IntegerType()),
    T.StructField("part", T.IntegerType()),
    T.StructField("keys", T.BinaryType()),
    T.StructField("values", T.BinaryType()),
])


def part_count(docs: DataFrame, text: str) -> int:
    """Parts, and also shards, that a corpus needs; grows with its text."""
    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    return max(1, -(-total // PART_BYTES))


def by_hash(doc_id: str, n: int) -> Column:
    return F.pmod(F.xxhash64(doc_id), F.lit(n)).cast("int")


def part_of(table: pa.Table) -> int:
    return table["part"][0].as_py()


def by_shard(keys: np.ndarray, n: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each shard that owns some of the keys, with the places of those keys in order."""
    shard = keys % np.uint64(n)
    order = np.argsort(shard, kind="stable")
    bounds = np.searchsorted(shard[order], np.arange(n + 1).astype(np.uint64))
    for k in np.flatnonzero(np.diff(bounds)):
        yield int(k), order[bounds[k] : bounds[k + 1]]


def messages(part: int, keys: np.ndarray, values: np.ndarray | None, n: int) -> pa.Table:
    """A part's keys, with a value for each if there are any, addressed to their shards."""
    rows = [
        (k, part, keys[at].tobytes(), b"" if values is None else values[at].tobytes())
        for k, at in by_shard(keys, n)
    ]
    return table_of(rows, MESSAGE)


def table_of(rows: list[tuple], schema: T.StructType) -> pa.Table:
    from pyspark.sql.pandas.types import to_arrow_schema

    schema = to_arrow_schema(schema)
    columns = list(zip(*rows)) or [[] for _ in schema]
    return pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def unpacked(table: pa.Table, column: str, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """All numbers packed in a column, and the row of each."""
    arrays = [np.frombuffer(x, kind) for x in table[column].to_pylist()]
    return np.concatenate([np.zeros(0, kind), *arrays]), np.repeat(np.arange(len(arrays)), [len(x) for x in arrays])

"""Toxicity from how well text compresses with dictionaries of toxic and ordinary text.

Two zstandard dictionaries are made from labelled documents.  Both hold the words that are
most frequent in ordinary text.  To these the toxic one adds the words that set toxic
documents apart, the ordinary one as many bytes of its own.  Each window of a document is
compressed with both.  Ordinary text comes out alike; a window with toxic wording becomes
shorter with the toxic dictionary.  How the windows that save enough bytes become a score
is calibrated on the same labelled documents.

A word sets toxic documents apart if chance can't explain how unevenly it is spread.  That
depends on the places where the word stands, not on how many other documents there are, so rare
insults and those of small languages count too.  The toxic dictionary is as large as these
words need.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradelens.llm.words import ALPHANUMERIC_LOWER, BLANK_SEPARATED_LOWER, add_columns, chunks, in_part, mix, scan
from tradelens.session import table_path

WINDOW_WORDS = 10
#: Labelled documents that training reads at most, by a fixed order of their ids, and
#: bytes of frequent words in both dictionaries.
MAX_LABELLED, ORDINARY_BYTES = 20_000, 24_000
#: A telling word's likelihood ratio statistic (by chance, one word in about ten million has so much), and how
#: many times its share of ordinary documents its share of toxic ones is.
TELLING_STATISTIC, TELLING_TIMES = 28, 4
#: Bytes that a window with toxic wording saves at least: doubtful and clear cases.
SAVED = (2, 4)
FEATURES = 1 + 3 * len(SAVED)


def _windows(texts: pa.Array) -> tuple[bytes, np.ndarray, np.ndarray]:
    """All texts in lower case, with the text that each window is from, and where it starts and how long it is."""
    words = scan(texts, BLANK_SEPARATED_LOWER)
    text_of = words.text_of_word()
    opens = np.flatnonzero((np.arange(len(text_of)) - words.first[text_of]) % WINDOW_WORDS == 0)
    closes = np.append(opens[1:], len(text_of))[: len(opens)] - 1
    codes = BLANK_SEPARATED_LOWER[words.data]
    lower = np.where(codes == 0, 0x20, codes).astype(np.uint8)
    return lower.tobytes(), text_of[opens], np.stack([words.start[opens], words.end[closes] - words.start[opens]], axis=1)


@dataclass
class ToxicityModel:
    ordinary: bytes
    toxic: bytes
    weights: np.ndarray

    def features(self, texts: pa.Array) -> np.ndarray:
        """Of each text, for each of SAVED: whether a window saves so much, the log of how many do, and their share; then the largest saving."""
        if not hasattr(self, "_tools"):
            # The same parameters for both, with room for a whole dictionary.
            room = max(17, len(self.toxic).bit_length() + 1)
            parameters = zstandard.ZstdCompressionParameters(
                window_log=room, chain_log=room - 1, hash_log=room - 1, search_log=5, min_match=4, target_length=32,
                strategy=zstandard.STRATEGY_GREEDY, write_content_size=False, write_dict_id=False,
            )
            self._tools = [
                zstandard.ZstdCompressor(compression_params=parameters, dict_data=zstandard.ZstdCompressionDict(
                    words, dict_type=zstandard.DICT_TYPE_RAWCONTENT)) for words in (self.ordinary, self.toxic)
            ]
        n, out = len(texts), np.zeros((len(texts), FEATURES))
        text, owner, bounds = _windows(texts)
        if not len(owner):
            return out
        windows = zstandard.BufferWithSegments(text, bounds.astype(np.uint64).tobytes())
        plain, toxic = (self._sizes(tool.multi_compress_to_buffer(windows, threads=1)) for tool in self._tools)
        gain = plain - toxic
        windows_of = np.maximum(np.bincount(owner, minlength=n), 1)
        for k, least in enumerate(SAVED):
            count = np.bincount(owner, gain >= least, n)
            out[:, 3 * k : 3 * k + 3] = np.column_stack([count > 0, np.log1p(count), count / windows_of])
        np.maximum.at(out[:, -1], owner, gain)
        return out

    @staticmethod
    def _sizes(compressed: zstandard.BufferWithSegmentsCollection) -> np.ndarray:
        return np.fromiter(map(len, compressed), np.int64, len(compressed))

    def score(self, texts: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(_with_one(self.features(texts)) @ self.weights, -30, 30)))


def _with_one(features: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(features)), features])


def _fit(features: np.ndarray, toxic: np.ndarray, steps: int = 30) -> np.ndarray:
    """Weights of a logistic regression with a small ridge, by Newton's method."""
    x = _with_one(features)
    weights = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (toxic - p) - 0.1 * weights
        weights += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(x.shape[1]), slope)
    return weights


def _joined(words: list[str]) -> bytes:
    """The words, the first last: matches near a dictionary's end are cheapest."""
    return (" " + " ".join(reversed(words)) + " ").encode()


def _cases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each word with each word that follows it: how often, and how often in toxic text."""
    for batch in batches:
        for part in chunks(batch, "text"):
            words = scan(part.column(0), ALPHANUMERIC_LOWER)
            if not len(words.hash):
                continue
            following = np.append(words.hash[1:], np.uint64(0))
            following[words.first[1:][words.count > 0] - 1] = 0  # the last word of a text
            _, at, case = np.unique(mix(words.hash + mix(following)), return_index=True, return_inverse=True)
            toxic = np.bincount(case, np.asarray(part.column(1))[words.text_of_word()])
            _, place, number = np.unique(words.hash, return_index=True, return_inverse=True)
            lower = np.where(ALPHANUMERIC_LOWER[words.data] == 0, 0x20, ALPHANUMERIC_LOWER[words.data]).astype(np.uint8).tobytes()
            names = pa.array([lower[a:b].decode() for a, b in zip(words.start[place].tolist(), words.end[place].tolist())])
            columns = [names.take(pa.array(number[at])), pa.array(following[at].view(np.int64)), pa.array(toxic), pa.array(np.bincount(case))]
            yield pa.RecordBatch.from_arrays(columns, names=["word", "next", "toxic", "n"])


def _word_cases(sample: DataFrame) -> DataFrame:
    return sample.mapInArrow(_cases, "word string, next long, toxic double, n long").where(F.length("word").between(2, 40))


def _telling_words(sample: DataFrame, toxic: int, ordinary: int) -> list[str]:
    """Words that stand in toxic documents far more often than chance explains, the clearest first.

    A word followed by the same next word again is no new evidence, since copies of one
    document would else make all of its words telling.  Such cases count as one together.
    """
    cases = _word_cases(sample).groupBy("word", "next").agg((F.sum("toxic") / F.sum("n")).alias("share"))
    used = cases.groupBy("word").agg(F.sum("share").alias("t"), F.sum(1 - F.col("share")).alias("o"))
    n, share = F.col("t") + F.col("o"), toxic / (toxic + ordinary)
    part = lambda k, p: F.when(k > 0, k * F.log(k / (n * p))).otherwise(0)
    statistic = 2 * (part(F.col("t"), share) + part(F.col("o"), 1 - share))
    telling = used.where((F.col("t") / toxic > TELLING_TIMES * F.col("o") / ordinary) & (statistic >= TELLING_STATISTIC))
    return [row.word for row in telling.orderBy(statistic.desc(), "word").collect()]


def _frequent_words(sample: DataFrame) -> list[str]:
    """The most frequent words of ordinary documents that fit into ORDINARY_BYTES, the first first."""
    used = _word_cases(sample).groupBy("word").agg(F.sum(F.col("n") - F.col("toxic")).alias("n"))
    ranked = [row.word for row in used.where("n > 0").orderBy(F.desc("n"), "word").limit(ORDINARY_BYTES // 3).collect()]
    ends = np.cumsum([len(word.encode()) + 1 for word in ranked])
    return ranked[: int(np.searchsorted(ends, ORDINARY_BYTES, "right"))]


def train_toxicity_model(labelled: DataFrame, text: str = "text", toxic: str = "toxic") -> ToxicityModel | None:
    """Train on rows with ``toxic`` 0 or 1; None unless both occur."""
    sample = labelled.select(F.col(text).alias("text"), F.col(toxic).cast("int").alias("toxic"))
    sizes = {row.toxic: row.n for row in sample.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    if not sizes.get(0) or not sizes.get(1):
        return None
    words = _telling_words(sample, sizes[1], sizes[0])
    known = set(words)
    frequent = [word for word in _frequent_words(sample) if word not in known]
    telling, shared = _joined(words), _joined(frequent)
    model = ToxicityModel(_joined(frequent[::-1])[: len(telling)].ljust(len(telling)) + shared, telling + shared, np.zeros(1 + FEATURES))
    fields = T.StructType([T.StructField("features", T.ArrayType(T.DoubleType()))])
    rows = add_columns(sample, "text", fields, lambda batch: [pa.array(list(model.features(batch.column(0))))]) \
        .select("toxic", "features").toPandas()
    return ToxicityModel(model.ordinary, model.toxic, _fit(np.stack(rows["features"]), rows["toxic"].to_numpy(float)))


def with_toxicity(docs: DataFrame, labelled: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``toxicity``, from 0 to 1, of each whole text.

    ``labelled`` has ``text`` and ``toxic`` (0 or 1).  NULL and empty texts score like any
    text without toxic windows, and so may a text of one or two words, which is too short to
    compress; repeated rows score alike.  An earlier column ``toxicity``
    is replaced.  Without labels of both kinds every score is 0.
    """
    model = train_toxicity_model(labelled, text)
    if model is None:
        return docs.withColumn("toxicity", F.lit(0.0))
    shared, place = docs.sparkSession.sparkContext.broadcast(model), docs.columns.index(text)
    fields = T.StructType([T.StructField("toxicity", T.DoubleType())])
    return add_columns(docs, text, fields, lambda batch: [pa.array(shared.value.score(batch.column(place)))])


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learnt without a quarter of the labels."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    held_out = in_part(F.col("doc_id"), 4, 2)
    chosen = labels.where(~held_out & F.col("toxic").isin(0, 1)).select("doc_id", "toxic") \
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_LABELLED)
    # At most MAX_LABELLED ids and labels, so the texts needn't move to be joined.
    scored = with_toxicity(docs, docs.join(F.broadcast(chosen), "doc_id").select("text", "toxic"))
    return scored.select("doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.3).cast("int").alias("predicted"))

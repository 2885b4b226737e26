"""Language-model scores of documents from a weighted backoff automaton.

The model predicts a text word by word, up to a mark for its end.  Its states are the
runs of up to two words that training documents hold, each standing for the words just
before the next one.  A state has an arc for every word seen after it.  For any other word it
has a failure arc to the state without its oldest word, down to the state of no words, whose
arcs are the known words.  Its failure arc leads to states of the symbols within a word, which
spell every word, unseen ones included.  An arc's count is weighed against what the failure
arc gives the same word, so the probabilities of all next words add up to 1.

The automaton holds every run seen in training.  Its arcs' counts are dealt to shards.  Each
part of the corpus sends the shards its own counts, gets back those over all parts, builds
the piece of the automaton that its texts pass through, and walks each text from left to right.

A word-count baseline comes with each score, as a yardstick: add-one smoothed counts of
whole words over the same training documents.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradelens.llm import parts
from tradelens.llm.words import BLANK_SEPARATED_LOWER, chunks, in_part, mix, scan
from tradelens.session import table_path

#: Words, and symbols of one word, in the longest n-gram.
WORD_ORDER, SYMBOL_ORDER = 3, 5
#: What each word's count gives away to unseen words.
DISCOUNT = 0.75
#: How many observations the failure arc of a longer state counts for.
WORD_PRIOR, SYMBOL_PRIOR = 300.0, 20.0

#: The symbol after a word's bytes; a text's end is spelled as an empty word.
_WORD_END = 10
#: Stands for the end of a text among the words, and for what is before its first word.
_END_KEY = np.uint64(0x9D1C5E0F7E57A3B1)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct keys in order, the place of each key among them, and where each of them first stands."""
    # Sorting numbers is many times faster than ordering them, so each key takes its index along
    # in place of its lowest bits.  Keys that only differ there are rare and then ordered in full.
    low = np.uint64((1 << len(keys).bit_length()) - 1)
    least = keys.min() if len(keys) else np.uint64(0)
    unused = 64 - int(keys.max(initial=0) - least).bit_length()
    order = np.sort((keys - least) << np.uint64(min(unused, 63)) & ~low | np.arange(len(keys), dtype=np.uint64)) & low
    order = order.astype(np.int64)
    ranked = keys[order]
    if (ranked[1:] < ranked[:-1]).any():
        order = np.argsort(keys, kind="stable")
        ranked = keys[order]
    new = np.ones(len(keys), bool)
    new[1:] = ranked[1:] != ranked[:-1]
    place = np.empty(len(keys), np.int64)
    place[order] = np.cumsum(new) - 1
    return ranked[new], place, order[new]


def weigh(arc: np.ndarray, state: np.ndarray, prior: float, failure: np.ndarray) -> np.ndarray:
    """Log probability of an arc seen ``arc`` times in a state seen ``state`` times; ``failure`` is what the next gives."""
    with np.errstate(divide="ignore"):
        return np.logaddexp(np.log(arc), np.log(prior) + failure) - np.log(state + prior)


def pack(arrays: list[np.ndarray]) -> bytes:
    """Whole numbers of 64 bits as bytes, all first bytes before all second ones, so that small numbers take little room."""
    planes = [x.astype(np.uint64).view(np.uint8).reshape(-1, 8).T.tobytes() for x in arrays]
    sizes = np.array([len(arrays), *map(len, arrays)], np.int64).tobytes()
    return sizes + zstandard.ZstdCompressor(level=1).compress(b"".join(planes))


def unpack(data: bytes) -> list[np.ndarray]:
    n = int(np.frombuffer(data, np.int64, 1)[0])
    sizes = np.frombuffer(data, np.int64, n, 8)
    flat = np.frombuffer(zstandard.ZstdDecompressor().decompress(data[8 * (n + 1) :]) if sizes.any() else b"", np.uint8)
    cuts = 8 * np.append(0, np.cumsum(sizes))
    return [np.ascontiguousarray(flat[a:b].reshape(8, -1).T).view(np.uint64).ravel() for a, b in zip(cuts, cuts[1:])]


@dataclass
class Grams:
    """The distinct n-grams of one length (or those of symbols, of all lengths) in a part of the corpus."""

    keys: np.ndarray
    place: np.ndarray  # of each occurrence among the keys
    first: np.ndarray  # an occurrence of each key

    @staticmethod
    def of(keys: np.ndarray, bits: int = 64) -> Grams:
        return Grams(*distinct(keys >> np.uint64(64 - bits)))

    def cuts(self, shards: int, bits: int = 64) -> np.ndarray:
        """Where the keys of each shard begin; shards own ranges of keys."""
        upper = self.keys >> np.uint64(bits - 32)
        return np.searchsorted(upper * np.uint64(shards) >> np.uint64(32), np.arange(shards + 1).astype(np.uint64))


class Part:
    """The tokens of a part of the corpus: the words of each text and an end, with all their n-grams."""

    def __init__(self, table: pa.Table, bits: int):
        pieces, size, rows = [], 0, 0
        for piece in chunks(table.combine_chunks(), "text"):
            words = scan(piece["text"], BLANK_SEPARATED_LOWER)
            ends, count = words.first[1:], words.count + 1
            place = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            pieces.append((
                np.insert(words.hash, ends, _END_KEY), np.repeat(np.arange(len(count)) + rows, count), place,
                np.insert(words.start, ends, 0) + size, np.insert(words.end, ends, 0) + size, words.data))
            size, rows = size + len(words.data), rows + len(count)
        tokens, self.text, self.place, start, end, data = (np.concatenate(x) for x in zip(*pieces))
        self.trained = np.asarray(table["trained"])
        self.grams, run = [Grams.of(tokens)], tokens
        for k in range(1, WORD_ORDER):
            before = np.append(_END_KEY, run[:-1])
            before[self.place == 0] = _END_KEY
            run = mix(before * _STEP + tokens)
            # Only one end stands before a text; longer runs begin after it.
            self.grams.append(Grams.of(run[self.place >= k - 1], bits))
        self._spell(start, end, data, bits)

    def _spell(self, start: np.ndarray, end: np.ndarray, data: np.ndarray, bits: int) -> None:
        """The symbols of each distinct word, and for each the run of symbols that ends with it."""
        start, end = start[self.grams[0].first], end[self.grams[0].first]
        length = end - start + 1
        self.spelled = np.cumsum(length) - length
        within = np.arange(length.sum()) - np.repeat(self.spelled, length)
        symbols = np.full(len(within), _WORD_END, np.uint64)
        inside = within < np.repeat(length - 1, length)
        symbols[inside] = BLANK_SEPARATED_LOWER[data[(np.repeat(start, length) + within)[inside]]]
        codes = symbols.copy()
        for k in range(1, SYMBOL_ORDER):
            codes[k:] |= np.where(within[k:] >= k, symbols[:-k], 0).astype(np.uint64) << np.uint64(8 * k)
        self.runs, self.run, _ = distinct(codes)
        self.grams.append(Grams.of(np.concatenate([self._symbol_keys(self.runs, k + 1) for k in range(SYMBOL_ORDER)]), bits))
        self.bits = [64] + [bits] * (len(self.grams) - 1)

    @staticmethod
    def _symbol_keys(codes: np.ndarray, size: int) -> np.ndarray:
        """Keys of the last ``size`` symbols of runs that have a byte for each symbol."""
        return mix(codes & np.uint64((1 << 8 * size) - 1) | np.uint64(size << 56))

    def counts(self) -> tuple[list[np.ndarray], list[int]]:
        """How often the training texts hold each n-gram; how many tokens, texts and symbols they have."""
        token = self.trained[self.text]
        words = [np.bincount(g.place, token[self.place >= k - 1], len(g.keys)) for k, g in enumerate(self.grams[:-1])]
        runs = np.bincount(self.run, np.repeat(words[0], np.diff(self.spelled, append=len(self.run))), len(self.runs))
        symbols = np.bincount(self.grams[-1].place, np.tile(runs, SYMBOL_ORDER), len(self.grams[-1].keys))
        return [*words, symbols], [int(token.sum()), int(self.trained.sum()), int(runs.sum())]

    def spelling(self, counts: np.ndarray, symbols: int, tokens: int) -> np.ndarray:
        """Log probability of each distinct word under the states of symbols."""
        of_run = counts[self.grams[-1].place].reshape(SYMBOL_ORDER, -1)
        chance = weigh(of_run[0], symbols, SYMBOL_PRIOR, np.full(len(self.runs), -np.log(256)))
        before, known = self.runs >> np.uint64(8), self.grams[-1].keys
        for k in range(1, SYMBOL_ORDER):
            at = np.searchsorted(known, self._symbol_keys(before, k) >> np.uint64(64 - self.bits[-1]))
            # A word's first symbols follow nothing but its beginning, which every token has.
            state = np.where(before & np.uint64((1 << 8 * k) - 1) == 0, tokens, counts[np.minimum(at, len(known) - 1)])
            chance = weigh(of_run[k], state, SYMBOL_PRIOR, chance)
        return np.add.reduceat(chance[self.run], self.spelled)

    def walk(self, counts: list[np.ndarray], tokens: int, texts: int, symbols: int, kinds: int) -> np.ndarray:
        """Log10 probability of each token in the state that the tokens before it lead to."""
        chance = self.spelling(counts[-1], symbols, tokens)
        if tokens:
            with np.errstate(divide="ignore"):
                known = np.log(np.maximum(counts[0] - DISCOUNT, 0))
            chance = np.logaddexp(known, np.log(DISCOUNT * kinds) + chance) - np.log(tokens)
        # From the state of no words upwards: each arc's weight builds on what the failure arc gives.
        out, shorter = chance[self.grams[0].place], counts[0][self.grams[0].place]
        for k, grams in enumerate(self.grams[1:-1], 1):
            own = np.flatnonzero(self.place >= k - 1)
            at = own[grams.first]
            state = np.where(self.place[at] == 0, texts, shorter[at - 1])
            arc = weigh(counts[k], state, WORD_PRIOR, out[at])
            out[own] = arc[grams.place]
            shorter = np.zeros(len(self.text), np.int64)
            shorter[own] = counts[k][grams.place]
        return out / np.log(10)


SCORES = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("trained", T.BooleanType()),
    T.StructField("n_tokens", T.LongType()),
    T.StructField("n_known", T.LongType()),
    T.StructField("train_tokens", T.LongType()),
    T.StructField("base_score", T.DoubleType()),
    T.StructField("score", T.DoubleType()),
])
#: ``sizes``: numbers of tokens, texts and symbols in training, and of known words.
_MESSAGE = T.StructType([
    T.StructField("shard", T.IntegerType()),
    T.StructField("part", T.IntegerType()),
    T.StructField("data", T.BinaryType()),
    T.StructField("sizes", T.ArrayType(T.LongType())),
])


def score_documents(docs: DataFrame, training: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every document with a model trained on those where ``training`` holds.

    Returns, per row of ``docs``: ``doc_id``, ``trained``, ``n_tokens`` (words and one
    end), ``n_known`` (those that occur in training), ``train_tokens``, ``base_score``
    (the baseline's log10 probability) and ``score`` (the automaton's).  A NULL text is
    empty; repeated rows are scored, and count, as often as they occur; without any
    training document the scores are those of evenly likely symbols.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"),
                       F.coalesce(training, F.lit(False)).alias("trained"))
    n = parts.part_count(docs, "text")
    shards = -(-n // 2)
    # Rows that repeat an id, or have none, are dealt apart.
    part = F.pmod(F.xxhash64("doc_id", F.monotonically_increasing_id()), F.lit(n)).cast("int")
    dealt = docs.withColumn("part", part).repartition("part")
    # Longer n-grams are told apart by fewer bits: one in 100,000 or so is taken for another.
    bits = min(64, 41 + n.bit_length())

    def ask(table: pa.Table) -> pa.Table:
        """Each n-gram of the part once, as the distance from the one before, with its count over the part's training texts."""
        own = Part(table, bits)
        counts, sizes = own.counts()
        cuts = [g.cuts(shards, b) for g, b in zip(own.grams, own.bits)]
        rows = []
        for shard in range(shards):
            ranges = [slice(c[shard], c[shard + 1]) for c in cuts]
            steps = [np.diff(g.keys[r], prepend=np.uint64(0)) for g, r in zip(own.grams, ranges)]
            rows.append((shard, parts.part_of(table), pack([*steps, *(c[r] for c, r in zip(counts, ranges))]), sizes))
        return parts.table_of(rows, _MESSAGE)

    def answer(table: pa.Table) -> pa.Table:
        """For each part, the counts over all parts in the order of its n-grams."""
        sent = [unpack(data) for data in table["data"].to_pylist()]
        sections, sums, kinds = len(sent[0]) // 2, [], 0
        for k in range(sections):
            keys = np.concatenate([np.cumsum(x[k], dtype=np.uint64) for x in sent])
            known, place, _ = distinct(keys)
            total = np.bincount(place, np.concatenate([x[sections + k] for x in sent]), len(known))
            kinds = kinds if k else int((total > 0).sum())
            sums.append(np.split(total[place], np.cumsum([len(x[k]) for x in sent])[:-1]))
        sizes = [*np.sum(table["sizes"].to_pylist(), axis=0).tolist(), kinds]
        shard = table["shard"][0].as_py()
        return parts.table_of([
            (shard, part, pack([s[i] for s in sums]), sizes) for i, part in enumerate(table["part"].to_pylist())
        ], _MESSAGE)

    def score(table: pa.Table, answers: pa.Table) -> pa.Table:
        own = Part(table, bits)
        answers = answers.sort_by("shard")
        counts = [np.concatenate(x).astype(np.int64) for x in zip(*map(unpack, answers["data"].to_pylist()))]
        sizes = answers["sizes"].to_pylist()
        (tokens, texts, symbols), kinds = sizes[0][:3], sum(s[3] for s in sizes)
        logs, seen, rows = own.walk(counts, tokens, texts, symbols, kinds), counts[0][own.grams[0].place], table.num_rows
        base = np.log10((seen + 1) / (tokens + kinds + 1))
        return pa.Table.from_arrays([
            table["doc_id"], table["trained"],
            pa.array(np.bincount(own.text, minlength=rows).astype(np.int64)),
            pa.array(np.bincount(own.text, seen > 0, rows).astype(np.int64)),
            pa.array(np.full(rows, tokens, np.int64)),
            pa.array(np.bincount(own.text, base, rows)),
            pa.array(np.bincount(own.text, logs, rows)),
        ], names=SCORES.names)

    answers = dealt.groupBy("part").applyInArrow(ask, _MESSAGE).groupBy("shard").applyInArrow(answer, _MESSAGE)
    return dealt.groupBy("part").cogroup(answers.groupBy("part")).applyInArrow(score, SCORES)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a model that leaves one in seven out of its training."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    held_out = in_part(F.col("doc_id"), 7, 2)
    scored = score_documents(docs, ~held_out)
    return scored.select("doc_id", (~F.col("trained")).alias("held_out"), *scored.columns[2:])

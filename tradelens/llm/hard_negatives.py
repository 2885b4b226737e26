"""Hard negatives for contrastive training, by slot-decomposed selection.

An anchor's positives are the best-scoring rows of its own label.  Each positive asks for
the best rows of other labels whose score lies in a window below its own.  The windows of
one anchor overlap, so they aren't searched one by one: the upper limits of all windows cut
the scores into disjoint slots, and a row falls into one slot at most.  Every task keeps the
best few rows of each slot, which is all that an answer can need; merging the slots from
the highest limit that a positive allows downwards then answers each window.

Anchors and rows are dealt into blocks of bounded size, and each pair of blocks is one task's
work.  Neither the driver nor any task holds all anchors or all rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelens.session import checkpoint_root

#: Rows in a block, for anchors and for the rows that they are compared with.
BLOCK_ROWS = 8192
#: Anchors whose scores are held in memory together.
_AT_ONCE = 128

_FOUND = "anchor long, slot int, id long, score long"


def _finite(vector: Column) -> Column:
    return ~F.exists(vector, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))


def _matrix(table: pa.Table, scale: int) -> np.ndarray:
    flat = table["x"].combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(float)
    return np.floor(scale * flat).reshape(table.num_rows, -1)


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers; as floats where none can exceed their precision."""
    most = max(np.abs(a).max(initial=0), 1) * max(np.abs(b).max(initial=0), 1) * a.shape[1]
    if most < 2**53:
        return (a @ b.T).astype(np.int64)
    return a.astype(np.int64) @ b.astype(np.int64).T


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, highest first; ties go to the smaller id."""
    places = np.arange(len(scores))
    if len(scores) > k:
        places = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
    return places[np.lexsort((ids[places], -scores[places]))[:k]]


def _compare(anchors: DataFrame, rows: DataFrame, scale: int, k: int, same_label: bool) -> DataFrame:
    """The k best rows of each anchor's slots, for each pair of blocks.

    With ``same_label`` there is one slot, for the anchor's own label.  Otherwise ``limits``
    (ascending) are the slots' upper limits, and rows of other labels fall into them.
    """
    blocks = lambda df: max(1, -(-df.count() // BLOCK_ROWS))
    of_anchor, of_row = blocks(anchors), blocks(rows)
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = anchors.withColumn("a", F.pmod(F.xxhash64("id"), F.lit(of_anchor)).cast("int")).withColumn("b", every(of_row))
    # Rows that repeat an id are dealt apart.
    dealt = F.pmod(F.xxhash64("id", F.monotonically_increasing_id()), F.lit(of_row)).cast("int")
    right = rows.withColumn("b", dealt).withColumn("a", every(of_anchor))

    def search(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        out = []
        widths = [np.asarray(t["x"].combine_chunks().value_lengths()) for t in (anchors, rows)]
        for width in np.intersect1d(*widths):
            some, others = (t.filter(pa.array(w == width)) for t, w in zip((anchors, rows), widths))
            vectors, ids, labels = _matrix(others, scale), np.asarray(others["id"]), np.asarray(others["label"])
            for lo in range(0, some.num_rows, _AT_ONCE):
                part = some.slice(lo, _AT_ONCE)
                scores = inner_products(_matrix(part, scale), vectors)
                limits = [None] * part.num_rows if same_label else part["limits"].to_pylist()
                for own, label, score, limit in zip(part["id"].to_pylist(), part["label"].to_pylist(), scores, limits):
                    fits = (labels == label) == same_label
                    slot = np.zeros(len(ids), np.int64) if same_label else np.searchsorted(limit, score)
                    slots = 1 if same_label else len(limit)
                    fits &= (ids != own) & (slot < slots)
                    for s in range(slots):
                        at = np.flatnonzero(fits & (slot == s))
                        at = at[best(score[at], ids[at], k)]
                        out.append((np.full(len(at), own), np.full(len(at), s, np.int32), ids[at], score[at]))
        columns = [np.concatenate(c) for c in zip(*out)] or [np.zeros(0, t) for t in (np.int64, np.int32, np.int64, np.int64)]
        return pa.table(dict(zip(("anchor", "slot", "id", "score"), columns)))

    found = left.groupBy("a", "b").cogroup(right.groupBy("a", "b")).applyInArrow(search, _FOUND)
    order = Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "id")
    return found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k)


def mine_hard_negatives(
    rows: DataFrame,
    anchors: DataFrame,
    positives: int = 5,
    negatives: int = 3,
    low: int = 50,
    high: int = 95,
    scale: int = 256,
    key: str = "vec_id",
    label: str = "label",
    vector: str = "embedding",
) -> DataFrame:
    """The hardest negatives of each anchor and positive: ``anchor_id``, ``positive_id``,
    ``rank``, ``negative_id``, ``positive_score``, ``negative_score``.

    Scores are inner products of the vectors' components as floor(scale * x).  An anchor's
    positives are its ``positives`` best rows of the same label.  Of the rows with another
    label, those whose score is between ``low`` and ``high`` per cent of the positive's are
    its negatives; the ``negatives`` best are returned.  Ties go to the smaller id.

    ``anchors`` has the columns of ``rows``.  Rows without an id, a label or a vector, or with
    a NULL or non-finite component, take no part; nor do vectors whose length differs from
    the anchor's.  A row is never compared with an anchor of its own id.  A repeated row can be
    found as often as it occurs; of anchors that repeat an id, the one with the smallest
    label and vector counts.
    """
    checkpoint_root(rows.sparkSession)
    usable = lambda df: df.select(
        F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"), F.col(vector).alias("x")
    ).where(F.col("id").isNotNull() & F.col("label").isNotNull() & (F.size("x") > 0) & _finite(F.col("x")))
    rows = usable(rows)
    anchors = usable(anchors).groupBy("id").agg(F.min(F.struct("label", "x")).alias("_")).select("id", "_.*")

    liked = _compare(anchors, rows, scale, positives, same_label=True).groupBy("anchor") \
        .agg(F.collect_list(F.struct(F.col("id"), F.col("score"), F.expr(f"floor({high} * score / 100D)").alias("limit"))).alias("liked"))
    liked = anchors.join(liked, anchors["id"] == liked["anchor"]) \
        .withColumn("limits", F.array_sort(F.array_distinct("liked.limit"))).drop("anchor").checkpoint()
    kept = _compare(liked.drop("liked"), rows, scale, negatives, same_label=False)

    # Best first: what a positive may take begins where the scores no longer exceed its limit.
    ranked = kept.groupBy("anchor").agg(
        F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("minus"), "id"))).alias("ranked"))
    pairs = liked.select(F.col("id").alias("anchor"), F.explode("liked").alias("p")).join(ranked, "anchor")
    suffix = F.slice(F.filter("ranked", lambda n: -n["minus"] <= F.col("p.limit")), 1, negatives)
    return pairs.select("anchor", "p", F.posexplode(suffix).alias("at", "n")) \
        .where(-100 * F.col("n.minus") >= low * F.col("p.score")).select(
            F.col("anchor").alias("anchor_id"), F.col("p.id").alias("positive_id"), (F.col("at") + 1).alias("rank"),
            F.col("n.id").alias("negative_id"), F.col("p.score").alias("positive_score"),
            (-F.col("n.minus")).alias("negative_score"))

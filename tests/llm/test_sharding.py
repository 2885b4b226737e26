import zlib
from collections import Counter, defaultdict

from corpus import documents, odd_texts, prose
from tradelens.llm.sharding import balanced_shards


def _check(texts, rows, shards):
    """Every row once, with its size and checksum; equal counts; slots without gaps."""
    wanted = Counter((i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in texts)
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in rows) == wanted
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    sizes = [len(slots[s]) for s in range(shards)]
    assert sum(sizes) == len(rows) and max(sizes) - min(sizes) <= 1


def test_shards_are_even_and_keep_linked_documents_together(spark):
    groups = [[f"{prose(i, 8)}\n{prose(1000 + i, 12)}\nown {i} {k}" for k in range(4)] for i in range(40)]
    copies = [[prose(2000 + i, 9)] * 3 for i in range(20)]
    texts = [t for g in groups + copies for t in g] + [prose(3000 + i, 20) for i in range(300)] + odd_texts()
    rows = balanced_shards(documents(spark, texts).repartition(5), 4).collect()
    _check(list(enumerate(texts)), rows, 4)
    shard = {r.doc_id: r.shard for r in rows}
    linked = {r.doc_id for r in rows if r.linked}
    assert linked >= set(range(220)) and not linked & set(range(220, 520))
    together = sum(len({shard[4 * g + k] for k in range(4)}) == 1 for g in range(40))
    assert together >= 36
    assert all(len({shard[160 + 3 * g + k] for k in range(3)}) == 1 for g in range(20))


def test_a_text_that_fills_several_shards(spark):
    texts = [(None if i % 9 == 0 else i % 50, "same text in most rows" if i % 4 else prose(i, 12)) for i in range(800)]
    texts += [(1, None)] * 5
    rows = balanced_shards(spark.createDataFrame(texts, "doc_id long, text string"), 8).collect()
    _check(texts, rows, 8)
    common = Counter(r.shard for r in rows if r.size == 23)
    assert max(common.values()) >= 95  # some shards hold nothing else


def test_fewer_rows_than_shards(spark):
    docs = documents(spark, ["a", "a", None])
    _check([(0, "a"), (1, "a"), (2, None)], balanced_shards(docs, 16).collect(), 16)
    assert balanced_shards(docs.limit(0), 16).collect() == []

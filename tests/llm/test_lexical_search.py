import math
import re
from collections import Counter

import numpy as np
import pytest

from corpus import documents, odd_texts, prose
from tradelens.llm import lexical_search
from tradelens.llm.lexical_search import best_documents

TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in TERM.findall(text or "")]


def _brute_force(texts, items, k=10):
    docs = [(i, Counter(_terms(t))) for i, t in texts]
    docs = [(i, c, sum(c.values())) for i, c in docs if c]
    n_docs, length = len(docs), sum(n for *_, n in docs)
    df = Counter(t for _, c, _ in docs for t in c)
    wanted = {}
    for item, text in items:
        wanted.setdefault(item, set()).update(_terms(text))
    out = []
    for item, terms in wanted.items():
        scored = []
        for i, c, n in docs:
            m = 10 + 90 * n * n_docs // length
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in terms if t in c)
            scored += [(-score, i)] if score else []
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("block_bytes", [1 << 20, 300])
def test_search_equals_brute_force(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", block_bytes)
    texts = odd_texts() + [prose(i, 15 + i % 40) for i in range(200)] + [prose(7, 22)] * 70 + ["rare word2vec", "RARE, rare!"]
    items = [(1, prose(3, 6)), (2, "Rare words"), (3, None), (4, ""), (5, "nothing-known qqq"), (6, prose(7, 22)), (2, "two"), (7, texts[6])]
    docs = documents(spark, texts).repartition(3)
    wanted = _brute_force(list(enumerate(texts)), items)
    found = best_documents(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert len(wanted) > 30 and sorted(map(tuple, found.collect())) == wanted


def test_documents_without_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a b"), (5, "a b"), (5, "a b"), (6, "c")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert [(r.rank, r.doc_id) for r in best_documents(docs, items).orderBy("rank").collect()] == [(1, 5), (2, 5), (3, None)]
    assert best_documents(docs.limit(0), items).collect() == []
    assert best_documents(docs, items.limit(0)).collect() == []


def test_subtrees_are_left_out():
    """A document that holds everything asked for spares the others a visit; the best ones are found all the same."""
    n = 4000
    rng = np.random.default_rng(1)
    rows = [np.unique(rng.integers(0, 60, 5)) for _ in range(n)]
    rows[77] = np.arange(50, 60)
    begin = np.append(0, np.cumsum([len(r) for r in rows]))
    term = np.concatenate(rows).astype(np.int64)
    tree = lexical_search.DocumentTree(np.arange(n), lexical_search.Vectors(begin, term, np.ones(len(term), np.int64), np.full(n, 100)))
    weight = np.zeros(60, np.int64)
    weight[50:] = 1000
    seen, rows_of = [], tree.docs.rows
    tree.docs.rows = lambda lo, hi: seen.append(hi - lo) or rows_of(lo, hi)
    scores, ids = tree.search(weight, 1, (np.zeros(0, np.int64), np.zeros(0, np.int64)))
    assert ids.tolist() == [77] and sum(seen) < n / 2
    scores, ids = tree.search(weight, 40, (np.zeros(0, np.int64), np.zeros(0, np.int64)))
    held = sorted((-int((r >= 50).sum()), i) for i, r in enumerate(rows))[:40]
    assert ids.tolist() == [i for _, i in held]

import os
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from corpus import documents, odd_texts, prose
from tradelens.llm import decontamination
from tradelens.llm.packing import CUT_PENALTY, Encoder, choose_ends, pack_documents
from tradelens.llm.vector_search import top_matches

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _benchmark():
    base = prose(1, 120)
    return [(10, base[:200]), (2, "two, WORDS!"), (3, None), (4, ""), (5, prose(77, 30)), (10, base[:200])]


def _matches(texts, items):
    out = []
    for i, text in enumerate(texts):
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        hit, ids = set(), set()
        for item, item_text in items:
            query = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), item_text or ""))
            for q in range(max(1, len(query) - 9) if query else 0):
                window = query[q : q + 10]
                for s in range(len(words) - len(window) + 1):
                    if words[s : s + len(window)] == window:
                        hit.update(range(s, s + len(window)))
                        ids.add(item)
        out.append((i, len(words), sorted(hit), sorted(ids)))
    return out


@pytest.mark.parametrize("block_bytes", [1 << 20, 60])
def test_decontamination_matches_brute_force(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
    benchmark = spark.createDataFrame(_benchmark(), "item_id long, text string")
    found = decontamination.with_benchmark_matches(documents(spark), benchmark)
    got = [(r.doc_id, r.n_words, r.hit_words, r.exact_items) for r in found.orderBy("doc_id").collect()]
    assert got == _matches(odd_texts(), _benchmark())
    assert found.columns[:6] == documents(spark).columns
    clean = decontamination.remove_contaminated(documents(spark), benchmark)
    assert sorted(r.doc_id for r in clean.collect()) == [i for i, _, hit, _ in got if not hit]


def test_near_match_survives_an_inserted_word(spark):
    item = prose(77, 10)
    words = item.split()
    texts = [" ".join([*words[:5], "added", *words[5:]]), prose(78, 30)]
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    found = decontamination.with_benchmark_matches(documents(spark, texts), benchmark).orderBy("doc_id").collect()
    assert [(r.exact_items, r.near_items) for r in found] == [([], [1]), ([], [])]


def test_packing_is_an_exact_round_trip(spark, tokenizer_path):
    docs = documents(spark)
    pieces = pack_documents(docs, tokenizer_path).orderBy("doc_id", "start").collect()
    encoder, tokens = Encoder(tokenizer_path), {}
    for p in pieces:
        ids = np.frombuffer(p.ids, "<u4")
        assert len(ids) == p.length and p.start == len(tokens.setdefault(p.doc_id, []))
        tokens[p.doc_id].extend(ids.tolist())
    for i, text in enumerate(odd_texts()):
        assert tokens[i] == encoder.exact.encode(text or "", add_special_tokens=False).ids + [0]
    sequences = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == sequences.get(p.sequence_id, 0)
        sequences[p.sequence_id] = p.offset + p.length
    assert max(sequences.values()) <= 1024
    padding = sum(1024 - n for n in sequences.values() if n & (n - 1))
    assert padding < 0.03 * sum(sequences.values())
    assert pack_documents(docs.limit(0), tokenizer_path).collect() == []


@settings(max_examples=150, deadline=None)
@given(st.text(alphabet=st.one_of(st.characters(exclude_categories=["Cs"]), st.sampled_from("aé '\n1²½_.  ")), max_size=30))
def test_both_tokenizers_agree(text):
    encoder = test_both_tokenizers_agree.__dict__.setdefault(
        "encoder", Encoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")))
    assert encoder.encode(text).tolist() == encoder.exact.encode(text, add_special_tokens=False).ids


def test_special_token_in_a_text(tokenizer_path):
    assert 50256 in Encoder(tokenizer_path).encode("a <|endoftext|> b").tolist()


def test_top_matches_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = [(i, [float(x) for x in rng.normal(0, 0.3, 12)]) for i in range(300)]
    vectors += [(300, vectors[7][1]), (301, None), (302, [None] * 12), (303, [float("nan")] * 12), (304, [0.0] * 12), (None, [1.0] * 12)]
    frame = spark.createDataFrame(vectors, "vec_id long, embedding array<double>").repartition(3)
    good = {i: np.floor(1024 * np.array(x)).astype(int) for i, x in vectors if i is not None and i not in (301, 302, 303)}
    wanted = set()
    for q in (7, 100, 304):
        ranked = sorted((-int(good[q] @ x), i) for i, x in good.items() if i != q)[:10]
        wanted |= {(q, rank, i, -score) for rank, (score, i) in enumerate(ranked, 1)}
    queries = frame.where("vec_id in (7, 100, 303, 304)")
    assert {tuple(r) for r in top_matches(frame, queries).collect()} == wanted
    assert top_matches(frame.limit(0), queries).collect() == []
    assert top_matches(frame, queries.limit(0)).collect() == []


def test_repeated_rows_in_a_search(spark):
    rows = [(7, [1.0, 1.0])] * 5 + [(i, [i / 100, 0.5]) for i in range(20, 60)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>").coalesce(1)
    found = top_matches(frame, frame.where("vec_id in (7, 20)"), k=6).orderBy("query_id", "rank").collect()
    assert [r.vec_id for r in found] == [59, 58, 57, 56, 55, 54] + [7] * 5 + [59]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(1, 60), min_size=1, max_size=40), st.sampled_from([7, 16, 25]))
def test_sequences_end_where_an_exhaustive_search_ends_them(steps, length):
    ends = np.cumsum(steps)
    all_ends = [0, *ends.tolist()]
    least = [0]
    for j in range(1, len(all_ends)):
        spans = [-(-(all_ends[j] - e) // length) for e in all_ends[:j]]
        least.append(min(least[i] + n * length - (all_ends[j] - all_ends[i]) + (n - 1) * CUT_PENALTY for i, n in enumerate(spans)))
    chosen = [0, *choose_ends(ends, length)]
    sizes = np.diff(chosen)
    assert chosen[-1] == all_ends[-1] and sizes.min() > 0 and sizes.max() <= length
    assert (length - sizes).sum() + CUT_PENALTY * sum(c not in all_ends for c in chosen) <= least[-1]

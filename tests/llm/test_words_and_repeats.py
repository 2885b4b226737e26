import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from corpus import blank_words, documents, odd_texts, prose
from tradelens.llm import near_duplicates, parts, repeated_passages
from tradelens.llm.near_duplicates import link_groups, near_duplicate_groups, shingle_sets
from tradelens.llm.components import connected_components
from tradelens.llm.words import BLANK_SEPARATED, BLANK_SEPARATED_LOWER, scan


@settings(max_examples=60, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet="aB \n\x00é ", max_size=12)), max_size=6))
def test_scan_finds_the_same_words(texts):
    words = scan(pa.array(texts, pa.string()), BLANK_SEPARATED)
    found = [words.data[a:b].tobytes().decode() for a, b in zip(words.start, words.end)]
    assert [found[a:b] for a, b in zip(words.first, words.first[1:])] == [blank_words(t) for t in texts]
    assert len(set(words.hash.tolist())) == len(set(found))


def _without_repeats(texts, window=13):
    first, split, out = {}, [blank_words(t) for t in texts], []
    for i, words in enumerate(split):
        for s in range(len(words) - window + 1):
            first.setdefault(tuple(words[s : s + window]), i)
    for i, words in enumerate(split):
        gone = {k for s in range(len(words) - window + 1) if first[tuple(words[s : s + window])] < i for k in range(s, s + window)}
        out.append((i, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    return out


def test_repeats_match_brute_force_over_many_parts(spark, monkeypatch):
    texts = odd_texts()
    got = repeated_passages.remove_repeats(documents(spark, texts))
    assert sorted(map(tuple, got.collect())) == _without_repeats(texts)
    monkeypatch.setattr(parts, "PART_BYTES", 20_000)
    texts += [prose(9, 50) + " " + prose(i, 60) for i in range(20, 40)]
    got = repeated_passages.remove_repeats(documents(spark, texts))
    assert sorted(map(tuple, got.collect())) == _without_repeats(texts)


def test_repeats_of_no_rows_and_of_equal_ids(spark):
    docs = documents(spark)
    assert repeated_passages.remove_repeats(docs.limit(0)).collect() == []
    twice = docs.where("doc_id = 13").unionByName(docs.where("doc_id = 13"))
    assert [r.n_removed for r in repeated_passages.remove_repeats(twice).collect()] == [0, 0]


def _groups(texts):
    sets = []
    for t in texts:
        w = blank_words(t, lower=True)
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    root = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                x, y = sorted((root[i], root[j]))
                root = [x if r == y else r for r in root]
    return [(i, len(s), root[i]) for i, s in enumerate(sets)]


def _crowd():
    """Near copies of one text: each has its own small changes, some drift further away."""
    base = prose(50, 150).split()
    for k in range(40):
        words = list(base)
        for c in range(k % 5):
            words[(17 * k + 31 * c) % 150] = f"w{k}x{c}"
        yield " ".join(words)


def test_near_duplicates_match_brute_force(spark):
    texts = odd_texts() + list(_crowd())
    assert sorted(map(tuple, near_duplicate_groups(documents(spark, texts)).collect())) == _groups(texts)
    assert near_duplicate_groups(documents(spark, texts).limit(0)).collect() == []


def test_groups_compared_in_blocks_lose_no_link(spark):
    texts = list(_crowd())
    sets = shingle_sets(scan(pa.array(texts), BLANK_SEPARATED_LOWER))
    rows = [(i, 0, len(s), s.tobytes()) for i, s in enumerate(sets)]
    frame = spark.createDataFrame(rows, "doc_id long, group long, n_shingles long, shared binary")
    found = {r.node: r.component for r in connected_components(link_groups(frame, block_shingles=900)).collect()}
    assert [found.get(i, i) for i in range(len(texts))] == [root for _, _, root in _groups(texts)]


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (7, 7)], "a long, b long")
    found = {r.node: r.component for r in connected_components(edges).collect()}
    assert found == {**{i: 0 for i in range(61)}, 100: 100, 101: 100}


def test_links_come_from_the_signature_tree(monkeypatch):
    rng = np.random.default_rng(2)
    groups = [rng.integers(0, 2**63, 200).astype(np.uint64) for _ in range(60)]
    sets = [np.unique(np.concatenate([rng.permutation(g)[:190], rng.integers(0, 2**63, 5).astype(np.uint64)])) for g in groups for _ in range(30)]
    order = rng.permutation(len(sets))
    sets, group = [sets[i] for i in order], order // 30
    checked = []
    plain = np.intersect1d
    monkeypatch.setattr(np, "intersect1d", lambda *a, **k: checked.append(1) or plain(*a, **k))
    root = near_duplicates.link_sets(np.array([len(s) for s in sets]), sets)
    assert len(set(root)) == 60 == len(set(zip(root, group)))
    assert len(checked) < 3 * len(sets)  # of 1.6 million pairs
    monkeypatch.setattr(near_duplicates.SignatureTree, "pairs", lambda *_: iter(()))
    assert len(set(near_duplicates.link_sets(np.array([len(s) for s in sets]), sets))) == len(sets)

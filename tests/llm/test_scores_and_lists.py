import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from corpus import blank_words, documents, odd_texts, prose
from tradelens.llm.language_model import score_documents
from tradelens.llm.personal_data import find_spans, mask_personal_data, with_personal_data
from tradelens.llm.toxicity import with_toxicity
from tradelens.llm.url_lists import match_lists


def test_language_model_baseline_and_gain(spark):
    texts = odd_texts() + [prose(i, 80) for i in range(100, 140)]
    got = {r.doc_id: r for r in score_documents(documents(spark, texts), F.col("doc_id") % 4 != 0).collect()}
    tokens = [[*blank_words(t, lower=True), "\n"] for t in texts]
    counts = Counter(w for i, t in enumerate(tokens) if i % 4 for w in t)
    total = sum(counts.values())
    for i, words in enumerate(tokens):
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words)
        row = got[i]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(words), sum(counts[w] > 0 for w in words), total)
        assert math.isclose(row.base_score, base, rel_tol=1e-9) and row.score <= 0
    held_out = [r for i, r in got.items() if i % 4 == 0 and i > 16]
    shuffled = ["".join(random.Random(i).sample(texts[i], len(texts[i]))) for i in range(16, 24)]
    noise = score_documents(documents(spark, texts[:16] + shuffled), F.col("doc_id") < 16).where("doc_id >= 16").collect()
    assert sum(r.score for r in held_out) / sum(r.n_tokens for r in held_out) > sum(r.score for r in noise) / sum(r.n_tokens for r in noise)


def test_language_model_without_rows_or_training(spark):
    docs = documents(spark)
    assert score_documents(docs.limit(0), F.lit(True)).collect() == []
    assert all(r.n_known == 0 and r.score < 0 for r in score_documents(docs, F.lit(False)).collect())


def test_language_model_knows_the_order_of_words(spark):
    phrases = [prose(i, 12).split() for i in range(40)]
    texts = [" ".join(p) for p in phrases for _ in range(60)]
    mixed = [" ".join(random.Random(i).sample(p, len(p))) for i, p in enumerate(phrases)]
    docs = documents(spark, texts + [" ".join(p) for p in phrases] + mixed)
    got = [r.score for r in score_documents(docs, F.col("doc_id") < len(texts)).orderBy("doc_id").collect()[len(texts) :]]
    assert all(ordered > other + 1 for ordered, other in zip(got[:40], got[40:]))


def test_toxicity_on_held_out_documents(spark):
    # Made-up insults mark the toxic documents.
    def text(i):
        words = prose(300 + i, 180).split()
        words = ["".join(words[k : k + 3]) for k in range(0, 180, 3)]
        if i % 3 == 0:
            for k in (5, 25, 45):
                words[k] = ["blockhead", "numbskull", "dunderpate"][(i + k) % 3]
        return " ".join(words)

    texts = [text(i) for i in range(150)] + [None, ""]
    docs = documents(spark, texts)
    labelled = docs.where("doc_id < 100").select("text", (F.col("doc_id") % 3 == 0).cast("int").alias("toxic"))
    scores = {r.doc_id: r.toxicity for r in with_toxicity(docs, labelled).collect()}
    right = sum((scores[i] >= 0.3) == (i % 3 == 0) for i in range(100, 150))
    assert right >= 46 and all(0 <= s <= 1 for s in scores.values()) and scores[150] == scores[151] < 0.3
    assert {r.toxicity for r in with_toxicity(docs, labelled.limit(0)).collect()} == {0.0}


def test_personal_data_kinds():
    # All of these are made up; the card and IBAN are well-known test numbers.
    text = ("Mail é jo.doe+x@mail.example.org, host 10.0.0.255 not 10.0.0.256, card 4111 1111 1111 1111 "
            "not 4111111111111112, +49 (30) 1234-5678, IBAN DE89 3704 0044 0532 0130 00, call 030 1234567, amex 378282246310005")
    spans = find_spans(text)
    assert [(s["kind"], text[s["start"] : s["end"]]) for s in spans] == [
        ("email", "jo.doe+x@mail.example.org"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"),
        ("phone", "+49 (30) 1234-5678"), ("iban", "DE89 3704 0044 0532 0130 00"),
        ("short_card", "378282246310005"), ("local_phone", "030 1234567")]
    assert find_spans("number 030 1234567") == [] == find_spans(None)
    assert find_spans("1" * 200_000 + "@" * 20_000 + "a" * 200_000) == []


def test_ibans_before_capitals_and_numbers():
    # Well-known test numbers in made-up sentences.
    gb, de = "GB82 WEST 1234 5698 7654 32", "DE89 3704 0044 0532 0130 00"
    for text, ibans in (
        (f"IBAN {gb} BIC DEUTDEFF", [gb]), (f"{de} 2024", [de]), (f"{de} {gb} EUR", [de, gb]), (f"NR12 {de} A", [de]),
        (f"{de}7 2024", []),
    ):
        assert [text[s["start"] : s["end"]] for s in find_spans(text) if s["kind"] == "iban"] == ibans


def test_personal_data_columns(spark):
    docs = documents(spark, ["write a@b.example", None, "plain"]).withColumn("personal_data", F.lit(1))
    found = with_personal_data(docs).orderBy("doc_id").collect()
    assert [len(r.personal_data) for r in found] == [1, 0, 0]
    masked = mask_personal_data(docs)
    assert masked.columns == docs.columns
    assert [r.text for r in masked.orderBy("doc_id").collect()] == ["write <email>", None, "plain"]


def test_lists_as_of_the_fetch_time(spark):
    changes = spark.createDataFrame([
        ("spam", "Bad.example", "add", "2025-01-10"), ("spam", "bad.example", "remove", "2025-02-10"),
        ("spam", "bad.example", "add", "2025-03-10"), ("spam", "bad.example", "add", "2025-03-11"),
        ("adult", "shop.example/x", "add", "2025-01-01"), ("adult", None, "add", "2025-01-01"),
    ], "list string, entry string, action string, day string").withColumn("changed_at", F.to_timestamp("day"))
    captures = spark.createDataFrame([
        (1, "https://www.bad.example/a", "2025-01-10"), (2, "https://www.bad.example/a", "2025-02-10"),
        (3, "http://bad.example", "2025-04-01"), (4, "http://notbad.example", "2025-04-01"),
        (5, "http://shop.example/x/y?q=1", "2025-04-01"), (6, "http://shop.example/xy", "2025-04-01"),
        (7, None, "2025-04-01"), (8, "not a url", "2025-04-01"), (9, "http://bad.example", None),
        (1, "https://www.bad.example/a", "2025-01-10"),
    ], "page_id long, url string, day string").withColumn("fetched_at", F.to_timestamp("day"))
    found = {r.page_id: r.lists for r in match_lists(captures, changes).collect()}
    assert found == {1: ["spam"], 2: [], 3: ["spam"], 4: [], 5: ["adult"], 6: [], 7: [], 8: [], 9: []}
    assert match_lists(captures.limit(0), changes).collect() == []
    assert not any(r.blocked for r in match_lists(captures, changes.limit(0)).collect())


def _plain_model(trained, n_words=3, n_symbols=5, prior=300.0, symbol_prior=20.0, discount=0.75):
    """Probability of a word after others, from plain dictionaries of counts."""
    arcs, states, runs, begun = Counter(), Counter(), Counter(), Counter()
    for words in trained:
        for i, w in enumerate(words):
            for k in range(n_words):
                if k < 2 or i >= k - 1:
                    before = tuple(["\n", *words][max(i + 1 - k, 0) : i + 1]) if k else ()
                    arcs[before, w] += 1
                    states[before] += 1
            spelled = w.encode().strip(b"\n") + b"\n"
            for j, c in enumerate(spelled):
                for k in range(n_symbols):
                    run = spelled[max(j - k, 0) : j] if k <= j else spelled[:j] + b"^"
                    runs[k, run, c] += 1
                    begun[k, run] += 1

    def chance(before, w):
        p = 1.0
        spelled = w.encode().strip(b"\n") + b"\n"
        for j, c in enumerate(spelled):
            q = 1 / 256
            for k in range(n_symbols):
                run = spelled[max(j - k, 0) : j] if k <= j else spelled[:j] + b"^"
                q = (runs[k, run, c] + symbol_prior * q) / (begun[k, run] + symbol_prior)
            p *= q
        total, kinds = states[()], sum(1 for b, _ in arcs if b == ())
        p = (max(arcs[(), w] - discount, 0) + discount * kinds * p) / total
        for k in range(1, min(len(before), n_words - 1) + 1):
            own = tuple(before[-k:])
            p = (arcs[own, w] + prior * p) / (states[own] + prior)
        return p

    return chance, {w for b, w in arcs if b == ()}


def test_language_model_equals_a_plain_one(spark):
    texts = [prose(i, 30) for i in range(30)] + [prose(3, 12), "new words here", "", None, "kan"]
    tokens = [[*blank_words(t, lower=True), "\n"] for t in texts]
    chance, known = _plain_model(tokens[:30])
    for r in score_documents(documents(spark, texts), F.col("doc_id") < 30).collect():
        words = tokens[r.doc_id]
        logs = [math.log10(chance(["\n", *words][: i + 1], w)) for i, w in enumerate(words)]
        assert math.isclose(r.score, sum(logs), rel_tol=1e-6), (r.doc_id, r.score, sum(logs))
    for before in (["\n"], ["\n", tokens[0][0]], tokens[0][3:5]):
        assert 0.5 < sum(chance(before, w) for w in known) < 1  # the rest is for unseen words

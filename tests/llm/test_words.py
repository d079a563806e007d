"""Ranked search and phrase mining against plain versions of both. All texts are made up for the tests."""

import math
import random
import re
from collections import Counter

import pytest

from landfall.llm import phrases
from landfall.llm.phrases import PhraseTrie, collocations
from landfall.llm.ranked_search import rank_documents

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
WORDS = ["the", "The", "Ünder", "red", "x1", "fox", "a-b", "É", "é", "\x1f", "漢字", "of", "rare", "İ"]


def made_up_text(rng, longest=60):
    return "".join(rng.choice(WORDS[: rng.randrange(2, len(WORDS) + 1)]) + rng.choice([" ", " ", " ", "  ", ". ", "\t", "\n", ", "]) for _ in range(rng.randrange(longest)))


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def plain_search(docs, items, k):
    counted = [(i, Counter(terms(t))) for i, t in docs]
    counted = [(i, c, c.total()) for i, c in counted if c]
    n_docs, all_terms = len(counted), sum(n for *_, n in counted)
    holding = Counter(t for _, c, _ in counted for t in c)
    asked = {}
    for item_id, text in items:
        asked.setdefault(item_id, set()).update(terms(text))
    rows = set()
    for item_id, wanted in asked.items():
        hits = []
        for doc_id, counts, n in counted:
            m = 10 + 90 * n * n_docs // all_terms
            weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1))) for t in wanted & set(counts)}
            score = sum(w * (10**9 * counts[t] // (1000 * counts[t] + 8 * m)) for t, w in weight.items())
            if score > 0:
                hits.append((-score, doc_id is not None, doc_id or 0))
        rows |= {(item_id, rank, doc_id if known else None, -s) for rank, (s, known, doc_id) in enumerate(sorted(hits)[:k], 1)}
    return rows


def test_search_equals_scoring_every_document(spark):
    rng = random.Random(7)
    docs = [(i if i else None, made_up_text(rng)) for i in range(1500)] + [(7, None), (8, ""), (9, "the red fox"), (9, "the red fox"), (5000, "rare " * 3000)]
    items = [(i, made_up_text(rng, 12)) for i in range(40)] + [(3, "fox"), (None, "rare fox"), (90, None), (91, "absent"), (92, "The the")]
    found = rank_documents(
        spark.createDataFrame([(t, i, "x") for i, t in docs], "text string, doc_id long, terms string").repartition(3),
        spark.createDataFrame(items, "item_id long, text string"),
    )
    assert {tuple(r) for r in found.collect()} == plain_search(docs, items, 10)


def test_search_without_rows(spark):
    docs, none = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), "item_id long, text string"
    assert rank_documents(docs, spark.createDataFrame([], none)).collect() == []
    assert rank_documents(docs.limit(0), spark.createDataFrame([(1, "a")], none)).collect() == []


def plain_collocations(docs, least, best):
    counts, n = {}, Counter()
    for lang, text in docs:
        found = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang or "und"] += len(words)
            found.update(tuple(words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    rows = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        scored = []
        for p, a in candidates.items():
            if len(p) == 2 and any(p in (q[:2], q[1:]) and 100 * b >= 50 * a for q, b in candidates.items() if len(q) == 3):
                continue
            score, k = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        rows += [(lang, r, p.decode(), -a, left, right, n[lang], -s) for r, (s, a, p, left, right) in enumerate(sorted(scored)[:best], 1)]
    return rows


def test_phrases_equal_plain_counting(spark):
    rng = random.Random(8)
    docs = [(rng.choice(["en", "fr", None, "und", "de"]), made_up_text(rng)) for _ in range(600)]
    docs += [("en", None), ("en", ""), ("xx", None), ("en", "New York City. " * 500), ("en", "of of of of"), *[("zz", "big red fox")] * 12]
    frame = spark.createDataFrame([(t, lang, 1) for lang, t in docs], "text string, lang string, count int").repartition(3)
    expected = plain_collocations(docs, 10, 150)
    assert sorted(tuple(r) for r in collocations(frame, best=150).collect()) == sorted(expected)
    assert collocations(frame.limit(0)).collect() == []


def test_scores_beyond_64_bits_are_exact(spark, monkeypatch):
    counts = [("en", "", 10**13), ("en", "a", 3 * 10**12 + 1), ("en", "b", 2 * 10**12 + 7), ("en", "a b", 10**12 + 3)]
    monkeypatch.setattr(phrases, "count_runs", lambda docs, size, frequent: spark.createDataFrame(
        [c for c in counts if c[1].count(" ") == size - 1], phrases.COUNTED))
    (row,) = collocations(spark.createDataFrame([("x", "en")], "text string, lang string")).collect()
    assert row.score == 10**6 * counts[3][2] ** 2 // (counts[1][2] * counts[2][2])


@pytest.mark.parametrize("words", [(50_000, 50_000), (3, 1_000_000)])
def test_trie_bursts_and_spills_without_loss(monkeypatch, words):
    monkeypatch.setattr(phrases, "BURST", 500)
    import numpy as np

    rng, trie, expected, found = np.random.default_rng(1), PhraseTrie(), Counter(), Counter()
    for _ in range(20):
        keys = rng.integers(0, words[0], 3000) << 21 | rng.integers(0, words[1], 3000) // 100
        trie.add(keys)
        expected.update(keys.tolist())
        for taken in trie.take(20_000):
            found.update(dict(zip(*(t.tolist() for t in taken), strict=True)))
    assert len(trie.tables) > 10
    for taken in trie.take(0):
        found.update(dict(zip(*(t.tolist() for t in taken), strict=True)))
    assert found == expected

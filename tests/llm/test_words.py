"""Collocations, spelling variants and toxicity against brute-force versions.
All texts are made up for the tests."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from layerhouse.llm import collocations, spelling, toxicity
from tests.llm.conftest import documents

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def best_collocations(rows, least, best):
    counts, words, out = defaultdict(Counter), Counter(), []
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            w = re.findall("[^\x20\x09]+", piece)
            words[lang or "und"] += len(w)
            counts[lang or "und"].update(tuple(w[i:i + k]) for k in (1, 2, 3) for i in range(len(w) - k + 1))
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {q for p, a in found.items() if len(p) == 3 for q in (p[:2], p[1:]) if 100 * a >= 50 * found[q]}
        ranked = []
        for p, a in found.items():
            if p not in inside:
                score, k = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, p.decode(), -a, l, r, words[lang], -score)
                for i, (score, a, p, l, r) in enumerate(sorted(ranked)[:best], 1)]
    return sorted(out)


@pytest.mark.parametrize("group_suffixes", [1_000_000, 400])
def test_collocations(spark, odd_texts, group_suffixes):
    """In small groups, frequent words are split by the words after them."""
    rng = np.random.default_rng(4)
    kinds = ["the", "The", "of", "big,", "é", "a.b", "c\n", "\t", " ", "dog", "cat;", "runs"]
    texts = odd_texts + [" ".join(kinds[k] for k in rng.zipf(1.5, 60) % len(kinds)) for _ in range(60)]
    docs = documents(spark, texts)
    got = collocations.collocations(docs, least=4, best=40, group_suffixes=group_suffixes)
    want = best_collocations([(r["lang"], r["text"]) for r in docs.collect()], 4, 40)
    assert len(want) > 60 and sorted(map(tuple, got.collect())) == want


def test_words_that_share_a_hash_are_noticed():
    partition = collocations.Partition(1, (np.empty(0, np.uint64),) * 2, 0)
    suffix, hashes, en = np.array([[5, 0, 0]], np.uint64), np.array([5], np.uint64), np.array(["en"], object)
    for words in ("aa", "ab"):
        sent = [collocations._sent(suffix, (hashes, en, np.array([w], object)), partition) for w in words]
        assert set(collocations._subtrees(sent, partition, 1)["clash"].to_pylist()) == {words == "ab"}


def near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


@pytest.mark.parametrize("cell_words", [30_000, 12])
def test_spelling_variants(spark, odd_texts, cell_words):
    """In small cells, most words search several cells."""
    rng = np.random.default_rng(6)
    words = ["".join(rng.choice(list("abcé"), rng.integers(3, 7))) for _ in range(150)]
    texts = odd_texts + [" ".join([w.upper() if i % 7 == 0 else w] * int(n)) + "-x"
                         for i, (w, n) in enumerate(zip(words, rng.zipf(1.3, 150).clip(1, 300)))]
    got = {r["word"]: r for r in spelling.spelling_variants(
        documents(spark, texts), shortest=4, least=2, times=3, cell_words=cell_words).collect()}
    n = Counter(w.translate(LOWER) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    n = {w: k for w, k in n.items() if len(w) >= 4 and k >= 2}
    assert got.keys() == n.keys()
    forms = {}
    for w in n:
        around = [v for v in n if near(v, w)]
        best = min(around, key=lambda v: (-n[v], v), default=None)
        forms[w] = best if best and n[best] >= 3 * n[w] else None
        assert (got[w]["n"], got[w]["n_near"], got[w]["form"]) == (n[w], len(around), forms[w])
        assert got[w]["form_n"] == (n[best] if forms[w] else None)
    for w in n:
        root = w
        while forms[root]:
            root = forms[root]
        assert got[w]["root"] == root
    assert any(forms.values())


def test_nearest_examples_are_exact():
    rng = np.random.default_rng(8)
    rows = np.where(rng.random((700, 40)) < 0.1, rng.random((700, 40)), 0)
    rows = rows[rows.any(axis=1)]
    sparse = [(np.flatnonzero(r), r[r > 0]) for r in rows]
    index = toxicity.BlockMaxIndex(sparse, 40)
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    for terms, weights in sparse[:200]:
        query = np.zeros(40)
        query[terms] = weights / np.linalg.norm(weights)
        want = np.sort(unit @ query)[::-1][:9]
        found, cosines = index.nearest(terms, weights, 9)
        assert np.allclose(cosines, want[want > 0][:9]) and np.allclose(unit[found] @ query, cosines)


def toxic_rows(spark):
    """Plain made-up words, and in every fourth text some of three mild insults."""
    rng = np.random.default_rng(9)
    texts, labels = [], []
    for i in range(400):
        words = ["".join(rng.choice(list("aeioutnrsl"), 5)) for _ in range(30)]
        if i % 4 == 0:
            words[3:6] = rng.choice(["dunderhead", "nincompoops", "blockheaded"], 3)
        texts.append(" ".join(words))
        labels.append((i, int(i % 4 == 0)))
    return documents(spark, texts + [None, ""]), spark.createDataFrame(labels + [(9, 5), (None, 1)], "doc_id bigint, toxic int")


def test_toxicity_of_held_out_documents(spark):
    docs, labels = toxic_rows(spark)
    model, vectors = toxicity.fit_toxicity(docs, labels.where("doc_id % 5 != 0"))
    got = {r["doc_id"]: r for r in toxicity.score_toxicity(vectors, model).collect()}
    assert len(got) == 402 and got[400]["score"] == got[401]["score"] < 0.5
    assert sum(got[i]["predicted"] == int(i % 4 == 0) for i in range(0, 400, 5)) >= 78
    assert all(i not in r["nearest"] and len(r["nearest"]) <= 15 for i, r in got.items())


def test_toxicity_without_labels(spark):
    docs, labels = toxic_rows(spark)
    for some, score in ((labels.where("doc_id < 0"), 0.0), (labels.where("toxic = 1"), 1.0)):
        model, vectors = toxicity.fit_toxicity(docs, some)
        assert {r["score"] for r in toxicity.score_toxicity(vectors, model).collect()} == {score}


def test_empty_tables(spark):
    none = documents(spark, []).where("doc_id < 0")
    assert collocations.collocations(none).count() == 0
    assert spelling.spelling_variants(none).count() == 0
    model, vectors = toxicity.fit_toxicity(none, spark.createDataFrame([], "doc_id bigint, toxic int"))
    assert toxicity.score_toxicity(vectors, model).count() == 0

"""Every corpus operator against a brute-force version, over small tables with
NULL, blank and very long texts, copies, and clashing column names."""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from layerhouse.llm import (bpe, exact_dedup, license_scan, line_dedup, near_dedup, quality_classifier, quality_rules,
                            source_mix, substring_dedup, url_filters)
from tests.llm.conftest import BODY, NEAR, documents

WORD = re.compile("[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def by_id(df, key="doc_id"):
    return {r[key]: r.asDict() for r in df.collect()}


@pytest.mark.parametrize("weak", [False, True])
def test_exact_duplicates(spark, odd_texts, weak):
    """A hash with three values makes different texts meet in one group."""
    options = {"content_hash": lambda c: F.pmod(F.length(c), F.lit(3))} if weak else {}
    got = by_id(exact_dedup.exact_duplicates(documents(spark, odd_texts), **options))
    norm = ["".join(WORD.findall(t or "")) for t in odd_texts]
    for i, n in enumerate(norm):
        group = [j for j, m in enumerate(norm) if m == n]
        keep = min(group, key=lambda j: (-len(odd_texts[j] or ""), j))
        assert got[i] == {"doc_id": i, "keep_id": keep, "group_size": len(group), "kept": i == keep,
                          "text_sha256": hashlib.sha256(n.encode()).hexdigest()}


def test_text_statistics(spark, odd_texts):
    got = by_id(quality_rules.quality_verdicts(documents(spark, odd_texts)))
    assert len(got) == len(odd_texts)
    for i, t in enumerate(odd_texts):
        w = WORD.findall(t or "")
        grams = [tuple(w[k:k + 3]) for k in range(len(w) - 2)]
        count = Counter(grams)
        repeated = {k + j for k, g in enumerate(grams) if count[g] > 1 for j in range(3)}
        lines = [x for x in (t or "").split("\n") if WORD.search(x)]
        r = got[i]
        assert (r["n_words"], r["word_chars"], r["n_dup_lines"], r["n_repeat_words"]) == (
            len(w), sum(map(len, w)), len(lines) - len(set(lines)), len(repeated))
        assert r["base_failed"] == (len(w) < 50 or 100 * len(repeated) > 50 * len(w))


def test_outliers_are_rejected_and_others_kept(spark):
    rng = np.random.default_rng(3)
    plain = [" ".join(f"w{k}" for k in rng.integers(0, 9999, rng.integers(80, 400))) for _ in range(60)]
    noisy = [" ".join(f"w{k}***" for k in range(100)), " ".join("x" * 60 + str(k) for k in range(100))]
    got = by_id(quality_rules.quality_verdicts(documents(spark, plain + noisy)))
    assert [got[i]["kept"] for i in range(62)] == [True] * 60 + [False] * 2


def test_license_scan(spark):
    mit = license_scan.NOTICES[0][0]
    texts = ["Under the MIT License; the Apache-License and the apache license", f"x {mit[:60]} really {mit[60:]}",
             None, "mit\nlicense mit licenses", "by CC BY"]
    got = by_id(license_scan.scan_licenses(documents(spark, texts)))
    keep = lambda i: tuple(got[i][c] for c in ("n_words", "n_base", "first_word", "last_word", "base_labels", "labels"))
    assert keep(0) == (11, 3, 2, 9, "apache,mit", "apache,mit")
    assert keep(1)[1:] == (0, None, None, "", "mit") and 0.6 <= got[1]["score"] <= 1
    assert keep(2) == (0, 0, None, None, "", "") and got[2]["score"] == 0
    assert keep(3) == (4, 1, 0, 0, "mit", "mit") and keep(4) == (3, 1, 1, 1, "cc-by", "cc-by")


def test_notices_need_their_words_in_order(spark):
    """Against counting, in plain Python, the template's k-grams that follow each other in the text."""
    plain = lambda t: re.findall("[a-z]+", t.lower())
    mpl = next(t for t, label in license_scan.NOTICES if label == "mpl")
    w = plain(mpl)
    texts = ["the terms of " * 8, mpl, " ".join(w[::-1]), " ".join(w[7:] + w[:7]), f"{mpl} {mpl}",
             "the terms of " * 5 + mpl, " ".join(w[:9] + ["new"] + w[9:]), " ".join(w[:6])]
    got = by_id(license_scan.scan_licenses(documents(spark, texts)))
    grams = [tuple(w[i:i + 4]) for i in range(len(w) - 3)]
    for i, text in enumerate(texts):
        found, best, last = plain(text), 0, -1
        run = 0
        for k in range(len(found) - 3):
            if (gram := tuple(found[k:k + 4])) in grams:
                at = grams.index(gram)
                run, last = (run + 1 if at > last else 1), at
                best = max(best, run)
        share = best / len(grams)
        assert (got[i]["labels"], got[i]["score"]) == (("mpl", share) if share >= 0.6 else ("", 0.0))


def test_near_duplicates(spark, odd_texts):
    """Small blocks, so that clusters are cut and joined again."""
    texts = odd_texts + [NEAR.replace("word10", "more"), BODY.upper()]
    for options in ({}, {"block_shingles": 80}):
        got = by_id(near_dedup.near_duplicates(documents(spark, texts), words=4, **options))
        sets = []
        for t in texts:
            w = WORD.findall((t or "").translate(LOWER))
            sets.append({tuple(w[i:i + 4]) for i in range(len(w) - 3)} or ({tuple(w)} if w else set()))
        part = list(range(len(texts)))
        for _ in texts:
            for i, a in enumerate(sets):
                for j, b in enumerate(sets):
                    if a and b and 100 * len(a & b) >= 80 * len(a | b):
                        part[i] = part[j] = min(part[i], part[j])
        assert {i: (r["n_shingles"], r["component_id"], r["kept"]) for i, r in got.items()} == {
            i: (len(s), part[i], part[i] == i) for i, s in enumerate(sets)}


def test_pairs_within_the_signature_distance_share_a_key():
    rng = np.random.default_rng(5)
    for _ in range(40):
        common = rng.integers(0, 2**63, 180, np.uint64)
        a, b = (np.unique(np.concatenate((common, rng.integers(0, 2**63, 22, np.uint64)))) for _ in range(2))
        keys = near_dedup.signature_keys(near_dedup.signatures([a, b]))
        assert set(keys[0]) & set(keys[1])


def test_clusters_keep_pairs_within_the_signature_distance():
    """Random changes make pairs on both sides of the distance, and chains of them."""
    rng = np.random.default_rng(1)
    signed = [rng.integers(0, 2**16, near_dedup.VALUES, np.uint16)]
    for _ in range(60):
        changed = signed[rng.integers(len(signed))].copy()
        changed[rng.permutation(near_dedup.VALUES)[:rng.integers(20, 45)]] = rng.integers(2**16)
        signed.append(changed)
    rows = pd.DataFrame({"src": range(61), "signature": [v.tobytes() for v in signed], "n_shingles": 1})
    part = list(range(61))
    for _ in part:
        for i, a in enumerate(signed):
            for j, b in enumerate(signed):
                if (a != b).sum() <= 31:
                    part[i] = part[j] = min(part[i], part[j])
    got = near_dedup._connected_signatures(rows.sample(frac=1, random_state=2))
    assert dict(zip(got["src"], got["cluster"])) == {i: p for i, p in enumerate(part) if part.count(p) > 1}


def test_documents_are_linked_by_signatures_not_by_shared_keys():
    """Each part holds documents that share a key; only near ones may be linked, wherever batches end."""
    rng = np.random.default_rng(3)
    signed, part = [], []
    for p, size in enumerate((2, 2, 2, 2, 5, 9, 1, 3, 12)):
        start = rng.integers(0, 2**16, near_dedup.VALUES, np.uint16)
        for _ in range(size):
            changed = start.copy()
            changed[4 + rng.permutation(near_dedup.VALUES - 4)[:rng.integers(5, 50)]] = rng.integers(2**16)
            signed.append(changed)
            part.append(p)
    rows = pd.DataFrame({"part": part, "src": range(len(part)), "signature": [v.tobytes() for v in signed]})
    first = list(range(len(part)))
    for _ in part:
        for i, a in enumerate(signed):
            for j, b in enumerate(signed):
                if part[i] == part[j] and (a != b).sum() <= near_dedup.ERRORS:
                    first[i] = first[j] = min(first[i], first[j])
    wanted = {i: f for i, f in enumerate(first) if first.count(f) > 1}
    assert 0 < len(wanted) < len(part)
    for at_once in (1, 4, 100):
        batches = (rows.iloc[at:at + at_once] for at in range(0, len(rows), at_once))
        got = pd.concat(near_dedup._near_signatures(batches))
        assert dict(zip(got["src"], got["cluster"])) == wanted


def test_repeated_passages(spark, odd_texts):
    texts = odd_texts + [f"new start {BODY[100:260]} new end", "é" * 60, "x" + "é" * 60, BODY[:50], BODY[:49],
                         "ab" * 200, "x" + "ab" * 90 + "y", "-" * 300, "-" * 70]
    got = by_id(substring_dedup.remove_repeated_passages(documents(spark, texts)))
    first: dict[bytes, int] = {}
    for i, t in enumerate(texts):
        data = (t or "").encode()
        gone = bytearray(len(data))
        for s in range(len(data) - 49):
            if first.setdefault(data[s:s + 50], i) < i:
                gone[s:s + 50] = b"\1" * 50
        spans = len(re.findall(b"\1+", bytes(gone)))
        assert (got[i]["n_bytes"], got[i]["n_removed"], got[i]["n_spans"]) == (len(data), sum(gone), spans)
        assert bytes(got[i]["kept"]) == bytes(x for x, g in zip(data, gone) if not g)


def test_previous_factors_of_sorted_suffixes():
    """Random texts of few letters, against a search through all pairs."""
    rng = np.random.default_rng(4)
    shared = lambda a, b: len(os.path.commonprefix([a, b]))
    for _ in range(30):
        texts = ["".join(rng.choice(list("ab"), rng.integers(1, 12))) for _ in range(8)]
        suffixes = sorted((t[k:], i) for i, t in enumerate(texts) for k in range(len(t)))
        ids = np.array([i for _, i in suffixes])
        common = np.array([0] + [shared(a[0], b[0]) for a, b in zip(suffixes, suffixes[1:])])
        longest = np.array([max((shared(s, t) for t, j in suffixes if j < i), default=0) for s, i in suffixes])
        for least in (1, 3):
            got = substring_dedup.previous_factors(ids, common, least)
            assert got.tolist() == np.where(longest >= least, longest, 0).tolist()


def test_repeated_passages_with_repeated_and_missing_ids(spark):
    """Rows of one id don't repeat each other; rows without an id stay whole."""
    rows = [(7, BODY), (7, BODY), (2**60 + 1, BODY), (None, BODY), (9, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = substring_dedup.remove_repeated_passages(docs).collect()
    assert sorted((r["doc_id"] or 0, r["n_removed"]) for r in got) == [
        (0, 0), (7, 0), (7, 0), (9, 0), (2**60 + 1, len(BODY))]


def test_repeated_lines(spark, odd_texts):
    got = by_id(line_dedup.drop_repeated_lines(documents(spark, odd_texts)))
    assert got[8]["text"] == odd_texts[8] and got[9]["text"] == "head" and got[9]["n_removed"] == 3
    assert got[1]["text"] is None and got[14]["text"] == odd_texts[14] and got[10]["n_runs"] == 0


def test_lines_repeated_inside_one_document(spark):
    """Many documents, as it depends on the hashes which line marks a run."""
    texts = ["\n".join(f"{x}{i}" for x in "abcdeabc") for i in range(60)]
    got = by_id(line_dedup.drop_repeated_lines(documents(spark, texts)))
    assert [got[i]["text"] for i in range(60)] == ["\n".join(f"{x}{i}" for x in "abcde") for i in range(60)]


def test_long_passages_of_few_lines(spark):
    """BODY has 60 words, each half of it 30."""
    half, rest = BODY[:BODY.index(" word30")], BODY[BODY.index("word30"):]
    texts = [BODY, f"{half}\n{rest}", f" {BODY}", f"head\n{BODY}\ntail", f"{half}\n{rest}\ntail", f"x\n{half}",
             f"{BODY}s\ny\n{BODY}s", "\n".join(["a " * 25] * 2), "\n".join(["a " * 25] * 2)]
    got = by_id(line_dedup.drop_repeated_lines(documents(spark, texts)))
    assert [got[i]["text"] for i in range(len(texts))] == [
        BODY, texts[1], "", "head\ntail", "tail", texts[5], f"{BODY}s\ny", texts[7], texts[8]]


def test_repeated_lines_against_every_run(spark):
    """Short random documents, whose runs often repeat and overlap."""
    rng = np.random.default_rng(7)
    kinds = ["", "a", "b", "c", "d e", "f " * 26, "g " * 30, "h " * 51]
    texts = ["\n".join(kinds[k] for k in rng.integers(0, len(kinds), rng.integers(1, 9))) for _ in range(150)]
    got, first = by_id(line_dedup.drop_repeated_lines(documents(spark, texts))), {}
    for i, text in enumerate(texts):
        lines, gone = text.split("\n"), set()
        for at in range(len(lines)):
            for n in range(1, min(3, len(lines) - at) + 1):
                part = tuple(x.strip() for x in lines[at:at + n])
                if any(part) and (n == 3 or len(" ".join(part).split()) > 50):
                    where = first.setdefault(part, (i, at))
                    if where[0] < i or where[1] + n <= at:
                        gone |= {*range(at, at + n)}
        assert got[i]["n_removed"] == len(gone)
        assert got[i]["text"] == "\n".join(x for k, x in enumerate(lines) if k not in gone)


def test_source_mix(spark):
    texts = [" ".join(["w"] * (5 + i % 40)) for i in range(400)] + [None, ""]
    options = {"block_words": 300, "shard_blocks_each": 3}
    listed, mix = source_mix.mix_sources(documents(spark, texts), **options)
    times = Counter(r["doc_id"] for r in mix.collect())
    sums: dict = {}
    for r in listed.collect():
        taken, target = sums.get(r["source"], (0, 0))
        sums[r["source"]] = taken + r["size"] * times[r["doc_id"]], r["target"]
        assert times[r["doc_id"]] <= 2
    assert all(abs(taken - target) <= 80 for taken, target in sums.values())
    again = source_mix.mix_sources(documents(spark, texts), **options)[1]
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, mix.collect()))


def test_documents_without_ids_stay(spark, odd_texts):
    docs = documents(spark, odd_texts).withColumn("doc_id", F.expr("CASE WHEN doc_id > 3 THEN doc_id END"))
    assert corpus_pipeline.drop_near_copies(spark, docs, "").where("doc_id IS NULL").count() == 4
    docs = documents(spark, [f"{BODY} {i // 2}" for i in range(40)]).withColumn("source", F.lit("a"))
    mixed = source_mix.mixed_documents(docs.withColumn("doc_id", F.lit(None).cast("bigint")), amount=1.0)
    assert Counter(r["text"] for r in mixed.collect()) == {f"{BODY} {i}": 2 for i in range(20)}


def test_pipeline_passes_other_columns_on(spark, tmp_path, odd_texts):
    """Extra columns are named like those that the stages add.  Labels and values are made up."""
    extra = "score double, kept string, text_sha256 string, distance int, id bigint, component_id bigint, size date"
    texts = odd_texts + [f"{BODY} tail{i} {i * 7}" for i in range(20)]
    rows = [(i, t, "en", "ab"[i % 2], None, 99.0 + i, f"k{i}", None if i % 3 else f"s{i}", i, -i, None, None)
            for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, f"doc_id bigint, text string, lang string, source string, n_chars bigint, {extra}")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(0, 1), (1, 0)], "doc_id bigint, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    given, before = {tuple(r) for r in docs.collect()}, docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, before, str(tmp_path))
        found = [tuple(r) for r in after.collect()]
        assert after.schema.fieldNames() == docs.schema.fieldNames() and found and set(found) <= given
        before = docs.where(F.col("doc_id").isin([r[0] for r in found]))
    result = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert result and {r["doc_id"] for r in result} <= set(range(len(texts)))


def test_splitting_tree_deals_every_block_once():
    blocks = [50, 0, 7, 1]
    shards = [source_mix.shard_blocks(blocks, 6, s, seed=1) for s in range(6)]
    for i, n in enumerate(blocks):
        assert sorted(b for s in shards for b in range(*s[i])) == list(range(n))
    assert {sum(b - a for a, b in s) for s in shards} <= {9, 10}


def test_targets_stop_at_twice_the_size():
    assert source_mix.share_targets([100, 1000, 1000], [5, 2, 1], 3150) == pytest.approx([200, 5900 / 3, 2950 / 3])


def test_encoding_equals_the_public_library(spark, odd_texts):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = odd_texts + ["It's we'll 12,3 'T", "ΟΔΟΣ İ", "a\x1cb\x85c", "<|startoftext|>a<|ENDOFTEXT|>"]
    own = Tokenizer.from_file(file)
    got = by_id(bpe.encode_documents(documents(spark, texts), file))
    for i, t in enumerate(texts):
        ids = own.encode(t or "", add_special_tokens=False).ids
        assert got[i]["ids"] == ids and got[i]["decoded"] == own.decode(ids, skip_special_tokens=False)


def test_url_filters(spark):
    urls = ["https://a.EXAMPLE.net/en/1?x=/de/", "http://example.net/english", "x://example.com/de/", "http://org/fr/",
            "http://borg/fr/", "http://a.net", "no-scheme.net/", None, "http://spam-farm.example.org/en/", "a://b.org/FR/#c://"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    got = by_id(url_filters.filter_urls(pages), "page_id")
    assert [(r["rule"], r["verdict"]) for _, r in sorted(got.items())] == [
        ("example.net/en/", "allow"), ("net/", "block"), ("example.com/de/", "block"), ("org/fr/", "allow"),
        (None, "allow"), (None, "allow"), (None, "allow"), (None, "allow"), (None, "block"), (None, "allow")]
    assert (got[0]["host"], got[0]["path"]) == ("a.example.net", "/en/1") and got[6]["host"] == ""


def test_host_words_of_every_kind(spark):
    """Made-up hosts; the allowed ones hold such words only within others."""
    blocked = ["free-wagers.org", "bookmakers.example.com", "ad.example.com", "x-ads.org", "tracking.example.org",
               "bestcasinos.org", "nudes.example.com", "cheappills.org", "torrents.example.com", "paydayloans.org",
               "spammers.org", "pornhub.example.org:80"]
    allowed = ["news.ad", "roads.org", "alphabet.org", "beta.example.com", "essex.org", "soundtrack.org", "spillsite.org"]
    pages = spark.createDataFrame([(h, f"http://{h}/ads/casino") for h in blocked + allowed], "page_id string, url string")
    got = by_id(url_filters.filter_urls(pages), "page_id")
    assert [h for h in blocked + allowed if got[h]["verdict"] == "block"] == blocked


def test_quality_classifier_on_held_out_documents(spark, sf_dir):
    docs, labels = (spark.read.parquet(f"{sf_dir}/{t}.parquet") for t in ("documents", "labels"))
    held_out = F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0
    model = quality_classifier.fit_quality(docs, labels.where(~held_out))
    judged = quality_classifier.score_quality(docs, model).join(labels.where(held_out), "doc_id")
    right = judged.where(F.col("kept") == (F.col("quality") == 1)).count()
    assert right >= 0.93 * judged.count()


def test_quality_learns_from_metadata(spark):
    """Equal texts, good ones without a source or in German."""
    rows = [(i, BODY, lang, source, int(source is None or lang == "de"))
            for i, (lang, source) in enumerate([("en", "a"), ("en", None), ("de", "a"), (None, "b")] * 20)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, quality int")
    model = quality_classifier.fit_quality(docs.drop("quality"), docs.select("doc_id", "quality"))
    judged = quality_classifier.score_quality(docs, model)
    assert judged.where(F.col("kept") != (F.col("quality") == 1)).count() == 0


def test_quality_fits_converge(spark):
    """At the optimum, the slope of the loss in each weight equals its penalty's."""
    rng = np.random.default_rng(2)
    x = rng.normal(size=(400, 12)) @ rng.normal(size=(12, 12)) * 3.0 ** np.arange(-6, 6)
    y = (x[:, 0] / x[:, 0].std() + rng.normal(size=400) > 0).astype(float)
    names = [f"x{i}" for i in range(12)]
    rows = spark.createDataFrame([(*map(float, r), float(t)) for r, t in zip(x, y)], [*names, "y"])
    odds = quality_classifier._fit(quality_classifier._vectors(rows, names, (), "v"), "v", names, "y")
    w, scale = np.array([odds.weights[n] for n in names]), x.std(axis=0, ddof=1)
    slope = (1 / (1 + np.exp(-odds.constant - x @ w)) - y) @ (x / scale) / 400 + 1e-4 * w * scale
    assert np.abs(slope).max() < 1e-5


def test_quality_without_labels_keeps_all(spark, odd_texts):
    docs = documents(spark, odd_texts)
    model = quality_classifier.fit_quality(docs, spark.createDataFrame([], "doc_id bigint, quality int"))
    assert quality_classifier.score_quality(docs, model).where("kept").count() == len(odd_texts)


@pytest.mark.parametrize("operator", [
    exact_dedup.exact_duplicates, exact_dedup.drop_exact_duplicates, quality_rules.quality_verdicts,
    license_scan.scan_licenses, near_dedup.near_duplicates, substring_dedup.remove_repeated_passages,
    line_dedup.drop_repeated_lines, source_mix.mixed_documents], ids=lambda f: f.__name__)
def test_empty_tables_give_empty_results(spark, operator):
    assert operator(documents(spark, []).where("doc_id < 0")).count() == 0

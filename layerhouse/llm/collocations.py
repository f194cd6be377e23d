"""Collocations from suffix trees of words, built one group of prefixes at a time.

The words from each place of a text on, cut after three, are the suffixes of
the corpus.  Their tree holds every phrase of up to three words as a node, and
the suffixes below a node are the phrase's occurrences.  One tree of a whole
corpus fits nowhere, so it is partitioned vertically:

1. A prefix is one word, and its subtree holds all suffixes that start with it.
   Prefixes are dealt to groups whose suffixes fit the memory of a task.  Where
   one word alone starts too many, its two-word prefixes are dealt instead, and
   where one of these does, its three-word prefixes.  A sample of the documents
   shows which; it decides only where a suffix is counted.
2. Equal suffixes of neighbouring documents are counted once before they are
   sent, so a passage in a third of all documents burdens no group.
3. Each group sorts its suffixes, which lays out its subtrees: a node is a run
   of equal prefixes, and the sum of its leaves is the phrase's frequency.

Words are compared by 64-bit hashes of language and word.  Each group also gets
the words that its suffixes start with.  If two of them share a hash, everything
is counted again with other hashes.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from layerhouse.llm.shingles import hash_words, mix
from layerhouse.llm.text import read_table, stored

# Workers that can't import this package get the functions themselves.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DEPTH = 3
SPACES = np.frombuffer(b" \t", np.uint8)
BREAKS = np.frombuffer(b".,;:!?\n\x0b\x0c\r", np.uint8)

TEXT_AT_ONCE = 2_000_000  # characters that a task splits at once
SENT_AT_ONCE = 1_000_000  # suffixes that a task counts before it sends them
SAMPLE = 10_000  # documents that show the most frequent prefixes

SUFFIXES = ("part int, lang array<string>, word array<string>, first array<bigint>, below array<int>, "
            "second array<bigint>, third array<bigint>, n array<int>")
NODES = "a bigint, b bigint, c bigint, lang string, word string, f bigint, clash boolean"


def _longer(prefix: np.ndarray, word: np.ndarray) -> np.ndarray:
    """The hash of a prefix with one more word."""
    return mix(prefix * np.uint64(31) + word)


def _within(values: np.ndarray, among: np.ndarray) -> np.ndarray:
    """Which values the sorted array ``among`` holds."""
    if not len(among):
        return np.zeros(len(values), bool)
    at = np.searchsorted(among, values)
    return among[np.where(at == len(among), 0, at)] == values


@dataclass(frozen=True)
class Partition:
    """Which of ``groups`` groups counts a suffix.  Its first word decides, or
    one more word for each of the sorted hashes in ``split`` that its prefixes
    of one and two words match."""

    groups: int
    split: tuple[np.ndarray, np.ndarray]
    seed: int

    def part(self, suffixes: np.ndarray) -> np.ndarray:
        prefix = suffixes[:, 0]
        one = _within(prefix, self.split[0])
        two = np.where(one, _longer(prefix, suffixes[:, 1]), prefix)
        three = np.where(one & _within(two, self.split[1]), _longer(two, suffixes[:, 2]), two)
        return (mix(three) % np.uint64(self.groups)).astype(np.int32)


def suffixes_of(langs: list[str], texts: list[str | None], seed: int) -> tuple[np.ndarray, tuple]:
    """A row for each word: its hash and those of the next two, 0 beyond the end
    of the piece.  Also the hashes, languages and words of all distinct words."""
    data = [(t or "").encode().lower() for t in texts]
    joined = np.frombuffer(b"\n".join(data) + b"\n", np.uint8)
    broken = np.isin(joined, BREAKS)
    outside = broken | np.isin(joined, SPACES)
    starts, hashes = hash_words(joined, outside)
    text = np.searchsorted(np.cumsum([len(d) + 1 for d in data]), starts, "right")
    names, number = np.unique(np.array(langs, object), return_inverse=True)
    salts = []
    for name in names:
        letters = np.frombuffer(name.encode() or b" ", np.uint8)
        salts.append(hash_words(letters, np.zeros(len(letters), bool))[1][0])
    salt = mix(np.array(salts, np.uint64) + np.uint64(seed))
    hashes = np.maximum(mix(hashes + salt[number[text]]), np.uint64(1))
    piece = np.cumsum(broken)[starts]
    suffixes = np.zeros((len(starts), DEPTH), np.uint64)
    for i in range(min(DEPTH, len(starts))):
        suffixes[:len(starts) - i, i] = np.where(piece[i:] == piece[:len(piece) - i], hashes[i:], np.uint64(0))
    distinct, first = np.unique(hashes, return_index=True)
    raw, ends = joined.tobytes(), np.flatnonzero(outside)
    ends = ends[np.searchsorted(ends, starts[first])]
    words = np.array([raw[a:b].decode() for a, b in zip(starts[first], ends)], object)
    return suffixes, (distinct, names[number[text[first]]], words)


def _split_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[str], list[str | None]]]:
    """Languages and texts, about ``TEXT_AT_ONCE`` characters at once."""
    for batch in batches:
        langs, texts, size = [], [], 0
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            langs.append(lang)
            texts.append(text.as_py())
            size += len(texts[-1] or "")
            if size > TEXT_AT_ONCE:
                yield langs, texts
                langs, texts, size = [], [], 0
        if texts:
            yield langs, texts


def _count_prefixes(seed: int):
    """Rows (lang, text) become the number of suffixes under each prefix of one and two words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for langs, texts in _split_texts(batches):
            suffixes = suffixes_of(langs, texts, seed)[0]
            for depth, prefix in ((1, suffixes[:, 0]), (2, _longer(suffixes[:, 0], suffixes[:, 1]))):
                prefix, n = np.unique(prefix, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(n), depth, np.int32)),
                                                  pa.array(prefix.view(np.int64)), pa.array(n)], ["depth", "prefix", "n"])
    return run


def _sent(suffixes: np.ndarray, names: tuple, partition: Partition) -> pa.RecordBatch:
    """Counted suffixes, one row for each group that gets some."""
    # Dense numbers of the hashes take 21 bits each, so one sort compares whole suffixes.
    known, number = np.unique(suffixes, return_inverse=True)
    number = number.reshape(suffixes.shape)
    packed, n = np.unique((number[:, 0] << 42) | (number[:, 1] << 21) | number[:, 2], return_counts=True)
    low = (1 << 21) - 1
    distinct = known[np.stack([packed >> 42, (packed >> 21) & low, packed & low], axis=1)]
    part = partition.part(distinct)
    order = np.argsort(part, kind="stable")
    part, distinct, n = part[order], distinct[order], n[order]
    new_part = np.append(True, part[1:] != part[:-1])
    rows, tops = np.flatnonzero(new_part), np.flatnonzero(new_part | np.append(True, distinct[1:, 0] != distinct[:-1, 0]))
    name = np.searchsorted(names[0], distinct[tops, 0])

    def lists(values, starts: np.ndarray, kind: pa.DataType) -> pa.Array:
        return pa.ListArray.from_arrays(np.append(starts, len(values)).astype(np.int32), pa.array(values, kind))

    of_tops, signed = np.searchsorted(tops, rows), np.ascontiguousarray(distinct.T).view(np.int64)
    return pa.RecordBatch.from_arrays(
        [pa.array(part[rows]), lists(names[1][name], of_tops, pa.string()), lists(names[2][name], of_tops, pa.string()),
         lists(signed[0][tops], of_tops, pa.int64()), lists(np.diff(np.append(tops, len(part))), of_tops, pa.int32()),
         lists(signed[1], rows, pa.int64()), lists(signed[2], rows, pa.int64()), lists(n, rows, pa.int32())],
        ["part", "lang", "word", "first", "below", "second", "third", "n"])


def _send_suffixes(partition: Partition):
    """Rows (lang, text) become rows of ``SUFFIXES``."""
    def flush(held: list) -> Iterator[pa.RecordBatch]:
        suffixes = np.concatenate([h[0] for h in held])
        names = [np.concatenate([h[1][i] for h in held]) for i in range(3)]
        hashes, first = np.unique(names[0], return_index=True)
        for at in range(0, len(suffixes), SENT_AT_ONCE):
            yield _sent(suffixes[at:at + SENT_AT_ONCE], (hashes, names[1][first], names[2][first]), partition)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for langs, texts in _split_texts(batches):
            held.append(suffixes_of(langs, texts, partition.seed))
            if sum(len(h[0]) for h in held) >= SENT_AT_ONCE:
                yield from flush(held)
                held = []
        if held:
            yield from flush(held)
    return run


def _subtrees(rows: list[pa.RecordBatch], partition: Partition, least: int) -> pa.RecordBatch:
    """The nodes of one group: a, b and c are the words of a phrase, or 0."""
    def joined(key: str, kind: type) -> np.ndarray:
        return np.concatenate([r[key].flatten().to_numpy(zero_copy_only=False) for r in rows]).astype(kind, copy=False)

    tops, below, n = joined("first", np.int64), joined("below", np.int64), joined("n", np.int64)
    a, b, c = np.repeat(tops, below), joined("second", np.int64), joined("third", np.int64)
    order = np.lexsort((c, b, a))
    a, b, c, n = a[order], b[order], c[order], n[order]
    new_a = np.append(True, a[1:] != a[:-1])
    new_b = new_a | np.append(True, b[1:] != b[:-1])
    new_c = new_b | np.append(True, c[1:] != c[:-1])

    by_hash = np.argsort(tops, kind="stable")
    tops, lang, word = tops[by_hash], joined("lang", object)[by_hash], joined("word", object)[by_hash]
    same = tops[1:] == tops[:-1]
    clash = bool(np.any(same & ((lang[1:] != lang[:-1]) | (word[1:] != word[:-1]))))

    out = []
    prefix = a.view(np.uint64)
    cut = _within(prefix, partition.split[0])
    cut_twice = cut & _within(_longer(prefix, b.view(np.uint64)), partition.split[1])
    for depth, (new, partial) in enumerate(((new_a, cut), (new_b, cut_twice), (new_c, np.zeros(len(a), bool))), 1):
        starts = np.flatnonzero(new)
        f = np.add.reduceat(n, starts)
        keep = (f >= least) | partial[starts]
        if depth > 1:
            keep &= (b, c)[depth - 2][starts] != 0
        starts, f = starts[keep], f[keep]
        zero, named = np.zeros(len(starts), np.int64), np.searchsorted(tops, a[starts])
        out.append((a[starts], b[starts] if depth > 1 else zero, c[starts] if depth > 2 else zero,
                    lang[named] if depth == 1 else np.full(len(f), None, object),
                    word[named] if depth == 1 else np.full(len(f), None, object), f))
    # All words of each language, in nodes without words.
    langs, number = np.unique(lang, return_inverse=True)
    words = np.bincount(number[np.searchsorted(tops, a)], n, len(langs)).astype(np.int64)
    zero = np.zeros(len(langs), np.int64)
    out.append((zero, zero, zero, langs, np.full(len(langs), None, object), words))
    columns = [np.concatenate(x) for x in zip(*out)]
    kinds = [pa.int64()] * 3 + [pa.string()] * 2 + [pa.int64()]
    return pa.RecordBatch.from_arrays([*[pa.array(x, k) for x, k in zip(columns, kinds)],
                                       pa.array(np.full(len(columns[0]), clash))],
                                      ["a", "b", "c", "lang", "word", "f", "clash"])


def _build_subtrees(partition: Partition, least: int):
    """Rows of ``SUFFIXES``, sorted by group, become rows of ``NODES`` with a
    frequency of ``least`` or more, and those that other groups add to."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            part = batch.column(0).to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), len(part)]
            for start, stop in zip(cuts, cuts[1:]):
                if stop > start:
                    if held and held[0]["part"][0].as_py() != part[start]:
                        yield _subtrees(held, partition, least)
                        held = []
                    held.append(batch.slice(start, stop - start))
        if held:
            yield _subtrees(held, partition, least)
    return run


def _plan(texts: DataFrame, group_suffixes: int, seed: int) -> Partition:
    """Groups of about ``group_suffixes`` suffixes; prefixes beyond a quarter of that are split."""
    rows = texts.count()
    share = min(1.0, SAMPLE / max(1, rows))
    counts = (texts.sample(share, seed=7).mapInArrow(_count_prefixes(seed), "depth int, prefix bigint, n bigint")
              .groupBy("depth", "prefix").agg((F.sum("n") / share).alias("n")))
    counts = stored(counts, "prefixes")
    words = counts.where("depth = 1").agg(F.sum("n")).first()[0] or 0
    # At most a few for each group, as their suffixes add up to the corpus.
    many = counts.where(F.col("n") > group_suffixes / 4).collect()
    split = [np.sort(np.array([r["prefix"] for r in many if r["depth"] == d], np.int64).view(np.uint64)) for d in (1, 2)]
    return Partition(max(1, round(words / group_suffixes)), (split[0], split[1]), seed)


def phrase_frequencies(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", least: int = 10,
                       group_suffixes: int = 1_000_000) -> DataFrame:
    """Phrases of one to three words that occur ``least`` times or more in a
    language: the hashes ``a``, ``b`` and ``c`` of language and word (0 if there
    is none) and the frequency ``f``.  Those of one word carry ``lang`` and
    ``word``; rows without any word have the number of all words of ``lang``."""
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    seed = 0
    while True:
        partition = _plan(texts, group_suffixes, seed)
        sent = texts.mapInArrow(_send_suffixes(partition), SUFFIXES)
        nodes = stored(sent.repartition("part").sortWithinPartitions("part")
                       .mapInArrow(_build_subtrees(partition, least), NODES), "phrase-nodes")
        # Only one-word prefixes and those that were split have nodes in several groups.
        whole = stored(nodes.groupBy("a", "b", "c", F.when(F.col("a") == 0, F.col("lang")).alias("of")).agg(
            F.min("lang").alias("lang"), F.min("word").alias("word"), F.sum("f").alias("f"),
            F.max(F.col("clash")).alias("clash"), (F.max("word") != F.min("word")).alias("differ")), "phrases")
        if whole.where("clash OR differ").isEmpty():
            return whole.where((F.col("f") >= least) | (F.col("a") == 0)).select("a", "b", "c", "lang", "word", "f")
        seed += 1


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", least: int = 10, best: int = 2000,
                 scale: int = 1_000_000, covered: int = 50, group_suffixes: int = 1_000_000) -> DataFrame:
    """The ``best`` collocations of each language: ``lang``, ``rank``, ``phrase``,
    its frequency ``a``, the frequencies ``l`` and ``r`` of the parts that it was
    cut into, ``n`` (all words of the language) and ``score``.

    Texts are compared with A-Z in lower case.  Phrases have two or three words,
    cross none of ``.,;:!?`` and line breaks, and occur at least ``least`` times.
    The score of a cut is ``scale * a * a / (l * r)``, rounded down; the lowest
    cut counts, the first of equal ones.  A phrase goes if a longer one with at
    least ``covered`` percent of its frequency holds it.  Equal scores are ordered
    by frequency, then by the bytes of the phrase.  NULL counts as an empty text,
    and as language ``und``.  Empty tables have no collocations."""
    found = phrase_frequencies(docs, text_col, lang_col, least, group_suffixes)
    totals = found.where("a = 0").select(F.col("lang").alias("_lang"), F.col("f").alias("n"))
    words = found.where("a != 0 AND b = 0")
    pairs = found.where("b != 0 AND c = 0").select("a", "b", "f")
    triples = found.where("c != 0").select("a", "b", "c", "f")

    def word(key: str) -> DataFrame:
        return words.select(F.col("a").alias(key), F.col("word").alias(f"{key}_word"), F.col("f").alias(f"{key}_f"),
                            *([F.col("lang")] if key == "a" else []))

    def score(left: str, right: str):
        wide = [F.col(c).cast("decimal(14,0)") for c in ("f", "f", left, right)]
        return F.call_function("div", wide[0] * wide[1] * F.lit(scale).cast("decimal(8,0)"), wide[2] * wide[3])

    holders = triples.select("a", "b", "f").unionByName(triples.select(F.col("b").alias("a"), F.col("c").alias("b"), "f"))
    longest = holders.groupBy("a", "b").agg(F.max("f").alias("_longest"))
    open_pairs = (pairs.join(longest, ["a", "b"], "left")
                  .where(F.coalesce(100 * F.col("_longest") < covered * F.col("f"), F.lit(True)))
                  .join(word("a"), "a").join(word("b"), "b")
                  .select("lang", F.concat_ws(" ", "a_word", "b_word").alias("phrase"), F.col("f").alias("a"),
                          F.col("a_f").alias("l"), F.col("b_f").alias("r"), score("a_f", "b_f").alias("score")))
    cut = F.when(F.col("_first") <= F.col("_second"), F.struct(F.col("a_f").alias("l"), F.col("bc_f").alias("r"),
                                                               F.col("_first").alias("score")))
    cut = cut.otherwise(F.struct(F.col("ab_f").alias("l"), F.col("c_f").alias("r"), F.col("_second").alias("score")))
    whole = (triples.join(pairs.select("a", "b", F.col("f").alias("ab_f")), ["a", "b"])
             .join(pairs.select(F.col("a").alias("b"), F.col("b").alias("c"), F.col("f").alias("bc_f")), ["b", "c"])
             .join(word("a"), "a").join(word("b"), "b").join(word("c"), "c")
             .withColumn("_first", score("a_f", "bc_f")).withColumn("_second", score("ab_f", "c_f"))
             .select("lang", F.concat_ws(" ", "a_word", "b_word", "c_word").alias("phrase"), F.col("f").alias("a"),
                     cut.alias("cut")).select("lang", "phrase", "a", "cut.*"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = (open_pairs.unionByName(whole).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best))
    return (ranked.join(F.broadcast(totals), F.col("lang") == F.col("_lang"))
            .select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score"))


def document_collocations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The strongest collocations of each language in the documents."""
    return collocations(read_table(spark, source_dir, "documents"))

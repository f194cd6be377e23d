"""Spelling variants of words, found with k-d trees over letter counts.

Two words are near if one inserted, deleted or replaced letter turns one into
the other.  Such an edit changes their letter counts by at most one up and one
down, so near words are near points in the space of letter counts:

1. Occurrences of all words are counted over the whole corpus.
2. The words of each length form a k-d tree.  Its top splits a length with many
   words into cells that fit a task; a sample of the words places the splits,
   which only decides where words are compared.
3. Every word searches the tree of its own length and that of words one letter
   shorter.  It is sent to those cells that a single edit can reach, and there
   descends into the boxes within reach.
4. In the leaves it meets few words, and only these are compared letter by letter.

A word's form is its most frequent near word, if that is several times as
frequent.  Forms of forms lead to the root of a group of variants.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layerhouse.llm.license_scan import UPPER
from layerhouse.llm.text import stored

# Workers that can't import this package get the functions themselves.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LETTERS = r"A-Za-zÀ-ÿ"
LEAF = 24  # words that are compared without another split
SAMPLE = 50_000  # words that place the splits between cells

# A place in the vector for each of a-z; the letters from À on share six.
AXES = 32
AXIS = np.zeros(256, np.int64)
AXIS[97:123] = np.arange(26)
AXIS[192:] = 26 + np.arange(64) % 6


def spelled(words: list[str]) -> np.ndarray:
    """The letters of words of equal length, a row for each word."""
    return np.frombuffer("".join(words).encode("latin-1"), np.uint8).reshape(len(words), -1)


def letter_counts(letters: np.ndarray) -> np.ndarray:
    """How often each axis's letters occur in each row."""
    rows, length = letters.shape
    places = AXIS[letters] + AXES * np.arange(rows)[:, None]
    return np.bincount(places.ravel(), minlength=AXES * rows).reshape(rows, AXES)


@dataclass(frozen=True)
class Node:
    """Points with at most ``split`` on ``axis`` lie ``below``, others ``above``.
    A leaf has its points and their number among all leaves."""

    axis: int = 0
    split: int = 0
    below: Node | None = None
    above: Node | None = None
    points: np.ndarray | None = None
    number: int = 0


def grow(points: np.ndarray, size: float) -> Node:
    """A k-d tree with leaves of at most ``size`` points, but for points that are the same."""
    numbers = count()

    def node(inside: np.ndarray) -> Node:
        if len(inside) > size:
            own = points[inside]
            axis = int(np.argmax(own.var(axis=0)))
            values, n = np.unique(own[:, axis], return_counts=True)
            if len(values) > 1:
                # The split nearest to the middle.
                at = int(np.argmin(np.abs(np.cumsum(n)[:-1] - len(inside) / 2)))
                low = own[:, axis] <= values[at]
                return Node(axis, int(values[at]), node(inside[low]), node(inside[~low]))
        return Node(points=inside, number=next(numbers))
    return node(np.arange(len(points)))


def within_reach(tree: Node, points: np.ndarray, up: int, down: int) -> Iterator[tuple[Node, np.ndarray]]:
    """The leaves, each with the points that get into its box by adding at most
    ``up`` and taking at most ``down`` letters."""
    def visit(node: Node, inside: np.ndarray, ups: np.ndarray, downs: np.ndarray, box: dict):
        if not len(inside):
            return
        if node.points is not None:
            yield node, inside
            return
        value = points[inside, node.axis]
        low, high = box.get(node.axis, (0, np.iinfo(np.int64).max))
        # Letters to take for the lower half, or to add for the upper one, beyond those that the box needs already.
        more = downs + np.maximum(value - node.split, 0) - np.maximum(value - high, 0)
        near = more <= down
        yield from visit(node.below, inside[near], ups[near], more[near], {**box, node.axis: (low, node.split)})
        more = ups + np.maximum(node.split + 1 - value, 0) - np.maximum(low - value, 0)
        near = more <= up
        yield from visit(node.above, inside[near], more[near], downs[near], {**box, node.axis: (node.split + 1, high)})

    zero = np.zeros(len(points), np.int64)
    yield from visit(tree, np.arange(len(points)), zero, zero, {})


def _one_replaced(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which rows differ in exactly one letter."""
    return (a != b).sum(axis=1) == 1


def _one_deleted(shorter: np.ndarray, longer: np.ndarray) -> np.ndarray:
    """Which rows of ``longer`` are the row of ``shorter`` with one letter more."""
    length = shorter.shape[1]
    head = np.logical_and.accumulate(shorter == longer[:, :-1], axis=1).sum(axis=1)
    tail = np.logical_and.accumulate((shorter == longer[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return head + tail >= length


def near_pairs(words: list[str], others: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Places of all near pairs of a word and another one.  All words have the
    same length, and all others that length or one letter more."""
    empty = np.empty(0, np.int64)
    if not words or not others:
        return empty, empty
    letters, other = spelled(words), spelled(others)
    longer = other.shape[1] - letters.shape[1]
    tree, points = grow(letter_counts(letters), LEAF), letter_counts(other)
    found = [(empty, empty)]
    for leaf, reached in within_reach(tree, points, 0 if longer else 1, 1):
        a, b = np.repeat(leaf.points, len(reached)), np.tile(reached, len(leaf.points))
        near = (_one_deleted if longer else _one_replaced)(letters[a], other[b])
        found.append((a[near], b[near]))
    return tuple(np.concatenate(x) for x in zip(*found))


def _points(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (word) become their lengths and letter counts."""
    for batch in batches:
        words = batch.column(0).to_pylist()
        counts = [letter_counts(spelled([w]))[0].tolist() for w in words]
        yield pa.RecordBatch.from_arrays([pa.array([len(w) for w in words], pa.int32()),
                                          pa.array(counts, pa.list_(pa.int32()))], ["length", "counts"])


def _deal(trees: dict[int, Node]):
    """Rows (word, n) become rows (length, cell, role, word, n): one for the cell that the word belongs to
    (role 0), and one for each other cell that it searches, for words of its length (1) or shorter ones (2)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, n = np.array(batch.column(0).to_pylist(), object), batch.column(1).to_numpy()
            lengths = np.array([len(w) for w in words], np.int64)
            out = []
            for length in np.unique(lengths).tolist():
                own = np.flatnonzero(lengths == length)
                home, zero = np.zeros(len(own), np.int64), np.zeros(len(own), np.int64)
                points = letter_counts(spelled(words[own].tolist())) if {length, length - 1} & trees.keys() else None
                if length in trees:
                    for leaf, reached in within_reach(trees[length], points, 0, 0):
                        home[reached] = leaf.number
                    for leaf, reached in within_reach(trees[length], points, 1, 1):
                        reached = reached[home[reached] != leaf.number]
                        out.append((own[reached], zero[reached] + length, zero[reached] + leaf.number, zero[reached] + 1))
                out.append((own, zero + length, home, zero))
                if length - 1 in trees:
                    for leaf, reached in within_reach(trees[length - 1], points, 0, 1):
                        out.append((own[reached], zero[reached] + length - 1, zero[reached] + leaf.number, zero[reached] + 2))
                else:
                    out.append((own, zero + length - 1, zero, zero + 2))
            if out:
                row, of, cell, role = (np.concatenate(x) for x in zip(*out))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(of.astype(np.int32)), pa.array(cell.astype(np.int32)), pa.array(role.astype(np.int32)),
                     pa.array(words[row], pa.string()), pa.array(n[row])], ["length", "cell", "role", "word", "n"])
    return run


def _compare(cell: pd.DataFrame) -> pd.DataFrame:
    """For each word of a cell the number of near words in it, and the most frequent of these."""
    cell = cell.sort_values("word", ignore_index=True)
    words, role, n = cell["word"].tolist(), cell["role"].to_numpy(), cell["n"].to_numpy()
    member, equal, longer = (np.flatnonzero(x) for x in (role == 0, role < 2, role == 2))
    names = [words[i] for i in member]
    a, b = near_pairs(names, [words[i] for i in equal])
    c, d = near_pairs(names, [words[i] for i in longer])
    # Every pair of equal length is found from both sides, others once.
    word = np.concatenate((equal[b], member[c], longer[d]))
    near = np.concatenate((member[a], longer[d], member[c]))
    best = np.lexsort((near, -n[near], word))
    word, near = word[best], near[best]
    first = np.flatnonzero(np.diff(word, prepend=-1))
    return pd.DataFrame({"word": cell["word"].to_numpy()[word[first]], "n_near": np.diff(np.append(first, len(word))),
                         "near": cell["word"].to_numpy()[near[first]], "near_n": n[near[first]]})


def word_counts(docs: DataFrame, text_col: str = "text", shortest: int = 6, least: int = 5) -> DataFrame:
    """(word, n): runs of letters with A-Z in lower case, and their occurrences in all texts."""
    runs = docs.select(F.explode(F.split(F.col(text_col), f"[^{LETTERS}]+")).alias("word"))
    return (runs.where(F.length("word") >= shortest).groupBy(F.translate("word", UPPER, UPPER.lower()).alias("word"))
            .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least))


def near_words(words: DataFrame, cell_words: int = 30_000) -> DataFrame:
    """(word, n_near, form, form_n) for each of the distinct ``words`` (word, n) that has near ones: their
    number, and the most frequent of them, the first in code-point order among equals."""
    sizes = words.groupBy(F.length("word").alias("length")).agg(F.count(F.lit(1)).alias("n"))
    large = {r["length"]: r["n"] for r in sizes.where(F.col("n") > cell_words).collect()}
    trees = {}
    if large:
        share = min(1.0, SAMPLE / sum(large.values()))
        sample = (words.where(F.length("word").isin(*large)).select("word").sample(share, seed=3)
                  .mapInArrow(_points, "length int, counts array<int>").toPandas())
        trees = {int(length): grow(np.array(own["counts"].tolist(), np.int64), cell_words * share)
                 for length, own in sample.groupby("length")}
    cells = words.select("word", "n").mapInArrow(_deal(trees), "length int, cell int, role int, word string, n bigint")
    found = cells.groupBy("length", "cell").applyInPandas(_compare, "word string, n_near bigint, near string, near_n bigint")
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word")))
    return (found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
            .select("word", "n_near", F.col("best.word").alias("form"), (-F.col("best.n")).alias("form_n")))


def spelling_variants(docs: DataFrame, text_col: str = "text", shortest: int = 6, least: int = 5, times: int = 5,
                      cell_words: int = 30_000) -> DataFrame:
    """One row per distinct word of at least ``shortest`` letters and ``least`` occurrences ``n``: the word,
    ``n``, ``n_near`` (its near words), ``form`` (the most frequent near word, if at least ``times`` as frequent,
    else NULL) with ``form_n``, and ``root``, where forms lead to (the word itself without a form).

    Words are runs of the letters A-Z, a-z and À-ÿ, with A-Z in lower case.  NULL and empty texts have none.
    About ``cell_words`` words are compared in one task."""
    words = stored(word_counts(docs, text_col, shortest, least), "word-counts")
    near = near_words(words, cell_words).withColumnRenamed("word", "_word")
    clear = F.col("form_n") >= times * F.col("n")
    out = stored(words.join(near, F.col("word") == F.col("_word"), "left").select(
        "word", F.when(clear, F.col("form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(clear, F.col("form_n")).alias("form_n")), "word-forms")
    # A form is more frequent than its word, so paths end; each step doubles the part that is known.
    paths = out.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        ahead = paths.select(F.col("word").alias("_next"), F.col("root").alias("_root"))
        joined = stored(paths.join(ahead, F.col("root") == F.col("_next"), "left"), "word-roots")
        paths = joined.select("word", F.coalesce("_root", "root").alias("root"))
        if joined.where("_root IS NOT NULL").isEmpty():
            break
    roots = paths.select(F.col("word").alias("_word"), "root")
    return (out.join(roots, F.col("word") == F.col("_word"), "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))

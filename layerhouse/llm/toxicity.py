"""Toxicity scores from the nearest labelled examples.

A document is the vector of its telling terms.  Terms are strings of five and
eight characters, word boundaries included, so that inflections and compounds
of an insult share some.  Telling ones are clearly more frequent in toxic examples
than in others (chi-square).  A term weighs ``(1 + log tf) * log(1 + N / df)``,
with the document frequency over the whole corpus.

The examples with the greatest cosine vote, each with the square of its cosine,
and a logistic curve turns the share of toxic votes into a probability.  The
curve is fitted to the examples, each judged by the others only.  The nearest
examples are returned as evidence.

The search is exact.  The index lists for each term the examples that hold it,
cut into blocks of similar examples, and knows the greatest weight of each term
in each block.  These bound the cosine with any example of a block, so blocks
are read from the highest bound on, until the bound falls below the worst
neighbour found.

Examples, terms and so the index have fixed greatest sizes, whatever the size
of the corpus; each task gets a copy of the index.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerhouse.llm.shingles import mix
from layerhouse.llm.text import read_table, stored

# Workers that can't import this package get the functions themselves.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

GRAMS = (5, 8)  # characters of a term
BLOCK = 64
PRIOR = 0.5
TEXT_AT_ONCE = 1_000_000  # characters that a task reads at once

# Letters stay, in lower case; other ASCII characters become spaces.
ASCII = np.array([ord(chr(i).lower()) if chr(i).isalpha() else 32 for i in range(128)], np.uint32)


def terms_of(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all terms, and for each text the number of them up to its end."""
    data = [np.frombuffer(f" {(t or '').lower()} ".encode("utf-32-le", "replace"), np.uint32) for t in texts]
    letters = np.concatenate(data)
    text = np.repeat(np.arange(len(data)), [len(d) for d in data])
    letters = np.where(letters < 128, ASCII[np.minimum(letters, 127)], letters)
    first = np.append(True, text[1:] != text[:-1])
    keep = (letters != 32) | np.append(True, letters[:-1] != 32) | first
    letters, text = letters[keep].astype(np.uint64), text[keep]
    # Up to the end of a text, later characters count as 0.
    hashes, found = np.zeros(len(letters), np.uint64), []
    for i in range(max(GRAMS)):
        later = np.zeros(len(letters), np.uint64)
        later[:len(letters) - i] = np.where(text[i:] == text[:len(text) - i], letters[i:], np.uint64(0))
        hashes = hashes * np.uint64(0x110011) + later
        if i + 1 in GRAMS:
            found.append(mix(hashes))
    return np.stack(found, axis=1).ravel(), len(GRAMS) * np.searchsorted(text, np.arange(len(texts)), "right")


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows in order, with about ``TEXT_AT_ONCE`` characters of text, the last column, at once."""
    for batch in batches:
        sizes = np.cumsum(pa.compute.fill_null(pa.compute.utf8_length(batch.column(batch.num_columns - 1)), 0).to_numpy())
        start = 0
        while start < batch.num_rows:
            done = sizes[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(sizes, done + TEXT_AT_ONCE, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def _count_terms(among: np.ndarray | None):
    """Rows (text) become the number of texts with each term, of those in the sorted array ``among`` if given."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            hashes, ends = terms_of(batch.column(0).to_pylist())
            found = [np.unique(hashes[a:b]) for a, b in zip([0, *ends], ends)]
            terms, n = np.unique(np.concatenate(found), return_counts=True)
            if among is not None:
                keep = np.isin(terms, among)
                terms, n = terms[keep], n[keep]
            yield pa.RecordBatch.from_arrays([pa.array(terms.view(np.int64)), pa.array(n)], ["term", "n"])
    return run


def _vectors(terms: np.ndarray):
    """Rows (id, text) become (id, places of its terms in the sorted array ``terms``, 1 + log of their number)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Most strings are no terms; a table of their lowest bits tells so quickly.
        low = np.uint64((1 << 20) - 1)
        maybe = np.zeros(1 << 20, bool)
        maybe[terms & low] = True
        for batch in _slices(batches):
            hashes, ends = terms_of(batch.column(1).to_pylist())
            at = np.flatnonzero(maybe[hashes & low])
            place = np.searchsorted(terms, hashes[at])
            place[place == len(terms)] = 0
            right = terms[place] == hashes[at] if len(terms) else np.zeros(len(at), bool)
            text = np.searchsorted(ends, at[right], "right")
            found, n = np.unique(text * len(terms) + place[right], return_counts=True)
            text, place = np.divmod(found, max(1, len(terms)))
            offsets = np.searchsorted(text, np.arange(batch.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.ListArray.from_arrays(offsets, pa.array(place.astype(np.int32))),
                 pa.ListArray.from_arrays(offsets, pa.array((1 + np.log(n)).astype(np.float64)))], ["id", "terms", "weights"])
    return run


class BlockMaxIndex:
    """Examples by exact cosine.  ``vectors`` are pairs of term numbers and weights, none empty."""

    def __init__(self, vectors: list[tuple[np.ndarray, np.ndarray]], terms: int):
        # Examples with the same heaviest term become neighbours, which keeps the bounds of blocks tight.
        self.order = np.array(sorted(range(len(vectors)), key=lambda i: (int(vectors[i][0][np.argmax(vectors[i][1])]), i)), np.int64)
        blocks = -(-len(vectors) // BLOCK)
        sizes = np.array([len(vectors[i][0]) for i in self.order], np.int64)
        example = np.repeat(np.arange(len(sizes)), sizes)
        term = np.concatenate([vectors[i][0] for i in self.order]) if len(sizes) else np.empty(0, np.int64)
        weight = np.concatenate([vectors[i][1] / np.linalg.norm(vectors[i][1]) for i in self.order]) if len(sizes) else np.empty(0)
        by_term = np.lexsort((example, term))
        self.example, self.weight = example[by_term], weight[by_term]
        list_of = term[by_term].astype(np.int64) * blocks + self.example // BLOCK
        self.starts = np.searchsorted(list_of, np.arange(terms * blocks + 1))
        self.greatest = np.zeros((terms, blocks))
        np.maximum.at(self.greatest, np.divmod(list_of, max(1, blocks)), self.weight)

    def nearest(self, terms: np.ndarray, weights: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``count`` examples of greatest cosine, with it: nearest first, ties by place in the
        index, and only those that share a term."""
        weights = weights / np.linalg.norm(weights)
        bounds = weights @ self.greatest[terms]
        blocks = np.argsort(-bounds, kind="stable")
        blocks = blocks[bounds[blocks] > 0]
        found, cosines, at, step = np.empty(0, np.int64), np.empty(0), 0, 2
        while at < len(blocks):
            # A little slack, as sums in another order may round differently.
            if len(found) == count and bounds[blocks[at]] < cosines[-1] - 1e-12:
                break
            lists = (terms[:, None].astype(np.int64) * self.greatest.shape[1] + blocks[at:at + step]).ravel()
            sizes = self.starts[lists + 1] - self.starts[lists]
            before = np.cumsum(sizes) - sizes
            read = np.arange(sizes.sum()) + np.repeat(self.starts[lists] - before, sizes)
            weight = np.repeat(np.repeat(weights, len(blocks[at:at + step])), sizes)
            examples, number = np.unique(self.example[read], return_inverse=True)
            found = np.append(found, examples)
            cosines = np.append(cosines, np.bincount(number, weight * self.weight[read], len(examples)))
            best = np.lexsort((found, -cosines.round(12)))[:count]
            found, cosines = found[best], cosines[best]
            at, step = at + step, 2 * step
        return self.order[found], cosines


@dataclass(frozen=True)
class ToxicityModel:
    """What ``fit_toxicity`` learns."""

    terms: np.ndarray  # sorted hashes
    rarity: np.ndarray  # log(1 + N / df) of each
    index: BlockMaxIndex
    ids: np.ndarray  # of the examples in the index
    toxic: np.ndarray
    neighbours: int
    share: float  # of toxic examples
    without_terms: float  # probability for documents without any telling term
    curve: tuple[float, float] = (0.0, 1.0)

    def votes(self, own_id: int | None, terms: np.ndarray, weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        """The log-odds of the votes for toxic, and the voters with their cosines.
        A document doesn't vote for itself."""
        near, cosines = self.index.nearest(terms, weights * self.rarity[terms], self.neighbours + 1)
        other = self.ids[near] != own_id if own_id is not None else np.ones(len(near), bool)
        near, cosines = near[other][:self.neighbours], cosines[other][:self.neighbours]
        weight = cosines ** 2
        yes = weight[self.toxic[near]].sum()
        # Distant examples say little, so half a vote goes to the share of toxic ones.
        return float(np.log((yes + PRIOR * self.share) / (weight.sum() - yes + PRIOR * (1 - self.share)))), near, cosines

    def probability(self, odds: float) -> float:
        return float(1 / (1 + np.exp(-self.curve[0] - self.curve[1] * odds)))


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Constant and slope of a logistic regression of ``y`` on ``x``, by Newton's method."""
    rows, w = np.stack([np.ones(len(x)), x], axis=1), np.array([0.0, 1.0])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(rows @ w, -30, 30)))
        # A small penalty on leaving (0, 1) keeps the curve finite if votes separate the examples.
        slope = rows.T @ (p - y) + 0.1 * (w - [0.0, 1.0])
        w = w - np.linalg.solve(rows.T @ (rows * (p * (1 - p))[:, None]) + 0.1 * np.eye(2), slope)
    return float(w[0]), float(w[1])


def document_vectors(docs: DataFrame, terms: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Places and logarithmic counts of the telling terms in each document."""
    return docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text")).mapInArrow(
        _vectors(terms), "id bigint, terms array<int>, weights array<double>")


def telling_terms(examples: DataFrame, most: int, least: float = 15.0) -> np.ndarray:
    """The sorted hashes of the ``most`` terms whose presence goes with toxic rows of
    ``examples`` (text, toxic), with a chi-square of ``least`` or more."""
    sizes = {r["toxic"]: r["n"] for r in examples.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    if len(sizes) < 2:
        return np.empty(0, np.uint64)
    yes, no = sizes[True], sizes[False]

    def counted(toxic: bool, among: np.ndarray | None) -> DataFrame:
        return (examples.where(F.col("toxic") == toxic).select("text").mapInArrow(_count_terms(among), "term bigint, n bigint")
                .groupBy("term").agg(F.sum("n").alias("n")))

    # A term in t toxic examples and no other has a chi-square of t * no / yes, or a little more.
    inside = stored(counted(True, None).where(F.col("n") * (yes + no) / yes >= least), "toxic-terms")
    among = np.array([r["term"] for r in inside.select("term").toLocalIterator()], np.int64).view(np.uint64)
    a, b = F.col("n").cast("double"), F.coalesce("_other", F.lit(0)).cast("double")
    chi = (yes + no) * F.pow(a * no - b * yes, 2) / ((a + b) * (yes + no - a - b) * float(yes * no))
    best = (inside.join(counted(False, among).select("term", F.col("n").alias("_other")), "term", "left")
            .where((a * no > 4 * b * yes) & (a + b < yes + no)).select("term", chi.alias("chi")).where(F.col("chi") >= least)
            .orderBy(F.desc("chi"), "term").limit(most).collect())
    return np.sort(np.array([r["term"] for r in best], np.int64).view(np.uint64))


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 label_col: str = "toxic", examples: int = 20_000, terms: int = 2_000,
                 neighbours: int = 15) -> tuple[ToxicityModel, DataFrame]:
    """A model of at most ``examples`` labelled documents and ``terms`` terms, and the vectors of all ``docs``.

    Labels other than 0 and 1 don't count; of several for an id, the highest does.
    Without labels of both kinds, all documents score the share of toxic ones, or 0."""
    known = (labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull()).groupBy(F.col(id_col).cast("bigint").alias("_id"))
             .agg((F.max(label_col) == 1).alias("toxic")).orderBy(F.xxhash64("_id"), "_id").limit(examples))
    known = F.broadcast(stored(known, "example-labels"))
    own_id = F.col(id_col).cast("bigint")
    texts = stored(docs.join(known, own_id == F.col("_id")).select(F.col(text_col).alias("text"), "toxic"), "example-texts")
    chosen = telling_terms(texts, terms)
    vectors = stored(document_vectors(docs, chosen, id_col, text_col), "toxicity-vectors")
    count = vectors.count()
    df = np.ones(len(chosen))
    for r in vectors.select(F.explode("terms").alias("t")).groupBy("t").agg(F.count(F.lit(1)).alias("n")).collect():
        df[r["t"]] = r["n"]
    rows = (vectors.join(known, F.col("id") == F.col("_id")).dropDuplicates(["id"])
            .select("id", "terms", "weights", "toxic").orderBy("id").collect())
    told = [r for r in rows if r["terms"]]
    rest = [r["toxic"] for r in rows if not r["terms"]]
    rarity = np.log(1 + count / df)
    pairs = [(np.array(r["terms"], np.int64), np.array(r["weights"]) * rarity[r["terms"]]) for r in told]
    toxic = np.array([r["toxic"] for r in told], bool)
    without = (sum(rest) + 0.5 * bool(told)) / (len(rest) + bool(told)) if rows else 0.0
    model = ToxicityModel(chosen, rarity, BlockMaxIndex(pairs, len(chosen)), np.array([r["id"] for r in told], np.int64),
                          toxic, neighbours, sum(r["toxic"] for r in rows) / max(1, len(rows)), without)
    if told:
        odds = np.array([model.votes(r["id"], np.array(r["terms"], np.int64), np.array(r["weights"]))[0] for r in told])
        model = ToxicityModel(**{**model.__dict__, "curve": _logistic(odds, toxic.astype(float))})
    return model, vectors


def _score(model: ToxicityModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[tuple, tuple] = {}
        for batch in batches:
            out = []
            ids = batch.column(0).to_pylist()
            for own_id, terms, weights in zip(ids, batch.column(1), batch.column(2)):
                if not len(terms):
                    out.append((model.without_terms, [], []))
                    continue
                terms, weights = terms.values.to_numpy(), weights.values.to_numpy()
                odds, near, cosines = model.votes(own_id, terms, weights)
                out.append((model.probability(odds), model.ids[near].tolist(), cosines.tolist()))
            scores, near, cosines = zip(*out) if out else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(scores, pa.float64()), pa.array(near, pa.list_(pa.int64())),
                 pa.array(cosines, pa.list_(pa.float64()))], ["id", "score", "nearest", "cosines"])
    return run


def score_toxicity(vectors: DataFrame, model: ToxicityModel, id_col: str = "doc_id") -> DataFrame:
    """One row per document: its id, ``score`` (the probability that it is toxic), ``predicted`` (1 from a
    half on), and as evidence the ids of the ``nearest`` examples with their ``cosines``.
    Empty and NULL texts score like all documents without a telling term."""
    return (vectors.mapInArrow(_score(model), "id bigint, score double, nearest array<bigint>, cosines array<double>")
            .select(F.col("id").alias(id_col), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "nearest", "cosines"))


def toxic_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """How likely each document is toxic.  A fifth of the ids is held out: their labels aren't learned from."""
    docs, labels = read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model, vectors = fit_toxicity(docs, labels.where(~held_out))
    return score_toxicity(vectors, model).select("doc_id", held_out.alias("held_out"), "score", "predicted", "nearest", "cosines")

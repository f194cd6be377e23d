"""Quality classifier by co-training.

Two classifiers see different views of a document: one the content of its text
(letters, symbols, words), one the page's metadata (language, source, length and layout).  Both
start from the labelled documents.  In each round, each labels the unlabelled
documents that it is sure about for the other one, which then learns from them
too.  At the end a third model, fitted to the true labels, calibrates and
combines the two scores.

All three are logistic regressions, so the combined score is one expression
over columns, and scoring a document needs no join and no Python.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from layerhouse.llm.license_scan import UPPER
from layerhouse.llm.text import WHITE_SPACE, read_table, stored, words

PUNCTUATION = ".,;:!?'\"()-"
DIGITS = "0123456789"
OTHER_ASCII = "#$%&*+/<=>@[\\]^_`{|}~"

# Columns with categories, and the number of classes that the values of each are hashed to.
CATEGORIES = ("lang", "source")
CLASSES = 128


def _share(of: str) -> Column:
    """Fraction of the text's characters that are one of ``of``."""
    left = F.length(F.translate("_text", of, ""))
    return 1 - left / F.greatest(F.length("_text"), F.lit(1))


def content_view() -> dict[str, Column]:
    count = F.greatest(F.size("_words"), F.lit(1))
    return {
        "capitals": _share(UPPER), "punctuation": _share(PUNCTUATION), "digits": _share(DIGITS),
        "symbols": _share(OTHER_ASCII), "spaces": _share(WHITE_SPACE),
        "distinct": F.size(F.array_distinct("_words")) / F.sqrt(count),
    }


def metadata_view() -> dict[str, Column]:
    lines = F.size(F.split("_text", "\n"))
    return {
        "length": F.log1p(F.length("_text")), "lines": F.log(lines),
        "line_length": F.log1p(F.length("_text") / lines),
    }


def categories() -> dict[str, Column]:
    """The class of each category, which belongs to the metadata too; NULL has
    the first one for itself."""
    return {c: F.when(F.col(c).isNull(), 0).otherwise(1 + F.pmod(F.xxhash64(c), F.lit(CLASSES - 1))).cast("int")
            for c in CATEGORIES}


def with_views(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with one column for each statistic and category of both views."""
    texts = docs.withColumn("_text", F.coalesce(F.col(text_col), F.lit(""))).withColumn("_words", words(F.col("_text")))
    numbers = {f"_{k}": v.cast("double") for k, v in (content_view() | metadata_view()).items()}
    return texts.withColumns(numbers | {f"_{k}": v for k, v in categories().items()}).drop("_text", "_words")


@dataclass(frozen=True)
class LogOdds:
    """Log-odds that are linear in some columns, plus a weight for the class in
    each column of ``by_class``."""

    constant: float
    weights: dict[str, float]
    by_class: dict[str, list[float]] = field(default_factory=dict)

    def column(self) -> Column:
        terms = [F.col(k) * v for k, v in self.weights.items()]
        terms += [F.get(F.lit(v), F.col(k)) for k, v in self.by_class.items()]
        return reduce(lambda a, b: a + b, terms, F.lit(self.constant))


def _vectors(rows: DataFrame, names: Sequence[str], classes: Sequence[str], to: str) -> DataFrame:
    """``rows`` with a sparse vector ``to`` of the columns ``names`` and a place for each class of ``classes``."""
    def one_hot(column: str) -> Column:
        return F.transform(F.sequence(F.lit(0), F.lit(CLASSES - 1)), lambda i: (F.col(column) == i).cast("double"))

    dense = rows.withColumn("_dense", array_to_vector(F.concat(F.array(*names), *map(one_hot, classes))))
    return VectorAssembler(inputCols=["_dense"], outputCol=to).transform(dense).drop("_dense")


def _fit(rows: DataFrame, vector: str, names: Sequence[str], label: str, classes: Sequence[str] = ()) -> LogOdds:
    """A logistic regression of ``label`` (0, 1 or NULL) on ``vector``, which
    ``_vectors`` made of ``names`` and ``classes``."""
    model = LogisticRegression(featuresCol=vector, labelCol=label, regParam=1e-4, maxIter=1000, tol=1e-6
                               ).fit(rows.where(F.col(label).isNotNull()).select(vector, label))
    # With labels of one kind only, the intercept is infinite.
    constant = max(-50.0, min(50.0, float(model.intercept)))
    found = [float(x) for x in model.coefficients.toArray()]
    starts = range(len(names), len(found), CLASSES)
    return LogOdds(constant, dict(zip(names, found)), {c: found[i:i + CLASSES] for c, i in zip(classes, starts)})


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                label_col: str = "quality", rounds: int = 2, sure: float = 4.0) -> LogOdds:
    """The log-odds that a document is good, over the columns of ``with_views``.

    A view labels a document for the other one if its log-odds are beyond
    ``sure`` on either side.  Labels other than 0 and 1 don't count; of
    several labels for an id, the lowest does.  Without any label, every
    document is as likely good as bad."""
    content, metadata, classes = ([f"_{k}" for k in view()] for view in (content_view, metadata_view, categories))
    known = (labels.where(F.col(label_col).isin(0, 1)).groupBy(F.col(id_col).alias("_labelled"))
             .agg(F.min(label_col).cast("double").alias("_label")))
    views = with_views(docs, text_col).select(F.col(id_col).alias("_id"), *content, *metadata, *classes)
    rows = (views.join(known, F.col("_id") == F.col("_labelled"), "left")
            .select("_label", *content, *metadata, *classes))
    # The fits read this small table over and over.
    rows = stored(_vectors(_vectors(rows, content, (), "_content"), metadata, classes, "_metadata"), "quality-views")
    labelled = rows.where("_label IS NOT NULL")
    if labelled.isEmpty():
        return LogOdds(0.0, {})
    by_content = _fit(labelled, "_content", content, "_label")
    by_metadata = _fit(labelled, "_metadata", metadata, "_label", classes)
    for _ in range(rounds):
        taught = []
        for teacher in (by_metadata, by_content):
            odds = teacher.column()
            guess = F.when(odds > sure, 1.0).when(odds < -sure, 0.0)
            taught.append(rows.withColumn("_taught", F.coalesce("_label", guess)))
        by_content = _fit(taught[0], "_content", content, "_taught")
        by_metadata = _fit(taught[1], "_metadata", metadata, "_taught", classes)
    both = labelled.select("_label", by_content.column().alias("c"), by_metadata.column().alias("m"))
    last = _fit(_vectors(both, ["c", "m"], (), "_both"), "_both", ["c", "m"], "_label")
    c, m = last.weights["c"], last.weights["m"]
    return LogOdds(last.constant + c * by_content.constant + m * by_metadata.constant,
                   {k: c * v for k, v in by_content.weights.items()} | {k: m * v for k, v in by_metadata.weights.items()},
                   {k: [m * x for x in v] for k, v in by_metadata.by_class.items()})


def score_quality(docs: DataFrame, model: LogOdds, text_col: str = "text", least: float = 0.5) -> DataFrame:
    """``docs`` with ``score``, the probability that the document is good, and
    ``kept``, whether it is at least ``least``.  NULL counts as an empty text."""
    views = [f"_{k}" for k in content_view() | metadata_view() | categories()]
    scored = with_views(docs, text_col).withColumn("score", 1 / (1 + F.exp(-model.column())))
    return scored.withColumn("kept", F.col("score") >= least).drop(*views)


def classified_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The probability that each document is of good quality, learned from the
    documents that have labels."""
    docs, labels = read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "labels")
    return score_quality(docs, fit_quality(docs, labels)).select("doc_id", "score", "kept")

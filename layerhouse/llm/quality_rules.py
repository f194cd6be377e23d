"""Quality rules: robust multivariate outliers.

Fixed rules reject very short and very repetitive texts.  For the others, each
language and source gets its own robust centre and covariance of a vector of
transformed text statistics, and documents far from the centre are rejected by
their Mahalanobis distance.

The estimate is the minimum covariance determinant: the mean and covariance of
the share ``support`` of the group's documents that lie closest together.  It
is found by concentration steps.  Each step measures all distances from the
last estimate and takes the moments of the closest documents.  Distances fall
into narrow logarithmic bins, so a step is one aggregation with sums per group
and bin: a source with a third of all documents costs no more than another.
A least variance is added to every covariance, which keeps it invertible, lets
small groups keep their documents, and stops tiny differences from counting in
groups where a statistic is almost constant.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from layerhouse.llm.text import WHITE_SPACE, read_table, stored, without_white_space, words

SYMBOLS = "#*$%&|<>"

# The statistics of the outlier vector, with the least standard deviation of each.
VECTOR = {"length": 1.0, "word_length": 0.1, "symbols": 0.025, "repeated_lines": 0.25, "repeated_words": 0.2}


def text_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    group_cols: tuple[str, ...] = ("lang", "source")) -> DataFrame:
    """Per row: id, group columns, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_lines``, ``n_dup_lines`` and ``n_repeat_words``, all over whole texts.

    Repeated words are found by sorting the hashes of the text's 3-word
    windows, with the window's place in the lowest bits of each number."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    base = docs.select(F.col(id_col), *group_cols, text.alias("_text"), words(F.col(text_col)).alias("_words"))
    places = F.length(F.bin(F.size("_words")))
    w = F.col("_words")
    window = F.transform(F.slice(w, 1, F.greatest(F.size(w) - 2, F.lit(0))),
                         lambda x, i: F.call_function("shiftleft", F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2)),
                                                      F.col("_bits")).bitwiseOR(i.cast("bigint")))
    lines = F.filter(F.split("_text", "\n"), lambda x: F.btrim(x, F.lit(WHITE_SPACE)) != "")
    counted = (base.withColumn("_bits", places)
               .select(id_col, *group_cols, "_bits",
                       F.size("_words").cast("bigint").alias("n_words"),
                       F.length(without_white_space(F.col("_text"))).cast("bigint").alias("word_chars"),
                       (F.length("_text") - F.length(F.translate("_text", SYMBOLS, ""))).cast("bigint").alias("n_symbols"),
                       lines.alias("_lines"), F.sort_array(window).alias("_windows")))
    s, bits = F.col("_windows"), F.col("_bits")
    high = lambda x: F.call_function("shiftright", x, bits)
    place = lambda x: x - F.call_function("shiftleft", high(x), bits)
    twice = F.filter(s, lambda x, i: F.coalesce(high(x) == high(F.get(s, i + 1)), F.lit(False))
                     | F.coalesce(high(x) == high(F.get(s, i - 1)), F.lit(False)))
    at = counted.select("*", F.sort_array(F.transform(twice, place)).alias("_at"))
    a = F.col("_at")
    covered = F.transform(a, lambda x, i: F.least(F.coalesce(F.get(a, i + 1) - x, F.lit(3)), F.lit(3)))
    return at.select(
        id_col, *group_cols, "n_words", "word_chars", "n_symbols",
        F.size("_lines").cast("bigint").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint").alias("n_dup_lines"),
        F.aggregate(covered, F.lit(0).cast("bigint"), lambda x, y: x + y).alias("n_repeat_words"))


def _vector() -> dict[str, Column]:
    c = F.col
    return {
        "length": F.log1p(c("n_words").cast("double")),
        "word_length": F.log1p(c("word_chars") / F.greatest(c("n_words"), F.lit(1))),
        "symbols": F.sqrt(c("n_symbols") / F.greatest(c("word_chars"), F.lit(1))),
        "repeated_lines": F.sqrt(c("n_dup_lines") / F.greatest(c("n_lines"), F.lit(1))),
        "repeated_words": F.sqrt(c("n_repeat_words") / F.greatest(c("n_words"), F.lit(1))),
    }


def _with_distance(rows: DataFrame, names: list[str], out: str) -> DataFrame:
    """Adds the squared Mahalanobis distance of x from the mean m, by forward
    substitution with the Cholesky factor l of the covariance."""
    steps = []
    for i, a in enumerate(names):
        done = "".join(f" - l_{a}_{b} * y_{b}" for b in names[:i])
        steps.append(f"(x_{a} - m_{a}{done}) / l_{a}_{a} AS y_{a}")
    total = " + ".join(f"y_{a} * y_{a}" for a in names)
    return rows.selectExpr("*", *steps, f"{total} AS {out}").drop(*[f"y_{a}" for a in names])


def _factorise(moments: DataFrame, names: list[str]) -> DataFrame:
    """Adds the mean m_* and the Cholesky factor l_*_* of the covariance to
    rows of the sums n, s_* and q_*_*."""
    steps = [f"s_{a} / n AS m_{a}" for a in names]
    for i, a in enumerate(names):
        for j, b in enumerate(names[:i + 1]):
            done = "".join(f" - l_{a}_{c} * l_{b}_{c}" for c in names[:j])
            rest = f"(q_{a}_{b} - s_{a} * s_{b} / n) / n{done}"
            # Without rounding errors, no pivot is below the least variance.
            least = VECTOR[a] ** 2
            steps.append(f"sqrt(greatest({rest} + {least}D, {least}D)) AS l_{a}_{a}" if a == b
                         else f"({rest}) / l_{b}_{b} AS l_{a}_{b}")
    return moments.selectExpr("*", *steps)


def outlier_distances(stats: DataFrame, group_cols: tuple[str, ...] = ("lang", "source"),
                      support: float = 0.75, steps: int = 6) -> DataFrame:
    """``stats`` with ``distance``, the squared Mahalanobis distance from the
    robust centre of the row's group, scaled so that the group's median is
    that of a normal distribution.  NULL is a group value of its own."""
    names = list(VECTOR)
    keys = [f"_g{i}" for i in range(len(group_cols))]
    rows = stats.select("*", *[F.to_json(F.struct(F.col(g).alias("v"))).alias(k) for g, k in zip(group_cols, keys)],
                        *[v.alias(f"x_{a}") for a, v in _vector().items()])
    pairs = [(a, b) for i, a in enumerate(names) for b in names[:i + 1]]
    sums = {"n": "count(1)"} | {f"s_{a}": f"sum(x_{a})" for a in names}
    sums |= {f"q_{a}_{b}": f"sum(x_{a} * x_{b})" for a, b in pairs}
    moments = [F.expr(v).alias(k) for k, v in sums.items()]
    factors = [*[f"m_{a}" for a in names], *[f"l_{a}_{b}" for a, b in pairs]]
    start = rows.groupBy(*keys).agg(*moments)
    fit = stored(_factorise(start, names).select(*keys, *factors), "outlier-start")
    width = 16  # bins for each factor e of distance
    upward = Window.partitionBy(*keys).orderBy("_bin")
    every = Window.partitionBy(*keys)
    for step in range(steps):
        # The share shrinks to `support` over the first steps, so that a dense
        # cluster of outliers can't hold the first estimate.
        share = max(support, 1 - (1 - support) * (step + 1) / max(1, steps - 2))
        bins = (_with_distance(rows.join(fit, keys), names, "_far")
                .withColumn("_bin", F.floor(width * F.log(F.col("_far") + 1e-6)))
                .groupBy(*keys, "_bin").agg(*moments))
        running = bins.select(*keys, "_bin", F.sum("n").over(every).alias("_all"),
                              *[F.sum(k).over(upward).alias(k) for k in sums])
        enough = F.col("n") >= share * F.col("_all")
        half = F.col("n") >= 0.5 * F.col("_all")
        core = running.groupBy(*keys).agg(
            *[F.min_by(k, F.when(enough, F.col("_bin"))).alias(k) for k in sums],
            F.min(F.when(half, F.col("_bin"))).alias("_median"))
        fit = stored(_factorise(core, names).select(*keys, "_median", *factors), "outlier-step")
    # The median distance of a normal vector of p parts is about p (1 - 2 / 9p)^3.
    p = len(names)
    scale = F.greatest(F.exp((F.col("_median") + 1) / width) / (p * (1 - 2 / (9 * p)) ** 3), F.lit(1.0))
    return (_with_distance(rows.join(fit, keys), names, "_far")
            .select(*stats.columns, (F.col("_far") / scale).alias("distance")))


def quality_verdicts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     group_cols: tuple[str, ...] = ("lang", "source"), cutoff: float = 40.0) -> DataFrame:
    """One row per row of ``docs``: its text statistics, ``base_failed`` (under
    50 words, or more than half of the words in repeated 3-word windows),
    ``distance`` and ``kept``.

    A row is kept if it passes the fixed rules and its squared distance is at
    most ``cutoff``.  Rows that fail the fixed rules take no part in the
    estimates and have no distance.  NULL texts have no words and so fail."""
    stats = stored(text_statistics(docs, id_col, text_col, group_cols).withColumn(
        "base_failed", (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))),
        "text-statistics")
    judged = outlier_distances(stats.where(~F.col("base_failed")), group_cols)
    failed = stats.where("base_failed").withColumn("distance", F.lit(None).cast("double"))
    return judged.unionByName(failed).withColumn(
        "kept", ~F.col("base_failed") & F.coalesce(F.col("distance") <= cutoff, F.lit(False)))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which documents pass the quality rules, with their statistics."""
    return quality_verdicts(read_table(spark, source_dir, "documents"))

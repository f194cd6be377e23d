"""Repeated runs of lines, found by winnowing.

A run counts if it has ``run`` lines, or fewer that hold a long passage.  Each
such run has a fingerprint, the smallest hash among its lines.
Equal runs have equal fingerprints, so every repeated run is found among the
lines that share one; runs whose fingerprint comes from one line only, which
are most, are dropped before runs are compared.  Of equal runs the
first one, by document id and line, stays.  Later ones extend both ways as
long as the lines next to them belong to repeated runs too, and are deleted.

Only hashes are shuffled, and each grouping combines before its shuffle, so a
notice in a third of all documents doesn't burden one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from layerhouse.llm.text import WHITE_SPACE, read_table, stored, words


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", run: int = 3,
                        passage: int = 50) -> DataFrame:
    """One row per row of ``docs``: its id, ``n_lines``, ``n_removed`` lines in
    ``n_runs`` runs, and ``text`` without them.

    A run has at least ``run`` lines, or more than ``passage`` words.  Lines are
    equal if they are so without outer white space.  Runs of blank lines alone
    don't count.  NULL stays NULL and has no lines.  A document
    whose lines all repeat keeps an empty text.  Ids must be distinct."""
    lines = F.split(F.col(text_col), "\n")
    trimmed = F.transform(lines, lambda x: F.btrim(x, F.lit(WHITE_SPACE)))
    hashed = stored(docs.select(F.col(id_col).alias("id"), F.transform(trimmed, lambda x: F.xxhash64(x)).alias("h"),
                                F.transform(trimmed, lambda x: F.size(words(x))).alias("w")), "line-hashes")
    h, blank = F.col("h"), F.xxhash64(F.lit(""))

    def runs_of(n: int) -> Column:
        """All runs of ``n`` lines that count."""
        starts = F.slice(F.sequence(F.lit(0), F.size(h) - 1), 1, F.greatest(F.size(h) - n + 1, F.lit(0)))
        if n < run:
            starts = F.filter(starts, lambda s: sum(F.get("w", s + i) for i in range(n)) > passage)
        return F.transform(starts, lambda s: F.struct(
            s.alias("at"), (s + n).alias("stop"), F.array_min(F.slice(h, s + 1, n)).alias("mark"),
            (s + F.array_position(F.slice(h, s + 1, n), F.array_min(F.slice(h, s + 1, n)))).alias("line"),
            F.array_max(F.slice(h, s + 1, n)).alias("top"), F.xxhash64(F.slice(h, s + 1, n)).alias("key")))

    runs = (hashed.select("id", F.explode_outer(F.concat(*map(runs_of, range(1, run + 1)))).alias("r")).select("id", "r.*")
            .where((F.col("mark") != blank) | (F.col("top") != blank)).drop("top"))
    # Several runs around a line have it as their mark, so lines count, not runs.
    line = F.struct("id", "line")
    shared = runs.groupBy("mark").agg(F.min(line).alias("a"), F.max(line).alias("b")).where("a != b").select("mark")
    found = runs.join(shared, "mark").select("id", "at", "stop", "key")
    first = (found.groupBy("key").agg(F.min(F.struct("id", "at", "stop")).alias("first"), F.count(F.lit(1)).alias("n"))
             .where("n > 1").select("key", "first"))
    later = (found.join(first, "key").where((F.col("id") > F.col("first.id")) | (F.col("at") >= F.col("first.stop"))))
    along = Window.partitionBy("id").orderBy("at", "stop")
    before = F.max("stop").over(along.rowsBetween(Window.unboundedPreceding, -1))
    islands = (later.select("id", "at", "stop").withColumn("_new", F.coalesce(F.col("at") > before, F.lit(True)))
               .withColumn("_island", F.sum(F.col("_new").cast("int")).over(along))
               .groupBy("id", "_island").agg(F.min("at").alias("start"), F.max("stop").alias("stop"))
               .groupBy("id").agg(F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("gone")))
    gone = stored(islands.withColumnRenamed("id", "_id"), "repeated-lines")
    g = F.col("gone")
    keep_from = F.concat(F.array(F.lit(0)), F.transform(g, lambda x: x["stop"]))
    keep_to = F.concat(F.transform(g, lambda x: x["start"]), F.array(F.size("lines")))
    rest = F.flatten(F.zip_with(keep_from, keep_to, lambda a, b: F.slice("lines", a + 1, b - a)))
    removed = F.aggregate(g, F.lit(0), lambda n, x: n + x["stop"] - x["start"])
    return (docs.select(F.col(id_col), F.col(text_col).alias("text"), lines.alias("lines"))
            .join(gone, F.col(id_col) == F.col("_id"), "left")
            .select(id_col, F.coalesce(F.size("lines"), F.lit(0)).alias("n_lines"),
                    F.coalesce(removed, F.lit(0)).alias("n_removed"), F.coalesce(F.size(g), F.lit(0)).alias("n_runs"),
                    F.when(g.isNull(), F.col("text")).otherwise(F.array_join(rest, "\n")).alias("text")))


def documents_without_repeated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """The documents without runs of lines that an earlier place holds too."""
    return drop_repeated_lines(read_table(spark, source_dir, "documents"))

"""Mixing sources to target weights by a hypergeometric splitting tree.

Every source gets a target number of words.  Its documents fall into blocks by
a hash, which is a random permutation that every rerun repeats; a source above
its size is passed over twice, each time in another permutation.  Whole blocks
are taken up to the target, and the last one in part.

The taken blocks are dealt to output shards of equal length by a splitting
tree.  At each node, a multivariate hypergeometric draw divides the exact block
numbers of all sources between the left and the right half of the shards.  A
task finds the blocks of its shards by walking down from the root with seeded
draws, so no list of all blocks is needed in one place.  Each shard orders its
documents by another hash, a local shuffle.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from layerhouse.llm.text import DOCUMENT_COLUMNS, read_table, stored, words

# Workers that can't import this package get the functions themselves.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

WEIGHTS = (5.0, 2.0, 1.0)
PASSES = 2  # times that a document can be taken


def share_targets(sizes: Sequence[int], weights: Sequence[float], total: float) -> list[float]:
    """Splits ``total`` by weight; a share stops at ``PASSES`` times its size,
    and the excess is shared by the others in the same way."""
    targets = [0.0] * len(sizes)
    left, weight = float(total), float(sum(weights))
    for i in sorted(range(len(sizes)), key=lambda i: sizes[i] / weights[i]):
        targets[i] = min(float(PASSES * sizes[i]), left * weights[i] / weight) if weight > 0 else 0.0
        left, weight = left - targets[i], weight - weights[i]
    return targets


def shard_blocks(blocks: Sequence[int], shards: int, shard: int, seed: int) -> list[tuple[int, int]]:
    """For each source the range of its blocks that ``shard`` gets.  Blocks of
    source i are numbered from 0 to ``blocks[i]`` - 1."""
    first, count = np.zeros(len(blocks), np.int64), np.array(blocks, np.int64)
    low, high = 0, shards
    while high - low > 1:
        middle = (low + high) // 2
        wanted = int(count.sum()) * (middle - low) // (high - low)
        rng = np.random.default_rng([seed, low, high])
        left = rng.multivariate_hypergeometric(count, wanted, method="marginals")
        if shard < middle:
            high, count = middle, left
        else:
            low, first, count = middle, first + left, count - left
    return list(zip(first.tolist(), (first + count).tolist()))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                amount: float = 1.5, weights: Sequence[float] = WEIGHTS, block_words: int = 250_000,
                shard_blocks_each: int = 8, seed: int = 7) -> tuple[DataFrame, DataFrame]:
    """Two tables: the documents with their sizes, and the mix.

    The first has one row per row of ``docs``: id, ``source``, ``size`` (words
    of the whole text), ``source_size`` and ``target`` of its source.  The
    second has one row for each time that a document is taken: id, ``pass``,
    ``shard`` and ``place``, by which the shard is shuffled.

    Sources in code-point order, NULL last, weigh ``weights``, repeated, and
    share ``amount`` times all words.  NULL texts have no words and are taken
    with any block they fall into.  One row per source passes through the
    driver; rows that repeat an id are taken together."""
    spark = docs.sparkSession
    kind = dict(docs.dtypes)[source_col]
    sized = stored(docs.select(id_col, F.col(source_col).alias("source"),
                               F.size(words(F.col(text_col))).cast("bigint").alias("size")), "document-sizes")
    found = sized.groupBy("source").agg(F.sum("size").alias("n")).orderBy(F.col("source").asc_nulls_last()).collect()
    sizes = [r["n"] for r in found]
    targets = share_targets(sizes, [weights[i % len(weights)] for i in range(len(found))], amount * sum(sizes))
    strata = []  # a source's documents in one pass over them
    for r, size, target in zip(found, sizes, targets):
        for again in range(PASSES):
            wanted = min(max(target - again * size, 0.0), float(size))
            strata.append((len(strata), r["source"], again, max(1, math.ceil(size / block_words)), wanted, size, target))
    table = spark.createDataFrame(strata, f"stratum int, source {kind}, pass int, blocks int, wanted double, "
                                          "source_size bigint, target double")
    mine = F.col("s.source").eqNullSafe(F.col("t.source"))
    listed = (sized.alias("s").join(table.where("pass = 0").alias("t"), mine)
              .select(f"s.{id_col}", "s.source", "size", "source_size", "target"))
    dealt = (sized.alias("s").join(table.where("wanted > 0").alias("t"), mine)
             .select(f"s.{id_col}", "size", "stratum", "pass", "blocks", "wanted",
                     F.xxhash64(f"s.{id_col}", "pass", F.lit(seed)).alias("_order"))
             .withColumn("block", F.pmod(F.xxhash64("_order"), F.col("blocks")).cast("int")))
    upward = Window.partitionBy("stratum").orderBy("block")
    block_sizes = (dealt.groupBy("stratum", "block").agg(F.sum("size").alias("_n"), F.first("wanted").alias("_wanted"))
                   .withColumn("_before", F.sum("_n").over(upward) - F.col("_n"))
                   .where((F.col("_before") < F.col("_wanted")))
                   .select("stratum", "block", (F.col("_wanted") - F.col("_before")).alias("_room"),
                           (F.col("_before") + F.col("_n") <= F.col("_wanted")).alias("_whole")))
    block_sizes = stored(block_sizes, "mix-blocks")
    quota = {r["stratum"]: r["n"] for r in
             block_sizes.groupBy("stratum").agg((F.max("block") + 1).alias("n")).collect()}
    quotas = [quota.get(i, 0) for i in range(len(strata))]
    shards = max(1, math.ceil(sum(quotas) / shard_blocks_each))

    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for shard in batch["id"]:
                ranges = shard_blocks(quotas, shards, int(shard), seed)
                rows = [(i, block, int(shard)) for i, (a, b) in enumerate(ranges) for block in range(a, b)]
                yield pd.DataFrame(rows, columns=["stratum", "block", "shard"])

    plan = spark.range(shards).mapInPandas(walk, "stratum int, block int, shard int")
    taken = dealt.join(block_sizes, ["stratum", "block"])
    # In a block that is taken in part, a document counts if its middle is within the room.
    inside = Window.partitionBy("stratum", "block").orderBy("_order", id_col).rowsBetween(Window.unboundedPreceding, 0)
    part = (taken.where(~F.col("_whole")).withColumn("_upto", F.sum("size").over(inside))
            .where(F.col("_upto") - F.col("size") / 2 <= F.col("_room")).drop("_upto"))
    mix = (taken.where("_whole").unionByName(part).join(plan, ["stratum", "block"])
           .select(id_col, "pass", "shard", F.xxhash64("_order", F.lit(seed + 1)).alias("place")))
    return listed, mix


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                    **options) -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them, each shard's rows
    together and shuffled.  Rows without an id go by their text and source."""
    content = F.sha2(F.to_json(F.struct(F.col(text_col).alias("text"), F.col(source_col).alias("source"))), 256)
    keyed = docs.withColumn("_key", F.struct(F.col(id_col).alias("id"), F.when(F.col(id_col).isNull(), content).alias("content")))
    _, mix = mix_sources(keyed, "_key", text_col=text_col, source_col=source_col, **options)
    # A set, as equal rows without an id share their key.
    chosen = (mix.groupBy(F.col("_key").alias("_taken"))
              .agg(F.collect_set(F.struct("pass", "shard", "place")).alias("_places")))
    return (keyed.join(chosen, F.col("_key") == F.col("_taken"))
            .select(*docs.columns, F.explode("_places").alias("_place"))
            .repartition("_place.shard").sortWithinPartitions("_place.shard", "_place.place")
            .select(*docs.columns))


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of each document a training mix takes."""
    docs = read_table(spark, source_dir, "documents").select(*DOCUMENT_COLUMNS)
    listed, mix = mix_sources(docs)
    times = mix.groupBy("doc_id").agg(F.count(F.lit(1)).alias("times"))
    return (listed.join(times, "doc_id", "left")
            .select("doc_id", "size", "source_size", "target",
                    (F.col("size") * F.coalesce("times", F.lit(0))).alias("taken")))

"""License texts found by diagonal voting.

Every rolling word k-gram of every document joins the k-grams of a few
license templates.  A hit at document word ``i`` and template word ``j`` votes
for the diagonal ``i - j``, the place where the template would start.  Votes
are gathered per diagonal, and neighbouring diagonals merge (an inserted or
missing word shifts the rest of a notice by one).  Each merged span is then
verified: only hits that follow the template in order count, each place of it
once, so words that repeat add nothing.  Short phrases need every vote on one
diagonal, so they are found exactly where their words stand consecutively.

The templates are a fixed list in this module, so they are broadcast; the
k-grams of the documents stream past them and only hits are shuffled.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from layerhouse.llm.text import read_table

WORD_BREAK = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Phrases that name a license, with its label.
PHRASES = (
    ("gnu general public license", "gpl"),
    ("apache license", "apache"),
    ("cc by", "cc-by"),
    ("mit license", "mit"),
)

# Passages of common license texts, with their labels.
NOTICES = (
    ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
     "and associated documentation files, to deal in the Software without restriction", "mit"),
    ("The above copyright notice and this permission notice shall be included in all copies or "
     "substantial portions of the Software", "mit"),
    ("Permission to use, copy, modify, and/or distribute this software for any purpose with or "
     "without fee is hereby granted", "isc"),
    ("Redistribution and use in source and binary forms, with or without modification, are permitted "
     "provided that the following conditions are met", "bsd"),
    ("Redistributions in binary form must reproduce the above copyright notice, this list of conditions "
     "and the following disclaimer in the documentation and/or other materials provided with the "
     "distribution", "bsd"),
    ("This program is free software: you can redistribute it and/or modify it under the terms of the "
     "GNU General Public License as published by the Free Software Foundation", "gpl"),
    ("you may not use this file except in compliance with the License. You may obtain a copy of the "
     "License at", "apache"),
    ("Unless required by applicable law or agreed to in writing, software distributed under the License is "
     "distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or "
     "implied", "apache"),
    ("This Source Code Form is subject to the terms of the Mozilla Public License", "mpl"),
    ("This is free and unencumbered software released into the public domain", "unlicense"),
    ("This work is licensed under a Creative Commons Attribution International License", "cc-by"),
    ("licensed under CC BY-NC", "cc-by-nc"),
    ("licensed under CC BY-SA", "cc-by-sa"),
)

PHRASE_GRAM = 2
NOTICE_GRAM = 4
MARKER = -1  # template number of the marker that keeps every document in the result


def license_words(text: Column) -> Column:
    """Words of digits, letters and non-ASCII characters, with A-Z in lower case."""
    low = F.translate(F.coalesce(text, F.lit("")), UPPER, UPPER.lower())
    return F.array_remove(F.split(low, WORD_BREAK), "")


def _grams(words: Column, k: int) -> Column:
    """Hash of the ``k`` words from each position on."""
    return F.transform(words, lambda w, i: F.xxhash64(w, *[F.get(words, i + j) for j in range(1, k)]))


def _templates(spark: SparkSession) -> DataFrame:
    """(template, label, phrase, grams, at, hash): one row per template gram."""
    rows = []
    for n, (text, label) in enumerate(PHRASES + NOTICES):
        phrase = n < len(PHRASES)
        words = [w for w in re.split(WORD_BREAK, text.lower()) if w]
        k = PHRASE_GRAM if phrase else NOTICE_GRAM
        count = len(words) - k + 1
        rows += [(n, label, phrase, count, at, words[at:at + k]) for at in range(count)]
    table = spark.createDataFrame(
        rows, "template int, label string, phrase boolean, grams int, at int, words array<string>")
    hashes = F.when(F.col("phrase"), F.xxhash64(*[F.get("words", F.lit(i)) for i in range(PHRASE_GRAM)]))
    hashes = hashes.otherwise(F.xxhash64(*[F.get("words", F.lit(i)) for i in range(NOTICE_GRAM)]))
    marker = spark.range(1).select(
        F.lit(MARKER).alias("template"), F.lit("").alias("label"), F.lit(False).alias("phrase"),
        F.lit(1).alias("grams"), F.lit(0).alias("at"), F.lit(0).cast("bigint").alias("hash"))
    return table.withColumn("hash", hashes).drop("words").unionByName(marker)


def _longest_in_order(hits: Column) -> Column:
    """The most hits in a row whose template places rise, of an array of
    (start, at) pairs."""
    first = F.struct(F.lit(-1).alias("at"), F.lit(0).alias("run"), F.lit(0).alias("best"))

    def step(so_far: Column, hit: Column) -> Column:
        run = F.when(hit["at"] > so_far["at"], so_far["run"] + 1).otherwise(1)
        return F.struct(hit["at"].alias("at"), run.alias("run"), F.greatest(so_far["best"], run).alias("best"))

    return F.aggregate(F.array_sort(hits), first, step)["best"]


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  min_share: float = 0.6, slack: int = 3) -> DataFrame:
    """One row per document id: ``n_words``; ``n_base``, the places where a
    license phrase stands, with ``first_word`` and ``last_word``, the smallest
    and largest word number at which one starts (NULL without any);
    ``base_labels`` of these phrases; ``labels``, which adds those of the
    notices found; and ``score`` from 0 to 1, the largest share of a phrase or
    notice that was found.

    A notice is found when ``min_share`` of its k-grams stand in the text in
    their order, on diagonals at most ``slack`` words apart.  Labels are distinct, sorted and joined by
    commas, and empty if there are none.  NULL and blank texts have no words.
    Rows that repeat an id and its text count once."""
    words = docs.select(F.col(id_col).alias("_id"), license_words(F.col(text_col)).alias("_words"))
    grams = F.concat(_grams(F.col("_words"), PHRASE_GRAM), _grams(F.col("_words"), NOTICE_GRAM),
                     F.array(F.lit(0).cast("bigint")))
    n = F.col("_n")
    hits = (words.select("_id", F.size("_words").alias("_n"), grams.alias("_grams"))
            # The outer form: for the inner one Spark filters on the array's size, and computes it twice.
            .select("_id", "_n", F.posexplode_outer("_grams").alias("_pos", "hash"))
            .join(F.broadcast(_templates(docs.sparkSession)), "hash")
            # The first n grams are those of phrases, the next n those of notices.
            .where((F.col("template") == MARKER) | (F.col("phrase") == (F.col("_pos") < n)))
            .withColumn("_start", F.when(F.col("phrase"), F.col("_pos")).otherwise(F.col("_pos") - n))
            .repartition("_id"))
    votes = (hits.groupBy("_id", "template", "label", "phrase", "grams",
                          (F.col("_start") - F.col("at")).alias("_diagonal"))
             .agg(F.collect_set(F.struct(F.col("_start").alias("start"), "at")).alias("_hits"), F.max("_n").alias("_n")))
    along = Window.partitionBy("_id", "template").orderBy("_diagonal")
    apart = F.col("_diagonal") - F.lag("_diagonal").over(along) > F.when(F.col("phrase"), 0).otherwise(slack)
    spans = (votes.withColumn("_apart", F.coalesce(apart, F.lit(False)).cast("int"))
             .withColumn("_span", F.sum("_apart").over(along))
             .groupBy("_id", "template", "label", "phrase", "grams", "_span")
             .agg(_longest_in_order(F.flatten(F.collect_list("_hits"))).alias("_votes"),
                  F.min("_diagonal").alias("_at"), F.max("_n").alias("_n")))
    share = F.col("_votes") / F.col("grams")
    real = F.col("template") != MARKER
    base = F.col("phrase") & (share == 1.0)
    found = base | (real & ~F.col("phrase") & (share >= min_share))

    def labels(which: Column) -> Column:
        return F.array_join(F.sort_array(F.collect_set(F.when(which, F.col("label")))), ",")

    return (spans.groupBy("_id").agg(
        F.max("_n").cast("bigint").alias("n_words"),
        F.count(F.when(base, 1)).alias("n_base"),
        F.min(F.when(base, F.col("_at"))).cast("bigint").alias("first_word"),
        F.max(F.when(base, F.col("_at"))).cast("bigint").alias("last_word"),
        labels(base).alias("base_labels"),
        labels(found).alias("labels"),
        F.coalesce(F.max(F.when(found, share)), F.lit(0.0)).alias("score"))
        .withColumnRenamed("_id", id_col))


def license_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """The licenses that each document names or quotes."""
    return scan_licenses(read_table(spark, source_dir, "documents"))

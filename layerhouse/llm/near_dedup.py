"""Near duplicates by MinHash signatures and a multi-index Hamming join.

A document is the set of its word shingles.  Two documents are linked when the
sets share at least the fraction ``similarity`` of their union; a component is
what links connect.

1. Documents with the same set are one from here on, so groups of exact copies
   cost one row.
2. A signature holds 64 MinHash values of 16 bits.  It is split into 16 chunks
   of 4.  Two signatures that differ in at most 31 values have, by the
   pigeonhole principle, a chunk with at most one error; so each chunk gives
   four keys, each leaving out one value, and such a pair always shares a key.
   A pair at similarity 0.8 differs in 12.8 values on average, and in over 31
   with a probability near 1e-8.
3. The signatures of documents that share a key are compared, and documents that
   pairs within 31 errors connect form a cluster.  Keys that documents share by
   chance, ever more in a growing table, thus connect nothing.  The documents of a
   frequent key are cut into blocks as below.
4. In each cluster the full sets are compared.  A search from document to
   document compares each only with those that no link has reached yet, so a
   large group of near copies needs no list of its pairs.  Clusters too large
   for a task are cut into blocks; each pair of blocks is searched by a task
   of its own, and the components of the links they find are the result.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerhouse.llm.shingles import Shingler, mix
from layerhouse.llm.text import read_table, stored
from layerhouse.operators.graph import connected_components

# Workers that can't import this package get the functions themselves.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

VALUES = 64
CHUNK = 4
ERRORS = 2 * VALUES // CHUNK - 1
DOCUMENTS_AT_ONCE = 128

# Documents of one key in a block.
SIGNATURES_AT_ONCE = 10_000

# Values that a hash of ids can take in the filter of texts; a bound on its size.
ID_HASHES = 2**20


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """The ``VALUES`` MinHash values of each non-empty set."""
    flat = np.concatenate(sets)
    starts = np.concatenate(([0], np.cumsum([len(s) for s in sets])[:-1]))
    factors = mix(np.arange(1, VALUES + 1, dtype=np.uint64)) | np.uint64(1)
    product = np.empty_like(flat)
    values = np.stack([np.minimum.reduceat(np.multiply(flat, f, out=product), starts) for f in factors], axis=1)
    return (mix(values) >> np.uint64(48)).astype(np.uint16)


def signature_keys(signed: np.ndarray) -> np.ndarray:
    """For each signature its ``VALUES`` keys: one for each chunk and each value left out of it."""
    values, keys = signed.astype(np.uint64).reshape(len(signed), -1, CHUNK), []
    for left_out in range(CHUNK):
        key = np.full(values.shape[:2], left_out + 1, np.uint64) + np.arange(values.shape[1], dtype=np.uint64) * CHUNK
        for i in range(CHUNK):
            if i != left_out:
                key = mix(key * np.uint64(65_537) + values[:, :, i])
        keys.append(key)
    return np.concatenate(keys, axis=1)


def _signatures(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler(words)
        for whole in batches:
            for at in range(0, whole.num_rows, DOCUMENTS_AT_ONCE):
                batch = whole.slice(at, DOCUMENTS_AT_ONCE)
                sets = list(shingler.sets(batch.column(1).to_pylist()))
                full = [i for i, s in enumerate(sets) if len(s)]
                keys, signed = np.zeros((len(sets), VALUES), np.uint64), np.zeros((len(sets), VALUES), np.uint16)
                if full:
                    signed[full] = signatures([sets[i] for i in full])
                    keys[full] = signature_keys(signed[full])
                same = np.array([(s.sum(dtype=np.uint64), mix(s + np.uint64(1)).sum(dtype=np.uint64)) for s in sets])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array([len(s) for s in sets], pa.int64()),
                     pa.array(same[:, 0].astype(np.uint64).view(np.int64)),
                     pa.array(same[:, 1].astype(np.uint64).view(np.int64)),
                     pa.FixedSizeListArray.from_arrays(pa.array(keys.ravel().view(np.int64)), VALUES)
                     .cast(pa.list_(pa.int64())), pa.array([v.tobytes() for v in signed], pa.binary())],
                    ["id", "n_shingles", "set_a", "set_b", "keys", "signature"])
    return run


def _connected_signatures(group: pd.DataFrame) -> pd.DataFrame:
    """Rows (src, cluster) of a group of signatures, divided into those that pairs within ``ERRORS``
    errors connect; documents that none connects are left out."""
    ids, order = group["src"].to_numpy(), np.argsort(group["src"].to_numpy())
    ids, signed = ids[order], _values(group["signature"])[order]
    first, waiting = np.arange(len(ids)), np.arange(len(ids))
    while len(waiting):
        seed, waiting = waiting[0], waiting[1:]
        reached = [seed]
        while reached and len(waiting):
            near = (signed[waiting] != signed[reached.pop()]).sum(axis=1) <= ERRORS
            first[waiting[near]] = seed
            reached.extend(waiting[near])
            waiting = waiting[~near]
    kept = np.bincount(first, minlength=len(first))[first] > 1
    return pd.DataFrame({"src": ids[kept], "cluster": ids[first[kept]]})


def _values(signature: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(signature), np.uint16).reshape(len(signature), VALUES)


def _whole_parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows of ``batches``, sorted by part, in frames that divide no part."""
    held: list[pd.DataFrame] = []  # of the last part, whose rows may go on in the next batch
    for batch in batches:
        if not len(batch):
            continue
        last = batch["part"].iloc[-1]
        if not held or held[0]["part"].iloc[0] != last:
            ready = batch["part"] != last
            if held or ready.any():
                yield pd.concat([*held, batch[ready]], ignore_index=True)
            held, batch = [], batch[~ready]
        held.append(batch)
    if held:
        yield pd.concat(held, ignore_index=True)


def _near_signatures(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows (part, src, signature), sorted by part, become links (src, cluster) within each part."""
    for rows in _whole_parts(batches):
        part, ids, signed = rows["part"].to_numpy(), rows["src"].to_numpy(), _values(rows["signature"])
        starts = np.flatnonzero(np.concatenate(([True], part[1:] != part[:-1])))
        sizes = np.diff(starts, append=len(part))
        first = np.repeat(starts, sizes)
        near = (signed != signed[first]).sum(axis=1) <= ERRORS
        # Most parts are pairs, or all near their first document.
        settled = (sizes == 2) | np.logical_and.reduceat(near, starts)
        linked = near & np.repeat(settled & np.logical_or.reduceat(near & (first != np.arange(len(part))), starts), sizes)
        yield pd.DataFrame({"src": ids[linked], "cluster": ids[first[linked]]})
        for start, size in zip(starts[~settled], sizes[~settled]):
            yield _connected_signatures(rows.iloc[start:start + size])


def linked_components(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the first one, in order, that links of at least ``percent``
    of the union connect it with."""
    order = np.argsort([len(s) for s in sets], kind="stable")
    sizes = np.array([len(sets[i]) for i in order])
    ends = np.cumsum(sizes)
    flat = np.concatenate([sets[i] for i in order])
    waiting = np.ones(len(sets), bool)
    first = np.empty(len(sets), np.int64)
    for seed in range(len(order)):
        if not waiting[seed]:
            continue
        waiting[seed] = False
        component, reached = [seed], [seed]
        while reached:
            at = reached.pop()
            own = sets[order[at]]
            # Linked sets are of similar size, so they stand near each other.
            low = np.searchsorted(sizes, percent * len(own) / 100)
            high = np.searchsorted(sizes, 100 * len(own) / percent, "right")
            near = low + np.flatnonzero(waiting[low:high])
            if not len(near):
                continue
            if 2 * len(near) > high - low:
                part = flat[ends[low] - sizes[low]:ends[high - 1]]
                near = np.arange(low, high)
            else:
                part = np.concatenate([flat[ends[i] - sizes[i]:ends[i]] for i in near])
            place = np.searchsorted(own, part)
            place[place == len(own)] = 0
            starts = np.concatenate(([0], np.cumsum(sizes[near])[:-1]))
            shared = np.add.reduceat((own[place] == part).astype(np.int64), starts)
            linked = near[(100 * shared >= percent * (sizes[near] + len(own) - shared)) & waiting[near]]
            waiting[linked] = False
            component.extend(linked)
            reached.extend(linked)
        first[order[component]] = order[component].min()
    return first


def _search(words: int, percent: int):
    """Rows (part, id, text), sorted by part, become links (part, src, dst)."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingler = Shingler(words)

        def links(rows: pd.DataFrame) -> pd.DataFrame:
            rows = rows.sort_values(["part", "id"], ignore_index=True)
            sets = [s for at in range(0, len(rows), DOCUMENTS_AT_ONCE)
                    for s in shingler.sets(rows["text"].iloc[at:at + DOCUMENTS_AT_ONCE].tolist())]
            ids, ends = rows["id"].to_numpy(), np.flatnonzero(np.diff(rows["part"], append=-1)) + 1
            found, start = [], 0
            for end in ends:
                found.append(start + linked_components(sets[start:end], percent))
                start = end
            return pd.DataFrame({"part": rows["part"], "src": ids, "dst": ids[np.concatenate(found)]})

        for whole in _whole_parts(batches):
            yield links(whole)
    return run


def _in_blocks(rows: DataFrame, id_col: str) -> DataFrame:
    """``rows`` of groups (``group``) cut into ``blocks`` each, once for every pair of blocks that the
    row belongs to, named by ``part``."""
    block = F.pmod(F.xxhash64(id_col), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    pair = F.struct(F.least("block", "other"), F.greatest("block", "other"))
    return (rows.withColumn("block", block).withColumn("other", other)
            .withColumn("part", F.xxhash64("group", pair)).drop("group", "block", "other"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5,
                    similarity: float = 0.8, block_shingles: int = 4_000_000) -> DataFrame:
    """One row per row of ``docs``: its id, ``n_shingles`` (size of its set),
    ``component_id`` (the smallest id that links lead to) and ``kept`` (whether
    that is its own).

    Texts with fewer than ``words`` words have one shingle, all their words.
    Texts without words, and NULL, have none and are linked with nothing.
    ``id_col`` must be an integer column.  Rows that repeat an id are linked as
    one document.  ``block_shingles`` bounds what a task compares at once."""
    percent = round(100 * similarity)
    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    signed = stored(rows.mapInArrow(
        _signatures(words), "id bigint, n_shingles bigint, set_a bigint, set_b bigint, keys array<bigint>, "
        "signature binary"),
        "signatures")
    same = ["set_a", "set_b", "n_shingles"]
    sets = (signed.where("n_shingles > 0").groupBy(*same)
            .agg(F.min("id").alias("rep"), F.first("keys").alias("keys"), F.first("signature").alias("signature")))
    # Dealt once, for both the grouping and the join.
    keyed = sets.select(F.col("rep").alias("src"), F.explode("keys").alias("group")).repartition("group")
    shared = (keyed.groupBy("group").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
              .select("group", F.ceil(F.col("_n") / SIGNATURES_AT_ONCE).cast("int").alias("blocks")))
    candidates = _in_blocks(keyed.join(shared, "group"), "src").select("src", "part")
    edges = stored(candidates.join(sets.select(F.col("rep").alias("src"), "signature"), "src")
                   .repartition("part").sortWithinPartitions("part").select("part", "src", "signature")
                   .mapInPandas(_near_signatures, "src bigint, cluster bigint").distinct(), "near-signatures")
    edges = edges.withColumnRenamed("cluster", "dst")
    clusters = connected_components(edges, edges, "src").withColumnRenamed("component", "group")
    members = stored(clusters.join(sets.select(F.col("rep").alias("src"), "n_shingles"), "src"), "clusters")

    # Blocks of a cluster, and a part for each pair of them.
    blocks = members.groupBy("group").agg(
        F.ceil(F.sum("n_shingles") / block_shingles).cast("int").alias("blocks"))
    parts = _in_blocks(members.join(blocks, "group"), "src").select(F.col("src").alias("id"), "blocks", "part")
    parts = stored(parts, "parts")
    # Most texts are in no cluster; a hash of their ids keeps them out of the shuffle.
    id_hash = F.pmod(F.xxhash64("id"), F.lit(ID_HASHES))
    wanted = rows.join(F.broadcast(parts.select(id_hash.alias("_hash")).distinct()), id_hash == F.col("_hash"), "left_semi")
    found = (wanted.join(parts.select("id", "part"), "id").select("part", "id", "text")
             .repartition("part").sortWithinPartitions("part")
             .mapInPandas(_search(words, percent), "part bigint, src bigint, dst bigint"))
    links = stored(found, "links")
    whole = parts.where("blocks = 1").select("part").distinct()
    final = links.join(whole, "part", "left_semi").select("src", F.col("dst").alias("component"))
    cut = links.join(whole, "part", "left_anti")
    if not cut.isEmpty():
        final = final.unionByName(connected_components(cut.select("src"), cut, "src"))
    named = sets.join(final.distinct(), sets["rep"] == final["src"], "left").select(
        *[F.col(c).alias(f"_{c}") for c in same], F.coalesce("component", "rep").alias("component"))
    on = [F.col(c) == F.col(f"_{c}") for c in same]
    component = F.coalesce("component", "id")
    return signed.join(named, on, "left").select(
        F.col("id").alias(id_col), "n_shingles", component.alias("component_id"),
        (F.col("id") == component).alias("kept"))


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents that share most of their four-word shingles."""
    return near_duplicates(read_table(spark, source_dir, "documents"), words=4)

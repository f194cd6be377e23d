"""Repeated passages removed by a suffix array over the corpus.

A byte goes if a string of ``length`` bytes around it also starts in a document
with a smaller id, so the first copy of every passage stays.  Sorting every
suffix of a corpus would take many times its size, so only suffixes that can
repeat are sorted:

1. The anchor of a ``length``-byte string is the smallest hash of the 16-byte
   strings in it.  Neighbouring strings with the same anchor make a stretch of
   text.  Equal strings have equal anchors, so they lie in stretches with the
   same anchor.  At first, only a hash of each stretch is sent.
2. A stretch that a document with a smaller id holds too repeats as a whole.
   Most copies end here.  They are also found within each batch of documents,
   so a passage in a third of all documents doesn't gather in one task.
3. Where different stretches share an anchor, one text of each goes to the task
   that holds this anchor: a part of the corpus's suffix array.  Each part sorts
   its suffixes by their first ``length`` bytes, then by document.  The nearest
   suffixes of smaller documents, before and after each one in this order, give
   its longest previous factor: the longest prefix that an earlier document holds
   too.  A suffix repeats if that has ``length`` bytes.
4. The repeated ranges of each document are joined and cut out.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerhouse.llm.shingles import mix
from layerhouse.llm.text import read_table, stored

# Workers that can't import this package get the functions themselves.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

GRAM = 16
ROWS_AT_ONCE = 500_000
BYTES_AT_ONCE = 50_000  # numbers for so many stay in the processor's cache
BYTES = mix(np.arange(1, 257, dtype=np.uint64))
FACTORS = mix(np.arange(32, dtype=np.uint64)) | np.uint64(1)


def stretches(data: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """The stretches of the texts that ``bounds`` cut ``data`` into: number of
    the text, start and stop in ``data``, anchor (48 bits), and an even hash."""
    if len(data) < length:
        return (np.empty(0, np.int64),) * 5
    h = BYTES[data]
    for step, factor in ((1, 3), (2, 5), (4, 7), (8, 11)):
        left = h[:-step] * FACTORS[factor]
        left += h[step:]
        h = left
    h ^= h >> np.uint64(32)
    h *= FACTORS[13]
    low, width, span = h, length - GRAM + 1, 1
    while 2 * span <= width:
        low, span = np.minimum(low[:-span], low[span:]), 2 * span
    if width > span:
        low = np.minimum(low[:span - width], low[width - span:])
    new = np.concatenate(([True], low[1:] != low[:-1]))
    # No stretch reaches over the end of a text.
    edges = np.concatenate((bounds[:-1], np.maximum(bounds[:-1], bounds[1:] - length + 1)))
    new[edges[edges < len(new)]] = True
    start = np.flatnonzero(new)
    count = np.diff(start, append=len(low))
    text_of = np.searchsorted(bounds, start, "right") - 1
    inside = start + length <= bounds[text_of + 1]
    text_of, start, count = text_of[inside], start[inside], count[inside]
    if len(count) and count.max() > length:  # a short pattern over and over; cut to pieces of ``length`` strings
        pieces = -(-count // length)
        nth = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        text_of, start = np.repeat(text_of, pieces), np.repeat(start, pieces) + nth * length
        count = np.minimum(np.repeat(count, pieces) - nth * length, length)
    stop = start + count + length - 1
    # The hashes of 16 bytes each that cover the stretch, up to twice ``length``.
    text = count.astype(np.uint64)
    for at in range(0, 2 * length, GRAM):
        text *= FACTORS[17]
        text += h[np.minimum(start + at, stop - GRAM)]
        text ^= text >> np.uint64(29)
    return text_of, start, stop, (mix(low[start]) >> np.uint64(16)).view(np.int64), mix(text).view(np.int64) & ~1


def by_key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Tables with all rows of a key together, from batches sorted by their
    first column."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        key = batch.column(0).to_numpy(zero_copy_only=False)
        held_key = held[-1].column(0)[-1].as_py() if held else None
        # The last key of this batch may go on in the next one.
        cut = int(np.searchsorted(key, key[-1]))
        if cut or (held and held_key != key[-1]):
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)


def _joined(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """The texts of a column in runs of about ``BYTES_AT_ONCE``: first row, row
    after the last, their bytes joined, and the bounds of each text in them."""
    text = pc.fill_null(column.cast(pa.binary()), b"")
    if not len(text):
        return
    _, offsets, content = text.buffers()
    ends = np.frombuffer(offsets, np.int32)[text.offset:text.offset + len(text) + 1].astype(np.int64)
    data = np.frombuffer(content or b"", np.uint8)
    first = 0
    while first < len(text):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + BYTES_AT_ONCE, "right")) - 1)
        yield first, last, data[ends[first]:ends[last]], ends[first:last + 1] - ends[first]
        first = last


def _lists(column: pa.Array, first: int, last: int) -> tuple[np.ndarray, pa.Array]:
    """The items of the lists in these rows, each with the number of its list."""
    part = column.slice(first, last - first)
    sizes = pc.fill_null(pc.list_value_length(part), 0).to_numpy(zero_copy_only=False)
    return np.repeat(np.arange(last - first), sizes), part.flatten()


def _in_text(text_of: np.ndarray, text: np.ndarray) -> np.ndarray:
    """One number for the number of a text and the hash of a stretch in it."""
    return text.view(np.uint64) ^ mix(text_of.astype(np.uint64) + np.uint64(1))


def _record(names: str, *columns: np.ndarray | pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names.split())


def _copies(ids: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Of rows sorted by ``text`` and id, those whose text a smaller id has too."""
    new = np.concatenate(([True], text[1:] != text[:-1]))
    return ids > ids[np.flatnonzero(new)][np.cumsum(new) - 1]


def _hash_stretches(length: int):
    """Rows (id, text) become their stretches.  An odd hash marks one that a
    smaller id in the same batch holds too; these are dealt out at random."""
    def combined(found: list[tuple]) -> pa.RecordBatch:
        anchor, text, ids = map(np.concatenate, zip(*found))
        order = np.lexsort((ids, text))
        anchor, text, ids = anchor[order], text[order], ids[order]
        copies = _copies(ids, text)
        anchor[copies] = (mix((text + ids)[copies].view(np.uint64)) >> np.uint64(16)).view(np.int64)
        once = np.concatenate(([True], (text[1:] != text[:-1]) | (ids[1:] != ids[:-1])))
        return _record("anchor hash id", anchor[once], (text | copies)[once], ids[once])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, size = [], 0
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for first, _, data, bounds in _joined(batch.column(1)):
                text_of, _, _, anchor, text = stretches(data, bounds, length)
                found.append((anchor, text, ids[first + text_of]))
                size += len(text)
                if size > ROWS_AT_ONCE:
                    yield combined(found)
                    found, size = [], 0
        if size:
            yield combined(found)
    return run


def _mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stretches, sorted by anchor, hash and id, become marks for their
    documents: an odd hash for a stretch that repeats as a whole, an even one
    for a stretch whose text is to be compared."""
    for table in by_key(batches):
        anchor, text, ids = (table.column(i).to_numpy() for i in (0, 1, 2))
        known = text & 1 == 1
        copies = _copies(ids, text) | known
        first = np.flatnonzero(~copies)
        a, t, i = anchor[first], text[first], ids[first]
        begin = np.flatnonzero(np.concatenate(([True], a[1:] != a[:-1])))[:len(a)]
        if len(a):
            several = np.maximum.reduceat(i, begin) != np.minimum.reduceat(i, begin)
            several = np.repeat(several, np.diff(np.append(begin, len(a))))
            yield _record("id mark", i[several], t[several])
        yield _record("id mark", ids[copies], text[copies] | 1)


def _send_stretches(length: int):
    """Rows (id, text, marks) become the stretches whose text is to be compared."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = pc.fill_null(batch.column(0), 0).to_numpy()  # rows without an id have no marks
            for first, last, data, bounds in _joined(batch.column(1)):
                marked, marks = _lists(batch.column(2), first, last)
                if not len(marks):
                    continue
                text_of, start, stop, anchor, text = stretches(data, bounds, length)
                key, at = np.unique(_in_text(text_of, text), return_index=True)
                at = at[np.isin(key, _in_text(marked, marks.to_numpy()))]
                whole = data.tobytes()
                texts = pa.array([whole[a:b] for a, b in zip(start[at].tolist(), stop[at].tolist())], pa.binary())
                yield _record("anchor stretch id hash", anchor[at], texts, ids[first + text_of[at]], text[at])
    return run


def _shared_with_smaller(ids: np.ndarray, common: np.ndarray, least: int) -> np.ndarray:
    """For each suffix, the bytes it shares with the nearest one before it whose
    id is smaller; 0 if under ``least``.  ``common`` has those shared with the
    direct neighbour before.

    All suffixes search at once: one whose candidate isn't smaller goes on to
    the candidate of that one, as everything between is no smaller either."""
    candidate, shared = np.arange(-1, len(ids) - 1), common.copy()
    searching = np.flatnonzero(shared >= least)
    while len(searching := searching[ids[candidate[searching]] >= ids[searching]]):
        via = candidate[searching]
        shared[searching], candidate[searching] = np.minimum(shared[searching], shared[via]), candidate[via]
        searching = searching[shared[searching] >= least]
    return np.where(shared >= least, shared, 0)


def previous_factors(ids: np.ndarray, common: np.ndarray, least: int = 1) -> np.ndarray:
    """The longest previous factor of each suffix: how many of its first bytes a
    suffix of a smaller id starts with too; 0 if under ``least``.

    Suffixes come in sorted order, with the ``ids`` of their documents and the
    bytes that each has in ``common`` with the one before it (0 for the first)."""
    after = np.concatenate((common[:1], common[:0:-1]))
    return np.maximum(_shared_with_smaller(ids, common, least),
                      _shared_with_smaller(ids[::-1], after, least)[::-1])


def repeated_suffixes(stretches: list[bytes], ids: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes with at least ``length`` bytes that start, to this length,
    in a stretch of a smaller id too: number of the stretch, and place in it."""
    sizes = np.array([len(s) for s in stretches])
    count = sizes - length + 1
    owner = np.repeat(np.arange(len(stretches)), count)
    place = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    flat = np.frombuffer(b"".join(stretches) + bytes(8), np.uint8)
    # Eight bytes from each position on, as a number that sorts like them.
    eight = np.ndarray((len(flat) - 7,), ">u8", flat, strides=(1,)).astype(np.uint64)
    at = (np.cumsum(sizes) - sizes)[owner] + place
    steps = [*range(0, length - 7, 8)] + [length - 8] * (length % 8 > 0)
    columns = [eight[at + s] for s in steps]
    # Equal suffixes stand in the order of their documents, which keeps the search for smaller ones short.
    order = np.lexsort([ids[owner], *columns[::-1]])
    common, same = np.zeros(len(order), np.int64), np.ones(len(order) - 1, bool)
    for step, c in zip(steps, columns):
        same &= c[order[1:]] == c[order[:-1]]
        common[1:][same] = step + 8
    later = order[previous_factors(ids[owner[order]], common, length) >= length]
    later.sort()
    return owner[later], place[later]


def _match(length: int):
    """Stretches, sorted by anchor, become the ranges in them that repeat."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in by_key(batches):
            ids, text = table.column("id").to_numpy(), table.column("hash").to_numpy()
            own, place = repeated_suffixes(table.column("stretch").to_pylist(), ids, length)
            if len(own):
                new = np.concatenate(([True], (own[1:] != own[:-1]) | (place[1:] != place[:-1] + 1)))
                a, b = np.flatnonzero(new), np.append(np.flatnonzero(new)[1:], len(own)) - 1
                yield _record("id hash start stop", ids[own[a]], text[own[a]], place[a], place[b] + length)
    return run


def _cut_out(length: int):
    """Rows (id, text, marks, hashes, starts, stops) become (id, n_bytes,
    n_removed, n_spans, kept)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, bounds in _joined(batch.column(1)):
                depth = np.zeros(len(data) + 1, np.int64)
                marked, marks = _lists(batch.column(2), first, last)
                if len(marks):
                    text_of, start, stop, _, text = stretches(data, bounds, length)
                    whole = np.isin(_in_text(text_of, text | 1), _in_text(marked, marks.to_numpy()))
                    np.add.at(depth, start[whole], 1)
                    np.add.at(depth, stop[whole], -1)
                    ranged, hashes = _lists(batch.column(3), first, last)
                    a, b = (_lists(batch.column(i), first, last)[1].to_numpy() for i in (4, 5))
                    # Each range counts in every stretch of the document with its hash.
                    key, wanted = _in_text(text_of, text), _in_text(ranged, hashes.to_numpy())
                    order = np.argsort(key)
                    low, high = (np.searchsorted(key[order], wanted, side) for side in ("left", "right"))
                    times = high - low
                    nth = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
                    base = start[order[np.repeat(low, times) + nth]]
                    np.add.at(depth, base + np.repeat(a, times), 1)
                    np.add.at(depth, base + np.repeat(b, times), -1)
                gone = np.cumsum(depth)[:-1] > 0
                fresh = gone.copy()
                fresh[1:] &= ~gone[:-1]
                begins = bounds[:-1][bounds[:-1] < len(data)]
                fresh[begins] = gone[begins]
                removed, spans = (np.diff(np.concatenate(([0], np.cumsum(x)))[bounds]) for x in (gone, fresh))
                kept, ends = data[~gone].tobytes(), bounds - np.concatenate(([0], np.cumsum(gone)))[bounds]
                yield _record("id n_bytes n_removed n_spans kept", batch.column(0).slice(first, last - first),
                              np.diff(bounds), removed, spans,
                              pa.array([kept[a:b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())], pa.binary()))
    return run


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             length: int = 50) -> DataFrame:
    """One row per row of ``docs``: its id, ``n_bytes`` of its text in UTF-8,
    ``n_removed`` bytes in ``n_spans`` runs, and ``kept``, the remaining bytes.

    NULL counts as empty.  Texts shorter than ``length`` bytes stay whole.
    Ids must be integers; rows that repeat an id count as one document, so
    they don't repeat each other, and rows without an id stay whole.  ``length`` is at least 24."""
    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    marks = stored(rows.where("id IS NOT NULL").mapInArrow(_hash_stretches(length), "anchor bigint, hash bigint, id bigint")
                   .repartition("anchor").sortWithinPartitions("anchor", "hash", "id")
                   .mapInArrow(_mark, "id bigint, mark bigint"), "repeated-stretches")
    # Used twice below in the same form, so that Spark shuffles the texts once.
    marked = (rows.join(marks.groupBy("id").agg(F.collect_list("mark").alias("marks")), "id", "left")
              .select("id", "text", "marks"))
    ranges = (marked.mapInArrow(_send_stretches(length), "anchor bigint, stretch binary, id bigint, hash bigint")
              .repartition("anchor").sortWithinPartitions("anchor")
              .mapInArrow(_match(length), "id bigint, hash bigint, start bigint, stop bigint")
              .groupBy("id").agg(F.collect_list(F.struct("hash", "start", "stop")).alias("r")))
    return (marked.join(ranges, "id", "left").select("id", "text", "marks", "r.hash", "r.start", "r.stop")
            .mapInArrow(_cut_out(length), "id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
            .withColumnRenamed("id", id_col))


def documents_without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of each document repeats earlier ones, and a digest of the rest."""
    return (remove_repeated_passages(read_table(spark, source_dir, "documents"))
            .withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept"))

"""Byte-pair encoding and decoding with a stored vocabulary.

Reads the JSON file of a public tokenizer whose words are split by a pattern,
mapped to one character for each byte, and closed by an end-of-word mark.  A
word is a doubly linked list of symbols.  A priority queue holds the merges of
neighbouring symbols by rank; an entry whose symbols have changed since is
stale and skipped.  Decoding joins the vocabulary strings of the ids.

Each task keeps the ids of words it has met, in a cache of bounded size.
"""

from __future__ import annotations

import heapq
import json
import os
import sys
import unicodedata
from array import array
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerhouse.llm.text import read_table

# Workers that can't import this package get the functions themselves.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SPACE = r"[\t-\r\x20\x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000]"
SEPARATORS = regex.compile(r"[\x1C-\x1F]")
CACHED_RUNS = 500_000
DOCUMENTS_AT_ONCE = 256


def byte_characters() -> list[str]:
    """One printable character for each byte: the byte's own if it is visible
    in Latin-1, else the next one from U+0100 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in visible else next(spare)) for b in range(256)]


class WordEncoder(dict):
    """Maps a run of text without white space to its ids; runs that it doesn't
    hold are split into words and encoded on demand."""

    def __init__(self, model: dict, split: regex.Pattern):
        super().__init__()
        self.split = split
        self.vocabulary: dict[str, int] = model["vocab"]
        pairs = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        self.ranks = {tuple(p): i for i, p in enumerate(pairs)}
        self.end = model["end_of_word_suffix"] or ""
        self.characters = byte_characters()

    def __missing__(self, run: str) -> list[int]:
        ids = [i for word in self.split.findall(run) for i in self.encode(word)]
        if len(self) >= CACHED_RUNS:
            self.clear()
        self[run] = ids
        return ids

    def encode(self, word: str) -> list[int]:
        rank_of = self.ranks.get
        symbols = [self.characters[b] for b in word.encode()]
        symbols[-1] += self.end
        size = len(symbols)
        before, after = list(range(-1, size - 1)), list(range(1, size + 1))
        symbols.append("")  # stands after the last symbol and merges with none
        # A queue entry is the rank of a merge, then the place of its left symbol.
        queue = [(rank, i) for i in range(size - 1)
                 if (rank := rank_of((symbols[i], symbols[i + 1]))) is not None]
        heapq.heapify(queue)
        while queue:
            rank, left = heapq.heappop(queue)
            right = after[left]
            if rank_of((symbols[left], symbols[right])) != rank:
                continue  # stale: one of the two symbols has changed since
            symbols[left] += symbols[right]
            symbols[right] = ""
            follower = after[left] = after[right]
            if follower < size:
                before[follower] = left
                if (rank := rank_of((symbols[left], symbols[follower]))) is not None:
                    heapq.heappush(queue, (rank, left))
            previous = before[left]
            if previous >= 0 and (rank := rank_of((symbols[previous], symbols[left]))) is not None:
                heapq.heappush(queue, (rank, previous))
        return [self.vocabulary[s] for s in symbols if s]


class Codec:
    """Encodes and decodes whole texts with the vocabulary in ``definition``,
    the content of a tokenizer's JSON file."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        pattern = next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.runs = WordEncoder(spec["model"], regex.compile(pattern.replace(r"\s", SPACE[1:-1])))
        # Special tokens are cut out of the raw text first.
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        longest = sorted(self.special, key=len, reverse=True)
        self.cut = regex.compile("(" + "|".join(map(regex.escape, longest)) + ")") if longest else None
        self.tokens = {i: t for t, i in (self.runs.vocabulary | self.special).items()}

    def encode(self, text: str | None) -> array:
        ids = array("i")
        for part in self.cut.split(text or "") if self.cut else [text or ""]:
            if part in self.special:
                ids.append(self.special[part])
                continue
            # Letter by letter, capital sigma becomes the common small one.
            low = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
            # str.split() also splits at four control characters that aren't white space here.
            runs = regex.split(f"{SPACE}+", low) if SEPARATORS.search(low) else low.split()
            ids.extend(chain.from_iterable(map(self.runs.__getitem__, runs)))
        return ids

    def decode(self, ids: Iterable[int]) -> str:
        return " ".join(map(self.tokens.__getitem__, ids))


def encode_documents(docs: DataFrame, vocabulary_file: str, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, the token ``ids`` of its whole text
    and ``decoded``, the text that these ids stand for.  NULL counts as an
    empty text and has no ids.  The driver reads ``vocabulary_file``, and its
    content, a few megabytes at any size of ``docs``, goes to the tasks."""
    with open(vocabulary_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(definition.value)
        for whole in batches:
            for at in range(0, whole.num_rows, DOCUMENTS_AT_ONCE):
                batch = whole.slice(at, DOCUMENTS_AT_ONCE)
                ids = [codec.encode(t) for t in batch.column(1).to_pylist()]
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                flat = pa.array(np.concatenate([np.frombuffer(x, dtype=np.int32) for x in ids]))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.ListArray.from_arrays(pa.array(ends), flat),
                     pa.array(map(codec.decode, ids), pa.string())], ["id", "ids", "decoded"])

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(id_col, text_col).mapInArrow(encode, f"id {kind}, ids array<int>, decoded string")
            .withColumnRenamed("id", id_col))


def encoded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token counts and digests of every document's encoding and decoding,
    with the word vocabulary in the folder that TOKENIZER_DIR names."""
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return token_digests(encode_documents(read_table(spark, source_dir, "documents"), file))


def token_digests(encoded: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``n_tokens`` and lowercase hex SHA-256 of the ids, in decimal and joined
    by one space, and of the decoded text."""
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    return encoded.select(id_col, F.size("ids").cast("bigint").alias("n_tokens"),
                          F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))

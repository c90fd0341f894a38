"""Byte-pair encoding and decoding of whole texts, by an index of pair occurrences.

The words of a batch are laid out side by side. An index maps each mergeable pair to all its
positions among them. Merges are applied in the order of their ranks, each at all positions of
its pair at once; then only the pairs next to those positions enter the index. A word of any
length thus takes time in proportion to its length.
"""

from __future__ import annotations

import heapq
import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chainledger.llm.frames import bounded_batches, remembered
from chainledger.llm.pieces import PieceIds

#: How the byte-level format splits text into words before merging.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
_NONE = -1


def byte_characters() -> list[str]:
    """The character that stands for each byte in the vocabulary: itself where it is visible, else one of those from 256 on, in turn."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in visible else next(others)) for b in range(256)]


class BytePairEncoding:
    """Reads the vocabulary and merges of a tokenizer file of byte-level BPE."""

    def __init__(self, specification: str):
        read = json.loads(specification)
        vocabulary, merges = read["model"]["vocab"], read["model"]["merges"]
        characters = byte_characters()
        byte_of = {c: b for b, c in enumerate(characters)}
        self.special = {t["content"]: t["id"] for t in read.get("added_tokens", [])}
        self._bytes = {i: bytes(byte_of[c] for c in token) for token, i in vocabulary.items() if token not in self.special} | {i: s.encode() for s, i in self.special.items()}
        self._first = [vocabulary[c] for c in characters]
        self._merges = []
        for merge in merges:
            a, b = merge.split(" ") if isinstance(merge, str) else merge
            self._merges.append((vocabulary[a], vocabulary[b], vocabulary[a + b]))
        self._rank = {a << 32 | b: r for r, (a, b, _) in enumerate(self._merges)}
        self._pairs = np.array(sorted(self._rank))
        self._pair_ranks = np.array([self._rank[p] for p in self._pairs.tolist()])
        made = {c: r for r, (_, _, c) in enumerate(self._merges)}
        if len(made) < len(self._merges) or any(max(made.get(a, -1), made.get(b, -1)) >= r for r, (a, b, _) in enumerate(self._merges)):
            raise ValueError("each merge must make a token of its own, after the tokens it joins")
        self._split = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self._ids = PieceIds(self._pieces)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text; a special token's string becomes its id."""
        return self._ids(texts)

    def decode(self, ids: list[int]) -> str:
        """The text of ids, with special tokens; bytes that aren't UTF-8 become U+FFFD."""
        return b"".join(map(self._bytes.__getitem__, ids)).decode("utf-8", "replace")

    def _pieces(self, pieces: list[str]) -> Iterator[list[int]]:
        parts = [self._split.split(p) if self._split else [p] for p in pieces]
        words = [[w for part in p for w in ([part] if part in self.special else WORDS.findall(part))] for p in parts]
        new = list({w for p in words for w in p} - self.special.keys())
        ids = dict(zip(new, self._merged(new))) | {s: [i] for s, i in self.special.items()}
        return ([i for w in p for i in ids[w]] for p in words)

    def _merged(self, words: list[str]) -> Iterator[list[int]]:
        """Merge all words together."""
        first, symbols, ends = self._first, [_NONE], []
        for word in words:
            symbols += [first[b] for b in word.encode()]
            ends.append(len(symbols))
            symbols.append(_NONE)
        before, after = list(range(-1, len(symbols) - 1)), list(range(1, len(symbols) + 1))
        places, rank = self._occurrences(np.array(symbols)), self._rank.get
        active = list(places)  # ascending, so a heap
        while active:
            r = heapq.heappop(active)
            a, b, joined = self._merges[r]
            for i in sorted(places.pop(r)) if a == b else places.pop(r):
                j = after[i]
                if symbols[i] != a or symbols[j] != b:
                    continue  # an earlier merge took one of the two
                symbols[i], symbols[j] = joined, _NONE
                h, k = before[i], after[j]
                after[i], before[k] = k, i
                for start, pair in ((h, symbols[h] << 32 | joined), (i, joined << 32 | symbols[k])):
                    s = rank(pair)
                    if s is None:
                        continue
                    if s in places:
                        places[s].append(start)
                    else:
                        places[s] = [start]
                        heapq.heappush(active, s)
        start = 1
        for end in ends:
            yield [s for s in symbols[start:end] if s != _NONE]
            start = end + 1

    def _occurrences(self, symbols: np.ndarray) -> dict[int, list[int]]:
        """For the rank of each pair that occurs, in ascending order, its positions."""
        pairs = symbols[:-1] << 32 | symbols[1:]
        at = np.minimum(np.searchsorted(self._pairs, pairs), len(self._pairs) - 1)
        there = np.flatnonzero(self._pairs[at] == pairs)
        ranks = self._pair_ranks[at[there]]
        order = np.argsort(ranks, kind="stable")
        found, starts = np.unique(ranks[order], return_index=True)
        return dict(zip(found.tolist(), (x.tolist() for x in np.split(there[order], starts[1:]))))


def _loaded(specification: str) -> BytePairEncoding:
    """One encoder for each worker, which remembers pieces from task to task."""
    return remembered(("byte pairs", specification), lambda: BytePairEncoding(specification))


def _specification(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def default_tokenizer() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def with_token_ids(docs: DataFrame, tokenizer: str | None = None, out: str = "token_ids", decoded: str | None = None) -> DataFrame:
    """Every row of `docs` with the ids of its `text` in column `out`, which replaces a column of that name.

    With `decoded`, that column (`text` itself, or another one) takes the text that the ids decode
    to. `tokenizer` is the path of a tokenizer file on the driver. A null text has no ids, like an empty one.
    """
    bounded_batches(docs.sparkSession)
    docs = docs.drop(out)
    others = [f for f in docs.schema.fields if f.name != decoded]
    fields = [*others, T.StructField(out, T.ArrayType(T.IntegerType())), *([T.StructField(decoded, T.StringType())] if decoded else [])]
    specification = docs.sparkSession.sparkContext.broadcast(_specification(tokenizer or default_tokenizer()))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _loaded(specification.value)
        for batch in batches:
            ids = bpe.encode([t or "" for t in batch.column("text").to_pylist()])
            offsets = np.cumsum([0, *map(len, ids)]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.empty(0, np.int32), *ids]).astype(np.int32)))
            made = [lists, pa.array([bpe.decode(x.tolist()) for x in ids], pa.string())] if decoded else [lists]
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in others), *made], [f.name for f in fields])

    return docs.mapInArrow(encode, T.StructType(fields))


def with_decoded_text(docs: DataFrame, tokenizer: str | None = None, ids: str = "token_ids", out: str = "text") -> DataFrame:
    """Every row of `docs` with the text of the ids in column `ids`, in column `out`, which replaces a column of that name. Null ids give a null text."""
    bounded_batches(docs.sparkSession)
    docs = docs.drop(out)
    specification = docs.sparkSession.sparkContext.broadcast(_specification(tokenizer or default_tokenizer()))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _loaded(specification.value)
        for batch in batches:
            texts = [None if not x.is_valid else bpe.decode(x.values.to_numpy().tolist()) for x in batch.column(ids)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, out])

    return docs.mapInArrow(decode, T.StructType([*docs.schema.fields, T.StructField(out, T.StringType())]))


def round_trip_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode all documents: doc_id, n_tokens, ids_sha256 of the ids as text with commas, and decoded_sha256."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    ids = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return with_token_ids(docs, decoded="text").select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))

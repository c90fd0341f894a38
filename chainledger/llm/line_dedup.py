"""Removes lines that an earlier document already has, across a whole corpus.

Lines are compared by a 128-bit hash of their normal form. The hashes are range-partitioned
and sorted by hash, document and position, so that one pass over each partition meets the
first document of a line before all others. The range also covers document and position: a
line that is in a third of all documents is spread over many partitions. What leaves this
step is no text but, for each document that loses lines, a compressed bitmap of those it keeps.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainledger.llm.frames import bounded_batches, byte_texts, doc_key, free_name, written

MIN_CHARS = 10
_BLANK = b" \t\n\v\f\r"
_KEYS = "high long, low long, doc long, line int, text_hash long, n_lines int"
# Of a pass over sorted hashes: a line to drop; a line of a hash that may have begun in the partition before; the last hash.
_DROP, _OPEN, _LAST = 0, 1, 2


def line_keys(text: bytes, min_chars: int = MIN_CHARS) -> list[tuple[int, bytes]]:
    """Position and normal form of the lines that count: stripped of ASCII white space, A-Z in lower case, at least `min_chars` code points."""
    keys = ((i, line.strip(_BLANK).lower()) for i, line in enumerate(text.split(b"\n")))
    return [(i, k) for i, k in keys if len(k) >= min_chars and (len(k) >= 4 * min_chars or len(k.decode("utf-8", "replace")) >= min_chars)]


def _hashed(batches: Iterator[pa.RecordBatch], min_chars: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        docs, texts = batch.column("doc").to_numpy(), byte_texts(batch.column("text"))
        found = [line_keys(t, min_chars) for t in texts]
        n = [len(x) for x in found]
        hashes = np.frombuffer(b"".join(xxhash.xxh3_128_digest(k) for x in found for _, k in x), "<i8").reshape(-1, 2)
        lines = np.fromiter((i for x in found for i, _ in x), np.int32, sum(n))
        counts = np.array([t.count(b"\n") + 1 for t in texts], np.int32)
        columns = [hashes[:, 0], hashes[:, 1], np.repeat(docs, n), lines, np.repeat(batch.column("text_hash").to_numpy(), n), np.repeat(counts, n)]
        yield pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(c)) for c in columns], ["high", "low", "doc", "line", "text_hash", "n_lines"])


def _later_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stream sorted hashes: pass on lines whose hash began with another document, and what neighbouring partitions need."""
    run, first, opening = None, 0, True
    for batch in batches:
        if not batch.num_rows:
            continue
        high, low, doc = (batch.column(c).to_numpy() for c in ("high", "low", "doc"))
        starts = np.concatenate([[run != (high[0], low[0])], (high[1:] != high[:-1]) | (low[1:] != low[:-1])])
        at = np.flatnonzero(starts)
        firsts = np.concatenate([[first], doc[at]])[np.cumsum(starts)]
        opened = np.zeros(len(doc), bool)
        if opening:
            begun = int(run is None)  # the first run starts in this batch
            end = at[begun] if len(at) > begun else len(doc)
            opened[:end], opening = True, end == len(doc)
        run, first = (high[-1], low[-1]), firsts[-1]
        out = np.flatnonzero(opened | (doc != firsts))
        yield pa.RecordBatch.from_arrays([*(c.take(pa.array(out)) for c in batch.columns), pa.array(np.where(opened[out], _OPEN, _DROP), pa.int32())], [*batch.schema.names, "kind"])
    if run is not None:
        last = {"high": run[0], "low": run[1], "doc": first, "line": 0, "text_hash": 0, "n_lines": 0, "kind": _LAST}
        yield pa.RecordBatch.from_pylist([last], batch.schema.append(pa.field("kind", pa.int32())))


def line_bitmaps(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """For each document that loses lines: doc, text_hash, n_lines, n_dropped and `keep`, its compressed bitmap.

    A line with at least `min_chars` code points that two or more documents hold stays only in
    the one with the smallest `doc_id`, there as often as it occurs. Only `doc_id` and `text`
    are read. Rows with the same id are one document, rows without one are the last document;
    text_hash tells texts under one id apart. Null and empty texts are one empty line.
    """
    bounded_batches(docs.sparkSession)
    texts = docs.select(doc_key().alias("doc"), "text", F.xxhash64("text").alias("text_hash"))
    lines = written(texts.mapInArrow(lambda b: _hashed(b, min_chars), _KEYS), "line-keys")
    order = ["high", "low", "doc", "line"]
    found = written(lines.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_later_copies, f"{_KEYS}, kind int"), "later-lines")
    # At most the first and the last hash of each partition.
    edges = found.where(F.col("kind") != _DROP).groupBy("high", "low").agg(F.min("doc").alias("first"))
    open_lines = found.where(F.col("kind") == _OPEN).join(F.broadcast(edges), ["high", "low"]).where("doc != first")
    dropped = found.where(F.col("kind") == _DROP).unionByName(open_lines.drop("first"))
    # A group is one document's own lines.
    by_doc = dropped.groupBy("doc", "text_hash", "n_lines").agg(F.collect_set("line").alias("lines"))
    return by_doc.mapInArrow(_packed, "doc long, text_hash long, n_lines int, n_dropped int, keep binary")


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = []
        for n, lines in zip(batch.column("n_lines").to_pylist(), batch.column("lines")):
            bits = np.ones(n, bool)
            bits[lines.values.to_numpy()] = False
            keep.append(zlib.compress(np.packbits(bits).tobytes()))
        dropped = pa.array([len(x) for x in batch.column("lines")], pa.int32())
        yield pa.RecordBatch.from_arrays([*batch.columns[:3], dropped, pa.array(keep, pa.binary())], ["doc", "text_hash", "n_lines", "n_dropped", "keep"])


def kept_lines(text: bytes, keep: bytes) -> bytes:
    """The lines whose bits are set, joined again."""
    lines = text.split(b"\n")
    bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8), count=len(lines))
    return b"\n".join(line for line, bit in zip(lines, bits) if bit)


def without_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS, dropped: str | None = None) -> DataFrame:
    """Every row of `docs` with the lines dropped from `text` that `line_bitmaps` marks, all other columns as they are.

    `dropped` names a column to add with the number of lines lost; it replaces one of that
    name. A null text stays null.
    """
    docs = docs.drop(dropped) if dropped else docs
    keep, count = free_name(docs, "keep"), dropped or free_name(docs, "n_dropped")
    doc, text_hash = free_name(docs, "doc"), free_name(docs, "text_hash")
    marks = line_bitmaps(docs, min_chars).select(F.col("doc").alias(doc), F.col("text_hash").alias(text_hash), F.col("n_dropped").alias(count), F.col("keep").alias(keep))
    keyed = docs.withColumns({doc: doc_key(), text_hash: F.xxhash64("text")})
    # The bitmaps are the small side of each partition; hashing them spares sorting the texts.
    joined = keyed.join(marks.hint("shuffle_hash"), [doc, text_hash], "left").select(*docs.columns, F.coalesce(count, F.lit(0)).alias(count), keep)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("text")
            texts, keeps = batch.column(at).cast(pa.binary()).to_pylist(), batch.column(keep).to_pylist()
            text = pa.array([t if k is None else kept_lines(t, k) for t, k in zip(texts, keeps)], pa.binary()).cast(batch.schema.field(at).type)
            yield batch.set_column(at, batch.schema.field(at), text).drop_columns([keep])

    out = joined.mapInArrow(cut, joined.drop(keep).schema)
    return out if dropped else out.drop(count)


def line_dedup_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """What dropping repeated lines leaves of each document: doc_id, n_lines before, n_dropped and kept_sha256 of the rest."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    n_lines = (F.length("text") - F.length(F.replace("text", F.lit("\n"), F.lit(""))) + 1).cast("long")
    out = without_repeated_lines(docs.withColumn("n_lines", n_lines), dropped="n_dropped")
    return out.select("doc_id", "n_lines", F.col("n_dropped").cast("long").alias("n_dropped"), F.sha2("text", 256).alias("kept_sha256"))

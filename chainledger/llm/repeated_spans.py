"""Removes long byte strings that occur more than once anywhere in a corpus.

1.  Every string of the given length belongs to its anchor: of the strings a third as long
    in it, the one with the smallest hash. Two equal strings have the same anchor at the same place. Anchors are counted
    first; those that occur once belong to no repeated string and go no further.
2.  The cutting of an anchor is what its strings cover. Where all cuttings of an anchor are
    equal, by their hashes, they are repeated as a whole; that settles most copies.
3.  The bytes of the other cuttings go to shards by their anchor. A shard's suffixes are sorted by
    induced sorting. Those with the length in common with their neighbour are repeats, if they
    don't come from one place of one text.

An anchor with very many different cuttings would make a shard too large. Its cuttings are taken
apart in steps instead: neighbouring strings go on together as long as what they all share
occurs elsewhere in other surroundings, down to single strings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainledger.llm.frames import bounded_batches, byte_texts, doc_key, free_name, written
from chainledger.llm.suffixes import common_prefixes, suffix_array

LENGTH = 200
#: Symbols whose suffixes are sorted together, about.
SHARD_SYMBOLS = 1_000_000
#: Different surroundings of one anchor that fit into a shard.
SHARD_CUTTINGS = 2_000
_K = 0x9E3779B97F4A7C15


def _gram(length: int) -> int:
    """The length of anchors: a power of two, up to a third of the strings'. Shorter ones would occur in too many different strings."""
    return 1 << max(1, length // 3).bit_length() - 1


def _gram_hashes(codes: np.ndarray, gram: int) -> np.ndarray:
    h, size = codes.astype(np.uint64) + np.uint64(1), 1
    while size < gram:
        h, size = h[:-size] * np.uint64(pow(_K, size, 1 << 64)) + h[size:], 2 * size
    return h ^ (h >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)


def _window(values: np.ndarray, size: int, best: np.ufunc) -> np.ndarray:
    """The best of each `size` values in a row."""
    reach = 1
    while 2 * reach <= size:
        values, reach = best(values[:-reach], values[reach:]), 2 * reach
    return best(values[:len(values) - (size - reach)], values[size - reach:]) if size > reach else values


def anchors(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The anchors of all strings of `length` bytes: their hashes, and where the strings of each begin and end to start."""
    reach = length - _gram(length) + 1
    if len(text) < length:
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
    h = _gram_hashes(np.frombuffer(text, np.uint8), _gram(length))
    low = _window(h, reach, np.minimum)
    # A gram is the smallest somewhere if the greatest minimum among the strings around it is its own.
    padded = np.concatenate([np.zeros(reach - 1, np.uint64), low, np.zeros(reach - 1, np.uint64)])
    at = np.flatnonzero(_window(padded, reach, np.maximum) == h)
    # An anchor takes over from the one before as soon as a string holds it, if it is smaller; else once the other is left behind.
    h = h[at]
    end = np.append(np.where(h[1:] < h[:-1], at[1:] - reach, at[:-1]) + 1, len(low))
    return h, np.append(0, end[:-1]), end


def _runs(starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Maximal runs [start, end) that strings of `length` at the ascending `starts` cover together."""
    new = np.append(True, starts[1:] > starts[:-1] + length)
    return starts[new], starts[np.append(np.flatnonzero(new)[1:] - 1, len(starts) - 1)] + length


def repeated_in_shard(cuttings: list[bytes], places: np.ndarray, many: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Where repeated strings start: numbers of cuttings, and offsets in them.

    `places` numbers the first byte of each cutting so that equal numbers are one place of one
    text; cuttings with `many` come from several places.
    """
    sizes = np.array([len(c) for c in cuttings])
    begin = np.cumsum(sizes + 1) - sizes - 1
    text = np.zeros(int((sizes + 1).sum()) + 1, np.uint16)
    body = np.repeat(begin, sizes) + np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    text[body] = np.frombuffer(b"".join(cuttings), np.uint8).astype(np.uint16) + 2
    text[begin + sizes] = 1  # between cuttings
    order = suffix_array(text)
    same = common_prefixes(text, order) >= length
    of = np.searchsorted(begin, order, "right") - 1
    offset = order - begin[of]
    whole = offset + length <= sizes[of]
    groups = np.flatnonzero(np.append(True, ~(same & whole[1:] & whole[:-1])))
    place = places[of] + offset.astype(np.uint64)
    repeated = (np.minimum.reduceat(place, groups) != np.maximum.reduceat(place, groups)) | np.logical_or.reduceat(many[of], groups)
    found = np.repeat(repeated, np.diff(groups, append=len(order))) & whole
    return of[found], offset[found]


def _anchor_rows(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """All anchors, each with its cutting's place in the text and hash."""
    for batch in batches:
        texts = byte_texts(batch.column("text"))
        found = [anchors(t, length) for t in texts]
        n = [len(h) for h, _, _ in found]
        columns = [np.repeat(batch.column(c).to_numpy(), n) for c in ("doc", "tie")]
        h, start, end = (np.concatenate([np.empty(0, t), *(x[i] for x in found)]) for i, t in enumerate((np.uint64, np.int64, np.int64)))
        end += length - 1
        whole = np.repeat(np.arange(len(texts)), n).tolist()
        cuttings = np.fromiter((xxhash.xxh3_64_intdigest(texts[i][a:b]) for i, a, b in zip(whole, start.tolist(), end.tolist())), np.uint64, len(h))
        yield pa.RecordBatch.from_arrays([*map(pa.array, columns), pa.array(h.view(np.int64)), pa.array(start.astype(np.int32)), pa.array(end.astype(np.int32)), pa.array(cuttings.view(np.int64))], ["doc", "tie", "anchor", "start", "end", "cutting"])


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the cuttings at the spots of each text."""
    names = ["anchor", "cutting", "place", "many", "bytes"]
    for batch in batches:
        rows = []
        for text, spots in zip(byte_texts(batch.column("text")), batch.column("spots")):
            for spot in spots.as_py():
                rows.append((spot["anchor"], spot["cutting"], spot["place"], spot["many"], text[spot["start"]:spot["end"]]))
                if len(rows) == 10_000:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names)
                    rows = []
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names)


def _sorted_shards(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Gather whole anchors up to the size of a shard; give the runs of repeated strings in each cutting."""
    held, size, last = [], 0, None

    def close() -> pa.RecordBatch:
        place, many = np.array([r[2] for r in held], np.int64).astype(np.uint64), np.array([r[3] for r in held])
        of, offset = repeated_in_shard([r[4] for r in held], place, many, length)
        order = np.lexsort((offset, of))
        return _run_batch([r[:2] for r in held], of[order], offset[order], length)

    for batch in batches:
        for row in zip(*(batch.column(c).to_pylist() for c in ("anchor", "cutting", "place", "many", "bytes"))):
            if size >= SHARD_SYMBOLS and row[0] != last:
                yield close()
                held, size = [], 0
            held.append(row)
            size, last = size + len(row[4]), row[0]
    if held:
        yield close()


def _run_batch(keys: list[tuple], of: np.ndarray, offset: np.ndarray, length: int) -> pa.RecordBatch:
    rows = []
    for part in np.split(np.arange(len(of)), np.flatnonzero(of[1:] != of[:-1]) + 1) if len(of) else []:
        rows += [(*keys[of[part[0]]], int(a), int(b)) for a, b in zip(*_runs(offset[part], length))]
    return pa.RecordBatch.from_arrays([pa.array(list(c), pa.int64()) for c in (zip(*rows) if rows else [[]] * 4)], ["anchor", "cutting", "begin", "end"])


_PIECES = "anchor long, cutting long, begin long, place long, many boolean, at int, shared binary, piece long, bytes binary"


def _with_anchors(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Cuttings with `begin`, where they start in themselves, and `at`, where their anchor does."""
    for batch in batches:
        codes = (np.frombuffer(cut, np.uint8) for cut in batch.column("bytes").to_pylist())
        at = [int((_gram_hashes(cut, _gram(length)).view(np.int64) == anchor).argmax()) for cut, anchor in zip(codes, batch.column("anchor").to_pylist())]
        yield batch.append_column("begin", pa.array(np.zeros(len(at), np.int64))).append_column("at", pa.array(at, pa.int32()))


def _pieces(batches: Iterator[pa.RecordBatch], length: int, step: int) -> Iterator[pa.RecordBatch]:
    """What each `step` strings in a row cover of a cutting, counted from its anchor, with hashes of that and of what these strings share."""
    names = [field.split()[0] for field in _PIECES.split(", ")]
    for batch in batches:
        rows = []
        for anchor, cutting, begin, place, many, at, cut in zip(*(batch.column(c).to_pylist() for c in ("anchor", "cutting", "begin", "place", "many", "at", "bytes"))):
            last = len(cut) - length
            for first in range(at + -at // step * step, last + 1, step):
                start, piece = max(first, 0), cut[max(first, 0):min(first + step - 1, last) + length]
                shared = xxhash.xxh3_128_digest(cut[first + step - 1:first + length])
                rows.append((anchor, cutting, begin + start, place + start, many, at - start, shared, xxhash.xxh3_64_intdigest(piece) - (1 << 63), piece))
        if rows:
            types = [pa.int64()] * 4 + [pa.bool_(), pa.int32(), pa.binary(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)


def _crowded_runs(cut: DataFrame, length: int) -> DataFrame:
    """Runs of repeated strings in cuttings of which too many have one anchor: anchor, cutting, begin, end.

    Equal strings lie equally around their anchor, so they are in pieces that share the same
    bytes. Pieces whose shared bytes occur in one place only hold no repeats; where all pieces
    around them are equal, they are repeats as a whole; the others are cut into smaller ones.
    """
    cut = cut.mapInArrow(lambda b: _with_anchors(b, length), cut.schema.simpleString()[7:-1].replace(":", " ") + ", begin long, at int")
    runs = None
    for step in sorted({max(1, length // 6), max(1, length // 32), 1}, reverse=True):
        pieces = written(cut.mapInArrow(lambda b, step=step: _pieces(b, length, step), _PIECES), "pieces")
        counted = pieces.groupBy("shared").agg(F.min("place").alias("first"), F.max("place").alias("last"), F.max("many").alias("several"), (F.min("piece") == F.max("piece")).alias("same"))
        cut = pieces.join(counted.where("first != last or several").select("shared", "same"), "shared")
        whole = cut.where("same").select("anchor", "cutting", "begin", (F.col("begin") + F.octet_length("bytes")).alias("end"))
        runs, cut = whole if runs is None else runs.union(whole), cut.where("not same")
    return runs


def repeated_runs(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """For each text with repeated strings: doc, tie (a hash of the text) and `runs`, the bytes [begin, end) that they cover, in order and apart.

    A string of `length` bytes is repeated when it also starts anywhere else, in this or another
    document. Rows with equal id and text are one document; null and empty texts have no strings.
    """
    bounded_batches(docs.sparkSession)
    texts = docs.select(doc_key().alias("doc"), F.xxhash64("text").alias("tie"), "text").where(F.octet_length("text") >= length)
    # Finding anchors again costs less than keeping all of them until it is known which repeat.
    found = texts.mapInArrow(lambda b: _anchor_rows(b, length), "doc long, tie long, anchor long, start int, end int, cutting long")
    # A number for the place of a cutting's first byte; the bytes of one text count on from it.
    found = found.withColumn("place", F.xxhash64("doc", "tie").bitwiseAND(F.lit(-1 << 32)) + F.col("start"))
    counted = found.groupBy("anchor").agg(F.min("place").alias("place"), F.max("place").alias("last"), (F.min("cutting") == F.max("cutting")).alias("same"))
    repeated = written(counted.where("place != last").select("anchor", "same"), "repeated-anchors")
    again = written(found.drop("place").join(repeated.hint("shuffle_hash"), "anchor"), "repeated-cuttings")

    # One text gives the bytes of each different cutting.
    place = F.xxhash64("doc", "tie").bitwiseAND(F.lit(-1 << 32)) + F.col("start")
    mixed = again.where("not same").groupBy("anchor", "cutting").agg(F.min(F.struct(place.alias("place"), "doc", "tie", "start", "end")).alias("one"), F.max(place).alias("last"))
    each = written(mixed.select("anchor", "cutting", "one.*", (F.col("one.place") != F.col("last")).alias("many")), "distinct-cuttings")
    spots = each.groupBy("doc", "tie").agg(F.collect_list(F.struct("anchor", "cutting", "start", "end", "place", "many")).alias("spots"))
    cut = texts.join(spots.hint("shuffle_hash"), ["doc", "tie"]).dropDuplicates(["doc", "tie"]).mapInArrow(_cut_out, "anchor long, cutting long, place long, many boolean, bytes binary")
    crowded = each.groupBy("anchor").agg(F.count("*").alias("cuttings")).where(F.col("cuttings") > SHARD_CUTTINGS).select("anchor")
    cut = written(cut, "cuttings")
    shards = cut.join(crowded, "anchor", "left_anti").repartition("anchor").sortWithinPartitions("anchor", "cutting")
    runs = shards.mapInArrow(lambda b: _sorted_shards(b, length), "anchor long, cutting long, begin long, end long")
    runs = runs.union(_crowded_runs(cut.join(crowded, "anchor", "left_semi"), length))

    placed = again.where("not same").drop("end").join(runs, ["anchor", "cutting"]).select("doc", "tie", (F.col("start") + F.col("begin")).alias("begin"), (F.col("start") + F.col("end")).alias("end"))
    whole = again.where("same").select("doc", "tie", F.col("start").cast("long").alias("begin"), F.col("end").cast("long").alias("end"))
    spans = placed.union(whole).select("doc", "tie", F.struct("begin", "end").alias("run"))
    return spans.groupBy("doc", "tie").agg(F.sort_array(F.collect_set("run")).alias("runs")).mapInArrow(_merged, "doc long, tie long, runs array<struct<begin: long, end: long>>")


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        merged = []
        for runs in batch.column("runs").to_pylist():
            own = [runs[0]]
            for run in runs[1:]:
                if run["begin"] <= own[-1]["end"]:
                    own[-1]["end"] = max(own[-1]["end"], run["end"])
                else:
                    own.append(run)
            merged.append(own)
        yield batch.set_column(2, "runs", pa.array(merged, batch.schema.field("runs").type))


def without_repeated_spans(docs: DataFrame, length: int = LENGTH, spans: str = "removed_spans") -> DataFrame:
    """Every row of `docs` with column `text` as the bytes left of it, and the runs removed in column `spans`, which replaces one of that name.

    The text is binary, as a cut may fall into a character. Null texts stay null; texts that keep all bytes have null runs.
    """
    docs = docs.drop(spans)
    doc, tie = free_name(docs, "doc"), free_name(docs, "tie")
    runs = repeated_runs(docs, length).select(F.col("doc").alias(doc), F.col("tie").alias(tie), F.col("runs").alias(spans))
    joined = docs.withColumns({doc: doc_key(), tie: F.xxhash64("text")}).join(runs.hint("shuffle_hash"), [doc, tie], "left")
    data, size = F.col("text").cast("binary"), F.octet_length("text").cast("long")
    # What lies between the end of one run and the beginning of the next.
    starts = F.concat(F.array(F.lit(0).cast("long")), F.transform(spans, lambda r: r["end"]))
    ends = F.concat(F.transform(spans, lambda r: r["begin"]), F.array(size))
    parts = F.transform(F.arrays_zip(starts.alias("a"), ends.alias("b")), lambda p: F.hex(F.substring(data, (p["a"] + 1).cast("int"), (p["b"] - p["a"]).cast("int"))))
    left = F.when(F.col(spans).isNull(), data).otherwise(F.unhex(F.array_join(parts, "")))
    return joined.select(*(left.alias("text") if c == "text" else c for c in docs.columns), spans)


def repeated_span_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """What removing repeated strings of 200 bytes leaves of each document: doc_id, n_bytes, n_removed, n_spans, kept_sha256."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    out = without_repeated_spans(docs.withColumn("n_bytes", F.octet_length("text").cast("long")))
    return out.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("text")).alias("n_removed"), F.coalesce(F.size("removed_spans"), F.lit(0)).cast("long").alias("n_spans"), F.sha2("text", 256).alias("kept_sha256"))

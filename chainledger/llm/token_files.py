"""Token ids of a corpus as Arrow files of equal-length sequences, for training jobs to map into memory.

The ids of all documents follow each other in the order of `doc_id`, each with an end id, cut
into sequences of a fixed length. A file is in Arrow's file format, that is its stream format
with an index of the batches; ids, mask and ends are fixed-size lists. So sequence i of a file
lies in batch i // BATCH_SEQUENCES at a known place, and is read without copying or decoding.

Columns: `ids` in the narrowest type that holds the vocabulary; `mask`, false for padding at the
end of a file; `ends`, true for the last id of a document; `documents`, the ids of the documents
that end in the sequence.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chainledger.llm.frames import NO_ID, bounded_batches, doc_key, remembered, scratch_path, written
from chainledger.llm.pieces import JOINABLE, PieceIds

LENGTH = 2048
END_ID = 2
BATCH_SEQUENCES = 64
JOINED_PIECES = 512


class JoinedEncoder:
    """Ids of pieces from the tokenizers library, with many pieces in one call.

    Pieces that begin with white space and end without are encoded as one text, since no token
    spans two of them. The tokens' lengths in bytes tell where each piece ends.
    """

    def __init__(self, specification: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(specification)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        tokens = self._tokenizer.get_vocab()
        self.vocabulary = max(tokens.values()) + 1
        # A byte is one character in the vocabulary.
        self._bytes = np.zeros(self.vocabulary, np.int64)
        self._bytes[list(tokens.values())] = [len(t) for t in tokens]

    def __call__(self, pieces: list[str]) -> list[np.ndarray]:
        ids: dict[int, np.ndarray] = {}
        joined = [i for i, p in enumerate(pieces) if JOINABLE.match(p)]
        single = sorted({*range(len(pieces))} - {*joined})
        ids.update((i, np.array(x.ids, "<u4")) for i, x in zip(single, self._encode([pieces[i] for i in single])))
        for start in range(0, len(joined), JOINED_PIECES):
            part = joined[start:start + JOINED_PIECES]
            together = np.array(self._encode(["".join(pieces[i] for i in part)])[0].ids, "<u4")
            ends = np.searchsorted(np.cumsum(self._bytes[together]), np.cumsum([len(pieces[i].encode()) for i in part])) + 1
            ids.update(zip(part, np.split(together, ends[:-1])))
        return [ids[i] for i in range(len(pieces))]

    def _encode(self, texts: list[str]) -> list:
        return self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)


def joined_pieces(specification: str) -> tuple[PieceIds, int]:
    """An encoder that remembers pieces, and the size of its vocabulary."""
    encoder = JoinedEncoder(specification)
    return PieceIds(encoder), encoder.vocabulary


def file_schema(length: int, vocabulary: int) -> pa.Schema:
    bits = pa.list_(pa.bool_(), length)
    return pa.schema([("ids", pa.list_(pa.uint16() if vocabulary <= 1 << 16 else pa.uint32(), length)), ("mask", bits), ("ends", bits), ("documents", pa.list_(pa.int64()))])


class SequenceFile:
    """Writes documents to one file, a batch of sequences at a time."""

    def __init__(self, folder: str, length: int, vocabulary: int):
        system, path = pyarrow.fs.FileSystem.from_uri(folder)
        system.create_dir(path, recursive=True)
        # A name of its own for each attempt of a task: what a lost attempt wrote is never listed.
        self.name = f"{uuid.uuid4().hex}.arrow"
        self._sink = system.open_output_stream(f"{path}/{self.name}")
        self._schema, self._length = file_schema(length, vocabulary), length
        self._writer = pa.ipc.new_file(self._sink, self._schema)
        self._ids, self._held, self._ends, self._documents, self.tokens = [], 0, [], [], 0

    def add(self, document: int, ids: np.ndarray) -> None:
        self._ids.append(ids)
        self._held += len(ids)
        self.tokens += len(ids)
        self._ends.append(self._held - 1)
        self._documents.append(document)
        if self._held >= BATCH_SEQUENCES * self._length:
            self._write(self._held // (BATCH_SEQUENCES * self._length) * BATCH_SEQUENCES)

    def close(self) -> None:
        if self._held:
            self._write(-(-self._held // self._length))
        self._writer.close()
        self._sink.close()

    def _write(self, sequences: int) -> None:
        """Write so many sequences, the last one padded if the ids held don't fill it; keep the rest."""
        size = sequences * self._length
        together, held = np.concatenate(self._ids), min(size, self._held)
        ids, mask, ends = np.zeros(size, together.dtype), np.zeros(size, bool), np.zeros(size, bool)
        ids[:held], mask[:held] = together[:held], True
        at = np.array(self._ends, np.int64)
        done = int(np.searchsorted(at, held))
        ends[at[:done]] = True
        offsets = np.searchsorted(at[:done], np.arange(sequences + 1) * self._length)
        kinds = [f.type for f in self._schema]
        lists = [pa.FixedSizeListArray.from_arrays(pa.array(x, t.value_type), type=t) for x, t in zip((ids, mask, ends), kinds)]
        documents = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(self._documents[:done], pa.int64()))
        for start in range(0, sequences, BATCH_SEQUENCES):
            self._writer.write_batch(pa.RecordBatch.from_arrays([x.slice(start, BATCH_SEQUENCES) for x in (*lists, documents)], schema=self._schema))
        self._ids, self._held = [together[held:]], self._held - held
        self._ends, self._documents = (at[done:] - held).tolist(), self._documents[done:]


def write_token_files(docs: DataFrame, folder: str, tokenizer: str | None = None, length: int = LENGTH, end_id: int = END_ID) -> DataFrame:
    """Write the ids of all texts to files in `folder`; one row for each file: path, first document, n_documents, n_tokens, start.

    `start` counts the ids in the files before it. `tokenizer` is the path of a tokenizers file on
    the driver. Null and empty texts are their end id alone. Documents without an id come last, as
    id 2^63 - 1. Repeated rows are written as often as they occur, equal ids in the order of a hash of their texts.
    """
    bounded_batches(docs.sparkSession)
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        specification = docs.sparkSession.sparkContext.broadcast(file.read())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task for each core
        out, first, n = None, None, 0
        encode, size = remembered(("joined pieces", specification.value), lambda: joined_pieces(specification.value))
        vocabulary = max(size, end_id + 1)
        for batch in batches:
            names = batch.column("doc").to_pylist()
            for doc, tie, ids in zip(names, batch.column("tie").to_pylist(), encode([t or "" for t in batch.column("text").to_pylist()])):
                if out is None:
                    out, first = SequenceFile(folder, length, vocabulary), (doc, tie)
                out.add(doc, np.append(ids, np.uint32(end_id)).astype(np.uint16 if vocabulary <= 1 << 16 else np.uint32))
                n += 1
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{out.name}"], "first": [first[0]], "tie": [first[1]], "n_documents": [n], "n_tokens": [out.tokens]})

    keyed = docs.select(doc_key().alias("doc"), F.xxhash64("text").alias("tie"), "text")
    files = keyed.repartitionByRange("doc", "tie").sortWithinPartitions("doc", "tie").mapInArrow(write, "path string, first long, tie long, n_documents long, n_tokens long")
    # The files are written once, with this list; it has one row for each, so one task can add up the starts.
    before = Window.orderBy("first", "tie").rowsBetween(Window.unboundedPreceding, -1)
    return written(files, "token-files").withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0))).drop("tie")


def read_documents(path: str) -> Iterator[tuple[int, int, int, int]]:
    """For each document of a file: its id, the ids before it in the file, its number of ids, and their CRC-32 as 32-bit integers."""
    system, name = pyarrow.fs.FileSystem.from_uri(path)
    with system.open_input_file(name) as source:
        reader = pa.ipc.open_file(source)
        start = at = crc = 0
        for i in range(reader.num_record_batches):
            batch = reader.get_batch(i)
            ids, mask, ends = (batch.column(c).flatten().to_numpy(zero_copy_only=False) for c in ("ids", "mask", "ends"))
            ids, done = ids[:int(mask.sum())].astype("<u4"), 0
            for end, document in zip(np.flatnonzero(ends) + 1, batch.column("documents").flatten().to_pylist()):
                crc = zlib.crc32(ids[done:end], crc)
                yield document, start, at + end - start, crc
                start, done, crc = at + end, end, 0
            crc = zlib.crc32(ids[done:], crc)
            at += len(ids)


def stored_documents(files: DataFrame) -> DataFrame:
    """Every document in the files that `write_token_files` lists, as read from them: doc_id, start among all ids, n_tokens, ids_crc32."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist()):
                if rows := list(read_documents(path)):
                    doc, at, n, crc = (np.array(c, np.int64) for c in zip(*rows))
                    yield pa.RecordBatch.from_arrays([pa.array(doc), pa.array(at + start), pa.array(n), pa.array(crc)], ["doc", "start", "n_tokens", "ids_crc32"])

    # A number of partitions given outright is kept; adaptive execution would read these few rows, and so all files, in one task.
    spread = files.select("path", "start").repartition(int(files.sparkSession.conf.get("spark.sql.shuffle.partitions")), "path")
    return spread.mapInArrow(read, "doc long, start long, n_tokens long, ids_crc32 long").select(F.nullif("doc", F.lit(NO_ID)).alias("doc_id"), "start", "n_tokens", "ids_crc32")


def token_file_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ids of all documents as token files in the shared folder and return each document as read back from them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return stored_documents(write_token_files(docs, scratch_path(spark, "tokens")))

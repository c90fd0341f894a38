"""Helpers shared by the text operators: bounded Arrow batches, document keys and shared-folder tables."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Hashable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainledger.session import shared_dir

BATCH_ROWS = 1000
BATCH_BYTES = 16 << 20
#: The key that stands for a missing document id: such rows count as one document after all others.
NO_ID = (1 << 63) - 1


def bounded_batches(spark: SparkSession) -> None:
    """Let Spark hand texts to Python in small batches, so that a worker's memory doesn't follow the table."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


_held: dict = {}


def remembered(key: Hashable, make: Callable):
    """What `make` gave for `key`, kept in this Python worker from task to task.

    Only the last key is held: once tasks of another operator begin, what the one before had
    gathered is let go, so that a worker never holds the memories of two.
    """
    if key not in _held:
        _held.clear()
        _held[key] = make()
    return _held[key]


def doc_key(column: str = "doc_id") -> Column:
    """A document id as a long that is never null."""
    return F.coalesce(F.col(column).cast("long"), F.lit(NO_ID))


def text_key() -> Column:
    """A row's document id as a long; without one a hash of its text, so that only rows with equal texts are one document."""
    return F.coalesce(F.col("doc_id").cast("long"), F.xxhash64(F.lit("text"), "text"))


def free_name(df: DataFrame, name: str) -> str:
    """`name`, with underscores added until `df` has no such column, whatever its case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def byte_texts(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of each text; a null text is empty."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


def byte_slices(texts: list[bytes], limit: int) -> Iterator[tuple[int, int]]:
    """Runs [start, end) of texts that hold about `limit` bytes together; a longer text is a run of its own."""
    start = held = 0
    for i, text in enumerate(texts):
        if i > start and held + len(text) > limit:
            yield start, i
            start, held = i, 0
        held += len(text)
    if start < len(texts):
        yield start, len(texts)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new folder for one run's intermediate table, in the folder that all executors share."""
    return f"{shared_dir(spark)}/llm/{name}-{uuid.uuid4().hex}"


def written(df: DataFrame, name: str) -> DataFrame:
    """Write `df` to the shared folder and go on from the files: later readers neither compute it again nor lose it with an executor."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def kept(df: DataFrame) -> DataFrame:
    """A reliable checkpoint of a small table, which Spark removes once nothing refers to it."""
    shared_dir(df.sparkSession)
    return df.checkpoint()

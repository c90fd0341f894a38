"""Exactly-once micro-batch output for Structured Streaming jobs.

`foreachBatch` may run a batch again after a failure, with the same batch id and the same
input. Each batch is written to its own folder and then committed by an empty marker named
after the stream and batch id; a batch whose marker exists is skipped, so a replay never
writes twice and a crash between write and marker leaves only an uncommitted folder that
readers ignore. Readers see exactly the committed batches.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainledger.session import shared_dir


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def stream_root(spark: SparkSession, name: str, data_dir: str) -> str:
    """Working folder of a stream job for one input folder, inside the shared folder."""
    tag = hashlib.sha1(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{shared_dir(spark)}/streams/{name}/{tag}"


def table_stream(spark: SparkSession, data_dir: str, table: str, schema) -> DataFrame:
    """A raw table read as a file stream: a folder of files, or one `<table>.parquet` file in `data_dir`."""
    path = f"{data_dir.rstrip('/')}/{table}.parquet"
    fs, jpath = _fs(spark, path)
    reader = spark.readStream.schema(schema)
    if fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{table}.parquet").parquet(data_dir)


class BatchLog:
    """Committed micro-batch outputs of one stream under `root/<part>`."""

    def __init__(self, root: str, part: str):
        self.root = root.rstrip("/")
        self.part = part

    def _marker_dir(self) -> str:
        return f"{self.root}/{self.part}/_committed"

    def committed(self, spark: SparkSession) -> list[tuple[str, str]]:
        fs, pattern = _fs(spark, f"{self._marker_dir()}/*")
        found = fs.globStatus(pattern) or []
        out = {}
        for st in found:
            seq, run = st.getPath().getName().split("_", 1)
            out.setdefault(seq, run)
        return sorted(out.items())

    def is_committed(self, spark: SparkSession, key: str) -> bool:
        fs, pattern = _fs(spark, f"{self._marker_dir()}/{key}_*")
        return bool(fs.globStatus(pattern))

    def write(self, df: DataFrame, key: str) -> bool:
        """Write one batch under `key` unless it is already committed; returns whether it wrote."""
        spark = df.sparkSession
        if self.is_committed(spark, key):
            return False
        run = uuid.uuid4().hex[:12]
        df.write.mode("errorifexists").parquet(f"{self.root}/{self.part}/data/{key}_{run}")
        fs, marker = _fs(spark, f"{self._marker_dir()}/{key}_{run}")
        fs.create(marker, False).close()
        return True

    def read(self, spark: SparkSession, schema) -> DataFrame:
        paths = [f"{self.root}/{self.part}/data/{seq}_{run}" for seq, run in self.committed(spark)]
        if not paths:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(*paths)


def batch_key(batch_id: int) -> str:
    return f"{batch_id:012d}"


def latest_per_key(changes: DataFrame, keys: list[str], order_col: str = "_batch") -> DataFrame:
    """The newest version of each key from an update-mode change log (an aggregate, not a window)."""
    values = [c for c in changes.columns if c not in keys and c != order_col]
    picked = changes.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(order_col)).alias("_v"))
    return picked.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])

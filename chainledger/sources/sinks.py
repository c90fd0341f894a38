"""Writing reports and ledgers as tables that readers never see half-written.

Each write goes to a fresh version folder `<root>/<name>/v=<run id>`; only after Spark has
committed it (its `_SUCCESS` marker exists) is an empty marker `_COMMITTED_<run id>` created,
and readers take the newest marked version. A failed run leaves the previous version
current. Old versions are kept; pruning them is left to the table's retention policy.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainledger.session import shared_dir

_MARK = "_COMMITTED_"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath, jvm


def tables_root(spark: SparkSession) -> str:
    """Default output location: a `tables` folder inside the shared checkpoint folder."""
    return f"{shared_dir(spark)}/tables"


def new_run_id() -> str:
    """Run ids sort by start time, so the newest committed version is the greatest id."""
    return f"{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}{time.time_ns() % 1_000_000_000:09d}-{uuid.uuid4().hex[:6]}"


def publish(df: DataFrame, root: str, name: str, partition_by: list[str] | None = None,
            run_id: str | None = None) -> str:
    """Write `df` as the new current version of table `name` under `root`; returns the version path."""
    spark = df.sparkSession
    run_id = run_id or new_run_id()
    base = f"{root.rstrip('/')}/{name}"
    version = f"{base}/v={run_id}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(version)
    fs, marker, jvm = _fs(spark, f"{base}/{_MARK}{run_id}")
    if not fs.exists(jvm.org.apache.hadoop.fs.Path(f"{version}/_SUCCESS")):
        raise RuntimeError(f"write of {version} did not commit")
    # An empty marker per committed run; readers take the greatest. Nothing is deleted.
    fs.create(marker, False).close()
    return version


def current_version(spark: SparkSession, root: str, name: str) -> str | None:
    base = f"{root.rstrip('/')}/{name}"
    fs, pattern, jvm = _fs(spark, f"{base}/{_MARK}*")
    found = fs.globStatus(pattern)
    if not found:
        return None
    runs = sorted(st.getPath().getName()[len(_MARK):] for st in found)
    return f"{base}/v={runs[-1]}"


def read_published(spark: SparkSession, root: str, name: str) -> DataFrame:
    version = current_version(spark, root, name)
    if version is None:
        raise FileNotFoundError(f"no published version of {name} under {root}")
    return spark.read.parquet(version)


SPREAD = 1024


def cluster_for_partitions(df: DataFrame, partition_by: list[str]) -> DataFrame:
    """Range-partition on the output partition columns plus a row hash before a partitioned write.

    A small partition value lands in one task and becomes one file instead of one file per
    task; a value holding a large share of the rows spans several tasks, so no task gets it
    whole.
    """
    spread = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(SPREAD)).alias("_spread")
    return df.repartitionByRange(*[F.col(c) for c in partition_by], spread).drop("_spread")


def publish_and_read(df: DataFrame, name: str, root: str | None = None,
                     partition_by: list[str] | None = None) -> DataFrame:
    """Write a report or ledger as a table, then serve it from the table (cutting the lineage)."""
    root = root or tables_root(df.sparkSession)
    if partition_by:
        df = cluster_for_partitions(df, partition_by)
    version = publish(df, root, name, partition_by)
    # With the schema given, a table without rows, which has no file, reads back as empty.
    return df.sparkSession.read.schema(df.schema).parquet(version).select(*df.columns)

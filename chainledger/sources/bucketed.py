"""Raw tables laid out by transaction, so that joining them on it needs no shuffle.

Logs and transactions are joined by every report that recovers sales. Written once in buckets
of their transaction, both sides of that join are read where they belong together, already
sorted. The layout outlives the session that wrote it: `open_by_transaction` finds it again.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from chainledger.sources import schemas
from chainledger.sources.tables import Tables

#: The columns that name a row's transaction.
TRANSACTION_KEYS = {"logs": ("tx_hash", "block_number"), "transactions": ("hash", "block_number")}


def _table_name(spark: SparkSession, path: str, schema: StructType, keys: tuple[str, ...], buckets: int) -> str:
    """Make the bucketed files under `path`, which may be none yet, known to the session's catalog."""
    name = f"bucketed_{hashlib.sha256(path.encode()).hexdigest()[:24]}"
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    by = ", ".join(f"`{k}`" for k in keys)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet "
              f"CLUSTERED BY ({by}) SORTED BY ({by}) INTO {buckets} BUCKETS LOCATION '{path}'")
    return name


def _path(root: str, table: str, buckets: int) -> str:
    return f"{root.rstrip('/')}/{table}-{buckets}"


def write_by_transaction(tables: Tables, root: str, buckets: int) -> Tables:
    """Write logs and transactions in `buckets` buckets each under the new folder `root`; returns `tables` with these in their place."""
    for table, keys in TRANSACTION_KEYS.items():
        name = _table_name(tables.spark, _path(root, table, buckets), schemas.schema(table), keys, buckets)
        # Dealt like the buckets, each task writes one file.
        rows = tables[table].select(*schemas.schema(table).names)
        rows.repartition(buckets, *keys).write.insertInto(name)
    return open_by_transaction(tables, root, buckets)


def open_by_transaction(tables: Tables, root: str, buckets: int) -> Tables:
    """`tables` with the logs and transactions that `write_by_transaction` left under `root`."""
    def read(table: str, keys: tuple[str, ...]) -> DataFrame:
        return tables.spark.table(_table_name(tables.spark, _path(root, table, buckets), schemas.schema(table), keys, buckets))

    return tables.with_tables(**{table: read(table, keys) for table, keys in TRANSACTION_KEYS.items()})

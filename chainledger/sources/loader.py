"""Load the raw chain tables: check their shape, quarantine malformed rows, write clean tables by day.

Each source is read with its declared schema after checking that the delivered files carry
every declared column with the declared type. A row is rejected when a column that must be
filled is NULL, or an address or word column has the wrong byte length. Clean rows are
written unchanged, partitioned by the UTC date of the row's event time and sorted within each
day by the columns reports filter on (so row-group statistics skip unrelated contracts and
senders); rejected rows go to
one quarantine table with the source name, the first failed rule and the row as JSON. Both
outputs are published as new versions, so a rerun replaces them without ever exposing a
half-written table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainledger.session import prepare_session
from chainledger.sources import schemas
from chainledger.sources.sinks import cluster_for_partitions, new_run_id, publish, tables_root


def check_shape(spark: SparkSession, path: str, table: str) -> None:
    """Fail when a declared column is missing from the files or has another type."""
    found = {f.name: f.dataType for f in spark.read.parquet(path).schema.fields}
    for field in schemas.schema(table).fields:
        if field.name not in found:
            raise ValueError(f"{table}: column {field.name} is missing")
        got = found[field.name]
        if got != field.dataType and not (field.dataType.typeName() == "timestamp"
                                          and got.typeName() == "timestamp"):
            raise ValueError(f"{table}: column {field.name} is {got.simpleString()}, "
                             f"expected {field.dataType.simpleString()}")


def failed_rule(table: str) -> Column:
    """Name of the first rule a row breaks, in column order; NULL for a good row."""
    widths = schemas.byte_widths(table)
    required = set(schemas.REQUIRED[table])
    expr = None
    for name, _ in schemas.COLUMNS[table]:
        checks = []
        if name in required:
            checks.append((F.col(name).isNull(), f"null:{name}"))
        if name in widths and not (table == "logs" and name == "data"):
            checks.append((F.col(name).isNotNull() & (F.length(F.col(name)) != widths[name]),
                           f"bytes:{name}"))
        for cond, label in checks:
            expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr if expr is not None else F.lit(None).cast("string")


def event_date(table: str) -> Column:
    col = schemas.event_time_column(table)
    if table == "proposals":
        return F.to_date(F.timestamp_seconds(F.col(col)))
    return F.to_date(F.col(col))


def load_raw_tables(spark: SparkSession, data_dir: str, out_root: str | None = None,
                    tables=schemas.RAW_TABLES) -> DataFrame:
    """Clean and quarantine every raw table; returns (table_name, rows_read, rows_clean, rows_quarantined)."""
    prepare_session(spark)
    out_root = (out_root or f"{tables_root(spark)}/raw").rstrip("/")
    run = new_run_id()
    quarantine = None
    results = []
    for table in tables:
        path = f"{data_dir.rstrip('/')}/{table}.parquet"
        check_shape(spark, path, table)
        df = spark.read.schema(schemas.schema(table)).parquet(path)
        tagged = df.withColumn("_rule", failed_rule(table))
        clean = tagged.where(F.col("_rule").isNull()).drop("_rule").withColumn("event_date", event_date(table))
        clean = cluster_for_partitions(clean, ["event_date"]).sortWithinPartitions(
            "event_date", *schemas.CLUSTER_KEYS.get(table, ()))
        version = publish(clean, out_root, table, partition_by=["event_date"], run_id=run)
        bad = tagged.where(F.col("_rule").isNotNull()).select(
            F.lit(table).alias("table_name"), F.col("_rule").alias("rule"),
            F.to_json(F.struct(*[F.col(c) for c in df.columns])).alias("row_json"))
        quarantine = bad if quarantine is None else quarantine.unionByName(bad)
        results.append((table, df, clean.schema, version))
    q_version = publish(quarantine, out_root, "quarantine", run_id=run)
    q_counts = {r["table_name"]: r["n"] for r in
                spark.read.schema(quarantine.schema).parquet(q_version).groupBy("table_name").agg(F.count(F.lit(1)).alias("n")).collect()}
    rows = []
    for table, source, schema, version in results:
        read_n, clean_n, bad_n = source.count(), spark.read.schema(schema).parquet(version).count(), q_counts.get(table, 0)
        if read_n != clean_n + bad_n:
            raise RuntimeError(f"{table}: {read_n} rows read, but {clean_n} clean and {bad_n} rejected ones written")
        rows.append((table, read_n, clean_n, bad_n))
    return spark.createDataFrame(rows, "table_name string, rows_read bigint, rows_clean bigint, rows_quarantined bigint")

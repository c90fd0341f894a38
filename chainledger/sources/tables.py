"""Scans of the raw chain tables.

`Tables` resolves a table name to `<root>/<name>.parquet` (one file or a directory of
files, possibly partitioned by date as written by the loader) and reads it with the
declared schema, so Catalyst can prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chainledger.sources import schemas
from chainledger.session import prepare_session


class Tables:
    """Lazy access to the raw tables under one root directory."""

    def __init__(self, spark: SparkSession, root: str, suffix: str = ".parquet"):
        self.spark = prepare_session(spark)
        self.root = root.rstrip("/")
        self.suffix = suffix
        self._cache: dict[str, DataFrame] = {}
        # Set on a view whose nft_trades holds only the DAO's rows (see plans.revenue.dao_trades).
        self.dao_trades_only = False

    @classmethod
    def from_clean(cls, spark: SparkSession, clean_root: str) -> "Tables":
        """The clean tables written by the raw loader (the current committed version of each)."""
        from chainledger.sources.sinks import current_version

        t = cls(spark, clean_root, suffix="")
        t._paths = {name: current_version(spark, clean_root, name) for name in schemas.RAW_TABLES}
        return t

    def path(self, name: str) -> str:
        paths = getattr(self, "_paths", None)
        if paths and name in paths:
            if paths[name] is None:
                raise FileNotFoundError(f"no committed version of {name} under {self.root}")
            return paths[name]
        return f"{self.root}/{name}{self.suffix}"

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            reader = self.spark.read
            if name in schemas.COLUMNS:
                reader = reader.schema(schemas.schema(name))
            self._cache[name] = reader.parquet(self.path(name))
        return self._cache[name]

    def with_tables(self, **frames: DataFrame) -> "Tables":
        """A view of the same tables with some replaced, e.g. by a filtered, materialized slice."""
        other = Tables(self.spark, self.root, self.suffix)
        other._paths = getattr(self, "_paths", None)
        other._cache = {**self._cache, **frames}
        return other

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in schemas.COLUMNS:
            raise AttributeError(name)
        return self[name]

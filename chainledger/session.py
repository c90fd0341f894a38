"""Session settings every job relies on, and the shared folder for checkpoints and tables."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession


def prepare_session(spark: SparkSession) -> SparkSession:
    """Event times are UTC instants; week arithmetic and date truncation must not depend on the host zone."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    # Adaptive execution re-plans joins from runtime sizes and splits skewed join partitions.
    for key in ("spark.sql.adaptive.enabled", "spark.sql.adaptive.skewJoin.enabled"):
        if spark.conf.get(key, "true") != "true":
            spark.conf.set(key, "true")
    return spark


def _context_dir(sc) -> str | None:
    """The folder set earlier with `setCheckpointDir`, without the run subfolder Spark adds."""
    current = sc.getCheckpointDir()
    if not current:
        return None
    return current.rstrip("/").rsplit("/", 1)[0]


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder (`spark.checkpoint.dir`) for checkpoints, stream state and written tables.

    A local session without the setting gets a fresh folder of its own; a cluster session
    without it is refused, since a machine-local folder would not survive a lost executor.
    """
    sc = spark.sparkContext
    path = sc.getConf().get("spark.checkpoint.dir", None) or _context_dir(sc)
    if not path:
        try:
            path = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            path = None
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        path = tempfile.mkdtemp(prefix="chainledger-")
        try:
            spark.conf.set("spark.checkpoint.dir", path)
        except Exception:
            # Some sessions refuse to change core settings at run time; the context still
            # records the folder below, and later calls find it there.
            pass
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def materialize(df):
    """Write `df` to the shared checkpoint folder and continue from the written copy.

    Used where one filtered slice of a large table feeds several branches of a report: the
    table is scanned once, and the lineage is cut so a lost executor recomputes from the
    checkpoint, not from the raw scan.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)

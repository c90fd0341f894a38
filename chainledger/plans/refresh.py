"""Recompute every dashboard report as of one reporting time and publish each as a table.

The art sales ledger, the input of four reports, is written once first and read back, so
the reconciliation of trades with decoded logs runs once per refresh and later reports
start from a short lineage. Each report is published as a new version of its own table;
readers keep seeing the previous version until the new one is committed.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from chainledger.config import LedgerConfig
from chainledger.plans import balances as BA
from chainledger.plans import collabs as CO
from chainledger.plans import market as MK
from chainledger.plans import revenue as RV
from chainledger.sources.sinks import cluster_for_partitions, new_run_id, publish, tables_root
from chainledger.sources.tables import Tables

REPORTS = ("weekly_art_revenue", "weekly_total_revenue", "burns_and_price", "side_revenue_by_source",
           "revenue_counters", "token_counters", "collab_table", "collection_counts", "governance_activity",
           "supply_breakdown", "treasury_balance", "staking_metrics", "rewards_distribution", "dex_volume",
           "period_performance")


def build_reports(t: Tables, every: Tables, cfg: LedgerConfig, as_of: datetime, ledger: DataFrame, collabs: DataFrame) -> dict[str, DataFrame]:
    """All reports by name. `every` has all trades, which the collaborations' own contracts need; `t` only the DAO's."""
    return {
        "weekly_art_revenue": RV.weekly_art_revenue(t, cfg, as_of, ledger),
        "weekly_total_revenue": RV.weekly_total_revenue(t, cfg, as_of, ledger),
        "burns_and_price": BA.burns_and_price(t, cfg, as_of),
        "side_revenue_by_source": RV.side_revenue_by_source(t, cfg, as_of),
        "revenue_counters": RV.revenue_counters(t, cfg, as_of, ledger),
        "token_counters": BA.token_counters(t, cfg, as_of),
        "collab_table": CO.collab_table(every, cfg, as_of, collabs),
        "collection_counts": CO.collection_counts(every, cfg, collabs),
        "governance_activity": MK.governance_activity(t, cfg),
        "supply_breakdown": BA.supply_breakdown(t, cfg, as_of),
        "treasury_balance": BA.treasury_balance(t, cfg, as_of),
        "staking_metrics": BA.staking_metrics(t, cfg, as_of),
        "rewards_distribution": BA.rewards_distribution(t, cfg, as_of),
        "dex_volume": MK.dex_volume(t, cfg, as_of),
        "period_performance": RV.period_performance(t, cfg, as_of, ledger),
    }


def dashboard_refresh(spark: SparkSession, data_dir: str, cfg: LedgerConfig, as_of: datetime,
                      out_root: str | None = None, tables: Tables | None = None) -> DataFrame:
    """Publish all dashboard reports as of `as_of`; returns (report, row_count) per report.

    The inputs are the raw tables under `data_dir`, or `tables` (such as the loader's clean
    tables from `Tables.from_clean`) with only the DAO's list of collaborations from `data_dir`.
    """
    every = tables if tables is not None else Tables(spark, data_dir)
    # One narrowed copy of the DAO's trades serves nearly every report of the refresh.
    t = RV.dao_trades(every, cfg)
    out_root = (out_root or f"{tables_root(spark)}/dashboard").rstrip("/")
    run = new_run_id()
    ledger = cluster_for_partitions(RV.art_ledger(t, cfg, as_of), ["week_end"])
    ledger_path = publish(ledger, out_root, "_art_sales_ledger", ["week_end"], run)
    ledger = spark.read.schema(ledger.schema).parquet(ledger_path)
    collabs = spark.read.parquet(f"{data_dir}/collaborations.parquet")
    counts = []
    for name, df in build_reports(t, every, cfg, as_of, ledger, collabs).items():
        version = publish(df, out_root, name, run_id=run)
        counts.append((name, spark.read.schema(df.schema).parquet(version).count()))
    return spark.createDataFrame(counts, "report string, row_count bigint")

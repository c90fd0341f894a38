"""Reward payouts: value-carrying traces and the three weekly reward feeds."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainledger.config import LedgerConfig
from chainledger.functions.columns import in_range, units_to_double, week_end

PROFILES = ("rewards", "counters", "treasury")


def value_traces(traces: DataFrame, profile: str) -> DataFrame:
    """Successful internal calls with positive value, under one of three filtering profiles.

    'rewards' also needs a successful transaction and a `type` that is not a delegate, static
    or code call; 'counters' excludes delegate and static calls by `type`; 'treasury' reads
    `call_type` (keeping NULLs) and keeps mainnet only.
    """
    if profile not in PROFILES:
        raise ValueError(f"profile must be one of {PROFILES}")
    keep = F.col("success") & (F.col("value") > 0)
    if profile == "rewards":
        keep &= F.col("tx_success") & ~F.col("type").isin("delegatecall", "staticcall", "callcode")
    elif profile == "counters":
        keep &= ~F.col("type").isin("delegatecall", "staticcall")
    else:
        keep &= (F.col("call_type").isNull() | ~F.col("call_type").isin("delegatecall", "staticcall")) & (
            F.col("blockchain") == "ethereum")
    return traces.where(keep)


def reward_rows(traces: DataFrame, transfers: DataFrame, cfg: LedgerConfig, as_of: datetime) -> DataFrame:
    """The three feeds as one tagged long table: (week_end, feed, amount in base units, receiver)."""
    old, new = F.lit(cfg.a("rewards_old")), F.lit(cfg.a("rewards_new"))
    t = value_traces(traces, "rewards").where(
        in_range(F.col("block_time"), cfg.start, as_of) & F.col("from").isin([cfg.a("rewards_old"), cfg.a("rewards_new")]))
    feed = (F.when((F.col("from") == old) & (F.col("blockchain") == "ethereum"), F.lit("eth"))
            .when(F.col("from") == new, F.lit("swap")))
    native = t.select(F.col("block_time").alias("time"), feed.alias("feed"), F.col("value").alias("units"),
                      F.col("to").alias("receiver")).where(F.col("feed").isNotNull())
    mine = (((F.col("blockchain") == "ethereum") & (F.col("contract_address") == F.lit(cfg.a("token"))))
            | ((F.col("blockchain") == "base") & (F.col("contract_address") == F.lit(cfg.a("token_base")))))
    tokens = transfers.where(mine & (F.col("from") == new) & in_range(F.col("evt_block_time"), cfg.start, as_of)).select(
        F.col("evt_block_time").alias("time"), F.lit("token").alias("feed"), F.col("value").alias("units"),
        F.col("to").alias("receiver"))
    both = native.unionByName(tokens)
    return both.withColumn("week_end", week_end(F.col("time"), cfg.start))


def reward_payouts(traces: DataFrame, transfers: DataFrame, cfg: LedgerConfig, as_of: datetime) -> DataFrame:
    """Weekly eth_distributed, active_eth_swapped, token_distributed and unique_claimers.

    One aggregation over the tagged union; the distinct count keys on (week, receiver), which
    Spark plans as a two-level aggregate, so no single task sees a whole week's receivers.
    """
    rows = reward_rows(traces, transfers, cfg, as_of)
    zero = F.lit(0).cast("decimal(38,0)")
    claimer = F.when(F.col("feed").isin("eth", "token"), F.col("receiver"))
    agg = rows.groupBy("week_end").agg(
        F.coalesce(F.sum(F.when(F.col("feed") == "eth", F.col("units"))), zero).alias("e"),
        F.coalesce(F.sum(F.when(F.col("feed") == "swap", F.col("units"))), zero).alias("a"),
        F.coalesce(F.sum(F.when(F.col("feed") == "token", F.col("units"))), zero).alias("k"),
        F.count_distinct(claimer).alias("unique_claimers"))
    return agg.select("week_end", units_to_double(F.col("e")).alias("eth_distributed"),
                      units_to_double(F.col("a")).alias("active_eth_swapped"),
                      units_to_double(F.col("k")).alias("token_distributed"),
                      F.col("unique_claimers").cast("bigint").alias("unique_claimers"))


def value_in_usd(payouts: DataFrame, spine: DataFrame) -> DataFrame:
    """Flows priced in their own week (running sum of x*p) against balances priced now ((running x)*p)."""
    x = F.coalesce(F.col("eth_distributed") + F.col("active_eth_swapped"), F.lit(0.0))
    weekly = spine.select("week_end", "eth_price").join(
        payouts.select("week_end", x.alias("x")), "week_end", "left").fillna(0.0, ["x"])
    w = Window.orderBy("week_end").rowsBetween(Window.unboundedPreceding, 0)
    return weekly.select("week_end", F.sum(F.col("x") * F.col("eth_price")).over(w).alias("flow_usd"),
                         (F.sum("x").over(w) * F.col("eth_price")).alias("balance_usd"))

"""Staking in the governance vault: the signed stake ledger, active holders and first-time stakers."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainledger.config import LedgerConfig
from chainledger.functions.columns import ts_lit, units_exact, week_end
from chainledger.operators.transfers import token_rows


def stake_ledger(transfers: DataFrame, cfg: LedgerConfig) -> DataFrame:
    """Deposits into the vault (+value for the sender) and withdrawals (-value for the receiver), all time."""
    vault = F.lit(cfg.a("vault"))
    rows = token_rows(transfers, cfg).where((F.col("to") == vault) | (F.col("from") == vault))
    entries = F.array(
        F.when(F.col("to") == vault, F.struct(F.col("from").alias("wallet"),
                                                F.col("value").cast("decimal(38,0)").alias("amount"))),
        F.when(F.col("from") == vault, F.struct(F.col("to").alias("wallet"),
                                                  (-F.col("value")).cast("decimal(38,0)").alias("amount"))),
    )
    legs = rows.select("evt_block_time", "evt_tx_hash", F.explode(entries).alias("e")).where(F.col("e").isNotNull())
    return legs.select(
        F.col("e.wallet").alias("wallet"), "evt_block_time", "evt_tx_hash", F.col("e.amount").alias("amount"),
        week_end(F.col("evt_block_time"), cfg.start).alias("week_end"))


def _calendar_with_opening(spine: DataFrame, start: datetime) -> DataFrame:
    """bucket -> week: every calendar week maps to itself, and the pre-start bucket to the first week."""
    weeks = spine.select(F.col("week_end").alias("bucket"), F.col("week_end").alias("week"))
    first = spine.agg(F.min("week_end").alias("week")).where(F.col("week").isNotNull()).select(
        ts_lit(start).alias("bucket"), "week")
    return weeks.unionByName(first)


def wallet_week_balances(ledger: DataFrame, spine: DataFrame, cfg: LedgerConfig, as_of: datetime) -> DataFrame:
    """Per wallet and calendar week with activity: net amount and running balance in base units.

    Pre-start amounts fold into the first calendar week; amounts in weeks missing from the
    calendar never count. The ledger is first reduced to (wallet, week), so the per-wallet
    window sees at most one row per week even for a wallet that holds a third of all rows.
    """
    start = cfg.start
    rows = ledger.where(F.col("evt_block_time") < ts_lit(as_of))
    bucket = F.when(F.col("evt_block_time") < ts_lit(start), ts_lit(start)).otherwise(F.col("week_end"))
    cal = _calendar_with_opening(spine, start)
    # The calendar map is broadcast (one row per week), so one aggregation on (wallet, week)
    # follows the join; it is combined map-side before the shuffle.
    weekly = rows.withColumn("bucket", bucket).join(F.broadcast(cal), "bucket").groupBy("wallet", "week").agg(
        F.sum("amount").cast("decimal(38,0)").alias("net"))
    w = Window.partitionBy("wallet").orderBy("week").rowsBetween(Window.unboundedPreceding, 0)
    return weekly.withColumn("balance", F.sum("net").over(w).cast("decimal(38,0)"))


def active_holders(ledger: DataFrame, spine: DataFrame, cfg: LedgerConfig, as_of: datetime) -> DataFrame:
    """Weekly entries (balance crosses above 0), exits (back to <= 0) and active stakers."""
    bal = wallet_week_balances(ledger, spine, cfg, as_of)
    prev = F.col("balance") - F.col("net")
    flagged = bal.select(
        "week",
        ((prev <= 0) & (F.col("balance") > 0)).cast("long").alias("entry"),
        ((prev > 0) & (F.col("balance") <= 0)).cast("long").alias("exit"))
    weekly = flagged.groupBy(F.col("week").alias("week_end")).agg(
        F.sum("entry").alias("entries"), F.sum("exit").alias("exits"))
    w = Window.orderBy("week_end").rowsBetween(Window.unboundedPreceding, 0)
    out = spine.select("week_end").join(F.broadcast(weekly), "week_end", "left").fillna(0, ["entries", "exits"])
    return out.select("week_end", F.col("entries").cast("bigint").alias("entries"),
                      F.col("exits").cast("bigint").alias("exits"),
                      F.sum(F.col("entries") - F.col("exits")).over(w).cast("bigint").alias("active_stakers"))


def first_seen_cohorts(ledger: DataFrame, spine: DataFrame, cfg: LedgerConfig) -> DataFrame:
    """Wallets per calendar week of their first-ever positive deposit."""
    first = ledger.where(F.col("amount") > 0).groupBy("wallet").agg(F.min("evt_block_time").alias("first"))
    return cohorts_of(first, spine, cfg)


def cohorts_of(firsts: DataFrame, spine: DataFrame, cfg: LedgerConfig) -> DataFrame:
    """Count wallets by the calendar week of their `first` time (NULL firsts and other weeks never count)."""
    weekly = firsts.where(F.col("first").isNotNull()).groupBy(
        week_end(F.col("first"), cfg.start).alias("week_end")).agg(F.count(F.lit(1)).alias("new_stakers"))
    return weekly.join(F.broadcast(spine.select("week_end")), "week_end").select("week_end", "new_stakers")


def reward_shares(ledger: DataFrame, revenue: DataFrame, spine: DataFrame, cfg: LedgerConfig, as_of: datetime) -> DataFrame:
    """Each week's active rewards, dealt to all wallets with a stake after that week in proportion to it.

    `revenue` has active_rewards by week_end. Balances are known for weeks with movements; each
    lasts until the wallet's next one. A wallet has one row a week at most, so its running total is a small window.
    """
    weeks = F.broadcast(spine.select("week_end", F.row_number().over(Window.orderBy("week_end")).alias("number")))
    by_wallet = Window.partitionBy("wallet").orderBy("number")
    changes = wallet_week_balances(ledger, spine, cfg, as_of).join(weeks.withColumnRenamed("week_end", "week"), "week")
    last = F.coalesce(F.lead("number").over(by_wallet) - 1, F.lit(spine.count()))
    held = changes.select("wallet", "balance", "number", last.alias("last")).where("balance > 0").select("wallet", "balance", F.explode(F.sequence("number", "last")).alias("number"))
    # One row for each week.
    total = F.broadcast(held.groupBy("number").agg(F.sum("balance").alias("total")))
    rewards = F.broadcast(revenue.select("week_end", "active_rewards"))
    shared = held.join(total, "number").join(weeks, "number").join(rewards, "week_end", "left").withColumn("share", F.col("balance").cast("double") / F.col("total").cast("double"))
    shared = shared.withColumn("reward_eth", F.col("share") * F.coalesce("active_rewards", F.lit(0.0)))
    return shared.select("week_end", "wallet", units_exact(F.col("balance")).alias("staked_balance"), "share", "reward_eth",
                         F.sum("reward_eth").over(by_wallet.rowsBetween(Window.unboundedPreceding, 0)).alias("cumulative_reward_eth"))

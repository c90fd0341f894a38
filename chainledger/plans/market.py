"""Market and governance reports: DEX volume of the token, and proposal outcomes."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainledger.config import LedgerConfig
from chainledger.functions.columns import in_range, week_end
from chainledger.operators.weeks import week_spine
from chainledger.sources.tables import Tables


def token_chain(cfg: LedgerConfig) -> Column:
    """'ethereum' or 'base' when a swap buys or sells that chain's token, else NULL (counted once)."""
    tok, tok_b = F.lit(cfg.a("token")), F.lit(cfg.a("token_base"))

    def either(a: Column) -> Column:
        return (F.col("token_bought_address") == a) | (F.col("token_sold_address") == a)

    return (F.when((F.col("blockchain") == "ethereum") & either(tok), F.lit("ethereum"))
            .when((F.col("blockchain") == "base") & either(tok_b), F.lit("base")))


def token_swaps(dex: DataFrame, cfg: LedgerConfig) -> DataFrame:
    """Swaps of the token on either chain, with `chain` and `week_end`, all time."""
    tokens = [cfg.a("token"), cfg.a("token_base")]
    rows = dex.where(F.col("blockchain").isin("ethereum", "base")
                     & (F.col("token_bought_address").isin(tokens) | F.col("token_sold_address").isin(tokens)))
    rows = rows.withColumn("chain", token_chain(cfg)).where(F.col("chain").isNotNull())
    return rows.withColumn("week_end", week_end(F.col("block_time"), cfg.start))


def dex_volume(t: Tables, cfg: LedgerConfig, as_of: datetime) -> DataFrame:
    """Weekly trade counts and USD volume per chain on every calendar week, with a running total."""
    spine = week_spine(t.prices, cfg, as_of)
    swaps = token_swaps(t.dex_trades, cfg).where(in_range(F.col("block_time"), cfg.start, as_of))
    usd = F.coalesce(F.col("amount_usd"), F.lit(0.0))
    eth, base = F.col("chain") == "ethereum", F.col("chain") == "base"
    weekly = swaps.groupBy("week_end").agg(
        F.count(F.when(eth, 1)).alias("ec"), F.sum(F.when(eth, usd)).alias("ev"),
        F.count(F.when(base, 1)).alias("bc"), F.sum(F.when(base, usd)).alias("bv"))
    rows = spine.select("week_end").join(F.broadcast(weekly), "week_end", "left").fillna(0, ["ec", "bc"]).fillna(0.0, ["ev", "bv"])
    w = Window.orderBy("week_end").rowsBetween(Window.unboundedPreceding, 0)
    total = F.col("ev") + F.col("bv")
    return rows.select(
        "week_end", F.col("ec").cast("bigint").alias("eth_trade_count"), F.round("ev", 2).alias("eth_volume_usd"),
        F.col("bc").cast("bigint").alias("base_trade_count"), F.round("bv", 2).alias("base_volume_usd"),
        (F.col("ec") + F.col("bc")).cast("bigint").alias("total_trade_count"),
        F.round(total, 2).alias("total_volume_usd"),
        F.round(F.sum(total).over(w), 2).alias("cumulative_volume_usd")).orderBy("week_end")


def dao_proposals(proposals: DataFrame, cfg: LedgerConfig) -> DataFrame:
    """Proposals of the DAO's space with their voting outcome.

    'For' is the first element of the scores JSON array; NULL when the array is NULL,
    malformed, empty or starts with null.
    """
    rows = proposals.where(F.col("space") == cfg.governance_space)
    first = F.get_json_object(F.col("scores"), "$[0]").try_cast("double")
    f = F.coalesce(first, F.lit(0.0))
    total = F.col("scores_total")
    approval = F.when(total > 0, F.try_divide(f, total) * 100)
    quorum = F.coalesce(total >= F.lit(cfg.quorum), F.lit(False))
    return rows.select(
        F.to_date(F.timestamp_seconds(F.col("start"))).alias("proposal_date"), "title",
        F.coalesce(F.col("votes"), F.lit(0)).cast("bigint").alias("voter_count"),
        F.round(total, 2).alias("total_voting_power"), F.round(f, 2).alias("for_power"),
        F.coalesce(F.round(approval, 2), F.lit(0.0)).alias("approval_pct"),
        F.when(quorum, F.lit("Yes")).otherwise(F.lit("No")).alias("quorum_met"),
        F.when(quorum & (F.coalesce(approval, F.lit(0.0)) >= F.lit(cfg.approval_pct)), F.lit("Passed"))
        .otherwise(F.lit("Failed")).alias("result"),
        F.date_trunc("month", F.timestamp_seconds(F.col("start"))).alias("proposal_month"),
        quorum.alias("_quorum"))


def governance_activity(t: Tables, cfg: LedgerConfig) -> DataFrame:
    """Per-proposal results with monthly statistics on every row, newest first.

    The monthly statistics are a grouped aggregation (combined map-side, so a busy month
    never gathers in one task) joined back on the month; there is one row per calendar
    month with proposals, a bound set by the calendar, so that side is broadcast.
    """
    rows = dao_proposals(t.proposals, cfg)
    monthly = _monthly(rows).select(
        "proposal_month", F.col("proposal_count").alias("monthly_proposal_count"),
        F.col("avg_voters").alias("monthly_avg_voters"), F.col("quorum_pct").alias("monthly_quorum_achievement_pct"))
    return rows.join(F.broadcast(monthly), "proposal_month").select(
        "proposal_date", "title", "voter_count", "total_voting_power", "for_power", "approval_pct", "quorum_met",
        "result", "proposal_month", "monthly_proposal_count", "monthly_avg_voters", "monthly_quorum_achievement_pct",
    ).orderBy(F.desc("proposal_date"))


def _monthly(rows: DataFrame) -> DataFrame:
    return rows.groupBy("proposal_month").agg(
        F.count(F.lit(1)).cast("bigint").alias("proposal_count"),
        F.round(F.avg("voter_count"), 1).alias("avg_voters"),
        F.round(F.avg(F.col("_quorum").cast("double")) * 100, 1).alias("quorum_pct"))


def monthly_governance_stats(t: Tables, cfg: LedgerConfig) -> DataFrame:
    """Monthly proposal count, mean voters and share reaching quorum, newest month first."""
    return _monthly(dao_proposals(t.proposals, cfg)).orderBy(F.desc("proposal_month"))

"""Token and treasury reports: burns and price, supply, treasury, staking, rewards and counters."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainledger.config import LedgerConfig
from chainledger.functions.columns import in_range, ts_lit, units_rounded, units_to_double, week_end
from chainledger.operators import rewards as RW
from chainledger.operators import staking as SK
from chainledger.operators import transfers as TR
from chainledger.operators.weeks import week_spine
from chainledger.session import materialize
from chainledger.sources.tables import Tables


def _running(col: str):
    return F.sum(col).over(Window.orderBy("week_end").rowsBetween(Window.unboundedPreceding, 0))


def burns_and_price(t: Tables, cfg: LedgerConfig, as_of: datetime) -> DataFrame:
    """Weekly token price, native-to-token ratio, and weekly and cumulative burns on every calendar week."""
    spine = week_spine(t.prices, cfg, as_of)
    burns = TR.burn_series(t.token_transfers, cfg, as_of).select("week_end", "token_burnt")
    rows = spine.join(F.broadcast(burns), "week_end", "left").fillna(0.0, ["token_burnt"])
    return rows.select(
        "week_end", "token_price", "eth_to_token", F.round("token_burnt", 4).alias("weekly_token_burnt"),
        F.round(_running("token_burnt"), 4).alias("cumulative_token_burnt")).orderBy("week_end")


def balance_calendar(t: Tables, cfg: LedgerConfig, as_of: datetime) -> DataFrame:
    """Calendar of the supply and treasury reports: native prices only, from the earlier start."""
    return week_spine(t.prices, cfg, as_of, assets=("native",), start=cfg.balance_start)


def running_balances(t: Tables, cfg: LedgerConfig, as_of: datetime) -> DataFrame:
    spine = balance_calendar(t, cfg, as_of)
    units = TR.group_balance_units(t.token_transfers, spine, cfg, as_of)
    return TR.running_balances(units).orderBy("week_end", "group_name")


def supply_breakdown(t: Tables, cfg: LedgerConfig, as_of: datetime) -> DataFrame:
    """Weekly split of the tokens minted so far into the nine wallet groups and circulating."""
    spine = balance_calendar(t, cfg, as_of)
    units = TR.group_balance_units(t.token_transfers, spine, cfg, as_of, groups=(*cfg.supply_groups, (TR.MINTED, ("zero",))))
    return TR.supply_split(units, cfg).orderBy("week_end")


TREASURY_ASSETS = ("weth", "steth", "wsteth", "token")


def treasury_native_flows(traces: DataFrame, cfg: LedgerConfig, as_of: datetime) -> DataFrame:
    """Calls that bring native currency to the treasury or take it away, except wrapping and staking."""
    wallets, skip = cfg.many(cfg.treasury_wallets), cfg.many(("weth", "steth"))
    return RW.value_traces(traces, "treasury").where(
        in_range(F.col("block_time"), cfg.balance_start, as_of)
        & (F.col("from").isin(wallets) | F.col("to").isin(wallets))
        & ~F.col("from").isin(skip) & ~F.col("to").isin(skip))


def treasury_balance(t: Tables, cfg: LedgerConfig, as_of: datetime) -> DataFrame:
    """Weekly treasury holdings of ETH, WETH, stETH, wstETH and the token, and their value.

    Native and token flows become one long (week, asset, net) table, aggregated once and
    joined once to the calendar; the running sums then run over one row per week.
    """
    spine = balance_calendar(t, cfg, as_of)
    wallets = cfg.many(cfg.treasury_wallets)
    zero = F.lit(0).cast("decimal(38,0)")
    traces = treasury_native_flows(t.traces, cfg, as_of)
    native = traces.select(F.col("block_time").alias("time"), F.lit("eth").alias("asset"),
                           TR.wallet_set_net(traces, cfg, cfg.treasury_wallets).alias("net"))
    tokens = t.token_transfers.where(
        (F.col("blockchain") == "ethereum") & F.col("contract_address").isin(cfg.many(TREASURY_ASSETS))
        & in_range(F.col("evt_block_time"), cfg.balance_start, as_of)
        & (F.col("from").isin(wallets) | F.col("to").isin(wallets)))
    asset = None
    for name in TREASURY_ASSETS:
        cond = F.col("contract_address") == F.lit(cfg.a(name))
        asset = F.when(cond, F.lit(name)) if asset is None else asset.when(cond, F.lit(name))
    tok = tokens.select(F.col("evt_block_time").alias("time"), asset.alias("asset"),
                        TR.wallet_set_net(tokens, cfg, cfg.treasury_wallets).alias("net"))
    long = native.unionByName(tok)
    names = ("eth",) + TREASURY_ASSETS
    wide = long.groupBy(week_end(F.col("time"), cfg.start).alias("week_end")).pivot("asset", list(names)).agg(
        F.sum("net"))
    rows = spine.select("week_end", "eth_price").join(F.broadcast(wide), "week_end", "left")
    w = Window.orderBy("week_end").rowsBetween(Window.unboundedPreceding, 0)
    bal = {n: F.sum(F.coalesce(F.col(n), zero)).over(w) for n in names}
    rows = rows.select("week_end", "eth_price", *[bal[n].cast("decimal(38,0)").alias(f"{n}_u") for n in names])
    eth_total = (F.col("eth_u") + F.col("weth_u") + F.col("steth_u") + F.col("wsteth_u")).cast("decimal(38,0)")
    return rows.select(
        "week_end", "eth_price",
        units_rounded(F.col("eth_u"), 4).alias("eth_balance"), units_rounded(F.col("weth_u"), 4).alias("weth_balance"),
        units_rounded(F.col("steth_u"), 4).alias("steth_balance"),
        units_rounded(F.col("wsteth_u"), 4).alias("wsteth_balance"),
        units_rounded(eth_total, 4).alias("total_eth_value"),
        F.round(units_to_double(eth_total) * F.col("eth_price"), 2).alias("total_eth_usd"),
        units_rounded(F.col("token_u"), 4).alias("token_balance"),
    ).orderBy("week_end")


def staking_metrics(t: Tables, cfg: LedgerConfig, as_of: datetime) -> DataFrame:
    """Weekly staking volumes, total staked, active stakers and first-time stakers."""
    spine = week_spine(t.prices, cfg, as_of)
    # Four branches read the stake ledger: scan the transfers once and reuse the written ledger.
    ledger = materialize(SK.stake_ledger(t.token_transfers, cfg))
    zero = F.lit(0).cast("decimal(38,0)")
    in_rng = ledger.where(in_range(F.col("evt_block_time"), cfg.start, as_of))
    weekly = in_rng.groupBy("week_end").agg(
        F.coalesce(F.sum(F.when(F.col("amount") > 0, F.col("amount"))), zero).alias("st"),
        F.coalesce(F.sum(F.when(F.col("amount") < 0, -F.col("amount"))), zero).alias("un"))
    active = SK.active_holders(ledger, spine, cfg, as_of).select("week_end", "active_stakers")
    # One per-wallet aggregation gives both the first deposit time and the pre-start balance.
    wallets = ledger.groupBy("wallet").agg(
        F.min(F.when(F.col("amount") > 0, F.col("evt_block_time"))).alias("first"),
        F.sum(F.when(F.col("evt_block_time") < ts_lit(cfg.start), F.col("amount"))).alias("b"))
    new = SK.cohorts_of(wallets, spine, cfg)
    # Each side has at most one row per week (bounded by the calendar), so all are broadcast.
    rows = (spine.select("week_end").join(F.broadcast(weekly), "week_end", "left")
            .join(F.broadcast(active), "week_end", "left").join(F.broadcast(new), "week_end", "left"))
    rows = rows.select(
        "week_end", units_rounded(F.coalesce(F.col("st"), zero), 4).alias("weekly_staked"),
        units_rounded(F.coalesce(F.col("un"), zero), 4).alias("weekly_unstaked"),
        F.coalesce(F.col("active_stakers"), F.lit(0)).cast("bigint").alias("active_stakers"),
        F.coalesce(F.col("new_stakers"), F.lit(0)).cast("bigint").alias("new_stakers"),
        F.lit(0.0).alias("opening"))
    # The opening stake (the positive per-wallet balances before the start) enters the
    # running total as one extra row ahead of the first week, instead of a cross join.
    opening = wallets.where(F.col("b") > 0).agg(F.sum("b").alias("units"))
    open_row = opening.select(
        F.lit(None).cast("timestamp").alias("week_end"), F.lit(0.0).alias("weekly_staked"),
        F.lit(0.0).alias("weekly_unstaked"), F.lit(None).cast("bigint").alias("active_stakers"),
        F.lit(None).cast("bigint").alias("new_stakers"),
        units_to_double(F.coalesce(F.col("units"), zero)).alias("opening"))
    w = Window.orderBy(F.col("week_end").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    flow = F.col("opening") + F.col("weekly_staked") - F.col("weekly_unstaked")
    out = rows.unionByName(open_row).select(
        "week_end", "weekly_staked", "weekly_unstaked", F.round(F.sum(flow).over(w), 4).alias("total_staked"),
        "active_stakers", "new_stakers")
    return out.where(F.col("week_end").isNotNull()).orderBy("week_end")


def rewards_distribution(t: Tables, cfg: LedgerConfig, as_of: datetime) -> DataFrame:
    """Weekly reward payouts, their USD value and running totals on every calendar week."""
    spine = week_spine(t.prices, cfg, as_of)
    pay = RW.reward_payouts(t.traces, t.token_transfers, cfg, as_of)
    rows = spine.select("week_end", "eth_price", "token_price").join(F.broadcast(pay), "week_end", "left")
    e = F.round(F.coalesce(F.col("eth_distributed"), F.lit(0.0)), 4)
    k = F.round(F.coalesce(F.col("token_distributed"), F.lit(0.0)), 4)
    a = F.round(F.coalesce(F.col("active_eth_swapped"), F.lit(0.0)), 4)
    rows = rows.select("week_end", "eth_price", F.coalesce(F.col("token_price"), F.lit(0.0)).alias("pt"),
                       e.alias("e"), k.alias("k"), a.alias("a"),
                       F.coalesce(F.col("unique_claimers"), F.lit(0)).cast("bigint").alias("unique_claimers"))
    p, pt = F.col("eth_price"), F.col("pt")
    rows = rows.withColumn("eth_usd", (F.col("e") + F.col("a")) * p).withColumn("tok_usd", F.col("k") * pt)
    # A week without a native price has no total, so none of its parts enter the running one.
    rows = rows.withColumn("all_usd", F.col("eth_usd") + F.col("tok_usd"))
    return rows.select(
        "week_end", "eth_price", F.col("e").alias("weekly_eth_distributed"),
        F.col("k").alias("weekly_token_distributed"), F.col("a").alias("weekly_active_eth_swapped"),
        F.round(F.col("a") * p, 2).alias("weekly_active_eth_usd"),
        F.round(F.col("e") * p, 2).alias("weekly_eth_rewards_usd"),
        F.round(F.col("tok_usd"), 2).alias("weekly_token_rewards_usd"),
        F.round("all_usd", 2).alias("weekly_rewards_usd"),
        "unique_claimers",
        F.round(_running("e") + _running("a"), 4).alias("cumulative_eth_distributed"),
        F.round(_running("a"), 4).alias("cumulative_active_eth_swapped"),
        F.round(_running("k"), 4).alias("cumulative_token_distributed"),
        F.round(_running("eth_usd"), 2).alias("cumulative_eth_rewards_usd"),
        F.round(_running("tok_usd"), 2).alias("cumulative_token_rewards_usd"),
        F.round(_running("all_usd"), 2).alias("cumulative_rewards_usd"),
    ).orderBy("week_end")


def fresh_token_price(prices: DataFrame, cfg: LedgerConfig, as_of: datetime) -> DataFrame:
    """The newest token price under one day old at as_of, or no row (a top-1 per the reporting time)."""
    rows = prices.where((F.col("symbol") == cfg.token_symbol) & F.col("price").isNotNull()
                        & (F.col("minute") > ts_lit(as_of - timedelta(days=1))) & (F.col("minute") <= ts_lit(as_of)))
    return rows.orderBy(F.desc("minute"), F.desc("price"), F.asc("blockchain")).limit(1).select(
        "minute", "blockchain", "contract_address", "price")


def token_counters(t: Tables, cfg: LedgerConfig, as_of: datetime) -> DataFrame:
    """One row of token KPIs, or none when there is no fresh price.

    Burns, old-wallet rewards, stake flows and the fresh price are tagged rows of one union
    and reduced by one global aggregation.
    """
    zero = F.lit(0).cast("decimal(38,0)")
    burns = TR.token_rows(t.token_transfers, cfg).where(
        (F.col("to") == F.lit(cfg.a("burn"))) & in_range(F.col("evt_block_time"), cfg.start, as_of)).select(
        F.lit("burn").alias("tag"), F.col("value").alias("units"), F.lit(None).cast("double").alias("price"))
    rewards = RW.value_traces(t.traces, "counters").where(
        (F.col("blockchain") == "ethereum") & (F.col("from") == F.lit(cfg.a("rewards_old")))
        & in_range(F.col("block_time"), cfg.start, as_of)).select(
        F.lit("reward").alias("tag"), F.col("value").alias("units"), F.lit(None).cast("double").alias("price"))
    vault = F.lit(cfg.a("vault"))
    stake = TR.token_rows(t.token_transfers, cfg).where((F.col("to") == vault) | (F.col("from") == vault)).select(
        F.lit("stake").alias("tag"),
        (F.when(F.col("to") == vault, F.col("value")).otherwise(zero)
         - F.when(F.col("from") == vault, F.col("value")).otherwise(zero)).cast("decimal(38,0)").alias("units"),
        F.lit(None).cast("double").alias("price"))
    price = fresh_token_price(t.prices, cfg, as_of).select(
        F.lit("price").alias("tag"), F.lit(None).cast("decimal(38,0)").alias("units"), "price")
    g = burns.unionByName(rewards).unionByName(stake).unionByName(price).agg(
        F.sum(F.when(F.col("tag") == "burn", F.col("units"))).alias("burn"),
        F.sum(F.when(F.col("tag") == "reward", F.col("units"))).alias("reward"),
        F.sum(F.when(F.col("tag") == "stake", F.col("units"))).alias("stake"),
        F.max(F.when(F.col("tag") == "price", F.col("price"))).alias("price"),
        F.count(F.when(F.col("tag") == "price", 1)).alias("n_price"))
    return g.where(F.col("n_price") > 0).select(
        units_rounded(F.col("burn"), 4).alias("total_token_burnt"), F.col("price").alias("current_token_price"),
        units_rounded(F.coalesce(F.col("reward"), zero), 4).alias("total_rewards_distributed"),
        units_rounded(F.coalesce(F.col("stake"), zero), 4).alias("total_staked"))

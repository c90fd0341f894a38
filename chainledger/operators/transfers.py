"""Token-transfer operators: burns, signed legs, group flows, running balances and the supply split.

Amounts stay in exact base units (decimal(38,0)) until the last step, so sums never pick up
binary rounding and balances compare exactly against zero.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainledger.config import LedgerConfig
from chainledger.functions.columns import in_range, ts_lit, units_exact, units_rounded, units_to_double, week_end


#: The group of the zero address, from which all tokens come.
MINTED = "minted"


def token_rows(transfers: DataFrame, cfg: LedgerConfig, chain: str = "ethereum", asset: str = "token") -> DataFrame:
    """Transfers of one asset on one chain; both tests are pushed into the scan."""
    return transfers.where((F.col("blockchain") == chain) & (F.col("contract_address") == F.lit(cfg.a(asset))))


def burn_series(transfers: DataFrame, cfg: LedgerConfig, as_of: datetime, sender: str | None = None) -> DataFrame:
    """Weekly token sent to the burn address: token_burnt (whole tokens, unrounded) and burn_count."""
    rows = token_rows(transfers, cfg).where((F.col("to") == F.lit(cfg.a("burn")))
                                            & in_range(F.col("evt_block_time"), cfg.start, as_of))
    if sender is not None:
        rows = rows.where(F.col("from") == F.lit(cfg.a(sender) if not isinstance(sender, bytes) else sender))
    weekly = rows.groupBy(week_end(F.col("evt_block_time"), cfg.start).alias("week_end")).agg(
        F.sum("value").alias("units"), F.count(F.lit(1)).alias("burn_count"))
    return weekly.select("week_end", units_to_double(F.col("units")).alias("token_burnt"), "burn_count")


def signed_legs(transfers: DataFrame) -> DataFrame:
    """Two legs per transfer: 'out' (wallet = from, -value) and 'in' (wallet = to, +value).

    A generator (`inline` of a two-element array), not a self join or union, so the
    transfers are scanned once.
    """
    legs = F.array(
        F.struct(F.lit("out").alias("leg"), F.col("from").alias("wallet"), F.col("to").alias("counterparty"),
                 (-F.col("value")).cast("decimal(38,0)").alias("amount")),
        F.struct(F.lit("in").alias("leg"), F.col("to").alias("wallet"), F.col("from").alias("counterparty"),
                 F.col("value").cast("decimal(38,0)").alias("amount")),
    )
    return transfers.select(
        "blockchain", F.col("contract_address").alias("asset"), "evt_block_time", "evt_tx_hash", "evt_index",
        F.inline(legs))


def holder_balances(transfers: DataFrame, cfg: LedgerConfig, as_of: datetime) -> DataFrame:
    """Token balance per (chain, wallet) at `as_of`, from the signed legs of token transfers.

    Partial aggregation before the shuffle keeps a hot wallet (the mint address, a pool)
    to one row per map task.
    """
    mine = (((F.col("blockchain") == "ethereum") & (F.col("contract_address") == F.lit(cfg.a("token"))))
            | ((F.col("blockchain") == "base") & (F.col("contract_address") == F.lit(cfg.a("token_base")))))
    rows = transfers.where(mine & (F.col("evt_block_time") < ts_lit(as_of)))
    agg = signed_legs(rows).groupBy("blockchain", "wallet").agg(
        F.sum("amount").alias("units"), F.count(F.lit(1)).alias("transfers"),
        F.max("evt_block_time").alias("last_active"))
    return agg.where(F.col("units") != 0).select(
        "blockchain", "wallet", units_exact(F.col("units")).alias("balance"), "transfers", "last_active")


def _group_of(col: Column, groups, cfg: LedgerConfig) -> Column:
    """The configured group a wallet belongs to, or NULL; a CASE over a handful of literals, no join."""
    expr = None
    for name, wallets in groups:
        cond = col.isin(cfg.many(wallets))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def _grouped_legs(rows: DataFrame, cfg: LedgerConfig, groups) -> DataFrame:
    """In and out legs of transfers that touch a configured group, with the treasury-to-team flag."""
    frm = _group_of(F.col("from"), groups, cfg)
    to = _group_of(F.col("to"), groups, cfg)
    tagged = rows.select("evt_block_time", "value", frm.alias("from_group"), to.alias("to_group"))
    t2t = F.when((F.col("from_group") == "treasury") & (F.col("to_group") == "team"), F.col("value"))
    legs = F.array(
        F.struct(F.col("to_group").alias("group_name"), F.col("value").alias("inflow"),
                 F.lit(None).cast("decimal(38,0)").alias("outflow"),
                 F.lit(None).cast("decimal(38,0)").alias("t2t")),
        F.struct(F.col("from_group").alias("group_name"), F.lit(None).cast("decimal(38,0)").alias("inflow"),
                 F.col("value").alias("outflow"), t2t.alias("t2t")),
    )
    return tagged.select("evt_block_time", F.inline(legs)).where(F.col("group_name").isNotNull())


def net_flows(transfers: DataFrame, cfg: LedgerConfig, asset: str = "token", chain: str = "ethereum",
              groups=None, time_range: tuple[datetime, datetime] | None = None) -> DataFrame:
    """Weekly inflow, outflow, net and treasury_to_team per wallet group, in exact base units."""
    groups = groups or cfg.supply_groups
    every = [w for _, ws in groups for w in ws]
    rows = token_rows(transfers, cfg, chain, asset).where(
        F.col("from").isin(cfg.many(every)) | F.col("to").isin(cfg.many(every)))
    if time_range is not None:
        rows = rows.where(in_range(F.col("evt_block_time"), *time_range))
    legs = _grouped_legs(rows, cfg, groups)
    zero = F.lit(0).cast("decimal(38,0)")
    out = legs.groupBy(week_end(F.col("evt_block_time"), cfg.start).alias("week_end"), "group_name").agg(
        F.coalesce(F.sum("inflow"), zero).alias("inflow"), F.coalesce(F.sum("outflow"), zero).alias("outflow"),
        F.coalesce(F.sum("t2t"), zero).alias("treasury_to_team"))
    return out.select("week_end", "group_name", "inflow", "outflow",
                      (F.col("inflow") - F.col("outflow")).cast("decimal(38,0)").alias("net"), "treasury_to_team")


def group_balance_units(transfers: DataFrame, spine: DataFrame, cfg: LedgerConfig, as_of: datetime,
                        start: datetime | None = None, asset: str = "token", chain: str = "ethereum",
                        groups=None) -> DataFrame:
    """Per (spine week, group): exact balance and team transfers to date, in base units.

    Flows before `start` form the opening balance; later flows count in their week if it is a
    calendar week. Everything is reduced to (week, group) before the grid join and the
    running-sum window, which is partitioned by group over at most one row per week.
    """
    start = start or cfg.balance_start
    groups = groups or cfg.supply_groups
    every = [w for _, ws in groups for w in ws]
    rows = token_rows(transfers, cfg, chain, asset).where(
        (F.col("from").isin(cfg.many(every)) | F.col("to").isin(cfg.many(every)))
        & (F.col("evt_block_time") < ts_lit(as_of)))
    legs = _grouped_legs(rows, cfg, groups)
    bucket = F.when(F.col("evt_block_time") < ts_lit(start), F.lit(None).cast("timestamp")).otherwise(
        week_end(F.col("evt_block_time"), cfg.start))
    zero = F.lit(0).cast("decimal(38,0)")
    per = legs.groupBy(bucket.alias("bucket"), "group_name").agg(
        (F.coalesce(F.sum("inflow"), zero) - F.coalesce(F.sum("outflow"), zero)).cast("decimal(38,0)").alias("net"),
        F.coalesce(F.sum("t2t"), zero).alias("t2t"))
    opening = per.where(F.col("bucket").isNull()).select(
        "group_name", F.col("net").alias("open_net"), F.col("t2t").alias("open_t2t"))
    weekly = per.where(F.col("bucket").isNotNull()).withColumnRenamed("bucket", "week_end")
    grid = spine.select("week_end", F.explode(F.array(*[F.lit(n) for n, _ in groups])).alias("group_name"))
    joined = (grid.join(weekly, ["week_end", "group_name"], "left")
              .join(F.broadcast(opening), "group_name", "left"))
    w = Window.partitionBy("group_name").orderBy("week_end").rowsBetween(Window.unboundedPreceding, 0)
    return joined.select(
        "week_end", "group_name",
        (F.coalesce(F.col("open_net"), zero) + F.sum(F.coalesce(F.col("net"), zero)).over(w))
        .cast("decimal(38,0)").alias("balance_units"),
        (F.coalesce(F.col("open_t2t"), zero) + F.sum(F.coalesce(F.col("t2t"), zero)).over(w))
        .cast("decimal(38,0)").alias("t2t_units"),
    )


def running_balances(balance_units: DataFrame) -> DataFrame:
    """Group balances and team transfers to date as whole tokens, unrounded."""
    return balance_units.select("week_end", "group_name",
                                units_to_double(F.col("balance_units")).alias("balance"),
                                units_to_double(F.col("t2t_units")).alias("team_transfers_to_date"))


def supply_split(balance_units: DataFrame, cfg: LedgerConfig) -> DataFrame:
    """Move the unpaid team reserve from treasury to team, floor buckets at 0, derive circulating.

    The supply is what the zero address has sent: its group, `minted`, holds minus that. A fifth of it is the team's.

    Exact base-unit arithmetic; each column is rounded to 4 places of whole tokens at the end.
    """
    names = [n for n, _ in cfg.supply_groups]
    wide = balance_units.groupBy("week_end").pivot("group_name", [*names, MINTED]).agg(
        F.first("balance_units").alias("b"), F.first("t2t_units").alias("t"))
    zero = F.lit(0).cast("decimal(38,0)")
    total = (-F.coalesce(F.col(f"{MINTED}_b"), zero)).cast("decimal(38,0)")
    reserve = (total / F.lit(cfg.team_share)).cast("decimal(38,0)")
    owed = F.greatest(reserve - F.coalesce(F.col("treasury_t"), zero), zero)
    floored = {}
    for n in names:
        b = F.coalesce(F.col(f"{n}_b"), zero)
        if n == "treasury":
            b = b - owed
        elif n == "team":
            b = b + owed
        floored[n] = F.greatest(b, zero).cast("decimal(38,0)")
    circulating = total
    for n in names:
        circulating = circulating - floored[n]
    cols = [units_rounded(floored[n], 4).alias(n) for n in names]
    return wide.select("week_end", *cols, units_rounded(circulating.cast("decimal(38,0)"), 4).alias("circulating"))


def wallet_set_net(rows: DataFrame, cfg: LedgerConfig, wallets) -> Column:
    """Signed amount of a transfer for a wallet set: +value in, -value out, 0 inside the set."""
    ws = cfg.many(wallets)
    zero = F.lit(0).cast("decimal(38,0)")
    return (F.when(F.col("to").isin(ws), F.col("value")).otherwise(zero)
            - F.when(F.col("from").isin(ws), F.col("value")).otherwise(zero))

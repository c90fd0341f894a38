"""The wide weekly report: one row per calendar week, newest first, with every revenue measure as a column.

Periods 1-3 are read from the marketplace's decoded sale events, the later periods from the
curated trades; pipes, the access pass and three collaboration rules follow. All measures
are produced as one long (week, measure, value) table and pivoted once, then joined once to
the calendar; the running totals are windows over the calendar rows. The legacy form rounds
each period to 4 places before adding, drops sales without a seller and can stop at 8
periods.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainledger.config import PERIOD_NAMES, LedgerConfig
from chainledger.functions.columns import in_range, week_end
from chainledger.operators import sales as S
from chainledger.operators import side_revenue as R
from chainledger.operators.transfers import burn_series
from chainledger.operators.weeks import week_labels, week_spine
from chainledger.plans.revenue import allocation_columns, dao_trades
from chainledger.sources.tables import Tables

# Collaboration rules of the wide report (the stablecoin rule is not part of it).
WIDE_COLLAB_RULES = ("royalty", "shared_sale", "payment")
EVENT_PERIODS = (1, 2, 3)


def slug(period: int) -> str:
    return PERIOD_NAMES[period - 1].lower().replace(" ", "_")


def _period_sales(t: Tables, cfg: LedgerConfig, as_of: datetime, legacy: bool) -> DataFrame:
    """Art sales with period, sale type and quantity: decoded events for periods 1-3, trades after."""
    ev = S.normalize_market_events(t.market_events).select(
        "block_time", "seller", "nft_contract_address", "token_id", F.col("amount").alias("amount_original"),
        F.lit(1).cast("bigint").alias("number_of_items"))
    ev = S.classify_period(ev, cfg).where(F.col("period").isin(*EVENT_PERIODS))
    tr = t.nft_trades.select("block_time", "seller", "nft_contract_address", "token_id", "amount_original",
                             "number_of_items")
    tr = S.classify_period(tr, cfg).where(~F.col("period").isin(*EVENT_PERIODS))
    sales = ev.unionByName(tr).where(in_range(F.col("block_time"), cfg.start, as_of))
    if legacy:
        sales = sales.where(F.col("seller").isNotNull())
    return S.attribute_revenue(sales, cfg).withColumn("week_end", week_end(F.col("block_time"), cfg.start))


def _measures(df: DataFrame, pairs: list[tuple[Column | str, Column]]) -> DataFrame:
    """Several (measure, value) rows per input row from one pass over it (a generator, not a union)."""
    items = [F.struct((F.lit(n) if isinstance(n, str) else n).alias("m"), v.cast("double").alias("v"))
             for n, v in pairs]
    return df.select("week_end", F.inline(F.array(*items))).where(F.col("m").isNotNull())


def wide_report(t: Tables, cfg: LedgerConfig, as_of: datetime, periods: int = 14, legacy: bool = False,
                burn_sender: str | None = None) -> DataFrame:
    """The wide weekly report (86 columns for 14 periods, 62 for 8)."""
    t = dao_trades(t, cfg)
    spine = week_spine(t.prices, cfg, as_of)
    sales = _period_sales(t, cfg, as_of, legacy).where(F.col("period") <= periods)
    prim = F.col("sale_type") == "primary"
    p_name = F.concat(F.lit("p"), F.lpad(F.col("period").cast("string"), 2, "0"))

    def named(suffix: str, is_primary: bool) -> Column:
        return F.when(prim if is_primary else ~prim, F.concat(p_name, F.lit(suffix)))

    parts = [_measures(sales, [
        (named("_primary_revenue", True), F.col("revenue")),
        (named("_primary_quantity", True), F.col("number_of_items")),
        (named("_royalties", False), F.col("revenue")),
        (named("_secondary_quantity", False), F.col("number_of_items")),
        (F.when(prim, F.lit("art_gross_primary")), F.col("gross")),
    ])]
    collab = R.collab_ledger(t.nft_trades, t.traces, t.token_transfers, t.prices, cfg, as_of).where(
        F.col("rule").isin(*WIDE_COLLAB_RULES))
    parts.append(_measures(collab, [("collab_revenue", F.col("revenue")), ("collab_quantity", F.col("quantity"))]))
    calls = R.redemption_calls(t.redeem_calls, cfg, as_of)
    parts.append(_measures(calls, [("pipe_sales", F.col("p") / F.lit(1e18)), ("pipe_quantity", F.lit(1))]))
    roy = R.royalty_trades(t.nft_trades, cfg, as_of)
    parts.append(_measures(roy, [("pipe_royalties", F.col("royalty_fee_amount"))]))
    pay = R.pass_payments(t.transactions, cfg, as_of)
    parts.append(_measures(pay, [("pass_sales", F.col("revenue")), ("pass_primary_quantity", F.col("quantity"))]))
    fees = R.pass_fee_rows(t.nft_fees, cfg, as_of)
    parts.append(_measures(fees, [("pass_royalties", F.col("royalty_fee_amount")),
                                  ("pass_secondary_quantity", F.col("number_of_items"))]))
    burns = burn_series(t.token_transfers, cfg, as_of, burn_sender)
    parts.append(_measures(burns, [("token_burnt", F.col("token_burnt"))]))
    long = parts[0]
    for p in parts[1:]:
        long = long.unionByName(p)

    per_cols = []
    for p in range(1, periods + 1):
        for kind in ("primary_revenue", "primary_quantity", "royalties", "secondary_quantity"):
            per_cols.append((f"p{p:02d}_{kind}", f"{slug(p)}_{kind}"))
    names = [c for c, _ in per_cols] + ["art_gross_primary", "collab_revenue", "collab_quantity", "pipe_sales",
                                         "pipe_quantity", "pipe_royalties", "pass_sales", "pass_primary_quantity",
                                         "pass_royalties", "pass_secondary_quantity", "token_burnt"]
    wide = long.groupBy("week_end").pivot("m", names).agg(F.sum("v"))
    rows = week_labels(spine).join(spine.select("week_end", "token_price"), "week_end").join(F.broadcast(wide), "week_end", "left")
    rows = rows.fillna(0.0, names)

    def per(p: int, kind: str) -> Column:
        c = F.col(f"p{p:02d}_{kind}")
        return F.round(c, 4) if legacy and kind in ("primary_revenue", "royalties") else c

    period_rev = [per(p, "primary_revenue") + per(p, "royalties") for p in range(1, periods + 1)]
    royalties_all = sum([per(p, "royalties") for p in range(2, periods + 1)], per(1, "royalties"))
    # Subtotals first, as plain columns, so the allocation and totals reference them by name.
    rows = rows.select(
        "*", sum(period_rev[1:], period_rev[0]).alias("_art"), (period_rev[0] + period_rev[1]).alias("_art12"),
        (F.col("pipe_sales") + F.col("pipe_royalties")).alias("_pipes"),
        (F.col("pass_sales") + F.col("pass_royalties")).alias("_passes"), royalties_all.alias("_royalties"))
    rows = rows.withColumn("_total", F.col("_art") + F.col("collab_revenue") + F.col("_pipes") + F.col("_passes"))
    rows = rows.withColumn("_eligible", F.col("_art12") + F.col("collab_revenue") + F.col("_pipes") + F.col("_passes"))
    rows = rows.withColumn("total_revenue", F.round(F.col("_total"), 4))
    rows = rows.select(
        "*", F.round(F.col("art_gross_primary"), 0).alias("art_primary_revenue"),
        F.round(F.col("_royalties"), 0).alias("art_secondary_revenue"), F.round(F.col("_pipes"), 4).alias("pipes"),
        F.round(F.col("_passes"), 4).alias("access_pass_total"),
        *allocation_columns(cfg, F.col("week_start"), F.col("_total"), F.col("_eligible")))
    w = Window.orderBy("week_end").rowsBetween(Window.unboundedPreceding, 0)

    def run(c: Column) -> Column:
        return F.round(F.sum(c).over(w), 4)

    out = rows.select(
        "week", "week_number", F.col("week_period"), "week_start", "week_end",
        "art_primary_revenue", "art_secondary_revenue",
        *[(F.round(F.col(src), 4) if "revenue" in src or "royalties" in src else F.col(src).cast("bigint")).alias(dst)
          for src, dst in per_cols],
        F.round(F.col("collab_revenue"), 4).alias("collaborations_revenue"),
        F.col("collab_quantity").cast("bigint").alias("collaborations_quantity"),
        "pipes", F.col("pipe_quantity").cast("bigint").alias("pipes_quantity"),
        F.round(F.col("pipe_sales"), 4).alias("pipe_sales"), F.round(F.col("pipe_royalties"), 4).alias("pipe_royalties"),
        "access_pass_total", F.round(F.col("pass_sales"), 4).alias("access_pass_sales"),
        F.round(F.col("pass_royalties"), 4).alias("access_pass_royalties"),
        F.col("pass_primary_quantity").cast("bigint").alias("access_pass_primary_quantity"),
        F.col("pass_secondary_quantity").cast("bigint").alias("access_pass_secondary_quantity"),
        "total_revenue", "treasury_allocation", "active_rewards", "retroactive_rewards",
        "token_price", F.round(F.col("token_burnt"), 4).alias("token_burnt"),
        run(F.col("pipes")).alias("pipe_aggregated"), run(F.col("access_pass_total")).alias("access_pass_aggregated"),
        run(F.col("art_primary_revenue") + F.col("art_secondary_revenue") + F.round("collab_revenue", 4) + F.col("pipes")
            + F.round("pass_sales", 4) + F.round("pass_royalties", 4)).alias("revenue_aggregated"),
        run(F.col("active_rewards")).alias("active_rewards_aggregated"),
        run(F.col("retroactive_rewards")).alias("retroactive_rewards_aggregated"),
        run(F.col("token_burnt")).alias("token_burnt_aggregated"),
    )
    return out.orderBy(F.desc("week_end"))

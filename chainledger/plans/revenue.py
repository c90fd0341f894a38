"""Revenue reports built on the art sales ledger and the side-revenue feeds.

The reports share one shape: every feed is reduced to (week, measure) rows, the feeds are
unioned into one long table and pivoted by a single aggregation, and the result is joined
once to the week calendar. That replaces the dozens of chained left joins of a naive
formulation with one shuffle on the week key. Weekly aggregates hold at most one row per
calendar week, a bound fixed by the dates, so they are broadcast into the calendar join.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainledger.config import LedgerConfig
from chainledger.functions.columns import ts_lit
from chainledger.operators import sales as S
from chainledger.operators import side_revenue as R
from chainledger.operators.transfers import burn_series
from chainledger.operators.weeks import week_spine
from chainledger.session import materialize
from chainledger.sources.tables import Tables


def dao_trades(t: Tables, cfg: LedgerConfig) -> Tables:
    """The tables with `nft_trades` narrowed to the DAO's rows and materialized once.

    Art, collaboration and royalty feeds each read a different slice of the trades; one scan
    with the union of their filters, written to the checkpoint folder, replaces three scans
    of the full table.
    """
    if getattr(t, "dao_trades_only", False):
        return t
    contracts = cfg.art_contracts + cfg.many(("collab_1", "collab_2", "collab_3", "collab_4"))
    rows = t.nft_trades.where(F.col("nft_contract_address").isin(contracts)
                              | (F.col("royalty_fee_receive_address") == F.lit(cfg.a("treasury_a"))))
    narrowed = t.with_tables(nft_trades=materialize(rows))
    narrowed.dao_trades_only = True
    return narrowed


def art_ledger(t: Tables, cfg: LedgerConfig, as_of: datetime) -> DataFrame:
    return S.art_sales_ledger(t.nft_trades, t.logs, t.transactions, cfg, as_of)


def calendar(t: Tables, cfg: LedgerConfig, as_of: datetime) -> DataFrame:
    """The weekly calendar (native and token prices). Its size is bounded by weeks since the start."""
    return week_spine(t.prices, cfg, as_of)


def _in_calendar(df: DataFrame, spine: DataFrame) -> DataFrame:
    """Keep rows whose week is a calendar week; the calendar is broadcast (one row per week)."""
    return df.join(F.broadcast(spine.select("week_end")), "week_end")


def weekly_art_revenue(t: Tables, cfg: LedgerConfig, as_of: datetime, ledger: DataFrame | None = None,
                       spine: DataFrame | None = None) -> DataFrame:
    """Per (calendar week, period) with sales: counts, revenue and quantity by sale type, and the hashes."""
    ledger = ledger if ledger is not None else art_ledger(t, cfg, as_of)
    spine = spine if spine is not None else calendar(t, cfg, as_of)
    rows = _in_calendar(ledger, spine)
    prim = F.col("sale_type") == "primary"
    sec = F.col("sale_type") == "secondary"
    agg = rows.groupBy("week_end", "period").agg(
        F.count(F.when(prim, 1)).alias("primary_sales"),
        F.count(F.when(sec, 1)).alias("secondary_sales"),
        F.coalesce(F.sum(F.when(prim, F.col("revenue"))), F.lit(0.0)).alias("pr"),
        F.coalesce(F.sum(F.when(sec, F.col("revenue"))), F.lit(0.0)).alias("sr"),
        F.coalesce(F.sum(F.when(prim, F.col("quantity"))), F.lit(0)).alias("primary_quantity"),
        F.coalesce(F.sum(F.when(sec, F.col("quantity"))), F.lit(0)).alias("secondary_quantity"),
        F.sort_array(F.collect_list("tx_hash")).alias("tx_hashes"))
    return agg.select(
        "week_end", F.col("period").cast("int").alias("period"),
        F.col("primary_sales").cast("bigint").alias("primary_sales"),
        F.col("secondary_sales").cast("bigint").alias("secondary_sales"),
        F.round("pr", 4).alias("primary_revenue"), F.round("sr", 4).alias("secondary_revenue"),
        F.col("primary_quantity").cast("bigint").alias("primary_quantity"),
        F.col("secondary_quantity").cast("bigint").alias("secondary_quantity"),
        F.round(F.col("pr") + F.col("sr"), 4).alias("total_revenue"), "tx_hashes",
    ).orderBy("week_end", "period")


def allocation_columns(cfg: LedgerConfig, start_col: Column, total: Column, eligible: Column) -> list[Column]:
    """treasury_allocation, active_rewards, retroactive_rewards by the schedule in force at week_start."""
    out = []
    for name, pick in (("treasury_allocation", lambda s: s.treasury), ("active_rewards", lambda s: s.active),
                       ("retroactive_rewards", lambda s: s.retroactive)):
        expr = F.lit(0.0)
        for step in cfg.allocation:
            share = pick(step)
            value = F.lit(0.0) if share is None else (total if share[0] == "T" else eligible) * F.lit(share[1])
            expr = F.when(start_col >= ts_lit(step.starts), value).otherwise(expr)
        out.append(F.round(expr, 4).alias(name))
    return out


_FEEDS = ("art", "art12", "pipe_p", "pipe_s", "pass_p", "pass_s", "collab", "burn")


def _rows(df: DataFrame, feed: str, value: Column, part: Column | None = None) -> DataFrame:
    """Revenue rows of one feed as (week_end, feed, part, value); `part` is the art period, else 0."""
    return df.select("week_end", F.lit(feed).alias("feed"),
                     (part if part is not None else F.lit(0)).cast("int").alias("part"),
                     value.cast("double").alias("value"))


def weekly_feeds(t: Tables, cfg: LedgerConfig, as_of: datetime, ledger: DataFrame) -> DataFrame:
    """Every revenue feed and the burns, one value per (week, feed), each rounded to 4 places.

    The feeds' rows are unioned unaggregated and reduced by one aggregation on (week, feed,
    part) - combined map-side - so the whole report needs two shuffles of weekly rows, not
    one per feed. Art is rounded per period before the periods are added.
    """
    parts = [
        _rows(ledger, "art", F.col("revenue"), F.col("period")),
        _rows(R.redemption_calls(t.redeem_calls, cfg, as_of), "pipe_p", F.col("p") / F.lit(1e18)),
        _rows(R.royalty_trades(t.nft_trades, cfg, as_of), "pipe_s", F.col("royalty_fee_amount")),
        _rows(R.pass_payments(t.transactions, cfg, as_of), "pass_p", F.col("revenue")),
        _rows(R.pass_fee_rows(t.nft_fees, cfg, as_of), "pass_s", F.col("royalty_fee_amount")),
        _rows(R.collab_ledger(t.nft_trades, t.traces, t.token_transfers, t.prices, cfg, as_of), "collab",
              F.col("revenue")),
        _rows(burn_series(t.token_transfers, cfg, as_of), "burn", F.col("token_burnt")),
    ]
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    per_part = rows.groupBy("week_end", "feed", "part").agg(F.round(F.sum("value"), 4).alias("v"))
    art = F.col("feed") == "art"
    aggs = [F.round(F.sum(F.when(art, F.coalesce(F.col("v"), F.lit(0.0)))), 4).alias("art"),
            F.round(F.sum(F.when(art & F.col("part").isin(1, 2), F.coalesce(F.col("v"), F.lit(0.0)))), 4)
            .alias("art12")]
    aggs += [F.sum(F.when(F.col("feed") == f, F.col("v"))).alias(f) for f in _FEEDS if f not in ("art", "art12")]
    return per_part.groupBy("week_end").agg(*aggs)


def weekly_total_revenue(t: Tables, cfg: LedgerConfig, as_of: datetime, ledger: DataFrame | None = None) -> DataFrame:
    """Weekly revenue by source, its allocation, burns and running totals, on every calendar week."""
    t = dao_trades(t, cfg)
    spine = calendar(t, cfg, as_of)
    ledger = ledger if ledger is not None else art_ledger(t, cfg, as_of)
    wide = weekly_feeds(t, cfg, as_of, ledger)
    rows = spine.select("week_end", "week_start", "week_number").join(F.broadcast(wide), "week_end", "left").fillna(
        0.0, list(_FEEDS))
    art, pipe = F.col("art"), F.round(F.col("pipe_p") + F.col("pipe_s"), 4)
    pas, collab = F.round(F.col("pass_p") + F.col("pass_s"), 4), F.col("collab")
    rows = rows.select("week_end", "week_start", "week_number", art.alias("art_revenue"), pipe.alias("pipe_revenue"),
                       pas.alias("pass_revenue"), collab.alias("collab_revenue"), F.col("art12"),
                       F.col("burn").alias("token_burnt"))
    total = F.round(F.col("art_revenue") + F.col("pipe_revenue") + F.col("pass_revenue") + F.col("collab_revenue"), 4)
    rows = rows.withColumn("total_revenue", total)
    eligible = F.col("art12") + F.col("pipe_revenue") + F.col("pass_revenue") + F.col("collab_revenue")
    rows = rows.select("*", *allocation_columns(cfg, F.col("week_start"), F.col("total_revenue"), eligible))
    w = Window.orderBy("week_end").rowsBetween(Window.unboundedPreceding, 0)
    return rows.select(
        "week_end", "week_number", "art_revenue", "pipe_revenue", "pass_revenue", "collab_revenue", "total_revenue",
        "treasury_allocation", "active_rewards", "retroactive_rewards", "token_burnt",
        F.round(F.sum("total_revenue").over(w), 4).alias("cumulative_revenue"),
        F.round(F.sum("active_rewards").over(w), 4).alias("cumulative_active_rewards"),
        F.round(F.sum("retroactive_rewards").over(w), 4).alias("cumulative_retroactive_rewards"),
        F.round(F.sum("token_burnt").over(w), 4).alias("cumulative_token_burnt"),
    ).orderBy("week_end")


def allocate_revenue(t: Tables, cfg: LedgerConfig, as_of: datetime) -> DataFrame:
    """The allocation columns of the weekly revenue report, with week_start."""
    spine = calendar(t, cfg, as_of)
    report = weekly_total_revenue(t, cfg, as_of)
    return report.join(spine.select("week_end", "week_start"), "week_end").select(
        "week_end", "week_start", "treasury_allocation", "active_rewards", "retroactive_rewards").orderBy("week_end")


def latest_week_snapshot(t: Tables, cfg: LedgerConfig, as_of: datetime) -> DataFrame:
    """The newest row of the weekly revenue report (a top-1, planned as TakeOrderedAndProject)."""
    return weekly_total_revenue(t, cfg, as_of).orderBy(F.desc("week_end")).limit(1)


SIDE_SOURCES = ("Pipe Primary", "Pipe Secondary", "Access Pass Primary", "Access Pass Secondary")


def side_revenue_by_source(t: Tables, cfg: LedgerConfig, as_of: datetime) -> DataFrame:
    """Long weekly table of non-art revenue: four sources shown when positive, collaborations when present."""
    t = dao_trades(t, cfg)
    spine = calendar(t, cfg, as_of)
    feeds = [
        R.redemption_revenue(t.redeem_calls, cfg, as_of).select(
            "week_end", F.lit(SIDE_SOURCES[0]).alias("source"), "revenue", F.col("quantity").cast("bigint")),
        R.royalty_revenue(t.nft_trades, cfg, as_of).select(
            "week_end", F.lit(SIDE_SOURCES[1]).alias("source"), F.col("royalties").alias("revenue"),
            F.col("items").cast("bigint").alias("quantity")),
        R.fixed_price_mints(t.transactions, cfg, as_of).select(
            "week_end", F.lit(SIDE_SOURCES[2]).alias("source"), "revenue", F.col("quantity").cast("bigint")),
        R.fee_revenue(t.nft_fees, cfg, as_of).select(
            "week_end", F.lit(SIDE_SOURCES[3]).alias("source"), F.col("royalties").alias("revenue"),
            F.col("items").cast("bigint").alias("quantity")),
    ]
    long = feeds[0]
    for f in feeds[1:]:
        long = long.unionByName(f)
    long = long.where(F.col("revenue") > 0)
    collab = R.collab_ledger(t.nft_trades, t.traces, t.token_transfers, t.prices, cfg, as_of).groupBy(
        "week_end").agg(F.sum("revenue").alias("revenue"), F.sum("quantity").cast("bigint").alias("quantity"))
    long = long.unionByName(collab.select("week_end", F.lit("Collaborations").alias("source"), "revenue", "quantity"))
    return _in_calendar(long, spine).select(
        "week_end", "source", F.round("revenue", 4).alias("revenue"), "quantity").orderBy("week_end", "source")


def revenue_events(t: Tables, cfg: LedgerConfig, as_of: datetime, ledger: DataFrame | None = None) -> DataFrame:
    """Every revenue event of the DAO as (source, period, sale_type, block_time, week_end, revenue, quantity, gross)."""
    ledger = ledger if ledger is not None else art_ledger(t, cfg, as_of)
    null_int = F.lit(None).cast("int")
    null_dbl = F.lit(None).cast("double")
    art = ledger.select(F.lit("art").alias("source"), "period", "sale_type", "block_time", "week_end", "revenue",
                        "quantity", "gross")
    pipe_p = R.redemption_calls(t.redeem_calls, cfg, as_of).select(
        F.lit("pipe").alias("source"), null_int.alias("period"), F.lit("primary").alias("sale_type"),
        F.col("call_block_time").alias("block_time"), "week_end", (F.col("p") / F.lit(1e18)).alias("revenue"),
        F.lit(1).cast("bigint").alias("quantity"), null_dbl.alias("gross"))
    pipe_s = R.royalty_trades(t.nft_trades, cfg, as_of).select(
        F.lit("pipe").alias("source"), null_int.alias("period"), F.lit("secondary").alias("sale_type"),
        "block_time", "week_end", F.col("royalty_fee_amount").alias("revenue"),
        F.col("number_of_items").cast("bigint").alias("quantity"), null_dbl.alias("gross"))
    pass_p = R.pass_payments(t.transactions, cfg, as_of).select(
        F.lit("pass").alias("source"), null_int.alias("period"), F.lit("primary").alias("sale_type"),
        "block_time", "week_end", F.col("revenue").cast("double").alias("revenue"), "quantity",
        null_dbl.alias("gross"))
    pass_s = R.pass_fee_rows(t.nft_fees, cfg, as_of).select(
        F.lit("pass").alias("source"), null_int.alias("period"), F.lit("secondary").alias("sale_type"),
        "block_time", "week_end", F.col("royalty_fee_amount").alias("revenue"),
        F.col("number_of_items").cast("bigint").alias("quantity"), null_dbl.alias("gross"))
    collab = R.collab_ledger(t.nft_trades, t.traces, t.token_transfers, t.prices, cfg, as_of).select(
        F.lit("collab").alias("source"), null_int.alias("period"), F.lit(None).cast("string").alias("sale_type"),
        "block_time", "week_end", "revenue", "quantity", null_dbl.alias("gross"))
    out = art
    for p in (pipe_p, pipe_s, pass_p, pass_s, collab):
        out = out.unionByName(p)
    return out


def revenue_ledger(t: Tables, cfg: LedgerConfig, as_of: datetime) -> DataFrame:
    """The long revenue ledger shared by the revenue reports."""
    return revenue_events(t, cfg, as_of).drop("gross")


def revenue_counters(t: Tables, cfg: LedgerConfig, as_of: datetime, ledger: DataFrame | None = None) -> DataFrame:
    """One row of all-time revenue totals since the start, the still-open week included.

    A single global aggregation over the revenue events with conditional sums; no joins.
    """
    ev = revenue_events(dao_trades(t, cfg), cfg, as_of, ledger)
    src, st, per = F.col("source"), F.col("sale_type"), F.col("period")
    art = src == "art"

    def s(cond: Column, col: str = "revenue") -> Column:
        return F.sum(F.when(cond, F.col(col)))

    aggs = [
        F.count(F.when(art, 1)).alias("n_art"),
        s(art).alias("art"), s(art & (st == "primary")).alias("prim"), s(art & (st == "secondary")).alias("sec"),
        s(art, "gross").alias("volume"),
        F.sum(F.when(art & (st == "primary"), F.when(per <= 3, F.lit(1)).otherwise(F.col("quantity")))).alias("sold"),
        s((src == "pipe") & (st == "primary")).alias("pipe_p"), s((src == "pipe") & (st == "secondary")).alias("pipe_s"),
        s((src == "pass") & (st == "primary")).alias("pass_p"), s((src == "pass") & (st == "secondary")).alias("pass_s"),
        s(src == "collab").alias("collab"),
        F.count(F.when((src == "pipe") & (st == "primary"), 1)).alias("calls"),
        s(src == "collab", "quantity").alias("collab_q"),
    ] + [s(art & (per == p)).alias(f"p{p:02d}") for p in range(1, 15)]
    g = ev.agg(*aggs)
    has_art = F.col("n_art") > 0

    def art_total(c: str) -> Column:
        return F.when(has_art, F.round(F.coalesce(F.col(c), F.lit(0.0)), 4))

    def side(c: str) -> Column:
        return F.round(F.coalesce(F.col(c), F.lit(0.0)), 4)

    z = F.lit(0.0)
    pipe = F.coalesce(F.col("pipe_p"), z) + F.coalesce(F.col("pipe_s"), z)
    pas = F.coalesce(F.col("pass_p"), z) + F.coalesce(F.col("pass_s"), z)
    grand = F.when(has_art, F.round(F.coalesce(F.col("art"), z) + pipe + pas + F.coalesce(F.col("collab"), z), 4))
    return g.select(
        art_total("art").alias("total_art_revenue"), art_total("prim").alias("total_primary_revenue"),
        art_total("sec").alias("total_secondary_revenue"), F.round(pipe, 4).alias("total_pipe_revenue"),
        F.round(pas, 4).alias("total_pass_revenue"), grand.alias("grand_total_revenue"),
        art_total("volume").alias("total_art_volume"),
        F.when(has_art, F.coalesce(F.col("sold"), F.lit(0))).cast("bigint").alias("artworks_sold"),
        (F.col("calls") + F.coalesce(F.col("collab_q"), F.lit(0))).cast("bigint").alias("non_one_of_one_sold"),
        *[art_total(f"p{p:02d}").alias(f"p{p:02d}_revenue") for p in range(1, 15)],
        side("pipe_p").alias("pipe_primary_revenue"), side("pipe_s").alias("pipe_secondary_revenue"),
        side("pass_p").alias("pass_primary_revenue"), side("pass_s").alias("pass_secondary_revenue"),
    )


def period_performance(t: Tables, cfg: LedgerConfig, as_of: datetime, ledger: DataFrame | None = None) -> DataFrame:
    """Per-period sales statistics with the change against the previous period that had sales."""
    ledger = ledger if ledger is not None else art_ledger(t, cfg, as_of)
    prim = F.col("sale_type") == "primary"
    sec = F.col("sale_type") == "secondary"
    agg = ledger.groupBy("period").agg(
        F.count(F.lit(1)).alias("total_sales"),
        F.coalesce(F.sum(F.when(prim, F.col("quantity"))), F.lit(0)).alias("primary_count"),
        F.coalesce(F.sum(F.when(sec, F.col("quantity"))), F.lit(0)).alias("secondary_count"),
        F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("tr"),
        F.coalesce(F.sum(F.when(prim, F.col("revenue"))), F.lit(0.0)).alias("prr"),
        F.coalesce(F.sum(F.when(sec, F.col("revenue"))), F.lit(0.0)).alias("srr"),
        F.avg("gross").alias("avg_g"), F.min("gross").alias("min_g"), F.max("gross").alias("max_g"))
    total = F.round("tr", 4)
    w = Window.orderBy("period")
    out = agg.select(
        F.col("period").cast("int").alias("period"), F.col("period").cast("int").alias("sort_order"),
        F.col("total_sales").cast("bigint").alias("total_sales"),
        F.col("primary_count").cast("bigint").alias("primary_count"),
        F.col("secondary_count").cast("bigint").alias("secondary_count"),
        total.alias("total_revenue"), F.round("prr", 4).alias("primary_revenue"),
        F.round("srr", 4).alias("secondary_revenue"), F.round("avg_g", 4).alias("avg_price"),
        F.round("min_g", 4).alias("min_price"), F.round("max_g", 4).alias("max_price"),
        F.when(F.col("tr") != 0, F.round(F.col("prr") / F.col("tr") * 100, 1)).alias("primary_pct"))
    prev = F.lag("total_revenue").over(w)
    out = out.withColumn("revenue_change", F.round(F.col("total_revenue") - prev, 4))
    out = out.withColumn("revenue_change_pct",
                         F.when(prev != 0, F.round(F.col("revenue_change") / prev * 100, 1)))
    return out.orderBy("sort_order")


def period_revenue_pivot(t: Tables, cfg: LedgerConfig, as_of: datetime) -> DataFrame:
    """Calendar weeks by 14 periods x 2 sale types of art revenue, zero-filled."""
    spine = calendar(t, cfg, as_of)
    rows = _in_calendar(art_ledger(t, cfg, as_of), spine)
    cols, names = [], []
    for p in range(1, 15):
        for st in ("primary", "secondary"):
            name = f"p{p:02d}_{st}_revenue"
            names.append(name)
            cols.append(F.round(F.coalesce(F.sum(F.when((F.col("period") == p) & (F.col("sale_type") == st),
                                                        F.col("revenue"))), F.lit(0.0)), 4).alias(name))
    agg = rows.groupBy("week_end").agg(*cols)
    return spine.select("week_end").join(F.broadcast(agg), "week_end", "left").fillna(0.0, names).orderBy("week_end")

"""Revenue that is not art sales: pipes, the access pass and collaborations.

Each feed is a filtered scan reduced to one row per reporting week (or, for the ledger, kept
at row level) so reports can align feeds on the week key with small joins.
"""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainledger.config import LedgerConfig
from chainledger.functions.columns import in_range, ts_lit, units_exact, units_to_double, week_end


def redemption_calls(calls: DataFrame, cfg: LedgerConfig, as_of: datetime) -> DataFrame:
    """Successful redeem calls on the pipes contract in range, with the permit's minimumPrice `p`.

    `p` is read from the permit JSON as a string or a number; NULL when the permit is NULL,
    malformed or lacks the key.
    """
    rows = calls.where((F.col("contract_address") == F.lit(cfg.a("pipes"))) & F.col("call_success")
                       & in_range(F.col("call_block_time"), cfg.start, as_of))
    price = F.get_json_object(F.col("permit_"), "$.minimumPrice").try_cast("double")
    return rows.select("call_block_time", "call_tx_hash", price.alias("p"),
                       week_end(F.col("call_block_time"), cfg.start).alias("week_end"))


def redemption_revenue(calls: DataFrame, cfg: LedgerConfig, as_of: datetime) -> DataFrame:
    """Weekly pipes primary revenue (sum of minimumPrice / 10^18) and quantity (calls with a hash)."""
    rows = redemption_calls(calls, cfg, as_of)
    return rows.groupBy("week_end").agg(
        (F.sum("p") / F.lit(1e18)).alias("revenue"), F.count("call_tx_hash").alias("quantity"))


def royalty_trades(trades: DataFrame, cfg: LedgerConfig, as_of: datetime, collections=None) -> DataFrame:
    """Trades paying the treasury a royalty in ETH or WETH, any chain, optionally on given collections."""
    rows = trades.where((F.col("royalty_fee_receive_address") == F.lit(cfg.a("treasury_a")))
                        & F.col("currency_symbol").isin(list(cfg.royalty_currencies))
                        & in_range(F.col("block_time"), cfg.start, as_of))
    if collections:
        rows = rows.where(F.col("nft_contract_address").isin(
            [c if isinstance(c, bytes) else cfg.a(c) for c in collections]))
    return rows.withColumn("week_end", week_end(F.col("block_time"), cfg.start))


def royalty_revenue(trades: DataFrame, cfg: LedgerConfig, as_of: datetime, collections=None) -> DataFrame:
    """Weekly sales value, royalties and items of royalty-paying trades."""
    rows = royalty_trades(trades, cfg, as_of, collections)
    return rows.groupBy("week_end").agg(
        F.sum("amount_original").alias("sales"), F.sum("royalty_fee_amount").alias("royalties"),
        F.sum("number_of_items").alias("items"))


def pass_payments(transactions: DataFrame, cfg: LedgerConfig, as_of: datetime) -> DataFrame:
    """Successful non-zero payments to the pass contract, with per-row rounded revenue and quantity.

    Rounding is half away from zero on the exact amount: revenue = round(v, 2) and
    quantity = round(round(v, 4) / unit price).
    """
    rows = transactions.where((F.col("to") == F.lit(cfg.a("pass"))) & F.col("success") & (F.col("value") != 0)
                              & in_range(F.col("block_time"), cfg.start, as_of))
    v = units_exact(F.col("value"))
    return rows.select(
        "block_time", week_end(F.col("block_time"), cfg.start).alias("week_end"),
        F.round(v, 2).alias("revenue"), pass_quantity(F.col("value"), cfg).alias("quantity"))


def pass_quantity(value: Column, cfg: LedgerConfig) -> Column:
    """Passes bought by one payment: round(round(v, 4) / unit price), on the exact amount."""
    unit = F.lit(Decimal(str(cfg.pass_unit_price)))
    return F.round(F.round(units_exact(value), 4) / unit, 0).cast("bigint")


def fixed_price_mints(transactions: DataFrame, cfg: LedgerConfig, as_of: datetime) -> DataFrame:
    """Weekly access-pass mint revenue and quantity."""
    rows = pass_payments(transactions, cfg, as_of)
    return rows.groupBy("week_end").agg(F.sum("revenue").cast("double").alias("revenue"),
                                        F.sum("quantity").cast("bigint").alias("quantity"))


def pass_fee_rows(fees: DataFrame, cfg: LedgerConfig, as_of: datetime) -> DataFrame:
    """Access-pass resale royalties to the treasury, leaving out trades touching the excluded wallet."""
    excluded = F.lit(cfg.a("pass_excluded"))
    rows = fees.where((F.col("nft_contract_address") == F.lit(cfg.a("pass")))
                      & (F.col("royalty_fee_receive_address") == F.lit(cfg.a("treasury_a")))
                      & F.col("royalty_fee_currency_symbol").isin(list(cfg.royalty_currencies))
                      & in_range(F.col("block_time"), cfg.start, as_of)
                      & (F.col("tx_from") != excluded) & (F.col("tx_to") != excluded))
    return rows.withColumn("week_end", week_end(F.col("block_time"), cfg.start))


def fee_revenue(fees: DataFrame, cfg: LedgerConfig, as_of: datetime) -> DataFrame:
    """Weekly access-pass secondary royalties and items."""
    rows = pass_fee_rows(fees, cfg, as_of)
    return rows.groupBy("week_end").agg(F.sum("royalty_fee_amount").alias("royalties"),
                                        F.sum("number_of_items").alias("items"))


def stablecoin_receipts(transfers: DataFrame, cfg: LedgerConfig) -> DataFrame:
    """All USDC payments to the treasury on mainnet, all time."""
    return transfers.where((F.col("blockchain") == "ethereum") & (F.col("contract_address") == F.lit(cfg.a("usdc")))
                           & (F.col("to") == F.lit(cfg.a("treasury_a"))))


def stablecoin_payments(transfers: DataFrame, cfg: LedgerConfig) -> DataFrame:
    """Those of the collaboration."""
    return stablecoin_receipts(transfers, cfg).where(F.col("from") == F.lit(cfg.a("collab_usdc_payer")))


def stablecoin_to_native_minute(transfers: DataFrame, prices: DataFrame, cfg: LedgerConfig,
                                as_of: datetime) -> DataFrame:
    """USDC payments converted at the native price of their minute; equal payments of a week collapse."""
    pay = stablecoin_payments(transfers, cfg).where(in_range(F.col("evt_block_time"), cfg.start, as_of)).select(
        F.date_trunc("minute", F.col("evt_block_time")).alias("minute"), "value",
        week_end(F.col("evt_block_time"), cfg.start).alias("week_end"))
    return native_amounts(native_quotes(prices, cfg).join(pay, "minute"))


def native_quotes(prices: DataFrame, cfg: LedgerConfig) -> DataFrame:
    """The native currency's prices by minute."""
    return prices.where((F.col("contract_address") == F.lit(cfg.a("native"))) & F.col("price").isNotNull()).select("minute", "price")


def native_amounts(matched: DataFrame) -> DataFrame:
    """Stablecoin payments with a price, converted at the highest price of all equal payments of a week, which count once."""
    agg = matched.groupBy("week_end", "value").agg(F.max("price").alias("eth_price"))
    usdc = units_to_double(F.col("value"), 6)
    return agg.select("week_end", usdc.alias("usdc_amount"), "eth_price",
                      F.try_divide(usdc, F.col("eth_price")).alias("native_amount"),
                      F.lit(1).cast("bigint").alias("quantity"))


def stablecoin_to_native_weekly(transfers: DataFrame, prices: DataFrame, cfg: LedgerConfig,
                                as_of: datetime) -> DataFrame:
    """The collaboration's USDC payments at their week's native price."""
    return stablecoin_at_weekly_price(stablecoin_payments(transfers, cfg), prices, cfg, as_of).drop("from")


def stablecoin_at_weekly_price(payments: DataFrame, prices: DataFrame, cfg: LedgerConfig, as_of: datetime) -> DataFrame:
    """USDC payments converted at the highest native price of their Tuesday-00:00 week.

    Prices are reduced to one row per price week before the join; a week whose prices are
    all NULL converts at 1.
    """
    anchor = cfg.start.replace(hour=0, minute=0)
    pay = payments.select(
        "from", "evt_tx_hash", "evt_block_time", "value", week_end(F.col("evt_block_time"), anchor).alias("price_week"))
    px = prices.where((F.col("contract_address") == F.lit(cfg.a("native")))
                      & (F.col("minute") >= ts_lit(anchor)) & (F.col("minute") <= ts_lit(as_of)))
    weekly = px.groupBy(week_end(F.col("minute"), anchor).alias("price_week")).agg(
        F.coalesce(F.max("price"), F.lit(1.0)).alias("eth_price"))
    joined = pay.join(weekly, "price_week")
    usdc = units_to_double(F.col("value"), 6)
    return joined.select("from", "evt_tx_hash", F.to_date(F.col("evt_block_time")).alias("pay_date"),
                         usdc.alias("usdc_amount"), "eth_price", F.try_divide(usdc, F.col("eth_price")).alias("native_amount"))


def collab_sales(trades: DataFrame, cfg: LedgerConfig, as_of: datetime) -> DataFrame:
    """Royalties on the collaborations' contracts, and sales of the shared work: rule, block_time, revenue, quantity."""
    royalty_on = cfg.many(("collab_1", "collab_2", "collab_3"))
    c4 = cfg.a("collab_4")
    t = trades.where(F.col("nft_contract_address").isin(royalty_on + [c4])
                     & in_range(F.col("block_time"), cfg.start, as_of))
    is_royalty = F.col("nft_contract_address").isin(royalty_on) & (
        F.col("royalty_fee_receive_address") == F.lit(cfg.a("treasury_a")))
    is_shared = ((F.col("nft_contract_address") == F.lit(c4)) & (F.col("token_id") == F.lit((3).to_bytes(32, "big")))
                 & (F.col("tx_from") == F.lit(cfg.a("collab_sender"))))
    rule = F.when(is_royalty, F.lit("royalty")).when(is_shared, F.lit("shared_sale"))
    revenue = F.when(is_royalty, F.col("royalty_fee_amount")).otherwise(F.col("amount_original") * F.lit(cfg.collab_share))
    return t.select(rule.alias("rule"), F.col("block_time"), revenue.alias("revenue"),
                    F.col("number_of_items").cast("bigint").alias("quantity")).where(F.col("rule").isNotNull())


def collab_payments(traces: DataFrame, cfg: LedgerConfig, as_of: datetime) -> DataFrame:
    """Native payments of the collaboration to the treasury, in the same columns."""
    pay = traces.where((F.col("blockchain") == "ethereum") & (F.col("from") == F.lit(cfg.a("collab_payer")))
                       & (F.col("to") == F.lit(cfg.a("treasury_a"))) & (F.col("value") > 0)
                       & in_range(F.col("block_time"), cfg.start, as_of))
    return pay.select(F.lit("payment").alias("rule"), "block_time",
                      units_to_double(F.col("value")).alias("revenue"), F.lit(1).cast("bigint").alias("quantity"))


def collab_ledger(trades: DataFrame, traces: DataFrame, transfers: DataFrame, prices: DataFrame,
                  cfg: LedgerConfig, as_of: datetime) -> DataFrame:
    """Collaboration revenue by rule: royalties, the shared sale, native payments and converted USDC."""
    rows = collab_sales(trades, cfg, as_of).unionByName(collab_payments(traces, cfg, as_of)).withColumn("week_end", week_end(F.col("block_time"), cfg.start))
    usdc = stablecoin_to_native_minute(transfers, prices, cfg, as_of).select(
        F.lit("stablecoin").alias("rule"), "week_end", F.lit(None).cast("timestamp").alias("block_time"),
        F.col("native_amount").alias("revenue"), "quantity")
    return rows.select("rule", "week_end", "block_time", "revenue", "quantity").unionByName(usdc)


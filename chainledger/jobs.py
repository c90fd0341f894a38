"""Job entry points: one function per report or ledger, taking (spark, data_dir).

`data_dir` holds the raw tables as `<name>.parquet`. Each job uses the default
configuration of :mod:`chainledger.config`. Jobs that report up to a time take it as `as_of`;
use the functions of :mod:`chainledger.plans` and :mod:`chainledger.operators` directly for
other addresses and rates.
Jobs whose result must be kept as a table write it under the session's shared folder and
return the written table.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainledger.config import DEFAULT as CFG
from chainledger.functions.columns import in_range
from chainledger.operators import audit as AU
from chainledger.operators import minted as MI
from chainledger.operators import rewards as RW
from chainledger.operators import sales as SA
from chainledger.operators import side_revenue as SR
from chainledger.operators import staking as SK
from chainledger.operators import transfers as TR
from chainledger.operators import weeks as WK
from chainledger.plans import accounts as AC
from chainledger.plans import balances as BA
from chainledger.plans import market as MK
from chainledger.operators import sketches as SK_
from chainledger.plans import collabs as CO
from chainledger.plans import collectors as CL
from chainledger.plans import export as EX
from chainledger.plans import history as HI
from chainledger.plans import refresh as RF
from chainledger.plans import revenue as RV
from chainledger.plans import venues as VE
from chainledger.plans import wide as WD
from chainledger.sources import bucketed as BK
from chainledger.sources import loader as LD
from chainledger.sources.sinks import new_run_id, publish_and_read, tables_root
from chainledger.sources.tables import Tables
from chainledger.streaming import late as LA
from chainledger.streaming import streams as ST
from chainledger.streaming.changelog import stream_root

AS_OF = CFG.as_of
EXPORT_CONTRACT = "shared_art"
LAST_BLOCK = 2 ** 63 - 1


def _t(spark: SparkSession, data_dir: str) -> Tables:
    return Tables(spark, data_dir)


# Calendar and prices

def week_spine(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    return WK.week_spine(_t(spark, data_dir).prices, CFG, as_of).orderBy("week_end")


def assign_week(spark: SparkSession, data_dir: str) -> DataFrame:
    tt = _t(spark, data_dir).token_transfers
    return WK.assign_week(tt, "evt_block_time", CFG.start).select(
        "evt_tx_hash", "evt_index", "evt_block_time", "week_start", "week_end")


def minute_price_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return WK.minute_price_pairs(_t(spark, data_dir).prices, CFG).orderBy("minute")


def week_labels(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    return WK.week_labels(WK.week_spine(_t(spark, data_dir).prices, CFG, as_of))


def fresh_token_price(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    return BA.fresh_token_price(_t(spark, data_dir).prices, CFG, as_of)


# Token transfers and balances

def burn_series(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    return TR.burn_series(_t(spark, data_dir).token_transfers, CFG, as_of).orderBy("week_end")


def burns_and_price(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    return BA.burns_and_price(_t(spark, data_dir), CFG, as_of)


def signed_leg_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    legs = TR.signed_legs(_t(spark, data_dir).token_transfers)
    legs = legs.withColumn("evt_date", F.to_date("evt_block_time"))
    return publish_and_read(legs, "signed_leg_ledger", partition_by=["blockchain", "evt_date"]).drop("evt_date")


def token_holder_balances(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    return TR.holder_balances(_t(spark, data_dir).token_transfers, CFG, as_of)


def net_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return TR.net_flows(_t(spark, data_dir).token_transfers, CFG).orderBy("week_end", "group_name")


def running_balances(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    return BA.running_balances(_t(spark, data_dir), CFG, as_of)


def supply_split(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    return BA.supply_breakdown(_t(spark, data_dir), CFG, as_of)


def supply_breakdown(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    return BA.supply_breakdown(_t(spark, data_dir), CFG, as_of)


def treasury_balance(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    return BA.treasury_balance(_t(spark, data_dir), CFG, as_of)


def token_counters(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    return BA.token_counters(_t(spark, data_dir), CFG, as_of)


# Staking

def stake_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return SK.stake_ledger(_t(spark, data_dir).token_transfers, CFG)


def active_holders(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    t = _t(spark, data_dir)
    spine = WK.week_spine(t.prices, CFG, as_of)
    return SK.active_holders(SK.stake_ledger(t.token_transfers, CFG), spine, CFG, as_of).orderBy("week_end")


def first_seen_cohorts(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    t = _t(spark, data_dir)
    spine = WK.week_spine(t.prices, CFG, as_of)
    return SK.first_seen_cohorts(SK.stake_ledger(t.token_transfers, CFG), spine, CFG).orderBy("week_end")


def staking_metrics(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    return BA.staking_metrics(_t(spark, data_dir), CFG, as_of)


# Rewards

def value_traces_rewards(spark: SparkSession, data_dir: str) -> DataFrame:
    return RW.value_traces(_t(spark, data_dir).traces, "rewards")


def value_traces_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    return RW.value_traces(_t(spark, data_dir).traces, "counters")


def value_traces_treasury(spark: SparkSession, data_dir: str) -> DataFrame:
    return RW.value_traces(_t(spark, data_dir).traces, "treasury")


def reward_payouts(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    t = _t(spark, data_dir)
    return RW.reward_payouts(t.traces, t.token_transfers, CFG, as_of).orderBy("week_end")


def value_in_usd(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    t = _t(spark, data_dir)
    spine = WK.week_spine(t.prices, CFG, as_of)
    return RW.value_in_usd(RW.reward_payouts(t.traces, t.token_transfers, CFG, as_of), spine).orderBy("week_end")


def rewards_distribution(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    return BA.rewards_distribution(_t(spark, data_dir), CFG, as_of)


# Sales

def normalize_market_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return SA.normalize_market_events(_t(spark, data_dir).market_events)


def decode_sale_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return SA.decode_sale_logs(t.logs, t.transactions, CFG)


def decode_sale_logs_bucketed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same sales over logs and transactions laid out by transaction, whose joins shuffle nothing."""
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    t = BK.write_by_transaction(_t(spark, data_dir), f"{tables_root(spark)}/by_transaction/{new_run_id()}", buckets)
    return SA.decode_sale_logs(t.logs, t.transactions, CFG)


def reconcile_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return SA.reconcile_sales(t.nft_trades, t.logs, t.transactions, CFG)


def dedup_primary_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return SA.dedup_primary_sales(_t(spark, data_dir).nft_trades, CFG)


def classify_period(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = SA.classify_period(_t(spark, data_dir).nft_trades, CFG)
    return rows.select("tx_hash", "block_time", "nft_contract_address", "token_id", "period")


def attribute_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    trades = _t(spark, data_dir).nft_trades.where(F.col("nft_contract_address").isin(CFG.art_contracts))
    return SA.attribute_revenue(trades, CFG).select(
        "tx_hash", "block_time", "nft_contract_address", "token_id", "seller", "sale_type", "gross", "revenue")


def art_sales_ledger(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    t = _t(spark, data_dir)
    ledger = SA.art_sales_ledger(t.nft_trades, t.logs, t.transactions, CFG, as_of)
    return publish_and_read(ledger, "art_sales_ledger", partition_by=["week_end"])


# Revenue feeds

def redemption_revenue(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    return SR.redemption_revenue(_t(spark, data_dir).redeem_calls, CFG, as_of).orderBy("week_end")


def royalty_revenue(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    return SR.royalty_revenue(_t(spark, data_dir).nft_trades, CFG, as_of).orderBy("week_end")


def fixed_price_mints(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    return SR.fixed_price_mints(_t(spark, data_dir).transactions, CFG, as_of).orderBy("week_end")


def fee_revenue(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    return SR.fee_revenue(_t(spark, data_dir).nft_fees, CFG, as_of).orderBy("week_end")


def stablecoin_to_native_minute(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    t = _t(spark, data_dir)
    return SR.stablecoin_to_native_minute(t.token_transfers, t.prices, CFG, as_of).orderBy("week_end", "usdc_amount")


def stablecoin_to_native_weekly(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    t = _t(spark, data_dir)
    return SR.stablecoin_to_native_weekly(t.token_transfers, t.prices, CFG, as_of)


def collab_ledger(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    t = _t(spark, data_dir)
    return SR.collab_ledger(t.nft_trades, t.traces, t.token_transfers, t.prices, CFG, as_of)


def revenue_ledger(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    ledger = RV.revenue_ledger(_t(spark, data_dir), CFG, as_of)
    return publish_and_read(ledger, "revenue_ledger", partition_by=["week_end"])


def allocate_revenue(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    return RV.allocate_revenue(_t(spark, data_dir), CFG, as_of)


# Revenue reports

def weekly_art_revenue(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    report = RV.weekly_art_revenue(_t(spark, data_dir), CFG, as_of)
    return publish_and_read(report, "weekly_art_revenue").orderBy("week_end", "period")


def weekly_total_revenue(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    report = RV.weekly_total_revenue(_t(spark, data_dir), CFG, as_of)
    return publish_and_read(report, "weekly_total_revenue").orderBy("week_end")


def latest_week_snapshot(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    return RV.latest_week_snapshot(_t(spark, data_dir), CFG, as_of)


def side_revenue_by_source(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    return RV.side_revenue_by_source(_t(spark, data_dir), CFG, as_of)


def revenue_counters(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    return RV.revenue_counters(_t(spark, data_dir), CFG, as_of)


def period_performance(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    return RV.period_performance(_t(spark, data_dir), CFG, as_of)


def period_revenue_pivot(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    return RV.period_revenue_pivot(_t(spark, data_dir), CFG, as_of)


# Market and governance

def dex_volume(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    return MK.dex_volume(_t(spark, data_dir), CFG, as_of)


def governance_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return MK.governance_activity(_t(spark, data_dir), CFG)


def monthly_governance_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return MK.monthly_governance_stats(_t(spark, data_dir), CFG)


# Exports

def sales_export(spark: SparkSession, data_dir: str, contract: str = CFG.addresses[EXPORT_CONTRACT], from_block: int = 0,
                 to_block: int = LAST_BLOCK) -> DataFrame:
    return EX.sales_export(_t(spark, data_dir), CFG, contract, from_block, to_block)


def sales_export_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the contract's whole block span in four consecutive ranges, resuming a stopped run."""
    t = _t(spark, data_dir)
    c = CFG.a(EXPORT_CONTRACT)
    span = (t.nft_trades.where(F.col("nft_contract_address") == F.lit(c)).select("block_number")
            .unionByName(SA.batch_offer_logs(t.logs, CFG, [c]).select("block_number"))
            .agg(F.min("block_number").alias("lo"), F.max("block_number").alias("hi")).first())
    lo = span["lo"] if span["lo"] is not None else 0
    hi = span["hi"] if span["hi"] is not None else 0
    size = max(1, -(-(hi - lo + 1) // 4))
    out = f"{stream_root(spark, 'sales_export_incremental', data_dir)}/{EXPORT_CONTRACT}_{lo}_{hi}_{size}"
    return EX.sales_export_incremental(t, CFG, c, lo, hi, size, out)


# Loading and refresh

def load_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return LD.load_raw_tables(spark, data_dir)


def dashboard_refresh(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    return RF.dashboard_refresh(spark, data_dir, CFG, as_of)


def collab_table(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    return CO.collab_table(_t(spark, data_dir), CFG, as_of, spark.read.parquet(f"{data_dir}/collaborations.parquet"))


def collection_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return CO.collection_counts(_t(spark, data_dir), CFG, spark.read.parquet(f"{data_dir}/collaborations.parquet"))


# Estimates

def approx_weekly_unique_claimers(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    t = _t(spark, data_dir)
    rows = RW.reward_rows(t.traces, t.token_transfers, CFG, as_of).where(F.col("feed").isin("eth", "token"))
    return SK_.approx_distinct(rows, "week_end", F.col("receiver"), "claimers_estimate").orderBy("week_end")


def approx_distinct_tokens_traded(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = SA.classify_period(_t(spark, data_dir).nft_trades, CFG)
    key = F.concat(F.col("nft_contract_address"), F.col("token_id"))
    return SK_.approx_distinct(rows, "period", key, "tokens_estimate").orderBy("period")


def active_wallets_by_range(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, lengths: tuple[int, ...] = (1, 4, 13, 52)) -> DataFrame:
    """Distinct reward claimers and token traders over ranges of weeks; the weekly summaries are kept as a table for other ranges."""
    t = _t(spark, data_dir)
    claims = RW.reward_rows(t.traces, t.token_transfers, CFG, as_of).where(F.col("feed").isin("eth", "token")).select("week_end", F.lit("claimers").alias("group"), F.col("receiver").alias("wallet"))
    swaps = MK.token_swaps(t.dex_trades, CFG).where(in_range(F.col("block_time"), CFG.start, as_of)).select("week_end", F.lit("traders").alias("group"), F.col("taker").alias("wallet"))
    summaries = publish_and_read(SK_.weekly_summaries(claims.unionByName(swaps), "week_end", "group", F.col("wallet")), "weekly_wallet_summaries")
    return SK_.distinct_in_ranges(summaries, [*lengths], "claimers", "traders").orderBy("week_end", "weeks")


# Streams

def stream_collab_revenue(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    return LA.stream_collab_revenue(spark, data_dir, stream_root(spark, "stream_collab_revenue", data_dir), CFG, as_of)


def stream_active_stakers(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    spine = WK.week_spine(_t(spark, data_dir).prices, CFG, as_of)
    return LA.stream_active_stakers(spark, data_dir, stream_root(spark, "stream_active_stakers", data_dir), CFG, as_of, spine)


def stream_reward_close(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    return LA.stream_reward_close(spark, data_dir, stream_root(spark, "stream_reward_close", data_dir), CFG, as_of)


def stream_weekly_burns(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    root = stream_root(spark, "stream_weekly_burns", data_dir)
    return ST.stream_weekly_burns(spark, data_dir, root, CFG, as_of)


def stream_stake_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    root = stream_root(spark, "stream_stake_balances", data_dir)
    return ST.stream_stake_balances(spark, data_dir, root, CFG)


def stream_dex_weekly_volume(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    root = stream_root(spark, "stream_dex_weekly_volume", data_dir)
    return ST.stream_dex_weekly_volume(spark, data_dir, root, CFG, as_of)


def stream_art_sales_ledger(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    root = stream_root(spark, "stream_art_sales_ledger", data_dir)
    return ST.stream_art_sales_ledger(spark, data_dir, root, CFG, as_of)


def stream_weekly_side_revenue(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    root = stream_root(spark, "stream_weekly_side_revenue", data_dir)
    spine = RV.calendar(_t(spark, data_dir), CFG, as_of)
    return ST.stream_weekly_side_revenue(spark, data_dir, root, CFG, as_of, spine)


def stream_weekly_art_revenue(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    root = stream_root(spark, "stream_weekly_art_revenue", data_dir)
    spine = RV.calendar(_t(spark, data_dir), CFG, as_of)
    return ST.stream_weekly_art_revenue(spark, data_dir, root, CFG, as_of, spine)


# Wide weekly reports

def weekly_wide_report(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    return WD.wide_report(_t(spark, data_dir), CFG, as_of)


def weekly_wide_report_legacy(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """The older 8-period form: per-period rounding and sales without a seller dropped."""
    return WD.wide_report(_t(spark, data_dir), CFG, as_of, periods=8, legacy=True)


def weekly_wide_report_legacy_14(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """The older form over all 14 periods."""
    return WD.wide_report(_t(spark, data_dir), CFG, as_of, periods=14, legacy=True)


def minted_by_wallet_sales(spark: SparkSession, data_dir: str, minter: str = "seller_a") -> DataFrame:
    """Sales of works that one of the named wallets minted, by the mint records."""
    t = _t(spark, data_dir)
    mints = spark.read.parquet(f"{data_dir}/nft_mints.parquet").select(
        F.col("tx_from").alias("minter"), "nft_contract_address", "token_id")
    return MI.minted_by_wallet_sales(t.nft_trades, mints, CFG.a(minter), [CFG.a("shared_art")])


def sales_source_audit(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    t = _t(spark, data_dir)
    return AU.sales_source_audit(t.nft_trades, t.market_events, t.logs, CFG, as_of)


def treasury_statement(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """The treasury's statement, written as a table that replaces the previous run's."""
    return publish_and_read(AC.treasury_statement(_t(spark, data_dir), CFG, as_of), "treasury_statement", partition_by=["week_end"])


def artwork_provenance(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    t = _t(spark, data_dir)
    return HI.artwork_provenance(SA.art_sales(t.nft_trades, t.logs, t.transactions, CFG, as_of), spark.read.parquet(f"{data_dir}/nft_mints.parquet"))


def collector_retention(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    t = _t(spark, data_dir)
    return CL.collector_retention(SA.art_sales(t.nft_trades, t.logs, t.transactions, CFG, as_of))


def round_trip_sales(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    t = _t(spark, data_dir)
    return CL.round_trip_sales(SA.art_sales(t.nft_trades, t.logs, t.transactions, CFG, as_of), CFG)


def staker_reward_shares(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """The payout list of the weekly rewards, written as a table that replaces the previous run's."""
    t = _t(spark, data_dir)
    shares = SK.reward_shares(SK.stake_ledger(t.token_transfers, CFG), RV.weekly_total_revenue(t, CFG, as_of), RV.calendar(t, CFG, as_of), CFG, as_of)
    return publish_and_read(shares, "staker_reward_shares", partition_by=["week_end"])


def venue_sales_report(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    return VE.venue_sales_report(spark.read.parquet(f"{data_dir}/venue_trades.parquet"), _t(spark, data_dir).nft_trades, CFG, as_of)


def treasury_realised_gains(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    return HI.realised_gains(AC.treasury_statement(_t(spark, data_dir), CFG, as_of))


def treasury_flows_by_vote(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    t = _t(spark, data_dir)
    return HI.flows_by_vote(AC.treasury_statement(t, CFG, as_of), t.proposals, CFG)


def wallet_balance_history(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """The balance of every wallet after each transfer, written as a table that replaces the previous run's."""
    return publish_and_read(HI.wallet_balance_history(_t(spark, data_dir).token_transfers, as_of), "wallet_balance_history")


def member_profile(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    return AC.member_profile(_t(spark, data_dir), CFG, as_of)

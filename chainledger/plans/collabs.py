"""Collaboration table and per-collection work counts.

Both are lists for the dashboard, built from the same collaboration rules as the revenue
ledger: royalties on a collaboration's contract, shared sales, direct native payments
(traced calls and plain transfers) and stablecoin payments converted at the weekly price.
Neither applies a reporting-time filter to the events it lists.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainledger.config import PERIOD_NAMES, LedgerConfig
from chainledger.functions.columns import units_to_double
from chainledger.operators import sales as S
from chainledger.operators import side_revenue as R
from chainledger.session import materialize
from chainledger.sources.tables import Tables

def listed_sales(trades: DataFrame, collabs: DataFrame) -> DataFrame:
    """Trades of the works that collaborations earn royalties or a share by, once for each collaboration that lists them."""
    sources = collabs.where(F.col("rule").isin("royalty", "shared_sale")).select("collab_id", "rule", F.col("source_address").alias("nft_contract_address"), F.col("token_id").alias("only_id"))
    # The list is narrow and far smaller than the trades; Spark sends it to them where it fits.
    sold = trades.select("block_time", "tx_from", "nft_contract_address", "token_id", "number_of_items", "amount_original", "royalty_fee_amount", "royalty_fee_receive_address").join(sources, "nft_contract_address")
    return sold.where(F.col("only_id").isNull() | (F.col("token_id") == F.col("only_id")))


def _earnings(t: Tables, cfg: LedgerConfig, as_of: datetime, collabs: DataFrame) -> DataFrame:
    """What collaborations earned, by the rule they earn by: collab_id, first event's date and revenue.

    A royalty set is one row, as is each shared sale, payment and day of stablecoin payments.
    """
    sold = materialize(listed_sales(t.nft_trades, collabs))
    to_treasury = F.col("royalty_fee_receive_address") == F.lit(cfg.a("treasury_a"))
    royalties = sold.where("rule = 'royalty'").groupBy("collab_id").agg(
        F.to_date(F.min("block_time")).alias("event_date"), F.coalesce(F.sum(F.when(to_treasury, F.col("royalty_fee_amount"))), F.lit(0.0)).alias("revenue_eth"))
    shared = sold.where((F.col("rule") == "shared_sale") & (F.col("tx_from") == F.lit(cfg.a("collab_sender")))).select(
        "collab_id", F.to_date("block_time").alias("event_date"), (F.col("amount_original") * F.lit(cfg.collab_share)).alias("revenue_eth"))

    def payers(rule: str) -> DataFrame:
        return collabs.where(F.col("rule") == rule).select("collab_id", F.col("source_address").alias("from"))

    def paid(rule: str, rows: DataFrame) -> DataFrame:
        rows = rows.where(F.col("to").isin(cfg.many(("treasury_a", "treasury_b"))) & (F.col("value") > 0))
        return rows.join(payers(rule), "from").select("collab_id", F.to_date("block_time").alias("event_date"), units_to_double(F.col("value")).alias("revenue_eth"))

    traced = paid("payment", t.traces.where(F.col("blockchain") == "ethereum"))
    native = paid("native", t.native_transfers)
    usdc = R.stablecoin_at_weekly_price(R.stablecoin_receipts(t.token_transfers, cfg), t.prices, cfg, as_of).join(payers("stablecoin"), "from")
    usdc = usdc.groupBy("collab_id", F.col("pay_date").alias("event_date")).agg(F.sum("native_amount").alias("revenue_eth"))
    return royalties.unionByName(shared).unionByName(traced).unionByName(native).unionByName(usdc)


def collab_table(t: Tables, cfg: LedgerConfig, as_of: datetime, collabs: DataFrame) -> DataFrame:
    """The DAO's collaborations with mint_date, collection, link and revenue_eth: a row for each royalty set, sale, payment or day of USDC.

    `collabs` is the DAO's own list. An entry's mint date is the listed one or else that of the
    event. Entries that earn nothing by themselves, or royalties on works not traded yet, have one row without
    revenue; an entry that lives from sales or payments has none before the first. Entries that
    share a source each show what it paid.
    """
    earned = collabs.join(_earnings(t, cfg, as_of, collabs), "collab_id", "left").where(F.col("rule").isin("listed", "royalty") | F.col("event_date").isNotNull())
    return earned.select(F.coalesce("mint_date", "event_date").alias("mint_date"), F.col("name").alias("collection"), "link", "revenue_eth").orderBy("mint_date", "collection", "revenue_eth")


def spark_range_of_periods(any_df: DataFrame, n: int) -> DataFrame:
    """Periods 1..n as a one-column DataFrame (a generated row per period)."""
    return any_df.sparkSession.range(1, n + 1).select(F.col("id").cast("int").alias("period"))


#: Contracts of the periods whose decoded sales count with any token id.
DECODED_PERIODS = {"shared_art": 1, "art_p2": 2, "art_p3": 3}


def collection_counts(t: Tables, cfg: LedgerConfig, collabs: DataFrame) -> DataFrame:
    """Works per collection in business order: 14 periods, pipe and pass mints, collaborations.

    Periods count distinct traded tokens, the first three also those of decoded sales; pipe mints
    count successful redeem calls; pass mints sum the quantities of fixed-price payments, null
    without any. Then come all collaborations of the DAO's list `collabs` by mint date: with the number
    of works listed, or else of the items sold or works traded; null where neither is known.
    """
    sold = listed_sales(t.nft_trades, collabs)
    decoded = S.decode_sale_logs(t.logs, t.transactions, cfg)
    of_contract = F.create_map(*(x for name, period in DECODED_PERIODS.items() for x in (F.lit(cfg.a(name)), F.lit(period))))[F.col("nft_contract_address")]
    decoded = decoded.select(of_contract.alias("period"), "token_id").where("period is not null")
    # The contracts are tested first, so that they reach the scan.
    sales = S.classify_period(t.nft_trades.where(F.col("nft_contract_address").isin(cfg.art_contracts)), cfg).select("period", "token_id").unionByName(decoded)
    counted = sales.groupBy("period").agg(F.count_distinct("token_id").alias("n"))
    # Every period is listed, untraded ones with 0.
    all_periods = spark_range_of_periods(collabs, len(PERIOD_NAMES))
    periods = all_periods.join(counted, "period", "left").fillna(0, ["n"])
    label = None
    for i, n in enumerate(PERIOD_NAMES, start=1):
        cond = F.col("period") == i
        label = F.when(cond, F.lit(n)) if label is None else label.when(cond, F.lit(n))
    periods = periods.select(label.alias("Collection"), F.lit("Art 1/1").alias("Type"),
                             F.col("n").cast("bigint").alias("Count"), F.col("period").alias("rank"))
    calls = t.redeem_calls.where((F.col("contract_address") == F.lit(cfg.a("pipes"))) & F.col("call_success"))
    pipes = calls.agg(F.count(F.lit(1)).alias("n")).select(
        F.lit("Pipes").alias("Collection"), F.lit("Derivative").alias("Type"),
        F.col("n").cast("bigint").alias("Count"), F.lit(15).alias("rank"))
    passes = t.transactions.where((F.col("to") == F.lit(cfg.a("pass"))) & F.col("success") & (F.col("value") != 0))
    passes = passes.agg(F.sum(R.pass_quantity(F.col("value"), cfg)).alias("n")).select(
        F.lit("Access Pass").alias("Collection"), F.lit("Access").alias("Type"),
        F.col("n").cast("bigint").alias("Count"), F.lit(16).alias("rank"))
    # The listed number of works counts first.
    shared = (F.col("rule") == "shared_sale") & (F.col("tx_from") == F.lit(cfg.a("collab_sender")))
    sold = sold.groupBy("collab_id", "rule").agg(F.sum(F.when(shared, F.col("number_of_items"))).alias("items"), F.count_distinct("token_id").alias("works"))
    sold = sold.select("collab_id", F.when(F.col("rule") == "royalty", F.col("works")).otherwise(F.col("items")).alias("n"))
    together = collabs.join(sold, "collab_id", "left").select(
        F.col("name").alias("Collection"), F.lit("Collaboration").alias("Type"), F.coalesce("edition_size", "n").cast("bigint").alias("Count"), F.lit(17).alias("rank"), "mint_date", "collab_id")
    listed = periods.unionByName(pipes).unionByName(passes)
    out = listed.unionByName(together, allowMissingColumns=True)
    return out.orderBy("rank", F.asc_nulls_last("mint_date"), "collab_id").drop("rank", "mint_date", "collab_id")

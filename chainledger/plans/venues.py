"""Art sales by venue, from the venues' own curated sales together with the cross-market trades."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainledger.config import LedgerConfig
from chainledger.functions.columns import in_range, week_end
from chainledger.operators.sales import attribute_revenue, classify_period

_SALE = ["block_time", "tx_hash", "nft_contract_address", "token_id", "seller", "buyer", "number_of_items", "amount_original"]
#: The royalty of a sale whose venue doesn't state one.
DEFAULT_PERCENT = 10.0


def sales_of_both(venue_trades: DataFrame, trades: DataFrame) -> DataFrame:
    """Every sale once, as the venue gives it where it does: the columns of a sale, venue and royalty_fee_percentage.

    A transaction may hold several sales of one token, and both tables list most of them. So the
    rows of each table are numbered within transaction and token, by amount; those with one
    number are one sale. Rows delivered again are dropped first.
    """
    both = venue_trades.select(*_SALE, "venue", "royalty_fee_percentage", F.lit(True).alias("own")).unionByName(
        trades.select(*_SALE, F.col("project").alias("venue"), F.lit(None).cast("double").alias("royalty_fee_percentage"), F.lit(False).alias("own")))
    key = ["tx_hash", "nft_contract_address", "token_id"]
    # A window holds one table's sales of one token in one transaction.
    numbered = both.distinct().withColumn("number", F.row_number().over(Window.partitionBy(*key, "own").orderBy("amount_original", "seller", "buyer", "number_of_items", "venue", "block_time", "royalty_fee_percentage")))
    values = [c for c in both.columns if c not in key and c != "own"]
    sales = numbered.groupBy(*key, "number").agg(F.max(F.struct("own", *values)).alias("sale"))
    return sales.select(*key, *(f"sale.{c}" for c in values))


def venue_sales_report(venue_trades: DataFrame, trades: DataFrame, cfg: LedgerConfig, as_of: datetime) -> DataFrame:
    """Weekly art sales for each period and venue: numbers of sales and items, primary revenue and royalties.

    A resale's royalty is the percentage that its venue states for it, 10 % where it states none.
    """
    def art(rows: DataFrame) -> DataFrame:
        return rows.where(F.col("nft_contract_address").isin(cfg.art_contracts) & in_range(F.col("block_time"), cfg.start, as_of))

    sales = attribute_revenue(classify_period(sales_of_both(art(venue_trades), art(trades)), cfg), cfg).where("period is not null")
    primary = F.col("sale_type") == "primary"
    royalty = F.col("amount_original") * F.coalesce("royalty_fee_percentage", F.lit(DEFAULT_PERCENT)) / 100
    return sales.groupBy(week_end(F.col("block_time"), cfg.start).alias("week_end"), "period", "venue").agg(
        F.count_if(primary).alias("primary_sales"), F.count_if(~primary).alias("secondary_sales"), F.sum("number_of_items").cast("bigint").alias("items"),
        F.coalesce(F.sum(F.when(primary, F.col("revenue"))), F.lit(0.0)).alias("primary_revenue"),
        F.coalesce(F.sum(F.when(~primary, royalty)), F.lit(0.0)).alias("royalties")).orderBy("week_end", "period", "venue")

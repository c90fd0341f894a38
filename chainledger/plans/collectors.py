"""How collectors of the DAO's art behave: who comes back, and who trades in circles."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainledger.config import LedgerConfig
from chainledger.functions.columns import week_end
from chainledger.operators.running import in_ranges, with_running


def collector_retention(sales: DataFrame) -> DataFrame:
    """Of the wallets that first bought art in a month, how many bought again each number of months later.

    One row for each first month and distance at which any of them bought: first_month,
    new_collectors, months_later, collectors and their share of the new ones. Distance 0 is the
    first month itself. Sales without a buyer count for nobody; repeated sales change nothing.
    """
    month = F.trunc(F.to_date("block_time"), "month")
    # A wallet has at most one entry for each month, however much it buys.
    wallets = sales.where("buyer is not null").groupBy("buyer").agg(F.min(month).alias("first_month"), F.collect_set(month).alias("months"))
    later = wallets.select("first_month", F.explode("months").alias("month")).select(
        "first_month", F.months_between("month", "first_month").cast("int").alias("months_later"))
    counted = later.groupBy("first_month", "months_later").agg(F.count("*").alias("collectors"))
    # All of them bought in their first month.
    new = F.max("collectors").over(Window.partitionBy("first_month"))
    return counted.select("first_month", new.alias("new_collectors"), "months_later", "collectors", (F.col("collectors") / new).alias("share")).orderBy("first_month", "months_later")


def round_trip_sales(sales: DataFrame, cfg: LedgerConfig, within: timedelta = timedelta(days=30)) -> DataFrame:
    """Weekly art sales by currency, and how much of them brought a work back to a wallet that had sold it.

    Such round trips inflate volume and may be wash trades. A sale is one if its buyer is the
    seller, or sold the same token earlier, by at most `within`. Columns: week_end,
    currency_symbol, sales, round_trips, gross and round_trip_gross. Repeated sales count as
    often as they are there. An unknown buyer makes no round trip; amounts that are null count as 0.
    """
    of = ["nft_contract_address", "token_id", "wallet"]
    bought = sales.select(*of[:2], F.coalesce("buyer", F.lit(b"")).alias("wallet"), "block_time", F.lit(False).alias("sold"),
                          "currency_symbol", F.coalesce("gross", F.lit(0.0)).alias("gross"), F.coalesce(F.col("buyer") == F.col("seller"), F.lit(False)).alias("own"))
    sold = sales.where("seller is not null").select(*of[:2], F.col("seller").alias("wallet"), "block_time", F.lit(True).alias("sold"))
    # Purchases come before sales of the same time, so that only earlier sales are seen. One token may hold most sales.
    order = ["block_time", "sold"]
    legs = in_ranges(bought.unionByName(sold, allowMissingColumns=True), [*of, *order])
    seen = with_running(legs, of, order, maxima={"last_sold": F.when(F.col("sold"), F.col("block_time"))}).where(~F.col("sold"))
    back = F.col("own") | F.coalesce(F.col("block_time") <= F.col("last_sold") + F.lit(within), F.lit(False))
    return seen.groupBy(week_end(F.col("block_time"), cfg.start).alias("week_end"), "currency_symbol").agg(
        F.count("*").alias("sales"), F.count_if(back).alias("round_trips"), F.sum("gross").alias("gross"),
        F.sum(F.when(back, F.col("gross")).otherwise(0.0)).alias("round_trip_gross")).orderBy("week_end", "currency_symbol")

"""The weekly reporting calendar.

Weeks end on Tuesday 22:00 UTC. A week exists in the calendar only when every listed asset
has a price row at its closing minute, so a missing boundary price removes the week and its
events from every weekly series (they are not moved to another week).
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainledger.config import LedgerConfig
from chainledger.functions.columns import WEEK, on_week_boundary, ts_lit, week_end, week_start


def assign_week(df: DataFrame, ts_col: str, anchor: datetime) -> DataFrame:
    """Add `week_start` and `week_end` of the reporting week holding `ts_col`."""
    end = week_end(F.col(ts_col), anchor)
    return df.withColumn("week_end", end).withColumn("week_start", week_start(F.col("week_end")))


def week_spine(prices: DataFrame, cfg: LedgerConfig, as_of: datetime, assets=("native", "token"),
               start: datetime | None = None) -> DataFrame:
    """One row per closing minute in [start + 7 days, as_of] priced for every listed asset.

    Columns: week_end, week_start, week_number, eth_price (greatest native price at the minute),
    token_price (least token price, NULL when the token is not listed) and eth_to_token.
    One scan of `prices` with the asset list and time range pushed down, one small
    aggregation by minute; the numbering window runs over the calendar only (a few hundred
    rows per decade), never over raw facts.
    """
    start = start or cfg.start
    wanted = cfg.many(assets)
    native, token = cfg.a("native"), cfg.a("token")
    rows = prices.where(F.col("contract_address").isin(wanted)
                        & (F.col("minute") >= ts_lit(start + WEEK))
                        & (F.col("minute") <= ts_lit(as_of)))
    rows = rows.where(on_week_boundary(F.col("minute"), cfg.start))
    is_native = F.col("contract_address") == F.lit(native)
    is_token = F.col("contract_address") == F.lit(token)
    present = [F.max(F.col("contract_address") == F.lit(a)).alias(f"has_{i}") for i, a in enumerate(wanted)]
    agg = rows.groupBy("minute").agg(
        F.max(F.when(is_native, F.col("price"))).alias("eth_price"),
        F.min(F.when(is_token, F.col("price"))).alias("token_price"),
        *present,
    )
    for i in range(len(wanted)):
        agg = agg.where(F.col(f"has_{i}"))
    token_price = F.col("token_price") if "token" in assets else F.lit(None).cast("double")
    out = agg.select(
        F.col("minute").alias("week_end"),
        (F.col("minute") - F.expr("INTERVAL 7 DAYS")).alias("week_start"),
        F.col("eth_price"),
        token_price.alias("token_price"),
    )
    out = out.withColumn("eth_to_token", F.try_divide(F.col("eth_price"),
                                                      F.when(F.col("token_price") != 0, F.col("token_price"))))
    numbering = Window.orderBy("week_end")
    return out.withColumn("week_number", F.row_number().over(numbering).cast("bigint")).select(
        "week_end", "week_start", "week_number", "eth_price", "token_price", "eth_to_token")


def minute_price_pairs(prices: DataFrame, cfg: LedgerConfig) -> DataFrame:
    """Native and token price on every minute both are quoted, with their ratio."""
    native, token = cfg.a("native"), cfg.a("token")
    rows = prices.where(F.col("contract_address").isin([native, token]))
    is_native = F.col("contract_address") == F.lit(native)
    is_token = F.col("contract_address") == F.lit(token)
    agg = rows.groupBy("minute").agg(
        F.max(is_native).alias("has_native"), F.max(is_token).alias("has_token"),
        F.max(F.when(is_native, F.col("price"))).alias("eth_price"),
        F.min(F.when(is_token, F.col("price"))).alias("token_price"),
    ).where(F.col("has_native") & F.col("has_token"))
    return agg.select(
        "minute", "eth_price", "token_price",
        F.try_divide(F.col("eth_price"), F.when(F.col("token_price") != 0, F.col("token_price"))).alias("eth_to_token"),
    )


def week_labels(spine: DataFrame) -> DataFrame:
    """Chart labels: 'N (yyyy-MM-dd HH:mm to yyyy-MM-dd HH:mm)', newest week first."""
    fmt = "yyyy-MM-dd HH:mm"
    period = F.concat(F.date_format("week_start", fmt), F.lit(" to "), F.date_format("week_end", fmt))
    return spine.select(
        "week_end", "week_start", "week_number",
        F.concat(F.col("week_number").cast("string"), F.lit(" ("), period, F.lit(")")).alias("week"),
        period.alias("week_period"),
    ).orderBy(F.desc("week_end"))

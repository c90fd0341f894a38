"""Streams whose rows may come long after their time, or before what they depend on.

Each keeps what has arrived as state keyed so that the order of arrival can't matter: a price
and the payments of its minute, a wallet's net stake of a week, a week's rewards.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainledger.config import LedgerConfig
from chainledger.functions.columns import in_range, ts_lit, units_to_double, week_end, week_start
from chainledger.operators import rewards as RW
from chainledger.operators import side_revenue as R
from chainledger.operators import staking as SK
from chainledger.sources import schemas
from chainledger.streaming.changelog import BatchLog, batch_key, latest_per_key, table_stream
from chainledger.streaming.streams import OPEN_END, _counting, _due, _run_update_stream


def stream_collab_revenue(spark: SparkSession, data_dir: str, root: str, cfg: LedgerConfig, as_of: datetime) -> DataFrame:
    """Weekly collaboration revenue per rule, kept current as trades, payments and prices arrive in any order.

    A minute's state holds its highest price so far and its distinct stablecoin payments. So a
    payment waits for its price, and a higher one that comes later replaces it.
    """
    def src(name: str) -> DataFrame:
        return table_stream(spark, data_dir, name, schemas.schema(name))

    rows = R.collab_sales(src("nft_trades"), cfg, OPEN_END).unionByName(R.collab_payments(src("traces"), cfg, OPEN_END))
    sums = [F.sum(c).alias(c) for c in ("revenue", "quantity")]
    earned = rows.groupBy("rule", week_end(F.col("block_time"), cfg.start).alias("week_end"), _due("block_time", as_of)).agg(*sums)
    log = _run_update_stream(earned, root, "earned")
    earned = _counting(latest_per_key(log.read(spark, "rule string, week_end timestamp, due timestamp, revenue double, quantity bigint, _batch bigint"), ["rule", "week_end", "due"]), as_of)

    pay = R.stablecoin_payments(src("token_transfers"), cfg).where(in_range(F.col("evt_block_time"), cfg.start, OPEN_END))
    pay = pay.select(F.date_trunc("minute", "evt_block_time").alias("minute"), F.lit(None).cast("double").alias("price"), F.struct("value", F.col("evt_block_time").alias("time")).alias("payment"))
    quotes = R.native_quotes(src("prices"), cfg).select("minute", "price", F.lit(None).cast(pay.schema["payment"].dataType).alias("payment"))
    minutes = pay.unionByName(quotes).groupBy("minute").agg(F.max("price").alias("price"), F.collect_set("payment").alias("payments"))
    log = _run_update_stream(minutes, root, "minutes")
    known = latest_per_key(log.read(spark, "minute timestamp, price double, payments array<struct<value: decimal(38,0), time: timestamp>>, _batch bigint"), ["minute"])
    paid = known.where("price is not null").select("price", F.inline("payments")).where(F.col("time") < ts_lit(as_of)).withColumn("week_end", week_end(F.col("time"), cfg.start))
    converted = R.native_amounts(paid).select(F.lit("stablecoin").alias("rule"), "week_end", F.col("native_amount").alias("revenue"), "quantity")
    total = earned.select("rule", "week_end", "revenue", "quantity").unionByName(converted).groupBy("week_end", "rule").agg(*sums)
    return total.select("week_end", "rule", F.coalesce("revenue", F.lit(0.0)).alias("revenue"), F.coalesce("quantity", F.lit(0)).cast("bigint").alias("quantity")).orderBy("week_end", "rule")


def stream_active_stakers(spark: SparkSession, data_dir: str, root: str, cfg: LedgerConfig, as_of: datetime, spine: DataFrame) -> DataFrame:
    """Weekly entries, exits and number of active stakers, right also for weeks that late transfers reach back to.

    The stream keeps each wallet's net stake of each week. Balances, and with them entries and
    exits of all weeks, follow from these sums without reading a transfer again.
    """
    entries = SK.stake_ledger(table_stream(spark, data_dir, "token_transfers", schemas.schema("token_transfers")), cfg)
    nets = entries.groupBy("wallet", "week_end", _due("evt_block_time", as_of)).agg(F.sum("amount").cast("decimal(38,0)").alias("amount"))
    log = _run_update_stream(nets, root, "weekly_stakes")
    kept = _counting(latest_per_key(log.read(spark, "wallet binary, week_end timestamp, due timestamp, amount decimal(38,0), _batch bigint"), ["wallet", "week_end", "due"]), as_of)
    # A sum stands at the beginning of its week, so that it counts on the same side of the start as its transfers.
    return SK.active_holders(kept.withColumn("evt_block_time", F.coalesce("due", week_start(F.col("week_end")))), spine, cfg, as_of).orderBy("week_end")


REWARD_FEEDS = {"eth": "eth_distributed", "swap": "active_eth_swapped", "token": "token_distributed"}
REWARD_SCHEMA = "week_end timestamp, due timestamp, " + ", ".join(f"{feed} decimal(38,0)" for feed in REWARD_FEEDS)


def stream_reward_close(spark: SparkSession, data_dir: str, root: str, cfg: LedgerConfig, as_of: datetime) -> DataFrame:
    """Weekly reward payouts that are published once, when their week closes; later rows are booked as corrections.

    A week closes once a row of a later week has arrived and the reporting time has passed it.
    Until then each batch adds its sums to the open weeks. All three tables (`open`, `published`
    and `corrections`) are committed batch by batch, so a restart neither loses nor repeats one.
    """
    opened, published, corrections = (BatchLog(root, name) for name in ("open", "published", "corrections"))
    sums = [F.sum(feed).cast("decimal(38,0)").alias(feed) for feed in REWARD_FEEDS]

    def book(df: DataFrame, batch_id: int) -> None:
        key = batch_key(batch_id)
        if published.is_committed(spark, key):
            return  # the last table of a batch
        weekly = df.groupBy("week_end", "due").agg(*(F.sum(F.when(F.col("feed") == feed, F.col("units"))).cast("decimal(38,0)").alias(feed) for feed in REWARD_FEEDS))
        # One row for each week.
        closed = F.broadcast(published.read(spark, REWARD_SCHEMA).select("week_end"))
        corrections.write(weekly.join(closed, "week_end", "left_semi"), key)
        opened.write(weekly.join(closed, "week_end", "left_anti"), key)
        so_far = opened.read(spark, REWARD_SCHEMA)
        newest = so_far.where(F.col("due").isNull()).agg(F.max("week_end")).first()[0]
        ended = F.col("week_end") <= ts_lit(as_of)
        closing = so_far.join(closed, "week_end", "left_anti").where(ended & (F.col("week_end") < F.lit(newest)))
        published.write(closing.groupBy("week_end", F.lit(None).cast("timestamp").alias("due")).agg(*sums), key)

    traces, transfers = (table_stream(spark, data_dir, name, schemas.schema(name)) for name in ("traces", "token_transfers"))
    rows = RW.reward_rows(traces, transfers, cfg, OPEN_END).select("week_end", _due("time", as_of), "feed", "units")
    rows.writeStream.foreachBatch(book).option("checkpointLocation", f"{root}/_checkpoint").trigger(availableNow=True).start().awaitTermination()
    done = published.read(spark, REWARD_SCHEMA)
    still_open = _counting(opened.read(spark, REWARD_SCHEMA), as_of).join(F.broadcast(done.select("week_end")), "week_end", "left_anti")
    total = done.unionByName(corrections.read(spark, REWARD_SCHEMA)).unionByName(still_open).groupBy("week_end").agg(*sums)
    return total.select("week_end", *(units_to_double(F.coalesce(feed, F.lit(0)).cast("decimal(38,0)")).alias(name) for feed, name in REWARD_FEEDS.items())).orderBy("week_end")

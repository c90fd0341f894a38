"""Streaming forms of the weekly burns, stake balances, DEX volume and the art sales ledger.

Aggregating streams keep their totals in Spark's state store (checkpointed in the shared
folder) and emit updated rows in `update` mode; each micro-batch's updates are committed
once through a :class:`BatchLog`, and the current result is the newest row per key. A
restart resumes from the checkpoint: no row is lost or counted twice. Every query runs
with `availableNow`, processing what has arrived and stopping, so a scheduler can run it
as often as fresh data lands.

A stream reads each row once, also one whose time is not yet before the reporting time. Such
rows are kept in groups of their own time, apart from the totals, and count from the first
report whose `as_of` has passed them. So `as_of` may move on from run to run, not back.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainledger.config import LedgerConfig
from chainledger.functions.columns import in_range, ts_lit, units_to_double, week_end
from chainledger.operators import sales as S
from chainledger.operators import side_revenue as R
from chainledger.operators.staking import stake_ledger
from chainledger.operators.transfers import token_rows
from chainledger.plans.market import token_swaps
from chainledger.plans.revenue import SIDE_SOURCES
from chainledger.session import materialize
from chainledger.sources import schemas
from chainledger.streaming.changelog import BatchLog, batch_key, latest_per_key, table_stream


# Later than any event: the streams take in all rows from the start on.
OPEN_END = datetime(9999, 1, 1, tzinfo=timezone.utc)


def _due(time: str, as_of: datetime) -> Column:
    """When a row begins to count, null if it does so already."""
    return F.when(F.col(time) >= ts_lit(as_of), F.col(time)).alias("due")


def _counting(changes: DataFrame, as_of: datetime) -> DataFrame:
    """The groups that count at `as_of`."""
    return changes.where(F.col("due").isNull() | (F.col("due") < ts_lit(as_of)))


def _run_update_stream(agg: DataFrame, root: str, part: str) -> BatchLog:
    log = BatchLog(root, part)

    def sink(df: DataFrame, batch_id: int) -> None:
        log.write(df.withColumn("_batch", F.lit(batch_id).cast("bigint")), batch_key(batch_id))

    query = (agg.writeStream.outputMode("update").foreachBatch(sink)
             .option("checkpointLocation", f"{root}/{part}/_checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    return log


def stream_weekly_burns(spark: SparkSession, data_dir: str, root: str, cfg: LedgerConfig, as_of: datetime,
                        sender: str | None = None) -> DataFrame:
    """Weekly burns kept current as transfers arrive; final result equals the batch burn series."""
    src = table_stream(spark, data_dir, "token_transfers", schemas.schema("token_transfers"))
    rows = token_rows(src, cfg).where((F.col("to") == F.lit(cfg.a("burn")))
                                      & in_range(F.col("evt_block_time"), cfg.start, OPEN_END))
    if sender is not None:
        rows = rows.where(F.col("from") == F.lit(cfg.a(sender)))
    agg = rows.groupBy(week_end(F.col("evt_block_time"), cfg.start).alias("week_end"), _due("evt_block_time", as_of)).agg(
        F.sum("value").alias("units"), F.count(F.lit(1)).alias("burn_count"))
    log = _run_update_stream(agg, root, "burns")
    schema = "week_end timestamp, due timestamp, units decimal(38,0), burn_count bigint, _batch bigint"
    cur = _counting(latest_per_key(log.read(spark, schema), ["week_end", "due"]), as_of)
    cur = cur.groupBy("week_end").agg(F.sum("units").cast("decimal(38,0)").alias("units"), F.sum("burn_count").alias("burn_count"))
    return cur.select("week_end", units_to_double(F.col("units")).alias("token_burnt"),
                      F.col("burn_count").cast("bigint").alias("burn_count")).orderBy("week_end")


def stream_stake_balances(spark: SparkSession, data_dir: str, root: str, cfg: LedgerConfig) -> DataFrame:
    """Per-wallet staked balance and first deposit time, kept current as transfers arrive."""
    src = table_stream(spark, data_dir, "token_transfers", schemas.schema("token_transfers"))
    entries = stake_ledger(src, cfg)
    agg = entries.groupBy("wallet").agg(
        F.sum("amount").alias("balance"),
        F.min(F.when(F.col("amount") > 0, F.col("evt_block_time"))).alias("first_stake_time"))
    log = _run_update_stream(agg, root, "stakes")
    schema = "wallet binary, balance decimal(38,0), first_stake_time timestamp, _batch bigint"
    cur = latest_per_key(log.read(spark, schema), ["wallet"])
    return cur.select("wallet", F.col("balance").cast("decimal(38,0)").alias("balance"), "first_stake_time",
                      (F.col("balance") > 0).alias("active"))


def stream_dex_weekly_volume(spark: SparkSession, data_dir: str, root: str, cfg: LedgerConfig,
                             as_of: datetime) -> DataFrame:
    """Weekly token trade count and USD volume per chain, kept current as swaps arrive."""
    src = table_stream(spark, data_dir, "dex_trades", schemas.schema("dex_trades"))
    swaps = token_swaps(src, cfg).where(in_range(F.col("block_time"), cfg.start, OPEN_END))
    agg = swaps.groupBy("week_end", "chain", _due("block_time", as_of)).agg(
        F.count(F.lit(1)).alias("trade_count"),
        F.sum(F.coalesce(F.col("amount_usd"), F.lit(0.0))).alias("volume_usd"))
    log = _run_update_stream(agg, root, "dex")
    schema = "week_end timestamp, chain string, due timestamp, trade_count bigint, volume_usd double, _batch bigint"
    cur = _counting(latest_per_key(log.read(spark, schema), ["week_end", "chain", "due"]), as_of)
    cur = cur.groupBy("week_end", "chain").agg(F.sum("trade_count").alias("trade_count"), F.sum("volume_usd").alias("volume_usd"))
    return cur.select("week_end", "chain", F.col("trade_count").cast("bigint").alias("trade_count"),
                      "volume_usd").orderBy("week_end", "chain")


LEDGER_SCHEMA = ("block_time timestamp, week_end timestamp, nft_contract_address binary, token_id binary, period int, "
                 "seller binary, source string, sale_type string, gross double, revenue double, quantity bigint")
LEDGER_COLUMNS = [part.split()[0] for part in LEDGER_SCHEMA.split(", ")]
SALES_SCHEMA = f"tx_hash binary, sales array<struct<{LEDGER_SCHEMA}>>, _batch bigint"

# What art sales are made of: the columns kept of each source's rows.
SALE_PARTS = {
    "trades": ["block_time", "block_number", "nft_contract_address", "token_id", "buyer", "seller", "number_of_items",
               "amount_original", "currency_symbol"],
    "logs": ["block_time", "block_number", "log_index", "topic0", "topic1", "topic3", "data"],
    "transactions": ["block_time", "block_number", "from", "value"],
}


def _sale_parts(spark: SparkSession, data_dir: str, cfg: LedgerConfig) -> DataFrame:
    """The transactions that new rows belong to, each with all its art trades, batch-offer logs and payments so far."""
    def src(name: str) -> DataFrame:
        return table_stream(spark, data_dir, name, schemas.schema(name))

    tables = {
        "trades": src("nft_trades").where(F.col("nft_contract_address").isin(cfg.art_contracts)),
        "logs": S.batch_offer_logs(src("logs"), cfg).withColumn("data", F.substring("data", 1, 32)),
        "transactions": src("transactions").withColumnRenamed("hash", "tx_hash"),
    }
    # In a stream the current time is that of the batch, also when the batch is repeated.
    parts = [tables[name].select("tx_hash", F.struct(*columns, F.current_timestamp().alias("arrived")).alias(name))
             for name, columns in SALE_PARTS.items()]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part, allowMissingColumns=True)
    held = rows.groupBy("tx_hash").agg(*[F.collect_list(name).alias(name) for name in SALE_PARTS])
    # Most transactions only wait for a log that never comes.
    return held.where((F.size("trades") > 0) | (F.size("logs") > 0)).withColumn("now", F.current_timestamp())


def _ledger_of(held: DataFrame, cfg: LedgerConfig, before: bool = False) -> DataFrame:
    """Ledger rows of the given transactions; with `before`, as they were without this batch's rows."""
    def rows(name: str) -> DataFrame:
        found = held.select("tx_hash", "now", F.inline(name))
        return found.where(F.col("arrived") != F.col("now")) if before else found

    return S.art_sales_ledger(rows("trades"), rows("logs"), rows("transactions").withColumnRenamed("tx_hash", "hash"), cfg, OPEN_END)


def _run_sales_stream(spark: SparkSession, data_dir: str, root: str, part: str, cfg: LedgerConfig,
                      changes: Callable[[DataFrame], DataFrame]) -> BatchLog:
    """Commit for each batch what `changes` makes of the transactions that the batch touches.

    Every ledger row depends only on rows of its own transaction, and these are the stream's
    state. So a batch looks up the transactions it has rows of and reads nothing else of what
    came before, whatever the order of arrival. All transactions stay in the state, since the
    log of any may still come; RocksDB keeps them on disk rather than in the executors' memory.
    """
    log = BatchLog(root, part)

    def sink(df: DataFrame, batch_id: int) -> None:
        if not log.is_committed(spark, batch_key(batch_id)):
            log.write(changes(materialize(df)).withColumn("_batch", F.lit(batch_id).cast("bigint")), batch_key(batch_id))

    provider = "spark.sql.streaming.stateStore.providerClass"
    earlier = spark.conf.get(provider)
    spark.conf.set(provider, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        # The stream takes its own copy of the settings when it starts.
        query = (_sale_parts(spark, data_dir, cfg).writeStream.outputMode("update").foreachBatch(sink)
                 .option("checkpointLocation", f"{root}/{part}/_checkpoint").trigger(availableNow=True).start())
    finally:
        spark.conf.set(provider, earlier)
    query.awaitTermination()
    return log


def stream_art_sales_ledger(spark: SparkSession, data_dir: str, root: str, cfg: LedgerConfig,
                            as_of: datetime) -> DataFrame:
    """Keep the art sales ledger current as trades, logs and transactions arrive in any order.

    Each batch writes the sales of the transactions it touches; the newest version of a
    transaction counts. So a curated row disappears once a batch-offer log of its transaction
    arrives, and a decoded sale appears once both its log and its transaction are in.
    """
    def sales(held: DataFrame) -> DataFrame:
        # A transaction that has no sale, or none any more, is written with an empty list.
        rows = _ledger_of(held, cfg).unionByName(held.select("tx_hash"), allowMissingColumns=True)
        return rows.groupBy("tx_hash").agg(F.collect_list(F.when(F.col("period").isNotNull(), F.struct(*LEDGER_COLUMNS))).alias("sales"))

    log = _run_sales_stream(spark, data_dir, root, "sales", cfg, sales)
    ledger = latest_per_key(log.read(spark, SALES_SCHEMA), ["tx_hash"]).select("tx_hash", F.inline("sales"))
    return ledger.where(F.col("block_time") < ts_lit(as_of)).select("block_time", "week_end", "tx_hash", *LEDGER_COLUMNS[2:])


WEEKLY_KEYS = ["week_end", "period", "due"]
# Summed columns of the weekly change log and their types; pr and sr are primary and secondary revenue.
WEEKLY_SUMS = {"ledger_rows": "bigint", "primary_sales": "bigint", "secondary_sales": "bigint", "pr": "double",
               "sr": "double", "primary_quantity": "bigint", "secondary_quantity": "bigint"}
DELTA_SCHEMA = "week_end timestamp, period int, due timestamp, " + ", ".join(f"{c} {t}" for c, t in WEEKLY_SUMS.items())


def _weekly_parts(ledger: DataFrame, sign: int, as_of: datetime) -> DataFrame:
    """Weekly totals of ledger rows, multiplied by `sign` (+1 for added rows, -1 for replaced rows)."""
    prim = F.col("sale_type") == "primary"
    sec = F.col("sale_type") == "secondary"
    k = F.lit(sign)
    return ledger.groupBy("week_end", F.col("period").cast("int").alias("period"), _due("block_time", as_of)).agg(
        (F.count(F.lit(1)) * k).alias("ledger_rows"),
        (F.count(F.when(prim, 1)) * k).alias("primary_sales"),
        (F.count(F.when(sec, 1)) * k).alias("secondary_sales"),
        (F.coalesce(F.sum(F.when(prim, F.col("revenue"))), F.lit(0.0)) * k).alias("pr"),
        (F.coalesce(F.sum(F.when(sec, F.col("revenue"))), F.lit(0.0)) * k).alias("sr"),
        (F.coalesce(F.sum(F.when(prim, F.col("quantity"))), F.lit(0)) * k).alias("primary_quantity"),
        (F.coalesce(F.sum(F.when(sec, F.col("quantity"))), F.lit(0)) * k).alias("secondary_quantity"))


def _weekly_change(parts: DataFrame) -> DataFrame:
    summed = parts.groupBy(*WEEKLY_KEYS).agg(*[F.sum(c).alias(c) for c in WEEKLY_SUMS])
    return summed.select(*WEEKLY_KEYS, *[F.col(c).cast(t).alias(c) for c, t in WEEKLY_SUMS.items()])


def stream_weekly_art_revenue(spark: SparkSession, data_dir: str, root: str, cfg: LedgerConfig,
                              as_of: datetime, spine: DataFrame) -> DataFrame:
    """Weekly art revenue per (calendar week, period), kept current as sales arrive.

    Each batch commits the change it makes to each week's totals: the sales of the transactions
    it touches, less those that they had before. A refresh sums these few rows. The result equals
    the batch weekly art revenue without its list of hashes. `spine` is the weekly calendar (one
    row per week, broadcast).
    """
    def change(held: DataFrame) -> DataFrame:
        return _weekly_change(_weekly_parts(_ledger_of(held, cfg), 1, as_of).unionByName(
            _weekly_parts(_ledger_of(held, cfg, before=True), -1, as_of)))

    deltas = _run_sales_stream(spark, data_dir, root, "weekly_changes", cfg, change)
    totals = _counting(deltas.read(spark, DELTA_SCHEMA), as_of).groupBy("week_end", "period").agg(*[F.sum(c).alias(c) for c in WEEKLY_SUMS])
    # A week whose every sale was replaced by nothing has no rows left and no report row.
    totals = totals.where(F.col("ledger_rows") > 0).join(F.broadcast(spine.select("week_end")), "week_end")
    return totals.select(
        "week_end", "period",
        F.col("primary_sales").cast("bigint").alias("primary_sales"),
        F.col("secondary_sales").cast("bigint").alias("secondary_sales"),
        F.round("pr", 4).alias("primary_revenue"), F.round("sr", 4).alias("secondary_revenue"),
        F.col("primary_quantity").cast("bigint").alias("primary_quantity"),
        F.col("secondary_quantity").cast("bigint").alias("secondary_quantity"),
        F.round(F.col("pr") + F.col("sr"), 4).alias("total_revenue"),
    ).orderBy("week_end", "period")


SIDE_SCHEMA = "week_end timestamp, source string, due timestamp, amount double, exact decimal(38,2), items bigint, _batch bigint"


def stream_weekly_side_revenue(spark: SparkSession, data_dir: str, root: str, cfg: LedgerConfig,
                               as_of: datetime, spine: DataFrame) -> DataFrame:
    """Weekly pipes and access-pass revenue per source, kept current as calls, trades, payments and fees arrive.

    The four feeds are one union of file streams reduced by one stateful aggregation per
    (week, source), so each refresh reads only newly landed files. Sums are kept as the batch
    feeds keep them (minimumPrice in base units scaled once at the end, pass revenue as an
    exact decimal), so the result equals the batch report's rows for these sources: positive
    revenue only, calendar weeks only. Collaboration revenue needs price and trace joins and
    is not part of this stream.
    """
    def src(name: str) -> DataFrame:
        return table_stream(spark, data_dir, name, schemas.schema(name))

    no_amount = F.lit(None).cast("double")
    no_exact = F.lit(None).cast("decimal(38,2)")
    pipes, pipe_fees, passes, pass_fees = SIDE_SOURCES
    feeds = [
        R.redemption_calls(src("redeem_calls"), cfg, OPEN_END).select(
            "week_end", _due("call_block_time", as_of), F.lit(pipes).alias("source"), F.col("p").alias("amount"), no_exact.alias("exact"),
            F.when(F.col("call_tx_hash").isNotNull(), 1).otherwise(0).cast("bigint").alias("items")),
        R.royalty_trades(src("nft_trades"), cfg, OPEN_END).select(
            "week_end", _due("block_time", as_of), F.lit(pipe_fees).alias("source"), F.col("royalty_fee_amount").alias("amount"),
            no_exact.alias("exact"), F.col("number_of_items").alias("items")),
        R.pass_payments(src("transactions"), cfg, OPEN_END).select(
            "week_end", _due("block_time", as_of), F.lit(passes).alias("source"), no_amount.alias("amount"),
            F.col("revenue").cast("decimal(38,2)").alias("exact"), F.col("quantity").alias("items")),
        R.pass_fee_rows(src("nft_fees"), cfg, OPEN_END).select(
            "week_end", _due("block_time", as_of), F.lit(pass_fees).alias("source"), F.col("royalty_fee_amount").alias("amount"),
            no_exact.alias("exact"), F.col("number_of_items").alias("items")),
    ]
    rows = feeds[0]
    for f in feeds[1:]:
        rows = rows.unionByName(f)
    sums = [F.sum(c).alias(c) for c in ("amount", "exact", "items")]
    agg = rows.groupBy("week_end", "source", "due").agg(*sums)
    log = _run_update_stream(agg, root, "side")
    cur = _counting(latest_per_key(log.read(spark, SIDE_SCHEMA), ["week_end", "source", "due"]), as_of).groupBy("week_end", "source").agg(*sums)
    revenue = (F.when(F.col("source") == pipes, F.col("amount") / F.lit(1e18))
               .when(F.col("source") == passes, F.col("exact").cast("double"))
               .otherwise(F.col("amount")))
    cur = cur.select("week_end", "source", revenue.alias("revenue"), F.col("items").cast("bigint").alias("quantity"))
    cur = cur.where(F.col("revenue") > 0).join(F.broadcast(spine.select("week_end")), "week_end")
    return (cur.select("week_end", "source", F.round("revenue", 4).alias("revenue"), "quantity")
            .orderBy("week_end", "source"))

"""Compares the sources of early art sales, transaction by transaction."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainledger.config import LedgerConfig
from chainledger.functions.columns import in_range
from chainledger.operators.sales import batch_offer_logs, normalize_market_events

#: Contracts that all three sources cover.
AUDITED = ("shared_art", "art_p2", "art_p3")
#: Amounts that differ by no more count as equal.
TOLERANCE = 0.001


def sales_source_audit(trades: DataFrame, events: DataFrame, logs: DataFrame, cfg: LedgerConfig, as_of: datetime) -> DataFrame:
    """What curated trades, decoded market events and batch-offer logs each say of a transaction, and whether the first is right.

    Exact repeats of a source's row count once. The three sources are tagged rows of one union,
    reduced by one aggregation on the transaction hash. `status` is `missing` (no curated row),
    `superseded` (a batch-offer log replaces it), `unconfirmed` (no market event), `mismatch` or
    `matched`.
    """
    contracts = [cfg.a(c) for c in AUDITED]

    def part(rows: DataFrame, source: str, time: str, amount: str | None) -> DataFrame:
        rows = rows.where(F.col("nft_contract_address").isin(contracts) & in_range(F.col(time), cfg.start, as_of)).distinct()
        value = F.col(amount).cast("double") if amount else F.lit(None).cast("double")
        return rows.select("tx_hash", F.lit(source).alias("source"), F.col(time).alias("time"), value.alias("amount"))

    curated = part(trades.where(F.col("blockchain") == "ethereum"), "curated", "block_time", "amount_original")
    market = part(normalize_market_events(events).withColumnRenamed("evt_tx_hash", "tx_hash"), "event", "block_time", "amount")
    offers = batch_offer_logs(logs, cfg, contracts).withColumn("nft_contract_address", F.lit(contracts[0]))
    rows = curated.unionByName(market).unionByName(part(offers, "log", "block_time", None)).where(F.col("tx_hash").isNotNull())

    def of(source: str, value) -> Column:
        return F.when(F.col("source") == source, value)

    found = rows.groupBy("tx_hash").agg(
        F.min("time").alias("first_time"), *(F.count(of(s, F.lit(1))).alias(f"{s}_rows") for s in ("curated", "event", "log")),
        *(F.sum(of(s, F.col("amount"))).alias(f"{s}_amount") for s in ("curated", "event")))
    differ = (F.col("curated_rows") != F.col("event_rows")) | F.coalesce(F.abs(F.col("curated_amount") - F.col("event_amount")) > TOLERANCE, F.lit(True))
    status = (F.when(F.col("curated_rows") == 0, "missing").when(F.col("log_rows") > 0, "superseded")
              .when(F.col("event_rows") == 0, "unconfirmed").when(differ, "mismatch").otherwise("matched"))
    return found.withColumn("status", status)

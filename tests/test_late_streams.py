"""Streams over tables that land piece by piece, in different orders and over several runs."""

import os
import random
import tempfile
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from chainledger import jobs
from chainledger.config import DEFAULT as CFG
from chainledger.operators.weeks import week_spine
from chainledger.sources.tables import Tables
from chainledger.streaming import late, streams
from compare import assert_same, rows_of_spark


def arriving(spark, data_dir, names, seed):
    """Lands a third of a table at a time, in a random order, and yields the folder after each two pieces."""
    folder, tables = tempfile.mkdtemp(prefix="arriving-"), Tables(spark, data_dir)
    for name in names:
        tables[name].limit(0).write.parquet(os.path.join(folder, f"{name}.parquet"))
    pieces = [(name, part) for name in names for part in range(3)]
    random.Random(seed).shuffle(pieces)
    for i, (name, part) in enumerate(pieces):
        rows = tables[name]
        own = F.pmod(F.xxhash64(*rows.columns), F.lit(3)) == part
        rows.where(own).coalesce(1).write.mode("append").parquet(os.path.join(folder, f"{name}.parquet"))
        if i % 2 or i == len(pieces) - 1:
            yield folder


@pytest.mark.parametrize("seed", [1, 2])
def test_collaboration_revenue_in_any_order(spark, sf001, seed):
    root, names = tempfile.mkdtemp(prefix="collab-"), ["nft_trades", "traces", "token_transfers", "prices"]
    runs = list_of_results(arriving(spark, sf001, names, seed), lambda folder, as_of: late.stream_collab_revenue(spark, folder, root, CFG, as_of))
    ledger = jobs.collab_ledger(spark, sf001).groupBy("week_end", "rule").agg(F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"), F.coalesce(F.sum("quantity"), F.lit(0)).alias("quantity"))
    want = rows_of_spark(ledger)
    assert {r[1] for r in want} >= {"royalty", "payment", "stablecoin"}
    assert_same(runs[-1], want)


def test_active_stakers_in_any_order(spark, sf001):
    root = tempfile.mkdtemp(prefix="stakers-")
    spine = week_spine(Tables(spark, sf001).prices, CFG, CFG.as_of)
    runs = list_of_results(arriving(spark, sf001, ["token_transfers"], 1), lambda folder, as_of: late.stream_active_stakers(spark, folder, root, CFG, as_of, spine))
    assert_same(runs[-1], rows_of_spark(jobs.active_holders(spark, sf001)))


@pytest.mark.parametrize("seed", [1, 2])
def test_rewards_close_once_and_are_corrected(spark, sf001, seed):
    root = tempfile.mkdtemp(prefix="close-")
    runs = list_of_results(arriving(spark, sf001, ["traces", "token_transfers"], seed), lambda folder, as_of: late.stream_reward_close(spark, folder, root, CFG, as_of))
    assert_same(runs[-1], rows_of_spark(jobs.reward_payouts(spark, sf001).drop("unique_claimers")))
    published, corrections = (late.BatchLog(root, name).read(spark, late.REWARD_SCHEMA) for name in ("published", "corrections"))
    assert published.count() == published.select("week_end").distinct().count() > 100 and corrections.count() > 0


SALE_TABLES = ["nft_trades", "logs", "transactions"]


@pytest.mark.parametrize("seed", [1, 2])
def test_art_ledger_in_any_order(spark, sf001, seed):
    root = tempfile.mkdtemp(prefix="sales-")
    runs = list_of_results(arriving(spark, sf001, SALE_TABLES, seed), lambda folder, as_of: streams.stream_art_sales_ledger(spark, folder, root, CFG, as_of))
    assert_same(runs[-1], rows_of_spark(jobs.art_sales_ledger(spark, sf001)))


def test_weekly_art_revenue_in_any_order(spark, sf001):
    root = tempfile.mkdtemp(prefix="sales-")
    spine = week_spine(Tables(spark, sf001).prices, CFG, CFG.as_of)
    runs = list_of_results(arriving(spark, sf001, SALE_TABLES, 3), lambda folder, as_of: streams.stream_weekly_art_revenue(spark, folder, root, CFG, as_of, spine))
    assert_same(runs[-1], rows_of_spark(jobs.weekly_art_revenue(spark, sf001).drop("tx_hashes")))


def test_a_batch_of_sales_writes_only_the_transactions_it_touches(spark, sf001):
    folder, root, tables = tempfile.mkdtemp(prefix="arriving-"), tempfile.mkdtemp(prefix="sales-"), Tables(spark, sf001)
    for name in SALE_TABLES:
        tables[name].write.parquet(os.path.join(folder, f"{name}.parquet"))
    provider = spark.conf.get("spark.sql.streaming.stateStore.providerClass")
    ledger = streams.stream_art_sales_ledger(spark, folder, root, CFG, CFG.as_of)
    before = ledger.count()
    sale = ledger.where("source = 'curated'").select("tx_hash").first()[0]
    again = tables["nft_trades"].where(F.col("tx_hash") == F.lit(bytes(sale)))
    again.write.mode("append").parquet(os.path.join(folder, "nft_trades.parquet"))
    # The same trades arrive once more, so the transaction has each of its sales twice.
    after = streams.stream_art_sales_ledger(spark, folder, root, CFG, CFG.as_of)
    batches = late.BatchLog(root, "sales").read(spark, streams.SALES_SCHEMA).where("_batch > 0").select("tx_hash").collect()
    assert [r[0] for r in batches] == [sale]
    assert after.count() == before + ledger.where(F.col("tx_hash") == F.lit(bytes(sale))).count()
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass") == provider


def list_of_results(folders, run):
    """Runs after each arrival, the first time as of half a year earlier."""
    return [rows_of_spark(run(folder, CFG.as_of - timedelta(days=0 if i else 180))) for i, folder in enumerate(folders)]

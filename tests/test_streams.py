"""Streaming jobs end equal to their batch forms, and a rerun neither loses nor repeats rows."""

import tempfile

from pyspark.sql import functions as F

from chainledger import jobs
from chainledger.config import DEFAULT as CFG
from chainledger.plans import revenue as RV
from chainledger.operators.staking import stake_ledger
from chainledger.sources.tables import Tables
from chainledger.streaming import streams as ST
from chainledger.streaming.changelog import BatchLog
from compare import assert_same, rows_of_spark


def test_weekly_burns_stream_equals_batch_and_survives_a_rerun(spark, sf001):
    root = tempfile.mkdtemp(prefix="burns-")
    first = rows_of_spark(ST.stream_weekly_burns(spark, sf001, root, CFG, CFG.as_of))
    again = rows_of_spark(ST.stream_weekly_burns(spark, sf001, root, CFG, CFG.as_of))
    batch = rows_of_spark(jobs.burn_series(spark, sf001))
    assert_same(first, batch)
    assert_same(again, batch)


def test_stake_balances_stream(spark, sf001):
    root = tempfile.mkdtemp(prefix="stakes-")
    got = rows_of_spark(ST.stream_stake_balances(spark, sf001, root, CFG))
    led = stake_ledger(Tables(spark, sf001).token_transfers, CFG)
    want = led.groupBy("wallet").agg(F.sum("amount").alias("b"),
                                     F.min(F.when(F.col("amount") > 0, F.col("evt_block_time"))).alias("f"))
    want = want.select("wallet", "b", "f", (F.col("b") > 0).alias("a"))
    assert_same(got, rows_of_spark(want))


def test_dex_stream(spark, sf001):
    root = tempfile.mkdtemp(prefix="dex-")
    got = ST.stream_dex_weekly_volume(spark, sf001, root, CFG, CFG.as_of)
    weekly = {(r.week_end, r.chain): r for r in got.collect()}
    report = jobs.dex_volume(spark, sf001).collect()
    for r in report:
        e = weekly.get((r.week_end, "ethereum"))
        assert (e.trade_count if e else 0) == r.eth_trade_count


def test_art_ledger_stream_equals_batch(spark, sf001):
    root = tempfile.mkdtemp(prefix="ledger-")
    got = rows_of_spark(ST.stream_art_sales_ledger(spark, sf001, root, CFG, CFG.as_of))
    want = rows_of_spark(jobs.art_sales_ledger(spark, sf001))
    assert_same(got, want)


def test_burns_stream_picks_up_late_files_after_a_restart(spark, sf001):
    """Files land in two waves; the second run resumes from the checkpoint and counts only the new rows."""
    import os
    import shutil

    src = tempfile.mkdtemp(prefix="arrive-")
    staged = tempfile.mkdtemp(prefix="staged-")
    table = os.path.join(src, "token_transfers.parquet")
    os.makedirs(table)
    rows = Tables(spark, sf001).token_transfers.withColumn("_part", F.pmod(F.col("evt_index"), F.lit(3)))
    rows.repartition(3, "_part").drop("_part").write.parquet(os.path.join(staged, "parts"))
    files = sorted(f for f in os.listdir(os.path.join(staged, "parts")) if f.endswith(".parquet"))
    for f in files[:-1]:
        shutil.copy(os.path.join(staged, "parts", f), os.path.join(table, f))
    root = tempfile.mkdtemp(prefix="burns2-")
    partial = rows_of_spark(ST.stream_weekly_burns(spark, src, root, CFG, CFG.as_of))
    shutil.copy(os.path.join(staged, "parts", files[-1]), os.path.join(table, files[-1]))
    final = rows_of_spark(ST.stream_weekly_burns(spark, src, root, CFG, CFG.as_of))
    assert_same(final, rows_of_spark(jobs.burn_series(spark, sf001)))
    assert sum(r[2] for r in partial) < sum(r[2] for r in final)


def _weekly_art_revenue_without_hashes(spark, data_dir):
    return rows_of_spark(jobs.weekly_art_revenue(spark, data_dir).drop("tx_hashes"))


def test_weekly_art_revenue_stream_equals_batch_and_survives_a_rerun(spark, sf001):
    root = tempfile.mkdtemp(prefix="art-weekly-")
    spine = RV.calendar(Tables(spark, sf001), CFG, CFG.as_of)
    first = rows_of_spark(ST.stream_weekly_art_revenue(spark, sf001, root, CFG, CFG.as_of, spine))
    again = rows_of_spark(ST.stream_weekly_art_revenue(spark, sf001, root, CFG, CFG.as_of, spine))
    want = _weekly_art_revenue_without_hashes(spark, sf001)
    assert want
    assert_same(first, want)
    assert_same(again, want)


def test_weekly_art_revenue_stream_with_late_logs_equals_batch(spark, sf001):
    """Trades and transactions land first, the batch-offer logs later: curated rows are replaced
    by decoded ones once their logs arrive, and the weekly totals follow."""
    import os

    src = tempfile.mkdtemp(prefix="art-arrive-")
    tabs = Tables(spark, sf001)
    for name in ("nft_trades", "transactions"):
        getattr(tabs, name).write.parquet(os.path.join(src, f"{name}.parquet"))
    logs = tabs.logs.withColumn("_part", F.pmod(F.col("block_number"), F.lit(2)))
    for part in (0, 1):
        logs.where(F.col("_part") == part).drop("_part").write.mode("append").parquet(
            os.path.join(src, "logs.parquet"))
    root = tempfile.mkdtemp(prefix="art-weekly2-")
    spine = RV.calendar(tabs, CFG, CFG.as_of)
    got = rows_of_spark(ST.stream_weekly_art_revenue(spark, src, root, CFG, CFG.as_of, spine))
    assert_same(got, _weekly_art_revenue_without_hashes(spark, sf001))


def test_weekly_side_revenue_stream_equals_batch_and_survives_a_rerun(spark, sf001):
    root = tempfile.mkdtemp(prefix="side-weekly-")
    spine = RV.calendar(Tables(spark, sf001), CFG, CFG.as_of)
    first = rows_of_spark(ST.stream_weekly_side_revenue(spark, sf001, root, CFG, CFG.as_of, spine))
    again = rows_of_spark(ST.stream_weekly_side_revenue(spark, sf001, root, CFG, CFG.as_of, spine))
    want = rows_of_spark(jobs.side_revenue_by_source(spark, sf001).where(F.col("source") != "Collaborations"))
    assert {r[1] for r in want} == set(RV.SIDE_SOURCES)
    assert_same(first, want)
    assert_same(again, want)


def test_weekly_side_revenue_stream_on_odd_rows(spark):
    """Null permits, null item counts and repeated rows reduce as in the batch report."""
    import os

    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    root = tempfile.mkdtemp(prefix="side-odd-")
    spine = RV.calendar(Tables(spark, odd), CFG, CFG.as_of)
    got = rows_of_spark(ST.stream_weekly_side_revenue(spark, odd, root, CFG, CFG.as_of, spine))
    want = rows_of_spark(jobs.side_revenue_by_source(spark, odd).where(F.col("source") != "Collaborations"))
    assert want
    assert_same(got, want)


def test_weekly_side_revenue_stream_over_files_landing_in_two_runs(spark, sf001):
    """Each table lands as several files over two runs; totals carry across batches and runs."""
    import os

    src = tempfile.mkdtemp(prefix="side-arrive-")
    tabs = Tables(spark, sf001)
    block = {"redeem_calls": "call_block_number", "nft_trades": "block_number", "transactions": "block_number",
             "nft_fees": "block_time"}

    def land(part):
        for name, col in block.items():
            key = F.col(col).cast("long") if col != "block_time" else F.unix_seconds(F.col(col))
            in_part = F.pmod(key, F.lit(3)) == part
            if part == 2:
                in_part = in_part | key.isNull()
            rows = getattr(tabs, name).where(in_part)
            rows.coalesce(1).write.mode("append").parquet(os.path.join(src, f"{name}.parquet"))

    root = tempfile.mkdtemp(prefix="side-weekly3-")
    spine = RV.calendar(tabs, CFG, CFG.as_of)
    land(0)
    land(1)
    ST.stream_weekly_side_revenue(spark, src, root, CFG, CFG.as_of, spine).count()
    land(2)
    got = rows_of_spark(ST.stream_weekly_side_revenue(spark, src, root, CFG, CFG.as_of, spine))
    want = rows_of_spark(jobs.side_revenue_by_source(spark, sf001).where(F.col("source") != "Collaborations"))
    assert_same(got, want)
    # A run takes all files that have landed, so there is a batch for each run at least.
    assert len(BatchLog(root, "side").committed(spark)) >= 2

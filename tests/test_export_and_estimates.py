"""Restartable export, approximate distinct counts, raw-table loading and the dashboard refresh."""

import os
import tempfile

from pyspark.sql import functions as F

from chainledger import jobs
from chainledger.config import DEFAULT as CFG
from chainledger.operators.sales import classify_period
from chainledger.operators.sketches import approx_distinct
from chainledger.plans import export as EX
from chainledger.plans.refresh import REPORTS, dashboard_refresh
from chainledger.sources.loader import load_raw_tables
from chainledger.sources.sinks import read_published
from chainledger.sources.tables import Tables
from compare import assert_same, rows_of_spark


def test_incremental_export_resumes_and_equals_full_export(spark, sf001):
    t = Tables(spark, sf001)
    c = CFG.addresses["shared_art"]
    out = tempfile.mkdtemp(prefix="export-")
    lo, hi = 13_000_000, 25_000_000
    EX.sales_export_incremental(t, CFG, c, lo, hi, 700_000, out, stop_after=3)
    resumed = EX.sales_export_incremental(t, CFG, c, lo, hi, 700_000, out)
    again = EX.sales_export_incremental(t, CFG, c, lo, hi, 700_000, out)
    full = EX.sales_export(t, CFG, c, lo, hi)
    assert_same(rows_of_spark(resumed), rows_of_spark(full))
    assert again.count() == full.count()


def test_estimates_within_five_percent_and_exact_when_small(spark, sf001):
    rows = spark.range(0, 60000).select((F.col("id") % 3).alias("g"), (F.col("id") % 20011).alias("k"))
    rows = rows.unionByName(spark.range(0, 50).select(F.lit(7).alias("g"), F.col("id").alias("k")))
    est = {r.g: r.e for r in approx_distinct(rows, "g", F.col("k"), "e").collect()}
    exact = {r.g: r.n for r in rows.groupBy("g").agg(F.count_distinct("k").alias("n")).collect()}
    for g, n in exact.items():
        if n < 100:
            assert est[g] == n
        else:
            assert abs(est[g] - n) <= 0.05 * n
    sales = classify_period(Tables(spark, sf001).nft_trades, CFG)
    real = {r.period: r.n for r in sales.groupBy("period").agg(
        F.count_distinct("nft_contract_address", "token_id").alias("n")).collect()}
    got = {r.period: r.tokens_estimate for r in jobs.approx_distinct_tokens_traded(spark, sf001).collect()}
    assert got == {p: float(n) for p, n in real.items()}


def test_loader_counts_and_quarantine(spark):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    out = tempfile.mkdtemp(prefix="raw-")
    counts = {r.table_name: r for r in load_raw_tables(spark, odd, out, tables=("nft_trades", "logs")).collect()}
    for name in ("nft_trades", "logs"):
        r = counts[name]
        assert r.rows_read == spark.read.parquet(os.path.join(odd, f"{name}.parquet")).count()
        assert r.rows_read == r.rows_clean + r.rows_quarantined


def test_dashboard_refresh_publishes_every_report(spark, sf0001):
    out = tempfile.mkdtemp(prefix="dash-")
    got = {r.report: r.row_count for r in dashboard_refresh(spark, sf0001, CFG, CFG.as_of, out).collect()}
    assert set(got) == set(REPORTS)
    assert got["weekly_total_revenue"] == jobs.weekly_total_revenue(spark, sf0001).count()


def test_loader_rejects_nulls_and_wrong_byte_lengths(spark):
    from datetime import datetime, timezone

    from chainledger.sources import schemas
    from chainledger.sources.sinks import read_published

    src = tempfile.mkdtemp(prefix="rawsrc-")
    t0 = datetime(2024, 3, 5, 10, 0, tzinfo=timezone.utc)
    good = bytes(20)
    # Made-up price rows: one good, a NULL required column, a 19-byte address, a repeat of the good row.
    rows = [(t0, "ethereum", good, "ETH", 18, 1.0), (t0, None, good, "ETH", 18, 1.0),
            (t0, "ethereum", bytes(19), "ETH", 18, 1.0), (t0, "ethereum", good, "ETH", 18, 1.0)]
    spark.createDataFrame(rows, schemas.schema("prices")).coalesce(1).write.parquet(os.path.join(src, "prices.parquet"))
    out = tempfile.mkdtemp(prefix="rawout-")
    r = load_raw_tables(spark, src, out, tables=("prices",)).first()
    assert (r.rows_read, r.rows_clean, r.rows_quarantined) == (4, 2, 2)
    rules = sorted(x.rule for x in read_published(spark, out, "quarantine").collect())
    assert rules == ["bytes:contract_address", "null:blockchain"]
    again = load_raw_tables(spark, src, out, tables=("prices",)).first()
    assert again == r


def test_reports_run_on_the_loaders_clean_tables(spark, sf001):
    out = tempfile.mkdtemp(prefix="clean-")
    load_raw_tables(spark, sf001, out, tables=("prices", "token_transfers"))
    from chainledger.plans.balances import burns_and_price
    clean = burns_and_price(Tables.from_clean(spark, out), CFG, CFG.as_of)
    assert_same(rows_of_spark(clean), rows_of_spark(jobs.burns_and_price(spark, sf001)))


def test_refresh_publishes_what_each_report_returns(spark, sf0001):
    """Over the loader's clean tables each published table equals its report over the raw ones."""
    clean_root, out = tempfile.mkdtemp(prefix="clean-all-"), tempfile.mkdtemp(prefix="dash-clean-")
    load_raw_tables(spark, sf0001, clean_root)
    counts = {r.report: r.row_count for r in dashboard_refresh(spark, sf0001, CFG, CFG.as_of, out, tables=Tables.from_clean(spark, clean_root)).collect()}
    assert len(counts) == 15
    for name in counts:
        want = rows_of_spark(getattr(jobs, name)(spark, sf0001))
        assert_same(rows_of_spark(read_published(spark, out, name)), want)
        assert counts[name] == len(want)

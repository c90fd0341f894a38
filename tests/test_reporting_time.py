"""Streams whose reporting time moves on end equal to the batch at the later time."""

import datetime as dt

import pytest

from chainledger import jobs
from chainledger.config import DEFAULT as CFG
from chainledger.config import utc
from chainledger.plans import revenue as RV
from chainledger.sources.tables import Tables
from chainledger.streaming import streams as ST
from compare import assert_same, rows_of_spark

EARLY = utc("2024-01-16 12:00")


@pytest.mark.parametrize("stream, batch", [
    (lambda s, d, root, as_of: ST.stream_weekly_burns(s, d, root, CFG, as_of), jobs.burn_series),
    (lambda s, d, root, as_of: ST.stream_art_sales_ledger(s, d, root, CFG, as_of), jobs.art_sales_ledger),
    (lambda s, d, root, as_of: ST.stream_weekly_art_revenue(s, d, root, CFG, as_of, RV.calendar(Tables(s, d), CFG, as_of)),
     lambda s, d, as_of: jobs.weekly_art_revenue(s, d, as_of).drop("tx_hashes")),
    (lambda s, d, root, as_of: ST.stream_weekly_side_revenue(s, d, root, CFG, as_of, RV.calendar(Tables(s, d), CFG, as_of)),
     lambda s, d, as_of: jobs.side_revenue_by_source(s, d, as_of).where("source != 'Collaborations'")),
], ids=["burns", "art ledger", "art revenue", "side revenue"])
def test_later_reporting_time_counts_rows_read_before(spark, sf0001, tmp_path, stream, batch):
    for as_of in (EARLY, CFG.as_of):
        assert_same(rows_of_spark(stream(spark, sf0001, str(tmp_path), as_of)), rows_of_spark(batch(spark, sf0001, as_of)))


def test_dex_stream_at_two_times(spark, sf0001, tmp_path):
    def trades(as_of):
        rows = ST.stream_dex_weekly_volume(spark, sf0001, str(tmp_path), CFG, as_of).collect()
        return {r["week_end"]: r["trade_count"] for r in rows if r["chain"] == "ethereum"}

    early, late = trades(EARLY), trades(CFG.as_of)
    batch = {r["week_end"]: r["eth_trade_count"] for r in jobs.dex_volume(spark, sf0001).collect()}
    assert max(early) < dt.datetime(2024, 1, 24) and all(late.get(week, 0) == n for week, n in batch.items())

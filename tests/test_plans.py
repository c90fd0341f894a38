"""Plan shape: no nested-loop or cartesian joins, no row-at-a-time Python, filters reach the scans."""

import pytest

from chainledger import jobs
from chainledger.config import DEFAULT as CFG
from chainledger.plans import revenue as RV
from chainledger.sources.tables import Tables

# Jobs that serve a written table; their plans are checked before the write.
UNWRITTEN = {"weekly_art_revenue": RV.weekly_art_revenue, "weekly_total_revenue": RV.weekly_total_revenue}


def build(name, spark, data_dir):
    if name in UNWRITTEN:
        return UNWRITTEN[name](Tables(spark, data_dir), CFG, CFG.as_of)
    return getattr(jobs, name)(spark, data_dir)

REPORTS = ["sales_export", "weekly_wide_report", "weekly_art_revenue", "weekly_total_revenue", "burns_and_price", "side_revenue_by_source",
           "revenue_counters", "token_counters", "governance_activity", "supply_breakdown", "treasury_balance",
           "staking_metrics", "rewards_distribution", "dex_volume", "period_performance", "period_revenue_pivot"]


def plan_of(df) -> str:
    """The formatted physical plan, as `explain("formatted")` prints it."""
    jvm = df.sparkSession.sparkContext._jvm
    mode = jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


@pytest.mark.parametrize("name", REPORTS)
def test_report_plan_shape(spark, sf0001, name):
    plan = plan_of(build(name, spark, sf0001))
    assert "BroadcastNestedLoopJoin" not in plan
    assert "CartesianProduct" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "PushedFilters" in plan


def test_burn_scan_reads_only_needed_columns(spark, sf0001):
    plan = plan_of(jobs.burn_series(spark, sf0001))
    schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "evt_tx_hash" not in schema and "evt_index" not in schema
    assert "EqualTo(blockchain,ethereum)" in plan

"""Results do not depend on how many partitions the shuffles use."""

import pytest

from chainledger import jobs
from compare import assert_same, rows_of_spark


@pytest.mark.parametrize("name", ["weekly_total_revenue", "staking_metrics", "supply_breakdown", "reward_payouts",
                                  "token_holder_balances", "period_performance", "sales_export"])
def test_same_result_under_other_partition_counts(spark, sf001, name):
    job = getattr(jobs, name)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = rows_of_spark(job(spark, sf001))
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        many = rows_of_spark(job(spark, sf001))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert few
    assert_same(few, many)

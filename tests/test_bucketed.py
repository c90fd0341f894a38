from compare import assert_same, rows_of_spark

from chainledger import jobs
from chainledger.config import DEFAULT as CFG
from chainledger.operators.sales import decode_sale_logs
from chainledger.sources.bucketed import open_by_transaction, write_by_transaction
from chainledger.sources.tables import Tables


def test_sales_over_the_layout_equal_those_over_raw_tables(spark, sf001):
    want = rows_of_spark(jobs.decode_sale_logs(spark, sf001))
    assert want
    assert_same(rows_of_spark(jobs.decode_sale_logs_bucketed(spark, sf001)), want)


def test_sales_over_the_layout_need_no_exchange(spark, sf001, tmp_path):
    raw = Tables(spark, sf001)
    write_by_transaction(raw, str(tmp_path), 4)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # both sides large, as in production
    try:
        laid_out = open_by_transaction(raw, str(tmp_path), 4)
        plans = [decode_sale_logs(t.logs, t.transactions, CFG)._jdf.queryExecution().executedPlan().toString() for t in (raw, laid_out)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "Exchange" in plans[0]
    assert "Exchange" not in plans[1] and "SortMergeJoin" in plans[1]


def test_each_bucket_is_one_file(spark, sf001, tmp_path):
    write_by_transaction(Tables(spark, sf001), str(tmp_path), 3)
    for table in ("logs", "transactions"):
        assert len(list((tmp_path / f"{table}-3").glob("*.parquet"))) == 3

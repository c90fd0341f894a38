"""Tables and exports that hold no rows, aren't committed or belong to another request."""

import pytest

from chainledger import jobs
from chainledger.config import DEFAULT as CFG
from chainledger.plans.export import sales_export_incremental
from chainledger.sources import schemas
from chainledger.sources.loader import load_raw_tables
from chainledger.sources.sinks import publish_and_read
from chainledger.sources.tables import Tables


def test_sources_without_rows_load(spark, tmp_path):
    for name in ("prices", "proposals"):
        spark.createDataFrame([], schemas.schema(name)).write.parquet(f"{tmp_path}/in/{name}.parquet")
    counts = load_raw_tables(spark, f"{tmp_path}/in", f"{tmp_path}/out", tables=("prices", "proposals")).collect()
    assert [tuple(r) for r in counts] == [("prices", 0, 0, 0), ("proposals", 0, 0, 0)]


def test_partitioned_table_without_rows_reads_back(spark, tmp_path):
    df = spark.createDataFrame([], "week_end timestamp, revenue double")
    assert publish_and_read(df, "empty", str(tmp_path), partition_by=["week_end"]).collect() == []


def test_an_export_folder_serves_one_request(spark, sf0001, tmp_path):
    t, last = Tables(spark, sf0001), 10 ** 9
    sales_export_incremental(t, CFG, CFG.a("shared_art"), 1000, last, last, str(tmp_path))
    with pytest.raises(ValueError):
        sales_export_incremental(t, CFG, CFG.a("shared_art"), 0, last, last, str(tmp_path))
    with pytest.raises(ValueError):
        sales_export_incremental(t, CFG, CFG.a("art_p2"), 1000, last, last, str(tmp_path))


def test_jobs_take_their_own_bounds(spark, sf0001):
    whole = jobs.sales_export(spark, sf0001)
    middle = whole.agg({"block_number": "avg"}).first()[0]
    assert 0 < jobs.sales_export(spark, sf0001, to_block=int(middle)).count() < whole.count()

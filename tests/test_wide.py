"""The wide weekly report against the art ledger and its own running totals."""

from pyspark.sql import functions as F

from chainledger import jobs
from chainledger.plans.wide import slug


def test_wide_report_shape_and_totals(spark, sf001):
    wide = jobs.weekly_wide_report(spark, sf001)
    assert len(wide.columns) == 86
    rows = wide.collect()
    assert [r.week_end for r in rows] == sorted((r.week_end for r in rows), reverse=True)
    assert len(rows) == jobs.week_spine(spark, sf001).count()
    running = 0.0
    for r in reversed(rows):
        running += (r.art_primary_revenue + r.art_secondary_revenue + r.collaborations_revenue + r.pipes
                    + r.access_pass_sales + r.access_pass_royalties)
        assert abs(r.revenue_aggregated - running) < 1e-6


def test_later_periods_match_the_art_ledger(spark, sf001):
    wide = {r.week_end: r for r in jobs.weekly_wide_report(spark, sf001).collect()}
    ledger = jobs.art_sales_ledger(spark, sf001).where(F.col("period") >= 4)
    sums = ledger.groupBy("week_end", "period", "sale_type").agg(F.sum("revenue").alias("r")).collect()
    checked = 0
    for s in sums:
        if s.week_end not in wide:
            continue
        col = f"{slug(s.period)}_{'primary_revenue' if s.sale_type == 'primary' else 'royalties'}"
        assert abs(wide[s.week_end][col] - round(s.r or 0.0, 4)) < 2e-4
        checked += 1
    assert checked > 0


def test_legacy_form_has_eight_periods(spark, sf001):
    legacy = jobs.weekly_wide_report_legacy(spark, sf001)
    assert len(legacy.columns) == 62
    assert "morphogenesis_royalties" in legacy.columns and "synthetic_histories_royalties" not in legacy.columns

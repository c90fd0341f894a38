"""Approximate distinct counts for dashboards where exact counts cost too much.

The estimate is Spark's HyperLogLog++ (`approx_count_distinct`), whose fixed-size registers
merge map-side, so a hot group never gathers its members in one task. Groups whose estimate
is small are counted exactly instead, by a two-level (group, key) aggregation restricted to
those groups, so small counts are exact and the rest carry the sketch's error.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the sketch; 5% error is then more than five deviations away.
SKETCH_RSD = 0.008
# Groups estimated below this are recounted exactly; a true count under 100 never estimates this high.
EXACT_BELOW = 200


def approx_distinct(rows: DataFrame, group: str, key: Column, out: str) -> DataFrame:
    """Estimated distinct `key` per `group`, exact for small groups; independent of row order and repeats. A group without any key counts 0."""
    keyed = rows.select(group, key.alias("_k"))
    est = keyed.groupBy(group).agg(F.approx_count_distinct("_k", rsd=SKETCH_RSD).alias("_est"))
    small = est.where(F.col("_est") < EXACT_BELOW).select(group)
    exact = (keyed.where(F.col("_k").isNotNull()).join(F.broadcast(small), group).select(group, "_k").distinct()
             .groupBy(group).agg(F.count(F.lit(1)).alias("_exact")))
    return est.join(exact, group, "left").select(
        group, F.coalesce(F.col("_exact"), F.col("_est")).cast("double").alias(out))


#: Each summary keeps 2^13 hashes: estimates are off by 1.1 % on average, counts up to 8,192 are exact.
SUMMARY_LOG_SIZE = 13


def weekly_summaries(rows: DataFrame, week: str, group: str, key: Column) -> DataFrame:
    """A mergeable summary of the distinct `key` of each week and group: week_end, group_name, summary. Null keys don't count."""
    keyed = rows.select(F.col(week).alias("week_end"), F.col(group).alias("group_name"), key.alias("_k")).where(F.col("_k").isNotNull())
    return keyed.groupBy("week_end", "group_name").agg(F.theta_sketch_agg("_k", SUMMARY_LOG_SIZE).alias("summary"))


def distinct_in_ranges(summaries: DataFrame, lengths: list[int], one: str, other: str) -> DataFrame:
    """For each week with a summary and each length n, the distinct keys of the n weeks up to it: of `one`, of `other`, in either, in both.

    Only the summaries are read, so further lengths cost no pass over the events. The result
    has one row for each week_end and n, as `weeks`.
    """
    ends = summaries.select("week_end").distinct()
    # A week counts in the ranges that end with it or up to n - 1 weeks later.
    lasting = summaries.select("*", F.explode(F.array(*map(F.lit, lengths))).alias("weeks"))
    reached = lasting.select("group_name", "summary", "weeks", F.explode(F.sequence("week_end", F.col("week_end") + F.make_interval(weeks=F.col("weeks") - 1), F.expr("interval 7 days"))).alias("week_end"))
    # One row for each week.
    merged = reached.join(F.broadcast(ends), "week_end").groupBy("week_end", "weeks").agg(
        *(F.theta_union_agg(c, SUMMARY_LOG_SIZE).alias(name) for name, c in ((one, F.when(F.col("group_name") == one, F.col("summary"))), (other, F.when(F.col("group_name") == other, F.col("summary"))), ("either", F.col("summary")))))
    counted = merged.select("week_end", "weeks", *(F.coalesce(F.theta_sketch_estimate(c), F.lit(0)).cast("double").alias(c) for c in (one, other, "either")))
    return counted.withColumn("both", F.greatest(F.lit(0.0), F.col(one) + F.col(other) - F.col("either")))

"""Hand-worked cases for week buckets, exact amounts, token ids, periods and rounding."""

from datetime import datetime, timezone
from decimal import Decimal

from pyspark.sql import functions as F

from chainledger.config import DEFAULT as CFG
from chainledger.functions.columns import units_exact, units_rounded, units_to_double, week_end, word_to_number
from chainledger.operators.sales import period_of
from chainledger.operators.side_revenue import pass_quantity


def utc(*a):
    return datetime(*a, tzinfo=timezone.utc)


def test_week_end_boundaries(spark):
    rows = [(utc(2021, 10, 19, 22, 0),), (utc(2021, 10, 19, 21, 59, 59),), (utc(2021, 10, 26, 21, 59, 59, 999999),),
            (utc(2021, 10, 12, 22, 0),), (utc(2020, 1, 1),)]
    df = spark.createDataFrame(rows, "t timestamp").select(week_end(F.col("t"), CFG.start).alias("w"))
    got = [r.w.replace(tzinfo=None) for r in df.collect()]
    assert got[0] == datetime(2021, 10, 26, 22, 0)  # a boundary opens the next week
    assert got[1] == datetime(2021, 10, 19, 22, 0)
    assert got[2] == datetime(2021, 10, 26, 22, 0)
    assert got[3] == datetime(2021, 10, 19, 22, 0)  # before the anchor: earlier weeks
    assert got[4].weekday() == 1 and got[4].hour == 22 and got[4] > datetime(2020, 1, 1)


def test_exact_units(spark):
    vals = [Decimal("7212121000000000000000"), Decimal("-5"), Decimal("100000000000000000000000000000"), Decimal(0),
            Decimal("123456789012345678"), Decimal("1234549999999999999")]
    df = spark.createDataFrame([(v,) for v in vals], "u decimal(38,0)")
    out = df.select(units_exact(F.col("u")).alias("x"), units_to_double(F.col("u")).alias("d"),
                    units_rounded(F.col("u"), 4).alias("r")).collect()
    assert out[0].x == Decimal("7212.121") and out[0].d == 7212.121
    assert out[1].x == Decimal("-0.000000000000000005")
    assert out[2].d == 1e11
    assert out[3].x == 0
    assert out[4].x == Decimal("0.123456789012345678")
    assert out[5].r == 1.2345  # rounds the exact amount, never 1.2346


def test_token_numbers_and_periods(spark):
    def w(n):
        return int(n).to_bytes(32, "big")
    big = bytes([1] * 32)
    rows = [(CFG.a("shared_art"), w(41000)), (CFG.a("shared_art"), w(41001)), (CFG.a("shared_art"), w(41357)),
            (CFG.a("art_p6_9"), w(13)), (CFG.a("art_p6_9"), w(14)), (CFG.a("art_p6_9"), w(53)),
            (CFG.a("art_p10_13"), w(52)), (CFG.a("art_p14"), w(14)), (CFG.a("art_p2"), big), (CFG.a("art_p6_9"), big)]
    df = spark.createDataFrame(rows, "c binary, t binary")
    out = df.select(period_of(F.col("c"), F.col("t"), CFG).alias("p"), word_to_number(F.col("t")).alias("n")).collect()
    assert [r.p for r in out] == [1, None, 1, 6, 7, None, 13, None, 2, None]
    assert out[0].n == 41000 and out[8].n is None


def test_pass_quantity_rounds_exact_amounts(spark):
    vals = [Decimal("29999900000000000"), Decimal("30100000000000000"), Decimal("60000000000000000"),
            Decimal("44999999999999999"), Decimal("45000000000000000")]
    df = spark.createDataFrame([(v,) for v in vals], "value decimal(38,0)")
    got = [r.q for r in df.select(pass_quantity(F.col("value"), CFG).alias("q")).collect()]
    assert got == [1, 1, 2, 2, 2]


def test_a_materialized_slice_keeps_its_rows(spark):
    from chainledger.session import materialize

    df = spark.range(50).withColumn("x", F.col("id") * 2)
    assert sorted(materialize(df).collect()) == sorted(df.collect())


def test_word_decimal_text_is_exact(spark):
    import random

    from chainledger.plans.export import with_word_decimal_text

    rng = random.Random(7)
    vals = [0, 1, 41000, 2 ** 64 - 1, 2 ** 64, 2 ** 128 + 12345, 2 ** 256 - 1, 10 ** 18, 10 ** 76 + 7]
    vals += [rng.getrandbits(256) for _ in range(100)] + [rng.getrandbits(40) for _ in range(20)]
    df = spark.createDataFrame([(v.to_bytes(32, "big"),) for v in vals] + [(None,)], "w binary")
    for r in with_word_decimal_text(df, "w", "t").collect():
        assert r.t == (None if r.w is None else str(int.from_bytes(r.w, "big")))

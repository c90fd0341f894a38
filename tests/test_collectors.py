from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from random import Random

import pytest

from chainledger import jobs
from chainledger.config import DEFAULT as CFG
from chainledger.operators.sales import art_sales
from chainledger.plans.collectors import collector_retention, round_trip_sales
from chainledger.sources.tables import Tables


def plainly(sales):
    months = defaultdict(set)
    for buyer, time in sales:
        if buyer is not None:
            months[buyer].add(time.year * 12 + time.month - 1)
    new = Counter(min(own) for own in months.values())
    later = Counter((min(own), m - min(own)) for own in months.values() for m in own)
    return [(date(first // 12, first % 12 + 1, 1), new[first], distance, n, n / new[first]) for (first, distance), n in sorted(later.items())]


def test_retention_over_all_sales(spark, sf001):
    t = Tables(spark, sf001)
    sales = art_sales(t.nft_trades, t.logs, t.transactions, CFG, CFG.as_of).select("buyer", "block_time").collect()
    want = plainly(sales)
    assert [tuple(r) for r in jobs.collector_retention(spark, sf001).collect()] == want
    assert any(distance for _, _, distance, _, _ in want)


def test_odd_sales(spark):
    rows = [("a", datetime(2022, 1, 31, 12)), ("a", datetime(2022, 1, 31, 12)), ("a", datetime(2022, 2, 1)), ("b", datetime(2022, 1, 1)), (None, datetime(2021, 1, 1)), ("c", datetime(2023, 1, 5))]
    sales = spark.createDataFrame(rows, "buyer string, block_time timestamp")
    assert [tuple(r) for r in collector_retention(sales).collect()] == plainly(rows)
    assert collector_retention(sales.limit(0)).collect() == []


SALE = ["nft_contract_address", "token_id", "buyer", "seller", "block_time", "currency_symbol", "gross"]


def round_trips_plainly(sales, within=timedelta(days=30)):
    weeks = defaultdict(lambda: [0, 0, 0.0, 0.0])
    for contract, token, buyer, seller, time, currency, gross in sales:
        back = buyer is not None and (buyer == seller or any(s[:2] == (contract, token) and s[3] == buyer and timedelta(0) < time - s[4] <= within for s in sales))
        start = CFG.start.replace(tzinfo=None)
        week = weeks[start + ((time - start) // timedelta(days=7) + 1) * timedelta(days=7), currency]
        for i, x in enumerate((1, back, gross or 0.0, (gross or 0.0) * back)):
            week[i] += x
    return [(*key, *week) for key, week in sorted(weeks.items(), key=lambda x: (x[0][0], x[0][1] or ""))]


def same_weeks(got, want):
    assert [r[:4] for r in got] == [r[:4] for r in want]
    assert [x for r in got for x in r[4:]] == pytest.approx([x for r in want for x in r[4:]])


def test_round_trips_over_all_sales(spark, sf001):
    t = Tables(spark, sf001)
    sales = art_sales(t.nft_trades, t.logs, t.transactions, CFG, CFG.as_of).select(*SALE).collect()
    by_token = defaultdict(list)
    for r in sales:
        by_token[r[:2]].append(tuple(r))
    weeks = defaultdict(lambda: [0, 0, 0.0, 0.0])
    for rows in by_token.values():
        for end, currency, *values in round_trips_plainly(rows):
            weeks[end, currency] = [a + b for a, b in zip(weeks[end, currency], values)]
    same_weeks([tuple(r) for r in jobs.round_trip_sales(spark, sf001).collect()], [(*k, *v) for k, v in sorted(weeks.items(), key=lambda x: (x[0][0], x[0][1] or ""))])


def test_round_trips_of_busy_tokens_and_odd_rows(spark):
    """Made-up sales between few wallets, most of them of one token, some at the same time, without a party or an amount."""
    pick, start = Random(5), datetime(2022, 3, 1)
    rows = [(b"c", pick.choice([b"1", b"1", b"1", b"2"]), pick.choice([b"w", b"x", b"y", b"z", None]), pick.choice([b"w", b"x", b"y", b"z", None]),
             start + timedelta(days=pick.randrange(400)), pick.choice(["ETH", "WETH", None]), pick.choice([1.0, 2.5, None])) for _ in range(150)]
    rows += rows[:10] + [(b"c", b"3", b"w", b"x", start + timedelta(days=30), "ETH", 1.0), (b"c", b"3", b"x", b"w", start, "ETH", 1.0), (b"c", b"3", b"x", b"w", start + timedelta(days=60, seconds=1), "ETH", 1.0)]
    sales = spark.createDataFrame(rows, "nft_contract_address binary, token_id binary, buyer binary, seller binary, block_time timestamp, currency_symbol string, gross double")
    want = round_trips_plainly(rows)
    assert 0 < sum(r[3] for r in want) < len(rows)
    same_weeks([tuple(r) for r in round_trip_sales(sales.repartition(5), CFG).collect()], want)
    assert round_trip_sales(sales.limit(0), CFG).collect() == []

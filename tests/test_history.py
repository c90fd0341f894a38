"""Balances after each transfer, realised gains and flows during votes, against plain loops."""

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

from pyspark.sql import functions as F

from chainledger import jobs
from chainledger.config import DEFAULT as CFG
from chainledger.sources.tables import Tables

T0 = dt.datetime(2023, 1, 1)
STATEMENT = "block_time timestamp, tx_hash binary, asset string, direction string, amount decimal(38,18), price_usd double, value_usd double"


def test_balances_equal_a_plain_loop(spark, sf001):
    got = jobs.wallet_balance_history(spark, sf001).collect()
    rows = Tables(spark, sf001).token_transfers.where(F.col("evt_block_time") < F.lit(CFG.as_of)).collect()
    legs = [(r.blockchain, r.contract_address, r[w], r.evt_block_time, r.evt_index, r.evt_tx_hash, s * r.value) for r in rows for w, s in (("from", -1), ("to", 1))]
    balance, want = defaultdict(int), []
    for leg in sorted(legs):
        balance[leg[:3]] += leg[6]
        want.append((*leg, balance[leg[:3]]))
    assert sorted((r.blockchain, r.asset, r.wallet, r.evt_block_time, r.evt_index, r.evt_tx_hash, r.amount, r.balance) for r in got) == sorted(want)


def statement(spark, n, seed=1):
    """Movements made up for the test, with equal times, repeated rows, zero amounts and missing prices."""
    source, rows = random.Random(seed), []
    for _ in range(n):
        asset, price = source.choice(["ETH", "TKN"]), source.choice([None, 1.5, 2.0, 7.25, 9.0])
        amount = Decimal(source.randrange(0, 40)) / 8
        rows.append((T0 + dt.timedelta(hours=source.randrange(n)), bytes([source.randrange(200, 256) if source.random() < 0.5 else source.randrange(60)]), asset,
                     source.choice(["in", "out"]), amount, price, None if price is None else float(amount) * price))
    rows = list({r[:5]: r for r in rows}.values())
    rows += source.sample(rows, n // 20)
    return rows, spark.createDataFrame(rows, STATEMENT).repartition(4)


def test_distinct_wallets_over_ranges(spark, sf001):
    from chainledger.functions.columns import in_range
    from chainledger.operators.rewards import reward_rows
    from chainledger.plans.market import token_swaps
    t = Tables(spark, sf001)
    claims = reward_rows(t.traces, t.token_transfers, CFG, CFG.as_of).where("feed in ('eth', 'token') and receiver is not null").select("week_end", "receiver").collect()
    swaps = token_swaps(t.dex_trades, CFG).where(in_range(F.col("block_time"), CFG.start, CFG.as_of)).select("week_end", "taker").collect()
    got = {(r.week_end, r.weeks): tuple(r)[2:] for r in jobs.active_wallets_by_range(spark, sf001).collect()}
    ends = {w for w, _ in claims + swaps}
    assert got.keys() == {(w, n) for w in ends for n in (1, 4, 13, 52)}
    for (end, n), counts in got.items():
        a, b = ({bytes(x) for w, x in rows if end - dt.timedelta(weeks=n) < w <= end} for rows in (claims, swaps))
        assert counts == (len(a), len(b), len(a | b), len(a & b))


def test_each_venue_sale_counts_once(spark, sf001):
    from chainledger.plans.venues import sales_of_both
    schema = "block_time timestamp, tx_hash binary, nft_contract_address binary, token_id binary, seller binary, buyer binary, number_of_items long, amount_original double"

    def sale(tx, amount, buyer=b"b"):
        return T0, tx, b"c", b"1", b"s", buyer, 1, amount

    own = spark.createDataFrame([(*sale(b"x", 1.0), "v", 5.0), (*sale(b"x", 2.0), "v", None), (*sale(b"x", 2.0), "v", None), (*sale(b"z", 3.0), "v", 0.0)], schema + ", venue string, royalty_fee_percentage double")
    every = spark.createDataFrame([(*sale(b"x", 1.0), "p"), (*sale(b"x", 2.0), "p"), (*sale(b"x", 4.0, b"d"), "p"), (*sale(b"y", 1.0), "p")], schema + ", project string")
    got = sorted((bytes(r.tx_hash), r.amount_original, r.venue, r.royalty_fee_percentage) for r in sales_of_both(own, every).collect())
    assert got == [(b"x", 1.0, "v", 5.0), (b"x", 2.0, "v", None), (b"x", 4.0, "p", None), (b"y", 1.0, "p", None), (b"z", 3.0, "v", 0.0)]
    report = jobs.venue_sales_report(spark, sf001).collect()
    assert report and {r.venue for r in report} >= {"rarefield", "harborline"} and all(r.royalties >= 0 for r in report)


def test_provenance_follows_each_artwork(spark, sf001):
    from chainledger.operators.sales import art_sales
    t = Tables(spark, sf001)
    sales = art_sales(t.nft_trades, t.logs, t.transactions, CFG, CFG.as_of).collect()
    mints = defaultdict(list)
    for r in spark.read.parquet(f"{sf001}/nft_mints.parquet").collect():
        mints[r.nft_contract_address, r.token_id].append(r.block_time)
    rows = {(r.nft_contract_address, r.token_id, r.block_time, r.tx_hash, r.seller, r.buyer, r.gross, r.currency_symbol) for r in sales}
    want, last = [], {}
    for row in sorted(rows, key=lambda r: [(x is not None, x) for x in r]):
        work, (time, tx, seller, buyer, gross, currency) = row[:2], row[2:]
        number, before = last.get(work, (0, None))
        extra = (None,) * 4
        if before:
            same = (currency or "").removeprefix("W") == (before[5] or "").removeprefix("W") != ""
            extra = (before[4], gross - before[4] if same and None not in (gross, before[4]) else None, (time - before[0]) // dt.timedelta(seconds=1), None if None in (seller, before[3]) else seller == before[3])
        last[work] = number + 1, row[2:]
        want.append((*work, number + 1, time, tx, seller, buyer, gross, currency, *extra, min(mints.get(work, [None]))))
    got = [tuple(r) for r in jobs.artwork_provenance(spark, sf001).collect()]
    assert max(r[2] for r in got) > 1 and sorted(got, key=lambda r: r[:3]) == sorted(want, key=lambda r: r[:3])


def test_reward_shares_add_up(spark, sf001):
    rows = jobs.staker_reward_shares(spark, sf001).collect()
    revenue = {r.week_end: r.active_rewards for r in jobs.weekly_total_revenue(spark, sf001).collect()}
    active = {r.week_end: r.active_stakers for r in jobs.active_holders(spark, sf001).collect()}
    weeks, running = defaultdict(list), defaultdict(float)
    for r in sorted(rows, key=lambda r: r.week_end):
        weeks[r.week_end].append(r)
        running[r.wallet] += r.reward_eth
        assert r.staked_balance > 0 and abs(r.cumulative_reward_eth - running[r.wallet]) < 1e-9
    assert {w: len(x) for w, x in weeks.items()} == {w: n for w, n in active.items() if n}
    for week, own in weeks.items():
        assert abs(sum(r.share for r in own) - 1) < 1e-9 and abs(sum(r.reward_eth for r in own) - (revenue[week] or 0)) < 1e-9

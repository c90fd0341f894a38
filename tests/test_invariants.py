"""Laws the reports must satisfy whatever the data."""

import pytest
from pyspark.sql import functions as F

from chainledger import jobs
from chainledger.config import DEFAULT as CFG
from chainledger.operators import staking as SK
from chainledger.operators import transfers as TR
from chainledger.operators.weeks import week_spine
from chainledger.plans import export as EX
from chainledger.sources.tables import Tables


def test_supply_columns_add_up_to_what_was_minted(spark, sf001):
    df = jobs.supply_breakdown(spark, sf001)
    zero = jobs.token_holder_balances(spark, sf001).where((F.col("blockchain") == "ethereum") & (F.col("wallet") == F.lit(CFG.a("zero")))).first()
    supply = -float(zero.balance)
    cols = [c for c in df.columns if c != "week_end"]
    for r in df.collect():
        assert abs(sum(r[c] for c in cols) - supply) < 1e-3 * len(cols)
        assert all(r[c] >= 0 for c in cols if c != "circulating")


def test_active_stakers_equal_a_direct_count(spark, sf001):
    t = Tables(spark, sf001)
    spine = week_spine(t.prices, CFG, CFG.as_of)
    ledger = SK.stake_ledger(t.token_transfers, CFG)
    active = {r.week_end: r.active_stakers for r in SK.active_holders(ledger, spine, CFG, CFG.as_of).collect()}
    bal = SK.wallet_week_balances(ledger, spine, CFG, CFG.as_of)
    weeks = sorted(active)
    rows = bal.collect()
    for wk in weeks[:: max(1, len(weeks) // 12)] + weeks[-1:]:
        latest = {}
        for r in rows:
            if r.week <= wk and (r.wallet not in latest or latest[r.wallet][0] < r.week):
                latest[r.wallet] = (r.week, r.balance)
        assert active[wk] == sum(1 for _, b in latest.values() if b > 0)


def test_weekly_art_revenue_adds_up_to_the_total_report(spark, sf001):
    per = jobs.weekly_art_revenue(spark, sf001).groupBy("week_end").agg(F.sum("total_revenue").alias("a"))
    tot = {r.week_end: r.art_revenue for r in jobs.weekly_total_revenue(spark, sf001).collect()}
    for r in per.collect():
        assert abs(tot[r.week_end] - r.a) < 1e-3


def test_adjacent_export_ranges_add_up(spark, sf001):
    t = Tables(spark, sf001)
    c = CFG.addresses["shared_art"]
    whole = EX.sales_export(t, CFG, c, 0, 2 ** 62)
    mid = 14_500_000
    parts = EX.sales_export(t, CFG, c, 0, mid).unionByName(EX.sales_export(t, CFG, c, mid + 1, 2 ** 62))
    assert sorted(whole.collect()) == sorted(parts.collect())
    assert whole.where("block_number <= 14500000").count() > 0
    assert whole.where("block_number > 14500000").count() > 0


def test_signed_legs_laws(spark, sf001):
    t = Tables(spark, sf001)
    legs = TR.signed_legs(t.token_transfers)
    assert legs.count() == 2 * t.token_transfers.count()
    assert legs.agg(F.sum("amount")).first()[0] == 0


def test_export_rejects_bad_requests():
    for args in (("0x12", 0, 1), (CFG.addresses["pass"], 5, 1), (CFG.addresses["pass"], -1, 3),
                 (CFG.addresses["pass"], 0, "9")):
        with pytest.raises(ValueError):
            EX.validate_request(*args)
    c, lo, hi = EX.validate_request(CFG.addresses["pass"].upper().replace("0X", "0x"), 1, 1)
    assert len(c) == 20 and lo == hi == 1


def test_collection_counts_order_and_periods(spark, sf001):
    from chainledger.config import PERIOD_NAMES
    rows = jobs.collection_counts(spark, sf001).collect()
    assert [r.Collection for r in rows[:14]] == list(PERIOD_NAMES)
    assert [r.Type for r in rows[14:16]] == ["Derivative", "Access"]
    assert all(r.Count is None or r.Count >= 0 for r in rows)
    pipes = rows[14].Count
    calls = Tables(spark, sf001).redeem_calls.where(
        (F.col("contract_address") == F.lit(CFG.a("pipes"))) & F.col("call_success")).count()
    assert pipes == calls


def test_collaborations_have_names_links_and_dates(spark):
    """A made-up list: an untraded entry, one with a date of its own, two payers."""
    import datetime as dt
    from decimal import Decimal

    from chainledger.plans.collabs import collab_table, collection_counts
    from chainledger.sources import schemas

    def table(name, *rows):
        schema = schemas.schema(name)
        return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)

    work, payer, t0 = b"\x31" * 20, b"\x32" * 20, dt.datetime(2023, 5, 1, 12)
    trade = {"blockchain": "ethereum", "block_time": t0, "nft_contract_address": work, "royalty_fee_receive_address": CFG.a("treasury_a"), "royalty_fee_amount": 0.5, "number_of_items": 1}
    t = Tables(spark, "").with_tables(
        nft_trades=table("nft_trades", {**trade, "token_id": b"1"}, {**trade, "token_id": b"2"}),
        traces=table("traces", {"blockchain": "ethereum", "block_time": t0, "from": payer, "to": CFG.a("treasury_a"), "value": Decimal(2 * 10 ** 18)}),
        **{name: table(name) for name in ("native_transfers", "token_transfers", "prices", "logs", "transactions", "redeem_calls")})
    collabs = spark.createDataFrame([
        (1, " Works ", "https://a.example", "royalty", work, None, None, None), (2, "Paid", " ", "payment", payer, None, dt.date(2022, 1, 1), 7),
        (3, "Quiet", None, "listed", None, None, None, None)],
        "collab_id long, name string, link string, rule string, source_address binary, token_id binary, mint_date date, edition_size long")
    assert [tuple(r) for r in collab_table(t, CFG, CFG.as_of, collabs).collect()] == [
        (None, "Quiet", None, None), (dt.date(2022, 1, 1), "Paid", " ", 2.0), (dt.date(2023, 5, 1), " Works ", "https://a.example", 1.0)]
    counts = collection_counts(t, CFG, collabs).collect()
    assert len(counts) == 19 and [(r.Collection, r.Count) for r in counts[16:]] == [("Paid", 7), (" Works ", 2), ("Quiet", None)]

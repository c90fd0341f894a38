"""Small made-up inputs with results worked out by hand."""

import datetime as dt
from decimal import Decimal

from chainledger.config import DEFAULT as CFG
from chainledger.config import utc
from chainledger.operators.audit import sales_source_audit
from chainledger.operators.sales import decode_sale_logs, reconcile_sales
from chainledger.operators.side_revenue import stablecoin_to_native_minute
from chainledger.operators.sketches import approx_distinct
from chainledger.plans import balances
from chainledger.sources import schemas
from compare import _close
from pyspark.sql import functions as F

T0 = utc("2023-01-10 12:00")
A, B = b"\x0a" * 20, b"\x0b" * 20
ART = CFG.a("art_p2")


def table(spark, name, *rows):
    """Rows of a raw table from the columns that matter; all others are null."""
    schema = schemas.schema(name)
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def word(address):
    return b"\0" * 12 + address


def offer(tx, index=0, contract=ART, token=7, block=5):
    topic = bytes.fromhex(CFG.batch_offer_topic0.removeprefix("0x"))
    return {"block_time": T0, "block_number": block, "tx_hash": tx, "log_index": index, "contract_address": A, "topic0": topic, "topic1": word(A), "topic3": word(contract), "data": token.to_bytes(32, "big") + b"more"}


def trade(tx, amount, **more):
    return {"blockchain": "ethereum", "project": "m", "block_time": T0, "block_number": 5, "tx_hash": tx, "nft_contract_address": ART, "token_id": (7).to_bytes(32, "big"), "amount_original": amount, "number_of_items": 1, **more}


def payment(tx, ether, block=5):
    return {"hash": tx, "block_time": T0, "block_number": block, "from": B, "value": Decimal(int(ether * 10 ** 18))}


def test_rounding_excuses_no_wrong_amounts():
    assert not _close(0.0, 0.09, 1e-9, 2) and not _close(3.0, 3.1, 1e-9, 1) and _close(1.25, 1.26, 1e-9, 2)


def test_decoded_logs_take_their_transaction(spark):
    logs = table(spark, "logs", offer(b"t1"), offer(b"t1", 1), offer(b"t2"), offer(b"t3", block=6), offer(b"t4", contract=B))
    paid = table(spark, "transactions", payment(b"t1", 2), payment(b"t3", 1), payment(b"t4", 1))
    got = decode_sale_logs(logs, paid, CFG, [ART]).collect()
    assert sorted((r["tx_hash"], r["log_index"], r["seller"], r["buyer"], r["amount_original"]) for r in got) == [(b"t1", 0, A, B, 2.0), (b"t1", 1, A, B, 2.0)]


def test_logs_replace_curated_sales_even_without_a_transaction(spark):
    trades = table(spark, "nft_trades", trade(b"t1", 9.0), trade(b"t2", 9.0), trade(b"t5", 3.0))
    sales = reconcile_sales(trades, table(spark, "logs", offer(b"t1"), offer(b"t2")), table(spark, "transactions", payment(b"t1", 2)), CFG, [ART])
    assert sorted((r["tx_hash"], r["source"], r["amount_original"]) for r in sales.collect()) == [(b"t1", "recovered", 2.0), (b"t5", "curated", 3.0)]


def test_audit_names_what_differs(spark):
    def event(tx, ether, contract=ART):
        return {"evt_kind": "market_sold", "evt_block_time": T0, "evt_tx_hash": tx, "_amount": Decimal(int(ether * 10 ** 18)), "_originContract": contract, "_tokenId": b"x"}

    trades = table(spark, "nft_trades", *[trade(t, a) for t, a in ((b"same", 1.0), (b"same", 1.0), (b"less", 1.0), (b"null", None), (b"alone", 1.0), (b"offer", 1.0))], trade(b"other", 1.0, nft_contract_address=B))
    events = table(spark, "market_events", event(b"same", 1), event(b"less", 1.5), event(b"null", 1), event(b"gone", 2), event(b"other", 2, B))
    got = sales_source_audit(trades, events, table(spark, "logs", offer(b"offer"), offer(b"late")), CFG, T0 + dt.timedelta(days=1)).collect()
    assert {r["tx_hash"]: r["status"] for r in got} == {b"same": "matched", b"less": "mismatch", b"null": "mismatch", b"alone": "unconfirmed", b"offer": "superseded", b"gone": "missing", b"late": "missing"}
    assert next((r["curated_rows"], r["event_amount"]) for r in got if r["tx_hash"] == b"same") == (1, 1.0)


def test_stablecoins_convert_at_the_price_of_their_minute(spark):
    def sent(seconds, units):
        return {"blockchain": "ethereum", "evt_block_time": T0 + dt.timedelta(seconds=seconds), "contract_address": CFG.a("usdc"), "from": CFG.a("collab_usdc_payer"), "to": CFG.a("treasury_a"), "value": Decimal(units)}

    prices = table(spark, "prices", *[{"minute": T0 + dt.timedelta(minutes=m), "blockchain": "ethereum", "contract_address": CFG.a("native"), "price": p} for m, p in ((0, 1000.0), (0, 2000.0), (1, 500.0), (2, None))])
    got = stablecoin_to_native_minute(table(spark, "token_transfers", sent(5, 4_000_000_000), sent(70, 1_000_000_000), sent(130, 5)), prices, CFG, CFG.as_of)
    assert sorted((r["usdc_amount"], r["native_amount"]) for r in got.collect()) == [(1000.0, 2.0), (4000.0, 2.0)]


def test_week_without_a_price_leaves_the_running_total(spark, monkeypatch):
    weeks = [utc("2023-01-10 22:00") + dt.timedelta(weeks=i) for i in range(3)]
    spine = spark.createDataFrame([(weeks[0], 10.0, 1.0), (weeks[1], None, 1.0), (weeks[2], 10.0, 1.0)], "week_end timestamp, eth_price double, token_price double")
    paid = spark.createDataFrame([(w, 0.5, 5.0, 0.0, 1) for w in weeks], "week_end timestamp, eth_distributed double, token_distributed double, active_eth_swapped double, unique_claimers long")
    monkeypatch.setattr(balances, "week_spine", lambda *_: spine)
    monkeypatch.setattr(balances.RW, "reward_payouts", lambda *_: paid)
    none = type("NoTables", (), {"prices": None, "traces": None, "token_transfers": None})
    got = balances.rewards_distribution(none, CFG, CFG.as_of).collect()
    assert [(r["weekly_rewards_usd"], r["cumulative_rewards_usd"]) for r in got] == [(10.0, 10.0), (None, 10.0), (10.0, 20.0)]


def test_groups_without_keys_count_zero(spark):
    rows = spark.createDataFrame([("a", 1), ("a", 1), ("a", 2), ("b", None)], "g string, k int")
    assert {tuple(r) for r in approx_distinct(rows, "g", F.col("k"), "n").collect()} == {("a", 2.0), ("b", 0.0)}

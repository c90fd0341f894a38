"""Odd input rows built by the tests themselves: malformed permits, odd scores, NULL sellers."""

from datetime import datetime, timezone

from pyspark.sql import functions as F

from chainledger.config import DEFAULT as CFG
from chainledger.operators.sales import attribute_revenue
from chainledger.operators.side_revenue import redemption_revenue
from chainledger.plans.market import dao_proposals
from chainledger.sources import schemas

T0 = datetime(2022, 5, 3, 12, 0, tzinfo=timezone.utc)


def test_redemption_reads_string_number_and_rejects_broken_json(spark):
    # Made-up permits: string and number prices, a truncated document, a missing key, NULL.
    permits = ['{"tokenId":"1","minimumPrice":"50000000000000000"}', '{"minimumPrice": 20000000000000000 }',
               '{"minimumPrice":"70000000000000000","deadline":12', '{"tokenId":"3"}', None]
    rows = [(T0, 1, bytes([i]) * 32, CFG.a("pipes"), True, p) for i, p in enumerate(permits)]
    rows.append((T0, 1, bytes([9]) * 32, CFG.a("pipes"), False, permits[0]))
    df = spark.createDataFrame(rows, schemas.schema("redeem_calls"))
    out = redemption_revenue(df, CFG, CFG.as_of).collect()
    assert len(out) == 1
    assert abs(out[0].revenue - 0.07) < 1e-12 and out[0].quantity == 5


def test_revenue_is_null_when_every_price_is_missing(spark):
    rows = [(T0, 1, bytes([1]) * 32, CFG.a("pipes"), True, None)]
    out = redemption_revenue(spark.createDataFrame(rows, schemas.schema("redeem_calls")), CFG, CFG.as_of).collect()
    assert out[0].revenue is None and out[0].quantity == 1


def test_governance_scores(spark):
    # Made-up proposals: first score NULL, empty array, malformed, passing, under quorum, zero total.
    cases = [("[null, 5]", 600000.0, None), ("[]", 600000.0, 3), ("[1,", 10.0, 1), ("[333350, 1]", 500000.0, 4),
             ("[499999, 0]", 499999.9, 5), ("[1]", 0.0, 6)]
    rows = [(f"id{i}", "qx-artfund.eth", "t", 1651970384, 1652970384, "closed", s, tot, v)
            for i, (s, tot, v) in enumerate(cases)]
    df = spark.createDataFrame(rows, schemas.schema("proposals"))
    out = {r.voter_count: r for r in dao_proposals(df, CFG).collect()}
    assert out[0].for_power == 0.0 and out[0].result == "Failed"
    assert out[4].quorum_met == "Yes" and out[4].approval_pct == 66.67 and out[4].result == "Passed"
    assert out[5].quorum_met == "No" and out[5].result == "Failed"
    assert out[6].approval_pct == 0.0


def test_null_seller_is_secondary(spark):
    df = spark.createDataFrame([(None, 2.0), (CFG.a("seller_a"), 2.0), (CFG.a("seller_b"), None)],
                               "seller binary, amount_original double")
    out = attribute_revenue(df, CFG).orderBy(F.col("seller").asc_nulls_first()).collect()
    assert out[0].sale_type == "secondary" and abs(out[0].revenue - 0.2) < 1e-12
    types = sorted(r.sale_type for r in out)
    assert types == ["primary", "primary", "secondary"]
    assert [r.revenue for r in out if r.gross is None] == [None]

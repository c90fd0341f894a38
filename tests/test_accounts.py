"""Laws that tie the account reports to the balances they belong to."""

from decimal import Decimal

from pyspark.sql import functions as F

from chainledger import jobs
from chainledger.config import DEFAULT as CFG
from chainledger.sources.tables import Tables


def test_statement_adds_up_to_the_balance(spark, sf001):
    moves = jobs.treasury_statement(spark, sf001)
    signed = F.when(F.col("direction") == "in", F.col("amount")).otherwise(-F.col("amount"))
    last = jobs.treasury_balance(spark, sf001).orderBy(F.desc("week_end")).first()
    total = {r["asset"]: r["total"] for r in moves.where(F.col("week_end") <= last["week_end"]).groupBy("asset").agg(F.sum(signed).alias("total")).collect()}
    for asset, column in (("WETH", "weth_balance"), ("stETH", "steth_balance"), ("ETH", "eth_balance"), ("TKN", "token_balance")):
        assert abs(float(total.get(asset, 0)) - float(last[column])) < 0.001
    treasury = CFG.many(CFG.treasury_wallets)
    assert moves.where(~F.col("wallet").isin(treasury) | F.col("counterparty").isin(treasury) | (F.col("amount") < 0)).count() == 0
    assert moves.where("price_usd is not null").count() > 0 and moves.where("(price_usd is null) != (value_usd is null)").count() == 0


def test_profiles_add_up_over_all_wallets(spark, sf001):
    profile = jobs.member_profile(spark, sf001)
    total = profile.agg(*(F.sum(c).alias(c) for c in profile.columns[1:]), F.count("*").alias("n"), F.count_distinct("wallet").alias("wallets")).first()
    assert total["token_balance"] == Decimal(0) and total["n"] == total["wallets"]
    ledger = jobs.art_sales_ledger(spark, sf001).agg(F.sum("quantity").alias("all"), F.sum(F.when(F.col("seller").isNotNull(), F.col("quantity"))).alias("sold")).first()
    assert total["works_sold"] == ledger["sold"] <= ledger["all"] and total["works_bought"] <= ledger["all"]
    held = {(r["wallet"]): r["balance"] for r in jobs.token_holder_balances(spark, sf001).groupBy("wallet").agg(F.sum("balance").alias("balance")).collect()}
    own = {r["wallet"]: r["token_balance"] for r in profile.where("token_balance != 0").select("wallet", "token_balance").collect()}
    assert {k: v for k, v in held.items() if v} == own
    trades = Tables(spark, sf001).dex_trades
    assert 0 < total["dex_trades"] <= trades.count()

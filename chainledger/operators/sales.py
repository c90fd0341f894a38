"""Art sales: recovery from batch-offer logs, reconciliation, period classification and attribution.

The curated trades table misses some batch-offer sales. Those are decoded from raw logs and
priced from their transactions, and curated rows of the same transactions are withdrawn, so
no sale is lost or counted twice.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainledger.config import LedgerConfig, addr
from chainledger.functions.columns import in_range, low_address, units_to_double, week_end, word_to_number


def _contracts(cfg: LedgerConfig, contracts) -> list[bytes]:
    names = contracts if contracts is not None else cfg.batch_offer_contracts
    return [c if isinstance(c, bytes) else cfg.a(c) for c in names]


def batch_offer_logs(logs: DataFrame, cfg: LedgerConfig, contracts=None,
                     blocks: tuple[int, int] | None = None) -> DataFrame:
    """Batch-offer sale logs whose NFT contract (topic3, low 20 bytes) is one of `contracts`."""
    rows = logs.where((F.col("topic0") == F.lit(addr(cfg.batch_offer_topic0)))
                      & low_address(F.col("topic3")).isin(_contracts(cfg, contracts)))
    if blocks is not None:
        rows = rows.where(F.col("block_number").between(blocks[0], blocks[1]))
    return rows


def decode_sale_logs(logs: DataFrame, transactions: DataFrame, cfg: LedgerConfig, contracts=None,
                     blocks: tuple[int, int] | None = None) -> DataFrame:
    """One sale per batch-offer log, joined to its transaction on (hash, block number).

    Seller from topic1, contract from topic3, token id from the first data word; buyer and
    amount from the transaction, whose whole value is given to every log it carries.
    """
    ev = batch_offer_logs(logs, cfg, contracts, blocks).select(
        "block_time", "block_number", "tx_hash", "log_index",
        low_address(F.col("topic1")).alias("seller"),
        low_address(F.col("topic3")).alias("nft_contract_address"),
        F.substring(F.col("data"), 1, 32).alias("token_id"))
    txs = transactions
    if blocks is not None:
        txs = txs.where(F.col("block_number").between(blocks[0], blocks[1]))
    txs = txs.select(F.col("hash").alias("tx_hash"), "block_number", F.col("from").alias("buyer"),
                     F.col("value").alias("tx_value"))
    # Adaptive execution broadcasts the filtered logs if they turn out small.
    joined = txs.join(ev, ["tx_hash", "block_number"], "inner")
    return joined.select(
        "block_time", "block_number", "tx_hash", "log_index", "seller", "nft_contract_address", "token_id",
        "buyer", F.lit(1).cast("bigint").alias("number_of_items"),
        units_to_double(F.col("tx_value")).alias("amount_original"),
        F.lit("ETH").alias("currency_symbol"), F.lit(cfg.a("native")).alias("currency_contract"))


_SALE_COLS = ["source", "block_time", "block_number", "tx_hash", "nft_contract_address", "token_id", "buyer",
              "seller", "number_of_items", "amount_original", "currency_symbol"]


def reconcile_sales(trades: DataFrame, logs: DataFrame, transactions: DataFrame, cfg: LedgerConfig,
                    contracts=None, extra_curated: list[bytes] | None = None,
                    blocks: tuple[int, int] | None = None) -> DataFrame:
    """Curated sales on `contracts` minus those of batch-offer transactions, plus the decoded sales.

    `extra_curated` contracts are read in the same scan and kept whole (they have no batch
    offers to reconcile). The withdrawal is a left join against the distinct batch-offer
    transaction hashes rather than a second scan of the trades.
    """
    scope = _contracts(cfg, contracts)
    wanted = scope + [c for c in (extra_curated or []) if c not in scope]
    curated = trades.where(F.col("nft_contract_address").isin(wanted))
    if blocks is not None:
        curated = curated.where(F.col("block_number").between(blocks[0], blocks[1]))
    offer_logs = batch_offer_logs(logs, cfg, contracts, blocks)
    offered = offer_logs.select("tx_hash").distinct().withColumn("has_offer_log", F.lit(True))
    in_scope = F.col("nft_contract_address").isin(scope)
    kept = curated.join(offered, "tx_hash", "left").where(~(in_scope & F.coalesce(F.col("has_offer_log"), F.lit(False))))
    kept = kept.select(F.lit("curated").alias("source"), *_SALE_COLS[1:])
    recovered = decode_sale_logs(logs, transactions, cfg, contracts, blocks).select(
        F.lit("recovered").alias("source"), *_SALE_COLS[1:])
    return kept.unionByName(recovered)


def period_of(contract: Column, token_id: Column, cfg: LedgerConfig) -> Column:
    """Artwork period (1-14) of a sale from its contract and token id, else NULL; first rule wins."""
    num = word_to_number(token_id)
    expr = None
    for rule in cfg.period_rules:
        cond = contract == F.lit(cfg.a(rule.contract))
        if rule.ids is not None:
            cond = cond & num.isin(list(rule.ids))
        elif rule.id_range is not None:
            cond = cond & num.between(rule.id_range[0], rule.id_range[1])
        expr = F.when(cond, F.lit(rule.period)) if expr is None else expr.when(cond, F.lit(rule.period))
    return expr.cast("int")


def classify_period(sales: DataFrame, cfg: LedgerConfig) -> DataFrame:
    """Keep sales that belong to an artwork period and add `period`; the contract test reaches the scan."""
    rows = sales.where(F.col("nft_contract_address").isin(cfg.art_contracts))
    rows = rows.withColumn("period", period_of(F.col("nft_contract_address"), F.col("token_id"), cfg))
    return rows.where(F.col("period").isNotNull())


def sale_type(seller: Column, cfg: LedgerConfig) -> Column:
    """'primary' for the configured primary sellers, else 'secondary' (a NULL seller included)."""
    return F.when(seller.isin(cfg.many(cfg.primary_sellers)), F.lit("primary")).otherwise(F.lit("secondary"))


def attribute_revenue(sales: DataFrame, cfg: LedgerConfig) -> DataFrame:
    """Add sale_type, gross (the sale amount, any currency) and the DAO's revenue share."""
    st = sale_type(F.col("seller"), cfg)
    rate = F.when(st == "primary", F.lit(cfg.primary_rate)).otherwise(F.lit(cfg.secondary_rate))
    return sales.withColumn("sale_type", st).withColumn("gross", F.col("amount_original")).withColumn(
        "revenue", F.col("amount_original") * rate)


def art_sales(trades: DataFrame, logs: DataFrame, transactions: DataFrame, cfg: LedgerConfig,
              as_of: datetime) -> DataFrame:
    """Art sales in [start, as_of), reconciled, classified and attributed, with buyer and seller."""
    others = [c for c in cfg.art_contracts if c not in _contracts(cfg, None)]
    # The time filter is applied to the reconciled rows; Catalyst pushes it into the trades
    # scan and the log side of the decode, while the withdrawn-hash set still sees all logs.
    # A log has the time of its transaction, so the same range holds for the transactions.
    paid = transactions.where(in_range(F.col("block_time"), cfg.start, as_of))
    sales = reconcile_sales(trades, logs, paid, cfg, extra_curated=others)
    sales = sales.where(in_range(F.col("block_time"), cfg.start, as_of))
    return attribute_revenue(classify_period(sales, cfg), cfg)


def art_sales_ledger(trades: DataFrame, logs: DataFrame, transactions: DataFrame, cfg: LedgerConfig,
                     as_of: datetime) -> DataFrame:
    """One row per art sale in [start, as_of)."""
    return art_sales(trades, logs, transactions, cfg, as_of).select(
        "block_time", week_end(F.col("block_time"), cfg.start).alias("week_end"), "tx_hash",
        "nft_contract_address", "token_id", "period", "seller", "source", "sale_type", "gross", "revenue",
        F.col("number_of_items").cast("bigint").alias("quantity"))


def dedup_primary_sales(trades: DataFrame, cfg: LedgerConfig) -> DataFrame:
    """Earliest sale per (contract, token, primary seller); every other sale kept as it is.

    The pick is a `min` over an ordered struct inside a grouped aggregation, which Spark
    combines map-side, so one artwork resold thousands of times never lands whole in a task.
    """
    cols = ["block_time", "tx_hash", "nft_contract_address", "token_id", "seller", "buyer", "amount_original",
            "number_of_items"]
    art = trades.where(F.col("nft_contract_address").isin(cfg.art_contracts)).select(*cols)
    primary = F.col("seller").isin(cfg.many(cfg.primary_sellers))
    firsts = art.where(primary).groupBy("nft_contract_address", "token_id", "seller").agg(
        F.min(F.struct("block_time", "tx_hash", "amount_original", "buyer", "number_of_items")).alias("m"))
    firsts = firsts.select("m.block_time", "m.tx_hash", "nft_contract_address", "token_id", "seller", "m.buyer",
                           "m.amount_original", "m.number_of_items")
    rest = art.where(~primary | F.col("seller").isNull())
    return firsts.select(*cols).unionByName(rest.select(*cols))


# Buyer and NFT contract columns per kind of decoded market event.
MARKET_EVENT_COLUMNS = {
    "bazaar_sold": ("_buyer", "_originContract"),
    "bazaar_auction_settled": ("_bidder", "_contractAddress"),
    "market_sold": ("_buyer", "_originContract"),
    "market_accept_bid": ("_bidder", "_originContract"),
    "legacy_sold": ("_buyer", "contract_address"),
    "auction_house_settled": ("_bidder", "_contractAddress"),
}


def normalize_market_events(events: DataFrame) -> DataFrame:
    """Six kinds of decoded sale events in one sales shape (amount in whole ETH)."""
    buyer = contract = None
    for kind, (b, c) in MARKET_EVENT_COLUMNS.items():
        is_kind = F.col("evt_kind") == kind
        buyer = F.when(is_kind, F.col(b)) if buyer is None else buyer.when(is_kind, F.col(b))
        contract = F.when(is_kind, F.col(c)) if contract is None else contract.when(is_kind, F.col(c))
    return events.select(
        "evt_kind", "evt_tx_hash", F.col("evt_block_time").alias("block_time"),
        units_to_double(F.col("_amount")).alias("amount"), F.col("_seller").alias("seller"),
        buyer.alias("buyer"), contract.alias("nft_contract_address"), F.col("_tokenId").alias("token_id"),
        F.lit(None).cast("double").alias("royalty_percent"))

"""Declared schemas of the twelve raw chain tables, as a chain indexer delivers them.

Reading with a declared schema (never inference) keeps plans stable and lets the loader fail
fast when a delivery changes shape. Column kinds also drive the loader's byte-length checks:
`ADDR` columns hold 20-byte addresses and `WORD` columns 32-byte words.
"""

from __future__ import annotations

from pyspark.sql import types as T

ADDR = "addr"
WORD = "word"

_TYPES = {
    "string": T.StringType(),
    "ts": T.TimestampType(),
    "long": T.LongType(),
    "double": T.DoubleType(),
    "bool": T.BooleanType(),
    "binary": T.BinaryType(),
    ADDR: T.BinaryType(),
    WORD: T.BinaryType(),
    "units": T.DecimalType(38, 0),
}

# (column, kind) per table, in file order.
COLUMNS: dict[str, list[tuple[str, str]]] = {
    "prices": [("minute", "ts"), ("blockchain", "string"), ("contract_address", ADDR), ("symbol", "string"),
               ("decimals", "long"), ("price", "double")],
    "nft_trades": [("blockchain", "string"), ("project", "string"), ("block_time", "ts"), ("block_number", "long"),
                   ("tx_hash", WORD), ("tx_from", ADDR), ("nft_contract_address", ADDR), ("token_id", WORD),
                   ("buyer", ADDR), ("seller", ADDR), ("number_of_items", "long"), ("amount_original", "double"),
                   ("amount_usd", "double"), ("currency_contract", ADDR), ("currency_symbol", "string"),
                   ("royalty_fee_amount", "double"), ("royalty_fee_receive_address", ADDR)],
    "transactions": [("hash", WORD), ("block_time", "ts"), ("block_number", "long"), ("from", ADDR), ("to", ADDR),
                     ("value", "units"), ("gas_used", "long"), ("success", "bool")],
    "logs": [("block_time", "ts"), ("block_number", "long"), ("tx_hash", WORD), ("log_index", "long"),
             ("contract_address", ADDR), ("topic0", WORD), ("topic1", WORD), ("topic2", WORD), ("topic3", WORD),
             ("data", "binary")],
    "traces": [("blockchain", "string"), ("block_time", "ts"), ("block_number", "long"), ("tx_hash", WORD),
               ("from", ADDR), ("to", ADDR), ("value", "units"), ("success", "bool"), ("tx_success", "bool"),
               ("type", "string"), ("call_type", "string")],
    "token_transfers": [("blockchain", "string"), ("evt_block_time", "ts"), ("evt_block_number", "long"),
                        ("evt_tx_hash", WORD), ("evt_index", "long"), ("contract_address", ADDR), ("from", ADDR),
                        ("to", ADDR), ("value", "units")],
    "native_transfers": [("tx_hash", WORD), ("block_time", "ts"), ("block_number", "long"), ("from", ADDR),
                         ("to", ADDR), ("value", "units"), ("value_decimal", "double")],
    "redeem_calls": [("call_block_time", "ts"), ("call_block_number", "long"), ("call_tx_hash", WORD),
                     ("contract_address", ADDR), ("call_success", "bool"), ("permit_", "string")],
    "dex_trades": [("blockchain", "string"), ("project", "string"), ("version", "string"), ("block_time", "ts"),
                   ("token_bought_symbol", "string"), ("token_sold_symbol", "string"),
                   ("token_bought_address", ADDR), ("token_sold_address", ADDR), ("token_bought_amount", "double"),
                   ("token_sold_amount", "double"), ("amount_usd", "double"), ("taker", ADDR), ("tx_hash", WORD)],
    "proposals": [("id", "string"), ("space", "string"), ("title", "string"), ("start", "long"), ("end", "long"),
                  ("state", "string"), ("scores", "string"), ("scores_total", "double"), ("votes", "long")],
    "nft_fees": [("block_time", "ts"), ("blockchain", "string"), ("tx_hash", WORD), ("nft_contract_address", ADDR),
                 ("tx_from", ADDR), ("tx_to", ADDR), ("number_of_items", "long"), ("royalty_fee_amount", "double"),
                 ("royalty_fee_receive_address", ADDR), ("royalty_fee_currency_symbol", "string")],
    "market_events": [("evt_block_time", "ts"), ("evt_kind", "string"), ("evt_block_number", "long"),
                      ("evt_tx_hash", WORD), ("evt_index", "long"), ("contract_address", ADDR), ("_amount", "units"),
                      ("_seller", ADDR), ("_buyer", ADDR), ("_bidder", ADDR), ("_originContract", ADDR),
                      ("_contractAddress", ADDR), ("_tokenId", WORD)],
}

# Columns every delivered row must fill.
REQUIRED: dict[str, tuple[str, ...]] = {
    "prices": ("blockchain", "contract_address", "minute"),
    "nft_trades": ("block_number", "block_time", "blockchain", "nft_contract_address", "project", "token_id",
                   "tx_hash"),
    "transactions": ("block_number", "block_time", "from", "gas_used", "hash", "success", "value"),
    "logs": ("block_number", "block_time", "contract_address", "log_index", "tx_hash"),
    "traces": ("block_number", "block_time", "blockchain", "from", "success", "tx_hash", "tx_success", "type",
               "value"),
    "token_transfers": ("blockchain", "contract_address", "evt_block_number", "evt_block_time", "evt_index",
                        "evt_tx_hash", "from", "to", "value"),
    "native_transfers": ("block_number", "block_time", "from", "to", "tx_hash", "value"),
    "redeem_calls": ("call_block_number", "call_block_time", "call_success", "call_tx_hash", "contract_address"),
    "dex_trades": ("block_time", "blockchain", "project", "taker", "token_bought_address", "token_sold_address",
                   "tx_hash", "version"),
    "proposals": ("end", "id", "space", "start", "state", "title"),
    "nft_fees": ("block_time", "blockchain", "nft_contract_address", "number_of_items", "tx_from", "tx_hash"),
    "market_events": ("_amount", "_tokenId", "contract_address", "evt_block_number", "evt_block_time", "evt_index",
                      "evt_kind", "evt_tx_hash"),
}

RAW_TABLES = tuple(COLUMNS)

# Columns the reports filter on by equality, per table. Clean files are sorted by them within
# each day, so Parquet row-group statistics let a scan skip the row groups of other
# contracts, senders or topics.
CLUSTER_KEYS: dict[str, tuple[str, ...]] = {
    "prices": ("contract_address", "minute"),
    "nft_trades": ("nft_contract_address", "block_time"),
    "transactions": ("to", "block_number"),
    "logs": ("topic0", "block_number"),
    "traces": ("from", "block_time"),
    "token_transfers": ("blockchain", "contract_address", "evt_block_time"),
    "native_transfers": ("from", "block_time"),
    "redeem_calls": ("contract_address", "call_block_time"),
    "dex_trades": ("blockchain", "block_time"),
    "proposals": ("space", "start"),
    "nft_fees": ("nft_contract_address", "block_time"),
    "market_events": ("evt_kind", "evt_block_time"),
}


def schema(table: str) -> T.StructType:
    return T.StructType([T.StructField(name, _TYPES[kind], True) for name, kind in COLUMNS[table]])


def byte_widths(table: str) -> dict[str, int]:
    """Fixed byte width of each address or word column of a table."""
    return {name: (20 if kind == ADDR else 32) for name, kind in COLUMNS[table] if kind in (ADDR, WORD)}


def event_time_column(table: str) -> str:
    """The column a table is dated by: its first timestamp, or proposal start."""
    if table == "proposals":
        return "start"
    return next(name for name, kind in COLUMNS[table] if kind == "ts")

"""Sales of artworks a given wallet minted.

The DAO's wallet mints works both on a shared collection contract, where other artists mint
too, and on contracts of its own. On a shared contract a sale counts only when its token
was minted by the wallet; on any other contract the wallet minted on, every sale counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def minted_by_wallet_sales(trades: DataFrame, mints: DataFrame, minter: bytes,
                           shared_contracts: list[bytes], excluded_contracts: list[bytes] = ()) -> DataFrame:
    """Keep the trades of tokens (shared contracts) or contracts (all others) that `minter` minted.

    `mints` holds one row per minted token: `minter`, `nft_contract_address`, `token_id`.
    Trades on `excluded_contracts` never count. The result has the trades' columns; no trade
    is repeated, whatever the number of mint rows that match it, because both filters are
    semi joins. The minted token list grows with the data, so Spark chooses the join by its
    size (broadcast when small, a shuffle on (contract, token) otherwise).
    """
    contract = F.col("nft_contract_address")
    shared = list(shared_contracts)
    excluded = list(excluded_contracts)
    own = mints.where(F.col("minter") == F.lit(minter)).select("nft_contract_address", "token_id")

    tokens = own.where(contract.isin(shared))
    contracts = own.select("nft_contract_address").where(~contract.isin(shared + excluded)).distinct()

    on_shared = trades.where(contract.isin(shared)).join(tokens, ["nft_contract_address", "token_id"], "left_semi")
    elsewhere = trades.where(~contract.isin(shared + excluded)).join(contracts, "nft_contract_address", "left_semi")
    # Joins on named columns put the keys first; keep the trades' own column order.
    return on_shared.select(*trades.columns).unionByName(elsewhere.select(*trades.columns))

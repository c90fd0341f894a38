WITH ledger AS (
  SELECT "from" AS wallet, evt_block_time, evt_tx_hash, value AS amount FROM token_transfers
  WHERE blockchain = 'ethereum' AND contract_address = from_hex('6885f638c0b9ac4eacd16433c53b69ae7feefe6a') AND "to" = from_hex('7d4b8f76663bdbbf67023b44a431c59f6e4a3141')
  UNION ALL
  SELECT "to", evt_block_time, evt_tx_hash, -value FROM token_transfers
  WHERE blockchain = 'ethereum' AND contract_address = from_hex('6885f638c0b9ac4eacd16433c53b69ae7feefe6a') AND "from" = from_hex('7d4b8f76663bdbbf67023b44a431c59f6e4a3141')
)
SELECT wallet, evt_block_time, evt_tx_hash, amount, to_timestamp((epoch_us(evt_block_time) - (((epoch_us(evt_block_time) - 1634680800000000) % 604800000000) + 604800000000) % 604800000000 + 604800000000) / 1000000) AS week_end FROM ledger

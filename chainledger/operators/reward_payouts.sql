WITH rt AS (
  SELECT * FROM traces WHERE success AND value > 0 AND tx_success AND "type" NOT IN ('delegatecall', 'staticcall', 'callcode')
    AND block_time >= TIMESTAMPTZ '2021-10-19 22:00:00+00' AND block_time < TIMESTAMPTZ '2026-01-16 12:00:00+00'
),
feeds AS (
  SELECT to_timestamp((epoch_us(block_time) - (((epoch_us(block_time) - 1634680800000000) % 604800000000) + 604800000000) % 604800000000 + 604800000000) / 1000000) AS week_end, 'eth' AS feed, value, "to" AS receiver FROM rt
  WHERE blockchain = 'ethereum' AND "from" = from_hex('547803c93119a348294fc80e5a3af2a83e033998')
  UNION ALL
  SELECT to_timestamp((epoch_us(block_time) - (((epoch_us(block_time) - 1634680800000000) % 604800000000) + 604800000000) % 604800000000 + 604800000000) / 1000000), 'swap', value, "to" FROM rt WHERE "from" = from_hex('6b5eae3b7324ecfff66c89d9d646727040be112e')
  UNION ALL
  SELECT to_timestamp((epoch_us(evt_block_time) - (((epoch_us(evt_block_time) - 1634680800000000) % 604800000000) + 604800000000) % 604800000000 + 604800000000) / 1000000), 'token', value, "to" FROM token_transfers
  WHERE "from" = from_hex('6b5eae3b7324ecfff66c89d9d646727040be112e') AND evt_block_time >= TIMESTAMPTZ '2021-10-19 22:00:00+00' AND evt_block_time < TIMESTAMPTZ '2026-01-16 12:00:00+00'
    AND ((blockchain = 'ethereum' AND contract_address = from_hex('6885f638c0b9ac4eacd16433c53b69ae7feefe6a')) OR (blockchain = 'base' AND contract_address = from_hex('8f87c43f85a9d1c31b3ee8eceb534209092302eb')))
),
payouts AS (
  SELECT week_end,
         coalesce(CAST(sum(CASE WHEN feed = 'eth' THEN value END) AS DOUBLE) / 1e18, 0) AS eth_distributed,
         coalesce(CAST(sum(CASE WHEN feed = 'swap' THEN value END) AS DOUBLE) / 1e18, 0) AS active_eth_swapped,
         coalesce(CAST(sum(CASE WHEN feed = 'token' THEN value END) AS DOUBLE) / 1e18, 0) AS token_distributed,
         count(DISTINCT CASE WHEN feed IN ('eth', 'token') THEN receiver END) AS unique_claimers
  FROM feeds GROUP BY week_end
)
SELECT week_end, eth_distributed, active_eth_swapped, token_distributed, unique_claimers FROM payouts ORDER BY week_end

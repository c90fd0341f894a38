WITH spine_p AS (
  SELECT minute,
         max(CASE WHEN contract_address = from_hex('eeeeeeeeeeeeeeeeeeeeeeeeeeeeeeeeeeeeeeee') THEN price END) AS eth_price,
         min(CASE WHEN contract_address = from_hex('6885f638c0b9ac4eacd16433c53b69ae7feefe6a') THEN price END) AS token_price,
         bool_or(contract_address = from_hex('eeeeeeeeeeeeeeeeeeeeeeeeeeeeeeeeeeeeeeee')) AS has_n,
         bool_or(contract_address = from_hex('6885f638c0b9ac4eacd16433c53b69ae7feefe6a')) AS has_t
  FROM prices
  WHERE contract_address IN (from_hex('eeeeeeeeeeeeeeeeeeeeeeeeeeeeeeeeeeeeeeee'), from_hex('6885f638c0b9ac4eacd16433c53b69ae7feefe6a'))
    AND minute >= TIMESTAMPTZ '2021-10-26 22:00:00+00' AND minute <= TIMESTAMPTZ '2026-01-16 12:00:00+00'
    AND (epoch_us(minute) - 1634680800000000) % 604800000000 = 0
  GROUP BY minute
),
spine AS (
  SELECT minute AS week_end, minute - INTERVAL 168 HOUR AS week_start,
         row_number() OVER (ORDER BY minute) AS week_number,
         eth_price, token_price AS token_price,
         CASE WHEN token_price <> 0 THEN eth_price / token_price END AS eth_to_token
  FROM spine_p WHERE has_n AND has_t
), rt AS (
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
),
x AS (SELECT s.week_end, s.eth_price, coalesce(p.eth_distributed + p.active_eth_swapped, 0) AS x
      FROM spine s LEFT JOIN payouts p ON p.week_end = s.week_end)
SELECT a.week_end,
       (SELECT sum(b.x * b.eth_price) FROM x b WHERE b.week_end <= a.week_end) AS flow_usd,
       (SELECT sum(b.x) FROM x b WHERE b.week_end <= a.week_end) * a.eth_price AS balance_usd
FROM x a ORDER BY a.week_end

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
), ledger AS (
  SELECT "from" AS wallet, evt_block_time, evt_tx_hash, value AS amount FROM token_transfers
  WHERE blockchain = 'ethereum' AND contract_address = from_hex('6885f638c0b9ac4eacd16433c53b69ae7feefe6a') AND "to" = from_hex('7d4b8f76663bdbbf67023b44a431c59f6e4a3141')
  UNION ALL
  SELECT "to", evt_block_time, evt_tx_hash, -value FROM token_transfers
  WHERE blockchain = 'ethereum' AND contract_address = from_hex('6885f638c0b9ac4eacd16433c53b69ae7feefe6a') AND "from" = from_hex('7d4b8f76663bdbbf67023b44a431c59f6e4a3141')
), firsts AS (
  SELECT wallet, min(evt_block_time) AS f FROM ledger WHERE amount > 0 GROUP BY wallet
),
cohorts AS (
  SELECT to_timestamp((epoch_us(f) - (((epoch_us(f) - 1634680800000000) % 604800000000) + 604800000000) % 604800000000 + 604800000000) / 1000000) AS week_end, count(*) AS new_stakers FROM firsts GROUP BY 1
)
SELECT c.week_end, c.new_stakers FROM cohorts c JOIN spine s ON s.week_end = c.week_end ORDER BY 1

WITH price AS (
  SELECT price FROM prices
  WHERE symbol = 'TKN' AND price IS NOT NULL AND minute > TIMESTAMPTZ '2026-01-15 12:00:00+00' AND minute <= TIMESTAMPTZ '2026-01-16 12:00:00+00'
  ORDER BY minute DESC, price DESC, blockchain ASC LIMIT 1
)
SELECT
  (SELECT round(CAST(sum(value) AS DOUBLE) / 1e18, 4) FROM token_transfers
    WHERE blockchain = 'ethereum' AND contract_address = from_hex('6885f638c0b9ac4eacd16433c53b69ae7feefe6a') AND "to" = from_hex('000000000000000000000000000000000000dead') AND evt_block_time >= TIMESTAMPTZ '2021-10-19 22:00:00+00' AND evt_block_time < TIMESTAMPTZ '2026-01-16 12:00:00+00') AS total_token_burnt,
  price.price AS current_token_price,
  (SELECT coalesce(round(CAST(sum(value) AS DOUBLE) / 1e18, 4), 0) FROM traces
    WHERE blockchain = 'ethereum' AND "from" = from_hex('547803c93119a348294fc80e5a3af2a83e033998') AND block_time >= TIMESTAMPTZ '2021-10-19 22:00:00+00' AND block_time < TIMESTAMPTZ '2026-01-16 12:00:00+00' AND success AND value > 0
      AND "type" NOT IN ('delegatecall', 'staticcall')) AS total_rewards_distributed,
  (SELECT coalesce(round(CAST(sum(CASE WHEN "to" = from_hex('7d4b8f76663bdbbf67023b44a431c59f6e4a3141') THEN value ELSE 0 END)
                           - sum(CASE WHEN "from" = from_hex('7d4b8f76663bdbbf67023b44a431c59f6e4a3141') THEN value ELSE 0 END) AS DOUBLE) / 1e18, 4), 0)
     FROM token_transfers WHERE blockchain = 'ethereum' AND contract_address = from_hex('6885f638c0b9ac4eacd16433c53b69ae7feefe6a')) AS total_staked
FROM price

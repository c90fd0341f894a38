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
),
m AS (
  SELECT to_timestamp((epoch_us(block_time) - (((epoch_us(block_time) - 1634680800000000) % 604800000000) + 604800000000) % 604800000000 + 604800000000) / 1000000) AS week_end,
         CASE WHEN blockchain = 'ethereum' AND from_hex('6885f638c0b9ac4eacd16433c53b69ae7feefe6a') IN (token_bought_address, token_sold_address) THEN 'ethereum'
              WHEN blockchain = 'base' AND from_hex('8f87c43f85a9d1c31b3ee8eceb534209092302eb') IN (token_bought_address, token_sold_address) THEN 'base' END AS chain,
         coalesce(amount_usd, 0) AS usd
  FROM dex_trades WHERE block_time >= TIMESTAMPTZ '2021-10-19 22:00:00+00' AND block_time < TIMESTAMPTZ '2026-01-16 12:00:00+00'
),
w AS (
  SELECT s.week_end,
         count(*) FILTER (WHERE m.chain = 'ethereum') AS ec, coalesce(sum(m.usd) FILTER (WHERE m.chain = 'ethereum'), 0) AS ev,
         count(*) FILTER (WHERE m.chain = 'base') AS bc, coalesce(sum(m.usd) FILTER (WHERE m.chain = 'base'), 0) AS bv
  FROM spine s LEFT JOIN m ON m.week_end = s.week_end GROUP BY s.week_end
)
SELECT week_end, ec AS eth_trade_count, round(ev, 2) AS eth_volume_usd, bc AS base_trade_count, round(bv, 2) AS base_volume_usd,
       ec + bc AS total_trade_count, round(ev + bv, 2) AS total_volume_usd,
       round((SELECT sum(y.ev + y.bv) FROM w y WHERE y.week_end <= w.week_end), 2) AS cumulative_volume_usd
FROM w ORDER BY week_end

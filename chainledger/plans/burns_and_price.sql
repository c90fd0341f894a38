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
), burns AS (
  SELECT to_timestamp((epoch_us(evt_block_time) - (((epoch_us(evt_block_time) - 1634680800000000) % 604800000000) + 604800000000) % 604800000000 + 604800000000) / 1000000) AS week_end, sum(value) AS units, count(*) AS burn_count
  FROM token_transfers
  WHERE blockchain = 'ethereum' AND contract_address = from_hex('6885f638c0b9ac4eacd16433c53b69ae7feefe6a') AND "to" = from_hex('000000000000000000000000000000000000dead')
    AND evt_block_time >= TIMESTAMPTZ '2021-10-19 22:00:00+00' AND evt_block_time < TIMESTAMPTZ '2026-01-16 12:00:00+00'
  GROUP BY 1
),
joined AS (
  SELECT s.week_end, s.token_price, s.eth_to_token, coalesce(CAST(b.units AS DOUBLE) / 1e18, 0) AS w
  FROM spine s LEFT JOIN burns b ON b.week_end = s.week_end
)
SELECT a.week_end, a.token_price, a.eth_to_token, round(a.w, 4) AS weekly_token_burnt,
       round((SELECT sum(b.w) FROM joined b WHERE b.week_end <= a.week_end), 4) AS cumulative_token_burnt
FROM joined a ORDER BY a.week_end

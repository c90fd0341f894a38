WITH burns AS (
  SELECT to_timestamp((epoch_us(evt_block_time) - (((epoch_us(evt_block_time) - 1634680800000000) % 604800000000) + 604800000000) % 604800000000 + 604800000000) / 1000000) AS week_end, sum(value) AS units, count(*) AS burn_count
  FROM token_transfers
  WHERE blockchain = 'ethereum' AND contract_address = from_hex('6885f638c0b9ac4eacd16433c53b69ae7feefe6a') AND "to" = from_hex('000000000000000000000000000000000000dead')
    AND evt_block_time >= TIMESTAMPTZ '2021-10-19 22:00:00+00' AND evt_block_time < TIMESTAMPTZ '2026-01-16 12:00:00+00'
  GROUP BY 1
)
SELECT week_end, CAST(units AS DOUBLE) / 1e18 AS token_burnt, burn_count FROM burns ORDER BY week_end

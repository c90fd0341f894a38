WITH usdc_pay AS (
  SELECT * FROM token_transfers
  WHERE blockchain = 'ethereum' AND contract_address = from_hex('3dfa56fc11696da92221e9faa99867affd0802cf') AND "from" = from_hex('a4081c1d3144c7d97674c38ce44405ee7277bc97') AND "to" = from_hex('ffa8d53be4269164ee0cf8069991ea8377cc35bf')
),
usdc_min AS (
  SELECT to_timestamp((epoch_us(u.evt_block_time) - (((epoch_us(u.evt_block_time) - 1634680800000000) % 604800000000) + 604800000000) % 604800000000 + 604800000000) / 1000000) AS week_end, u.value, max(p.price) AS eth_price
  FROM usdc_pay u JOIN prices p ON p.contract_address = from_hex('eeeeeeeeeeeeeeeeeeeeeeeeeeeeeeeeeeeeeeee') AND p.price IS NOT NULL
       AND p.minute = date_trunc('minute', u.evt_block_time)
  WHERE u.evt_block_time >= TIMESTAMPTZ '2021-10-19 22:00:00+00' AND u.evt_block_time < TIMESTAMPTZ '2026-01-16 12:00:00+00'
  GROUP BY 1, 2
)
SELECT week_end, CAST(value AS DOUBLE) / 1e6 AS usdc_amount, eth_price, CAST(value AS DOUBLE) / 1e6 / eth_price AS native_amount,
       1::BIGINT AS quantity
FROM usdc_min ORDER BY week_end, usdc_amount

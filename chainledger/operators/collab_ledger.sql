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
),
collab AS (
  SELECT 'royalty' AS rule, to_timestamp((epoch_us(block_time) - (((epoch_us(block_time) - 1634680800000000) % 604800000000) + 604800000000) % 604800000000 + 604800000000) / 1000000) AS week_end, block_time, royalty_fee_amount AS revenue, number_of_items AS quantity
  FROM nft_trades WHERE nft_contract_address IN (from_hex('51aad6fa91041a44e48dfaf97df03070af1e1e4a'), from_hex('d7acc659e3ebc323fef9eb5234b5ec57947cb168'), from_hex('2c669c840fab524a0e4159dd65a2f71b88f6f810'))
    AND royalty_fee_receive_address = from_hex('ffa8d53be4269164ee0cf8069991ea8377cc35bf') AND block_time >= TIMESTAMPTZ '2021-10-19 22:00:00+00' AND block_time < TIMESTAMPTZ '2026-01-16 12:00:00+00'
  UNION ALL
  SELECT 'shared_sale', to_timestamp((epoch_us(block_time) - (((epoch_us(block_time) - 1634680800000000) % 604800000000) + 604800000000) % 604800000000 + 604800000000) / 1000000), block_time, amount_original * 0.85 / 2, number_of_items
  FROM nft_trades WHERE nft_contract_address = from_hex('a4ed0a92320bdf259b17023e9fdfa868e37b6cbd') AND token_id = from_hex('0000000000000000000000000000000000000000000000000000000000000003')
    AND tx_from = from_hex('62abb1b1d78cab725e91935e4ff65d247b6eac03') AND block_time >= TIMESTAMPTZ '2021-10-19 22:00:00+00' AND block_time < TIMESTAMPTZ '2026-01-16 12:00:00+00'
  UNION ALL
  SELECT 'payment', to_timestamp((epoch_us(block_time) - (((epoch_us(block_time) - 1634680800000000) % 604800000000) + 604800000000) % 604800000000 + 604800000000) / 1000000), block_time, CAST(value AS DOUBLE) / 1e18, 1
  FROM traces WHERE blockchain = 'ethereum' AND "from" = from_hex('fa72d0c34ac7311a5a021ed660600c942886011c') AND "to" = from_hex('ffa8d53be4269164ee0cf8069991ea8377cc35bf') AND value > 0
    AND block_time >= TIMESTAMPTZ '2021-10-19 22:00:00+00' AND block_time < TIMESTAMPTZ '2026-01-16 12:00:00+00'
  UNION ALL
  SELECT 'stablecoin', week_end, NULL::TIMESTAMPTZ, CAST(value AS DOUBLE) / 1e6 / eth_price, 1 FROM usdc_min
)
SELECT * FROM collab

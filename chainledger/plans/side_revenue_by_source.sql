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
), calls AS (
  SELECT call_block_time, call_tx_hash, to_timestamp((epoch_us(call_block_time) - (((epoch_us(call_block_time) - 1634680800000000) % 604800000000) + 604800000000) % 604800000000 + 604800000000) / 1000000) AS week_end,
         TRY_CAST(json_extract_string(TRY_CAST(permit_ AS JSON), '$.minimumPrice') AS DOUBLE) AS p
  FROM redeem_calls
  WHERE contract_address = from_hex('772e864cbb33fb30acdced413107bda9d07f3465') AND call_success AND call_block_time >= TIMESTAMPTZ '2021-10-19 22:00:00+00' AND call_block_time < TIMESTAMPTZ '2026-01-16 12:00:00+00'
), roy AS (
  SELECT *, to_timestamp((epoch_us(block_time) - (((epoch_us(block_time) - 1634680800000000) % 604800000000) + 604800000000) % 604800000000 + 604800000000) / 1000000) AS week_end FROM nft_trades
  WHERE royalty_fee_receive_address = from_hex('ffa8d53be4269164ee0cf8069991ea8377cc35bf') AND currency_symbol IN ('ETH', 'WETH') AND block_time >= TIMESTAMPTZ '2021-10-19 22:00:00+00' AND block_time < TIMESTAMPTZ '2026-01-16 12:00:00+00'
), pay AS (
  SELECT block_time, to_timestamp((epoch_us(block_time) - (((epoch_us(block_time) - 1634680800000000) % 604800000000) + 604800000000) % 604800000000 + 604800000000) / 1000000) AS week_end, CAST(value AS DECIMAL(38,0)) AS v
  FROM transactions
  WHERE "to" = from_hex('8c238428c757a23c1c5a8c705d3d0bb198024be1') AND success AND value <> 0 AND block_time >= TIMESTAMPTZ '2021-10-19 22:00:00+00' AND block_time < TIMESTAMPTZ '2026-01-16 12:00:00+00'
),
pay2 AS (
  SELECT block_time, week_end,
         round(v / 1000000000000000000::DECIMAL(38,0), 2) AS revenue,
         CAST(round(round(v / 1000000000000000000::DECIMAL(38,0), 4) / 0.03, 0) AS BIGINT) AS quantity
  FROM pay
), fees AS (
  SELECT *, to_timestamp((epoch_us(block_time) - (((epoch_us(block_time) - 1634680800000000) % 604800000000) + 604800000000) % 604800000000 + 604800000000) / 1000000) AS week_end FROM nft_fees
  WHERE nft_contract_address = from_hex('8c238428c757a23c1c5a8c705d3d0bb198024be1') AND royalty_fee_receive_address = from_hex('ffa8d53be4269164ee0cf8069991ea8377cc35bf')
    AND royalty_fee_currency_symbol IN ('ETH', 'WETH') AND block_time >= TIMESTAMPTZ '2021-10-19 22:00:00+00' AND block_time < TIMESTAMPTZ '2026-01-16 12:00:00+00'
    AND tx_from <> from_hex('9a6e8ef6142c58c636faab8aab351c34ff49c536') AND tx_to <> from_hex('9a6e8ef6142c58c636faab8aab351c34ff49c536')
), usdc_pay AS (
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
),
src AS (
  SELECT week_end, 'Pipe Primary' AS source, sum(p) / 1e18 AS revenue, count(call_tx_hash) AS quantity FROM calls GROUP BY 1
  UNION ALL SELECT week_end, 'Pipe Secondary', sum(royalty_fee_amount), sum(number_of_items) FROM roy GROUP BY 1
  UNION ALL SELECT week_end, 'Access Pass Primary', CAST(sum(revenue) AS DOUBLE), sum(quantity) FROM pay2 GROUP BY 1
  UNION ALL SELECT week_end, 'Access Pass Secondary', sum(royalty_fee_amount), sum(number_of_items) FROM fees GROUP BY 1
)
SELECT s.week_end, s.source, round(s.revenue, 4) AS revenue, s.quantity
FROM src s WHERE s.revenue > 0 AND s.week_end IN (SELECT week_end FROM spine)
UNION ALL
SELECT c.week_end, 'Collaborations', round(sum(c.revenue), 4), sum(c.quantity)
FROM collab c WHERE c.week_end IN (SELECT week_end FROM spine) GROUP BY c.week_end
ORDER BY 1, 2

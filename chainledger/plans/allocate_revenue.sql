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
), bo AS (
  SELECT * FROM logs WHERE topic0 = from_hex('b2dcfaeb6b0ef5ac6736010e6eac698d5a8626584864655ffec942907772bdc2') AND substr(hex(topic3), 25, 40) IN ('3564B917BDA30B290F40E67CAD79D8372D7D007E', 'C1BA706E593B7BC01F410DF9D49912D1BBA7B1DC', 'BA9AB776624F3E169019B9CA398A506D9CBF556C')
),
decoded AS (
  SELECT l.block_time, l.block_number, l.tx_hash, l.log_index,
         unhex(substr(hex(l.topic1), 25, 40)) AS seller, unhex(substr(hex(l.topic3), 25, 40)) AS nft_contract_address,
         unhex(substr(hex(l.data), 1, 64)) AS token_id, t."from" AS buyer, 1::BIGINT AS number_of_items,
         CAST(t.value AS DOUBLE) / 1e18 AS amount_original, 'ETH' AS currency_symbol, from_hex('eeeeeeeeeeeeeeeeeeeeeeeeeeeeeeeeeeeeeeee') AS currency_contract
  FROM bo l JOIN transactions t ON t.hash = l.tx_hash AND t.block_number = l.block_number
),
recon AS (
  SELECT 'curated' AS source, block_time, block_number, tx_hash, nft_contract_address, token_id, buyer, seller,
         number_of_items, amount_original, currency_symbol
  FROM nft_trades
  WHERE nft_contract_address IN (from_hex('3564b917bda30b290f40e67cad79d8372d7d007e'), from_hex('c1ba706e593b7bc01f410df9d49912d1bba7b1dc'), from_hex('ba9ab776624f3e169019b9ca398a506d9cbf556c')) AND tx_hash NOT IN (SELECT tx_hash FROM bo)
  UNION ALL
  SELECT 'recovered', block_time, block_number, tx_hash, nft_contract_address, token_id, buyer, seller,
         number_of_items, amount_original, currency_symbol
  FROM decoded
),
all_sales AS (
  SELECT * FROM recon
  UNION ALL
  SELECT 'curated', block_time, block_number, tx_hash, nft_contract_address, token_id, buyer, seller,
         number_of_items, amount_original, currency_symbol
  FROM nft_trades WHERE nft_contract_address IN (from_hex('3564b917bda30b290f40e67cad79d8372d7d007e'), from_hex('c1ba706e593b7bc01f410df9d49912d1bba7b1dc'), from_hex('ba9ab776624f3e169019b9ca398a506d9cbf556c'), from_hex('6fa3d695d02a83ebd6b6c0f854ba65565a0438be'), from_hex('07a3c0031361fda19f53f720fdea31c50ae3cbbc'), from_hex('13dbd4c74ab626d445002fead242d003173cf8a7'), from_hex('e3d40b78d3e1a405d60342e1013381e21c81821a'), from_hex('1c93682cb84bb60dd70546eb1f6201f7808967d5')) AND nft_contract_address NOT IN (from_hex('3564b917bda30b290f40e67cad79d8372d7d007e'), from_hex('c1ba706e593b7bc01f410df9d49912d1bba7b1dc'), from_hex('ba9ab776624f3e169019b9ca398a506d9cbf556c'))
),
art AS (
  SELECT block_time, to_timestamp((epoch_us(block_time) - (((epoch_us(block_time) - 1634680800000000) % 604800000000) + 604800000000) % 604800000000 + 604800000000) / 1000000) AS week_end, tx_hash, nft_contract_address, token_id, period, seller, source,
         CASE WHEN seller IN (from_hex('2f7ecda33c1786c018018400a32b7427eeda4625'), from_hex('fcf6f764777691592b6944f80a343e2b5aea4a1b')) THEN 'primary' ELSE 'secondary' END AS sale_type,
         amount_original AS gross,
         amount_original * CASE WHEN seller IN (from_hex('2f7ecda33c1786c018018400a32b7427eeda4625'), from_hex('fcf6f764777691592b6944f80a343e2b5aea4a1b')) THEN 0.85 ELSE 0.10 END AS revenue,
         number_of_items AS quantity
  FROM (SELECT *, CASE WHEN nft_contract_address = from_hex('3564b917bda30b290f40e67cad79d8372d7d007e') AND (CASE WHEN substr(hex(token_id), 1, 48) = repeat('0', 48) THEN ('0x' || substr(hex(token_id), 49, 16))::UBIGINT END) IN (41000, 41007, 41014, 41021, 41028, 41035, 41042, 41049, 41056, 41063, 41070, 41077, 41084, 41091, 41098, 41105, 41112, 41119, 41126, 41133, 41140, 41147, 41154, 41161, 41168, 41175, 41182, 41189, 41196, 41203, 41210, 41217, 41224, 41231, 41238, 41245, 41252, 41259, 41266, 41273, 41280, 41287, 41294, 41301, 41308, 41315, 41322, 41329, 41336, 41343, 41350, 41357) THEN 1 WHEN nft_contract_address = from_hex('c1ba706e593b7bc01f410df9d49912d1bba7b1dc') THEN 2 WHEN nft_contract_address = from_hex('ba9ab776624f3e169019b9ca398a506d9cbf556c') THEN 3 WHEN nft_contract_address = from_hex('6fa3d695d02a83ebd6b6c0f854ba65565a0438be') THEN 4 WHEN nft_contract_address = from_hex('07a3c0031361fda19f53f720fdea31c50ae3cbbc') THEN 5 WHEN nft_contract_address = from_hex('13dbd4c74ab626d445002fead242d003173cf8a7') AND (CASE WHEN substr(hex(token_id), 1, 48) = repeat('0', 48) THEN ('0x' || substr(hex(token_id), 49, 16))::UBIGINT END) BETWEEN 1 AND 13 THEN 6 WHEN nft_contract_address = from_hex('13dbd4c74ab626d445002fead242d003173cf8a7') AND (CASE WHEN substr(hex(token_id), 1, 48) = repeat('0', 48) THEN ('0x' || substr(hex(token_id), 49, 16))::UBIGINT END) BETWEEN 14 AND 26 THEN 7 WHEN nft_contract_address = from_hex('13dbd4c74ab626d445002fead242d003173cf8a7') AND (CASE WHEN substr(hex(token_id), 1, 48) = repeat('0', 48) THEN ('0x' || substr(hex(token_id), 49, 16))::UBIGINT END) BETWEEN 27 AND 39 THEN 8 WHEN nft_contract_address = from_hex('13dbd4c74ab626d445002fead242d003173cf8a7') AND (CASE WHEN substr(hex(token_id), 1, 48) = repeat('0', 48) THEN ('0x' || substr(hex(token_id), 49, 16))::UBIGINT END) BETWEEN 40 AND 52 THEN 9 WHEN nft_contract_address = from_hex('e3d40b78d3e1a405d60342e1013381e21c81821a') AND (CASE WHEN substr(hex(token_id), 1, 48) = repeat('0', 48) THEN ('0x' || substr(hex(token_id), 49, 16))::UBIGINT END) BETWEEN 1 AND 13 THEN 10 WHEN nft_contract_address = from_hex('e3d40b78d3e1a405d60342e1013381e21c81821a') AND (CASE WHEN substr(hex(token_id), 1, 48) = repeat('0', 48) THEN ('0x' || substr(hex(token_id), 49, 16))::UBIGINT END) BETWEEN 14 AND 26 THEN 11 WHEN nft_contract_address = from_hex('e3d40b78d3e1a405d60342e1013381e21c81821a') AND (CASE WHEN substr(hex(token_id), 1, 48) = repeat('0', 48) THEN ('0x' || substr(hex(token_id), 49, 16))::UBIGINT END) BETWEEN 27 AND 39 THEN 12 WHEN nft_contract_address = from_hex('e3d40b78d3e1a405d60342e1013381e21c81821a') AND (CASE WHEN substr(hex(token_id), 1, 48) = repeat('0', 48) THEN ('0x' || substr(hex(token_id), 49, 16))::UBIGINT END) BETWEEN 40 AND 52 THEN 13 WHEN nft_contract_address = from_hex('1c93682cb84bb60dd70546eb1f6201f7808967d5') AND (CASE WHEN substr(hex(token_id), 1, 48) = repeat('0', 48) THEN ('0x' || substr(hex(token_id), 49, 16))::UBIGINT END) BETWEEN 1 AND 13 THEN 14 END AS period FROM all_sales)
  WHERE period IS NOT NULL AND block_time >= TIMESTAMPTZ '2021-10-19 22:00:00+00' AND block_time < TIMESTAMPTZ '2026-01-16 12:00:00+00'
),
war AS (
  SELECT a.week_end, a.period,
         count(*) FILTER (WHERE sale_type = 'primary') AS primary_sales,
         count(*) FILTER (WHERE sale_type = 'secondary') AS secondary_sales,
         coalesce(sum(revenue) FILTER (WHERE sale_type = 'primary'), 0) AS pr,
         coalesce(sum(revenue) FILTER (WHERE sale_type = 'secondary'), 0) AS sr,
         coalesce(sum(quantity) FILTER (WHERE sale_type = 'primary'), 0) AS primary_quantity,
         coalesce(sum(quantity) FILTER (WHERE sale_type = 'secondary'), 0) AS secondary_quantity,
         list_sort(list(tx_hash)) AS tx_hashes
  FROM art a JOIN spine s ON s.week_end = a.week_end
  GROUP BY 1, 2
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
burns AS (
  SELECT to_timestamp((epoch_us(evt_block_time) - (((epoch_us(evt_block_time) - 1634680800000000) % 604800000000) + 604800000000) % 604800000000 + 604800000000) / 1000000) AS week_end, CAST(sum(value) AS DOUBLE) / 1e18 AS b
  FROM token_transfers
  WHERE blockchain = 'ethereum' AND contract_address = from_hex('6885f638c0b9ac4eacd16433c53b69ae7feefe6a') AND "to" = from_hex('000000000000000000000000000000000000dead') AND evt_block_time >= TIMESTAMPTZ '2021-10-19 22:00:00+00' AND evt_block_time < TIMESTAMPTZ '2026-01-16 12:00:00+00'
  GROUP BY 1
),
w AS (
  SELECT s.week_end, s.week_start, s.week_number,
    coalesce((SELECT round(sum(round(pr + sr, 4)), 4) FROM war WHERE war.week_end = s.week_end), 0) AS art,
    coalesce((SELECT round(sum(round(pr + sr, 4)), 4) FROM war WHERE war.week_end = s.week_end AND period IN (1, 2)), 0) AS art12,
    coalesce((SELECT round(sum(p) / 1e18, 4) FROM calls WHERE calls.week_end = s.week_end), 0)
      + coalesce((SELECT round(sum(royalty_fee_amount), 4) FROM roy WHERE roy.week_end = s.week_end), 0) AS pipe,
    coalesce((SELECT round(CAST(sum(revenue) AS DOUBLE), 4) FROM pay2 WHERE pay2.week_end = s.week_end), 0)
      + coalesce((SELECT round(sum(royalty_fee_amount), 4) FROM fees WHERE fees.week_end = s.week_end), 0) AS pass,
    coalesce((SELECT round(sum(revenue), 4) FROM collab WHERE collab.week_end = s.week_end), 0) AS collab,
    coalesce((SELECT round(b, 4) FROM burns WHERE burns.week_end = s.week_end), 0) AS token_burnt
  FROM spine s
),
w2 AS (
  SELECT *, CAST(round(art + pipe + pass + collab, 4) AS DECIMAL(18,4)) AS total,
         CAST(art12 AS DECIMAL(18,4)) + CAST(pipe AS DECIMAL(18,4)) + CAST(pass AS DECIMAL(18,4))
           + CAST(collab AS DECIMAL(18,4)) AS e
  FROM w
),
w3 AS (
  SELECT week_end, week_start, week_number, art AS art_revenue, round(pipe, 4) AS pipe_revenue, round(pass, 4) AS pass_revenue,
         collab AS collab_revenue, CAST(total AS DOUBLE) AS total_revenue,
         round(CASE WHEN week_start >= TIMESTAMPTZ '2023-05-30 22:00:00+00' THEN 0.5 * total
                    WHEN week_start >= TIMESTAMPTZ '2022-11-01 22:00:00+00' THEN 0.5 * total
                    WHEN week_start >= TIMESTAMPTZ '2022-04-19 22:00:00+00' THEN e ELSE 0 END, 4)::DOUBLE AS treasury_allocation,
         round(CASE WHEN week_start >= TIMESTAMPTZ '2023-05-30 22:00:00+00' THEN 0.5 * total
                    WHEN week_start >= TIMESTAMPTZ '2022-11-01 22:00:00+00' THEN 0.25 * e ELSE 0 END, 4)::DOUBLE AS active_rewards,
         round(CASE WHEN week_start >= TIMESTAMPTZ '2023-05-30 22:00:00+00' THEN 0
                    WHEN week_start >= TIMESTAMPTZ '2022-11-01 22:00:00+00' THEN 0.25 * e ELSE 0 END, 4)::DOUBLE AS retroactive_rewards,
         token_burnt
  FROM w2
),
wtr AS (
  SELECT a.week_end, a.week_number, a.art_revenue, a.pipe_revenue, a.pass_revenue, a.collab_revenue, a.total_revenue,
         a.treasury_allocation, a.active_rewards, a.retroactive_rewards, a.token_burnt,
         round((SELECT sum(total_revenue) FROM w3 b WHERE b.week_end <= a.week_end), 4) AS cumulative_revenue,
         round((SELECT sum(active_rewards) FROM w3 b WHERE b.week_end <= a.week_end), 4) AS cumulative_active_rewards,
         round((SELECT sum(retroactive_rewards) FROM w3 b WHERE b.week_end <= a.week_end), 4) AS cumulative_retroactive_rewards,
         round((SELECT sum(token_burnt) FROM w3 b WHERE b.week_end <= a.week_end), 4) AS cumulative_token_burnt
  FROM w3 a
)
SELECT week_end, week_start, treasury_allocation, active_rewards, retroactive_rewards FROM w3 ORDER BY week_end

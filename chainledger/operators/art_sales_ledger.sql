WITH bo AS (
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
)
SELECT * FROM art

SELECT tx_hash, block_time, nft_contract_address, token_id, period FROM (
  SELECT *, CASE WHEN nft_contract_address = from_hex('3564b917bda30b290f40e67cad79d8372d7d007e') AND (CASE WHEN substr(hex(token_id), 1, 48) = repeat('0', 48) THEN ('0x' || substr(hex(token_id), 49, 16))::UBIGINT END) IN (41000, 41007, 41014, 41021, 41028, 41035, 41042, 41049, 41056, 41063, 41070, 41077, 41084, 41091, 41098, 41105, 41112, 41119, 41126, 41133, 41140, 41147, 41154, 41161, 41168, 41175, 41182, 41189, 41196, 41203, 41210, 41217, 41224, 41231, 41238, 41245, 41252, 41259, 41266, 41273, 41280, 41287, 41294, 41301, 41308, 41315, 41322, 41329, 41336, 41343, 41350, 41357) THEN 1 WHEN nft_contract_address = from_hex('c1ba706e593b7bc01f410df9d49912d1bba7b1dc') THEN 2 WHEN nft_contract_address = from_hex('ba9ab776624f3e169019b9ca398a506d9cbf556c') THEN 3 WHEN nft_contract_address = from_hex('6fa3d695d02a83ebd6b6c0f854ba65565a0438be') THEN 4 WHEN nft_contract_address = from_hex('07a3c0031361fda19f53f720fdea31c50ae3cbbc') THEN 5 WHEN nft_contract_address = from_hex('13dbd4c74ab626d445002fead242d003173cf8a7') AND (CASE WHEN substr(hex(token_id), 1, 48) = repeat('0', 48) THEN ('0x' || substr(hex(token_id), 49, 16))::UBIGINT END) BETWEEN 1 AND 13 THEN 6 WHEN nft_contract_address = from_hex('13dbd4c74ab626d445002fead242d003173cf8a7') AND (CASE WHEN substr(hex(token_id), 1, 48) = repeat('0', 48) THEN ('0x' || substr(hex(token_id), 49, 16))::UBIGINT END) BETWEEN 14 AND 26 THEN 7 WHEN nft_contract_address = from_hex('13dbd4c74ab626d445002fead242d003173cf8a7') AND (CASE WHEN substr(hex(token_id), 1, 48) = repeat('0', 48) THEN ('0x' || substr(hex(token_id), 49, 16))::UBIGINT END) BETWEEN 27 AND 39 THEN 8 WHEN nft_contract_address = from_hex('13dbd4c74ab626d445002fead242d003173cf8a7') AND (CASE WHEN substr(hex(token_id), 1, 48) = repeat('0', 48) THEN ('0x' || substr(hex(token_id), 49, 16))::UBIGINT END) BETWEEN 40 AND 52 THEN 9 WHEN nft_contract_address = from_hex('e3d40b78d3e1a405d60342e1013381e21c81821a') AND (CASE WHEN substr(hex(token_id), 1, 48) = repeat('0', 48) THEN ('0x' || substr(hex(token_id), 49, 16))::UBIGINT END) BETWEEN 1 AND 13 THEN 10 WHEN nft_contract_address = from_hex('e3d40b78d3e1a405d60342e1013381e21c81821a') AND (CASE WHEN substr(hex(token_id), 1, 48) = repeat('0', 48) THEN ('0x' || substr(hex(token_id), 49, 16))::UBIGINT END) BETWEEN 14 AND 26 THEN 11 WHEN nft_contract_address = from_hex('e3d40b78d3e1a405d60342e1013381e21c81821a') AND (CASE WHEN substr(hex(token_id), 1, 48) = repeat('0', 48) THEN ('0x' || substr(hex(token_id), 49, 16))::UBIGINT END) BETWEEN 27 AND 39 THEN 12 WHEN nft_contract_address = from_hex('e3d40b78d3e1a405d60342e1013381e21c81821a') AND (CASE WHEN substr(hex(token_id), 1, 48) = repeat('0', 48) THEN ('0x' || substr(hex(token_id), 49, 16))::UBIGINT END) BETWEEN 40 AND 52 THEN 13 WHEN nft_contract_address = from_hex('1c93682cb84bb60dd70546eb1f6201f7808967d5') AND (CASE WHEN substr(hex(token_id), 1, 48) = repeat('0', 48) THEN ('0x' || substr(hex(token_id), 49, 16))::UBIGINT END) BETWEEN 1 AND 13 THEN 14 END AS period FROM nft_trades
) WHERE period IS NOT NULL

SELECT tx_hash, block_time, nft_contract_address, token_id, seller,
       CASE WHEN seller IN (from_hex('2f7ecda33c1786c018018400a32b7427eeda4625'), from_hex('fcf6f764777691592b6944f80a343e2b5aea4a1b')) THEN 'primary' ELSE 'secondary' END AS sale_type,
       amount_original AS gross,
       amount_original * CASE WHEN seller IN (from_hex('2f7ecda33c1786c018018400a32b7427eeda4625'), from_hex('fcf6f764777691592b6944f80a343e2b5aea4a1b')) THEN 0.85 ELSE 0.10 END AS revenue
FROM nft_trades WHERE nft_contract_address IN (from_hex('3564b917bda30b290f40e67cad79d8372d7d007e'), from_hex('c1ba706e593b7bc01f410df9d49912d1bba7b1dc'), from_hex('ba9ab776624f3e169019b9ca398a506d9cbf556c'), from_hex('6fa3d695d02a83ebd6b6c0f854ba65565a0438be'), from_hex('07a3c0031361fda19f53f720fdea31c50ae3cbbc'), from_hex('13dbd4c74ab626d445002fead242d003173cf8a7'), from_hex('e3d40b78d3e1a405d60342e1013381e21c81821a'), from_hex('1c93682cb84bb60dd70546eb1f6201f7808967d5'))

WITH fees AS (
  SELECT *, to_timestamp((epoch_us(block_time) - (((epoch_us(block_time) - 1634680800000000) % 604800000000) + 604800000000) % 604800000000 + 604800000000) / 1000000) AS week_end FROM nft_fees
  WHERE nft_contract_address = from_hex('8c238428c757a23c1c5a8c705d3d0bb198024be1') AND royalty_fee_receive_address = from_hex('ffa8d53be4269164ee0cf8069991ea8377cc35bf')
    AND royalty_fee_currency_symbol IN ('ETH', 'WETH') AND block_time >= TIMESTAMPTZ '2021-10-19 22:00:00+00' AND block_time < TIMESTAMPTZ '2026-01-16 12:00:00+00'
    AND tx_from <> from_hex('9a6e8ef6142c58c636faab8aab351c34ff49c536') AND tx_to <> from_hex('9a6e8ef6142c58c636faab8aab351c34ff49c536')
)
SELECT week_end, sum(royalty_fee_amount) AS royalties, sum(number_of_items) AS items FROM fees GROUP BY 1 ORDER BY 1

WITH roy AS (
  SELECT *, to_timestamp((epoch_us(block_time) - (((epoch_us(block_time) - 1634680800000000) % 604800000000) + 604800000000) % 604800000000 + 604800000000) / 1000000) AS week_end FROM nft_trades
  WHERE royalty_fee_receive_address = from_hex('ffa8d53be4269164ee0cf8069991ea8377cc35bf') AND currency_symbol IN ('ETH', 'WETH') AND block_time >= TIMESTAMPTZ '2021-10-19 22:00:00+00' AND block_time < TIMESTAMPTZ '2026-01-16 12:00:00+00'
)
SELECT week_end, sum(amount_original) AS sales, sum(royalty_fee_amount) AS royalties, sum(number_of_items) AS items
FROM roy GROUP BY 1 ORDER BY 1

WITH bo AS (
  SELECT * FROM logs WHERE topic0 = from_hex('b2dcfaeb6b0ef5ac6736010e6eac698d5a8626584864655ffec942907772bdc2') AND substr(hex(topic3), 25, 40) IN ('3564B917BDA30B290F40E67CAD79D8372D7D007E', 'C1BA706E593B7BC01F410DF9D49912D1BBA7B1DC', 'BA9AB776624F3E169019B9CA398A506D9CBF556C')
),
decoded AS (
  SELECT l.block_time, l.block_number, l.tx_hash, l.log_index,
         unhex(substr(hex(l.topic1), 25, 40)) AS seller, unhex(substr(hex(l.topic3), 25, 40)) AS nft_contract_address,
         unhex(substr(hex(l.data), 1, 64)) AS token_id, t."from" AS buyer, 1::BIGINT AS number_of_items,
         CAST(t.value AS DOUBLE) / 1e18 AS amount_original, 'ETH' AS currency_symbol, from_hex('eeeeeeeeeeeeeeeeeeeeeeeeeeeeeeeeeeeeeeee') AS currency_contract
  FROM bo l JOIN transactions t ON t.hash = l.tx_hash AND t.block_number = l.block_number
)
SELECT * FROM decoded

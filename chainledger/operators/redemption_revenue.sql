WITH calls AS (
  SELECT call_block_time, call_tx_hash, to_timestamp((epoch_us(call_block_time) - (((epoch_us(call_block_time) - 1634680800000000) % 604800000000) + 604800000000) % 604800000000 + 604800000000) / 1000000) AS week_end,
         TRY_CAST(json_extract_string(TRY_CAST(permit_ AS JSON), '$.minimumPrice') AS DOUBLE) AS p
  FROM redeem_calls
  WHERE contract_address = from_hex('772e864cbb33fb30acdced413107bda9d07f3465') AND call_success AND call_block_time >= TIMESTAMPTZ '2021-10-19 22:00:00+00' AND call_block_time < TIMESTAMPTZ '2026-01-16 12:00:00+00'
)
SELECT week_end, sum(p) / 1e18 AS revenue, count(call_tx_hash) AS quantity FROM calls GROUP BY 1 ORDER BY 1

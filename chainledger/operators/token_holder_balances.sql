WITH t AS (
  SELECT * FROM token_transfers
  WHERE ((blockchain = 'ethereum' AND contract_address = from_hex('6885f638c0b9ac4eacd16433c53b69ae7feefe6a')) OR (blockchain = 'base' AND contract_address = from_hex('8f87c43f85a9d1c31b3ee8eceb534209092302eb')))
    AND evt_block_time < TIMESTAMPTZ '2026-01-16 12:00:00+00'
),
legs AS (
  SELECT blockchain, "from" AS wallet, -value AS amount, evt_block_time FROM t
  UNION ALL SELECT blockchain, "to", value, evt_block_time FROM t
)
SELECT blockchain, wallet, CAST(sum(amount) AS DECIMAL(38,0)) / 1e18 AS balance, count(*) AS transfers, max(evt_block_time) AS last_active
FROM legs GROUP BY 1, 2 HAVING sum(amount) <> 0

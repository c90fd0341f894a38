SELECT minute, blockchain, contract_address, price
FROM prices
WHERE symbol = 'TKN' AND price IS NOT NULL
  AND minute > TIMESTAMPTZ '2026-01-15 12:00:00+00' AND minute <= TIMESTAMPTZ '2026-01-16 12:00:00+00'
ORDER BY minute DESC, price DESC, blockchain ASC
LIMIT 1

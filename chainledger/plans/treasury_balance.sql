WITH bspine_p AS (
  SELECT minute,
         max(CASE WHEN contract_address = from_hex('eeeeeeeeeeeeeeeeeeeeeeeeeeeeeeeeeeeeeeee') THEN price END) AS eth_price,
         min(CASE WHEN contract_address = from_hex('6885f638c0b9ac4eacd16433c53b69ae7feefe6a') THEN price END) AS token_price,
         bool_or(contract_address = from_hex('eeeeeeeeeeeeeeeeeeeeeeeeeeeeeeeeeeeeeeee')) AS has_n,
         bool_or(contract_address = from_hex('6885f638c0b9ac4eacd16433c53b69ae7feefe6a')) AS has_t
  FROM prices
  WHERE contract_address IN (from_hex('eeeeeeeeeeeeeeeeeeeeeeeeeeeeeeeeeeeeeeee'))
    AND minute >= TIMESTAMPTZ '2021-10-12 22:00:00+00' AND minute <= TIMESTAMPTZ '2026-01-16 12:00:00+00'
    AND (epoch_us(minute) - 1634680800000000) % 604800000000 = 0
  GROUP BY minute
),
bspine AS (
  SELECT minute AS week_end, minute - INTERVAL 168 HOUR AS week_start,
         row_number() OVER (ORDER BY minute) AS week_number,
         eth_price, NULL::DOUBLE AS token_price,
         CASE WHEN token_price <> 0 THEN eth_price / token_price END AS eth_to_token
  FROM bspine_p WHERE has_n
),
native AS (
  SELECT block_time AS t, 'eth' AS asset,
         (CASE WHEN "to" IN (from_hex('ffa8d53be4269164ee0cf8069991ea8377cc35bf'), from_hex('d714e16e35b9ddf33f1d6e3ee78aba78cc9fc1ea'), from_hex('2c5818c440c26038b565fcd8c983a767c82bd81d')) THEN value ELSE 0 END) - (CASE WHEN "from" IN (from_hex('ffa8d53be4269164ee0cf8069991ea8377cc35bf'), from_hex('d714e16e35b9ddf33f1d6e3ee78aba78cc9fc1ea'), from_hex('2c5818c440c26038b565fcd8c983a767c82bd81d')) THEN value ELSE 0 END) AS net
  FROM traces
  WHERE success AND value > 0 AND (call_type IS NULL OR call_type NOT IN ('delegatecall', 'staticcall'))
    AND blockchain = 'ethereum' AND block_time >= TIMESTAMPTZ '2021-10-05 22:00:00+00' AND block_time < TIMESTAMPTZ '2026-01-16 12:00:00+00'
    AND ("from" IN (from_hex('ffa8d53be4269164ee0cf8069991ea8377cc35bf'), from_hex('d714e16e35b9ddf33f1d6e3ee78aba78cc9fc1ea'), from_hex('2c5818c440c26038b565fcd8c983a767c82bd81d')) OR "to" IN (from_hex('ffa8d53be4269164ee0cf8069991ea8377cc35bf'), from_hex('d714e16e35b9ddf33f1d6e3ee78aba78cc9fc1ea'), from_hex('2c5818c440c26038b565fcd8c983a767c82bd81d')))
    AND "from" NOT IN (from_hex('a73c0e25b5ae19bff63f25849f20032473ee9bbc'), from_hex('7686c7c8dcbb6bc80835f42d48f1afebde1f63e1')) AND "to" NOT IN (from_hex('a73c0e25b5ae19bff63f25849f20032473ee9bbc'), from_hex('7686c7c8dcbb6bc80835f42d48f1afebde1f63e1'))
),
tokens AS (
  SELECT evt_block_time AS t,
         CASE contract_address WHEN from_hex('a73c0e25b5ae19bff63f25849f20032473ee9bbc') THEN 'weth' WHEN from_hex('7686c7c8dcbb6bc80835f42d48f1afebde1f63e1') THEN 'steth'
              WHEN from_hex('bdc24a0b865d446b6fbac836514d732550c3fbec') THEN 'wsteth' WHEN from_hex('6885f638c0b9ac4eacd16433c53b69ae7feefe6a') THEN 'token' END AS asset,
         (CASE WHEN "to" IN (from_hex('ffa8d53be4269164ee0cf8069991ea8377cc35bf'), from_hex('d714e16e35b9ddf33f1d6e3ee78aba78cc9fc1ea'), from_hex('2c5818c440c26038b565fcd8c983a767c82bd81d')) THEN value ELSE 0 END) - (CASE WHEN "from" IN (from_hex('ffa8d53be4269164ee0cf8069991ea8377cc35bf'), from_hex('d714e16e35b9ddf33f1d6e3ee78aba78cc9fc1ea'), from_hex('2c5818c440c26038b565fcd8c983a767c82bd81d')) THEN value ELSE 0 END) AS net
  FROM token_transfers
  WHERE blockchain = 'ethereum' AND contract_address IN (from_hex('a73c0e25b5ae19bff63f25849f20032473ee9bbc'), from_hex('7686c7c8dcbb6bc80835f42d48f1afebde1f63e1'), from_hex('bdc24a0b865d446b6fbac836514d732550c3fbec'), from_hex('6885f638c0b9ac4eacd16433c53b69ae7feefe6a'))
    AND evt_block_time >= TIMESTAMPTZ '2021-10-05 22:00:00+00' AND evt_block_time < TIMESTAMPTZ '2026-01-16 12:00:00+00'
),
flows AS (SELECT to_timestamp((epoch_us(t) - (((epoch_us(t) - 1634680800000000) % 604800000000) + 604800000000) % 604800000000 + 604800000000) / 1000000) AS week_end, asset, net FROM native UNION ALL SELECT to_timestamp((epoch_us(t) - (((epoch_us(t) - 1634680800000000) % 604800000000) + 604800000000) % 604800000000 + 604800000000) / 1000000), asset, net FROM tokens),
bal AS (
  SELECT s.week_end, s.eth_price,
    (SELECT coalesce(sum(CASE WHEN asset = 'eth' THEN net END), 0) FROM flows f WHERE f.week_end <= s.week_end AND f.week_end IN (SELECT week_end FROM bspine)) AS eth,
    (SELECT coalesce(sum(CASE WHEN asset = 'weth' THEN net END), 0) FROM flows f WHERE f.week_end <= s.week_end AND f.week_end IN (SELECT week_end FROM bspine)) AS weth,
    (SELECT coalesce(sum(CASE WHEN asset = 'steth' THEN net END), 0) FROM flows f WHERE f.week_end <= s.week_end AND f.week_end IN (SELECT week_end FROM bspine)) AS steth,
    (SELECT coalesce(sum(CASE WHEN asset = 'wsteth' THEN net END), 0) FROM flows f WHERE f.week_end <= s.week_end AND f.week_end IN (SELECT week_end FROM bspine)) AS wsteth,
    (SELECT coalesce(sum(CASE WHEN asset = 'token' THEN net END), 0) FROM flows f WHERE f.week_end <= s.week_end AND f.week_end IN (SELECT week_end FROM bspine)) AS token
  FROM bspine s
)
SELECT week_end, eth_price, round(CAST(eth AS DOUBLE) / 1e18, 4) AS eth_balance,
       round(CAST(weth AS DOUBLE) / 1e18, 4) AS weth_balance, round(CAST(steth AS DOUBLE) / 1e18, 4) AS steth_balance,
       round(CAST(wsteth AS DOUBLE) / 1e18, 4) AS wsteth_balance,
       round(CAST(eth + weth + steth + wsteth AS DOUBLE) / 1e18, 4) AS total_eth_value,
       round(CAST(eth + weth + steth + wsteth AS DOUBLE) / 1e18 * eth_price, 2) AS total_eth_usd,
       round(CAST(token AS DOUBLE) / 1e18, 4) AS token_balance
FROM bal ORDER BY week_end

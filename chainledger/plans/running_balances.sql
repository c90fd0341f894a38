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
), groups(wallet, group_name) AS (VALUES (from_hex('000000000000000000000000000000000000dead'), 'burned'), (from_hex('7d4b8f76663bdbbf67023b44a431c59f6e4a3141'), 'gov_staking'), (from_hex('ffa8d53be4269164ee0cf8069991ea8377cc35bf'), 'treasury'), (from_hex('d714e16e35b9ddf33f1d6e3ee78aba78cc9fc1ea'), 'treasury'), (from_hex('d72264dabefc50ad382668723cac215e483d1c06'), 'team'), (from_hex('f08a5e93aac7567d1e85ab8a76c01d755adf4728'), 'team'), (from_hex('237be1826bf97c29a5925bfe6a78d26c83864530'), 'team'), (from_hex('aefbeac3369d836112f690d901e42750ba18fb33'), 'team'), (from_hex('88d8f5da7e7bd1d26c8856419260cda6331a453d'), 'airdrop'), (from_hex('94f1648390c711f0b680dbe3d50f258969344ba9'), 'uni_v2_lp'), (from_hex('74e37905d65cb7acd13b7279c292e2d56ca031ec'), 'uni_v3_lp'), (from_hex('547803c93119a348294fc80e5a3af2a83e033998'), 'rewards_wallet'), (from_hex('6b5eae3b7324ecfff66c89d9d646727040be112e'), 'rewards_wallet'), (from_hex('954d3b0f6dda205b1314914b9a9789939c6898e6'), 'liquidity_mining')),
tok AS (
  SELECT t.evt_block_time, t.value, gf.group_name AS from_group, gt.group_name AS to_group
  FROM token_transfers t
  LEFT JOIN groups gf ON gf.wallet = t."from"
  LEFT JOIN groups gt ON gt.wallet = t."to"
  WHERE t.blockchain = 'ethereum' AND t.contract_address = from_hex('6885f638c0b9ac4eacd16433c53b69ae7feefe6a')
),
legs AS (
  SELECT evt_block_time, to_group AS group_name, value AS inflow, 0::DECIMAL(38,0) AS outflow,
         0::DECIMAL(38,0) AS t2t FROM tok WHERE to_group IS NOT NULL
  UNION ALL
  SELECT evt_block_time, from_group, 0::DECIMAL(38,0), value,
         CASE WHEN from_group = 'treasury' AND to_group = 'team' THEN value ELSE 0 END FROM tok WHERE from_group IS NOT NULL
),
gnames(group_name) AS (VALUES ('burned'), ('gov_staking'), ('treasury'), ('team'), ('airdrop'), ('uni_v2_lp'), ('uni_v3_lp'), ('rewards_wallet'), ('liquidity_mining')),
grid AS (SELECT s.week_end, g.group_name FROM bspine s CROSS JOIN gnames g),
bal AS (
  SELECT grid.week_end, grid.group_name,
    (SELECT coalesce(sum(l.inflow - l.outflow), 0) FROM legs l
      WHERE l.group_name = grid.group_name AND (l.evt_block_time < TIMESTAMPTZ '2021-10-05 22:00:00+00'
        OR (l.evt_block_time < TIMESTAMPTZ '2026-01-16 12:00:00+00' AND to_timestamp((epoch_us(l.evt_block_time) - (((epoch_us(l.evt_block_time) - 1634680800000000) % 604800000000) + 604800000000) % 604800000000 + 604800000000) / 1000000) <= grid.week_end
            AND to_timestamp((epoch_us(l.evt_block_time) - (((epoch_us(l.evt_block_time) - 1634680800000000) % 604800000000) + 604800000000) % 604800000000 + 604800000000) / 1000000) IN (SELECT week_end FROM bspine)))) AS b,
    (SELECT coalesce(sum(l.t2t), 0) FROM legs l
      WHERE l.group_name = grid.group_name AND (l.evt_block_time < TIMESTAMPTZ '2021-10-05 22:00:00+00'
        OR (l.evt_block_time < TIMESTAMPTZ '2026-01-16 12:00:00+00' AND to_timestamp((epoch_us(l.evt_block_time) - (((epoch_us(l.evt_block_time) - 1634680800000000) % 604800000000) + 604800000000) % 604800000000 + 604800000000) / 1000000) <= grid.week_end
            AND to_timestamp((epoch_us(l.evt_block_time) - (((epoch_us(l.evt_block_time) - 1634680800000000) % 604800000000) + 604800000000) % 604800000000 + 604800000000) / 1000000) IN (SELECT week_end FROM bspine)))) AS t2t
  FROM grid
)
SELECT week_end, group_name, CAST(b AS DOUBLE) / 1e18 AS balance, CAST(t2t AS DOUBLE) / 1e18 AS team_transfers_to_date
FROM bal ORDER BY week_end, group_name

WITH groups(wallet, group_name) AS (VALUES (from_hex('000000000000000000000000000000000000dead'), 'burned'), (from_hex('7d4b8f76663bdbbf67023b44a431c59f6e4a3141'), 'gov_staking'), (from_hex('ffa8d53be4269164ee0cf8069991ea8377cc35bf'), 'treasury'), (from_hex('d714e16e35b9ddf33f1d6e3ee78aba78cc9fc1ea'), 'treasury'), (from_hex('d72264dabefc50ad382668723cac215e483d1c06'), 'team'), (from_hex('f08a5e93aac7567d1e85ab8a76c01d755adf4728'), 'team'), (from_hex('237be1826bf97c29a5925bfe6a78d26c83864530'), 'team'), (from_hex('aefbeac3369d836112f690d901e42750ba18fb33'), 'team'), (from_hex('88d8f5da7e7bd1d26c8856419260cda6331a453d'), 'airdrop'), (from_hex('94f1648390c711f0b680dbe3d50f258969344ba9'), 'uni_v2_lp'), (from_hex('74e37905d65cb7acd13b7279c292e2d56ca031ec'), 'uni_v3_lp'), (from_hex('547803c93119a348294fc80e5a3af2a83e033998'), 'rewards_wallet'), (from_hex('6b5eae3b7324ecfff66c89d9d646727040be112e'), 'rewards_wallet'), (from_hex('954d3b0f6dda205b1314914b9a9789939c6898e6'), 'liquidity_mining')),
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
)
SELECT to_timestamp((epoch_us(evt_block_time) - (((epoch_us(evt_block_time) - 1634680800000000) % 604800000000) + 604800000000) % 604800000000 + 604800000000) / 1000000) AS week_end, group_name, sum(inflow) AS inflow, sum(outflow) AS outflow,
       sum(inflow) - sum(outflow) AS net, sum(t2t) AS treasury_to_team
FROM legs GROUP BY 1, 2 ORDER BY 1, 2

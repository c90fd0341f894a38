WITH pay AS (
  SELECT block_time, to_timestamp((epoch_us(block_time) - (((epoch_us(block_time) - 1634680800000000) % 604800000000) + 604800000000) % 604800000000 + 604800000000) / 1000000) AS week_end, CAST(value AS DECIMAL(38,0)) AS v
  FROM transactions
  WHERE "to" = from_hex('8c238428c757a23c1c5a8c705d3d0bb198024be1') AND success AND value <> 0 AND block_time >= TIMESTAMPTZ '2021-10-19 22:00:00+00' AND block_time < TIMESTAMPTZ '2026-01-16 12:00:00+00'
),
pay2 AS (
  SELECT block_time, week_end,
         round(v / 1000000000000000000::DECIMAL(38,0), 2) AS revenue,
         CAST(round(round(v / 1000000000000000000::DECIMAL(38,0), 4) / 0.03, 0) AS BIGINT) AS quantity
  FROM pay
)
SELECT week_end, CAST(sum(revenue) AS DOUBLE) AS revenue, sum(quantity) AS quantity FROM pay2 GROUP BY 1 ORDER BY 1

WITH p AS (
  SELECT *, TRY_CAST(json_extract_string(scores, '$[0]') AS DOUBLE) AS f0,
         coalesce(TRY_CAST(json_extract_string(scores, '$[0]') AS DOUBLE), 0) AS f
  FROM proposals WHERE space = 'qx-artfund.eth'
),
q AS (
  SELECT *, CAST(timezone('UTC', to_timestamp("start")) AS DATE) AS proposal_date,
         timezone('UTC', date_trunc('month', timezone('UTC', to_timestamp("start")))) AS proposal_month,
         coalesce(votes, 0) AS voter_count, coalesce(scores_total >= 500000, false) AS quorum
  FROM p
)
SELECT proposal_month, count(*) AS proposal_count, round(avg(voter_count), 1) AS avg_voters,
       round(100.0 * avg(CASE WHEN quorum THEN 1 ELSE 0 END), 1) AS quorum_pct
FROM q GROUP BY proposal_month ORDER BY proposal_month DESC
